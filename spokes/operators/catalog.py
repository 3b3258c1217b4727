"""The product catalog: the category tree and multilingual descriptions.

The category tree is stored as parent links.  Walking it uses Spark's
recursive CTE: starting at the roots, each step joins the nodes reached so
far to their children.  Every node has exactly one parent link, so a walk
that starts at a root (or at a node whose parent is missing) can never
enter a cycle; it ends after as many steps as the tree is deep, whatever
that depth is.  The recursion limits are therefore lifted for these
statements instead of being tuned to a guessed depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.money import line_total
from spokes.functions.text import rtrim_blanks

PATH_SEPARATOR = " > "


def _lift_recursion_limits(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")


def reached_categories(categories: DataFrame) -> DataFrame:
    """Every node reachable from a root: id, depth, root, path and ancestors.

    ``Ancestors`` lists the ids from the root down to the node itself, so
    exploding it gives the (node, ancestor-or-self) closure.
    """
    spark = categories.sparkSession
    _lift_recursion_limits(spark)
    return spark.sql(
        """
        WITH RECURSIVE walk(ProductCategoryID, Depth, RootID, Path, Ancestors) AS (
          SELECT ProductCategoryID, 0, ProductCategoryID, coalesce(Name, ''), array(ProductCategoryID)
          FROM {cats} WHERE ParentProductCategoryID IS NULL
          UNION ALL
          SELECT c.ProductCategoryID, w.Depth + 1, w.RootID,
                 w.Path || {sep} || coalesce(c.Name, ''),
                 array_append(w.Ancestors, c.ProductCategoryID)
          FROM {cats} c JOIN walk w ON c.ParentProductCategoryID = w.ProductCategoryID
        )
        SELECT ProductCategoryID, CAST(Depth AS INT) AS Depth, RootID, Path, Ancestors FROM walk
        """,
        cats=categories.select("ProductCategoryID", "ParentProductCategoryID", "Name"),
        sep=PATH_SEPARATOR,
    )


def all_categories(categories: DataFrame) -> DataFrame:
    """Each reached non-root node with its immediate parent's name."""
    reached = reached_categories(categories).where("Depth > 0").select("ProductCategoryID")
    nodes = categories.select("ProductCategoryID", "ParentProductCategoryID", F.col("Name").alias("ProductCategoryName"))
    parents = categories.select(
        F.col("ProductCategoryID").alias("ParentProductCategoryID"), F.col("Name").alias("ParentProductCategoryName")
    )
    return (
        nodes.join(reached, "ProductCategoryID", "left_semi")
        .join(parents, "ParentProductCategoryID")
        .select("ParentProductCategoryName", "ProductCategoryName", "ProductCategoryID")
    )


ALL_CATEGORIES_SQL = """
WITH RECURSIVE walk(id, depth) AS (
  SELECT ProductCategoryID, 0 FROM product_categories WHERE ParentProductCategoryID IS NULL
  UNION ALL
  SELECT c.ProductCategoryID, w.depth + 1 FROM product_categories c JOIN walk w ON c.ParentProductCategoryID = w.id
)
SELECT p.Name AS ParentProductCategoryName, c.Name AS ProductCategoryName, c.ProductCategoryID
FROM walk w JOIN product_categories c ON c.ProductCategoryID = w.id
            JOIN product_categories p ON p.ProductCategoryID = c.ParentProductCategoryID
WHERE w.depth > 0
"""


def category_paths(categories: DataFrame) -> DataFrame:
    """Root-to-node path of names for every reached node, roots included."""
    return reached_categories(categories).select("ProductCategoryID", "Depth", "RootID", "Path")


CATEGORY_PATHS_SQL = """
WITH RECURSIVE walk(id, depth, root, path) AS (
  SELECT ProductCategoryID, 0, ProductCategoryID, coalesce(Name, '') FROM product_categories
  WHERE ParentProductCategoryID IS NULL
  UNION ALL
  SELECT c.ProductCategoryID, w.depth + 1, w.root, w.path || ' > ' || coalesce(c.Name, '')
  FROM product_categories c JOIN walk w ON c.ParentProductCategoryID = w.id
)
SELECT id AS ProductCategoryID, CAST(depth AS INT) AS Depth, root AS RootID, path AS Path FROM walk
"""


def unreachable_categories(categories: DataFrame) -> DataFrame:
    """Nodes no root reaches: below a missing parent, or on or below a cycle.

    Nodes whose parent id exists nowhere start a second walk that carries
    the missing id down to everything below them.  What neither walk
    reaches can only be on a cycle or hang from one.
    """
    spark = categories.sparkSession
    _lift_recursion_limits(spark)
    nodes = categories.select("ProductCategoryID", "ParentProductCategoryID")
    ids = nodes.select(F.col("ProductCategoryID").alias("ParentProductCategoryID"))
    orphans = nodes.where(F.col("ParentProductCategoryID").isNotNull()).join(ids, "ParentProductCategoryID", "left_anti")
    below_missing = spark.sql(
        """
        WITH RECURSIVE walk(ProductCategoryID, MissingParent) AS (
          SELECT ProductCategoryID, ParentProductCategoryID FROM {orphans}
          UNION ALL
          SELECT n.ProductCategoryID, w.MissingParent
          FROM {nodes} n JOIN walk w ON n.ParentProductCategoryID = w.ProductCategoryID
        )
        SELECT ProductCategoryID, 'missing parent' AS Reason, MissingParent FROM walk
        """,
        orphans=orphans,
        nodes=nodes,
    )
    reached = reached_categories(categories).select("ProductCategoryID")
    cyclic = (
        nodes.select("ProductCategoryID")
        .join(reached, "ProductCategoryID", "left_anti")
        .join(below_missing.select("ProductCategoryID"), "ProductCategoryID", "left_anti")
        .select("ProductCategoryID", F.lit("cycle").alias("Reason"), F.lit(None).cast("bigint").alias("MissingParent"))
    )
    return below_missing.unionByName(cyclic)


UNREACHABLE_CATEGORIES_SQL = """
WITH RECURSIVE reach(id) AS (
  SELECT ProductCategoryID FROM product_categories WHERE ParentProductCategoryID IS NULL
  UNION ALL
  SELECT c.ProductCategoryID FROM product_categories c JOIN reach r ON c.ParentProductCategoryID = r.id
),
missing(id, m) AS (
  SELECT ProductCategoryID, ParentProductCategoryID FROM product_categories
  WHERE ParentProductCategoryID IS NOT NULL
    AND ParentProductCategoryID NOT IN (SELECT ProductCategoryID FROM product_categories)
  UNION ALL
  SELECT c.ProductCategoryID, w.m FROM product_categories c JOIN missing w ON c.ParentProductCategoryID = w.id
)
SELECT id AS ProductCategoryID, 'missing parent' AS Reason, m AS MissingParent FROM missing
UNION ALL
SELECT ProductCategoryID, 'cycle', CAST(NULL AS BIGINT) FROM product_categories
WHERE ProductCategoryID NOT IN (SELECT id FROM reach) AND ProductCategoryID NOT IN (SELECT id FROM missing)
"""


def category_rollup_revenue(categories: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products, units and line revenue of each reached node and everything below it.

    Lines are reduced to per-product totals, then to per-direct-category
    totals; only those meet the (node, ancestor) closure, so the fact table
    is never joined to the tree.
    """
    per_product = lines.groupBy("ProductID").agg(
        F.sum("OrderQty").alias("_units"), F.sum(line_total()).alias("_rev")
    )
    per_category = (
        products.where(F.col("ProductCategoryID").isNotNull())
        .select("ProductID", "ProductCategoryID")
        .join(per_product, "ProductID", "left")
        .groupBy("ProductCategoryID")
        .agg(
            F.count(F.lit(1)).alias("_products"),
            F.sum("_units").alias("_units"),
            F.sum("_rev").alias("_rev"),
        )
    )
    reached = reached_categories(categories)
    closure = reached.select(
        F.col("ProductCategoryID"),
        F.explode("Ancestors").alias("AncestorID"),
    )
    rolled = (
        closure.join(per_category, "ProductCategoryID")
        .groupBy("AncestorID")
        .agg(F.sum("_products").alias("_products"), F.sum("_units").alias("_units"), F.sum("_rev").alias("_rev"))
        .withColumnRenamed("AncestorID", "ProductCategoryID")
    )
    return reached.select("ProductCategoryID").join(rolled, "ProductCategoryID", "left").select(
        "ProductCategoryID",
        F.coalesce("_products", F.lit(0)).cast("bigint").alias("Products"),
        F.coalesce("_units", F.lit(0)).cast("bigint").alias("UnitsSold"),
        F.coalesce("_rev", F.lit(0)).cast("decimal(38,8)").alias("LineRevenue"),
    )


CATEGORY_ROLLUP_REVENUE_SQL = """
WITH RECURSIVE reach(id) AS (
  SELECT ProductCategoryID FROM product_categories WHERE ParentProductCategoryID IS NULL
  UNION ALL
  SELECT c.ProductCategoryID FROM product_categories c JOIN reach r ON c.ParentProductCategoryID = r.id
),
closure(id, anc) AS (
  SELECT id, id FROM reach
  UNION ALL
  SELECT c.ProductCategoryID, x.anc FROM product_categories c JOIN closure x ON c.ParentProductCategoryID = x.id
),
l AS (SELECT DISTINCT * FROM order_lines),
pl AS (
  SELECT p.ProductID, p.ProductCategoryID,
         sum(l.OrderQty) AS units,
         sum(CAST(l.OrderQty AS DECIMAL(5,0)) * l.UnitPrice * (1 - CAST(l.UnitPriceDiscount AS DECIMAL(9,4)))) AS rev
  FROM products p LEFT JOIN l ON l.ProductID = p.ProductID
  WHERE p.ProductCategoryID IS NOT NULL
  GROUP BY p.ProductID, p.ProductCategoryID
)
SELECT r.id AS ProductCategoryID,
       CAST(count(pl.ProductID) AS BIGINT) AS Products,
       CAST(coalesce(sum(pl.units), 0) AS BIGINT) AS UnitsSold,
       CAST(coalesce(sum(pl.rev), 0) AS DECIMAL(38,8)) AS LineRevenue
FROM reach r
LEFT JOIN closure x ON x.anc = r.id
LEFT JOIN pl ON pl.ProductCategoryID = x.id
GROUP BY r.id
"""


# --- product descriptions ---------------------------------------------------
def product_descriptions(
    products: DataFrame, models: DataFrame, model_descriptions: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Products with their model's descriptions in each culture (inner joins)."""
    return (
        products.select("ProductID", "Name", "ProductModelID")
        .join(models.select("ProductModelID", F.col("Name").alias("ProductModel")), "ProductModelID")
        .join(model_descriptions.select("ProductModelID", "ProductDescriptionID", "Culture"), "ProductModelID")
        .join(descriptions.select("ProductDescriptionID", "Description"), "ProductDescriptionID")
        .select("ProductID", "Name", "ProductModel", "Culture", "Description")
    )


PRODUCT_DESCRIPTIONS_SQL = """
SELECT p.ProductID, p.Name, m.Name AS ProductModel, md.Culture, d.Description
FROM products p JOIN product_models m ON m.ProductModelID = p.ProductModelID
     JOIN model_descriptions md ON md.ProductModelID = m.ProductModelID
     JOIN product_descriptions d ON d.ProductDescriptionID = md.ProductDescriptionID
"""


def padded_culture(col="Culture") -> F.Column:
    """Culture without trailing blanks, padded back to the 6-character code width."""
    trimmed = rtrim_blanks(col)
    return F.when(F.length(trimmed) >= 6, trimmed).otherwise(F.rpad(trimmed, 6, " "))


def split_unique_descriptions(view: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the description view on uniqueness of (ProductID, Culture).

    Returns (rows of pairs seen once, rows of pairs seen more than once).
    Cultures compare without trailing blanks and come back padded.
    """
    v = view.withColumn("Culture", padded_culture("Culture"))
    repeated = v.groupBy("ProductID", "Culture").count().where("count > 1").drop("count")
    good = v.join(repeated, ["ProductID", "Culture"], "left_anti")
    bad = v.join(repeated, ["ProductID", "Culture"], "left_semi")
    cols = ["ProductID", "Name", "ProductModel", "Culture", "Description"]
    return good.select(*cols), bad.select(*cols)


MATERIALIZE_PRODUCT_DESCRIPTIONS_SQL = f"""
WITH v AS (
  SELECT ProductID, Name, ProductModel,
         CASE WHEN length(rtrim(Culture)) >= 6 THEN rtrim(Culture) ELSE rpad(rtrim(Culture), 6, ' ') END AS Culture,
         Description
  FROM ({PRODUCT_DESCRIPTIONS_SQL}) x),
once AS (SELECT ProductID, Culture FROM v GROUP BY ProductID, Culture HAVING count(*) = 1)
SELECT v.* FROM v JOIN once ON once.ProductID = v.ProductID AND once.Culture = v.Culture
"""


def description_coverage(
    products: DataFrame, models: DataFrame, model_descriptions: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Per culture: products described, and sellable products lacking a description."""
    view = product_descriptions(products, models, model_descriptions, descriptions)
    described = view.select("ProductID", rtrim_blanks("Culture").alias("Culture")).distinct()
    sellable = (
        products.where(F.col("SellEndDate").isNull())
        .select("ProductID", "ProductModelID")
        .join(models.select("ProductModelID"), "ProductModelID", "left_semi")
        .select("ProductID", F.lit(True).alias("_sellable"))
    )
    per_culture = (
        described.join(sellable, "ProductID", "left")
        .groupBy("Culture")
        .agg(
            F.count(F.lit(1)).alias("Described"),
            F.count("_sellable").alias("_described_sellable"),
        )
    )
    n_sellable = sellable.count()  # one number, used as a literal below
    cultures = model_descriptions.select(rtrim_blanks("Culture").alias("Culture")).distinct()
    return cultures.join(per_culture, "Culture", "left").select(
        "Culture",
        F.coalesce("Described", F.lit(0)).cast("bigint").alias("Described"),
        (F.lit(n_sellable) - F.coalesce("_described_sellable", F.lit(0))).cast("bigint").alias("Missing"),
    )


DESCRIPTION_COVERAGE_SQL = f"""
WITH v AS (SELECT DISTINCT ProductID, rtrim(Culture) AS Culture FROM ({PRODUCT_DESCRIPTIONS_SQL}) x),
     s AS (SELECT ProductID FROM products WHERE SellEndDate IS NULL
             AND ProductModelID IN (SELECT ProductModelID FROM product_models)),
     c AS (SELECT DISTINCT rtrim(Culture) AS Culture FROM model_descriptions)
SELECT c.Culture,
       CAST((SELECT count(*) FROM v WHERE v.Culture = c.Culture) AS BIGINT) AS Described,
       CAST((SELECT count(*) FROM s WHERE s.ProductID NOT IN (SELECT ProductID FROM v WHERE v.Culture = c.Culture)) AS BIGINT) AS Missing
FROM c
"""


def product_margin_by_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """List price minus standard cost of the products still on sale, per direct category name.

    On sale: no SellEndDate.  Names equal but for case and trailing blanks
    form one group labelled by the smallest spelling; products without a
    known category form the NULL group.  Margins are exact; the mean is
    rounded once to 4 places, half away from zero.
    """
    from spokes.functions.money import rounded_mean
    from spokes.functions.text import attach_label, ci_key, ranked_names, with_name_rank

    named = categories.select("ProductCategoryID", ci_key("Name").alias("_key"), F.col("Name").alias("_name"))
    ranks = ranked_names(named.select("_key", "_name"), "_key", "_name")
    cats = with_name_rank(named, ranks, "_key", "_name").select("ProductCategoryID", "_key", "_name_rank")
    on_sale = products.where(F.col("SellEndDate").isNull()).select(
        "ProductID", "ProductCategoryID", (F.col("ListPrice") - F.col("StandardCost")).alias("_margin")
    )
    per_category = (
        on_sale.join(cats, "ProductCategoryID", "left")
        .groupBy("_key")
        .agg(
            F.min("_name_rank").alias("_name_rank"),
            F.count(F.lit(1)).alias("Products"),
            F.sum("_margin").alias("_sum"),
            F.min("_margin").alias("MinMargin"),
            F.max("_margin").alias("MaxMargin"),
        )
    )
    return attach_label(per_category, ranks, "_key", "_name", label="Category").select(
        "Category",
        "Products",
        rounded_mean("_sum", "Products", 4, 4).alias("AvgMargin"),
        F.col("MinMargin").cast("decimal(20,4)").alias("MinMargin"),
        F.col("MaxMargin").cast("decimal(20,4)").alias("MaxMargin"),
    )


PRODUCT_MARGIN_BY_CATEGORY_SQL = """
WITH p AS (SELECT p.ProductID, p.ListPrice - p.StandardCost AS m, c.Name
           FROM products p LEFT JOIN product_categories c ON c.ProductCategoryID = p.ProductCategoryID
           WHERE p.SellEndDate IS NULL)
SELECT min(Name) AS Category, CAST(count(*) AS BIGINT) AS Products,
       CAST(CAST(sign(CAST(sum(m) * 10000 AS HUGEINT)) * ((2 * abs(CAST(sum(m) * 10000 AS HUGEINT)) + count(*))
            // (2 * count(*))) AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4)) AS AvgMargin,
       CAST(min(m) AS DECIMAL(20,4)) AS MinMargin, CAST(max(m) AS DECIMAL(20,4)) AS MaxMargin
FROM p GROUP BY lower(rtrim(Name))
"""
