"""Figures that need running sums: amounts of an order spread over its lines, and products by their share of revenue.

A running sum over one long list would put the list into one task.  Both
jobs cut it into pieces instead, add each piece up, and start every piece
with the sum of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.money import line_total, rounded_mean
from spokes.operators.sales import CURRENT_HEADERS_SQL
from spokes.session import checkpoint_dir

#: Ids of order lines per piece of an order; only very large orders have several pieces.
LINES_PER_PIECE = 65_536

#: Percent of all revenue up to which better-selling products leave a product in class A or B.
CLASS_A, CLASS_B = 80, 95

AMOUNTS = ("SubTotal", "TaxAmt", "Freight")


def _share(amount: str, part: Column, whole: Column) -> Column:
    """``amount * part / whole`` in units of 1/10000, rounded once, half away from zero; exact while the product has 37 digits."""
    units = (F.col(amount) * 10_000).cast("decimal(19,0)")
    return rounded_mean(units * part * F.signum(whole).cast("decimal(1,0)"), F.abs(whole), 0, 0).cast("decimal(19,0)")


def sales_facts(headers: DataFrame, lines: DataFrame, products: DataFrame, lines_per_piece: int = LINES_PER_PIECE) -> DataFrame:
    """One row per order line with its part of the order's subtotal, tax and freight.

    The parts follow the lines' totals, or are even if these add up to 0.
    A line gets what the lines up to it get together, rounded, minus what
    those before it get, so the parts of an order add up exactly.  An order
    without lines keeps one row with its full amounts; lines without an
    order are left out.
    """
    piece = ["SalesOrderID", "_piece"]
    total = F.coalesce(line_total(), F.lit(0)).cast("decimal(38,8)")
    lines = lines.select("SalesOrderID", "SalesOrderDetailID", "ProductID", "OrderQty", total.alias("LineTotal"))
    lines = lines.withColumn("_piece", F.floor(F.col("SalesOrderDetailID") / lines_per_piece))
    units = (F.col("LineTotal") * 100_000_000).cast("decimal(20,0)")
    so_far = Window.partitionBy(*piece).orderBy("SalesOrderDetailID").rowsBetween(Window.unboundedPreceding, 0)
    running = lines.withColumns({"_own": units, "_units": F.sum(units).over(so_far), "_n": F.row_number().over(Window.partitionBy(*piece).orderBy("SalesOrderDetailID"))})

    pieces = lines.groupBy(*piece).agg(F.sum(units).alias("_sum"), F.count(F.lit(1)).alias("_count"))
    order = Window.partitionBy("SalesOrderID")
    before = order.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    pieces = pieces.select(
        *piece, earlier("_sum").alias("_sum_before"), earlier("_count").alias("_count_before"),
        F.sum("_sum").over(order).alias("_order_sum"), F.sum("_count").over(order).alias("_order_count"),
    )
    orders = headers.select("SalesOrderID", "OrderDate", "CustomerID", *AMOUNTS).join(pieces, "SalesOrderID", "left")
    facts = orders.join(running, piece, "left").join(products.select("ProductID", "ProductCategoryID"), "ProductID", "left")

    by_total = F.col("_order_sum") != 0
    weight = lambda of_totals, of_lines: F.when(by_total, of_totals).otherwise(of_lines).cast("decimal(20,0)")
    upto = weight(F.col("_sum_before") + F.col("_units"), F.col("_count_before") + F.col("_n"))
    own = weight(F.col("_own"), F.lit(1))
    whole = weight(F.col("_order_sum"), F.col("_order_count"))
    facts = facts.withColumns({"_upto": upto, "_before": (upto - own).cast("decimal(20,0)"), "_whole": whole})
    part = lambda c: (_share(c, F.col("_upto"), F.col("_whole")) - _share(c, F.col("_before"), F.col("_whole"))) / F.lit(10_000)
    spread = {c: F.when(F.col("_piece").isNull(), F.col(c)).otherwise(part(c)).cast("decimal(19,4)") for c in AMOUNTS}
    return facts.withColumns(spread).select(
        "SalesOrderID", "SalesOrderDetailID", "OrderDate", "CustomerID", "ProductID", "ProductCategoryID", "OrderQty", "LineTotal",
        *AMOUNTS, sum((F.col(c) for c in AMOUNTS[1:]), F.col(AMOUNTS[0])).cast("decimal(38,4)").alias("TotalRevenue"),
    )


SALES_FACTS_SQL = f"""
WITH h AS ({CURRENT_HEADERS_SQL}),
l AS (SELECT DISTINCT SalesOrderID, SalesOrderDetailID, ProductID, OrderQty,
             CAST(coalesce(OrderQty * UnitPrice * (1 - CAST(UnitPriceDiscount AS DECIMAL(9,4))), 0) AS DECIMAL(38,8)) AS t FROM order_lines),
r AS (SELECT *, CAST(sum(t) OVER o AS DECIMAL(38,8)) AS upto, row_number() OVER o AS k,
             CAST(sum(t) OVER (PARTITION BY SalesOrderID) AS DECIMAL(38,8)) AS whole, count(*) OVER (PARTITION BY SalesOrderID) AS n
      FROM l WINDOW o AS (PARTITION BY SalesOrderID ORDER BY SalesOrderDetailID)),
w AS (SELECT *, CASE WHEN whole = 0 THEN k ELSE CAST(upto * 100000000 AS HUGEINT) END AS b,
             CASE WHEN whole = 0 THEN k - 1 ELSE CAST((upto - t) * 100000000 AS HUGEINT) END AS a,
             CASE WHEN whole = 0 THEN n ELSE CAST(whole * 100000000 AS HUGEINT) END AS d FROM r),
p AS (SELECT h.SalesOrderID, w.SalesOrderDetailID, h.OrderDate, h.CustomerID, w.ProductID, w.OrderQty, w.t AS LineTotal,
             {", ".join(f'''CASE WHEN w.k IS NULL THEN h.{c} ELSE CAST(
               (2 * CAST(h.{c} * 10000 AS HUGEINT) * b + d) // (2 * d) - (2 * CAST(h.{c} * 10000 AS HUGEINT) * a + d) // (2 * d)
             AS DECIMAL(38,4)) / 10000 END AS {c}''' for c in AMOUNTS)}
      FROM h LEFT JOIN w ON w.SalesOrderID = h.SalesOrderID)
SELECT SalesOrderID, SalesOrderDetailID, OrderDate, CustomerID, p.ProductID, ProductCategoryID, OrderQty, LineTotal,
       {", ".join(f"CAST({c} AS DECIMAL(19,4)) AS {c}" for c in AMOUNTS)},
       CAST({" + ".join(f"CAST({c} AS DECIMAL(19,4))" for c in AMOUNTS)} AS DECIMAL(38,4)) AS TotalRevenue
FROM p LEFT JOIN products ON products.ProductID = p.ProductID
"""


def product_abc_classes(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Every product's position by revenue, the revenue up to it and its class.

    A product is in class A while better-selling ones bring less than 80 %
    of all revenue, in B below 95 %, else in C; without revenue it is in C.
    """
    checkpoint_dir(products.sparkSession)
    sold = lines.groupBy("ProductID").agg(F.sum(line_total()).alias("Revenue"))
    revenue = F.coalesce(F.col("Revenue"), F.lit(0)).cast("decimal(38,8)")
    best_first = [F.col("Revenue").desc(), F.col("ProductID")]
    ranked = products.select("ProductID").join(sold, "ProductID", "left").withColumn("Revenue", revenue)
    # stored, so that the pieces stay the same when one of them is computed again
    ranked = ranked.repartitionByRange(*best_first).withColumn("_piece", F.spark_partition_id()).checkpoint()
    pieces = ranked.groupBy("_piece").agg(F.sum("Revenue").alias("_sum"), F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    pieces = pieces.select("_piece", earlier("_sum").alias("_sum_before"), earlier("_count").alias("_count_before"), F.sum("_sum").over(Window.partitionBy()).alias("_total"))
    inside = Window.partitionBy("_piece").orderBy(*best_first)
    upto = F.sum("Revenue").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    listed = ranked.withColumns({"_upto": upto, "_n": F.row_number().over(inside)}).join(F.broadcast(pieces), "_piece")
    listed = listed.withColumn("CumulativeRevenue", (F.col("_sum_before") + F.col("_upto")).cast("decimal(38,8)"))
    better = F.col("CumulativeRevenue") - F.col("Revenue")
    below = lambda percent: better * 100 < F.col("_total") * percent
    rank = F.when(F.col("Revenue") <= 0, "C").when(below(CLASS_A), "A").when(below(CLASS_B), "B").otherwise("C")
    return listed.select("ProductID", (F.col("_count_before") + F.col("_n")).cast("bigint").alias("Position"), "Revenue", "CumulativeRevenue", rank.alias("Class"))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH l AS (SELECT DISTINCT SalesOrderDetailID, ProductID,
                  OrderQty * UnitPrice * (1 - CAST(UnitPriceDiscount AS DECIMAL(9,4))) AS t FROM order_lines),
r AS (SELECT p.ProductID, CAST(coalesce(sum(t), 0) AS DECIMAL(38,8)) AS Revenue
      FROM products p LEFT JOIN l ON l.ProductID = p.ProductID GROUP BY p.ProductID),
c AS (SELECT *, row_number() OVER o AS Position, CAST(sum(Revenue) OVER o AS DECIMAL(38,8)) AS CumulativeRevenue,
             CAST(sum(Revenue) OVER () AS DECIMAL(38,8)) AS Total
      FROM r WINDOW o AS (ORDER BY Revenue DESC, ProductID ROWS UNBOUNDED PRECEDING))
SELECT ProductID, Position, Revenue, CumulativeRevenue,
       CASE WHEN Revenue <= 0 THEN 'C' WHEN 100 * (CumulativeRevenue - Revenue) < Total * {CLASS_A} THEN 'A'
            WHEN 100 * (CumulativeRevenue - Revenue) < Total * {CLASS_B} THEN 'B' ELSE 'C' END AS Class
FROM c
"""
