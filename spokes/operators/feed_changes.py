"""The entity feed's requests for products, the catalog and customers' addresses.

Each function describes its requests in the terms of
:mod:`spokes.operators.ordered_requests`, which settles which ones a database
with constraints would accept, and returns the new tables and the requests
with the fault of each refused one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import body as B
from spokes.functions.text import ci_key
from spokes.operators.ordered_requests import Store, Tracking, changed_table, row_token, settle, unique_token
from spokes.sources.schemas import (
    ACCOUNT_ADDRESSES,
    ACTIONS,
    MODEL_DESCRIPTIONS,
    PRODUCT_CATEGORIES,
    PRODUCT_DESCRIPTIONS,
    PRODUCT_MODELS,
    PRODUCTS,
    TableSpec,
)

#: The tables with generated keys that the catalog requests change.
KEYED_CATALOG = (PRODUCT_CATEGORIES, PRODUCT_MODELS, PRODUCT_DESCRIPTIONS)


def both_feeds(requests: DataFrame, keyed: DataFrame) -> DataFrame:
    """All requests, those with one ``KeyValue`` first, then those with a column for each key."""
    first = requests.withColumn("at", F.struct(F.lit(0).alias("feed"), F.col("RequestID").alias("id")))
    then = keyed.withColumn("at", F.struct(F.lit(1).alias("feed"), F.col("RequestID").alias("id")))
    return first.unionByName(then, allowMissingColumns=True)


def _described(requests: DataFrame, spec: TableSpec, fixed_columns: Sequence[str], key: Column, strict_deletes: bool = False) -> DataFrame:
    """Requests with ``new_<column>`` for what they set, and ``wrong`` for faults in themselves.

    ``fixed_columns`` can't be set by an update.  ``key`` names the row that an
    update or delete concerns.  ``strict_deletes`` also checks deletes' bodies.
    """
    generated = [c for c in ("rowguid", *([spec.primary_key[0]] if len(spec.primary_key) == 1 else []))]
    parsed = requests.select("at", "Action", "ReceivedAt", key.alias("key"), B.parsed("Body").alias("_v"), B.body_keys("Body").alias("_keys"))
    v, keys, action = F.col("_v"), F.col("_keys"), F.col("Action")
    create, update, delete = action == "create", action == "update", action == "delete"

    settable = [c for c in spec.column_names if c not in generated]
    unknown = F.size(B.unknown_keys(keys, settable)) > 0
    late = F.size(F.array_intersect(keys, F.array(*[F.lit(c) for c in fixed_columns]).cast("array<string>"))) > 0
    mistyped = F.greatest(*[B.is_mistyped(v, c, spec.schema[c].dataType) for c in settable])
    value = {c: B.typed_value(v, c, spec.schema[c].dataType) for c in settable}
    empty = [c for c in spec.required if c in settable and c != "ModifiedDate"]
    is_empty = F.greatest(F.lit(False), *[value[c].isNull() & (create | B.names(keys, c)) for c in empty], value["ModifiedDate"].isNull() & B.names(keys, "ModifiedDate"))
    has_body = create | update | (F.lit(strict_deletes) & keys.isNotNull())
    wrong = (
        F.when(~action.isin(*ACTIONS), "unknown action")
        .when(~create & F.col("key").isNull(), "missing key")
        .when((create | update) & keys.isNull(), "bad body")
        .when(has_body & (unknown | (update & late)), "unknown column")
        .when(has_body & mistyped, "value of another type")
        .when((create | update) & is_empty, "missing value")
    )
    sets = {c: create | (update & B.names(keys, c)) for c in settable}
    value["ModifiedDate"] = F.when(B.names(keys, "ModifiedDate"), value["ModifiedDate"]).otherwise(F.col("ReceivedAt"))
    sets["ModifiedDate"] = create | update
    value["rowguid"], sets["rowguid"] = F.expr("uuid()"), create
    new = [F.when(sets[c], F.struct(value[c].alias("v"))).alias(f"new_{c}") for c in value]
    return parsed.select("at", F.lit(spec.name).alias("table"), action.alias("action"), F.when(~create, F.col("key")).alias("key"), wrong.alias("wrong"), *new)


def _tracked(column: str, token: Column) -> Column:
    """A request's value of a tracked column as the token it stands for."""
    return F.when(F.col(f"new_{column}").isNotNull(), F.struct(token.alias("v")))


def _last_key(table: DataFrame, key: str) -> int:
    return table.agg(F.max(key)).first()[0] or 0


def _with_generated_keys(requests: DataFrame, key: str) -> DataFrame:
    return requests.withColumn(f"new_{key}", F.when(F.col("new_key").isNotNull(), F.struct(F.col("new_key").alias("v"))))


def _counted(rows: DataFrame, parent: str, column: str) -> DataFrame:
    """How often rows refer to each row of ``parent``."""
    return rows.where(F.col(column).isNotNull()).groupBy(column).count().select(F.concat(F.lit("to "), row_token(parent, F.col(column).cast("string"))).alias("token"), F.col("count").alias("change"))


def _existing(rows: DataFrame, table: str, column: str) -> DataFrame:
    return rows.select(row_token(table, F.col(column).cast("string")).alias("token"), F.lit(1).cast("long").alias("change")).distinct()


def apply_product_requests(products: DataFrame, requests: DataFrame, lines: DataFrame, categories: DataFrame, models: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Products after all their requests, and the requests.

    A rule on two columns, such as the order of the selling dates, is judged
    on the row that the request would leave.
    """
    reads = _described(requests, PRODUCTS, (), F.col("KeyValue").cast("string"), strict_deletes=True)
    rules = [F.expr(rule.replace(column, f"new_{column}.v")) for column, rule in (("ListPrice", "ListPrice >= 0"), ("StandardCost", "StandardCost >= 0"), ("Weight", "Weight > 0"))]
    broken = F.greatest(*[~F.coalesce(rule, F.lit(True)) for rule in rules])
    reads = reads.withColumn("wrong", F.coalesce("wrong", F.when(broken, "breaks a rule")))
    unique, references = ("Name", "ProductNumber"), {"ProductCategoryID": "product_categories", "ProductModelID": "product_models"}
    dates = ("SellStartDate", "SellEndDate")
    token = {c: lambda v, c=c: unique_token("products", c, v) for c in unique}
    token |= {c: lambda v, t=t: row_token(t, v.cast("string")) for c, t in references.items()}
    token |= {c: lambda v: v for c in dates}
    reads = reads.withColumns({c: _tracked(c, token[c](F.col(f"new_{c}.v"))) for c in token})
    row = row_token("products", F.col("ProductID").cast("string"))
    start = products.select(row.alias("row"), *[F.struct(token[c](F.col(c)).alias("v")).alias(c) for c in token])
    fixed = _counted(lines, "products", "ProductID").union(_existing(categories, "product_categories", "ProductCategoryID")).union(_existing(models, "product_models", "ProductModelID"))
    # an update that names neither date leaves their order as it was
    in_order = lambda left: (F.col("SellStartDate").isNull() & F.col("SellEndDate").isNull()) | (left("SellEndDate") >= left("SellStartDate"))
    settled = settle(reads, start, Tracking(unique, tuple(references), dates, in_order), store, fixed, {"products": _last_key(products, "ProductID")})
    return changed_table(products, PRODUCTS, row, _with_generated_keys(settled, "ProductID")), settled


def _link_key(model: Column, description: Column, culture: Column) -> Column:
    return F.concat(model.cast("string"), F.lit("|"), description.cast("string"), F.lit("|"), ci_key(culture))


def apply_catalog_requests(tables: dict[str, DataFrame], products: DataFrame, requests: DataFrame, store: Store) -> tuple[dict[str, DataFrame], DataFrame]:
    """Categories, models, descriptions and their links after all requests, and the requests.

    ``requests`` are those of :func:`both_feeds`.
    """
    name = lambda spec, v: unique_token(spec.name, "Name", v) if spec in (PRODUCT_CATEGORIES, PRODUCT_MODELS) else F.lit(None).cast("string")
    references = {
        PRODUCT_CATEGORIES: {"first": ("ParentProductCategoryID", PRODUCT_CATEGORIES)},
        MODEL_DESCRIPTIONS: {"first": ("ProductModelID", PRODUCT_MODELS), "second": ("ProductDescriptionID", PRODUCT_DESCRIPTIONS)},
    }
    reads, start, row = [], [], {}
    for spec in (*KEYED_CATALOG, MODEL_DESCRIPTIONS):
        of_table = requests.where(F.col("Entity") == spec.entity)
        if spec is MODEL_DESCRIPTIONS:
            described = _described(of_table, spec, spec.primary_key, _link_key(*[F.col(c) for c in spec.primary_key]))
            described = described.withColumn("key", F.when(F.col("action") == "create", _link_key(*[F.col(f"new_{c}.v") for c in spec.primary_key])).otherwise(F.col("key")))
            row[spec] = row_token(spec.name, _link_key(*[F.col(c) for c in spec.primary_key]))
        else:
            described = _described(of_table, spec, (), F.coalesce("KeyValue", spec.primary_key[0]).cast("string"))
            row[spec] = row_token(spec.name, F.col(spec.primary_key[0]).cast("string"))
        refers = references.get(spec, {})
        tracked = {"unique": _tracked("Name", name(spec, F.col("new_Name.v"))) if "Name" in spec.column_names else None}
        held = {"unique": name(spec, F.col("Name")) if "Name" in spec.column_names else None}
        for slot in ("first", "second"):
            column, parent = refers.get(slot, (None, None))
            tracked[slot] = _tracked(column, row_token(parent.name, F.col(f"new_{column}.v").cast("string"))) if column else None
            held[slot] = row_token(parent.name, F.col(column).cast("string")) if column else None
        nothing = F.lit(None).cast("struct<v:string>")
        reads.append(described.withColumns({slot: nothing if t is None else t for slot, t in tracked.items()}))
        start.append(tables[spec.name].select(row[spec].alias("row"), *[(nothing if t is None else F.struct(t.alias("v"))).alias(slot) for slot, t in held.items()]))
    all_reads, all_rows = reads[0], start[0]
    for more, rows in zip(reads[1:], start[1:], strict=True):
        all_reads, all_rows = all_reads.unionByName(more, allowMissingColumns=True), all_rows.unionByName(rows)
    fixed = _counted(products, "product_categories", "ProductCategoryID").union(_counted(products, "product_models", "ProductModelID"))
    last = {spec.name: _last_key(tables[spec.name], spec.primary_key[0]) for spec in KEYED_CATALOG}
    settled = settle(all_reads, all_rows, Tracking(("unique",), ("first", "second")), store, fixed, last)
    new = {}
    for spec, of_table in row.items():
        changes = settled.where(F.col("table") == spec.name)
        new[spec.name] = changed_table(tables[spec.name], spec, of_table, changes if spec is MODEL_DESCRIPTIONS else _with_generated_keys(changes, spec.primary_key[0]))
    return new, settled


def apply_address_link_requests(links: DataFrame, requests: DataFrame, customers: DataFrame, addresses: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Customers' address links after all their requests, and the requests.

    A link can be created, deleted and created again.  ``requests`` are those
    of :func:`both_feeds`.
    """
    spec = ACCOUNT_ADDRESSES
    latest = Window.partitionBy(*spec.primary_key).orderBy(F.desc("ModifiedDate"), F.asc_nulls_last("rowguid"))
    links = links.withColumn("_version", F.row_number().over(latest)).where("_version = 1").drop("_version")
    key = lambda prefix="", suffix="": F.concat(*[x for c in spec.primary_key for x in (F.col(f"{prefix}{c}{suffix}").cast("string"), F.lit("|"))])
    reads = _described(requests.where(F.col("Entity") == spec.entity), spec, spec.primary_key, key())
    reads = reads.withColumn("key", F.when(F.col("action") == "create", key("new_", ".v")).otherwise(F.col("key")))
    parents = {"CustomerID": "customer_accounts", "AddressID": "postal_addresses"}
    reads = reads.withColumns({c: _tracked(c, row_token(t, F.col(f"new_{c}.v").cast("string"))) for c, t in parents.items()})
    row = row_token(spec.name, key())
    fixed = _existing(customers, "customer_accounts", "CustomerID").union(_existing(addresses, "postal_addresses", "AddressID"))
    asked = reads.select(row_token(spec.name, F.col("key")).alias("row")).distinct()
    start = links.select(row.alias("row"), *[F.struct(row_token(t, F.col(c).cast("string")).alias("v")).alias(c) for c, t in parents.items()]).join(asked, "row", "left_semi")
    settled = settle(reads, start, Tracking(references=tuple(parents)), store, fixed)
    return changed_table(links, spec, row, settled), settled
