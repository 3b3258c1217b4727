"""Entity-feed jobs: lookups, validation and applying change requests to tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import customers as cust
from spokes.operators import entities as ent
from spokes.operators import feed_changes, purge
from spokes.session import work_dir
from spokes.sources.committed import TableFolder
from spokes.sources.schemas import EXPOSED_ENTITIES, ORDER_HEADERS
from spokes.sources.tables import SalesData
from spokes.sources.writers import write_and_read

DEFAULT_NOW = dt.datetime(2026, 7, 1)


def customer_information(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return cust.customer_information(d.customers, cust.customer_ids_in_requests(d.requests))


def customer_email_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return cust.customer_email_lookup(d.customers, d.requests)


def duplicate_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.duplicate_customer_emails(SalesData(spark, data_dir).customers)


def entity_read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cust.entity_read(SalesData(spark, data_dir).customers, "CustomerID")


def entity_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ent.request_errors(SalesData(spark, data_dir).requests)


def insert_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None, now=DEFAULT_NOW) -> DataFrame:
    """Insert sign-ups as new customers; append them to the customer table and return them."""
    d = SalesData(spark, data_dir)
    rows = ent.insert_customers(d.raw("customer_accounts"), d.requests, now)
    out = out_dir or work_dir(spark, "customer_accounts")
    change = TableFolder(spark, out).begin()
    inserted = change.write("inserted_customers", rows)
    # the new table state: existing rows plus the inserted ones
    before = d.raw("customer_accounts")
    change.write("customer_accounts", before.unionByName(inserted.select(*before.columns)))
    change.commit()
    return inserted


def create_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None, now=DEFAULT_NOW) -> DataFrame:
    """Create orders from order requests; append them to the orders table and return them."""
    d = SalesData(spark, data_dir)
    rows = ent.create_orders(d.raw("order_headers"), d.requests, now)
    out = out_dir or work_dir(spark, "order_headers")
    change = TableFolder(spark, out).begin()
    created = change.write("created_orders", rows)
    full = created.select(
        *[
            F.col(c) if c in created.columns else F.lit(None).cast(ORDER_HEADERS.schema[c].dataType).alias(c)
            for c in ORDER_HEADERS.column_names
        ]
    )
    change.write("order_headers", d.raw("order_headers").unionByName(full))
    change.commit()
    return created


def apply_product_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None, now=DEFAULT_NOW) -> DataFrame:
    d = SalesData(spark, data_dir)
    new = ent.apply_product_updates(d.products, d.requests, now)
    out = out_dir or work_dir(spark, "products")
    return TableFolder(spark, out).replace({"products": new})["products"]


def delete_cancelled_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete cancelled orders (Status 6) and their lines; write both remaining tables."""
    d = SalesData(spark, data_dir)
    kept, deleted = ent.delete_where(d.headers, F.col("Status") == 6)
    lines = ent.cascade_delete(d.lines, deleted, "SalesOrderID")
    out = out_dir or work_dir(spark, "cancelled_orders")
    return TableFolder(spark, out).replace({"order_lines": lines, "order_headers": kept})["order_headers"]


def delete_orders_by_key(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    d = SalesData(spark, data_dir)
    keys = ent.requests_for(d.requests, "SalesOrderHeader", "delete")
    report, headers, lines = ent.delete_orders_by_key(
        d.raw("order_headers").dropDuplicates(["SalesOrderID", "ModifiedDate"]), d.lines, keys
    )
    out = out_dir or work_dir(spark, "deleted_orders")
    return TableFolder(spark, out).replace({"deleted_order_keys": report, "order_lines": lines, "order_headers": headers})["deleted_order_keys"]


def blocked_customer_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    keys = ent.requests_for(d.requests, "Customers", "delete")
    return ent.blocked_customer_deletes(d.headers, d.account_addresses, keys)


def customer_blockers(d: SalesData) -> DataFrame:
    """Customers that current orders or address links refer to."""
    return d.headers.select("CustomerID").unionByName(d.account_addresses.select("CustomerID"))


def apply_customer_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the Customers requests of the feed and write the new customer table."""
    d = SalesData(spark, data_dir)
    rules = ent.customer_rules(blocked=customer_blockers(d))
    new, _ = ent.apply_requests(d.customers, ent.requests_for(d.requests, "Customers"), rules)
    out = out_dir or work_dir(spark, "customer_accounts")
    return TableFolder(spark, out).replace({"customer_accounts": new})["customer_accounts"]


def apply_order_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the SalesOrderHeader requests; deleted orders lose their lines too."""
    d = SalesData(spark, data_dir)
    rules = ent.order_rules(d.raw("customer_accounts"))
    new, deleted = ent.apply_requests(d.headers, ent.requests_for(d.requests, "SalesOrderHeader"), rules)
    out = out_dir or work_dir(spark, "order_headers")
    lines = ent.cascade_delete(d.lines, deleted, "SalesOrderID")
    return TableFolder(spark, out).replace({"order_headers": new, "order_lines": lines})["order_headers"]


def apply_line_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the SalesOrderDetail requests of the feed to the order lines and write the new lines table.

    Creates need an existing current order and an existing product and get
    new line ids after the largest; updates may not point a line at an
    unknown order or product; deletes remove the line.
    """
    d = SalesData(spark, data_dir)
    rules = ent.line_rules(d.headers.select("SalesOrderID"), d.products.select("ProductID"))
    new, _ = ent.apply_requests(d.lines, ent.requests_for(d.requests, "SalesOrderDetail"), rules)
    out = out_dir or work_dir(spark, "order_lines")
    return TableFolder(spark, out).replace({"order_lines": new})["order_lines"]


def _entity_table(d: SalesData, entity: str) -> DataFrame:
    from spokes.sources.schemas import EXPOSED_ENTITIES

    if entity not in EXPOSED_ENTITIES:
        raise ValueError(f"entity {entity!r} is not exposed")
    table = EXPOSED_ENTITIES[entity]
    views = {
        "customer_accounts": lambda: d.customers,
        "order_headers": lambda: d.headers,
        "order_lines": lambda: d.lines,
        "account_addresses": lambda: d.account_addresses,
    }
    return views.get(table, lambda: d.raw(table))()


def read_entity(
    spark: SparkSession,
    data_dir: str,
    entity: str,
    columns=None,
    where=None,
    order_by=None,
    limit: int | None = None,
) -> DataFrame:
    """Extract rows of an exposed entity as the entity service would: current rows,
    optional filter, order, limit and column list (password columns only when named)."""
    from spokes.sources.schemas import EXPOSED_ENTITIES, SALES_TABLES

    d = SalesData(spark, data_dir)
    table = _entity_table(d, entity)
    key = SALES_TABLES[EXPOSED_ENTITIES[entity]].primary_key
    return cust.entity_read(table, key[0], columns, where, order_by or list(key), limit)


def _scratch(spark: SparkSession, job: str):
    """A function that stores intermediate results of one run."""
    folder = work_dir(spark, f"{job}_steps")
    steps = iter(range(1_000_000))
    return lambda df: write_and_read(df, f"{folder}/{next(steps)}")


def _refused(settled: DataFrame) -> DataFrame:
    return settled.where("fault IS NOT NULL").select(_feed_name(), F.col("at.id").alias("RequestID"), "table", "action", F.col("fault").alias("Reason"))


def _feed_name() -> F.Column:
    return F.when(F.col("at.feed") == 0, "entity_requests").otherwise("keyed_requests").alias("Feed")


def apply_product_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply all Product requests under the table's constraints; write the new products and the refused requests."""
    d = SalesData(spark, data_dir)
    requests = feed_changes.both_feeds(ent.requests_for(d.requests, "Product"), d.keyed_requests.limit(0))
    new, settled = feed_changes.apply_product_requests(d.products, requests, d.raw("order_lines"), d.categories, d.models, _scratch(spark, "products"))
    folder = TableFolder(spark, out_dir or work_dir(spark, "products"))
    return folder.replace({"products": new, "refused_requests": _refused(settled)})["products"]


def apply_catalog_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the requests for categories, models, descriptions and their links; write the four tables and each outcome."""
    d = SalesData(spark, data_dir)
    tables = {name: d.raw(name) for name in ("product_categories", "product_models", "product_descriptions", "model_descriptions")}
    new, settled = feed_changes.apply_catalog_requests(tables, d.products, feed_changes.both_feeds(d.requests, d.keyed_requests), _scratch(spark, "catalog"))
    entity = F.create_map(*[F.lit(x) for name, table in EXPOSED_ENTITIES.items() for x in (table, name)])
    accepted = F.col("fault").isNull()
    outcomes = settled.select(
        _feed_name(), F.col("at.id").alias("RequestID"), entity[F.col("table")].alias("Entity"), F.col("action").alias("Action"),
        accepted.alias("Applied"), F.when(accepted, F.col("new_key")).alias("NewID"), F.col("fault").alias("Reason"),
    )
    folder = TableFolder(spark, out_dir or work_dir(spark, "catalog"))
    return folder.replace({**new, "request_outcomes": outcomes})["request_outcomes"].drop("Reason")


def apply_address_link_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the CustomerAddress requests of both feeds; write the new links and the refused requests."""
    d = SalesData(spark, data_dir)
    requests = feed_changes.both_feeds(d.requests, d.keyed_requests)
    new, settled = feed_changes.apply_address_link_requests(d.raw("account_addresses"), requests, d.raw("customer_accounts"), d.raw("postal_addresses"), _scratch(spark, "address_links"))
    folder = TableFolder(spark, out_dir or work_dir(spark, "address_links"))
    return folder.replace({"account_addresses": new, "refused_requests": _refused(settled)})["account_addresses"]


def customer_address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current customer's addresses by type."""
    d = SalesData(spark, data_dir)
    return cust.customer_address_book(d.customers, d.raw("account_addresses"), d.raw("postal_addresses"))


def purge_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove every customer with a delete request and what only they lead to.

    Writes the remaining rows of the five tables about customers and returns
    the removed rows' keys.
    """
    d = SalesData(spark, data_dir)
    asked = ent.requests_for(d.requests, "Customers", "delete").select(F.col("KeyValue").alias("CustomerID"))
    remaining, removed = purge.purge_customers({name: d.raw(name) for name in purge.TABLES}, asked, _scratch(spark, "purge_customers"))
    folder = TableFolder(spark, out_dir or work_dir(spark, "purge_customers"))
    return folder.replace({**remaining, "removed_rows": removed})["removed_rows"]
