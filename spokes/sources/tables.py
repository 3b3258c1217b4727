"""Typed readers for the sales extracts and the row-version rules.

The extracts are raw: an order or a customer can appear several times as
later versions, and any table can hold exact repeated rows.  The helpers
here give the two views almost every job starts from:

* :func:`current_rows` keeps, per key, the row with the latest
  ``ModifiedDate`` (rows tied on key and time are copies of each other);
* :func:`once` keeps one row per identity column, which removes exact
  repeats when rows sharing that column are known to be copies.

Both are aggregations, so Catalyst can prune columns through them and a
key holding a large share of the rows is reduced on the map side before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.sources.schemas import ALL_TABLES, TableSpec


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec | str) -> DataFrame:
    """Read one extract with its declared schema (no inference)."""
    if isinstance(spec, str):
        spec = ALL_TABLES[spec]
    return spark.read.schema(spec.schema).parquet(table_path(data_dir, spec.name))


def current_rows(df: DataFrame, keys: str | Iterable[str], version: str = "ModifiedDate") -> DataFrame:
    """One row per key: the one with the latest ``version`` value.

    Each column is taken with ``max_by(column, version)``.  Rows tied on key
    and version are copies, so every column comes from the same version.
    As an aggregation this is reduced map-side before the shuffle (a key
    with many versions costs one partial row per task), and Catalyst drops
    the ``max_by`` of every column the query does not use, so a query over
    numeric columns runs as a hash aggregation with no sort.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    values = [
        (F.max(c) if c == version else F.max_by(c, version)).alias(c) for c in df.columns if c not in keys
    ]
    return df.groupBy(*keys).agg(*values).select(*df.columns)


def latest_by_window(df: DataFrame, keys: str | Iterable[str], version: str = "ModifiedDate") -> DataFrame:
    """The same rows as :func:`current_rows`, picked with ``row_number() = 1`` over a key window.

    Spark inserts a partial ``WindowGroupLimit`` before the exchange; useful
    when whole wide rows are needed and a sort is acceptable.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def once(df: DataFrame, identity: str | Iterable[str]) -> DataFrame:
    """Drop exact repeats, given columns that identify a row's copies."""
    identity = [identity] if isinstance(identity, str) else list(identity)
    return df.dropDuplicates(identity)


class SalesData:
    """Lazy access to the sales extracts under one directory.

    The raw tables are exposed as read, and the cleaned views the jobs share
    (``headers``: current order headers, ``customers``: current customers,
    ``lines``: order lines with repeats removed, ...) are built on demand.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # current versions -------------------------------------------------------
    @property
    def headers(self) -> DataFrame:
        return current_rows(self.raw("order_headers"), "SalesOrderID")

    @property
    def customers(self) -> DataFrame:
        return current_rows(self.raw("customer_accounts"), "CustomerID")

    # repeats removed --------------------------------------------------------
    @property
    def lines(self) -> DataFrame:
        return once(self.raw("order_lines"), "SalesOrderDetailID")

    @property
    def lines_by_order(self) -> DataFrame:
        """Order lines with repeats removed, hash-partitioned by SalesOrderID.

        Copies of a line share SalesOrderID as well, so de-duplicating on
        (SalesOrderID, SalesOrderDetailID) after one shuffle by SalesOrderID
        leaves the lines already placed for joins and aggregations by order:
        one shuffle of the largest table instead of two.
        """
        return self.raw("order_lines").repartition("SalesOrderID").dropDuplicates(["SalesOrderID", "SalesOrderDetailID"])

    @property
    def addresses(self) -> DataFrame:
        return once(self.raw("postal_addresses"), "AddressID")

    @property
    def account_addresses(self) -> DataFrame:
        return once(self.raw("account_addresses"), "rowguid")

    @property
    def requests(self) -> DataFrame:
        # every column is needed downstream: a full-row distinct keeps the
        # de-duplication hash-based (string columns as keys, no string buffers)
        return self.raw("entity_requests").distinct()

    @property
    def keyed_requests(self) -> DataFrame:
        return self.raw("keyed_requests").distinct()

    # catalog tables (one row per key already) -------------------------------
    @property
    def products(self) -> DataFrame:
        return self.raw("products")

    @property
    def categories(self) -> DataFrame:
        return self.raw("product_categories")

    @property
    def models(self) -> DataFrame:
        return self.raw("product_models")

    @property
    def descriptions(self) -> DataFrame:
        return self.raw("product_descriptions")

    @property
    def model_descriptions(self) -> DataFrame:
        return self.raw("model_descriptions")

    @property
    def offer_feed(self) -> DataFrame:
        return self.raw("offer_feed")
