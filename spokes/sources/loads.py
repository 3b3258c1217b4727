"""Loading raw extracts into typed tables.

A load reads an extract with its declared schema (no inference), keeps the
rows the table should hold -- the latest version of each key, or one copy
of each repeated row -- and writes the typed table.  Constraint breaches
are kept as they are; the integrity jobs report them.

Each load commits a new version of its table (see
:mod:`spokes.sources.committed`), so a load stopped midway changes nothing
and a rerun leaves the same table, never a partial or doubled one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.sources.committed import TableFolder
from spokes.sources.schemas import TableSpec
from spokes.sources.tables import current_rows, once, read_table


def load_latest(
    spark: SparkSession, data_dir: str, spec: TableSpec, key: str, out_dir: str, version: str = "ModifiedDate"
) -> DataFrame:
    """Write one row per ``key``: the latest by ``version``.  Returns the written table."""
    raw = read_table(spark, data_dir, spec)
    return TableFolder(spark, out_dir).replace({spec.name: current_rows(raw, key, version)})[spec.name]


def load_once(spark: SparkSession, data_dir: str, spec: TableSpec, out_dir: str) -> DataFrame:
    """Write each row once, collapsing exact copies.  Returns the written table.

    A full-row ``distinct`` never hides two differing rows with one id, as
    keeping an arbitrary row per id would (the primary-key check reports
    those), and it stays a hash aggregation.
    """
    return TableFolder(spark, out_dir).replace({spec.name: read_table(spark, data_dir, spec).distinct()})[spec.name]


LOAD_ORDER_HEADERS_SQL = (
    "SELECT * FROM order_headers "
    "QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) = 1"
)
LOAD_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_lines"
LOAD_CUSTOMER_ACCOUNTS_SQL = (
    "SELECT * FROM customer_accounts "
    "QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC) = 1"
)


def load_orders_bucketed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    buckets: int,
    headers_table: str = "order_headers_current",
    lines_table: str = "order_lines_unique",
) -> tuple[DataFrame, DataFrame]:
    """Load current headers and unique lines as catalog tables bucketed on SalesOrderID.

    Both facts are joined on SalesOrderID again and again (line dates,
    reconciliation, measures per customer).  With the same bucket count on
    both sides, later sort-merge joins between them read matching buckets
    and need no shuffle.  Each bucket is sorted on the key as well.
    """
    from spokes.sources.schemas import ORDER_HEADERS, ORDER_LINES

    headers = current_rows(read_table(spark, data_dir, ORDER_HEADERS), "SalesOrderID")
    lines = once(read_table(spark, data_dir, ORDER_LINES), "SalesOrderDetailID")
    for df, name in ((headers, headers_table), (lines, lines_table)):
        (
            df.write.mode("errorifexists")
            .format("parquet")
            .bucketBy(buckets, "SalesOrderID")
            .sortBy("SalesOrderID")
            .option("path", f"{out_dir}/{name}")
            .saveAsTable(name)
        )
    return spark.table(headers_table), spark.table(lines_table)
