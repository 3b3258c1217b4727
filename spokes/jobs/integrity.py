"""Integrity jobs over the raw extracts, and the error log they feed."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from spokes.operators import clean_load, integrity
from spokes.operators.keys import next_id
from spokes.session import work_dir
from spokes.sources.committed import TableFolder
from spokes.sources.schemas import ERROR_LOG, SALES_TABLES
from spokes.sources.tables import SalesData
from spokes.sources.writers import write_and_read, write_table

DEFAULT_NOW = dt.datetime(2026, 7, 1)
LOGGED_TABLES = ("customer_accounts", "products", "order_headers", "order_lines")


def raw_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    d = SalesData(spark, data_dir)
    return {n: d.raw(n) for n in (names or SALES_TABLES)}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_not_null(raw_tables(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_domains(raw_tables(spark, data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_primary_keys(raw_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_unique(raw_tables(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_foreign_keys(raw_tables(spark, data_dir))


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_rules(raw_tables(spark, data_dir, ("products", "order_headers", "order_lines")))


def validate_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the good lines and a quarantine of bad ones with the rule each breaks.

    In strict mode any violation rejects the whole batch: nothing is written
    and an error names the number of bad lines.
    """
    d = SalesData(spark, data_dir)
    good, bad = integrity.validate_order_lines(d.raw("order_lines"), d.products, d.raw("order_headers"))
    out = out_dir or work_dir(spark, "order_lines")
    if strict:
        n_bad = bad.select("SalesOrderDetailID").distinct().count()
        if n_bad:
            raise ValueError(f"order line batch rejected: {n_bad} lines break constraints")
    return TableFolder(spark, out).replace({"order_lines_quarantine": bad, "order_lines": good})["order_lines"]


def log_validation_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    now: dt.datetime = DEFAULT_NOW,
    user: str = "loader",
) -> DataFrame:
    """Append one error-log entry per violation to the error log and return the new entries.

    Each run's entries are a folder of the log, so earlier ones stay as they are.
    """
    out = out_dir or work_dir(spark, "error_log")
    log_path = f"{out}/error_log"
    existing = stored_error_log(spark, out)
    first = 1 if existing is None else next_id(existing, "ErrorLogID")
    violations = integrity.violations_for_log(raw_tables(spark, data_dir), LOGGED_TABLES)
    entries = integrity.log_errors(violations, now, user, first)
    write_table(entries, f"{log_path}/batch={first}")
    return spark.read.parquet(f"{log_path}/batch={first}").select(*ERROR_LOG.column_names)


def stored_error_log(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """All entries of the error log in ``out_dir``, or None if there is no log yet."""
    try:
        return spark.read.schema(ERROR_LOG.schema).parquet(f"{out_dir}/error_log")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def format_error_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored error log as text; the extracts are only checked if there is no log yet."""
    log = stored_error_log(spark, out_dir) if out_dir else None
    return integrity.format_errors(log_validation_errors(spark, data_dir, out_dir) if log is None else log)


def constraint_clean_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load all ten tables as a database with its constraints on would hold them.

    Writes the accepted rows of each table, and the refused ones apart with
    the constraints they break; returns one row per refused row.
    """
    change = TableFolder(spark, out_dir or work_dir(spark, "clean_load")).begin()
    scratch = work_dir(spark, "clean_load_steps")
    steps = iter(range(1_000_000))
    store = lambda df: write_and_read(df, f"{scratch}/{next(steps)}")
    refused = clean_load.split_clean(raw_tables(spark, data_dir), store, change.write)
    refused = change.write("refused_rows", refused)
    change.commit()
    return refused
