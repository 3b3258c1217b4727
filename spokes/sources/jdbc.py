"""Extracting tables from an operational SQL database over JDBC.

Each table (or query) is read by several tasks at once: the reader splits
the range of a numeric column into ``partitions`` slices and issues one
bounded query per slice.  Bounds come from a small ``min``/``max`` query
on the database unless given.  Results are landed as Parquet, one folder
per table, replacing the previous landing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spokes.sources.writers import write_table


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    partitions: int = 8,
    bounds: tuple[int, int] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table (or ``(SELECT ...) alias``) in parallel slices of ``partition_column``."""
    opts = dict(options or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in opts.items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.load()
    if bounds is None:
        probe = (
            spark.read.format("jdbc")
            .option("url", url)
            .option(
                "query",
                f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table_or_query}",
            )
        )
        for k, v in opts.items():
            probe = probe.option(k, v)
        row = probe.load().first()
        bounds = (row[0] or 0, row[1] or 0)
    return (
        reader.option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(int(bounds[1]) + 1))
        .option("numPartitions", str(partitions))
        .load()
    )


def extract_tables(
    spark: SparkSession,
    url: str,
    tables: Mapping[str, str | None],
    out_dir: str,
    partitions: int = 8,
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Land each ``table -> partition column`` as Parquet under ``out_dir``; returns the landed tables."""
    landed = {}
    for table, column in tables.items():
        df = read_jdbc(spark, url, table, column, partitions, options=options)
        name = table.split(".")[-1].lower()
        write_table(df, f"{out_dir}/{name}")
        landed[name] = spark.read.parquet(f"{out_dir}/{name}")
    return landed
