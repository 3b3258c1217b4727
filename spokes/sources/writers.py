"""Writing tables durably.

Jobs that change data compute the new state of a table as a DataFrame and
write it whole to a new folder (Parquet has no in-place UPDATE or DELETE).
Writing never removes anything: by default the target must not exist yet
(jobs write into a fresh folder per run), and Spark's file committer
publishes the files only when the whole write has succeeded, so a failed
run leaves no readable partial table and a rerun writes the same table
again.  Reading the written folder back also cuts the lineage of what
follows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spokes.sources.schemas import TableSpec


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_written(spark, path: str, spec: TableSpec | None = None) -> DataFrame:
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return the written table, columns in ``df``'s order."""
    write_table(df, path, partition_by, mode)
    return df.sparkSession.read.parquet(path).select(*df.columns)
