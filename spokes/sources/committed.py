"""Tables that stay in one folder from run to run and change together.

Each run writes its tables into a folder of its own and then records them all
in one small commit file.  Readers follow the newest record of each table, so
they see all of a run's tables or none of them: a stopped run leaves the
tables as they were, and a repeated run just commits once more.  Nothing that
was written before is touched.  One run at a time may write to a folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "version long, name string, path string, layout string"


class TableFolder:
    """The committed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _newest(self) -> dict[str, tuple[int, str, str]]:
        """Version, path and schema of each table's newest commit."""
        try:
            commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":  # nothing committed yet
                return {}
            raise
        newest = commits.groupBy("name").agg(F.max(F.struct("version", "path", "layout")).alias("c"))
        return {r.name: (r.c.version, r.c.path, r.c.layout) for r in newest.collect()}

    def _open(self, path: str, layout: str) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(layout))
        return self.spark.read.schema(schema).parquet(path).select(*[f"`{c}`" for c in schema.names])

    def read(self, name: str) -> DataFrame | None:
        """The newest committed version of a table, or None."""
        newest = self._newest().get(name)
        return None if newest is None else self._open(*newest[1:])

    def begin(self) -> Change:
        return Change(self)

    def replace(self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
        """Write new versions of several tables, commit them together and return them."""
        change = self.begin()
        stored = {name: change.write(name, df, (partition_by or {}).get(name, ())) for name, df in tables.items()}
        change.commit()
        return stored


class Change:
    """New versions of some tables, unseen by readers until :meth:`commit`."""

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self.run = uuid.uuid4().hex
        self.written: list[tuple[str, str, str]] = []

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store a table for this change and return it as stored."""
        path = f"{self.folder.root}/run={self.run}/{name}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        self.written.append((name, path, df.schema.json()))
        return self.folder._open(path, df.schema.json())

    def commit(self) -> None:
        version = 1 + max((v for v, _, _ in self.folder._newest().values()), default=0)
        record = self.folder.spark.createDataFrame([(version, *w) for w in self.written], COMMIT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.folder.root}/_commits/run={self.run}")
