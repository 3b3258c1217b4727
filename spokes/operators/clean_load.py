"""Splits raw tables into rows that a constrained database accepts together, and the rest.

A row can break a constraint on its own, or refer to a row that is refused.
The tables are judged parents first, so refusals spread along references in
one pass over each table; only a table that refers to itself needs turns, and
each turn looks at the rows refused in the one before.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.text import ci_key, row_key
from spokes.operators.integrity import broken_references, domain_failures, null_failures, rule_failures
from spokes.sources.schemas import SALES_TABLES, TableSpec


def _comparable_key(spec: TableSpec) -> list[F.Column]:
    return [ci_key(c).alias(c) if c == "Culture" else F.col(c) for c in spec.primary_key]


def current_by_key(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per primary key: the latest, then the one with the smallest rowguid."""
    latest = Window.partitionBy(*_comparable_key(spec)).orderBy(F.col("ModifiedDate").desc_nulls_last(), F.col("rowguid").asc_nulls_last())
    return rows.withColumn("_version", F.row_number().over(latest)).where("_version = 1").drop("_version")


def _row_key(spec: TableSpec) -> F.Column:
    return row_key(spec.primary_key, trim=("Culture",))


def taken_alternate_keys(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``RowKey`` and ``ConstraintName`` where a row with a smaller primary key has the same alternate key."""
    # a NULL is a value like any other, so all values get a mark in front
    value = lambda c: F.coalesce(F.concat(F.lit("="), ci_key(F.col(c).cast("string"))), F.lit(""))
    entries = F.array(*[F.struct(F.lit(f"unique:{c}").alias("ConstraintName"), value(c).alias("value")) for c in spec.unique])
    held = rows.select(_row_key(spec).alias("RowKey"), F.struct(*_comparable_key(spec)).alias("key"), F.inline(entries))
    shared = held.groupBy("ConstraintName", "value").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return held.join(shared, ["ConstraintName", "value"]).where("key > first").select("RowKey", "ConstraintName")


def _refused_below(rows: DataFrame, spec: TableSpec, column: str, refused: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows that refer to refused rows of their own table, directly or through others."""
    key = spec.primary_key[0]
    links = rows.select(_row_key(spec).alias("RowKey"), F.col(key).alias("id"), F.col(column).alias("parent")).join(refused.select("RowKey"), "RowKey", "left_anti")
    links = store(links.where("parent IS NOT NULL"))
    # every row has one parent, so no row is found twice and circles are never entered
    latest = store(rows.select(_row_key(spec).alias("RowKey"), F.col(key).alias("id")).join(refused.select("RowKey"), "RowKey", "left_semi").select("id"))
    found = []
    while latest.limit(1).count():
        below = store(links.join(latest.select(F.col("id").alias("parent")), "parent", "left_semi"))
        found.append(below.select("RowKey", F.lit(f"fk:{column}").alias("ConstraintName")))
        latest = below.select("id")
    out = found[0] if found else rows.select(F.lit("").alias("RowKey"), F.lit("").alias("ConstraintName")).limit(0)
    for below in found[1:]:
        out = out.union(below)
    return out


def judge_table(rows: DataFrame, spec: TableSpec, accepted: Mapping[str, DataFrame], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``RowKey``, ``Cause`` and broken ``Constraints`` of every refused row.

    ``accepted`` holds the accepted rows of the tables that this one refers to.
    """
    failures = F.array_compact(F.array(*null_failures(spec), *domain_failures(spec), *rule_failures(spec)))
    broken = rows.select(_row_key(spec).alias("RowKey"), F.explode(failures).alias("ConstraintName")).union(taken_alternate_keys(rows, spec))
    broken = broken.withColumn("own", F.lit(True))
    parents = dict(accepted)
    itself = [fk.column for fk in spec.foreign_keys if fk.parent == spec.name]
    if itself:
        parents[spec.name] = rows
    if spec.foreign_keys:
        broken = broken.union(broken_references(rows, spec, parents).select("RowKey", "ConstraintName", F.lit(False)))
    for column in itself:
        broken = store(broken)
        refused = broken.select("RowKey").distinct()
        broken = broken.union(_refused_below(rows, spec, column, refused, store).select("*", F.lit(False)))
    causes = broken.groupBy("RowKey").agg(F.max("own").alias("own"), F.sort_array(F.collect_set("ConstraintName")).alias("Constraints"))
    return causes.select("RowKey", F.when(F.col("own"), "own").otherwise("parent").alias("Cause"), "Constraints")


def split_clean(
    tables: Mapping[str, DataFrame], store: Callable[[DataFrame], DataFrame], keep: Callable[[str, DataFrame], DataFrame]
) -> DataFrame:
    """Judge all sales tables; returns ``TableName``, ``RowKey`` and ``Cause`` of every refused row.

    ``store`` keeps an intermediate result.  ``keep(name, rows)`` stores a
    finished table and returns it: the accepted rows under the table's name,
    and the refused ones, with key, cause and constraints, under ``<name>_refused``.
    """
    accepted: dict[str, DataFrame] = {}
    refusals = []
    for name, spec in SALES_TABLES.items():  # parents come first
        rows = store(current_by_key(tables[name], spec))
        keyed = rows.withColumn("RowKey", _row_key(spec))
        refused = keep(f"{name}_refused", keyed.join(judge_table(rows, spec, accepted, store), "RowKey"))
        accepted[name] = keep(name, keyed.join(refused, "RowKey", "left_anti").select(*rows.columns))
        refusals.append(refused.select(F.lit(name).alias("TableName"), "RowKey", "Cause"))
    out = refusals[0]
    for more in refusals[1:]:
        out = out.union(more)
    return out
