"""Requests that depend on each other, applied as if one after another.

Whether a request is accepted depends on the rows, names and references that
earlier accepted requests left behind.  All of that is counting: a name is
free if it was given up as often as it was taken, a row can go if as many
references to it were dropped as were made.  So a turn takes the verdicts of
the turn before, writes down what every accepted request takes and gives up,
and adds it up in request order; that judges all requests at once.

The first request doesn't depend on others, so its verdict holds from the
first turn on, the second one's from the second turn at the latest, and so on.
When a turn changes nothing, all verdicts are those of a database that
applies the requests one by one.  That takes as many turns as requests really
contend for the same thing in a row, usually two or three.

Requests carry ``at`` (their place in the order: feed and request id),
``table``, ``action``, ``key`` (text; NULL where accepting a create generates it),
``wrong`` (what's wrong with the request itself, or NULL), and every tracked
column as ``struct<v>``: NULL if the request doesn't name it.  Creates name them all.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.text import ci_key
from spokes.sources.schemas import TableSpec

#: Requests numbered in one task.
NUMBERED = 100_000

TAKEN, UNKNOWN, IN_USE = "value taken by another row", "unknown reference", "other rows refer to it"

Store = Callable[[DataFrame], DataFrame]


def row_token(table: str | Column, key: Column) -> Column:
    """A row's name among all tables."""
    return F.concat(F.lit(table) if isinstance(table, str) else table, F.lit("#"), key)


def unique_token(table: str, column: str, value: Column) -> Column:
    """A value that only one row of a table may have, as the database compares text; NULL is one too."""
    return F.concat(F.lit(f"{table}.{column}"), F.coalesce(F.concat(F.lit("="), ci_key(value)), F.lit("")))


@dataclass(frozen=True)
class Tracking:
    """Columns whose values decide about later requests.

    ``unique`` ones hold :func:`unique_token` values, ``references`` the
    :func:`row_token` of the row referred to (a NULL value refers to none).
    ``others`` are only for ``rule``, which gets a function that returns a
    column's value as the request would leave it.
    """

    unique: Sequence[str] = ()
    references: Sequence[str] = ()
    others: Sequence[str] = ()
    rule: Callable[[Callable[[str], Column]], Column] | None = None

    @property
    def columns(self) -> list[str]:
        return [*self.unique, *self.references, *self.others]


def _with_new_keys(requests: DataFrame, last_keys: Mapping[str, int]) -> DataFrame:
    """``row`` of each request; accepted creates take the next keys of their table in request order."""
    unknown = F.concat_ws("/", F.lit("none"), "at.feed", "at.id")
    if not last_keys:
        return requests.withColumn("row", row_token(F.col("table"), F.coalesce(F.col("key"), unknown)))
    block = F.struct(F.col("at.feed"), F.floor(F.col("at.id") / NUMBERED).alias("id"))
    creates = requests.where("fault IS NULL AND action = 'create' AND key IS NULL").select("at", "table", block.alias("block"))
    before = Window.partitionBy("table").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = creates.groupBy("table", "block").count().withColumn("earlier", F.coalesce(F.sum("count").over(before), F.lit(0)))
    last = F.create_map(*[F.lit(x) for item in last_keys.items() for x in item])
    place = F.row_number().over(Window.partitionBy("table", "block").orderBy("at"))
    new = creates.withColumn("place", place).join(sizes, ["table", "block"]).select("at", (last[F.col("table")] + F.col("earlier") + F.col("place")).alias("new_key"))
    key = F.coalesce(F.col("key"), F.col("new_key").cast("string"), unknown)
    return requests.drop("new_key").join(new, "at", "left").withColumn("row", row_token(F.col("table"), key))


def _judge(requests: DataFrame, rows: DataFrame, fixed: DataFrame, tracking: Tracking) -> DataFrame:
    """The requests with ``found``, their fault now, given each one's ``fault`` of the last turn."""
    start = rows.select("*", F.struct(F.lit(-1).alias("feed"), F.lit(0).cast("long").alias("id")).alias("at"), F.lit("start").alias("action"))
    events = start.unionByName(requests, allowMissingColumns=True)
    action, accepted = F.col("action"), F.col("fault").isNull()
    appears, leaves = action.isin("start", "create"), action == "delete"

    earlier = Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    latest = lambda value: F.last(value, ignorenulls=True).over(earlier)
    events = events.withColumn("there", F.coalesce(latest(F.when(accepted & (action != "update"), appears)), F.lit(False)))
    events = events.withColumns({f"old_{c}": F.when(F.col("there"), latest(F.when(accepted & ~leaves, F.col(c)))) for c in tracking.columns})

    def entry(when: Column, token: Column, change: int = 0, ask: str | None = None, own: Column | None = None) -> Column:
        return F.when(when & token.isNotNull(), F.struct(token.alias("token"), F.lit(change).cast("long").alias("change"), F.lit(ask).cast("string").alias("ask"), F.coalesce(own, F.lit(False)).cast("long").alias("own") if own is not None else F.lit(0).cast("long").alias("own")))

    asks = action != "start"
    referred = lambda token: F.concat(F.lit("to "), token)
    entries = [entry(accepted & appears, F.col("row"), 1), entry(accepted & leaves, F.col("row"), -1)]
    for c in [*tracking.unique, *tracking.references]:
        new, old = F.col(f"{c}.v"), F.col(f"old_{c}.v")
        named = F.col(c).isNotNull() & ~leaves
        counted = (lambda token: token) if c in tracking.unique else referred
        entries += [entry(accepted & named, counted(new), 1), entry(accepted & (named | leaves), counted(old), -1)]
        entries.append(entry(asks & named, new, ask=TAKEN, own=new == old) if c in tracking.unique else entry(asks & named, new, ask=UNKNOWN))
    if tracking.references or fixed is not None:
        itself = F.greatest(F.lit(False), *[F.coalesce(F.col(f"old_{c}.v") == F.col("row"), F.lit(False)) for c in tracking.references]) if tracking.references else F.lit(False)
        entries.append(entry(leaves, referred(F.col("row")), ask=IN_USE, own=itself))

    ledger = events.select("at", F.inline(F.array_compact(F.array(*entries))))
    if fixed is not None:
        ledger = ledger.unionByName(fixed.select(F.struct(F.lit(-1).alias("feed"), F.lit(0).cast("long").alias("id")).alias("at"), "token", "change", F.lit(None).cast("string").alias("ask"), F.lit(0).cast("long").alias("own")))
    # a request's questions come before its own changes
    so_far = Window.partitionBy("token").orderBy("at", F.col("ask").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    count = F.coalesce(F.sum("change").over(so_far), F.lit(0)) - F.col("own")
    fails = F.when(F.col("ask") == UNKNOWN, F.col("count") <= 0).otherwise(F.col("count") > 0)
    answers = ledger.withColumn("count", count).where("ask IS NOT NULL").groupBy("at").agg(F.min(F.when(fails, F.col("ask"))).alias("answer"))

    found = F.coalesce(F.col("wrong"), F.when(F.col("there") & (action == "create"), "exists already"), F.when(~F.col("there") & (action != "create"), "no such row"), F.col("answer"))
    if tracking.rule is not None:
        left = lambda c: F.when(F.col(c).isNotNull(), F.col(f"{c}.v")).otherwise(F.col(f"old_{c}.v"))
        found = F.coalesce(found, F.when(~leaves & ~F.coalesce(tracking.rule(left), F.lit(True)), "breaks a rule"))
    return events.where(asks).join(answers, "at", "left").select(*requests.columns, found.alias("found"))


def settle(requests: DataFrame, rows: DataFrame, tracking: Tracking, store: Store, fixed: DataFrame | None = None, last_keys: Mapping[str, int] | None = None) -> DataFrame:
    """The requests with ``fault``, why each was refused (NULL: accepted), the ``row`` it concerns and any ``new_key``.

    ``rows`` are the tables before the first request: ``row`` and the tracked
    columns.  ``fixed`` counts what no request changes: rows of other tables
    (``token`` as :func:`row_token`) and their references to rows (``to `` in
    front of it), each with its ``change``.  ``last_keys`` names the largest
    key so far of the tables that generate theirs.
    """
    requests = store(requests)
    # the turns only carry what decides about other requests
    state = requests.select("at", "table", "action", "key", "wrong", *tracking.columns, F.col("wrong").alias("fault"))
    if fixed is not None:
        asked = state.select(F.explode(F.array(*[F.col(f"{c}.v") for c in tracking.references], F.concat(F.lit("to "), row_token(F.col("table"), F.col("key")))))).toDF("token")
        fixed = store(fixed.join(asked.where("token IS NOT NULL").distinct(), "token", "left_semi"))
    while True:
        judged = store(_judge(_with_new_keys(state, last_keys or {}), rows, fixed, tracking))
        if not judged.where("(fault IS NULL) <> (found IS NULL)").limit(1).count():
            settled = judged.select("at", "row", F.col("found").alias("fault"), *[c for c in judged.columns if c == "new_key"])
            return requests.drop("wrong", "key", *tracking.columns).join(settled, "at")
        state = judged.withColumn("fault", F.col("found")).drop("found", "row")


def changed_table(table: DataFrame, spec: TableSpec, row: Column, requests: DataFrame) -> DataFrame:
    """``table`` after its accepted requests.

    ``row`` gives the ``row`` of the table's rows.  ``requests`` have a struct
    ``new_<column>`` for each column that they set; creates set all of them.
    For each column the last request that sets it counts.
    """
    last = lambda value, when: F.max_by(value, F.when(when, F.col("at")))
    changes = requests.where("fault IS NULL").groupBy("row").agg(
        *[last(F.col(f"new_{c}"), F.col(f"new_{c}").isNotNull()).alias(f"new_{c}") for c in spec.column_names],
        last(F.col("action"), F.col("action") != "update").alias("life"),
    )
    joined = table.withColumns({"row": row, "stays": F.lit(True)}).join(changes, "row", "full")
    # a row that a request deleted and another created again is a new one
    joined = joined.where("life IS NULL OR life = 'create'")
    return joined.select(*[F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.v")).otherwise(F.col(c)).alias(c) for c in spec.column_names])
