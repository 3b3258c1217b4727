"""Text comparison as the operational database does it.

The database compares text ignoring case and trailing blanks, while leading
blanks matter.  Jobs group or join on :func:`ci_key` and label a group by
its smallest member in binary order (``min`` of the original text), so the
returned values are always ones that occur in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rtrim_blanks(col) -> Column:
    """Remove trailing blanks (spaces only; tabs are kept)."""
    return F.rtrim(_c(col))


def ci_key(col) -> Column:
    """Comparison key: lower case, trailing blanks removed. NULL stays NULL.

    Lower-casing turns a capital sigma into either small one, depending on
    its place in the word; the key knows only one.
    """
    return F.translate(F.lower(F.rtrim(_c(col))), "ς", "σ")


def concat_null(*cols) -> Column:
    """String ``a + b + ...``: NULL if any part is NULL (unlike ``concat_ws``)."""
    return F.concat(*[_c(c) for c in cols])


def row_key(cols: Sequence[str], trim: Sequence[str] = ()) -> Column:
    """A row's key as text: values joined by ``|``, NULL shown as ``NULL``.

    Columns in ``trim`` (blank-padded codes such as Culture) lose their
    trailing blanks first.
    """
    parts = []
    for c in cols:
        v = F.col(c).cast("string")
        if c in trim:
            v = F.rtrim(v)
        parts.append(F.coalesce(v, F.lit("NULL")))
    return F.concat_ws("|", *parts)


def ranked_names(df, key: str, name: str, rank: str = "_name_rank"):
    """Distinct (key, name) pairs with each name's rank in binary order within its key.

    Aggregating the integer ``rank`` with ``min`` keeps large aggregations in
    hash-based form (a string ``min`` would force a sort-based aggregate);
    :func:`attach_label` turns the smallest rank back into the smallest name.
    The pairs are few (one per spelling of a value), so ranking them is cheap.
    """
    from pyspark.sql import Window

    pairs = df.select(key, name).distinct()
    return pairs.withColumn(rank, F.dense_rank().over(Window.partitionBy(key).orderBy(F.col(name).asc_nulls_first())))


def with_name_rank(df, ranked, key: str, name: str):
    """``df`` with the rank of its (key, name) pair from :func:`ranked_names`."""
    r = ranked.withColumnRenamed(key, "_rk_key").withColumnRenamed(name, "_rk_name")
    return df.join(
        r, F.col(key).eqNullSafe(F.col("_rk_key")) & F.col(name).eqNullSafe(F.col("_rk_name")), "left"
    ).drop("_rk_key", "_rk_name")


def attach_label(agg, ranked, key: str, name: str, rank: str = "_name_rank", label: str | None = None):
    """Replace the smallest rank per key in ``agg`` by the name it stands for."""
    r = ranked.select(F.col(key).alias("_lb_key"), F.col(rank).alias("_lb_rank"), F.col(name).alias(label or name))
    return agg.join(
        r, F.col(key).eqNullSafe(F.col("_lb_key")) & (F.col(rank) == F.col("_lb_rank")), "left"
    ).drop("_lb_key", "_lb_rank")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime (or ISO text).

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    import datetime as dt

    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
