"""Quality rules whose limits adapt to each language and source.

What is unusual for prose in one source is normal in another, so no fixed
limit decides.  Every text is measured once; quantile sketches of each
measure are built per language and source, merged into per-language and
overall sketches, and turned into limits; the measured texts are then
joined with the limits of their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.hashing import hash_ranges, mix, repeated, shingles, text_slices, words_of
from spokes.session import work_dir
from spokes.sources.writers import write_and_read

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CHARACTER = np.ones(256, bool)  # a byte that begins a character inside a word
_CHARACTER[[9, 10, 11, 12, 13, 32, *range(0x80, 0xC0)]] = False

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: The measures that get limits: expression over the counts, and the least distance
#: between median and limit, below which a difference doesn't matter in any group.
MEASURES = {
    "word_length": ("try_divide(word_chars, n_words)", 3.0),
    "symbol_share": ("try_divide(n_symbols, word_chars)", 0.05),
    "dup_lines_per_100_words": ("try_divide(100 * n_dup_lines, n_words)", 5.0),
}

#: Copies of each group's limits, over which the rows of one group are spread in the join.
SPREAD = 64


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    n = len(offsets) - 1
    words = words_of(data, offsets)
    apart = mix(np.arange(1, n + 1, dtype=np.uint64))  # keeps equal hashes of different texts apart

    # lines that hold a word; those beyond the distinct ones repeat an earlier line
    ends = np.union1d(np.flatnonzero(data == 10), offsets[1:][np.diff(offsets) > 0] - 1) + 1
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    trimmed = np.where(data[ends - 1] == 10, ends - 1, ends) if len(ends) else ends
    line = np.unique(np.searchsorted(starts, words.start, "right") - 1)
    text = np.searchsorted(offsets, starts[line], "right") - 1
    _, first = np.unique(hash_ranges(data, starts[line], trimmed[line]) ^ apart[text], return_index=True)
    dup_lines = np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)

    # words covered by a 5-word window that occurs again in the same text
    at, window = shingles(words)
    at = at[repeated(window ^ apart[words.text[at]])]
    steps = np.zeros(len(words.hash) + 6, np.int64)
    steps[at] += 1
    steps[at + 5] -= 1
    covered = np.cumsum(steps)[: len(words.hash)] > 0
    return [
        np.bincount(words.text, minlength=n),
        _per_text(_CHARACTER[data], offsets),
        _per_text(_SYMBOL[data], offsets),
        dup_lines,
        np.bincount(words.text[covered], minlength=n),
    ]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text")):
            counts = [pa.array(c.astype(np.int64)) for c in _measure(data, offsets)]
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "lang", "source"]).slice(lo, hi - lo).columns, *counts], ["doc_id", "lang", "source", *COUNTS])


def measure(docs: DataFrame) -> DataFrame:
    """Word, character, symbol, repeated-line and repeated-window counts of every row's text."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string")).mapInArrow(
        _measured, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    )


def limits(measured: DataFrame, reach: float = 6.0, least_rows: int = 100) -> DataFrame:
    """Lower and upper limit of every measure per language and source.

    A limit lies ``reach`` times the distance between median and quartile
    beyond the median.  A group with fewer than ``least_rows`` texts blends
    its limits with its language's, in proportion to its number of texts, and
    a language as small blends its own with the overall ones.
    """
    values = measured.where("n_words > 0").select("lang", "source", *(F.expr(e).cast("double").alias(m) for m, (e, _) in MEASURES.items()))
    groups = values.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    merged = lambda df: [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    languages = groups.groupBy("lang").agg(*merged(groups)).alias("l")
    overall = groups.agg(*merged(groups)).alias("o")
    joined = groups.alias("g").join(languages, F.col("g.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(overall))
    out = [F.col("g.lang").alias("lang"), F.col("g.source").alias("source")]
    for m, (_, least) in MEASURES.items():
        lower = upper = None
        for level in "olg":  # overall, language, group
            low, mid, high = (F.kll_sketch_get_quantile_double(f"{level}.{m}", F.lit(q)) for q in (0.25, 0.5, 0.75))
            own = mid - F.greatest((mid - low) * reach, F.lit(least)), mid + F.greatest((high - mid) * reach, F.lit(least))
            share = F.least(F.lit(1.0), F.col(f"{level}.n") / least_rows)
            lower, upper = own if lower is None else (share * x + (1 - share) * y for x, y in zip(own, (lower, upper), strict=True))
        out += [lower.alias(f"{m}_min"), upper.alias(f"{m}_max")]
    return joined.select(*out)


def judge(docs: DataFrame, reach: float = 6.0, least_rows: int = 100) -> DataFrame:
    """The counts of every row's text, ``base_failed`` and ``kept``.

    ``base_failed``: under 10 words, or over a fifth of the words in repeated
    windows.  ``kept``: none of that, and every measure within the limits of
    the text's language and source.  Null languages and sources form groups
    of their own.  A null text has no words and fails.
    """
    spark = docs.sparkSession
    measured = write_and_read(measure(docs), work_dir(spark, "quality"))
    salted = limits(measured, reach, least_rows).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = measured.withColumn("part", F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(SPREAD)).cast("int"))
    m, t = rows.alias("m"), salted.alias("t")
    same = (F.col("m.part") == F.col("t.part")) & F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source"))
    within = F.lit(True)
    for name, (value, _) in MEASURES.items():
        within = within & F.expr(value).between(F.col(f"{name}_min"), F.col(f"{name}_max"))
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return m.join(t, same, "left").select("doc_id", *COUNTS, failed.alias("base_failed"), F.coalesce(~failed & within, F.lit(False)).alias("kept"))
