"""Removes long byte sequences that already occur earlier in the corpus.

Every byte covered by a string of ``length`` bytes that also starts earlier
-- in a document with a smaller id, or further up in the same one -- goes.

No machine can sort the suffixes of the whole corpus, so strings first find
their likes.  Each string names an anchor, the 32-byte piece in it with the
smallest hash; equal strings name equal anchors, and neighbouring strings
mostly share one, so a document becomes a few anchors, each with the stretch
of text around it.  An anchor that occurs once is done.  Of equal stretches
only the first occurrence stays in question.  Different stretches around
one anchor share some strings but not all: their suffixes are sorted, and
the Burrows-Wheeler transform gives the common prefixes of neighbouring
suffixes.  They are derived in increasing order, each from shorter ones by
one step backward in the text, and the derivation stops at ``length``: what
has no value by then is a repeat.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.bpe import spread
from spokes.llm.hashing import hash_ranges, rolling_hashes, text_slices
from spokes.session import work_dir
from spokes.sources.writers import write_and_read

ANCHOR_BYTES = 32

#: Bytes whose suffixes one task sorts at a time.
SORTED_BYTES = 1 << 20

_STEP = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    out, reach = values, 1
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    n = len(values) - width + 1
    return np.minimum(out[:n], out[width - reach : width - reach + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """Text, first string's start, number of strings, anchor hash and stretch hash of every stretch."""
    parts, owner = [], np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for lo in range(0, len(data) - length + 1, _STEP):
        own = data[lo : lo + _STEP + length - 1]
        hashes = rolling_hashes(own, ANCHOR_BYTES)
        places = np.arange(len(hashes), dtype=np.uint64)
        least = _sliding_minimum((hashes & ~_PLACE) | places, length - ANCHOR_BYTES + 1) & _PLACE
        start = np.arange(len(least)) + lo
        text = owner[lo : lo + len(least)]
        inside = np.flatnonzero(start + length <= offsets[text + 1])
        least, start, text = least[inside], start[inside], text[inside]
        new = np.ones(len(start), bool)
        new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(start)))
        parts.append((text[first], start[first], count, hashes[least[first].astype(np.int64)], hash_ranges(data, start[first], start[first] + count + length - 1)))
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for lo, _, data, offsets in text_slices(batch.column("text")):
            text, start, count, anchor, stretch = anchors(data, offsets, length)
            columns = anchor.view(np.int64), stretch.view(np.int64), ids[lo + text], start - offsets[text], count
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "stretch", "doc_id", "start", "strings"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for batch in batches:
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist(), strict=True):
            data, rows = (text or "").encode(), {(w["anchor"], w["doc_id"], w["start"], w["strings"]) for w in wanted}
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([data[s : s + n + length - 1] for _, _, s, n in rows], pa.binary())], ["anchor", "doc_id", "start", "strings", "bytes"])


def _ranked(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by both numbers, then place, and the rank of every pair of numbers."""
    n = len(first)
    bits = np.uint64(max(n, 256).bit_length())
    if 3 * bits <= 64:  # one sort of plain numbers that hold all three
        packed = np.sort((first << (bits + bits)) | (second << bits) | np.arange(n, dtype=np.uint64))
        order, pairs = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64), packed >> bits
        differ = pairs[1:] != pairs[:-1]
    else:
        order = np.lexsort((second, first))
        differ = (first[order[1:]] != first[order[:-1]]) | (second[order[1:]] != second[order[:-1]])
    rank = np.empty(n, np.uint64)
    rank[order] = np.concatenate([[1], 1 + np.cumsum(differ)])
    return order, rank


def sorted_suffixes(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffix array of texts end to end, each closed by a 0; ``left``: symbols up to the text's 0.

    The closing symbols count as different, in their order.
    """
    width, none = 2, np.zeros(len(symbols), np.uint64)
    second = np.where(left > 0, np.append(symbols[1:], 0), 0)
    order, rank = _ranked(symbols.astype(np.uint64), second.astype(np.uint64))
    while width <= left.max():
        ahead = none.copy()
        ahead[:-width] = rank[width:]
        order, rank = _ranked(rank, np.where(left >= width, ahead, none))
        width *= 2
    return order


def new_strings(symbols: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares fewer than ``length`` symbols with the one sorted before it.

    Two neighbouring suffixes that follow the same symbol c in the transform
    stay neighbours with c in front, and share one symbol more than the
    least that is shared between them.
    """
    n = len(symbols)
    place = np.empty(n, np.int64)
    place[suffixes] = np.arange(n)
    before = np.where(suffixes > 0, symbols[suffixes - 1], 0)
    by_symbol = np.argsort(before, kind="stable")
    by_symbol = by_symbol[np.searchsorted(before[by_symbol], 1) :]  # a text's start has no step backward
    previous = np.full(len(by_symbol), -1)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    previous[1:][same] = by_symbol[:-1][same]
    target = place[suffixes[by_symbol] - 1]

    differs = symbols[suffixes] == 0  # they share nothing with the one before
    differs[target[previous < 0]] = True
    open_ = previous >= 0
    here, previous, target = (x[open_].astype(np.int32) for x in (by_symbol, previous, target))
    for shared in range(1, length):
        total = np.cumsum(differs, dtype=np.int32)
        found = total[here] > total[previous]
        differs[target[found]] = True
        if shared % 8 == 0:  # drop what is settled; until then it is found again, to no effect
            here, previous, target = here[~found], previous[~found], target[~found]
    return differs


def _compare(stretches: pa.Table, length: int) -> pa.Table:
    """Spans of the strings that occur in an earlier stretch of the same group."""
    rows = stretches.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
    ids, start = rows.column("doc_id").to_numpy(), rows.column("start").to_numpy()
    texts = rows.column("bytes").to_pylist()
    sizes = np.array([len(t) for t in texts])
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.uint16) + np.uint16(1)
    ends = np.cumsum(sizes + 1) - 1
    symbols[ends] = 0
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    suffixes = sorted_suffixes(symbols, ends[owner] - np.arange(len(symbols)))
    new = np.flatnonzero(new_strings(symbols, suffixes, length))
    earliest = np.repeat(np.minimum.reduceat(suffixes, new), np.diff(np.append(new, len(suffixes))))
    again = np.sort(suffixes[suffixes != earliest])
    own = owner[again]
    at = again - (ends - sizes)[own]
    begin = np.ones(len(again), bool)
    begin[1:] = (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(begin)
    last = np.append(first[1:], len(again)) - 1
    return pa.table({"doc_id": ids[own[first]], "from": start[own[first]] + at[first], "to": start[own[first]] + at[last] + length})


def repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id``, ``from`` and ``to`` (bytes, end exclusive) of repeats; spans may overlap."""
    spark = docs.sparkSession
    found = docs.mapInArrow(functools.partial(_stretches, length=length), "anchor long, stretch long, doc_id long, start long, strings long")
    anchor = Window.partitionBy("anchor")
    found = (
        found.withColumn("mixed", F.min("stretch").over(anchor) < F.max("stretch").over(anchor))
        .withColumn("again", F.rank().over(Window.partitionBy("anchor", "stretch").orderBy("doc_id", "start")) > 1)
        .where("mixed OR again")
    )
    found = write_and_read(found, work_dir(spark, "repeats"))
    whole = found.where("again").select("doc_id", F.col("start").alias("from"), (F.col("start") + F.col("strings") + length - 1).alias("to"))

    first = found.where("mixed AND NOT again")
    groups = 1 + (first.agg(F.sum(F.col("strings") + length)).first()[0] or 0) // SORTED_BYTES
    wanted = first.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "doc_id", "start", "strings")).alias("wanted"))
    cut = docs.join(wanted, "doc_id").select("text", "wanted").mapInArrow(functools.partial(_cut, length=length), "anchor long, doc_id long, start long, strings long, bytes binary")
    compare = functools.partial(_compare, length=length)
    partly = cut.distinct().groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInArrow(lambda rows: compare(rows), "doc_id long, from long, to long")
    return whole.union(partly)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            gone = np.zeros(len(data), bool)
            if spans.as_py():
                ends = np.array([(s["from"], s["to"]) for s in spans.as_py()]).clip(0, len(data))
                gone = np.cumsum(np.bincount(ends[:, 0], minlength=len(data) + 1) - np.bincount(ends[:, 1], minlength=len(data) + 1))[:-1] > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            runs.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            kept.append(data[~gone].tobytes())
        counts = [pa.array(c, pa.int64()) for c in (sizes, removed, runs)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Bytes, removed bytes, removed runs and the ``kept`` bytes of every row's text.

    Repeats are judged on the texts as they came in, so whole copies vanish
    and their first occurrence stays.  Kept bytes can begin or end inside a
    character.  Rows that share a ``doc_id`` must share their text; none of
    them is earlier than the others.  A null id comes before all others.
    """
    least = F.lit(-(2**63)).cast("long")
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), least).alias("doc_id"), F.col("text").cast("string"))
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    out = docs.join(spans, "doc_id", "left").mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", least))


def digest(cleaned: DataFrame) -> DataFrame:
    """The counts and a SHA-256 of the kept bytes."""
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
