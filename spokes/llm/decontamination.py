"""Finds passages of benchmark items in documents, slightly changed ones included.

Every window of a document as long as an item gets a 64-bit SimHash of its
words.  Running sums over the words give the fingerprints of all windows of
one length with a few additions each.  Items are indexed by four 16-bit
blocks of their fingerprints, each under all values one bit away: if two
fingerprints differ in at most seven bits, some block differs in at most
one, so the index finds every window within that radius.

A few changed words can move the fingerprint of a long window further than
that.  So runs of five words are looked up along each item as well: so many
of its shingles that a passage without any of them can't be similar enough.
Around each find, the run of words most similar to the item is taken: the
shared share of 5-word shingles.  It is taken twice, with all shingles alike and
with those that several items of the benchmark use weighing less, and the
higher share counts: what items have in common neither hides a copy of it
nor the part that is an item's own.

Documents are read once and never shuffled; items travel to the tasks in
groups of bounded size.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import schema_with, tidy
from spokes.llm.bpe import spread
from spokes.llm.hashing import Words, shingles, text_slices, words_of

#: Bits in which a window's fingerprint may differ from an item's.
RADIUS = 7

#: Window lengths in words.  An item uses the longest that fits it, at its start and at its end.
WINDOWS = [5, 6, 7, 8, 10, 12, 15, 18, 22, 27, 33, 41, 51, 63, 78, 97, 120]

#: Bytes of text searched at once.  Beside the benchmark, a search holds some thirty times as much.
SLICE_BYTES = 1 << 18

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_KIND = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]))


def fingerprints(word_hashes: np.ndarray, length: int, sums: list[np.ndarray] | None = None) -> np.ndarray:
    """SimHash of every run of ``length`` (up to 127) words.

    Eight numbers hold eight one-byte counters each, one per bit of the hash.
    """
    sums = sums or running_sums(word_hashes)
    n = len(word_hashes) - length + 1
    out = np.zeros(max(0, n), np.uint64)
    if n > 0:
        lift = _ONES * np.uint64(127 - length // 2)  # a counter over half the length reaches the high bit
        for k, total in enumerate(sums):
            out |= ((total[length:] - total[:n] + lift) & _HIGH) >> np.uint64(k)
    return out


def running_sums(word_hashes: np.ndarray) -> list[np.ndarray]:
    sums = np.zeros((8, len(word_hashes) + 1), np.uint64)
    for k in range(8):
        np.cumsum((word_hashes >> np.uint64(k)) & _ONES, out=sums[k, 1:])
    return list(sums)


class Passage(NamedTuple):
    """An item, or a part of one too long for a window."""

    item_id: int
    length: int  # in shingles, repeated ones included
    shingles: np.ndarray  # distinct and in order


class Index(NamedTuple):
    """Fingerprints of one window length: block value -> numbers of the fingerprints near it."""

    length: int
    prints: np.ndarray
    passage: np.ndarray
    bounds: np.ndarray  # per block and value
    members: np.ndarray


class Weights(NamedTuple):
    """Shingles that several items use, in order, and what each weighs; all others weigh 1."""

    shingles: np.ndarray
    weight: np.ndarray

    def of(self, values: np.ndarray) -> np.ndarray:
        at, known = _find(self.shingles, values)
        out = np.ones(len(values))
        out[known] = self.weight[at[known]]
        return out


class Benchmark(NamedTuple):
    passages: list[Passage]
    indexes: list[Index]
    probes: np.ndarray  # shingles looked up in texts, in order
    owner: np.ndarray  # passage of each
    weights: Weights
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # items of fewer words than a shingle: number of words -> hashes in order, item ids


def _find(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is first in ``ordered``, and whether it is there at all."""
    at = np.searchsorted(ordered, values)
    known = at < len(ordered)
    known[known] = ordered[at[known]] == values[known]
    return at, known


def probes_of(shingles: np.ndarray, weights: Weights, least: float) -> np.ndarray:
    """The heaviest shingles, so many that the others weigh less than ``least`` of all."""
    n = len(shingles) - math.ceil(least * len(shingles) - 1e-9) + 1
    return shingles[np.argsort(-weights.of(shingles), kind="stable")[:n]]


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of every text."""
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column("text")):
            words = words_of(data, offsets, fold=True)
            position, values = shingles(words)
            own = np.unique(np.stack([words.text[position].astype(np.uint64), values], axis=1), axis=0)[:, 1]
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int64))], ["shingle"])


def shared_weights(items: DataFrame) -> Weights:
    """A shingle that n of all ``items`` use weighs 1 / n."""
    table = items.select("text").mapInArrow(tidy(_item_shingles), "shingle long").groupBy("shingle").count().where("count > 1").toArrow()
    found = table.column("shingle").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(found)
    return Weights(found[order], 1 / table.column("count").to_numpy()[order])


def index_items(items: list[tuple[int, str]], weights: Weights, least: float) -> Benchmark:
    passages, prints, short = [], {}, {}
    for item_id, text in items:
        data = np.frombuffer((text or "").encode(), np.uint8)
        words = words_of(data, np.array([0, len(data)]), fold=True)
        n = len(words.hash)
        if 0 < n < WINDOWS[0]:
            short.setdefault(n, []).append((int(shingles(words, n)[1][0]), item_id))
        parts = math.ceil(n / WINDOWS[-1])
        for k in range(parts if n >= WINDOWS[0] else 0):
            lo, hi = n * k // parts, n * (k + 1) // parts
            own = Words(*(x[lo:hi] for x in words))
            length = max(w for w in WINDOWS if w <= hi - lo)
            found = fingerprints(own.hash, length)
            for lead in {0, hi - lo - length}:
                prints.setdefault(length, []).append((int(found[lead]), len(passages)))
            passages.append(Passage(item_id, hi - lo - 4, np.unique(shingles(own)[1])))
        if parts > 1:
            passages.append(Passage(item_id, n - 4, np.unique(shingles(words)[1])))
    near = np.array([0, *(1 << k for k in range(16))], np.uint64)
    indexes = []
    for length, found in sorted(prints.items()):
        value, passage = (np.array(x, kind) for x, kind in zip(zip(*found, strict=True), (np.uint64, np.int64), strict=True))
        keys = np.concatenate([(((value >> np.uint64(16 * b)) & np.uint64(0xFFFF))[:, None] ^ near).ravel() + np.uint64(b << 16) for b in range(4)]).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        members = np.tile(np.repeat(np.arange(len(value), dtype=np.int32), len(near)), 4)[order]
        bounds = np.searchsorted(keys[order], np.arange((4 << 16) + 1)).astype(np.int32)
        indexes.append(Index(length, value, passage, bounds, members))
    probes = [probes_of(p.shingles, weights, least) for p in passages]
    owner = np.repeat(np.arange(len(passages)), [len(x) for x in probes])
    probes = np.concatenate([np.zeros(0, np.uint64), *probes])
    order = np.argsort(probes, kind="stable")
    whole = {n: (np.array([h for h, _ in sorted(x)], np.uint64), np.array([k for _, k in sorted(x)], np.int64)) for n, x in short.items()}
    return Benchmark(passages, indexes, probes[order], owner[order], weights, whole)


def most_similar(values: np.ndarray, item: Passage, weights: Weights, least: float) -> tuple[float, int]:
    """The highest similarity to ``item`` of any run of the shingles ``values``, and where that run starts.

    Similarity is the share of the distinct shingles that both have, by
    number or by weight, whichever is higher.  A run is at most ``1 / least``
    times as long as the item.  If none reaches ``least``, the result is
    below it.
    """
    inside, longest = _find(item.shingles, values)[1], int(item.length / least + 1e-9)
    order = np.argsort(values, kind="stable")
    again = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    before = np.full(len(values), -1)  # where the same shingle was last
    before[order[again + 1]] = order[again]
    end = np.minimum(np.arange(len(values)) + longest, len(values))
    best = (0.0, 0)
    for weight, whole in (np.ones(len(values)), len(item.shingles)), (weights.of(values), weights.of(item.shingles).sum()):
        shared = weight * inside
        total = np.concatenate([[0.0], np.cumsum(shared)])
        for start in np.flatnonzero(inside & (total[end] - total[:-1] >= least * whole - 1e-9)).tolist():
            run = slice(start, start + longest)
            new = before[run] < start
            score = np.cumsum(shared[run] * new) / (whole + np.cumsum((weight[run] - shared[run]) * new))
            best = max(best, (round(float(score.max()), 12), -start))
    return best[0], -best[1]


def _candidates(words: Words, position: np.ndarray, values: np.ndarray, benchmark: Benchmark) -> np.ndarray:
    """(text, passage, first find, last find) for every text with a find of a passage; finds are numbers of shingles."""
    at, known = _find(benchmark.probes, values)
    hit = np.flatnonzero(known)
    count = np.searchsorted(benchmark.probes, values[hit], "right") - at[hit]
    out = [np.stack([np.repeat(hit, count), benchmark.owner[spread(at[hit], count)]])]
    sums = running_sums(words.hash)
    for index in benchmark.indexes:
        prints = fingerprints(words.hash, index.length, sums)
        for b in range(4):
            key = ((prints >> np.uint64(16 * b)) & np.uint64(0xFFFF)).astype(np.int64) + (b << 16)
            start = index.bounds[key]
            count = index.bounds[key + 1] - start
            hit = np.flatnonzero(count)
            at = np.repeat(hit, count[hit])
            member = index.members[spread(start[hit], count[hit])]
            close = np.bitwise_count(prints[at] ^ index.prints[member]) <= RADIUS
            close &= words.text[at] == words.text[at + index.length - 1]
            out.append(np.stack([np.searchsorted(position, at[close]), index.passage[member[close]]]))
    find, passage = np.concatenate(out, axis=1)
    text = words.text[position[find]]
    order = np.lexsort((find, passage, text))
    find, passage, text = find[order], passage[order], text[order]
    new = np.ones(len(find) + 1, bool)
    new[1:-1] = (text[1:] != text[:-1]) | (passage[1:] != passage[:-1])
    first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    return np.stack([text[first], passage[first], find[first], find[last]], axis=1)


def _whole_items(words: Words, benchmark: Benchmark) -> Iterator[tuple[int, int, int]]:
    """(text, item, first word) for every text that holds all of an item too short for a shingle."""
    for n, (hashes, items) in benchmark.short.items():
        first, values = shingles(words, n)
        at, known = _find(hashes, values)
        hit = np.flatnonzero(known)
        count = np.searchsorted(hashes, values[hit], "right") - at[hit]
        word = np.repeat(first[hit], count)
        found = np.stack([words.text[word], items[spread(at[hit], count)]])
        found, earliest = np.unique(found, axis=1, return_index=True)
        yield from zip(*found.tolist(), word[earliest].tolist(), strict=True)


def _leaks(data: np.ndarray, offsets: np.ndarray, benchmark: Benchmark, least: float) -> dict[int, dict[int, tuple[float, int]]]:
    """Per text and item: the highest similarity, if it reaches ``least``, and the word where that passage starts."""
    words = words_of(data, offsets, fold=True)
    first_word = np.searchsorted(words.text, np.arange(len(offsets)))
    position, values = shingles(words)
    bounds = np.searchsorted(position, first_word)
    found: dict[int, dict[int, tuple[float, int]]] = {}
    for text, passage, first, last in _candidates(words, position, values, benchmark).tolist():
        item = benchmark.passages[passage]
        reach = int(item.length / least) + 1
        lo, hi = max(first - reach, int(bounds[text])), min(last + reach, int(bounds[text + 1]))
        score, start = most_similar(values[lo:hi], item, benchmark.weights, least)
        if score >= max(least, found.get(text, {}).get(item.item_id, (0.0,))[0] + 1e-9):
            found.setdefault(text, {})[item.item_id] = (score, int(position[lo + start] - first_word[text]))
    for text, item_id, word in _whole_items(words, benchmark):
        if found.get(text, {}).get(item_id, (0.0,))[0] < 1:
            found.setdefault(text, {})[item_id] = (1.0, int(word - first_word[text]))
    return found


def _mark(batches: Iterator[pa.RecordBatch], benchmark, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaks = batch.column("leaks").to_pylist()
        for lo, _, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            for text, items in _leaks(data, offsets, benchmark.value, least).items():
                leaks[lo + text] = (leaks[lo + text] or []) + [{"item_id": k, "similarity": s, "first_word": at} for k, (s, at) in sorted(items.items())]
        columns = [pa.array(leaks, _KIND) if name == "leaks" else c for name, c in zip(batch.schema.names, batch.columns, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def mark_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.75, items_at_once: int = 20_000) -> DataFrame:
    """``docs`` with ``leaks``: items found in the text, how similar and at which word.

    ``benchmark`` has ``item_id`` and ``text``.  Items of under five words
    are found where a text holds all of their words in a row; longer ones
    than a window are searched part by part.  Items without a word, or
    without an id to report, are left out.  A text without a leak, a null one included, has
    an empty array.  A larger benchmark is searched in groups of about
    ``items_at_once`` items, one pass over the documents each.
    """
    kind = "array<struct<item_id: bigint, similarity: double, first_word: bigint>>"
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    groups = math.ceil(items.count() / items_at_once)
    weights = shared_weights(items)
    marked = docs.drop("leaks").withColumn("leaks", F.array().cast(kind))
    for k in range(groups):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == k).collect()
        shared = docs.sparkSession.sparkContext.broadcast(index_items([tuple(r) for r in sorted(own)], weights, least))
        marked = marked.mapInArrow(tidy(functools.partial(_mark, benchmark=shared, least=least)), schema_with(docs.drop("leaks"), f"leaks {kind}"))
    return marked
