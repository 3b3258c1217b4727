"""Exact near-duplicate join: all documents whose 5-word shingles overlap by 75 % or more.

If two sets overlap that far and both are sorted by one common order, their
first quarters share an element.  So only those prefixes are compared, rare
shingles first -- a count sketch over the whole corpus gives the order -- and
documents with the same prefix and set size travel as one group.  Groups
that share a prefix shingle are expanded into their distinct texts, whose
whole sets are then compared.  Pairs whose 256-bit signatures differ too much
to overlap enough are never formed; that rule misses no pair.

The result is the connected components, and a pair that is already
connected needs no comparison.  In each bucket of more than two texts all are
first compared with a single leader; only what that leaves unconnected is
compared pair by pair, over all buckets.  Thousands of near copies thus cost
thousands of comparisons, not millions, and no link between different
components is missed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.arrow import tidy
from spokes.llm.components import connected
from spokes.llm.hashing import Words, mix, shingles, text_slices, words_of
from spokes.session import work_dir
from spokes.sources.writers import write_and_read

#: Counters of the sketch that orders shingles by frequency, and the pieces it travels in.
SLOTS, PIECES = 1 << 20, 64

#: A set's signature: 256 bits, each flipped by every shingle that hashes to it.  Two signatures
#: differ in no more bits than the sets differ in shingles, so far ones tell sets apart unread.
SIGNATURE = [f"bits{k}" for k in range(4)]

#: What the first pass over the texts returns: a row per text, and the pieces of each task's sketch.
DESCRIPTION = {"doc_id": "long", "n_shingles": "long", "class": "long", "piece": "int", "counts": "binary"} | dict.fromkeys(SIGNATURE, "long")

#: Bytes of text worked on at once.
SLICE_BYTES = 1 << 18

#: Size of the filter that keeps unwanted texts out of a shuffle.
FILTER_BYTES = 1 << 20


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle) of every text's distinct shingles, sorted.  A shorter text is one shingle."""
    words = words_of(data, offsets, fold=True)
    first, values = shingles(words, size)
    counts = np.bincount(words.text, minlength=len(offsets) - 1)
    short = (counts < size)[words.text]
    whole = Words(*(x[short] for x in words))
    texts, begin = np.unique(whole.text, return_index=True)
    joined = np.zeros(len(texts), np.uint64)
    for k in range(size - 1):  # the k-th word of every short text that has one
        has = counts[texts] > k
        joined[has] = mix(joined[has] + whole.hash[begin[has] + k] + np.uint64(k + 1))
    text, value = np.concatenate([words.text[first], texts]), np.concatenate([values, joined])
    order = np.argsort(value)
    order = order[np.argsort(text[order].astype(np.int16), kind="stable")]
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def _set_hashes(text: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Set size and a hash of the whole set per text."""
    size = np.bincount(text, minlength=n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    ends = np.cumsum(size)
    return size, mix(total[ends] - total[ends - size] + size.astype(np.uint64)).view(np.int64)


def _signatures(text: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """A row of ``SIGNATURE`` words per text."""
    width = 64 * len(SIGNATURE)
    place = text * width + (values >> np.uint64(40)).astype(np.int64) % width
    odd = np.bincount(place, minlength=n * width).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.int64).reshape(n, len(SIGNATURE))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set size, hash and signature; at the end, this task's shingle counts."""
    sketch = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            text, values = shingle_sets(data, offsets)
            sketch += np.bincount(values & np.uint64(SLOTS - 1), minlength=SLOTS)
            size, key = _set_hashes(text, values, hi - lo)
            none = pa.nulls(hi - lo, pa.int32()), pa.nulls(hi - lo, pa.binary())
            signature = map(pa.array, np.ascontiguousarray(_signatures(text, values, hi - lo).T))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(lo, hi - lo), pa.array(size), pa.array(key, mask=size == 0), *none, *signature], list(DESCRIPTION))
    if sketch.any():
        pieces = [_pack(p) for p in np.split(sketch, PIECES)]
        none = pa.nulls(PIECES, pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(range(PIECES), pa.int32()), pa.array(pieces, pa.binary()), *[none] * len(SIGNATURE)], list(DESCRIPTION))


def _pack(counts: np.ndarray) -> bytes:
    planes = np.minimum(counts, 2**32 - 1).astype(np.uint32).view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def _unpack(counts: bytes) -> np.ndarray:
    size = SLOTS // PIECES
    planes = np.frombuffer(pa.decompress(counts, decompressed_size=4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, size).T).view(np.uint32).ravel().astype(np.int64)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column("piece").to_pylist(), batch.column("counts"), strict=True):
            total[piece] = total.get(piece, 0) + _unpack(counts.as_py())
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([_pack(c) for c in total.values()], pa.binary())], ["piece", "counts"])


def _frequencies(described: DataFrame) -> np.ndarray:
    """The sketch of all tasks: a fixed number of counters, however many texts there are."""
    parts = described.where("piece IS NOT NULL").select("piece", "counts")
    some = parts.repartition(F.pmod(F.xxhash64("counts"), F.lit(64)), "piece").mapInArrow(tidy(_add_counts), "piece int, counts binary")
    rows = some.repartition("piece").mapInArrow(tidy(_add_counts), "piece int, counts binary").collect()
    return np.concatenate([_unpack(r.counts) for r in sorted(rows)]) if rows else np.zeros(SLOTS, np.int64)


def _prefixes(batches: Iterator[pa.RecordBatch], frequency, percent: int) -> Iterator[pa.RecordBatch]:
    """Per group of equal prefix and size: (prefix shingle, group, minus the number of
    shingles before it), and (group, class, set size) of the sets in it."""
    rank = np.minimum(frequency.value, 2**24 - 1).astype(np.uint64)
    seen: set[int] = set()
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
            text, values = shingle_sets(data, offsets)
            size, key = _set_hashes(text, values, hi - lo)
            order = np.argsort((rank[values & np.uint64(SLOTS - 1)] << np.uint64(40)) | (values >> np.uint64(24)))
            order = order[np.argsort(text[order].astype(np.int16), kind="stable")]
            values = values[order]  # texts are in order already
            place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
            # with fewer than this many shingles outside, the prefix can't miss a set that overlaps enough
            head = place < (size - (percent * size + 99) // 100 + 1)[text]
            text, values = text[head], values[head]
            _, prefix = _set_hashes(text, values, hi - lo)
            group = mix(prefix.view(np.uint64) + size.astype(np.uint64)).view(np.int64)
            new_set = [s > 0 and k not in seen and not seen.add(k) for k, s in zip(key.tolist(), size.tolist(), strict=True)]
            new_group = np.array([n and g not in seen and not seen.add(g) for n, g in zip(new_set, group.tolist(), strict=True)], bool)
            sets, rows = np.flatnonzero(new_set), np.flatnonzero(new_group[text])
            prefix_of, ahead = text[rows], -place[head][rows]
            columns = np.concatenate([values[rows].view(np.int64), group[sets]]), np.concatenate([group[prefix_of], key[sets]]), np.concatenate([ahead, size[sets]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "value", "n"])


def _compared(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs whose two texts' whole sets overlap enough."""
    for batch in (whole.slice(lo, 200) for whole in batches for lo in range(0, whole.num_rows, 200)):
        sides = []
        for column in (batch.column("a_text"), batch.column("b_text")):
            parts = [(lo, *shingle_sets(data, offsets)) for lo, _, data, offsets in text_slices(column, SLICE_BYTES)]
            sides.append((np.concatenate([t + lo for lo, t, _ in parts]), np.concatenate([v for _, _, v in parts])))
        apart = mix(np.arange(1, batch.num_rows + 1, dtype=np.uint64))  # keeps the shingles of different pairs apart
        (one, x), (two, y) = sides
        both = np.concatenate([one, two])
        order = np.argsort(keys := mix(np.concatenate([x, y])) ^ apart[both])
        twice = order[1:][keys[order[1:]] == keys[order[:-1]]]
        shared = np.bincount(both[twice], minlength=batch.num_rows)
        total = np.bincount(both, minlength=batch.num_rows) - shared
        yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * total))


def _marked(batches: Iterator[pa.RecordBatch], bits) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = mix(batch.column("doc_id").fill_null(0).to_numpy().astype(np.uint64)) & np.uint64(8 * FILTER_BYTES - 1)
        found = bits.value[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1
        yield batch.filter(pa.array(found.astype(bool)))


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(8 * FILTER_BYTES, bool)
    for batch in batches:
        bits[(mix(batch.column("doc_id").to_numpy().astype(np.uint64)) & np.uint64(8 * FILTER_BYTES - 1)).astype(np.int64)] = True
    used = np.packbits(bits, bitorder="little").view(np.int64)
    at = np.flatnonzero(used)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(used[at])], ["at", "bits"])


def _texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``class`` and ``text`` of the ``chosen`` documents; most others are dropped before the shuffle."""
    rows = chosen.select("doc_id").mapInArrow(tidy(_marks), "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BYTES // 8, np.int64)
    bits[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(bits.view(np.uint8))
    return docs.mapInArrow(tidy(functools.partial(_marked, bits=shared)), "doc_id long, text string").join(chosen, "doc_id").select("class", "text").dropDuplicates(["class"])


def _likely(shared: DataFrame, percent: int) -> DataFrame:
    """Pairs that share enough of their prefixes to overlap enough as a whole.

    ``shared`` has a row for every prefix shingle of a pair.  Of two prefixes,
    the one that ends first in the common order has all its shared shingles
    in the other, so the rest of its set bounds what else the two can share.
    """
    rest = lambda n: F.floor((percent * F.col(n) + 99) / 100) - 1
    counted = shared.groupBy("a", "b").agg(F.sum("shingles").alias("shingles"), F.max("a_n").alias("a_n"), F.max("b_n").alias("b_n"))
    most = F.col("shingles") + F.greatest(rest("a_n"), rest("b_n"))
    return counted.where((100 + percent) * most >= percent * (F.col("a_n") + F.col("b_n"))).select("a", "b")


def _entries(docs: DataFrame, frequency: np.ndarray, signatures: DataFrame, percent: int, store) -> DataFrame:
    """``bucket``, ``class``, ``n``, ``place``, ``shingles`` and signature: the distinct sets that share a prefix shingle or a whole prefix.

    ``place`` is the number of shingles before the shared one; ``shingles``
    says how many a bucket stands for: 1, or the set's size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequency)
    rows = docs.mapInArrow(tidy(functools.partial(_prefixes, frequency=shared, percent=percent)), "bucket long, value long, n int")
    # one shuffle serves both: groups meet by prefix shingle, sets by group
    bucket = Window.partitionBy("bucket", F.col("n") > 0)
    met = store(rows.withColumn("several", F.min("value").over(bucket) < F.max("value").over(bucket)).where("several OR n > 0"))
    members = met.where("n > 0").select(F.col("bucket").alias("group"), F.col("value").alias("class"), "n", "several").distinct().join(signatures, "class")
    by_shingle = met.where("n <= 0").select("bucket", F.col("value").alias("group"), (-F.col("n")).alias("place")).distinct().join(members, "group").select("bucket", "class", "n", "place", F.lit(1).alias("shingles"), *SIGNATURE)
    return store(by_shingle.union(members.where("several").select("group", "class", "n", F.lit(0), "n", *SIGNATURE)))


def _crowded(entries: DataFrame) -> DataFrame:
    """The entries of buckets with more than two sets; where only two meet, a leader spares no comparison."""
    crowds = entries.groupBy("bucket").agg(F.count("*").alias("sets")).where("sets > 2")
    return entries.join(crowds, "bucket", "left_semi").select(*entries.columns)


def link(docs: DataFrame, percent: int = 75) -> tuple[DataFrame, DataFrame]:
    """(every row's ``doc_id``, ``n_shingles`` and ``class``; links ``a``, ``b`` between classes).

    A class holds the documents with one and the same set of shingles.  The
    links connect exactly the classes that all pairs over the threshold
    connect; of pairs inside a component, some are left out.
    """
    spark = docs.sparkSession
    store = lambda df: write_and_read(df, work_dir(spark, "near_duplicates"))
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = store(docs.mapInArrow(tidy(_describe), ", ".join(f"{c} {kind}" for c, kind in DESCRIPTION.items())))
    texts = described.where("piece IS NULL").select("doc_id", "n_shingles", "class")
    signatures = described.where("class IS NOT NULL").select("class", *SIGNATURE).distinct()
    entries = _entries(docs, _frequencies(described), signatures, percent, store)
    first = store(texts.where("doc_id IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("doc_id")))

    # sets whose first shared shingle this is share none before it, on either side
    near = F.expr(f"{100 + percent} * least(a.n - a.place, b.n - b.place) >= {percent} * (a.n + b.n)")
    differing = " + ".join(f"bit_count(a.{c} ^ b.{c})" for c in SIGNATURE)
    near &= F.expr(f"{100 + percent} * ({differing}) <= {100 - percent} * (a.n + b.n)")
    # an empty frame from a Python list would start a second set of Python workers, which stay in memory
    links, turn, before = spark.range(0).selectExpr("id AS a", "id AS b"), 0, float("inf")
    if entries.isEmpty():
        return texts, links
    known = links.selectExpr("a AS class", "b AS component")
    with_component = lambda rows: store(rows.join(known, "class", "left").select(*entries.columns, F.coalesce("component", "class").alias("component")))
    crowded = store(_crowded(entries))
    state = crowded.withColumn("component", F.col("class"))
    while True:
        per_bucket = state.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("connected"))
        left = per_bucket.agg(F.sum((F.col("all") * F.col("all") - F.col("connected")) / 2)).first()[0]
        # leaders pay as long as each turn connects a quarter of what was left
        last = not left or left > 0.75 * before
        if last:  # leaders may miss links that smaller buckets show; this turn misses none
            state = with_component(entries)
        a, b = state.alias("a"), state.alias("b")
        if last:
            met = a.join(b, F.expr("a.bucket = b.bucket AND a.component < b.component") & near)
        else:  # another leader each turn: the smallest class once its bits are flipped
            flip = F.lit((0x5DEECE66D * turn * 0x9E3779B9) & (2**62 - 1))
            leader = state.groupBy("bucket").agg(F.min(F.col("class").bitwiseXOR(flip)).bitwiseXOR(flip).alias("class"))
            met = store(state.join(leader, ["bucket", "class"])).alias("a").join(b, F.expr("a.bucket = b.bucket AND a.component <> b.component") & near)
        pairs = met.select(F.col("a.class").alias("one"), F.col("b.class").alias("two")).distinct()
        met = pairs.join(a, F.expr("one = a.class")).join(b, F.expr("two = b.class AND a.bucket = b.bucket"))
        likely = store(_likely(met.selectExpr("a.class AS a", "b.class AS b", "a.n AS a_n", "b.n AS b_n", "a.shingles AS shingles"), percent))
        wanted = likely.select(F.col("a").alias("class")).union(likely.select("b")).distinct()
        whole = store(_texts(docs, first.join(wanted, "class")))
        one, two = (whole.select(F.col("class").alias(c), F.col("text").alias(f"{c}_text")) for c in "ab")
        found = likely.join(one, "a").join(two, "b").mapInArrow(tidy(functools.partial(_compared, percent=percent)), "a long, b long")
        links = store(links.union(found))
        if last:
            return texts, links
        known = connected(links).withColumnRenamed("node", "class")
        state = with_component(crowded)
        turn, before = turn + 1, left


def components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.  Words are compared without regard to the case
    of A-Z; a text of one to four words is one shingle.  Texts without words,
    null ones included, are linked with nothing.  A null ``doc_id`` has a
    component only through documents with an id.  Sets are told apart by
    64-bit hashes.
    """
    spark = docs.sparkSession
    texts, links = link(docs, percent)
    known = connected(links).withColumnRenamed("node", "class")
    first = texts.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("first")).join(known, "class", "left").withColumn("component", F.coalesce("component", "class"))
    first = write_and_read(first, work_dir(spark, "near_duplicates"))
    smallest = first.groupBy("component").agg(F.min("first").alias("component_id"))
    by_class = write_and_read(first.join(smallest, "component").select("class", "component_id"), work_dir(spark, "near_duplicates"))
    return texts.join(by_class, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
