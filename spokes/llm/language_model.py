"""Stupid-backoff scores of every document under the corpus's own n-gram counts.

The score of a word is the share of its context's occurrences that the word
follows; if the corpus doesn't hold the n-gram, a shorter context is tried
at a discount.  Count tables of all orders are partitioned by the n-gram's
hash.  Each block of texts sends every partition its distinct n-grams as one
packed, sorted list, the partition adds up the lists of all blocks and
answers with the counts, and the block joins them to the n-grams of its
texts and sums per document.

A text is scored by the rest of the corpus: its own occurrences are taken off
every count, or else each of its n-grams would be known.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import give_back_memory, tidy
from spokes.llm.hashing import Words, mix, shingles, text_slices, words_of
from spokes.session import work_dir
from spokes.sources.writers import write_and_read

#: Bytes of text per block.  A larger block sends fewer n-grams twice and needs more memory.
BLOCK_BYTES = 8 << 20


def pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit numbers, best if most are small."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + (pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(numbers) else b"")


def unpack(packed: bytes) -> np.ndarray:
    n = int.from_bytes(packed[:8], "little")
    if not n:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(pa.decompress(packed[8:], decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _words(texts: pa.Array) -> Words:
    parts = []
    for lo, _, data, offsets in text_slices(texts):
        w = words_of(data, offsets)
        parts.append((w.text + lo, w.hash))
    text, value = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return Words(text, text, text, value)


def _grams(words: Words, order: int) -> tuple[np.ndarray, np.ndarray]:
    """(last word, key) of every n-gram of one order."""
    if order == 1:
        return np.arange(len(words.hash)), mix(words.hash)
    first, keys = shingles(words, order)
    return first + order - 1, mix(keys + np.uint64(order))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``doc_id`` and ``text`` gathered into one row per block."""
    held: list[pa.RecordBatch] = []
    size = 0

    def block() -> pa.RecordBatch:
        ids, texts = (pa.concat_arrays([b.column(k) for b in held]) for k in (0, 1))
        with pa.BufferOutputStream() as out:
            options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
            with pa.ipc.new_stream(out, pa.schema([("id", pa.int64()), ("text", pa.string())]), options=options) as stream:
                stream.write_batch(pa.RecordBatch.from_arrays([ids, texts], ["id", "text"]))
            packed = out.getvalue().to_pybytes()
        return pa.RecordBatch.from_pydict({"block": pa.array([_key(texts)], pa.int64()), "rows": pa.array([packed], pa.binary())})

    for batch in batches:
        for lo, hi, data, _ in text_slices(batch.column(1), BLOCK_BYTES, 1 << 30):
            if held and size + len(data) > BLOCK_BYTES:
                yield block()
                held, size = [], 0
            part = batch.slice(lo, hi - lo)
            held.append(pa.RecordBatch.from_arrays([part.column(0), part.column(1).fill_null("")], ["id", "text"]))
            size += len(data)
    if held:
        yield block()


def _opened(packed: bytes) -> tuple[pa.Array, pa.Array]:
    """Ids and texts of a block."""
    with pa.ipc.open_stream(packed) as stream:
        return tuple(stream.read_next_batch().columns)


def _ask(batches: Iterator[pa.RecordBatch], order: int, shards: int) -> Iterator[pa.RecordBatch]:
    """A block's distinct n-grams and their occurrences in it, by the partition that counts them."""
    edges = (np.arange(1, shards, dtype=np.uint64)) * np.uint64(2**64 // shards)
    for batch in batches:
        for row in range(batch.num_rows):
            words = _words(_opened(batch.column("rows")[row].as_py())[1])
            for n in range(1, order + 1):
                keys, counts = np.unique(_grams(words, n)[1], return_counts=True)
                cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
                packed = [(pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b].astype(np.uint64))) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "block": pa.array([batch.column("block")[row].as_py()] * shards, pa.int64()),
                        "part": pa.array([(n - 1) * shards + s for s in range(shards)], pa.int32()),
                        "keys": pa.array([k for k, _ in packed], pa.binary()),
                        "counts": pa.array([c for _, c in packed], pa.binary()),
                    }
                )


def _answer(asked: pa.Table) -> pa.Table:
    """Corpus counts for every block's list of one partition, in the list's order."""
    lists = [np.cumsum(unpack(k), dtype=np.uint64) for k in asked.column("keys").to_pylist()]
    table, place = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.bincount(place, np.concatenate([unpack(c) for c in asked.column("counts").to_pylist()]).astype(float), len(table)).astype(np.uint64)
    ends = np.cumsum([len(x) for x in lists])
    packed = [pack(total[place[b - len(x) : b]]) for x, b in zip(lists, ends, strict=True)]
    del lists, table, place, total
    give_back_memory()
    return pa.table({"block": asked.column("block"), "part": asked.column("part"), "counts": pa.array(packed, pa.binary())})


def _score(blocks: pa.Table, answers: pa.Table, order: int, discount: float) -> pa.Table:
    """Per document: words, summed log scores without the corpus size, and words scored on their own."""
    replies: dict[int, bytes] = dict(zip(answers.column("part").to_pylist(), answers.column("counts").to_pylist(), strict=True))
    shards, out = len(replies) // order, []
    for packed in blocks.column("rows").to_pylist():
        ids, texts = _opened(packed)
        words, n_texts = _words(texts), len(ids)
        size = len(words.hash)
        begin = np.searchsorted(words.text, words.text)
        longest = np.minimum(np.arange(size) - begin + 1, order)  # words with less text before them have shorter contexts
        score, alone, shorter = np.zeros(size), np.ones(size), np.zeros(size)
        for n in range(1, order + 1):
            last, keys = _grams(words, n)
            counts = np.zeros(size)
            distinct, place = np.unique(keys, return_inverse=True)
            _, own, occurrences = np.unique(words.text[last] * max(1, len(distinct)) + place, return_inverse=True, return_counts=True)
            known = np.concatenate([unpack(replies[(n - 1) * shards + s]) for s in range(shards)]) if size else np.zeros(0)
            counts[last] = known[place] - occurrences[own]
            if n == 1:
                score = np.where(counts > 0, np.log(np.maximum(counts, 1)), np.log(discount)) + np.log(discount) * (longest - 1)
            else:
                seen = np.flatnonzero(counts > 0)
                score[seen] = np.log(counts[seen] / shorter[seen - 1]) + np.log(discount) * (longest[seen] - n)
                alone[seen] = 0
            shorter = counts
        total = [np.bincount(words.text, w, n_texts) for w in (np.ones(size), score, alone)]
        out.append(pa.table({"doc_id": ids, "n_words": total[0].astype(np.int64), "partial": total[1], "alone": total[2]}))
    give_back_memory()
    return pa.concat_tables(out)


def _key(texts: pa.Array) -> int:
    """A number for a block, from its content."""
    total = np.zeros(1, np.uint64)
    for _, _, data, offsets in text_slices(texts):
        w = words_of(data, offsets).hash
        total = mix(total + np.bitwise_xor.reduce(mix(w + np.arange(len(w), dtype=np.uint64))) + np.uint64(len(data)))
    return int(total.view(np.int64)[0])


def score(docs: DataFrame, order: int = 3, discount: float = 0.4) -> DataFrame:
    """``n_words``, summed ``log_score`` and its mean per word for every row of ``docs``.

    Every row is scored by the counts of all other rows, copies of it
    included.  Contexts reach back up to ``order - 1`` words, never over the
    start of a text.  A word that no other row has scores as one that occurs
    once, at one more discount.  A text without words, a null one included, has a sum of 0 and no
    mean.  Blocks are recognised by their content, so ``docs`` must give the
    same rows when it is read again, as stored tables do.  The counts are
    split over ``spark.sql.shuffle.partitions`` partitions per order.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(tidy(_blocks), "block long, rows binary")
    asked = blocks.mapInArrow(tidy(functools.partial(_ask, order=order, shards=shards)), "block long, part int, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_answer, "block long, part int, counts binary")
    finish = functools.partial(_score, order=order, discount=discount)
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(lambda b, a: finish(b, a), "doc_id long, n_words long, partial double, alone double")
    scored = write_and_read(scored, work_dir(spark, "language_model"))
    n_words = float(scored.agg(F.sum("n_words")).first()[0] or 0)
    corpus = F.log(F.greatest(F.lit(n_words) - F.col("n_words"), F.lit(1.0)))  # the other rows' words
    total = F.col("partial") - F.col("alone") * corpus
    return scored.select("doc_id", "n_words", total.alias("log_score"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_score"))
