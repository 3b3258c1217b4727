"""Removes lines that an earlier document already has.

Two Bloom filters of a fixed size, one of lines seen and one of lines seen
again, tell which lines can't repeat.  Only the others are shuffled, as 16-byte
digests: that confirms the repeats exactly and finds each line's first document.

A line is compared without blanks at its ends and with A-Z in lower case.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.hashing import SPACE, hash_ranges, text_slices
from spokes.session import work_dir
from spokes.sources.writers import write_and_read

#: Size of each Bloom filter, as a power of two: 32 MB in each worker.  It suits some hundred million
#: different lines; with more, fewer lines are ruled out and more digests are shuffled.
FILTER_BITS = 28
#: A filter is put together in pieces of this size.
PIECE_BITS = 20
#: Filter positions gathered before a task hands them on.
GATHERED = 1 << 22

BLANKS = b" \t\n\x0b\x0c\r"


def _lines(data: np.ndarray, offsets: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte, end and hash of every line with at least ``shortest`` characters between its blanks."""
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    ink = np.flatnonzero(~SPACE[data])
    at = np.searchsorted(ink, cuts)
    filled = np.flatnonzero(np.diff(at))
    start, end = ink[at[filled]], ink[at[filled + 1] - 1] + 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = characters[end] - characters[start] >= shortest
    start, end = start[long], end[long]
    return np.searchsorted(offsets, start, "right") - 1, start, end, hash_ranges(data, start, end, fold=True)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two filter positions of each hash."""
    mask = np.uint64((1 << bits) - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(32)) & mask]).astype(np.uint32)


def _pieces(gathered: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """Positions hit, and those hit more than once, cut into pieces of the filters."""
    positions, hits = np.unique(np.concatenate(gathered), return_counts=True)
    width = min(bits, PIECE_BITS)
    pieces, first = np.unique(positions >> width, return_index=True)
    ends = np.append(first[1:], len(positions))
    inside = positions & np.uint32((1 << width) - 1)
    seen = [inside[a:b].tobytes() for a, b in zip(first, ends, strict=True)]
    again = [inside[a:b][hits[a:b] > 1].tobytes() for a, b in zip(first, ends, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(pieces.astype(np.int32)), pa.array(seen, pa.binary()), pa.array(again, pa.binary())], ["piece", "seen", "again"])


def _mark(batches: Iterator[pa.RecordBatch], shortest: int, bits: int) -> Iterator[pa.RecordBatch]:
    gathered, size = [], 0
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column("text")):
            text, _, _, hashes = _lines(data, offsets, shortest)
            order = np.lexsort((text, hashes))
            text, hashes = text[order], hashes[order]
            new = np.ones(len(hashes), bool)  # a line counts once in each text
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            gathered.append(_positions(hashes[new], bits).ravel())
            size += len(gathered[-1])
            if size > GATHERED:
                yield _pieces(gathered, bits)
                gathered, size = [], 0
    if size:
        yield _pieces(gathered, bits)


def _merge(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The filter of lines seen again, from pieces that arrive in order."""
    finished = lambda: pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["piece", "again"])
    current, once, twice = None, np.zeros(1 << width, bool), np.zeros(1 << width, bool)
    for batch in batches:
        for piece, seen, again in zip(*(batch.column(c).to_pylist() for c in ("piece", "seen", "again")), strict=True):
            if piece != current:
                if current is not None:
                    yield finished()
                current = piece
                once[:], twice[:] = False, False
            seen = np.frombuffer(seen, np.uint32)
            twice[seen[once[seen]]] = True
            twice[np.frombuffer(again, np.uint32)] = True
            once[seen] = True
    if current is not None:
        yield finished()


def seen_again(docs: DataFrame, shortest: int, bits: int = FILTER_BITS) -> np.ndarray:
    """A Bloom filter of the lines in more than one row's text, as packed bits."""
    width = min(bits, PIECE_BITS)
    pieces = docs.select("text").mapInArrow(functools.partial(_mark, shortest=shortest, bits=bits), "piece int, seen binary, again binary")
    pieces = pieces.repartition("piece").sortWithinPartitions("piece")
    merged = np.zeros((1 << bits) // 8, np.uint8)
    for row in pieces.mapInArrow(functools.partial(_merge, width=width), "piece int, again binary").toLocalIterator():
        at = row.piece << width >> 3
        merged[at : at + len(row.again)] = np.frombuffer(row.again, np.uint8)
    return merged


def _digest(line: bytes) -> bytes:
    return hashlib.blake2b(line.strip(BLANKS).lower(), digest_size=16).digest()


def _suspects(batches: Iterator[pa.RecordBatch], shortest: int, bits: int, again) -> Iterator[pa.RecordBatch]:
    """``doc_id`` and digest of every line that the filter doesn't rule out."""
    packed = again.value
    for batch in batches:
        for lo, _, data, offsets in text_slices(batch.column("text")):
            text, start, end, hashes = _lines(data, offsets, shortest)
            positions = _positions(hashes, bits)
            found = np.flatnonzero((packed[positions >> 3] >> (7 - (positions & 7)) & 1).all(0))
            if len(found):
                raw = data.tobytes()
                digests = [_digest(raw[a:b]) for a, b in zip(start[found].tolist(), end[found].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text[found] + lo)), pa.array(digests, pa.binary())], ["doc_id", "line"])


def _drop(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
            lines = (text.as_py() or "").encode().split(b"\n")
            gone = set(repeats.as_py() or ())
            kept = [line for line in lines if len(line) < shortest or _digest(line) not in gone] if gone else lines
            texts.append(b"\n".join(kept).decode())
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, shortest: int = 10, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``doc_id``, the ``text`` without lines that a smaller ``doc_id`` has, ``n_lines`` before and ``n_dropped``.

    Lines shorter than ``shortest`` characters stay.  A line repeated within
    its first document stays as often as it's there.  A null or empty text is
    one empty line.  Rows that share a ``doc_id`` are one document; a row
    without an id keeps its lines and takes none from others.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    again = spark.sparkContext.broadcast(seen_again(docs.where("doc_id IS NOT NULL"), shortest, filter_bits))
    find = functools.partial(_suspects, shortest=shortest, bits=filter_bits, again=again)
    suspects = write_and_read(docs.where("doc_id IS NOT NULL").mapInArrow(find, "doc_id long, line binary"), work_dir(spark, "repeated_lines"))
    # stored first: adaptive execution can then split the join where one line is in very many documents
    first = suspects.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("line", "first")
    first = write_and_read(first, work_dir(spark, "repeated_lines"))
    repeats = suspects.join(first, "line").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("line").alias("repeats"))
    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(functools.partial(_drop, shortest=shortest), "doc_id long, text string, n_lines long, n_dropped long")


def digest(cleaned: DataFrame) -> DataFrame:
    """The counts and a SHA-256 of the lines that stay."""
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
