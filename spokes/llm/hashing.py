"""Words, shingles and their 64-bit hashes for many texts at once, in numpy.

The operators that compare texts work on Arrow batches.  This module reads
such a batch as one byte buffer and finds and hashes all of its words with
a fixed number of array operations, whatever the number of texts.

A word is a longest run of bytes other than space and ``\\t`` to ``\\r``.
Hashes depend on the bytes of the word alone, so they can be compared
between batches, tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes of text hashed in one go; bounds the memory of the 8-byte arrays.
CHUNK = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection of 64-bit values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]


class Words(NamedTuple):
    """The words of some texts: text index, byte range and hash of each, in reading order."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_slices(column: pa.Array, max_bytes: int = 1 << 20, max_texts: int = 5000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts: (first, last + 1, bytes, text offsets).

    A run holds at most ``max_texts`` texts and, unless it is a single text,
    ``max_bytes`` bytes.  A null text is an empty one.
    """
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1
        hi = min(max(hi, lo + 1), lo + max_texts, n)
        yield lo, hi, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """A hash of each byte range; the ranges are in order and don't overlap.

    ``fold`` hashes A-Z as a-z.  Differences of one running polynomial sum
    give all hashes; the sum restarts every ``CHUNK`` bytes.
    """
    values, out, i = _BYTE_FOLDED if fold else _BYTE, np.empty(len(start), np.uint64), 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + CHUNK, "right")))
        lo, hi = int(start[i]), int(end[j - 1])
        power, inverse = _powers(max(CHUNK, hi - lo) + 1)
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[data[lo:hi]] * power[: hi - lo], out=total[1:])
        a, b = start[i:j] - lo, end[i:j] - lo
        out[i:j] = mix((total[b] - total[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` bytes."""
    power, inverse = _powers(max(CHUNK, len(data)) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    n = max(0, len(data) - size + 1)
    return mix((total[size:] - total[:n]) * inverse[:n]) if n else np.zeros(0, np.uint64)


def words_of(data: np.ndarray, offsets: np.ndarray, fold: bool = False) -> Words:
    """All words of the texts that lie end to end in ``data``, cut at ``offsets``."""
    filled = np.flatnonzero(np.diff(offsets))
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets[filled]] = True
    edge[len(data)] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    start = np.flatnonzero(inside & (before | edge[:-1]))
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    end = np.flatnonzero(inside & (after | edge[1:])) + 1
    text = filled[np.searchsorted(offsets[filled], start, "right") - 1] if len(filled) else start
    return Words(text, start, end, hash_ranges(data, start, end, fold))


def shingles(words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``size`` words within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hash[k : k + n]
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return first, mix(total[first])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
