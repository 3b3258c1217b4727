"""Byte-level BPE encoding and decoding of a corpus through a table of distinct words.

Encoding a word costs far more than looking it up, and a corpus repeats its
words, so each distinct word is encoded once:

1. texts are split into words (the tokenizer's own pre-tokens); each block
   of texts keeps its words once and its texts as positions in that list;
2. the words of all blocks meet by a shuffle on the word, where each
   distinct word is encoded once;
3. the ids return to their block and take the words' places in its texts.

Only words and positions are shuffled, never texts.  A word that a third of
all texts use costs one row per block.  Decoding joins token ids with the
vocabulary's id-to-piece table, whose size the tokenizer bounds.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import give_back_memory, tidy
from spokes.llm.tokenizer_files import load, read_definition

#: How byte-level BPE vocabularies split text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of text per block.  A larger block repeats fewer words and needs more memory.
BLOCK_CHARS = 32_000_000

#: Token ids in each batch that a block's texts are handed on in.
HANDED_ON = 500_000


class _Positions(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        return n


def _block(ids: list, counts: list[int], codes: list[np.ndarray], words: _Positions) -> pa.RecordBatch:
    # planes of low and high bytes compress better than whole numbers
    flat = np.concatenate([*codes, np.zeros(0, np.uint32)])
    codes.clear()
    # and so do small numbers for frequent words
    frequent = np.argsort(-np.bincount(flat, minlength=len(words)), kind="stable")
    place = np.empty(len(words), np.uint32)
    place[frequent] = np.arange(len(words), dtype=np.uint32)
    flat, listed = place[flat], np.array([*words, None], object)[frequent].tolist()
    planes = np.ascontiguousarray(flat.view(np.uint8).reshape(-1, 4).T)
    packed = pa.Codec("zstd", compression_level=3).compress(pa.py_buffer(planes), asbytes=True) if planes.size else b""
    del flat, planes
    digest = hashlib.blake2b(packed, digest_size=8)
    digest.update("\0".join(listed).encode())
    return pa.RecordBatch.from_pydict(
        {
            "block": [int.from_bytes(digest.digest(), "big", signed=True)],
            "ids": pa.array([ids], pa.list_(pa.int64())),
            "counts": pa.array([counts], pa.list_(pa.int32())),
            "codes": pa.array([packed], pa.binary()),
            "words": pa.array([listed], pa.list_(pa.string())),
        }
    )


def _split(batches: Iterator[pa.RecordBatch], special: regex.Pattern | None, block_chars: int) -> Iterator[pa.RecordBatch]:
    """One row per block: text ids, words per text, their positions and the distinct words."""
    find = regex.compile(WORD_PATTERN).findall
    state = ids, counts, codes, words = [], [], [], _Positions()
    size = 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            text = text.as_py() or ""
            if special and special.search(text):
                found, at = [], 0
                for m in special.finditer(text):
                    found += [*find(text[at : m.start()]), m[0]]
                    at = m.end()
                found += find(text[at:])
            else:
                found = find(text)
            ids.append(key)
            counts.append(len(found))
            codes.append(np.fromiter(map(words.__getitem__, found), np.uint32, len(found)))
            size += len(text)
            if size >= block_chars:
                yield _block(*state)
                state = ids, counts, codes, words = [], [], [], _Positions()
                size = 0
                give_back_memory()
    if ids:
        yield _block(*state)


def _encode_words(batches: Iterator[pa.RecordBatch], definition: str, number: type) -> Iterator[pa.RecordBatch]:
    """Token ids of words that arrive sorted, so that equal ones are neighbours."""
    tokenizer = load(definition).tokenizer
    last, last_ids = None, b""
    for batch in batches:
        column = batch.column("word").dictionary_encode()
        distinct = column.dictionary.to_pylist()
        new = distinct[1:] if distinct and distinct[0] == last else distinct
        ids = [last_ids] * (len(distinct) - len(new)) + [np.array(e.ids, number).tobytes() for e in tokenizer.encode_batch(new, add_special_tokens=False)]
        if distinct:
            last, last_ids = distinct[-1], ids[-1]
        tokens = pa.array(ids, pa.binary()).take(column.indices)
        yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("code"), tokens], ["block", "code", "tokens"])


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every (start, length) run, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def _join_back(block: pa.Table, words: pa.Table, number: type, pieces_of=None) -> pa.Table:
    """Put the ids of its words in their places in each text of a block, and add their text if ``pieces_of`` is given."""
    tokens = pa.concat_arrays([pa.array([], pa.binary()), *words.column("tokens").chunks])
    _, bounds, data = tokens.buffers()
    bounds = np.frombuffer(bounds, np.int32)[: len(tokens) + 1].astype(np.int64) // np.dtype(number).itemsize
    values = np.frombuffer(data or b"", number)
    code = words.column("code").to_numpy()
    size = int(code.max()) + 1 if len(code) else 0
    start, length = np.zeros(size, np.int64), np.full(size, -1, np.int64)
    start[code], length[code] = bounds[:-1], np.diff(bounds)
    finished, keys, lists, size = [], [], [], 0

    def finish() -> None:
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
        flat = np.concatenate([*lists, np.zeros(0, number)]).astype(np.int32)
        batch = pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.ListArray.from_arrays(offsets, flat)], ["doc_id", "tokens"])
        finished.extend(_decode([batch], pieces_of) if pieces_of else [batch])

    for ids, counts, packed in zip(*(block.column(c) for c in ("ids", "counts", "codes")), strict=True):
        ids, counts = ids.as_py(), counts.as_py()
        n = sum(counts)
        planes = np.frombuffer(pa.decompress(packed.as_buffer(), decompressed_size=4 * n, codec="zstd") if n else b"", np.uint8).reshape(4, -1)
        at = 0
        for key, count in zip(ids, counts, strict=True):
            # one text at a time: a block's codes are never held whole
            own = np.ascontiguousarray(planes[:, at : at + count].T).view(np.uint32).ravel()
            at += count
            keys.append(key)
            lists.append(values[spread(start[own], length[own])])
            size += len(lists[-1])
            if size > HANDED_ON:
                finish()
                keys, lists, size = [], [], 0
    finish()
    give_back_memory()
    return pa.Table.from_batches(finished)


def encode(docs: DataFrame, tokenizer_file: str, block_chars: int = BLOCK_CHARS, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``tokens`` (array of int) of every row of ``docs``.

    Ids equal those of the tokenizers library without added special tokens;
    a special token's own string inside a text becomes its id.  A null or
    empty text has no tokens.  Blocks are recognised by their content, so
    ``docs`` must give the same rows when it is read again, as stored
    tables do.  With ``decoded``, the ids are decoded where they are joined,
    which gives what :func:`decode` gives without a second Python worker
    beside the first.
    """
    definition = read_definition(tokenizer_file)
    tokenizer = load(definition)
    number = np.uint16 if tokenizer.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
    blocks = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        tidy(functools.partial(_split, special=tokenizer.special, block_chars=block_chars)),
        "block long, ids array<long>, counts array<int>, codes binary, words array<string>",
    )
    words = (
        blocks.select("block", F.posexplode("words").alias("code", "word"))
        .repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(tidy(functools.partial(_encode_words, definition=definition, number=number)), "block long, code int, tokens binary")
    )
    texts = blocks.select("block", "ids", "counts", "codes")
    shared = share_pieces(docs, definition) if decoded else None
    join_back = lambda block, words: _join_back(block, words, number, shared)
    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(join_back, "doc_id long, tokens array<int>" + ", decoded string" * decoded)


def pieces(definition: str) -> list[bytes]:
    """The bytes each token id stands for."""
    # byte-level vocabularies write a byte as a printable character: itself, or else the next one from 256
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
    known = json.loads(definition)
    vocabulary, added = known["model"]["vocab"], known.get("added_tokens", [])
    out = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in added)]))
    for text, k in vocabulary.items():
        out[k] = bytes(byte_of[c] for c in text)
    for t in added:
        out[t["id"]] = t["content"].encode()
    return out


def share_pieces(df: DataFrame, definition: str):
    """The id-to-piece table as one broadcast: all pieces end to end, and where each begins."""
    table = pieces(definition)
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in table])])
    return df.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(table), np.uint8), bounds))


def _decode(batches: Iterable[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    joined, bounds = table.value
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            tokens = part.column("tokens").fill_null([])
            ids, ends = tokens.flatten().to_numpy(), np.concatenate([[0], np.cumsum(tokens.value_lengths().to_numpy())])
            length = bounds[ids + 1] - bounds[ids]
            at = np.concatenate([[0], np.cumsum(length)])[ends]
            data = joined[spread(bounds[ids], length)].tobytes()
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``tokens``, to a table of ``doc_id`` and ``tokens``.

    Special tokens are written out.  Bytes that are no UTF-8 become U+FFFD.
    Null tokens give an empty text; an id outside the vocabulary is an error.
    """
    shared = share_pieces(tokens, read_definition(tokenizer_file))
    return tokens.select("doc_id", "tokens").mapInArrow(
        tidy(functools.partial(_decode, table=shared)), "doc_id long, tokens array<int>, decoded string"
    )


def digests(decoded: DataFrame) -> DataFrame:
    """Token count and SHA-256 of the ids (decimal, joined by commas) and of the decoded text."""
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
