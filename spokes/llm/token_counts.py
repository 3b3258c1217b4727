"""Token counts of whole texts without shuffling a single word.

A text's token count is the sum of its pre-tokens' counts.  Two tables hold
those: the words the vocabulary itself was built around -- the frequent
ones, bounded by the vocabulary's size -- are counted once on the driver and
broadcast; every other word is encoded where it turns up and remembered by
that worker process.  The result never depends on what a table holds.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.tokenizer_files import load, read_definition

#: Words a worker process remembers before it starts afresh.
CACHE_WORDS = 400_000

_seen: dict[str, dict[str, int]] = {}


def _pattern(definition: str) -> str:
    """The pattern by which the tokenizer's own definition splits normalised text."""
    steps = json.loads(definition)["pre_tokenizer"]
    for step in steps.get("pretokenizers", [steps]):
        if step["type"] == "Split" and step["behavior"] == "Removed" and step["invert"]:
            return step["pattern"]["Regex"]
    raise ValueError("expected a tokenizer that keeps the matches of a pattern and drops the rest")


def _normal(text: str, tokenizer) -> str:
    # the library lowers each character on its own, Python looks at a sigma's place in its word
    if "Σ" in text:
        return tokenizer.normalizer.normalize_str(text)
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower()


def frequent_words(definition: str) -> dict[str, int]:
    """Token counts of the words that the vocabulary holds whole."""
    tokenizer, find = load(definition).tokenizer, regex.compile(_pattern(definition))
    end = json.loads(definition)["model"]["end_of_word_suffix"]
    words = [w.removesuffix(end) for w in tokenizer.get_vocab() if w.endswith(end)]
    words = [w for w in words if find.fullmatch(w) and _normal(w, tokenizer) == w]
    return {w: len(e.ids) for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False), strict=True)}


def _count(batches: Iterator[pa.RecordBatch], definition: str, frequent, cache_words: int) -> Iterator[pa.RecordBatch]:
    tokenizer, special = load(definition)
    find, common, seen = regex.compile(_pattern(definition)).findall, frequent.value, _seen.setdefault(definition, {})
    for batch in batches:
        sizes, totals = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            sizes.append(len(text.encode()))
            if special and special.search(text):
                totals.append(len(tokenizer.encode(text, add_special_tokens=False).ids))
                continue
            words = find(_normal(text, tokenizer))
            counts = list(map(common.get, words))
            if None in counts:
                rare = [w for w, n in zip(words, counts, strict=True) if n is None]
                new = list({w for w in rare if w not in seen})
                if len(seen) + len(new) > cache_words:
                    seen.clear()
                    new = list(set(rare))
                seen.update((w, len(e.ids)) for w, e in zip(new, tokenizer.encode_batch(new, add_special_tokens=False), strict=True))
                totals.append(sum(filter(None, counts)) + sum(map(seen.__getitem__, rare)))
            else:
                totals.append(sum(counts))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, cache_words: int = CACHE_WORDS) -> DataFrame:
    """UTF-8 bytes and tokens of every row's text, and whether it has more than ``limit`` tokens.

    Counts equal those of the tokenizers library without added special
    tokens.  A null or empty text has no tokens.
    """
    definition = read_definition(tokenizer_file)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words(definition))
    counted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        functools.partial(_count, definition=definition, frequent=frequent, cache_words=cache_words),
        "doc_id long, n_bytes long, n_tokens long",
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
