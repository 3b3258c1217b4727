"""Language identification in two steps: the family first, then the language within it.

Telling a Germanic from a Romance language is easy; telling Spanish from
Portuguese isn't.  One linear support vector machine per pair of families
picks the family, and one per pair of languages inside it, trained on those
two alone, separates the close relatives.  Texts are described by the
frequencies of their three-byte sequences, letters only.

Learning uses a bounded sample of labelled texts; predicting reads every
text whole, in one pass without a shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import schema_with, tidy
from spokes.llm.hashing import text_slices

#: Language families by ISO 639-1 code.  A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "baltic": ["lt", "lv"],
    "uralic": ["et", "fi", "hu"],
    "celtic": ["br", "cy", "ga", "gd"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "austronesian": ["id", "ms", "tl"],
}

#: Result for texts without a letter.
UNDETERMINED = "und"

BUCKETS = 4096

_LETTER = np.full(256, 32, np.uint32)  # every other byte counts as a space
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


class Duel(NamedTuple):
    """A trained machine: positive margins speak for ``first``, negative ones for ``second``."""

    first: str
    second: str
    weights: np.ndarray


class Model(NamedTuple):
    members: dict[str, list[str]]
    families: list[Duel]
    languages: dict[str, list[Duel]]


def frequencies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of unit length per text: square roots of the shares of hashed three-byte sequences."""
    n, lengths = len(offsets) - 1, np.diff(offsets)
    if len(data) < 3:
        return np.zeros((n, BUCKETS), np.float32)
    b = _LETTER[data]
    gram = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(20)
    text = np.repeat(np.arange(n), lengths)
    inside = text[:-2] == text[2:]
    counts = np.bincount((text[:-2] * BUCKETS + gram)[inside], minlength=n * BUCKETS).reshape(n, BUCKETS)
    rows = np.sqrt(counts.astype(np.float32))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_machine(rows: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss, accelerated gradient descent)."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    balance = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = ahead = np.zeros(rows.shape[1], np.float32)
    for k in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead))
        new = ahead - 0.5 / (1 + penalty) * (penalty * ahead - 2 * rows.T @ (balance * sign * slack))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


def _duels(rows: np.ndarray, labels: np.ndarray) -> list[Duel]:
    out = []
    for a, b in combinations(sorted(set(labels)), 2):
        own = (labels == a) | (labels == b)
        out.append(Duel(a, b, fit_machine(rows[own], labels[own] == a)))
    return out


def fit(labelled: DataFrame, texts_per_language: int = 500) -> Model:
    """Learn from ``text`` and ``lang`` of a hashed sample of about ``texts_per_language`` texts each."""
    labelled = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = F.least(F.lit(1.0), F.lit(float(texts_per_language)) / F.count("*"))
    shares = {r[0]: r[1] for r in labelled.groupBy("lang").agg(share).collect()}
    if not shares:
        return Model({}, [], {})
    limit = F.element_at(F.create_map(*(F.lit(x) for pair in shares.items() for x in pair)), F.col("lang"))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000)) < limit * 1_000_000)
    table = drawn.select("text", "lang").mapInArrow(tidy(_described), "lang string, row binary").toArrow()
    labels = np.array(table.column("lang").to_pylist(), object)
    rows = np.frombuffer(b"".join(table.column("row").to_pylist()), np.float32).reshape(-1, BUCKETS)
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    families = np.array([family.get(x, x) for x in labels], object)
    members = {f: sorted(set(labels[families == f])) for f in sorted(set(families))}
    return Model(members, _duels(rows, families), {f: _duels(rows[families == f], labels[families == f]) for f in members})


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hi, data, offsets in text_slices(batch.column("text"), 1 << 18, 500):
            rows = [r.tobytes() for r in frequencies(data, offsets)]
            yield pa.RecordBatch.from_arrays([batch.column("lang").slice(lo, hi - lo), pa.array(rows, pa.binary())], ["lang", "row"])


def _decide(rows: np.ndarray, names: list[str], duels: list[Duel]) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins most duels for each row, and its mean confidence in them."""
    if len(names) == 1:
        return np.zeros(len(rows), int), np.ones(len(rows))
    wins, sure = np.zeros((2, len(rows), len(names)))
    for duel in duels:
        p = 1 / (1 + np.exp(-4 * (rows @ duel.weights).astype(float)))
        for name, q in ((duel.first, p), (duel.second, 1 - p)):
            k = names.index(name)
            wins[:, k] += q >= 0.5
            sure[:, k] += q / (len(names) - 1)
    best = np.argmax(wins + sure / 2, axis=1)
    return best, sure[np.arange(len(rows)), best]


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    members, families, languages = model.value
    names = list(members)
    for batch in batches:
        column = batch.column("text")
        for lo, hi, data, offsets in text_slices(column, 1 << 18, 500):
            rows = frequencies(data, offsets)
            answer, score = np.full(hi - lo, UNDETERMINED, object), np.zeros(hi - lo)
            if names:
                best, sure = _decide(rows, names, families)
                for k in set(best.tolist()):
                    own = np.flatnonzero(best == k)
                    language, surer = _decide(rows[own], members[names[k]], languages[names[k]])
                    answer[own], score[own] = np.array(members[names[k]], object)[language], sure[own] * surer
            ascii_letter = np.concatenate([[0], np.cumsum((_LETTER[data] != 32) & (data < 128))])
            for i in np.flatnonzero(np.diff(ascii_letter[offsets]) == 0):
                if not any(map(str.isalpha, column[lo + int(i)].as_py() or "")):
                    answer[i], score[i] = UNDETERMINED, 0.0
            part = batch.slice(lo, hi - lo)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(answer.tolist(), pa.string()), pa.array(score)], [*part.schema.names, "lang_pred", "lang_score"])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from ``text`` alone.

    A null text, or one without a letter, is ``und`` with score 0, as is
    every text if the model has seen no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(tidy(functools.partial(_predict, model=shared)), schema_with(docs, "lang_pred string, lang_score double"))
