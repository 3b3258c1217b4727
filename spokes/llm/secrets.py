"""Secrets in texts: known key formats, and strings that look randomly generated.

Passwords after a telling name, access keys and long hexadecimal runs are
found by their form.  Other strings of 20 or more characters pass a battery
of tests.  A generated string uses its alphabet evenly, switches between
kinds of characters as often as chance does and shows no correlation
between neighbours; chi-squared, runs and serial-correlation tests check
that against the encoding the string seems to use.  Written words rarely
switch at all, and some letters rarely follow each other in them, as
the scanned texts themselves show; how unlikely a string's switches and letter pairs are for a written word is a
p-value, and a false-discovery procedure that trusts longer strings more
picks, per text, the strings that are no words.  A string is reported if it
is both.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrow import schema_with, tidy
from spokes.llm.hashing import text_slices

Span = tuple[int, int, str]

#: In the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: What a text must contain to hold a span of each kind; found for whole columns at once.
_HINTS = {
    "assign": r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]",
    "access": "AKIA[A-Z0-9]{16}",
    "hex": "[0-9a-f]{24}",
    "random": "[A-Za-z0-9+/_=-]{20}",
}

#: Characters of each encoding, the smallest alphabets first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": ascii_lowercase + digits,
    "BASE36": ascii_uppercase + digits,
    "letters": ascii_letters,
    "base62": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
}

#: Share of neighbouring characters of different kinds in written words, names and paths.
WORD_SWITCHES = 0.12

#: Share of letters in written strings that follow the one before as if by chance, as in abbreviations.
UNEXPECTED = 0.07


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(26 * 26, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            letter = (data | 32) - np.uint8(97)  # A-Z as a-z; all other bytes give 26 or more
            known = letter < 26
            known_pair = known[:-1] & known[1:]
            edges = offsets[1:-1]
            known_pair[edges[(edges > 0) & (edges < len(data))] - 1] = False
            at = np.flatnonzero(known_pair)
            counts += np.bincount(letter[at].astype(np.int64) * 26 + letter[at + 1], minlength=26 * 26)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(26 * 26, dtype=np.int32)), pa.array(counts)], ["pair", "n"])


def learn_pairs(docs: DataFrame) -> dict[str, float]:
    """Per pair of letters: log of how much likelier it is among random letters than in the texts of ``docs``.

    Counts every pair of neighbouring letters a-z of every text, A-Z alike.
    Without texts all pairs are equally likely.
    """
    counted = docs.select(F.col("text").cast("string")).mapInArrow(tidy(_count_pairs), "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(26 * 26)
    for row in counted.collect():  # one row per pair of letters
        counts[row.pair] = row.n
    counts = counts.reshape(26, 26) + 1
    shares = (1 - UNEXPECTED) * counts / counts.sum(axis=1, keepdims=True) + UNEXPECTED / 26
    return dict(zip((a + b for a in ascii_lowercase for b in ascii_lowercase), (-np.log(26 * shares)).ravel().tolist(), strict=True))


def _kind(c: str) -> str:
    return "digit" if c.isdigit() else "lower" if c.islower() else "upper" if c.isupper() else "other"


def encoding_of(text: str) -> str:
    """The smallest alphabet that holds every character; base64 also stands for its variants."""
    return next((name for name, alphabet in ENCODINGS.items() if set(text) <= set(alphabet)), "base64")


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared(x: float, freedom: int) -> float:
    # Wilson and Hilferty's normal approximation
    return 0.5 * math.erfc(((x / freedom) ** (1 / 3) - 1 + 2 / (9 * freedom)) / math.sqrt(2 / (9 * freedom)) / math.sqrt(2))


def randomness(text: str) -> float:
    """The smallest p-value of the battery times the number of tests: small if ``text`` isn't random."""
    text = text.rstrip("=")
    n, alphabet, kinds = len(text), ENCODINGS[encoding_of(text)], [_kind(c) for c in text]
    size, seen = len(alphabet), Counter(kinds)
    shares = {k: m / size for k, m in Counter(map(_kind, alphabet)).items()}
    letters = Counter(text)  # every character against an even use of the alphabet
    crowded = _chi_squared(sum(v * v for v in letters.values()) * size / n - n, size - 1)
    uneven = runs = 1.0
    if len(shares) > 1:
        uneven = _chi_squared(sum((seen[k] - n * p) ** 2 / (n * p) for k, p in shares.items()), len(shares) - 1)
        change = 1 - sum(p * p for p in shares.values())
        switches = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
        runs = _two_sided((switches - (n - 1) * change) / math.sqrt((n - 1) * change * (1 - change)))
    codes = [ord(c) for c in text]
    mean = sum(codes) / n
    spread = sum((c - mean) ** 2 for c in codes) or 1.0
    serial = _two_sided(sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:], strict=False)) / spread * math.sqrt(n))
    return min(1.0, 4 * min(uneven, crowded, runs, serial))


def at_least(k: int, n: int, p: float) -> float:
    """The chance of ``k`` or more successes in ``n`` trials that each succeed with chance ``p``."""
    if k <= n * p:  # the terms rise first; those of the failures only fall
        return 1.0 if k <= 0 else 1.0 - at_least(n - k + 1, n, 1 - p)
    if k > n:
        return 0.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while term > 1e-17 * total:
        total += term
        term *= (n - k) / (k + 1) * p / (1 - p)
        k += 1
    return total


def wordlike(text: str, pairs: dict[str, float]) -> float:
    """How likely a written string of this length switches between kinds of characters as often and has letter pairs as rare."""
    switches = at_least(sum(_kind(a) != _kind(b) for a, b in zip(text, text[1:], strict=False)), len(text) - 1, WORD_SWITCHES)
    folded = text.lower()
    # a likelihood ratio divides a p-value; common pairs take no evidence away
    return switches * math.exp(-max(0.0, sum(pairs.get(a + b, 0.0) for a, b in zip(folded, folded[1:], strict=False))))


def discoveries(p_values: list[float], lengths: list[int], rate: float) -> list[bool]:
    """Benjamini and Hochberg's procedure with weights in proportion to length."""
    mean = sum(lengths) / max(1, len(lengths))
    weighted = [p * mean / n for p, n in zip(p_values, lengths, strict=True)]
    passing = [p for k, p in enumerate(sorted(weighted), 1) if p <= rate * k / len(weighted)]
    return [p <= max(passing, default=-1.0) for p in weighted]


def _outside(matches: Iterable[re.Match], spans: list[Span]) -> list[re.Match]:
    """The matches that overlap no span."""
    taken: list[list[int]] = []
    for a, b, _ in sorted(spans):
        if taken and a < taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], b)
        else:
            taken.append([a, b])
    out, k = [], 0
    for m in matches:
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        if k == len(taken) or taken[k][0] >= m.end():
            out.append(m)
    return out


def find_secrets(text: str, pairs: dict[str, float], kinds: set[str] = frozenset(KINDS), level: float = 0.001, rate: float = 0.001) -> list[Span]:
    """(start, end, kind) of every secret in ``text``, in code points.

    ``pairs``: evidence of letter pairs, from :func:`learn_pairs`.
    ``level``: below it the battery calls a string not random.  ``rate``: the
    share of written strings accepted among those reported as random.
    """
    spans: list[Span] = []
    if "assign" in kinds:
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "access" in kinds:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    if "hex" in kinds:
        spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "random" in kinds:
        free = _outside(_CANDIDATE.finditer(text), spans)
        unlike = discoveries([wordlike(m[0], pairs) for m in free], [len(m[0]) for m in free], rate) if free else []
        spans += [(*m.span(), "random") for m, hit in zip(free, unlike, strict=True) if hit and m[0].strip("=") and randomness(m[0]) >= level]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(batches: Iterator[pa.RecordBatch], pairs: dict[str, float]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in batches:
        texts = batch.column("text").fill_null("")
        hints = {k: pc.match_substring_regex(texts, pattern) for k, pattern in _HINTS.items()}
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for i in pc.indices_nonzero(pc.or_(pc.or_(hints["assign"], hints["access"]), pc.or_(hints["hex"], hints["random"]))).to_pylist():
            kinds = {k for k in KINDS if hints[k][i].as_py()}
            found[i] = [{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(texts[i].as_py(), pairs, kinds)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], [*batch.schema.names, "secrets"])


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text`` and any columns) with ``secrets``: start, end and kind of each span.

    Spans are in code points, end exclusive, ordered by start.  A null text
    has none.  A column ``secrets`` that ``docs`` already has is replaced.
    ``docs`` is read twice: which letters follow each other in written words
    is learned from all of its texts first.
    """
    docs = docs.drop("secrets")
    found = functools.partial(_scan, pairs=learn_pairs(docs))
    return docs.mapInArrow(tidy(found), schema_with(docs, "secrets array<struct<start: int, end: int, kind: string>>"))


def digest(scanned: DataFrame) -> DataFrame:
    """Per row: spans of each known format, a SHA-256 of those and the list of all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def mask_spans(text: str, spans: Iterable[tuple[int, int]], mask: str) -> str:
    """Put ``mask`` in the place of each span; of spans that overlap, the first is masked and all are removed."""
    pieces, at = [], 0
    for start, end in spans:
        if start >= at:
            pieces += [text[at:start], mask]
        at = max(at, end)
    return "".join([*pieces, text[at:]])


def _redact(batches: Iterator[pa.RecordBatch], mask: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = batch.column("text"), batch.column("secrets")
        changed = pc.fill_null(pc.and_(pc.greater(pc.list_value_length(spans), 0), texts.is_valid()), False)
        masked = [mask_spans(texts[i].as_py(), ((s["start"], s["end"]) for s in spans[i].as_py()), mask) for i in pc.indices_nonzero(changed).to_pylist()]
        texts = pc.replace_with_mask(texts, changed, pa.array(masked, texts.type))
        names = [c for c in batch.schema.names if c != "secrets"]
        yield pa.RecordBatch.from_arrays([texts if c == "text" else batch.column(c) for c in names], names)


def redact(scanned: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every span by ``mask``; rows without one keep their text, and a null text stays null."""
    return scanned.mapInArrow(tidy(functools.partial(_redact, mask=mask)), scanned.drop("secrets").schema)
