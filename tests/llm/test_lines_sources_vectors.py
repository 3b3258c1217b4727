"""Repeated lines, source divergence and whitening against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from spokes.llm import divergence, repeated_lines, whitening

BLANKS = " \t\n\x0b\x0c\r"
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, line string, first long, term string, rank int"


def table(spark, rows):
    """Documents with columns named as the operators' own helper columns."""
    return spark.createDataFrame([(*row, "x", 1, "y", 2) for row in rows], SCHEMA).repartition(3)


# --- repeated lines ------------------------------------------------------------------
def made_up_lines():
    rng = random.Random(3)
    lines = ["".join(rng.choices("abÉß 漢", k=rng.randint(1, 25))) for _ in range(40)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(60)]
    odd = [None, "", "\n\n", "Shared Footer Line", " shared footer line\t\r\nshared FOOTER line", " not a blank here", "not a blank here", "漢字漢字", "漢字漢字", "a long line " * 5000, "x\n" + "a long line " * 5000]
    return [(k, text, None, None) for k, text in enumerate([*odd, *texts], 5)]


def without_repeated_lines(rows):
    key = lambda line: line.strip(BLANKS).translate(A_TO_Z)
    first = {}
    for doc_id, text, *_ in sorted(rows):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), doc_id)
    keeps = lambda doc_id, line: len(key(line)) < 10 or first[key(line)] == doc_id
    return {doc_id: [line for line in (text or "").split("\n") if keeps(doc_id, line)] for doc_id, text, *_ in rows}


@pytest.mark.parametrize("filter_bits", [22, 6])  # a full filter rules out nothing, with the same result
def test_lines_of_earlier_documents_are_dropped(spark, filter_bits):
    rows = made_up_lines()
    found = repeated_lines.drop_repeated_lines(table(spark, rows), filter_bits=filter_bits).collect()
    expected = without_repeated_lines(rows)
    assert len(found) == len(rows)
    for row in found:
        assert row.text == "\n".join(expected[row.doc_id])
        n = (dict((r[0], r[1]) for r in rows)[row.doc_id] or "").count("\n") + 1
        assert (row.n_lines, row.n_dropped) == (n, n - len(expected[row.doc_id]))


def test_repeated_rows_are_one_document_and_rows_without_an_id_stay(spark):
    rows = [(7, "a line of some length", None, None)] * 2 + [(None, "a line of some length", None, None), (9, "a line of some length\nend", None, None)]
    found = repeated_lines.digest(repeated_lines.drop_repeated_lines(table(spark, rows), filter_bits=20)).collect()
    assert sorted((r.doc_id or 0, r.n_lines, r.n_dropped) for r in found) == [(0, 1, 0), (7, 1, 0), (7, 1, 0), (9, 2, 1)]
    assert {r.kept_sha256 for r in found if r.doc_id == 9} == {hashlib.sha256(b"end").hexdigest()}


# --- source divergence ---------------------------------------------------------------
def made_up_sources():
    rng = random.Random(5)
    words = ["".join(rng.choices("aBcÉß漢", k=rng.randint(1, 4))) for _ in range(60)]
    rows = [(k, "1, ".join(rng.choices(words[: rng.randint(5, 60)], k=rng.randint(0, 50))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "é", None])) for k in range(150)]
    # a language whose words are all too rare, a source without words, repeated rows
    return [*rows, *rows[:9], (900, "seldom used", "fr", "s1"), (901, None, "fr", "s2"), (902, "12 34", "en", "empty"), (903, "word " * 20000, "en", "s1")]


def plain_audit(rows):
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        words = [w.translate(A_TO_Z) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {lang for lang, _ in counts}:
        kept = [w for w, n in documents[lang].items() if n >= 10]

        def shares(count, kept=kept):
            total = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // total for w in kept}

        sources = {source: count for (of, source), count in counts.items() if of == lang}
        p = {source: shares(count) for source, count in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            pairs = [(-sum(apart(p[source][w], p[other][w]) for w in kept), other.encode()) for other in sources if other != source]
            terms = [(-apart(p[source][w], q[w]), w.encode()) for w in kept if count[w] and p[source][w] > q[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("gathered", [1_000_000, 20])
def test_source_divergence_equals_sums_over_all_words(spark, monkeypatch, gathered):
    monkeypatch.setattr(divergence, "GATHERED", gathered)
    rows = made_up_sources()
    found = [tuple(r) for r in divergence.audit_sources(table(spark, rows)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_audit(rows)


# --- whitening -----------------------------------------------------------------------
def whitened(spark, vectors, **options):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").withColumns({"x": F.lit(1), "n": F.lit("a")})
    return whitening.whiten(df.repartition(3), **options).toPandas()


def test_whitening_equals_a_full_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((400, 45)) * np.linspace(1, 3, 45) + 2).astype(np.float32)
    good[17] = good[3]
    bad = [None, [None] * 45, [math.nan, *[0.0] * 44], [math.inf, *[0.0] * 44]]
    found = whitened(spark, [*bad, *good.tolist()])
    x = np.floor(1024 * good.astype(float)) + 100_000
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(0)) @ axes[:, :-9:-1] / np.sqrt(variances[:-9:-1])
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(4, 404))
    assert list(table.columns) == list(range(1, 9))
    signs = np.sign((table.to_numpy() * expected).sum(0))
    assert np.abs(table.to_numpy() * signs - expected).max() < 1e-9
    shares = found.drop_duplicates("component").set_index("component").explained.sort_index()
    assert np.allclose(shares, variances[:-9:-1] / variances.sum(), rtol=1e-10)
    assert found.identity_error.nunique() == 1
    assert found.identity_error[0] < 1e-9
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(column) for column in zip(*whole, strict=True)]
    exact = {4 + k: sum((400 * v - s) ** 2 for v, s in zip(row, sums, strict=True)) for k, row in enumerate(whole)}
    assert dict(zip(found.vec_id, found.deviation, strict=True)) == exact


def test_whitening_of_vectors_that_vary_little_or_not_at_all(spark):
    flat = whitened(spark, [[float(k), 2.0 * k, 5.0] for k in range(10)])
    assert set(flat.component) == {1}
    assert np.isclose(flat.whitened.var(ddof=0), 1)
    for vectors in ([], [None], [[1.0, 2.0]] * 3, [[]]):
        assert whitened(spark, vectors).empty


def test_empty_tables(spark):
    empty = table(spark, [(1, "a", "b", "c")]).where("doc_id < 0")
    assert divergence.audit_sources(empty).collect() == []
    assert repeated_lines.drop_repeated_lines(empty, filter_bits=20).collect() == []
