"""How the sources of a language differ in their words.

Each source, and each language as a whole, gives every word of the language's
vocabulary a smoothed probability in billionths.  The audit sums the
triangular divergence ``(p - q)^2 / (p + q)`` between sources, and lists the
words that set a source apart from its language.

Most words are missing from most sources, so the sum over all words starts
from two sources that have none of them and is then corrected: by each source
alone, from how often each of its counts occurs, and by pairs of sources that
share words, from a frequent-pattern tree.  The tree's paths are the words'
counts by source, in one order of sources.  Words that begin with the same
counts share nodes, and a node is paired with each of its ancestors once,
for all words below it.  Paths arrive sorted, so a task holds one branch at a time.

All arithmetic is on integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.session import work_dir
from spokes.sources.writers import write_and_read

#: Different words a task counts, or sums of source pairs it holds, before it hands them on.
GATHERED = 1_000_000

#: A-Z in lower case; whatever is neither a letter nor beyond ASCII becomes a blank.
_LETTERS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: (Counter(), Counter()))

    def gathered() -> Iterator[pa.RecordBatch]:
        for (lang, source), (words, documents) in counts.items():
            size = len(words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64()), pa.array([documents[w] for w in words], pa.int64())],
                ["lang", "source", "term", "n", "documents"],
            )
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text")), strict=True):
            found = text.as_py().encode().translate(_LETTERS).split()
            words, documents = counts[lang.as_py(), source.as_py()]
            words.update(found)
            documents.update(set(found))
        if sum(len(words) for words, _ in counts.values()) > GATHERED:
            yield from gathered()
    yield from gathered()


def _probability(count: str, total: str, terms: str) -> Column:
    """Smoothed share of ``count`` in billionths, from 1; NULL without any terms."""
    return F.expr(f"1 + (1000000000 * (CAST({count} AS DECIMAL(20, 0)) + 2)) DIV NULLIF(CAST({total} AS DECIMAL(20, 0)) + 2 * {terms}, 0)")


def _apart(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"


def _shared_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for pairs of sources that both have a word, from sorted paths.

    ``branch`` holds the tree's nodes from the root to the latest path's end,
    with the number of words below each.  A node is settled when the paths leave it.
    """
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    sums: dict[int, np.ndarray] = {}
    language, branch, below = None, [], []
    ranks, p, none = (np.zeros(64, np.int64) for _ in range(3))

    def settle(depth: int) -> None:
        while len(branch) > depth:
            k, words = len(branch) - 1, below.pop()
            rank, p1, none1 = branch.pop()
            if k:
                below[-1] += words
                both = apart(p1, p[:k]) - apart(p1, none[:k]) - apart(none1, p[:k]) + apart(none1, none[:k])
                # ranks rise along a path, so a node's ancestors fit before its own rank
                sums.setdefault(rank, np.zeros(rank, np.int64))[ranks[:k]] += words * both

    def gathered() -> Iterator[pa.RecordBatch]:
        for rank, row in sums.items():
            other = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(other), pa.string()), pa.array([rank] * len(other), pa.int32()), pa.array(other.astype(np.int32)), pa.array(row[other])], ["lang", "a", "b", "value"])
        sums.clear()

    for batch in batches:
        for lang, path, words in zip(*(batch.column(c).to_pylist() for c in ("lang", "path", "words")), strict=True):
            if lang != language:
                settle(0)
                yield from gathered()
                language = lang
            path = [(node["rank"], node["p"], node["none"]) for node in path]
            same = 0
            while same < min(len(path), len(branch)) and path[same] == branch[same]:
                same += 1
            settle(same)
            if sum(map(len, sums.values())) > GATHERED:
                yield from gathered()
            if len(path) > len(ranks):
                ranks, p, none = (np.resize(a, 2 * len(path)) for a in (ranks, p, none))
            for k in range(same, len(path)):
                ranks[k], p[k], none[k] = path[k]
                branch.append(path[k])
                below.append(0)
            if path:
                below[-1] += words
    settle(0)
    yield from gathered()


def audit_sources(docs: DataFrame, least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Divergence of every source from the others of its language, and the words that set it apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``
    (largest value first, then ``item``).  In part ``pair`` the item is another
    source; in part ``term`` one of the ``top_terms`` words that the source
    uses more than its language does.  A language's vocabulary is the words in
    at least ``least_documents`` of its rows; without any, all pairs are 0.
    Null texts, languages and sources count as empty ones.
    """
    spark = docs.sparkSession
    store = lambda df: write_and_read(df, work_dir(spark, "divergence"))
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])

    counted = docs.mapInArrow(_count_words, "lang string, source string, term binary, n long, documents long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    words = counted.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("sources"), F.sum("n").alias("all"), F.sum("documents").alias("documents"))
    words = store(words.where(F.col("documents") >= least_documents).select("lang", F.col("term").cast("string").alias("term"), "all", "sources"))

    languages = words.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    totals = words.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0)
    by_size = Window.partitionBy("lang").orderBy(F.desc("total"), "source")
    groups = store(groups.withColumn("rank", F.row_number().over(by_size) - 1).withColumn("none", _probability("0", "total", "terms")))

    used = words.select("lang", "term", "all", F.inline("sources")).join(groups, ["lang", "source"])
    used = store(used.select("lang", "source", "term", "rank", "none", _probability("n", "total", "terms").alias("p"), _probability("`all`", "lang_total", "terms").alias("q")))

    # without any words of the vocabulary, then for each source's own words, then for words that both have
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    pairs = groups.join(other, "lang").where("source <> item").selectExpr("lang", "source", "item", f"COALESCE(terms * {_apart('none', 'other_none')}, 0) AS value")
    own = used.groupBy("lang", "source", "p", "none").agg(F.count("*").alias("words"))
    own = own.join(other, "lang").where("source <> item").groupBy("lang", "source", "item").agg(F.expr(f"SUM(words * ({_apart('p', 'other_none')} - {_apart('none', 'other_none')}))").alias("value"))
    paths = used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("rank", "p", "none"))).alias("path")).where(F.size("path") > 1)
    paths = store(paths.groupBy("lang", "path").agg(F.count("*").alias("words")))
    shared = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(_shared_words, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    named = lambda rank, name: groups.select("lang", F.col("rank").alias(rank), F.col("source").alias(name))
    shared = shared.join(named("a", "source"), ["lang", "a"]).join(named("b", "item"), ["lang", "b"]).select("lang", "source", "item", "value")
    corrections = store(own.union(shared))
    mirrored = corrections.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = pairs.union(corrections).union(mirrored).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = used.where("p > q").selectExpr("lang", "source", "term AS item", f"{_apart('p', 'q')} AS value")
    terms = terms.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms)
    pairs = pairs.withColumn("rank", F.row_number().over(best_first))
    part = lambda df, name: df.select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
    return part(pairs, "pair").union(part(terms, "term"))
