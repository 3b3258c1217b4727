"""Text operators leave executors their memory."""

from __future__ import annotations

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from spokes.llm import decontamination, near_duplicates


def test_search_for_passages_works_on_small_pieces():
    words = np.random.default_rng(0).integers(0, 50_000, (3000, 300))
    texts = [" ".join(f"w{k}" for k in row) for row in words]  # random words, made up for the test
    items = [(k, " ".join(text.split()[5 : 25 + k])) for k, text in enumerate(texts[:60])]
    none = decontamination.Weights(np.zeros(0, np.uint64), np.zeros(0))
    benchmark = SimpleNamespace(value=decontamination.index_items(items, none, 0.75))
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([[]] * len(texts), decontamination._KIND)], ["text", "leaks"])
    tracemalloc.start()
    try:
        (marked,) = decontamination._mark(iter([batch]), benchmark, 0.75)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert [[x["item_id"] for x in leaks] for leaks in marked.column("leaks").to_pylist()] == [[k] for k in range(60)] + [[]] * 2940
    assert most < 15_000_000


def test_no_links_need_no_python_workers(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "concat('text number ', id) AS text")
    _, links = near_duplicates.link(docs)
    assert links.count() == 0
    assert "ExistingRDD" not in links._jdf.queryExecution().toString()
