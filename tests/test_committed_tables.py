"""Tables in a lasting folder: reruns, changes of several tables at once, and writes that stop midway."""

from __future__ import annotations

import os

import pytest

from helpers import data_root, rows_of
from spokes.jobs import catalog, integrity
from spokes.jobs import entities as entity_jobs
from spokes.sources.committed import TableFolder


@pytest.mark.parametrize("job", [ catalog.materialize_product_descriptions, entity_jobs.delete_cancelled_orders])
def test_a_rerun_leaves_the_same_table(spark, tmp_path, job):
    folder = os.path.join(data_root(), "odd")
    first = rows_of(job(spark, folder, out_dir=str(tmp_path)))
    assert rows_of(job(spark, folder, out_dir=str(tmp_path))) == first


def test_readers_see_all_of_a_change_or_nothing(spark, tmp_path):
    folder = TableFolder(spark, str(tmp_path))
    one, two = spark.range(1), spark.range(2)
    assert folder.read("a") is None
    folder.replace({"a": one, "b": one})
    stopped = folder.begin()
    stopped.write("a", two)  # never committed
    assert (folder.read("a").count(), folder.read("b").count()) == (1, 1)
    folder.replace({"a": two})
    assert (folder.read("a").count(), folder.read("b").count()) == (2, 1)


def test_the_error_log_grows_and_is_read_back(spark, tmp_path):
    folder, out = os.path.join(data_root(), "odd"), str(tmp_path)
    first = integrity.log_validation_errors(spark, folder, out).count()
    assert first == integrity.format_error_log(spark, folder, out).count()
    integrity.log_validation_errors(spark, folder, out)
    ids = [r.ErrorLogID for r in integrity.format_error_log(spark, folder, out).collect()]
    assert sorted(ids) == list(range(1, 2 * first + 1))
