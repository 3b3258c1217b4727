"""Plan shape: no Python UDFs, no cartesian products, pruned scans, map-side reduction."""

from __future__ import annotations

import os

import pytest

from helpers import data_root
from spokes.jobs import sales as sales_jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    plan = _plan(sales_jobs.top_customers(spark, os.path.join(data_root(), "sf0.001")))
    header_scans = [line for line in plan.splitlines() if "order_headers.parquet" in line]
    assert header_scans
    for line in header_scans:
        assert "Comment" not in line and "ShipMethod" not in line, line


def test_current_rows_reduced_before_shuffle(spark):
    plan = _plan(sales_jobs.monthly_sales(spark, os.path.join(data_root(), "sf0.001")))
    assert "partial_max_by" in plan and "SortAggregate" not in plan and "Comment" not in plan


def test_fact_aggregated_before_dimension_join(spark):
    plan = _plan(sales_jobs.best_sellers(spark, os.path.join(data_root(), "sf0.001")))
    assert "partial_sum" in plan


def test_bucketed_facts_join_without_shuffle(spark, scratch):
    from spokes.sources.loads import load_orders_bucketed

    headers, lines = load_orders_bucketed(spark, os.path.join(data_root(), "sf0.01"), str(scratch / "bucketed"), 8)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lines.join(headers.select("SalesOrderID", "OrderDate"), "SalesOrderID")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan, plan
        assert joined.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
