"""Approximate queries stay within their stated error; the forecast beats a flat guess on held-out months."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import data_root
from spokes.functions.money import total_due
from spokes.operators import approx
from spokes.sources.tables import SalesData

FOLDER = "sf0.1"


def _data(spark):
    return SalesData(spark, os.path.join(data_root(), FOLDER))


def test_distinct_customers_within_five_percent(spark):
    d = _data(spark)
    est = {(r.OrderYear, r.OrderMonth): r.Customers for r in approx.approx_customers_by_month(d.headers).collect()}
    exact = {
        (r.y, r.m): r.n
        for r in d.headers.groupBy(F.year("OrderDate").alias("y"), F.month("OrderDate").alias("m"))
        .agg(F.countDistinct("CustomerID").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_within_one_percent_of_rank(spark):
    d = _data(spark)
    got = {r.Quantile: r.TotalDue for r in approx.approx_order_value_quantiles(d.headers).collect()}
    values = sorted(float(r[0]) for r in d.headers.select(total_due()).collect())
    n = len(values)
    for q, v in got.items():
        lo = values[max(0, int((q - 0.01) * n) - 1)]
        hi = values[min(n - 1, int((q + 0.01) * n))]
        assert lo <= v <= hi, (q, lo, v, hi)


def test_top_products_bounds(spark):
    d = _data(spark)
    lines = d.lines
    n = lines.count()
    exact = {r.ProductID: r.c for r in lines.groupBy("ProductID").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.ProductID: r.Lines for r in approx.approx_top_products(lines).collect()}
    assert all(p in got for p, c in exact.items() if c >= 0.01 * n)
    assert all(exact[p] >= 0.005 * n for p in got)
    assert all(abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_forecast_beats_flat_mean_on_held_out_months(spark):
    d = _data(spark)
    headers = d.headers
    hist = approx.monthly_revenue(headers)
    last_t = hist.agg(F.max("t")).first()[0]
    held = 6
    train = headers.where((F.year("OrderDate") * 12 + F.month("OrderDate") - 1) <= last_t - held)
    forecast = {(r.OrderYear, r.OrderMonth): r.ForecastRevenue for r in approx.monthly_revenue_forecast(train, held).collect()}
    actual = {(r.OrderYear, r.OrderMonth): r.Revenue for r in hist.where(F.col("t") > last_t - held).collect()}
    assert set(forecast) == set(actual)
    flat = approx.monthly_revenue(train).agg(F.avg("Revenue")).first()[0]
    err_model = sum(abs(forecast[k] - actual[k]) for k in actual)
    err_flat = sum(abs(flat - actual[k]) for k in actual)
    assert err_model < err_flat
