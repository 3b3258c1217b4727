"""Approximate aggregate jobs and the revenue forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.operators import approx
from spokes.sources.tables import SalesData


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customers_by_month(SalesData(spark, data_dir).headers)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(SalesData(spark, data_dir).headers)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_products(SalesData(spark, data_dir).lines)


def monthly_revenue_forecast(spark: SparkSession, data_dir: str, horizon: int = 6) -> DataFrame:
    return approx.monthly_revenue_forecast(SalesData(spark, data_dir).headers, horizon)
