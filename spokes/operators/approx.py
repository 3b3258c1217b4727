"""Approximate aggregates and the revenue forecast.

The approximate queries trade exactness for single-pass, mergeable
sketches that Spark evaluates with partial aggregation: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary behind
``percentile_approx`` for quantiles.  Heavy hitters use an exact count per
product, which already costs only one partial aggregation and meets the
report's error bound trivially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.money import total_due

QUANTILES = (0.5, 0.9, 0.99)


def approx_customers_by_month(headers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per calendar month (relative std. error ``rsd``)."""
    return (
        headers.groupBy(F.year("OrderDate").alias("OrderYear"), F.month("OrderDate").alias("OrderMonth"))
        .agg(F.approx_count_distinct("CustomerID", rsd).cast("double").alias("Customers"))
        .orderBy("OrderYear", "OrderMonth")
    )


def approx_order_value_quantiles(headers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of order total due; rank error at most 1/``accuracy`` of the orders."""
    q = headers.agg(
        F.percentile_approx(total_due().cast("double"), list(QUANTILES), accuracy).alias("_q")
    )
    return q.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("Quantile"), F.col("_q").alias("TotalDue"))).alias("z")
    ).select(F.col("z.Quantile").cast("double").alias("Quantile"), F.col("z.TotalDue").cast("double").alias("TotalDue"))


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all order lines, with their line counts."""
    total = lines.count()  # one number; the threshold becomes a literal
    return (
        lines.groupBy("ProductID")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= F.lit(total * min_share))
        .select("ProductID", F.col("_n").cast("double").alias("Lines"))
    )


# --- forecast ------------------------------------------------------------------------
def monthly_revenue(headers: DataFrame) -> DataFrame:
    """Total revenue per calendar month with a running month index."""
    return headers.groupBy(F.year("OrderDate").alias("OrderYear"), F.month("OrderDate").alias("OrderMonth")).agg(
        F.sum(total_due()).cast("double").alias("Revenue")
    ).withColumn("t", (F.col("OrderYear") * 12 + F.col("OrderMonth") - 1).cast("double"))


def monthly_revenue_forecast(headers: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast total revenue for the ``horizon`` months after the last month with orders.

    Model: a least-squares linear trend over the month index times a
    multiplicative factor per calendar month (the mean ratio of actual to
    trend in that month; 1 when the month has no history).  The history is
    first reduced to one row per month, so the fit runs on a small frame.
    """
    hist = monthly_revenue(headers)
    # the fit is four numbers over the monthly history: bring them back as literals
    fit = hist.agg(
        F.covar_pop("t", "Revenue").alias("cov"),
        F.var_pop("t").alias("var"),
        F.avg("t").alias("tbar"),
        F.avg("Revenue").alias("ybar"),
        F.max("t").alias("tlast"),
    ).first()
    if fit["tlast"] is None:
        return headers.sparkSession.createDataFrame(
            [], "OrderYear int, OrderMonth int, Step int, ForecastRevenue double, Trend double, Seasonal double"
        )
    slope = fit["cov"] / fit["var"] if fit["var"] else 0.0
    intercept = fit["ybar"] - slope * fit["tbar"]
    trend = F.lit(intercept) + F.lit(slope) * F.col("t")
    seasonal = (
        hist.where(trend > 0).groupBy("OrderMonth").agg(F.avg(F.col("Revenue") / trend).alias("Seasonal"))
    )
    future = (
        headers.sparkSession.range(1, horizon + 1)
        .select(F.col("id").cast("int").alias("Step"))
        .withColumn("t", F.lit(fit["tlast"]) + F.col("Step"))
        .withColumn("OrderYear", F.floor(F.col("t") / 12).cast("int"))
        .withColumn("OrderMonth", (F.pmod(F.col("t"), F.lit(12)) + 1).cast("int"))
    )
    return (
        future.join(seasonal, "OrderMonth", "left")
        .select(
            "OrderYear",
            "OrderMonth",
            "Step",
            trend.alias("Trend"),
            F.coalesce(F.col("Seasonal"), F.lit(1.0)).alias("Seasonal"),
        )
        .withColumn("ForecastRevenue", F.greatest(F.col("Trend") * F.col("Seasonal"), F.lit(0.0)))
        .select("OrderYear", "OrderMonth", "Step", "ForecastRevenue", "Trend", "Seasonal")
        .orderBy("Step")
    )

