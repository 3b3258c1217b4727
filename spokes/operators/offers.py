"""Matching order lines to discount offers: a range join.

An offer fits a line when the order date falls in the offer's date range
and the quantity in its quantity range, so lines sharing an order date and
a quantity share their offers: matching works on those distinct pairs.  Spark has no range join, and a
join without an equality key would compare every line with every offer.
Instead each offer is expanded to the calendar months its date range
touches, lines get the month of their order date, and the two meet on the
month; the exact date and quantity conditions are then a filter.  Each
line only meets the offers active in its own month.

The expanded offers are spread over ``salt`` sub-keys per month so a busy
month is not one task; adaptive execution broadcasts them instead when
their measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ids are ints, so MAX_ID - id lies in [0, 2^32) and fits below ID_SPAN
MAX_ID = 2_147_483_647
ID_SPAN = 10**10


def _month_index(ts: F.Column) -> F.Column:
    return F.year(ts) * 12 + F.month(ts) - 1


def offer_months(offers: DataFrame) -> DataFrame:
    """Offers that can fit anything, one row per month their date range touches."""
    usable = offers.where(
        (F.col("DiscountPct") > 0)
        & F.col("StartDate").isNotNull()
        & F.col("EndDate").isNotNull()
        & (F.col("StartDate") <= F.col("EndDate"))
    )
    return usable.select(
        "SpecialOfferID",
        "DiscountPct",
        "StartDate",
        "EndDate",
        F.coalesce(F.col("MinQty"), F.lit(0)).alias("_min"),
        F.col("MaxQty").alias("_max"),
        F.explode(F.sequence(_month_index(F.col("StartDate")), _month_index(F.col("EndDate")))).alias("_month"),
    )


def offer_eligible_lines(offers: DataFrame, lines: DataFrame, headers: DataFrame, salt: int = 16) -> DataFrame:
    """For each line with a fitting offer: the best offer (highest DiscountPct, then lowest id) and the count.

    Whether an offer fits depends only on the line's order date and
    quantity, so the range join runs on the distinct (OrderDate, OrderQty)
    pairs -- far fewer than lines -- and its result is joined back to the
    lines on that pair with an ordinary equi-join.
    """
    dated = lines.select("SalesOrderDetailID", "SalesOrderID", "OrderQty").join(
        headers.select("SalesOrderID", "OrderDate"), "SalesOrderID"
    )
    pairs = dated.select("OrderDate", "OrderQty").distinct().withColumn("_month", _month_index(F.col("OrderDate")))
    # Offers meet pairs on (month, salt): every offer-month is copied to each
    # salt and every pair hashed to one, so a busy month is spread over
    # `salt` tasks.  Adaptive execution measures the offer side once it is
    # materialized and broadcasts it when it is under the broadcast threshold
    # -- a size checked at run time, not assumed.
    months = offer_months(offers).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    salted_pairs = pairs.withColumn("_salt", F.pmod(F.hash("OrderDate", "OrderQty"), F.lit(salt)))
    candidates = salted_pairs.join(months, ["_month", "_salt"])
    fitting = candidates.where(
        (F.col("StartDate") <= F.col("OrderDate"))
        & (F.col("OrderDate") <= F.col("EndDate"))
        & (F.col("OrderQty") >= F.col("_min"))
        & (F.col("_max").isNull() | (F.col("OrderQty") <= F.col("_max")))
    )
    # best offer = highest DiscountPct, then lowest id, packed into one exact
    # integer (percent in 1/10000 units, then the id reversed) so that a plain
    # max -- a hash aggregation -- finds it
    pct_units = (F.col("DiscountPct") * F.lit(10_000)).cast("decimal(38,0)")
    reversed_id = F.lit(MAX_ID) - F.col("SpecialOfferID").cast("bigint")
    rank_key = (pct_units * F.lit(ID_SPAN).cast("decimal(11,0)") + reversed_id).cast("decimal(38,0)")
    best = fitting.groupBy("OrderDate", "OrderQty").agg(
        F.max(rank_key).alias("_best"),
        F.count(F.lit(1)).alias("FittingOffers"),
    )
    best_units = F.floor(F.col("_best") / F.lit(ID_SPAN)).cast("decimal(38,0)")
    best_id = F.lit(MAX_ID) - (F.col("_best") - best_units * F.lit(ID_SPAN))
    # with the month among the keys both sides are shuffled for this join, so
    # adaptive execution can split a busy day's lines; the best offers, already
    # grouped by date and quantity, would otherwise stay where they are and
    # hold the lines of each day to one task
    best = best.withColumn("_month", _month_index(F.col("OrderDate")))
    dated = dated.withColumn("_month", _month_index(F.col("OrderDate")))
    return dated.join(best, ["_month", "OrderDate", "OrderQty"]).select(
        "SalesOrderDetailID",
        best_id.cast("int").alias("SpecialOfferID"),
        (best_units / F.lit(10_000)).cast("decimal(10,4)").alias("DiscountPct"),
        "FittingOffers",
    )


def offer_eligible_lines_sql(offers_sql: str) -> str:
    return f"""
WITH o AS ({offers_sql}),
l AS (SELECT DISTINCT * FROM order_lines),
h AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) = 1),
f AS (
  SELECT l.SalesOrderDetailID, o.SpecialOfferID, o.DiscountPct
  FROM l JOIN h ON h.SalesOrderID = l.SalesOrderID
  JOIN o ON o.DiscountPct > 0 AND o.StartDate <= h.OrderDate AND h.OrderDate <= o.EndDate
        AND l.OrderQty >= coalesce(o.MinQty, 0) AND (o.MaxQty IS NULL OR l.OrderQty <= o.MaxQty))
SELECT SalesOrderDetailID,
       arg_max(SpecialOfferID, (DiscountPct, -SpecialOfferID)) AS SpecialOfferID,
       max(DiscountPct) AS DiscountPct,
       CAST(count(*) AS BIGINT) AS FittingOffers
FROM f GROUP BY SalesOrderDetailID
"""


def _offers_sql() -> str:
    from spokes.sources.offers import PARSE_OFFER_FEED_SQL

    return PARSE_OFFER_FEED_SQL


OFFER_ELIGIBLE_LINES_SQL = offer_eligible_lines_sql(_offers_sql())
