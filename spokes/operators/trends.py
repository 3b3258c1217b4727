"""How orders develop over time: returning customers and the backlog of open orders.

Both reduce the orders to one row per customer and month, or per day,
before anything is compared across time, so windows only ever see months
or days, however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.money import total_due
from spokes.functions.text import wall_clock
from spokes.operators.sales import CURRENT_HEADERS_SQL, DEFAULT_AS_OF

#: Order status codes that end an order without a shipment.
REJECTED, CANCELLED = 4, 6


def customer_retention(headers: DataFrame) -> DataFrame:
    """Customers and revenue per month of first order and month of order.

    A customer belongs to the month of their first order.  Months in which
    none of its customers ordered have no row.
    """
    month = F.trunc(F.col("OrderDate").cast("date"), "month")
    per_month = headers.groupBy("CustomerID", month.alias("_month")).agg(F.sum(total_due()).alias("_rev"))
    first = F.min("_month").over(Window.partitionBy("CustomerID"))
    months = lambda c: F.year(c) * 12 + F.month(c)
    per_cohort = (
        per_month.withColumn("CohortMonth", first)
        .groupBy("CohortMonth", (months("_month") - months("CohortMonth")).alias("MonthsSince"))
        .agg(F.count(F.lit(1)).alias("ActiveCustomers"), F.sum("_rev").cast("decimal(38,4)").alias("TotalRevenue"))
    )
    at_start = F.max(F.when(F.col("MonthsSince") == 0, F.col("ActiveCustomers"))).over(Window.partitionBy("CohortMonth"))
    return per_cohort.select("CohortMonth", "MonthsSince", at_start.alias("CohortCustomers"), "ActiveCustomers", "TotalRevenue")


CUSTOMER_RETENTION_SQL = f"""
WITH h AS ({CURRENT_HEADERS_SQL}),
c AS (SELECT CustomerID, CAST(date_trunc('month', min(OrderDate)) AS DATE) AS CohortMonth FROM h GROUP BY CustomerID)
SELECT CohortMonth,
       CAST(date_diff('month', CohortMonth, CAST(date_trunc('month', h.OrderDate) AS DATE)) AS INT) AS MonthsSince,
       (SELECT count(*) FROM c x WHERE x.CohortMonth = c.CohortMonth) AS CohortCustomers,
       count(DISTINCT h.CustomerID) AS ActiveCustomers,
       CAST(sum(h.SubTotal + h.TaxAmt + h.Freight) AS DECIMAL(38,4)) AS TotalRevenue
FROM h JOIN c ON c.CustomerID = h.CustomerID GROUP BY 1, 2
"""


def open_orders_by_day(headers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders waiting for shipment on every day from the first order to ``as_of``.

    An order is open from its order date to the day before it ships, and
    overdue on those of these days that are after its due date.  Rejected and
    cancelled orders are left out.  Each order adds to the day it opens and
    is taken off on the day it ships, so an order open for years costs no
    more than one that ships at once; running sums over the days do the rest.
    """
    last = wall_clock(as_of).cast("date")
    ordered, due, shipped = (F.col(c).cast("date") for c in ("OrderDate", "DueDate", "ShipDate"))
    late = F.greatest(ordered, F.date_add(due, 1))
    orders = headers.where(~F.col("Status").isin(REJECTED, CANCELLED)).select(
        ordered.alias("_ordered"), shipped.alias("_shipped"), late.alias("_late"), total_due().cast("decimal(38,4)").alias("_rev")
    )
    opens = F.coalesce(F.col("_shipped") > F.col("_ordered"), F.lit(True))
    turns_late = F.coalesce(F.col("_shipped") > F.col("_late"), F.lit(True))
    one = lambda condition: F.when(condition, 1).otherwise(0)
    none = F.lit(0).cast("decimal(38,4)")
    change = lambda day, n, overdue, revenue: F.struct(day.alias("Day"), n.alias("_open"), overdue.alias("_overdue"), revenue.alias("_rev"))
    changes = F.array(
        change(F.col("_ordered"), one(opens), F.lit(0), F.when(opens, F.col("_rev")).otherwise(none)),
        change(F.col("_late"), F.lit(0), one(turns_late), none),
        change(F.col("_shipped"), -one(opens), -one(turns_late), F.when(opens, (-F.col("_rev")).cast("decimal(38,4)")).otherwise(none)),
    )
    per_day = orders.select(F.inline(changes)).where(F.col("Day") <= last).groupBy("Day").agg(*[F.sum(c).alias(c) for c in ("_open", "_overdue", "_rev")])
    first = orders.agg(F.min("_ordered").alias("_first")).where(F.col("_first") <= last)
    days = first.select(F.explode(F.sequence("_first", last)).alias("Day"))
    so_far = Window.orderBy("Day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    total = lambda c, kind: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(kind)
    return days.join(per_day, "Day", "left").select(
        "Day",
        total("_open", "bigint").alias("OpenOrders"),
        total("_overdue", "bigint").alias("OverdueOrders"),
        total("_rev", "decimal(38,4)").alias("OpenRevenue"),
    )


OPEN_ORDERS_BY_DAY_SQL = f"""
WITH h AS (SELECT CAST(OrderDate AS DATE) AS o, CAST(DueDate AS DATE) AS d, CAST(ShipDate AS DATE) AS s,
                  SubTotal + TaxAmt + Freight AS r FROM ({CURRENT_HEADERS_SQL}) x WHERE Status NOT IN (4, 6)),
days AS (SELECT CAST(unnest(generate_series((SELECT min(o) FROM h), DATE '2026-07-01', INTERVAL 1 DAY)) AS DATE) AS Day)
SELECT Day, count(o) AS OpenOrders, count(o) FILTER (d < Day) AS OverdueOrders,
       CAST(coalesce(sum(r), 0) AS DECIMAL(38,4)) AS OpenRevenue
FROM days LEFT JOIN h ON o <= Day AND (s IS NULL OR Day < s) GROUP BY Day
"""
