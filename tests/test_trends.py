"""Returning customers and open orders against loops over a few rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from spokes.operators import trends

SCHEMA = (
    "SalesOrderID long, CustomerID long, Status int, OrderDate timestamp_ntz, DueDate timestamp_ntz, ShipDate timestamp_ntz, "
    "SubTotal decimal(19,4), TaxAmt decimal(19,4), Freight decimal(19,4)"
)
START, AS_OF = dt.datetime(2025, 11, 3), dt.datetime(2026, 3, 1)


def made_up_orders() -> list[tuple]:
    """One customer holds a third of the orders; some ship before they are ordered, some never, some after the last day."""
    rng = random.Random(5)
    later = lambda day, low, high: day + dt.timedelta(days=rng.randint(low, high), hours=rng.randint(0, 23))
    rows = []
    for k in range(300):
        ordered = later(START, 0, 140)
        shipped = later(ordered, -2, 40) if rng.random() < 0.8 else None
        rows.append((k, 1 if k % 3 == 0 else rng.randint(2, 40), rng.randint(1, 6), ordered, later(ordered, -1, 12), shipped, Decimal(rng.randint(1, 999999)) / 10000, Decimal("0.0001"), Decimal(2)))
    return rows


def test_open_orders(spark):
    rows = made_up_orders()
    counted = [r for r in rows if r[2] not in (4, 6)]
    day, expected = min(r[3] for r in counted).date(), []
    while day <= AS_OF.date():
        waiting = [r for r in counted if r[3].date() <= day and (r[5] is None or day < r[5].date())]
        expected.append((day, len(waiting), sum(r[4].date() < day for r in waiting), sum((sum(r[6:]) for r in waiting), Decimal(0))))
        day += dt.timedelta(days=1)
    orders = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, trends.open_orders_by_day(orders, AS_OF).collect())) == expected
    assert trends.open_orders_by_day(orders, START - dt.timedelta(days=9)).count() == 0
    assert trends.open_orders_by_day(orders.limit(0), AS_OF).count() == 0


def test_retention(spark):
    rows = made_up_orders()
    month = lambda t: t.year * 12 + t.month - 1
    first = {c: min(month(r[3]) for r in rows if r[1] == c) for c in {r[1] for r in rows}}
    expected = {}
    for r in rows:
        cohort = first[r[1]]
        active, revenue = expected.setdefault((dt.date(cohort // 12, cohort % 12 + 1, 1), month(r[3]) - cohort), (set(), []))
        active.add(r[1])
        revenue.append(sum(r[6:]))
    found = {(r.CohortMonth, r.MonthsSince): r for r in trends.customer_retention(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: (r.ActiveCustomers, r.TotalRevenue) for k, r in found.items()} == {k: (len(a), sum(v)) for k, (a, v) in expected.items()}
    assert all(r.CohortCustomers == len(expected[k[0], 0][0]) for k, r in found.items())
