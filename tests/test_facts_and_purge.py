"""Spread amounts, product classes and purged customers against loops over a few rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from spokes.operators import facts, purge
from spokes.sources.schemas import SALES_TABLES

DAY = dt.datetime(2026, 1, 5)
HEADERS = "SalesOrderID long, OrderDate timestamp_ntz, CustomerID long, SubTotal decimal(19,4), TaxAmt decimal(19,4), Freight decimal(19,4)"
LINES = "SalesOrderID long, SalesOrderDetailID long, ProductID long, OrderQty smallint, UnitPrice decimal(19,4), UnitPriceDiscount decimal(19,4)"


def made_up_lines(rng: random.Random) -> list[tuple]:
    """Order 1 holds a third of the lines, order 2 only free ones, order 3's add up to nothing; order 99 has no header."""
    rows = []
    for k in range(300):
        order = 1 if k % 3 == 0 else rng.choice([2, 4, 5, 6, 7, 99])
        price = Decimal(0) if order == 2 else Decimal(rng.randint(1, 99999)) / 10000
        rows.append((order, k, rng.randint(1, 12), rng.randint(1, 9), price, rng.choice([Decimal(0), Decimal("0.15"), None])))
    return [*rows, (3, 300, 1, 1, Decimal(5), Decimal(0)), (3, 301, 1, 1, Decimal(5), Decimal(2)), (3, 302, 1, 4, Decimal(0), Decimal(0))]


def total_of(line: tuple) -> Decimal:
    return Decimal(0) if line[5] is None else line[3] * line[4] * (1 - line[5])


def test_amounts_are_spread_over_lines(spark):
    rng = random.Random(3)
    lines = made_up_lines(rng)
    headers = [(k, DAY, k, Decimal(rng.randint(-99, 9999999)) / 10000, Decimal("0.0001"), Decimal(-7)) for k in range(1, 9)]  # order 8 has no lines
    expected = {}
    for order, _, _, *amounts in headers:
        own = sorted((x for x in lines if x[0] == order), key=lambda x: x[1])
        totals = [total_of(x) for x in own]
        totals = totals if sum(totals) else [Decimal(1)] * len(own)
        given = [Decimal(0)] * 3
        for k, line in enumerate(own, 1):
            upto = [(a * sum(totals[:k]) / sum(totals)).quantize(Decimal("0.0001"), ROUND_HALF_UP) for a in amounts]
            expected[order, line[1]] = [a - b for a, b in zip(upto, given, strict=True)]
            given = upto
        if not own:
            expected[order, None] = amounts
    products = spark.createDataFrame([(k, k % 4) for k in range(1, 11)], "ProductID long, ProductCategoryID long")
    inputs = spark.createDataFrame(headers, HEADERS), spark.createDataFrame(lines, LINES), products
    for lines_per_piece in (7, facts.LINES_PER_PIECE):
        found = facts.sales_facts(*inputs, lines_per_piece).collect()
        assert {(r.SalesOrderID, r.SalesOrderDetailID): [r.SubTotal, r.TaxAmt, r.Freight] for r in found} == expected
        assert len(found) == len(expected) and all(r.TotalRevenue == r.SubTotal + r.TaxAmt + r.Freight for r in found)
        assert all(r.ProductCategoryID == (r.ProductID % 4 if r.ProductID and r.ProductID < 11 else None) for r in found)
        assert all(r.LineTotal is None for r in found if r.SalesOrderDetailID is None)
    assert facts.sales_facts(inputs[0].limit(0), *inputs[1:]).count() == 0
    assert facts.sales_facts(inputs[0], inputs[1].limit(0), products).count() == len(headers)


def test_product_classes(spark):
    lines = made_up_lines(random.Random(4))
    ids = [*range(1, 10), 50, 51]  # some products are unknown, some never sold
    revenue = {p: sum((total_of(x) for x in lines if x[2] == p), Decimal(0)) for p in ids}
    whole, before, expected = sum(revenue.values()), Decimal(0), []
    for position, p in enumerate(sorted(ids, key=lambda p: (-revenue[p], p)), 1):
        kind = "C" if revenue[p] <= 0 else "A" if before * 100 < whole * 80 else "B" if before * 100 < whole * 95 else "C"
        before += revenue[p]
        expected.append((p, position, revenue[p], before, kind))
    products, sold = spark.createDataFrame([(p,) for p in ids], "ProductID long"), spark.createDataFrame(lines, LINES)
    assert sorted(map(tuple, facts.product_abc_classes(products, sold).collect()), key=lambda r: r[1]) == expected
    assert {r.Class for r in facts.product_abc_classes(products, sold.limit(0)).collect()} == {"C"}
    assert facts.product_abc_classes(products.limit(0), sold).count() == 0


def test_purge_keeps_what_others_use(spark):
    def table(name: str, columns: str, rows: list[tuple]):
        given = [dict(zip(columns.split(), r, strict=True)) | {"ModifiedDate": DAY, "rowguid": f"{name}{k}"} for k, r in enumerate(rows)]
        schema = SALES_TABLES[name].schema
        return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in given], schema)

    tables = {
        "customer_accounts": table("customer_accounts", "CustomerID", [(1,), (2,), (3,), (3,)]),
        "account_addresses": table("account_addresses", "CustomerID AddressID", [(1, 10), (1, 11), (2, 11), (3, 12), (4, 14)]),
        "postal_addresses": table("postal_addresses", "AddressID", [(k,) for k in range(10, 18)]),
        "order_headers": table("order_headers", "SalesOrderID CustomerID ShipToAddressID BillToAddressID", [(100, 1, 15, None), (101, 2, 12, 16), (102, 3, 13, 15)]),
        "order_lines": table("order_lines", "SalesOrderID SalesOrderDetailID", [(100, 1), (101, 2), (102, 3), (103, 4)]),
    }
    asked = spark.createDataFrame([(1,), (3,), (3,), (4,), (None,)], "CustomerID long")  # customer 4 has no row
    left, removed = purge.purge_customers(tables, asked, lambda df: df.checkpoint())
    assert sorted(map(tuple, removed.collect())) == sorted(
        [("customer_accounts", k) for k in ("1", "3")]
        + [("account_addresses", k) for k in ("1|10", "1|11", "3|12", "4|14")]
        + [("postal_addresses", k) for k in ("10", "13", "14", "15")]
        + [("order_headers", k) for k in ("100", "102")]
        + [("order_lines", k) for k in ("100|1", "102|3")]
    )
    keys = {name: sorted(r[0] for r in df.select(SALES_TABLES[name].primary_key[-1]).collect()) for name, df in left.items()}
    assert keys == {"customer_accounts": [2], "account_addresses": [11], "postal_addresses": [11, 12, 16, 17], "order_headers": [101], "order_lines": [2, 4]}
    assert all(df.columns == tables[name].columns for name, df in left.items())
    assert purge.purge_customers(left, asked, lambda df: df.checkpoint())[1].count() == 0
