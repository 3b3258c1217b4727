"""Hand-built rows for the corner cases of the sales operators.

All names, e-mails and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import data_root
from spokes.functions.money import format_money, line_total, rounded_mean
from spokes.functions.status import order_status_text, register_status_function
from spokes.functions.text import ci_key
from spokes.jobs import entities as entity_jobs
from spokes.jobs.report import report_model
from spokes.operators import catalog, integrity, sales
from spokes.plans.measures import GroupBy
from spokes.sources.committed import TableFolder
from spokes.sources.schemas import ORDER_HEADERS, PRODUCT_CATEGORIES, PRODUCTS

D = Decimal
T0 = dt.datetime(2024, 1, 1)


def headers_df(spark, rows):
    """rows: (SalesOrderID, CustomerID, SubTotal, TaxAmt, Freight, OrderDate)."""
    full = []
    for oid, cid, sub, tax, frt, when in rows:
        values = dict.fromkeys(ORDER_HEADERS.column_names)
        values.update(
            SalesOrderID=oid, CustomerID=cid, SubTotal=D(sub), TaxAmt=D(tax), Freight=D(frt),
            OrderDate=when, DueDate=when, Status=1, RevisionNumber=0, ShipMethod="X", ModifiedDate=when,
            rowguid=f"g{oid}",
        )
        full.append(tuple(values[c] for c in ORDER_HEADERS.column_names))
    return spark.createDataFrame(full, ORDER_HEADERS.schema)


def test_customer_without_orders_is_not_ranked(spark):
    customers = spark.createDataFrame(
        [(1, "Ann", "Lee", "A Co"), (2, "Bo", None, "B Co")], "CustomerID long, FirstName string, LastName string, CompanyName string"
    )
    headers = headers_df(spark, [(10, 2, "5.005", "0", "0", T0), (11, 2, "0", "0", "0", T0)])
    rows = sales.top_customers(customers, headers, 10).collect()
    assert [(r.CustomerID, r.CustomerName, r.TotalOrders, r.TotalRevenue) for r in rows] == [(2, None, 2, D("5.01"))]


def test_line_total_is_exact(spark):
    df = spark.createDataFrame([(3, D("10"), D("0.1"))], "q smallint, p decimal(19,4), d decimal(19,4)")
    assert df.select(line_total("q", "p", "d")).first()[0] == D("27")
    big = spark.createDataFrame([(32767, D("999999999999999.9999"), D("0.0001"))], "q smallint, p decimal(19,4), d decimal(19,4)")
    exact = D(32767) * D("999999999999999.9999") * (1 - D("0.0001"))
    assert big.select(line_total("q", "p", "d")).first()[0] == exact


def test_value_segments_at_the_thresholds(spark):
    headers = headers_df(
        spark,
        [(1, 1, "9999.99", "0", "0", T0), (2, 2, "10000", "0", "0", T0), (3, 3, "49999.99", "0", "0", T0), (4, 4, "50000", "0", "0", T0)],
    )
    seg = {r.CustomerID: r.CustomerSegment for r in sales.customer_value(headers).collect()}
    assert seg == {1: "Entry Level", 2: "Mid Value", 3: "Mid Value", 4: "High Value"}


def test_rounded_mean_rounds_once(spark):
    # 3 orders totalling 0.0150: mean 0.005 exactly -> 0.01 (half away from zero)
    # 3 orders totalling 0.0149: mean 0.0049666.. -> 0.00
    df = spark.createDataFrame([(D("0.0150"), 3), (D("0.0149"), 3), (D("-0.0150"), 3), (D("1"), 0)], "s decimal(38,4), n long")
    got = [r[0] for r in df.select(rounded_mean("s", "n", 4, 2)).collect()]
    assert got == [D("0.01"), D("0.00"), D("-0.01"), None]


def test_customer_segments_average_of_rounded_averages(spark):
    headers = headers_df(
        spark,
        [(1, 1, "10", "0", "0", T0), (2, 1, "20", "0", "0", T0), (3, 2, "100", "0", "0", T0)],
    )
    rows = sales.customer_segments(headers, high=1000, mid=500).collect()
    assert len(rows) == 1
    # means 15.00 and 100.00 -> 57.5000, not the order-weighted 43.33
    assert rows[0].AvgOrderValue == D("57.5000") and rows[0].SegmentRevenue == D("130.00")


def test_stale_cutoff_is_strict(spark):
    as_of = dt.datetime(2025, 3, 1)
    cutoff = dt.datetime(2024, 3, 1)
    products = spark.createDataFrame(
        [(1, "a", "P-1", D("5"), T0, None), (2, "b", "P-2", D("4"), T0, None), (3, "c", "P-3", D("3"), T0, None)],
        "ProductID long, Name string, ProductNumber string, ListPrice decimal(19,4), SellStartDate timestamp_ntz, SellEndDate timestamp_ntz",
    )
    lines = spark.createDataFrame([(10, 1), (11, 2)], "SalesOrderID long, ProductID long")
    headers = headers_df(
        spark, [(10, 1, "1", "0", "0", cutoff), (11, 1, "1", "0", "0", cutoff - dt.timedelta(seconds=1))]
    )
    rows = {r.ProductID: r.LastOrderDate for r in sales.stale_products(products, lines, headers, as_of).collect()}
    assert rows == {2: "2024-02-29", 3: "Never"}


def test_leap_day_cutoff(spark):
    products = spark.createDataFrame(
        [(1, "a", "P-1", D("5"), T0, None)],
        "ProductID long, Name string, ProductNumber string, ListPrice decimal(19,4), SellStartDate timestamp_ntz, SellEndDate timestamp_ntz",
    )
    lines = spark.createDataFrame([(10, 1)], "SalesOrderID long, ProductID long")
    # 29 February 2024 minus a year is 28 February 2023; an order on that day is not stale
    headers = headers_df(spark, [(10, 1, "1", "0", "0", dt.datetime(2023, 2, 28))])
    assert sales.stale_products(products, lines, headers, dt.datetime(2024, 2, 29)).count() == 0


def _categories(spark, rows):
    data = [(i, p, n, f"g{i}", T0) for i, p, n in rows]
    return spark.createDataFrame(data, PRODUCT_CATEGORIES.schema)


def test_category_tree_edges(spark):
    cats = _categories(
        spark,
        [(1, None, "root"), (2, 1, "child"), (3, 2, "grandchild"), (4, 99, "orphan"), (5, 4, "below orphan"),
         (6, 7, "loop a"), (7, 6, "loop b"), (8, 8, "self"), (9, 6, "below loop")],
    )
    assert sorted(r.ProductCategoryID for r in catalog.all_categories(cats).collect()) == [2, 3]
    paths = {r.ProductCategoryID: (r.Depth, r.RootID, r.Path) for r in catalog.category_paths(cats).collect()}
    assert paths == {1: (0, 1, "root"), 2: (1, 1, "root > child"), 3: (2, 1, "root > child > grandchild")}
    unreachable = {r.ProductCategoryID: (r.Reason, r.MissingParent) for r in catalog.unreachable_categories(cats).collect()}
    assert unreachable == {
        4: ("missing parent", 99), 5: ("missing parent", 99),
        6: ("cycle", None), 7: ("cycle", None), 8: ("cycle", None), 9: ("cycle", None),
    }


def test_deep_tree_has_no_depth_limit(spark):
    depth = 150
    rows = [(1, None, "n1")] + [(i, i - 1, f"n{i}") for i in range(2, depth + 1)]
    paths = catalog.category_paths(_categories(spark, rows))
    assert paths.agg(F.max("Depth")).first()[0] == depth - 1


def test_status_text(spark):
    df = spark.createDataFrame([(0,), (1,), (6,), (7,), (8,), (None,)], "Status smallint")
    got = [r[0] for r in df.select(order_status_text("Status")).collect()]
    assert got == ["** Invalid **", "In process", "Cancelled", "** Invalid **", "** Invalid **", "** Invalid **"]
    register_status_function(spark)
    assert spark.sql("SELECT order_status_text(5)").first()[0] == "Shipped"


def test_money_format(spark):
    df = spark.createDataFrame([(D("-1234.565"),), (D("0"),), (D("1234.5"),), (None,)], "x decimal(38,4)")
    assert [r[0] for r in df.select(format_money("x")).collect()] == ["($1,234.57)", "$0.00", "$1,234.50", None]


def test_unique_check_ignores_case_and_trailing_blanks(spark):
    def product(i, name):
        values = dict.fromkeys(PRODUCTS.column_names)
        values.update(ProductID=i, Name=name, ProductNumber=f"P{i}", rowguid=f"g{i}", ModifiedDate=T0)
        return tuple(values[c] for c in PRODUCTS.column_names)

    products = spark.createDataFrame(
        [product(1, "a"), product(2, "A "), product(3, " a"), product(4, None), product(5, None)], PRODUCTS.schema
    )
    rows = {(r.ConstraintName, r.Value): r.Rows for r in integrity.check_unique({"products": products}).collect()}
    assert rows == {("unique:Name", "A "): 2, ("unique:Name", None): 2}


def test_check_rules_only_false_fails(spark):
    def product(i, weight):
        values = dict.fromkeys(PRODUCTS.column_names)
        values.update(ProductID=i, ListPrice=D(1), StandardCost=D(1), Weight=weight, SellStartDate=T0, ProductNumber="x")
        return tuple(values[c] for c in PRODUCTS.column_names)

    products = spark.createDataFrame([product(1, None), product(2, D("0")), product(3, D("1"))], PRODUCTS.schema)
    rows = [(r.ConstraintName, r.RowKey) for r in integrity.check_rules({"products": products}).collect()]
    assert rows == [("Weight > 0", "2")]


def test_customer_information_table_function(spark):
    from spokes.operators.customers import register_customer_information_function

    customers = spark.createDataFrame(
        [(1, "Ann", "Lee"), (2, "Bo", None)], "CustomerID long, FirstName string, LastName string"
    )
    register_customer_information_function(customers)
    assert [tuple(r) for r in spark.sql("SELECT * FROM customer_information(2)").collect()] == [(2, "Bo", None)]
    assert spark.sql("SELECT * FROM customer_information(3)").count() == 0
    ids = spark.createDataFrame([(1,), (3,)], "id long")
    ids.createOrReplaceTempView("wanted_ids")
    rows = spark.sql("SELECT f.* FROM wanted_ids, LATERAL customer_information(wanted_ids.id) f").collect()
    assert [r.CustomerID for r in rows] == [1]


def test_sales_table_total_row(spark):
    from spokes.plans.measures import ReportModel
    from spokes.plans.report import sales_by_product

    products = spark.createDataFrame(
        [(1, "Bike", None), (2, "bike ", None), (3, None, None)], "ProductID long, Name string, ProductCategoryID long"
    )
    lines = spark.createDataFrame(
        [(10, 1, 1, D("10"), D("0")), (11, 1, 2, D("5"), D("0")), (12, 2, 3, D("1"), None), (13, 9, 4, D("2"), D("0"))],
        "SalesOrderID long, SalesOrderDetailID long, ProductID long, UnitPrice decimal(19,4), UnitPriceDiscount decimal(19,4)",
    ).withColumn("OrderQty", F.lit(2).cast("smallint"))
    empty = spark.createDataFrame([], "CustomerID long")
    headers = spark.createDataFrame([], "SalesOrderID long, CustomerID long")
    cats = spark.createDataFrame([], "ProductCategoryID long, Name string")
    model = ReportModel(empty, products, cats, headers, lines)
    rows = {(r.Name, r.IsTotal): (r.TotalQuantity, r.TotalLineRevenue, r.AvgUnitPrice) for r in sales_by_product(model, total=True).collect()}
    # 'Bike' and 'bike ' are one group; the NULL group holds the unnamed and the unknown product
    assert rows[("Bike", False)] == (4, D("30"), D("7.5000"))
    assert rows[(None, False)] == (4, D("4"), D("1.5000"))
    assert rows[(None, True)] == (8, D("34"), D("4.5000"))


def test_validate_batch_rejects_or_quarantines(spark):
    import pytest

    def product(i, price):
        values = dict.fromkeys(PRODUCTS.column_names)
        values.update(ProductID=i, ListPrice=D(price), StandardCost=D(1), SellStartDate=T0, ProductNumber=f"P{i}",
                      rowguid=f"g{i}", ModifiedDate=T0)
        return tuple(values[c] for c in PRODUCTS.column_names)

    products = spark.createDataFrame([product(1, "5"), product(2, "-1")], PRODUCTS.schema)
    with pytest.raises(ValueError):
        integrity.validate_batch({"products": products}, "products")
    good, bad, violations = integrity.validate_batch({"products": products}, "products", quarantine=True)
    assert [r.ProductID for r in good.collect()] == [1] and [r.ProductID for r in bad.collect()] == [2]
    assert [r.ConstraintName for r in violations.collect()] == ["ListPrice >= 0"]


def test_latest_version_rules_agree(spark):
    import os

    from helpers import data_root, rows_of
    from spokes.sources.tables import SalesData, current_rows, latest_by_window

    d = SalesData(spark, os.path.join(data_root(), "odd"))
    for table, key in (("order_headers", "SalesOrderID"), ("customer_accounts", "CustomerID")):
        raw = d.raw(table)
        assert rows_of(current_rows(raw, key)) == rows_of(latest_by_window(raw, key))


def test_error_log_ids_and_text(spark):
    violations = spark.createDataFrame(
        [("products", "not_null:Name", "7"), ("order_lines", "fk:ProductID", "1|2"), ("products", "Weight > 0", "3")],
        "TableName string, ConstraintName string, RowKey string",
    )
    log = integrity.log_errors(violations, dt.datetime(2026, 7, 1), "loader", first_id=5)
    rows = sorted(log.collect(), key=lambda r: r.ErrorLogID)
    assert [r.ErrorLogID for r in rows] == [5, 6, 7]
    assert {r.UserName for r in rows} == {"loader"} and all("1|2" in r.ErrorMessage or r.ErrorProcedure == "products" for r in rows)
    text = {r.ErrorLogID: r.ErrorText for r in integrity.format_errors(log).collect()}
    assert text[5] == "Error 547, Severity 16, State 1, Procedure order_lines, Line 0"
    nulls = spark.createDataFrame(
        [(1, 50000, None, 1, None, 3, "m"), (2, 50000, 16, 1, None, 3, "m")],
        "ErrorLogID long, ErrorNumber int, ErrorSeverity int, ErrorState int, ErrorProcedure string, ErrorLine int, ErrorMessage string",
    )
    got = {r.ErrorLogID: r.ErrorText for r in integrity.format_errors(nulls).collect()}
    assert got == {1: None, 2: "Error 50000, Severity 16, State 1, Procedure -, Line 3"}


def test_read_entity_by_email_ignoring_case(spark):
    import os

    import pytest

    from helpers import data_root
    from spokes.functions.text import ci_key
    from spokes.jobs.entities import read_entity

    folder = os.path.join(data_root(), "sf0.01")
    first = read_entity(spark, folder, "Customers", where=F.col("EmailAddress").isNotNull(), limit=1).first()
    shouted = F.lit(first.EmailAddress.upper() + "  ")
    found = read_entity(spark, folder, "Customers", where=ci_key("EmailAddress") == ci_key(shouted))
    assert first.CustomerID in [r.CustomerID for r in found.collect()]
    assert "PasswordHash" not in found.columns
    with pytest.raises(ValueError):
        read_entity(spark, folder, "Address")


def test_best_offer_ties_go_to_lowest_id(spark):
    from spokes.operators.offers import offer_eligible_lines
    from spokes.sources.schemas import OFFERS

    def offer(i, pct, lo=None, hi=None):
        values = dict.fromkeys(OFFERS.column_names)
        values.update(SpecialOfferID=i, DiscountPct=D(pct), StartDate=dt.datetime(2024, 1, 1),
                      EndDate=dt.datetime(2024, 3, 31), MinQty=lo, MaxQty=hi)
        return tuple(values[c] for c in OFFERS.column_names)

    offers = spark.createDataFrame(
        [offer(7, "0.1000"), offer(3, "0.1000"), offer(9, "0.0500"), offer(5, "0.4000", 10, 20), offer(6, "0")], OFFERS.schema
    )
    lines = spark.createDataFrame([(1, 100, 1), (2, 100, 15), (3, 101, 1)], "SalesOrderDetailID long, SalesOrderID long, OrderQty smallint")
    headers = spark.createDataFrame(
        [(100, dt.datetime(2024, 3, 31)), (101, dt.datetime(2024, 3, 31, 10))], "SalesOrderID long, OrderDate timestamp_ntz"
    )
    got = {r.SalesOrderDetailID: (r.SpecialOfferID, r.DiscountPct, r.FittingOffers) for r in offer_eligible_lines(offers, lines, headers).collect()}
    assert got == {1: (3, D("0.1000"), 3), 2: (5, D("0.4000"), 4)}


def test_busy_day_is_split_among_tasks(spark):
    """Nearly all lines fall on one day; lines without a quantity and orders without a date fit no offer."""
    from spokes.operators.offers import offer_eligible_lines

    day = dt.datetime(2024, 3, 5)
    offers = spark.createDataFrame(
        [(1, D("0.1000"), dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31), None, None)],
        "SpecialOfferID int, DiscountPct decimal(10,4), StartDate timestamp_ntz, EndDate timestamp_ntz, MinQty int, MaxQty int",
    )
    lines = spark.range(20_000).selectExpr("id AS SalesOrderDetailID", "id % 1000 AS SalesOrderID", "CAST(IF(id < 10, NULL, 1) AS smallint) AS OrderQty")
    orders = [(k, None if k == 999 else day + dt.timedelta(days=k) if k < 20 else day) for k in range(1000)]
    headers = spark.createDataFrame(orders, "SalesOrderID long, OrderDate timestamp_ntz")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = offer_eligible_lines(offers, lines, headers)
        assert {r.SalesOrderDetailID for r in found.collect()} == {k for k in range(10, 20_000) if k % 1000 != 999}
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "skew=true" in plan


def test_rounded_mean_matches_decimal_arithmetic(spark):
    import random
    from decimal import ROUND_HALF_UP, localcontext

    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        n = rng.choice([1, 2, 3, 7, 9, 1000, 123457])
        units = rng.randint(-10**12, 10**12)
        # include exact ties: totals that make the mean end in 5 at the next place
        if rng.random() < 0.2:
            units = n * (rng.randint(-10**6, 10**6) * 100 + 50)
        rows.append((D(units).scaleb(-4), n))
    df = spark.createDataFrame(rows, "s decimal(38,4), n long")
    got = [r[0] for r in df.select(rounded_mean("s", "n", 4, 2)).collect()]
    with localcontext() as ctx:
        ctx.prec = 80  # far more digits than any tie needs, so the one rounding decides
        want = [(s / n).quantize(D("0.01"), rounding=ROUND_HALF_UP) for s, n in rows]
    assert got == want, [(r, g, w) for r, g, w in zip(rows, got, want) if g != w][:3]


def test_inserts_keep_the_rows_that_were_there(spark, scratch):
    folder = f"{data_root()}/sf0.001"
    for job, table in ((entity_jobs.insert_customers, "customer_accounts"), (entity_jobs.create_orders, "order_headers")):
        out = f"{scratch}/{uuid.uuid4().hex}"
        added = job(spark, folder, out_dir=out).count()
        assert TableFolder(spark, out).read(table).count() == spark.read.parquet(f"{folder}/{table}.parquet").count() + added


def test_both_small_sigmas_and_one_carriage_return(spark):
    row = spark.createDataFrame([("ΝΙΚΟΣ.Π@X", "νικος.π@x ")], "a string, b string").select((ci_key("a") == ci_key("b")).alias("same")).first()
    assert row.same


def test_total_repeats_where_the_grouping_reaches_no_measure(spark):
    data_dir = f"{data_root()}/sf0.001"
    model = report_model(spark, data_dir)
    colors = {r[0] for r in spark.read.parquet(f"{data_dir}/products.parquet").select("Color").distinct().collect()}
    total = model.summarize(["customer_count"]).first()[0]
    rows = model.summarize(["customer_count"], GroupBy("products", "Color", lambda: F.col("Color"))).collect()
    assert len(rows) == len(colors) and {r[0] for r in rows} == colors
    assert {r[1] for r in rows} == {total}
    named = model.summarize(["customer_count"], GroupBy("products", "Color", lambda: ci_key("Color"), lambda: F.col("Color"))).collect()
    assert {r[1] for r in named} == {total}
