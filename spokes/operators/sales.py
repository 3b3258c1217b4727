"""Sales analytics over order headers and lines.

Each function takes cleaned DataFrames (current headers, current customers,
order lines with repeats removed, catalog tables) and returns a lazy
DataFrame.  Plans aggregate the large fact tables *before* joining them to
dimensions, so the join sees one row per group instead of one per line,
and partial (map-side) aggregation absorbs hot keys such as a customer
holding a large share of all orders.

Each query has a DuckDB statement beside it (``*_SQL``) that states the
same result over the raw extracts; the test suite compares the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions.money import line_total, round_half_away, rounded_mean, total_due
from spokes.functions.status import order_status_text as status_text_col
from spokes.functions.text import attach_label, ci_key, concat_null, ranked_names, wall_clock, with_name_rank

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)

# --- shared DuckDB fragments (views named as the extracts) -------------------
CURRENT_HEADERS_SQL = (
    "SELECT * FROM order_headers "
    "QUALIFY row_number() OVER (PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) = 1"
)
CURRENT_CUSTOMERS_SQL = (
    "SELECT * FROM customer_accounts "
    "QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY ModifiedDate DESC) = 1"
)
UNIQUE_LINES_SQL = "SELECT DISTINCT * FROM order_lines"
LINE_TOTAL_SQL = (
    "CAST(OrderQty AS DECIMAL(5,0)) * UnitPrice * (1 - CAST(UnitPriceDiscount AS DECIMAL(9,4)))"
)


def _ts(value) -> F.Column:
    return wall_clock(value)


# --- top customers ------------------------------------------------------------
def top_customers(customers: DataFrame, headers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest subtotal revenue.

    Headers are current rows (one per SalesOrderID), so counting rows per
    customer equals counting distinct orders without a distinct aggregate.
    """
    per_customer = headers.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("TotalOrders"),
        F.sum("SubTotal").alias("_revenue"),
    )
    names = customers.select(
        "CustomerID",
        concat_null("FirstName", F.lit(" "), "LastName").alias("CustomerName"),
        "CompanyName",
    )
    return (
        per_customer.join(names, "CustomerID")
        .select(
            "CustomerID",
            "CustomerName",
            "CompanyName",
            "TotalOrders",
            round_half_away("_revenue", 2).alias("TotalRevenue"),
        )
        .orderBy(F.col("TotalRevenue").desc(), F.col("CustomerID").asc())
        .limit(n)
    )


TOP_CUSTOMERS_SQL = f"""
WITH h AS ({CURRENT_HEADERS_SQL}), c AS ({CURRENT_CUSTOMERS_SQL})
SELECT c.CustomerID,
       c.FirstName || ' ' || c.LastName AS CustomerName,
       c.CompanyName,
       CAST(count(DISTINCT h.SalesOrderID) AS BIGINT) AS TotalOrders,
       CAST(round(sum(h.SubTotal), 2) AS DECIMAL(38,2)) AS TotalRevenue
FROM c JOIN h ON h.CustomerID = c.CustomerID
GROUP BY c.CustomerID, c.FirstName, c.LastName, c.CompanyName
ORDER BY TotalRevenue DESC, c.CustomerID
LIMIT 10
"""


# --- monthly sales ------------------------------------------------------------
def monthly_sales(headers: DataFrame) -> DataFrame:
    """Orders, subtotal and tax per calendar month, oldest first."""
    return (
        headers.groupBy(F.year("OrderDate").alias("OrderYear"), F.month("OrderDate").alias("OrderMonth"))
        .agg(
            F.count(F.lit(1)).alias("TotalOrders"),
            F.sum("SubTotal").alias("_sub"),
            F.sum("TaxAmt").alias("_tax"),
        )
        .select(
            "OrderYear",
            "OrderMonth",
            "TotalOrders",
            round_half_away("_sub", 2).alias("SubTotal"),
            round_half_away("_tax", 2).alias("TaxAmount"),
            round_half_away("_sub", 2).alias("TotalRevenue"),
        )
        .orderBy("OrderYear", "OrderMonth")
    )


MONTHLY_SALES_SQL = f"""
WITH h AS ({CURRENT_HEADERS_SQL})
SELECT CAST(year(OrderDate) AS INT) AS OrderYear, CAST(month(OrderDate) AS INT) AS OrderMonth,
       CAST(count(*) AS BIGINT) AS TotalOrders,
       CAST(round(sum(SubTotal), 2) AS DECIMAL(38,2)) AS SubTotal,
       CAST(round(sum(TaxAmt), 2) AS DECIMAL(38,2)) AS TaxAmount,
       CAST(round(sum(SubTotal), 2) AS DECIMAL(38,2)) AS TotalRevenue
FROM h GROUP BY 1, 2 ORDER BY 1, 2
"""


# --- category revenue -----------------------------------------------------------
def _category_ranks(categories: DataFrame) -> DataFrame:
    """(comparison key, name, rank of the name within its key) for the category names."""
    named = categories.select(ci_key("Name").alias("_cat_key"), F.col("Name").alias("_cat_name"))
    return ranked_names(named, "_cat_key", "_cat_name")


def _product_category(products: DataFrame, categories: DataFrame, ranks: DataFrame, how: str = "inner") -> DataFrame:
    """ProductID with its direct category's comparison key and the rank of its name."""
    cats = with_name_rank(
        categories.select("ProductCategoryID", ci_key("Name").alias("_cat_key"), F.col("Name").alias("_cat_name")),
        ranks,
        "_cat_key",
        "_cat_name",
    ).select("ProductCategoryID", "_cat_key", "_name_rank")
    return products.select("ProductID", "ProductCategoryID").join(cats, "ProductCategoryID", how)


def category_revenue(categories: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, units and unit-price revenue per direct category name.

    Names equal but for case and trailing blanks form one group, labelled by
    its smallest member; the group carries the smallest name *rank* through
    the aggregation, so every aggregate over lines stays hash-based.
    """
    ranks = _category_ranks(categories)
    pc = _product_category(products, categories, ranks)
    joined = lines.select("SalesOrderID", "ProductID", "OrderQty", "UnitPrice").join(pc, "ProductID")
    per_category = joined.groupBy("_cat_key").agg(
        F.min("_name_rank").alias("_name_rank"),
        F.countDistinct("SalesOrderID").alias("TotalOrders"),
        F.sum("OrderQty").cast("bigint").alias("UnitsSold"),
        F.sum("UnitPrice").alias("_rev"),
    )
    return (
        attach_label(per_category, ranks, "_cat_key", "_cat_name", label="Category")
        .select("Category", "TotalOrders", "UnitsSold", round_half_away("_rev", 2).alias("CategoryRevenue"))
        .orderBy(F.col("CategoryRevenue").desc(), F.col("Category").asc_nulls_first())
    )


CATEGORY_REVENUE_SQL = f"""
WITH l AS ({UNIQUE_LINES_SQL})
SELECT min(c.Name) AS Category,
       CAST(count(DISTINCT l.SalesOrderID) AS BIGINT) AS TotalOrders,
       CAST(sum(l.OrderQty) AS BIGINT) AS UnitsSold,
       CAST(round(sum(l.UnitPrice), 2) AS DECIMAL(38,2)) AS CategoryRevenue
FROM l JOIN products p ON p.ProductID = l.ProductID
       JOIN product_categories c ON c.ProductCategoryID = p.ProductCategoryID
GROUP BY lower(rtrim(c.Name))
ORDER BY CategoryRevenue DESC
"""


# --- best sellers ---------------------------------------------------------------
def best_sellers(products: DataFrame, lines: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` products by units sold, with exact line revenue."""
    per_product = lines.groupBy("ProductID").agg(
        F.sum("OrderQty").cast("bigint").alias("TotalUnitsSold"),
        F.sum(line_total()).alias("_rev"),
    )
    return (
        per_product.join(
            products.select("ProductID", F.col("Name").alias("ProductName"), "ProductNumber", "Color", "ListPrice"),
            "ProductID",
        )
        .select(
            "ProductID",
            "ProductName",
            "ProductNumber",
            "Color",
            "ListPrice",
            "TotalUnitsSold",
            round_half_away("_rev", 2).alias("TotalRevenue"),
        )
        .orderBy(F.col("TotalUnitsSold").desc(), F.col("ProductID").asc())
        .limit(n)
    )


BEST_SELLERS_SQL = f"""
WITH l AS ({UNIQUE_LINES_SQL})
SELECT p.ProductID, p.Name AS ProductName, p.ProductNumber, p.Color, p.ListPrice,
       CAST(sum(l.OrderQty) AS BIGINT) AS TotalUnitsSold,
       CAST(round(sum({LINE_TOTAL_SQL}), 2) AS DECIMAL(38,2)) AS TotalRevenue
FROM l JOIN products p ON p.ProductID = l.ProductID
GROUP BY p.ProductID, p.Name, p.ProductNumber, p.Color, p.ListPrice
ORDER BY TotalUnitsSold DESC, p.ProductID
LIMIT 10
"""


# --- customer value and segments --------------------------------------------------
def customer_value(headers: DataFrame, high=50000, mid=10000) -> DataFrame:
    """Per ordering customer: total due, mean order value and value segment."""
    per_customer = headers.groupBy("CustomerID").agg(
        F.sum(total_due()).alias("_due"),
        F.count(F.lit(1)).alias("_orders"),
    )
    segment = (
        F.when(F.col("_due") >= F.lit(high), F.lit("High Value"))
        .when(F.col("_due") >= F.lit(mid), F.lit("Mid Value"))
        .otherwise(F.lit("Entry Level"))
    )
    return per_customer.select(
        "CustomerID",
        segment.alias("CustomerSegment"),
        F.lit(1).cast("bigint").alias("CustomerCount"),
        rounded_mean("_due", "_orders", 4, 2).alias("AvgOrderValue"),
        round_half_away("_due", 2).alias("SegmentRevenue"),
    ).orderBy(F.col("SegmentRevenue").desc(), F.col("CustomerID").asc())


def _rounded_mean_sql(total: str, count: str, scale_in: int, places: int) -> str:
    units = f"CAST({total} * {10 ** scale_in} AS HUGEINT)"
    if places >= scale_in:
        num, den = f"({units} * {10 ** (places - scale_in)})", f"CAST({count} AS HUGEINT)"
    else:
        num, den = units, f"(CAST({count} AS HUGEINT) * {10 ** (scale_in - places)})"
    return (
        f"CAST(sign({num}) * ((2 * abs({num}) + {den}) // (2 * {den})) AS DECIMAL(38,0))"
        f" / {10 ** places}"
    )


CUSTOMER_VALUE_ROWS_SQL = f"""
SELECT CustomerID,
       CASE WHEN sum(SubTotal + TaxAmt + Freight) >= 50000 THEN 'High Value'
            WHEN sum(SubTotal + TaxAmt + Freight) >= 10000 THEN 'Mid Value'
            ELSE 'Entry Level' END AS CustomerSegment,
       CAST(1 AS BIGINT) AS CustomerCount,
       CAST({_rounded_mean_sql("sum(SubTotal + TaxAmt + Freight)", "count(*)", 4, 2)} AS DECIMAL(38,2)) AS AvgOrderValue,
       CAST(round(sum(SubTotal + TaxAmt + Freight), 2) AS DECIMAL(38,2)) AS SegmentRevenue
FROM ({CURRENT_HEADERS_SQL}) h
GROUP BY CustomerID
"""
CUSTOMER_VALUE_SQL = CUSTOMER_VALUE_ROWS_SQL + "ORDER BY SegmentRevenue DESC, CustomerID\n"


def customer_segments(headers: DataFrame, high=50000, mid=10000) -> DataFrame:
    """Regroup :func:`customer_value` by segment.

    AvgOrderValue is the plain mean of the customers' rounded averages (a
    mean of means, not weighted by orders), rounded to 4 places.
    """
    per_customer = customer_value(headers, high, mid)
    return (
        per_customer.groupBy("CustomerSegment")
        .agg(
            F.count(F.lit(1)).alias("CustomerCount"),
            F.sum("AvgOrderValue").alias("_avg_sum"),
            F.sum("SegmentRevenue").alias("_rev"),
        )
        .select(
            "CustomerSegment",
            "CustomerCount",
            rounded_mean("_avg_sum", "CustomerCount", 2, 4).alias("AvgOrderValue"),
            F.col("_rev").cast("decimal(38,2)").alias("SegmentRevenue"),
        )
        .orderBy(F.col("SegmentRevenue").desc())
    )


CUSTOMER_SEGMENTS_SQL = f"""
SELECT CustomerSegment, CAST(count(*) AS BIGINT) AS CustomerCount,
       CAST({_rounded_mean_sql("sum(AvgOrderValue)", "count(*)", 2, 4)} AS DECIMAL(38,4)) AS AvgOrderValue,
       CAST(sum(SegmentRevenue) AS DECIMAL(38,2)) AS SegmentRevenue
FROM ({CUSTOMER_VALUE_ROWS_SQL}) v
GROUP BY CustomerSegment
ORDER BY SegmentRevenue DESC
"""


# --- stale products -----------------------------------------------------------
def stale_products(products: DataFrame, lines: DataFrame, headers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Products never ordered, or last ordered before ``as_of`` minus one year.

    ``max`` ignores repeated lines, so the raw lines can be used directly;
    the join to headers happens before the per-product aggregate because the
    order date lives on the header.
    """
    last = (
        lines.select("SalesOrderID", "ProductID")
        .join(headers.select("SalesOrderID", "OrderDate"), "SalesOrderID")
        .groupBy("ProductID")
        .agg(F.max("OrderDate").alias("_last"))
    )
    cutoff = _ts(as_of) - F.make_ym_interval(F.lit(1), F.lit(0))
    return (
        products.select(
            "ProductID",
            F.col("Name").alias("ProductName"),
            "ProductNumber",
            "ListPrice",
            "SellStartDate",
            "SellEndDate",
        )
        .join(last, "ProductID", "left")
        .where(F.col("_last").isNull() | (F.col("_last") < cutoff))
        .select(
            "ProductID",
            "ProductName",
            "ProductNumber",
            "ListPrice",
            "SellStartDate",
            "SellEndDate",
            F.coalesce(F.date_format("_last", "yyyy-MM-dd"), F.lit("Never")).alias("LastOrderDate"),
        )
        .orderBy(F.col("ListPrice").desc(), F.col("ProductID").asc())
    )


STALE_PRODUCTS_SQL = f"""
WITH last AS (
  SELECT l.ProductID, max(h.OrderDate) AS last_date
  FROM order_lines l JOIN ({CURRENT_HEADERS_SQL}) h ON h.SalesOrderID = l.SalesOrderID
  GROUP BY l.ProductID)
SELECT p.ProductID, p.Name AS ProductName, p.ProductNumber, p.ListPrice, p.SellStartDate, p.SellEndDate,
       coalesce(strftime(last.last_date, '%Y-%m-%d'), 'Never') AS LastOrderDate
FROM products p LEFT JOIN last ON last.ProductID = p.ProductID
WHERE last.last_date IS NULL OR last.last_date < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 1 YEAR
ORDER BY p.ListPrice DESC, p.ProductID
"""


# --- revenue by billing country ---------------------------------------------------
def revenue_by_country(headers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Orders and total revenue per billing country (compared ignoring case).

    ``addresses`` may hold exact copies of a row; they are collapsed here.
    """
    per_address = headers.groupBy("BillToAddressID").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum(total_due()).alias("_rev"),
    )
    # rows equal in AddressID are copies: distinct (id, country) pairs stay hash-aggregated
    countries = addresses.select(
        F.col("AddressID").alias("BillToAddressID"), ci_key("CountryRegion").alias("_key"), "CountryRegion"
    ).distinct()
    ranks = ranked_names(countries, "_key", "CountryRegion")
    per_country = (
        per_address.join(with_name_rank(countries, ranks, "_key", "CountryRegion"), "BillToAddressID", "left")
        .groupBy("_key")
        .agg(
            F.min("_name_rank").alias("_name_rank"),
            F.sum("_orders").cast("bigint").alias("Orders"),
            F.sum("_rev").cast("decimal(38,4)").alias("TotalRevenue"),
        )
    )
    return attach_label(per_country, ranks, "_key", "CountryRegion").select("CountryRegion", "Orders", "TotalRevenue")


REVENUE_BY_COUNTRY_SQL = f"""
WITH h AS ({CURRENT_HEADERS_SQL}),
     a AS (SELECT DISTINCT AddressID, CountryRegion FROM postal_addresses)
SELECT min(a.CountryRegion) AS CountryRegion, CAST(count(*) AS BIGINT) AS Orders,
       CAST(sum(h.SubTotal + h.TaxAmt + h.Freight) AS DECIMAL(38,4)) AS TotalRevenue
FROM h LEFT JOIN a ON a.AddressID = h.BillToAddressID
GROUP BY lower(rtrim(a.CountryRegion))
"""


# --- order status -------------------------------------------------------------
def order_status_text(headers: DataFrame) -> DataFrame:
    """Every current order with its readable status."""
    return headers.select("SalesOrderID", "Status", status_text_col("Status").alias("StatusText"))


ORDER_STATUS_TEXT_SQL = f"""
SELECT SalesOrderID, Status,
       CASE Status WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
                   WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled'
                   ELSE '** Invalid **' END AS StatusText
FROM ({CURRENT_HEADERS_SQL}) h
"""


def order_status_summary(headers: DataFrame) -> DataFrame:
    """Orders and revenue per status value, with the status text."""
    return (
        headers.groupBy("Status")
        .agg(F.count(F.lit(1)).alias("Orders"), F.sum(total_due()).cast("decimal(38,4)").alias("TotalRevenue"))
        .select("Status", status_text_col("Status").alias("StatusText"), "Orders", "TotalRevenue")
        .orderBy("Status")
    )


ORDER_STATUS_SUMMARY_SQL = f"""
SELECT Status,
       CASE Status WHEN 1 THEN 'In process' WHEN 2 THEN 'Approved' WHEN 3 THEN 'Backordered'
                   WHEN 4 THEN 'Rejected' WHEN 5 THEN 'Shipped' WHEN 6 THEN 'Cancelled'
                   ELSE '** Invalid **' END AS StatusText,
       CAST(count(*) AS BIGINT) AS Orders,
       CAST(sum(SubTotal + TaxAmt + Freight) AS DECIMAL(38,4)) AS TotalRevenue
FROM ({CURRENT_HEADERS_SQL}) h
GROUP BY Status ORDER BY Status
"""


# --- customer activity --------------------------------------------------------
def customer_activity(customer_ids: DataFrame, headers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per known customer with orders: counts, first/last order, revenue, recency.

    ``customer_ids`` only needs a CustomerID column; every version of a
    customer carries the same id, so the raw extract serves as well as the
    current rows for this semi-join.
    """
    per_customer = headers.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Orders"),
        F.min("OrderDate").alias("FirstOrderDate"),
        F.max("OrderDate").alias("LastOrderDate"),
        F.sum(total_due()).cast("decimal(38,4)").alias("TotalRevenue"),
    )
    return per_customer.join(customer_ids.select("CustomerID"), "CustomerID", "left_semi").select(
        "CustomerID",
        "Orders",
        "FirstOrderDate",
        "LastOrderDate",
        "TotalRevenue",
        F.datediff(F.to_date(_ts(as_of)), F.to_date("LastOrderDate")).cast("int").alias("DaysSinceLastOrder"),
    )


CUSTOMER_ACTIVITY_SQL = f"""
SELECT h.CustomerID, CAST(count(*) AS BIGINT) AS Orders,
       min(h.OrderDate) AS FirstOrderDate, max(h.OrderDate) AS LastOrderDate,
       CAST(sum(h.SubTotal + h.TaxAmt + h.Freight) AS DECIMAL(38,4)) AS TotalRevenue,
       CAST(date_diff('day', CAST(max(h.OrderDate) AS DATE), DATE '2026-07-01') AS INT) AS DaysSinceLastOrder
FROM ({CURRENT_HEADERS_SQL}) h
WHERE h.CustomerID IN (SELECT CustomerID FROM customer_accounts)
GROUP BY h.CustomerID
"""


# --- late shipments -------------------------------------------------------------
def late_shipments(headers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders shipped after their due date, or unshipped and past due at ``as_of``."""
    asof = _ts(as_of)
    late = (F.col("ShipDate") > F.col("DueDate")) | (F.col("ShipDate").isNull() & (F.col("DueDate") < asof))
    end = F.coalesce(F.col("ShipDate"), asof)
    return headers.where(late).select(
        "SalesOrderID",
        "CustomerID",
        "DueDate",
        "ShipDate",
        # timestamp_ntz difference is a day-time interval; its DAY field is
        # the whole days elapsed (the interval is positive here)
        F.extract(F.lit("DAY"), end - F.col("DueDate"))
        .cast("int")
        .alias("DaysLate"),
    )


LATE_SHIPMENTS_SQL = f"""
SELECT SalesOrderID, CustomerID, DueDate, ShipDate,
       CAST(floor((epoch_us(coalesce(ShipDate, TIMESTAMP '2026-07-01 00:00:00')) - epoch_us(DueDate)) / 86400000000.0) AS INT) AS DaysLate
FROM ({CURRENT_HEADERS_SQL}) h
WHERE ShipDate > DueDate OR (ShipDate IS NULL AND DueDate < TIMESTAMP '2026-07-01 00:00:00')
"""


# --- monthly category revenue -------------------------------------------------
def monthly_category_revenue(
    headers: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Units and exact line revenue per calendar month and direct category.

    Lines are first reduced to (month, product) totals; only those small
    totals meet the product and category dimensions.
    """
    dated = lines.select("SalesOrderID", "ProductID", "OrderQty", line_total().alias("_lt")).join(
        headers.select("SalesOrderID", F.year("OrderDate").alias("OrderYear"), F.month("OrderDate").alias("OrderMonth")),
        "SalesOrderID",
    )
    per_product = dated.groupBy("OrderYear", "OrderMonth", "ProductID").agg(
        F.sum("OrderQty").alias("_units"), F.sum("_lt").alias("_rev")
    )
    ranks = _category_ranks(categories)
    pc = _product_category(products, categories, ranks, "left").select("ProductID", "_cat_key", "_name_rank")
    per_category = (
        per_product.join(pc, "ProductID", "left")
        .groupBy("OrderYear", "OrderMonth", "_cat_key")
        .agg(
            F.min("_name_rank").alias("_name_rank"),
            F.sum("_units").cast("bigint").alias("UnitsSold"),
            F.sum("_rev").cast("decimal(38,8)").alias("LineRevenue"),
        )
    )
    return attach_label(per_category, ranks, "_cat_key", "_cat_name", label="Category").select(
        "OrderYear", "OrderMonth", "Category", "UnitsSold", "LineRevenue"
    )


MONTHLY_CATEGORY_REVENUE_SQL = f"""
WITH l AS ({UNIQUE_LINES_SQL}), h AS ({CURRENT_HEADERS_SQL})
SELECT CAST(year(h.OrderDate) AS INT) AS OrderYear, CAST(month(h.OrderDate) AS INT) AS OrderMonth,
       min(c.Name) AS Category,
       CAST(sum(l.OrderQty) AS BIGINT) AS UnitsSold,
       CAST(sum({LINE_TOTAL_SQL}) AS DECIMAL(38,8)) AS LineRevenue
FROM l JOIN h ON h.SalesOrderID = l.SalesOrderID
       LEFT JOIN products p ON p.ProductID = l.ProductID
       LEFT JOIN product_categories c ON c.ProductCategoryID = p.ProductCategoryID
GROUP BY 1, 2, lower(rtrim(c.Name))
"""


# --- order reconciliation -------------------------------------------------------
def order_reconciliation(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose subtotal differs from the sum of their line totals by a cent or more."""
    per_order = lines.groupBy("SalesOrderID").agg(
        F.sum(line_total()).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    line_sum = F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(38,8)")
    return (
        headers.select("SalesOrderID", "SubTotal")
        .join(per_order, "SalesOrderID", "left")
        .select(
            "SalesOrderID",
            "SubTotal",
            line_sum.alias("LineSum"),
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("LineCount"),
            (F.col("SubTotal") - line_sum).cast("decimal(38,8)").alias("Difference"),
        )
        .where(F.abs(F.col("Difference")) >= F.lit(0.01).cast("decimal(3,2)"))
    )


ORDER_RECONCILIATION_SQL = f"""
WITH l AS ({UNIQUE_LINES_SQL}),
     s AS (SELECT SalesOrderID, sum({LINE_TOTAL_SQL}) AS line_sum, count(*) AS n FROM l GROUP BY SalesOrderID),
     h AS ({CURRENT_HEADERS_SQL})
SELECT h.SalesOrderID, h.SubTotal,
       CAST(coalesce(s.line_sum, 0) AS DECIMAL(38,8)) AS LineSum,
       CAST(coalesce(s.n, 0) AS BIGINT) AS LineCount,
       CAST(h.SubTotal - coalesce(s.line_sum, 0) AS DECIMAL(38,8)) AS Difference
FROM h LEFT JOIN s ON s.SalesOrderID = h.SalesOrderID
WHERE abs(h.SubTotal - coalesce(s.line_sum, 0)) >= 0.01
"""


# --- revenue by the customer's own country -----------------------------------------
MAIN_OFFICE = "Main Office"


def revenue_by_customer_country(
    customer_ids: DataFrame, headers: DataFrame, account_addresses: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Customers, orders and total revenue per country of each customer's main office.

    A customer's main office is its linked address with AddressType
    'Main Office' (compared ignoring case and trailing blanks) of smallest
    AddressID among those that exist.  Orders of unknown customers are
    ignored; customers without a main office, or whose office has no
    country, form the NULL group.  Countries compare ignoring case and
    trailing blanks, labelled by the smallest spelling.
    """
    per_customer = headers.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(total_due()).alias("_rev")
    ).join(customer_ids.select("CustomerID").distinct(), "CustomerID", "left_semi")
    places = addresses.select("AddressID", ci_key("CountryRegion").alias("_key"), "CountryRegion").distinct()
    offices = (
        account_addresses.where(ci_key("AddressType") == ci_key(F.lit(MAIN_OFFICE)))
        .select("CustomerID", "AddressID")
        .join(places.select("AddressID"), "AddressID", "left_semi")
        .groupBy("CustomerID")
        .agg(F.min("AddressID").alias("AddressID"))
    )
    ranks = ranked_names(places, "_key", "CountryRegion")
    located = offices.join(with_name_rank(places, ranks, "_key", "CountryRegion"), "AddressID").select(
        "CustomerID", "_key", "_name_rank"
    )
    per_country = (
        per_customer.join(located, "CustomerID", "left")
        .groupBy("_key")
        .agg(
            F.min("_name_rank").alias("_name_rank"),
            F.count(F.lit(1)).alias("Customers"),
            F.sum("_orders").cast("bigint").alias("Orders"),
            F.sum("_rev").cast("decimal(38,4)").alias("TotalRevenue"),
        )
    )
    return attach_label(per_country, ranks, "_key", "CountryRegion").select(
        "CountryRegion", "Customers", "Orders", "TotalRevenue"
    )


REVENUE_BY_CUSTOMER_COUNTRY_SQL = f"""
WITH h AS ({CURRENT_HEADERS_SQL}),
a AS (SELECT DISTINCT AddressID, CountryRegion FROM postal_addresses),
o AS (SELECT CustomerID, min(AddressID) AS AddressID FROM account_addresses
      WHERE lower(rtrim(AddressType)) = 'main office' AND AddressID IN (SELECT AddressID FROM a)
      GROUP BY CustomerID),
c AS (SELECT h.CustomerID, count(*) AS n, sum(h.SubTotal + h.TaxAmt + h.Freight) AS r FROM h
      WHERE h.CustomerID IN (SELECT CustomerID FROM customer_accounts) GROUP BY h.CustomerID)
SELECT min(a.CountryRegion) AS CountryRegion, CAST(count(*) AS BIGINT) AS Customers,
       CAST(sum(c.n) AS BIGINT) AS Orders, CAST(sum(c.r) AS DECIMAL(38,4)) AS TotalRevenue
FROM c LEFT JOIN o ON o.CustomerID = c.CustomerID LEFT JOIN a ON a.AddressID = o.AddressID
GROUP BY lower(rtrim(a.CountryRegion))
"""


def also_bought_products(products: DataFrame, lines: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the ``n`` others that most orders hold together with it.

    Each order's distinct products are paired once, in id order, and counted
    in both directions afterwards.  Of a product's partners each task only
    hands on the best ``n``, however common the product is.
    """
    known = products.select("ProductID")
    baskets = lines.select("SalesOrderID", "ProductID").join(known, "ProductID", "left_semi").where("SalesOrderID IS NOT NULL")
    baskets = baskets.repartition("SalesOrderID").dropDuplicates(["SalesOrderID", "ProductID"])
    other = baskets.select("SalesOrderID", F.col("ProductID").alias("OtherProductID"))
    together = baskets.join(other, "SalesOrderID").where("ProductID < OtherProductID").groupBy("ProductID", "OtherProductID").agg(F.count(F.lit(1)).alias("OrdersTogether"))
    directions = F.array(F.struct("ProductID", "OtherProductID"), F.struct(F.col("OtherProductID").alias("ProductID"), F.col("ProductID").alias("OtherProductID")))
    ranked = together.select(F.inline(directions), "OrdersTogether").withColumn(
        "Rank", F.row_number().over(Window.partitionBy("ProductID").orderBy(F.desc("OrdersTogether"), "OtherProductID"))
    )
    orders = baskets.groupBy("ProductID").agg(F.count(F.lit(1)).alias("Orders"))
    return ranked.where(F.col("Rank") <= n).join(orders, "ProductID").select("ProductID", "Rank", "OtherProductID", "OrdersTogether", "Orders")


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT SalesOrderID, ProductID FROM order_lines WHERE ProductID IN (SELECT ProductID FROM products)),
t AS (SELECT x.ProductID, y.ProductID AS OtherProductID, count(*) AS OrdersTogether
      FROM b x JOIN b y ON x.SalesOrderID = y.SalesOrderID AND x.ProductID <> y.ProductID GROUP BY ALL)
SELECT ProductID, CAST(row_number() OVER (PARTITION BY ProductID ORDER BY OrdersTogether DESC, OtherProductID) AS INT) AS Rank,
       OtherProductID, OrdersTogether, (SELECT count(*) FROM b WHERE b.ProductID = t.ProductID) AS Orders
FROM t QUALIFY Rank <= 5
"""
