"""The sales report: headline cards, charts and tables over the report model.

Every function takes a :class:`~spokes.plans.measures.ReportModel` and
returns the rows one visual of the report shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.money import format_count, format_money, total_due
from spokes.functions.text import ci_key
from spokes.plans.measures import GroupBy, ReportModel

# --- DuckDB fragments ----------------------------------------------------------
_H = (
    "(SELECT * FROM order_headers QUALIFY row_number() OVER "
    "(PARTITION BY SalesOrderID ORDER BY ModifiedDate DESC) = 1)"
)
_L = "(SELECT DISTINCT * FROM order_lines)"
_LT = "CAST(OrderQty AS DECIMAL(5,0)) * UnitPrice * (1 - CAST(UnitPriceDiscount AS DECIMAL(9,4)))"
_AVG4 = (
    "CAST(CAST(sign(CAST(sum(UnitPrice) * 10000 AS HUGEINT)) * "
    "((2 * abs(CAST(sum(UnitPrice) * 10000 AS HUGEINT)) + count(UnitPrice)) // (2 * count(UnitPrice))) "
    "AS DECIMAL(38,0)) / 10000 AS DECIMAL(38,4))"
)


def single_measure(model: ReportModel, measure: str) -> DataFrame:
    """One measure over the whole model, as a one-row DataFrame."""
    return model.summarize([measure])


CUSTOMER_COUNT_SQL = "SELECT CAST(nullif(count(DISTINCT CustomerID), 0) AS BIGINT) AS Customers FROM customer_accounts"
PRODUCT_COUNT_SQL = "SELECT CAST(nullif(count(DISTINCT ProductID), 0) AS BIGINT) AS Products FROM products"
ORDER_COUNT_SQL = "SELECT CAST(nullif(count(DISTINCT SalesOrderID), 0) AS BIGINT) AS Orders FROM order_headers"
TOTAL_SUBTOTAL_SQL = f"SELECT CAST(sum(SubTotal) AS DECIMAL(38,4)) AS TotalSubTotal FROM {_H} h"
TOTAL_TAX_SQL = f"SELECT CAST(sum(TaxAmt) AS DECIMAL(38,4)) AS TotalTax FROM {_H} h"
TOTAL_FREIGHT_SQL = f"SELECT CAST(sum(Freight) AS DECIMAL(38,4)) AS TotalFreight FROM {_H} h"
TOTAL_REVENUE_SQL = (
    f"SELECT CAST(sum(SubTotal) + sum(TaxAmt) + sum(Freight) AS DECIMAL(38,4)) AS TotalRevenue FROM {_H} h"
)
TOTAL_QUANTITY_SQL = f"SELECT CAST(sum(OrderQty) AS BIGINT) AS TotalQuantity FROM {_L} l"
TOTAL_LINE_REVENUE_SQL = f"SELECT CAST(sum({_LT}) AS DECIMAL(38,8)) AS TotalLineRevenue FROM {_L} l"
AVG_UNIT_PRICE_SQL = f"SELECT {_AVG4} AS AvgUnitPrice FROM {_L} l"


# --- headline cards --------------------------------------------------------------
def kpi_cards(model: ReportModel) -> DataFrame:
    """Orders, total revenue, customers and products, one row."""
    return model.summarize(["order_count", "total_revenue", "customer_count", "product_count"])


KPI_CARDS_SQL = f"""
SELECT (SELECT CAST(nullif(count(DISTINCT SalesOrderID), 0) AS BIGINT) FROM order_headers) AS Orders,
       (SELECT CAST(sum(SubTotal) + sum(TaxAmt) + sum(Freight) AS DECIMAL(38,4)) FROM {_H} h) AS TotalRevenue,
       (SELECT CAST(nullif(count(DISTINCT CustomerID), 0) AS BIGINT) FROM customer_accounts) AS Customers,
       (SELECT CAST(nullif(count(DISTINCT ProductID), 0) AS BIGINT) FROM products) AS Products
"""


def format_measures(model: ReportModel) -> DataFrame:
    """The headline cards as display text: ``1,234`` and ``$1,234.50`` / ``($1,234.57)``."""
    cards = kpi_cards(model)
    return cards.select(
        format_count("Orders").alias("Orders"),
        format_money("TotalRevenue").alias("TotalRevenue"),
        format_count("Customers").alias("Customers"),
        format_count("Products").alias("Products"),
    )


# --- charts and tables -------------------------------------------------------------
def revenue_by_order_date(model: ReportModel) -> DataFrame:
    """Total revenue per distinct OrderDate value (not truncated to the day)."""
    by = GroupBy("headers", "OrderDate", lambda: F.col("OrderDate"))
    return model.summarize(["total_revenue"], by)


REVENUE_BY_ORDER_DATE_SQL = f"""
SELECT OrderDate, CAST(sum(SubTotal) + sum(TaxAmt) + sum(Freight) AS DECIMAL(38,4)) AS TotalRevenue
FROM {_H} h GROUP BY OrderDate
"""


def sales_by_product(model: ReportModel, total: bool = False) -> DataFrame:
    """Units, line revenue and mean unit price per product name (case-insensitive groups).

    With ``total`` the table visual's total row is added, recomputed over
    all lines (not summed from the rows: the mean is a mean of lines), and
    an ``IsTotal`` column tells it apart from the NULL-name group.
    """
    measures = ["total_quantity", "total_line_revenue", "avg_unit_price"]
    by = GroupBy("products", "Name", lambda: ci_key("Name"), lambda: F.col("Name"))
    rows = model.summarize(measures, by)
    if not total:
        return rows
    grand = model.summarize(measures).select(F.lit(None).cast("string").alias("Name"), "*")
    return rows.withColumn("IsTotal", F.lit(False)).unionByName(grand.withColumn("IsTotal", F.lit(True)))


SALES_BY_PRODUCT_SQL = f"""
SELECT min(p.Name) AS Name,
       CAST(sum(l.OrderQty) AS BIGINT) AS TotalQuantity,
       CAST(sum({_LT}) AS DECIMAL(38,8)) AS TotalLineRevenue,
       {_AVG4} AS AvgUnitPrice
FROM {_L} l LEFT JOIN products p ON p.ProductID = l.ProductID
GROUP BY lower(rtrim(p.Name))
"""


def measures_by_category(model: ReportModel) -> DataFrame:
    """Products, units, line revenue and mean unit price per direct category name."""
    by = GroupBy("categories", "Category", lambda: ci_key("Name"), lambda: F.col("Name"))
    return model.summarize(["product_count", "total_quantity", "total_line_revenue", "avg_unit_price"], by)


MEASURES_BY_CATEGORY_SQL = f"""
WITH pc AS (SELECT p.ProductID, lower(rtrim(c.Name)) AS k, c.Name
            FROM products p LEFT JOIN product_categories c ON c.ProductCategoryID = p.ProductCategoryID),
prod AS (SELECT k, min(Name) AS label, CAST(nullif(count(DISTINCT ProductID), 0) AS BIGINT) AS Products FROM pc GROUP BY k),
lin AS (SELECT pc.k, min(pc.Name) AS label,
               CAST(sum(l.OrderQty) AS BIGINT) AS TotalQuantity,
               CAST(sum({_LT}) AS DECIMAL(38,8)) AS TotalLineRevenue,
               {_AVG4} AS AvgUnitPrice
        FROM {_L} l LEFT JOIN pc ON pc.ProductID = l.ProductID GROUP BY pc.k)
SELECT CASE WHEN prod.label IS NULL THEN lin.label WHEN lin.label IS NULL THEN prod.label
            ELSE least(prod.label, lin.label) END AS Category,
       prod.Products, lin.TotalQuantity, lin.TotalLineRevenue, lin.AvgUnitPrice
FROM prod FULL JOIN lin ON prod.k IS NOT DISTINCT FROM lin.k
WHERE prod.Products IS NOT NULL OR lin.TotalQuantity IS NOT NULL
   OR lin.TotalLineRevenue IS NOT NULL OR lin.AvgUnitPrice IS NOT NULL
"""


def measures_by_customer(model: ReportModel) -> DataFrame:
    """Orders, total revenue and units per customer, each on its own table."""
    by = GroupBy("customers", "CustomerID", lambda: F.col("CustomerID"))
    return model.summarize(["order_count", "total_revenue", "total_quantity"], by)


MEASURES_BY_CUSTOMER_SQL = f"""
WITH h AS (SELECT h.SalesOrderID, c.CustomerID AS g, h.SubTotal, h.TaxAmt, h.Freight
           FROM {_H} h LEFT JOIN (SELECT DISTINCT CustomerID FROM customer_accounts) c ON c.CustomerID = h.CustomerID),
o AS (SELECT g, CAST(count(DISTINCT SalesOrderID) AS BIGINT) AS Orders,
             CAST(sum(SubTotal) + sum(TaxAmt) + sum(Freight) AS DECIMAL(38,4)) AS TotalRevenue FROM h GROUP BY g),
q AS (SELECT h.g, CAST(sum(l.OrderQty) AS BIGINT) AS TotalQuantity
      FROM {_L} l LEFT JOIN h ON h.SalesOrderID = l.SalesOrderID GROUP BY h.g)
SELECT coalesce(o.g, q.g) AS CustomerID, o.Orders, o.TotalRevenue, q.TotalQuantity
FROM o FULL JOIN q ON o.g IS NOT DISTINCT FROM q.g
"""


def cross_filter(model: ReportModel, color: str = "Red") -> DataFrame:
    """Report measures with a product colour selected.

    The selection reaches products and, downstream, their lines; customer
    and order measures ignore it.
    """
    selection = {"products": ci_key("Color") == ci_key(F.lit(color))}
    return model.summarize(
        ["customer_count", "order_count", "total_revenue", "product_count", "total_quantity", "total_line_revenue"],
        filters=selection,
    )


CROSS_FILTER_BY_COLOR_SQL = f"""
WITH sel AS (SELECT ProductID FROM products WHERE lower(rtrim(Color)) = 'red'),
     l AS (SELECT * FROM {_L} x WHERE ProductID IN (SELECT ProductID FROM sel))
SELECT (SELECT CAST(nullif(count(DISTINCT CustomerID), 0) AS BIGINT) FROM customer_accounts) AS Customers,
       (SELECT CAST(nullif(count(DISTINCT SalesOrderID), 0) AS BIGINT) FROM order_headers) AS Orders,
       (SELECT CAST(sum(SubTotal) + sum(TaxAmt) + sum(Freight) AS DECIMAL(38,4)) FROM {_H} h) AS TotalRevenue,
       (SELECT CAST(nullif(count(DISTINCT ProductID), 0) AS BIGINT) FROM sel) AS Products,
       (SELECT CAST(sum(OrderQty) AS BIGINT) FROM l) AS TotalQuantity,
       (SELECT CAST(sum({_LT}) AS DECIMAL(38,8)) FROM l) AS TotalLineRevenue
"""


def revenue_by_date_hierarchy(headers: DataFrame, date_col: str = "OrderDate") -> DataFrame:
    """Total revenue by year, quarter, month and day, with subtotals and a grand total.

    ``rollup`` yields the five levels in one aggregation; ``Level`` counts
    the parts rolled up (0 = day rows, 4 = grand total).
    """
    d = F.col(date_col)
    return (
        headers.rollup(
            F.year(d).alias("OrderYear"),
            F.quarter(d).alias("OrderQuarter"),
            F.month(d).alias("OrderMonth"),
            F.dayofmonth(d).alias("OrderDay"),
        )
        .agg(
            F.bit_count(F.grouping_id()).cast("int").alias("Level"),
            F.sum(total_due()).cast("decimal(38,4)").alias("TotalRevenue"),
        )
        .select("Level", "OrderYear", "OrderQuarter", "OrderMonth", "OrderDay", "TotalRevenue")
    )


REVENUE_BY_DATE_HIERARCHY_SQL = f"""
SELECT CAST(4 - ((OrderYear IS NOT NULL)::INT + (OrderQuarter IS NOT NULL)::INT + (OrderMonth IS NOT NULL)::INT
                 + (OrderDay IS NOT NULL)::INT) AS INT) AS Level, *
FROM (
  SELECT CAST(year(OrderDate) AS INT) AS OrderYear, CAST(quarter(OrderDate) AS INT) AS OrderQuarter,
         CAST(month(OrderDate) AS INT) AS OrderMonth, CAST(day(OrderDate) AS INT) AS OrderDay,
         CAST(sum(SubTotal + TaxAmt + Freight) AS DECIMAL(38,4)) AS TotalRevenue
  FROM {_H} h
  GROUP BY ROLLUP (year(OrderDate), quarter(OrderDate), month(OrderDate), day(OrderDate))
) x
"""


FORMAT_MEASURES_SQL = f"""
WITH k AS ({KPI_CARDS_SQL})
SELECT format('{{:,}}', Orders) AS Orders,
       CASE WHEN round(TotalRevenue, 2) < 0 THEN '($' || format('{{:,.2f}}', abs(round(TotalRevenue, 2))) || ')'
            ELSE '$' || format('{{:,.2f}}', round(TotalRevenue, 2)) END AS TotalRevenue,
       format('{{:,}}', Customers) AS Customers,
       format('{{:,}}', Products) AS Products
FROM k
"""


def sales_matrix(model: ReportModel) -> DataFrame:
    """Products, units, line revenue and mean unit price by category and colour, with subtotals."""
    by = [
        GroupBy("categories", "Category", lambda: ci_key("Name"), lambda: F.col("Name")),
        GroupBy("products", "Color", lambda: ci_key("Color"), lambda: F.col("Color")),
    ]
    return model.matrix(["product_count", "total_quantity", "total_line_revenue", "avg_unit_price"], by)


SALES_MATRIX_SQL = f"""
WITH p AS (SELECT p.ProductID, lower(rtrim(c.Name)) AS cat, lower(rtrim(p.Color)) AS col
           FROM products p LEFT JOIN product_categories c ON c.ProductCategoryID = p.ProductCategoryID),
prod AS (SELECT CAST(2 - grouping(cat) - grouping(col) AS INT) AS Level, cat, col,
                CAST(nullif(count(DISTINCT ProductID), 0) AS BIGINT) AS Products FROM p GROUP BY ROLLUP (cat, col)),
lin AS (SELECT CAST(2 - grouping(cat) - grouping(col) AS INT) AS Level, cat, col, CAST(sum(l.OrderQty) AS BIGINT) AS TotalQuantity,
               CAST(sum({_LT}) AS DECIMAL(38,8)) AS TotalLineRevenue, {_AVG4} AS AvgUnitPrice
        FROM {_L} l LEFT JOIN p ON p.ProductID = l.ProductID GROUP BY ROLLUP (cat, col))
SELECT coalesce(prod.Level, lin.Level) AS Level,
       (SELECT min(Name) FROM product_categories WHERE lower(rtrim(Name)) = coalesce(prod.cat, lin.cat)) AS Category,
       (SELECT min(Color) FROM products WHERE lower(rtrim(Color)) = coalesce(prod.col, lin.col)) AS Color,
       Products, TotalQuantity, TotalLineRevenue, AvgUnitPrice
FROM prod FULL JOIN lin ON prod.Level = lin.Level AND prod.cat IS NOT DISTINCT FROM lin.cat AND prod.col IS NOT DISTINCT FROM lin.col
"""
