"""Sales analytics jobs over a folder of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.operators import facts, sales, trends
from spokes.session import work_dir
from spokes.sources.committed import TableFolder
from spokes.sources.tables import SalesData


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    d = SalesData(spark, data_dir)
    return sales.top_customers(d.customers, d.headers, n)


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales(SalesData(spark, data_dir).headers)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return sales.category_revenue(d.categories, d.products, d.lines)


def best_sellers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    d = SalesData(spark, data_dir)
    return sales.best_sellers(d.products, d.lines, n)


def customer_value(spark: SparkSession, data_dir: str, high=50000, mid=10000) -> DataFrame:
    return sales.customer_value(SalesData(spark, data_dir).headers, high, mid)


def customer_segments(spark: SparkSession, data_dir: str, high=50000, mid=10000) -> DataFrame:
    return sales.customer_segments(SalesData(spark, data_dir).headers, high, mid)


def stale_products(spark: SparkSession, data_dir: str, as_of=sales.DEFAULT_AS_OF) -> DataFrame:
    d = SalesData(spark, data_dir)
    return sales.stale_products(d.products, d.raw("order_lines"), d.headers, as_of)


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return sales.revenue_by_country(d.headers, d.raw("postal_addresses"))


def order_status_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_status_text(SalesData(spark, data_dir).headers)


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_status_summary(SalesData(spark, data_dir).headers)


def customer_activity(spark: SparkSession, data_dir: str, as_of=sales.DEFAULT_AS_OF) -> DataFrame:
    d = SalesData(spark, data_dir)
    return sales.customer_activity(d.raw("customer_accounts"), d.headers, as_of)


def late_shipments(spark: SparkSession, data_dir: str, as_of=sales.DEFAULT_AS_OF) -> DataFrame:
    return sales.late_shipments(SalesData(spark, data_dir).headers, as_of)


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return sales.monthly_category_revenue(d.headers, d.lines_by_order, d.products, d.categories)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return sales.order_reconciliation(d.headers, d.lines_by_order)


def revenue_by_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return sales.revenue_by_customer_country(
        d.raw("customer_accounts"), d.headers, d.raw("account_addresses"), d.raw("postal_addresses")
    )


def also_bought_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    d = SalesData(spark, data_dir)
    return sales.also_bought_products(d.products, d.raw("order_lines"), n)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.customer_retention(SalesData(spark, data_dir).headers)


def open_orders_by_day(spark: SparkSession, data_dir: str, as_of=sales.DEFAULT_AS_OF) -> DataFrame:
    return trends.open_orders_by_day(SalesData(spark, data_dir).headers, as_of)


def build_sales_facts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the report's fact table: order lines with their parts of the order's amounts."""
    d = SalesData(spark, data_dir)
    folder = TableFolder(spark, out_dir or work_dir(spark, "sales_facts"))
    return folder.replace({"sales_facts": facts.sales_facts(d.headers, d.lines, d.products)})["sales_facts"]


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return facts.product_abc_classes(d.products, d.lines)
