"""Report jobs: the measures and visuals of the sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.plans import report
from spokes.plans.measures import ReportModel
from spokes.sources.tables import SalesData


def report_model(spark: SparkSession, data_dir: str) -> ReportModel:
    """The report model over current customers and orders and de-duplicated lines."""
    d = SalesData(spark, data_dir)
    return ReportModel(d.customers, d.products, d.categories, d.headers, d.lines_by_order)


def _measure(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report.single_measure(report_model(spark, data_dir), name)

    job.__name__ = name
    job.__doc__ = f"The report measure {name} over all data, one row."
    return job


customer_count = _measure("customer_count")
product_count = _measure("product_count")
order_count = _measure("order_count")
total_subtotal = _measure("total_subtotal")
total_tax = _measure("total_tax")
total_freight = _measure("total_freight")
total_revenue = _measure("total_revenue")
total_quantity = _measure("total_quantity")
total_line_revenue = _measure("total_line_revenue")
avg_unit_price = _measure("avg_unit_price")


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.kpi_cards(report_model(spark, data_dir))


def format_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.format_measures(report_model(spark, data_dir))


def revenue_by_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.revenue_by_order_date(report_model(spark, data_dir))


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.sales_by_product(report_model(spark, data_dir))


def measures_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.measures_by_category(report_model(spark, data_dir))


def measures_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.measures_by_customer(report_model(spark, data_dir))


def cross_filter_by_color(spark: SparkSession, data_dir: str, color: str = "Red") -> DataFrame:
    return report.cross_filter(report_model(spark, data_dir), color)


def revenue_by_date_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.revenue_by_date_hierarchy(SalesData(spark, data_dir).headers)


def sales_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.sales_matrix(report_model(spark, data_dir))
