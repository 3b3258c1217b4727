"""Catalog jobs: the category tree and product descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators import catalog
from spokes.session import work_dir
from spokes.sources.committed import TableFolder
from spokes.sources.tables import SalesData


def all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.all_categories(SalesData(spark, data_dir).categories)


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.category_paths(SalesData(spark, data_dir).categories)


def unreachable_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.unreachable_categories(SalesData(spark, data_dir).categories)


def category_rollup_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return catalog.category_rollup_revenue(d.categories, d.products, d.lines)


def product_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return catalog.product_descriptions(d.products, d.models, d.model_descriptions, d.descriptions)


def description_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return catalog.description_coverage(d.products, d.models, d.model_descriptions, d.descriptions)


def materialize_product_descriptions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the description view partitioned by culture, violations apart.

    Each refresh replaces the whole table and its violations together.  Partition folders use the culture code without its
    padding; the stored rows keep the padded code.
    """
    out = out_dir or work_dir(spark, "product_descriptions")
    view = product_descriptions(spark, data_dir)
    good, bad = catalog.split_unique_descriptions(view)
    tables = {"product_descriptions": good.withColumn("culture_code", F.rtrim("Culture")), "product_descriptions_violations": bad}
    stored = TableFolder(spark, out).replace(tables, {"product_descriptions": ["culture_code"]})
    return stored["product_descriptions"].select(*good.columns)


def product_margin_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    d = SalesData(spark, data_dir)
    return catalog.product_margin_by_category(d.products, d.categories)
