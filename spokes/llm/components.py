"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.session import work_dir
from spokes.sources.writers import write_and_read


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (``a``, ``b``).

    Each step hangs a node's larger neighbours under its smallest neighbour,
    then its smaller neighbours as well, until every component is a star;
    that takes about the logarithm of the longest path in steps.  Every
    step's links are stored, so lost executors don't set it back.
    """
    spark = links.sparkSession
    store = lambda df: write_and_read(df, work_dir(spark, "components"))
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    while True:
        # large star: neighbours above u go under the smallest of u and its neighbours
        both = edges.union(edges.select("v", "u"))
        least = store(both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m")))
        large = store(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # small star: everything a node hangs under goes under the smallest of it
        least = store(large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n")))
        joined = large.join(least.where("n > 1"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = store(least.select("u", F.col("m").alias("v")).union(joined).distinct())
        # stars: one link for each node, none of which leads to a node that has one itself
        if not edges.groupBy("u").count().where("count > 1").limit(1).count() and not edges.join(edges.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count():
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
