"""Connected components of a graph that is kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carefold.plans.common import write_table


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, root`` for the long columns ``a, b`` of ``edges``; the root is the component's smallest node.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains halve.  Labels stay in written tables.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    both = write_table(spark, both, "edges")
    labels = write_table(spark, both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("root")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(near.withColumnRenamed("a", "node"), "node").select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        new = write_table(spark, lower.join(jump, "root", "left").select(
            "node", "old", F.least("root", F.coalesce("next", "root")).alias("root")), "labels")
        labels = new.select("node", "root")
        if new.where("root <> old").isEmpty():
            return labels
