"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.session import shared_path
from featureline.sources.tables import load_table


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that it reaches over ``links`` (a, b).

    Every node takes the smallest label among its neighbours and then that label's
    own label, so that the distance covered doubles. Each round is stored: a lost
    executor costs no more than the current one. Nodes without links are absent.
    """
    spark = links.sparkSession
    both = load_table(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(),
                      shared_path(spark, "components", "links"))
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    labels = load_table(labels, shared_path(spark, "components", "labels"))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        nearest = load_table(labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component")),
            shared_path(spark, "components", "nearest"))
        further = nearest.select(F.col("node").alias("via"), F.col("component").alias("further"))
        jumped = load_table(nearest.join(further, F.col("component") == F.col("via")).select("node", "old", F.col(
            "further").alias("component")), shared_path(spark, "components", "labels"))
        labels = jumped.select("node", "component")
        if jumped.where(F.col("component") != F.col("old")).isEmpty():
            return labels
