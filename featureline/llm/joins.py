"""Leaving out documents without moving their texts where that is possible."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.session import shared_path
from featureline.sources.tables import load_table

BROADCAST_IDS = 2_000_000
# 96 bits that stand for a row's key and text: of fixed size, whatever the key's type.
IDENTITY = ["_who", "_who_too"]


def identity(docs: DataFrame, key: str, text: str) -> list[Column]:
    """What tells a row from others, even if its key is null or occurs again."""
    values = [docs[key].isNull(), docs[key], docs[text]]
    return [F.xxhash64(*values).alias(IDENTITY[0]), F.hash(*values).alias(IDENTITY[1])]


def broadcast_keys(keys: DataFrame) -> DataFrame:
    """Stored keys, to be broadcast if there are few enough; else Spark shuffles both
    sides of their join."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_IDS else keys


def one_of_each(docs: DataFrame, key: str, text: str, rows: DataFrame) -> DataFrame:
    """``docs`` with one row of each group, all columns kept. ``rows`` has id, identity and
    ``group`` of every row; those without group stay. The smallest key stays, a null one only
    if the group has no other; of rows that are equal in key and text any one."""
    spark = docs.sparkSession
    order = F.struct(F.col("id").isNull(), "id", *IDENTITY)
    groups = rows.where(F.col("group").isNotNull()).groupBy("group").agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_n"))
    members = rows.join(groups.where("_n > 1"), "group").select(*IDENTITY, (order == F.col("_first")).alias("stays"))
    listed = load_table(members.groupBy(*IDENTITY).agg(F.max("stays").alias("stays"), F.count(F.lit(1)).alias("times")).where(
        "not stays or times > 1"), shared_path(spark, "dropped"))
    who = identity(docs, key, text)

    def among(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_keys(keys), (who[0] == keys[IDENTITY[0]]) & (who[1] == keys[IDENTITY[1]]), how)

    again = listed.where("stays")
    kept = among(listed, "left_anti")
    if again.isEmpty():
        return kept
    once = among(again, "left_semi")
    return kept.unionByName(once.dropDuplicates([key, text]))
