"""Exact deduplication that never sends a frequent text through one task.

Texts are compared by the SHA-256 of their normalised form. Misra-Gries
summaries, one per partition, name the digests that could be frequent; an exact
count verifies them, and the verified table (at most ``capacity`` + 1 rows) is
broadcast so that their copies are resolved where they lie. Only the other
digests, each of which has under 2 / ``capacity`` of the rows, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.llm.joins import IDENTITY, identity, one_of_each
from featureline.session import shared_path
from featureline.sources.tables import load_table, read_table

CAPACITY = 1000
# Runs of white space that aren't already a single space.
SPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def frequent_candidates(digests: DataFrame, column: str, capacity: int = CAPACITY) -> DataFrame:
    """Every value that 2 / ``capacity`` of the rows share, and perhaps others: at
    most ``capacity`` + 1 values, whatever the number of rows."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, int] = {}
        for batch in batches:
            for pair in pc.value_counts(batch.column(0)).to_pylist():
                counters[pair["values"]] = counters.get(pair["values"], 0) + pair["counts"]
            if len(counters) > capacity:
                floor = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: n - floor for k, n in counters.items() if n > floor}
        yield pa.RecordBatch.from_pydict({column: pa.array(list(counters), pa.string()),
                                          "seen": pa.array(list(counters.values()), pa.int64())})

    seen = digests.select(column).mapInArrow(summarise, f"{column} string, seen long").groupBy(column).agg(
        F.sum("seen").alias("seen"))
    return seen.where(F.col("seen") > F.lit(digests.count() / (capacity + 1))).select(column)


def marked_rows(docs: DataFrame, key: str, text: str, capacity: int = CAPACITY) -> DataFrame:
    """Each row's id, identity, keep_id, group_size and text_sha256."""
    spark = docs.sparkSession
    digest = F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE_RUNS, " "), 256)
    digests = load_table(docs.select(F.col(key).alias("id"), *identity(docs, key, text), digest.alias("text_sha256")),
                         shared_path(spark, "exact_copies", "digests"))
    group = [F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    candidates = F.broadcast(frequent_candidates(digests, "text_sha256", capacity))
    frequent = load_table(digests.join(candidates, "text_sha256").groupBy("text_sha256").agg(*group),
                          shared_path(spark, "exact_copies", "frequent"))
    same = Window.partitionBy("text_sha256")
    rest = digests.join(F.broadcast(frequent), "text_sha256", "left_anti").select(
        "*", *[c.over(same).alias(n) for c, n in ((F.min("id"), "keep_id"), (F.count(F.lit(1)), "group_size"))])
    return digests.join(F.broadcast(frequent), "text_sha256").unionByName(rest)


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per document: ``key``, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after each run of white space is
    replaced by one space; null counts as empty. Of equal texts the row with the
    smallest key stays; rows that repeat that key are all marked as kept, and a null key
    stays only if its group has no other. Other columns are ignored, whatever their
    names; an empty table gives no rows.
    """
    return marked_rows(docs, key, text, capacity).select(
        F.col("id").alias(key), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies, with all their columns: one row of each text,
    also where keys are null or occur again."""
    copied = marked_rows(docs, key, text).where("group_size > 1").select("id", *IDENTITY, F.col("text_sha256").alias("group"))
    return one_of_each(docs, key, text, load_table(copied, shared_path(docs.sparkSession, "exact_copies", "copied")))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat the text of another, over the whole table."""
    return mark_copies(read_table(spark, root, "documents"))
