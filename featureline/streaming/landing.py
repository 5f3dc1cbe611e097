"""Arrival-driven jobs over landed JSON files: append person records to the
people table, and profile each newly landed prediction-request file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.json_values import NUMBER, json_object
from featureline.operators.ordering import exact_quantiles
from featureline.plans.landing import PEOPLE_COLUMNS, parse_people, rejected_people
from featureline.streaming.common import run_until_caught_up, write_batch


def ingest_people(spark: SparkSession, lines: DataFrame, people_path: str, rejects_path: str,
                  checkpoint_root: str) -> DataFrame:
    """Appends accepted person lines to the people table (created by the
    first batch that has any) and rejected lines, with file and line number,
    to a rejects table. Both are file sinks, so a restart from the
    checkpoints neither loses nor repeats a line. Returns the people table."""
    people = parse_people(lines).select(*PEOPLE_COLUMNS)
    q1 = (people.writeStream.format("parquet").outputMode("append").option("path", people_path)
          .option("checkpointLocation", f"{checkpoint_root}/people").trigger(availableNow=True).start())
    q2 = (rejected_people(lines).writeStream.format("parquet").outputMode("append").option("path", rejects_path)
          .option("checkpointLocation", f"{checkpoint_root}/rejects").trigger(availableNow=True).start())
    run_until_caught_up(q1)
    run_until_caught_up(q2)
    return spark.read.parquet(people_path).select(*PEOPLE_COLUMNS)


def numeric_features(df: DataFrame) -> DataFrame:
    """(file_name, feature, value): the JSON-number elements of each line's
    'features' list, feature 'f<position>'. Unparseable lines and other
    elements are skipped."""
    arr = F.try_variant_get(json_object("line"), "$.features", "array<variant>")
    items = F.transform(arr, lambda x, i: F.struct(i.alias("p"), F.schema_of_variant(x).alias("t"),
                                                   F.try_variant_get(x, "$", "double").alias("v")))
    long = df.select("file_name", F.explode(items).alias("e"))
    return long.where(F.col("e.t").rlike(NUMBER) & F.col("e.v").isNotNull()).select(
        "file_name", F.concat(F.lit("f"), F.col("e.p").cast("string")).alias("feature"), F.col("e.v").alias("value"))


def profile_files(df: DataFrame) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per
    (file_name, feature)."""
    values = numeric_features(df)
    keys = ["file_name", "feature"]
    moments = values.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = exact_quantiles(values, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, by=keys)
    return moments.join(quarts, keys).select(
        *keys, F.col("count").cast("long"), "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "q25", "q50", "q75", "max")


def profile_on_arrival(spark: SparkSession, lines: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """One summary per arriving prediction-request file: each micro-batch
    (one or more whole landed files) is profiled and written to its own
    batch folder; the checkpoint keeps a file from being profiled twice."""
    requests = lines.where(F.col("file_name").startswith("predict_requests"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(profile_files(batch), out_root, batch_id)
    query = (requests.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return spark.read.parquet(out_root).drop("batch_id")
