"""Scoring of arriving periods with a model and scaler that were saved before the
stream starts and are never refitted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.operators.models import TabularEncoder, classifier
from featureline.streaming.common import run_until_caught_up, write_batch

COUNTS = ["tp", "fp", "fn", "tn"]


def save_scorer(train: DataFrame, numeric: Sequence[str], label: Column, path: str) -> str:
    """Fits a logistic regression of the 0/1 ``label`` on standardized features, missing ones
    filled with the median, and saves both. A table without rows of both classes is refused."""
    spark = train.sparkSession
    encoder = TabularEncoder(list(numeric), [], standardize=True).fit(train)
    encoder.save(spark, f"{path}/scaler")
    vectors = encoder.vectors(train, [label.cast("double").alias("label")]).cache()
    classes = {r["label"]: r["count"] for r in vectors.groupBy("label").count().collect()}
    if set(classes) != {0.0, 1.0}:
        raise ValueError("training rows must have both classes")
    classifier("logistic", n_rows=sum(classes.values())).fit(vectors).write().overwrite().save(f"{path}/model")
    vectors.unpersist()
    return path


def weighted_f1() -> Column:
    """The mean of both classes' F1, weighted by their true rows; F1 is 0 for a class that
    is never predicted rightly."""
    def f1(right: str) -> Column:
        return F.coalesce(F.try_divide(2 * F.col(right), 2 * F.col(right) + F.col("fp") + F.col("fn")), F.lit(0.0))

    positive, negative = F.col("tp") + F.col("fn"), F.col("fp") + F.col("tn")
    return (positive * f1("tp") + negative * f1("tn")) / (positive + negative)


def score_on_arrival(spark: SparkSession, rows: DataFrame, period: str, label: Column, model_path: str, out_root: str,
                     checkpoint: str) -> DataFrame:
    """One row per period: tp, fp, fn, tn and f1_weighted of the saved model.

    Each batch writes its counts and score into a folder of its own, which a repeated batch
    replaces, so a restart neither loses nor repeats rows. A period whose rows arrive in
    several batches is added up."""
    encoder, model = TabularEncoder.load(spark, f"{model_path}/scaler"), LogisticRegressionModel.load(f"{model_path}/model")
    known = rows.where(label.isNotNull()).withColumn("_label", label.cast("int"))

    def score(batch: DataFrame, number: int) -> None:
        scored = model.transform(encoder.vectors(batch, [period, "_label"]))
        found = {name: F.count_if((F.col("_label") == actual) & (F.col("prediction") == predicted)).alias(name)
                 for name, actual, predicted in (("tp", 1, 1), ("fp", 0, 1), ("fn", 1, 0), ("tn", 0, 0))}
        write_batch(scored.groupBy(period).agg(*found.values()).withColumn("f1_weighted", weighted_f1()), out_root, number)

    run_until_caught_up(known.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint)
                        .trigger(availableNow=True).start())
    logged = spark.read.schema(f"{period} {dict(rows.dtypes)[period]}, {', '.join(c + ' long' for c in COUNTS)}").parquet(out_root)
    return logged.groupBy(period).agg(*[F.sum(c).alias(c) for c in COUNTS]).withColumn("f1_weighted", weighted_f1())
