"""From raw documents to packed training sequences, in stages that are each stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featureline.llm import decontamination, exact_copies, near_copies, packing, toxicity
from featureline.session import shared_path
from featureline.sources.tables import load_table, read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.train_on_labels(spark, sf_dir))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_copies.drop_near_copies(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the documents table. Each result is stored in the shared
    folder and read again, so that no stage repeats the work of another."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_table(stage(spark, docs, sf_dir), shared_path(spark, "pipeline", name.replace(" ", "_")))
    return docs
