"""Labelled documents for fitting, and the fold that is kept out of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the key's text leaves the remainder ``fold``."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Key, 0/1 label and text, as ``id``, ``label`` and ``text``, of at most
    ``rows_per_class`` documents of each class, drawn by a hash of the key, so that the
    sample is the same in every run. A null text is empty; other columns are ignored."""
    ids = labels.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
    drawn = reduce(DataFrame.unionByName, [
        ids.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(rows_per_class) for value in (0, 1)])
    own = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return own.join(F.broadcast(drawn), "id").select("id", "label", "text")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, key: str = "doc_id",
                   text: str = "text") -> tuple[list[str], list[int]]:
    """Texts and labels of these documents, whose bounded number lets the driver hold them."""
    rows = labelled_documents(docs, labels, label, rows_per_class, key, text).collect()
    rows.sort(key=lambda r: (r["id"], r["text"], r["label"]))
    return [r["text"] for r in rows], [r["label"] for r in rows]
