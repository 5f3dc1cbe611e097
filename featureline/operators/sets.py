"""Set operations and row collation: tagged unions, exact-duplicate removal,
complements, and fixed-size batches of consecutive rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.operators.ordering import row_index


def union_tagged(frames: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """Bag union by column name with a source flag; absent columns are null."""
    out = None
    for name, df in frames.items():
        part = df.withColumn(tag, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed (nulls equal to nulls)."""
    return df.dropDuplicates()


def complement(df: DataFrame, subset: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key is not in ``subset``."""
    return df.join(subset.select(*key).distinct(), list(key), "left_anti")


def _field(name: str):
    return lambda r: r[name]


def batch_rows(df: DataFrame, order: Sequence, size: int, cols: Sequence[str], drop_remainder: bool = False,
               name: str = "batch") -> DataFrame:
    """Consecutive rows in ``order`` collated into batches of ``size``: one
    row per batch with ``cols`` as arrays in row order. Each group holds at
    most ``size`` rows."""
    indexed = row_index(df, order, "_i").withColumn(name, F.floor(F.col("_i") / size).cast("long"))
    grouped = indexed.groupBy(name).agg(F.sort_array(F.collect_list(F.struct("_i", *cols))).alias("_rows"))
    out = grouped.select(name, F.size("_rows").alias("n_rows"),
                         *[F.transform("_rows", _field(c)).alias(c) for c in cols])
    return out.where(F.col("n_rows") == size) if drop_remainder else out
