"""Reading the raw tables and writing laid-out copies of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.session import prepare


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``; timestamps are read as UTC."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def write_partitioned(df: DataFrame, path: str, ts: str, partition_col: str = "start_date",
                      cluster_by: Sequence[str] = (), max_records_per_file: int = 2_000_000) -> str:
    """Writes ``df`` partitioned by the UTC date of ``ts``.

    Rows are rebalanced by date before the write: a task writes few dates, and
    adaptive execution splits large dates and joins small ones. With ``cluster_by``, rows are also
    sorted by those keys inside each file, which tightens the Parquet min/max
    statistics that filters on them skip by.
    """
    dated = df.withColumn(partition_col, F.to_date(F.col(ts)))
    laid = dated.hint("rebalance", F.col(partition_col)).sortWithinPartitions(partition_col, *cluster_by)
    (laid.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(partition_col).parquet(path))
    return path


def write_clustered(df: DataFrame, path: str, ts: str, by: Sequence[str],
                    partition_col: str = "start_date") -> str:
    """Date-partitioned copy whose rows are sorted by ``by`` within each date."""
    return write_partitioned(df, path, ts, partition_col, cluster_by=by)


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export(df: DataFrame, path: str, fmt: str = "csv", header: bool = True, mode: str = "overwrite") -> str:
    """Writes CSV (with or without header), JSON lines, Parquet or sharded text."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", str(header).lower()).csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "text":
        df.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in df.columns]).alias("value")) \
            .write.mode(mode).text(path)
    else:
        writer.parquet(path)
    return path


def write_examples(df: DataFrame, path: str, split_col: str = "split") -> str:
    """Stores examples as compressed Parquet, one directory per split."""
    df.write.mode("overwrite").option("compression", "zstd").partitionBy(split_col).parquet(path)
    return path


def read_examples(spark: SparkSession, path: str, split: str | None = None,
                  split_col: str = "split") -> DataFrame:
    df = spark.read.parquet(path)
    return df.where(F.col(split_col) == split) if split is not None else df


def load_table(df: DataFrame, path: str) -> DataFrame:
    """Replaces the stored table at ``path`` with ``df`` and returns the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deals rows to as many tasks as the session has cores, by ``keys`` if given. Adaptive
    execution joins small results into one task, too few where a row takes much computing."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)
