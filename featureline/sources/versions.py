"""Dataset versions: order-independent fingerprints, snapshots stored under
their fingerprint, and stored group counts that are refreshed from deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.functions.scalars import epoch_micros

FIELD_SEP = "\u001f"
NULL_MARK = "\u0000"


def _text_form(col: str, dtype: T.DataType) -> Column:
    c = F.col(f"`{col}`")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        micros = F.pmod(epoch_micros(c), F.lit(1_000_000))
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        text = F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(NULL_MARK))


def row_digest(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """md5 of the row's values as text joined by U+001F, a null as U+0000."""
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.md5(F.concat_ws(FIELD_SEP, *[_text_form(c, types[c]) for c in cols]))


def fingerprint(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row: the sum of the first 15 hex digits of every row digest as a
    38-digit decimal, and the row count. A sum does not depend on row order
    or file layout, and it is a plain partial aggregate."""
    digest = row_digest(df, cols)
    part = F.conv(F.substring(digest, 1, 15), 16, 10).cast("decimal(38,0)")
    return df.agg(F.sum(part).cast("decimal(38,0)").alias("fingerprint"),
                  F.count(F.lit(1)).alias("row_count"))


def snapshot(df: DataFrame, root: str) -> tuple[str, int, str]:
    """Stores ``df`` under ``<root>/<fingerprint>`` and returns
    (fingerprint, row count, path). Writing the same content twice lands in
    the same place."""
    fp = fingerprint(df).first()
    key = str(fp["fingerprint"] if fp["fingerprint"] is not None else 0)
    path = f"{root.rstrip('/')}/{key}"
    df.write.mode("overwrite").parquet(path)
    return key, int(fp["row_count"]), path


def read_snapshot(spark: SparkSession, root: str, version: str) -> DataFrame:
    """The rows stored under fingerprint ``version``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{version}")


def materialize_counts(df: DataFrame, path: str, keys: Sequence[str], name: str = "total_rides") -> str:
    """Stores row counts per key at ``path``."""
    df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).write.mode("overwrite").parquet(path)
    return path


def refresh_counts(spark: SparkSession, stored_path: str, delta: DataFrame, new_path: str,
                   keys: Sequence[str], name: str = "total_rides") -> str:
    """Adds the counts of ``delta`` to the stored counts and writes the
    refreshed view to ``new_path``. Old rows are never rescanned: only the
    small stored view and the delta are read."""
    stored = spark.read.parquet(stored_path)
    fresh = delta.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    merged = stored.unionByName(fresh).groupBy(*keys).agg(F.sum(name).cast("long").alias(name))
    merged.write.mode("overwrite").parquet(new_path)
    return new_path
