"""Grouped aggregates, summaries and ranks.

Everything here is a ``groupBy``/``agg`` that Spark plans as a partial
(map-side) aggregate followed by a final one, so a hot key is combined on
every task before the shuffle and never collected into one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.operators.ordering import exact_quantiles, running_total


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column],
                    order: Sequence[Column] | None = None) -> DataFrame:
    """``GROUP BY keys`` with named aggregate expressions, optionally ordered."""
    out = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return out.orderBy(*order) if order else out


def monthly_counts(df: DataFrame, key: str, ts: str, start: str, end: str, count_col: str,
                   month_name: str = "ride_month", count_name: str = "total_rides") -> DataFrame:
    """Counts of non-null ``count_col`` per key and month number (years merged)
    for rows with ``ts`` between ``start`` and ``end`` inclusive, largest first."""
    bounded = df.where(F.col(ts).between(F.lit(start).cast("timestamp_ntz"),
                                         F.lit(end).cast("timestamp_ntz")))
    return (bounded.groupBy(key, F.month(ts).alias(month_name))
            .agg(F.count(count_col).alias(count_name))
            .orderBy(F.desc(count_name), F.asc(key), F.asc(month_name)))


def compare_periods(df: DataFrame, key: str, ts: str, count_col: str, a: int, b: int,
                    names: tuple[str, str]) -> DataFrame:
    """Per-key counts in years ``a`` and ``b`` side by side; keys missing in
    either year are left out. One pass with conditional counts instead of a
    self-join of two aggregates."""
    year = F.year(ts)
    present = F.col(count_col).isNotNull()
    out = (df.where(year.isin(a, b)).groupBy(key)
           .agg(F.count_if(present & (year == a)).alias(names[0]),
                F.count_if(present & (year == b)).alias(names[1])))
    return out.where((F.col(names[0]) > 0) & (F.col(names[1]) > 0))


def rank_groups(df: DataFrame, key: str, count_col: str, count_name: str = "total_rides",
                rank_name: str = "rank") -> DataFrame:
    """SQL ``RANK()`` of per-key counts, descending, with gaps after ties.

    rank = 1 + number of keys with strictly more rows. Computed from the few
    distinct count values, so no window ever holds all keys in one task.
    """
    counts = df.groupBy(key).agg(F.count(count_col).alias(count_name))
    levels = counts.groupBy(count_name).agg(F.count(F.lit(1)).alias("_m"))
    before = running_total(levels, [(count_name, False)], F.col("_m"), name="_before")
    ranks = before.select(count_name, (F.col("_before") + 1).cast("int").alias(rank_name))
    return (counts.join(ranks, [count_name], "left")
            .select(key, count_name, rank_name).orderBy(rank_name, key))


def top_groups(df: DataFrame, key: str, measure: Column, k: int = 10,
               measure_name: str = "total") -> DataFrame:
    """Sum of ``measure`` per key, the k largest, ties by key (a top-k report)."""
    return (df.groupBy(key).agg(F.sum(measure).alias(measure_name))
            .orderBy(F.desc(measure_name), F.asc(key)).limit(k))


def word_count(df: DataFrame, text: str, pattern: str = "[a-zA-Z']+") -> DataFrame:
    """Case-sensitive counts of the regex matches of ``pattern`` in ``text``."""
    words = df.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(f"({pattern})"), 1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def value_counts(df: DataFrame, cols: Sequence[str], feature_name: str = "feature",
                 value_name: str = "value") -> DataFrame:
    """Rows per (column, raw value); null is its own value."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in cols])).alias("s"))
    return (stacked.groupBy(F.col("s.f").alias(feature_name), F.col("s.v").alias(value_name))
            .agg(F.count(F.lit(1)).alias("count")))


def unpivot_numeric(df: DataFrame, cols: dict[str, Column], name: str = "column",
                    value: str = "value") -> DataFrame:
    """Long form (column name, double value) of the given named expressions."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias(name), v.cast("double").alias(value)) for k, v in cols.items()])).alias("s")
    ).select(f"s.{name}", f"s.{value}")


def describe(df: DataFrame, cols: dict[str, Column], name: str = "column") -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    All columns share one long-form scan: one aggregate for the moments and
    one distributed sort for the quartiles.
    """
    long = unpivot_numeric(df, cols, name, "value")
    moments = long.groupBy(name).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = exact_quantiles(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, by=[name])
    return (moments.join(quarts, on=name, how="left")
            .select(name, "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", "q25", "q50", "q75", "max"))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None, name: str = "column") -> DataFrame:
    """Nulls per column and whether there are any, from one aggregate pass."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)])).alias("s"))
    return long.select(f"s.{name}", F.col("s.null_count").cast("long").alias("null_count"),
                       (F.col("s.null_count") > 0).alias("has_nulls"))


def histogram(df: DataFrame, value: Column, lo: float, hi: float, bins: int) -> DataFrame:
    """Equal-width bins over [lo, hi]; the maximum falls in the last bin; all
    bins are present, empty ones with count 0. Values outside are left out."""
    spark = df.sparkSession
    width = (hi - lo) / bins
    v = value.cast("double")
    binned = (df.select(v.alias("v")).where(F.col("v").between(lo, hi))
              .select(F.least(F.floor((F.col("v") - lo) / width).cast("int"), F.lit(bins - 1)).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(F.broadcast(binned), "bin", "left")
            .select("bin", (F.lit(lo) + F.col("bin") * width).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def box_stats(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Per-group quartiles, IQR, 1.5·IQR whiskers and outlier counts."""
    long = df.select(by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])).alias("s")
    ).select(by, "s.feature", "s.value").where(F.col("value").isNotNull())
    keys = [by, "feature"]
    q = exact_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=keys)
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(*keys, (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"),
                      (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"))
    flagged = long.join(fences, keys, "left")
    inside = F.col("value").between(F.col("_lo"), F.col("_hi"))
    # Values below the low whisker are exactly those below the low fence
    # (and likewise above), so one pass gives whiskers and outliers.
    whisk = flagged.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
        F.count_if(~inside).cast("long").alias("n_outliers"))
    return q.join(whisk, keys).select(*keys, "q1", "median", "q3", "iqr", "whisker_low",
                                      "whisker_high", "n_outliers")


def correlation_matrix(df: DataFrame, cols: Sequence[str], name_a: str = "col_a",
                       name_b: str = "col_b") -> DataFrame:
    """Pearson r of every ordered pair on pairwise-complete rows, from one
    aggregate of pairwise moments. Null when a side is constant or fewer than
    two rows remain."""
    cols = list(cols)
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x = F.when(both, F.col(a).cast("double"))
            y = F.when(both, F.col(b).cast("double"))
            aggs.append(F.corr(x, y).alias(f"r_{i}_{j}"))
    wide = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            r = F.col(f"r_{lo}_{hi}")
            r = F.when(F.isnan(r), F.lit(None)).otherwise(r)
            if i == j:
                r = F.when(r.isNotNull(), F.lit(1.0))
            pairs.append(F.struct(F.lit(a).alias(name_a), F.lit(b).alias(name_b), r.alias("r")))
    return wide.select(F.explode(F.array(*pairs)).alias("s")).select(f"s.{name_a}", f"s.{name_b}", "s.r")
