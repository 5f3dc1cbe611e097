"""Scalable positional primitives: ranks, running sums and exact quantiles.

Spark has no cheap global row number: ``row_number()`` over a window without a
partition sends every row to one task. These helpers sort a large table into
ranges of the key ``(group..., order...)``, as many as its rows need, store it with
the number of each row's range, number rows inside each (range, group), and add
the totals of earlier ranges from a small table. A hot group is spread over many
ranges, and stored ranges stay the same when a lost task is repeated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureline.session import shared_path
from featureline.sources.tables import load_table

ROWS_PER_BUCKET = 4_000_000


def _spec(order: Sequence) -> list[tuple[str, bool]]:
    out = []
    for item in order:
        if isinstance(item, str):
            out.append((item, True))
        else:
            out.append((item[0], bool(item[1])))
    return out


def _sort_exprs(spec: list[tuple[str, bool]]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in spec]


def running_total(df: DataFrame, order: Sequence, value: Column | None = None,
                  by: Sequence[str] = (), name: str = "_running", inclusive: bool = False,
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds the running sum of ``value`` (default 1) within ``by`` in ``order``.

    ``order`` must make rows unique within a group for the result to be
    deterministic. With ``inclusive=False`` the row's own value is excluded,
    so with the default value the result is the 0-based rank.
    """
    spec_order = _spec(order)
    by = list(by)
    spec = [(c, True) for c in by] + spec_order
    val = F.lit(1).cast("long") if value is None else value
    base = df.withColumn("_value", val)
    buckets = math.ceil(base.count() / rows_per_bucket)
    if buckets > 1:
        ranges = base.repartitionByRange(buckets, *_sort_exprs(spec)).withColumn("_bucket", F.spark_partition_id())
        bucketed = load_table(ranges, shared_path(df.sparkSession, "ordered"))
    else:
        bucketed = base.withColumn("_bucket", F.lit(0))
    frame_end = Window.currentRow if inclusive else -1
    part = ["_bucket"] + by
    w = (Window.partitionBy(*part).orderBy(*_sort_exprs(spec_order))
         .rowsBetween(Window.unboundedPreceding, frame_end))
    local = F.coalesce(F.sum("_value").over(w), F.lit(0))
    if buckets <= 1:
        return bucketed.withColumn(name, local).drop("_value", "_bucket")
    totals = bucketed.groupBy(*part).agg(F.sum("_value").alias("_total"))
    wb = (Window.partitionBy(*by).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1)) if by else (
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*part, F.coalesce(F.sum("_total").over(wb), F.lit(0)).alias("_offset"))
    keyed = offsets.withColumnsRenamed({c: f"_of_{c}" for c in part})
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in part])
    joined = bucketed.join(keyed, same, "left").drop(*[f"_of_{c}" for c in part])
    return (joined.withColumn(name, F.col("_offset") + local)
            .drop("_value", "_bucket", "_offset"))


def rank_within(df: DataFrame, order: Sequence, by: Sequence[str] = (), name: str = "_rank",
                rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """0-based position of each row in ``order`` within its ``by`` group."""
    return running_total(df, order, None, by, name, False, rows_per_bucket)


def row_index(df: DataFrame, order: Sequence, name: str = "row_index", **kw) -> DataFrame:
    """0-based global position in ``order`` (which must be unique)."""
    return rank_within(df, order, (), name, **kw)


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = (),
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Quantiles with linear interpolation between order statistics.

    For n non-null values sorted ascending, quantile p is
    ``v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)])`` with
    ``h = p * (n - 1)``; the same as the exact ``percentile`` aggregate, but
    equal values are counted first, so that a value of many rows is ranked
    as one, and the sort is distributed over range buckets. One row per group; groups without values
    are absent.
    """
    out_by = list(by)
    by = out_by or ["_g"]
    src = df if out_by else df.withColumn("_g", F.lit(0))
    vals = src.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counted = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_total(counted, ["_v"], F.col("_c"), by, "_r", rows_per_bucket=rows_per_bucket)
    counts = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    pos_cols = []
    for key, p in probs.items():
        h = F.lit(float(p)) * (F.col("_n") - 1)
        pos_cols += [F.floor(h).cast("long").alias(f"_lo_{key}"), F.ceil(h).cast("long").alias(f"_hi_{key}"),
                     (h - F.floor(h)).alias(f"_fr_{key}")]
    positions = counts.select(*by, "_n", *pos_cols)
    joined = ranked.join(positions, by, "left")

    def holds(place: str) -> Column:
        """Whether the copies of this value cover the position."""
        return (F.col("_r") <= F.col(place)) & (F.col(place) < F.col("_r") + F.col("_c"))

    wanted = None
    for key in probs:
        hit = holds(f"_lo_{key}") | holds(f"_hi_{key}")
        wanted = hit if wanted is None else (wanted | hit)
    picked = joined.where(wanted)
    aggs = []
    for key in probs:
        aggs += [F.max(F.when(holds(f"_lo_{key}"), F.col("_v"))).alias(f"_a_{key}"),
                 F.max(F.when(holds(f"_hi_{key}"), F.col("_v"))).alias(f"_b_{key}"),
                 F.first(f"_fr_{key}").alias(f"_f_{key}")]
    grouped = picked.groupBy(*by).agg(*aggs)
    outs = [(F.col(f"_a_{k}") + F.col(f"_f_{k}") * (F.col(f"_b_{k}") - F.col(f"_a_{k}"))).alias(k)
            for k in probs]
    return grouped.select(*out_by, *outs)
