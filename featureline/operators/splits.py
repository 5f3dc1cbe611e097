"""Splitting, sampling and table augmentation.

Randomness comes from :func:`featureline.functions.hashing.uniform` of a row
key, so every split is reproducible and independent of partitioning. Exact
quotas use bucketed ranks, never a window over the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.hashing import uniform
from featureline.operators.ordering import rank_within, row_index

# Rows that one task ranks and then repeats; the draws of each copy take far longer than its rank.
ROWS_GROWN_PER_TASK = 50_000


def split_random(df: DataFrame, key: str, weights: dict[str, float], seed: int = 42,
                 name: str = "split") -> DataFrame:
    """Disjoint, exhaustive splits by thresholds on u(key): the first name
    takes u below its weight, the next the following share, and so on."""
    u = uniform(key, seed)
    total = sum(weights.values())
    expr, edge = None, 0.0
    items = list(weights.items())
    for label, w in items[:-1]:
        edge += w / total
        expr = F.when(u < F.lit(edge), label) if expr is None else expr.when(u < F.lit(edge), label)
    last = items[-1][0]
    return df.withColumn(name, expr.otherwise(last) if expr is not None else F.lit(last))


def stratified_quotas(class_counts: dict, fraction: float) -> dict:
    """floor(f·n_c) per class, then the remaining round(f·N) - sum of floors
    one each to the classes with the largest fractional parts (ties to the
    smaller class value)."""
    total = sum(class_counts.values())
    target = int(math.floor(fraction * total + 0.5))
    quotas = {c: int(math.floor(fraction * n)) for c, n in class_counts.items()}
    rest = target - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(fraction * class_counts[c] - quotas[c]), c))
    for c in order[:max(0, rest)]:
        quotas[c] += 1
    return quotas


def split_stratified(df: DataFrame, key: str, label: str, test: float, seed: int = 42,
                     name: str = "split") -> DataFrame:
    """Per class, the quota rows with the smallest u(key) (ties by key) are
    'test', the rest 'train'. Class counts are a small aggregate; ranks are
    bucketed, so a dominant class is still split over many tasks."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = stratified_quotas(counts, test)
    ranked = rank_within(df.withColumn("_u", uniform(key, seed)), ["_u", key], [label], "_r")
    quota = F.create_map(*[x for c, q in quotas.items() for x in (F.lit(c), F.lit(q))])
    return ranked.withColumn(name, F.when(F.col("_r") < quota[F.col(label)], "test").otherwise("train")).drop(
        "_u", "_r")


def split_ordered(df: DataFrame, order: Sequence[str], fractions: Sequence[float],
                  names: Sequence[str], name: str = "split") -> DataFrame:
    """Positional split: the first floor(f1·n) rows, then floor(f2·rest) of
    the remainder, and so on; the last name takes what is left."""
    n = df.count()
    edges, start = [], 0
    for f in fractions:
        size = int(math.floor(f * (n - start)))
        start += size
        edges.append(start)
    indexed = row_index(df, order, "_i")
    expr = None
    for label, edge in zip(names, edges):
        expr = F.when(F.col("_i") < edge, label) if expr is None else expr.when(F.col("_i") < edge, label)
    return indexed.withColumn(name, expr.otherwise(names[-1])).drop("_i")


def split_by_group(df: DataFrame, predicate: Column, sides: tuple[str, str] = ("train", "test"),
                   name: str = "split") -> DataFrame:
    """Whole groups go to one side: ``predicate`` must depend on the group key only."""
    return df.withColumn(name, F.when(predicate, sides[0]).otherwise(sides[1]))


def smallest_by_uniform(df: DataFrame, key: str, n: int, seed: int = 42, name: str = "in_sample") -> DataFrame:
    """Marks the n rows with the smallest u(key), ties by key (all if fewer)."""
    ranked = rank_within(df.withColumn("_u", uniform(key, seed)), ["_u", key], name="_r")
    return ranked.withColumn(name, F.col("_r") < n).drop("_u", "_r")


def sample_fraction(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    return df.where(uniform(key, seed) < F.lit(fraction))


def shard(df: DataFrame, order: Sequence[str], n: int, name: str = "shard") -> DataFrame:
    """Round robin: the row of rank i goes to shard i mod n."""
    return row_index(df, order, "_i").withColumn(name, F.pmod(F.col("_i"), F.lit(n)).cast("int"))


def gaussian(key: Column, seed: int = 42, sa: str = ":a", sb: str = ":b") -> Column:
    """Standard normal draw by Box-Muller from two hash uniforms of a key."""
    u1 = F.greatest(uniform(key, seed, sa), F.lit(2.0 ** -32))
    u2 = uniform(key, seed, sb)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def add_noise(df: DataFrame, key: str, col: str, sigma: float, label: str, p: float,
              seed: int = 42) -> DataFrame:
    """col + sigma·z per row, and the 0/1 label flipped where u(key:c) < p."""
    k = F.col(key).cast("string")
    flip = uniform(k, seed, ":c") < F.lit(p)
    return df.select(key, (F.col(col) + F.lit(sigma) * gaussian(k, seed)).alias(f"{col}_noisy"),
                     F.when(flip, 1 - F.col(label)).otherwise(F.col(label)).cast("int").alias(f"{label}_noisy"))


def upsample(df: DataFrame, order: str, size: int, numeric_jitter: dict[str, Column],
             categorical: Sequence[str], swap_p: float = 0.1, seed: int = 42,
             max_categories: int = 10_000) -> DataFrame:
    """Grows ``df`` to ``size`` rows: each row is repeated size // n + 1 times,
    the first ``size`` copies in ``order`` are kept, numbers are jittered by
    the given expressions of the copy key ``_k``, each category is redrawn
    uniformly from its distinct values with probability ``swap_p``, and exact
    duplicates are removed. No change when size < n.

    The copies kept follow from each row's rank alone (rank·reps + copy <
    size), so no sort of the grown table is needed. Ranks are taken in small
    ranges, which keeps the copies of a large table spread over all cores.
    Category lists are small and collected only after their size is checked.
    """
    n = df.count()
    if size < n:
        return df
    reps = size // n + 1
    ranked = rank_within(df, [order, *[c for c in df.columns if c != order]], name="_rank", rows_per_bucket=ROWS_GROWN_PER_TASK)
    copies = ranked.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(reps - 1))))
    kept = copies.where(F.col("_rank") * reps + F.col("_copy") < size).withColumn(
        "_k", F.concat_ws(":", F.col("_rank").cast("string"), F.col("_copy").cast("string")))
    cols = {}
    for c in categorical:
        distinct = df.where(F.col(c).isNotNull()).select(c).distinct()
        if distinct.count() > max_categories:
            raise ValueError(f"{c} has too many categories to redraw from")
        values = sorted(r[c] for r in distinct.collect())
        pool = F.array(*[F.lit(v) for v in values])
        swap = uniform(F.col("_k"), seed, f":swap:{c}") < F.lit(swap_p)
        pick = F.element_at(pool, (F.floor(uniform(F.col("_k"), seed, f":pick:{c}") * len(values)) + 1).cast("int"))
        cols[c] = F.when(F.col(c).isNotNull() & swap, pick).otherwise(F.col(c))
    cols.update(numeric_jitter)
    out = kept.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in df.columns])
    return out.dropDuplicates()
