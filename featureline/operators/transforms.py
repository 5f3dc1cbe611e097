"""Fitted feature transforms.

Each transform is fitted with aggregates on a training frame and applied as a
lazy projection; applying never recomputes statistics. Fitted constants are
small and live in a JSON document; vocabularies, which grow with the data,
live in their own Parquet tables and are joined.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.hashing import hash_bucket
from featureline.operators.ordering import rank_within, running_total
from featureline.session import shared_path
from featureline.sources.tables import spread


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- scalar fits
def minmax_expr(col, lo: float | None, hi: float | None) -> Column:
    """(x - min)/(max - min), unclipped; a constant column maps to sigmoid(x)."""
    x = _c(col).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return 1.0 / (1.0 + F.exp(-x))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def zscore_expr(col, mean: float | None, std: float | None) -> Column:
    """(x - mean)/std; 0 for a constant column; null stays null."""
    x = _c(col).cast("double")
    if mean is None:
        return F.lit(None).cast("double")
    if not std:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(mean)) / F.lit(std)


def fit_moments(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> dict[str, dict[str, float]]:
    """min, max, mean and std (population or sample) of each column, one pass."""
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.avg(x).alias(f"av{i}"),
                 std(x).alias(f"sd{i}")]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(cols):
        sd = row[f"sd{i}"]
        out[c] = {"min": row[f"mn{i}"], "max": row[f"mx{i}"], "mean": row[f"av{i}"],
                  "std": None if sd is None or (isinstance(sd, float) and math.isnan(sd)) else sd}
    return out


def quantile_boundaries(df: DataFrame, col: str, n: int) -> list[float]:
    """b_k (k = 1..n-1): the smallest value with at least k·N/n values <= it.
    Repeated boundaries are kept. From a running count over distinct values."""
    values = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("_n"))
    cum = running_total(values, ["v"], F.col("_n"), name="_cum", inclusive=True)
    total = values.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    aggs = [F.min(F.when(F.col("_cum") >= F.lit(k * total / n), F.col("v"))).alias(f"b{k}") for k in range(1, n)]
    row = cum.agg(*aggs).first()
    return [row[f"b{k}"] for k in range(1, n)]


def bucketize_expr(col, boundaries: Sequence[float]) -> Column:
    """Number of boundaries <= x; null for null."""
    x = _c(col).cast("double")
    arr = F.array(*[F.lit(float(b)) for b in boundaries]) if boundaries else F.array().cast("array<double>")
    return F.when(x.isNotNull(), F.size(F.filter(arr, lambda b: b <= x)).cast("long"))


def above_mean_expr(col, mean: float | None) -> Column:
    """1 when strictly above the training mean, else 0; null for null."""
    x = _c(col).cast("double")
    return F.when(x.isNotNull(), (x > F.lit(mean)).cast("int")) if mean is not None else F.lit(None).cast("int")


# ---------------------------------------------------------------- vocabularies
def fit_vocabulary(df: DataFrame, col: str, top_k: int | None = None) -> DataFrame:
    """(value, count, index): distinct non-null values by falling count, ties
    by falling code-point order; index 0 is the most frequent."""
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("count"))
    ranked = rank_within(counts, [("count", False), ("value", False)], name="index")
    return ranked.where(F.col("index") < top_k) if top_k else ranked


def apply_vocabulary(df: DataFrame, col: str, vocab: DataFrame, out: str,
                     oov_buckets: int = 0) -> DataFrame:
    """Index of each value; -1 (or a hashed out-of-vocabulary bucket after the
    vocabulary) for unseen values; null for null."""
    size = vocab.count()
    side = vocab.select(F.col("value").alias(f"_v_{out}"), F.col("index").alias(f"_i_{out}"))
    joined = df.join(side, F.col(col) == F.col(f"_v_{out}"), "left")
    unseen = (F.lit(size) + hash_bucket(F.col(col), oov_buckets)) if oov_buckets else F.lit(-1)
    idx = F.when(F.col(col).isNull(), F.lit(None)).when(F.col(f"_i_{out}").isNull(), unseen).otherwise(
        F.col(f"_i_{out}")).cast("long")
    return joined.withColumn(out, idx).drop(f"_v_{out}", f"_i_{out}")


def fit_categories(df: DataFrame, col: str, max_categories: int = 10_000) -> list[str]:
    """Distinct non-null values sorted by code point (for one-hot encoding).
    The list is collected only after its size is checked."""
    distinct = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("v")).distinct()
    n = distinct.count()
    if n > max_categories:
        raise ValueError(f"{col} has {n} categories; use a vocabulary index instead of one-hot")
    return sorted((r["v"] for r in distinct.collect()), key=lambda s: s.encode("utf-8"))


def one_hot_expr(col, categories: Sequence[str]) -> Column:
    """int array with 1 at the value's category; all zeros for unseen or null."""
    x = _c(col).cast("string")
    return F.array(*[F.coalesce((x == F.lit(c)).cast("int"), F.lit(0)) for c in categories])


def one_hot_columns(col, categories: Sequence[str], prefix: str) -> list[Column]:
    x = _c(col).cast("string")
    return [F.coalesce((x == F.lit(c)).cast("double"), F.lit(0.0)).alias(f"{prefix}_{c}") for c in categories]


# ---------------------------------------------------------------- column transformer
@dataclass
class ColumnTransform:
    """A list of per-column steps fitted together and replayed together.

    Step kinds: ``zscore`` (``ddof`` 0 or 1), ``minmax``, ``bucketize`` (``n``),
    ``vocabulary``, ``hash`` (``n``), ``above_mean``, ``one_hot``. Each step
    reads ``col`` and writes ``out``; one column may feed several steps.
    ``passthrough`` columns are copied; all others are dropped.
    """

    steps: list[dict]
    passthrough: list[str] = field(default_factory=list)
    params: dict = field(default_factory=dict)
    vocabularies: dict = field(default_factory=dict)

    def fit(self, df: DataFrame) -> "ColumnTransform":
        moment_cols = sorted({s["col"] for s in self.steps if s["kind"] in ("zscore", "minmax", "above_mean")})
        pop = fit_moments(df, moment_cols, 0) if moment_cols else {}
        samp_cols = sorted({s["col"] for s in self.steps if s["kind"] == "zscore" and s.get("ddof", 0) == 1})
        samp = fit_moments(df, samp_cols, 1) if samp_cols else {}
        params, vocabs = {}, {}
        for s in self.steps:
            c, kind, out = s["col"], s["kind"], s["out"]
            if kind == "zscore":
                m = (samp if s.get("ddof", 0) == 1 else pop)[c]
                params[out] = {"mean": m["mean"], "std": m["std"]}
            elif kind == "minmax":
                params[out] = {"min": pop[c]["min"], "max": pop[c]["max"]}
            elif kind == "above_mean":
                params[out] = {"mean": pop[c]["mean"]}
            elif kind == "bucketize":
                params[out] = {"boundaries": quantile_boundaries(df, c, s.get("n", 4))}
            elif kind == "one_hot":
                params[out] = {"categories": fit_categories(df, c)}
            elif kind == "vocabulary":
                vocabs[out] = fit_vocabulary(df, c, s.get("top_k"))
            elif kind == "hash":
                params[out] = {"n": s["n"]}
        self.params, self.vocabularies = params, vocabs
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        for s in self.steps:
            if s["kind"] == "vocabulary":
                out = apply_vocabulary(out, s["col"], self.vocabularies[s["out"]], s["out"], s.get("oov_buckets", 0))
        exprs = [F.col(c) for c in self.passthrough]
        for s in self.steps:
            c, kind, name = s["col"], s["kind"], s["out"]
            p = self.params.get(name, {})
            if kind == "zscore":
                exprs.append(zscore_expr(c, p["mean"], p["std"]).alias(name))
            elif kind == "minmax":
                exprs.append(minmax_expr(c, p["min"], p["max"]).alias(name))
            elif kind == "above_mean":
                exprs.append(above_mean_expr(c, p["mean"]).alias(name))
            elif kind == "bucketize":
                exprs.append(bucketize_expr(c, p["boundaries"]).alias(name))
            elif kind == "one_hot":
                exprs.append(one_hot_expr(c, p["categories"]).alias(name))
            elif kind == "hash":
                exprs.append(hash_bucket(F.col(c), p["n"]).alias(name))
            elif kind == "vocabulary":
                exprs.append(F.col(name))
        return out.select(*exprs)

    def save(self, spark: SparkSession, path: str) -> str:
        """Stores constants as one JSON document and each vocabulary as Parquet."""
        doc = json.dumps({"steps": self.steps, "passthrough": self.passthrough, "params": self.params})
        spark.createDataFrame([(doc,)], "doc string").coalesce(1).write.mode("overwrite").json(f"{path}/params")
        for name, vocab in self.vocabularies.items():
            vocab.write.mode("overwrite").parquet(f"{path}/vocabulary/{name}")
        return path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ColumnTransform":
        doc = json.loads(spark.read.schema("doc string").json(f"{path}/params").first()["doc"])
        vocabs = {s["out"]: spark.read.parquet(f"{path}/vocabulary/{s['out']}")
                  for s in doc["steps"] if s["kind"] == "vocabulary"}
        return cls(doc["steps"], doc["passthrough"], doc["params"], vocabs)


def save_and_reload(spark: SparkSession, transform: ColumnTransform, name: str) -> ColumnTransform:
    """Stores a fitted transform in the shared folder and loads it back."""
    path = shared_path(spark, name)
    transform.save(spark, path)
    return ColumnTransform.load(spark, path)


# ---------------------------------------------------------------- power transform
def yeo_johnson_expr(col, lam: float) -> Column:
    x = _c(col).cast("double")
    if abs(lam) < 1e-12:
        pos = F.log1p(x)
    else:
        pos = (F.pow(x + 1.0, F.lit(lam)) - 1.0) / F.lit(lam)
    if abs(lam - 2.0) < 1e-12:
        neg = -F.log1p(-x)
    else:
        neg = -(F.pow(1.0 - x, F.lit(2.0 - lam)) - 1.0) / F.lit(2.0 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def fit_yeo_johnson(df: DataFrame, cols: Sequence[str], lo: float = -5.0, hi: float = 5.0,
                    grid: int = 11, rounds: int = 9) -> dict[str, float]:
    """Maximum-likelihood lambda per column.

    Each round scores a grid of lambdas for all columns in one pass: a task
    transforms its values by every lambda of their column's grid and returns
    their mean and squared deviations, from which the variances follow. The grid
    then narrows around the best point. The logarithms are computed once, spread
    over all cores and kept for the ``rounds`` scans."""
    values = [F.col(c).cast("double") for c in cols]
    logs = spread(df.select(*[(F.signum(x) * F.log1p(F.abs(x))).alias(f"x{i}") for i, x in enumerate(values)])).cache()
    totals = logs.agg(*[F.count(x) for x in logs.columns], *[F.sum(x) for x in logs.columns]).first()
    edges = np.array([(lo, hi)] * len(values), dtype=float)
    best = np.zeros(len(values))
    for _ in range(rounds):
        grids = edges[:, :1] + (edges[:, 1:] - edges[:, :1]) * np.arange(grid) / (grid - 1)
        variances = _variances_by_lambda(logs, grids)
        for i, lambdas in enumerate(grids):
            n, log_sum = totals[i], totals[len(values) + i]
            if not n:
                continue
            scores = [-(n / 2.0) * math.log(v) + (lam - 1) * log_sum if 0 < v < math.inf else -math.inf
                      for lam, v in zip(lambdas, variances[i])]
            best[i] = lambdas[max(range(grid), key=scores.__getitem__)]
            step = lambdas[1] - lambdas[0]
            edges[i] = max(lo, best[i] - step), min(hi, best[i] + step)
    logs.unpersist()
    return {c: float(lam) for c, lam in zip(cols, best)}


def _variances_by_lambda(logs: DataFrame, grids: np.ndarray) -> np.ndarray:
    """Population variance of column i after Yeo-Johnson with each lambda in row i of
    ``grids``. ``logs`` holds sign(x) ln(1 + |x|). Each task returns one row per lambda."""

    def moments(batches):
        # Self-contained: runs in Python workers that need not import this package.
        n, mean, squares = np.zeros(grids.shape), np.zeros(grids.shape), np.zeros(grids.shape)
        with np.errstate(all="ignore"):
            for batch in batches:
                for i, lambdas in enumerate(grids):
                    log = batch.column(i).drop_null().to_numpy(zero_copy_only=False)
                    if not len(log):
                        continue
                    size, power = np.abs(log), np.where(log >= 0, lambdas[:, None], 2.0 - lambdas[:, None])
                    x = np.where(np.abs(power) < 1e-12, size, np.expm1(power * size) / power) * np.where(log >= 0, 1.0, -1.0)
                    center, before = x.mean(axis=1), n[i].copy()
                    n[i] += len(log)
                    apart = center - mean[i]
                    mean[i] += apart * len(log) / n[i]
                    squares[i] += ((x - center[:, None]) ** 2).sum(axis=1) + apart ** 2 * before * len(log) / n[i]
        column, place = np.indices(grids.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (column, place, n, mean, squares)],
                                         ["column", "place", "n", "mean", "squares"])
    parts = logs.mapInArrow(moments, "column long, place long, n double, mean double, squares double").where("n > 0").toPandas()
    found = np.full(grids.shape, np.nan)
    for (i, k), part in parts.groupby(["column", "place"]):
        n, mean = part["n"].to_numpy(), part["mean"].to_numpy()
        center = (n * mean).sum() / n.sum()
        found[i, k] = (part["squares"].sum(skipna=False) + (n * (mean - center) ** 2).sum()) / n.sum()
    return found
