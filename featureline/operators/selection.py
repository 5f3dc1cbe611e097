"""Feature selection: correlation thresholds, greedy redundancy removal,
ANOVA F and chi-squared rankings, and model-based selection (importances,
L1 coefficients, recursive elimination)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.operators.aggregates import correlation_matrix
from featureline.operators.ordering import rank_within


def target_correlation(df: DataFrame, features: Sequence[str], label: str, threshold: float) -> DataFrame:
    """Pearson r of each feature with the label on rows where the feature is
    non-null; keep when |r| > threshold strictly (a null r is not kept)."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        y = F.when(x.isNotNull(), F.col(label).cast("double"))
        aggs.append(F.corr(x, y).alias(f"r{i}"))
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("feature"),
                      F.when(~F.isnan(F.col(f"r{i}")), F.col(f"r{i}")).alias("r")) for i, c in enumerate(features)]
    long = wide.select(F.explode(F.array(*items)).alias("s")).select("s.feature", "s.r")
    return long.withColumn("keep", F.coalesce(F.abs("r") > threshold, F.lit(False)))


def drop_redundant(df: DataFrame, features: Sequence[str], threshold: float = 0.8) -> DataFrame:
    """Walks features in order and keeps one unless |r| > threshold with an
    earlier kept feature; the correlation matrix is one aggregate and the walk
    is over its small result."""
    pairs = {(r["col_a"], r["col_b"]): r["r"] for r in correlation_matrix(df, features).collect()}
    kept: list[str] = []
    rows = []
    for f in features:
        hit = next((k for k in kept if pairs.get((f, k)) is not None and abs(pairs[(f, k)]) > threshold), None)
        if hit is None:
            kept.append(f)
        rows.append((f, hit is None, hit))
    return df.sparkSession.createDataFrame(rows, "feature string, keep boolean, redundant_with string")


def _rank_desc(df: DataFrame, stat: str, name: str = "rank") -> DataFrame:
    """Rank by falling ``stat`` (nulls last), ties by feature name, 1-based."""
    keyed = df.withColumn("_null", F.col(stat).isNull().cast("int")).withColumn(
        "_neg", -F.coalesce(F.col(stat), F.lit(0.0)))
    ranked = rank_within(keyed, ["_null", "_neg", "feature"], name="_r")
    return ranked.withColumn(name, (F.col("_r") + 1).cast("int")).drop("_null", "_neg", "_r")


def anova_f(df: DataFrame, features: Sequence[str], label: str, k: int) -> DataFrame:
    """One-way ANOVA F of each numeric feature against the label classes, on
    rows where the feature is non-null; the best k are selected."""
    long = df.select(F.col(label).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])).alias("s")
    ).select("_y", "s.feature", "s.x").where(F.col("x").isNotNull())
    per = long.groupBy("feature", "_y").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"),
                                            F.sum(F.col("x") * F.col("x")).alias("sxx"))
    tot = per.groupBy("feature").agg(F.sum("n").alias("N"), F.sum("sx").alias("SX"), F.count(F.lit(1)).alias("g"),
                                     F.sum("sxx").alias("SXX"),
                                     F.sum(F.col("sx") * F.col("sx") / F.col("n")).alias("_between_raw"))
    ss_between = F.col("_between_raw") - F.col("SX") * F.col("SX") / F.col("N")
    ss_within = F.col("SXX") - F.col("_between_raw")
    f_stat = F.try_divide(ss_between / (F.col("g") - 1), ss_within / (F.col("N") - F.col("g")))
    f_stat = F.when((F.col("g") > 1) & (F.col("N") > F.col("g")) & (ss_within > 0), f_stat)
    out = _rank_desc(tot.select("feature", f_stat.alias("f_stat")), "f_stat")
    return out.select("feature", "f_stat", "rank", (F.col("rank") <= k).alias("selected"))


def chi_squared(df: DataFrame, features: Sequence[str], label: str, k: int) -> DataFrame:
    """Pearson chi-squared of each categorical feature against the label from
    its contingency counts; dof = (values - 1)(classes - 1); best k selected."""
    long = df.select(F.col(label).alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("v")) for c in features])).alias("s")
    ).select("_y", "s.feature", "s.v").where(F.col("v").isNotNull() & F.col("_y").isNotNull())
    cells = long.groupBy("feature", "v", "_y").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("feature", "v").agg(F.sum("o").alias("rv"))
    cols = cells.groupBy("feature", "_y").agg(F.sum("o").alias("cy"))
    tot = cells.groupBy("feature").agg(F.sum("o").alias("T"))
    grid = rows.join(cols, "feature").join(tot, "feature")
    full = grid.join(cells, ["feature", "v", "_y"], "left").fillna(0, subset=["o"])
    e = F.col("rv") * F.col("cy") / F.col("T")
    stat = full.groupBy("feature").agg(F.sum((F.col("o") - e) * (F.col("o") - e) / e).alias("chi2"),
                                       F.count_distinct("v").alias("_nv"), F.count_distinct("_y").alias("_ny"))
    out = _rank_desc(stat.select("feature", "chi2", ((F.col("_nv") - 1) * (F.col("_ny") - 1)).cast("long").alias("dof")),
                     "chi2")
    return out.select("feature", "chi2", "dof", "rank", (F.col("rank") <= k).alias("selected"))
