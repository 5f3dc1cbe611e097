"""Profiling, expectation schemas, validation and distribution distances.

A dataset is reduced once to a long form ``(feature, num, txt)``: one row
per input row and feature. Every statistic is then a grouped aggregate over
that form, so all features share one scan and one shuffle, and a hot feature
value is pre-aggregated on every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.operators.ordering import exact_quantiles

NUMERIC = "numeric"
CATEGORICAL = "categorical"

EXPECTATION_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("min_fraction", T.DoubleType()),
    T.StructField("min_count", T.LongType()),
    T.StructField("domain", T.ArrayType(T.StringType())),
    T.StructField("min_domain_mass", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("environments", T.ArrayType(T.StringType())),
])


def long_form(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
              keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., feature, kind, num, txt): one row per input row and feature."""
    items = [F.struct(F.lit(c).alias("feature"), F.lit(NUMERIC).alias("kind"),
                      F.col(c).cast("double").alias("num"), F.lit(None).cast("string").alias("txt"))
             for c in numeric]
    items += [F.struct(F.lit(c).alias("feature"), F.lit(CATEGORICAL).alias("kind"),
                       F.lit(None).cast("double").alias("num"), F.col(c).cast("string").alias("txt"))
              for c in categorical]
    return df.select(*keep, F.explode(F.array(*items)).alias("s")).select(
        *keep, "s.feature", "s.kind", "s.num", "s.txt")


def profile(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
            by: Sequence[str] = ()) -> DataFrame:
    """Per-feature statistics. Numeric: count, missing share, mean, population
    std, min, interpolated median, max, zero share. Categorical: count,
    missing share, unique values, mean length, most frequent value (ties to
    the smallest by code point) and its count."""
    by = list(by)
    long = long_form(df, numeric, categorical, by)
    keys = by + ["feature", "kind"]
    value = F.coalesce(F.col("num").cast("string"), F.col("txt"))
    base = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.count(value).alias("count"), F.avg("num").alias("mean"),
        F.stddev_pop("num").alias("std"), F.min("num").alias("min"), F.max("num").alias("max"),
        F.count_if(F.col("num") == 0).alias("_zeros"), F.avg(F.length("txt")).alias("avg_length"))
    med = exact_quantiles(long.where(F.col("kind") == NUMERIC), "num", {"median": 0.5}, by=by + ["feature"])
    counts = (long.where(F.col("txt").isNotNull()).groupBy(*by, "feature", "txt")
              .agg(F.count(F.lit(1)).alias("_n")))
    tops = counts.groupBy(*by, "feature").agg(
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct("txt", "_n"), F.struct((-F.col("_n")).alias("a"), F.col("txt").alias("b"))).alias("_top"))
    out = (base.join(med, by + ["feature"], "left").join(tops, by + ["feature"], "left"))
    numeric_kind = F.col("kind") == NUMERIC
    return out.select(
        *by, "feature", "kind", F.col("count").cast("long").alias("count"),
        (1 - F.col("count") / F.col("_rows")).alias("missing"),
        "mean", "std", "min", "median", "max",
        F.when(numeric_kind, F.try_divide("_zeros", "count")).alias("zeros"),
        F.when(~numeric_kind, F.coalesce(F.col("unique"), F.lit(0))).cast("long").alias("unique"),
        F.when(~numeric_kind, F.col("avg_length")).alias("avg_length"),
        F.col("_top.txt").alias("top"), F.col("_top._n").cast("long").alias("top_count"))


def slice_summary(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                  slice_col: str) -> DataFrame:
    """count, missing share and mean or unique count per (slice, feature), for
    the slice 'All' and for each non-null value of ``slice_col``."""
    tagged = df.withColumn("_slices", F.filter(
        F.array(F.lit("All"), F.concat(F.lit(f"{slice_col}="), F.col(slice_col).cast("string"))),
        lambda s: s.isNotNull()))
    sliced = tagged.select(F.explode("_slices").alias("slice"), *[F.col(c) for c in [*numeric, *categorical]])
    long = long_form(sliced, numeric, categorical, ["slice"])
    value = F.coalesce(F.col("num").cast("string"), F.col("txt"))
    return long.groupBy("slice", "feature", "kind").agg(
        F.count(value).cast("long").alias("count"),
        (1 - F.count(value) / F.count(F.lit(1))).alias("missing"),
        F.avg("num").alias("mean"), F.count_distinct("txt").alias("_u"),
    ).select("slice", "feature", "count", "missing", "mean",
             F.when(F.col("kind") == CATEGORICAL, F.col("_u")).cast("long").alias("unique"))


def combination_summary(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                        by: dict[str, Sequence | None]) -> DataFrame:
    """One row per feature and combination of values of the columns ``by`` that occurs, over
    the listed values of each column, or over all that aren't null: the combination's rows and
    their share of all rows, then count, missing share and mean or unique count."""
    total = df.count()
    listed = df
    for column, values in by.items():
        listed = listed.where(F.col(column).isNotNull() if values is None else F.col(column).isin(list(values)))
    value = F.coalesce(F.col("num").cast("string"), F.col("txt"))
    return long_form(listed, numeric, categorical, list(by)).groupBy(*by, "feature", "kind").agg(
        F.count(F.lit(1)).alias("n_rows"), (F.count(F.lit(1)) / F.lit(total)).alias("share"), F.count(value).alias("count"),
        (1 - F.count(value) / F.count(F.lit(1))).alias("missing"), F.avg("num").alias("mean"), F.count_distinct("txt").alias("_u"),
    ).select(*by, "feature", "n_rows", "share", "count", "missing", "mean", F.when(F.col("kind") == CATEGORICAL, F.col("_u")).alias("unique"))


def compare_profiles(lhs: DataFrame, rhs: DataFrame, numeric: Sequence[str],
                     categorical: Sequence[str]) -> DataFrame:
    """Count, missing share and mean or unique count of each feature for two
    datasets side by side (full outer join on the feature)."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        s = slice_summary(df.withColumn("_all", F.lit(None).cast("string")), numeric, categorical, "_all")
        return s.select("feature", *[F.col(c).alias(f"{tag}_{c}") for c in ("count", "missing", "mean", "unique")])
    joined = side(lhs, "lhs").join(side(rhs, "rhs"), "feature", "full_outer")
    return joined.select("feature", "lhs_count", "rhs_count", "lhs_missing", "rhs_missing",
                         "lhs_mean", "rhs_mean", "lhs_unique", "rhs_unique")


def infer_expectations(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                       max_domain: int = 100, int_features: Sequence[str] | None = None) -> DataFrame:
    """Type, presence and string domain per feature. A feature without nulls
    is required (min_fraction 1.0); every feature has min_count 1. String
    features with at most ``max_domain`` distinct values get that sorted set
    as their domain; the set is only collected after its size is known."""
    long = long_form(df, numeric, categorical)
    value = F.coalesce(F.col("num").cast("string"), F.col("txt"))
    presence = long.groupBy("feature", "kind").agg(F.count_if(value.isNull()).alias("_nulls"))
    distinct_vals = long.where(F.col("txt").isNotNull()).select("feature", "txt").distinct()
    sizes = distinct_vals.groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
    small = sizes.where(F.col("_k") <= max_domain).select("feature")
    domains = (distinct_vals.join(F.broadcast(small), "feature")
               .groupBy("feature").agg(F.array_sort(F.collect_list("txt")).alias("domain")))
    types = {f.name: f.dataType for f in df.schema.fields}

    def type_name(c: str) -> str:
        t = types.get(c)
        if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            return "INT"
        if isinstance(t, (T.DoubleType, T.FloatType, T.DecimalType)):
            return "FLOAT"
        return "STRING"
    type_map = F.create_map(*[x for c in [*numeric, *categorical] for x in (F.lit(c), F.lit(type_name(c)))])
    out = presence.join(domains, "feature", "left")
    required = F.col("_nulls") == 0
    return out.select(
        "feature", type_map[F.col("feature")].alias("type"), required.alias("required"),
        F.when(required, F.lit(1.0)).alias("min_fraction"), F.lit(1).cast("long").alias("min_count"),
        F.col("domain"))


def with_defaults(expectations: DataFrame) -> DataFrame:
    """Adds the curation columns with their defaults where missing."""
    defaults = {"min_domain_mass": F.lit(None).cast("double"), "min_value": F.lit(None).cast("double"),
                "max_value": F.lit(None).cast("double"),
                "environments": F.lit(None).cast("array<string>")}
    out = expectations
    for name, value in defaults.items():
        if name not in out.columns:
            out = out.withColumn(name, value)
    return out.select(*[f.name for f in EXPECTATION_SCHEMA.fields])


def curate(expectations: DataFrame, edits: dict[str, dict]) -> DataFrame:
    """Applies per-feature edits: ``min_domain_mass``, ``min_value``,
    ``max_value``, ``add_domain`` (values added, kept sorted), ``required``,
    and ``environments`` (the environments a feature is expected in)."""
    out = with_defaults(expectations)
    feature = F.col("feature")
    for name, edit in edits.items():
        hit = feature == name
        for key in ("min_domain_mass", "min_value", "max_value"):
            if key in edit:
                out = out.withColumn(key, F.when(hit, F.lit(float(edit[key]))).otherwise(F.col(key)))
        if "required" in edit:
            out = out.withColumn("required", F.when(hit, F.lit(bool(edit["required"]))).otherwise(F.col("required")))
        if "add_domain" in edit:
            extra = F.array(*[F.lit(v) for v in edit["add_domain"]])
            out = out.withColumn("domain", F.when(hit, F.array_sort(F.array_distinct(
                F.concat(F.coalesce(F.col("domain"), F.array().cast("array<string>")), extra))))
                .otherwise(F.col("domain")))
        if "environments" in edit:
            envs = F.array(*[F.lit(v) for v in edit["environments"]])
            out = out.withColumn("environments", F.when(hit, envs).otherwise(F.col("environments")))
    return out


def save_expectations(expectations: DataFrame, path: str) -> str:
    """Stores the expectation table as JSON lines (one object per feature)."""
    with_defaults(expectations).coalesce(1).write.mode("overwrite").json(path)
    return path


def load_expectations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPECTATION_SCHEMA).json(path)


def _feature_checks(df: DataFrame, expectations: DataFrame) -> DataFrame:
    """Per expected feature: rows, nulls, values outside the domain and
    outside the numeric range, from one pass over the long form."""
    exp = with_defaults(expectations)
    rows = exp.select("feature", "type").collect()
    present = set(df.columns)
    numeric = [r["feature"] for r in rows if r["type"] != "STRING" and r["feature"] in present]
    categorical = [r["feature"] for r in rows if r["type"] == "STRING" and r["feature"] in present]
    long = long_form(df, numeric, categorical)
    domain_rows = exp.select("feature", F.explode("domain").alias("txt")).withColumn("_in", F.lit(True))
    marked = long.join(domain_rows, ["feature", "txt"], "left")
    ranged = marked.join(F.broadcast(exp.select("feature", "min_value", "max_value", "domain")), "feature", "left")
    value = F.coalesce(F.col("num").cast("string"), F.col("txt"))
    outside = F.col("txt").isNotNull() & F.col("domain").isNotNull() & F.col("_in").isNull()
    out_of_range = F.col("num").isNotNull() & (
        (F.col("min_value").isNotNull() & (F.col("num") < F.col("min_value")))
        | (F.col("max_value").isNotNull() & (F.col("num") > F.col("max_value"))))
    return ranged.groupBy("feature").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(value.isNull()).alias("nulls"),
        F.count_if(F.col("txt").isNotNull()).alias("non_null_txt"),
        F.count_if(outside).alias("outside"), F.count_if(out_of_range).alias("out_of_range"))


def domain_mass(df: DataFrame, expectations: DataFrame) -> DataFrame:
    """Share of non-null values inside each domain, against ``min_domain_mass``
    (default 1.0)."""
    exp = with_defaults(expectations).where(F.col("domain").isNotNull())
    checks = _feature_checks(df, exp)
    mass = F.when(F.col("non_null_txt") > 0, 1 - F.col("outside") / F.col("non_null_txt"))
    required = F.coalesce(F.col("min_domain_mass"), F.lit(1.0))
    return (checks.join(exp.select("feature", "min_domain_mass"), "feature")
            .select("feature", mass.alias("mass"), required.alias("min_domain_mass"),
                    F.coalesce(mass < required, F.lit(False)).alias("anomaly")))


def validate(df: DataFrame, expectations: DataFrame, environment: str | None = None,
             column_dropped: bool = True) -> DataFrame:
    """One anomaly row per (feature, anomaly) with the offending row count.

    COLUMN_DROPPED: an expected feature is absent or null in every row (n_rows
    is the row count). Otherwise LOW_PRESENCE: a required feature has nulls;
    NEW_VALUES: the share of values inside the domain is below the required
    mass (n_rows counts values outside); OUT_OF_RANGE: numeric values outside
    [min_value, max_value]. Features whose ``environments`` exclude
    ``environment`` are not checked.
    """
    exp = with_defaults(expectations)
    if environment is not None:
        exp = exp.where(F.col("environments").isNull() | F.array_contains("environments", environment))
    checks = _feature_checks(df, exp)
    total = df.count()
    exp_small = F.broadcast(exp.select("feature", "required", "domain", "min_domain_mass"))
    j = exp_small.join(checks, "feature", "left")
    missing_col = F.col("rows").isNull()
    dropped = missing_col | (F.col("nulls") == F.col("rows"))
    if not column_dropped:
        dropped = F.lit(False)
    mass = F.when(F.col("non_null_txt") > 0, 1 - F.col("outside") / F.col("non_null_txt"))
    required_mass = F.coalesce(F.col("min_domain_mass"), F.lit(1.0))
    anomalies = F.array(
        F.when(dropped & F.lit(column_dropped), F.struct(F.lit("COLUMN_DROPPED").alias("a"),
                                                         F.lit(total).cast("long").alias("n"))),
        F.when(~dropped & F.col("required") & (F.col("nulls") > 0),
               F.struct(F.lit("LOW_PRESENCE").alias("a"), F.col("nulls").cast("long").alias("n"))),
        F.when(~dropped & F.col("domain").isNotNull() & (F.col("outside") > 0) & (mass < required_mass),
               F.struct(F.lit("NEW_VALUES").alias("a"), F.col("outside").cast("long").alias("n"))),
        F.when(~dropped & (F.col("out_of_range") > 0),
               F.struct(F.lit("OUT_OF_RANGE").alias("a"), F.col("out_of_range").cast("long").alias("n"))),
    )
    return (j.select("feature", F.explode(F.filter(anomalies, lambda x: x.isNotNull())).alias("x"))
            .select("feature", F.col("x.a").alias("anomaly"), F.col("x.n").alias("n_rows")))


def category_shares(df: DataFrame, features: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """(group..., feature, value, share) of non-null values per group and feature."""
    group = list(group)
    long = long_form(df, [], features, group).where(F.col("txt").isNotNull())
    counts = long.groupBy(*group, "feature", F.col("txt").alias("value")).agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy(*group, "feature").agg(F.sum("_n").alias("_t"))
    return counts.join(totals, [*group, "feature"]).select(
        *group, "feature", "value", (F.col("_n") / F.col("_t")).alias("share"))


def linf_distance(a: DataFrame, b: DataFrame, features: Sequence[str]) -> DataFrame:
    """L-infinity distance between the category shares of two datasets, per
    feature: the largest |p_a(v) - p_b(v)| over values seen on either side."""
    sa = category_shares(a, features).withColumn("_side", F.lit(0))
    sb = category_shares(b, features).withColumn("_side", F.lit(1))
    both = sa.unionByName(sb)
    diff = both.groupBy("feature", "value").agg(
        F.abs(F.sum(F.when(F.col("_side") == 0, F.col("share")).otherwise(0.0))
              - F.sum(F.when(F.col("_side") == 1, F.col("share")).otherwise(0.0))).alias("_d"))
    return diff.groupBy("feature").agg(F.max("_d").alias("distance"))


def consecutive_linf(df: DataFrame, features: Sequence[str], period: str) -> DataFrame:
    """L-infinity distance of each period's shares to the previous period's,
    for periods whose predecessor is present. The shares of period s are
    emitted once as 'current' for pair s and once as 'previous' for pair s+1,
    so one aggregate compares every pair without a self-join."""
    shares = category_shares(df, features, [period])
    cur = shares.select(F.col(period).alias("_pair"), "feature", "value", F.col("share").alias("_c"),
                        F.lit(0.0).alias("_p"))
    prev = shares.select((F.col(period) + 1).alias("_pair"), "feature", "value", F.lit(0.0).alias("_c"),
                         F.col("share").alias("_p"))
    d = cur.unionByName(prev).groupBy("_pair", "feature", "value").agg(
        F.abs(F.sum("_c") - F.sum("_p")).alias("_d"))
    present = df.select(F.col(period).alias("_pair")).distinct()
    pairs = present.join(present.select((F.col("_pair") + 1).alias("_pair")), "_pair")
    return (d.join(F.broadcast(pairs), "_pair").groupBy("_pair", "feature")
            .agg(F.max("_d").alias("distance")).withColumnRenamed("_pair", period))
