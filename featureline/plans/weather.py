"""Weather station readings: parsed time and wind features, a per-station
temporal split, and the whole job that cuts normalized forecast windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.functions.scalars import (DAY_SECONDS, YEAR_SECONDS, cyclical_time, epoch_seconds, parse_timestamp,
                                           polar_to_xy, replace_sentinel)
from featureline.operators.ordering import rank_within
from featureline.session import shared_path
from featureline.sources.tables import read_table

MEASURES = ["p_mbar", "t_degc", "tpot_k", "tdew_degc", "rh_pct", "vpmax_mbar", "vpact_mbar", "vpdef_mbar",
            "sh_g_per_kg", "h2oc_mmol_per_mol", "rho_g_per_m3", "wv_m_per_s", "max_wv_m_per_s", "wd_deg"]
FEATURES = ["t_degc", "p_mbar", "rh_pct", "wx", "wy", "day_sin", "day_cos", "year_sin", "year_cos"]


def weather(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather")


def with_time(df: DataFrame) -> DataFrame:
    """ts (UTC, null unless date_time parses as dd.MM.yyyy HH:mm:ss) and t (epoch seconds)."""
    ts = parse_timestamp("date_time", "dd.MM.yyyy HH:mm:ss")
    return df.withColumn("ts", ts.cast("timestamp_ntz")).withColumn("t", epoch_seconds(ts))


def with_features(df: DataFrame) -> DataFrame:
    wv = replace_sentinel("wv_m_per_s")
    max_wv = replace_sentinel("max_wv_m_per_s")
    wx, wy = polar_to_xy(wv, "wd_deg")
    mx, my = polar_to_xy(max_wv, "wd_deg")
    ds, dc = cyclical_time("t", DAY_SECONDS)
    ys, yc = cyclical_time("t", YEAR_SECONDS)
    return df.select("*", wv.alias("wv"), max_wv.alias("max_wv"), wx.alias("wx"), wy.alias("wy"),
                     mx.alias("max_wx"), my.alias("max_wy"), ds.alias("day_sin"), dc.alias("day_cos"),
                     ys.alias("year_sin"), yc.alias("year_cos"))


def weather_parse_features(spark: SparkSession, root: str) -> DataFrame:
    """Epoch seconds, sentinel-free wind speeds, wind vectors and daily and
    yearly cycle features of every reading."""
    df = with_features(with_time(weather(spark, root)))
    return df.select("station_id", "t", "wv", "max_wv", "wx", "wy", "max_wx", "max_wy", "day_sin", "day_cos",
                     "year_sin", "year_cos")


WEATHER_PARSE_FEATURES_SQL = """
WITH p AS (SELECT *, CAST(epoch(try_strptime(date_time, '%d.%m.%Y %H:%M:%S')) AS BIGINT) AS t,
                  CASE WHEN wv_m_per_s = -9999.0 THEN 0.0 ELSE wv_m_per_s END AS wv,
                  CASE WHEN max_wv_m_per_s = -9999.0 THEN 0.0 ELSE max_wv_m_per_s END AS max_wv FROM weather)
SELECT station_id, t, wv, max_wv, wv * cos(radians(wd_deg)) AS wx, wv * sin(radians(wd_deg)) AS wy,
       max_wv * cos(radians(wd_deg)) AS max_wx, max_wv * sin(radians(wd_deg)) AS max_wy,
       sin(t * 2 * pi() / 86400) AS day_sin, cos(t * 2 * pi() / 86400) AS day_cos,
       sin(t * 2 * pi() / (365.2425 * 86400)) AS year_sin, cos(t * 2 * pi() / (365.2425 * 86400)) AS year_cos
FROM p
"""


def weather_split_temporal(spark: SparkSession, root: str) -> DataFrame:
    """Per station: the timestamp of row floor(0.7·m) in time order, and the
    rows at or before it (train) and after it (test)."""
    df = with_time(weather(spark, root)).where(F.col("ts").isNotNull()).select("station_id", "ts")
    counts = df.groupBy("station_id").agg(F.count(F.lit(1)).alias("m"))
    ranked = rank_within(df, ["ts"], ["station_id"], "_r").join(counts, "station_id")
    n = F.expr("7 * m div 10")
    bounds = ranked.groupBy("station_id").agg(F.max(F.when(F.col("_r") == n - 1, F.col("ts"))).alias("boundary"))
    sides = df.join(bounds, "station_id").groupBy("station_id", "boundary").agg(
        F.count_if(F.col("ts") <= F.col("boundary")).alias("n_train"),
        F.count_if(~F.coalesce(F.col("ts") <= F.col("boundary"), F.lit(False))).alias("n_test"))
    return sides.select("station_id", "boundary", F.col("n_train").cast("long"), F.col("n_test").cast("long"))


WEATHER_SPLIT_TEMPORAL_SQL = """
WITH p AS (SELECT station_id, CAST(try_strptime(date_time, '%d.%m.%Y %H:%M:%S') AS TIMESTAMP) AS ts FROM weather),
v AS (SELECT * FROM p WHERE ts IS NOT NULL),
r AS (SELECT station_id, ts, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS rk,
             floor(0.7 * count(*) OVER (PARTITION BY station_id)) AS n FROM v),
b AS (SELECT station_id, max(CASE WHEN rk = n THEN ts END) AS boundary FROM r GROUP BY station_id)
SELECT v.station_id, b.boundary, CAST(count(*) FILTER (WHERE v.ts <= b.boundary) AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE NOT coalesce(v.ts <= b.boundary, false)) AS BIGINT) AS n_test
FROM v JOIN b ON v.station_id = b.station_id GROUP BY v.station_id, b.boundary
"""


def forecast_windows(df: DataFrame, series: str, order: str, features: list[str], target: str, split: str,
                     history: int, horizon: int, stride: int) -> DataFrame:
    """Windows starting at every row s of a (series, split) that take rows
    s + stride·j for j < history + horizon: features from the first
    ``history`` rows, the target from the last. Incomplete windows and
    windows with a null are dropped.

    Rows are numbered within (series, split); the rows of one window share
    ``index mod stride``, so within a (series, split, phase) partition the
    window is simply the next history + horizon rows: one sliding frame,
    no self-join. Rows at one time are ordered by their features.
    """
    span = history + horizon
    ranked = rank_within(df, [order, *features], [series, split], "_i")
    phase = ranked.withColumn("_phase", F.pmod(F.col("_i"), F.lit(stride)))
    vec = F.array(*[F.col(c).cast("double") for c in features])
    has_null = F.exists(vec, lambda x: x.isNull()) | F.col(target).isNull()
    w = Window.partitionBy(series, split, "_phase").orderBy("_i")
    feats = w.rowsBetween(0, history - 1)
    whole = w.rowsBetween(0, span - 1)
    out = phase.select(series, split, F.col(order).alias("window_start"),
                       F.collect_list(vec).over(feats).alias("features"),
                       F.lead(F.col(target), span - 1).over(w).alias("target"),
                       F.count(F.lit(1)).over(whole).alias("_n"),
                       F.max(has_null.cast("int")).over(whole).alias("_nulls"))
    return out.where((F.col("_n") == span) & (F.col("_nulls") == 0)).drop("_n", "_nulls")


def weather_forecast_examples(spark: SparkSession, root: str, history: int = 120, horizon: int = 12,
                              stride: int = 6) -> DataFrame:
    """Parse, clean sentinels, derive features, split each station 70/30 by
    time, standardize on train rows, and cut forecast windows per split."""
    base = shared_path(spark, "weather_job")
    df = with_features(with_time(weather(spark, root)).where(F.col("ts").isNotNull()).dropDuplicates())
    counts = df.groupBy("station_id").agg(F.count(F.lit(1)).alias("_m"))
    ranked = rank_within(df, ["ts", *MEASURES], ["station_id"], "_r").join(counts, "station_id")
    split = F.when(F.col("_r") < F.expr("7 * _m div 10"), "train").otherwise("test")
    rows = ranked.withColumn("split", split)
    train = rows.where(F.col("split") == "train")
    stats = train.agg(*[x for c in FEATURES for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))])
    stats.write.mode("overwrite").parquet(f"{base}/normalization")
    k = spark.read.parquet(f"{base}/normalization").first()
    scaled = rows.select("station_id", "split", "ts",
                         *[((F.col(c) - F.lit(k[f"m_{c}"])) / F.lit(k[f"s_{c}"])).alias(c) for c in FEATURES])
    windows = forecast_windows(scaled, "station_id", "ts", FEATURES, "t_degc", "split", history, horizon, stride)
    windows.write.mode("overwrite").partitionBy("split").parquet(f"{base}/windows")
    return spark.read.parquet(f"{base}/windows").select("station_id", "split", "window_start", "features", "target")
