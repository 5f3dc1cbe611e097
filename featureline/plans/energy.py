"""Household energy readings: gap filling per site, latest readings per site,
the whole clean → cap → standardize → load → report job, features known before a day,
and a saved model of consumption."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.functions.hashing import uniform
from featureline.operators.cleaning import cap_upper
from featureline.operators.models import save_regressor
from featureline.session import shared_path
from featureline.sources.tables import load_table, read_table

MEASURES = ["household_1_kwh", "household_2_kwh", "household_3_kwh", "temperature_c", "humidity_pct"]
HOUSEHOLDS = MEASURES[:3]
OUT_NAMES = {"household_1_kwh": "household_1", "household_2_kwh": "household_2", "household_3_kwh": "household_3",
             "temperature_c": "temperature", "humidity_pct": "humidity"}


def energy(spark: SparkSession, root: str) -> DataFrame:
    """Readings with NaN measures read as missing."""
    df = read_table(spark, root, "energy")
    return df.select("site_id", "reading_date",
                     *[F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) for c in MEASURES])


def _order() -> list[Column]:
    return [F.col("reading_date").asc()] + [F.col(c).asc_nulls_last() for c in MEASURES]


def fill_forward_backward(df: DataFrame, cols: list[str], by: str, order: list[Column]) -> DataFrame:
    """Each null takes the nearest earlier non-null value of its group in
    ``order``; leading nulls take the first later one. Windows are per group
    (a site spans at most ten years of days)."""
    before = Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(by).orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = [F.coalesce(F.last(c, ignorenulls=True).over(before), F.first(c, ignorenulls=True).over(after)).alias(c)
              for c in cols]
    return df.select(*[c for c in df.columns if c not in cols], *filled)


def energy_fill_forward_backward(spark: SparkSession, root: str) -> DataFrame:
    """Forward- then backward-filled readings within each site in date order."""
    filled = fill_forward_backward(energy(spark, root), MEASURES, "site_id", _order())
    return filled.select("site_id", "reading_date", *[F.col(c).alias(OUT_NAMES[c]) for c in MEASURES])


def _fill_sql() -> str:
    order = "reading_date, " + ", ".join(f"{c} ASC NULLS LAST" for c in MEASURES)
    cols = []
    for c in MEASURES:
        cols.append(f"coalesce(last({c} IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY {order} ROWS BETWEEN "
                    f"UNBOUNDED PRECEDING AND CURRENT ROW), first({c} IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY "
                    f"{order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS {OUT_NAMES[c]}")
    nan = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in MEASURES)
    return (f"WITH e AS (SELECT site_id, reading_date, {nan} FROM energy)\n"
            f"SELECT site_id, reading_date, {', '.join(cols)} FROM e")


ENERGY_FILL_FORWARD_BACKWARD_SQL = _fill_sql()


def energy_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    """The latest reading of each site (ties by the households' readings,
    largest first, nulls smallest), values unchanged."""
    df = energy(spark, root)
    key = F.struct("reading_date", *HOUSEHOLDS)
    latest = df.groupBy("site_id").agg(F.max_by(F.struct(*df.columns), key).alias("r"))
    return latest.select("site_id", "r.reading_date", *[F.col(f"r.{c}").alias(OUT_NAMES[c]) for c in MEASURES])


ENERGY_LATEST_READINGS_SQL = f"""
WITH e AS (SELECT site_id, reading_date, {', '.join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in MEASURES)}
           FROM energy),
r AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY reading_date DESC,
      {', '.join(f'{c} DESC NULLS LAST' for c in HOUSEHOLDS)}) AS rk FROM e)
SELECT site_id, reading_date, {', '.join(f'{c} AS {OUT_NAMES[c]}' for c in MEASURES)} FROM r WHERE rk = 1
"""


def load_clean_energy(spark: SparkSession, root: str) -> DataFrame:
    """Fill gaps per site, cap households at their 95th percentile, standardize
    temperature (sample std), and replace the stored table, which is returned."""
    filled = fill_forward_backward(energy(spark, root), MEASURES, "site_id", _order())
    capped, _ = cap_upper(filled, HOUSEHOLDS, 0.95)
    stats = capped.agg(F.avg("temperature_c").alias("m"), F.stddev_samp("temperature_c").alias("s")).first()
    cleaned = capped.withColumn("temperature_c", (F.col("temperature_c") - F.lit(stats["m"])) / F.lit(stats["s"]))
    return load_table(cleaned, shared_path(spark, "energy_clean"))


def energy_clean_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily means of the households, from the cleaned and stored readings."""
    return (load_clean_energy(spark, root).groupBy("reading_date").agg(
        *[F.avg(c).alias(f"avg_household_{i + 1}") for i, c in enumerate(HOUSEHOLDS)])
            .orderBy("reading_date"))


ENERGY_CLEAN_LOAD_REPORT_SQL = f"""
WITH f AS ({_fill_sql()}),
k AS (SELECT quantile_cont(household_1, 0.95) AS c1, quantile_cont(household_2, 0.95) AS c2,
             quantile_cont(household_3, 0.95) AS c3 FROM f)
SELECT reading_date, avg(CASE WHEN household_1 > c1 THEN c1 ELSE household_1 END) AS avg_household_1,
       avg(CASE WHEN household_2 > c2 THEN c2 ELSE household_2 END) AS avg_household_2,
       avg(CASE WHEN household_3 > c3 THEN c3 ELSE household_3 END) AS avg_household_3
FROM f, k GROUP BY reading_date ORDER BY reading_date
"""


def energy_model_training_job(spark: SparkSession, root: str) -> DataFrame:
    """Household consumption predicted for held-out readings by a saved forest.

    A fifth of the (site, date) pairs, drawn by hash, is held out with all repeated
    readings. The model, and the held-out mean squared error as a table, are stored;
    the predictions come from the model as it is read back."""
    target = HOUSEHOLDS[0]
    rows = load_clean_energy(spark, root)
    held = uniform(F.concat_ws(":", F.col("site_id").cast("string"), F.date_format("reading_date", "yyyy-MM-dd"))) >= 0.8
    rows = rows.withColumn("held_out", held)
    path = shared_path(spark, "energy_model")
    save_regressor(rows.where(~F.col("held_out")), target, ["site_id", *MEASURES[1:]], f"{path}/model")
    scored = PipelineModel.load(f"{path}/model").transform(rows.where(F.col("held_out") & F.col(target).isNotNull()))
    predicted = load_table(scored.select("site_id", "reading_date", F.col(target).alias("actual"), F.col("prediction").alias("predicted")),
                           f"{path}/predicted")
    error = F.avg(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("mean_squared_error")
    load_table(predicted.agg(F.count(F.lit(1)).alias("n_rows"), error), f"{path}/report")
    return predicted


def point_in_time_features(readings: DataFrame) -> DataFrame:
    """Daily consumption of household 1 with what was known before that day.

    Repeated readings of a day are averaged first. ``last_*`` are the latest earlier
    values of each measure, however old; the weekly mean covers the seven calendar
    days before. Readings without a date have no place in time and are left out.
    Windows are per site, which spans at most ten years of days."""
    daily = readings.where(F.col("reading_date").isNotNull()).groupBy("site_id", "reading_date").agg(*[F.avg(c).alias(c) for c in MEASURES])
    daily = daily.withColumn("day", F.datediff("reading_date", F.lit("1970-01-01").cast("date")))
    site = Window.partitionBy("site_id").orderBy("day")
    earlier, week = site.rowsBetween(Window.unboundedPreceding, -1), site.rangeBetween(-7, -1)
    target = F.col(HOUSEHOLDS[0])
    last_day = F.last(F.when(target.isNotNull(), F.col("day")), ignorenulls=True).over(earlier)
    return daily.select(
        "site_id", "reading_date", target.alias("target"),
        *[F.last(c, ignorenulls=True).over(earlier).alias(f"last_{OUT_NAMES[c]}") for c in MEASURES],
        (F.col("day") - last_day).alias("household_1_age_days"),
        F.avg(target).over(week).alias("household_1_mean_7d")).where(F.col("target").isNotNull())


def energy_point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Training rows for forecasts that see nothing of the day they are for."""
    return point_in_time_features(energy(spark, root))


ENERGY_POINT_IN_TIME_FEATURES_SQL = f"""
WITH e AS (SELECT site_id, reading_date, {', '.join(f"avg(CASE WHEN isnan({c}) THEN NULL ELSE {c} END) AS {c}" for c in MEASURES)}
           FROM energy WHERE reading_date IS NOT NULL GROUP BY ALL)
SELECT site_id, reading_date, household_1_kwh AS target,
       {', '.join(f"(SELECT arg_max(b.{c}, b.reading_date) FROM e b WHERE b.site_id = a.site_id AND b.reading_date < a.reading_date "
                  f"AND b.{c} IS NOT NULL) AS last_{OUT_NAMES[c]}" for c in MEASURES)},
       CAST(reading_date - (SELECT max(b.reading_date) FROM e b WHERE b.site_id = a.site_id AND b.reading_date < a.reading_date
                            AND b.household_1_kwh IS NOT NULL) AS INTEGER) AS household_1_age_days,
       (SELECT avg(b.household_1_kwh) FROM e b WHERE b.site_id = a.site_id
        AND b.reading_date BETWEEN a.reading_date - 7 AND a.reading_date - 1) AS household_1_mean_7d
FROM e a WHERE household_1_kwh IS NOT NULL
"""
