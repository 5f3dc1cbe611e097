"""Warehouse queries over bike-share trips.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame. Where SQL states the result exactly, the SQL text
beside the function is what the tests compare it with (DuckDB dialect, the
raw tables registered as views under their names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.scalars import (date_parts, haversine_km, register_haversine,
                                           seconds_between)
from featureline.operators.aggregates import (compare_periods, describe, histogram, monthly_counts,
                                              null_counts, rank_groups, top_groups)
from featureline.session import shared_path
from featureline.sources.tables import read_partitioned, read_table, write_clustered, write_partitioned
from featureline.sources.versions import (fingerprint, materialize_counts, read_snapshot,
                                          refresh_counts, snapshot)

STATION = "start_station_name"


def trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trips")


# ---------------------------------------------------------------- monthly counts
def trip_monthly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rides per start station and month number between 2023-10-01 and
    2024-10-01 inclusive, years merged, largest first."""
    return monthly_counts(trips(spark, root), STATION, "start_time",
                          "2023-10-01 00:00:00", "2024-10-01 00:00:00", "trip_id")


TRIP_MONTHLY_COUNTS_SQL = """
SELECT start_station_name, CAST(month(start_time) AS INTEGER) AS ride_month,
       CAST(count(trip_id) AS BIGINT) AS total_rides
FROM trips
WHERE start_time BETWEEN TIMESTAMP '2023-10-01 00:00:00' AND TIMESTAMP '2024-10-01 00:00:00'
GROUP BY 1, 2
ORDER BY total_rides DESC, start_station_name, ride_month
"""


# ---------------------------------------------------------------- year comparison
def station_year_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Rides per station in 2023 next to 2024, stations with rides in both."""
    return compare_periods(trips(spark, root), STATION, "start_time", "trip_id", 2023, 2024,
                           ("rides_2023", "rides_2024"))


STATION_YEAR_COMPARISON_SQL = """
WITH a AS (SELECT start_station_name, count(trip_id) AS n FROM trips
           WHERE year(start_time) = 2023 GROUP BY 1),
     b AS (SELECT start_station_name, count(trip_id) AS n FROM trips
           WHERE year(start_time) = 2024 GROUP BY 1)
SELECT a.start_station_name, CAST(a.n AS BIGINT) AS rides_2023, CAST(b.n AS BIGINT) AS rides_2024
FROM a JOIN b ON a.start_station_name = b.start_station_name
WHERE a.n > 0 AND b.n > 0
"""


# ---------------------------------------------------------------- longest trips
def longest_trips(spark: SparkSession, root: str) -> DataFrame:
    """The ten longest trips by great-circle distance, through a registered
    SQL function that later queries can call by name."""
    fn = register_haversine(spark)
    trips(spark, root).createOrReplaceTempView("trips_for_distance")
    return spark.sql(f"""
        SELECT trip_id, start_station_name, end_station_name,
               {fn}(start_station_latitude, start_station_longitude,
                    end_station_latitude, end_station_longitude) AS distance_km
        FROM trips_for_distance
        WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
          AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL
        ORDER BY distance_km DESC, trip_id ASC
        LIMIT 10""")


LONGEST_TRIPS_SQL = """
WITH d AS (
  SELECT trip_id, start_station_name, end_station_name,
         radians(start_station_latitude) AS p1, radians(end_station_latitude) AS p2,
         radians(end_station_latitude) - radians(start_station_latitude) AS dlat,
         radians(end_station_longitude) - radians(start_station_longitude) AS dlon
  FROM trips
  WHERE start_station_latitude IS NOT NULL AND start_station_longitude IS NOT NULL
    AND end_station_latitude IS NOT NULL AND end_station_longitude IS NOT NULL),
a AS (SELECT *, least(greatest(pow(sin(dlat / 2), 2) + cos(p1) * cos(p2) * pow(sin(dlon / 2), 2), 0.0), 1.0) AS a
      FROM d)
SELECT trip_id, start_station_name, end_station_name, 6371.0 * 2 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
FROM a ORDER BY distance_km DESC, trip_id ASC LIMIT 10
"""


def trip_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance of every trip as a column expression (null with any null coordinate)."""
    t = trips(spark, root)
    return t.select("trip_id", haversine_km("start_station_latitude", "start_station_longitude",
                                            "end_station_latitude", "end_station_longitude").alias("distance_km"))


# ---------------------------------------------------------------- rank and top-k
def station_rank(spark: SparkSession, root: str) -> DataFrame:
    """Stations ranked by ride count, busiest first, gaps after ties."""
    return rank_groups(trips(spark, root), STATION, "trip_id")


STATION_RANK_SQL = """
SELECT start_station_name, CAST(count(trip_id) AS BIGINT) AS total_rides,
       CAST(rank() OVER (ORDER BY count(trip_id) DESC) AS INTEGER) AS rank
FROM trips GROUP BY 1 ORDER BY rank, start_station_name
"""


def top_stations_by_duration(spark: SparkSession, root: str) -> DataFrame:
    """Ten stations with the most subscriber ride minutes."""
    t = trips(spark, root)
    kept = t.where((F.col("subscriber_type") == "Subscriber") & F.col("end_time").isNotNull()
                   & (F.col("end_time") >= F.col("start_time")))
    return top_groups(kept, STATION, seconds_between("start_time", "end_time") / 60.0, 10, "total_minutes")


TOP_STATIONS_BY_DURATION_SQL = """
SELECT start_station_name, sum((epoch_us(end_time) - epoch_us(start_time)) / 1e6 / 60.0) AS total_minutes
FROM trips
WHERE subscriber_type = 'Subscriber' AND end_time IS NOT NULL AND end_time >= start_time
GROUP BY 1 ORDER BY total_minutes DESC, start_station_name LIMIT 10
"""


def trip_top_longest_by_station(spark: SparkSession, root: str) -> DataFrame:
    """The longest trip from each start station (stations as stored, the
    null station included): trips with an end time, longest first, ties to
    the smallest trip id. One min over a struct per station: partial
    aggregation keeps a single candidate per station and task before the
    shuffle, so a station that starts a third of all trips costs no more
    than any other."""
    t = trips(spark, root).where(F.col("end_time").isNotNull())
    t = t.withColumn("duration_sec", seconds_between("start_time", "end_time"))
    best = t.groupBy(STATION).agg(F.min(F.struct(
        (-F.col("duration_sec")).alias("neg"), "trip_id", "end_station_name", "start_time", "end_time")).alias("b"))
    return best.select(STATION, "b.trip_id", "b.end_station_name", "b.start_time", "b.end_time",
                       (-F.col("b.neg")).alias("duration_sec"))


TRIP_TOP_LONGEST_BY_STATION_SQL = """
SELECT start_station_name, trip_id, end_station_name, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_sec
FROM trips WHERE end_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY start_station_name
                           ORDER BY epoch_us(end_time) - epoch_us(start_time) DESC, trip_id,
                                    end_station_name NULLS FIRST, start_time, end_time) = 1
"""


# ---------------------------------------------------------------- profiles
def trip_describe(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of trip duration and coordinates."""
    t = trips(spark, root)
    cols = {"duration_s": seconds_between("start_time", "end_time"),
            "start_station_latitude": F.col("start_station_latitude"),
            "start_station_longitude": F.col("start_station_longitude"),
            "end_station_latitude": F.col("end_station_latitude"),
            "end_station_longitude": F.col("end_station_longitude")}
    return describe(t, cols)


def _describe_sql(name: str, expr: str) -> str:
    return (f"SELECT '{name}' AS \"column\", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, "
            f"stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, "
            f"quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
            f"FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM trips)")


TRIP_DESCRIBE_SQL = "\nUNION ALL\n".join([
    _describe_sql("duration_s", "(epoch_us(end_time) - epoch_us(start_time)) / 1e6"),
    _describe_sql("start_station_latitude", "start_station_latitude"),
    _describe_sql("start_station_longitude", "start_station_longitude"),
    _describe_sql("end_station_latitude", "end_station_latitude"),
    _describe_sql("end_station_longitude", "end_station_longitude"),
])


def trip_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in each trips column and whether it has any."""
    return null_counts(trips(spark, root))


TRIPS_COLUMNS = ["trip_id", "bike_id", "subscriber_type", "start_time", "end_time", "start_station_name",
                 "end_station_name", "start_station_latitude", "start_station_longitude",
                 "end_station_latitude", "end_station_longitude"]

TRIP_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"count(*) - count({c}) > 0 AS has_nulls FROM trips" for c in TRIPS_COLUMNS)


def trip_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Trip durations in 36 five-minute bins from 0 to 180 minutes."""
    t = trips(spark, root).where(F.col("end_time").isNotNull())
    return histogram(t, seconds_between("start_time", "end_time") / 60.0, 0.0, 180.0, 36)


TRIP_DURATION_HISTOGRAM_SQL = """
WITH m AS (SELECT (epoch_us(end_time) - epoch_us(start_time)) / 1e6 / 60.0 AS minutes
           FROM trips WHERE end_time IS NOT NULL),
b AS (SELECT least(CAST(floor(minutes / 5.0) AS INTEGER), 35) AS bin, count(*) AS n
      FROM m WHERE minutes BETWEEN 0 AND 180 GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, r.bin * 5.0 AS lower, r.bin * 5.0 + 5.0 AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS count
FROM (SELECT range AS bin FROM range(36)) r LEFT JOIN b ON r.bin = b.bin
"""


def trip_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trips with exact duplicate rows removed."""
    return trips(spark, root).dropDuplicates()


TRIP_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM trips"


def trip_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts of each trip's start time; weekday Monday 0."""
    t = trips(spark, root)
    year, month, day, date, hour, weekday = date_parts("start_time")
    return t.select("trip_id", year, month, day, date.alias("start_date"), hour, weekday)


TRIP_DATE_PARTS_SQL = """
SELECT trip_id, CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month,
       CAST(day(start_time) AS INTEGER) AS day, CAST(start_time AS DATE) AS start_date,
       CAST(hour(start_time) AS INTEGER) AS hour, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM trips
"""


# ---------------------------------------------------------------- stored layouts
def trips_partitioned_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Writes trips partitioned by start date and reads June 2024 back; the
    date filter is a partition filter, so only 30 directories are listed."""
    path = shared_path(spark, "trips_by_day")
    write_partitioned(trips(spark, root), path, "start_time", "start_date")
    back = read_partitioned(spark, path)
    return (back.where(F.col("start_date").between(F.lit("2024-06-01").cast("date"),
                                                   F.lit("2024-06-30").cast("date")))
            .select("trip_id", "start_time", "start_station_name", "end_station_name", "end_time", "start_date"))


TRIPS_PARTITIONED_BY_DAY_SQL = """
SELECT trip_id, start_time, start_station_name, end_station_name, end_time, CAST(start_time AS DATE) AS start_date
FROM trips WHERE CAST(start_time AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
"""


def trips_clustered_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Writes trips by start date, sorted by station within each date, and
    reads back one station's 2023 rides: a partition filter plus a pushed
    station filter that row-group statistics can skip by."""
    path = shared_path(spark, "trips_clustered")
    write_clustered(trips(spark, root), path, "start_time", [STATION], "start_date")
    back = read_partitioned(spark, path)
    return (back.where((F.col(STATION) == "Harbor Gate Terminal")
                       & F.col("start_date").between(F.lit("2023-01-01").cast("date"),
                                                     F.lit("2023-12-31").cast("date")))
            .select("trip_id", "start_time", STATION, "start_date"))


TRIPS_CLUSTERED_BY_STATION_SQL = """
SELECT trip_id, start_time, start_station_name, CAST(start_time AS DATE) AS start_date
FROM trips WHERE start_station_name = 'Harbor Gate Terminal' AND year(start_time) = 2023
"""


def station_counts_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stores station counts of trips before 2024, then refreshes them with
    the 2024 delta into a new version that reads only the view and the delta."""
    t = trips(spark, root)
    cut = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    first = shared_path(spark, "station_counts", "v1")
    materialize_counts(t.where(F.col("start_time") < cut), first, [STATION])
    second = shared_path(spark, "station_counts", "v2")
    refresh_counts(spark, first, t.where(F.col("start_time") >= cut), second, [STATION])
    return spark.read.parquet(second).select(STATION, "total_rides")


STATION_COUNTS_REFRESH_SQL = """
SELECT start_station_name, CAST(count(*) AS BIGINT) AS total_rides FROM trips GROUP BY 1
"""


def dataset_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints two versions of trips, stores each under its fingerprint
    and reads them back."""
    t = trips(spark, root)
    store = shared_path(spark, "trips_snapshots")
    versions = [(1, t.where(F.col("start_time") < F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))),
                (2, t)]
    rows = []
    for version, frame in versions:
        key, count, _ = snapshot(frame, store)
        restored = read_snapshot(spark, store, key)
        fp = fingerprint(restored).first()
        rows.append((version, fp["fingerprint"], count, int(fp["row_count"])))
    return spark.createDataFrame(rows, "version int, fingerprint decimal(38,0), row_count bigint, "
                                       "restored_rows bigint")


def _digest_sql() -> str:
    parts = []
    for c in TRIPS_COLUMNS:
        if c in ("start_time", "end_time"):
            text = f"strftime({c}, '%Y-%m-%d %H:%M:%S')"
        else:
            text = f"CAST({c} AS VARCHAR)"
        parts.append(f"coalesce({text}, chr(0))")
    return " || chr(31) || ".join(parts)


DATASET_SNAPSHOT_SQL = f"""
WITH d AS (SELECT start_time, md5({_digest_sql()}) AS h FROM trips),
v AS (SELECT 1 AS version, h FROM d WHERE start_time < TIMESTAMP '2024-01-01 00:00:00'
      UNION ALL SELECT 2 AS version, h FROM d)
SELECT CAST(version AS INTEGER) AS version,
       CAST(sum(CAST(('0x' || substr(h, 1, 15))::BIGINT AS HUGEINT)) AS DECIMAL(38,0)) AS fingerprint,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS restored_rows
FROM v GROUP BY version
"""
