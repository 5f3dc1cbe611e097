"""Trips warehouse queries against their SQL statements."""

import pytest

from featureline.plans import trips as q

CASES = [
    (q.trip_monthly_counts, q.TRIP_MONTHLY_COUNTS_SQL),
    (q.station_year_comparison, q.STATION_YEAR_COMPARISON_SQL),
    (q.longest_trips, q.LONGEST_TRIPS_SQL),
    (q.station_rank, q.STATION_RANK_SQL),
    (q.top_stations_by_duration, q.TOP_STATIONS_BY_DURATION_SQL),
    (q.trip_top_longest_by_station, q.TRIP_TOP_LONGEST_BY_STATION_SQL),
    (q.trip_describe, q.TRIP_DESCRIBE_SQL),
    (q.trip_null_counts, q.TRIP_NULL_COUNTS_SQL),
    (q.trip_duration_histogram, q.TRIP_DURATION_HISTOGRAM_SQL),
    (q.trip_distinct_rows, q.TRIP_DISTINCT_ROWS_SQL),
    (q.trip_date_parts, q.TRIP_DATE_PARTS_SQL),
    (q.trips_partitioned_by_day, q.TRIPS_PARTITIONED_BY_DAY_SQL),
    (q.trips_clustered_by_station, q.TRIPS_CLUSTERED_BY_STATION_SQL),
    (q.station_counts_refresh, q.STATION_COUNTS_REFRESH_SQL),
    (q.dataset_snapshot, q.DATASET_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trips_query_matches_sql(spark, root, duck, matches, fn, sql):
    matches(fn(spark, root), duck, sql)


def test_partition_filter_prunes(spark, root):
    df = q.trips_partitioned_by_day(spark, root)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(start_date" in plan


def test_registered_distance_is_callable(spark, root):
    q.longest_trips(spark, root)
    got = spark.sql("SELECT round(haversine_km(0.0, 0.0, 0.0, 1.0), 4) AS d").first()["d"]
    assert abs(got - 111.1949) < 1e-3
