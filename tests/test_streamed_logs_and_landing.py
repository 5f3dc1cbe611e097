"""Late and repeated log lines over a restart, and lines that are almost JSON. All
lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from featureline.functions.json_values import json_object
from featureline.operators.ordering import exact_quantiles
from featureline.plans.landing import parse_people, rejected_people, validate_requests
from featureline.plans.weather import forecast_windows
from featureline.streaming.logs import route_logs


def test_log_lines_are_routed_once_however_late(spark, tmp_path):
    schema = "source string, offset long, line string, arrival_time timestamp"
    noon = dt.datetime(2024, 3, 1, 12)

    def land(*rows):
        spark.createDataFrame([("/logs/training.log", o, line, noon + dt.timedelta(hours=h)) for o, line, h in rows],
                              schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def follow():
        lines = spark.readStream.schema(schema).parquet(str(tmp_path / "in"))
        rows = route_logs(spark, lines, str(tmp_path / "out"), str(tmp_path / "state")).collect()
        return {(r["offset"], r["drift"]) for r in rows}, len(rows)

    land((0, "2024-03-01 12:00:00,000 - INFO - a", 0), (50, "no timestamp", 5))
    assert follow() == ({(0, False), (50, False)}, 2)
    land((0, "2024-03-01 12:00:00,000 - INFO - a", 9), (99, "2024-03-01 10:00:00,000 - INFO - late", -2))
    assert follow() == ({(0, False), (50, False), (99, False)}, 3)


def test_landed_lines_must_be_one_json_object(spark):
    lines = ['{"id": 1, "first_name": 5, "last_name": "B"}', '{"id": 2} junk', '{"id": 3}{"id": 4}', '{"id": 5}, {"id": 6}', "[1]", ""]
    people = spark.createDataFrame([("people_1.json", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")
    assert [(r["id"], r["first_name"], r["last_name"]) for r in parse_people(people).collect()] == [(1, None, "B")]
    assert rejected_people(people).count() == 5


def test_lines_are_parsed_once(spark, capsys):
    spark.createDataFrame([("{}",)], "line string").select(json_object("line").alias("value")).explain()
    assert capsys.readouterr().out.count("concat([") == 1


def test_requests_need_a_list_of_numbers(spark):
    cases = {'{"features": [1, 2.5, 3, 4]}': None, '{"features": "[1,2,3,4]"}': "missing_features", '{"features": [1, "NaN", 3, 4]}': "non_numeric",
             '{"features": [1]}': "wrong_length", '{"features": [1, 2, 3, 4]} x': "invalid_json", "{}": "missing_features"}
    df = spark.createDataFrame([("predict_requests", i, x) for i, x in enumerate(cases)], "file_name string, line_no long, line string")
    assert [r["reason"] for r in validate_requests(df).orderBy("line_no").collect()] == list(cases.values())


def test_quantiles_of_mostly_equal_values(spark):
    values = [0.0] * 90 + [float(i) for i in range(1, 11)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = exact_quantiles(df, "x", {"median": 0.5, "high": 0.95, "top": 1.0}, rows_per_bucket=3).first()
    assert (row["median"], round(row["high"], 9), row["top"]) == (0.0, 5.05, 10.0)


def test_windows_order_equal_times_by_features(spark):
    rows = [(1, "train", 0, float(x)) for x in (3, 1, 2)]
    df = spark.createDataFrame(rows, "s long, split string, ts long, x double")
    window = forecast_windows(df, "s", "ts", ["x"], "x", "split", 2, 1, 1).first()
    assert window["features"] == [[1.0], [2.0]] and window["target"] == 3.0
