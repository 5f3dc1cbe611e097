"""Anomalies of landed files and typed fields against a direct check of each line."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter

from featureline.plans.landing import ADDRESS_FIELDS, landing, parse_people, validate_features

TEXTS, INTEGERS = {"first_name", "last_name", "status", "address", "city", "state"}, {"id", "zip", "numberOfYears"}


def wrong(name: str, value) -> str | None:
    """What is wrong with a field of one value."""
    if value is None:
        return None
    if isinstance(value, list):
        return "WRONG_VALENCY"
    if name in INTEGERS:
        return None if isinstance(value, int) and not isinstance(value, bool) else "WRONG_TYPE"
    if not isinstance(value, str):
        return "WRONG_TYPE"
    try:
        return None if name in TEXTS or re.fullmatch(r"\d{4}-\d\d-\d\d", value) and dt.date.fromisoformat(value) else "WRONG_TYPE"
    except ValueError:
        return "WRONG_TYPE"


def anomalies(file_name: str, line: str) -> set[tuple]:
    """(feature, anomaly) pairs of one line."""
    try:
        record = json.loads(line)
    except ValueError:
        return set()
    if not isinstance(record, dict):
        return set()
    if file_name.startswith("predict_requests"):
        found = {(k, "NEW_COLUMN") for k in record if k != "features"}
        value = record.get("features")
        if value is None:
            return found | {("features", "LOW_PRESENCE")}
        if not isinstance(value, list) or len(value) != 4:
            return found | {("features", "WRONG_VALENCY")}
        numbers = all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in value)
        return found if numbers else found | {("features", "WRONG_TYPE")}
    found = set()
    for name, value in record.items():
        if name != "addresses":
            known = name in TEXTS - set(ADDRESS_FIELDS) | {"id", "dob"}
            found.add((name, wrong(name, value) if known else "NEW_COLUMN"))
        elif value is not None and not isinstance(value, list):
            found.add((name, "WRONG_VALENCY"))
        for address in value if name == "addresses" and isinstance(value, list) else []:
            if isinstance(address, dict):
                found |= {(f"addresses.{k}", wrong(k, v) if k in ADDRESS_FIELDS else "NEW_COLUMN") for k, v in address.items()}
            elif address is not None:
                found.add((name, "WRONG_TYPE"))
    return {(f, a) for f, a in found if a}


def check(df) -> int:
    want = Counter((r["file_name"], *pair) for r in df.collect() if re.search("people[_-]|^predict_requests", r["file_name"])
                   for pair in anomalies(r["file_name"], r["line"]))
    got = {(r["file_name"], r["feature"], r["anomaly"]): r["n_rows"] for r in validate_features(df).collect()}
    assert got == dict(want)
    return len(got)


# Made-up lines, some with several faults at once.
LINES = [
    '{"id": "7", "first_name": ["A"], "dob": "2020", "Extra": null, "addresses": [{"zip": "012", "city": 5, "geo": {"x": 1}}, {"zip": "1"}, 3, null]}',
    '{"id": 1.5, "last_name": {"a": 1}, "dob": "1987-13-45", "addresses": {"zip": 1}}',
    '{"id": null, "first_name": "x", "dob": "1987-12-05", "addresses": null}',
    '{"id": 1, "FIRST_NAME": "x", "addresses": [{"status": ["a"], "zip": 2, "city": "x", "numberOfYears": true}]}', "[1]", '{"id": 1} x', "",
]
REQUESTS = ['{"features": [1, 2.5, 3, 4]}', '{"features": [1, 2, 3]}', '{"features": [1, "2", 3, 4]}', '{"features": 5, "model": "a"}', "{}",
            '{"features": null}', '{"features": [1, null, 3, 4]}', '{"features": []}']


def test_anomalies_of_made_up_lines(spark):
    rows = [("people_1.json", i, x) for i, x in enumerate(LINES)] + [("other.json", 0, LINES[0])] + [
        ("predict_requests_1.json", i, x) for i, x in enumerate(REQUESTS)]
    assert check(spark.createDataFrame(rows, "file_name string, line_no long, line string")) == 17


def test_anomalies_of_all_landed_files(spark):
    assert check(landing(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))) > 0


def test_values_of_another_type_become_null(spark):
    df = spark.createDataFrame([("people_1.json", i, x) for i, x in enumerate(LINES)], "file_name string, line_no long, line string")
    rows = {r["line_no"]: r for r in parse_people(df).collect()}
    assert set(rows) == {0, 1, 2, 3}
    assert (rows[0]["id"], rows[0]["first_name"], rows[0]["dob"]) == (None, None, None)
    assert [a and (a["zip"], a["city"]) for a in rows[0]["addresses"]] == [(None, None), (None, None), None, None]
    assert rows[1]["addresses"] is None and rows[1]["dob"] is None and rows[2]["dob"] == dt.date(1987, 12, 5)
    assert rows[3]["addresses"][0].asDict() == {"status": None, "address": None, "city": "x", "state": None, "zip": 2, "numberOfYears": None}
