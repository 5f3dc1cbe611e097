"""File sources and set operations: exact round trips through files written
here, and brute-force versions of unions, complements and batches."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from featureline.operators.sets import batch_rows, complement, distinct_rows, union_tagged
from featureline.sources.files import (load_json, read_csv, read_lines, read_tagged_files,
                                       schema_from_spec)
from featureline.sources.tables import read_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="featureline-files-")


def test_read_csv_round_trip_with_null_marker(spark, root):
    orders = read_table(spark, root, "orders")
    path = os.path.join(_scratch(), "orders_csv")
    orders.write.option("header", "true").option("sep", ";").option("nullValue", "?").csv(path)
    back = read_csv(spark, path, schema=orders.schema, sep=";", null="?")
    assert back.count() == orders.count()
    assert back.exceptAll(orders).count() == 0 and orders.exceptAll(back).count() == 0


def test_read_csv_trims_and_drops_bad_lines(spark):
    d = _scratch()
    with open(os.path.join(d, "a.csv"), "w") as fh:
        fh.write("x,y\n 1, a\n2,b\nnot-a-number,c\n")
    got = read_csv(spark, d, schema="x int, y string", trim=True, on_bad="DROPMALFORMED")
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a"), (2, "b")]


def test_read_lines_skips_each_header(spark):
    d = _scratch()
    for name, body in [("f1.csv", "h\nl1\nl2\n"), ("f2.csv", "h\n\"quoted, line\"\n"), ("f3.csv", "h\n"), ("f4.csv", "h\n\nl1\n\n")]:
        with open(os.path.join(d, name), "w") as fh:
            fh.write(body)
    got = sorted((os.path.basename(r["file_path"]), r["value"]) for r in read_lines(spark, d, skip_header=True).collect())
    assert got == [("f1.csv", "l1"), ("f1.csv", "l2"), ("f2.csv", "\"quoted, line\""),
                   ("f4.csv", ""), ("f4.csv", ""), ("f4.csv", "l1")]


def test_read_tagged_files_numbers_files_in_name_order(spark):
    d = _scratch()
    for name in ["b.csv", "a.csv", "c.csv"]:
        with open(os.path.join(d, name), "w") as fh:
            fh.write(f"v\n{name}\n{name}\n")
    got = {(r["v"], r["file_number"]) for r in read_tagged_files(spark, d).collect()}
    assert got == {("a.csv", 1), ("b.csv", 2), ("c.csv", 3)}


SPEC = [{"name": "id", "type": "INTEGER"}, {"name": "name", "type": "STRING"},
        {"name": "tags", "type": "STRING", "mode": "REPEATED"},
        {"name": "items", "type": "RECORD", "mode": "REPEATED",
         "fields": [{"name": "sku", "type": "STRING"}, {"name": "qty", "type": "FLOAT"}]}]


def test_load_json_declared_schema_appends(spark):
    d = _scratch()
    src = os.path.join(d, "in")
    os.makedirs(src)
    # Records made up for the test, including one with a wrong type and one
    # line that is not an object.
    lines = [{"id": 1, "name": "a", "tags": ["x"], "items": [{"sku": "s1", "qty": 2}]},
             {"id": "oops", "name": "b", "tags": [], "items": []}]
    with open(os.path.join(src, "part.json"), "w") as fh:
        fh.write("\n".join(json.dumps(x) for x in lines) + "\n[1, 2]\n")
    table = os.path.join(d, "table")
    schema = schema_from_spec(SPEC)
    first = load_json(spark, src, schema, table)
    assert first.count() == 2
    rows = {r["name"]: r for r in first.collect()}
    assert rows["a"]["id"] == 1 and rows["a"]["items"][0]["qty"] == 2.0 and rows["b"]["id"] is None
    assert load_json(spark, src, schema, table).count() == 4


# Made-up objects with braces, brackets, quotes and backslashes inside their texts.
OBJECTS = [{"k": "} {", "v": 1}, {"k": '"}]{"', "v": 2}, {"k": "\\", "v": 3}, {"k": "\\\"{", "v": "4"}, {"k": "é\n", "v": None}, {}]


@pytest.mark.parametrize("layout, text", [
    ("newline_delimited", "\n".join(map(json.dumps, OBJECTS)) + "\n"),
    ("outer_array", json.dumps(OBJECTS, indent=1)),
    ("object_string", "".join(map(json.dumps, OBJECTS))),
    ("object_string", " \n".join(map(json.dumps, OBJECTS)) + '{"k": "never closed'),
])
def test_json_layouts_give_the_same_objects(spark, layout, text):
    d = _scratch()
    with open(os.path.join(d, "a.json"), "w") as fh:
        fh.write(text)
    schema = schema_from_spec([{"name": "k", "type": "STRING"}, {"name": "v", "type": "INTEGER"}])
    rows = load_json(spark, os.path.join(d, "a.json"), schema, os.path.join(d, "table"), layout).orderBy("pos").collect()
    assert [(r["pos"], r["k"], r["v"]) for r in rows] == [
        (i, o.get("k"), o["v"] if isinstance(o.get("v"), int) else None) for i, o in enumerate(OBJECTS)]


def test_union_complement_distinct(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "id int, s string")
    b = spark.createDataFrame([(3, 1.5)], "id int, w double")
    u = union_tagged({"a": a, "b": b})
    assert sorted((r["source"], r["id"], r["s"], r["w"]) for r in u.collect()) == [
        ("a", 1, "x", None), ("a", 1, "x", None), ("a", 2, None, None), ("b", 3, None, 1.5)]
    assert distinct_rows(a).count() == 2
    assert sorted(r["id"] for r in complement(a, a.where("id = 1"), ["id"]).collect()) == [2]


def test_batch_rows_matches_python(spark):
    rows = [(i, f"t{i % 7}") for i in range(53)]
    df = spark.createDataFrame(rows, "i int, t string")
    for drop in (False, True):
        got = sorted((r["batch"], r["n_rows"], list(r["t"])) for r in
                     batch_rows(df, ["i"], 8, ["t"], drop_remainder=drop).collect())
        want = [(b, len(rows[b * 8:(b + 1) * 8]), [t for _, t in rows[b * 8:(b + 1) * 8]]) for b in range(7)]
        if drop:
            want = [w for w in want if w[1] == 8]
        assert got == want
