"""Scores of arriving periods over a restart, against a direct count. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureline.streaming.scoring import save_scorer, score_on_arrival

DRAW = np.random.default_rng(2)
SCHEMA = "span long, x double, y double, label int"


def rows_of(span: int, n: int) -> list[tuple]:
    x, y = DRAW.normal(size=(2, n))
    return [(span, float(a) if a > -2 else None, float(b), int(a + b / 4 > 0.3)) for a, b in zip(x, y)]


def test_restart_between_two_periods(spark, tmp_path):
    train = spark.createDataFrame(rows_of(0, 400), SCHEMA)
    model = save_scorer(train, ["x", "y"], F.col("label"), str(tmp_path / "model"))
    spans = {1: rows_of(1, 90), 2: rows_of(2, 60) + [(2, 0.0, 0.0, None)], 3: rows_of(3, 5)}

    def land(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def follow():
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        return {r["span"]: r for r in score_on_arrival(spark, stream, "span", F.col("label"), model, str(tmp_path / "out"),
                                                       str(tmp_path / "state")).collect()}

    land(spans[1])
    first = follow()
    assert set(first) == {1}
    land(spans[2][:30])
    land(spans[2][30:] + spans[3])
    found = follow()
    assert set(found) == {1, 2, 3} and found[1] == first[1] and follow() == found
    for span, rows in spans.items():
        r, labels = found[span], [label for *_, label in rows if label is not None]
        assert (r["tp"] + r["fn"], r["fp"] + r["tn"]) == (sum(labels), len(labels) - sum(labels))
        f1 = [2 * r[k] / (2 * r[k] + r["fp"] + r["fn"]) if r[k] else 0 for k in ("tp", "tn")]
        assert r["f1_weighted"] == pytest.approx((f1[0] * sum(labels) + f1[1] * (len(labels) - sum(labels))) / len(labels))
    assert found[1]["f1_weighted"] > 0.9


def test_one_class_is_refused(spark, tmp_path):
    train = spark.createDataFrame([(1, 1.0, 2.0, 1)] * 3, SCHEMA)
    with pytest.raises(ValueError, match="both classes"):
        save_scorer(train, ["x", "y"], F.col("label"), str(tmp_path))
