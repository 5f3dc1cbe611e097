"""Laws of the model queries: quality above a constant guess, saved models
that reload, searches that cover their space, exact k-means anchors."""

import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from featureline.operators.evaluation import roc_auc, roc_auc_by
from featureline.operators.models import (TabularEncoder, boost_classes, classifier, compare_models, held_out_metrics, kmeans_sweep,
                                          positive_score, recursive_elimination)


def test_training_rows_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def noted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch
    rows = spark.createDataFrame([(i, float(i % 7), float(i % 5), "ab"[i % 2], float(i % 7 > 3)) for i in range(200)],
                                 "id int, x double, y double, kind string, label double")
    read = rows.mapInPandas(noted, rows.schema)
    encoder = TabularEncoder(["x", "y"], ["kind"], standardize=True).fit(read)
    assert seen.value == 200 and encoder.features == ["x", "y", "kind=a", "kind=b"]
    removed = recursive_elimination(encoder.transform(read, ["label"]), encoder.features, "label", 1, trees=5)
    assert seen.value == 400
    assert removed["x"] is None and sorted(r for r in removed.values() if r) == [1, 2, 3]


def test_forests_remember_the_nodes_of_rows():
    assert classifier("forest_gini").getCacheNodeIds() and classifier("forest_entropy").getCacheNodeIds()


def test_boosting_takes_newton_steps(spark):
    # Made-up rows that one split tells apart; the last is scored only.
    rows = [(Vectors.dense([x]), label, True) for x, label in [(0.0, 0), (0.0, 0), (1.0, 1), (1.0, 1), (1.0, 2)]] + [(Vectors.dense([0.0]), 1, False)]
    df = spark.createDataFrame(rows, ["features", "label", "is_train"])
    scores = [r["scores"] for r in boost_classes(df, 3, rounds=1, rate=0.5).collect()]
    step = 0.5 / (1 / 3 * 2 / 3)
    left, right = [step * (share - 1 / 3) for share in (1, 0, 0)], [step * (share - 1 / 3) for share in (0, 2 / 3, 1 / 3)]
    assert np.allclose(sorted(scores), sorted([left] * 3 + [right] * 3))


def test_grouped_auc_equals_the_auc_of_each_group(spark):
    rows = [(i % 3, int(i * 7 % 5 > 2), float(i * 13 % 11)) for i in range(90)] + [(9, 1, 0.5)]
    df = spark.createDataFrame(rows, "g int, y int, s double")
    got = {r["g"]: r["auc"] for r in roc_auc_by(df, "g", "y", "s").collect()}
    assert got.pop(9) is None
    for g, auc in got.items():
        assert auc == pytest.approx(roc_auc(df.where(F.col("g") == g), "y", "s").first()["auc"])


def test_models_are_compared_in_one_pass_as_one_by_one(spark):
    # Made-up rows whose label mostly follows the first feature.
    rows = [(Vectors.dense([i % 10, i * 7 % 5]), float(i % 10 + i * 3 % 4 > 6)) for i in range(200)]
    df = spark.createDataFrame(rows, ["features", "label"])
    scans = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            scans.add(batch.num_rows)
            yield batch
    models = [classifier("forest_gini", trees=t, max_depth=d).fit(df) for t, d in ((2, 1), (5, 3))]
    got = compare_models(models, df.mapInArrow(counted, df.schema))
    assert scans.value == 200
    for model, found in zip(models, got):
        assert found == pytest.approx(held_out_metrics(positive_score(model.transform(df))))


def test_kmeans_finds_separate_groups_and_their_sse(spark):
    rows = [(g + d, 2.0 * g) for g in (0.0, 10.0, 30.0) for d in (-0.5, 0.0, 0.5)]
    sse, centres = kmeans_sweep(spark.createDataFrame(rows, "x double, y double"), ["x", "y"], [2, 3])
    assert sse[3] == pytest.approx(1.5)
    assert sorted(map(tuple, centres[3].round(9))) == [(0.0, 0.0), (10.0, 20.0), (30.0, 60.0)]
