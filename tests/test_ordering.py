"""The bucketed rank, running sum and quantile helpers agree with plain
windows and exact percentiles, also when the data is cut into many buckets."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featureline.operators.ordering import exact_quantiles, rank_within, running_total, row_index


@pytest.fixture(scope="module")
def frame(spark):
    # Made-up rows: a hot group "a" with most rows, repeated values, a null value.
    rows = [(("a" if i % 3 else "b") if i % 10 else "c", i, float((i * 7919) % 101) if i != 5 else None)
            for i in range(1, 2001)]
    return spark.createDataFrame(rows, "g string, id long, v double")


@pytest.mark.parametrize("per_bucket", [10_000_000, 37])
def test_rank_within_matches_row_number(frame, per_bucket):
    got = rank_within(frame, ["v", "id"], ["g"], "r", rows_per_bucket=per_bucket)
    w = Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "id")
    want = frame.withColumn("r", F.row_number().over(w) - 1)
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


def test_rows_without_a_group_are_ranked_too(spark):
    df = spark.createDataFrame([(None, i) for i in range(40)] + [("a", i) for i in range(5)], "g string, id long")
    got = rank_within(df, ["id"], ["g"], "r", rows_per_bucket=9)
    assert all(r["r"] == r["id"] for r in got.collect())


@pytest.mark.parametrize("per_bucket", [10_000_000, 50])
def test_global_row_index_and_running_sum(frame, per_bucket):
    got = row_index(frame, [("id", False)], rows_per_bucket=per_bucket)
    assert sorted(r["row_index"] for r in got.collect()) == list(range(2000))
    assert got.where("id = 2000").first()["row_index"] == 0
    sums = running_total(frame, ["id"], F.col("id"), name="s", inclusive=True, rows_per_bucket=per_bucket)
    assert all(r["s"] == r["id"] * (r["id"] + 1) // 2 for r in sums.collect())


@pytest.mark.parametrize("per_bucket", [10_000_000, 41])
def test_exact_quantiles_match_percentile(frame, per_bucket):
    probs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    got = {r["g"]: r for r in exact_quantiles(frame, "v", probs, ["g"], rows_per_bucket=per_bucket).collect()}
    want = frame.groupBy("g").agg(*[F.percentile("v", p).alias(k) for k, p in probs.items()]).collect()
    for w in want:
        for k in probs:
            assert got[w["g"]][k] == pytest.approx(w[k])
