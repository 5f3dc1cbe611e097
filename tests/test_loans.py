"""Loan evaluation, cleaning, split, encoding and selection queries."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureline.operators import ordering, splits
from featureline.plans import loans as q
from featureline.sources.tables import load_table

CASES = [
    (q.classification_metrics, q.CLASSIFICATION_METRICS_SQL),
    (q.confusion_matrix, q.CONFUSION_MATRIX_SQL),
    (q.class_error_rates_query, q.CLASS_ERROR_RATES_SQL),
    (q.classification_report, q.CLASSIFICATION_REPORT_SQL),
    (q.roc_curve, q.ROC_CURVE_SQL),
    (q.roc_auc, q.ROC_AUC_SQL),
    (q.pr_auc, q.PR_AUC_SQL),
    (q.regression_metrics, q.REGRESSION_METRICS_SQL),
    (q.loan_impute_cap, q.LOAN_IMPUTE_CAP_SQL),
    (q.loan_split_stratified, q.LOAN_SPLIT_STRATIFIED_SQL),
    (q.loan_add_noise, q.LOAN_ADD_NOISE_SQL),
    (q.loan_sample_complement, q.LOAN_SAMPLE_COMPLEMENT_SQL),
    (q.loan_one_hot, q.LOAN_ONE_HOT_SQL),
    (q.loan_correlation_matrix, q.LOAN_CORRELATION_MATRIX_SQL),
    (q.loan_select_by_target_corr, q.LOAN_SELECT_BY_TARGET_CORR_SQL),
    (q.loan_select_k_best, q.LOAN_SELECT_K_BEST_SQL),
    (q.loan_select_chi2, q.LOAN_SELECT_CHI2_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_loan_query_matches_sql(spark, root, duck, matches, fn, sql):
    matches(fn(spark, root), duck, sql)


def test_drop_redundant_is_greedy(spark, root, duck):
    got = {r["feature"]: (r["keep"], r["redundant_with"]) for r in q.loan_drop_redundant(spark, root).collect()}
    r = {(a, b): v for a, b, v in duck.execute(q.LOAN_CORRELATION_MATRIX_SQL).fetchall()}
    kept = []
    for f in q.NUMERIC:
        hit = next((k for k in kept if r[(f, k)] is not None and abs(r[(f, k)]) > 0.8), None)
        if hit is None:
            kept.append(f)
        assert got[f] == (hit is None, hit)


def test_upsample_laws(spark, root, duck):
    out = q.loan_upsample(spark, root)
    n = duck.execute("SELECT count(*) FROM loans").fetchone()[0]
    rows = out.collect()
    assert len(rows) <= 3 * n
    assert len(rows) >= 0.99 * 3 * n
    status = dict(duck.execute("SELECT loan_id, any_value(loan_status) FROM loans GROUP BY 1").fetchall())
    assert all(r["loan_status"] == status[r["loan_id"]] for r in rows)
    assert len(set(rows)) == len(rows)


def test_upsample_gives_the_same_rows_from_many_ranges(spark, monkeypatch):
    # Made-up rows with repeated and missing keys.
    rows = [(None if i % 9 == 0 else i // 2, float(i % 7), "ab"[i % 2]) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, x double, c string")

    def grown():
        return sorted(map(repr, splits.upsample(df, "id", 500, {"x": F.col("x") + splits.gaussian(F.col("_k"))}, ["c"]).collect()))
    whole = grown()
    taken = []
    monkeypatch.setattr(splits, "ROWS_GROWN_PER_TASK", 15)
    monkeypatch.setattr(ordering, "load_table", lambda ranges, path: taken.append(ranges.rdd.getNumPartitions()) or load_table(ranges, path))
    assert grown() == whole and len(whole) == 500 and taken == [14]


def test_calibration_laws(spark, root, duck):
    rows = sorted(q.loan_calibrate(spark, root).collect(), key=lambda r: r["score"])
    iso = [r["isotonic"] for r in rows]
    assert all(a <= b + 1e-12 for a, b in zip(iso, iso[1:]))
    counts = dict(duck.execute("SELECT loan_percent_income, count(*) FROM loans WHERE loan_percent_income IS NOT NULL "
                               "GROUP BY 1").fetchall())
    mean_label = duck.execute("SELECT avg(loan_status) FROM loans WHERE loan_percent_income IS NOT NULL").fetchone()[0]
    weighted = sum(r["isotonic"] * counts[r["score"]] for r in rows) / sum(counts.values())
    assert weighted == pytest.approx(mean_label, abs=1e-9)
    # The Platt optimum: the log-likelihood gradient vanishes at (a, b).
    data = np.array(duck.execute("SELECT loan_percent_income, loan_status FROM loans "
                                 "WHERE loan_percent_income IS NOT NULL").fetchall(), dtype=float)
    platt = {r["score"]: r["platt"] for r in rows}
    p = np.array([platt[s] for s in data[:, 0]])
    grad_b = np.sum(data[:, 1] - p)
    assert abs(grad_b) < 1e-6 * len(p)


def test_power_transform_lambda_is_maximizer(spark, root, duck):
    got = {r["feature"]: r for r in q.loan_power_transform(spark, root).collect()}
    for c in q.POWER_FEATURES:
        x = np.array([v for (v,) in duck.execute(f"SELECT {c} FROM loans WHERE {c} IS NOT NULL").fetchall()])

        def ll(lam):
            pos = np.log1p(x) if abs(lam) < 1e-12 else ((x + 1) ** lam - 1) / lam
            y = np.where(x >= 0, pos, -(((1 - x) ** (2 - lam)) - 1) / (2 - lam))
            return -len(x) / 2 * math.log(np.var(y)) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))
        lam = got[c]["lambda"]
        step = 1e-3 * max(1, abs(lam))
        for other in (min(5.0, lam + step), max(-5.0, lam - step)):
            assert ll(lam) >= ll(other) - 1e-9
        assert got[c]["mean"] == pytest.approx(0, abs=1e-9)
        assert got[c]["std"] == pytest.approx(1, abs=1e-9)
