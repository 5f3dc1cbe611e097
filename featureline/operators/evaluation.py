"""Evaluation of predictions tables: confusion counts and the metrics derived
from them, exact ROC and precision-recall curves, regression errors, log
loss, canary summaries and calibration.

Curves are computed from per-score counts and running totals over the
distinct scores (see :mod:`featureline.operators.ordering`), so no step holds
the scored rows of the whole table in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.operators.ordering import exact_quantiles, running_total


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def confusion_matrix(df: DataFrame, label: str, pred: str, classes: Sequence,
                     names: tuple[str, str] = ("true_class", "pred_class")) -> DataFrame:
    """Count for every (true, predicted) pair of ``classes``, zeros included."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(label).alias(names[0]), F.col(pred).alias(names[1])).agg(
        F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], list(names))
    return (grid.join(counts, list(names), "left")
            .select(*names, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def per_class_counts(df: DataFrame, label: str, pred: str, classes: Sequence) -> DataFrame:
    """One-vs-rest tp, fp, fn, tn and support per class, from three small
    grouped counts joined to the class list."""
    spark = df.sparkSession
    total = F.count(F.lit(1))
    cls = spark.createDataFrame([(c,) for c in classes], ["class"])
    true_n = df.groupBy(F.col(label).alias("class")).agg(total.alias("_t"))
    pred_n = df.groupBy(F.col(pred).alias("class")).agg(total.alias("_p"))
    hits = df.where(F.col(label) == F.col(pred)).groupBy(F.col(label).alias("class")).agg(total.alias("_tp"))
    n = df.count()
    out = cls.join(true_n, "class", "left").join(pred_n, "class", "left").join(hits, "class", "left").fillna(
        0, subset=["_t", "_p", "_tp"])
    return out.select("class", F.col("_tp").cast("long").alias("tp"),
                      (F.col("_p") - F.col("_tp")).cast("long").alias("fp"),
                      (F.col("_t") - F.col("_tp")).cast("long").alias("fn"),
                      (F.lit(n) - F.col("_t") - F.col("_p") + F.col("_tp")).cast("long").alias("tn"),
                      F.col("_t").cast("long").alias("support"))


def class_error_rates(df: DataFrame, label: str, pred: str, classes: Sequence) -> DataFrame:
    """tp, tn, fp, fn with false positive and false negative rates per class."""
    c = per_class_counts(df, label, pred, classes)
    return c.select("class", "tp", "tn", "fp", "fn",
                    _safe_div(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
                    _safe_div(F.col("fn"), F.col("fn") + F.col("tp")).alias("fnr"))


def _prf(c: DataFrame) -> DataFrame:
    p = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select("*", p.alias("precision"), r.alias("recall"),
                    _safe_div(2 * p * r, p + r).alias("f1"))


def classification_report(df: DataFrame, label: str, pred: str, classes: Sequence) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro, weighted and
    accuracy rows."""
    per = _prf(per_class_counts(df, label, pred, classes))
    rows = per.select(F.col("class").cast("string").alias("class"), "precision", "recall", "f1", "support")
    agg = per.agg(F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  _safe_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
                  _safe_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
                  _safe_div(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
                  _safe_div(F.sum("tp"), F.sum("support")).alias("acc"),
                  F.sum("support").cast("long").alias("n"))
    def row(name: str, p: str, r: str, f: str):
        return F.struct(F.lit(name).alias("class"), F.col(p).alias("precision"), F.col(r).alias("recall"),
                        F.col(f).alias("f1"), F.col("n").alias("support"))
    tail = agg.select(F.explode(F.array(row("macro avg", "mp", "mr", "mf"), row("weighted avg", "wp", "wr", "wf"),
                                        row("accuracy", "acc", "acc", "acc"))).alias("s")).select("s.*")
    return rows.unionByName(tail)


def binary_metrics(df: DataFrame, label: str, pred: str, positive=1) -> DataFrame:
    """accuracy, error, precision, recall and F1 of the positive class."""
    y, p = F.col(label) == positive, F.col(pred) == positive
    agg = df.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
                 F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))
    out = _prf(agg)
    acc = _safe_div(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))
    return out.select(acc.alias("accuracy"), (1 - acc).alias("error"), "precision", "recall", "f1")


def weighted_metrics(df: DataFrame, label: str, pred: str, classes: Sequence) -> DataFrame:
    """accuracy, error and support-weighted precision, recall and F1."""
    per = _prf(per_class_counts(df, label, pred, classes))
    total = F.sum("support")
    acc = _safe_div(F.sum("tp"), total)
    return per.agg(acc.alias("accuracy"), (1 - acc).alias("error"),
                   _safe_div(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
                   _safe_div(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
                   _safe_div(F.sum(F.col("f1") * F.col("support")), total).alias("f1"))


def _score_levels(df: DataFrame, label: str, score: str) -> DataFrame:
    """Per distinct score (descending): positives and negatives at the score
    and the running totals of both at or above it."""
    levels = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("t")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = running_total(levels, [("t", False)], F.col("pos"), name="cum_pos", inclusive=True)
    return running_total(cum, [("t", False)], F.col("neg"), name="cum_neg", inclusive=True)


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr) at each distinct score, plus a first row with a
    null threshold at (0, 0). Collinear points are kept."""
    levels = _score_levels(df, label, score)
    totals = df.where(F.col(score).isNotNull()).agg(
        F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) != 1).alias("N")).first()
    P, N = totals["P"], totals["N"]
    curve = levels.select(F.col("t").alias("threshold"), _safe_div(F.col("cum_neg"), F.lit(N)).alias("fpr"),
                          _safe_div(F.col("cum_pos"), F.lit(P)).alias("tpr"))
    origin = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(curve)


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Area under the ROC curve, ties counting half: the trapezoid sum over
    score levels, sum(neg_i · (positives above + pos_i / 2)) / (P · N)."""
    levels = _score_levels(df, label, score)
    above = F.col("cum_pos") - F.col("pos")
    return levels.agg(_safe_div(F.sum(F.col("neg") * (above + F.col("pos") / 2.0)),
                                F.sum("pos") * F.sum("neg")).alias("auc"))


def roc_auc_by(df: DataFrame, by: str, label: str, score: str) -> DataFrame:
    """(``by``, auc): the ROC AUC of each group, such as each trial of a search, in one job.
    A group with a single class gives null."""
    levels = df.where(F.col(score).isNotNull()).groupBy(by, F.col(score).cast("double").alias("t")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    above = running_total(levels, [("t", False)], F.col("pos"), by=[by], name="_above")
    return above.groupBy(by).agg(F.try_divide(F.sum(F.col("neg") * (F.col("_above") + F.col("pos") / 2.0)),
                                              F.sum("pos") * F.sum("neg")).alias("auc"))


def average_precision(df: DataFrame, label: str, score: str) -> DataFrame:
    """sum over thresholds of (R_i - R_{i-1}) · P_i."""
    levels = _score_levels(df, label, score)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    return levels.agg(_safe_div(F.sum(F.col("pos") * precision), F.sum("pos")).alias("average_precision"))


def regression_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """MSE, RMSE, MAE and R² in one aggregate."""
    err = F.col(label) - F.col(pred)
    agg = df.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                 F.sum(err * err).alias("sse"), F.var_pop(label).alias("_v"), F.count(label).alias("_n"))
    return agg.select("mse", F.sqrt("mse").alias("rmse"), "mae",
                      (1 - F.col("sse") / (F.col("_v") * F.col("_n"))).alias("r2"))


def log_loss(df: DataFrame, prob_of_label: Column, eps: float = 1e-15) -> DataFrame:
    """Mean cross-entropy, with probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(prob_of_label, F.lit(eps)), F.lit(1 - eps))
    return df.agg(F.avg(-F.log(p)).alias("log_loss"))


def canary_report(df: DataFrame, by: str, passed: Column, latency: str) -> DataFrame:
    """Requests, passed and failed checks, and latency median, min, max and mean."""
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("total"), F.count_if(passed).alias("passed"),
                                F.min(latency).alias("latency_min"), F.max(latency).alias("latency_max"),
                                F.avg(latency).alias("latency_mean"))
    med = exact_quantiles(df, latency, {"latency_median": 0.5}, by=[by])
    return counts.join(med, by, "left").select(
        by, F.col("total").cast("long"), F.col("passed").cast("long"),
        (F.col("total") - F.col("passed")).cast("long").alias("failed"),
        "latency_median", "latency_min", "latency_max", "latency_mean")


def fit_platt(df: DataFrame, label: str, score: str, iters: int = 100, tol: float = 1e-12) -> tuple[float, float]:
    """(a, b) maximizing the likelihood of p = 1 / (1 + exp(a·s + b)).

    Newton's method on the two parameters; each step is one aggregate of the
    gradient and Hessian over per-score counts, so the rows are reduced to
    distinct scores once and every step is a small distributed pass.
    """
    levels = df.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("k"), F.count(F.lit(1)).alias("n")).cache()
    a = 0.0
    stats = levels.agg(F.sum("k").alias("k"), F.sum("n").alias("n")).first()
    prior = (stats["k"] + 0.5) / (stats["n"] + 1.0)
    b = -math.log(prior / (1 - prior))
    for _ in range(iters):
        z = F.lit(a) * F.col("s") + F.lit(b)
        p = 1.0 / (1.0 + F.exp(z))
        # Gradient of the log-likelihood and the negated Hessian, both in (a, b).
        resid = F.col("k") - F.col("n") * p
        w = F.col("n") * p * (1 - p)
        g = levels.agg(F.sum(-resid * F.col("s")).alias("ga"), F.sum(-resid).alias("gb"),
                       F.sum(w * F.col("s") * F.col("s")).alias("haa"), F.sum(w * F.col("s")).alias("hab"),
                       F.sum(w).alias("hbb")).first()
        det = g["haa"] * g["hbb"] - g["hab"] ** 2
        if det == 0:
            break
        da = (g["hbb"] * g["ga"] - g["hab"] * g["gb"]) / det
        db = (g["haa"] * g["gb"] - g["hab"] * g["ga"]) / det
        a, b = a + da, b + db
        if abs(da) < tol * (1 + abs(a)) and abs(db) < tol * (1 + abs(b)):
            break
    levels.unpersist()
    return a, b
