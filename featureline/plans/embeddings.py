"""Scoring tables from logit columns: per-row predictions with confidence
and cross-entropy, and temperature-softened distillation targets and loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.scalars import argmax_index, log_softmax, softmax
from featureline.sources.tables import read_table

CLASSES = 10


def embeddings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings")


def _label_prob(log_probs, label):
    valid = label.isNotNull() & (label >= 0) & (label < CLASSES)
    return F.when(valid, F.element_at(log_probs, (label + 1).cast("int")))


def embedding_prediction_table(spark: SparkSession, root: str) -> DataFrame:
    """True and predicted class, correctness, confidence and cross-entropy
    per row; log_loss is the mean cross-entropy over rows with a valid label."""
    df = embeddings(spark, root)
    logits = F.slice(F.col("embedding"), 1, CLASSES)
    probs = softmax(logits)
    scored = df.select("vec_id", F.col("label").cast("int").alias("true_class"),
                       argmax_index(probs).alias("pred_class"),
                       F.round(F.array_max(probs) * 100.0, 2).alias("confidence"),
                       (-_label_prob(log_softmax(logits), F.col("label"))).alias("loss"))
    mean_loss = scored.agg(F.avg("loss")).first()[0]
    return scored.select("vec_id", "true_class", "pred_class",
                         (F.col("true_class") == F.col("pred_class")).alias("correct"),
                         "confidence", "loss", F.lit(mean_loss).cast("double").alias("log_loss"))


EMBEDDING_PREDICTION_TABLE_SQL = """
WITH l AS (SELECT vec_id, label, list_transform(embedding[1:10], lambda x: CAST(x AS DOUBLE)) AS z FROM embeddings),
s AS (SELECT vec_id, label, z, list_max(z) AS m FROM l),
p AS (SELECT vec_id, label, list_transform(z, lambda x: exp(x - m)) AS e, z, m FROM s),
q AS (SELECT vec_id, label, list_transform(e, lambda x: x / list_sum(e)) AS probs,
             m + ln(list_sum(e)) AS lse, z FROM p),
r AS (SELECT vec_id, CAST(label AS INTEGER) AS true_class,
             CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS pred_class,
             round(list_max(probs) * 100.0, 2) AS confidence,
             CASE WHEN label BETWEEN 0 AND 9 THEN lse - z[label + 1] END AS loss FROM q)
SELECT vec_id, true_class, pred_class, true_class = pred_class AS correct, confidence, loss,
       (SELECT avg(loss) FROM r) AS log_loss FROM r
"""


def embedding_soft_targets(spark: SparkSession, root: str, temperature: float = 5.0,
                           alpha: float = 0.05) -> DataFrame:
    """softmax(teacher / T) and alpha·CE(student, label) + (1 - alpha)·
    KL(teacher_T ‖ student_T), without a T² factor."""
    df = embeddings(spark, root)
    teacher = F.slice(F.col("embedding"), 1, CLASSES)
    student = F.slice(F.col("embedding"), CLASSES + 1, CLASSES)
    p_t = softmax(teacher, temperature)
    log_p_t = log_softmax(teacher, temperature)
    log_q_t = log_softmax(student, temperature)
    kl = F.aggregate(F.zip_with(F.zip_with(p_t, log_p_t, lambda p, lp: F.struct(p.alias("p"), lp.alias("lp"))),
                                log_q_t, lambda a, lq: a["p"] * (a["lp"] - lq)), F.lit(0.0), lambda acc, x: acc + x)
    ce = -_label_prob(log_softmax(student), F.col("label"))
    return df.select("vec_id", p_t.alias("soft_targets"), (alpha * ce + (1 - alpha) * kl).alias("loss"))


EMBEDDING_SOFT_TARGETS_SQL = """
WITH l AS (SELECT vec_id, label, list_transform(embedding[1:10], lambda x: CAST(x AS DOUBLE) / 5.0) AS t,
                  list_transform(embedding[11:20], lambda x: CAST(x AS DOUBLE) / 5.0) AS st,
                  list_transform(embedding[11:20], lambda x: CAST(x AS DOUBLE)) AS s FROM embeddings),
n AS (SELECT *, list_max(t) + ln(list_sum(list_transform(t, lambda x: exp(x - list_max(t))))) AS lt,
             list_max(st) + ln(list_sum(list_transform(st, lambda x: exp(x - list_max(st))))) AS lst,
             list_max(s) + ln(list_sum(list_transform(s, lambda x: exp(x - list_max(s))))) AS ls FROM l),
k AS (SELECT vec_id, label, list_transform(t, lambda x: exp(x - lt)) AS pt, t, st, lt, lst, ls, s FROM n)
SELECT vec_id, pt AS soft_targets,
       0.05 * CASE WHEN label BETWEEN 0 AND 9 THEN ls - s[label + 1] END
       + 0.95 * list_sum(list_transform(range(1, 11), lambda i: pt[i] * ((t[i] - lt) - (st[i] - lst)))) AS loss
FROM k
"""
