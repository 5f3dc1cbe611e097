"""Credit-risk table jobs: evaluation of fixed predictions, calibration,
cleaning, splits, augmentation, encodings and statistical feature selection.

The fixed predictions (a score from the loan-to-income share, a grade from
the interest rate) give the evaluation queries exact, SQL-checkable inputs.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.hashing import uniform, uniform_sql
from featureline.operators.aggregates import correlation_matrix
from featureline.operators.cleaning import cap_upper, impute
from featureline.operators.evaluation import (average_precision, binary_metrics, class_error_rates,
                                              classification_report as report, confusion_matrix as confusion,
                                              fit_platt, regression_metrics as reg_metrics,
                                              roc_auc as auc, roc_curve as curve, weighted_metrics)
from featureline.operators.selection import anova_f, chi_squared, drop_redundant, target_correlation
from featureline.operators.splits import add_noise, gaussian, smallest_by_uniform, split_stratified, upsample
from featureline.operators.transforms import fit_categories, fit_yeo_johnson, one_hot_expr, yeo_johnson_expr
from featureline.sources.tables import read_table

GRADES = ["A", "B", "C", "D", "E", "F", "G"]
NUMERIC = ["person_age", "person_income", "person_emp_length", "loan_amnt", "loan_int_rate",
           "loan_percent_income", "cb_person_cred_hist_length"]
CATEGORICAL = ["person_home_ownership", "loan_intent", "loan_grade", "cb_person_default_on_file"]
LOAN_COLUMNS = ["loan_id", "person_age", "person_income", "person_home_ownership", "person_emp_length",
                "loan_intent", "loan_grade", "loan_amnt", "loan_int_rate", "loan_percent_income",
                "cb_person_default_on_file", "cb_person_cred_hist_length", "loan_status"]


def loans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loans")


def distinct_loans(spark: SparkSession, root: str) -> DataFrame:
    return loans(spark, root).dropDuplicates()


def default_predictions(df: DataFrame) -> DataFrame:
    """label = loan_status, score = loan_percent_income, pred = score >= 0.3."""
    return df.select(F.col("loan_status").alias("label"), F.col("loan_percent_income").alias("score"),
                     (F.col("loan_percent_income") >= 0.3).cast("int").alias("pred"))


def grade_predictions(df: DataFrame) -> DataFrame:
    """True grade and the grade letter predicted from the interest rate."""
    idx = F.least(F.greatest(F.floor((F.col("loan_int_rate") - 7) / 2.3 + 0.5), F.lit(0)), F.lit(6))
    letters = F.array(*[F.lit(g) for g in GRADES])
    return df.where(F.col("loan_int_rate").isNotNull()).select(
        F.col("loan_grade").alias("label"), F.element_at(letters, (idx + 1).cast("int")).alias("pred"))


PRED_SQL = ("SELECT loan_status AS label, loan_percent_income AS score, "
            "CAST(loan_percent_income >= 0.3 AS INTEGER) AS pred FROM loans")
GRADE_SQL = ("SELECT loan_grade AS label, substr('ABCDEFG', CAST(least(greatest(floor((loan_int_rate - 7) / 2.3 + 0.5), 0), 6) "
             "AS INTEGER) + 1, 1) AS pred FROM loans WHERE loan_int_rate IS NOT NULL")
CLASSES_SQL = "(SELECT unnest(['A', 'B', 'C', 'D', 'E', 'F', 'G']) AS class)"


# ---------------------------------------------------------------- evaluation
def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Binary metrics of the default predictions and support-weighted metrics
    of the grade predictions."""
    df = loans(spark, root)
    b = binary_metrics(default_predictions(df), "label", "pred").select(F.lit("binary").alias("average"), "*")
    w = weighted_metrics(grade_predictions(df), "label", "pred", GRADES).select(F.lit("weighted").alias("average"), "*")
    return b.unionByName(w)


CLASSIFICATION_METRICS_SQL = f"""
WITH p AS ({PRED_SQL}),
b AS (SELECT count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label <> 1 AND pred = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND pred <> 1) AS fn, count(*) FILTER (WHERE label <> 1 AND pred <> 1) AS tn
      FROM p),
bm AS (SELECT (tp + tn) / (tp + tn + fp + fn) AS acc, coalesce(tp / nullif(tp + fp, 0), 0) AS pr,
              coalesce(tp / nullif(tp + fn, 0), 0) AS rc FROM b),
g AS ({GRADE_SQL}),
pc AS (SELECT c.class, count(*) FILTER (WHERE g.label = c.class AND g.pred = c.class) AS tp,
              count(*) FILTER (WHERE g.label <> c.class AND g.pred = c.class) AS fp,
              count(*) FILTER (WHERE g.label = c.class AND g.pred <> c.class) AS fn,
              count(*) FILTER (WHERE g.label = c.class) AS support
       FROM {CLASSES_SQL} c, g GROUP BY c.class),
pm AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0) AS rc FROM pc),
pf AS (SELECT *, coalesce(2 * pr * rc / nullif(pr + rc, 0), 0) AS f1 FROM pm)
SELECT 'binary' AS average, acc AS accuracy, 1 - acc AS error, pr AS precision, rc AS recall,
       coalesce(2 * pr * rc / nullif(pr + rc, 0), 0) AS f1 FROM bm
UNION ALL
SELECT 'weighted', sum(tp) / sum(support), 1 - sum(tp) / sum(support), sum(pr * support) / sum(support),
       sum(rc * support) / sum(support), sum(f1 * support) / sum(support) FROM pf
"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Count of grade predictions for all 49 (true, predicted) pairs."""
    return confusion(grade_predictions(loans(spark, root)), "label", "pred", GRADES)


CONFUSION_MATRIX_SQL = f"""
WITH g AS ({GRADE_SQL})
SELECT a.class AS true_class, b.class AS pred_class,
       CAST(count(g.label) AS BIGINT) AS count
FROM {CLASSES_SQL} a CROSS JOIN {CLASSES_SQL} b LEFT JOIN g ON g.label = a.class AND g.pred = b.class
GROUP BY 1, 2
"""


def class_error_rates_query(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest counts and error rates per grade."""
    return class_error_rates(grade_predictions(loans(spark, root)), "label", "pred", GRADES)


CLASS_ERROR_RATES_SQL = f"""
WITH g AS ({GRADE_SQL}),
pc AS (SELECT c.class, count(*) FILTER (WHERE g.label = c.class AND g.pred = c.class) AS tp,
              count(*) FILTER (WHERE g.label <> c.class AND g.pred <> c.class) AS tn,
              count(*) FILTER (WHERE g.label <> c.class AND g.pred = c.class) AS fp,
              count(*) FILTER (WHERE g.label = c.class AND g.pred <> c.class) AS fn
       FROM {CLASSES_SQL} c, g GROUP BY c.class)
SELECT class, CAST(tp AS BIGINT) AS tp, CAST(tn AS BIGINT) AS tn, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn,
       coalesce(fp / nullif(fp + tn, 0), 0) AS fpr, coalesce(fn / nullif(fn + tp, 0), 0) AS fnr
FROM pc
"""


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-grade precision, recall, F1 and support with average rows."""
    return report(grade_predictions(loans(spark, root)), "label", "pred", GRADES)


CLASSIFICATION_REPORT_SQL = f"""
WITH g AS ({GRADE_SQL}),
pc AS (SELECT c.class, count(*) FILTER (WHERE g.label = c.class AND g.pred = c.class) AS tp,
              count(*) FILTER (WHERE g.label <> c.class AND g.pred = c.class) AS fp,
              count(*) FILTER (WHERE g.label = c.class AND g.pred <> c.class) AS fn,
              count(*) FILTER (WHERE g.label = c.class) AS support
       FROM {CLASSES_SQL} c, g GROUP BY c.class),
pm AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0) AS rc FROM pc),
pf AS (SELECT *, coalesce(2 * pr * rc / nullif(pr + rc, 0), 0) AS f1 FROM pm)
SELECT class, pr AS precision, rc AS recall, f1, CAST(support AS BIGINT) AS support FROM pf
UNION ALL SELECT 'macro avg', avg(pr), avg(rc), avg(f1), CAST(sum(support) AS BIGINT) FROM pf
UNION ALL SELECT 'weighted avg', sum(pr * support) / sum(support), sum(rc * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM pf
UNION ALL SELECT 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support),
                 CAST(sum(support) AS BIGINT) FROM pf
"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """FPR and TPR of the default score at each distinct threshold."""
    return curve(default_predictions(loans(spark, root)), "label", "score")


ROC_CURVE_SQL = f"""
WITH p AS ({PRED_SQL}),
l AS (SELECT score AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM p WHERE score IS NOT NULL GROUP BY score),
c AS (SELECT t, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM l)
SELECT CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL SELECT t, cn / N, cp / P FROM c
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of the default score, ties counting half."""
    return auc(default_predictions(loans(spark, root)), "label", "score")


ROC_AUC_SQL = f"""
WITH p AS ({PRED_SQL} WHERE loan_percent_income IS NOT NULL)
SELECT (count(*) FILTER (WHERE a.score > b.score) + 0.5 * count(*) FILTER (WHERE a.score = b.score))
       / (count(*)) AS auc
FROM p a JOIN p b ON a.label = 1 AND b.label <> 1
"""


def pr_auc(spark: SparkSession, root: str) -> DataFrame:
    """Average precision of the default score."""
    return average_precision(default_predictions(loans(spark, root)), "label", "score")


PR_AUC_SQL = f"""
WITH p AS ({PRED_SQL}),
l AS (SELECT score AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM p WHERE score IS NOT NULL GROUP BY score),
c AS (SELECT t, pos, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn FROM l)
SELECT sum(pos * cp / (cp + cn)) / sum(pos) AS average_precision FROM c
"""


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the interest rate predicted from the grade letter."""
    df = loans(spark, root).where(F.col("loan_int_rate").isNotNull())
    g = F.array_position(F.array(*[F.lit(x) for x in GRADES]), F.col("loan_grade")) - 1
    pred = df.select(F.col("loan_int_rate").alias("label"), (7 + 2.3 * g).alias("pred"))
    return reg_metrics(pred, "label", "pred")


REGRESSION_METRICS_SQL = """
WITH p AS (SELECT loan_int_rate AS label, 7 + 2.3 * (instr('ABCDEFG', loan_grade) - 1) AS pred
           FROM loans WHERE loan_int_rate IS NOT NULL)
SELECT avg((label - pred) ^ 2) AS mse, sqrt(avg((label - pred) ^ 2)) AS rmse, avg(abs(label - pred)) AS mae,
       1 - sum((label - pred) ^ 2) / (var_pop(label) * count(label)) AS r2
FROM p
"""


def loan_calibrate(spark: SparkSession, root: str) -> DataFrame:
    """Platt and isotonic calibration of the default score, one row per
    distinct score."""
    p = default_predictions(loans(spark, root)).where(F.col("score").isNotNull())
    a, b = fit_platt(p, "label", "score")
    levels = p.groupBy("score").agg(F.avg(F.col("label").cast("double")).alias("rate"),
                                    F.count(F.lit(1)).cast("double").alias("w"))
    features = VectorAssembler(inputCols=["score"], outputCol="features").transform(levels)
    iso = IsotonicRegression(featuresCol="features", labelCol="rate", weightCol="w", isotonic=True).fit(features)
    scored = iso.transform(features)
    return scored.select("score", (1.0 / (1.0 + F.exp(F.lit(a) * F.col("score") + F.lit(b)))).alias("platt"),
                         F.col("prediction").alias("isotonic"))


# ---------------------------------------------------------------- cleaning, splits, augmentation
def loan_impute_cap(spark: SparkSession, root: str) -> DataFrame:
    """Mean fill of employment length and interest rate; income capped at its
    interpolated 95th percentile over all rows."""
    df = loans(spark, root)
    filled, _ = impute(df, ["person_emp_length", "loan_int_rate"], "mean")
    capped, _ = cap_upper(filled, ["person_income"], 0.95)
    return capped.select("loan_id", "person_income", "person_emp_length", "loan_int_rate",
                         F.col("loan_status").cast("int"))


LOAN_IMPUTE_CAP_SQL = """
WITH k AS (SELECT avg(person_emp_length) AS e, avg(loan_int_rate) AS r, quantile_cont(person_income, 0.95) AS cap
           FROM loans)
SELECT loan_id, CASE WHEN person_income > cap THEN cap ELSE person_income END AS person_income,
       coalesce(person_emp_length, e) AS person_emp_length, coalesce(loan_int_rate, r) AS loan_int_rate,
       CAST(loan_status AS INTEGER) AS loan_status
FROM loans, k
"""


def loan_split_stratified(spark: SparkSession, root: str) -> DataFrame:
    """Stratified 80/20 split of distinct loans keeping each class's share."""
    df = distinct_loans(spark, root)
    out = split_stratified(df, "loan_id", "loan_status", 0.2)
    return out.select("loan_id", F.col("loan_status").cast("int"), "split")


LOAN_SPLIT_STRATIFIED_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM loans),
cc AS (SELECT loan_status, count(*) AS n FROM d GROUP BY 1),
q0 AS (SELECT loan_status, n, floor(0.2 * n) AS fl, 0.2 * n - floor(0.2 * n) AS frac,
              round((SELECT 0.2 * count(*) FROM d)) - (SELECT sum(floor(0.2 * n)) FROM cc) AS extra FROM cc),
q AS (SELECT loan_status, fl + CASE WHEN row_number() OVER (ORDER BY frac DESC, loan_status) <= extra THEN 1 ELSE 0 END
             AS quota FROM q0),
r AS (SELECT d.loan_id, d.loan_status,
             row_number() OVER (PARTITION BY d.loan_status ORDER BY {uniform_sql('d.loan_id')}, d.loan_id) - 1 AS rk
      FROM d)
SELECT r.loan_id, CAST(r.loan_status AS INTEGER) AS loan_status,
       CASE WHEN rk < quota THEN 'test' ELSE 'train' END AS split
FROM r JOIN q ON r.loan_status = q.loan_status
"""


def _jitter(seed: int = 42) -> dict:
    k = F.col("_k")

    def u(tag: str):
        return uniform(k, seed, f":{tag}")

    def normal(tag: str):
        return gaussian(k, seed, f":{tag}:a", f":{tag}:b")
    return {
        "person_age": F.col("person_age") + (F.floor(u("age") * 2) - 1),
        "person_emp_length": F.col("person_emp_length") + (F.floor(u("emp") * 2) - 1),
        "person_income": F.col("person_income") + 10.0 * normal("income"),
        "loan_amnt": F.col("loan_amnt") + 5.0 * normal("amnt"),
        "loan_int_rate": F.col("loan_int_rate") + 0.2 * normal("rate"),
        "loan_percent_income": F.col("loan_percent_income") + F.floor(u("pct") * 100) / 1000.0,
        "cb_person_cred_hist_length": F.col("cb_person_cred_hist_length") + F.floor(u("hist") * 2),
    }


def loan_upsample(spark: SparkSession, root: str) -> DataFrame:
    """The loans table grown to three times its rows with jittered copies."""
    df = loans(spark, root).select(*LOAN_COLUMNS)
    n = df.count()
    out = upsample(df, "loan_id", 3 * n, _jitter(), ["person_home_ownership", "loan_intent", "loan_grade",
                                                     "cb_person_default_on_file"])
    return out.select(*LOAN_COLUMNS[:-1], F.col("loan_status").cast("int"))


def loan_add_noise(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian noise on the loan amount and 5% seeded label flips."""
    return add_noise(loans(spark, root), "loan_id", "loan_amnt", 100.0, "loan_status", 0.05).withColumnRenamed(
        "loan_status_noisy", "label_noisy")


def _u(key: str, suffix: str) -> str:
    return uniform_sql(f"{key} || '{suffix}'")


LOAN_ADD_NOISE_SQL = f"""
WITH u AS (SELECT loan_id, loan_amnt, loan_status, {_u('CAST(loan_id AS VARCHAR)', ':a')} AS u1,
                  {_u('CAST(loan_id AS VARCHAR)', ':b')} AS u2, {_u('CAST(loan_id AS VARCHAR)', ':c')} AS u3 FROM loans)
SELECT loan_id,
       loan_amnt + 100 * sqrt(-2 * ln(CASE WHEN u1 = 0 THEN pow(2, -32) ELSE u1 END)) * cos(2 * pi() * u2)
         AS loan_amnt_noisy,
       CAST(CASE WHEN u3 < 0.05 THEN 1 - loan_status ELSE loan_status END AS INTEGER) AS label_noisy
FROM u
"""


def loan_sample_complement(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 distinct loan ids with the smallest u(loan_id) and the rest."""
    ids = loans(spark, root).select("loan_id").distinct()
    return smallest_by_uniform(ids, "loan_id", 1000)


LOAN_SAMPLE_COMPLEMENT_SQL = f"""
WITH d AS (SELECT DISTINCT loan_id FROM loans)
SELECT loan_id, row_number() OVER (ORDER BY {uniform_sql('loan_id')}, loan_id) <= 1000 AS in_sample FROM d
"""


def train_mask(key: str = "loan_id"):
    return uniform(key) < F.lit(0.8)


def loan_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One-hot arrays of home ownership and intent over train categories."""
    df = distinct_loans(spark, root)
    train = df.where(train_mask())
    home = fit_categories(train, "person_home_ownership")
    intent = fit_categories(train, "loan_intent")
    return df.select("loan_id", one_hot_expr("person_home_ownership", home).alias("home_onehot"),
                     one_hot_expr("loan_intent", intent).alias("intent_onehot"))


LOAN_ONE_HOT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM loans),
t AS (SELECT * FROM d WHERE {uniform_sql('loan_id')} < 0.8),
h AS (SELECT list_sort(list(DISTINCT person_home_ownership)) AS cats FROM t WHERE person_home_ownership IS NOT NULL),
i AS (SELECT list_sort(list(DISTINCT loan_intent)) AS cats FROM t WHERE loan_intent IS NOT NULL)
SELECT loan_id,
       list_transform(h.cats, lambda c: CAST(coalesce(c = person_home_ownership, false) AS INTEGER)) AS home_onehot,
       list_transform(i.cats, lambda c: CAST(coalesce(c = loan_intent, false) AS INTEGER)) AS intent_onehot
FROM d, h, i
"""

POWER_FEATURES = ["person_income", "loan_amnt", "loan_percent_income"]


def loan_power_transform(spark: SparkSession, root: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson lambda per skewed feature, and the mean
    and std of the standardized transformed values."""
    df = loans(spark, root)
    lambdas = fit_yeo_johnson(df, POWER_FEATURES)
    aggs = []
    for i, c in enumerate(POWER_FEATURES):
        t = yeo_johnson_expr(c, lambdas[c])
        aggs += [F.avg(t).alias(f"m{i}"), F.stddev_pop(t).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    std_aggs = []
    for i, c in enumerate(POWER_FEATURES):
        z = (yeo_johnson_expr(c, lambdas[c]) - F.lit(row[f"m{i}"])) / F.lit(row[f"s{i}"])
        std_aggs += [F.avg(z).alias(f"zm{i}"), F.stddev_pop(z).alias(f"zs{i}")]
    z = df.agg(*std_aggs)
    items = [F.struct(F.lit(c).alias("feature"), F.lit(lambdas[c]).alias("lambda"), F.col(f"zm{i}").alias("mean"),
                      F.col(f"zs{i}").alias("std")) for i, c in enumerate(POWER_FEATURES)]
    return z.select(F.explode(F.array(*items)).alias("s")).select("s.*")


def loan_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of numeric loan columns, pairwise-complete."""
    return correlation_matrix(loans(spark, root), NUMERIC + ["loan_status"])


def _corr_sql() -> str:
    cols = NUMERIC + ["loan_status"]
    parts = []
    for a in cols:
        for b in cols:
            r = (f"corr(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN CAST({a} AS DOUBLE) END, "
                 f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN CAST({b} AS DOUBLE) END)")
            if a == b:
                r = f"CASE WHEN isnan({r}) THEN NULL WHEN {r} IS NOT NULL THEN 1.0 END"
            else:
                r = f"CASE WHEN isnan({r}) THEN NULL ELSE {r} END"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {r} AS r FROM loans")
    return "\nUNION ALL\n".join(parts)


LOAN_CORRELATION_MATRIX_SQL = _corr_sql()


def loan_select_by_target_corr(spark: SparkSession, root: str) -> DataFrame:
    """Features whose |r| with default exceeds 0.2."""
    return target_correlation(loans(spark, root), NUMERIC, "loan_status", 0.2)


LOAN_SELECT_BY_TARGET_CORR_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, r, coalesce(abs(r) > 0.2, false) AS keep FROM (SELECT CASE WHEN isnan(x) THEN NULL "
    f"ELSE x END AS r FROM (SELECT corr(CAST({c} AS DOUBLE), CASE WHEN {c} IS NOT NULL THEN CAST(loan_status AS DOUBLE) END)"
    f" AS x FROM loans))" for c in NUMERIC)


def loan_drop_redundant(spark: SparkSession, root: str) -> DataFrame:
    """Greedy removal of features correlated above 0.8 with a kept one."""
    return drop_redundant(loans(spark, root), NUMERIC, 0.8)


def loan_select_k_best(spark: SparkSession, root: str) -> DataFrame:
    """The four numeric features with the largest ANOVA F against default."""
    return anova_f(loans(spark, root), NUMERIC, "loan_status", 4)


def _anova_sql() -> str:
    parts = []
    for c in NUMERIC:
        parts.append(
            f"SELECT '{c}' AS feature, loan_status AS y, count(*) AS n, sum({c}) AS sx, sum({c} * {c}) AS sxx "
            f"FROM loans WHERE {c} IS NOT NULL GROUP BY loan_status")
    return f"""
WITH per AS ({' UNION ALL '.join(parts)}),
tot AS (SELECT feature, sum(n) AS N, sum(sx) AS SX, count(*) AS g, sum(sxx) AS SXX, sum(sx * sx / n) AS br
        FROM per GROUP BY feature),
f AS (SELECT feature, CASE WHEN g > 1 AND N > g AND SXX - br > 0
                           THEN ((br - SX * SX / N) / (g - 1)) / ((SXX - br) / (N - g)) END AS f_stat FROM tot),
r AS (SELECT feature, f_stat, CAST(row_number() OVER (ORDER BY f_stat IS NULL, f_stat DESC, feature) AS INTEGER) AS rank
      FROM f)
SELECT feature, f_stat, rank, rank <= 4 AS selected FROM r
"""


LOAN_SELECT_K_BEST_SQL = _anova_sql()


def loan_select_chi2(spark: SparkSession, root: str) -> DataFrame:
    """The two categorical features most dependent on default by chi-squared."""
    return chi_squared(loans(spark, root), CATEGORICAL, "loan_status", 2)


def _chi2_sql() -> str:
    parts = [f"SELECT '{c}' AS feature, {c} AS v, loan_status AS y FROM loans WHERE {c} IS NOT NULL "
             f"AND loan_status IS NOT NULL" for c in CATEGORICAL]
    return f"""
WITH l AS ({' UNION ALL '.join(parts)}),
o AS (SELECT feature, v, y, count(*) AS o FROM l GROUP BY ALL),
rv AS (SELECT feature, v, sum(o) AS rv FROM o GROUP BY ALL),
cy AS (SELECT feature, y, sum(o) AS cy FROM o GROUP BY ALL),
t AS (SELECT feature, sum(o) AS t FROM o GROUP BY ALL),
e AS (SELECT rv.feature, rv.v, cy.y, rv.rv * cy.cy / t.t AS e, coalesce(o.o, 0) AS o
      FROM rv JOIN cy ON rv.feature = cy.feature JOIN t ON t.feature = rv.feature
      LEFT JOIN o ON o.feature = rv.feature AND o.v = rv.v AND o.y = cy.y),
s AS (SELECT feature, sum((o - e) * (o - e) / e) AS chi2,
             CAST((count(DISTINCT v) - 1) * (count(DISTINCT y) - 1) AS BIGINT) AS dof FROM e GROUP BY feature),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY chi2 IS NULL, chi2 DESC, feature) AS INTEGER) AS rank FROM s)
SELECT feature, chi2, dof, rank, rank <= 2 AS selected FROM r
"""


LOAN_SELECT_CHI2_SQL = _chi2_sql()
