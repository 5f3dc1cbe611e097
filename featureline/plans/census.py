"""Census jobs: cleaning, splits, profiles, expectations, validation, drift
and fitted transforms, and the whole ingest → validate → transform job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.hashing import hash_bucket, uniform, uniform_sql
from featureline.operators.aggregates import box_stats, value_counts
from featureline.operators.cleaning import clean_strings, clean_text, normalize_names
from featureline.operators.ordering import row_index
from featureline.operators.transforms import (ColumnTransform, bucketize_expr, fit_moments,
                                              minmax_expr, quantile_boundaries, save_and_reload,
                                              zscore_expr)
from featureline.operators.validation import (CATEGORICAL, NUMERIC, combination_summary, compare_profiles, consecutive_linf,
                                              curate, domain_mass, infer_expectations, linf_distance,
                                              load_expectations, profile, save_expectations,
                                              slice_summary, validate)
from featureline.session import shared_path
from featureline.sources.tables import read_examples, read_table, write_examples

NUMERIC_FEATURES = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
STRING_FEATURES = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
                   "native_country", "label"]
CATEGORICAL_COLUMNS = STRING_FEATURES[:-1]
FILLED_UNKNOWN = ["workclass", "occupation", "native_country"]
CENSUS_COLUMNS = ["record_id", "dataset", "span", "age", "workclass", "fnlwgt", "education", "education_num",
                  "marital_status", "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss",
                  "hours_per_week", "native_country", "label"]
STRING_COLUMNS = ["dataset", *STRING_FEATURES]


def census(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census")


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """Census with strings trimmed and '?' / '' turned into null."""
    return clean_strings(census(spark, root), STRING_COLUMNS)


def split_of(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("dataset") == name)


# SQL shared by the statements below: the same cleaning in DuckDB.
def _clean_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {t} IN ('?', '') THEN NULL ELSE {t} END"


CLEAN_CTE = "c AS (SELECT " + ", ".join(
    f"{_clean_sql(c)} AS {c}" if c in STRING_COLUMNS else c for c in CENSUS_COLUMNS) + " FROM census)"


# ---------------------------------------------------------------- cleaning
def census_clean(spark: SparkSession, root: str) -> DataFrame:
    """Normalized names, trimmed text, unknown markers as null, impossible
    ages as null, missing categories filled with 'Unknown'."""
    df = clean_strings(normalize_names(census(spark, root)), STRING_COLUMNS)
    df = df.withColumn("age", F.when(F.col("age") > 0, F.col("age")))
    for c in FILLED_UNKNOWN:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit("Unknown")))
    return df.select(*CENSUS_COLUMNS)


CENSUS_CLEAN_SQL = f"""
WITH {CLEAN_CTE}
SELECT record_id, dataset, span, CASE WHEN age > 0 THEN age END AS age, coalesce(workclass, 'Unknown') AS workclass,
       fnlwgt, education, education_num, marital_status, coalesce(occupation, 'Unknown') AS occupation,
       relationship, race, sex, capital_gain, capital_loss, hours_per_week,
       coalesce(native_country, 'Unknown') AS native_country, label
FROM c
"""


# ---------------------------------------------------------------- splits
def census_split_random(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 2/3 - 1/3 split of train rows by u(record_id), stored per split."""
    train = split_of(census(spark, root), "train")
    split = F.when(uniform("record_id") < F.lit(2.0 / 3.0), "train").otherwise("eval")
    path = shared_path(spark, "census_examples")
    write_examples(train.withColumn("split", split), path)
    return read_examples(spark, path).select("record_id", "split")


CENSUS_SPLIT_RANDOM_SQL = f"""
SELECT record_id, CASE WHEN {uniform_sql('record_id')} < 2.0 / 3.0 THEN 'train' ELSE 'eval' END AS split
FROM census WHERE dataset = 'train'
"""


def census_split_ordered(spark: SparkSession, root: str) -> DataFrame:
    """First 70% of train rows by record_id train, half the rest eval, the
    remainder serving without its label."""
    train = split_of(census(spark, root), "train").select("record_id", "label")
    n = train.count()
    n_train = (7 * n) // 10
    n_eval = (n - n_train) // 2
    indexed = row_index(train, ["record_id"], "_i")
    split = (F.when(F.col("_i") < n_train, "train").when(F.col("_i") < n_train + n_eval, "eval")
             .otherwise("serving"))
    return indexed.select("record_id", split.alias("split"),
                          F.when(split != "serving", F.col("label")).alias("label"))


CENSUS_SPLIT_ORDERED_SQL = """
WITH t AS (SELECT record_id, label, row_number() OVER (ORDER BY record_id) - 1 AS i, count(*) OVER () AS n
           FROM census WHERE dataset = 'train'),
s AS (SELECT *, CASE WHEN i < floor(0.7 * n) THEN 'train'
                     WHEN i < floor(0.7 * n) + floor((n - floor(0.7 * n)) / 2) THEN 'eval'
                     ELSE 'serving' END AS split FROM t)
SELECT record_id, split, CASE WHEN split <> 'serving' THEN label END AS label FROM s
"""


# ---------------------------------------------------------------- counts and box stats
def census_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw value of each categorical column; null is a value."""
    return value_counts(census(spark, root), CATEGORICAL_COLUMNS)


CENSUS_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {c} AS value, CAST(count(*) AS BIGINT) AS count FROM census GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS)


def census_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-label quartiles and whiskers of age and weekly hours."""
    labelled = census(spark, root).where(F.col("label").isNotNull())
    return box_stats(labelled, ["age", "hours_per_week"], "label")


CENSUS_BOX_STATS_SQL = """
WITH l AS (SELECT label, 'age' AS feature, CAST(age AS DOUBLE) AS v FROM census WHERE label IS NOT NULL
           UNION ALL
           SELECT label, 'hours_per_week', CAST(hours_per_week AS DOUBLE) FROM census WHERE label IS NOT NULL),
q AS (SELECT label, feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l WHERE v IS NOT NULL GROUP BY 1, 2),
w AS (SELECT q.*, q3 - q1 AS iqr FROM q)
SELECT w.label, w.feature, q1, median, q3, iqr,
       min(CASE WHEN v >= q1 - 1.5 * iqr THEN v END) AS whisker_low,
       max(CASE WHEN v <= q3 + 1.5 * iqr THEN v END) AS whisker_high,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * iqr OR v > q3 + 1.5 * iqr) AS BIGINT) AS n_outliers
FROM w JOIN l ON w.label = l.label AND w.feature = l.feature
WHERE v IS NOT NULL
GROUP BY w.label, w.feature, q1, median, q3, iqr
"""


# ---------------------------------------------------------------- single transforms
def census_bucketize(spark: SparkSession, root: str) -> DataFrame:
    """Age quartile bucket (0-3) from boundaries fitted on train ages."""
    df = census(spark, root)
    bounds = quantile_boundaries(split_of(df, "train"), "age", 4)
    return df.select("record_id", bucketize_expr("age", bounds).alias("age_bucket"))


CENSUS_BUCKETIZE_SQL = """
WITH v AS (SELECT age, count(*) AS n FROM census WHERE dataset = 'train' AND age IS NOT NULL GROUP BY age),
cum AS (SELECT age, sum(n) OVER (ORDER BY age) AS c, sum(n) OVER () AS total FROM v),
b AS (SELECT min(age) FILTER (WHERE c >= total / 4.0) AS b1, min(age) FILTER (WHERE c >= 2 * total / 4.0) AS b2,
             min(age) FILTER (WHERE c >= 3 * total / 4.0) AS b3 FROM cum)
SELECT record_id, CASE WHEN age IS NULL THEN NULL ELSE
       CAST((age >= b1)::INT + (age >= b2)::INT + (age >= b3)::INT AS BIGINT) END AS age_bucket
FROM census, b
"""


def census_scale(spark: SparkSession, root: str) -> DataFrame:
    """Min-max and z-scores of age and weekly hours with train constants,
    stored for reuse and replayed on every row."""
    df = census(spark, root)
    steps = [{"col": "age", "kind": "minmax", "out": "age_minmax"},
             {"col": "age", "kind": "zscore", "out": "age_z"},
             {"col": "hours_per_week", "kind": "minmax", "out": "hours_minmax"},
             {"col": "hours_per_week", "kind": "zscore", "out": "hours_z"}]
    fitted = ColumnTransform(steps, ["record_id"]).fit(split_of(df, "train"))
    return save_and_reload(spark, fitted, "census_scale").transform(df)


CENSUS_SCALE_SQL = """
WITH k AS (SELECT min(age) AS amin, max(age) AS amax, avg(age) AS amean, stddev_pop(age) AS astd,
                  min(hours_per_week) AS hmin, max(hours_per_week) AS hmax, avg(hours_per_week) AS hmean,
                  stddev_pop(hours_per_week) AS hstd FROM census WHERE dataset = 'train')
SELECT record_id,
       CASE WHEN amax = amin THEN 1 / (1 + exp(-age)) ELSE (age - amin) / (amax - amin) END AS age_minmax,
       CASE WHEN age IS NULL THEN NULL WHEN astd = 0 THEN 0.0 ELSE (age - amean) / astd END AS age_z,
       CASE WHEN hmax = hmin THEN 1 / (1 + exp(-hours_per_week))
            ELSE (hours_per_week - hmin) / (hmax - hmin) END AS hours_minmax,
       CASE WHEN hours_per_week IS NULL THEN NULL WHEN hstd = 0 THEN 0.0
            ELSE (hours_per_week - hmean) / hstd END AS hours_z
FROM census, k
"""


def census_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Frequency-ordered vocabularies of three columns fitted on train rows,
    stored with their counts, applied to every row."""
    df = cleaned(spark, root)
    steps = [{"col": c, "kind": "vocabulary", "out": f"{c}_idx"} for c in ("education", "occupation", "native_country")]
    fitted = ColumnTransform(steps, ["record_id"]).fit(split_of(df, "train"))
    return save_and_reload(spark, fitted, "census_vocabulary").transform(df)


def _vocab_sql(col: str) -> str:
    return (f"v_{col} AS (SELECT {col} AS value, row_number() OVER (ORDER BY count(*) DESC, {col} DESC) - 1 AS idx "
            f"FROM c WHERE dataset = 'train' AND {col} IS NOT NULL GROUP BY {col})")


CENSUS_VOCABULARY_SQL = f"""
WITH {CLEAN_CTE}, {_vocab_sql('education')}, {_vocab_sql('occupation')}, {_vocab_sql('native_country')}
SELECT record_id,
       CAST(CASE WHEN c.education IS NULL THEN NULL ELSE coalesce(ve.idx, -1) END AS BIGINT) AS education_idx,
       CAST(CASE WHEN c.occupation IS NULL THEN NULL ELSE coalesce(vo.idx, -1) END AS BIGINT) AS occupation_idx,
       CAST(CASE WHEN c.native_country IS NULL THEN NULL ELSE coalesce(vn.idx, -1) END AS BIGINT)
         AS native_country_idx
FROM c LEFT JOIN v_education ve ON c.education = ve.value
       LEFT JOIN v_occupation vo ON c.occupation = vo.value
       LEFT JOIN v_native_country vn ON c.native_country = vn.value
"""


def census_hash_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Native country to one of 10 md5 buckets."""
    df = census(spark, root)
    return df.select("record_id", hash_bucket(clean_text("native_country"), 10).alias("country_bucket"))


CENSUS_HASH_BUCKET_SQL = f"""
WITH {CLEAN_CTE}
SELECT record_id, CAST(('0x' || substr(md5(native_country), 1, 8))::BIGINT % 10 AS BIGINT) AS country_bucket FROM c
"""


TRANSFORM_STEPS = [
    {"col": "age", "kind": "zscore", "out": "age_xf"},
    {"col": "hours_per_week", "kind": "minmax", "out": "hours_per_week_xf"},
    {"col": "education", "kind": "vocabulary", "out": "education_xf"},
    {"col": "capital_gain", "kind": "above_mean", "out": "capital_gain_xf"},
]


def census_column_transform(spark: SparkSession, root: str) -> DataFrame:
    """Per-column transforms fitted on train, stored, reloaded and replayed on
    every split with an _xf suffix."""
    df = cleaned(spark, root)
    fitted = ColumnTransform(TRANSFORM_STEPS, ["record_id", "dataset"]).fit(split_of(df, "train"))
    return save_and_reload(spark, fitted, "census_column_transform").transform(df)


CENSUS_COLUMN_TRANSFORM_SQL = f"""
WITH {CLEAN_CTE}, {_vocab_sql('education')},
k AS (SELECT avg(age) AS amean, stddev_pop(age) AS astd, min(hours_per_week) AS hmin, max(hours_per_week) AS hmax,
             avg(capital_gain) AS gmean FROM c WHERE dataset = 'train')
SELECT record_id, dataset,
       CASE WHEN age IS NULL THEN NULL WHEN astd = 0 THEN 0.0 ELSE (age - amean) / astd END AS age_xf,
       CASE WHEN hmax = hmin THEN 1 / (1 + exp(-hours_per_week))
            ELSE (hours_per_week - hmin) / (hmax - hmin) END AS hours_per_week_xf,
       CAST(CASE WHEN c.education IS NULL THEN NULL ELSE coalesce(ve.idx, -1) END AS BIGINT) AS education_xf,
       CAST(CASE WHEN capital_gain IS NULL THEN NULL ELSE (capital_gain > gmean)::INT END AS INTEGER)
         AS capital_gain_xf
FROM c LEFT JOIN v_education ve ON c.education = ve.value, k
"""


# ---------------------------------------------------------------- profiles
def census_profile(spark: SparkSession, root: str) -> DataFrame:
    """Numeric summaries and categorical counts of raw train rows."""
    return profile(split_of(census(spark, root), "train"), NUMERIC_FEATURES, STRING_FEATURES)


def _profile_sql() -> str:
    parts = []
    for c in NUMERIC_FEATURES:
        parts.append(
            f"SELECT '{c}' AS feature, '{NUMERIC}' AS kind, CAST(count({c}) AS BIGINT) AS count, "
            f"1 - count({c}) / count(*) AS missing, avg({c}) AS mean, stddev_pop({c}) AS std, "
            f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.5) AS median, CAST(max({c}) AS DOUBLE) AS max, "
            f"count(*) FILTER (WHERE {c} = 0) / count({c}) AS zeros, CAST(NULL AS BIGINT) AS unique, "
            f"CAST(NULL AS DOUBLE) AS avg_length, CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS top_count "
            f"FROM t")
    for c in STRING_FEATURES:
        parts.append(
            f"SELECT '{c}', '{CATEGORICAL}', CAST(count({c}) AS BIGINT), 1 - count({c}) / count(*), NULL, NULL, "
            f"NULL, NULL, NULL, NULL, CAST(count(DISTINCT {c}) AS BIGINT), avg(length({c})), "
            f"(SELECT {c} FROM t WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1), "
            f"(SELECT count(*) FROM t WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) "
            f"FROM t")
    return "WITH t AS (SELECT * FROM census WHERE dataset = 'train')\n" + "\nUNION ALL\n".join(parts)


CENSUS_PROFILE_SQL = _profile_sql()


def census_profile_slices(spark: SparkSession, root: str) -> DataFrame:
    """The profile for all train rows and for each sex."""
    return slice_summary(split_of(census(spark, root), "train"), NUMERIC_FEATURES, STRING_FEATURES, "sex")


def _slices_sql() -> str:
    parts = []
    for c in NUMERIC_FEATURES:
        parts.append(f"SELECT slice, '{c}' AS feature, CAST(count({c}) AS BIGINT) AS count, "
                     f"1 - count({c}) / count(*) AS missing, avg({c}) AS mean, CAST(NULL AS BIGINT) AS unique "
                     f"FROM s GROUP BY slice")
    for c in STRING_FEATURES:
        parts.append(f"SELECT slice, '{c}', CAST(count({c}) AS BIGINT), 1 - count({c}) / count(*), NULL, "
                     f"CAST(count(DISTINCT {c}) AS BIGINT) FROM s GROUP BY slice")
    return ("WITH t AS (SELECT * FROM census WHERE dataset = 'train'),\n"
            "s AS (SELECT 'All' AS slice, * FROM t UNION ALL SELECT 'sex=' || sex, * FROM t WHERE sex IS NOT NULL)\n"
            + "\nUNION ALL\n".join(parts))


CENSUS_PROFILE_SLICES_SQL = _slices_sql()


LISTED_RACES = ["Group-A", "Group-B", "Group-C", "Group-D"]


def census_subgroup_profile(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of train rows for each combination of sex and listed race groups, which
    show features that a subgroup hardly has."""
    return combination_summary(split_of(census(spark, root), "train"), NUMERIC_FEATURES, STRING_FEATURES,
                               {"sex": None, "race": LISTED_RACES})


CENSUS_SUBGROUP_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT sex, race, '{c}' AS feature, CAST(count(*) AS BIGINT) AS n_rows, "
    f"count(*) / (SELECT count(*) FROM census WHERE dataset = 'train') AS share, CAST(count({c}) AS BIGINT) AS count, "
    f"1 - count({c}) / count(*) AS missing, {f'avg({c})' if c in NUMERIC_FEATURES else 'CAST(NULL AS DOUBLE)'} AS mean, "
    f"CAST({'NULL' if c in NUMERIC_FEATURES else f'count(DISTINCT {c})'} AS BIGINT) AS unique FROM census "
    f"WHERE dataset = 'train' AND sex IS NOT NULL AND race IN ({', '.join(repr(r) for r in LISTED_RACES)}) GROUP BY sex, race"
    for c in NUMERIC_FEATURES + STRING_FEATURES)


def census_compare_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Train and eval statistics of each feature side by side (raw values)."""
    df = census(spark, root)
    return compare_profiles(split_of(df, "train"), split_of(df, "eval"), NUMERIC_FEATURES, STRING_FEATURES)


def _compare_sql() -> str:
    parts = []
    for c in NUMERIC_FEATURES + STRING_FEATURES:
        numeric = c in NUMERIC_FEATURES
        mean = f"avg(CASE WHEN dataset = '{{s}}' THEN {c} END)" if numeric else "NULL"
        uniq = "NULL" if numeric else f"count(DISTINCT CASE WHEN dataset = '{{s}}' THEN {c} END)"
        cnt = f"count(CASE WHEN dataset = '{{s}}' THEN {c} END)"
        miss = f"1 - {cnt} / count(*) FILTER (WHERE dataset = '{{s}}')"
        parts.append(
            f"SELECT '{c}' AS feature, CAST({cnt.format(s='train')} AS BIGINT) AS lhs_count, "
            f"CAST({cnt.format(s='eval')} AS BIGINT) AS rhs_count, {miss.format(s='train')} AS lhs_missing, "
            f"{miss.format(s='eval')} AS rhs_missing, CAST({mean.format(s='train')} AS DOUBLE) AS lhs_mean, "
            f"CAST({mean.format(s='eval')} AS DOUBLE) AS rhs_mean, CAST({uniq.format(s='train')} AS BIGINT) AS lhs_unique, "
            f"CAST({uniq.format(s='eval')} AS BIGINT) AS rhs_unique FROM census")
    return "\nUNION ALL\n".join(parts)


CENSUS_COMPARE_PROFILES_SQL = _compare_sql()


# ---------------------------------------------------------------- expectations and validation
def _train_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Expectations of cleaned train rows, inferred once, stored and read again."""
    inferred = infer_expectations(split_of(cleaned(spark, root), "train"), NUMERIC_FEATURES, STRING_FEATURES)
    return load_expectations(spark, save_expectations(inferred, shared_path(spark, "census_expectations")))


def census_infer_expectations(spark: SparkSession, root: str) -> DataFrame:
    """Type, presence and string domain per feature from cleaned train rows,
    saved and reloaded unchanged."""
    return _train_expectations(spark, root).select("feature", "type", "required", "min_fraction", "min_count", "domain")


def _expect_sql() -> str:
    parts = []
    for c in NUMERIC_FEATURES + STRING_FEATURES:
        numeric = c in NUMERIC_FEATURES
        dom = ("CAST(NULL AS VARCHAR[])" if numeric else
               f"CASE WHEN count(DISTINCT {c}) <= 100 THEN list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)) END")
        parts.append(
            f"SELECT '{c}' AS feature, '{'INT' if numeric else 'STRING'}' AS type, count({c}) = count(*) AS required, "
            f"CASE WHEN count({c}) = count(*) THEN 1.0 END AS min_fraction, CAST(1 AS BIGINT) AS min_count, "
            f"{dom} AS domain FROM t")
    return f"WITH {CLEAN_CTE}, t AS (SELECT * FROM c WHERE dataset = 'train')\n" + "\nUNION ALL\n".join(parts)


CENSUS_INFER_EXPECTATIONS_SQL = _expect_sql()

MASS_EDITS = {"occupation": {"min_domain_mass": 0.9}, "native_country": {"min_domain_mass": 0.9}}


def census_domain_mass(spark: SparkSession, root: str) -> DataFrame:
    """Share of eval values inside each train domain against the required mass."""
    exp = curate(_train_expectations(spark, root), MASS_EDITS)
    return domain_mass(split_of(cleaned(spark, root), "eval"), exp)


def _domain_cte() -> str:
    parts = [f"SELECT '{c}' AS feature, {c} AS v FROM c WHERE dataset = 'train' AND {c} IS NOT NULL "
             f"AND (SELECT count(DISTINCT {c}) FROM c WHERE dataset = 'train') <= 100" for c in STRING_FEATURES]
    return "d AS (SELECT DISTINCT feature, v FROM (" + " UNION ALL ".join(parts) + "))"


def _eval_long(split: str) -> str:
    parts = [f"SELECT '{c}' AS feature, {c} AS v FROM c WHERE dataset = '{split}'" for c in STRING_FEATURES]
    return f"e AS (" + " UNION ALL ".join(parts) + ")"


CENSUS_DOMAIN_MASS_SQL = f"""
WITH {CLEAN_CTE}, {_domain_cte()}, {_eval_long('eval')},
m AS (SELECT e.feature, count(e.v) AS n, count(*) FILTER (WHERE e.v IS NOT NULL AND d.v IS NULL) AS outside
      FROM e LEFT JOIN d ON e.feature = d.feature AND e.v = d.v
      WHERE e.feature IN (SELECT DISTINCT feature FROM d) GROUP BY e.feature)
SELECT feature, CASE WHEN n > 0 THEN 1 - outside / n END AS mass,
       CASE WHEN feature IN ('occupation', 'native_country') THEN 0.9 ELSE 1.0 END AS min_domain_mass,
       coalesce(CASE WHEN n > 0 THEN 1 - outside / n END
                < CASE WHEN feature IN ('occupation', 'native_country') THEN 0.9 ELSE 1.0 END, false) AS anomaly
FROM m
"""

CURATED_EDITS = {"age": {"min_value": 17, "max_value": 90}, **MASS_EDITS}


def census_validate_curated(spark: SparkSession, root: str) -> DataFrame:
    """Eval rows against curated expectations (age range, relaxed domain mass),
    after saving the curated table and importing it again."""
    curated = curate(_train_expectations(spark, root), CURATED_EDITS)
    path = save_expectations(curated, shared_path(spark, "census_curated_expectations"))
    return validate(split_of(cleaned(spark, root), "eval"), load_expectations(spark, path), column_dropped=False)


def census_validate_serving(spark: SparkSession, root: str) -> DataFrame:
    """Serving rows validated in the TRAINING and the SERVING environment;
    the label is expected in TRAINING only."""
    exp = curate(_train_expectations(spark, root), {"label": {"environments": ["TRAINING"]}})
    serving = split_of(cleaned(spark, root), "serving")
    out = None
    for env in ("TRAINING", "SERVING"):
        part = validate(serving, exp, environment=env).select(F.lit(env).alias("environment"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def census_span_drift(spark: SparkSession, root: str) -> DataFrame:
    """L-infinity drift of workclass and occupation between consecutive spans."""
    train = split_of(cleaned(spark, root), "train")
    d = consecutive_linf(train, ["workclass", "occupation"], "span")
    return d.select("span", "feature", "distance", (F.col("distance") > 0.001).alias("drift"))


def _shares_cte(name: str, where: str, features: list[str], group: str | None) -> str:
    g = f"{group}, " if group else ""
    parts = [f"SELECT {g}'{c}' AS feature, {c} AS v FROM c WHERE {where} AND {c} IS NOT NULL" for c in features]
    return (f"{name} AS (SELECT {g}feature, v, count(*) / sum(count(*)) OVER (PARTITION BY {g}feature) AS p "
            f"FROM ({' UNION ALL '.join(parts)}) GROUP BY {g}feature, v)")


CENSUS_SPAN_DRIFT_SQL = f"""
WITH {CLEAN_CTE}, {_shares_cte('s', "dataset = 'train'", ['workclass', 'occupation'], 'span')},
pairs AS (SELECT DISTINCT a.span FROM c a JOIN c b ON b.span = a.span - 1
          WHERE a.dataset = 'train' AND b.dataset = 'train')
SELECT pairs.span, f.feature,
       (SELECT max(abs(coalesce(x.p, 0) - coalesce(y.p, 0)))
        FROM (SELECT * FROM s WHERE s.span = pairs.span AND s.feature = f.feature) x
        FULL OUTER JOIN (SELECT * FROM s WHERE s.span = pairs.span - 1 AND s.feature = f.feature) y ON x.v = y.v)
         AS distance,
       (SELECT max(abs(coalesce(x.p, 0) - coalesce(y.p, 0)))
        FROM (SELECT * FROM s WHERE s.span = pairs.span AND s.feature = f.feature) x
        FULL OUTER JOIN (SELECT * FROM s WHERE s.span = pairs.span - 1 AND s.feature = f.feature) y ON x.v = y.v)
         > 0.001 AS drift
FROM pairs, (SELECT 'workclass' AS feature UNION ALL SELECT 'occupation') f
"""

SKEW_FEATURES = ["workclass", "education", "occupation", "native_country"]


def census_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """L-infinity skew between train and serving shares of four features."""
    df = cleaned(spark, root)
    d = linf_distance(split_of(df, "train"), split_of(df, "serving"), SKEW_FEATURES)
    return d.select("feature", "distance", (F.col("distance") > 0.01).alias("skew"))


CENSUS_SERVING_SKEW_SQL = f"""
WITH {CLEAN_CTE}, {_shares_cte('a', "dataset = 'train'", SKEW_FEATURES, None)},
{_shares_cte('b', "dataset = 'serving'", SKEW_FEATURES, None)}
SELECT coalesce(a.feature, b.feature) AS feature, max(abs(coalesce(a.p, 0) - coalesce(b.p, 0))) AS distance,
       max(abs(coalesce(a.p, 0) - coalesce(b.p, 0))) > 0.01 AS skew
FROM a FULL OUTER JOIN b ON a.feature = b.feature AND a.v = b.v
GROUP BY 1
"""


# ---------------------------------------------------------------- the whole job
def census_ingest_validate_transform(spark: SparkSession, root: str) -> DataFrame:
    """Clean, store examples per split, infer expectations from train, validate
    eval, fit transforms on train only and store transformed examples; returns
    the anomaly table."""
    df = cleaned(spark, root).where(F.col("dataset").isin("train", "eval"))
    base = shared_path(spark, "census_job")
    write_examples(df.withColumnRenamed("dataset", "split"), f"{base}/examples", "split")
    examples = read_examples(spark, f"{base}/examples").withColumnRenamed("split", "dataset")
    train, evaluation = split_of(examples, "train"), split_of(examples, "eval")
    expectations = infer_expectations(train, NUMERIC_FEATURES, STRING_FEATURES)
    save_expectations(expectations, f"{base}/expectations")
    stored = load_expectations(spark, f"{base}/expectations")
    anomalies = validate(evaluation, stored, column_dropped=False)
    anomalies.write.mode("overwrite").parquet(f"{base}/anomalies")
    fitted = ColumnTransform(TRANSFORM_STEPS, ["record_id", "dataset"]).fit(train)
    fitted.save(spark, f"{base}/transform")
    replay = ColumnTransform.load(spark, f"{base}/transform")
    write_examples(replay.transform(examples).withColumnRenamed("dataset", "split"),
                   f"{base}/transformed", "split")
    return spark.read.parquet(f"{base}/anomalies")


def _anomaly_sql(split: str, domain_mass_edits: dict, age_range: bool) -> str:
    parts = []
    for c in STRING_FEATURES:
        mass = domain_mass_edits.get(c, 1.0)
        parts.append(
            f"SELECT '{c}' AS feature, 'NEW_VALUES' AS anomaly, CAST(count(*) AS BIGINT) AS n_rows FROM c "
            f"WHERE dataset = '{split}' AND {c} IS NOT NULL AND '{c}' IN (SELECT feature FROM d) "
            f"AND {c} NOT IN (SELECT v FROM d WHERE feature = '{c}') "
            f"HAVING count(*) > 0 AND 1 - count(*) / (SELECT count({c}) FROM c WHERE dataset = '{split}') < {mass}")
    for c in NUMERIC_FEATURES + STRING_FEATURES:
        parts.append(
            f"SELECT '{c}', 'LOW_PRESENCE', CAST(count(*) AS BIGINT) FROM c WHERE dataset = '{split}' AND {c} IS NULL "
            f"AND (SELECT count(*) FROM c WHERE dataset = 'train' AND {c} IS NULL) = 0 HAVING count(*) > 0")
    if age_range:
        parts.append(f"SELECT 'age', 'OUT_OF_RANGE', CAST(count(*) AS BIGINT) FROM c WHERE dataset = '{split}' "
                     f"AND (age < 17 OR age > 90) HAVING count(*) > 0")
    return f"WITH {CLEAN_CTE}, {_domain_cte()}\n" + "\nUNION ALL\n".join(parts)


CENSUS_INGEST_VALIDATE_TRANSFORM_SQL = _anomaly_sql("eval", {}, False)
CENSUS_VALIDATE_CURATED_SQL = _anomaly_sql("eval", {"occupation": 0.9, "native_country": 0.9}, True)


def _serving_sql() -> str:
    parts = []
    for env in ("TRAINING", "SERVING"):
        feats = [f for f in NUMERIC_FEATURES + STRING_FEATURES if env == "TRAINING" or f != "label"]
        for c in feats:
            dropped = f"(SELECT count({c}) FROM c WHERE dataset = 'serving') = 0"
            parts.append(f"SELECT '{env}' AS environment, '{c}' AS feature, 'COLUMN_DROPPED' AS anomaly, "
                         f"CAST(count(*) AS BIGINT) AS n_rows FROM c WHERE dataset = 'serving' HAVING {dropped}")
            parts.append(f"SELECT '{env}', '{c}', 'LOW_PRESENCE', CAST(count(*) AS BIGINT) FROM c "
                         f"WHERE dataset = 'serving' AND {c} IS NULL AND NOT {dropped} "
                         f"AND (SELECT count(*) FROM c WHERE dataset = 'train' AND {c} IS NULL) = 0 HAVING count(*) > 0")
            if c in STRING_FEATURES:
                parts.append(f"SELECT '{env}', '{c}', 'NEW_VALUES', CAST(count(*) AS BIGINT) FROM c "
                             f"WHERE dataset = 'serving' AND {c} IS NOT NULL AND NOT {dropped} "
                             f"AND '{c}' IN (SELECT feature FROM d) "
                             f"AND {c} NOT IN (SELECT v FROM d WHERE feature = '{c}') HAVING count(*) > 0")
    return f"WITH {CLEAN_CTE}, {_domain_cte()}\n" + "\nUNION ALL\n".join(parts)


CENSUS_VALIDATE_SERVING_SQL = _serving_sql()
