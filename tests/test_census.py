"""Census queries against their SQL statements, plus the laws without SQL."""

import pytest

from featureline.plans import census as q

CASES = [
    (q.census_clean, q.CENSUS_CLEAN_SQL),
    (q.census_split_random, q.CENSUS_SPLIT_RANDOM_SQL),
    (q.census_split_ordered, q.CENSUS_SPLIT_ORDERED_SQL),
    (q.census_value_counts, q.CENSUS_VALUE_COUNTS_SQL),
    (q.census_box_stats, q.CENSUS_BOX_STATS_SQL),
    (q.census_bucketize, q.CENSUS_BUCKETIZE_SQL),
    (q.census_scale, q.CENSUS_SCALE_SQL),
    (q.census_vocabulary, q.CENSUS_VOCABULARY_SQL),
    (q.census_hash_bucket, q.CENSUS_HASH_BUCKET_SQL),
    (q.census_column_transform, q.CENSUS_COLUMN_TRANSFORM_SQL),
    (q.census_profile, q.CENSUS_PROFILE_SQL),
    (q.census_profile_slices, q.CENSUS_PROFILE_SLICES_SQL),
    (q.census_compare_profiles, q.CENSUS_COMPARE_PROFILES_SQL),
    (q.census_infer_expectations, q.CENSUS_INFER_EXPECTATIONS_SQL),
    (q.census_domain_mass, q.CENSUS_DOMAIN_MASS_SQL),
    (q.census_validate_curated, q.CENSUS_VALIDATE_CURATED_SQL),
    (q.census_validate_serving, q.CENSUS_VALIDATE_SERVING_SQL),
    (q.census_span_drift, q.CENSUS_SPAN_DRIFT_SQL),
    (q.census_serving_skew, q.CENSUS_SERVING_SKEW_SQL),
    (q.census_ingest_validate_transform, q.CENSUS_INGEST_VALIDATE_TRANSFORM_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_census_query_matches_sql(spark, root, duck, matches, fn, sql):
    matches(fn(spark, root), duck, sql)
