"""Pipeline metadata: one-hop lineage of artifacts, everything that a deployed
model was built from, the artifact catalog, the best tracked runs of an
experiment, and the models that runs have brought into production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featureline.session import shared_path
from featureline.sources.tables import load_table, read_table


def lineage_parents(spark: SparkSession, root: str) -> DataFrame:
    """For each artifact, the inputs of the executions that produced it."""
    events = read_table(spark, root, "lineage_events").select(
        "artifact_id", "execution_id", "event_type").distinct()
    outputs = events.where(F.col("event_type") == "OUTPUT").select("artifact_id", "execution_id")
    inputs = events.where(F.col("event_type") == "INPUT").select(
        "execution_id", F.col("artifact_id").alias("parent_id"))
    pairs = outputs.join(inputs, "execution_id").select("artifact_id", "parent_id").distinct()
    types = read_table(spark, root, "artifacts").select(F.col("artifact_id").alias("parent_id"),
                                                        F.col("type_name").alias("parent_type"))
    return pairs.join(types, "parent_id", "left").select("artifact_id", "parent_id", "parent_type")


LINEAGE_PARENTS_SQL = """
WITH e AS (SELECT DISTINCT artifact_id, execution_id, event_type FROM lineage_events),
p AS (SELECT DISTINCT o.artifact_id, i.artifact_id AS parent_id FROM e o JOIN e i
      ON o.execution_id = i.execution_id AND o.event_type = 'OUTPUT' AND i.event_type = 'INPUT')
SELECT p.artifact_id, p.parent_id, a.type_name AS parent_type FROM p LEFT JOIN artifacts a ON a.artifact_id = p.parent_id
"""


def ancestors(events: DataFrame, starts: DataFrame) -> DataFrame:
    """(start, ancestor, hops): everything upstream of the artifacts in the single column
    of ``starts``, with the least number of steps from an artifact to an input of an
    execution that wrote it.

    Each step is stored and goes on from what the one before it found first, so that
    cycles end and a lost executor costs one step. Steps run by way of executions: pairs
    of their outputs and inputs are never listed.
    """
    spark = events.sparkSession
    path = shared_path(spark, "lineage", "ancestors")
    links = load_table(events.select("artifact_id", "execution_id", "event_type").distinct(), shared_path(spark, "lineage", "links"))
    outputs = links.where(F.col("event_type") == "OUTPUT").select(F.col("artifact_id").alias("ancestor"), "execution_id")
    inputs = links.where(F.col("event_type") == "INPUT").select(F.col("artifact_id").alias("ancestor"), "execution_id")
    found = load_table(starts.toDF("start").distinct().withColumn("ancestor", F.col("start")), f"{path}/hops=0")
    hops = 0
    while not found.isEmpty():
        hops += 1
        known = spark.read.parquet(path).select("start", "ancestor")
        runs = found.join(outputs, "ancestor").select("start", "execution_id").distinct()
        found = load_table(runs.join(inputs, "execution_id").select("start", "ancestor").distinct().join(
            known, ["start", "ancestor"], "left_anti"), f"{path}/hops={hops}")
    return spark.read.parquet(path).where(F.col("hops") > 0)


def model_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """All artifacts that each deployed model was built from, with their distance."""
    artifacts = read_table(spark, root, "artifacts").select("artifact_id", "type_name", "uri")
    models = artifacts.where(F.col("type_name") == "PushedModel").select("artifact_id")
    found = ancestors(read_table(spark, root, "lineage_events"), models)
    about = artifacts.toDF("ancestor", "ancestor_type", "ancestor_uri")
    return found.join(about, "ancestor", "left").select(
        F.col("start").alias("model_id"), F.col("ancestor").alias("ancestor_id"), "ancestor_type", "ancestor_uri", "hops")


MODEL_ANCESTRY_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT o.artifact_id, i.artifact_id AS parent_id FROM lineage_events o JOIN lineage_events i
      ON o.execution_id = i.execution_id AND o.event_type = 'OUTPUT' AND i.event_type = 'INPUT'),
r AS (SELECT artifact_id AS model_id, artifact_id AS ancestor_id, 0 AS hops FROM artifacts WHERE type_name = 'PushedModel'
      UNION SELECT r.model_id, p.parent_id, r.hops + 1 FROM r JOIN p ON p.artifact_id = r.ancestor_id WHERE r.hops < 40)
SELECT model_id, ancestor_id, any_value(a.type_name) AS ancestor_type, any_value(a.uri) AS ancestor_uri,
       CAST(min(hops) AS INTEGER) AS hops
FROM r LEFT JOIN artifacts a ON a.artifact_id = r.ancestor_id WHERE ancestor_id <> model_id GROUP BY 1, 2
"""


def artifact_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per (artifact, context, property) with the artifact's type,
    uri and state; empty context lists and property maps give null there."""
    a = read_table(spark, root, "artifacts")
    per_context = a.select("artifact_id", "type_name", "uri", "state", "properties",
                           F.explode_outer("context_ids").alias("context_id"))
    return per_context.select("artifact_id", "type_name", "uri", "state", "context_id",
                              F.explode_outer("properties").alias("property", "value"))


ARTIFACT_CATALOG_SQL = """
WITH c AS (SELECT artifact_id, type_name, uri, state, properties,
                  unnest(CASE WHEN len(context_ids) = 0 THEN [NULL] ELSE context_ids END) AS context_id FROM artifacts)
SELECT artifact_id, type_name, uri, state, context_id,
       unnest(CASE WHEN cardinality(properties) = 0 THEN [NULL] ELSE map_keys(properties) END) AS property,
       unnest(CASE WHEN cardinality(properties) = 0 THEN [NULL] ELSE map_values(properties) END) AS value
FROM c
"""


def best_runs(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five finished random-forest runs of the wine-quality sweep with
    the highest ROC AUC (a top-k report)."""
    runs = read_table(spark, root, "runs")
    auc = F.col("metrics")["roc_auc"]
    kept = runs.where((F.col("experiment_name") == "wine-quality-sweep") & (F.col("status") == "FINISHED")
                      & (F.col("tags")["model_type"] == "random_forest") & auc.isNotNull() & ~F.isnan(auc))
    return (kept.select("run_id", auc.alias("roc_auc"), F.col("params")["n_estimators"].alias("n_estimators"),
                        "start_time").orderBy(F.desc("roc_auc"), F.asc("run_id")).limit(k))


BEST_RUNS_SQL = """
SELECT run_id, metrics['roc_auc'] AS roc_auc, params['n_estimators'] AS n_estimators, start_time FROM runs
WHERE experiment_name = 'wine-quality-sweep' AND status = 'FINISHED' AND tags['model_type'] = 'random_forest'
  AND metrics['roc_auc'] IS NOT NULL AND NOT isnan(metrics['roc_auc'])
ORDER BY roc_auc DESC, run_id LIMIT 5
"""


def registry_history(runs: DataFrame) -> DataFrame:
    """Versions of each experiment's registered model: every finished run that beat all
    earlier ones by its ROC AUC, with the time in which it was in production.

    The best of each hour is found first and carried forward, so that only runs above all
    earlier hours are put in order; an experiment with most of the runs stays spread out."""
    auc = F.col("metrics")["roc_auc"]
    finished = runs.where((F.col("status") == "FINISHED") & F.col("end_time").isNotNull() & auc.isNotNull() & ~F.isnan(auc)).select(
        "experiment_name", "run_id", auc.alias("roc_auc"), F.col("end_time").alias("promoted_at"),
        F.date_trunc("hour", "end_time").alias("hour"))
    before = Window.partitionBy("experiment").orderBy("of_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = finished.groupBy(F.col("experiment_name").alias("experiment"), F.col("hour").alias("of_hour")).agg(F.max("roc_auc").alias("best"))
    hours = hours.withColumn("beaten", F.max("best").over(before)).where(F.col("beaten").isNull() | (F.col("best") > F.col("beaten")))
    rising = finished.join(hours, F.col("experiment_name").eqNullSafe(F.col("experiment")) & (F.col("hour") == F.col("of_hour"))).where(
        F.col("beaten").isNull() | (F.col("roc_auc") > F.col("beaten")))
    order = ["promoted_at", "run_id", "roc_auc"]
    within = Window.partitionBy("experiment_name", "hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    versions = rising.withColumn("beaten", F.max("roc_auc").over(within)).where(
        F.col("beaten").isNull() | (F.col("roc_auc") > F.col("beaten")))
    own = Window.partitionBy("experiment_name").orderBy(*order)
    return versions.select("experiment_name", F.row_number().over(own).alias("version"), "run_id", "roc_auc", "promoted_at",
                           F.lead("promoted_at").over(own).alias("archived_at"),
                           F.when(F.lead("run_id").over(own).isNull(), "Production").otherwise("Archived").alias("stage"))


def model_registry_history(spark: SparkSession, root: str) -> DataFrame:
    """Every model that tracked runs have brought into production."""
    return registry_history(read_table(spark, root, "runs"))


MODEL_REGISTRY_HISTORY_SQL = """
WITH r AS (SELECT experiment_name, run_id, metrics['roc_auc'] AS roc_auc, end_time AS promoted_at FROM runs
      WHERE status = 'FINISHED' AND end_time IS NOT NULL AND metrics['roc_auc'] IS NOT NULL AND NOT isnan(metrics['roc_auc'])),
b AS (SELECT *, max(roc_auc) OVER (PARTITION BY experiment_name ORDER BY promoted_at, run_id, roc_auc
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS beaten FROM r),
v AS (SELECT *, row_number() OVER w AS version, lead(promoted_at) OVER w AS archived_at FROM b WHERE beaten IS NULL OR roc_auc > beaten
      WINDOW w AS (PARTITION BY experiment_name ORDER BY promoted_at, run_id, roc_auc))
SELECT experiment_name, version, run_id, roc_auc, promoted_at, archived_at,
       CASE WHEN archived_at IS NULL THEN 'Production' ELSE 'Archived' END AS stage FROM v
"""
