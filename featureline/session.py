"""Session construction and shared storage locations.

Every job that writes intermediate or final tables puts them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), so that a lost
executor never takes a needed file with it. The folder is read from the
session; a private one is created only when the session names none (local
runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app: str = "featureline", extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pins the session settings that jobs rely on: the UTC time zone, and small
    batches for Python workers, whose memory long texts would else exhaust."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created only when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="featureline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique per call."""
    name = "/".join(p.strip("/") for p in parts if p)
    return f"{checkpoint_root(spark)}/featureline/{name}/{uuid.uuid4().hex}"
