"""Log files followed as a stream: lines parsed with the batch parser, lines
read again dropped however late they come, and records routed to one table per
log type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.logs import log_metrics, log_type, parse_log_line
from featureline.streaming.common import run_until_caught_up

ROUTED_COLUMNS = ["source", "offset", "log_type", "parsed", "log_timestamp", "log_level", "log_message", "f1_score",
                  "drift", "batch_count", "sample_index", "drift_type"]


def parse_records(lines: DataFrame) -> DataFrame:
    """Parsed records of (source, offset, line) rows."""
    fields = parse_log_line("line")
    parsed = lines.select("source", "offset", *[v.alias(k) for k, v in fields.items()])
    metrics = log_metrics("log_message", "parsed")
    out = parsed.select("*", *[v.alias(k) for k, v in metrics.items() if k not in ("fpr", "fnr")])
    return out.withColumns({"log_type": log_type("source")}).select(*ROUTED_COLUMNS)


def route_logs(spark: SparkSession, lines: DataFrame, tables_root: str, checkpoint: str) -> DataFrame:
    """Appends training, drift and serving records to their own tables, processes
    what has arrived, and returns all routed rows. Each batch leaves out lines that
    earlier batches stored and owns a ``batch=<n>/log_type=<type>`` folder, which a
    repeated batch replaces, so every line is stored once."""

    def store(batch: DataFrame, number: int) -> None:
        new = parse_records(batch.dropDuplicates(["source", "offset"]))
        if number > 0:
            earlier = batch.sparkSession.read.schema(new.schema.add("batch", "long")).parquet(tables_root)
            new = new.join(earlier.where(F.col("batch") < number), ["source", "offset"], "left_anti")
        new.select(*ROUTED_COLUMNS).write.mode("overwrite").partitionBy("log_type").parquet(f"{tables_root}/batch={number}")

    run_until_caught_up(lines.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
                        .trigger(availableNow=True).start())
    return spark.read.parquet(tables_root).select(*ROUTED_COLUMNS)

