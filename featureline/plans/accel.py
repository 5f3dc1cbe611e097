"""Raw accelerometer lines: decoding with rejection reasons, and the whole
job that cuts normalized, labelled activity windows per user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.operators.ordering import rank_within
from featureline.session import shared_path
from featureline.sources.tables import read_table

FIELDS = [("user_id", "bigint"), ("activity", "string"), ("ts", "bigint"), ("x", "double"), ("y", "double"),
          ("z", "double")]


def accel_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accel_lines")


def decode_fields(text: Column, empty_text: bool = False) -> tuple[Column, dict[str, Column]]:
    """(all fields decode, decoded fields) of a comma-separated record."""
    parts = F.split(text, ",")
    decoded = {}
    ok = None
    for i, (name, kind) in enumerate(FIELDS):
        raw = parts.getItem(i)
        value = raw if kind == "string" else raw.try_cast(kind)
        good = (F.lit(empty_text) | (raw != "")) if kind == "string" else value.isNotNull()
        decoded[name] = value
        ok = good if ok is None else (ok & good)
    return ok, decoded


def clean_lines(df: DataFrame) -> DataFrame:
    """Every ',;' then every ';' removed; valid lines have exactly 5 commas,
    no trailing comma and decodable fields; others get a reason."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), ",;", ""), ";", "")
    shape_ok = (F.regexp_count(text, F.lit(",")) == 5) & ~text.endswith(",")
    ok, decoded = decode_fields(text)
    reason = F.when(~shape_ok, "field_count").when(~ok, "bad_value")
    valid = reason.isNull()
    return df.select("file_name", "line_no", valid.alias("valid"), reason.alias("reason"),
                     *[F.when(valid, v).alias(k) for k, v in decoded.items()])


def accel_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Decoded accelerometer records, and the reason each bad line was rejected."""
    return clean_lines(accel_lines(spark, root))


ACCEL_CLEAN_LINES_SQL = """
WITH c AS (SELECT file_name, line_no, replace(replace(line, ',;', ''), ';', '') AS t FROM accel_lines),
s AS (SELECT *, string_split(t, ',') AS p, length(t) - length(replace(t, ',', '')) = 5 AND NOT suffix(t, ',') AS shape FROM c),
d AS (SELECT *, TRY_CAST(p[1] AS BIGINT) AS user_id, p[2] AS activity, TRY_CAST(p[3] AS BIGINT) AS ts,
             TRY_CAST(p[4] AS DOUBLE) AS x, TRY_CAST(p[5] AS DOUBLE) AS y, TRY_CAST(p[6] AS DOUBLE) AS z FROM s),
r AS (SELECT *, CASE WHEN NOT shape THEN 'field_count'
                     WHEN user_id IS NULL OR activity = '' OR ts IS NULL OR x IS NULL OR y IS NULL OR z IS NULL
                     THEN 'bad_value' END AS reason FROM d)
SELECT file_name, line_no, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN user_id END AS user_id, CASE WHEN reason IS NULL THEN activity END AS activity,
       CASE WHEN reason IS NULL THEN ts END AS ts, CASE WHEN reason IS NULL THEN x END AS x,
       CASE WHEN reason IS NULL THEN y END AS y, CASE WHEN reason IS NULL THEN z END AS z
FROM r
"""


def activity_windows(df: DataFrame, size: int, shift: int) -> DataFrame:
    """Per user, full windows of ``size`` rows starting every ``shift`` rows
    in time order, labelled with their most frequent activity (smallest name
    on ties). Each row joins the ceil(size/shift) windows that cover it, so
    every group holds exactly one window."""
    ranked = rank_within(df, ["ts", "activity", "x", "y", "z"], ["user_id"], "_i")
    cover = (size + shift - 1) // shift
    last = F.floor(F.col("_i") / shift)
    ids = F.filter(F.sequence(last - (cover - 1), last), lambda k: k >= 0)
    member = ranked.select("user_id", "split", "activity", "_i", F.array("x", "y", "z").alias("xyz"),
                           F.explode(ids).alias("window_index"))
    member = member.where(F.col("_i") < F.col("window_index") * shift + size)
    grouped = member.groupBy("user_id", "window_index").agg(
        F.first("split").alias("split"), F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct("_i", "xyz"))).alias("_rows"),
        F.mode("activity", deterministic=True).alias("label"))
    return grouped.where(F.col("_n") == size).select(
        "user_id", F.col("window_index").cast("long"), "split",
        F.transform("_rows", lambda r: r["xyz"]).alias("features"), "label")


def accel_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept records (a final ',;' or ';' removed, six fields, decodable) with
    exact repeated lines of a file counted once, and the rejected lines."""
    text = F.regexp_replace(F.col("line"), ",?;$", "")
    six = F.size(F.split(text, ",")) == 6
    ok, decoded = decode_fields(text, empty_text=True)
    reason = F.when(~six, "field_count").when(~ok, "bad_value")
    tagged = df.dropDuplicates(["file_name", "line"]).select("file_name", "line_no", "line", reason.alias("reason"),
                                                             *[v.alias(k) for k, v in decoded.items()])
    return tagged.where(F.col("reason").isNull()).drop("reason", "line"), tagged.where(F.col("reason").isNotNull())


def activity_window_examples(spark: SparkSession, root: str, size: int = 80, shift: int = 40) -> DataFrame:
    """Clean lines, split users (user_id mod 1000 <= 30 train), standardize
    x, y, z on train, and cut labelled 80-row windows every 40 rows per user."""
    base = shared_path(spark, "activity_job")
    kept, rejected = accel_records(accel_lines(spark, root))
    rejected.select("file_name", "line_no", "line", "reason").write.mode("overwrite").parquet(f"{base}/quarantine")
    rows = kept.withColumn("split", F.when(F.pmod(F.col("user_id"), F.lit(1000)) <= 30, "train").otherwise("test"))
    train = rows.where(F.col("split") == "train")
    stats = train.agg(*[x for c in ("x", "y", "z") for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))])
    stats.write.mode("overwrite").parquet(f"{base}/normalization")
    k = spark.read.parquet(f"{base}/normalization").first()
    scaled = rows.select("user_id", "split", "ts", "activity",
                         *[((F.col(c) - F.lit(k[f"m_{c}"])) / F.lit(k[f"s_{c}"])).alias(c) for c in ("x", "y", "z")])
    windows = activity_windows(scaled, size, shift)
    windows.write.mode("overwrite").partitionBy("split").parquet(f"{base}/windows")
    return spark.read.parquet(f"{base}/windows").select("user_id", "window_index", "split", "features", "label")
