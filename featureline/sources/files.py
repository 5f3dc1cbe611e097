"""File sources: delimited text, raw lines over many files, files tagged with
their position in name order, and JSON objects in several layouts under a
declared schema."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.functions.json_values import json_object, typed
from featureline.operators.ordering import rank_within


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None, header: bool = True,
             sep: str = ",", null: str | None = None, comment: str | None = None, trim: bool = False,
             on_bad: str = "PERMISSIVE") -> DataFrame:
    """Delimited scan with a declared (or inferred) schema. ``null`` is the
    text read as missing (such as '?'), ``trim`` drops surrounding spaces,
    ``on_bad`` is PERMISSIVE, DROPMALFORMED or FAILFAST."""
    reader = (spark.read.option("header", str(header).lower()).option("sep", sep).option("mode", on_bad)
              .option("ignoreLeadingWhiteSpace", str(trim).lower()).option("ignoreTrailingWhiteSpace", str(trim).lower()))
    if null is not None:
        reader = reader.option("nullValue", null)
    if comment is not None:
        reader = reader.option("comment", comment)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str, skip_header: bool = False) -> DataFrame:
    """One row per line over all matching files, with the file each came
    from; ``skip_header`` drops the first line of every file: the first one
    read of the split that begins the file, so that large files are still read
    in parallel."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file_path"),
                                         F.col("_metadata.file_block_start").alias("_block"),
                                         F.monotonically_increasing_id().alias("_at"))
    if skip_header:
        headers = lines.where("_block = 0").groupBy("file_path").agg(F.min("_at").alias("_at"))
        lines = lines.join(headers, ["file_path", "_at"], "left_anti")
    return lines.select("value", "file_path")


def read_tagged_files(spark: SparkSession, path: str, reader=None, folders: bool = False) -> DataFrame:
    """Rows of every file with ``file_number``: the 1-based position of the
    file in name order, or with ``folders`` that of the folder it lies in. The
    list of names is ranked once and joined back."""
    df = reader(path) if reader is not None else spark.read.option("header", "true").csv(path)
    unit = F.regexp_replace(F.col("_metadata.file_path"), r"/[^/]*$", "") if folders else F.col("_metadata.file_path")
    tagged = df.withColumn("file_path", unit)
    files = rank_within(tagged.select("file_path").distinct(), ["file_path"], name="_r")
    ranked = files.select("file_path", (F.col("_r") + 1).cast("int").alias("file_number"))
    return tagged.join(ranked, "file_path")


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """CSV files of text columns with a header, read so that each value comes back as it was
    written: quotes are doubled, line breaks may lie inside quotes, backslashes mean
    themselves, and an empty value in quotes is empty text while one without is null."""
    empty = f"empty-{uuid.uuid4().hex}"  # stands for "" until null and empty text are told apart
    df = (spark.read.schema(", ".join(f"`{c}` string" for c in columns)).option("header", "true").option("multiLine", "true")
          .option("escape", '"').option("emptyValue", empty).csv(path))
    return df.select(*[F.when(F.col(c) != empty, F.col(c)).when(F.col(c).isNotNull(), "").alias(c) for c in columns], "_metadata")


def schema_from_spec(spec: Sequence[dict]) -> T.StructType:
    """A StructType from a declared field list: ``{"name", "type", "mode",
    "fields"}`` with types STRING, INTEGER, FLOAT, BOOLEAN, DATE, TIMESTAMP,
    RECORD and mode REPEATED for lists."""
    kinds = {"STRING": T.StringType(), "INTEGER": T.LongType(), "INT64": T.LongType(), "FLOAT": T.DoubleType(),
             "FLOAT64": T.DoubleType(), "NUMERIC": T.DoubleType(), "BOOLEAN": T.BooleanType(),
             "BOOL": T.BooleanType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType()}
    fields = []
    for f in spec:
        kind = f["type"].upper()
        dtype = schema_from_spec(f["fields"]) if kind in ("RECORD", "STRUCT") else kinds[kind]
        if f.get("mode", "NULLABLE").upper() == "REPEATED":
            dtype = T.ArrayType(dtype)
        fields.append(T.StructField(f["name"], dtype, True))
    return T.StructType(fields)


TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}]', re.S)


def object_texts(text: str) -> Iterator[str]:
    """The outermost JSON objects in a text, whatever stands between them. Braces inside
    strings don't count; an object that never ends reaches to the end of the text."""
    depth = start = 0
    for token in TOKEN.finditer(text):
        if token[0] == "{":
            if depth == 0:
                start = token.start()
            depth += 1
        elif token[0] == "}" and depth:
            depth -= 1
            if depth == 0:
                yield text[start:token.end()]
    if depth:
        yield text[start:]


def json_objects(spark: SparkSession, path: str, layout: str = "newline_delimited") -> DataFrame:
    """(file_path, pos, line): the text of each object and its 0-based place in its file.

    Layouts: 'newline_delimited' (one object per line; files are read in parallel
    splits), 'outer_array' (one array of objects per file) and 'object_string' (objects
    strung together). A file of the last two is one value, so it must be smaller than 2 GB."""
    if layout == "newline_delimited":
        lines = spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")).where(F.trim("line") != "")
        return rank_within(lines, ["_block", "_at"], ["file_path"], "pos").select("file_path", "pos", "line")
    if layout not in ("outer_array", "object_string"):
        raise ValueError(f"unknown layout {layout}")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbered = enumerate(object_texts(text.as_py()))
                for part in batched(numbered, 10_000):
                    yield pa.RecordBatch.from_pydict({"file_path": [name] * len(part), "pos": pa.array([i for i, _ in part], pa.int64()),
                                                      "line": [line for _, line in part]})

    whole = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), "value")
    return whole.mapInArrow(split, "file_path string, pos long, line string")


def load_json(spark: SparkSession, path: str, schema: T.StructType, table_path: str,
              layout: str = "newline_delimited") -> DataFrame:
    """The JSON objects of all files at ``path`` under a declared schema, with their file_path
    and pos, appended to the table at ``table_path`` (created by the first append).
    Values of the wrong type become null; what is not a JSON object is dropped."""
    parsed = json_objects(spark, path, layout).select("file_path", "pos", json_object("line").alias("_o")).where(F.col("_o").isNotNull())
    parsed.select("file_path", "pos", typed(F.col("_o"), schema).alias("r")).select("file_path", "pos", "r.*").write.mode(
        "append").parquet(table_path)
    return spark.read.parquet(table_path)
