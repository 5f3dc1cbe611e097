"""Landed JSON lines: person records under a declared nested schema, their
flattened addresses, validation of prediction-request payloads, and anomalies of
every landed file against its expected features.

The parsing expressions here serve both the batch queries and the
arrival-driven streams in :mod:`featureline.streaming.landing`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.functions.json_values import NUMBER, json_object, member, typed
from featureline.sources.files import load_json
from featureline.sources.tables import read_table

ADDRESS = T.StructType().add("status", "string").add("address", "string").add("city", "string").add("state", "string").add(
    "zip", "long").add("numberOfYears", "long")
PEOPLE = T.StructType().add("id", "long").add("first_name", "string").add("last_name", "string").add("dob", "date").add(
    "addresses", T.ArrayType(ADDRESS))
ADDRESS_FIELDS = ADDRESS.names
PEOPLE_COLUMNS = ["file_name", "line_no", "id", "first_name", "last_name", "dob", "addresses"]


def landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_json")


def table_file(file_name, table: str) -> Column:
    """True when the file name holds the table name followed by '_' or '-'."""
    return F.col(file_name).rlike(f"{table}[_-]") if isinstance(file_name, str) else file_name.rlike(f"{table}[_-]")


def is_json_object(line) -> Column:
    return json_object(line).isNotNull()


def parse_people(df: DataFrame) -> DataFrame:
    """Accepted person lines: (file_name, line_no, person fields). Fields outside the
    schema are ignored and a value of the wrong type becomes null, inside addresses
    too; a line that is not a JSON object is left out."""
    people = df.where(table_file("file_name", "people")).select("file_name", "line_no", json_object("line").alias("_person"))
    return people.where(F.col("_person").isNotNull()).select("file_name", "line_no", typed(F.col("_person"), PEOPLE).alias("p")).select(
        "file_name", "line_no", "p.*")


def rejected_people(df: DataFrame) -> DataFrame:
    """Lines of people files that are not JSON objects, with their place."""
    return (df.where(table_file("file_name", "people") & ~is_json_object("line"))
            .select("file_name", "line_no", "line", F.lit("invalid_json").alias("reason")))


def flatten_addresses(people: DataFrame) -> DataFrame:
    """One row per address with ``addresses_<field>`` columns; a person with
    a null or empty list gives one row with null position and fields."""
    exploded = people.select("file_name", "line_no", "id", "first_name", "last_name", "dob",
                             F.posexplode_outer("addresses").alias("pos", "a"))
    return exploded.select("file_name", "line_no", F.col("pos").cast("int"), "id", "first_name", "last_name", "dob",
                           *[F.col(f"a.{f}").alias(f"addresses_{f}") for f in ADDRESS_FIELDS])


def landing_flatten_people(spark: SparkSession, root: str) -> DataFrame:
    """Landed person records flattened to one row per address."""
    return flatten_addresses(parse_people(landing(spark, root)))


def validate_requests(df: DataFrame, n_features: int = 4) -> DataFrame:
    """accepted, reason and features of each prediction-request line.
    Reasons, checked in order: invalid_json, missing_features, non_numeric,
    wrong_length."""
    items = F.try_variant_get(json_object("line"), "$.features", "array<variant>")
    numbers = F.transform(items, lambda x: F.when(F.schema_of_variant(x).rlike(NUMBER), F.try_variant_get(x, "$", "double")))
    numeric = F.forall(numbers, lambda x: x.isNotNull())
    reason = (F.when(~is_json_object("line"), "invalid_json")
              .when(items.isNull(), "missing_features")
              .when(~numeric, "non_numeric")
              .when(F.size(numbers) != n_features, "wrong_length"))
    out = df.select("file_name", "line_no", reason.alias("reason"), numbers.alias("_f"))
    return out.select("file_name", "line_no", F.col("reason").isNull().alias("accepted"), "reason",
                      F.when(F.col("reason").isNull(), F.col("_f")).alias("features"))


def single_value_anomaly(value: Column, kind: T.DataType) -> Column:
    """What is wrong with a field that holds one value: nothing if it is missing or null."""
    shape = F.schema_of_variant(value)
    return F.when(value.isNull() | (shape == "VOID"), None).when(shape.startswith("ARRAY"), "WRONG_VALENCY").when(
        typed(value, kind).isNull(), "WRONG_TYPE")


def object_anomalies(value: Column, kind: T.StructType, prefix: str = "") -> Column:
    """(feature, anomaly) pairs of an object against its declared fields, lists of objects
    included; a feature inside one is named ``<list>.<field>``. All fields are optional."""
    def pair(feature: Column, anomaly: Column) -> Column:
        return F.struct(feature.alias("feature"), anomaly.alias("anomaly"))

    def element_anomalies(field: T.StructField) -> Callable[[Column], Column]:
        inside, other = field.dataType.elementType, F.lit(prefix + field.name)
        return lambda v: F.when(F.schema_of_variant(v).startswith("OBJECT"), object_anomalies(v, inside, f"{prefix}{field.name}.")).otherwise(
            F.array(pair(other, F.when(F.schema_of_variant(v) != "VOID", "WRONG_TYPE"))))

    names = F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
    new = F.transform(F.array_except(names, F.array(*[F.lit(f.name) for f in kind.fields])),
                      lambda name: pair(F.concat(F.lit(prefix), name), F.lit("NEW_COLUMN")))
    found = [new]
    for field in kind.fields:
        own, feature = member(value, field.name), F.lit(prefix + field.name)
        if not isinstance(field.dataType, T.ArrayType):
            found.append(F.array(pair(feature, single_value_anomaly(own, field.dataType))))
            continue
        shape, items = F.schema_of_variant(own), F.try_variant_get(own, "$", "array<variant>")
        inner = F.flatten(F.transform(items, element_anomalies(field)))
        valency = F.when(own.isNotNull() & (shape != "VOID") & ~shape.startswith("ARRAY"), "WRONG_VALENCY")
        found += [F.array(pair(feature, valency)), inner]
    none = F.array().cast("array<struct<feature:string,anomaly:string>>")
    return F.concat(*[F.coalesce(f, none) for f in found])


def request_anomalies(value: Column, n_features: int = 4) -> Column:
    """(feature, anomaly) pairs of a prediction request, which must have ``features``, a list of
    numbers, and nothing else."""
    own = member(value, "features")
    shape, items = F.schema_of_variant(own), F.try_variant_get(own, "$", "array<variant>")
    anomaly = (F.when(own.isNull() | (shape == "VOID"), "LOW_PRESENCE")
               .when(~shape.startswith("ARRAY") | (F.size(items) != n_features), "WRONG_VALENCY")
               .when(F.exists(items, lambda v: typed(v, T.DoubleType()).isNull()), "WRONG_TYPE"))
    names = F.map_keys(F.try_variant_get(value, "$", "map<string,variant>"))
    new = F.transform(F.array_except(names, F.array(F.lit("features"))),
                      lambda name: F.struct(name.alias("feature"), F.lit("NEW_COLUMN").alias("anomaly")))
    return F.concat(new, F.array(F.struct(F.lit("features").alias("feature"), anomaly.alias("anomaly"))))


def validate_features(df: DataFrame) -> DataFrame:
    """(file_name, feature, anomaly, n_rows): how many lines of each landed file have a field
    that isn't expected, a value of the wrong type, a wrong number of values, or lack a
    required feature. Lines that are no JSON object are for :func:`rejected_people`."""
    requests = F.col("file_name").startswith("predict_requests")
    lines = df.where(requests | table_file("file_name", "people")).select("file_name", json_object("line").alias("_line"))
    found = F.when(requests, request_anomalies(F.col("_line"))).otherwise(object_anomalies(F.col("_line"), PEOPLE))
    each = lines.where(F.col("_line").isNotNull()).select("file_name", F.explode(F.array_distinct(found)).alias("_a"))
    return each.where(F.col("_a.anomaly").isNotNull()).groupBy("file_name", "_a.feature", "_a.anomaly").agg(
        F.count(F.lit(1)).alias("n_rows"))


def landing_validate_features(spark: SparkSession, root: str) -> DataFrame:
    """Anomalies of all landed people and request files."""
    return validate_features(landing(spark, root))


def load_people_files(spark: SparkSession, path: str, layout: str, table_path: str) -> DataFrame:
    """Person files of one JSON layout (see :func:`json_objects`) appended to the table at
    ``table_path``: file_path, pos and the person's fields under the same type rules."""
    return load_json(spark, path, PEOPLE, table_path, layout)


def landing_validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Prediction payloads accepted when features is a list of four numbers."""
    df = landing(spark, root).where(F.col("file_name").startswith("predict_requests"))
    return validate_requests(df)


LANDING_VALIDATE_REQUESTS_SQL = """
WITH l AS (SELECT file_name, line_no, line, json_valid(line) AND json_type(line) = 'OBJECT' AS obj
           FROM landing_json WHERE starts_with(file_name, 'predict_requests')),
f AS (SELECT *, CASE WHEN obj THEN json_type(line, '$.features') END AS ft,
             CASE WHEN obj THEN json_extract(line, '$.features') END AS fj FROM l),
e AS (SELECT *, CASE WHEN ft = 'ARRAY' THEN list_transform(CAST(fj AS JSON[]), lambda x: json_type(x)) END AS types FROM f),
r AS (SELECT *, CASE WHEN NOT obj THEN 'invalid_json'
                     WHEN ft IS NULL OR ft <> 'ARRAY' THEN 'missing_features'
                     WHEN NOT list_bool_and(list_transform(types, lambda t: t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')))
                          AND len(types) > 0 THEN 'non_numeric'
                     WHEN len(types) <> 4 THEN 'wrong_length' END AS reason FROM e)
SELECT file_name, line_no, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN list_transform(CAST(fj AS JSON[]), lambda x: CAST(x AS DOUBLE)) END AS features
FROM r
"""


LANDING_FLATTEN_PEOPLE_SQL = """
WITH l AS (SELECT file_name, line_no, line FROM landing_json
           WHERE regexp_matches(file_name, 'people[_-]') AND json_valid(line) AND json_type(line) = 'OBJECT'),
p AS (SELECT file_name, line_no,
             TRY_CAST(json_extract(line, '$.id') AS BIGINT) AS id,
             CASE WHEN json_type(line, '$.first_name') = 'VARCHAR' THEN json_extract_string(line, '$.first_name') END
               AS first_name,
             CASE WHEN json_type(line, '$.last_name') = 'VARCHAR' THEN json_extract_string(line, '$.last_name') END
               AS last_name,
             CASE WHEN regexp_matches(json_extract_string(line, '$.dob'), '^\\d{4}-\\d{2}-\\d{2}$')
               THEN TRY_CAST(json_extract_string(line, '$.dob') AS DATE) END AS dob,
             CASE WHEN json_type(line, '$.addresses') = 'ARRAY' THEN CAST(json_extract(line, '$.addresses') AS JSON[]) END
               AS addrs
      FROM l),
e AS (SELECT p.*, unnest(CASE WHEN addrs IS NULL OR len(addrs) = 0 THEN [NULL] ELSE addrs END) AS a,
             unnest(CASE WHEN addrs IS NULL OR len(addrs) = 0 THEN [NULL]
                         ELSE range(0, len(addrs)) END) AS pos FROM p)
SELECT file_name, line_no, CAST(pos AS INTEGER) AS pos, id, first_name, last_name, dob,
       CASE WHEN json_type(a, '$.status') = 'VARCHAR' THEN json_extract_string(a, '$.status') END AS addresses_status,
       CASE WHEN json_type(a, '$.address') = 'VARCHAR' THEN json_extract_string(a, '$.address') END AS addresses_address,
       CASE WHEN json_type(a, '$.city') = 'VARCHAR' THEN json_extract_string(a, '$.city') END AS addresses_city,
       CASE WHEN json_type(a, '$.state') = 'VARCHAR' THEN json_extract_string(a, '$.state') END AS addresses_state,
       CASE WHEN json_type(a, '$.zip') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(a, '$.zip') AS BIGINT) END
         AS addresses_zip,
       CASE WHEN json_type(a, '$.numberOfYears') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(a, '$.numberOfYears')
         AS BIGINT) END AS addresses_numberOfYears
FROM e
"""
