"""JSON text as typed values. A value counts only if it has its field's type: a quoted
number is text, a number is no text, and a date is a full calendar date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def json_object(line: str | Column) -> Column:
    """The JSON object that makes up the whole line, else null. Read as the only
    element of a list, an object with anything before or after it is no JSON."""
    c = F.col(line) if isinstance(line, str) else line

    def only_object(listed: Column) -> Column:
        first, second = (F.try_variant_get(listed, f"$[{i}]", "variant") for i in (0, 1))
        return F.when(F.schema_of_variant(first).startswith("OBJECT") & second.isNull(), first)
    # As the element of an array, the line is parsed once for all uses of its value.
    return F.transform(F.array(F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))), only_object)[0]


def member(value: Column, name: str) -> Column:
    """A field of an object; names are case-sensitive."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def typed(value: Column, kind: T.DataType) -> Column:
    """A variant value as ``kind``, or null if it is of another type; likewise the fields
    and elements inside it. Fields that ``kind`` doesn't name are ignored."""
    shape = F.schema_of_variant(value)
    text = F.when(shape == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(kind, T.StructType):
        fields = [typed(member(value, f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(shape.startswith("OBJECT"), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda v: typed(v, kind.elementType))
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.DateType):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    if isinstance(kind, T.TimestampType):
        return text.try_cast("timestamp")
    if isinstance(kind, T.BooleanType):
        return F.when(shape == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
    pattern = INTEGER if isinstance(kind, T.IntegralType) else NUMBER
    return F.when(shape.rlike(pattern), F.try_variant_get(value, "$", kind.simpleString()))
