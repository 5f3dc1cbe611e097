"""Scalar column functions: time parsing and parts, cyclic encodings, geometry,
array scaling and arg-max labels. All are native Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DAY_SECONDS = 86400.0
YEAR_SECONDS = 365.2425 * 86400.0
EARTH_RADIUS_KM = 6371.0


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col, fmt: str = "dd.MM.yyyy HH:mm:ss") -> Column:
    """Text in ``fmt`` to a timestamp (UTC); null unless the whole text parses."""
    text = _c(col)
    return F.try_to_timestamp(text, F.lit(fmt))


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, with or without time zone."""
    return F.unix_seconds(_c(ts).cast("timestamp"))


def epoch_micros(ts) -> Column:
    return F.unix_micros(_c(ts).cast("timestamp"))


def seconds_between(start, end) -> Column:
    """Exact seconds from ``start`` to ``end`` as a double (negative kept)."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(1e6)


def date_parts(ts, prefix: str = "") -> list[Column]:
    """Year, month, day, date, hour and weekday (Monday 0 .. Sunday 6)."""
    t = _c(ts)
    return [F.year(t).alias(f"{prefix}year"), F.month(t).alias(f"{prefix}month"),
            F.dayofmonth(t).alias(f"{prefix}day"), F.to_date(t).alias(f"{prefix}date"),
            F.hour(t).alias(f"{prefix}hour"), F.weekday(t).alias(f"{prefix}weekday")]


def cyclical_time(seconds, period_seconds: float) -> tuple[Column, Column]:
    """Sine and cosine of 2·pi·t / P."""
    angle = _c(seconds).cast("double") * F.lit(2.0 * math.pi / period_seconds)
    return F.sin(angle), F.cos(angle)


def polar_to_xy(speed, degrees) -> tuple[Column, Column]:
    """Vector components v·cos(theta), v·sin(theta) of a speed and a direction."""
    theta = F.radians(_c(degrees))
    return _c(speed) * F.cos(theta), _c(speed) * F.sin(theta)


def replace_sentinel(col, sentinel: float = -9999.0, value: float = 0.0) -> Column:
    c = _c(col)
    return F.when(c == F.lit(sentinel), F.lit(value)).otherwise(c)


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in the atan2 form; any null input gives null."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(radius) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


_HAVERSINE_A = ("least(greatest(pow(sin((radians(lat2) - radians(lat1)) / 2), 2) + cos(radians(lat1)) * "
                "cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2), 0.0), 1.0)")
HAVERSINE_SQL_BODY = f"6371.0 * 2 * atan2(sqrt({_HAVERSINE_A}), sqrt(1 - {_HAVERSINE_A}))"


def register_function(spark: SparkSession, name: str, params: str, returns: str, body_sql: str) -> str:
    """Registers a named SQL scalar function that later SQL queries can call."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body_sql}")
    return name


def register_haversine(spark: SparkSession, name: str = "haversine_km") -> str:
    return register_function(spark, name, "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE",
                             "DOUBLE", HAVERSINE_SQL_BODY)


def scale_array(col, divisor: float = 255.0) -> Column:
    """Element-wise division of a numeric array."""
    return F.transform(_c(col), lambda x: x.cast("double") / F.lit(divisor))


def softmax(col, temperature: float = 1.0) -> Column:
    """Numerically stable softmax of a numeric array, divided by a temperature."""
    arr = F.transform(_c(col), lambda x: x.cast("double") / F.lit(float(temperature)))
    top = F.array_max(arr)
    exps = F.transform(arr, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def log_softmax(col, temperature: float = 1.0) -> Column:
    arr = F.transform(_c(col), lambda x: x.cast("double") / F.lit(float(temperature)))
    top = F.array_max(arr)
    lse = top + F.log(F.aggregate(F.transform(arr, lambda x: F.exp(x - top)), F.lit(0.0),
                                  lambda acc, x: acc + x))
    return F.transform(arr, lambda x: x - lse)


def argmax_index(col) -> Column:
    """0-based index of the largest element; the smallest index on ties."""
    arr = _c(col)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def argmax_label(probs, names: list[str] | None = None) -> tuple[Column, Column]:
    """Most probable class (index or name) and its confidence in percent, 2 decimals."""
    idx = argmax_index(probs)
    label = idx if names is None else F.element_at(F.array(*[F.lit(n) for n in names]), idx + 1)
    confidence = F.round(F.array_max(_c(probs)) * 100.0, 2)
    return label, confidence
