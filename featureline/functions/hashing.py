"""Deterministic hashing helpers.

All seeded randomness in the library comes from :func:`uniform`: a value in
[0, 1) computed from a row's key alone, so samples and splits never depend on
partitioning, task order or retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _text(col) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def md5_prefix_int(col, hex_digits: int = 8) -> Column:
    """The first ``hex_digits`` hex digits of md5 of the UTF-8 text, as a long."""
    return F.conv(F.substring(F.md5(_text(col)), 1, hex_digits), 16, 10).cast("long")


def uniform(key, seed: int = 42, suffix: str | None = None) -> Column:
    """u(key): first 8 hex digits of md5(seed || ':' || key [|| suffix]) / 2^32."""
    parts = [F.lit(f"{seed}:"), _text(key)]
    if suffix is not None:
        parts.append(F.lit(suffix))
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)


def uniform_sql(key_sql: str, seed: int = 42, suffix: str | None = None) -> str:
    """The same value as :func:`uniform`, as DuckDB SQL text."""
    tail = f" || '{suffix}'" if suffix else ""
    return (f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR){tail}), 1, 8))::BIGINT"
            f" / 4294967296.0)")


def hash_bucket(col, n: int, hex_digits: int = 8) -> Column:
    """String to one of n buckets by its md5 prefix; null stays null."""
    return F.pmod(md5_prefix_int(col, hex_digits), F.lit(n))
