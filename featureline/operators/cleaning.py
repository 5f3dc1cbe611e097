"""Projections, filters and cleaning: column names, text normalization,
missing-value markers, fills, caps and decoding of delimited lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.operators.ordering import exact_quantiles

WHITESPACE_EDGES = r"^\s+|\s+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_name(name: str) -> str:
    """Lower-case, with '-' and spaces turned into '_'."""
    return re.sub(r"[\s\-]", "_", name.lower())


def normalize_names(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Renames every column to its normalized name, then applies ``mapping``."""
    mapping = mapping or {}
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(normalize_name(c), normalize_name(c)))
                       for c in df.columns])


def select_features(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
                    label: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """The feature columns, and the label column on its own (if named)."""
    cols = [c for c in (keep or df.columns) if c not in set(drop) and c != label]
    return df.select(*cols), (df.select(label) if label else None)


def trim_text(col) -> Column:
    """Removes surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(col), WHITESPACE_EDGES, "")


def clean_text(col, markers: Sequence[str] = ("?", "")) -> Column:
    """Trimmed text, with unknown markers turned into null."""
    t = trim_text(col)
    return F.when(t.isin(*markers), F.lit(None).cast("string")).otherwise(t)


def clean_strings(df: DataFrame, cols: Sequence[str] | None = None,
                  markers: Sequence[str] = ("?", "")) -> DataFrame:
    """Applies :func:`clean_text` to the given (default: all string) columns."""
    strings = set(cols) if cols is not None else {f.name for f in df.schema.fields
                                                   if f.dataType.simpleString() == "string"}
    return df.select(*[clean_text(c, markers).alias(c) if c in strings else F.col(c) for c in df.columns])


def null_if_invalid(col, predicate: Column) -> Column:
    """The value where ``predicate`` holds, else null."""
    return F.when(predicate, _c(col))


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if c in values else F.col(c)
                       for c in df.columns])


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=list(subset) if subset else None)


def impute(df: DataFrame, cols: Sequence[str], strategy: str = "mean",
           fitted_on: DataFrame | None = None) -> tuple[DataFrame, dict[str, float]]:
    """Fills nulls with the mean or the exact median of ``fitted_on`` (default
    ``df``). Returns the filled frame and the fill constants."""
    source = fitted_on if fitted_on is not None else df
    if strategy == "mean":
        row = source.agg(*[F.avg(c).alias(c) for c in cols]).first()
        fills = {c: row[c] for c in cols}
    elif strategy == "median":
        fills = quantile_constants(source, cols, 0.5)
    else:
        raise ValueError(f"unknown strategy {strategy}")
    return apply_fills(df, fills), fills


def apply_fills(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(fills[c]).cast(df.schema[c].dataType)).alias(c)
                       if c in fills and fills[c] is not None else F.col(c) for c in df.columns])


def quantile_constants(df: DataFrame, cols: Sequence[str], p: float) -> dict[str, float]:
    """Exact interpolated quantile ``p`` of each column (one small row each). A column of many
    different values is sorted by several tasks."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("double").alias("v"))
                                         for c in cols])).alias("s")).select("s.f", "s.v")
    got = {r["f"]: r["q"] for r in exact_quantiles(long, "v", {"q": p}, by=["f"], rows_per_bucket=500_000).collect()}
    return {c: got.get(c) for c in cols}


def cap_upper(df: DataFrame, cols: Sequence[str], q: float = 0.95,
              fitted_on: DataFrame | None = None) -> tuple[DataFrame, dict[str, float]]:
    """Caps each column above at its interpolated ``q`` quantile; lower values
    and nulls stay."""
    caps = quantile_constants(fitted_on if fitted_on is not None else df, cols, q)
    out = df.select(*[F.when(F.col(c) > F.lit(caps[c]), F.lit(caps[c])).otherwise(F.col(c)).alias(c)
                      if c in caps and caps[c] is not None else F.col(c) for c in df.columns])
    return out, caps


def binarize(predicate: Column) -> Column:
    """1 where ``predicate`` holds, 0 where it does not, null where unknown."""
    return predicate.cast("int")


def map_values(col, mapping: dict, keep_unknown: bool = False) -> Column:
    """Code to name through a literal map; unknown codes give null or their own text."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    hit = F.try_element_at(lookup, _c(col))
    return F.coalesce(hit, _c(col).cast("string")) if keep_unknown else hit
