"""Whitened principal components of integer vectors.

The scatter matrix is summed over all vectors, each centred before it is
multiplied. Only that matrix, of the size of one vector squared, reaches the
driver. A pivoted Cholesky factorisation shows its rank; one-sided Jacobi rotations
then make the columns of the triangular factor orthogonal, so that their norms are
the standard deviations and their directions the components. Squared numbers are
never formed again after the factorisation, which keeps small eigenvalues exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.sources.tables import read_table

COMPONENTS = 32
SCHEMA = "n long, deviation long, component int, whitened double, explained double, identity_error double"


def fixed_point(column: str, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Vector entries as integers, floor(scale * entry) + shift. Null if the vector is
    null or has an entry that is null or not finite."""
    wide = F.col(column).cast("array<double>")
    finite = F.forall(wide, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(wide, lambda c: F.floor(c * scale) + shift))


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """L of as many columns as ``a`` has rank, with L @ L.T = ``a``. In the order in
    which its rows were chosen, L is triangular."""
    left = a.diagonal().copy()
    least = len(a) * np.finfo(float).eps * left.max(initial=0.0)
    factor, open_rows = np.zeros_like(a), np.ones(len(a), bool)
    for k in range(len(a)):
        pivot = int(np.argmax(np.where(open_rows, left, -1.0)))
        if left[pivot] <= least:
            return factor[:, :k]
        column = (a[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[~open_rows] = 0.0
        column[pivot] = np.sqrt(left[pivot])
        factor[:, k] = column
        left -= column ** 2
        open_rows[pivot] = False
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal. Columns meet in
    pairs as in a tournament, so that half of them are rotated at once."""
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    order = np.arange(columns.shape[1])
    half = len(order) // 2
    for _ in range(sweeps):
        turned = False
        for _ in range(len(order) - 1):
            i, j = order[:half], order[:half - 1:-1]
            x, y = columns[:, i], columns[:, j]
            a, b, c = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            askew = np.abs(c) > 4 * np.finfo(float).eps * np.sqrt(a * b)
            if askew.any():
                turned = True
                zeta = (b - a)[askew] / (2 * c[askew])
                t = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
                cos = 1 / np.hypot(1.0, t)
                x, y = x[:, askew], y[:, askew]
                columns[:, i[askew]] = cos * (x - t * y)
                columns[:, j[askew]] = cos * (t * x + y)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return columns[:, :factor.shape[1]]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest, and unit eigenvectors as columns, of which the
    entry farthest from 0 is positive. Directions without variance are absent."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    norms = np.linalg.norm(columns, axis=0)
    order = np.argsort(-norms, kind="stable")
    units = columns[:, order] / norms[order]
    largest = np.abs(units).argmax(0) if units.size else np.zeros(0, int)
    return norms[order] ** 2, units * np.sign(units[largest, np.arange(units.shape[1])])


def offsets_from_mean(batch: pa.RecordBatch, place: int, n: int, sums: np.ndarray) -> np.ndarray:
    """n times each vector's distance from the mean, exactly."""
    vectors = batch.column(place).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(sums))
    return n * vectors - sums


def covariance_of(vectors: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors times ``projection``. Each task sums its own
    part; the parts are added entry by entry."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((projection.shape[1],) * 2)
        for batch in batches:
            centred = offsets_from_mean(batch, 0, n, sums) / n @ projection
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    entries = vectors.mapInArrow(part, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(projection.shape[1] ** 2)
    for row in entries.collect():
        out[row["place"]] = row["value"]
    return out.reshape((projection.shape[1],) * 2) / n


def whiten(vectors: DataFrame, key: str, column: str, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: ``key``, n, deviation, component, whitened,
    explained, identity_error.

    ``column`` holds arrays of integers. n is the number of vectors, deviation the sum
    over dimensions of (n * x - sum of x) squared, whitened the centred vector along the
    component in standard deviations, explained the component's share of all variance,
    and identity_error the largest entry by which the covariance of the whitened values,
    measured over all vectors, misses the identity matrix. Components are numbered from
    1; those without variance are left out, so a table of equal vectors, or an empty one,
    gives no rows. Null vectors are left out, and so are those of another length than the
    most frequent one. Rows that repeat a key, or have none, are vectors of their own; other
    columns are ignored. A deviation beyond 64 bits raises an error.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("id"), F.col(column).alias("x")).where(F.size("x") > 0)
    counted = rows.select(F.size("x").alias("length"), F.posexplode("x").alias("place", "entry")).groupBy(
        "length", "place").agg(F.count(F.lit(1)).alias("n"), F.sum("entry").alias("total"))
    most = counted.where("place = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return spark.createDataFrame([], f"`{key}` {kind}, {SCHEMA}")
    n, length = most["n"], most["length"]
    sums = np.array([r["total"] for r in counted.where(F.col("length") == length).orderBy("place").collect()])
    rows = rows.where(F.size("x") == length)

    covariance = covariance_of(rows.select("x"), n, sums, np.eye(length))
    values, units = principal_components(covariance)
    share = (values / covariance.trace() if len(values) else values)[:components]
    weights = units[:, :components] / np.sqrt(values[:components])
    miss = np.abs(covariance_of(rows.select("x"), n, sums, weights) - np.eye(len(share))).max(initial=0.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = offsets_from_mean(batch, 1, n, sums)
            if (far.astype(float) ** 2).sum(1).max(initial=0.0) >= 2.0 ** 63:
                raise OverflowError("a deviation exceeds 64 bits")
            found = far / n @ weights
            starts = np.arange(len(found) + 1, dtype=np.int32) * weights.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((far ** 2).sum(1)), pa.ListArray.from_arrays(
                pa.array(starts), pa.array(found.ravel()))], ["id", "deviation", "found"])

    found = rows.mapInArrow(project, f"id {kind}, deviation long, found array<double>")
    shares = F.array(*[F.lit(float(s)) for s in share]).cast("array<double>")
    return found.select("id", "deviation", F.posexplode("found").alias("place", "whitened")).select(
        F.col("id").alias(key), F.lit(n).cast("long").alias("n"), "deviation", (F.col("place") + 1).alias("component"), "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(float(miss)).alias("identity_error"))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Whitened components of all embeddings, in steps of 1/64."""
    table = read_table(spark, root, "embeddings")
    return whiten(table.select("vec_id", fixed_point("embedding").alias("x")), "vec_id", "x")
