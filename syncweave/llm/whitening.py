"""Whiten embeddings with covariances found by polarisation.

Vectors are rounded to integers, so sums and squares are exact.  The tasks square centred
values only: one sum of squares for every dimension and one for every sum of two dimensions.
As var(a + b) = var(a) + var(b) + 2 cov(a, b), differences of variances give every
covariance, and their matrix gives the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncweave.session import land

#: Steps to one unit of an entry.
STEPS = 256
#: Entries from this size on have no exact integer form and count as not finite.
LARGEST = 2.0**40
#: Numbers that a task holds at once for one set of dimension pairs.
CHUNK = 1 << 20
EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """Count, per-dimension sums and covariance of the fitted vectors, and their leading components."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def scaled(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): every usable vector with its entries as whole steps.

    Rows go whose vector is NULL, empty, or holds NULL, non-finite or unrepresentably large
    entries, and those of another length than most (of lengths equally common, the smallest stays).
    """
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    v = v.where((F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)))
    usual = v.groupBy(F.size("v").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    v = v.where(F.size("v") == (usual.dims if usual else 0))
    return v.select("vec_id", F.transform("v", lambda c: F.floor(c * STEPS).cast("long")).alias("x"))


def matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    """The vectors of each batch as rows of an integer matrix, in pieces of bounded size."""
    rows = max(1, CHUNK // dims)
    for batch in batches:
        x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
        for start in range(0, len(x), rows):
            yield x[start : start + rows]


def exact(x: np.ndarray, room: int) -> np.ndarray:
    """``x`` in 64-bit integers if ``room`` times its largest square fits there, else in Python's own."""
    top = int(np.abs(x).max(initial=0))
    return x if top * top * room < 2**63 else x.astype(object)


def totals(fit: DataFrame, dims: int) -> tuple[int, list[int]]:
    """Number of vectors and the sum of each dimension; each task sends one partial sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(dims, dtype=object)
        for x in matrices(batches, dims):
            n, total = n + len(x), total + exact(x, len(x)).sum(axis=0)
        if n:
            sums = pa.array([Decimal(int(t)) for t in total], EXACT)
            yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), sums, pa.array([n] * dims)], ["i", "total", "n"])

    parts = fit.select("x").mapInArrow(add, "i INT, total DECIMAL(38,0), n BIGINT")
    rows = parts.groupBy("i").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("i").collect()
    return rows[0].n, [int(r.total) for r in rows]


def squared_sums(fit: DataFrame, centre: list[int]) -> dict[tuple[int, int], int]:
    """Sums of squares about ``centre``: of dimension i under (i, i), of i and j added under (i, j)."""
    dims = len(centre)
    left, right = np.triu_indices(dims)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(left), dtype=object)
        for x in matrices(batches, dims):
            z = exact(x - np.array(centre), 4 * len(x))
            found += np.concatenate([
                np.concatenate([(z[:, i] ** 2).sum(keepdims=True), ((z[:, i : i + 1] + z[:, i + 1 :]) ** 2).sum(axis=0)])
                for i in range(dims)
            ])
        if found.any():
            squares = pa.array([Decimal(int(f)) for f in found], EXACT)
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int32()), pa.array(right, pa.int32()), squares], ["i", "j", "squares"])

    parts = fit.select("x").mapInArrow(add, "i INT, j INT, squares DECIMAL(38,0)")
    rows = parts.groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect()
    return {(r.i, r.j): int(r.squares) for r in rows}


def covariance(n: int, sums: list[int], centre: list[int], squares: dict[tuple[int, int], int]) -> np.ndarray:
    """The covariance matrix, exact up to the last rounding of each entry.

    ``centre`` is the mean rounded down; what it leaves of the sums is taken off here.
    """
    rest = [s - n * c for s, c in zip(sums, centre)]
    dims = len(sums)

    def variance(i: int, j: int) -> int:
        left = rest[i] if i == j else rest[i] + rest[j]
        return n * squares.get((i, j), 0) - left * left

    own = [variance(i, i) for i in range(dims)]
    out = np.zeros((dims, dims))
    for i in range(dims):
        out[i, i] = Fraction(own[i], n * n)
        for j in range(i + 1, dims):
            out[i, j] = out[j, i] = Fraction(variance(i, j) - own[i] - own[j], 2 * n * n)
    return out


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Components of the vectors ``x`` by falling variance; those without variance are left out.

    None for an empty table.  A component's sign is set by its largest entry.  What reaches
    the driver depends on the number of dimensions alone.
    """
    first = fit.select(F.size("x").alias("dims")).first()
    if first is None:
        return None
    n, sums = totals(fit, first.dims)
    centre = [s // n for s in sums]
    v = covariance(n, sums, centre, squared_sums(fit, centre))
    values, vectors = np.linalg.eigh(v)
    values, vectors = values[::-1], vectors[:, ::-1]
    real = int((values[:components] > values[0] * len(v) * np.finfo(float).eps).sum())
    vectors = vectors[:, :real]
    top = np.abs(vectors).argmax(axis=0)
    return Whitening(n, sums, values[:real], vectors * np.sign(vectors[top, range(real)]), float(np.trace(v)))


def project(rows: DataFrame, w: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): the exact squared distance from the mean, times n squared, and one value per component."""
    dims, centre = len(w.sums), np.array([s // w.n for s in w.sums])
    rest = np.array([s % w.n for s in w.sums])
    turn = w.vectors / np.sqrt(w.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            z = x - centre
            offset = exact(z, dims * (w.n + 1) ** 2 * 4) * w.n - rest
            deviation = pa.array([Decimal(int(d)) for d in (offset**2).sum(axis=1)], EXACT)
            white = pa.array(list((z - rest / w.n) @ turn), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), deviation, white], ["vec_id", "deviation", "whitened"])

    return rows.select("vec_id", "x").mapInArrow(run, "vec_id BIGINT, deviation DECIMAL(38,0), whitened ARRAY<DOUBLE>")


def identity_error(white: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of ``whitened`` minus the identity."""
    at = lambda i: F.col("whitened")[i]
    means = white.agg(*[F.avg(at(i)).alias(f"m{i}") for i in range(components)]).first()
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = white.agg(*[F.avg((at(i) - means[i]) * (at(j) - means[j])) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Whitened values of every usable vector, one row per vector and component.

    Returns vec_id, component (from 1, by falling variance), n (different vectors, on which all
    is fitted, so copies weigh nothing), deviation DECIMAL(38,0) (sum over dimensions of
    (n * x - sum of x) squared), whitened, explained (the component's share of all variance)
    and identity_error (measured over the fitted vectors).

    Rows that ``scaled`` leaves out are not returned.  Repeated rows each get their own rows; a
    NULL vec_id stays NULL.  Vectors that are all alike have no component, so the result is
    empty, as it is for an empty table.
    """
    rows = land(scaled(vectors), "scaled-vectors")
    fit = land(rows.select("x").distinct(), "different-vectors")
    w = fit_whitening(fit, components)
    if w is None or not len(w.values):
        empty = "vec_id BIGINT, component INT, n BIGINT, deviation DECIMAL(38,0), whitened DOUBLE, explained DOUBLE, identity_error DOUBLE"
        return vectors.sparkSession.createDataFrame([], empty)
    error = identity_error(project(fit.withColumn("vec_id", F.lit(None).cast("long")), w), len(w.values))
    shares = F.array(*[F.lit(float(v / w.trace)) for v in w.values])
    each = project(rows, w).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(w.n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
