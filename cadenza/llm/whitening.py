"""Whitening vectors: projecting them on their main directions of variance, each scaled to variance one.

The directions are the leading eigenvectors of the covariance matrix, found without ever building that
matrix. A block of trial directions Q is improved in rounds: tasks multiply their centred vectors as
``X' (X Q)`` and the products are added up. A Chebyshev polynomial of the covariance, evaluated by its
recurrence, damps the part of the spectrum that is not wanted and raises the rest steeply. Then QR makes the
block orthonormal again, and the small matrix ``Q' V Q`` gives the best directions within it
(Rayleigh-Ritz). The rounds end when the residual of every wanted direction certifies it.

Only matrices of dimensions times directions reach the driver, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.workspace import checkpoint_root, run_folder

#: Further directions in the block, which speed up the convergence of the last wanted ones.
GUARD = 8
#: Largest residual of a direction, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
#: How far one polynomial may raise the largest eigenvalue over the unwanted ones before QR is due.
MOST_GAIN = 1e10
MOST_ROUNDS = 500
LANCZOS_STEPS = 10


def usable(vector: str) -> Column:
    """Whether a vector is there and holds neither null nor a value that is not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with these ``sums`` per dimension; column i of ``directions`` has variance ``variances[i]``.

    ``centre`` and ``rest`` add up to the mean; kept apart, they lose no digits where the mean is large.
    """

    n: int
    sums: list
    centre: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> list[float]:
        """The share of the total variance in each direction."""
        return [float(x) / self.total_variance for x in self.variances]

    def transform(self, vectors: DataFrame, vector: str, out: str = "whitened") -> DataFrame:
        """Add ``out`` to every row: its coordinates along the directions, null where the vector is not usable."""
        centre, rest, scaled = self.centre, self.rest, self.directions / np.sqrt(self.variances)

        @F.arrow_udf(T.ArrayType(T.DoubleType()))
        def project(column: pa.Array) -> pa.Array:
            there = column.drop_null()
            flat = ((_matrix(there) - centre - rest) @ scaled).ravel() if len(there) else np.zeros(0)
            sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), scaled.shape[1], 0)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
            return pa.ListArray.from_arrays(offsets, pa.array(flat), mask=column.is_null())

        return vectors.withColumn(out, project(F.when(usable(vector), F.col(vector))))


def _sums(vectors: DataFrame, vector: str) -> tuple[int, list]:
    """The number of vectors and the sum of each dimension; whole numbers are added exactly."""
    each = vectors.select(F.posexplode(vector).alias("dim", "x")).groupBy("dim").agg(F.sum("x").alias("x"), F.count("*").alias("n"))
    rows = each.orderBy("dim").collect()  # a row per dimension
    if len({x.n for x in rows}) > 1:
        raise ValueError("vectors differ in length")
    return (rows[0].n if rows else 0), [x.x for x in rows]


def covariance_times(centred: DataFrame, block: np.ndarray, n: int) -> np.ndarray:
    """The covariance matrix times ``block``, in one pass over the centred vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = np.zeros(block.shape)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(0))
                part += rows.T @ (rows @ block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(part), dtype=np.int32)), *map(pa.array, part.T)], ["dim", *names])

    names = [f"c{i}" for i in range(block.shape[1])]
    parts = centred.mapInArrow(run, "dim int, " + ", ".join(f"{x} double" for x in names))
    rows = parts.groupBy("dim").agg(*(F.sum(x).alias(x) for x in names)).collect()  # a row per dimension
    out = np.zeros(block.shape)
    for row in rows:
        out[row.dim] = row[1:]
    return out / n


def _least_eigenvalue(times, dims: int, random: np.random.Generator) -> float:
    """About the smallest eigenvalue, by a few Lanczos steps; the damped interval begins there."""
    basis, diagonal, beside = [], [], []
    v = random.standard_normal(dims)
    v /= np.linalg.norm(v)
    for _ in range(min(LANCZOS_STEPS, dims)):
        basis.append(v)
        w = times(v[:, None])[:, 0]
        diagonal.append(v @ w)
        for _ in range(2):
            w = w - np.array(basis).T @ (np.array(basis) @ w)
        beside.append(np.linalg.norm(w))
        if beside[-1] <= 1e-12 * max(map(abs, diagonal)):
            break
        v = w / beside[-1]
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def leading_directions(times, dims: int, wanted: int, guard: int = GUARD, tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` eigenvalues, falling, and their eigenvectors; ``times`` multiplies a block by the matrix."""
    random = np.random.default_rng(0)
    size = min(dims, wanted + guard)
    block = np.linalg.qr(random.standard_normal((dims, size)))[0]
    least = _least_eigenvalue(times, dims, random) if size < dims else 0.0
    for _ in range(MOST_ROUNDS):
        product = times(block)
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:wanted]
        if residuals.max() <= tolerance * values[0] or values[0] <= 0:
            return values[:wanted], block[:, :wanted]
        most = max(values[-1], least + 1e-3 * values[0])
        middle, half = (most + least) / 2, (most - least) / 2
        gain = np.arccosh(max((values[0] - middle) / half, 1 + 1e-9))
        before, now = block, (product - middle * block) / half
        for _ in range(int(np.clip(np.log(MOST_GAIN) / gain, 2, 20)) - 1):
            before, now = now, 2 * (times(now) - middle * now) / half - before
        block = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    raise RuntimeError(f"no directions certified after {MOST_ROUNDS} rounds; the largest residual is {residuals.max():.1e}")


def fit_whitening(vectors: DataFrame, vector: str, components: int = 32) -> Whitening:
    """Fit up to ``components`` directions to the column ``vector`` (array of numbers) of all rows.

    Vectors that are null or hold null or non-finite values take no part; other columns do not matter, and
    repeated rows count as often as they stand there. The usable vectors must have one length. Directions
    without variance are left out, so an empty table or equal vectors give none.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    there = vectors.where(usable(vector)).select(F.col(vector).alias("x"))
    n, sums = _sums(there, "x")
    none = np.zeros((len(sums), 0))
    if not n:
        return Whitening(0, sums, np.zeros(0), np.zeros(0), none, np.zeros(0), 0.0, 0.0)
    # Subtracting whole numbers first leaves small values, whose mean is then known to the last digit.
    centre = np.array([round(x / n) for x in sums], float)
    whole = F.array(*map(F.lit, centre.tolist()))
    folder = run_folder(spark, "whitening")
    there.select(F.zip_with("x", whole, lambda a, b: a.cast("double") - b).alias("x")).write.parquet(folder)
    near = spark.read.parquet(folder)
    rest = np.array(_sums(near, "x")[1]) / n
    less = F.array(*map(F.lit, rest.tolist()))
    centred = near.select(F.zip_with("x", less, lambda a, b: a - b).alias("x"))
    centred.write.parquet(f"{folder}-centred")
    centred = spark.read.parquet(f"{folder}-centred")
    squares = F.aggregate("x", F.lit(0.0), lambda s, x: s + x * x)
    total = centred.agg(F.sum(squares)).first()[0] / n
    if not total:
        return Whitening(n, sums, centre, rest, none, np.zeros(0), 0.0, 0.0)
    times = lambda block: covariance_times(centred, block, n)
    values, directions = leading_directions(times, len(sums), min(components, len(sums)))
    varied = values > 1e-12 * values[0]
    values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ times(scaled) - np.eye(len(values))).max()
    return Whitening(n, sums, centre, rest, directions, values, total, float(error))
