"""Whitening of embeddings with components from spectral divide and conquer.

Embedding coordinates are correlated and unevenly scaled, which misleads distances.  Whitened
vectors have uncorrelated coordinates of unit variance along the strongest components.

Spark reduces the vectors to one covariance matrix, whose size is set by their dimensions, not by
their number.  Its eigenvectors are found by polar decompositions: the orthogonal factor of
``covariance - shift * I`` has eigenvalue 1 on components above the shift and -1 on those below,
which gives a projector on either side; both parts are split again until each holds one component.
The decomposition is the dynamically weighted Halley iteration in its inverse-free form (QDWH,
Nakatsukasa and Higham 2013).  The components are broadcast to whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reachlytics.sources.workspace import store

#: Steps per unit of an embedding's coordinates.
SCALE = 256
_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """Components of a fit list of vectors, strongest first.

    ``n`` vectors with per-dimension ``sums``; ``axes`` holds a unit eigenvector of their
    covariance per row, ``variances`` its eigenvalues and ``total_variance`` their sum over all
    dimensions.  ``identity_error`` is the largest departure of the whitened fit list's
    covariance from the identity.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def matrix(self) -> np.ndarray:
        """Turns a centred row vector into whitened coordinates; NaN where a component has no variance."""
        live = self.variances > _EPS * len(self.sums) * self.total_variance
        scale = np.where(live, np.sqrt(np.where(live, self.variances, 1)), np.nan)
        return self.axes.T / scale


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """Coordinates as whole steps, null unless the vector is complete: no null, NaN or infinite entry."""
    values = vector.cast("array<double>")
    complete = F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return F.when(complete, F.transform(values, lambda v: F.floor(v * scale)))


def fit(vectors: DataFrame, components: int = 4, column: str = "x") -> Whitening:
    """Fit on every distinct vector of whole numbers, so that repeated ones count once.

    Null vectors are left out, and so are vectors of other lengths than the most common one (the
    longest of these on a tie).  Without vectors the model has no dimensions and no components.
    """
    listed = store(vectors.select(F.col(column).alias("x")).where("x is not null").distinct(), "whitening")
    length = listed.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if length is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    n, d = length["count"], length["d"]
    listed = listed.where(F.size("x") == d)
    sums = np.array([int(r["v"]) for r in _added(listed, _exact_sum, "decimal(38,0)")], dtype=object)
    mean = np.array([float(s) for s in sums]) / n
    covariance = _scatter(listed, mean, np.eye(d)) / n
    axes = split_spectrum(covariance)
    variances = np.einsum("ij,jk,ik->i", axes, covariance, axes)
    first = np.argsort(-variances, kind="stable")[:components]
    found = Whitening(n, sums, axes[first], np.maximum(variances[first], 0), float(np.trace(covariance)), 0.0)
    live = found.matrix[:, ~np.isnan(found.matrix).any(axis=0)]
    error = np.abs(_scatter(listed, mean, live) / n - np.eye(live.shape[1])).max() if live.shape[1] else 0.0
    return Whitening(n, sums, found.axes, found.variances, found.total_variance, float(error))


def whiten(vectors: DataFrame, model: Whitening, column: str = "x", whitened: str = "whitened", deviation: str = "deviation") -> DataFrame:
    """Add the whitened coordinates and the exact squared distance to the mean, times ``n`` squared.

    Both are null for null vectors and for those of another length; a coordinate is null where
    the component has no variance.  A distance beyond 38 digits raises an error.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((model.mean, model.matrix))

    @F.pandas_udf("array<double>")
    def project(xs):
        mean, matrix = shared.value
        fits = xs.map(lambda x: x is not None and len(x) == len(mean)).astype(bool)
        if not fits.any():
            return xs.map(lambda x: None)
        rows = (np.stack(xs[fits].to_list()).astype(float) - mean) @ matrix
        values = ([None if np.isnan(v) else v for v in row] for row in rows.tolist())
        return fits.map(lambda fit: next(values) if fit else None)

    exact = [int(s) for s in model.sums]
    sums = F.array(*[F.lit(s) for s in exact]).cast("array<decimal(38,0)>")
    x = F.col(column)
    gap = F.zip_with(x, sums, lambda a, s: (a * F.lit(model.n) - s).cast("decimal(19,0)"))
    total = F.aggregate(gap, F.lit(0).cast("decimal(38,0)"), lambda t, g: (t + g * g).cast("decimal(38,0)"))
    return vectors.withColumns({whitened: project(x), deviation: F.when(F.size(x) == len(exact), total)})


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list[Row]:
    """Sum of ``part`` (a matrix) over all vectors, by row and column, gathered task by task."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                found = part(values.reshape(batch.num_rows, -1))
                total = found if total is None else total + found
        if total is not None:
            rows = [list(map(str, row)) if total.dtype == object else row.tolist() for row in total]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows)], ["i", "row"])

    item = "string" if kind.startswith("decimal") else "double"
    parts = vectors.select("x").mapInArrow(gather, f"i int, row array<{item}>")
    cells = parts.select("i", F.posexplode("row").alias("j", "v"))
    return cells.groupBy("i", "j").agg(F.sum(F.col("v").cast(kind)).alias("v")).orderBy("i", "j").collect()


def _exact_sum(x: np.ndarray) -> np.ndarray:
    """Column sums as unbounded integers, from halves whose sums fit 64 bits."""
    return ((x >> 32).sum(axis=0).astype(object) * 2**32 + (x & 0xFFFFFFFF).sum(axis=0).astype(object))[None, :]


def _scatter(vectors: DataFrame, mean: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Sum of the products of all pairs of coordinates, after centring and ``matrix``."""

    def products(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ matrix
        return y.T @ y

    k = matrix.shape[1]
    return np.array([r["v"] for r in _added(vectors, products, "double")]).reshape(k, k)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by the QDWH iteration."""
    size = len(a)
    x = a / np.linalg.norm(a)
    least = _EPS
    while True:
        gap = np.cbrt(4 * (1 - least**2) / least**4)
        root = np.sqrt(1 + gap)
        w = root + np.sqrt(8 - 4 * gap + 8 * (2 - least**2) / (least**2 * root)) / 2
        b = (w - 1) ** 2 / 4
        c = w + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))
        before, x = x, b / c * x + (w - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        least = min(1.0, least * (w + b * least**2) / (1 + c * least**2))
        if least > 1 - 10 * _EPS and np.linalg.norm(x - before) < np.cbrt(_EPS):
            return (x + x.T) / 2


def split_spectrum(a: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix, one per row, in no set order."""
    size = len(a)
    spread = a - np.trace(a) / size * np.eye(size)
    if size < 2 or np.linalg.norm(spread) <= _EPS * size * np.linalg.norm(a):
        return np.eye(size)
    above = _subspace(a)
    return np.vstack([split_spectrum(part.T @ a @ part) @ part.T for part in above])


def _subspace(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces that together span the space.

    The mean eigenvalue lies strictly between the smallest and the largest.  If an eigenvalue
    sits on the shift, the projector is not clean there, and the shift moves on.
    """
    size = len(a)
    level, width = np.trace(a) / size, np.linalg.norm(a - np.trace(a) / size * np.eye(size)) / size
    draw = np.random.default_rng(0)
    best = None
    for step in (0, 0.1, -0.1, 0.3, -0.3, 0.5, -0.5):
        projector = (polar_factor(a - (level + step * width) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        basis = projector @ draw.standard_normal((size, rank))
        for _ in range(2):
            q, _ = np.linalg.qr(basis, mode="complete")
            basis = projector @ q[:, :rank]
        upper, lower = q[:, :rank], q[:, rank:]
        error = np.linalg.norm(lower.T @ a @ upper)
        if best is None or error < best[0]:
            best = error, upper, lower
        if error <= 10 * _EPS * size * np.linalg.norm(a):
            break
    return best[1], best[2]
