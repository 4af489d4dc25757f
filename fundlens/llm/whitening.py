"""Whiten embeddings: project them on their principal components, each scaled to variance one.

The leading eigenvectors of the covariance come from the Jacobi-Davidson
method.  The covariance itself is never formed: Spark multiplies it with a few
vectors at a time, as one pass over the centred rows.  Each round solves the
projected correction equations of all components still open side by side, by
some steps of MINRES, adds the corrections to the search space, and takes the
best approximations from it (Rayleigh-Ritz).  Components whose residuals reach
double precision are locked, from the largest eigenvalue down.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import materialize

#: Components become whole numbers floor(SCALE * c) + OFFSET; a larger one than LARGEST counts as infinite.
SCALE, OFFSET, LARGEST = 1024.0, 100_000, 2.0**52
COMPONENTS = 8
#: Further vectors searched beside the wanted ones, steps of MINRES in a round, and size of the search space at most.
GUARD, INNER_STEPS, SPACE = 4, 5, 120
EPS = float(np.finfo(float).eps)

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """What whitens a vector: its mean, as sums over n rows, the components (columns) and their eigenvalues."""

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    @property
    def mean(self) -> tuple[np.ndarray, np.ndarray]:
        """Whole part of the mean and the rest of the sums, so that large offsets cost no precision."""
        return np.array([s // self.n for s in self.sums], np.int64), np.array([s % self.n for s in self.sums], np.int64)

    def centre(self, whole: np.ndarray) -> np.ndarray:
        floor, rest = self.mean
        return (whole - floor).astype(float) - rest / self.n

    def scale(self) -> np.ndarray:
        return self.components / np.sqrt(self.eigenvalues)


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Vectors (id, x) as whole numbers, without those that are null or hold null or non-finite entries."""
    values = F.col(vector_column).cast("array<double>")
    sound = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) * SCALE < LARGEST))
    whole = F.transform(values, lambda v: F.floor(v * SCALE).cast("long") + OFFSET)
    return vectors.where(values.isNotNull() & (F.size(values) > 0) & sound).select(F.col(id_column).alias("id"), whole.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _summed(data: DataFrame, of: Callable[[np.ndarray], np.ndarray], columns: int, kind: str = "double") -> list[list]:
    """Sum over all rows of ``of(rows)``, a matrix of ``columns`` columns, added up on Spark."""
    names = [f"c{k}" for k in range(columns)]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = of(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            arrays = [pa.array([Decimal(v) for v in c.tolist()], pa.decimal128(38, 0)) if kind != "double" else pa.array(c) for c in total.T]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *arrays], names=["i", *names])

    parts = data.select("x").mapInArrow(partial, "i int, " + ", ".join(f"{c} {kind}" for c in names))
    rows = parts.groupBy("i").agg(*[F.sum(c).alias(c) for c in names]).collect()  # one row for each dimension
    return [list(row)[1:] for row in sorted(rows)]


def _exact_sums(x: np.ndarray) -> np.ndarray:
    safe = np.abs(x).max() < 2**62 // len(x)
    return (x if safe else x.astype(object)).sum(axis=0).astype(object)[:, None]


def _added(space: np.ndarray, new: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to ``space``."""
    found = space
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - found @ (found.T @ column)
        rest = np.linalg.norm(column)
        if rest > 1e-10 * size:
            column = column / rest
            column -= found @ (found.T @ column)
            found = np.column_stack((found, column / np.linalg.norm(column)))
    return found[:, space.shape[1] :]


def _minres(product: Product, b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column of ``b``, from shared products."""
    safe = lambda norm: np.where(norm > 0, norm, 1.0)
    beta = np.linalg.norm(b, axis=0)
    v, v_before, eta = b / safe(beta), np.zeros_like(b), beta.copy()
    w, w_before, x = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    cos = cos_before = np.ones(b.shape[1])
    sin = sin_before = beta = np.zeros(b.shape[1])
    for _ in range(steps):
        p = product(v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * v_before
        following = np.linalg.norm(p, axis=0)
        delta = cos * alpha - cos_before * sin * beta
        first, second, third = np.hypot(delta, following), sin * alpha + cos_before * cos * beta, sin_before * beta
        w, w_before = (v - third * w_before - second * w) / safe(first), w
        cos_before, sin_before = cos, sin
        cos, sin = delta / safe(first), following / safe(first)
        x = x + cos * eta * w
        eta = -sin * eta
        v, v_before, beta = p / safe(following), v, following
    return x


def leading_eigenpairs(product: Product, width: int, wanted: int, trace: float, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix known by its products, and their vectors as columns."""
    wanted = min(wanted, width)
    small = 8 * EPS * trace
    locked, values = np.zeros((width, 0)), []
    new = _added(locked, np.random.default_rng(8).normal(size=(width, min(width, wanted + GUARD))))
    space, images = np.zeros((width, 0)), np.zeros((width, 0))
    for _ in range(rounds):
        space, images = np.column_stack((space, new)), np.column_stack((images, product(new)))
        inner = space.T @ images
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, images = space @ turn, images @ turn
        # A search space that fills all dimensions gives all there is.
        complete = locked.shape[1] + space.shape[1] == width
        residuals = images - space * ritz
        residuals -= locked @ (locked.T @ residuals)
        done = 0
        while len(values) < wanted and (complete or np.linalg.norm(residuals[:, done]) <= small):
            locked = np.column_stack((locked, space[:, done]))
            values.append(ritz[done])
            done += 1
        if len(values) == wanted:
            order = np.argsort(-np.array(values), kind="stable")
            return np.array(values)[order], locked[:, order]
        space, images, ritz, residuals = space[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        if space.shape[1] > SPACE:
            space, images = space[:, : SPACE // 3], images[:, : SPACE // 3]
        still = min(wanted - len(values) + GUARD, space.shape[1])
        near, shift = np.column_stack((locked, space[:, :still])), ritz[:still]
        outside = lambda t: t - near @ (near.T @ t)
        corrections = _minres(lambda t: outside(product(t) - shift * t), -outside(residuals[:, :still]), INNER_STEPS)
        new = _added(np.column_stack((locked, space)), outside(corrections))
        if not new.shape[1]:  # nothing left to correct: look in other directions
            new = _added(np.column_stack((locked, space)), np.random.default_rng(len(values)).normal(size=(width, still)))
    raise RuntimeError(f"{len(values)} of {wanted} components converged in {rounds} rounds")


def fit_whitening(whole: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``whole_vectors``; None without rows.  Directions without variance are no components."""
    sums = [int(row[0]) for row in _summed(whole, _exact_sums, 1, "decimal(38,0)")]
    if not sums:
        return None
    fit = Whitening(whole.count(), sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    fit.trace = sum(row[0] for row in _summed(whole, lambda x: (fit.centre(x) ** 2).sum(axis=0)[:, None], 1)) / fit.n
    if fit.trace > 0:
        rows = lambda q: lambda x: (c := fit.centre(x)).T @ (c @ q)
        product = lambda q: np.array(_summed(whole, rows(q), q.shape[1])) / fit.n
        values, vectors = leading_eigenpairs(product, len(sums), components, fit.trace)
        real = values > 64 * EPS * fit.trace
        sign = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])])
        fit.eigenvalues, fit.components = values[real], (vectors * sign)[:, real]
    return fit


def identity_error(whole: DataFrame, fit: Whitening) -> float:
    """Largest entry, in size, of the whitened rows' covariance minus the identity."""
    k = fit.components.shape[1]
    scale = fit.scale()

    def moments(x: np.ndarray) -> np.ndarray:
        w = fit.centre(x) @ scale
        return np.vstack((w.T @ w, w.sum(axis=0)))

    found = np.array(_summed(whole, moments, k)) / fit.n
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())


def whiten(whole: DataFrame, fit: Whitening) -> DataFrame:
    """Each row's ``whitened`` components and its ``deviation``.

    The deviation is the exact sum over the dimensions of (n * x - sum of x)
    squared, a decimal of up to 38 digits.
    """
    floor, rest = fit.mean
    scale = fit.scale()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            apart = x - floor
            fits = (float(np.abs(apart).max()) + 1) ** 2 * float(fit.n) ** 2 * len(floor) < 2**62
            far = (apart * fit.n - rest) if fits else (apart.astype(object) * fit.n - rest.astype(object))
            squares = (far * far).sum(axis=1)
            deviation = pa.array(squares).cast(pa.decimal128(38, 0)) if fits else pa.array([Decimal(s) for s in squares], pa.decimal128(38, 0))
            whitened = fit.centre(x) @ scale
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * scale.shape[1], whitened.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, deviation], names=["id", "whitened", "deviation"])

    return whole.mapInArrow(apply, f"id {whole.schema['id'].dataType.simpleString()}, whitened array<double>, deviation decimal(38,0)")


def whitened_components(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Whitened embeddings, one row for each vector and component, with what tells how good the fit is.

    Returns the id, ``component`` (from 1, by falling eigenvalue), ``n`` (rows
    of the fit), ``deviation`` (see ``whiten``), ``whitened``, ``explained``
    (the eigenvalue's share of all variance) and ``identity_error``.  Vectors
    that are null, empty or hold a null, NaN or infinite entry take no part;
    all others must have one width, or the job stops with an error.  Repeated
    rows count and return as often as they occur.  There are fewer components
    if the vectors vary in fewer directions; an empty table, or vectors that
    are all equal, give no rows.  Further columns play no part.
    """
    whole = materialize(whole_vectors(vectors, id_column, vector_column))
    fit = fit_whitening(whole, components)
    if fit is None or not len(fit.eigenvalues):
        schema = f"{whole.schema['id'].dataType.simpleString()}"
        empty = f"{id_column} {schema}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], empty)
    explained = F.array(*[F.lit(float(v / fit.trace)) for v in fit.eigenvalues])
    rows = whiten(whole, fit).select("id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return rows.select(
        F.col("id").alias(id_column), (F.col("k") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("k")).alias("explained"), F.lit(identity_error(whole, fit)).alias("identity_error"),
    )
