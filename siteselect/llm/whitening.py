"""Whitened embeddings: principal components with unit variance.

Each task goes over its vectors once and keeps an eigendecomposition up to date. A new vector, centred
on the mean so far, changes the scatter matrix by a term of rank one; the new eigenvalues are the roots
of a secular equation, one between each two old ones. Directions that the vector doesn't touch, and
all but one of several equal eigenvalues, are left as they are (deflation). Spectra of tasks are
combined in the same way, one eigenpair of the other spectrum after another.

Thousands of updates leave small errors. So a last pass centres all vectors on the exact mean, sums
their scatter in the basis found, and solves that nearly diagonal matrix (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteselect.session import stored

EPS = np.finfo(float).eps
# Spectra that one task combines.
FAN_IN = 16
# Vectors centred and multiplied at once.
BLOCK = 4096
SPECTRUM = "n long, sums array<double>, mean array<double>, values array<double>, basis array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x)) = 0`` for rising poles and positive weights.

    Root ``i`` is returned as the number of the pole next to it and its distance from there, which is
    exact even where a root nearly meets a pole.
    """
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    gap = ends - poles
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(1)
    low = np.arange(len(poles))
    upper = (middle < 0) & (low < len(poles) - 1)
    near = low + upper
    shifted = poles - poles[near][:, None]
    left, right = np.where(upper, -gap, 0.0), np.where(upper, 0.0, gap)  # the two ends, seen from the near pole
    floor, ceiling = np.where(upper, -gap / 2, 0.0), np.where(upper | (low == len(poles) - 1), right, gap / 2)
    x = (floor + ceiling) / 2
    below = low <= low[:, None]
    for _ in range(60):
        away = shifted - x[:, None]
        terms = weights / away
        value, slopes = 1 + terms.sum(1), terms / away
        slope = slopes.sum(1)
        if (np.abs(value) <= 100 * EPS * (1 + np.abs(terms).sum(1) + np.abs(x) * slope)).all():  # hardly more than rounding is left
            break
        floor, ceiling = np.where(value < 0, x, floor), np.where(value < 0, ceiling, x)
        # Both sums are replaced by one term each, with the poles at the two ends.
        a, b = left - x, right - x
        psi = (slopes * below).sum(1)
        phi = slope - psi
        p, q = (a + b) * value - a * b * slope, a * b * value
        c = value - a * psi - b * phi
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        new = x + step
        inside = (new >= floor) & (new <= ceiling) & (new != left) & (new != right)
        x = np.where(inside, new, (floor + ceiling) / 2)
    return near, x


def rank_one_update(values: np.ndarray, basis: np.ndarray, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``vector vectorᵀ`` to the matrix."""
    z = basis.T @ vector
    length = float(z @ z)
    if not length:
        return values, basis
    scale = max(values[-1], length)
    close = np.flatnonzero(np.diff(values) <= 8 * EPS * scale)
    if len(close):
        basis = basis.copy()
        for i in close:  # turn equal directions so that only the last one meets the vector
            both = np.hypot(z[i], z[i + 1])
            if both:
                c, s = z[i + 1] / both, z[i] / both
                basis[:, i], basis[:, i + 1] = c * basis[:, i] - s * basis[:, i + 1], s * basis[:, i] + c * basis[:, i + 1]
                z[i], z[i + 1] = 0.0, both
    met = np.flatnonzero(np.abs(z) * np.sqrt(length) > 8 * EPS * scale)
    if not len(met):
        return values, basis
    poles = values[met]
    near, x = secular_roots(poles, z[met] ** 2)
    # away[i, j] is pole j less root i.
    away = (poles - poles[near][:, None]) - x[:, None]
    # Weights for which these roots are exact keep the eigenvectors orthogonal.
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1.0)
    ratio = -away / between.T
    exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.sign(z[met])
    turned = exact / away
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    new, vectors = values.copy(), basis.copy()
    new[met], vectors[:, met] = poles[near] + x, basis[:, met] @ turned.T
    order = np.argsort(new, kind="stable")
    return new[order], vectors[:, order]


@dataclass
class Spectrum:
    """Count, sums, mean, and the eigendecomposition of the scatter around the mean."""

    n: int
    sums: np.ndarray
    mean: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector."""
        off = vector - self.mean
        self.values, self.basis = rank_one_update(self.values, self.basis, off * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + off / self.n
        self.sums = self.sums + vector

    def merge(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of vectors."""
        if len(self.mean) != len(other.mean):
            raise ValueError(f"vectors have different lengths: {sorted({len(self.mean), len(other.mean)})}")
        n, off = self.n + other.n, other.mean - self.mean
        values, basis = rank_one_update(self.values, self.basis, off * np.sqrt(self.n * other.n / n))
        for value, direction in zip(other.values, other.basis.T, strict=True):
            if value > 0:
                values, basis = rank_one_update(values, basis, direction * np.sqrt(value))
        return Spectrum(n, self.sums + other.sums, self.mean + off * (other.n / n), values, basis)

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"n": pa.array([self.n], pa.int64())} | {
            c: pa.array([getattr(self, c).ravel()], pa.list_(pa.float64())) for c in ("sums", "mean", "values", "basis")})


def _spectra(batch: pa.RecordBatch) -> Iterator[Spectrum]:
    for r in batch.to_pylist():
        size = len(r["mean"])
        yield Spectrum(r["n"], *(np.array(r[c]) for c in ("sums", "mean", "values")), np.array(r["basis"]).reshape(size, size))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    sizes = np.unique(column.value_lengths().to_numpy(zero_copy_only=False))
    if len(sizes) > 1:
        raise ValueError(f"vectors have different lengths: {sizes.tolist()}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector isn't null or empty and holds only finite numbers; ``column`` as doubles."""
    x = F.col(column).cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.withColumn(column, x).where((F.size(column) > 0) & finite)


def spectrum(vectors: DataFrame) -> Spectrum | None:
    """The eigendecomposition of the scatter of column ``x``; None without rows."""
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for row in _matrix(batch["x"]) if len(batch) else ():
                found = found or Spectrum.empty(len(row))
                found.add(row)
        if found:
            yield found.batch()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [s for batch in batches for s in _spectra(batch)]
        if held:
            yield reduce(Spectrum.merge, held).batch()

    spectra = stored(vectors.select("x").mapInArrow(update, SPECTRUM), "spectra")
    while (n := spectra.count()) > 1:
        spectra = stored(spectra.repartition(-(-n // FAN_IN)).mapInArrow(combine, SPECTRUM), "spectra")
    return next((s for batch in spectra.toArrow().to_batches() for s in _spectra(batch)), None)


@dataclass(frozen=True)
class Whitening:
    """The mean, the variances in falling order, and their directions as columns; ``total`` is the variance in all."""

    n: int
    mean: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def whitened(self, column: str, components: int) -> Column:
        """The first ``components`` coordinates of a vector, each over its standard deviation."""
        mean, turn = self.mean, self.directions[:, :components] / np.sqrt(self.variances[:components])

        @F.arrow_udf("array<double>")
        def of(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in vectors:
                yield pa.array(list((_matrix(batch) - mean) @ turn) if len(batch) else [], pa.list_(pa.float64()))

        return of(F.col(column))


def learn_whitening(vectors: DataFrame, column: str) -> Whitening | None:
    """Fit to all usable vectors; None if there are none.

    Directions without variance are left out. All vectors must have one length, of which the square
    fits in memory.
    """
    rows = usable(vectors, column).select(F.col(column).alias("x"))
    found = spectrum(rows)
    if found is None:
        return None
    mean, size = found.sums / found.n, len(found.mean)
    basis = np.linalg.qr(found.basis)[0]

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                turned = (_matrix(batch["x"].slice(at, BLOCK)) - mean) @ basis
                total += turned.T @ turned
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(size * size), pa.int32()), "v": pa.array(total.ravel())})

    summed = rows.mapInArrow(scatter, "at int, v double").groupBy("at").agg(F.sum("v").alias("v")).toArrow().sort_by("at")
    ritz = summed["v"].to_numpy().reshape(size, size) / found.n
    values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
    kept = np.flatnonzero(values > size * EPS * values[-1])[::-1]
    return Whitening(found.n, mean, values[kept], (basis @ turn)[:, kept], float(np.trace(ritz)))


def whiten(vectors: DataFrame, column: str, *, components: int = 8) -> DataFrame:
    """The usable rows with ``whitened`` (an array), and what they have in common.

    Also adds ``explained`` (each component's share of the variance) and ``identity_error``: how far the
    covariance of ``whitened``, measured over all rows, is from the identity. Where vectors vary in fewer
    directions there are fewer components; repeated rows count each time.
    """
    model = learn_whitening(vectors, column)
    kept = usable(vectors, column)
    found = 0 if model is None else min(components, len(model.variances))
    if not found:
        none = F.array().cast("array<double>")
        return kept.select("*", none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))
    rows = stored(kept.withColumn("whitened", model.whitened(column, found)), "whitened")
    pairs = [(i, j) for i in range(found) for j in range(i + 1)]
    measured = rows.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(v - (i == j)) for v, (i, j) in zip(measured, pairs, strict=True))
    shares = F.array(*[F.lit(float(v)) for v in model.variances[:found] / model.total])
    return rows.select("*", shares.alias("explained"), F.lit(float(error)).alias("identity_error"))
