"""Whitening of embeddings: new coordinates that are uncorrelated and have variance one.

The spectrum of the covariance is found incrementally:

1. Each partition keeps the eigenvalues and eigenvectors of the scatter of the
   vectors it has seen. A block of vectors is centred and reduced to as many rows as
   there are dimensions, with the same scatter (QR decomposition). Every row, and the
   distance between old and new mean, is then added as a rank-one update: the new
   eigenvalues are the roots of the secular equation, once directions that the update
   does not touch, or that share an eigenvalue, are deflated.
2. Spectra are combined in the same way, a few at a time on the executors, by adding
   the scaled eigenvectors of one to the other as successive rank-one updates.
3. A last pass projects all centred vectors on the eigenvectors found and solves the
   projected problem (Rayleigh-Ritz), which removes the rounding errors of the updates.

What a task holds, and what reaches the driver, depends on the number of dimensions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from access_audit.llm.storage import store

BLOCK = 4096
MERGE = 16
_EPS = np.finfo(float).eps


def _secular_roots(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """``d[i] - root[j]`` for the eigenvalues of diag(d) + z z', with ascending distinct ``d`` and squares ``z2`` above 0.

    Each root lies between two neighbours of ``d`` (the last one beyond them). It is held as a
    distance from the closer one, so that the differences keep all their digits.
    """
    gaps = np.append(np.diff(d), z2.sum())
    distance = d[:, None] - d[None, :]
    middle = 1 + (z2[:, None] / (distance - gaps / 2)).sum(axis=0)
    # Where the function is negative half way, the root lies in the upper half of its interval.
    upper = (middle < 0) & (np.arange(len(d)) < len(d) - 1)
    distance = np.where(upper, distance - gaps, distance)
    low, high = np.where(upper, -gaps / 2, 0.0), np.where(upper, 0.0, gaps)
    for _ in range(60):
        at = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (z2[:, None] / (distance - at)).sum(axis=0) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
    return distance - (low + high) / 2


@dataclass
class Spectrum:
    """Number, mean and scatter (as eigenvalues and eigenvectors) of the vectors seen so far."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def update(self, v: np.ndarray) -> None:
        """Add ``v v'`` to the scatter."""
        size = float(v @ v)
        if size == 0:
            return
        order = np.argsort(self.values, kind="stable")
        d, q = self.values[order], self.vectors[:, order]
        tolerance = 8 * _EPS * max(d[-1], size)
        # Deflation: within a group of equal eigenvalues any basis will do; one is chosen in which v has one coordinate.
        first = np.flatnonzero(np.concatenate([[True], np.diff(d) > tolerance, [True]]))
        touched = np.zeros(len(d), bool)
        touched[first[1:] - 1] = True
        for k in np.flatnonzero(np.diff(first) > 1):
            begin, end = first[k], first[k + 1]
            d[begin:end] = d[begin:end].mean()
            own = q[:, begin:end].T @ v
            own[-1] += np.copysign(np.linalg.norm(own), own[-1])
            length = own @ own
            if length > 0:
                q[:, begin:end] -= np.outer(q[:, begin:end] @ own, own * (2 / length))
        z = q.T @ v
        active = np.flatnonzero(touched & (np.abs(z) * np.sqrt(size) > tolerance))
        if len(active):
            own = d[active]
            differences = _secular_roots(own, z[active] ** 2)
            # The coordinates for which these roots are exact keep the new eigenvectors orthogonal.
            gaps = own[:, None] - own[None, :] + np.eye(len(own))
            ratios = differences / gaps
            np.fill_diagonal(ratios, -np.diagonal(differences))
            exact = np.copysign(np.sqrt(np.abs(np.prod(ratios, axis=1))), z[active])
            turned = exact[:, None] / differences
            turned /= np.linalg.norm(turned, axis=0)
            q[:, active] = q[:, active] @ turned
            d[active] = own - np.diagonal(differences)
        self.values, self.vectors = d, q

    def add(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors with this mean, and with the scatter ``rows' rows`` around it."""
        if not n:
            return
        for row in rows:
            self.update(row)
        self.update((mean - self.mean) * np.sqrt(self.n * n / (self.n + n)))
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def add_vectors(self, x: np.ndarray) -> None:
        mean = x.mean(axis=0)
        self.add(len(x), mean, np.linalg.qr(x - mean, mode="r"))

    def merge(self, other: Spectrum) -> None:
        self.add(other.n, other.mean, np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T)

    def to_bytes(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()]).astype(float).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Spectrum:
        numbers = np.frombuffer(data)
        k = round(len(numbers) ** 0.5) - 1  # 1 + 2 k + k * k numbers
        return cls(int(numbers[0]), numbers[1 : k + 1].copy(), numbers[k + 1 : 2 * k + 1].copy(), numbers[2 * k + 1 :].reshape(k, k).copy())


@dataclass
class Whitening:
    """What :func:`whiten` needs: one row of ``components`` for each kept direction, by falling variance."""

    n: int
    sums: np.ndarray  # exact where the vectors hold whole numbers
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of the rows of ``x``; 0 on directions in which the fitted vectors do not vary."""
        scale = np.zeros(len(self.variances))
        varies = self.variances > 1e-12 * max(self.total_variance, 1e-300)
        scale[varies] = self.variances[varies] ** -0.5
        return (x - self.sums / self.n) @ self.components.T * scale


def matrices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with their vectors as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part, part.column(column).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _spectra(column: str) -> Callable:
    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for _, x in matrices(batches, column):
            spectrum = spectrum or Spectrum.empty(x.shape[1])
            spectrum.add_vectors(x.astype(float))
        if spectrum:
            yield pa.RecordBatch.from_arrays([pa.array([spectrum.to_bytes()], pa.binary())], names=["spectrum"])

    return fit


def _merge_spectra(table: pa.Table) -> pa.Table:
    first, *others = map(Spectrum.from_bytes, table.column("spectrum").to_pylist())
    for other in others:
        first.merge(other)
    return pa.table({"spectrum": pa.array([first.to_bytes()], pa.binary())})


def sum_arrays(df: DataFrame, compute: Callable[[np.ndarray], np.ndarray], column: str, whole: bool = False) -> np.ndarray:
    """Sum over all blocks of vectors of the equally long arrays (of longs if ``whole``) that ``compute`` returns for them."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, x in matrices(batches, column):
            own = compute(x).astype(np.int64 if whole else float)
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    rows = df.mapInArrow(partial, f"place bigint, value {'bigint' if whole else 'double'}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([row.value for row in sorted(rows)])


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` without rows whose ``column`` is null or empty, or holds a null, a non-finite number or one of 1e12 or more.

    If lengths differ, only vectors of the most frequent length (the greatest of several) stay.
    """
    # NaN counts as greater than any number.
    usable = vectors.where(F.size(column) > 0).where(F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < F.lit(1e12))))
    length = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return usable.where(F.size(column) == (length.length if length else 0))


def fit_whitening(vectors: DataFrame, column: str, components: int | None = None) -> Whitening | None:
    """Learn from all rows of ``vectors``, whose ``column`` holds arrays of one length without nulls; None if there are no rows.

    Repeated rows count as often as they occur. ``components`` is the number of directions
    to keep, all by default.
    """
    chosen = vectors.select(column)
    found = chosen.mapInArrow(_spectra(column), "spectrum binary").withColumn("place", F.monotonically_increasing_id())
    spectra = store(found.withColumn("place", F.xxhash64("place")), "spectra")
    n = spectra.count()
    if not n:
        return None
    while n > 1:
        n = -(-n // MERGE)
        merged = spectra.groupBy(F.pmod("place", F.lit(n)).alias("part")).applyInArrow(_merge_spectra, "spectrum binary")
        spectra = store(merged.withColumn("place", F.xxhash64(F.monotonically_increasing_id())), "spectra")
        n = spectra.count() if n > 1 else 1
    spectrum = Spectrum.from_bytes(spectra.first().spectrum)

    exact = dict(chosen.dtypes)[column] == "array<bigint>"
    sums = sum_arrays(chosen, lambda x: x.sum(axis=0), column, whole=exact)
    mean, basis = sums / spectrum.n, spectrum.vectors

    def projected(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ basis
        return (y.T @ y).ravel()

    scatter = sum_arrays(chosen, projected, column).reshape(len(mean), -1) / spectrum.n
    values, turned = np.linalg.eigh((scatter + scatter.T) / 2)
    kept = slice(None, None, -1) if components is None else slice(None, -components - 1, -1)
    return Whitening(spectrum.n, sums, (basis @ turned).T[kept], np.maximum(values[kept], 0), float(np.trace(scatter)))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity, over directions that vary."""
    k = len(model.variances)

    def products(x: np.ndarray) -> np.ndarray:
        y = model.apply(x)
        return (y.T @ y).ravel()

    covariance = sum_arrays(vectors.select(column), products, column).reshape(k, k) / model.n
    varies = np.diagonal(covariance) > 0.5
    return float(np.abs(covariance - np.eye(k))[np.ix_(varies, varies)].max(initial=0.0))


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """``vectors`` with a column ``whitened`` (array<double>) of coordinates by falling variance; it replaces one of that name."""
    types = {field.name: field.dataType for field in vectors.schema}
    kept = [name for name in vectors.columns if name != "whitened"]
    schema = T.StructType([*(T.StructField(name, types[name]) for name in kept), T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in matrices(batches, column):
            y = model.apply(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), pa.array(y.ravel()))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*kept, "whitened"])

    return vectors.select(*kept).mapInArrow(apply, schema)
