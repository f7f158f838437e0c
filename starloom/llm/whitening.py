"""Whitening of vectors with an eigendecomposition kept up to date row by row.

Each task keeps the eigenvalues and eigenvectors of the scatter of the rows it has
seen. A new row, centred on the mean so far, changes the scatter by a matrix of rank
one, whose effect on the eigenvalues is the solution of a secular equation. The
tasks' spectra are merged in a tree, one eigenvector at a time. A last pass over all
rows measures the scatter in the found directions exactly and turns them into its
eigenvectors (Rayleigh-Ritz), so rounding of the updates does not stay in the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sinks.files import new_run_folder

#: Spectra merged by one call.
FAN_IN = 8
EPSILON = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``, as (pole nearby, distance from it).

    ``poles`` rise and ``weights`` are positive, so one root follows each pole.
    """
    size = len(poles)
    own = np.arange(size)
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + ends) / 2
    after = 1 + (weights / (poles - middle[:, None])).sum(1) < 0  # the root is nearer to the next pole
    after[-1] = False
    near = own + after
    apart = poles - poles[near][:, None]
    gap = ends - poles
    low, high = np.where(after, -gap / 2, 0.0), np.where(after, 0.0, gap / 2)
    high[-1] = gap[-1]
    before = np.tri(size, dtype=bool)
    this, following = apart[own, own], ends - poles[near]
    x = (low + high) / 2
    for _ in range(60):
        away = apart - x[:, None]
        terms = weights / away
        value, rounding = 1 + terms.sum(1), 4 * EPSILON * (1 + np.abs(terms).sum(1))
        if (np.abs(value) <= rounding).all():
            break
        terms /= away
        slope_before, slope = np.where(before, terms, 0).sum(1), terms.sum(1)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # A curve with the two neighbouring poles and the same value and slope here.
        a, b = this - x, following - x
        c = value - a * slope_before - b * (slope - slope_before)
        linear, constant = (a + b) * value - a * b * slope, a * b * value
        root = np.sqrt(np.maximum(linear**2 - 4 * constant * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = x + np.where(linear <= 0, (linear - root) / (2 * c), 2 * constant / (linear + root))
        x = np.where(np.abs(value) <= rounding, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return near, x


def with_rank_one(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after adding ``outer(change, change)``."""
    z = change @ vectors
    length = np.sqrt(z @ z)
    close = 8 * EPSILON * max(abs(values[-1]), length**2)
    # Deflation: of equal eigenvalues, one eigenvector can be turned towards the change ...
    same = np.flatnonzero(np.diff(values) <= close)
    if len(same):
        vectors = vectors.copy()
        for group in np.split(same, np.flatnonzero(np.diff(same) > 1) + 1):
            group = slice(group[0], group[-1] + 2)
            mirror = z[group].copy()
            towards = -np.copysign(np.sqrt(mirror @ mirror), mirror[-1])
            mirror[-1] -= towards
            if square := mirror @ mirror:
                vectors[:, group] -= np.outer(vectors[:, group] @ mirror, mirror * (2 / square))
                z[group] = 0
                z[group.stop - 1] = towards
    # ... and eigenvectors at right angles to the change stay as they are.
    moved = np.flatnonzero(np.abs(z) * length > close)
    if not len(moved):
        return values, vectors
    poles, size = values[moved], len(moved)
    near, x = secular_roots(poles, z[moved] ** 2)
    away = (poles[near] - poles[:, None]) + x  # root of each column less pole of each row
    # The change for which these roots are exact keeps the eigenvectors at right angles.
    others = np.ones((size, size))
    others[:, :-1] = np.where(np.tri(size, size - 1, -1, dtype=bool), poles[:-1], poles[1:]) - poles[:, None]
    exact = np.copysign(np.sqrt(np.abs(np.prod(away / others, axis=1))), z[moved])
    turn = exact[:, None] / away
    turn /= np.sqrt((turn**2).sum(0))
    values, vectors = values.copy(), vectors.copy()
    values[moved], vectors[:, moved] = poles[near] + x, vectors[:, moved] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and exact sum of rows of whole numbers, and the eigendecomposition of their scatter."""

    size: int
    count: int = 0
    total: np.ndarray = field(default=None)
    values: np.ndarray = field(default=None)
    vectors: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.total is None:
            self.total, self.values = np.zeros(self.size, np.int64), np.zeros(self.size)
            self.vectors = np.eye(self.size)

    def add(self, row: np.ndarray) -> None:
        if self.count:
            change = (self.count * row - self.total) / np.sqrt(self.count * (self.count + 1.0))
            self.values, self.vectors = with_rank_one(self.values, self.vectors, change)
        self.count += 1
        self.total = self.total + row

    def merge(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = with_rank_one(self.values, self.vectors, np.sqrt(value) * vector)
        if self.count and other.count:
            # Python's whole numbers: the products may exceed 64 bits.
            apart = other.total.astype(object) * self.count - self.total.astype(object) * other.count
            weight = float(self.count * other.count * (self.count + other.count)) ** 0.5
            self.values, self.vectors = with_rank_one(self.values, self.vectors, apart.astype(float) / weight)
        self.count, self.total = self.count + other.count, self.total + other.total


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A column of lists of one length as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _row(part: int, **lists: object) -> pa.RecordBatch:
    """One row: a number and, per column, a whole number or a list."""
    return pa.RecordBatch.from_pydict(
        {"part": pa.array([part], pa.int32())} | {name: pa.array([value]) for name, value in lists.items()})


def _merged(parts: DataFrame, merge: Callable[[pa.Table], pa.RecordBatch], number: int) -> DataFrame:
    """The ``number`` rows of ``parts`` merged ``FAN_IN`` at a time until one is left."""
    def merged(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([merge(table)]).set_column(0, "part", pa.array([key[0].as_py()], pa.int32()))

    while number > 1:
        number = -(-number // FAN_IN)
        parts = parts.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy("part").applyInArrow(
            merged, parts.schema)
    return parts


@dataclass
class Whitening:
    """Directions of greatest variance of ``count`` rows, scaled so that each has variance 1."""

    count: int
    total: np.ndarray
    directions: np.ndarray
    #: Share of the total variance, per direction.
    explained: list[float]
    #: Largest entry by which the covariance of the whitened rows differs from the identity.
    identity_error: float

    def apply(self, rows: DataFrame, key: str, vector: str) -> DataFrame:
        """(key, deviation, whitened) of each row.

        ``whitened`` holds the row's place along each direction. ``deviation`` is its exact
        squared distance from the mean, times the square of the number of rows fitted; NULL
        if that exceeds 64 bits.
        """
        fitted, kind = self, rows.schema[key].dataType.simpleString()

        def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                apart = fitted.count * _matrix(batch.column(1), len(fitted.total)) - fitted.total
                places = apart / fitted.count @ fitted.directions
                if not apart.size or float(np.abs(apart).max()) ** 2 * apart.shape[1] < 2.0**62:
                    deviation = pa.array((apart**2).sum(1), pa.int64())
                else:
                    exact = (apart.astype(object) ** 2).sum(1)
                    deviation = pa.array([n if n < 2**63 else None for n in exact], pa.int64())
                offsets = pa.array(np.arange(len(places) + 1) * places.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), deviation, pa.ListArray.from_arrays(offsets, pa.array(places.ravel()))],
                    names=[key, "deviation", "whitened"])

        return rows.select(key, vector).mapInArrow(
            whitened, f"`{key}` {kind}, deviation bigint, whitened array<double>")


def _scatter(vectors: DataFrame, parts: int, count: int, total: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of all rows along ``directions``, centred on their exact mean."""
    size, width = directions.shape

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((width, width))
        for batch in batches:
            places = (count * _matrix(batch.column(0), size) - total) / count @ directions
            scatter += places.T @ places
        yield _row(0, scatter=scatter.ravel())

    def added(table: pa.Table) -> pa.RecordBatch:
        return _row(0, scatter=_matrix(table.column("scatter"), width * width).sum(0))

    rows = vectors.mapInArrow(measured, "part int, scatter array<double>").withColumn("part", F.spark_partition_id())
    return np.array(_merged(rows, added, parts).first().scatter).reshape(width, width) / count


def fit_whitening(rows: DataFrame, vector: str, components: int = 32) -> Whitening | None:
    """The up to ``components`` directions of greatest variance of all ``rows``; None without rows.

    ``vector`` is an array of whole numbers without NULLs, of one length in all rows: sums
    of whole numbers are exact in any order. Put fractions on a grid first. Directions
    without variance are left out, so there may be fewer than ``components``.
    """
    vectors = rows.select(F.col(vector).alias("vector"))
    first = vectors.first()
    if first is None:
        return None
    size = len(first.vector)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(size)
        for batch in batches:
            for row in _matrix(batch.column(0), size):
                spectrum.add(row)
        yield row_of(spectrum)

    def row_of(spectrum: Spectrum) -> pa.RecordBatch:
        return _row(0, count=spectrum.count, total=spectrum.total, values=spectrum.values,
                    vectors=spectrum.vectors.ravel())

    def merged(table: pa.Table) -> pa.RecordBatch:
        left = None
        for n in range(len(table)):
            total, values, vectors = (np.array(table.column(name)[n].values) for name in ("total", "values", "vectors"))
            spectrum = Spectrum(size, table.column("count")[n].as_py(), total, values, vectors.reshape(size, size))
            if left is None:
                left = spectrum
            else:
                left.merge(spectrum)
        return row_of(left)

    spectra = vectors.mapInArrow(
        seen, "part int, count bigint, total array<bigint>, values array<double>, vectors array<double>")
    # Stored, the row-by-row work of a task is not repeated when an executor is lost later.
    folder = new_run_folder(rows.sparkSession, "spectra")
    spectra.withColumn("part", F.spark_partition_id()).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    parts = stored.agg(F.max("part")).first()[0] + 1
    whole = _merged(stored, merged, parts).first()
    count, total = whole["count"], np.array(whole["total"])

    basis = np.linalg.qr(np.array(whole["vectors"]).reshape(size, size))[0]
    values, turn = np.linalg.eigh(_scatter(vectors, parts, count, total, basis))
    values, directions = values[::-1], (basis @ turn)[:, ::-1]
    variance = values.sum()
    held = np.flatnonzero(values[:components] > max(variance, 0) * size * EPSILON)
    directions = directions[:, held] / np.sqrt(values[held])
    error = 0.0
    if len(held):
        error = float(np.abs(_scatter(vectors, parts, count, total, directions) - np.eye(len(held))).max())
    return Whitening(count, total, directions, (values[held] / variance).tolist(), error)
