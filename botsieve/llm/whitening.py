"""Whiten embeddings: uncorrelated components of equal variance, strongest first.

Vectors are put on a grid of whole numbers and each distinct grid vector counts once. Every
partition keeps the eigenvalues and eigenvectors of its own vectors up to date by rank-one
updates: each solves a secular equation for the new eigenvalues, and what the update does not
touch is deflated. The spectra of partitions are combined by such updates too, a bounded number
in one task. A last pass over all vectors measures their covariance in the basis found and takes
out what is left of it off the diagonal (Rayleigh-Ritz), which makes the result exact to double
precision.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.frames import map_columns
from botsieve.session import materialize
from botsieve.sources.tables import read_table

#: Grid vectors hold floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Vectors that one QR factor sums up before the spectrum is updated, and partial results merged in one task.
BLOCK_ROWS, FAN_IN = 4_096, 32
#: Components with a smaller share of the largest eigenvalue have no variance to speak of.
LEAST_SHARE = 1e-13
STATE = "part long, n long, sums array<long>, numbers array<double>"


class Spectrum:
    """Eigenvalues (rising) and eigenvectors of a sum of outer products."""

    def __init__(self, values: np.ndarray, vectors: np.ndarray):
        self.values, self.vectors = values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(np.zeros(size), np.eye(size))

    def _deflate(self, z: np.ndarray, tolerance: float) -> np.ndarray:
        """Turn eigenvectors of equal eigenvalues so that the update touches only one of them."""
        starts = np.flatnonzero(np.diff(self.values, prepend=-np.inf) > tolerance)
        for start, end in zip(starts, [*starts[1:], len(z)]):
            if end - start > 1 and (length := np.linalg.norm(z[start:end])) > tolerance:
                mirror = z[start:end].copy()
                mirror[0] += np.copysign(length, mirror[0])
                part = self.vectors[:, start:end]
                part -= np.outer(part @ mirror, mirror * (2 / (mirror @ mirror)))
                z[start:end] = 0
                z[start] = self.vectors[:, start] @ self._row
        return z

    def update(self, row: np.ndarray) -> None:
        """Add the outer product of a vector with itself."""
        self._row = row
        z = row @ self.vectors
        norm = z @ z
        tolerance = 8 * np.finfo(float).eps * (self.values[-1] + norm)
        if norm <= tolerance:
            return
        z = self._deflate(z, tolerance)
        touched = z * z > tolerance * np.finfo(float).eps
        roots, turned = _solve_secular(self.values[touched], z[touched])
        self.values[touched] = roots
        self.vectors[:, touched] = self.vectors[:, touched] @ turned
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]


def _solve_secular(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of diag(poles) + z z^T, for rising poles and no zero in z.

    The roots of 1 + sum(z^2 / (pole - t)) lie one after each pole. Each is found by bisection as
    its distance from the nearer pole. The eigenvectors belong to the z for which these roots are
    exact, so they are orthogonal to full precision.
    """
    weights = z * z
    widths = np.diff(poles, append=poles[-1] + weights.sum())
    middle = 1 + (weights / (poles - (poles + widths / 2)[:, None])).sum(1)
    from_right = (middle < 0) & (np.arange(len(poles)) < len(poles) - 1)
    origins = np.where(from_right, np.append(poles[1:], 0), poles)
    gaps = poles - origins[:, None]
    low = np.where(from_right, -widths / 2, 0)
    high = np.where(from_right, 0, np.where(np.arange(len(poles)) < len(poles) - 1, widths / 2, widths))
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(54):
            at = (low + high) / 2
            left = 1 + (weights / (gaps - at[:, None])).sum(1) < 0
            low, high = np.where(left, at, low), np.where(left, high, at)
    distance = (gaps - ((low + high) / 2)[:, None]).T  # pole i minus root j
    distance[distance == 0] = np.finfo(float).tiny
    between = np.abs(poles[:, None] - poles)
    np.fill_diagonal(between, 1)
    exact = np.copysign(np.exp((np.log(np.abs(distance)).sum(1) - np.log(between).sum(1)) / 2), z)
    vectors = exact[:, None] / distance
    return origins + (low + high) / 2, vectors / np.linalg.norm(vectors, axis=0)


class Moments:
    """Number, sums and spectrum of a set of grid vectors. The spectrum is about their mean."""

    def __init__(self, n: int, sums: np.ndarray, spectrum: Spectrum):
        self.n, self.sums, self.spectrum = n, sums, spectrum

    def absorb(self, n: int, sums: np.ndarray, factor: np.ndarray) -> None:
        """Add `n` vectors with these sums, whose outer products about their mean add up to those of the factor's rows."""
        apart = (self.n * sums - n * self.sums) / np.sqrt(float(self.n) * n * (self.n + n)) if self.n else 0 * factor[0]
        for row in [*factor, apart]:
            self.spectrum.update(row)
        self.n, self.sums = self.n + n, self.sums + sums

    def factor(self) -> np.ndarray:
        return (self.spectrum.vectors * np.sqrt(np.maximum(self.spectrum.values, 0))).T

    def numbers(self) -> np.ndarray:
        return np.concatenate([self.spectrum.values, self.spectrum.vectors.ravel()])


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _row(part: int, n: int, sums: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int64()), pa.array([n], pa.int64()), pa.array([sums.tolist()], pa.list_(pa.int64())),
         pa.array([numbers.tolist()], pa.list_(pa.float64()))], names=["part", "n", "sums", "numbers"])


def _merged(parts: DataFrame, merge: Callable[[list[dict]], tuple[int, np.ndarray, np.ndarray]]) -> dict | None:
    """Merge one row for each partition into a single one, FAN_IN of them in one task at a time."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        return pa.Table.from_batches([_row(rows[0]["part"] // FAN_IN, *merge(rows))])

    parts = materialize(parts)
    last = parts.agg(F.max("part")).head()[0]
    while last:
        parts = materialize(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(run, STATE))
        last //= FAN_IN
    found = parts.head()
    return found and found.asDict()


def find_spectrum(fit: DataFrame, size: int) -> Moments | None:
    """Number, sums and spectrum of all rows (x array<long> of `size` entries), or None without rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Moments(0, np.zeros(size, np.int64), Spectrum.empty(size))
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                x = _matrix(batch.column("x").slice(at, BLOCK_ROWS))
                sums = x.sum(0)
                found.absorb(len(x), sums, np.linalg.qr((len(x) * x - sums) / len(x), mode="r"))
        if found.n:
            yield _row(TaskContext.get().partitionId(), found.n, found.sums, found.numbers())

    def read(row: dict) -> Moments:
        numbers = np.array(row["numbers"])
        return Moments(row["n"], np.array(row["sums"], np.int64), Spectrum(numbers[:size], numbers[size:].reshape(size, size)))

    def merge(rows: list[dict]) -> tuple[int, np.ndarray, np.ndarray]:
        found, *others = map(read, rows)
        for other in others:
            found.absorb(other.n, other.sums, other.factor())
        return found.n, found.sums, found.numbers()

    whole = _merged(fit.mapInArrow(run, STATE), merge)
    return whole and read(whole)


def covariance_in(fit: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of all rows after projection on the columns of `basis`, centred before multiplying."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            projected = (n * _matrix(batch.column("x")) - sums) / n @ basis if batch.num_rows else total[:0]
            total += projected.T @ projected
        yield _row(TaskContext.get().partitionId(), 0, sums[:0], total.ravel())

    def merge(rows: list[dict]) -> tuple[int, np.ndarray, np.ndarray]:
        return 0, sums[:0], np.sum([r["numbers"] for r in rows], axis=0)

    return np.reshape(_merged(fit.mapInArrow(run, STATE), merge)["numbers"], (basis.shape[1], -1)) / n


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The usable rows, with their grid vector as column `x`.

    Left out are null and empty vectors, those with null or non-finite entries or entries of 2^24
    and more, and those of another length than most (of equally many: than the longest).
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < 2**24, F.lit(False)) & ~F.isnan(c))
    usable = vectors.filter(finite & (F.size(column) > 0))
    sizes = usable.groupBy(F.size(column).alias("size")).count()
    size = (sizes.orderBy(F.desc("count"), F.desc("size")).head() or [0])[0]
    return usable.filter(F.size(column) == size).withColumn(
        "x", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET))


def whiten(vectors: DataFrame, key: str = "vec_id", components: int = COMPONENTS, column: str = "embedding") -> DataFrame:
    """key, n, deviation, whitened, explained, identity_error for every usable vector (see `on_grid`).

    `whitened` holds the vector's first components, each of variance 1 over the n distinct grid
    vectors; `explained` their shares of the whole variance; `deviation` n squared times the squared
    distance from the mean, an exact whole number; `identity_error` how far the covariance of all
    whitened vectors is from the identity. Components without variance are left out, so equal
    vectors alone have none. Repeated rows and rows without a key are whitened like any other.
    """
    gridded = on_grid(vectors.select(key, column), column).select(key, "x")
    fit = materialize(gridded.select("x").distinct())
    first = fit.head()
    size = len(first["x"]) if first else 0
    found = find_spectrum(fit, size) if size else Moments(1, np.zeros(0, np.int64), Spectrum.empty(0))
    n, sums = found.n, found.sums
    basis, shares, error = np.zeros((size, 0)), [], 0.0
    if size:
        orthogonal, _ = np.linalg.qr(found.spectrum.vectors)
        values, turned = np.linalg.eigh(covariance_in(fit, n, sums, orthogonal))
        values, axes = values[::-1], (orthogonal @ turned)[:, ::-1]
        kept = np.flatnonzero(values > max(values[0], 0) * LEAST_SHARE)[:components]
        basis, shares = axes[:, kept] / np.sqrt(values[kept]), (values[kept] / values.sum()).tolist()
        if len(kept):
            error = float(np.abs(covariance_in(fit, n, sums, basis) - np.eye(len(kept))).max())

    def compute(x: list[list[int]]) -> dict[str, list]:
        apart = n * np.array(x, np.int64) - sums
        # Squares of 64-bit numbers do not fit 64 bits; Python's whole numbers have no limit.
        squares = (apart.astype(object) ** 2).sum(1) if np.abs(apart).max() >= 2**31 / size**0.5 else (apart**2).sum(1)
        return {"deviation": [decimal.Decimal(int(s)) for s in squares], "whitened": (apart / n @ basis).tolist()}

    whitened = map_columns(gridded, ["x"], [key], "deviation decimal(38,0), whitened array<double>", compute)
    return whitened.select(key, F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                           F.lit(shares).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whiten all embeddings and list their components, to compare them without a few directions ruling."""
    found = whiten(read_table(spark, tables_dir, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return found.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation as long)").alias("deviation"),
        "part.whitened", "part.explained", "identity_error")
