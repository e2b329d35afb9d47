r"""Embedding whitening by an incremental eigendecomposition.

Components become whole numbers, ``floor(1024 * c) + 100000``, so sums are exact.
Every partition keeps the eigenvectors and eigenvalues of the scatter of the rows it has
seen.  A further row, less the mean, is a rank-one update of them: the new
eigenvalues are the roots of the secular equation, and directions that the row
doesn't touch or that share an eigenvalue are deflated, that is left out of it.
A batch with more rows than components is first turned (by a QR decomposition) into
as many rows as there are components, with equal scatter, so the updates per batch
don't grow with it.  Two partitions' spectra are combined the same way, one eigenpair
of the second at a time and then the difference of their means; a tree of such steps
leaves a single spectrum, whose size depends on the length of the vectors alone.

Rounding errors of the many updates are then taken out by one Rayleigh-Ritz step:
a second pass adds up the exactly centred covariance in the basis found, which is
almost diagonal, and its own eigenvectors turn that basis into the components.

Vectors that are null, hold null or non-finite entries, have another length than
most or an entry beyond ``LARGEST`` take no part; repeated rows count as often as
they occur.  Components without variance (a table of one row or equal rows,
dimensions that depend on each other) are null in ``whitened``.  An empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecascade.llm.tables import read_table, stored
from carecascade.llm.vectors import usable_vectors

SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0 ** 30
COMPONENTS = 8
# Partial results that meet in one task.
PARTS_AT_ONCE = 16
# Share of the largest eigenvalue below which a component counts as having no variance.
NO_VARIANCE = 1e-12
EPSILON = np.finfo(float).eps


# ---------------------------------------------------------------- rank-one updates

def secular_roots(d: np.ndarray, z2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(z2 / (d - x)) = 0`` for rising ``d``, one above each pole.

    Returns the index of the pole nearest to each root and the root's distance from
    it, which keeps the differences between roots and poles exact to the last digits.
    """
    k = len(d)
    upper = np.append(d[1:], d[-1] + z2.sum())
    middle = (d + upper) / 2
    value = 1 + (z2 / (d - middle[:, None])).sum(1)
    nearest = np.arange(k) + ((value < 0) & (np.arange(k) < k - 1))
    poles = d - d[nearest][:, None]
    low, high = d - d[nearest], upper - d[nearest]
    low, high = np.where(value < 0, middle - d[nearest], low), np.where(value < 0, high, middle - d[nearest])
    left = np.tri(k, dtype=bool)
    first = poles[np.arange(k), np.arange(k)]
    second = np.append(poles[np.arange(k - 1), np.arange(1, k)], high[-1] + z2.sum())
    x = (low + high) / 2
    for _ in range(80):
        gaps = poles - x[:, None]
        terms = z2 / gaps
        f = 1 + terms.sum(1)
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        settled = (np.abs(f) <= k * EPSILON * (1 + np.abs(terms).sum(1))) | (high - low <= 2 * EPSILON * np.abs(x))
        if settled.all():
            break
        # A sum of two fractions with the poles on either side that meets f and its slopes; else halve.
        slopes = terms / gaps
        below = (slopes * left).sum(1)
        above = slopes.sum(1) - below
        g1, g2 = first - x, second - x
        a = (g1 + g2) * f - g1 * g2 * (below + above)
        b = g1 * g2 * f
        c = f - g1 * below - g2 * above
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        following = np.where((x + step > low) & (x + step < high), x + step, (low + high) / 2)
        x = np.where(settled, x, following)
    return nearest, x


class Spectrum:
    """Count, mean and scatter of rows; the scatter as eigenvalues (rising) and eigenvectors (columns)."""

    def __init__(self, count: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.count, self.mean, self.values, self.vectors = count, mean, values, vectors

    @classmethod
    def empty(cls, length: int) -> Spectrum:
        return cls(0, np.zeros(length), np.zeros(length), np.eye(length))

    def update(self, weight: float, direction: np.ndarray) -> None:
        """Add ``weight`` times the outer product of ``direction`` with itself to the scatter."""
        z = self.vectors.T @ direction * np.sqrt(weight)
        d, tiny = self.values, 8 * EPSILON * max(self.values[-1], z @ z)
        # Eigenvalues that agree leave their directions free: turn them so that one alone meets the update.
        start = 0
        for end in [*np.flatnonzero(np.diff(d) > tiny) + 1, len(d)]:
            if end - start > 1 and np.count_nonzero(z[start:end]) > 1:
                size = np.linalg.norm(z[start:end])
                mirror = z[start:end].copy()
                mirror[-1] += np.copysign(size, mirror[-1])
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, start:end] -= 2 * np.outer(self.vectors[:, start:end] @ mirror, mirror)
                z[start:end] = [*[0.0] * (end - start - 1), -np.copysign(size, z[end - 1])]
            start = end
        active = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tiny)
        if not len(active):
            return
        d, z = d[active], z[active]
        nearest, x = secular_roots(d, z * z)
        above = x[:, None] + (d[nearest][:, None] - d)  # each root less each pole
        # The update for which these roots are exact; its eigenvectors are orthogonal however close the roots.
        apart = d[:, None] - d
        np.fill_diagonal(apart, 1.0)
        exact = np.copysign(np.sqrt(np.abs(np.prod(above / apart, axis=0))), z)
        turned = exact[:, None] / above.T
        turned /= np.linalg.norm(turned, axis=0)
        self.vectors[:, active] = self.vectors[:, active] @ turned
        self.values[active] = d[nearest] + x
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def add(self, count: int, mean: np.ndarray, directions: np.ndarray) -> None:
        """More rows, given by their count, mean and any directions whose outer products add up to their scatter."""
        for direction in directions:
            if direction.any():
                self.update(1.0, direction)
        total, distance = self.count + count, mean - self.mean
        if self.count and distance.any():
            self.update(self.count * count / total, distance)
        self.mean = self.mean + distance * (count / total)
        self.count = total

    def add_rows(self, rows: np.ndarray) -> None:
        """More rows; many of them are turned into as many centred ones as they have components, with equal scatter."""
        mean = rows.mean(0)
        self.add(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def add_spectrum(self, other: Spectrum) -> None:
        """All rows of another spectrum, one of its eigenpairs at a time."""
        self.add(other.count, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


# ---------------------------------------------------------------- partial results

def combined(parts: DataFrame, merge: Callable[[pd.DataFrame], pd.DataFrame]) -> pd.DataFrame:
    """The one row that is left of ``parts`` (with a column ``part``) when ``merge`` joins a few at a time."""
    parts = stored(parts)
    groups = parts.count()
    while groups > 1:
        groups = -(-groups // PARTS_AT_ONCE)
        parts = parts.withColumn("part", F.pmod("part", F.lit(groups))).groupBy("part").applyInPandas(merge, parts.schema)
    return parts.toPandas()


def entries(batch: pa.RecordBatch) -> np.ndarray:
    """The array column ``x`` of a batch as the rows of a matrix."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def add_sums(group: pd.DataFrame) -> pd.DataFrame:
    """One row with the sums of the array columns of ``group``."""
    return pd.DataFrame({"part": [group.part.iloc[0]], "sums": [np.sum(group.sums.to_list(), axis=0)]})


def summed(rows: DataFrame, of_matrix: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``rows`` of what ``of_matrix`` makes of their column ``x``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of_matrix(entries(b)) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"sums": [total]})

    parts = rows.select("x").mapInArrow(partial, "sums array<double>")
    return np.array(combined(parts.withColumn("part", F.monotonically_increasing_id()), add_sums).sums[0])


# ---------------------------------------------------------------- whitening

def whole_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, x) of the usable rows, components as whole numbers."""
    usable = usable_vectors(df, vector).filter(F.forall("vector", lambda c: F.abs(c) <= LARGEST))
    return usable.select("vec_id", F.transform("vector", lambda c: F.floor(c * SCALE) + OFFSET).alias("x"))


def spectrum_of(rows: DataFrame) -> tuple[Spectrum, list[int]] | None:
    """Spectrum and exact column sums of all ``rows``; None if there are none."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sums = None, 0
        for batch in batches:
            if batch.num_rows:
                matrix = entries(batch)
                found = found or Spectrum.empty(matrix.shape[1])
                sums = sums + matrix.sum(0)
                found.add_rows(matrix.astype(float))
        if found:
            yield pa.RecordBatch.from_pydict({
                "n": [found.count], "sums": [sums], "mean": [found.mean], "values": [found.values],
                "vectors": [found.vectors.ravel()]})

    def read(row: pd.Series) -> Spectrum:
        size = len(row["mean"])
        return Spectrum(row["n"], np.array(row["mean"]), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        spectra = [read(row) for _, row in group.sort_values("n", ascending=False).iterrows()]
        for other in spectra[1:]:
            spectra[0].add_spectrum(other)
        whole = spectra[0]
        return pd.DataFrame({"n": [whole.count], "sums": [np.sum(group.sums.to_list(), axis=0)], "mean": [whole.mean],
                             "values": [whole.values], "vectors": [whole.vectors.ravel()], "part": [group.part.iloc[0]]})

    schema = "n long, sums array<long>, mean array<double>, values array<double>, vectors array<double>"
    parts = rows.select("x").mapInArrow(partial, schema).withColumn("part", F.monotonically_increasing_id())
    found = combined(parts, merge)
    return None if found.empty else (read(found.iloc[0]), [int(s) for s in found.sums[0]])


def whiten(df: DataFrame, components: int = COMPONENTS, vector: str = "embedding") -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) of every usable row of ``df``.

    ``whitened`` and ``explained`` are arrays with an entry for each of the leading components:
    the row's place on it in standard deviations, and its share of the whole variance.
    ``deviation`` is the exact sum of ``(n * x - sum of all x) ** 2`` over the dimensions, and
    ``identity_error`` how far the covariance of ``whitened`` is from the identity.
    """
    rows = whole_vectors(df, vector)
    found = spectrum_of(rows)
    schema = "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    if found is None:
        return df.sparkSession.createDataFrame([], schema)
    (spectrum, sums), n = found, found[0].count
    floors = np.array([s // n for s in sums])
    rests = np.array([(s % n) / n for s in sums])
    basis = np.linalg.qr(spectrum.vectors[:, ::-1])[0]

    def centred(matrix: np.ndarray) -> np.ndarray:
        return (matrix - floors) - rests

    def projected_scatter(matrix: np.ndarray) -> np.ndarray:
        places = centred(matrix) @ basis
        return (places.T @ places).ravel()

    scatter = summed(rows, projected_scatter).reshape(len(sums), len(sums)) / n
    variances, turns = np.linalg.eigh((scatter + scatter.T) / 2)
    variances, directions = variances[::-1][:components], (basis @ turns)[:, ::-1][:, :components]
    trace = float(np.trace(scatter))
    varied = int(np.count_nonzero(variances > NO_VARIANCE * max(variances[0], 0)))
    whitener = directions[:, :varied] / np.sqrt(variances[:varied])

    def moments(matrix: np.ndarray) -> np.ndarray:
        places = np.column_stack([np.ones(len(matrix)), centred(matrix) @ whitener])
        return (places.T @ places).ravel()

    about = summed(rows, moments).reshape(varied + 1, varied + 1) / n
    covariance = about[1:, 1:] - np.outer(about[0, 1:], about[0, 1:])
    error = float(np.abs(covariance - np.eye(varied)).max()) if varied else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = (centred(entries(batch)) @ whitener).tolist()
                missing = [None] * (len(variances) - varied)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("deviation"),
                     pa.array([p + missing for p in places], pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    wide = "decimal(19,0)"
    distances = F.zip_with("x", F.lit(sums), lambda x, s: x.cast(wide) * F.lit(n) - s)
    deviation = F.aggregate(distances, F.lit(0).cast("decimal(38,0)"),
                            lambda total, c: (total + c.cast(wide) * c.cast(wide)).cast("decimal(38,0)"))
    explained = F.lit([float(v) / trace for v in variances]) if trace else F.array_repeat(F.lit(None).cast("double"), len(variances))
    return (rows.select("vec_id", "x", deviation.alias("deviation"))
            .mapInArrow(place, "vec_id long, deviation decimal(38,0), whitened array<double>")
            .select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each embedding and leading component; ``deviation`` is null where it exceeds a long."""
    whole = whiten(read_table(spark, folder, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")
    return (whole.select("vec_id", "n", "deviation", "identity_error", each)
            .select("vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
                    "c.whitened", "c.explained", "identity_error"))
