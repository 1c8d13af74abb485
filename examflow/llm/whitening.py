"""Whitening of embeddings: project vectors on their leading principal components, each scaled to variance 1.

Spark adds up sums and then the centred covariance, task by task. What reaches the
driver is one square matrix, whose size depends on the length of a vector and never on
their number. Its leading eigenvectors come from a tridiagonal form of that matrix, and
every task projects its vectors on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.session import materialize
from examflow.tables import read_table

#: Entries become whole numbers, ``floor(SCALE * c) + OFFSET``, so that sums are exact.
SCALE, OFFSET = 1024, 100_000
#: Larger entries count as this one; it keeps sums of whole numbers within 64 bits.
LARGEST_ENTRY = float(1 << 40)
COMPONENTS = 8
#: A component below this share of the largest variance holds rounding errors only.
LEAST_VARIANCE = 1e-13

_EPS = np.finfo(np.float64).eps
_WHITENED_ROW = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


# --- eigenvectors of a symmetric matrix -----------------------------------------------


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the Householder reflections that give them."""
    a, size = matrix.copy(), len(matrix)
    reflections = []
    for k in range(size - 2):
        column = a[k + 1 :, k]
        v = column.copy()
        v[0] += np.copysign(np.linalg.norm(column), column[0])
        length = np.linalg.norm(v)
        v = v / length if length > 0 else v
        reflections.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        column -= 2 * v * (v @ column)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each point: the negative terms of its Sturm sequence."""
    tiny = _EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(np.float64).tiny
    q = diagonal[0] - points
    count = (q < 0).astype(np.int64)
    for d, e in zip(diagonal[1:], off, strict=True):
        q = np.where(np.abs(q) < tiny, -tiny, q)
        q = d - points - e * e / q
        count += q < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, by bisection."""
    reach = np.abs(np.concatenate(([0], off))) + np.abs(np.concatenate((off, [0])))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    rank = len(diagonal) - 1 - np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        below = count_below(diagonal, off, middle) <= rank
        low, high = np.where(below, middle, low), np.where(below, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges.

    T has entries up to 1. A pivot of nearly 0 counts as the smallest difference that such
    entries can have.
    """
    size = len(diagonal)
    # Every row keeps its pivot and the two entries to the right of it.
    rows, x = np.zeros((size, 3)), right.copy()
    current = [diagonal[0] - shift, off[0] if size > 1 else 0.0, 0.0]
    for i in range(size - 1):
        following = [off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < size else 0.0]
        if abs(following[0]) > abs(current[0]):
            current, following = following, current
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(current[0]) < _EPS:
            current[0] = _EPS
        factor = following[0] / current[0]
        rows[i] = current
        x[i + 1] -= factor * x[i]
        current = [following[1] - factor * current[1], following[2] - factor * current[2], 0.0]
    rows[-1] = current
    if abs(rows[-1, 0]) < _EPS:
        rows[-1, 0] = _EPS
    for i in range(size - 1, -1, -1):
        known = sum(rows[i, j] * x[i + j] for j in (1, 2) if i + j < size)
        x[i] = (x[i] - known) / rows[i, 0]
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric matrix and their unit eigenvectors (as columns).

    Inverse iteration finds each vector. Within a cluster of close eigenvalues every
    step is made orthogonal to the vectors found before.
    """
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, count)
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(np.float64).tiny)
    vectors, random, first = np.zeros((len(matrix), count)), np.random.default_rng(5), 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * scale:
            first = k
        x = random.standard_normal(len(matrix))
        for _ in range(5):
            # Equal eigenvalues would all be solved alike; a nudge keeps them apart.
            x = solve_shifted(diagonal / scale, off / scale, value / scale - (k - first) * 4 * _EPS, x)
            for _ in range(2):
                x /= np.linalg.norm(x)
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
            x /= np.linalg.norm(x)
        vectors[:, k] = x
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1 :] -= 2 * np.outer(v, v @ vectors[k + 1 :])
    return values, vectors / np.linalg.norm(vectors, axis=0)


# --- sums over all vectors ------------------------------------------------------------


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of all rows whose vector has entries, all of them finite."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), entries.alias("embedding"))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)


def _whole_numbers(batch: pa.RecordBatch, width: int) -> np.ndarray:
    values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.floor(SCALE * np.clip(values, -LARGEST_ENTRY, LARGEST_ENTRY)).astype(np.int64) + OFFSET


def _entry_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sums of the vectors of each length."""
    sums: dict[int, list] = {}
    for batch in batches:
        widths = np.diff(batch.column("embedding").offsets.to_numpy())
        for width in np.unique(widths).tolist():
            x = _whole_numbers(batch.filter(pa.array(widths == width)), width)
            known = sums.setdefault(width, [0, np.zeros(width, np.int64)])
            known[0] += len(x)
            known[1] += x.sum(axis=0)
    for width, (n, totals) in sums.items():
        yield pa.record_batch(
            [np.full(width, width, np.int32), np.arange(width, dtype=np.int32), np.full(width, n), totals],
            ["width", "entry", "n", "total"],
        )


@dataclass(frozen=True)
class Centre:
    """Number and exact sums of the vectors that a covariance is taken over."""

    n: int
    totals: np.ndarray

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``x - totals / n``: whole numbers are subtracted before anything is rounded."""
        return (x - self.totals // self.n) - (self.totals % self.n) / self.n

    def squared_distances(self, x: np.ndarray) -> pa.Array:
        """Sum of ``(n * x - totals)**2`` in whole numbers; null where 64 bits don't hold it."""
        largest = self.n * np.abs(self.deviations(x)).max(initial=0) + self.n
        if x.shape[1] * largest**2 < 2.0**62 and self.n * float(np.abs(x).max(initial=0)) < 2.0**62:
            return pa.array(((self.n * x - self.totals) ** 2).sum(axis=1), pa.int64())
        exact = ((self.n * x.astype(object) - self.totals.astype(object)) ** 2).sum(axis=1)
        return pa.array([value if value < 1 << 63 else None for value in exact], pa.int64())


def vector_centre(vectors: DataFrame) -> Centre | None:
    """Centre of the vectors of the most common length (equally common: the longest)."""
    partial = vectors.mapInArrow(_entry_sums, "width int, entry int, n long, total long")
    sums = materialize(
        partial.groupBy("width", "entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "entry-sums"
    )
    common = sums.orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return None
    totals = sums.where(F.col("width") == common.width).orderBy("entry").select("total").collect()
    return Centre(common.n, np.array([row.total for row in totals], np.int64))


def covariance(vectors: DataFrame, centre: Centre, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor n) of the vectors, or of their projection, around the centre.

    Each task adds up one matrix; its rows are then summed in parallel.
    """
    width = len(centre.totals)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            centred = centre.deviations(_whole_numbers(batch, width))
            centred = centred if projection is None else centred @ projection
            total = total + centred.T @ centred
        if np.ndim(total):
            yield pa.record_batch([np.arange(len(total), dtype=np.int32), pa.array(list(total))], ["entry", "products"])

    def add(table: pa.Table) -> pa.Table:
        parts = table.column("products").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        return pa.table({"entry": table.column("entry")[:1], "products": pa.array([parts.sum(axis=0)])})

    schema = "entry int, products array<double>"
    rows = vectors.mapInArrow(products, schema).groupBy("entry").applyInArrow(add, schema).orderBy("entry").collect()
    return np.array([row.products for row in rows]) / centre.n


# --- whitening ------------------------------------------------------------------------


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector's values on the leading components, one row per component.

    Columns: ``vec_id``; ``component`` from 1, by falling variance; ``n``, the vectors
    that the components are fitted to; ``deviation``, the squared distance from the
    centre times n squared; ``whitened``; ``explained``, the component's share of the
    variance; ``identity_error``, how far the covariance of the whitened values is from
    the identity matrix at most.

    Vectors that are null, empty or hold null or non-finite entries give no rows, nor do
    vectors of another than the most common length. Repeated rows count and return each
    time, a null ``vec_id`` stays null, and other columns are ignored. Vectors of fewer
    entries than ``components`` give one row per entry. A component without variance has
    a null ``whitened``; if none has any, ``explained`` and ``identity_error`` are null
    too. A ``deviation`` beyond 64 bits is null.
    """
    vectors = usable_vectors(embeddings)
    centre = vector_centre(vectors)
    if centre is None:
        return embeddings.sparkSession.createDataFrame([], _WHITENED_ROW)
    width = len(centre.totals)
    count = min(components, width)
    vectors = vectors.where(F.size("embedding") == width)
    matrix = covariance(vectors, centre)
    values, directions = leading_components(matrix, count)
    varied = int((values > LEAST_VARIANCE * values[0]).sum()) if values[0] > 0 else 0
    projection = directions[:, :varied] / np.sqrt(values[:varied])
    error = float(np.abs(covariance(vectors, centre, projection) - np.eye(varied)).max()) if varied else None
    explained = (np.maximum(values, 0) / np.trace(matrix)).tolist() if varied else [None] * count

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole_numbers(batch, width)
            whitened = np.full((len(x), count), np.nan)
            whitened[:, :varied] = centre.deviations(x) @ projection
            owner = np.repeat(np.arange(len(x)), count)
            columns = [
                batch.column("vec_id").take(pa.array(owner)),
                np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                np.full(len(owner), centre.n),
                centre.squared_distances(x).take(pa.array(owner)),
                pa.array(whitened.ravel(), from_pandas=True),
                pa.array(explained * len(x), pa.float64()),
                pa.array([error] * len(owner), pa.float64()),
            ]
            yield pa.record_batch(columns, [part.split()[0] for part in _WHITENED_ROW.split(", ")])

    return vectors.mapInArrow(project, _WHITENED_ROW)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of the dataset on their eight leading components."""
    return whiten(read_table(spark, data_dir, "embeddings"))
