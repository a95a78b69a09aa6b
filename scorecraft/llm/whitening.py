"""Whiten embeddings: project them on their principal components and scale each to unit variance.

The covariance matrix is never built. Spark multiplies it with a few vectors at a time: every task centres its rows,
multiplies them with the vectors and back, and the tasks' results are added up. A block Jacobi-Davidson iteration
finds the components from such products. It keeps an orthonormal basis, takes the best approximations in it
(Rayleigh-Ritz), sets those aside whose residuals reach double precision, and extends the basis by solving each
other one's correction equation with a few steps of MINRES, all in lockstep so that one pass over the data serves
all vectors. Only matrices of (dimensions x components) size reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.memory import lean

PRECISION = 1e-13                      # largest residual of a component, as a share of the greatest eigenvalue
ENTRIES = 1 << 20                      # of vectors that a task handles at once
Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Grid:
    """Entries become whole numbers, floor(scale * entry) + shift, so that sums over all rows are exact."""

    scale: int = 64
    shift: int = 1_000_000


@dataclass
class Vectors:
    """The usable vectors of a table: their number, dimensions and exact sums."""

    rows: DataFrame                    # id, vector
    grid: Grid
    n: int
    sums: np.ndarray                   # of whole numbers, per dimension

    @property
    def size(self) -> int:
        return len(self.sums)


@dataclass
class Components:
    """Unit eigenvectors of the covariance as columns, with their eigenvalues, in falling order."""

    vectors: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float              # of the whitened rows' covariance, largest absolute difference


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of a bounded number of entries (or one vector), whatever the vectors' length."""
    for batch in batches:
        rows = max(1, ENTRIES * batch.num_rows // max(1, len(batch.column(1).flatten())))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def _matrices(batch: pa.RecordBatch, grid: Grid) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors of a batch as whole numbers, grouped by length: (their row numbers, matrix)."""
    lists = batch.column(1)
    sizes = np.diff(lists.offsets.to_numpy())
    flat = lists.flatten()
    entries = flat.to_numpy(zero_copy_only=False).astype(np.float64)      # nulls become NaN
    present = lists.is_valid().to_numpy(zero_copy_only=False)
    begins = np.cumsum(np.where(present, sizes, 0)) - np.where(present, sizes, 0)
    for size in np.unique(sizes[present & (sizes > 0)]):
        at = np.flatnonzero(present & (sizes == size))
        matrix = entries[begins[at][:, None] + np.arange(size)]
        usable = np.isfinite(matrix).all(axis=1)
        yield at[usable], np.floor(grid.scale * matrix[usable]).astype(np.int64) + grid.shift


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, grid: Grid = Grid()) -> Vectors:
    """Rows whose vector has no missing or non-finite entry, and the most common length (of equals, the greater)."""
    @lean
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in _pieces(batches):
            for at, x in _matrices(batch, grid):
                sums = totals.setdefault(x.shape[1], np.zeros(x.shape[1] + 1, dtype=np.int64))
                sums[0] += len(at)
                sums[1:] += x.sum(axis=0)
        for size, sums in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size + 1, size)), pa.array(np.arange(size + 1)), pa.array(sums)],
                                             ["size", "place", "total"])

    rows = table.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    parts = rows.mapInArrow(count, "size bigint, place bigint, total bigint").groupBy("size", "place").agg(F.sum("total").alias("total"))
    common = parts.where("place = 0 and total > 0").orderBy(F.desc("total"), F.desc("size")).limit(1)
    found = sorted((r.place, r.total) for r in parts.join(F.broadcast(common.select("size")), "size").collect())
    if not found:
        return Vectors(rows, grid, 0, np.zeros(0, dtype=np.int64))
    return Vectors(rows, grid, found[0][1], np.array([total for _, total in found[1:]], dtype=np.int64))


def _centred(batches: Iterator[pa.RecordBatch], grid: Grid, n: int, sums: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with the row numbers of their vectors and n * x - sums, which is exact."""
    for batch in _pieces(batches):
        for at, x in _matrices(batch, grid):
            if x.shape[1] == len(sums):
                yield batch, at, n * x - sums


class Covariance:
    """Multiplies the covariance with up to ``width`` vectors in one pass over the data."""

    def __init__(self, data: Vectors, width: int):
        self.data, self.width, self.trace = data, width, 0.0              # the trace comes with every product

    def times(self, w: np.ndarray) -> np.ndarray:
        """The product with the columns of ``w``."""
        grid, n, sums = self.data.grid, self.data.n, self.data.sums
        full = np.zeros((len(sums), self.width))                          # always the same plan, whatever the number of vectors
        full[:, :w.shape[1]] = w
        names = ["squares", *[f"v{j}" for j in range(self.width)]]

        @lean
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(sums), full.shape[1] + 1))
            for _, _, deviations in _centred(batches, grid, n, sums):
                centred = deviations / n
                total[:, 0] += (centred * centred).sum(axis=0)
                total[:, 1:] += centred.T @ (centred @ full)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), *map(pa.array, np.ascontiguousarray(total.T))],
                                             ["place", *names])

        parts = self.data.rows.mapInArrow(multiply, "place bigint, " + ", ".join(f"{c} double" for c in names))
        out = np.zeros((len(sums), self.width + 1))
        for row in parts.groupBy("place").agg(*[F.sum(c).alias(c) for c in names]).collect():     # one row per dimension
            out[row.place] = row[1:]
        self.trace = float(out[:, 0].sum()) / n
        return out[:, 1:w.shape[1] + 1] / n


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Columns that span what ``new`` adds to the orthonormal ``basis``."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(3):                                                    # again, since the first pass leaves rounding errors
        new = new - basis @ (basis.T @ new)
        u, s, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, s > 1e-10][:, :basis.shape[0] - basis.shape[1]]
    return new


def _corrections(times: Product, x: np.ndarray, theta: np.ndarray, residuals: np.ndarray, active: np.ndarray, steps: int) -> np.ndarray:
    """Solve (I - X X') (A - theta I) (I - X X') t = -r for all active pairs by ``steps`` steps of MINRES each.

    All solutions advance together: one product with the covariance per step.
    """
    def project(v: np.ndarray) -> np.ndarray:
        return v - x @ (x.T @ v)

    tiny = np.finfo(float).tiny
    shift = theta[active]
    v_old = np.zeros((len(x), len(active)))
    v = project(-residuals[:, active])
    beta = np.linalg.norm(v, axis=0)
    v = v / np.maximum(beta, tiny)
    solution, w, w_old = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    eta, beta_now = beta, np.zeros_like(beta)
    cos, cos_old, sin, sin_old = (np.full(len(active), f) for f in (1.0, 1.0, 0.0, 0.0))
    for _ in range(steps):
        product = project(times(v) - v * shift)
        alpha = (v * product).sum(axis=0)
        following = product - alpha * v - beta_now * v_old
        beta_next = np.linalg.norm(following, axis=0)
        # Givens rotations keep the tridiagonal system triangular.
        diagonal = cos * alpha - cos_old * sin * beta_now
        r1 = np.maximum(np.hypot(diagonal, beta_next), tiny)
        r2, r3 = sin * alpha + cos_old * cos * beta_now, sin_old * beta_now
        cos_old, sin_old = cos, sin
        cos, sin = diagonal / r1, beta_next / r1
        w_old, w = w, (v - r3 * w_old - r2 * w) / r1
        solution = solution + cos * eta * w
        eta = -sin * eta
        v_old, v = v, following / np.maximum(beta_next, tiny)
        beta_now = beta_next
    return solution


def principal_components(times: Product, size: int, wanted: int, steps: int = 2, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors (columns) and eigenvalues of the ``wanted`` greatest eigenvalues, which ``times`` multiplies.

    ``steps``: MINRES steps for each correction. The basis restarts from its best vectors when it gets six times as
    wide as wanted.
    """
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, wanted)))[0]
    image = times(basis)
    while True:
        small = basis.T @ image
        theta, s = np.linalg.eigh((small + small.T) / 2)
        theta, s = theta[::-1], s[:, ::-1]
        x, top = basis @ s[:, :wanted], theta[:wanted]
        residuals = image @ s[:, :wanted] - x * top
        active = np.flatnonzero(np.linalg.norm(residuals, axis=0) > PRECISION * max(top[0], 0))      # the others are locked
        if not len(active) or basis.shape[1] == size:
            return x, top
        if basis.shape[1] + wanted > 6 * wanted:
            keep = s[:, :2 * wanted]
            basis, image = basis @ keep, image @ keep
        new = _orthonormal(_corrections(times, x, top, residuals, active, steps), basis)
        if not new.shape[1]:
            return x, top
        basis, image = np.hstack([basis, new]), np.hstack([image, times(new)])


def fit(data: Vectors, wanted: int = 32) -> Components:
    """Up to ``wanted`` principal components. Directions in which the vectors don't differ are left out."""
    width = min(wanted, data.size)
    if not width:
        return Components(np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    covariance = Covariance(data, width)
    vectors, values = principal_components(covariance.times, data.size, width)
    real = values > max(values[0], 0) * 1e-12
    vectors, values = vectors[:, real], values[real]
    if not len(values):
        return Components(vectors, values, 0.0, 0.0)
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance.times(scaled) - np.eye(len(values))).max()
    return Components(vectors, values, covariance.trace, float(error))


def whiten(data: Vectors, found: Components) -> DataFrame:
    """Every usable vector: ``id``, ``deviation`` and the array ``whitened``, one entry per component.

    ``deviation`` is the exact sum over dimensions of (n * x - sums) squared, as decimal(38, 0).
    """
    grid, n, sums = data.grid, data.n, data.sums
    scaled = found.vectors / np.sqrt(found.values)

    @lean
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, deviations in _centred(batches, grid, n, sums):
            # Squares of large numbers exceed 64 bits, so they are summed in three parts.
            high, low = deviations >> 26, deviations & ((1 << 26) - 1)
            values = (deviations / n) @ scaled
            offsets = pa.array(np.arange(len(at) + 1) * values.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), *[pa.array((a * b).sum(axis=1)) for a, b in ((high, high), (high, low), (low, low))],
                 pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))], ["id", "hh", "hl", "ll", "whitened"])

    parts = data.rows.mapInArrow(project, "id bigint, hh bigint, hl bigint, ll bigint, whitened array<double>")
    exact = [F.col(c).cast("decimal(38,0)") * F.lit(factor).cast("decimal(38,0)") for c, factor in (("hh", 1 << 52), ("hl", 1 << 27), ("ll", 1))]
    return parts.select("id", (exact[0] + exact[1] + exact[2]).cast("decimal(38,0)").alias("deviation"), "whitened")


def whitened_vectors(table: DataFrame, wanted: int = 32, grid: Grid = Grid(), id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component, numbered from 1 by falling eigenvalue.

    Columns: ``id_col``, ``component``, ``n`` (usable vectors), ``deviation``, ``whitened``, ``explained`` (the
    component's share of the total variance) and ``identity_error`` (of all rows' whitened covariance). Vectors that are
    null, empty, hold missing or non-finite entries or differ in length from most others are left out. Repeated and null
    ids stay. Equal vectors, or a single one, have no components and thus no rows. Other columns are ignored.
    """
    data = usable_vectors(table, id_col, vector_col, grid)
    found = fit(data, wanted)
    shares = F.array(*[F.lit(float(v / found.trace)) for v in found.values]).cast("array<double>")
    rows = whiten(data, found).select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(data.n).cast("bigint").alias("n"),
                       "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                       F.lit(found.identity_error).alias("identity_error"))
