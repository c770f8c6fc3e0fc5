"""Whitening of embedding vectors.

Spark adds up the covariance from whole-number components, so it is exact and does
not depend on how rows are dealt to tasks.  The small eigenproblem is first solved
in single precision.  Its vectors are then corrected by the iteration of Ogita and
Aishima, which needs only matrix products, here in extended precision.  Where
eigenvalues lie so close together that the correction cannot tell their vectors
apart, the vectors are first turned within their common space by a small solve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

SCALE, OFFSET = 1024, 100_000
WIDE = np.longdouble
_STEPS = 12


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` is there and holds no null or non-finite entry."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where(F.col(vector).isNotNull() & F.forall(vector, fine))


def _whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Components as whole numbers; a shorter vector counts as filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = values
    return np.floor(out * SCALE).astype(np.int64) + OFFSET


@dataclass
class Moments:
    """Number of vectors, and exact sums of their components and of the products
    of components after ``shift`` is taken away."""

    count: int
    sums: list[int]
    shift: list[int]
    products: list[list[int]]

    def covariance(self) -> np.ndarray:
        """Products of the centred components over the number of vectors.  The
        shift differs from the mean by at most one half; whole-number arithmetic
        takes away the rest."""
        n, width = self.count, len(self.sums)
        rest = [s - n * m for s, m in zip(self.sums, self.shift)]
        cov = np.zeros((width, width), WIDE)
        for i in range(width):
            for j in range(width):
                whole = n * self.products[i][j] - rest[i] * rest[j]
                cov[i, j] = _wide(whole) / _wide(n * n)
        return cov


def _wide(value: int) -> np.longdouble:
    """A whole number of any size in extended precision."""
    high, low = divmod(value, 1 << 60)
    top, middle = divmod(high, 1 << 60)
    return (WIDE(top) * WIDE(1 << 60) + WIDE(middle)) * WIDE(1 << 60) + WIDE(low)


def moments(vectors: DataFrame, vector: str) -> Moments | None:
    """Moments of all rows, or None without any component.  Each batch of rows
    is added up by a matrix product, and Spark adds up the batches."""
    width = vectors.select(F.max(F.size(vector))).first()[0]
    if not width:
        return None

    def add_up(multiply: bool, shift: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cells, count = np.zeros((width, width) if multiply else width, np.int64), 0
            for batch in batches:
                x = _whole(batch.column(0), width) - shift
                # Sums stay far below 2**53, so the floating-point product is exact.
                for low in range(0, len(x), 1024):
                    part = x[low:low + 1024].astype(np.float64)
                    cells += (part.T @ part if multiply else part.sum(axis=0)).astype(np.int64)
                count += len(x)
            flat = np.append(cells.ravel(), count)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat)], ["cell", "value"])

        rows = (vectors.select(vector).mapInArrow(run, "cell int, value long")
                .groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())
        return [int(r["value"]) for r in sorted(rows, key=lambda r: r["cell"])]

    *shifted, count = add_up(False, np.full(width, OFFSET))
    sums = [s + count * OFFSET for s in shifted]
    shift = [(2 * s + count) // (2 * count) for s in sums]
    *products, _ = add_up(True, np.array(shift))
    return Moments(count, sums, shift, [products[i * width:(i + 1) * width] for i in range(width)])


def _clusters(values: np.ndarray, gap: float) -> Iterator[np.ndarray]:
    """Runs of two or more neighbours (``values`` sorted) no further apart than ``gap``."""
    cuts = np.flatnonzero(np.abs(np.diff(values)) > gap) + 1
    for run in np.split(np.arange(len(values)), cuts):
        if len(run) > 1:
            yield run


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and unit vectors in columns.

    The largest entry of each vector is positive.  Vectors of equal eigenvalues are
    orthogonal, but any such set in their common space is right.
    """
    a = matrix.astype(WIDE)
    size = np.abs(a).max(initial=0)
    if not size:
        return np.zeros(len(a), WIDE), np.eye(len(a), dtype=WIDE)
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1][:, ::-1].astype(WIDE)
    one = np.eye(len(a), dtype=WIDE)
    for _ in range(_STEPS):
        off = one - x.T @ x
        while np.abs(off).max() > 1e-15:
            x = x + x @ off / 2
            off = one - x.T @ x
        turned = x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(off))
        apart = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float)) + np.linalg.norm(off.astype(float)))
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        solved = False
        for run in _clusters(values, apart):
            # Only the differences within the cluster matter, so they fill the
            # precision of the small solve.
            part, within = x[:, run], values[run].mean()
            inner = part.T @ (a @ part - within * part)
            spread = np.abs(inner).max()
            if spread > 1e-17:
                x[:, run] = part @ np.linalg.eigh(((inner + inner.T) / (2 * spread)).astype(float))[1][:, ::-1].astype(WIDE)
                solved = True
        if solved:
            off = one - x.T @ x
            turned = x.T @ a @ x
            values = np.diag(turned) / (1 - np.diag(off))
        else:
            off, turned = off[np.ix_(order, order)], turned[np.ix_(order, order)]
        gaps = values[None, :] - values[:, None]
        # A gap near rounding error would turn its two vectors at random; the small
        # solve has placed them, so they are only made orthogonal.
        known = np.abs(gaps) > 1e-13
        middle = (values[None, :] + values[:, None]) / 2
        # One half restores orthogonal unit vectors, the other turns them.
        turn = np.where(known, ((turned + turned.T) / 2 + middle * off) / np.where(known, gaps, 1), 0)
        fix = off / 2 + turn
        # Far from a solution a step can overshoot; shorter ones still lead there.
        fix /= max(WIDE(1), np.abs(fix).max() * 4)
        x = x + x @ fix
        if np.abs(fix).max() < 1e-17:
            break
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt(np.einsum("ij,ij->j", x, x))[order]
    signs = np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(a))])
    return values[order] * size, x * signs


def whiten(rows: DataFrame, vector: str, components: int = 8) -> DataFrame:
    """Whitened coordinates of every vector, one row for each of the first
    ``components`` directions of greatest variance: ``vec_id, component, n,
    deviation, whitened, explained, identity_error``.

    Entries are taken as whole numbers, ``floor(1024 * c) + 100000``.  ``n`` is the
    number of vectors and ``deviation`` the exact sum over all dimensions of
    ``(n * x - sum)**2``, null from 2**63.  ``explained`` is the direction's share of
    all variance, ``identity_error`` how far the covariance of the whitened
    coordinates is from the identity.  A direction without variance, as in a table
    of equal vectors, has null for ``whitened`` and 0 for ``explained``.

    Null vectors and those with null or non-finite entries are left out.  Repeated
    rows count each time.  Other columns are ignored.  No vectors give no rows.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    fine = finite_vectors(rows, vector).select("vec_id", vector)
    found = moments(fine, vector)
    if found is None:
        return rows.sparkSession.createDataFrame([], schema)
    values, directions = eigenvectors(found.covariance())
    n, width, total = found.count, len(found.sums), values.sum()
    count = min(components, width)
    varied = values[:count] > total * WIDE(1e-15)
    values = np.where(varied, values[:count], 1)
    project = np.where(varied, directions[:, :count] / np.sqrt(values), 0).astype(np.float64)
    explained = np.where(varied, values / (total or 1), 0).astype(np.float64)
    shift = np.array(found.shift)
    rest = np.array([float(_wide(s - n * m) / _wide(n)) for s, m in zip(found.sums, found.shift)])
    left = np.array([s - n * m for s, m in zip(found.sums, found.shift)], dtype=np.int64)

    def coordinates(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = _whole(vectors, width) - shift
        return whole, (whole - rest) @ project

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((count, count))
        for batch in batches:
            part = coordinates(batch.column(0))[1]
            cells += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count * count), pa.int32()), pa.array(cells.ravel())],
                                         ["cell", "value"])

    sums = fine.select(vector).mapInArrow(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    unit = np.array([r["value"] for r in sorted(sums.collect(), key=lambda r: r["cell"])]).reshape(count, count) / n
    error = float(np.abs(unit - np.diag(varied.astype(float))).max())

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, white = coordinates(batch.column(1))
            rows = len(whole)
            # 64-bit sums are right modulo 2**64, hence exact where the sum fits.
            with np.errstate(over="ignore"):
                far = whole * np.int64(n) - left
                deviation = (far * far).sum(axis=1)
            fits = (far.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
            yield pa.RecordBatch.from_arrays([
                pc.take(batch.column(0), pa.array(np.repeat(np.arange(rows), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * count, n)),
                pa.array(np.repeat(deviation, count), mask=np.repeat(~fits, count)),
                pa.array(white.ravel(), mask=np.tile(~varied, rows)),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(rows * count, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return fine.select(F.col("vec_id").cast("long").alias("vec_id"), vector).mapInArrow(emit, schema)
