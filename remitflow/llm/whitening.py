"""Embedding whitening from an exact, bit-sliced scatter matrix.

Every entry becomes a whole number on a fixed grid. Each batch of vectors is
turned into bit planes: one row of packed bits per dimension and binary digit,
of the numbers less the batch's minimum. The number of rows in which digit a of
one dimension and digit b of another are both set is the population count of the
two planes' AND, and weighs 2^(a+b) in the cross-product. Sums of cross-products
are whole numbers, so the scatter matrix is exact and doesn't depend on how rows
are split over tasks. It is centred as whole numbers too; only then is it
divided and its eigenvectors taken.

Odd input: vectors that are null or hold null or non-finite entries are left out,
as are vectors of another length than most. Repeated rows count each time. Where
all vectors are equal, or lie in fewer dimensions than they have entries, the
components without any variance are whitened to 0. Equal eigenvalues keep the order
of the eigenvalue routine. An empty table gives an empty result. Columns other than
those named may have any names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.vectors import matrix, usable

#: Grid steps per unit, and the number that stands for an entry of 0.
STEPS, ZERO = 64, 1_000_000
#: Vectors per block of bit planes.
BLOCK = 4096


def on_grid(column: pa.Array) -> np.ndarray:
    """Whole grid steps of a batch of vectors, without the constant ``ZERO``, which cancels in all that follows."""
    return np.floor(matrix(column) * STEPS).astype(np.int64)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Packed bits of non-negative ``numbers`` (rows x dimensions): dimension x digit x 64-bit word."""
    rows, width = numbers.shape
    digits = max(int(numbers.max()).bit_length(), 1)
    bits = (numbers.T[:, None, :] >> np.arange(digits)[:, None]) & 1
    padded = np.zeros((width, digits, -(-rows // 64) * 64), dtype=np.uint8)
    padded[:, :, :rows] = bits
    return np.packbits(padded, axis=2).view(np.uint64)


def cross_products(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact (sums, cross-products) over the rows of whole ``numbers``, as Python integers."""
    shift = numbers.min(axis=0)
    planes = bit_planes(numbers - shift)
    width, digits, words = planes.shape
    flat = planes.reshape(-1, words)
    weight = 1 << np.arange(digits, dtype=np.int64)
    shifted = np.zeros((width, width), dtype=object)
    for i in range(width):
        for a in range(digits):
            both = np.bitwise_count(flat[i * digits + a] & flat[i * digits:]).sum(axis=1, dtype=np.int64)
            shifted[i, i:] += (both.reshape(-1, digits) @ weight).astype(object) << a
    shifted = np.triu(shifted) + np.triu(shifted, 1).T
    sums = (np.bitwise_count(planes).sum(axis=2, dtype=np.int64) @ weight).astype(object)
    shift, rows = shift.astype(object), len(numbers)
    return sums + rows * shift, (shifted + np.outer(shift, sums) + np.outer(sums, shift)
                                 + rows * np.outer(shift, shift))


@dataclass
class Whitening:
    """Number of vectors fitted, sums on the grid, and components with their variances, largest first."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whiten(self, numbers: np.ndarray, count: int) -> np.ndarray:
        """The first ``count`` whitened components of grid ``numbers``."""
        variances = self.variances[:count]
        scale = np.where(variances > 0, 1 / np.sqrt(np.where(variances > 0, variances, 1)), 0)
        return (self.rows * numbers - self.sums) / self.rows @ self.components[:, :count] * scale


def fit(vectors: DataFrame, vector_col: str = "embedding") -> Whitening:
    """Whitening of all rows of ``vectors``, which must be usable.

    Each task returns the upper half of its cross-products, and Spark adds them
    up. What reaches the driver depends on the number of dimensions alone.
    """
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, products = 0, 0, 0
        for batch in batches:
            numbers = on_grid(batch.column(0))
            for start in range(0, len(numbers), BLOCK):
                block = numbers[start:start + BLOCK]
                more = cross_products(block)
                rows, sums, products = rows + len(block), sums + more[0], products + more[1]
        if rows:
            left, right = np.triu_indices(len(sums))
            keys = [np.concatenate([[-1], np.full(len(sums), -1), left]), np.concatenate([[-1], np.arange(len(sums)), right])]
            totals = [rows, *map(int, sums), *map(int, products[left, right])]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, keys), pa.array([str(t) for t in totals])], ["i", "j", "total"])

    parts = vectors.select(vector_col).mapInArrow(scatter, "i long, j long, total string")
    totals = {(r["i"], r["j"]): int(r["total"]) for r in parts.groupBy("i", "j").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    rows = totals.get((-1, -1), 0)
    if not rows:
        return Whitening(0, np.zeros(1, dtype=np.int64), np.zeros((1, 1)), np.zeros(1), 0.0)
    width = max(i for i, _ in totals) + 1
    covariance = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            centred = rows * totals[i, j] - totals[-1, i] * totals[-1, j]
            covariance[i, j] = covariance[j, i] = centred / rows ** 2
    variances, components = np.linalg.eigh(covariance)
    variances, components = variances[::-1], components[:, ::-1]
    # rounding leaves components without variance a little above or below 0
    variances = np.where(variances > variances[0] * width * np.finfo(float).eps, variances, 0.0)
    largest = components[np.abs(components).argmax(axis=0), np.arange(width)]
    return Whitening(rows, np.array([totals[-1, i] for i in range(width)]), components * np.sign(largest),
                     variances, float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening, count: int, vector_col: str = "embedding") -> float:
    """Largest entry by which the covariance of all whitened ``vectors`` differs from the identity."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            white = model.whiten(on_grid(batch.column(0)), count)
            white = np.column_stack([np.ones(len(white)), white])
            total = total + white.T @ white
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, total)], ["i", "j", "total"])

    if not model.rows:
        return 0.0
    parts = vectors.select(vector_col).mapInArrow(scatter, "i long, j long, total double").groupBy("i", "j").agg(
        F.sum("total").alias("total")).collect()
    size = max(r["i"] for r in parts) + 1
    total = np.zeros((size, size))
    for r in parts:
        total[r["i"], r["j"]] = r["total"]
    mean = total[0, 1:] / model.rows
    covariance = total[1:, 1:] / model.rows - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(size - 1)).max())


def squared_lengths(numbers: np.ndarray) -> list[int]:
    """Exact sum of squares of each row of whole numbers below 2^52 in size."""
    high, low = numbers >> 24, numbers & ((1 << 24) - 1)
    parts = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
    return [(int(a) << 48) + (int(b) << 25) + int(c) for a, b, c in zip(*parts)]


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """(id, n, deviation, whitened, explained, identity_error) of every usable row.

    ``whitened`` and ``explained`` are arrays over the first ``components``
    components. ``deviation`` is the exact squared distance from the mean, on
    the grid and times n squared.
    """
    vectors = usable(rows.select(id_col, vector_col), vector_col)
    model = fit(vectors, vector_col)
    count = min(components, len(model.variances))
    error = identity_error(vectors, model, count, vector_col)
    explained = (model.variances[:count] / (model.total_variance or 1)).tolist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = on_grid(batch.column(1))
            white = model.whiten(numbers, count)
            far = squared_lengths(model.rows * numbers - model.sums)
            offsets = pa.array(np.arange(len(white) + 1) * count, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([str(x) for x in far]), pa.ListArray.from_arrays(offsets, white.ravel())],
                [id_col, "deviation", "whitened"])

    id_type = rows.schema[id_col].dataType.simpleString()
    white = vectors.select(id_col, vector_col).mapInArrow(
        run, f"`{id_col}` {id_type}, deviation string, whitened array<double>")
    return white.select(
        id_col, F.lit(model.rows).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened", F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))
