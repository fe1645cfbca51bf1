"""Embedding whitening from exact integer cross-products.

Vector entries become whole numbers on a fixed grid.  Each task slices its
distinct vectors into bit planes: one bit of one dimension, packed over many
rows into 64-bit words.  The number of ones that two planes share, weighted by
their places, adds up to the exact cross-product of two dimensions.  Only these
totals leave the tasks.  They are centred as integers, so no precision is lost
before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.llm.common import read
from heatcube.sources.tables import keep

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Grid values lie this far from SHIFT at most, so that totals fit 38 digits.
FURTHEST = 1 << 48
#: Vectors sliced at once.
SLICE_ROWS = 8192
TOTALS = "i int, j int, total decimal(38,0)"


def grid_values(vectors: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have ``dims`` finite entries, and the grid values of those rows."""
    usable = pc.fill_null(pc.equal(pc.list_value_length(vectors), dims), False)
    entries = pc.cast(vectors.filter(usable).flatten(), pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    finite = np.isfinite(entries).all(axis=1)
    at = np.flatnonzero(usable.to_numpy(zero_copy_only=False))[finite]
    return at, np.clip(np.floor(entries[finite] * SCALE), -FURTHEST, FURTHEST).astype(np.int64) + SHIFT


def cross_products(values: np.ndarray) -> np.ndarray:
    """``values.T @ values`` in exact integers, by shared ones of bit planes."""
    rows, dims = values.shape
    low = values.min(axis=0)
    shifted = values - low
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.stack([(shifted >> bit) & 1 for bit in range(bits)]).astype(bool)  # bit, row, dimension
    packed = np.zeros((dims * bits, -(-rows // 64) * 8), dtype=np.uint8)
    packed[:, : -(-rows // 8)] = np.packbits(planes.transpose(2, 0, 1).reshape(dims * bits, rows), axis=1)
    words = packed.view(np.uint64)

    shared = np.zeros((dims * bits, dims * bits), dtype=np.int64)
    for plane in range(dims * bits):
        shared[plane, plane:] = np.bitwise_count(words[plane:] & words[plane]).sum(axis=1, dtype=np.int64)
    shared = np.maximum(shared, shared.T)

    # Python's integers where 64 bits could overflow.
    number = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    places = np.array([1 << bit for bit in range(bits)], dtype=number)
    rows_weighted = shared.astype(number).reshape(dims * bits, dims, bits) @ places
    products = (places @ rows_weighted.reshape(dims, bits, dims)).astype(object)

    sums = (shared.diagonal().astype(number).reshape(dims, bits) @ places).astype(object)
    low = low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _totals(dims: int):
    """Per task, the cross-products of its vectors with a 1 put after each: they hold the sums and the count too."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), dtype=object)
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                packed = batch["code"].slice(start, SLICE_ROWS).to_pylist()
                values = np.frombuffer(b"".join(packed), dtype=np.int64).reshape(-1, dims)
                total += cross_products(np.column_stack([values, np.ones(len(values), dtype=np.int64)]))
        i, j = np.triu_indices(dims + 1)
        columns = [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))]
        yield pa.RecordBatch.from_arrays(columns, names=["i", "j", "total"])

    return add_up


@dataclass(frozen=True)
class Whitening:
    """A fitted transform of vectors with ``dims`` entries.

    ``axes`` has a unit eigenvector per column and ``variances`` their
    eigenvalues, largest first; an axis without variance has NaN there.
    ``total_variance`` is the sum over all axes.  ``count`` and ``sums``
    describe the distinct vectors that were fitted.
    """

    dims: int
    count: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, values: np.ndarray) -> tuple[list[int | None], np.ndarray]:
        """Each row's exact deviation, None beyond 64 bits, and its whitened coordinates."""
        centre = np.array([s // self.count for s in self.sums], dtype=np.int64)
        rest = np.array([s % self.count for s in self.sums], dtype=np.int64)
        away = values - centre
        furthest = self.count * (int(np.abs(away).max(initial=0)) + 1)
        if self.dims * furthest**2 >= 1 << 63:
            away, rest = away.astype(object), rest.astype(object)
        centred = self.count * away - rest
        deviations = [d if d < 1 << 63 else None for d in (centred**2).sum(axis=1).tolist()]
        return deviations, centred.astype(np.float64) / self.count @ self.axes / np.sqrt(self.variances)


def _triangle(rows: DataFrame, size: int) -> np.ndarray:
    """The symmetric matrix whose upper half the tasks' totals add up to; its size depends on the dimensions only."""
    matrix = np.zeros((size, size), dtype=object)
    for i, j, total in rows.groupBy("i", "j").agg(F.sum("total")).collect():
        matrix[i, j] = matrix[j, i] = total
    return matrix


def distinct_codes(vectors: DataFrame, column: str, dims: int) -> DataFrame:
    """``code``: the grid values of each distinct usable vector, as bytes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, values = grid_values(batch[column], dims)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in values], pa.binary())], names=["code"])

    return vectors.select(column).mapInArrow(encode, "code binary").distinct()


def fit(codes: DataFrame, dims: int, components: int) -> Whitening | None:
    """The transform of the distinct vectors ``codes``; None if there are none."""
    totals = _triangle(codes.mapInArrow(_totals(dims), TOTALS), dims + 1)
    count, sums = int(totals[dims, dims]), [int(s) for s in totals[dims, :dims]]
    if not count:
        return None
    exact = [[(count * int(totals[i, j]) - sums[i] * sums[j]) / count**2 for j in range(dims)] for i in range(dims)]
    variances, axes = np.linalg.eigh(np.array(exact))
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    total = sum(exact[i][i] for i in range(dims))
    noise = total * dims * np.finfo(float).eps
    return Whitening(dims, count, sums, axes, np.where(variances > noise, variances, np.nan), total)


def identity_error(codes: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened distinct vectors is from the identity, by its worst entry."""
    size = int(np.isfinite(whitening.variances).sum())

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = np.frombuffer(b"".join(batch["code"].to_pylist()), dtype=np.int64).reshape(-1, whitening.dims)
            whitened = whitening.apply(values)[1][:, :size]
            total += whitened.T @ whitened
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], names=["i", "j", "total"])

    products = _triangle(codes.mapInArrow(multiply, "i int, j int, total double"), size).astype(float)
    return float(np.abs(products / whitening.count - np.eye(size)).max(initial=0.0))


def whiten(vectors: DataFrame, column: str = "embedding", components: int = 16) -> tuple[DataFrame, Whitening | None, float]:
    """The usable ``vectors`` with ``deviation`` and ``whitened``, the transform, and its identity error.

    Left out are null vectors and those with a null or non-finite entry, or
    with another length than most vectors have (the longer of two equally
    frequent lengths counts).  Each distinct vector of grid values is fitted
    once, so copies do not shift the axes.  ``deviation`` is the squared
    distance to the mean in units of 1 / count, exact, and null if it needs
    more than 64 bits.  ``whitened`` has ``components`` coordinates, fewer for
    shorter vectors, and null on an axis without variance.  Columns of these
    two names are replaced.
    """
    lengths = vectors.groupBy(F.size(column).alias("dims")).count().filter("dims > 0")
    common = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    carried = vectors.drop("deviation", "whitened")
    schema = f"{carried.schema.simpleString()[7:-1]}, deviation: bigint, whitened: array<double>"
    dims = common["dims"] if common else 1
    codes = keep(distinct_codes(vectors, column, dims), "whitening-codes")
    whitening = fit(codes, dims, components)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = grid_values(batch[column], dims)
            if whitening and len(at):
                deviations, whitened = whitening.apply(values)
                flat = pa.array(whitened.ravel(), from_pandas=True)  # NaN becomes null
                ends = pa.array(np.arange(len(at) + 1) * whitened.shape[1], pa.int32())
                own = [pa.array(deviations, pa.int64()), pa.ListArray.from_arrays(ends, flat)]
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, *own], names=[*batch.schema.names, "deviation", "whitened"])

    return carried.mapInArrow(transform, schema), whitening, identity_error(codes, whitening) if whitening else 0.0


def document_axes(spark: SparkSession, tables_dir: str, components: int = 16) -> DataFrame:
    """Every embedding on each of the strongest axes, one row per vector and component."""
    found, whitening, error = whiten(read(spark, tables_dir, "embeddings").select("vec_id", "embedding"), components=components)
    shares = [] if whitening is None else np.nan_to_num(whitening.variances / (whitening.total_variance or 1.0)).tolist()
    explained = F.array(*map(F.lit, shares)).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(whitening.count if whitening else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
