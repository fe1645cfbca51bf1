"""Getis-Ord Gi* scoring of a space-time cube.

Input is a cube of occupied cells ``keys..., x, y, z, pickup_count`` plus the
inclusive bounds of the grid each key belongs to.  ``keys`` lets one job score
several independent cubes at once (one per study grid, one per month); with no
keys there is a single cube.

The statistic, for an occupied cell with neighbourhood sum S and weight W on a
grid of N cells whose counts have mean m and population deviation s (empty
cells counted as zero)::

    g = (S - m * W) / (s * sqrt((N * W - W^2) / (N - 1)))

S is the total of the 3 x 3 x 3 block around the cell, the cell included.
By default W is the number of block cells inside the grid minus one (26 inside,
17 on a face, 11 on an edge, 7 at a corner); ``weights='include_self'`` gives
the published form that counts the centre (27/18/12/8).  A zero divisor gives
a null score, ranked last.

Plan shape: the neighbourhood sum is an offset aggregation -- each occupied
cell sends its count to its 27 block positions and a grouped sum collects them
-- so it costs 27 rows per occupied cell and one shuffle instead of a band
self-join.  The same aggregation returns each cell's own count.  Its small
result is kept as a table, from which the moments of each cube are aggregated,
so the feed is read once and no task sees all cells.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcube.grid import BOUND_COLUMNS, DEFAULT_GRID, Grid
from heatcube.operators.ranking import rank_in_ranges
from heatcube.sources.tables import keep

EXCLUDE_SELF = "exclude_self"
INCLUDE_SELF = "include_self"

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def with_bounds(cells: DataFrame, grid: Grid) -> DataFrame:
    """Attach a single grid's bounds as literal columns."""
    return cells.withColumns({name: F.lit(value) for name, value in grid.bounds().items()})


def _num_cells() -> Column:
    widths = [
        (F.col(f"{axis}_max") - F.col(f"{axis}_min") + 1).cast("long") for axis in ("x", "y", "z")
    ]
    return widths[0] * widths[1] * widths[2]


def neighbor_weight(weights: str = EXCLUDE_SELF) -> Column:
    """W from ``x, y, z`` and the bound columns: block cells inside the grid."""
    inside = None
    for axis in ("x", "y", "z"):
        v, lo, hi = F.col(axis), F.col(f"{axis}_min"), F.col(f"{axis}_max")
        span = F.least(v + 1, hi) - F.greatest(v - 1, lo) + 1
        inside = span if inside is None else inside * span
    if weights == EXCLUDE_SELF:
        return (inside - 1).cast("int")
    if weights == INCLUDE_SELF:
        return inside.cast("int")
    raise ValueError(f"unknown weights {weights!r}")


def neighbor_counts(cells: DataFrame, grid: Grid = DEFAULT_GRID, weights: str = EXCLUDE_SELF) -> DataFrame:
    """Add ``neighbor_count`` (W) to cells of ``grid``."""
    return with_bounds(cells, grid).withColumn("neighbor_count", neighbor_weight(weights)).drop(*BOUND_COLUMNS)


def grid_moments(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per cube: ``total, total_sq, num_cells, mean, std``.

    ``counts`` carries the bound columns.  Empty cells count as zero, so the
    mean and deviation divide by the grid's cell count, not the occupied one.
    """
    c = F.col("pickup_count")
    grouped = counts.groupBy(*keys, *BOUND_COLUMNS).agg(
        F.sum(c).alias("total"), F.sum(c * c).alias("total_sq")
    )
    n = _num_cells()
    mean = F.col("total").cast("double") / n.cast("double")
    variance = F.col("total_sq").cast("double") / n.cast("double") - mean * mean
    return grouped.withColumns(
        {
            "num_cells": n,
            "mean": mean,
            "std": F.sqrt(F.greatest(variance, F.lit(0.0))),
        }
    )


# The 27 block offsets as one SQL array literal (built once, parsed by Spark).
_OFFSETS_SQL = "array(" + ", ".join(
    f"named_struct('dx', {dx}, 'dy', {dy}, 'dz', {dz})" for dx, dy, dz in _OFFSETS
) + ")"


def _offsets() -> Column:
    return F.expr(_OFFSETS_SQL)


def _spread(counts: DataFrame, carry: tuple[str, ...]) -> DataFrame:
    """Each cell's count sent to the 27 positions of its block, flagged at its own."""
    return counts.select(*carry, "x", "y", "z", "pickup_count", F.explode(_offsets()).alias("o")).select(
        *carry,
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        (F.col("z") + F.col("o.dz")).alias("z"),
        F.col("pickup_count"),
        ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)).alias("is_self"),
    )


def neighborhood_sums(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per occupied cell: ``keys..., [bounds...], x, y, z, pickup_count, neighbor_sum``.

    Each occupied cell sends its count to the 27 cells of its block; a grouped
    sum collects them.  Targets that did not receive their own (0, 0, 0)
    offset are empty cells and are dropped, so only occupied cells get a row.
    Partial aggregation runs before the shuffle.  Bound columns, when present,
    ride along (they are constant per cube, so they add no groups).
    """
    carry = tuple(keys) + tuple(c for c in BOUND_COLUMNS if c in counts.columns)
    sums = _spread(counts, carry).groupBy(*carry, "x", "y", "z").agg(
        F.sum("pickup_count").alias("neighbor_sum"),
        F.sum(F.when(F.col("is_self"), F.col("pickup_count"))).alias("own"),
    )
    return sums.filter(F.col("own").isNotNull()).select(
        *carry, "x", "y", "z", F.col("own").alias("pickup_count"), "neighbor_sum"
    )


def gi_score(s: Column, w: Column, n: Column, mean: Column, std: Column) -> Column:
    """The Gi* value, computed in doubles; null when the divisor is zero."""
    w_d, n_d = w.cast("double"), n.cast("double")
    spread = F.try_divide(n_d * w_d - w_d * w_d, n_d - F.lit(1.0))
    divisor = std * F.sqrt(spread)
    return F.try_divide(s.cast("double") - mean * w_d, divisor)


def score_cells(counts: DataFrame, keys: tuple[str, ...] = (), weights: str = EXCLUDE_SELF) -> DataFrame:
    """Score every occupied cell.

    ``counts``: ``keys..., x_min .. z_max, x, y, z, pickup_count``.  Returns
    ``keys..., x, y, z, pickup_count, neighbor_sum, neighbor_count, g_score``.

    The feed is read once: the neighbourhood aggregation also returns each
    cell's own count, and the small cube that it makes is kept and aggregated
    to one row of moments per cube.
    """
    return score_sums(neighborhood_sums(counts, keys), keys, weights)


def score_sums(sums: DataFrame, keys: tuple[str, ...] = (), weights: str = EXCLUDE_SELF) -> DataFrame:
    """Score cells that already carry ``pickup_count``, ``neighbor_sum`` and bounds."""
    cube = keep(sums.withColumn("_cube", F.struct(*keys, F.lit(0).alias("_"))), "cube")
    moments = grid_moments(cube, ("_cube",)).select("_cube", "num_cells", "mean", "std")
    joined = cube.join(moments, "_cube")
    return joined.withColumn("neighbor_count", neighbor_weight(weights)).select(
        *keys,
        "x",
        "y",
        "z",
        "pickup_count",
        "neighbor_sum",
        "neighbor_count",
        gi_score(F.col("neighbor_sum"), F.col("neighbor_count"), F.col("num_cells"), F.col("mean"), F.col("std")).alias("g_score"),
    )


def rank_order() -> list[Column]:
    """Best first: score descending with nulls last, then x, y, z ascending."""
    return [F.col("g_score").desc_nulls_last(), F.col("x").asc(), F.col("y").asc(), F.col("z").asc()]


#: Cells that one task ranks at most; larger cubes are ranked in ranges.
WINDOW_CELLS = 1_000_000


def rank_all(scored: DataFrame, keys: tuple[str, ...] = (), cells: int | None = None) -> DataFrame:
    """Add a gap-free ``rank`` from 1 within each cube.

    Without keys, ``cells`` bounds the number of rows.  Up to ``WINDOW_CELLS``
    one ordered window is the quickest way; more, or an unknown number, are
    ranked by all tasks together.
    """
    if not keys and (cells is None or cells > WINDOW_CELLS):
        return rank_in_ranges(scored, rank_order())
    window = Window.partitionBy(*keys).orderBy(*rank_order()) if keys else Window.orderBy(*rank_order())
    return scored.withColumn("rank", F.row_number().over(window))


def top_cells(scored: DataFrame, k: int = 50, keys: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` best cells of each cube with their ``rank`` (INT, from 1).

    With one cube this is a single take-ordered step (per-task top k, then a
    merge of k rows per task); with keys, a per-cube window whose rank filter
    Spark turns into a group limit before the shuffle.
    """
    if keys:
        window = Window.partitionBy(*keys).orderBy(*rank_order())
        ranked = scored.withColumn("rank", F.row_number().over(window).cast("int"))
        return ranked.filter(F.col("rank") <= k)
    best = scored.orderBy(*rank_order()).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())).cast("int"))


def all_grid_cells(spark, grid: Grid) -> DataFrame:
    """Every cell of ``grid`` as ``x, y, z``: ``grid.num_cells`` rows, from ``range``."""
    ny = grid.y_max - grid.y_min + 1
    nz = grid.z_max - grid.z_min + 1
    ids = spark.range(grid.num_cells)
    return ids.select(
        (F.lit(grid.x_min) + (F.col("id") / (ny * nz)).cast("long")).cast("int").alias("x"),
        (F.lit(grid.y_min) + ((F.col("id") / nz).cast("long") % ny)).cast("int").alias("y"),
        (F.lit(grid.z_min) + (F.col("id") % nz)).cast("int").alias("z"),
    )


def score_full_grid(spark, counts: DataFrame, grid: Grid = DEFAULT_GRID, weights: str = EXCLUDE_SELF) -> DataFrame:
    """Score every cell of ``grid``, empty ones included.

    ``counts``: occupied cells ``x, y, z, pickup_count``, read once.  Each
    occupied cell spreads its count to the block positions inside the grid
    (its own position flagged), and every grid cell gathers its sum and own
    count, zero when nothing reached it.  The moments are a window over the
    grid's cells.
    """
    inside = (
        F.col("x").between(grid.x_min, grid.x_max)
        & F.col("y").between(grid.y_min, grid.y_max)
        & F.col("z").between(grid.z_min, grid.z_max)
    )
    gathered = _spread(counts, ()).filter(inside).groupBy("x", "y", "z").agg(
        F.sum("pickup_count").alias("neighbor_sum"),
        F.sum(F.when(F.col("is_self"), F.col("pickup_count"))).alias("own"),
    )
    cells = all_grid_cells(spark, grid).join(gathered, ["x", "y", "z"], "left").select(
        "x",
        "y",
        "z",
        F.coalesce(F.col("own"), F.lit(0)).cast("long").alias("pickup_count"),
        F.coalesce(F.col("neighbor_sum"), F.lit(0)).cast("long").alias("neighbor_sum"),
    )
    return score_sums(with_bounds(cells, grid), weights=weights)
