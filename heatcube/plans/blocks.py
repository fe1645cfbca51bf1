"""Hot blocks: a space-time scan for boxes of cells that hold far more pickups than an even spread.

A block of cells with c pickups, where e were expected, scores the log of its
likelihood ratio.  For a given number of cells the score grows with c, so for
each size only the fullest box matters.  Spark shares the ranges on the x axis
among its tasks; each task adds its slice of the cube up once and compares all
boxes in it by differences of running sums.

The cube has at most one number per grid cell, whatever the size of the feed,
and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.grid import DEFAULT_GRID, Grid
from heatcube.plans.cells import cell_counts

BLOCK = "x_min int, x_max int, y_min int, y_max int, z_min int, z_max int, pickup_count long, expected double, score double"
ORDER = ("x_min", "y_min", "z_min", "x_max", "y_max", "z_max")


def scores(count: np.ndarray, expected: np.ndarray, total: int) -> np.ndarray:
    """Log likelihood ratio of blocks with ``count`` pickups; 0 where no more than expected."""
    hot = count > expected
    c, e = np.where(hot, count, 1.0), np.where(hot, expected, 1.0)
    rest = np.where(total > c, total - c, 1.0)
    outside = np.where(total > c, rest * np.log(rest / np.where(total > c, total - e, 1.0)), 0.0)
    return np.where(hot, c * np.log(c / e) + outside, 0.0)


def _pairs(size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last index of each range, shorter ranges first."""
    first, last = np.triu_indices(size)
    order = np.lexsort((first, last - first))
    return first[order], last[order] + 1


def best_box(plane: np.ndarray, width: int, total: int, cells: int) -> tuple | None:
    """The best box of a slice that is ``width`` cells deep: score, y and z ranges, and pickups.

    ``plane`` has the slice's pickups by y and z.  None if no box scores.
    """
    ny, nz = plane.shape
    sums = np.zeros((ny + 1, nz + 1), dtype=np.int64)
    sums[1:, 1:] = plane.cumsum(axis=0).cumsum(axis=1)
    z_first, z_end = _pairs(nz)
    group = np.flatnonzero(np.diff(z_end - z_first, prepend=0))  # where the ranges get longer
    fullest = np.empty((ny, nz), dtype=np.int64)
    for height in range(1, ny + 1):
        rows = sums[height:] - sums[:-height]
        fullest[height - 1] = np.maximum.reduceat((rows[:, z_end] - rows[:, z_first]).max(axis=0), group)
    expected = total * (width * np.outer(np.arange(1, ny + 1), np.arange(1, nz + 1))) / cells
    found = scores(fullest, expected, total)
    best = found.max()
    if best <= 0:
        return None
    boxes = []
    for height, length in np.argwhere(found == best) + 1:
        held = sums[height:, length:] - sums[:-height, length:] - sums[height:, :-length] + sums[:-height, :-length]
        y, z = np.argwhere(held == fullest[height - 1, length - 1])[0]
        boxes.append((y, z, y + height - 1, z + length - 1, fullest[height - 1, length - 1], expected[height - 1, length - 1]))
    return best, *min(boxes)


def hot_blocks_of(counts: DataFrame, grid: Grid = DEFAULT_GRID, k: int = 5) -> DataFrame:
    """``rank``, bounds, ``pickup_count, expected, score`` of the k best blocks that share no cell.

    ``counts``: occupied cells ``x, y, z, pickup_count`` of ``grid``.  Rank 1
    is the best block of all, and each further one the best that is left.  Ties
    go to the smaller x_min, y_min, z_min, x_max, y_max and z_max, in this
    order.  Blocks that hold no more than expected have no rank.
    """
    spark = counts.sparkSession
    low = (grid.x_min, grid.y_min, grid.z_min)
    shape = tuple(high - start + 1 for start, high in zip(low, (grid.x_max, grid.y_max, grid.z_max), strict=True))
    cube = np.zeros(shape, dtype=np.int64)
    for x, y, z, count in counts.select("x", "y", "z", "pickup_count").collect():  # one row per grid cell at most
        cube[x - low[0], y - low[1], z - low[2]] = count
    total, ranked = int(cube.sum()), []
    first, end = _pairs(shape[0])
    slices = spark.createDataFrame(pd.DataFrame({"first": first, "end": end})).repartition(spark.sparkContext.defaultParallelism * 4)
    while total and len(ranked) < k:
        running = np.concatenate([np.zeros((1, *shape[1:]), dtype=np.int64), cube.cumsum(axis=0)])

        def search(parts: Iterator[pd.DataFrame], running: np.ndarray = running) -> Iterator[pd.DataFrame]:
            for part in parts:
                rows = []
                for a, b in part.itertuples(index=False):
                    if found := best_box(running[b] - running[a], b - a, total, grid.num_cells):
                        score, y0, z0, y1, z1, count, expected = found
                        x, y, z = low
                        rows.append((x + a, x + b - 1, y + y0, y + y1, z + z0, z + z1, count, expected, score))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in BLOCK.split(", ")])

        best = slices.mapInPandas(search, BLOCK).orderBy(F.desc("score"), *ORDER).first()
        if best is None:
            break
        ranked.append((len(ranked) + 1, *best))
        # Any box that meets a taken cell then holds fewer than no pickups.
        cube[tuple(slice(best[f"{a}_min"] - s, best[f"{a}_max"] - s + 1) for a, s in zip("xyz", low, strict=True))] = -total - 1
    return spark.createDataFrame(ranked, f"rank int, {BLOCK}")


def hot_blocks(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k hottest blocks of any size in the default grid."""
    return hot_blocks_of(cell_counts(spark, tables_dir), DEFAULT_GRID, k)
