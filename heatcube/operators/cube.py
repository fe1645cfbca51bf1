"""The space-time cube: pickups placed in cells and counted per cell.

Counting is a grouped count on (x, y, z).  Spark's partial aggregation
combines rows map-side before the shuffle, so a single busy cell (a taxi
stand holding a large share of the feed) costs one partial row per task, not
one shuffled row per pickup.  The number of cells is bounded by the grid's
cell count, whatever the size of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcube.functions.cells import cell_index, day_of_month, day_of_year_31, in_bounds, time_index
from heatcube.grid import DEFAULT_GRID, Grid


def assign_cells(pickups: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Add ``x, y, z`` for the grid's time axis (needs ``lon, lat, ts``)."""
    return pickups.withColumns(
        {
            "x": cell_index(F.col("lon")),
            "y": cell_index(F.col("lat")),
            "z": time_index(F.col("ts"), grid.z_axis),
        }
    )


def trip_cells(pickups: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Tag each typed pickup with its cell and whether it lies in ``grid``.

    Columns ``trip_id, received_at, x, y, z, day_of_year_31, in_grid``; z is the
    day of month.
    """
    tagged = pickups.withColumns(
        {
            "x": cell_index(F.col("lon")),
            "y": cell_index(F.col("lat")),
            "z": day_of_month(F.col("ts")),
            "day_of_year_31": day_of_year_31(F.col("ts")),
        }
    )
    return tagged.withColumn("in_grid", in_bounds(F.col("x"), F.col("y"), F.col("z"), grid)).select(
        "trip_id", "received_at", "x", "y", "z", "day_of_year_31", "in_grid"
    )


def clip_to_grid(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Keep rows whose (x, y, z) lie inside the grid's inclusive bounds."""
    return cells.filter(in_bounds(F.col("x"), F.col("y"), F.col("z"), grid))


def count_cells(pickups: DataFrame, grid: Grid = DEFAULT_GRID, keys: tuple[str, ...] = ()) -> DataFrame:
    """Pickups per occupied cell of ``grid``: ``keys..., x, y, z, pickup_count``.

    ``pickups`` needs ``lon, lat, ts``; rows outside the grid are dropped
    before the shuffle.  Optional ``keys`` (such as a month) split the cube.
    """
    cells = clip_to_grid(assign_cells(pickups, grid), grid)
    return cells.groupBy(*keys, "x", "y", "z").agg(F.count(F.lit(1)).alias("pickup_count"))


def grid_fates(parsed: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One fate per parsed trips row: bad_point, bad_time, in_grid, outside_grid.

    ``parsed`` comes from ``parse_trips``.  Returns ``fate, trip_rows`` with
    all four fates present (zero when none).
    """
    x = cell_index(F.col("lon"))
    y = cell_index(F.col("lat"))
    z = day_of_month(F.col("ts"))
    fate = (
        F.when(~F.col("point_ok"), F.lit("bad_point"))
        .when(~F.col("time_ok"), F.lit("bad_time"))
        .when(in_bounds(x, y, z, grid), F.lit("in_grid"))
        .otherwise(F.lit("outside_grid"))
    )
    # Conditional sums in one global aggregate: no shuffle beyond one row per task.
    fates = ["bad_point", "bad_time", "in_grid", "outside_grid"]
    totals = parsed.select(fate.alias("fate")).agg(
        *[F.count(F.when(F.col("fate") == f, F.lit(1))).alias(f) for f in fates]
    )
    stack = "stack(4, " + ", ".join(f"'{f}', `{f}`" for f in fates) + ") AS (fate, trip_rows)"
    return totals.selectExpr(stack)
