"""Column expressions that place a pickup in a space-time cell."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatcube.grid import CELL_STEP, DAY_OF_YEAR, Grid


def cell_floor(coordinate: Column, step: float = CELL_STEP) -> Column:
    """Floor of the exact quotient ``coordinate / step``, as a DOUBLE.

    This is float floor division (the quotient of the double value by the
    double nearest ``step``), not ``floor(coordinate / step)``: the double
    0.01 lies slightly above one hundredth, so 40.75 gives 4074 where the
    rounded division would give 4075.  The remainder ``coordinate % step`` is
    exact in binary floating point, so ``coordinate - remainder`` is an exact
    multiple of the step and rounding its quotient recovers the integer.
    """
    step_lit = F.lit(float(step))
    remainder = coordinate % step_lit
    whole = F.rint((coordinate - remainder) / step_lit)
    return whole - F.when(remainder < 0, F.lit(1.0)).otherwise(F.lit(0.0))


def cell_index(coordinate: Column, step: float = CELL_STEP) -> Column:
    """``cell_floor`` as an INT; null beyond the INT range."""
    return cell_floor(coordinate, step).try_cast("int")


def day_of_month(ts: Column) -> Column:
    return F.dayofmonth(ts)


def day_of_year_31(ts: Column) -> Column:
    """Day index with 31 slots per month: 1 January is 1, 1 March is 63."""
    return (F.lit(31) * (F.month(ts) - 1) + F.dayofmonth(ts)).cast("int")


def time_index(ts: Column, z_axis: str) -> Column:
    return day_of_year_31(ts) if z_axis == DAY_OF_YEAR else day_of_month(ts)


def in_bounds(x: Column, y: Column, z: Column, grid: Grid) -> Column:
    """True when the cell lies inside the grid's inclusive bounds (never null)."""
    inside = (
        x.between(grid.x_min, grid.x_max)
        & y.between(grid.y_min, grid.y_max)
        & z.between(grid.z_min, grid.z_max)
    )
    return F.coalesce(inside, F.lit(False))
