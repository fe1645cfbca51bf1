"""Space-time grids: integer cell bounds on a fixed 0.01-degree step.

A cell is an integer triple (x, y, z). x and y are the longitude and latitude
floor-divided by the step; z is a day index (day of month, or the 31-slot day
of year). Bounds are inclusive on all three axes.
"""

from __future__ import annotations

from dataclasses import dataclass

DAY_OF_MONTH = "day_of_month"
DAY_OF_YEAR = "day_of_year"

# Cell step in degrees, shared by both spatial axes.
CELL_STEP = 0.01


@dataclass(frozen=True)
class Grid:
    """Inclusive integer bounds of an analysis grid and its time axis."""

    x_min: int = -7450
    x_max: int = -7370
    y_min: int = 4050
    y_max: int = 4090
    z_min: int = 1
    z_max: int = 31
    z_axis: str = DAY_OF_MONTH

    @property
    def num_cells(self) -> int:
        return (
            (self.x_max - self.x_min + 1)
            * (self.y_max - self.y_min + 1)
            * (self.z_max - self.z_min + 1)
        )

    def bounds(self) -> dict[str, int]:
        return {
            "x_min": self.x_min,
            "x_max": self.x_max,
            "y_min": self.y_min,
            "y_max": self.y_max,
            "z_min": self.z_min,
            "z_max": self.z_max,
        }


# The analysis grid: longitude -74.50..-73.70, latitude 40.50..40.90, days 1..31.
DEFAULT_GRID = Grid()

# The same box with a day-of-year time axis (31 slots per month, 1..372).
YEARLY_GRID = Grid(z_max=372, z_axis=DAY_OF_YEAR)

# The same box with the month as its time axis.
MONTHLY_GRID = Grid(z_max=12, z_axis="month")

BOUND_COLUMNS = ("x_min", "x_max", "y_min", "y_max", "z_min", "z_max")
