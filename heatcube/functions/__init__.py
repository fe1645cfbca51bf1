"""Column expressions and transforms: parsing raw feed text and placing pickups in cells."""

from heatcube.functions.cells import cell_index, day_of_month, day_of_year_31, in_bounds, time_index
from heatcube.functions.parsing import is_finite, with_point, with_rectangle, with_time

__all__ = [
    "cell_index",
    "day_of_month",
    "day_of_year_31",
    "in_bounds",
    "is_finite",
    "time_index",
    "with_point",
    "with_rectangle",
    "with_time",
]
