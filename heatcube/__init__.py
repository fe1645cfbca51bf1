"""heatcube: hot-zone counts and Getis-Ord Gi* hot-cell ranking on Spark.

Point events (taxi pickups) are parsed from a raw delimited feed, matched to
query rectangles with a binned range join, and binned into a longitude x
latitude x day cube whose cells are ranked by the Gi* statistic.  Every
operator is a DataFrame-to-DataFrame function built from Spark's built-in
expressions.
"""

from heatcube.grid import DEFAULT_GRID, YEARLY_GRID, Grid

__all__ = ["DEFAULT_GRID", "YEARLY_GRID", "Grid"]
