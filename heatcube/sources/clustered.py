"""Typed pickups stored along a space-filling curve, so that a map section reads little of the table.

Parquet keeps the least and greatest value of each column for every row group.
Rows in the order of a Z-curve over longitude and latitude lie close together
in both, so these ranges are narrow, and a filter on a rectangle skips most row
groups without reading them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.operators.containment import points_in_rectangle

#: Shifts and masks that spread 32 bits over every other bit of 64.
SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555))
ROW_GROUP_BYTES = 8 << 20


def _spread_bits(value: Column) -> Column:
    return reduce(lambda v, step: v.bitwiseOR(F.shiftleft(v, step[0])).bitwiseAND(F.lit(step[1])), SPREAD, value)


def curve_position(lon: Column, lat: Column) -> Column:
    """Position on the Z-curve: the bits of both coordinates in turn.  Coordinates off the globe count as its edge."""
    def scaled(value: Column, reach: float) -> Column:
        share = (F.greatest(F.lit(-reach), F.least(F.lit(reach), value)) + reach) / (2 * reach)
        return F.floor(share * ((1 << 31) - 1)).cast("long")

    return F.shiftleft(_spread_bits(scaled(lon, 180.0)), 1).bitwiseOR(_spread_bits(scaled(lat, 90.0)))


def write_clustered(pickups: DataFrame, path: str, files: int | None = None, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write ``pickups``, which have valid ``lon, lat``, to ``path`` along the curve.

    ``files`` sets how many ranges of the curve there are; without it the
    session's shuffle partitions do.  ``path`` must not exist yet.
    """
    position = curve_position(F.col("lon"), F.col("lat"))
    ranged = pickups.repartitionByRange(files, position) if files else pickups.repartitionByRange(position)
    ranged.sortWithinPartitions(position).write.option("parquet.block.size", row_group_bytes).parquet(path)


def read_rectangle(spark: SparkSession, path: str, min_x: float, min_y: float, max_x: float, max_y: float) -> DataFrame:
    """The stored pickups inside one rectangle, edges included."""
    return points_in_rectangle(spark.read.parquet(path), min_x, min_y, max_x, max_y)
