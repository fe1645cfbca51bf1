"""Gap-free ranks over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatcube.sources.tables import keep

#: Bits of a row number that count within its partition.
PLACE_BITS = 33


def rank_in_ranges(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` with ``rank`` from 1 in the given order, which must be the same for no two rows.

    The rows are cut into ranges of the order and each range is sorted by its
    own task.  A row's rank is its place there plus the rows of all ranges
    before, so only one row per range is ever put together.
    """
    numbered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    kept = keep(numbered, "ranked")
    part, place = F.shiftright("_at", PLACE_BITS), F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    sizes = kept.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select("_part", F.coalesce(earlier, F.lit(0)).alias("_before"))
    # One row per range is broadcast.
    joined = kept.join(F.broadcast(before), part == F.col("_part"))
    return joined.withColumn("rank", F.col("_before") + place + 1).drop("_at", "_part", "_before")
