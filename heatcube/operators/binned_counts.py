"""Pickups counted per zone without a row for each pickup inside it.

Pickups and zones share a grid of small bins.  A bin that lies inside a zone
adds its total, whatever it holds; only bins on a zone's edge need the exact
test.  So a city-wide rectangle costs one row per occupied bin and the pickups
along its border, where a plain join would make a row of every pickup.

Both parts come from one pass over the pickups: each goes to the total of its
own bin, and to the zones whose edge bins hold it.  The edge bins are broadcast
behind a count of their rows, and everything is aggregated before the shuffle.

Bin numbers never fall as a coordinate grows.  A pickup in a bin above a zone's
lowest and below its highest is therefore inside, rounding included.  Wide
zones use coarser bins, each made of 4 x 4 finer ones, so that the number of
their edge bins is bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatcube.operators.containment import bin_zones, contains, join_points_to_zones

#: Side of the finest bins, in degrees.
BASE_BIN = 0.000625
#: Coordinates further out, in bins, share the outermost bins.
FURTHEST = float(1 << 40)
COARSEST = 20
EDGE_BINS_PER_ZONE = 512
BROADCAST_ROWS = 2_000_000
#: Whole bins find the zones around them through blocks of 16 x 16 bins of the zone's level.
BLOCK_BITS = 4
#: Marks rows that look for no zone; no bin has this level.
ELSEWHERE = -2


def bin_number(coordinate: Column) -> Column:
    return F.floor(F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), coordinate / F.lit(BASE_BIN))))


@dataclass(frozen=True)
class ZoneEdges:
    """Zones with the outer bins of each, ready to count in.

    ``small`` tells whether the edge bins, and with them one row per zone, may
    be broadcast.
    """

    zones: DataFrame
    levels: tuple[int, ...]
    small: bool


def find_edges(zones: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> ZoneEdges:
    """Lay ``zones`` (``zone_id`` and ordered bounds) out on the bins.

    Each zone gets ``level`` and the numbers ``x0, x1, y0, y1`` of its outer
    bins at that level.  Runs one or two small aggregations over the zones.
    """
    bounds = ("min_x", "min_y", "max_x", "max_y")
    numbers = {"min_x": "x0", "max_x": "x1", "min_y": "y0", "max_y": "y1"}
    base = zones.select("zone_id", *bounds, *[bin_number(F.col(c)).alias(n) for c, n in numbers.items()])
    around = "2 * (shiftright(x1, 2 * l) - shiftright(x0, 2 * l) + shiftright(y1, 2 * l) - shiftright(y0, 2 * l) + 2)"
    # With very many zones the finest bins are left out, so that the edge bins can still be broadcast.
    for lowest in (0, 1):
        finest = F.expr(f"array_min(filter(sequence({lowest}, {COARSEST}), l -> {around} <= {EDGE_BINS_PER_ZONE}))")
        edged = base.withColumn("level", finest).withColumns({n: F.expr(f"shiftright({n}, 2 * level)") for n in numbers.values()})
        stats = edged.agg(F.sort_array(F.collect_set("level")).alias("levels"), F.sum(F.expr("2 * (x1 - x0 + y1 - y0 + 2)")).alias("rows")).first()
        small = (stats["rows"] or 0) <= broadcast_rows
        if small:
            break
    return ZoneEdges(edged, tuple(stats["levels"]), small)


def _edge_bins(edged: DataFrame) -> DataFrame:
    """``level, bx, by`` and the zone, for each bin that the zone's edge may cross."""
    sides = """flatten(array(
        transform(sequence(y0, y1), y -> struct(x0 AS bx, y AS by)),
        if(x1 > x0, transform(sequence(y0, y1), y -> struct(x1 AS bx, y AS by)), array()),
        if(x1 > x0 + 1, transform(sequence(x0 + 1, x1 - 1), x -> struct(x AS bx, y0 AS by)), array()),
        if(x1 > x0 + 1 AND y1 > y0, transform(sequence(x0 + 1, x1 - 1), x -> struct(x AS bx, y1 AS by)), array())))"""
    bins = edged.withColumn("bin", F.explode(F.expr(sides)))
    return bins.select("level", "bin.bx", "bin.by", "zone_id", "min_x", "min_y", "max_x", "max_y")


def _insides(edged: DataFrame) -> DataFrame:
    """The zones' insides as boxes of base bins, once for each block that they touch; never more rows than edge bins."""
    blocks = edged.filter("x1 > x0 + 1 AND y1 > y0 + 1").withColumns(
        {
            "bx": F.explode(F.expr(f"sequence(shiftright(x0 + 1, {BLOCK_BITS}), shiftright(x1 - 1, {BLOCK_BITS}))")),
            "by0": F.expr(f"shiftright(y0 + 1, {BLOCK_BITS})"),
        }
    )
    return blocks.withColumn("by", F.explode(F.expr(f"sequence(by0, shiftright(y1 - 1, {BLOCK_BITS}))"))).selectExpr(
        "level", "bx", "by", "zone_id",
        "shiftleft(x0 + 1, 2 * level) AS min_x", "shiftleft(x1, 2 * level) - 1 AS max_x",
        "shiftleft(y0 + 1, 2 * level) AS min_y", "shiftleft(y1, 2 * level) - 1 AS max_y",
    )


def _place(level: int, block_bits: int = 0) -> Column:
    """The bin at ``level``, or the block of bins, that holds base bin ``x, y``."""
    shift = 2 * max(level, 0) + block_bits
    return F.struct(F.lit(level).alias("level"), F.shiftright("x", shift).alias("bx"), F.shiftright("y", shift).alias("by"))


def meet_edges(points: DataFrame, edges: ZoneEdges, keys: tuple[str, ...] = ()) -> DataFrame:
    """``keys..., level, bx, by, zone_id``: each point once in its own bin, and once for each zone whose edge bins show it inside.

    The first kind has level ``ELSEWHERE`` and no zone.
    """
    numbered = points.select("lon", "lat", *keys, bin_number(F.col("lon")).alias("x"), bin_number(F.col("lat")).alias("y"))
    placed = numbered.withColumn("at", F.explode(F.array(*map(_place, [ELSEWHERE, *edges.levels]))))
    probe = placed.select("lon", "lat", *keys, "at.*").alias("p")
    met = probe.join(F.broadcast(_edge_bins(edges.zones)).alias("z"), contains(), "left")
    columns = [F.col(f"p.{c}") for c in (*keys, "level", "bx", "by")]
    return met.filter((F.col("p.level") == ELSEWHERE) | F.col("z.zone_id").isNotNull()).select(*columns, "z.zone_id")


def count_in_zones(points: DataFrame, edges: ZoneEdges, keys: tuple[str, ...] = ()) -> DataFrame:
    """``zone_id, keys..., count``: pickups inside each zone, borders included, where there are any.

    ``points`` has valid ``lon, lat`` and the ``keys``.  Zones too many for
    their edge bins to be broadcast are joined pair by pair.
    """
    if not edges.small:
        zones = edges.zones.select("zone_id", "min_x", "min_y", "max_x", "max_y")
        pairs = join_points_to_zones(points.select("lon", "lat", *keys), bin_zones(zones, broadcast_rows=0))
        return pairs.groupBy("zone_id", *keys).agg(F.count(F.lit(1)).alias("count"))

    own = F.col("level") == ELSEWHERE
    totals = (
        meet_edges(points, edges, keys)
        .groupBy("zone_id", *keys, F.when(own, F.col("bx")).alias("x"), F.when(own, F.col("by")).alias("y"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # The totals of whole bins look for the zones around them; counts on edges have theirs already.
    done = F.struct(F.lit(ELSEWHERE).alias("level"), F.lit(0).cast("long").alias("bx"), F.lit(0).cast("long").alias("by"))
    blocks = F.array(*[_place(level, BLOCK_BITS) for level in edges.levels or [0]])
    seeking = totals.withColumn("at", F.explode(F.when(F.col("zone_id").isNotNull(), F.array(done)).otherwise(blocks)))
    probe = seeking.select(F.col("zone_id").alias("own_zone"), *keys, F.col("x").alias("lon"), F.col("y").alias("lat"), "count", "at.*")
    met = probe.alias("p").join(F.broadcast(_insides(edges.zones)).alias("z"), contains(), "left")
    counted = met.select(F.coalesce("own_zone", "z.zone_id").alias("zone_id"), *keys, "count")
    return counted.filter("zone_id IS NOT NULL").groupBy("zone_id", *keys).agg(F.sum("count").alias("count"))
