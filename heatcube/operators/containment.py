"""Point-in-rectangle range join without comparing every pair.

Each zone is cut into square bins and every point probes only the bin it falls
in, which turns the two-dimensional range join into an equi-join on the bin
followed by the exact inclusive test.  Bins come in levels: level ``l`` has
side ``base_bin * 4**l``, and each zone uses the finest level at which it
covers at most ``max_bins_per_zone`` bins.  So a city-wide rectangle costs a
handful of coarse bins instead of thousands of fine ones, and the exploded
zone side stays below ``max_bins_per_zone`` rows per zone.  A point carries
one bin per level in use (the levels in use are read from the zones, usually
one or two), so each (zone, point) pair is produced exactly once: a point has
one bin per level and a zone lives on one level only.

The zones of a bin are joined as one list, text columns included.  A pair then
costs one step along a list that lies in memory in one piece, where a row per
zone costs a lookup for each zone and another for its text.

The zone side is a dimension (rectangle files hold thousands of lines, not
billions).  Its exploded size is counted before planning: at most
``broadcast_rows`` rows are broadcast, so the point side is streamed through a
hash join with no shuffle at all -- and a hot spot holding a third of all
points costs nothing extra.  Beyond that bound the join shuffles both sides on
the bin.  The points are first counted per bin, and crowded bins are cut into
parts: each point goes to one of them and the bin's zones to all.  A crowded
place and a zone that covers everything are so spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatcube.sources.tables import keep

BASE_BIN = 0.01
#: For joins of many pickups: fewer zones of a bin miss a pickup in it.
FINE_BIN = 0.0025
LEVEL_FACTOR = 4
MAX_LEVEL = 12
# Level of zones too wide even for the coarsest bins (absurd coordinates): they
# share one bin that every point probes, so the test is a plain range check.
UNBINNED = -1
ZONE_COLUMNS = ("zone_id", "min_x", "min_y", "max_x", "max_y")
BIN = ("level", "bx", "by")
#: Points of one bin that a task of a shuffled join gets, about.
CROWD = 1_000_000
#: Zones of one bin that are joined as one list, about, at most.
LONG_LIST = 50_000


@dataclass(frozen=True)
class ZoneBins:
    """Zones exploded to bins, ready to join: ``level, bx, by, zone_id, bounds`` and the ``carried`` columns.

    The zones of each bin make up to ``lists`` lists.
    """

    bins: DataFrame
    levels: tuple[int, ...]
    broadcast: bool
    crowd: int = CROWD
    carried: tuple[str, ...] = ()
    lists: int = 1


def _bin(value: Column, size: float | None) -> Column:
    # floor() of a double saturates instead of failing, so absurd coordinates
    # land in far-away bins that no zone covers.  Level UNBINNED has one bin.
    if size is None:
        return F.lit(0).cast("long")
    return F.floor(value / F.lit(size))


def _bin_size(level: int, base_bin: float) -> float | None:
    return None if level == UNBINNED else base_bin * (LEVEL_FACTOR**level)


def _finest_level(base_bin: float, max_bins_per_zone: int) -> Column:
    """The finest level at which the zone covers at most ``max_bins_per_zone`` bins.

    Bin counts are computed in doubles: bins of absurd coordinates saturate,
    and their difference must not overflow.  Zones that fit no level get
    ``UNBINNED``.
    """

    def span(lo: str, hi: str) -> str:
        size = f"({base_bin!r} * pow({LEVEL_FACTOR}, l))"
        return f"(CAST(floor({hi} / {size}) AS DOUBLE) - CAST(floor({lo} / {size}) AS DOUBLE) + 1)"

    fits = f"{span('min_x', 'max_x')} * {span('min_y', 'max_y')} <= {max_bins_per_zone}"
    return F.expr(f"coalesce(array_min(filter(sequence(0, {MAX_LEVEL}), l -> {fits})), {UNBINNED})")


def bin_zones(
    zones: DataFrame,
    base_bin: float = BASE_BIN,
    max_bins_per_zone: int = 64,
    broadcast_rows: int = 2_000_000,
    crowd: int = CROWD,
    carry: tuple[str, ...] = (),
    long_list: int = LONG_LIST,
) -> ZoneBins:
    """Explode parsed zones (``zone_id, min_x, min_y, max_x, max_y``) to bins.

    The columns named in ``carry`` go along and come out of the inner join.
    Runs one small aggregation over the zones to learn the levels in use and
    the exploded row count, which decides broadcast versus shuffle.
    """
    columns = (*ZONE_COLUMNS, *carry)
    leveled = zones.select(*columns).withColumn("level", _finest_level(base_bin, max_bins_per_zone))

    size = F.lit(base_bin) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("level"))
    binned = F.col("level") != UNBINNED

    def edge(c: str) -> Column:
        return F.when(binned, F.floor(F.col(c) / size)).otherwise(F.lit(0).cast("long"))

    with_range = leveled.withColumns(
        {"bx0": edge("min_x"), "bx1": edge("max_x"), "by0": edge("min_y"), "by1": edge("max_y")}
    )
    stats = with_range.agg(
        F.sort_array(F.collect_set("level")).alias("levels"),
        F.sum((F.col("bx1") - F.col("bx0") + 1) * (F.col("by1") - F.col("by0") + 1)).alias("rows"),
    ).collect()[0]
    levels = tuple(int(v) for v in (stats["levels"] or []))
    rows = int(stats["rows"] or 0)

    bins = with_range.select(
        "level",
        F.explode(F.sequence("bx0", "bx1")).alias("bx"),
        "by0",
        "by1",
        *columns,
    ).select("level", "bx", F.explode(F.sequence("by0", "by1")).alias("by"), *columns)
    small = rows <= broadcast_rows
    return ZoneBins(F.broadcast(bins) if small else bins, levels, small, crowd, carry, rows // long_list + 1)


def on_level(level: int, base_bin: float) -> Column:
    """The bin of ``lon, lat`` at ``level``, as a struct."""
    size = _bin_size(level, base_bin)
    return F.struct(F.lit(level).alias("level"), _bin(F.col("lon"), size).alias("bx"), _bin(F.col("lat"), size).alias("by"))


def _point_bins(points: DataFrame, levels: tuple[int, ...], base_bin: float) -> DataFrame:
    """Each point once per level in use, with its bin on that level."""
    if not levels:
        return points.withColumns({"level": F.lit(0), "bx": F.lit(None).cast("long"), "by": F.lit(None).cast("long")})
    if len(levels) == 1:
        size = _bin_size(levels[0], base_bin)
        return points.withColumns(
            {"level": F.lit(levels[0]), "bx": _bin(F.col("lon"), size), "by": _bin(F.col("lat"), size)}
        )
    per_level = F.array(*[on_level(lv, base_bin) for lv in levels])
    return points.withColumn("_b", F.explode(per_level)).withColumns(
        {"level": F.col("_b.level"), "bx": F.col("_b.bx"), "by": F.col("_b.by")}
    ).drop("_b")


def split_crowds(probe: DataFrame, zone_bins: ZoneBins) -> tuple[DataFrame, DataFrame]:
    """Points and zone bins with ``part``: crowded bins are cut into parts of about ``crowd`` points.

    There are fewer crowded bins than points divided by ``crowd``, for each
    level in use, so their table stays small.
    """
    counts = probe.groupBy(*BIN).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > zone_bins.crowd)
    crowds = keep(counts.select(*BIN, F.ceil(F.col("n") / zone_bins.crowd).alias("parts")), "crowded-bins")
    parts = F.coalesce("parts", F.lit(1))
    # The row number spreads points that are equal in all columns.
    cut = probe.withColumn("_row", F.monotonically_increasing_id()).join(crowds, list(BIN), "left")
    copied = zone_bins.bins.join(crowds, list(BIN), "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return cut.withColumn("part", F.pmod(F.xxhash64("_row"), parts)).drop("_row", "parts"), copied.drop("parts")


def _sides(points: DataFrame, zone_bins: ZoneBins, base_bin: float) -> tuple[DataFrame, DataFrame, list[str]]:
    """Points and zone bins, and the columns in which they must agree."""
    probe = _point_bins(points, zone_bins.levels, base_bin)
    if zone_bins.broadcast:
        return probe, zone_bins.bins, [*BIN]
    return *split_crowds(probe, zone_bins), [*BIN, "part"]


def contains(points_alias: str = "p", zones_alias: str = "z") -> Column:
    p, z = points_alias, zones_alias
    return (
        (F.col(f"{p}.level") == F.col(f"{z}.level"))
        & (F.col(f"{p}.bx") == F.col(f"{z}.bx"))
        & (F.col(f"{p}.by") == F.col(f"{z}.by"))
        & F.col(f"{p}.lon").between(F.col(f"{z}.min_x"), F.col(f"{z}.max_x"))
        & F.col(f"{p}.lat").between(F.col(f"{z}.min_y"), F.col(f"{z}.max_y"))
    )


def join_points_to_zones(points: DataFrame, zone_bins: ZoneBins, base_bin: float = BASE_BIN) -> DataFrame:
    """Every (point, zone) pair with the point inside the zone, edges included.

    ``points`` needs ``lon, lat``; its other columns are kept.  Adds
    ``zone_id`` and the columns that the bins carry.  Duplicates on either side
    each give their own pairs.
    """
    probe, bins, place = _sides(points, zone_bins, base_bin)
    zone = F.struct(*ZONE_COLUMNS, *zone_bins.carried)
    share = F.pmod(F.xxhash64("zone_id"), F.lit(zone_bins.lists)).alias("_share")
    lists = bins.groupBy(*place, share).agg(F.collect_list(zone).alias("_zones")).drop("_share")
    met = probe.join(F.broadcast(lists) if zone_bins.broadcast else lists, place)
    pairs = met.select(*points.columns, F.explode("_zones").alias("_zone"))
    inside = F.col("lon").between(F.col("_zone.min_x"), F.col("_zone.max_x"))
    inside &= F.col("lat").between(F.col("_zone.min_y"), F.col("_zone.max_y"))
    return pairs.filter(inside).select(*points.columns, *[f"_zone.{c}" for c in ("zone_id", *zone_bins.carried)])


def match_points_to_zones(points: DataFrame, zone_bins: ZoneBins, base_bin: float = BASE_BIN) -> DataFrame:
    """Like ``join_points_to_zones`` but keeps unmatched points (null ``zone_id``).

    With several levels a point can appear once per level without a match;
    callers aggregate per point and ignore the nulls.
    """
    probe, bins, _ = _sides(points, zone_bins, base_bin)
    test = contains() if zone_bins.broadcast else contains() & (F.col("p.part") == F.col("z.part"))
    met = probe.alias("p").join(bins.alias("z"), test, "left")
    return met.select(*[F.col(f"p.{c}") for c in points.columns], "z.zone_id")


def _fills_bin(size: float | None) -> Column:
    """True when a zone holds all of its bin ``bx, by``: bins between a zone's outer ones lie inside it."""
    if size is None:
        return F.lit(False)
    inner = [(F.col(b) > _bin(F.col(lo), size)) & (F.col(b) < _bin(F.col(hi), size)) for b, lo, hi in (("bx", "min_x", "max_x"), ("by", "min_y", "max_y"))]
    return inner[0] & inner[1]


def list_zones(points: DataFrame, zone_bins: ZoneBins, base_bin: float = BASE_BIN) -> DataFrame:
    """``points`` with ``zone_ids``: the ids of all zones holding each point, ascending, without repeats.

    For zones that may be broadcast.  Each level is one lookup of the zones in
    the point's bin, so every point stays one row.  Zones that fill the bin are
    listed by id alone and taken as they are; only the others are tested.
    """
    inside = "transform(filter(_edges, z -> lon BETWEEN z.min_x AND z.max_x AND lat BETWEEN z.min_y AND z.max_y), z -> z.zone_id)"
    found = points.withColumn("zone_ids", F.array().cast(T.ArrayType(T.LongType(), containsNull=False)))
    for lv in zone_bins.levels:
        size = _bin_size(lv, base_bin)
        zones = zone_bins.bins.filter((F.col("level") == lv) & F.col("zone_id").isNotNull())
        # No id is null here; saying so in the type lets Spark sort the lists as plain numbers.
        typed = zones.withColumns({"zone_id": F.coalesce("zone_id", F.lit(0)), "_fills": _fills_bin(size)})
        lists = typed.groupBy(F.col("bx").alias("_bx"), F.col("by").alias("_by")).agg(
            F.collect_list(F.when(F.col("_fills"), F.col("zone_id"))).alias("_whole"),
            F.collect_list(F.when(~F.col("_fills"), F.struct(*ZONE_COLUMNS))).alias("_edges"),
        )
        here = (_bin(F.col("lon"), size) == F.col("_bx")) & (_bin(F.col("lat"), size) == F.col("_by"))
        ids = F.when(F.col("_edges").isNull(), F.col("zone_ids")).otherwise(F.concat("zone_ids", "_whole", F.expr(inside)))
        found = found.join(F.broadcast(lists), here, "left").withColumn("zone_ids", ids).drop("_bx", "_by", "_whole", "_edges")
    return found.withColumn("zone_ids", F.sort_array(F.array_distinct("zone_ids")))


def points_outside_zones(points: DataFrame, zone_bins: ZoneBins, base_bin: float = BASE_BIN) -> DataFrame:
    """Points inside no zone: one anti-join per level, chained in one stage."""
    rest = points
    for lv in zone_bins.levels:
        size = _bin_size(lv, base_bin)
        probe = rest.withColumns(
            {"level": F.lit(lv), "bx": _bin(F.col("lon"), size), "by": _bin(F.col("lat"), size)}
        ).alias("p")
        level_bins = zone_bins.bins.filter(F.col("level") == lv).alias("z")
        rest = probe.join(level_bins, contains(), "left_anti").drop("level", "bx", "by")
    return rest


def inside_some_zone(zone_bins: ZoneBins, base_bin: float = BASE_BIN) -> Column:
    """True where the row's ``lon, lat`` lies inside at least one zone.

    One existence test per level in use, each an equi-join on the bin plus
    the exact bounds, so a row inside several zones is still one row and
    needs no grouping afterwards.  Null coordinates match nothing.  Use it in
    a filter or an aggregate: Spark 4.1 fails to plan a subquery test in a
    plain projection over a union of inputs.
    """
    lon, lat = F.col("lon").outer(), F.col("lat").outer()
    tests = []
    for lv in zone_bins.levels:
        size = _bin_size(lv, base_bin)
        z = zone_bins.bins.filter(F.col("level") == lv)
        hit = (
            (F.col("bx") == _bin(lon, size))
            & (F.col("by") == _bin(lat, size))
            & lon.between(F.col("min_x"), F.col("max_x"))
            & lat.between(F.col("min_y"), F.col("max_y"))
        )
        tests.append(z.where(hit).exists())
    return reduce(lambda a, b: a | b, tests) if tests else F.lit(False)


def points_in_rectangle(points: DataFrame, min_x: float, min_y: float, max_x: float, max_y: float) -> DataFrame:
    """Range filter for one rectangle, edges included."""
    return points.filter(F.col("lon").between(min_x, max_x) & F.col("lat").between(min_y, max_y))
