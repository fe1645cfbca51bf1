"""Hot-zone jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.operators import zones as zone_ops
from heatcube.operators.containment import bin_zones, join_points_to_zones, points_in_rectangle as in_box
from heatcube.operators.feed import latest_versions
from heatcube.operators.ingest import ingest_zones, parse_points, valid_points
from heatcube.plans.cells import hot_cells, typed_pickups
from heatcube.functions.cells import cell_floor
from heatcube.functions.parsing import with_rectangle
from heatcube.sources.clustered import read_rectangle, write_clustered
from heatcube.sources.tables import new_run_dir, read_trips, read_zones
from heatcube.plans import sql_parts as _sql


def typed_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_zones(read_zones(spark, tables_dir))


def pickup_points(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a valid pickup point (time not read): ``keep..., lon, lat``."""
    return valid_points(read_trips(spark, tables_dir, (*keep, "pickup_point")), keep)


def hot_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rectangle, count`` ordered by rectangle text."""
    return zone_ops.hot_zones(pickup_points(spark, tables_dir), typed_zones(spark, tables_dir))


def zone_point_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (zone line, trips row) pair with the point inside the zone."""
    bins = bin_zones(typed_zones(spark, tables_dir), carry=("rectangle",))
    pairs = join_points_to_zones(pickup_points(spark, tables_dir, ("trip_id",)), bins)
    return pairs.select("zone_id", "rectangle", "trip_id", "lon", "lat")


def points_in_rectangle(
    spark: SparkSession, tables_dir: str, rectangle: str = "-73.98,40.76,-74.00,40.75"
) -> DataFrame:
    """Valid pickups inside one rectangle given as text (corners in any order)."""
    points = pickup_points(spark, tables_dir, ("trip_id", "received_at"))
    return in_box(points, *_bounds(spark, rectangle))


def _bounds(spark: SparkSession, rectangle: str) -> tuple[float, float, float, float]:
    # The parameter goes through the same parser as rectangle files.
    parsed = with_rectangle(spark.range(1).select(F.lit(rectangle).alias("rectangle"))).first()
    if parsed["reason"] is not None:
        raise ValueError(f"malformed rectangle {rectangle!r}: {parsed['reason']}")
    return parsed["min_x"], parsed["min_y"], parsed["max_x"], parsed["max_y"]


def stored_points_in_rectangle(
    spark: SparkSession, tables_dir: str, rectangle: str = "-73.98,40.76,-74.00,40.75", store: str | None = None
) -> DataFrame:
    """As ``points_in_rectangle``, read from pickups stored along a space-filling curve.

    Without the folder of such a ``store``, a new one is written first.  From
    an existing one only the parts are read that the rectangle may touch.
    """
    bounds = _bounds(spark, rectangle)
    if store is None:
        store = new_run_dir(spark, "pickups-by-place")
        write_clustered(pickup_points(spark, tables_dir, ("trip_id", "received_at")), store)
    return read_rectangle(spark, store, *bounds)


def zone_counts_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_ops.zone_counts_all(pickup_points(spark, tables_dir), typed_zones(spark, tables_dir))


def zone_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_ops.zone_daily_counts(typed_pickups(spark, tables_dir), typed_zones(spark, tables_dir))


def zone_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_ops.zone_hourly_profile(typed_pickups(spark, tables_dir), typed_zones(spark, tables_dir))


def top_zones(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return zone_ops.top_zones(pickup_points(spark, tables_dir), typed_zones(spark, tables_dir), k)


def zone_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_points(read_trips(spark, tables_dir, ("pickup_point",)))
    return zone_ops.zone_coverage(parsed, typed_zones(spark, tables_dir))


def zone_distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = pickup_points(spark, tables_dir, ("trip_id",))
    return zone_ops.zone_distinct_trips(points, typed_zones(spark, tables_dir))


def zone_cell_overlap(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """``rectangle, rank, x, y, z``: the k hottest cells whose square each rectangle touches."""
    hot = hot_cells(spark, tables_dir, k).select("rank", "x", "y", "z")
    zones = typed_zones(spark, tables_dir).select("rectangle", "min_x", "min_y", "max_x", "max_y").distinct()
    touches = F.col("x").between(cell_floor(F.col("min_x")), cell_floor(F.col("max_x")))
    touches &= F.col("y").between(cell_floor(F.col("min_y")), cell_floor(F.col("max_y")))
    # k rows at most are broadcast.
    return zones.join(F.broadcast(hot), touches).select("rectangle", "rank", "x", "y", "z")


def box_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_ops.box_counts(pickup_points(spark, tables_dir), typed_zones(spark, tables_dir))


def approx_zone_distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zone_ops.approx_distinct_points(pickup_points(spark, tables_dir), typed_zones(spark, tables_dir))


def trip_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip's latest pickup point with the ids of all zones holding it."""
    # Three narrow columns: one aggregation by trip id beats a selective second pass.
    latest = latest_versions(
        read_trips(spark, tables_dir, ("trip_id", "received_at", "pickup_point"))
    )
    points = parse_points(latest).filter("point_ok").select("trip_id", "lon", "lat")
    return zone_ops.trip_zone_ids(points, typed_zones(spark, tables_dir))


# SQL statements of what these jobs return, for checking them against DuckDB.

_BASE = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.POINTS, _sql.PARSED_ZONES)

ZONE_PAIRS = f"""{_BASE},
pairs AS (
  SELECT z.zone_id, z.rectangle, p.trip_id, p.lon, p.lat, p.ts, p.time_ok
  FROM points p JOIN good_zones z ON {_sql.INSIDE}
)"""

HOT_ZONES_SQL = ZONE_PAIRS + """
SELECT rectangle, CAST(count(*) AS BIGINT) AS count FROM pairs GROUP BY rectangle ORDER BY rectangle"""

ZONE_POINT_PAIRS_SQL = ZONE_PAIRS + """
SELECT zone_id, rectangle, trip_id, lon, lat FROM pairs"""

POINTS_IN_RECTANGLE_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.POINTS) + """
SELECT trip_id, received_at, lon, lat FROM points
WHERE lon BETWEEN -74.00 AND -73.98 AND lat BETWEEN 40.75 AND 40.76"""

ZONE_COUNTS_ALL_SQL = ZONE_PAIRS + """
SELECT l.rectangle, l.zone_lines, CAST(coalesce(c.count, 0) AS BIGINT) AS count
FROM (SELECT rectangle, CAST(count(*) AS BIGINT) AS zone_lines FROM good_zones GROUP BY rectangle) l
LEFT JOIN (SELECT rectangle, count(*) AS count FROM pairs GROUP BY rectangle) c ON l.rectangle = c.rectangle"""

ZONE_DAILY_COUNTS_SQL = ZONE_PAIRS + """
SELECT rectangle, CAST(ts AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS count
FROM pairs WHERE time_ok GROUP BY ALL"""

ZONE_HOURLY_PROFILE_SQL = ZONE_PAIRS + """
SELECT rectangle, hour, count, count / sum(count) OVER (PARTITION BY rectangle) AS share
FROM (SELECT rectangle, CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS count
      FROM pairs WHERE time_ok GROUP BY ALL)"""

TOP_ZONES_SQL = ZONE_PAIRS + """
SELECT CAST(rank AS INTEGER) AS rank, rectangle, count FROM (
  SELECT rectangle, count, row_number() OVER (ORDER BY count DESC, rectangle) AS rank
  FROM (SELECT rectangle, CAST(count(*) AS BIGINT) AS count FROM pairs GROUP BY rectangle)
) WHERE rank <= 20"""

ZONE_COVERAGE_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PARSED_ZONES) + f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE NOT point_ok) AS BIGINT) AS bad_points,
       CAST(count(*) FILTER (WHERE point_ok AND inside) AS BIGINT) AS in_some_zone,
       CAST(count(*) FILTER (WHERE point_ok AND NOT inside) AS BIGINT) AS in_no_zone
FROM (SELECT p.point_ok, EXISTS (SELECT 1 FROM good_zones z WHERE {_sql.INSIDE}) AS inside FROM parsed_trips p)"""

ZONE_DISTINCT_TRIPS_SQL = ZONE_PAIRS + """
SELECT rectangle, CAST(count(DISTINCT trip_id) AS BIGINT) AS trips FROM pairs GROUP BY rectangle"""

BOX_COUNTS_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.POINTS, _sql.PARSED_ZONES) + f""",
boxes AS (SELECT min_x, min_y, max_x, max_y, CAST(count(*) AS BIGINT) AS zone_lines FROM good_zones GROUP BY ALL)
SELECT z.min_x, z.min_y, z.max_x, z.max_y, z.zone_lines, CAST(count(*) AS BIGINT) AS count
FROM points p JOIN boxes z ON {_sql.INSIDE} GROUP BY ALL"""

APPROX_ZONE_DISTINCT_POINTS_EXACT_SQL = ZONE_PAIRS + """
SELECT rectangle, CAST(count(DISTINCT (lon + 0.0, lat + 0.0)) AS BIGINT) AS exact_points FROM pairs GROUP BY rectangle"""

TRIP_ZONES_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PARSED_ZONES) + f""",
latest AS (
  SELECT * FROM parsed_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1
)
SELECT p.trip_id, p.lon, p.lat,
       coalesce(list_sort(list_distinct(list(z.zone_id) FILTER (WHERE z.zone_id IS NOT NULL))), []) AS zone_ids
FROM latest p LEFT JOIN good_zones z ON {_sql.INSIDE}
WHERE p.point_ok GROUP BY p.trip_id, p.lon, p.lat"""


ZONE_CELL_OVERLAP_SQL = f"""
WITH hot AS ({_sql.hot_cells_sql()}),{_sql.PARSED_ZONES},
boxes AS (
  SELECT DISTINCT rectangle, {", ".join(f"floor(({c} - {c} % 1e-2) / 1e-2 + 0.5) - CASE WHEN {c} % 1e-2 < 0 THEN 1 ELSE 0 END AS {n}" for c, n in (("min_x", "x0"), ("max_x", "x1"), ("min_y", "y0"), ("max_y", "y1")))}
  FROM good_zones
)
SELECT rectangle, rank, x, y, z FROM boxes JOIN hot ON x BETWEEN x0 AND x1 AND y BETWEEN y0 AND y1"""
