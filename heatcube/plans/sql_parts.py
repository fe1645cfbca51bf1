"""SQL text (DuckDB dialect) that states what the jobs compute, for checking them.

These statements are written the plain way -- brute-force range joins, a band
self-join for neighbourhood sums, window ranks -- so that they share none of
the Spark rewrites they check.  They read the tables as views named
``trips``, ``zones``, ``study_grids`` and ``report_requests``.  The parsing
patterns are the same text the Spark parsers use.
"""

from __future__ import annotations

from heatcube.functions.parsing import POINT_PATTERN, RECTANGLE_PATTERN, TIME_PATTERN
from heatcube.grid import DEFAULT_GRID, Grid

LATE_MICROS = 48 * 3600 * 1_000_000


def cell_sql(v: str) -> str:
    """Float floor division by 0.01 (exact quotient of the double), as INT."""
    return (
        f"TRY_CAST(round(({v} - {v} % 1e-2) / 1e-2) - CASE WHEN {v} % 1e-2 < 0 THEN 1 ELSE 0 END AS INTEGER)"
    )


def _num(text: str, pattern: str, group: int) -> str:
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', {group}) AS DOUBLE)"


def _part(i: int) -> str:
    return f"TRY_CAST(string_split_regex(pickup_time, '[-: ]')[{i}] AS BIGINT)"


# Every trips row with its parsed point and time and both validity flags.
PARSED_TRIPS = f"""
parsed_trips AS (
  SELECT q.*, CASE WHEN q.point_ok THEN q.lon0 END AS lon, CASE WHEN q.point_ok THEN q.lat0 END AS lat,
         q.ts IS NOT NULL AS time_ok
  FROM (
    SELECT r.*,
      coalesce(regexp_full_match(r.ptxt, '{POINT_PATTERN}')
               AND isfinite({_num('r.ptxt', POINT_PATTERN, 1)})
               AND isfinite({_num('r.ptxt', POINT_PATTERN, 2)}), false) AS point_ok,
      {_num('r.ptxt', POINT_PATTERN, 1)} AS lon0,
      {_num('r.ptxt', POINT_PATTERN, 2)} AS lat0,
      CASE WHEN coalesce(regexp_full_match(r.pickup_time, '{TIME_PATTERN}'), false)
                AND {_part(4)} <= 23 AND {_part(5)} <= 59 AND {_part(6)} <= 59
           THEN TRY(make_timestamp({_part(1)}, {_part(2)}, {_part(3)}, {_part(4)}, {_part(5)}, CAST({_part(6)} AS DOUBLE)))
      END AS ts
    FROM (SELECT t.*, replace(replace(t.pickup_point, '(', ''), ')', '') AS ptxt FROM trips t) r
  ) q
)"""

# Valid pickups (time and point).
PICKUPS = """
pickups AS (SELECT trip_id, received_at, ts, lon, lat FROM parsed_trips WHERE point_ok AND time_ok)"""

# Rows with a valid point (time not read).
POINTS = """
points AS (SELECT trip_id, received_at, lon, lat, ts, time_ok FROM parsed_trips WHERE point_ok)"""

# Every zones row with ordered bounds and a rejection reason (null when valid).
PARSED_ZONES = f"""
parsed_zones AS (
  SELECT zone_id, rectangle,
    CASE WHEN rectangle IS NULL THEN 'null'
         WHEN len(string_split(rectangle, ',')) <> 4 THEN 'parts'
         WHEN NOT coalesce(regexp_full_match(rectangle, '{RECTANGLE_PATTERN}') AND isfinite(r1) AND isfinite(r2)
                           AND isfinite(r3) AND isfinite(r4), false) THEN 'number' END AS reason,
    least(r1, r3) AS min_x, least(r2, r4) AS min_y, greatest(r1, r3) AS max_x, greatest(r2, r4) AS max_y
  FROM (SELECT zone_id, rectangle,
               {_num('rectangle', RECTANGLE_PATTERN, 1)} AS r1, {_num('rectangle', RECTANGLE_PATTERN, 2)} AS r2,
               {_num('rectangle', RECTANGLE_PATTERN, 3)} AS r3, {_num('rectangle', RECTANGLE_PATTERN, 4)} AS r4
        FROM zones)
),
good_zones AS (SELECT zone_id, rectangle, min_x, min_y, max_x, max_y FROM parsed_zones WHERE reason IS NULL)"""

INSIDE = "p.lon BETWEEN z.min_x AND z.max_x AND p.lat BETWEEN z.min_y AND z.max_y"


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def day_index(axis: str) -> str:
    if axis == "day_of_year":
        return "CAST(31 * (month(ts) - 1) + day(ts) AS INTEGER)"
    return "CAST(day(ts) AS INTEGER)"


def counts_cte(grid: Grid, keys: str = "", source: str = "pickups") -> str:
    """``counts``: pickups per occupied cell of ``grid`` (plus optional key columns)."""
    key_sel = f"{keys}, " if keys else ""
    return f"""
cells AS (SELECT {key_sel}{cell_sql('lon')} AS x, {cell_sql('lat')} AS y, {day_index(grid.z_axis)} AS z FROM {source}),
counts AS (
  SELECT {key_sel}x, y, z, count(*) AS pickup_count FROM cells
  WHERE x BETWEEN {grid.x_min} AND {grid.x_max} AND y BETWEEN {grid.y_min} AND {grid.y_max}
    AND z BETWEEN {grid.z_min} AND {grid.z_max}
  GROUP BY ALL
)"""


def weight_sql(grid: Grid, include_self: bool = False) -> str:
    inside = (
        f"(least(x + 1, {grid.x_max}) - greatest(x - 1, {grid.x_min}) + 1)"
        f" * (least(y + 1, {grid.y_max}) - greatest(y - 1, {grid.y_min}) + 1)"
        f" * (least(z + 1, {grid.z_max}) - greatest(z - 1, {grid.z_min}) + 1)"
    )
    return f"CAST({inside} - {0 if include_self else 1} AS INTEGER)"


def score_sql(s: str, w: str, n: str, mean: str, std: str) -> str:
    divisor = f"({std} * sqrt((CAST({n} AS DOUBLE) * {w} - CAST({w} AS DOUBLE) * {w}) / (CAST({n} AS DOUBLE) - 1)))"
    return f"CASE WHEN {divisor} = 0 OR {divisor} IS NULL THEN NULL ELSE ({s} - {mean} * {w}) / {divisor} END"


def scored_ctes(grid: Grid, keys: str = "", include_self: bool = False) -> str:
    """``moments``, ``sums`` and ``scored`` over ``counts`` (band self-join for S)."""
    n = grid.num_cells
    key_sel = f"{keys}, " if keys else ""
    key_eq = " AND ".join(f"a.{k.strip()} = b.{k.strip()}" for k in keys.split(",")) + " AND " if keys else ""
    key_join = " AND ".join(f"s.{k.strip()} = m.{k.strip()}" for k in keys.split(",")) if keys else "TRUE"
    a_keys = ", ".join(f"a.{k.strip()}" for k in keys.split(",")) + ", " if keys else ""
    return f"""
moments AS (
  SELECT {key_sel}CAST(sum(pickup_count) AS DOUBLE) / {n} AS mean,
         sqrt(greatest(CAST(sum(pickup_count * pickup_count) AS DOUBLE) / {n}
                       - (CAST(sum(pickup_count) AS DOUBLE) / {n}) * (CAST(sum(pickup_count) AS DOUBLE) / {n}), 0)) AS std
  FROM counts GROUP BY ALL
),
sums AS (
  SELECT {a_keys}a.x, a.y, a.z, a.pickup_count, CAST(sum(b.pickup_count) AS BIGINT) AS neighbor_sum
  FROM counts a JOIN counts b
    ON {key_eq}b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.z BETWEEN a.z - 1 AND a.z + 1
  GROUP BY ALL
),
weighted AS (SELECT *, {weight_sql(grid, include_self)} AS neighbor_count FROM sums),
scored AS (
  SELECT s.*, {score_sql('s.neighbor_sum', 's.neighbor_count', str(n), 'm.mean', 'm.std')} AS g_score
  FROM weighted s JOIN moments m ON {key_join}
)"""


def ranked_sql(partition: str = "") -> str:
    over = f"PARTITION BY {partition} " if partition else ""
    return f"row_number() OVER ({over}ORDER BY g_score DESC NULLS LAST, x, y, z)"


def hot_cells_sql(grid: Grid = DEFAULT_GRID, include_self: bool = False, k: int = 50) -> str:
    return (
        with_ctes(PARSED_TRIPS, PICKUPS, counts_cte(grid), scored_ctes(grid, include_self=include_self))
        + f"""
SELECT CAST(rank AS INTEGER) AS rank, x, y, z, g_score
FROM (SELECT *, {ranked_sql()} AS rank FROM scored) WHERE rank <= {k}"""
    )
