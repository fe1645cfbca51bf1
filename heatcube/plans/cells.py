"""Hot-cell jobs over a folder of tables: the cube, its statistics and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.functions.cells import cell_index
from heatcube.functions.parsing import observed, with_point
from heatcube.grid import DEFAULT_GRID, MONTHLY_GRID, YEARLY_GRID, Grid
from heatcube.operators import cube, gistar
from heatcube.operators.ingest import ingest_trips, parse_trips
from heatcube.sources.tables import read_trips
from heatcube.plans import sql_parts as _sql

RANKED_COLUMNS = ("rank", "x", "y", "z", "g_score")


def typed_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups with a valid time and point: ``trip_id, received_at, ts, lon, lat``."""
    return ingest_trips(read_trips(spark, tables_dir, ("trip_id", "received_at", "pickup_time", "pickup_point")))


def cell_counts(spark: SparkSession, tables_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``x, y, z, pickup_count`` for the occupied cells of ``grid``."""
    return cube.count_cells(typed_pickups(spark, tables_dir), grid)


def trip_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid pickup with its cell, 31-slot day of year and in-grid flag."""
    return cube.trip_cells(typed_pickups(spark, tables_dir), DEFAULT_GRID)


def grid_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``fate, trip_rows``: every trips row is bad_point, bad_time, in_grid or outside_grid."""
    trips = read_trips(spark, tables_dir, ("pickup_time", "pickup_point"))
    return cube.grid_fates(parse_trips(trips), DEFAULT_GRID)


def cell_neighbor_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``x, y, z, neighbor_count`` for each occupied cell."""
    counts = cell_counts(spark, tables_dir)
    return gistar.neighbor_counts(counts.select("x", "y", "z"), DEFAULT_GRID)


def neighborhood_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``x, y, z, neighbor_sum``: pickups in each occupied cell's 3x3x3 block."""
    return gistar.neighborhood_sums(cell_counts(spark, tables_dir)).select("x", "y", "z", "neighbor_sum")


def grid_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``total, total_sq, num_cells, mean, std`` over the whole grid.

    A global aggregate always gives one row, so an empty cube still reports
    the grid's cell count with zero totals.
    """
    c = F.col("pickup_count")
    n = DEFAULT_GRID.num_cells
    sums = cell_counts(spark, tables_dir).agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(c * c), F.lit(0)).cast("long").alias("total_sq"),
    )
    mean = F.col("total") / F.lit(float(n))
    return sums.select(
        "total",
        "total_sq",
        F.lit(n).cast("long").alias("num_cells"),
        mean.alias("mean"),
        F.sqrt(F.greatest(F.col("total_sq") / F.lit(float(n)) - mean * mean, F.lit(0.0))).alias("std"),
    )


def _scored(spark: SparkSession, tables_dir: str, grid: Grid, weights: str) -> DataFrame:
    counts = gistar.with_bounds(cell_counts(spark, tables_dir, grid), grid)
    return gistar.score_cells(counts, weights=weights)


def gi_star_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occupied cell with S, W, score and a gap-free rank."""
    ranked = gistar.rank_all(_scored(spark, tables_dir, DEFAULT_GRID, gistar.EXCLUDE_SELF), cells=DEFAULT_GRID.num_cells)
    return ranked.select(
        F.col("rank").cast("long"), "x", "y", "z", "pickup_count", "neighbor_sum", "neighbor_count", "g_score"
    )


def hot_cells(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k best cells of the default grid: ``rank, x, y, z, g_score``."""
    scored = _scored(spark, tables_dir, DEFAULT_GRID, gistar.EXCLUDE_SELF)
    return gistar.top_cells(scored, k).select(*RANKED_COLUMNS)


def hot_cells_published_weights(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """As ``hot_cells`` with W counting the centre cell (27/18/12/8)."""
    scored = _scored(spark, tables_dir, DEFAULT_GRID, gistar.INCLUDE_SELF)
    return gistar.top_cells(scored, k).select(*RANKED_COLUMNS)


def hot_cells_yearly(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Hot cells with a 372-slot day-of-year time axis."""
    scored = _scored(spark, tables_dir, YEARLY_GRID, gistar.EXCLUDE_SELF)
    return gistar.top_cells(scored, k).select(*RANKED_COLUMNS)


def full_grid_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of the default grid, empty ones included, with its score."""
    return gistar.score_full_grid(spark, cell_counts(spark, tables_dir), DEFAULT_GRID)


def hot_cells_by_month(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Per calendar month ('yyyy-MM'): the k best cells of that month's pickups alone."""
    pickups = typed_pickups(spark, tables_dir).withColumn("month", F.date_format("ts", "yyyy-MM"))
    counts = gistar.with_bounds(cube.count_cells(pickups, DEFAULT_GRID, keys=("month",)), DEFAULT_GRID)
    scored = gistar.score_cells(counts, keys=("month",))
    return gistar.top_cells(scored, k, keys=("month",)).select("month", *RANKED_COLUMNS)


def hot_cell_persistence(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Cells ever in a monthly top k: in how many months, best rank, first and last month."""
    monthly = hot_cells_by_month(spark, tables_dir, k)
    return monthly.groupBy("x", "y", "z").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min("rank").cast("int").alias("best_rank"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def approx_cell_count_quantiles(
    spark: SparkSession, tables_dir: str, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """Approximate quantiles of pickups per occupied cell (rank error below 1e-4)."""
    counts = cell_counts(spark, tables_dir)
    q = counts.agg(F.percentile_approx("pickup_count", list(probabilities), 10000).alias("q"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return (
        q.select(F.posexplode("q").alias("i", "v"))
        .select(F.get(probs, F.col("i")).alias("p"), F.col("v").cast("long").alias("pickup_count"))
        .filter(F.col("pickup_count").isNotNull())
    )


def emerging_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``x, y, pickup_count, hot_months, trend``: squares heating up or cooling down over the months.

    The cube's time axis is the month.  ``trend`` is Mann and Kendall's sum:
    month pairs whose later score is greater, minus those whose later score is
    smaller.  Null scores count in neither.
    """
    grid = MONTHLY_GRID
    months = typed_pickups(spark, tables_dir).select(
        cell_index(F.col("lon")).alias("x"), cell_index(F.col("lat")).alias("y"), F.month("ts").alias("z")
    )
    counts = cube.clip_to_grid(months, grid).groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("pickup_count"))
    score = F.struct("z", "g_score")
    squares = gistar.score_full_grid(spark, counts, grid).groupBy("x", "y").agg(
        F.sum("pickup_count").cast("long").alias("pickup_count"),
        F.count(F.when(F.col("g_score") >= 1.96, F.lit(1))).cast("int").alias("hot_months"),
        F.array_sort(F.collect_list(score)).alias("scores"),
    )

    def against_later(sum_: Column, at: Column) -> Column:
        own = F.get("scores", at)["g_score"]
        later = F.slice("scores", at + 2, F.lit(grid.z_max))
        return F.aggregate(later, sum_, lambda n, s: n + F.coalesce(F.signum(s["g_score"] - own).cast("int"), F.lit(0)))

    trend = F.aggregate(F.sequence(F.lit(0), F.lit(grid.z_max - 2)), F.lit(0), against_later)
    return squares.filter("pickup_count > 0").select("x", "y", "pickup_count", "hot_months", trend.alias("trend"))


def trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``from_x, from_y, to_x, to_y, trip_rows``: trips between the squares of the default grid."""
    trips = read_trips(spark, tables_dir, ("pickup_point", "dropoff_point"))
    parsed = observed(with_point(with_point(trips), "dropoff_point", "to_"), "flows").filter("point_ok AND to_point_ok")
    squares = parsed.select(
        *[
            cell_index(F.col(c)).alias(name)
            for c, name in (("lon", "from_x"), ("lat", "from_y"), ("to_lon", "to_x"), ("to_lat", "to_y"))
        ]
    )
    g = DEFAULT_GRID
    inside = F.col("from_x").between(g.x_min, g.x_max) & F.col("to_x").between(g.x_min, g.x_max)
    inside &= F.col("from_y").between(g.y_min, g.y_max) & F.col("to_y").between(g.y_min, g.y_max)
    return squares.filter(inside).groupBy("from_x", "from_y", "to_x", "to_y").agg(F.count(F.lit(1)).alias("trip_rows"))


# SQL statements of what these jobs return, for checking them against DuckDB.

_G = DEFAULT_GRID

CELL_COUNTS_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS, _sql.counts_cte(_G)) + """
SELECT x, y, z, CAST(pickup_count AS BIGINT) AS pickup_count FROM counts"""

CELL_NEIGHBOR_WEIGHTS_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS, _sql.counts_cte(_G)) + f"""
SELECT x, y, z, {_sql.weight_sql(_G)} AS neighbor_count FROM counts"""

NEIGHBORHOOD_SUMS_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS, _sql.counts_cte(_G), _sql.scored_ctes(_G)) + """
SELECT x, y, z, neighbor_sum FROM sums"""

GRID_MOMENTS_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS, _sql.counts_cte(_G)) + f"""
SELECT total, total_sq, CAST({_G.num_cells} AS BIGINT) AS num_cells, total / {_G.num_cells} AS mean,
       sqrt(greatest(total_sq / {_G.num_cells} - (total / {_G.num_cells}) * (total / {_G.num_cells}), 0)) AS std
FROM (SELECT CAST(coalesce(sum(pickup_count), 0) AS BIGINT) AS total,
             CAST(coalesce(sum(pickup_count * pickup_count), 0) AS BIGINT) AS total_sq FROM counts)"""

GI_STAR_SCORES_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS, _sql.counts_cte(_G), _sql.scored_ctes(_G)) + f"""
SELECT CAST({_sql.ranked_sql()} AS BIGINT) AS rank, x, y, z, CAST(pickup_count AS BIGINT) AS pickup_count,
       neighbor_sum, neighbor_count, g_score
FROM scored"""

HOT_CELLS_SQL = _sql.hot_cells_sql(_G)

HOT_CELLS_PUBLISHED_WEIGHTS_SQL = _sql.hot_cells_sql(_G, include_self=True)

HOT_CELLS_YEARLY_SQL = _sql.hot_cells_sql(YEARLY_GRID)

FULL_GRID_SCORES_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS, _sql.counts_cte(_G)) + f""",
grid_cells AS (
  SELECT x, y, z FROM range({_G.x_min}, {_G.x_max + 1}) a(x), range({_G.y_min}, {_G.y_max + 1}) b(y),
                      range({_G.z_min}, {_G.z_max + 1}) c(z)
),
filled AS (
  SELECT CAST(g.x AS INTEGER) AS x, CAST(g.y AS INTEGER) AS y, CAST(g.z AS INTEGER) AS z,
         CAST(coalesce(c.pickup_count, 0) AS BIGINT) AS pickup_count
  FROM grid_cells g LEFT JOIN counts c ON g.x = c.x AND g.y = c.y AND g.z = c.z
),
moments AS (
  SELECT CAST(sum(pickup_count) AS DOUBLE) / {_G.num_cells} AS mean,
         sqrt(greatest(CAST(sum(pickup_count * pickup_count) AS DOUBLE) / {_G.num_cells}
                       - (CAST(sum(pickup_count) AS DOUBLE) / {_G.num_cells}) ^ 2, 0)) AS std
  FROM counts
),
sums AS (
  SELECT a.x, a.y, a.z, a.pickup_count, CAST(sum(b.pickup_count) AS BIGINT) AS neighbor_sum
  FROM filled a JOIN filled b
    ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.z BETWEEN a.z - 1 AND a.z + 1
  GROUP BY ALL
)
SELECT x, y, z, pickup_count, neighbor_sum, {_sql.weight_sql(_G)} AS neighbor_count,
       {_sql.score_sql('neighbor_sum', _sql.weight_sql(_G), str(_G.num_cells), 'm.mean', 'm.std')} AS g_score
FROM sums JOIN moments m ON TRUE"""

HOT_CELLS_BY_MONTH_SQL = _sql.with_ctes(
    _sql.PARSED_TRIPS,
    """
pickups AS (SELECT strftime(ts, '%Y-%m') AS month, ts, lon, lat FROM parsed_trips WHERE point_ok AND time_ok)""",
    _sql.counts_cte(_G, keys="month"),
    _sql.scored_ctes(_G, keys="month"),
) + f"""
SELECT month, CAST(rank AS INTEGER) AS rank, x, y, z, g_score
FROM (SELECT *, {_sql.ranked_sql('month')} AS rank FROM scored) WHERE rank <= 50"""

HOT_CELL_PERSISTENCE_SQL = f"""
SELECT x, y, z, CAST(count(*) AS INTEGER) AS months, CAST(min(rank) AS INTEGER) AS best_rank,
       min(month) AS first_month, max(month) AS last_month
FROM ({HOT_CELLS_BY_MONTH_SQL}) GROUP BY x, y, z"""

TRIP_CELLS_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS) + f"""
SELECT trip_id, received_at, x, y, z, day_of_year_31,
       coalesce(x BETWEEN {_G.x_min} AND {_G.x_max} AND y BETWEEN {_G.y_min} AND {_G.y_max}
                AND z BETWEEN {_G.z_min} AND {_G.z_max}, false) AS in_grid
FROM (SELECT trip_id, received_at, {_sql.cell_sql('lon')} AS x, {_sql.cell_sql('lat')} AS y,
             CAST(day(ts) AS INTEGER) AS z, CAST(31 * (month(ts) - 1) + day(ts) AS INTEGER) AS day_of_year_31
      FROM pickups)"""

GRID_COVERAGE_SQL = _sql.with_ctes(_sql.PARSED_TRIPS) + f""",
fates AS (
  SELECT CASE WHEN NOT point_ok THEN 'bad_point' WHEN NOT time_ok THEN 'bad_time'
              WHEN coalesce({_sql.cell_sql('lon')} BETWEEN {_G.x_min} AND {_G.x_max}
                   AND {_sql.cell_sql('lat')} BETWEEN {_G.y_min} AND {_G.y_max}
                   AND day(ts) BETWEEN {_G.z_min} AND {_G.z_max}, false) THEN 'in_grid'
              ELSE 'outside_grid' END AS fate
  FROM parsed_trips
)
SELECT f.fate, CAST(count(t.fate) AS BIGINT) AS trip_rows
FROM (VALUES ('bad_point'), ('bad_time'), ('in_grid'), ('outside_grid')) f(fate)
LEFT JOIN fates t ON t.fate = f.fate GROUP BY f.fate"""


EMERGING_HOTSPOTS_SQL = (
    _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS)
    + f""",
counts AS (
  SELECT {_sql.cell_sql('lon')} AS x, {_sql.cell_sql('lat')} AS y, CAST(month(ts) AS INTEGER) AS z, count(*) AS n
  FROM pickups GROUP BY ALL
),
squares AS (
  SELECT CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y, CAST(z AS INTEGER) AS z
  FROM range(-7450, -7369) AS a(x), range(4050, 4091) AS b(y), range(1, 13) AS c(z)
),
grid AS (SELECT x, y, z, coalesce(n, 0) AS n FROM squares LEFT JOIN counts USING (x, y, z)),
moments AS (SELECT avg(n) AS mean, stddev_pop(n) AS std FROM grid),
sums AS (
  SELECT a.x, a.y, a.z, a.n, sum(b.n) AS s
  FROM grid a JOIN grid b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1 GROUP BY ALL
),
weighted AS (SELECT *, {_sql.weight_sql(MONTHLY_GRID)} AS w FROM sums),
scored AS (SELECT weighted.*, {_sql.score_sql('s', 'w', '39852', 'mean', 'std')} AS g FROM weighted, moments)
SELECT a.x, a.y, CAST(any_value(t.total) AS BIGINT) AS pickup_count, any_value(t.hot) AS hot_months,
       CAST(sum(CASE WHEN b.g - a.g > 1e-12 THEN 1 WHEN a.g - b.g > 1e-12 THEN -1 ELSE 0 END) AS INTEGER) AS trend
FROM scored a JOIN scored b ON a.x = b.x AND a.y = b.y AND a.z < b.z
JOIN (SELECT x, y, sum(n) AS total, CAST(count(*) FILTER (WHERE g >= 1.96) AS INTEGER) AS hot FROM scored GROUP BY x, y) t
  ON t.x = a.x AND t.y = a.y
WHERE t.total > 0 GROUP BY a.x, a.y"""
)

TRIP_FLOWS_SQL = (
    _sql.with_ctes(_sql.PARSED_TRIPS)
    + f""",
ends AS (
  SELECT lon, lat, regexp_replace(dropoff_point, '[()]', '', 'g') AS d FROM parsed_trips WHERE point_ok
),
squares AS (
  SELECT {_sql.cell_sql('lon')} AS from_x, {_sql.cell_sql('lat')} AS from_y, {_sql.cell_sql('to_lon')} AS to_x, {_sql.cell_sql('to_lat')} AS to_y
  FROM (SELECT lon, lat, TRY_CAST(regexp_extract(d, '{_sql.POINT_PATTERN}', 1) AS DOUBLE) AS to_lon,
               TRY_CAST(regexp_extract(d, '{_sql.POINT_PATTERN}', 2) AS DOUBLE) AS to_lat
        FROM ends WHERE regexp_full_match(d, '{_sql.POINT_PATTERN}'))
  WHERE isfinite(to_lon) AND isfinite(to_lat)
)
SELECT from_x, from_y, to_x, to_y, count(*) AS trip_rows FROM squares
WHERE from_x BETWEEN -7450 AND -7370 AND to_x BETWEEN -7450 AND -7370
  AND from_y BETWEEN 4050 AND 4090 AND to_y BETWEEN 4050 AND 4090 GROUP BY ALL"""
)
