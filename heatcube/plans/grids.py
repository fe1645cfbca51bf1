"""Hot cells for every defined study grid in one job.

A study grid is a rectangle in cell space plus a time axis.  Pickups are
matched to the grids holding their (x, y) cell with the same binned range join
used for zones (one bin is one cell at the finest level), then counted per
grid and cell; every grid is scored as its own cube in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.functions.cells import cell_index, day_of_year_31
from heatcube.grid import BOUND_COLUMNS, DAY_OF_YEAR
from heatcube.operators import gistar
from heatcube.operators.containment import bin_zones, join_points_to_zones
from heatcube.plans.cells import RANKED_COLUMNS, typed_pickups
from heatcube.sources.tables import read_study_grids
from heatcube.plans import sql_parts as _sql


def grid_cell_counts(pickups: DataFrame, grids: DataFrame) -> DataFrame:
    """``grid_id, bounds..., x, y, z, pickup_count`` for every grid and occupied cell.

    Pickups are counted per square and day of the year before they meet the
    grids, so the join sees the small cube and not the feed.
    """
    doy = day_of_year_31(F.col("ts"))
    cells = (
        pickups.select(cell_index(F.col("lon")).alias("x"), cell_index(F.col("lat")).alias("y"), doy.alias("doy"))
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("x", "y", "doy")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("dom", ((F.col("doy") - 1) % 31 + 1).cast("int"))
    )
    as_points = cells.withColumns({"lon": F.col("x").cast("double"), "lat": F.col("y").cast("double")})
    boxes = grids.select(
        F.col("grid_id").alias("zone_id"),
        F.col("x_min").cast("double").alias("min_x"),
        F.col("y_min").cast("double").alias("min_y"),
        F.col("x_max").cast("double").alias("max_x"),
        F.col("y_max").cast("double").alias("max_y"),
    )
    bins = bin_zones(boxes, base_bin=1.0)
    pairs = join_points_to_zones(as_points.select("x", "y", "dom", "doy", "n", "lon", "lat"), bins, base_bin=1.0)
    grid_info = grids.select("grid_id", "z_axis", *BOUND_COLUMNS)
    if bins.broadcast:
        grid_info = F.broadcast(grid_info)
    tagged = pairs.join(grid_info, pairs["zone_id"] == grid_info["grid_id"]).withColumn(
        "z", F.when(F.col("z_axis") == DAY_OF_YEAR, F.col("doy")).otherwise(F.col("dom"))
    )
    return (
        tagged.filter(F.col("z").between(F.col("z_min"), F.col("z_max")))
        .groupBy("grid_id", *BOUND_COLUMNS, "x", "y", "z")
        .agg(F.sum("n").alias("pickup_count"))
    )


def hot_cells_per_grid(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """``grid_id, rank, x, y, z, g_score``: the k best cells of every study grid."""
    grids = read_study_grids(spark, tables_dir)
    counts = grid_cell_counts(typed_pickups(spark, tables_dir), grids)
    scored = gistar.score_cells(counts, keys=("grid_id",))
    return gistar.top_cells(scored, k, keys=("grid_id",)).select("grid_id", *RANKED_COLUMNS)


# Two-sided normal critical values for 95%, 99% and 99.9% significance.
SIGNIFICANCE_LEVELS = (("cells_95", 1.96), ("cells_99", 2.58), ("cells_999", 3.29))


def hot_cells_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study grid: occupied cells and how many reach each significance level.

    Sizes a hotspot report before it is drawn: a grid whose top cells barely
    pass 1.96 tells a different story from one with hundreds above 3.29.
    Every grid gets a row, with zeros when no pickup falls inside it.
    """
    grids_df = read_study_grids(spark, tables_dir)
    counts = grid_cell_counts(typed_pickups(spark, tables_dir), grids_df)
    scored = gistar.score_cells(counts, keys=("grid_id",))
    per_grid = scored.groupBy("grid_id").agg(
        F.count(F.lit(1)).alias("occupied_cells"),
        *[F.count(F.when(F.col("g_score") >= z, F.lit(1))).alias(name) for name, z in SIGNIFICANCE_LEVELS],
    )
    names = ["occupied_cells", *[name for name, _ in SIGNIFICANCE_LEVELS]]
    return grids_df.select("grid_id").join(per_grid, "grid_id", "left").select(
        "grid_id", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


# SQL statements of what the jobs return, for checking them against DuckDB.

HOT_CELLS_PER_GRID_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS) + f""",
cells AS (
  SELECT g.grid_id, g.x_min, g.x_max, g.y_min, g.y_max, g.z_min, g.z_max, c.x, c.y,
         CASE WHEN g.z_axis = 'day_of_year' THEN c.doy ELSE c.dom END AS z
  FROM (SELECT {_sql.cell_sql('lon')} AS x, {_sql.cell_sql('lat')} AS y, CAST(day(ts) AS INTEGER) AS dom,
               CAST(31 * (month(ts) - 1) + day(ts) AS INTEGER) AS doy FROM pickups) c
  JOIN study_grids g ON c.x BETWEEN g.x_min AND g.x_max AND c.y BETWEEN g.y_min AND g.y_max
),
counts AS (
  SELECT grid_id, x_min, x_max, y_min, y_max, z_min, z_max, x, y, z, count(*) AS pickup_count
  FROM cells WHERE z BETWEEN z_min AND z_max GROUP BY ALL
),
moments AS (
  SELECT grid_id, n, CAST(tot AS DOUBLE) / n AS mean,
         sqrt(greatest(CAST(tot_sq AS DOUBLE) / n - (CAST(tot AS DOUBLE) / n) ^ 2, 0)) AS std
  FROM (SELECT grid_id, sum(pickup_count) AS tot, sum(pickup_count * pickup_count) AS tot_sq,
               CAST(max(x_max) - max(x_min) + 1 AS BIGINT) * (max(y_max) - max(y_min) + 1) * (max(z_max) - max(z_min) + 1) AS n
        FROM counts GROUP BY grid_id)
),
sums AS (
  SELECT a.grid_id, a.x_min, a.x_max, a.y_min, a.y_max, a.z_min, a.z_max, a.x, a.y, a.z,
         CAST(sum(b.pickup_count) AS BIGINT) AS s
  FROM counts a JOIN counts b ON a.grid_id = b.grid_id
    AND b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1 AND b.z BETWEEN a.z - 1 AND a.z + 1
  GROUP BY ALL
),
scored AS (
  SELECT s.grid_id, s.x, s.y, s.z,
         {_sql.score_sql('s.s', 'w', 'm.n', 'm.mean', 'm.std')} AS g_score
  FROM (SELECT *, (least(x + 1, x_max) - greatest(x - 1, x_min) + 1) * (least(y + 1, y_max) - greatest(y - 1, y_min) + 1)
                  * (least(z + 1, z_max) - greatest(z - 1, z_min) + 1) - 1 AS w FROM sums) s
  JOIN moments m ON s.grid_id = m.grid_id
)
SELECT grid_id, CAST(rank AS INTEGER) AS rank, x, y, z, g_score
FROM (SELECT *, {_sql.ranked_sql('grid_id')} AS rank FROM scored) WHERE rank <= 50"""


HOT_CELLS_SIGNIFICANCE_SQL = HOT_CELLS_PER_GRID_SQL.rsplit("SELECT grid_id, CAST(rank", 1)[0] + """
SELECT g.grid_id, CAST(count(s.grid_id) AS BIGINT) AS occupied_cells,
       CAST(count(*) FILTER (WHERE s.g_score >= 1.96) AS BIGINT) AS cells_95,
       CAST(count(*) FILTER (WHERE s.g_score >= 2.58) AS BIGINT) AS cells_99,
       CAST(count(*) FILTER (WHERE s.g_score >= 3.29) AS BIGINT) AS cells_999
FROM study_grids g LEFT JOIN scored s ON s.grid_id = g.grid_id GROUP BY g.grid_id"""
