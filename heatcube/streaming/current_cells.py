"""The space-time cube under corrections: a re-sent trip leaves its old cell and enters its new one.

A store remembers the latest version of every trip, reduced to its arrival time
and cell.  Each micro-batch is compared with it.  What changes in the counts is
written under the batch's id before the store takes the batch in, and a batch
that the store knows is left alone.  So a batch that is repeated after a stop,
wherever the stop came, counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.grid import DEFAULT_GRID
from heatcube.operators import cube
from heatcube.operators.feed import latest_versions
from heatcube.operators.ingest import parse_trips
from heatcube.plans import sql_parts as _sql
from heatcube.plans.feed import TripStore
from heatcube.sources.tables import keep, new_run_dir, table_path
from heatcube.streaming.jobs import append_batch, read_appended, run_available, trip_stream

PLACED_SCHEMA = "trip_id BIGINT, received_at TIMESTAMP_NTZ, x INT, y INT, z INT"
CHANGES_SCHEMA = "x INT, y INT, z INT, trips BIGINT"


def placed_trips(trips: DataFrame) -> DataFrame:
    """``trip_id, received_at, x, y, z`` of each trip's latest version; no cell if it is malformed or off the grid."""
    latest = latest_versions(trips.select("trip_id", "received_at", "pickup_time", "pickup_point"))
    cells = cube.assign_cells(parse_trips(latest), DEFAULT_GRID)
    inside = F.col("point_ok") & F.col("time_ok") & cube.in_bounds(F.col("x"), F.col("y"), F.col("z"), DEFAULT_GRID)
    return cells.select("trip_id", "received_at", *[F.when(inside, F.col(c)).alias(c) for c in "xyz"])


def count_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """``x, y, z, trips``: what the trips of ``new`` that are later than in ``old`` add to each cell or take from it."""
    before = old.select("trip_id", *[F.col(c).alias(f"old_{c}") for c in ("received_at", *"xyz")])
    later = new.join(before, "trip_id", "left").filter("old_received_at IS NULL OR received_at > old_received_at")
    moves = F.array(
        F.struct("x", "y", "z", F.lit(1).alias("trips")), F.struct(*[F.col(f"old_{c}").alias(c) for c in "xyz"], F.lit(-1).alias("trips"))
    )
    steps = later.select(F.explode(moves).alias("m")).select("m.*").filter("x IS NOT NULL")
    return steps.groupBy("x", "y", "z").agg(F.sum("trips").cast("long").alias("trips")).filter("trips <> 0")


def current_cell_writer(trips: DataFrame, out: str, buckets: int = 256):
    """Start-ready writer that keeps the store and the changes of the counts below ``out``."""
    store = TripStore(trips.sparkSession, f"{out}/trips", buckets, PLACED_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        if store.has(str(batch_id)):
            return
        new = keep(placed_trips(batch), "placed-trips")
        append_batch(count_changes(new, store.around(new)), f"{out}/changes", batch_id)
        store.apply(new, str(batch_id))

    return trips.writeStream.foreachBatch(write)


def current_cells(spark: SparkSession, out: str) -> DataFrame:
    """``x, y, z, trips``: the trips now in each cell that has any."""
    changes = read_appended(spark, f"{out}/changes", CHANGES_SCHEMA)
    return changes.groupBy("x", "y", "z").agg(F.sum("trips").cast("long").alias("trips")).filter("trips > 0")


def stream_current_cells(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The cube of current trips after all that has arrived."""
    out = out or new_run_dir(spark, "stream-current-cells")
    run_available(current_cell_writer(trip_stream(spark, table_path(tables_dir, "trips")), out), f"{out}/_checkpoint")
    return current_cells(spark, out)


# What the stream holds once the whole feed is consumed.
CURRENT_CELLS_SQL = (
    _sql.with_ctes(
        _sql.PARSED_TRIPS,
        """
pickups AS (
  SELECT * FROM (SELECT * FROM parsed_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1)
  WHERE point_ok AND time_ok
)""",
        _sql.counts_cte(DEFAULT_GRID),
    )
    + """
SELECT x, y, z, CAST(pickup_count AS BIGINT) AS trips FROM counts"""
)
