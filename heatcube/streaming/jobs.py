"""Structured Streaming jobs over the trip feed.

The feed is read with the file source (a folder or glob of Parquet files) and
a declared schema.  Progress lives in
a checkpoint folder, so a stopped query resumes where it left off.  Sinks are
written from ``foreachBatch`` in ways that make a replayed batch harmless:

* appended rows go to a table partitioned by ``batch_id`` with dynamic
  partition overwrite, so replaying batch n rewrites partition n only;
* complete aggregates (state bounded by the grid or the zone set) replace
  their table whole on every batch.

The ``stream_*`` functions consume everything available (``availableNow``)
and return the result table as written.  Called again with the same ``out``
folder they resume there and take only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.grid import DEFAULT_GRID
from heatcube.operators import cube, gistar
from heatcube.operators.containment import bin_zones, join_points_to_zones
from heatcube.operators.feed import is_late
from heatcube.operators.ingest import TRIP_FIELDS, ingest_zones, parse_trips, rejected_rows, typed_rows
from heatcube.sources.tables import TRIPS_SCHEMA, glob_for_file, new_run_dir, read_if_written, read_zones, table_path
from heatcube.plans import sql_parts as _sql
from heatcube.plans.zones import ZONE_PAIRS

#: Input of one micro-batch at most, so that a restart repeats little work.
BATCH_BYTES = 64 << 30


def trip_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The trip feed as a stream; ``source`` is a folder, a glob or one file.

    A micro-batch takes ``max_files_per_trigger`` files, or else ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(TRIPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(glob_for_file(source) if source.endswith(".parquet") else source)


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows appended by ``append_batch`` (all batches), without the batch column."""
    return read_if_written(spark, path, f"{schema}, batch_id BIGINT").drop("batch_id")


def run_available(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# -- continuous ingest ------------------------------------------------------

TYPED_SCHEMA = "trip_id BIGINT, received_at TIMESTAMP_NTZ, ts TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE"
QUARANTINE_SCHEMA = "trip_id BIGINT, received_at TIMESTAMP_NTZ, pickup_time STRING, pickup_point STRING, reason STRING"


def ingest_stream(trips: DataFrame, typed_path: str, quarantine_path: str):
    """Start-ready writer: typed pickups and malformed rows, each batch parsed once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_trips(batch.select(*TRIP_FIELDS)).persist()
        try:
            append_batch(typed_rows(parsed), typed_path, batch_id)
            append_batch(rejected_rows(parsed), quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    return trips.writeStream.foreachBatch(write)


def stream_ingest_trips(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream-ingest")
    trips = trip_stream(spark, table_path(tables_dir, "trips"))
    run_available(ingest_stream(trips, f"{out}/pickups", f"{out}/quarantine"), f"{out}/_checkpoint")
    return read_appended(spark, f"{out}/pickups", TYPED_SCHEMA)


# -- incremental cube and zone counts --------------------------------------


def _replace(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def cell_count_stream(trips: DataFrame) -> DataFrame:
    """Running count per cell of the default grid (state: one row per occupied cell)."""
    parsed = parse_trips(trips.select("pickup_time", "pickup_point"))
    return cube.count_cells(parsed.filter(F.col("point_ok") & F.col("time_ok")), DEFAULT_GRID)


def stream_cell_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream-cells")
    counts = cell_count_stream(trip_stream(spark, table_path(tables_dir, "trips")))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(_replace(f"{out}/cells")), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/cells")


def zone_count_stream(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Running count per zone line against a static zone set (state: one row per line)."""
    points = parse_trips(trips.select("pickup_time", "pickup_point")).filter("point_ok").select("lon", "lat")
    pairs = join_points_to_zones(points, bin_zones(zones))
    return pairs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("count"))


def stream_zone_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "stream-zones")
    zones = ingest_zones(read_zones(spark, tables_dir))
    counts = zone_count_stream(trip_stream(spark, table_path(tables_dir, "trips")), zones)
    texts = zones.select("zone_id", "rectangle")

    def write(batch: DataFrame, batch_id: int) -> None:
        per_text = batch.join(texts, "zone_id").groupBy("rectangle").agg(F.sum("count").cast("long").alias("count"))
        per_text.write.mode("overwrite").parquet(f"{out}/zones")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(write), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/zones")


def stream_hot_cells(spark: SparkSession, tables_dir: str, k: int = 50, out: str | None = None) -> DataFrame:
    """Cell counts kept as streaming state; the top k is republished after each batch."""
    out = out or new_run_dir(spark, "stream-hot-cells")
    counts = cell_count_stream(trip_stream(spark, table_path(tables_dir, "trips")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        scored = gistar.score_cells(gistar.with_bounds(batch, DEFAULT_GRID))
        ranked = gistar.top_cells(scored, k).select("rank", "x", "y", "z", "g_score")
        ranked.write.mode("overwrite").parquet(f"{out}/hot_cells")

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/hot_cells")


# -- daily zone counts with a lateness allowance ---------------------------

DAILY_SCHEMA = "zone_id BIGINT, pickup_date DATE, count BIGINT"
ARRIVALS_SCHEMA = "pickup_date DATE, late_rows BIGINT, last_received_at TIMESTAMP_NTZ"


def valid_dated(batch: DataFrame) -> DataFrame:
    """The batch's valid pickups with their date."""
    parsed = parse_trips(batch.select("received_at", "pickup_time", "pickup_point"))
    return parsed.filter("point_ok AND time_ok").withColumn("pickup_date", F.to_date("ts"))


def write_arrivals(valid: DataFrame, out: str, batch_id: int) -> None:
    """Store how many records of each date came late, and when the last one came."""
    arrivals = valid.groupBy("pickup_date").agg(
        F.count(F.when(is_late(), F.lit(1))).alias("late_rows"), F.max("received_at").alias("last_received_at")
    )
    append_batch(arrivals, f"{out}/arrivals", batch_id)


def late_tally_writer(trips: DataFrame, out: str):
    """Start-ready writer of the late tallies alone; no zones are read."""
    return trips.writeStream.foreachBatch(lambda batch, batch_id: write_arrivals(valid_dated(batch), out, batch_id))


def daily_zone_writer(trips: DataFrame, zones: DataFrame, out: str):
    """Start-ready writer of on-time counts per zone line and date, and of late tallies.

    A record is late when it arrives more than 48 hours after its pickup.
    Each micro-batch stores its own counts under its batch id, and readers sum
    them.  There is no state to expire, so files may come in any order and a
    repeated batch replaces only itself.
    """
    zone_bins = bin_zones(zones)

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = valid_dated(batch)
        pairs = join_points_to_zones(valid.filter(~is_late()), zone_bins)
        append_batch(pairs.groupBy("zone_id", "pickup_date").agg(F.count(F.lit(1)).alias("count")), f"{out}/counts", batch_id)
        write_arrivals(valid, out, batch_id)

    return trips.writeStream.foreachBatch(write)


def daily_counts(spark: SparkSession, out: str, zones: DataFrame, feed_ended: bool = False) -> DataFrame:
    """``rectangle, pickup_date, count`` of the closed days.

    A day closes once the feed has reached the time by which its last on-time
    record must have arrived: 48 hours after its end.  When the feed has ended
    all days are closed.
    """
    counts = read_appended(spark, f"{out}/counts", DAILY_SCHEMA)
    if not feed_ended:
        reached = read_appended(spark, f"{out}/arrivals", ARRIVALS_SCHEMA).agg(F.max("last_received_at").alias("reached"))
        last_on_time = F.date_add("pickup_date", 3).cast("timestamp_ntz")
        counts = counts.join(F.broadcast(reached), last_on_time < F.col("reached"))  # one row
    return (
        counts.join(zones.select("zone_id", "rectangle"), "zone_id")
        .groupBy("rectangle", "pickup_date")
        .agg(F.sum("count").cast("long").alias("count"))
    )


def late_tallies(spark: SparkSession, out: str) -> DataFrame:
    """``pickup_date, late_rows``: the records set aside, per date that has any."""
    arrivals = read_appended(spark, f"{out}/arrivals", ARRIVALS_SCHEMA)
    return arrivals.groupBy("pickup_date").agg(F.sum("late_rows").cast("long").alias("late_rows")).filter("late_rows > 0")


def stream_daily_zone_counts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Daily counts of on-time pickups per rectangle after the whole feed."""
    out = out or new_run_dir(spark, "stream-daily")
    zones = ingest_zones(read_zones(spark, tables_dir))
    trips = trip_stream(spark, table_path(tables_dir, "trips"))
    run_available(daily_zone_writer(trips, zones, out), f"{out}/_checkpoint")
    return daily_counts(spark, out, zones, feed_ended=True)


def late_trip_tallies(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Late records per pickup date, as the daily zone stream sets them aside."""
    out = out or new_run_dir(spark, "stream-late")
    run_available(late_tally_writer(trip_stream(spark, table_path(tables_dir, "trips")), out), f"{out}/_checkpoint")
    return late_tallies(spark, out)


# SQL statements of what the streams hold once the whole feed is consumed.

STREAM_ZONE_COUNTS_SQL = ZONE_PAIRS + """
SELECT rectangle, CAST(count(*) AS BIGINT) AS count FROM pairs GROUP BY rectangle"""

STREAM_DAILY_ZONE_COUNTS_SQL = ZONE_PAIRS.replace(
    "SELECT z.zone_id, z.rectangle, p.trip_id, p.lon, p.lat, p.ts, p.time_ok",
    "SELECT z.zone_id, z.rectangle, p.trip_id, p.lon, p.lat, p.ts, p.time_ok, p.received_at",
) + f"""
SELECT rectangle, CAST(ts AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS count
FROM pairs WHERE time_ok AND date_diff('microsecond', ts, received_at) <= {_sql.LATE_MICROS}
GROUP BY ALL"""

LATE_TRIP_TALLIES_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS) + f"""
SELECT CAST(ts AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS late_rows FROM pickups
WHERE date_diff('microsecond', ts, received_at) > {_sql.LATE_MICROS} GROUP BY ALL"""
