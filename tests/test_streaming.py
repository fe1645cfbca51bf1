"""Streams resume after a stop and end with the batch results."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from heatcube.operators import feed as feed_ops
from heatcube.operators.ingest import ingest_trips, ingest_zones, quarantine_trips
from heatcube.plans import cells
from heatcube.sources.tables import read_trips, read_zones
from heatcube.streaming import jobs as streams
from tests.helpers import rows_of


def split_feed(spark, tables_dir, target, parts=4):
    """Write the feed as ``parts`` files in arrival order; returns their paths."""
    trips = read_trips(spark, tables_dir)
    ordered = trips.withColumn("slice", F.ntile(parts).over(Window.orderBy("received_at", "trip_id")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{target}/part-{i}.parquet"
        ordered.filter(F.col("slice") == i).drop("slice").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def test_ingest_and_counts_survive_restart(spark, small_dir, scratch):
    paths = split_feed(spark, small_dir, f"{scratch}/parts")
    source = f"{scratch}/feed"
    out = f"{scratch}/out"
    zones = ingest_zones(read_zones(spark, small_dir))

    def run_all():
        feed = streams.trip_stream(spark, f"{source}/*/*.parquet", max_files_per_trigger=1)
        streams.run_available(streams.ingest_stream(feed, f"{out}/typed", f"{out}/bad"), f"{out}/ck_ingest")
        counts = streams.cell_count_stream(streams.trip_stream(spark, f"{source}/*/*.parquet", 1))
        streams.run_available(counts.writeStream.outputMode("complete").foreachBatch(streams._replace(f"{out}/cells")), f"{out}/ck_cells")
        daily = streams.daily_zone_writer(streams.trip_stream(spark, f"{source}/*/*.parquet", 1), zones, out)
        streams.run_available(daily, f"{out}/ck_daily")

    # First half of the feed arrives, the queries stop, the rest arrives, they restart.
    for i, p in enumerate(paths):
        spark.read.parquet(p).write.mode("overwrite").parquet(f"{source}/d{i}/part.parquet")
        if i in (1, len(paths) - 1):
            run_all()

    trips = read_trips(spark, small_dir)
    assert rows_of(streams.read_appended(spark, f"{out}/typed", streams.TYPED_SCHEMA)) == rows_of(ingest_trips(trips))
    assert rows_of(streams.read_appended(spark, f"{out}/bad", streams.QUARANTINE_SCHEMA)) == rows_of(quarantine_trips(trips))
    assert rows_of(spark.read.parquet(f"{out}/cells")) == rows_of(cells.cell_counts(spark, small_dir))
    late = {r["pickup_date"]: r["late_rows"] for r in streams.late_tallies(spark, out).collect()}
    expected_late = {
        r["pickup_date"]: r["late_rows"] for r in feed_ops.late_arrival_counts(ingest_trips(trips)).collect() if r["late_rows"]
    }
    assert late == expected_late
    daily = streams.daily_counts(spark, out, zones, feed_ended=True)
    assert rows_of(daily) == rows_of(streams.stream_daily_zone_counts(spark, small_dir))
    closed = streams.daily_counts(spark, out, zones)
    last = trips.agg(F.max("received_at")).first()[0]
    assert rows_of(closed) == rows_of(daily.filter(F.date_add("pickup_date", 3).cast("timestamp_ntz") < F.lit(last)))


def test_daily_counts_do_not_depend_on_file_order(spark, small_dir, scratch):
    paths = split_feed(spark, small_dir, f"{scratch}/parts", parts=3)
    zones = ingest_zones(read_zones(spark, small_dir))
    found = []
    for run, order in enumerate((paths, paths[::-1])):
        out, source = f"{scratch}/out{run}", f"{scratch}/feed{run}"
        for i, path in enumerate(order):
            spark.read.parquet(path).coalesce(1).write.parquet(f"{source}/d{i}")
            feed = streams.trip_stream(spark, f"{source}/*/*.parquet", 1)
            streams.run_available(streams.daily_zone_writer(feed, zones, out), f"{out}/_checkpoint")
        found.append((rows_of(streams.daily_counts(spark, out, zones, True)), rows_of(streams.late_tallies(spark, out))))
    assert found[0] == found[1] and found[0][0]


def test_second_run_in_the_same_folder_takes_nothing_twice(spark, small_dir, scratch):
    first = rows_of(streams.late_trip_tallies(spark, small_dir, scratch))
    assert rows_of(streams.late_trip_tallies(spark, small_dir, scratch)) == first
