"""Pickups stored along the curve, and the cube of current trips under corrections."""

import datetime
import glob
import random

import pyarrow.parquet as pq

from heatcube.sources.clustered import read_rectangle, write_clustered
from heatcube.sources.tables import TRIPS_SCHEMA
from heatcube.streaming import current_cells
from tests.helpers import oracle_rows, rows_of


def test_a_small_rectangle_skips_most_row_groups(spark, scratch):
    rng = random.Random(1)
    points = [(i, rng.uniform(-74.3, -73.7), rng.uniform(40.5, 40.9)) for i in range(60_000)] + [(-1, 1e300, -1e300), (-2, 0.0, 0.0)]
    pickups = spark.createDataFrame(points, "trip_id long, lon double, lat double")
    write_clustered(pickups, f"{scratch}/store", files=4, row_group_bytes=32_768)
    box = (-74.0, 40.7, -73.98, 40.72)
    found = {r["trip_id"] for r in read_rectangle(spark, f"{scratch}/store", *box).collect()}
    assert found == {i for i, lon, lat in points if box[0] <= lon <= box[2] and box[1] <= lat <= box[3]} and found

    touched = groups = 0
    for path in glob.glob(f"{scratch}/store/*.parquet"):
        file = pq.ParquetFile(path).metadata
        at = {file.schema.column(i).name: i for i in range(file.num_columns)}
        for g in range(file.num_row_groups):
            lon, lat = (file.row_group(g).column(at[c]).statistics for c in ("lon", "lat"))
            touched += lon.min <= box[2] and lon.max >= box[0] and lat.min <= box[3] and lat.max >= box[1]
            groups += 1
    assert groups >= 20 and touched <= groups / 5
    plan = read_rectangle(spark, f"{scratch}/store", *box)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lon), IsNotNull(lat), GreaterThanOrEqual(lon" in plan


# Invented deliveries: a trip, the time it arrives at, and its pickup point.
DELIVERIES = [
    [(1, 1, "(-73.985,40.755)"), (2, 1, "(-73.985,40.755)"), (3, 1, "(-73.985,40.755)")],
    [(1, 5, "(-73.965,40.775)"), (2, 5, "unknown"), (4, 2, "(10,10)")],  # one moves, one becomes malformed
    [(1, 3, "(-73.905,40.705)"), (3, 1, "(-73.985,40.755)"), (4, 9, "(-73.985,40.755)")],  # one is older, one a copy
]


def test_corrected_trips_change_cells(spark, scratch):
    def row(trip_id, minute, point):
        when = "2024-05-02 11:00:00"
        arrived = datetime.datetime(2024, 5, 2, 12, minute)
        return (trip_id, "NRX", when, when, "1", "1.00", point, point, "CARD", "5.00", "5.00", arrived)

    expected = [{(-7399, 4075, 2): 3}, {(-7397, 4077, 2): 1, (-7399, 4075, 2): 1}, {(-7397, 4077, 2): 1, (-7399, 4075, 2): 2}]
    for i, batch in enumerate(DELIVERIES):
        spark.createDataFrame([row(*d) for d in batch], TRIPS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/feed/d{i}")
        feed = current_cells.trip_stream(spark, f"{scratch}/feed/*/*.parquet", 1)
        # A new query each time, as after a restart.
        current_cells.run_available(current_cells.current_cell_writer(feed, f"{scratch}/out", 4), f"{scratch}/checkpoint")
        found = {(r["x"], r["y"], r["z"]): r["trips"] for r in current_cells.current_cells(spark, f"{scratch}/out").collect()}
        assert found == expected[i]


def test_a_batch_repeated_after_a_stop_counts_once(spark, small_dir, scratch):
    first = rows_of(current_cells.stream_current_cells(spark, small_dir, scratch))
    # Without its progress the query sends the same batch again.
    feed = current_cells.trip_stream(spark, f"{small_dir}/trips.parquet")
    current_cells.run_available(current_cells.current_cell_writer(feed, scratch), f"{scratch}/new-checkpoint")
    assert rows_of(current_cells.current_cells(spark, scratch)) == first
    assert first == oracle_rows(small_dir, current_cells.CURRENT_CELLS_SQL)[1]
