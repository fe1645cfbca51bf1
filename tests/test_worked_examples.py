"""Results worked out by hand for four delivered rows and four rectangles."""

import datetime

import pytest

from heatcube.plans import cells, zones
from heatcube.sources.tables import TRIPS_SCHEMA

SMALL, SAME_BOX, CITY, EMPTY = "-73.99,40.75,-73.98,40.76", "-73.98,40.76,-73.99,40.75", "-74,40.7,-73.9,40.8", "0,0,1,1"
JAN_5, FEB_5, FEB_6 = datetime.date(2024, 1, 5), datetime.date(2024, 2, 5), datetime.date(2024, 2, 6)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Trip 1 is sent twice, the second time with another pickup point."""
    folder = str(tmp_path_factory.mktemp("worked"))
    rows = [
        (1, "2024-01-05 10:00:00", "(-73.985,40.755)", datetime.datetime(2024, 1, 5, 11)),
        (1, "2024-01-05 10:00:00", "(-73.975,40.755)", datetime.datetime(2024, 1, 5, 12)),
        (2, "2024-02-05 10:30:00", "(-73.985,40.755)", datetime.datetime(2024, 2, 5, 11)),
        (3, "2024-02-06 23:00:00", "(-73.905,40.705)", datetime.datetime(2024, 2, 7, 0)),
    ]
    trips = [(i, None, time, None, None, None, point, None, None, None, None, received) for i, time, point, received in rows]
    spark.createDataFrame(trips, TRIPS_SCHEMA).write.parquet(f"{folder}/trips.parquet")
    lines = list(enumerate([SMALL, SAME_BOX, CITY, EMPTY], 1))
    spark.createDataFrame(lines, "zone_id BIGINT, rectangle STRING").write.parquet(f"{folder}/zones.parquet")
    return folder


def found(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_zone_reports(spark, tables):
    small = {(text, day, 1) for text in (SMALL, SAME_BOX) for day in (JAN_5, FEB_5)}
    daily = zones.zone_daily_counts(spark, tables)
    assert found(daily, "rectangle", "pickup_date", "count") == small | {(CITY, JAN_5, 2), (CITY, FEB_5, 1), (CITY, FEB_6, 1)}
    hourly = zones.zone_hourly_profile(spark, tables)
    assert found(hourly, "rectangle", "hour", "count", "share") == {
        (SMALL, 10, 2, 1.0), (SAME_BOX, 10, 2, 1.0), (CITY, 10, 3, 0.75), (CITY, 23, 1, 0.25)
    }
    top = zones.top_zones(spark, tables)
    assert found(top, "rank", "rectangle", "count") == {(1, CITY, 4), (2, SAME_BOX, 2), (3, SMALL, 2)}
    assert found(zones.zone_distinct_trips(spark, tables), "rectangle", "trips") == {(SMALL, 2), (SAME_BOX, 2), (CITY, 3)}
    assert found(zones.box_counts(spark, tables), "min_x", "zone_lines", "count") == {(-73.99, 2, 2), (-74.0, 1, 4)}
    tagged = {r["trip_id"]: (r["lon"], r["zone_ids"]) for r in zones.trip_zones(spark, tables).collect()}
    assert tagged == {1: (-73.975, [3]), 2: (-73.985, [1, 2, 3]), 3: (-73.905, [3])}


def test_hot_cells_over_the_year(spark, tables):
    # The two January cells are neighbours, so each has two pickups around it; equal scores go by x.
    assert found(cells.hot_cells_yearly(spark, tables), "rank", "x", "y", "z") == {
        (1, -7399, 4075, 5), (2, -7398, 4075, 5), (3, -7399, 4075, 36), (4, -7391, 4070, 37)
    }
    assert found(cells.hot_cells_by_month(spark, tables), "month", "rank", "x", "y", "z") == {
        ("2024-01", 1, -7399, 4075, 5), ("2024-01", 2, -7398, 4075, 5),
        ("2024-02", 1, -7399, 4075, 5), ("2024-02", 2, -7391, 4070, 6),
    }
    assert found(cells.hot_cell_persistence(spark, tables), "x", "y", "z", "months", "best_rank") == {
        (-7399, 4075, 5, 2, 1), (-7398, 4075, 5, 1, 2), (-7391, 4070, 6, 1, 2)
    }
    assert found(cells.trip_flows(spark, tables), "from_x") == set()
