"""Current-state trip table: batch splits, replays and repeat reports."""

import datetime

import pytest

from heatcube.operators import feed as feed_ops
from heatcube.plans.feed import TripStore
from heatcube.sources.tables import TRIPS_SCHEMA


def t(minute):
    return datetime.datetime(2024, 5, 1, 12, minute)


def trip(trip_id, received_minute, fare, point="(-73.9,40.7)"):
    return (trip_id, "NRX", "2024-05-01 11:00:00", "2024-05-01 11:10:00", "1", "1.00", point, "(-73.9,40.7)",
            "CARD", fare, fare, t(received_minute))


# Invented deliveries: a re-sent trip with a changed fare, exact repeats, a late older copy.
ROWS = [trip(1, 1, "5.00"), trip(1, 5, "6.00", "(-73.8,40.7)"), trip(1, 5, "6.00", "(-73.8,40.7)"), trip(2, 2, "7.00"),
        trip(2, 2, "7.00"), trip(3, 3, "8.00"), trip(1, 4, "5.50")]


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


def test_latest_version_per_trip(spark):
    latest = {r["trip_id"]: r for r in feed_ops.latest_versions(frame(spark, ROWS)).collect()}
    assert latest[1]["fare_amount"] == "6.00" and latest[1]["received_at"] == t(5)
    assert len(latest) == 3


def test_store_is_split_and_replay_invariant(spark, scratch):
    whole = TripStore(spark, f"{scratch}/whole")
    whole.apply(frame(spark, ROWS), "all")
    split = TripStore(spark, f"{scratch}/split")
    ordered = sorted(ROWS, key=lambda r: r[-1])
    for i, chunk in enumerate([ordered[:2], ordered[2:5], ordered[5:]]):
        split.apply(frame(spark, chunk), f"b{i}")
    split.apply(frame(spark, ordered[2:5]), "b1")  # replay after a restart
    a = sorted(whole.current().collect())
    b = sorted(split.current().collect())
    assert a == b and len(a) == 3


def test_trip_repeats_lists_changed_fields(spark):
    rows = {r["trip_id"]: r for r in feed_ops.trip_repeats(frame(spark, ROWS)).collect()}
    assert rows[1]["deliveries"] == 4 and rows[1]["versions"] == 3
    assert rows[1]["changed"] == ["fare_amount", "pickup_point", "total_amount"]
    assert rows[2]["changed"] == [] and rows[2]["versions"] == 1
    assert 3 not in rows


def test_small_batch_rewrites_only_its_buckets(spark, scratch):
    store = TripStore(spark, scratch, buckets=8)
    store.apply(frame(spark, [trip(i, 1, "5.00") for i in range(100)]), "first")
    before = store._logged()[1]
    store.apply(frame(spark, [trip(7, 2, "9.00")]), "second")
    after = store._logged()[1]
    assert sum(before[b] != after[b] for b in before) == 1
    current = {r["trip_id"]: r["fare_amount"] for r in store.current().collect()}
    assert len(current) == 100 and current[7] == "9.00" and current[8] == "5.00"


def test_a_store_keeps_its_number_of_buckets(spark, scratch):
    TripStore(spark, scratch, buckets=8).apply(frame(spark, [trip(i, 1, "5.00") for i in range(200)]), "first")
    reopened = TripStore(spark, scratch, buckets=16)
    reopened.apply(frame(spark, [trip(7, 2, "9.00")]), "second")
    current = {r["trip_id"]: r["fare_amount"] for r in TripStore(spark, scratch).current().collect()}
    assert len(current) == 200 and current[7] == "9.00"
    assert reopened.has("first") and not reopened.has("third")


def test_failed_log_read_raises_and_changes_nothing(spark, scratch):
    store = TripStore(spark, scratch)
    store.apply(frame(spark, ROWS), "first")
    log = store.log_path
    store.log_path = f"missing-store://{scratch}/_log"  # a storage system that cannot be reached
    with pytest.raises(Exception, match="missing-store"):
        store.apply(frame(spark, [trip(9, 9, "1.00")]), "second")
    store.log_path = log
    assert store.current().count() == 3


def test_late_arrivals(spark):
    pickups = spark.createDataFrame(
        [(datetime.datetime(2024, 1, 1, 10), datetime.datetime(2024, 1, 3, 10, 0, 1)),
         (datetime.datetime(2024, 1, 1, 10), datetime.datetime(2024, 1, 3, 10)),
         (datetime.datetime(2024, 1, 2, 10, 0, 0), datetime.datetime(2024, 1, 2, 9, 59, 58, 500000))],
        "ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ",
    )
    got = {r["pickup_date"].day: r for r in feed_ops.late_arrival_counts(pickups).collect()}
    assert (got[1]["trip_rows"], got[1]["late_rows"], got[1]["max_delay_seconds"]) == (2, 1, 172801)
    assert got[2]["max_delay_seconds"] == -2
