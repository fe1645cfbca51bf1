"""Feed maintenance: latest version per trip, repeat reports, latency report.

Rows that share ``trip_id`` and ``received_at`` are copies of one delivery,
so "the latest version" is well defined.  Every per-trip reduction is an
aggregation (partial on the map side), never a window, so a trip id that is
re-sent millions of times is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcube.sources.tables import TRIPS_SCHEMA, keep

TRIP_COLUMNS = tuple(f.name for f in TRIPS_SCHEMA.fields)
# Compared between the first and last version of a trip, in name order.
PAYLOAD_COLUMNS = tuple(sorted(c for c in TRIP_COLUMNS if c not in ("trip_id", "received_at")))

LATE_AFTER_MICROS = 48 * 3600 * 1_000_000


def latest_versions(trips: DataFrame) -> DataFrame:
    """One row per trip id: the row with the greatest ``received_at``, unchanged.

    Works on any projection of the trips table that keeps ``trip_id`` and
    ``received_at``.  One aggregation reads the feed once.
    """
    others = [c for c in trips.columns if c != "trip_id"]
    latest = trips.groupBy("trip_id").agg(F.max_by(F.struct(*others), "received_at").alias("v"))
    return latest.select("trip_id", *[F.col(f"v.{c}").alias(c) for c in others]).select(*trips.columns)


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply a batch to a current-state table: newer ``received_at`` wins.

    An older or equal delivery changes nothing, so applying a batch twice, or
    in any split, gives the same table.
    """
    return latest_versions(current.unionByName(batch.select(*current.columns)))


def _repeat_report(trips: DataFrame) -> DataFrame:
    """Per trip: deliveries, versions, first and last arrival, changed fields.

    Copies are folded per (trip, delivery) first; the per-trip step then sees
    one row per distinct delivery.
    """
    payload = F.struct(*PAYLOAD_COLUMNS)
    deliveries = trips.groupBy("trip_id", "received_at").agg(
        F.count(F.lit(1)).alias("copies"), F.first(payload).alias("v")
    )
    per_trip = deliveries.groupBy("trip_id").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min_by("v", "received_at").alias("first_v"),
        F.max_by("v", "received_at").alias("last_v"),
    )
    changed = F.array_compact(
        F.array(
            *[
                F.when(~F.col(f"first_v.{c}").eqNullSafe(F.col(f"last_v.{c}")), F.lit(c))
                for c in PAYLOAD_COLUMNS
            ]
        )
    )
    return per_trip.filter(F.col("deliveries") > 1).select(
        "trip_id",
        F.col("deliveries").cast("long"),
        F.col("versions").cast("long"),
        "first_received_at",
        "last_received_at",
        changed.alias("changed"),
    )


def trip_repeats(trips: DataFrame) -> DataFrame:
    """Trips delivered more than once, with the fields the last version changed.

    Most trips arrive once.  A count over ``trip_id`` alone finds the others,
    and only their rows carry the wide text fields into the report.
    """
    counts = trips.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = keep(counts.filter("n > 1").select("trip_id"), "repeated-trips")
    return _repeat_report(trips.join(repeated, "trip_id", "left_semi"))


def delay_micros(ts: str = "ts", received_at: str = "received_at"):
    return F.timestamp_diff("MICROSECOND", F.col(ts), F.col(received_at))


def is_late(ts: str = "ts", received_at: str = "received_at"):
    """True when a record arrived more than 48 hours after its pickup time."""
    return delay_micros(ts, received_at) > F.lit(LATE_AFTER_MICROS)


def late_arrival_counts(pickups: DataFrame) -> DataFrame:
    """Per pickup date: rows, rows more than 48 h late, greatest delay in seconds.

    The delay is floored to whole seconds, so it is negative when every record
    of the date arrived before its pickup time.
    """
    micros = delay_micros()
    seconds = F.floor(micros / F.lit(1_000_000)).cast("long")
    return (
        pickups.withColumns({"pickup_date": F.to_date("ts"), "late": is_late(), "delay_s": seconds})
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trip_rows"),
            F.count(F.when(F.col("late"), F.lit(1))).alias("late_rows"),
            F.max("delay_s").alias("max_delay_seconds"),
        )
    )
