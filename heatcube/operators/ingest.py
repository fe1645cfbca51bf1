"""Parse the raw feed once into typed rows, and set malformed rows aside.

All operators take DataFrames and return DataFrames; they add projections and
filters only, so Spark fuses them into the scan's code-generated stage and
keeps the parquet column pruning (only the fields read are decoded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatcube.functions.parsing import observed, with_point, with_rectangle, with_time


def parse_trips(trips: DataFrame) -> DataFrame:
    """Both parsed fields and both validity flags, one row per trips row."""
    return observed(with_time(with_point(trips)), "trip_parse", ("point_ok", "time_ok"))


def parse_points(trips: DataFrame) -> DataFrame:
    """The parsed pickup point and its flag, one row per trips row; time not read."""
    return observed(with_point(trips), "point_parse", ("point_ok",))


def valid_points(trips: DataFrame, keep: tuple[str, ...] = ("trip_id", "received_at")) -> DataFrame:
    """Rows whose pickup point is valid; the time is not read.

    Returns ``keep`` columns plus ``lon, lat``.
    """
    return parse_points(trips.select(*keep, "pickup_point")).filter("point_ok").select(*keep, "lon", "lat")


TRIP_FIELDS = ("trip_id", "received_at", "pickup_time", "pickup_point")


def typed_rows(parsed: DataFrame) -> DataFrame:
    """From ``parse_trips`` output: rows with a valid time and point, typed."""
    return parsed.filter(F.col("point_ok") & F.col("time_ok")).select("trip_id", "received_at", "ts", "lon", "lat")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """From ``parse_trips`` output: malformed rows as delivered, with a reason."""
    reason = (
        F.when(~F.col("point_ok") & ~F.col("time_ok"), F.lit("both"))
        .when(~F.col("point_ok"), F.lit("point"))
        .otherwise(F.lit("time"))
    )
    return parsed.filter(~(F.col("point_ok") & F.col("time_ok"))).select(
        "trip_id", "received_at", "pickup_time", "pickup_point", reason.alias("reason")
    )


def ingest_trips(trips: DataFrame) -> DataFrame:
    """Typed pickups: rows whose time and point are both valid, as delivered.

    Columns ``trip_id, received_at, ts, lon, lat``; repeats and re-sent trips
    stay.
    """
    return typed_rows(parse_trips(trips.select(*TRIP_FIELDS)))


def quarantine_trips(trips: DataFrame) -> DataFrame:
    """Rows with a malformed time or point, copied unchanged, with a reason.

    ``reason`` is 'point', 'time' or 'both'.  Together with ``ingest_trips``
    this covers every input row exactly once.
    """
    return rejected_rows(parse_trips(trips.select(*TRIP_FIELDS)))


def parse_zones(zones: DataFrame) -> DataFrame:
    """Add ``min_x, min_y, max_x, max_y`` and ``reason`` (null when valid)."""
    return observed(with_rectangle(zones, "rectangle"), "zone_parse")


def ingest_zones(zones: DataFrame) -> DataFrame:
    """Valid rectangle lines with ordered bounds; repeated texts keep their rows.

    Lines read from text have no ``zone_id``, and the result then has none.
    """
    ids = [c for c in zones.columns if c == "zone_id"]
    valid = parse_zones(zones).filter(F.col("reason").isNull())
    return valid.select(*ids, "rectangle", "min_x", "min_y", "max_x", "max_y")


def quarantine_zones(zones: DataFrame) -> DataFrame:
    """Rectangle lines that do not give four finite numbers, with the reason."""
    return parse_zones(zones).filter(F.col("reason").isNotNull()).select("zone_id", "rectangle", "reason")
