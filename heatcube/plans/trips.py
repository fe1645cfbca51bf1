"""Jobs about whole trips: how long they take, which could be shared, and how many to expect."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.functions.cells import cell_index
from heatcube.functions.parsing import with_point, with_time
from heatcube.grid import DEFAULT_GRID
from heatcube.operators.feed import latest_versions
from heatcube.operators.ingest import parse_trips
from heatcube.plans import sql_parts as _sql
from heatcube.plans.cells import typed_pickups
from heatcube.sources.tables import keep, read_trips


def in_city(x: Column, y: Column) -> Column:
    """True when square ``x, y`` lies in the default grid."""
    return x.between(DEFAULT_GRID.x_min, DEFAULT_GRID.x_max) & y.between(DEFAULT_GRID.y_min, DEFAULT_GRID.y_max)


def trip_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``x, y, trip_rows, median_seconds, p95_seconds`` per pickup square of the default grid.

    Both percentiles are exact and occur among the durations.  Equal durations
    of a square are counted before the shuffle, so a busy square costs a row
    per task and second, not one per trip.  Trips that end before they start
    are left out.
    """
    trips = read_trips(spark, tables_dir, ("pickup_time", "dropoff_time", "pickup_point"))
    ended = with_time(trips, "dropoff_time").withColumnsRenamed({"ts": "end", "time_ok": "end_ok"})
    valid = parse_trips(ended).filter("point_ok AND time_ok AND end_ok")
    timed = valid.select(
        cell_index(F.col("lon")).alias("x"), cell_index(F.col("lat")).alias("y"), F.timestamp_diff("SECOND", "ts", "end").alias("seconds")
    ).filter(in_city(F.col("x"), F.col("y")) & (F.col("seconds") >= 0))

    def percentile(p: float) -> Column:
        return F.expr(f"CAST(percentile_disc({p}) WITHIN GROUP (ORDER BY seconds) AS BIGINT)")

    return timed.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("trip_rows"), percentile(0.5).alias("median_seconds"), percentile(0.95).alias("p95_seconds")
    )


#: Sides of the blocks in which trips meet: seconds, and squares on each axis.
BLOCK_SECONDS, BLOCK_SQUARES = 900, 4
STARTS, ENDS = ("from_x", "from_y"), ("to_x", "to_y")
PLACES = (*STARTS, *ENDS)


def shareable_pairs(trips: DataFrame, within_seconds: int = 600) -> DataFrame:
    """``trip_a, trip_b, gap_seconds``: trips that start and end close to each other, each pair once.

    ``trips`` has one row per ``trip_id`` with its start in seconds ``at`` and
    the squares of both ends.  Squares are close when they are the same or
    touch.  Time and places are cut into blocks, and a pair meets in exactly
    one.  The earlier trip goes to every block that its surroundings reach in
    time and around its start, the later one to those around its end.  That
    makes about six rows per trip, where one trip that looks everywhere alone
    makes more.  Blocks that a trip does not choose follow from its own values
    and are not shuffled.
    """

    def block(value: Column, size: int) -> Column:
        return F.floor(value / size)

    def reaching(df: DataFrame, c: str, size: int, back: int, ahead: int) -> DataFrame:
        blocks = F.sequence(block(F.col(c) - back, size), block(F.col(c) + ahead, size))
        return df.withColumn(f"{c}_block", F.explode(blocks))

    compact = trips.select("trip_id", F.col("at").cast("long").alias("at"), *PLACES)
    earlier, later = reaching(compact, "at", BLOCK_SECONDS, 0, within_seconds), compact
    for c in STARTS:
        earlier = reaching(earlier, c, BLOCK_SQUARES, 1, 1)
    for c in ENDS:
        later = reaching(later, c, BLOCK_SQUARES, 1, 1)
    a, b = earlier.alias("a"), later.alias("b")

    gap = F.col("b.at") - F.col("a.at")
    # Of two trips that start in the same second, the one with the smaller id counts as the earlier.
    in_order = (F.col("a.trip_id") != F.col("b.trip_id")) & ((gap > 0) | (F.col("a.trip_id") < F.col("b.trip_id")))
    close = in_order & gap.between(0, within_seconds) & (F.col("a.at_block") == block(F.col("b.at"), BLOCK_SECONDS))
    for c in PLACES:
        chosen, own = ("a", "b") if c in STARTS else ("b", "a")
        close &= F.col(f"{chosen}.{c}_block") == block(F.col(f"{own}.{c}"), BLOCK_SQUARES)
        close &= F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) <= 1
    ids = F.col("a.trip_id"), F.col("b.trip_id")
    return a.join(b, close).select(F.least(*ids).alias("trip_a"), F.greatest(*ids).alias("trip_b"), gap.alias("gap_seconds"))


def shareable_trips(spark: SparkSession, tables_dir: str, within_seconds: int = 600) -> DataFrame:
    """Pairs of trips, each by its latest version, that could have shared a car."""
    trips = read_trips(spark, tables_dir, ("trip_id", "received_at", "pickup_time", "pickup_point", "dropoff_point"))
    parsed = parse_trips(with_point(latest_versions(trips), "dropoff_point", "to_"))
    squares = {name: cell_index(F.col(c)) for name, c in zip(PLACES, ("lon", "lat", "to_lon", "to_lat"), strict=True)}
    placed = parsed.filter("point_ok AND time_ok AND to_point_ok").select(
        "trip_id", F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "ts").alias("at"), *[v.alias(n) for n, v in squares.items()]
    )
    inside = in_city(F.col("from_x"), F.col("from_y")) & in_city(F.col("to_x"), F.col("to_y"))
    # Kept, because both sides of the join read it.
    return shareable_pairs(keep(placed.filter(inside), "shareable-trips"), within_seconds)


#: Weight, in pickups, of the city's daily rhythm against a square's own.
RHYTHM_PICKUPS = 1000.0


def forecast_pickups(spark: SparkSession, tables_dir: str, month: str = "2024-12-01") -> DataFrame:
    """``x, y, pickup_date, hour, expected`` for the month that begins on ``month``, from earlier pickups alone.

    A square's pickups per day so far are spread over the hours by its own
    rhythm, which leans on the city's the more, the fewer pickups it has, and
    scaled by how busy that day of the week is in the city.  Squares without
    an earlier pickup have no forecast.
    """
    first = datetime.date.fromisoformat(month)
    days = (first.replace(day=28) + datetime.timedelta(days=4)).replace(day=1) - first
    earlier = typed_pickups(spark, tables_dir).filter(F.col("ts") < F.lit(month).cast("timestamp_ntz"))
    squares = earlier.select(cell_index(F.col("lon")).alias("x"), cell_index(F.col("lat")).alias("y"), "ts")
    counts = keep(
        squares.filter(in_city(F.col("x"), F.col("y")))
        .groupBy("x", "y", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n")),
        "forecast-counts",
    )
    city = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.countDistinct("day").alias("days")).first()
    own = counts.groupBy("x", "y").agg(F.sum("n").alias("square_n"))
    own_hours = counts.groupBy("x", "y", "hour").agg(F.sum("n").alias("square_hour_n"))
    # At most 24 and 7 rows are broadcast.
    city_hours = F.broadcast(counts.groupBy("hour").agg(F.sum("n").alias("city_hour_n")))
    weekdays = counts.groupBy(F.weekday("day").alias("weekday")).agg(F.sum("n").alias("weekday_n"), F.countDistinct("day").alias("weekday_days"))

    dates = F.sequence(F.lit(first), F.lit(first + days - datetime.timedelta(days=1)))
    rows = (
        own.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(own_hours, ["x", "y", "hour"], "left")
        .join(city_hours, "hour", "left")
        .withColumn("pickup_date", F.explode(dates))
        .withColumn("weekday", F.weekday("pickup_date"))
        .join(F.broadcast(weekdays), "weekday", "left")
    )
    # Half a pickup more per hour keeps every forecast above 0.
    city_share = (F.coalesce("city_hour_n", F.lit(0)) + 0.5) / (city["n"] + 12)
    share = (F.coalesce("square_hour_n", F.lit(0)) + RHYTHM_PICKUPS * city_share) / (F.col("square_n") + RHYTHM_PICKUPS)
    rate = max(city["n"], 1) / max(city["days"], 1)
    busy = F.coalesce((F.col("weekday_n") + rate) / (F.col("weekday_days") + 1) / rate, F.lit(1.0))
    expected = F.col("square_n") / max(city["days"], 1) * share * busy
    return rows.select("x", "y", "pickup_date", "hour", expected.alias("expected"))


# SQL statements of what these jobs return, for checking them against DuckDB.


def _ends(column: str, prefix: str) -> str:
    text = f"regexp_replace({column}, '[()]', '', 'g')"
    return ", ".join(
        f"CASE WHEN regexp_full_match({text}, '{_sql.POINT_PATTERN}') THEN TRY_CAST(regexp_extract({text}, '{_sql.POINT_PATTERN}', {i}) AS DOUBLE) END"
        f" AS {prefix}{name}"
        for i, name in ((1, "lon"), (2, "lat"))
    )


_IN_CITY = "{0} BETWEEN -7450 AND -7370 AND {1} BETWEEN 4050 AND 4090"

TRIP_DURATIONS_SQL = (
    _sql.with_ctes(
        _sql.PARSED_TRIPS,
        " ends AS (SELECT * FROM (SELECT * EXCLUDE (pickup_time), dropoff_time AS pickup_time FROM trips))",
        _sql.PARSED_TRIPS.replace("parsed_trips AS", "parsed_ends AS").replace("FROM trips t", "FROM ends t"),
    )
    + f""",
timed AS (
  SELECT {_sql.cell_sql('s.lon')} AS x, {_sql.cell_sql('s.lat')} AS y, date_diff('second', s.ts, e.ts) AS seconds
  FROM (SELECT *, row_number() OVER (PARTITION BY trip_id, received_at) AS i FROM parsed_trips) s
  JOIN (SELECT *, row_number() OVER (PARTITION BY trip_id, received_at) AS i FROM parsed_ends) e
    ON s.trip_id = e.trip_id AND s.received_at = e.received_at AND s.i = e.i
  WHERE s.point_ok AND s.time_ok AND e.time_ok
)
SELECT x, y, count(*) AS trip_rows, CAST(quantile_disc(seconds, 0.5) AS BIGINT) AS median_seconds,
       CAST(quantile_disc(seconds, 0.95) AS BIGINT) AS p95_seconds
FROM timed WHERE seconds >= 0 AND {_IN_CITY.format('x', 'y')} GROUP BY x, y"""
)

SHAREABLE_TRIPS_SQL = (
    _sql.with_ctes(_sql.PARSED_TRIPS)
    + f""",
latest AS (SELECT * FROM parsed_trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1),
placed AS (
  SELECT trip_id, ts, {_sql.cell_sql('lon')} AS fx, {_sql.cell_sql('lat')} AS fy, {_sql.cell_sql('to_lon')} AS tx, {_sql.cell_sql('to_lat')} AS ty
  FROM (SELECT *, {_ends('dropoff_point', 'to_')} FROM latest) WHERE point_ok AND time_ok AND isfinite(to_lon) AND isfinite(to_lat)
),
inside AS (SELECT * FROM placed WHERE {_IN_CITY.format('fx', 'fy')} AND {_IN_CITY.format('tx', 'ty')})
SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, abs(date_diff('second', a.ts, b.ts)) AS gap_seconds
FROM inside a JOIN inside b ON b.ts BETWEEN a.ts - INTERVAL 600 SECOND AND a.ts + INTERVAL 600 SECOND AND a.trip_id < b.trip_id
WHERE abs(a.fx - b.fx) <= 1 AND abs(a.fy - b.fy) <= 1 AND abs(a.tx - b.tx) <= 1 AND abs(a.ty - b.ty) <= 1"""
)
