"""Feed jobs: a current-state trip table, repeat and latency reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatcube.operators import feed as feed_ops
from heatcube.operators.ingest import parse_trips
from heatcube.plans.cells import typed_pickups
from heatcube.sources.tables import TRIPS_SCHEMA, new_run_dir, read_if_written, read_trips
from heatcube.plans import sql_parts as _sql

LOG_SCHEMA = "version BIGINT, batch_id STRING, bucket INT, path STRING, buckets INT"


class TripStore:
    """A current-state trip table keyed by ``trip_id``, kept in a folder.

    Trips are spread over buckets by a hash of their id.  Applying a batch
    rewrites only the buckets that it touches, into a folder of the new
    version, and then adds their paths to a log in one file.  Readers take the
    newest logged path of every bucket, so a version counts only once it is
    logged: a stop before that leaves a folder that the next apply replaces,
    and a restart that applies the batch again neither loses nor duplicates
    trips.  Per trip the row with the greatest ``received_at`` stays; an older
    or equal delivery changes nothing.  Choose ``buckets`` so that one holds
    about a gigabyte.  The log records the number, and a store that has one
    keeps to it whatever is asked for later.  ``schema`` may name any columns
    beside ``trip_id`` and ``received_at``.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256, schema: str | T.StructType = TRIPS_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self.schema = schema
        first = read_if_written(spark, self.log_path, LOG_SCHEMA).agg(F.max("buckets").alias("buckets")).first()
        self.buckets = first["buckets"] or buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("trip_id"), F.lit(self.buckets)).cast("int")

    def _logged(self) -> tuple[int, dict[int, str]]:
        """The newest version, and where each bucket lies; one row per bucket."""
        log = read_if_written(self.spark, self.log_path, LOG_SCHEMA)
        newest = log.groupBy("bucket").agg(F.max("version").alias("version"), F.max_by("path", "version").alias("path")).collect()
        return max((r["version"] for r in newest), default=0), {r["bucket"]: r["path"] for r in newest}

    def _table(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def current(self) -> DataFrame:
        """The current table (empty before the first batch)."""
        return self._table(list(self._logged()[1].values()))

    def has(self, batch_id: str) -> bool:
        """Whether a batch of this id was applied."""
        log = read_if_written(self.spark, self.log_path, LOG_SCHEMA)
        return not log.filter(F.col("batch_id") == batch_id).isEmpty()

    def _touched(self, batch: DataFrame) -> list[int]:
        return sorted(r[0] for r in batch.select(self._bucket()).distinct().collect())

    def around(self, batch: DataFrame) -> DataFrame:
        """The buckets of the current table that hold the trips of ``batch``, if it has them."""
        paths = self._logged()[1]
        return self._table([paths[b] for b in self._touched(batch) if b in paths])

    def apply(self, batch: DataFrame, batch_id: str) -> int:
        """Merge one batch of delivered rows; returns the new version number."""
        version, paths = self._logged()
        version += 1
        touched = self._touched(batch)
        merged = feed_ops.merge_latest(self._table([paths[b] for b in touched if b in paths]), batch)
        folder = f"{self.root}/v{version:09d}"
        merged.withColumn("bucket", self._bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(folder)
        entries = [(version, batch_id, b, f"{folder}/bucket={b}", self.buckets) for b in touched]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        return version


def upsert_trips(spark: SparkSession, tables_dir: str, store_dir: str | None = None, buckets: int = 256) -> DataFrame:
    """Merge the feed into the store at ``store_dir`` (a new one by default); returns the current table."""
    store = TripStore(spark, store_dir or new_run_dir(spark, "trip-store"), buckets)
    store.apply(read_trips(spark, tables_dir), "feed")
    return store.current()


def trip_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.trip_repeats(read_trips(spark, tables_dir))


def late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_ops.late_arrival_counts(typed_pickups(spark, tables_dir))


def feed_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date: rows, malformed points, malformed times and fully valid rows.

    One pass with conditional counts; a feed owner reads it to see when a
    source started sending bad records.
    """
    parsed = parse_trips(read_trips(spark, tables_dir, ("received_at", "pickup_time", "pickup_point")))
    return parsed.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.count(F.when(~F.col("point_ok"), F.lit(1))).alias("bad_points"),
        F.count(F.when(~F.col("time_ok"), F.lit(1))).alias("bad_times"),
        F.count(F.when(F.col("point_ok") & F.col("time_ok"), F.lit(1))).alias("valid_rows"),
    )


# SQL statements of what these jobs return, for checking them against DuckDB.

UPSERT_TRIPS_SQL = """
SELECT trip_id, vendor_code, pickup_time, dropoff_time, passenger_count, trip_distance, pickup_point,
       dropoff_point, payment_type, fare_amount, total_amount, received_at
FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1"""

_CHANGED = ", ".join(
    f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in feed_ops.PAYLOAD_COLUMNS
)

TRIP_REPEATS_SQL = f"""
WITH per_trip AS (
  SELECT trip_id, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(DISTINCT received_at) AS BIGINT) AS versions,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM trips GROUP BY trip_id HAVING count(*) > 1
),
firsts AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at) = 1),
lasts AS (SELECT * FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC) = 1)
SELECT t.*, list_filter([{_CHANGED}], lambda c: c IS NOT NULL) AS changed
FROM per_trip t JOIN firsts f ON f.trip_id = t.trip_id JOIN lasts l ON l.trip_id = t.trip_id"""

LATE_ARRIVAL_COUNTS_SQL = _sql.with_ctes(_sql.PARSED_TRIPS, _sql.PICKUPS) + f"""
SELECT CAST(ts AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trip_rows,
       CAST(count(*) FILTER (WHERE date_diff('microsecond', ts, received_at) > {_sql.LATE_MICROS}) AS BIGINT) AS late_rows,
       CAST(max(floor(date_diff('microsecond', ts, received_at) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM pickups GROUP BY ALL"""

FEED_PARSE_QUALITY_SQL = _sql.with_ctes(_sql.PARSED_TRIPS) + """
SELECT CAST(received_at AS DATE) AS received_date, CAST(count(*) AS BIGINT) AS trip_rows,
       CAST(count(*) FILTER (WHERE NOT point_ok) AS BIGINT) AS bad_points,
       CAST(count(*) FILTER (WHERE NOT time_ok) AS BIGINT) AS bad_times,
       CAST(count(*) FILTER (WHERE point_ok AND time_ok) AS BIGINT) AS valid_rows
FROM parsed_trips GROUP BY ALL"""
