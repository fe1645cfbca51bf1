"""Readers and writers with declared schemas.

Tables live in a folder as ``<folder>/<name>.parquet``.  The raw feed can also
arrive as headerless delimited text (``;`` for trips, one rectangle per line
for zones); those readers keep every field as text, exactly as delivered.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor_code", T.StringType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("dropoff_time", T.StringType()),
        T.StructField("passenger_count", T.StringType()),
        T.StructField("trip_distance", T.StringType()),
        T.StructField("pickup_point", T.StringType()),
        T.StructField("dropoff_point", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("fare_amount", T.StringType()),
        T.StructField("total_amount", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ZONES_SCHEMA = T.StructType(
    [T.StructField("zone_id", T.LongType()), T.StructField("rectangle", T.StringType())]
)

STUDY_GRIDS_SCHEMA = T.StructType(
    [
        T.StructField("grid_id", T.LongType()),
        T.StructField("grid_name", T.StringType()),
        T.StructField("x_min", T.IntegerType()),
        T.StructField("x_max", T.IntegerType()),
        T.StructField("y_min", T.IntegerType()),
        T.StructField("y_max", T.IntegerType()),
        T.StructField("z_axis", T.StringType()),
        T.StructField("z_min", T.IntegerType()),
        T.StructField("z_max", T.IntegerType()),
    ]
)

REPORT_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("arg_pos", T.IntegerType()),
        T.StructField("token", T.StringType()),
    ]
)

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "study_grids": STUDY_GRIDS_SCHEMA,
    "report_requests": REPORT_REQUESTS_SCHEMA,
}


#: Delimited text whose fields come back exactly as they were written:
#: quotes are doubled inside quoted fields, which may hold line breaks.
TEXT_AS_IS = {
    "header": "false",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


#: Tables of more file splits than this are read as they lie.
FEW_SPLITS = 32


def spread(df: DataFrame) -> DataFrame:
    """Share the work on a table of few file splits among all cores.

    A small file often has one row group, which a single task then reads
    whatever the number of splits.  The exchange moves ``FEW_SPLITS`` splits at
    most; a larger table is returned as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < min(cores, FEW_SPLITS) else df


def read_trips(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The trip feed; with ``columns``, only those, and a small table spread over all cores."""
    trips = read_table(spark, tables_dir, "trips")
    if columns is None:
        return trips
    return spread(trips.select(*columns))


def read_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "zones")


def read_study_grids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "study_grids")


def read_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_requests")


def read_trip_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless ``;``-separated trip feed; every field stays text.

    Only the pickup time (field 1) and pickup point (field 5) are used by the
    analyses.
    """
    fields = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(10)])
    raw = spark.read.schema(fields).options(**TEXT_AS_IS, sep=";", multiLine="true").csv(path)
    return raw.selectExpr("_c1 AS pickup_time", "_c5 AS pickup_point")


def read_rectangle_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one rectangle per record; commas stay inside the single text field."""
    return spark.read.schema("rectangle STRING").options(**TEXT_AS_IS, sep="\t", multiLine="true").csv(path)


def write_result_csv(df: DataFrame, path: str) -> None:
    """Write a result as headerless comma-separated text, replacing ``path`` whole.

    One output file keeps the rows in the DataFrame's order; results written
    this way are small (ranked top-k lists, one row per rectangle).  Text is
    written as it is, outer white space included.
    """
    df.coalesce(1).write.mode("overwrite").options(**TEXT_AS_IS).csv(path)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, stores and intermediate tables go here so that any
    executor can read them back after a failure.  A session that runs in one
    process on one machine may leave it unset and gets a temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        configured = tempfile.mkdtemp(prefix="heatcube-")
        spark.sparkContext.setCheckpointDir(configured)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared work folder for one run."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The copy survives lost executors, and its known size lets Spark choose
    between broadcasting and shuffling it in the joins that follow.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The Parquet table at ``path``, empty if nothing was written there yet.

    Any other failure to read is raised, so it is never taken for an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def glob_for_file(path: str) -> str:
    """A glob that matches exactly ``path``.

    The streaming file source wants a folder or a glob; bracketing the last
    character of a single file's name turns it into a one-file glob.
    """
    head, last = path[:-1], path[-1]
    if last in "/*?[]{}" or os.path.basename(path) == "":
        return path
    return f"{head}[{last}]"
