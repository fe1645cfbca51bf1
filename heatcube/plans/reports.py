"""Report command lines: split into analysis runs, then run them.

A command line is stored one token per row (``request_id, arg_pos, token``).
Position 0 is the output prefix.  Every later token whose lower-case form
contains 'analysis' starts a run named by that token; the tokens up to the
next such name are its arguments.  Runs are numbered from 0 and write to the
prefix followed by their number.  'hotzoneanalysis' takes a trips table and a
zones table, 'hotcellanalysis' a trips table (names in any case).  Other names
are skipped but keep their number; a known name with the wrong number of
arguments stops the rest of its line.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatcube.plans.jobs import HOT_CELLS_SCHEMA, HOT_ZONES_SCHEMA, read_result, run_hot_cell_analysis, run_hot_zone_analysis
from heatcube.sources.tables import new_run_dir, read_report_requests, table_path

LOG = logging.getLogger(__name__)

HOT_ZONE = "hotzoneanalysis"
HOT_CELL = "hotcellanalysis"
ARITY = {HOT_ZONE: 2, HOT_CELL: 1}
# Columns each analysis reads from its tables, in argument order.
NEEDS = {HOT_ZONE: (("pickup_point",), ("rectangle",)), HOT_CELL: (("pickup_time", "pickup_point"),)}

REPORT_SCHEMA = "request_id BIGINT, output_index INT, output_path STRING, status STRING, rows_written BIGINT"


def plan_runs(requests: DataFrame) -> DataFrame:
    """``request_id, output_index, analysis, arguments, output_path, status``.

    status is 'run', 'unknown', 'bad_arguments' or 'not_run' (after a
    bad_arguments run on the same line).  Each command line is one window
    partition, so lines are planned in parallel.
    """
    line = Window.partitionBy("request_id").orderBy("arg_pos")
    tokens = requests.filter(F.col("arg_pos") > 0).withColumn(
        "is_name", F.lower("token").contains("analysis")
    ).withColumn("segment", F.sum(F.col("is_name").cast("int")).over(line))
    segments = (
        tokens.filter(F.col("segment") > 0)
        .groupBy("request_id", "segment")
        .agg(
            F.min_by("token", "arg_pos").alias("analysis"),
            F.array_sort(F.collect_list(F.when(~F.col("is_name"), F.struct("arg_pos", "token")))).alias("args"),
        )
        .withColumn("arguments", F.transform("args", lambda a: a["token"]))
        .withColumn("output_index", (F.col("segment") - 1).cast("int"))
    )
    prefixes = requests.filter(F.col("arg_pos") == 0).select("request_id", F.col("token").alias("prefix"))
    name = F.lower("analysis")
    n_args = F.size("arguments")
    raw = (
        F.when((name == HOT_ZONE) & (n_args == ARITY[HOT_ZONE]), F.lit("run"))
        .when((name == HOT_CELL) & (n_args == ARITY[HOT_CELL]), F.lit("run"))
        .when(name.isin(HOT_ZONE, HOT_CELL), F.lit("bad_arguments"))
        .otherwise(F.lit("unknown"))
    )
    first_bad = F.min(F.when(F.col("raw_status") == "bad_arguments", F.col("output_index"))).over(
        Window.partitionBy("request_id")
    )
    return (
        segments.join(prefixes, "request_id", "left")
        .withColumn("raw_status", raw)
        .withColumn("first_bad", first_bad)
        .select(
            "request_id",
            "output_index",
            "analysis",
            "arguments",
            F.concat(F.coalesce("prefix", F.lit("")), F.col("output_index").cast("string")).alias("output_path"),
            F.when(F.col("output_index") > F.col("first_bad"), F.lit("not_run")).otherwise(F.col("raw_status")).alias("status"),
        )
    )


def plan_report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_runs(read_report_requests(spark, tables_dir))


def _table(spark: SparkSession, tables_dir: str, name: str, needed: tuple[str, ...]) -> DataFrame:
    """Open a named table and check it has the columns the analysis reads."""
    df = spark.read.parquet(table_path(tables_dir, name))
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks columns {missing}")
    return df


def _resolve(output_root: str, output_path: str) -> str:
    if output_path.startswith("/") or "://" in output_path:
        return output_path
    return f"{output_root.rstrip('/')}/{output_path}"


def run_planned(spark: SparkSession, planned: DataFrame, tables_dir: str, output_root: str) -> DataFrame:
    """Run every planned line, one run after another within a line.

    Only the plan (a few rows per command line) reaches the driver; each run is
    an ordinary distributed job.  Returns one status row per run: 'written'
    with rows_written, 'skipped' (unknown name), 'failed' (first failure of
    the line: wrong arguments, a missing table or column, a failing job) or
    'not_run' (after a failure).  Outputs written before a failure stay.
    """
    runs = planned.orderBy("request_id", "output_index").collect()
    results = []
    failed_lines: set[int] = set()
    for run in runs:
        rid, idx, path = run["request_id"], run["output_index"], run["output_path"]
        if rid in failed_lines:
            results.append((rid, idx, path, "not_run", None))
            continue
        if run["status"] == "unknown":
            results.append((rid, idx, path, "skipped", None))
            continue
        if run["status"] != "run":
            failed_lines.add(rid)
            results.append((rid, idx, path, "failed", None))
            continue
        name = run["analysis"].lower()
        target = _resolve(output_root, path)
        try:
            tables = [
                _table(spark, tables_dir, arg, needed) for arg, needed in zip(run["arguments"], NEEDS[name])
            ]
            if name == HOT_ZONE:
                run_hot_zone_analysis(tables[0], tables[1], target)
                written = read_result(spark, target, HOT_ZONES_SCHEMA).count()
            else:
                run_hot_cell_analysis(tables[0], target)
                written = read_result(spark, target, HOT_CELLS_SCHEMA).count()
            results.append((rid, idx, path, "written", written))
        except Exception:
            LOG.exception("report run %s of line %s failed", idx, rid)
            failed_lines.add(rid)
            results.append((rid, idx, path, "failed", None))
    return spark.createDataFrame(results, REPORT_SCHEMA)


def run_reports(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run all report command lines over the folder's tables; a rerun with the same ``out`` replaces the outputs."""
    output_root = out or new_run_dir(spark, "reports")
    return run_planned(spark, plan_report_runs(spark, tables_dir), tables_dir, output_root)


# SQL statement of the run plan, for checking it against DuckDB.

PLAN_REPORT_RUNS_SQL = """
WITH tokens AS (
  SELECT request_id, arg_pos, token, contains(lower(token), 'analysis') AS is_name,
         sum(CASE WHEN contains(lower(token), 'analysis') THEN 1 ELSE 0 END)
           OVER (PARTITION BY request_id ORDER BY arg_pos) AS segment
  FROM report_requests WHERE arg_pos > 0
),
segments AS (
  SELECT request_id, CAST(segment - 1 AS INTEGER) AS output_index,
         arg_min(token, arg_pos) AS analysis,
         coalesce(list(token ORDER BY arg_pos) FILTER (WHERE NOT is_name), []) AS arguments
  FROM tokens WHERE segment > 0 GROUP BY request_id, segment
),
statused AS (
  SELECT s.*, p.token || CAST(s.output_index AS VARCHAR) AS output_path,
         CASE WHEN lower(analysis) = 'hotzoneanalysis' AND len(arguments) = 2 THEN 'run'
              WHEN lower(analysis) = 'hotcellanalysis' AND len(arguments) = 1 THEN 'run'
              WHEN lower(analysis) IN ('hotzoneanalysis', 'hotcellanalysis') THEN 'bad_arguments'
              ELSE 'unknown' END AS raw_status
  FROM segments s LEFT JOIN report_requests p ON p.request_id = s.request_id AND p.arg_pos = 0
)
SELECT request_id, output_index, analysis, arguments, output_path,
       CASE WHEN output_index > min(CASE WHEN raw_status = 'bad_arguments' THEN output_index END)
                                OVER (PARTITION BY request_id) THEN 'not_run' ELSE raw_status END AS status
FROM statused"""
