"""Report command lines, the two analyses from raw files, and their outputs."""

import pytest

from heatcube.plans import reports
from heatcube.sources.tables import  write_result_csv


def requests(spark, lines):
    rows = [(rid, pos, tok) for rid, toks in lines.items() for pos, tok in enumerate(toks)]
    return spark.createDataFrame(rows, "request_id BIGINT, arg_pos INT, token STRING")


def test_plan_splits_lines(spark):
    plan = reports.plan_runs(
        requests(
            spark,
            {
                1: ["out/a/", "trips", "hotzoneanalysis", "trips", "zones", "HeatAnalysis", "t", "hotcellanalysis", "trips"],
                2: ["out/b/", "hotcellanalysis", "trips", "zones", "hotzoneanalysis", "trips", "zones"],
                3: ["out/c/"],
            },
        )
    )
    got = {(r["request_id"], r["output_index"]): (r["analysis"], r["arguments"], r["output_path"], r["status"]) for r in plan.collect()}
    assert got == {
        (1, 0): ("hotzoneanalysis", ["trips", "zones"], "out/a/0", "run"),
        (1, 1): ("HeatAnalysis", ["t"], "out/a/1", "unknown"),
        (1, 2): ("hotcellanalysis", ["trips"], "out/a/2", "run"),
        (2, 0): ("hotcellanalysis", ["trips", "zones"], "out/b/0", "bad_arguments"),
        (2, 1): ("hotzoneanalysis", ["trips", "zones"], "out/b/1", "not_run"),
    }


def test_write_replaces_output(spark, scratch):
    write_result_csv(spark.createDataFrame([(1,)], "a INT"), f"{scratch}/o")
    write_result_csv(spark.createDataFrame([(2,)], "a INT"), f"{scratch}/o")
    assert [r[0] for r in spark.read.schema("a INT").csv(f"{scratch}/o").collect()] == [2]
