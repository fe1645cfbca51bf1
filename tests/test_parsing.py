"""Parsing of points, times and rectangles, and the cell index on cell edges."""

import datetime
import random
import time

import pytest
from pyspark.sql import functions as F

from heatcube.functions.cells import cell_index
from heatcube.functions.parsing import with_point, with_rectangle, with_time


def parse_points(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "pickup_point STRING")
    return [(r["lon"], r["lat"], r["point_ok"]) for r in with_point(df).collect()]


def test_points(spark):
    texts = [
        "(-73.993805,40.751818)", "-73.99,40.75", "( -73.9 , 40.7 )", "(-73.98,40.76", "(1,2,3)", "(NaN,NaN)",
        "(inf,40.7)", "(,)", "", None, "(-73.9;40.7)", "(-73.9 40.7)", "(x,1)", "1e2,2", "(" + "9" * 400 + ",1)",
        "(-73.9x0,40.7)",
    ]
    got = parse_points(spark, texts)
    assert got[0] == (-73.993805, 40.751818, True)
    assert got[1] == (-73.99, 40.75, True)
    assert got[2] == (-73.9, 40.7, True)
    assert got[3] == (-73.98, 40.76, True)  # a missing parenthesis is tolerated
    assert got[13] == (100.0, 2.0, True)
    for i in (4, 5, 6, 7, 8, 9, 10, 11, 12, 14, 15):
        assert got[i] == (None, None, False), texts[i]


def test_times(spark):
    texts = [
        "2009-01-23 22:16:00", "2009-1-3 2:6:0", "2009-02-30 00:00:00", "2009-01-23 22:16:00.5", "2009-01-23",
        "2009-01-23T22:16:00", "2009-01-23 24:00:00", "2009-01-23 23:60:00", "2009-01-23 23:00:60", None, "",
        " 2024-12-19 09:51:32", "2024-12-07 13:09:02Z", "2024-02-29 12:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "pickup_time STRING")
    got = [(r["ts"], r["time_ok"]) for r in with_time(df).collect()]
    assert got[0] == (datetime.datetime(2009, 1, 23, 22, 16), True)
    assert got[1] == (datetime.datetime(2009, 1, 3, 2, 6), True)
    assert got[13] == (datetime.datetime(2024, 2, 29, 12), True)
    for i in range(2, 13):
        assert got[i] == (None, False), texts[i]


def test_rectangles(spark):
    texts = ["0,0,2,2", "2,2,0,0", " -74.0, 40.8 , -73.9,40.7 ", "0,0,2", "0,0,x,2", "0,0,nan,nan", None, "",
             "(1,2,3,4)", "1;2;3;4", "1,2,3,4,5", "1,1,1,1"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "zone_id BIGINT, rectangle STRING")
    got = {r["zone_id"]: r for r in with_rectangle(df).collect()}
    assert (got[1]["min_x"], got[1]["min_y"], got[1]["max_x"], got[1]["max_y"]) == (0.0, 0.0, 2.0, 2.0)
    assert (got[2]["min_x"], got[2]["max_y"]) == (-74.0, 40.8)
    reasons = [got[i]["reason"] for i in range(len(texts))]
    assert reasons == [None, None, None, "parts", "number", "number", "null", "parts", "number", "parts", "parts", None]


@pytest.mark.parametrize(
    "value, index",
    [(-74.50, -7450), (-73.993805, -7400), (-73.70, -7371), (-73.69, -7369), (40.50, 4049), (40.75, 4074),
     (40.90, 4089), (40.91, 4090), (0.0, 0), (-0.0, 0), (1e300, None)],
)
def test_cell_edges(spark, value, index):
    row = spark.createDataFrame([(value,)], "v DOUBLE").select(cell_index(F.col("v")).alias("i")).first()
    assert row["i"] == index


def test_cell_index_is_float_floor_division(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-180, 180), rng.randint(0, 6)) for _ in range(3000)]
    values += [k / 100 for k in range(-18000, 18001, 7)]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE").select("v", cell_index(F.col("v")).alias("i"))
    for r in df.collect():
        assert r["i"] == int(r["v"] // 0.01), r["v"]


def test_time_with_trailing_line_break_is_rejected(spark):
    rows = spark.createDataFrame([("2024-05-01 10:00:00\n",), ("2024-05-01 10:00:00",)], "pickup_time STRING")
    assert [r["time_ok"] for r in with_time(rows).collect()] == [False, True]


def test_long_junk_points_fail_fast(spark):
    rows = spark.createDataFrame([("9" * 100_000 + ";",), ("1" * 100_000,)], "pickup_point STRING")
    began = time.monotonic()
    assert [r["point_ok"] for r in with_point(rows).collect()] == [False, False]
    assert time.monotonic() - began < 10
