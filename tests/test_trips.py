"""The forecast keeps to earlier pickups and is about as good as a plain average; close trips are paired once."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from heatcube.functions.cells import cell_index
from heatcube.plans import cells, trips


def test_forecast_is_close_to_later_pickups(spark, small_dir):
    found = trips.forecast_pickups(spark, small_dir, "2024-07-01").collect()
    squares = {(r["x"], r["y"]) for r in found}
    assert len(found) == len(squares) * 31 * 24 and min(r["expected"] for r in found) > 0
    at = [cell_index(F.col("lon")).alias("x"), cell_index(F.col("lat")).alias("y")]
    pickups = cells.typed_pickups(spark, small_dir).select(*at, "ts").filter(trips.in_city(F.col("x"), F.col("y")))
    earlier = pickups.filter("ts < '2024-07-01'")
    assert squares == {tuple(r) for r in earlier.select("x", "y").distinct().collect()}
    days = earlier.select(F.to_date("ts")).distinct().count()
    assert abs(sum(r["expected"] for r in found) / 31 - earlier.count() / days) < 0.05 * earlier.count() / days


def test_forecast_without_earlier_pickups_is_empty(spark, small_dir):
    assert trips.forecast_pickups(spark, small_dir, "1990-02-01").count() == 0


TRIP = "trip_id BIGINT, at BIGINT, from_x INT, from_y INT, to_x INT, to_y INT"


def shuffled_rows(df) -> int:
    """Rows that the exchanges of a collected ``df`` wrote."""

    def written(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return written(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return written(node.plan())
        own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        below = node.children()
        return own + sum(written(below.apply(i)) for i in range(below.size()))

    return written(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def without_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_close_trips_are_paired_once(spark):
    # Squares on both sides of 0, many equal times, a repeated id and values that are missing.
    rng = random.Random(5)
    rows = [(i, rng.randrange(-3000, 3000) // 50 * 50, *(rng.randrange(-4, 5) for _ in range(4))) for i in range(400)]
    rows += [(7, *rows[8][1:]), (7, *rows[7][1:])]
    odd = [(None, *rows[0][1:]), (900, None, *rows[0][2:]), (901, rows[0][1], None, *rows[0][3:]), (902, *rows[0][1:5], None)]
    expected = []
    for a, b in itertools.combinations(rows, 2):
        if a[0] != b[0] and abs(a[1] - b[1]) <= 600 and all(abs(p - q) <= 1 for p, q in zip(a[2:], b[2:], strict=True)):
            expected.append((min(a[0], b[0]), max(a[0], b[0]), abs(a[1] - b[1])))
    found = trips.shareable_pairs(spark.createDataFrame(rows + odd, TRIP)).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and len(expected) > 50


def test_pairing_shuffles_few_rows_per_trip(spark, without_broadcast):
    rng = random.Random(6)
    rows = [(i, rng.randrange(10**6), *(rng.randrange(40) for _ in range(4))) for i in range(2000)]
    pairs = trips.shareable_pairs(spark.createDataFrame(rows, TRIP))
    pairs.collect()
    assert 2 * len(rows) < shuffled_rows(pairs) < 7 * len(rows)
