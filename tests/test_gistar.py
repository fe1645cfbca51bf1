"""Gi* scoring on small cubes built by the test."""

import pytest
from pyspark.sql import functions as F

from heatcube.grid import DEFAULT_GRID, Grid
from heatcube.operators import gistar

# Six occupied cells of the default grid, made up for the test (counts sum to 12, squares to 32).
SIX = [(-7399, 4075, 15, 2), (-7400, 4075, 15, 4), (-7370, 4090, 31, 3), (-7398, 4076, 16, 1),
       (-7450, 4050, 20, 1), (-7450, 4060, 10, 1)]
EXPECTED = {
    (-7399, 4075, 15): (7, 26, 77.844123, 76.388062),
    (-7400, 4075, 15): (6, 26, 66.718717, 65.470574),
    (-7370, 4090, 31): (3, 7, 64.300825, 60.145869),
    (-7398, 4076, 16): (3, 26, 33.342500, 32.718107),
    (-7450, 4050, 20): (1, 11, 17.081159, 16.352136),
    (-7450, 4060, 10): (1, 17, 13.730857, 13.342501),
}


def cube(spark, rows):
    return spark.createDataFrame(rows, "x INT, y INT, z INT, pickup_count BIGINT")


@pytest.mark.parametrize("weights, col", [(gistar.EXCLUDE_SELF, 2), (gistar.INCLUDE_SELF, 3)])
def test_six_cells(spark, weights, col):
    scored = gistar.score_cells(gistar.with_bounds(cube(spark, SIX), DEFAULT_GRID), weights=weights)
    got = {(r["x"], r["y"], r["z"]): r for r in scored.collect()}
    assert set(got) == set(EXPECTED)
    for key, (s, w, default, published) in EXPECTED.items():
        assert got[key]["neighbor_sum"] == s
        assert got[key]["neighbor_count"] == (w if weights == gistar.EXCLUDE_SELF else w + 1)
        assert got[key]["g_score"] == pytest.approx((default, published)[col - 2], abs=1e-6)
    top = gistar.top_cells(scored, 3).orderBy("rank").collect()
    assert [(r["x"], r["y"], r["z"]) for r in top] == [(-7399, 4075, 15), (-7400, 4075, 15), (-7370, 4090, 31)]


def test_moments_count_empty_cells(spark):
    m = gistar.grid_moments(gistar.with_bounds(cube(spark, SIX), DEFAULT_GRID)).first()
    assert (m["total"], m["total_sq"], m["num_cells"]) == (12, 32, 102951)
    assert m["mean"] == pytest.approx(0.000116560305)
    assert m["std"] == pytest.approx(0.017629914768)


def test_no_points_gives_no_rows(spark):
    empty = cube(spark, [])
    assert gistar.score_cells(gistar.with_bounds(empty, DEFAULT_GRID)).count() == 0


def test_zero_deviation_gives_null_scores(spark):
    grid = Grid(0, 2, 0, 2, 1, 3)
    full = cube(spark, [(x, y, z, 1) for x in range(3) for y in range(3) for z in range(1, 4)])
    scored = gistar.score_cells(gistar.with_bounds(full, grid)).collect()
    assert len(scored) == 27 and all(r["g_score"] is None for r in scored)


def test_days_do_not_wrap(spark):
    cells = cube(spark, [(-7400, 4070, 1, 5), (-7400, 4070, 31, 7)])
    sums = {r["z"]: r["neighbor_sum"] for r in gistar.neighborhood_sums(cells).collect()}
    assert sums == {1: 5, 31: 7}


def test_full_grid_matches_occupied_scores(spark):
    full = gistar.score_full_grid(spark, cube(spark, SIX), DEFAULT_GRID)
    assert full.count() == DEFAULT_GRID.num_cells
    occupied = full.filter(F.col("pickup_count") > 0).collect()
    for r in occupied:
        assert r["g_score"] == pytest.approx(EXPECTED[(r["x"], r["y"], r["z"])][2], abs=1e-6)
