"""Hot blocks, significant cells and ranks against plain Python on small grids."""

import itertools
import math
import random

import pytest

from heatcube.grid import Grid
from heatcube.operators import gistar
from heatcube.operators.ranking import rank_in_ranges
from heatcube.plans.blocks import hot_blocks_of
from heatcube.plans.significance import significant_cells

GRID = Grid(x_min=-2, x_max=2, y_min=3, y_max=6, z_min=1, z_max=3)


def cells(rng, most):
    where = itertools.product(range(-2, 3), range(3, 7), range(1, 4))
    return {cell: n for cell in where if (n := rng.choice([0, 0, 1, 2, most]))}


def plain_blocks(counts, k):
    total, size = sum(counts.values()), GRID.num_cells
    axes = [list(itertools.combinations_with_replacement(range(low, high + 1), 2)) for low, high in ((-2, 2), (3, 6), (1, 3))]
    boxes = []
    for (x0, x1), (y0, y1), (z0, z1) in itertools.product(*axes):
        c = sum(n for (x, y, z), n in counts.items() if x0 <= x <= x1 and y0 <= y <= y1 and z0 <= z <= z1)
        e = total * ((x1 - x0 + 1) * (y1 - y0 + 1) * (z1 - z0 + 1)) / size
        if c > e:
            rest = (total - c) * math.log((total - c) / (total - e)) if total > c else 0
            boxes.append((-round(c * math.log(c / e) + rest, 9), x0, y0, z0, x1, y1, z1, c))
    found = []
    for box in sorted(boxes):
        _, x0, y0, z0, x1, y1, z1, _ = box
        apart = [x1 < f[1] or f[4] < x0 or y1 < f[2] or f[5] < y0 or z1 < f[3] or f[6] < z0 for f in found]
        if all(apart) and len(found) < k:
            found.append(box)
    return found


@pytest.mark.parametrize("seed", range(4))
def test_hot_blocks_equal_brute_force(spark, seed):
    counts = cells(random.Random(seed), 2 + 9 * seed)
    frame = spark.createDataFrame([(*c, n) for c, n in counts.items()], "x int, y int, z int, pickup_count long")
    found = [
        (-round(r["score"], 9), r["x_min"], r["y_min"], r["z_min"], r["x_max"], r["y_max"], r["z_max"], r["pickup_count"])
        for r in hot_blocks_of(frame, GRID).orderBy("rank").collect()
    ]
    assert found == plain_blocks(counts, 5) and found


def test_no_blocks_without_a_hotspot(spark):
    schema = "x int, y int, z int, pickup_count long"
    assert hot_blocks_of(spark.createDataFrame([], schema), GRID).count() == 0
    even = [(x, y, z, 4) for x, y, z in itertools.product(range(-2, 3), range(3, 7), range(1, 4))]
    assert hot_blocks_of(spark.createDataFrame(even, schema), GRID).count() == 0


@pytest.mark.parametrize("window_cells", [0, 1_000_000])
def test_significant_cells_follow_the_step_up_rule(spark, monkeypatch, window_cells):
    monkeypatch.setattr(gistar, "WINDOW_CELLS", window_cells)
    rng = random.Random(7)
    for hot in (0, 30):
        scores = [round(rng.gauss(0, 1), 1) for _ in range(300)] + [round(rng.uniform(2.5, 5), 1) for _ in range(hot)]
        tails = sorted(math.erfc(g / math.sqrt(2)) / 2 for g in scores)
        passed = [p for i, p in enumerate(tails, 1) if p <= 0.05 * i / len(tails)]
        expected = sorted(i for i, g in enumerate(scores) if passed and math.erfc(g / math.sqrt(2)) / 2 <= passed[-1])
        rows = [(i, 0, 0, g) for i, g in enumerate(scores)] + [(999, 0, 0, None)]
        found = significant_cells(spark.createDataFrame(rows, "x int, y int, z int, g_score double"))
        assert sorted(r["x"] for r in found.collect()) == expected and bool(expected) == bool(hot)


def test_ranks_in_ranges_equal_one_window(spark):
    rng = random.Random(5)
    rows = [(i, 0, 0, rng.choice([None, 1.0, 2.0, rng.random()])) for i in range(5000)]
    scored = spark.createDataFrame(rows, "x int, y int, z int, g_score double")
    window = {r["x"]: r["rank"] for r in gistar.rank_all(scored, cells=5000).collect()}
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # else a table this small ends up in one range
    before = spark.conf.get(joined)
    spark.conf.set(joined, "false")
    try:
        ranked = rank_in_ranges(scored, gistar.rank_order())
    finally:
        spark.conf.set(joined, before)
    assert {r["x"]: r["rank"] for r in ranked.collect()} == window
    assert rank_in_ranges(scored.limit(0), gistar.rank_order()).count() == 0
