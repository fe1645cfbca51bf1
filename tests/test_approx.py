"""Approximate queries against exact answers on the sample tables."""

import math

import pytest

from heatcube.plans import cells, zones
from tests.helpers import oracle_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_points_close_to_exact(spark, request, which):
    tables = request.getfixturevalue(which)
    _, exact_rows = oracle_rows(tables, zones.APPROX_ZONE_DISTINCT_POINTS_EXACT_SQL)
    exact = dict(exact_rows)
    approx = {r["rectangle"]: r["approx_points"] for r in zones.approx_zone_distinct_points(spark, tables).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_quantiles_within_rank_bounds(spark, request, which):
    tables = request.getfixturevalue(which)
    values = sorted(r["pickup_count"] for r in cells.cell_counts(spark, tables).collect())

    def exact(p):
        return values[max(math.ceil(p * len(values)), 1) - 1]

    got = {r["p"]: r["pickup_count"] for r in cells.approx_cell_count_quantiles(spark, tables).collect()}
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, v in got.items():
        assert v in set(values)
        assert exact(max(p - 0.01, 0)) <= v <= exact(min(p + 0.01, 1))
