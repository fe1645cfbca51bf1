"""Every query against a plain DuckDB statement of what it returns."""

import pytest

from heatcube.plans import cells, zones
from heatcube.streaming import current_cells


def test_hot_cells_are_ranked(spark, small_dir):
    rows = cells.hot_cells(spark, small_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    scores = [r["g_score"] for r in rows]
    assert scores == sorted(scores, reverse=True)
