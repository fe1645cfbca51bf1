"""Plan shapes that matter at scale, and a feed dominated by one location."""

import re

import pytest
from heatcube.operators import gistar
from heatcube.plans import cells, feed, grids, zones
from heatcube.sources.tables import keep

SINGLE_SCAN = {
    "cell_counts": cells.cell_counts,
    "gi_star_scores": cells.gi_star_scores,
    "hot_cells": cells.hot_cells,
    "full_grid_scores": cells.full_grid_scores,
    "hot_cells_by_month": cells.hot_cells_by_month,
    "hot_cells_per_grid": grids.hot_cells_per_grid,
    "hot_zones": zones.hot_zones,
    "zone_point_pairs": zones.zone_point_pairs,
    "zone_daily_counts": zones.zone_daily_counts,
    "trip_zones": zones.trip_zones,
    "zone_coverage": zones.zone_coverage,
}


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(SINGLE_SCAN))
def test_feed_is_read_once_without_pair_loops(spark, small_dir, name, monkeypatch):
    kept = []  # plans of the tables that the query writes on its way

    def recorded(df, label):
        kept.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, label)

    monkeypatch.setattr(gistar, "keep", recorded)
    plan = executed_plan(SINGLE_SCAN[name](spark, small_dir)) + "".join(kept)
    assert len(re.findall(r"FileScan parquet [^\n]*trips\.parquet", plan)) == 1
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_pairs_need_no_second_join_for_the_text(spark, small_dir):
    plan = executed_plan(zones.zone_point_pairs(spark, small_dir))
    assert len(re.findall(r"(?:Hash|Merge)Join ", plan)) == 1


def test_repeat_report_shuffles_only_repeated_trips(spark, small_dir):
    plan = executed_plan(feed.trip_repeats(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_parquet_scan_reads_only_used_columns(spark, small_dir):
    plan = executed_plan(cells.cell_counts(spark, small_dir))
    schema = re.search(r"FileScan parquet [^\n]*trips\.parquet[^\n]*ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert schema == "struct<pickup_time:string,pickup_point:string>"


def test_points_in_rectangle_are_those_inside(spark, small_dir):
    found = zones.points_in_rectangle(spark, small_dir, "-73.98,40.76,-74.00,40.75").select("lon", "lat").collect()
    every = zones.pickup_points(spark, small_dir).collect()
    inside = [p for p in every if -74.00 <= p["lon"] <= -73.98 and 40.75 <= p["lat"] <= 40.76]
    assert sorted(found) == sorted(inside) and 0 < len(found) < len(every)
