"""The binned containment join against a brute-force test, and zone counts."""

import random

from pyspark.sql import functions as F
from heatcube.operators.binned_counts import count_in_zones, find_edges, meet_edges
from heatcube.operators.containment import (
    _point_bins,
    bin_zones,
    inside_some_zone,
    join_points_to_zones,
    points_outside_zones,
    split_crowds,
)
from heatcube.operators.ingest import ingest_zones, valid_points


def points_df(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "trip_id BIGINT, pickup_point STRING")
    return valid_points(df, keep=("trip_id",))


def zones_df(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "zone_id BIGINT, rectangle STRING")
    return ingest_zones(df)


def brute_force(points, zones):
    pairs = []
    for pid, lon, lat in points:
        for zid, x0, y0, x1, y1 in zones:
            if x0 <= lon <= x1 and y0 <= lat <= y1:
                pairs.append((pid, zid))
    return sorted(pairs)


def test_binned_join_equals_brute_force(spark):
    rng = random.Random(11)
    zones = []
    for zid in range(300):
        x, y = rng.uniform(-74.5, -73.7), rng.uniform(40.5, 40.9)
        w = rng.choice([0.0, 0.001, 0.02, 0.3, 2.0, 50.0])
        h = rng.choice([0.0, 0.004, 0.05, 0.5, 3.0])
        zones.append((zid, x, y, x + w, y + h))
    zones.append((900, -1e300, -1e300, 1e300, 1e300))  # wider than every bin level
    points = [(pid, round(rng.uniform(-74.6, -73.6), rng.choice([2, 6])), round(rng.uniform(40.4, 41.0), rng.choice([2, 6])))
              for pid in range(3000)]
    points += [(5000 + i, z[1], z[2]) for i, z in enumerate(zones[:50])]  # corners lie on edges
    zdf = spark.createDataFrame(zones, "zone_id BIGINT, min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE")
    pdf = spark.createDataFrame(points, "trip_id BIGINT, lon DOUBLE, lat DOUBLE")
    expected = brute_force(points, zones)
    for kwargs in ({}, {"max_bins_per_zone": 4}, {"base_bin": 0.003}, {"broadcast_rows": 0}):
        bins = bin_zones(zdf, **kwargs)
        base = kwargs.get("base_bin", 0.01)
        got = sorted((r["trip_id"], r["zone_id"]) for r in join_points_to_zones(pdf, bins, base_bin=base).collect())
        assert got == expected, kwargs
        outside = {r["trip_id"] for r in points_outside_zones(pdf, bins, base_bin=base).collect()}
        assert outside == {p[0] for p in points} - {p for p, _ in expected}
        with_null = pdf.unionByName(spark.createDataFrame([(9999, None, None)], pdf.schema))
        inside = {r["trip_id"] for r in with_null.filter(inside_some_zone(bins, base_bin=base)).collect()}
        assert inside == {p for p, _ in expected}
        tally = with_null.agg(F.sum(F.when(inside_some_zone(bins, base_bin=base), 1).otherwise(0))).first()[0]
        assert tally == len(inside)


def test_zone_join_plan_has_no_pair_loop(spark, small_dir):
    from heatcube.plans import zones as zone_plans

    plan = zone_plans.hot_zones(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counts_by_bins_equal_brute_force(spark):
    rng = random.Random(12)
    zones = [(900, -1e300, -1e300, 1e300, 1e300), (901, -74.5, 40.5, -73.7, 40.9), (902, -180.0, 40.0, 180.0, 41.0)]
    for zone_id in range(200):
        x, y = round(rng.uniform(-74.5, -73.7), rng.choice([2, 6])), round(rng.uniform(40.5, 40.9), rng.choice([2, 6]))
        zones.append((zone_id, x, y, x + rng.choice([0.0, 0.01, 0.03, 0.3, 50.0]), y + rng.choice([0.0, 0.02, 0.05, 3.0])))
    points = [(round(rng.uniform(-74.6, -73.6), rng.choice([2, 6])), round(rng.uniform(40.4, 41.0), rng.choice([2, 6])), i % 3)
              for i in range(3000)]
    points += [(z[1], z[2], 0) for z in zones] + [(z[3], z[4], 1) for z in zones]  # corners lie on edges
    expected = {}
    for zone_id, x0, y0, x1, y1 in zones:
        for lon, lat, day in points:
            if x0 <= lon <= x1 and y0 <= lat <= y1:
                expected[zone_id, day] = expected.get((zone_id, day), 0) + 1
    zdf = spark.createDataFrame(zones, "zone_id BIGINT, min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE")
    pdf = spark.createDataFrame(points, "lon DOUBLE, lat DOUBLE, day INT")
    for broadcast_rows in (2_000_000, 0):
        found = count_in_zones(pdf, find_edges(zdf, broadcast_rows), ("day",)).collect()
        assert {(r["zone_id"], r["day"]): r["count"] for r in found} == expected and len(found) == len(expected)
    assert count_in_zones(pdf, find_edges(zdf.limit(0))).count() == 0


def test_city_wide_zone_makes_no_row_per_pickup(spark):
    points = spark.range(200_000).selectExpr("-74.1 + (id % 997) * 1e-4 AS lon", "40.7 + (id % 499) * 1e-4 AS lat")
    zone = spark.createDataFrame([(1, -74.5, 40.5, -73.7, 40.9)], "zone_id INT, min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE")
    edges = find_edges(zone)
    assert count_in_zones(points, edges).first()["count"] == 200_000
    assert meet_edges(points, edges).filter("zone_id IS NOT NULL").count() == 0


def test_crowded_bins_are_cut_into_parts(spark):
    points = spark.range(20_000).selectExpr("id AS trip_id", "IF(id % 2 = 0, -73.98, -74.0 + id * 1e-5) AS lon", "40.75 AS lat")
    zones = [(1, -180.0, -90.0, 180.0, 90.0), (2, -73.985, 40.745, -73.975, 40.755), (3, 0.0, 0.0, 1.0, 1.0)]
    zdf = spark.createDataFrame(zones, "zone_id BIGINT, min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE")
    bins = bin_zones(zdf, broadcast_rows=0, crowd=500)
    probe = _point_bins(points, bins.levels, 0.01)
    cut, copied = split_crowds(probe, bins)
    assert cut.count() == probe.count()
    largest = cut.groupBy("level", "bx", "by", "part").count().agg(F.max("count")).first()[0]
    assert largest <= 650
    pairs = join_points_to_zones(points, bins).groupBy("zone_id").count().collect()
    inside = sum(-73.985 <= (-73.98 if i % 2 == 0 else -74.0 + i * 1e-5) <= -73.975 for i in range(20_000))
    assert {r["zone_id"]: r["count"] for r in pairs} == {1: 20_000, 2: inside}


def test_pairs_carry_zone_columns_however_long_the_lists(spark):
    texts = ["0,0,1,1", "1,1,0,0", "0,0,1,1", "0.5,0.5,0.5,0.5", "0,0,0.4,0.4", "-9,-9,9,9", "5,5,6,6"]
    zones, points = zones_df(spark, texts), points_df(spark, ["(0.5,0.5)", "(0.5,0.5)", "(0.4,0)", "(5,6)", "(7,7)"])
    found = brute_force(points.select("trip_id", "lon", "lat").collect(), zones.drop("rectangle").collect())
    for kwargs in ({}, {"long_list": 2}, {"broadcast_rows": 0}, {"broadcast_rows": 0, "long_list": 2, "crowd": 1}):
        pairs = join_points_to_zones(points, bin_zones(zones, carry=("rectangle",), **kwargs))
        assert pairs.columns == ["trip_id", "lon", "lat", "zone_id", "rectangle"]
        got = sorted((r["trip_id"], r["zone_id"], r["rectangle"]) for r in pairs.collect())
        assert got == [(trip, zone, texts[zone]) for trip, zone in found], kwargs


def test_most_pickups_of_a_small_zone_are_counted_by_whole_bins(spark):
    points = spark.range(10_000).selectExpr("-74.0 + (id % 100) * 1e-4 AS lon", "40.7 + (id div 100) * 1e-4 AS lat")
    zone = spark.createDataFrame([(1, -74.0, 40.7, -73.99, 40.71)], "zone_id INT, min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE")
    edges = find_edges(zone)
    assert count_in_zones(points, edges).first()["count"] == 10_000
    assert meet_edges(points, edges).filter("zone_id IS NOT NULL").count() < 4_000
    # Where the finest bins are too many to be broadcast, coarser ones are used.
    assert find_edges(zone, broadcast_rows=30).small
