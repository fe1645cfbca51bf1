"""Hot-cell clusters against a union-find written in the test."""

import random

from heatcube.grid import Grid
from heatcube.plans.clusters import hot_cell_clusters_of


def union_find_clusters(cells, threshold):
    hot = {(x, y, z): c for x, y, z, c, g in cells if g is not None and g >= threshold}
    parent = {k: k for k in hot}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for (x, y, z) in hot:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for dz in (-1, 0, 1):
                    n = (x + dx, y + dy, z + dz)
                    if n in hot:
                        a, b = find((x, y, z)), find(n)
                        if a != b:
                            parent[max(a, b)] = min(a, b)
    groups = {}
    for k in hot:
        groups.setdefault(find(k), []).append(k)
    out = {}
    for members in groups.values():
        root = min(members)
        pickups = sum(hot[m] for m in members)
        for m in members:
            out[m] = (root, len(members), pickups)
    return out


def test_clusters_match_union_find(spark):
    rng = random.Random(5)
    grid = Grid(0, 11, 0, 9, 1, 8)
    cells = []
    for x in range(grid.x_min, grid.x_max + 1):
        for y in range(grid.y_min, grid.y_max + 1):
            for z in range(grid.z_min, grid.z_max + 1):
                if rng.random() < 0.5:
                    g = None if rng.random() < 0.05 else rng.uniform(-1, 4)
                    cells.append((x, y, z, rng.randint(1, 9), g))
    # A long chain that needs many propagation steps.
    cells = [c for c in cells if not (c[1] == 9)] + [(x, 9, 1, 1, 3.0) for x in range(12)]
    scored = spark.createDataFrame(cells, "x INT, y INT, z INT, pickup_count BIGINT, g_score DOUBLE")
    expected = union_find_clusters(cells, 1.96)
    got = {
        (r["x"], r["y"], r["z"]): ((r["cluster_x"], r["cluster_y"], r["cluster_z"]), r["cluster_size"], r["cluster_pickups"])
        for r in hot_cell_clusters_of(scored, grid).collect()
    }
    assert got == expected


def test_no_hot_cells_gives_no_rows(spark):
    scored = spark.createDataFrame([(1, 1, 1, 3, 0.5)], "x INT, y INT, z INT, pickup_count BIGINT, g_score DOUBLE")
    assert hot_cell_clusters_of(scored, Grid(0, 2, 0, 2, 1, 3)).count() == 0


def test_clusters_on_sample_feed(spark, small_dir):
    from heatcube.plans import cells
    from heatcube.plans.clusters import hot_cell_clusters

    scored = [
        (r["x"], r["y"], r["z"], r["pickup_count"], r["g_score"])
        for r in cells.gi_star_scores(spark, small_dir).collect()
    ]
    expected = union_find_clusters(scored, 1.96)
    got = {
        (r["x"], r["y"], r["z"]): ((r["cluster_x"], r["cluster_y"], r["cluster_z"]), r["cluster_size"], r["cluster_pickups"])
        for r in hot_cell_clusters(spark, small_dir).collect()
    }
    assert got == expected and len(got) > 0


def test_connected_labels_match_union_find_on_long_paths(spark):
    from heatcube.plans.clusters import TableRounds, connected_labels

    rng = random.Random(17)
    ids = list(range(1, 400))
    rng.shuffle(ids)
    # Paths of mixed lengths with shuffled ids, so the smallest id sits anywhere
    # along a path; the last ids stay isolated.
    pairs, start = [], 0
    for length in (120, 60, 33, 17, 2, 1):
        path = ids[start:start + length]
        pairs += list(zip(path, path[1:]))
        start += length
    pairs += [(ids[0], ids[200]), (ids[200], ids[201])]
    edges = [(a, b) for a, b in pairs] + [(b, a) for a, b in pairs]
    parent = {i: i for i in ids}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    expected = {i: min(group) for group in members.values() for i in group}

    nodes = spark.createDataFrame([(i,) for i in ids], "id BIGINT")
    edge_df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    for small, steps in ((True, 1), (True, 4), (False, 4)):
        labels = connected_labels(nodes, edge_df, small, TableRounds(spark), steps_per_round=steps)
        assert {r["id"]: r["label"] for r in labels.collect()} == expected, (small, steps)
