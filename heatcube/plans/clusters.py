"""Connected hotspots: significant hot cells grouped by 26-adjacency.

Cells with ``g_score >= threshold`` are nodes; two are adjacent when x, y and
z each differ by at most one.  Components are found by min-label propagation
with pointer jumping: every round each cell takes the smallest label among
itself and its neighbours, then jumps to its label's label.  Labels only
decrease and settle on the component's smallest cell; the jump lets a label
travel along chains much faster than one cell per round.

Cells are numbered in (x, y, z) order within the grid, so the smallest label
is the member that is smallest by x, then y, then z.  The label table has at
most one row per grid cell, a bound fixed by the grid, which is what makes
broadcasting it safe.  Each round is written as a table in the shared work
folder (named by ``spark.checkpoint.dir``), so lineage stays short and a lost
executor recomputes one round only.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from heatcube.grid import DEFAULT_GRID, Grid
from heatcube.operators import gistar
from heatcube.plans.cells import cell_counts
from heatcube.sources.tables import new_run_dir

SIGNIFICANT = 1.96
# Beyond this many grid cells the label table is joined with a shuffle.
BROADCAST_CELLS = 4_000_000

# The 26 neighbour offsets as one SQL array literal.
_NEIGHBOURS_SQL = "array(" + ", ".join(
    f"named_struct('dx', {a}, 'dy', {b}, 'dz', {c})"
    for a, b, c in itertools.product((-1, 0, 1), repeat=3)
    if (a, b, c) != (0, 0, 0)
) + ")"


def cell_number(grid: Grid, x: Column, y: Column, z: Column) -> Column:
    ny = grid.y_max - grid.y_min + 1
    nz = grid.z_max - grid.z_min + 1
    return ((x - grid.x_min).cast("long") * ny + (y - grid.y_min)) * nz + (z - grid.z_min)


def _decode(grid: Grid, number: Column) -> list[Column]:
    ny = grid.y_max - grid.y_min + 1
    nz = grid.z_max - grid.z_min + 1
    return [
        (F.lit(grid.x_min) + F.floor(number / (ny * nz))).cast("int"),
        (F.lit(grid.y_min) + F.floor(number / nz) % ny).cast("int"),
        (F.lit(grid.z_min) + number % nz).cast("int"),
    ]


class TableRounds:
    """Tables of one clustering run, written to a fresh folder of the shared work area.

    Reading each round back from Parquet cuts the lineage and gives the
    optimizer the table's real size, where a checkpoint would carry forward
    an estimate that grows with every join of the loop.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = new_run_dir(spark, "clusters")
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/t{self.count:05d}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def connected_labels(
    nodes: DataFrame, edges: DataFrame, small: bool, rounds: TableRounds, steps_per_round: int = 4
) -> DataFrame:
    """``id, label``: the smallest id of each node's component.

    ``nodes`` has ``id``; ``edges`` has ``src, dst`` in both directions.  With
    a self-loop on every node, one step is a single join and grouped minimum
    (the smallest label over the node and its neighbours) followed by a jump
    through the labels written at the start of the round.  Each step reads
    the previous one once, so several steps chain lazily at linear cost before
    the round is written.  Labels never increase, so a round changed nothing
    exactly when the sum of the labels stayed the same; that sum is observed
    while the round is written, so no second pass reads the table.
    """
    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    looped = rounds.keep(edges.unionByName(nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"))))

    def step(labels: DataFrame, anchor: DataFrame) -> DataFrame:
        smallest = (
            looped.join(side(labels.select(F.col("id").alias("dst"), F.col("label").alias("l"))), "dst")
            .groupBy("src")
            .agg(F.min("l").alias("m"))
        )
        jump = side(anchor.select(F.col("id").alias("m"), F.col("label").alias("j")))
        return smallest.join(jump, "m").select(F.col("src").alias("id"), F.least("m", "j").alias("label"))

    def keep_summed(df: DataFrame):
        # The sum is observed in the write's final stage, whose task metrics
        # Spark applies once per partition even when tasks are retried.
        seen = Observation()
        kept = rounds.keep(df.observe(seen, F.sum(F.col("label").cast("decimal(38,0)")).alias("total")))
        return kept, seen.get["total"]

    labels, total = keep_summed(nodes.select("id", F.col("id").alias("label")))
    while True:
        moved = labels
        for _ in range(steps_per_round):
            moved = step(moved, labels)
        labels, new_total = keep_summed(moved)
        if new_total == total:
            return labels
        total = new_total


def hot_cell_clusters_of(scored: DataFrame, grid: Grid = DEFAULT_GRID, threshold: float = SIGNIFICANT) -> DataFrame:
    """Cluster the scored cells of ``grid`` whose score reaches ``threshold``.

    Returns ``x, y, z, cluster_x, cluster_y, cluster_z, cluster_size,
    cluster_pickups``.
    """
    rounds = TableRounds(scored.sparkSession)
    hot = rounds.keep(
        scored.filter(F.col("g_score") >= threshold).select(
            "x", "y", "z", "pickup_count", cell_number(grid, F.col("x"), F.col("y"), F.col("z")).alias("id")
        )
    )
    offsets = F.expr(_NEIGHBOURS_SQL)
    inside = (
        F.col("nx").between(grid.x_min, grid.x_max)
        & F.col("ny").between(grid.y_min, grid.y_max)
        & F.col("nz").between(grid.z_min, grid.z_max)
    )
    candidates = (
        hot.select("id", "x", "y", "z", F.explode(offsets).alias("o"))
        .select(
            F.col("id").alias("src"),
            (F.col("x") + F.col("o.dx")).alias("nx"),
            (F.col("y") + F.col("o.dy")).alias("ny"),
            (F.col("z") + F.col("o.dz")).alias("nz"),
        )
        .filter(inside)
        .select("src", cell_number(grid, F.col("nx"), F.col("ny"), F.col("nz")).alias("dst"))
    )
    small = grid.num_cells <= BROADCAST_CELLS
    node_ids = hot.select(F.col("id").alias("dst"))
    edges = rounds.keep(candidates.join(F.broadcast(node_ids) if small else node_ids, "dst").select("src", "dst"))
    labels = connected_labels(hot.select("id"), edges, small, rounds)
    members = hot.join(labels, "id")
    sizes = members.groupBy("label").agg(
        F.count(F.lit(1)).alias("cluster_size"), F.sum("pickup_count").cast("long").alias("cluster_pickups")
    )
    cx, cy, cz = _decode(grid, F.col("label"))
    return members.join(sizes, "label").select(
        "x",
        "y",
        "z",
        cx.alias("cluster_x"),
        cy.alias("cluster_y"),
        cz.alias("cluster_z"),
        "cluster_size",
        "cluster_pickups",
    )


def hot_cell_clusters(spark: SparkSession, tables_dir: str, threshold: float = SIGNIFICANT) -> DataFrame:
    """Clusters of significant hot cells on the default grid."""
    counts = gistar.with_bounds(cell_counts(spark, tables_dir), DEFAULT_GRID)
    return hot_cell_clusters_of(gistar.score_cells(counts), DEFAULT_GRID, threshold)
