"""Hot cells that stay significant when all cells of the grid are tested at once."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.operators import gistar
from heatcube.plans.cells import full_grid_scores
from heatcube.sources.tables import keep


def upper_tail(scores: pd.Series) -> pd.Series:
    """The probability that a standard normal variable is at least as great."""
    return scores.map(lambda g: math.erfc(g / math.sqrt(2)) / 2)


def significant_cells(scored: DataFrame, rate: float = 0.05) -> DataFrame:
    """The rows of ``scored`` whose ``g_score`` is significant at false discovery rate ``rate``.

    Benjamini and Hochberg's rule: of m scores, take the largest i for which
    the i-th smallest probability is at most ``rate * i / m``; that score and
    all greater ones are significant, ties included.  Null scores are not
    tested.  ``scored`` has ``x, y, z`` and is kept first, because the ranks
    and the result both read it.
    """
    tested = keep(scored.filter("g_score IS NOT NULL"), "tested-cells")
    total = tested.count()
    # Spark has no error function; the tail is worked out in Arrow batches.
    tail = F.pandas_udf(upper_tail, "double")
    ranked = gistar.rank_all(tested.select("x", "y", "z", "g_score"), cells=total)
    passed = ranked.filter(tail("g_score") <= F.lit(rate) * F.col("rank") / F.lit(float(total or 1)))
    least = passed.agg(F.min("g_score").alias("least"))
    return tested.join(F.broadcast(least), F.col("g_score") >= F.col("least")).drop("least")  # one row


def hot_cells_fdr(spark: SparkSession, tables_dir: str, rate: float = 0.05) -> DataFrame:
    """``x, y, z, pickup_count, g_score`` of the significant cells of the default grid, empty ones included."""
    return significant_cells(full_grid_scores(spark, tables_dir), rate).select("x", "y", "z", "pickup_count", "g_score")
