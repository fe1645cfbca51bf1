"""Temperature mixing: how often each source is seen, and in what order.

With token shares p, the sources get weights proportional to p ** alpha.  An
exponent of 1 keeps the corpus as it is, and smaller ones favour small
sources.  The exponent is bisected until the weights reach a target entropy,
or until the smallest source would be repeated too often.

Each source is then passed over in epochs, every one a new permutation, until
its part of the token budget is used up, and its documents spread evenly over
the blocks of the training order.  Every block so has the target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatcube.llm.common import read, text_of
from heatcube.sources.tables import keep

#: Target entropy of the weights, as a share of that of equal weights.
ENTROPY = 0.9
#: Most passes over one source.
REPEATS = 4.0
#: Blocks in the training order.
BLOCKS = 100
#: Documents of a source that are permuted together.
GROUP_DOCS = 5_000
#: Bisection steps decided by one job, and the number of jobs.
STEPS, JOBS = 5, 4


def word_count(column: str = "text") -> Column:
    """Words as a stand-in for tokens; none for a null text."""
    return F.regexp_count(text_of(column), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_totals(docs: DataFrame) -> DataFrame:
    """``source, docs, tokens`` over all rows; a null source is a source of its own."""
    totals = docs.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("tokens").alias("tokens"))
    return keep(totals, "mix-sources")


def solve_exponent(sources: DataFrame, entropy: float = ENTROPY, repeats: float = REPEATS) -> float:
    """The smallest exponent from 0 to 1 that keeps to both limits.

    Entropy falls as the exponent grows, and so does the number of passes over
    the smallest source for one pass over the largest.  Each job evaluates all
    midpoints that the next few bisection steps can visit, so the sources stay
    where they are however many there are.
    """
    filled = sources.filter("tokens > 0")
    size = filled.agg(
        F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("all"), F.max("tokens").alias("most"), F.min("tokens").alias("least")
    ).first()
    if size["n"] < 2:
        return 1.0
    target = entropy * math.log(size["n"])
    low, high = 0.0, 1.0
    for _ in range(JOBS):
        width = (high - low) / (1 << STEPS)
        points = [low + width * i for i in range(1 << STEPS)]
        entropies = _entropies(filled, size["all"], points)

        def too_flat(i: int) -> bool:
            return entropies[points[i]] > target or (size["most"] / size["least"]) ** (1 - points[i]) > repeats

        if not too_flat(0):
            return low
        first, last = 0, 1 << STEPS
        while last - first > 1:
            middle = (first + last) // 2
            first, last = (middle, last) if too_flat(middle) else (first, middle)
        low, high = points[first], points[first] + width
    return high


def _entropies(sources: DataFrame, total: int, exponents: list[float]) -> dict[float, float]:
    """Entropy of the weights p ** alpha for each exponent: log W - sum(w log w) / W with W = sum(w)."""
    parts = sources.select(
        (F.col("tokens") / F.lit(float(total))).alias("p"), F.explode(F.array(*map(F.lit, exponents))).alias("alpha")
    )
    weight = F.pow("p", "alpha")
    sums = parts.groupBy("alpha").agg(F.sum(weight).alias("w"), F.sum(weight * F.col("alpha") * F.log("p")).alias("wlogw"))
    return {r["alpha"]: math.log(r["w"]) - r["wlogw"] / r["w"] for r in sums.collect()}


def mix(
    docs: DataFrame,
    tokens: Column | None = None,
    entropy: float = ENTROPY,
    repeats: float = REPEATS,
    budget: float | None = None,
    blocks: int = BLOCKS,
    seed: int = 0,
) -> DataFrame:
    """``docs`` in their training order: a row for each time a document is seen.

    Adds the struct ``mix`` with ``epoch`` (from 1), ``block`` (from 0) and
    ``slot``; reading by block and then slot gives the order.  ``budget`` is
    the number of tokens to plan for.  Without one, the largest source, in
    relation to its weight, is passed over once, so that every document
    appears.  Each group of permuted documents keeps to its part of the budget
    within one document.  Null texts have no tokens and appear in each full
    pass.  Each row counts, also when its ``doc_id`` is null or repeated.  A
    column named ``mix`` is replaced.
    """
    names = [c for c in docs.columns if c != "mix"]
    rows = docs.select(F.struct(*names).alias("row"), F.col("source"), (word_count() if tokens is None else tokens).alias("tokens"))
    sources = source_totals(rows)
    alpha = solve_exponent(sources, entropy, repeats)
    weighted = sources.withColumn("weight", F.pow(F.col("tokens").cast("double"), F.lit(alpha)))
    sums = weighted.filter("tokens > 0").agg(F.sum("weight").alias("weight"), F.max(F.col("tokens") / F.col("weight")).alias("once")).first()
    scale = (sums["once"] or 1.0) if budget is None else budget / (sums["weight"] or 1.0)
    passes = F.when(F.col("tokens") > 0, F.round(F.col("weight") * scale / F.col("tokens"), 9)).otherwise(F.lit(1.0))
    plan = weighted.select(
        F.col("source").alias("from"), passes.alias("passes"), F.ceil(F.col("docs") / GROUP_DOCS).alias("groups")
    )

    slot = F.xxhash64(F.lit(seed), "epoch", "row.doc_id", "tokens")
    seen = (
        rows.join(plan, F.col("source").eqNullSafe(F.col("from")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil("passes").cast("int")))))
        .withColumn("slot", slot)
        .withColumn("group", F.pmod(F.xxhash64("row.doc_id", F.lit(seed)), F.col("groups")))
    )
    return place(seen, blocks).select("row.*", F.struct("epoch", "block", "slot").alias("mix"))


def place(seen: DataFrame, blocks: int) -> DataFrame:
    """Cut each source's last epoch to its budget and spread all epochs over the blocks."""
    group = Window.partitionBy("source", "epoch", "group")
    before = F.sum("tokens").over(group.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    total = F.nullif(F.col("total"), F.lit(0))
    start = F.coalesce(F.col("before") / total, F.lit(0.0))
    middle = F.coalesce((F.col("before") + F.col("tokens") / 2) / total, F.lit(0.0))
    block = F.floor((F.col("epoch") - 1 + middle) / F.col("passes") * blocks)
    return (
        seen.withColumns({"before": F.coalesce(before, F.lit(0)), "total": F.sum("tokens").over(group)})
        .filter((F.col("epoch") <= F.col("passes")) | (F.col("epoch") - 1 + start < F.col("passes")))
        .withColumn("block", F.least(F.lit(blocks - 1), block).cast("int"))
    )


def document_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of the documents: when each is seen, and with how many words."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("n_words"))
    return mix(docs, F.col("n_words")).select("doc_id", "source", "n_words", "mix.*")
