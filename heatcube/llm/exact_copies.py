"""Exact duplicates by progressive refinement.

Rows are grouped by text length, then by the hash of a prefix, and only the
texts that still share both with another row are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.llm.common import WHITE_SPACE, read, text_of
from heatcube.sources.tables import keep

PREFIX_CHARS = 256


def one_spaced(column: str = "text"):
    """The text with every run of ASCII white space replaced by one space."""
    return F.regexp_replace(text_of(column), WHITE_SPACE, " ")


def mark_copies(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` and the ``carry`` columns for each row.

    Texts are equal when they agree after white-space runs become one space;
    a null text is empty.  ``keep_id`` is the smallest ``doc_id`` of the equal
    texts, and ``kept`` tells whether the row has that id.  Rows without a
    ``doc_id`` are left out.  A repeated row counts in ``group_size``, and its
    copies share one verdict.  ``doc_id`` must not name two different texts.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    body = docs.select("doc_id", F.struct(*carry, F.lit(0).alias("_")).alias("row"), one_spaced().alias("body"))
    sized = body.select(
        "doc_id", "row", "body", F.length("body").alias("size"), F.xxhash64(F.left("body", F.lit(PREFIX_CHARS))).alias("head")
    )
    rows = keep(sized.drop("body"), "copies-sized")

    lengths = rows.groupBy("size").count().filter("count > 1")
    heads = (
        rows.join(lengths, "size", "left_semi").groupBy("size", "head").count().filter("count > 1").drop("count")
    )
    # Written first: when the surviving heads are few, Spark broadcasts them
    # and no text leaves the task that read it.
    survivors = sized.drop("row").join(keep(heads, "copies-heads"), ["size", "head"], "left_semi")
    hashed = keep(survivors.select("doc_id", F.unhex(F.sha2("body", 256)).alias("digest")), "copies-hashed")

    groups = (
        hashed.groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
    )
    members = hashed.distinct().join(groups, "digest").drop("digest")
    return (
        rows.join(members, "doc_id", "left")
        .withColumns({"keep_id": F.coalesce("keep_id", "doc_id"), "group_size": F.coalesce("group_size", F.lit(1).cast("long"))})
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), *[f"row.{c}" for c in carry])
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place and the SHA-256 of its text."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_copies(docs.withColumn("text_sha256", F.sha2(one_spaced(), 256)), carry=("text_sha256",))
