"""From raw documents to a training corpus of token files.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the
stage before it kept.  All but the last return the columns of ``docs``.
Stages decide per row, so extra columns pass through.  A row that repeats a
``doc_id`` is a copy, and one of them stays.  Rows with a null ``doc_id`` cannot
be told apart and go with the near duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.llm.benchmark_leaks import find_leaks
from heatcube.llm.common import read
from heatcube.llm.language_id import UNDETERMINED, identify, train
from heatcube.llm.near_duplicates import near_duplicates
from heatcube.llm.source_mixing import mix
from heatcube.llm.token_files import stored_tokens
from heatcube.sources.tables import keep


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; empty texts and texts without a letter go."""
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    named = identify(docs, train(labelled))
    return named.filter(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    # Their number grows with the corpus, so the texts always meet them in a merge join.
    left = docs.filter("doc_id IS NOT NULL").join(dropped.hint("merge"), "doc_id", "left_anti")
    return left.select(*docs.columns).dropDuplicates(["doc_id"])


def without_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaked = keep(find_leaks(docs, read(spark, tables_dir, "benchmark")).select("doc_id").distinct(), "pipeline-leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, and those of small sources as often as the mixing weights ask for.

    The rows, and with them the files that they are written to, stand in
    training order.
    """
    order = ["mix.block", "mix.slot", "mix.epoch", "doc_id"]
    return mix(docs).repartitionByRange(*order).sortWithinPartitions(*order).select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of all documents, written to seekable files in the order of ``docs``, and listed from them.

    ``docs`` is read from Parquet files, whose names and row numbers give the order.
    """
    return stored_tokens(docs, order=("_metadata.file_name", "_metadata.row_index"))


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_leaks),
    ("source mixing", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next one reads it."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
