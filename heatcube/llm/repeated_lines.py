"""Removal of passages that repeat across a corpus, by windows of three sentences.

Lines are cut at sentence ends, and a line without one is a single unit.  Each
three consecutive units are hashed together.  A window seen before, in an
earlier document or higher up in the same one, covers its three units; the
covered units of all windows are merged and removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.llm.common import read, text_of
from heatcube.llm.token_counts import runs
from heatcube.sources.tables import keep

LINE_BREAK = r"\r\n|\r|\n"
#: A line break, or the end of a sentence inside a line.  Initials such as "J. R." end none.
UNIT_END = re.compile(
    LINE_BREAK + r"""|[.!?…](?<=[^\W_]{2}.)["'”’»)\]]{0,2}(?=\x20)|[。！？](?=[^\s。！？」』”])"""
)
#: Odd factors that tell the three places of a window apart.
PLACES = np.array([xxhash.xxh3_64_intdigest(b"window", seed=i) | 1 for i in range(3)], dtype=np.uint64)
WINDOWS = "first int, second int, third int, again boolean, x long, y long"


def cut(text: str) -> list[tuple[int, int, int]]:
    """The number of its line, start and end of each unit, line breaks left out."""
    units, line, start = [], 0, 0
    for found in UNIT_END.finditer(text):
        breaks = found[0][0] in "\r\n"
        units.append((line, start, found.start() if breaks else found.end()))
        line, start = line + breaks, found.end()
    return [*units, (line, start, len(text))]


def _windows(docs: DataFrame) -> DataFrame:
    """``doc_id, first, second, third, again, x, y``: the units of each window, and its 128-bit hash in two halves.

    ``again`` marks windows that stand higher up in the same document too.
    """

    def slide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch):
                row, at, digests = [], [], []
                for i, text in enumerate(part["text"].to_pylist()):
                    for place, (_, start, end) in enumerate(cut(text)):
                        if unit := text[start:end].strip(" "):
                            row.append(i)
                            at.append(place)
                            digests.append(xxhash.xxh3_128_digest(unit))
                row, at = np.array(row, dtype=np.int64), np.array(at, dtype=np.int32)
                halves = np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)
                first = np.flatnonzero(row[:-2] == row[2:])
                x, y = sum(halves[first + k] * PLACES[k] for k in range(3)).view(np.int64).T.copy()
                own = row[first]
                order = np.lexsort((y, x, own))
                again = np.zeros(len(first), dtype=bool)
                again[order[1:]] = np.all([np.diff(values[order]) == 0 for values in (own, x, y)], axis=0)
                columns = [part["doc_id"].take(pa.array(own)), *[pa.array(at[first + k]) for k in range(3)], *map(pa.array, (again, x, y))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first", "second", "third", "again", "x", "y"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of().alias("text")).mapInArrow(slide, f"doc_id {kind}, {WINDOWS}")


def without_units(text: str, covered: set[int]) -> tuple[str, list[int]]:
    """``text`` without the units ``covered``, and the lines of which nothing is left."""
    kept, last, pieces = set(), None, []
    units = cut(text)
    for i, (line, start, end) in enumerate(units):
        if i in covered:
            continue
        begins = i == 0 or units[i - 1][0] != line
        piece = text[start:end] if begins or last == line else text[start:end].lstrip(" ")
        pieces += ["" if last in (None, line) else "\n", piece]
        last = line
        kept.add(line)
    return "".join(pieces), [line for line in range(units[-1][0] + 1) if line not in kept]


def _remaining(texts: pd.Series, covered: pd.Series) -> pd.DataFrame:
    found = [(None, None) if own is None else without_units(text, set(own)) for text, own in zip(texts, covered, strict=True)]
    return pd.DataFrame(found, columns=["text", "removed_lines"])


def line_count(text: Column) -> Column:
    """Lines of a text, which is one more than its line breaks; compares lengths, so no pattern is needed."""
    single = F.replace(text, F.lit("\r\n"), F.lit("\n"))
    joined = F.replace(F.replace(single, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))
    return F.octet_length(single) - F.octet_length(joined) + 1


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_removed, removed_lines`` for each row.

    The first occurrence of a window, by ``doc_id`` and then position, stays.
    Sentences are compared without the spaces around them.  Blank lines belong
    to no window and stay.  ``removed_lines`` has the lines of which nothing is
    left; others may have lost some sentences.  Texts with fewer than three
    sentences or lines are returned as they are, and a null text as an empty one.  Rows without a ``doc_id``
    are left out; rows that repeat one count as the same place.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    windows = _windows(docs)
    repeated = (
        windows.groupBy("x", "y").agg(F.min("doc_id").alias("origin"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    )
    covered = (
        windows.join(keep(repeated, "lines-repeated"), ["x", "y"])
        .filter("doc_id > origin OR again")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list(F.array("first", "second", "third"))).alias("covered"))
        .select("doc_id", F.array_distinct("covered").alias("covered"))
    )
    # Positions to remove grow with the corpus, so the texts always meet them in a merge join.
    found = docs.join(covered.hint("merge"), "doc_id", "left").select("doc_id", text_of().alias("text"), "covered")
    # Only texts that lose something go through Python.
    affected = F.when(F.col("covered").isNotNull(), F.col("text"))
    remaining = F.pandas_udf(_remaining, "text string, removed_lines array<int>")
    return (
        found.withColumn("left", remaining(affected, "covered"))
        .select(
            "doc_id",
            F.coalesce("left.text", "text").alias("text"),
            line_count(F.col("text")).alias("n_lines"),
            F.coalesce("left.removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        )
        .select("doc_id", "text", "n_lines", F.size("removed_lines").alias("n_removed"), "removed_lines")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one already has."""
    return remove_repeated_lines(read(spark, tables_dir, "documents"))
