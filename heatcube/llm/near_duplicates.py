"""Near duplicates by bottom-k sketches.

A document is the set of its distinct word shingles.  One hash function maps
shingles to 64-bit values, and the sketch keeps the smallest of them.  Inverted
lists over the retained values bring together documents whose sketches
overlap, the sketch of the union estimates how similar a pair is, and full
sets confirm every link.

Three things keep the lists short.  Documents with equal sets are one entry.
A pair that is similar enough shares a known part of its retained values, so
each document enters only the lists of its rarest values (any pair that shares
that many values still meets in one of them).  Lists that stay long belong to
large groups of near copies: these are cut into tiles, and each task compares
the full sets of two tiles and returns only what holds their groups together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.llm.common import read, text_of
from heatcube.llm.token_counts import runs
from heatcube.plans.clusters import TableRounds, connected_labels
from heatcube.sources.tables import keep

#: Retained values per document.
SKETCH = 24
#: Share of retained values that a linked pair has in common at least.  At a
#: similarity of 0.8 the expected share is 0.8; fewer than this has a
#: probability of about one in 100,000.
OVERLAP = 0.46
#: Pairs whose estimated similarity falls this far below the limit are dropped.
#: That is no stricter than ``OVERLAP``.
MARGIN = 0.36
#: Longer inverted lists are compared by tiles.
LONG_LIST = 50
#: Documents and shingles in a tile.
TILE_DOCS, TILE_SHINGLES = 1000, 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text
    with fewer words is one shingle; a text without words has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    ends = np.asarray(words.offsets) - words.offsets[0].as_py()
    coded = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy()
    factors = np.array([xxhash.xxh3_64_intdigest(b"place", seed=i) | 1 for i in range(width)], dtype=np.uint64)
    for start, end in zip(ends[:-1], ends[1:], strict=True):
        own = codes[start:end]
        own = hashes[own[filled[own]]]
        last = max(1, len(own) - width + 1) if len(own) else 0
        mixed = np.zeros(last, dtype=np.uint64)
        for i, factor in enumerate(factors[: len(own)]):
            mixed += own[i : i + last] * factor
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)  # an odd constant that spreads the bits
        mixed ^= mixed >> np.uint64(32)
        yield np.unique(mixed.view(np.int64))


def _signatures(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch):
                sets = list(shingle_sets(part["text"], width))
                columns = [
                    part["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "digest", "sketch"])

    return sign


def _full_sets(width: int):
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in runs(batch):
                sets = pa.array(list(shingle_sets(part["text"], width)), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], sets], names=["doc_id", "shingles"])

    return expand


def inverted_lists(reps: DataFrame) -> DataFrame:
    """``value, doc_id, n, sketch, members``: each document in the lists of its rarest shared values."""
    postings = reps.select("doc_id", F.explode("sketch").alias("value"))
    shared = keep(postings.groupBy("value").agg(F.count(F.lit(1)).alias("df")).filter("df > 1"), "near-values")
    length = F.size("sketch")
    enough = F.greatest(F.lit(1), F.floor(length * OVERLAP))
    # Values of one document only come first in the order of rarity, and need no list.
    alone = length - F.size("ranked")
    room = F.greatest(F.lit(0), length - enough + 1 - alone).cast("int")
    ranked = (
        postings.join(shared, "value")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("df", "value"))).alias("ranked"))
    )
    lists = (
        reps.join(ranked, "doc_id")
        .select("doc_id", "n", "sketch", F.explode(F.slice("ranked", F.lit(1), room)).alias("entry"))
        .select(F.col("entry.value").alias("value"), "doc_id", "n", "sketch")
    )
    lists = keep(lists, "near-lists")
    sizes = lists.groupBy("value").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("total")).filter("members > 1")
    return lists.join(keep(sizes, "near-sizes"), "value")


def candidate_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """``a, b`` with a < b: documents of one short list whose estimate comes near the limit."""
    def side(name: str) -> DataFrame:
        return lists.select("value", *[F.col(c).alias(f"{name}_{c}") for c in ("doc_id", "n", "sketch")])

    union = F.slice(F.array_sort(F.array_union("a_sketch", "b_sketch")), 1, SKETCH)
    both = F.array_intersect(F.array_intersect("a_sketch", "b_sketch"), union)
    similar = F.size(both) >= (percent / 100 - MARGIN) * F.size(union)
    sizes = 100 * F.least("a_n", "b_n") >= percent * F.greatest("a_n", "b_n")
    pairs = side("a").join(side("b"), "value").filter(F.col("a_doc_id") < F.col("b_doc_id")).filter(sizes).filter(similar)
    return pairs.select(F.col("a_doc_id").alias("a"), F.col("b_doc_id").alias("b")).distinct()


def tile_groups(rows: pd.DataFrame, percent: int) -> np.ndarray:
    """For each row the position of the first row in its group, by links between full sets.

    ``rows`` has ``shingles``.  Shared shingles are counted by matrix products
    over a few thousand shingles at a time.
    """
    lengths = np.array([len(s) for s in rows["shingles"]])
    owner = np.repeat(np.arange(len(rows)), lengths)
    _, column, seen = np.unique(np.concatenate(rows["shingles"].to_numpy()), return_inverse=True, return_counts=True)
    several = seen[column] > 1
    owner, column = owner[several], (np.cumsum(seen > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(rows), len(rows)), dtype=np.float32)
    for first in range(0, int((seen > 1).sum()), 4096):
        start, end = np.searchsorted(column, [first, first + 4096])
        block = np.zeros((len(rows), 4096), dtype=np.float32)
        block[owner[start:end], column[start:end] - first] = 1
        common += block @ block.T
    linked = 100 * common >= percent * (lengths[:, None] + lengths[None, :] - common)

    group = np.full(len(rows), -1)
    for seed in range(len(rows)):
        if group[seed] < 0:
            reached = np.zeros(len(rows), dtype=bool)
            new = np.array([seed])
            while len(new):
                reached[new] = True
                new = np.flatnonzero(linked[new].any(axis=0) & ~reached)
            group[reached] = seed
    return group


def long_list_links(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links that connect what is connected within the long lists."""
    blocks = F.ceil(F.greatest(F.col("members") / TILE_DOCS, F.col("total") / TILE_SHINGLES)).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        lists.select("value", "doc_id", blocks.alias("blocks"))
        .withColumn("block", block)
        .withColumn("other", other)
        .select("value", "doc_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        group = tile_groups(rows, percent)
        ids = rows["doc_id"].to_numpy()
        joined = group != np.arange(len(rows))
        return pd.DataFrame({"a": ids[group[joined]], "b": ids[joined]})

    return placed.join(sets.hint("merge"), "doc_id").groupBy("value", "i", "j").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    Documents are linked when ``100 * common shingles >= percent * all shingles``
    of the two.  ``component_id`` is the smallest ``doc_id`` that links reach,
    and ``kept`` tells whether the row has it.  Texts without words, null ones
    included, link with nothing.  Rows without a ``doc_id`` are left out; rows
    that repeat a ``doc_id`` share its component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")).filter("doc_id IS NOT NULL")
    signed = keep(
        docs.mapInArrow(_signatures(width), "doc_id long, n long, digest binary, sketch array<long>"), "near-signatures"
    )
    reps = keep(
        signed.filter("n > 0").groupBy("digest", "n").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")),
        "near-sets",
    )
    lists = inverted_lists(reps.dropDuplicates(["doc_id"]))
    short, long = lists.filter(F.col("members") <= LONG_LIST), lists.filter(F.col("members") > LONG_LIST)
    pairs = keep(candidate_pairs(short, percent), "near-pairs")

    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(long.select("doc_id")).distinct()
    # Full sets are made again from the texts, which always meet the wanted ids in a merge join.
    sets = keep(
        docs.join(wanted.hint("merge"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .mapInArrow(_full_sets(width), "doc_id long, shingles array<long>"),
        "near-full",
    )
    common = F.size(F.array_intersect("a_set", "b_set"))
    confirmed = (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set")).hint("merge"), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set")).hint("merge"), "b")
        .filter(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common))
        .select("a", "b")
    )
    links = keep(confirmed.union(long_list_links(long, sets, percent)).distinct(), "near-links")

    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(links.select("b", "a"))
    nodes = edges.select(F.col("src").alias("id")).distinct()
    labels = connected_labels(nodes, edges, False, TableRounds(docs.sparkSession))
    components = reps.join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "digest", "n", F.coalesce("label", "doc_id").alias("component")
    )
    component = F.coalesce("component", "doc_id")
    return signed.join(components, ["digest", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, by shingles of four words."""
    return near_duplicates(read(spark, tables_dir, "documents"), width=4)
