"""Benchmark items that leaked into training documents.

A window as long as an item slides over a document.  Windows and items get a
SimHash of their words; an index over blocks of the fingerprint finds every
item within a fixed Hamming distance of a window, and the exact weighted
similarity of their word shingles decides.

A window without any of an item's rarest shingles cannot be similar enough, in
whatever order the item's parts stand.  So only the windows that hold one of
those, and enough of the item's shingles in all, are fingerprinted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.llm.common import read, text_of
from heatcube.sources.tables import keep

#: Words in a shingle, and the least similarity of a leak.
WIDTH, SIMILARITY = 5, 0.8
#: Hamming distance within which every fingerprint is found, out of 64 bits.
#: Of RADIUS + 1 blocks at least one is then the same on both sides.
RADIUS = 15
BLOCK_BITS = 64 // (RADIUS + 1)
#: Words of a text that are searched together, so that a long text costs no more per word than a short one.
PART_WORDS = 1024
#: Index entries broadcast at once.  A larger benchmark is searched in parts.
BROADCAST_ROWS = 2_000_000


def words_of(column: str = "text") -> Column:
    """Lower-case runs of letters and digits; none for a null text."""
    return F.array_remove(F.split(F.lower(text_of(column)), r"[^\p{L}\p{N}]+"), "")


def shingles(words: Column) -> Column:
    """Hashes of each ``WIDTH`` consecutive words, in order; none for fewer words."""
    hashed = F.transform(F.sequence(F.lit(0), F.size(words) - WIDTH), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WIDTH)]))
    return F.when(F.size(words) >= WIDTH, hashed).otherwise(F.array().cast("array<bigint>"))


def simhash(words: Column) -> Column:
    """64 bits, each the majority of that bit over the hashes of all words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def bit(value: Column, at: Column) -> Column:
        return F.call_function("shiftrightunsigned", value, at).bitwiseAND(F.lit(1))

    def step(done: Column, at: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0).cast("long"), lambda n, h: n + bit(h, at))
        major = F.when(2 * ones > F.size(hashes), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
        return done.bitwiseOR(F.call_function("shiftleft", major, at))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), step)


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle lists; a shingle weighs as often as it occurs."""
    def count(values: Column, one: Column) -> Column:
        return F.size(values) - F.size(F.array_remove(values, one))

    common = F.aggregate(
        F.array_distinct(b), F.lit(0), lambda n, s: n + F.least(count(a, s), count(b, s))
    )
    return common / (F.size(a) + F.size(b) - common)


def _blocks(fingerprint: Column) -> Column:
    """``RADIUS + 1`` keys: the number of a block and its bits."""
    mask = (1 << BLOCK_BITS) - 1
    return F.array(
        *[F.shiftrightunsigned(fingerprint, i * BLOCK_BITS).bitwiseAND(F.lit(mask)) + (i << BLOCK_BITS) for i in range(RADIUS + 1)]
    )


def _anchors(items: DataFrame) -> DataFrame:
    """``shingle, length, known, rare`` for each of an item's rarest shingles.

    ``known`` has the item's distinct shingles, and ``rare`` the rarest of
    them, enough that one is in every similar window.
    """
    held = items.select("item_id", "length", F.explode(F.array_distinct("shingles")).alias("shingle"))
    counted = held.join(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "shingle")
    ranked = counted.groupBy("item_id", "length").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    total = F.col("length") - WIDTH + 1
    needed = total - F.ceil(total * SIMILARITY).cast("int") + 1
    return (
        ranked.select("length", F.col("ranked.shingle").alias("known"))
        .distinct()
        .withColumn("rare", F.slice("known", F.lit(1), needed))
        .select(F.explode("rare").alias("shingle"), "length", "known", "rare")
    )


def _windows(hits: DataFrame) -> DataFrame:
    """``doc_id, start_word, length, window``: places around rare shingles that share enough with the item.

    ``hits`` has the words from ``low`` on, as far as a window with the rare
    shingle at ``place`` reaches.  A window with several rare
    shingles is taken at the first of them only.
    """
    total = F.col("length") - WIDTH + 1
    before = F.slice("near", F.lit(1), F.col("place") - F.col("low"))
    taken = F.array_max(F.transform(before, lambda s, i: F.when(F.array_contains("rare", s), i + 1).otherwise(0)))
    shared = F.transform("near", lambda s: F.array_contains("known", s))

    def enough(i: Column) -> Column:
        own = F.slice("shared", i + 1, total)
        return F.size(F.array_remove(own, False)) * (1 + SIMILARITY) >= (F.size(own) + total) * SIMILARITY - 1e-9

    def window(i: Column) -> Column:
        return F.struct((F.col("low") + i).alias("start_word"), F.slice("words", i + 1, F.col("length")).alias("window"))

    starts = F.filter(F.sequence("first", F.col("place") - F.col("low")), enough)
    return (
        hits.withColumn("near", shingles(F.col("words")))
        .withColumns({"first": F.coalesce(taken, F.lit(0)), "shared": shared})
        .select("doc_id", "length", F.explode(F.transform(starts, window)).alias("w"))
        .select("doc_id", "w.start_word", "length", "w.window")
    )


def _placed(texts: DataFrame, longest: int) -> DataFrame:
    """``doc_id, start, words, place, shingle``: each shingle once, with the words around it and the place of the first of them.

    Texts are cut into parts that overlap by ``longest`` words on both sides.
    """
    def part(i: Column) -> Column:
        start = F.greatest(F.lit(0), i * PART_WORDS - longest)
        own = F.slice("all_words", start + 1, (i + 1) * PART_WORDS + longest - start)
        return F.struct(i.alias("i"), start.alias("start"), own.alias("words"))

    parts = F.transform(F.sequence(F.lit(0), F.floor(F.size("all_words") / PART_WORDS).cast("int")), part)
    cut = texts.select("doc_id", F.explode(parts).alias("part")).select("doc_id", "part.*")
    placed = cut.select("doc_id", "i", "start", "words", F.posexplode(shingles(F.col("words"))).alias("at", "shingle"))
    place = F.col("start") + F.col("at")
    mine = F.floor(place / PART_WORDS) == F.col("i")
    return placed.filter(mine).select("doc_id", "start", "words", place.alias("place"), "shingle")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start_word, n_words, similarity`` of each item found in a document.

    Of several places in one document the most similar one is given, the
    first of equals.  Case, white space and punctuation do not count.  Null
    texts have no words, and items of fewer than ``WIDTH`` words are not
    looked for.  Rows without an id are left out.
    """
    words = benchmark.filter("item_id IS NOT NULL").select("item_id", words_of().alias("words"))
    items = keep(
        words.filter(F.size("words") >= WIDTH).select(
            "item_id",
            F.size("words").alias("length"),
            shingles(F.col("words")).alias("shingles"),
            simhash(F.col("words")).alias("fingerprint"),
        ),
        "leak-items",
    )
    anchors = keep(_anchors(items), "leak-anchors")
    index = items.select("length", F.explode(_blocks(F.col("fingerprint"))).alias("block"), "item_id", "fingerprint", "shingles")

    longest = items.agg(F.max("length")).first()[0] or 0
    placed = _placed(docs.filter("doc_id IS NOT NULL").select("doc_id", words_of().alias("all_words")), longest)
    low = F.greatest(F.lit(0), F.col("place") - F.col("length") + WIDTH)
    reach = F.col("place") - low + F.col("length")

    def in_parts(table: DataFrame, key: str) -> list[DataFrame]:
        parts = -(-table.count() // BROADCAST_ROWS)
        return [table.filter(F.pmod(F.xxhash64(key), F.lit(parts)) == i) for i in range(parts)] or [table]

    # The words around a hit leave the join with it, so no text is shuffled.
    hits = reduce(
        DataFrame.union,
        [
            placed.join(F.broadcast(part), "shingle").select(
                "doc_id", "place", low.alias("low"), "length", "known", "rare",
                F.slice("words", low - F.col("start") + 1, reach).alias("words"),
            )
            for part in in_parts(anchors, "shingle")
        ],
    )
    # Kept, so that Spark cuts the words once for each hit and not for each window.
    windows = _windows(keep(hits, "leak-hits")).groupBy("doc_id", "start_word", "length").agg(F.first("window").alias("window"))
    marked = keep(
        windows.select(
            "doc_id", "start_word", "length", shingles(F.col("window")).alias("own"), simhash(F.col("window")).alias("mark")
        ),
        "leak-windows",
    )
    keyed = marked.withColumn("block", F.explode(_blocks(F.col("mark"))))
    near = reduce(
        DataFrame.union,
        [
            keyed.join(F.broadcast(part), ["length", "block"])
            .filter(F.bit_count(F.col("mark").bitwiseXOR(F.col("fingerprint"))) <= RADIUS)
            .select("doc_id", "item_id", "start_word", "length", similarity(F.col("own"), F.col("shingles")).alias("similarity"))
            for part in in_parts(index, "item_id")
        ],
    )
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("back"), "length")).alias("best")
    return (
        near.filter(F.col("similarity") >= SIMILARITY)
        .groupBy("doc_id", "item_id")
        .agg(best)
        .select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), F.col("best.length").alias("n_words"), "best.similarity")
    )


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and its place."""
    return find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
