"""Secrets in texts: known key formats, and strings too random to be prose.

Candidate strings are scanned with a sliding window.  The window's character
counts are updated by the one character that enters and the one that leaves,
and its Shannon entropy follows from them.  Each character class (hex digits,
Base32 and Base64 characters) has its own threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatcube.llm.common import read, text_of

ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Known formats, in the order in which spans with the same start are listed:
#: kind, pattern, and the group of a match that must have so many characters.
FORMATS = (
    ("assign", ASSIGN, 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)

#: Characters in the sliding window.
WINDOW = 20
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Character classes of random strings: kind, candidate pattern, alphabet, and
#: the bits per character that some window must reach.
CLASSES = (
    ("random_hex", r"(?<![0-9A-Za-z])(?:[0-9a-f]{20,}+|[0-9A-F]{20,}+)(?![0-9A-Za-z])", "0123456789abcdefABCDEF", 3.0),
    ("random_base32", r"(?<![0-9A-Za-z])[A-Z2-7]{20,}+(?![0-9A-Za-z])", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 3.5),
    ("random_base64", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+", BASE64, 3.9),
)
#: Harmless candidates: UUIDs, words and short numbers joined by dashes, slashes
#: or underscores, and placeholders.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[+/_-]*+(([A-Z]?[a-z]++|[A-Z]++|[0-9]{1,4}+)([+/_-]++|$))++$",
    r"^[0-9]+$",
    r"(?i)example|placeholder|abcdefghij|0123456789|xxxxxx",
)

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,match:string>>"


def located(text: Column, pattern: str, rank: int, kind: str) -> Column:
    """Spans of the pattern's matches in code points, leftmost first.

    The pieces between the matches and the matches themselves alternate, so
    their running length gives the positions.
    """
    none = F.array().cast(_SPANS)

    def step(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("match")
        )
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(
        found,
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
        lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")),
    )
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("end"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def random_part(text: Column, alphabet: str, bits: float) -> Column:
    """``first, last``: ends of the first and last window of ``text`` that reach ``bits``.

    Both are null when no window does.  With counts c in a window of n
    characters the entropy is log2(n) - sum(c log2 c) / n, so one character in
    and one out change two counts and two terms of the sum.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    most = WINDOW * (math.log2(WINDOW) - bits)

    def step(symbols: Column, state: Column, at: Column) -> Column:
        entering = F.get(symbols, at - 1)
        leaving = F.when(at > WINDOW, F.get(symbols, at - WINDOW - 1)).otherwise(F.lit(0))
        grown, shrunk = F.get(state["counts"], entering), F.get(state["counts"], leaving)
        change = (
            F.when(entering == leaving, F.lit(0.0))
            .when(leaving == 0, F.get(terms, grown + 1) - F.get(terms, grown))
            .otherwise(F.get(terms, grown + 1) - F.get(terms, grown) + F.get(terms, shrunk - 1) - F.get(terms, shrunk))
        )
        counts = F.transform(
            state["counts"], lambda c, i: c + (i == entering).cast("int") - ((i == leaving) & (leaving > 0)).cast("int")
        )
        total = state["total"] + change
        hit = (at >= WINDOW) & (total <= most + 1e-9)
        return F.struct(
            counts.alias("counts"),
            total.alias("total"),
            F.when(hit & state["first"].isNull(), at).otherwise(state["first"]).alias("first"),
            F.when(hit, at).otherwise(state["last"]).alias("last"),
        )

    nowhere = F.lit(None).cast("int")
    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        nowhere.alias("first"),
        nowhere.alias("last"),
    )

    def scan(symbols: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.length(text)),
            start,
            lambda state, at: step(symbols, state, at),
            lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")),
        )

    return with_value(F.transform(F.split(text, ""), lambda c: F.position(c, F.lit(alphabet))), scan)


def _known_spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    def long_enough(span: Column) -> Column:
        return F.length(F.regexp_extract(span["match"], pattern, group)) >= least

    return F.filter(located(text, pattern, rank, kind), long_enough)


def _random_spans(text: Column, base: Column, rank: int, kind: str, pattern: str, alphabet: str, bits: float) -> Column:
    def unsuspected(span: Column) -> Column:
        overlaps = F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
        harmless = F.lit(False)
        for allowed in ALLOWED:
            harmless = harmless | span["match"].rlike(allowed)
        return overlaps | harmless

    def narrowed(span: Column) -> Column:
        return with_value(
            random_part(span["match"], alphabet, bits),
            lambda part: F.struct(
                (span["start"] + part["first"] - WINDOW).alias("start"),
                span["rank"].alias("rank"),
                (span["start"] + part["last"]).alias("end"),
                span["kind"].alias("kind"),
                span["match"].alias("match"),
            ),
        )

    candidates = F.filter(located(text, pattern, rank, kind), lambda span: ~unsuspected(span))
    return F.filter(F.transform(candidates, narrowed), lambda span: span["start"].isNotNull())


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base_spans`` and ``random_spans``, arrays of ``start, rank, end, kind, match``.

    Positions count code points from 0, and ``end`` is exclusive.  Matches of
    one kind do not overlap.  A null text is empty and has no spans.  Random
    spans leave out what a known format covers and what the allow-list names.
    Columns of these two names are replaced.
    """
    text = text_of()
    base = F.concat(*[_known_spans(text, rank, *parts) for rank, parts in enumerate(FORMATS)])
    docs = docs.withColumn("base_spans", F.array_sort(base))
    spans = [
        _random_spans(text, F.col("base_spans"), len(FORMATS) + i, *parts) for i, parts in enumerate(CLASSES)
    ]
    docs = docs.withColumn("random_spans", spans[0])
    # A string of hex digits is also one of Base64 characters; the first class that finds it keeps it.
    for found in spans[1:]:
        later = F.filter(found, lambda s: ~F.exists("random_spans", lambda h: (h["start"] < s["end"]) & (s["start"] < h["end"])))
        docs = docs.withColumn("random_spans", F.array_sort(F.concat("random_spans", later)))
    return docs


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in FORMATS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(joined(F.col("base_spans")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("base_spans", "random_spans"))).alias("spans"),
    )
