"""Parsing of the raw text fields of the feed, with built-in expressions only.

Parsing stays inside whole-stage code generation and never leaves the JVM.
Each parser is a DataFrame transform made of successive projections, and each
field is checked by one whole-text pattern, so that the validity predicate
Spark pushes below the projections stays a handful of regular expressions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_observations = itertools.count()

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  NaN, infinity and other words are not numbers.
# A run of digits can be matched in one way only, so long junk fails fast.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# A pickup time: four-digit year, one- or two-digit month, day, hour, minute
# and second, separated by '-', one space and ':', nothing else, not even a
# line break at the end (which '$' would allow).
TIME_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Whole-text patterns: two numbers (a point without its parentheses) and four
# numbers (a rectangle), each number trimmed of surrounding white space.
POINT_PATTERN = r"^\s*(" + NUMBER_PATTERN + r")\s*,\s*(" + NUMBER_PATTERN + r")\s*$"
RECTANGLE_PATTERN = (
    r"^\s*(" + NUMBER_PATTERN + r")\s*,\s*(" + NUMBER_PATTERN + r")\s*,\s*("
    + NUMBER_PATTERN + r")\s*,\s*(" + NUMBER_PATTERN + r")\s*$"
)
_INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite (never null).

    Spark orders NaN above infinity, so one comparison rules out both.
    """
    return F.coalesce(F.abs(value) < F.lit(_INFINITY), F.lit(False))


def observed(df: DataFrame, label: str, flags: tuple[str, ...] = ()) -> DataFrame:
    """Record row counts of a parse (rows, and rows failing each flag).

    Besides giving feed-quality numbers through ``DataFrame.observe``, the
    metrics node keeps later filters on the parsed columns above the parse:
    the optimizer does not push predicates through it, so each row is parsed
    once, after the input is spread, instead of once more inside a pushed-down
    filter.
    """
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.count(F.when(~F.col(f), F.lit(1))).alias(f"not_{f}") for f in flags
    ]
    return df.observe(f"{label}_{next(_observations)}", *metrics)


def with_point(df: DataFrame, column: str = "pickup_point", prefix: str = "") -> DataFrame:
    """Add ``lon, lat`` and ``point_ok`` parsed from ``(lon,lat)`` text.

    Every parenthesis is deleted; the rest must split at ',' into exactly two
    finite decimal numbers (white space around each is trimmed).  One pattern
    over the whole text checks both parts at once, because a number never
    contains a comma; one more pass lifts both numbers out.  ``point_ok`` is
    never null; lon and lat are null unless it holds.  ``prefix`` renames the
    three outputs.
    """
    lon, lat, ok = f"{prefix}lon", f"{prefix}lat", f"{prefix}point_ok"
    text = F.col("_ptxt")
    staged = (
        df.withColumn("_ptxt", F.translate(F.col(column), "()", ""))
        .withColumn("_pnums", F.when(text.rlike(POINT_PATTERN), F.regexp_extract_all(text, F.lit(NUMBER_PATTERN), 0)))
        .withColumns({"_pv0": F.get("_pnums", 0).cast("double"), "_pv1": F.get("_pnums", 1).cast("double")})
        .withColumn(ok, is_finite(F.col("_pv0")) & is_finite(F.col("_pv1")))
        .withColumns({lon: F.when(F.col(ok), F.col("_pv0")), lat: F.when(F.col(ok), F.col("_pv1"))})
    )
    return staged.drop("_ptxt", "_pnums", "_pv0", "_pv1")


def with_time(df: DataFrame, column: str = "pickup_time") -> DataFrame:
    """Add ``ts`` (TIMESTAMP_NTZ) and ``time_ok`` parsed from ``yyyy-M-d H:m:s`` text.

    The date must exist in the calendar and hour, minute and second must lie
    in 0-23, 0-59 and 0-59.  No time zone is involved.
    """
    text = F.col(column)
    staged = df.withColumn("_tparts", F.when(text.rlike(TIME_PATTERN), F.split(text, "[-: ]", -1)))
    year, month, day, hour, minute, second = (F.get("_tparts", i).cast("int") for i in range(6))
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    staged = staged.withColumn(
        "ts", F.when(in_range, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))
    ).withColumn("time_ok", F.col("ts").isNotNull())
    return staged.drop("_tparts")


def with_rectangle(df: DataFrame, column: str = "rectangle") -> DataFrame:
    """Add ordered bounds ``min_x, min_y, max_x, max_y`` and a rejection ``reason``.

    The text must split at ',' into exactly four finite decimal numbers
    x1, y1, x2, y2 (white space around each trimmed).  ``reason`` is null for a
    valid rectangle, else 'null', 'parts' (not four parts; empty text is one
    part) or 'number'.  Bounds are null unless valid.
    """
    text = F.col(column)
    values = {
        f"_rv{i}": F.when(text.rlike(RECTANGLE_PATTERN), F.regexp_extract(text, RECTANGLE_PATTERN, i + 1).cast("double"))
        for i in range(4)
    }
    finite = is_finite(F.col("_rv0")) & is_finite(F.col("_rv1")) & is_finite(F.col("_rv2")) & is_finite(F.col("_rv3"))
    staged = df.withColumns(values).withColumn(
        "reason",
        F.when(text.isNull(), F.lit("null"))
        .when(F.size(F.split(text, ",", -1)) != 4, F.lit("parts"))
        .when(~finite, F.lit("number")),
    )
    ok = F.col("reason").isNull()
    bounded = staged.withColumns(
        {
            "min_x": F.when(ok, F.least("_rv0", "_rv2")),
            "min_y": F.when(ok, F.least("_rv1", "_rv3")),
            "max_x": F.when(ok, F.greatest("_rv0", "_rv2")),
            "max_y": F.when(ok, F.greatest("_rv1", "_rv3")),
        }
    )
    return bounded.drop(*values)
