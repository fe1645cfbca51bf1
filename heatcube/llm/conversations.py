"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A conversation is sound when an optional system turn comes first, and then
user and assistant turns alternate, beginning with the user and ending with the
assistant.  The cheapest edits that make it so are found by iterative-deepening
A*: a depth-first search takes the edits in the order of their letters under a
cost bound that rises until some path is accepted, and a table of failed states
keeps it from trying one twice.  The first accepted path is the answer.

The search needs only a few characters of a turn, so texts are left out of it.
They meet their conversation's edits later, as a sorted stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
#: Added for a turn that is cut off and stays.
CUT_OFF = 1
#: Turns searched at once.  Longer conversations are put together from such parts.
PART_TURNS = 32
#: At any turn, a path that costs this much more than another can never become
#: the cheaper one: the other reaches a state of equal use by two inserted
#: turns or by one inserted and one deleted turn.
LEAD = 5

# States, by what was read last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
#: The user or assistant turn that can follow each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: States after a kept turn, by the state before it and the first letter of its role.
KEPT = {(state, "ua"[NEXT[state] - USER]): NEXT[state] for state in range(4)} | {(NOTHING, "s"): SYSTEM}

SOUND, TRUNCATED, LOST = ".", "t", "x"
#: Rows and characters that a task puts out at once.
BATCH_ROWS, BATCH_CHARS = 4096, 4 << 20
WHITE = r"\x20\x09-\x0D"


def turn_order(*last: str) -> list[Column]:
    """By turn, null first; turns of one number by role and then the digest of their text."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), *map(F.col, last)]


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str, start: int, ends: tuple[int, ...], most: int) -> tuple[int, str] | None:
    """Cost, up to ``most``, and letters of the cheapest edits from state ``start`` to one of ``ends``.

    ``turns`` has two letters for each turn: the first letter of its role, and
    ``LOST`` if it must go, ``TRUNCATED`` or ``SOUND``.  Of equally cheap
    edits the first in alphabetical order count.
    """
    count = len(turns) // 2
    least = [0] * (count + 1)  # cost of the turns still to come, whatever their roles
    for i in reversed(range(count)):
        least[i] = least[i + 1] + {LOST: COSTS[DELETE], TRUNCATED: CUT_OFF, SOUND: 0}[turns[2 * i + 1]]
    failed: dict[tuple[int, int], int] = {}

    def search(i: int, state: int, left: int) -> str | None:
        """Letters from turn ``i`` on that cost ``left`` at most."""
        if i == count and state in ends:
            return ""
        if left < least[i] or left <= failed.get((i, state), -1):
            return None
        after = NEXT[state]
        steps = [(INSERT, COSTS[INSERT], i, after)]
        if i < count:
            role, fault = turns[2 * i : 2 * i + 2]
            steps.insert(0, (DELETE, COSTS[DELETE], i + 1, state))
            if fault != LOST:
                extra = CUT_OFF if fault == TRUNCATED else 0
                if (state, role) in KEPT:
                    steps.append((KEEP, COSTS[KEEP] + extra, i + 1, KEPT[state, role]))
                steps.append((REROLE, COSTS[REROLE] + extra, i + 1, after))
        for letter, cost, to, reached in steps:
            if cost <= left and (rest := search(to, reached, left - cost)) is not None:
                return letter + rest
        failed[i, state] = left
        return None

    for bound in range(least[0], most + 1):
        if (letters := search(0, start, bound)) is not None:
            return bound, letters
    return None


class Path(NamedTuple):
    """Edits up to some turn; comparing two paths finds the cheaper one, then the alphabetically first."""

    cost: int
    letters: str


def extend(paths: dict[int, Path], turns: str, last: bool) -> dict[int, Path]:
    """The best path to each state after ``turns``, from the best paths to the states before them.

    Two paths that end alike and cost the same never begin one another, so
    comparing their letters so far also compares what follows.
    """
    # Every turn can be deleted, and two inserted turns lead to ASSISTANT from anywhere.
    most = min(path.cost for path in paths.values()) + COSTS[DELETE] * (len(turns) // 2) + 2 * COSTS[INSERT]
    found = {}
    for ends in [COMPLETE] if last else [(ASSISTANT,), (USER,), (SYSTEM,), (NOTHING,)]:
        for start, path in paths.items():
            part = cheapest_edits(turns, start, ends, most - path.cost)
            if part:
                new = Path(path.cost + part[0], path.letters + part[1])
                found[ends[0]] = min(new, found.get(ends[0], new))
                most = min(most, new.cost + (0 if last else LEAD))
    return found


def faulty_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, digest, copy, fault`` for each turn, sorted within its conversation.

    ``fault`` is the first that applies of ``blank``, ``duplicate`` (role and
    text were there before) and ``truncated`` (the last character is no end
    mark), else null.
    """
    text = F.col("text")
    compact = turns.select(
        "conv_id",
        "turn",
        "role",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.when(~text.rlike(f"[^{WHITE}]"), "blank").alias("blank"),
        F.when(~text.rlike(rf"[.!?][{WHITE}]*\z"), "truncated").alias("truncated"),
    ).repartition("conv_id")
    # Same partitions as the conversations, so the count needs no shuffle of its own.
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    return (
        compact.withColumn("copy", F.row_number().over(seen))
        .withColumn("fault", F.coalesce("blank", F.when(F.col("copy") > 1, "duplicate"), "truncated"))
        .select("conv_id", "turn", "role", "digest", "copy", "fault")
        .sortWithinPartitions("conv_id", *turn_order("digest", "copy"))
    )


def _schema(turns: DataFrame, columns: str) -> T.StructType:
    """The type of ``conv_id`` in ``turns``, and further columns."""
    return T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(columns)])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Rows, whose last value is text, in batches of bounded size."""
    columns, held, chars = to_arrow_schema(schema), [], 0
    for row in chain(rows, [None]):
        if held and (row is None or len(held) == BATCH_ROWS or chars >= BATCH_CHARS):
            values = zip(zip(*held, strict=True), columns, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(own, field.type) for own, field in values], schema=columns)
            held, chars = [], 0
        if row is not None:
            held.append(row)
            chars += len(row[-1])


def repair_one(turns: Iterator[tuple]) -> tuple:
    """Gaps, faults, illegal neighbours, cost and letters of one conversation, given as ``turn, role, fault`` in order."""
    faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
    paths, held = {NOTHING: Path(0, "")}, []
    illegal = numbers = 0
    first = last = role = None
    for turn, name, fault in turns:
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        initial = name[:1] or " "
        illegal += role is not None and role + initial not in ("su", "ua", "au")
        role = initial
        if fault:
            faults[fault] += 1
        if len(held) == PART_TURNS:
            paths, held = extend(paths, "".join(held), last=False), []
        held.append(initial + {None: SOUND, "truncated": TRUNCATED}.get(fault, LOST))
    best = extend(paths, "".join(held), last=True)[COMPLETE[0]]
    gaps = 0 if first is None else last - first + 1 - numbers
    return gaps, *faults.values(), illegal, best.cost, best.letters


def find_repairs(turns: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` for each conversation.

    ``turns`` has ``conv_id, turn, role, text``.  ``gaps`` counts turn numbers
    that are missing between the first and the last, ``illegal`` counts
    neighbours whose roles do not fit, and ``audit`` has a letter for each
    edit: D deletes a turn, I inserts an empty one, K keeps one, and R gives
    one another role.  A null role or text counts as one space, and turns
    without a number come first.  Rows without a ``conv_id`` are left out.
    A conversation goes through its task as a stream of small records, so it
    may be of any length.
    """
    turns = _filled(turns)
    schema = _schema(turns, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((key, *repair_one(row[1:] for row in rows)) for key, rows in groupby(_rows(batches), lambda row: row[0]))
        yield from _batches(found, schema)

    return faulty_turns(turns).select("conv_id", "turn", "role", "fault").mapInArrow(repair, schema)


def _filled(turns: DataFrame) -> DataFrame:
    blank = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    return turns.filter("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), *blank)


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the repaired conversations, each in order and in one partition.

    ``repairs`` comes from ``find_repairs`` of the same ``turns``.  The edits
    of a conversation come first in its sorted stream and its texts follow, so
    a task holds the edits and one batch of texts.
    """
    turns = _filled(turns)
    schema = _schema(turns, "place long, role string, text string")
    edits = repairs.selectExpr("conv_id", "0 AS step", "CAST(NULL AS BIGINT) AS turn", "'' AS role", "audit AS text")
    both = edits.union(turns.selectExpr("conv_id", "1 AS step", "turn", "role", "text"))
    both = both.withColumn("digest", F.unhex(F.sha2("text", 256)))
    stream = both.repartition("conv_id").sortWithinPartitions("conv_id", "step", *turn_order("digest"))

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, own in groupby(rows, lambda row: row[0]):
            place, state = 0, NOTHING
            for letter in next(own)[2]:
                role, text = ("", "") if letter == INSERT else next(own)[1:]
                if letter == DELETE:
                    continue
                if letter == KEEP:
                    state = KEPT[state, role[:1]]
                else:
                    state = NEXT[state]
                    role = ROLES[state]
                yield key, place, role, text
                place += 1

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(edited(_rows(batches)), schema)

    return stream.select("conv_id", "role", "text").mapInArrow(apply, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, digest``: SHA-256 of the ``role:text`` lines of each conversation, in hexadecimal.

    ``repaired`` comes from ``apply_repairs``, whose order it relies on.
    """
    schema = _schema(repaired, "digest string")

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, own in groupby(rows, lambda row: row[0]):
            digest = sha256()
            for _, place, role, text in own:
                digest.update(f"{'\n' if place else ''}{role}:{text}".encode())
            yield key, digest.hexdigest()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(digests(_rows(batches)), schema)

    return repaired.mapInArrow(hashed, schema)
