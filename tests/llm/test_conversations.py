"""Conversation repair against a plain shortest-path search over the same edits."""

import hashlib
import heapq
import random

import pytest

from heatcube.llm import conversations


def shortest(turns):
    """Cost, letters and repaired turns of ``role, text, fault`` rows, by Dijkstra's algorithm."""
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, letters, i, state, kept = heapq.heappop(heap)
        if i == len(turns) and state in (0, 3):
            return cost, letters, kept
        if (i, state) in done:
            continue
        done.add((i, state))
        after = 3 if state == 2 else 2
        name = {2: "user", 3: "assistant"}[after]
        heapq.heappush(heap, (cost + 2, letters + "I", i, after, (*kept, (name, ""))))
        if i == len(turns):
            continue
        role, text, fault = turns[i]
        heapq.heappush(heap, (cost + 3, letters + "D", i + 1, state, kept))
        if fault in (None, "truncated"):
            extra = int(fault == "truncated")
            heapq.heappush(heap, (cost + 2 + extra, letters + "R", i + 1, after, (*kept, (name, text))))
            if role[0] == name[0]:
                heapq.heappush(heap, (cost + extra, letters + "K", i + 1, after, (*kept, (role, text))))
            elif role[0] == "s" and state == 0:
                heapq.heappush(heap, (cost + extra, letters + "K", i + 1, 1, (*kept, (role, text))))


@pytest.mark.parametrize("sizes", [range(1, 9), [31, 32, 33, 64, 65, 200]])
def test_cheapest_edits_are_found(sizes):
    rng = random.Random(3)
    for n in [*sizes] * (100 if max(sizes) < 9 else 3):
        roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "x"]])
        turns = [(rng.choice(roles), "", rng.choice([None] * 4 + ["truncated", "blank"])) for _ in range(n)]
        found = conversations.repair_one((i, role, fault) for i, (role, _, fault) in enumerate(turns))
        assert found[-2:] == shortest(turns)[:2]


# Invented chat turns.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 5, "assistant", "and so on"),
    (3, None, None, None), (3, None, "user", " \n"),
    (4, 0, "assistant", "First! \n"), (4, 1, "user", "Second."), (4, 2, "user", "Third."),
    (5, 0, "user", "Long. " * 50_000),
    (None, 0, "user", "Nobody's."),
]
SCHEMA = "conv_id long, turn int, role string, text string"


def test_repairs_of_odd_conversations(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], f"{SCHEMA}, fault string").repartition(4)
    repairs = conversations.find_repairs(turns)
    found = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 4, "KDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 1, 4, "IKKR"),
        5: (0, 0, 0, 0, 0, 2, "KI"),
    }
    repaired = conversations.apply_repairs(turns, repairs)
    texts = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert texts[2] == ["user:One.", "assistant:and so on"] and 3 not in texts
    assert texts[4] == ["user:", "assistant:First! \n", "user:Second.", "assistant:Third."]
    digests = {r["conv_id"]: r["digest"] for r in conversations.conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(t).encode()).hexdigest() for i, t in texts.items()}


def test_no_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    repairs = conversations.find_repairs(turns)
    assert repairs.count() == 0 and conversations.apply_repairs(turns, repairs).count() == 0
