"""Conversation repair against a shortest-path search, on turns made up here."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from supportlake.llm import conversations
from supportlake.llm.jobs import stored

SCHEMA = "conv_id bigint, turn bigint, role string, text string, piece string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def expected(rows):
    """Faults, cost, audit and repaired turns by trying edits in order of cost, then of their initials."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, made = heapq.heappop(heap)
        if at == len(rows) and last in ("", "a"):
            return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit), list(made)
        if (at, last) in done:
            continue
        done.add((at, last))
        new = [x for x in ("user", "assistant") if x[0] in FOLLOWS[last]]
        for role in new:
            heapq.heappush(heap, (cost + 2, audit + "I", at, role[0], (*made, (role, ""))))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last, made))
        if faults[at] in ("", "truncated"):
            stay = cost + (faults[at] == "truncated")
            if role[0] in FOLLOWS[last]:
                heapq.heappush(heap, (stay, audit + "K", at + 1, role[0], (*made, (role, text))))
            for other in new:
                heapq.heappush(heap, (stay + 2, audit + "R", at + 1, other[0], (*made, (other, text))))


@pytest.fixture(scope="module")
def turns():
    """Null ids, turns, roles and texts, ties, repeated rows, an unknown role, a conversation of blanks and a long one."""
    dice = random.Random(5)
    rows = [(7, 1, "user", None, "x"), (7, 1, "user", " \n", "x"), (8, None, None, "No role.", "x"), (8, 3, "tool", "Result", "x"), (None, 0, "user", "No id?", "x"), (9, 5, "system", "Only this.", "x")]
    for conversation in range(20):
        for turn in range(300 if conversation == 3 else dice.randrange(1, 12)):
            rows += [(conversation + 10, turn if dice.random() < 0.9 else None, dice.choice(["system", "user", "assistant", "assistant", "user"]),
                      dice.choice(["Yes.", "No!", "Why", "", "é?\t", f"Number {turn}."]), "x")] * dice.choice([1, 1, 1, 2])
    return rows


@pytest.mark.parametrize("bits", [1, 12])
def test_repairs_match_a_shortest_path_search(spark, monkeypatch, turns, bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", bits)  # pieces of two turns need several passes
    df = spark.createDataFrame(turns, SCHEMA)
    found = stored(conversations.repairs(df, stored))
    got = {row[0]: tuple(row)[1:] for row in found.collect()}
    texts = {}
    for row in conversations.repaired_turns(df, found).orderBy("conv_id", "turn").collect():
        texts.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    digests = dict(map(tuple, conversations.repaired_digests(df, found).collect()))
    by_id = {}
    for conversation, *rest, _ in turns:
        by_id.setdefault(conversation, []).append(rest)
    assert got.keys() == by_id.keys() == digests.keys()
    for conversation, rows in by_id.items():
        want, made = expected(rows)
        assert got[conversation] == want
        assert texts.get(conversation, []) == made
        assert digests[conversation] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest()


def test_no_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found = conversations.repairs(empty, stored)
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert found.count() == conversations.repaired_turns(empty, found).count() == 0
