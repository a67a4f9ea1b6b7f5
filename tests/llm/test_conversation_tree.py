"""The conversation tree against a brute-force version, over made-up chat turns with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tallyframe.llm.conversation_tree import conversation_turns, opening_tree

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
SCHEMA = "conv_id long, turn int, role string, text string, turns string, node int"


def made_up_chats() -> list[tuple]:
    """Made-up chats of few distinct turns: shared openings, copies, one that continues another, nulls, a long one."""
    rng = random.Random(3)
    texts = ["", "hello there", "one two  three", "né\n", "x" * 5000, None]
    rows = []
    for conv_id in range(120):
        for turn in range(rng.choice([1, 2, 3, 6])):
            rows.append((conv_id, turn, rng.choice(["user", "assistant", None]) if turn == 3 else "user", rng.choice(texts[:3] if turn < 2 else texts)))
    for conv_id in range(200, 260):
        rows += [(conv_id, turn, "user", "copied words") for turn in range(4)]
    rows += [(300, turn, "user", "copied words") for turn in range(150)]
    rows += [(301, None, "user", "first"), (301, 2, "user", "b"), (301, 2, "user", "a"), (301, 2, "user", "a")]
    rows += [(None, 0, "user", "in no conversation")]
    rng.shuffle(rows)
    return [(*r, "clash", 1) for r in rows]


def brute_force(rows: list[tuple]) -> list[tuple]:
    chats: dict[int, list] = {}
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            chats.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv_id in sorted(chats):
        turns = tuple(t[2:] for t in sorted(chats[conv_id]))
        ends.setdefault(turns, []).append(conv_id)
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()
        children = sum(len(n) == len(node) + 1 for n in below)
        out.append((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children, len(leaves), saved, digest))
    return sorted(out, key=str)


@pytest.mark.parametrize("run_size", [1, 7, 60, 100_000])
def test_tree_equals_brute_force(spark, run_size):
    rows = made_up_chats()
    tree = opening_tree(conversation_turns(spark.createDataFrame(rows, SCHEMA).repartition(5)), run_size)
    assert tree.columns == COLUMNS
    assert sorted(map(tuple, tree.collect()), key=str) == brute_force(rows)


def test_no_conversations_and_none_with_turns(spark):
    assert opening_tree(conversation_turns(spark.createDataFrame([], SCHEMA))).count() == 0
    turnless = spark.createDataFrame([(5, b""), (3, b"")], "conv_id long, turns binary")
    digest = hashlib.sha256(b"3,5").hexdigest()
    assert [tuple(r) for r in opening_tree(turnless).collect()] == [(3, 0, None, 2, 0, 1, 0, digest)]
