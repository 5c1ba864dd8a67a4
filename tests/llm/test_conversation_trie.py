"""The prefix tree of conversations against one built in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from shoplane.llm import conversation_trie
from shoplane.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n long, a long"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Rows of the tree, straight from its definition."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        leaves = [m for m in below if not any(len(x) == len(m) + 1 and x[:-1] == m for x in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(m) == len(node) + 1 for m in below)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(convs), len(node), parent, len(convs), children, len(leaves), saved, digest))
    return rows


def made_up_turns() -> list[tuple]:
    """Turns invented for the test: copies, branches, null and repeated turns, very long texts."""
    draw = random.Random(8)
    rows = []
    for conv_id in range(-20, 5000, 37):
        for turn in range(draw.randint(1, 7)):
            rows.append((conv_id, turn, draw.choice(["user", "user", None]), draw.choice(["hé", "hé", "", None]), 1, 2))
    rows += [(c, k, "user", "é" * 40_000, 0, 0) for c in (1, 9000) for k in range(2)]
    rows += [(2, None, "user", "before all", 0, 0), (2, 5, "user", "again", 0, 0), (2, 5, "user", "again", 0, 0)]
    rows += [(c, k, "user", f"turn {k}", 0, 0) for c in range(10_000, 10_009) for k in range(30)]
    return rows + [(None, 1, "user", "of no conversation", 0, 0)]


@pytest.mark.parametrize("container", [1, 4, 1000])
def test_tree_is_the_plain_one(spark, monkeypatch, container):
    monkeypatch.setattr(conversation_trie, "CONTAINER", container)
    monkeypatch.setattr(conversation_trie, "TASK_TURNS", 50)
    rows = made_up_turns()
    conversations: dict[int, list] = {7: [], 8: []}
    for conv_id, turn, role, text, *_ in sorted(rows[:-1], key=lambda r: (r[0], -1 if r[1] is None else r[1])):
        conversations.setdefault(conv_id, []).append((role or "", text or ""))
    ids = spark.createDataFrame([(7,), (8,), (7,), (2,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, plain_tree(conversations)))


def test_trees_without_turns(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nothing).count() == 0
    root = prefix_trie(nothing, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in root] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
