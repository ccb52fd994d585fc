"""The prefix tree against a dictionary of all beginnings, on chats made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from sparkwell.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, key string, n_convs int"


def plain_nodes(chats):
    nodes = {}
    for conv, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)

    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        ends = ",".join(str(c) for c in members if len(chats[c]) == len(path))
        rows.append((
            members[0], len(path), nodes[path[:-1]][0] if path else None, len(members),
            sum(len(p) == len(path) + 1 for p in below),
            sum(not any(q[:-1] == p for q in nodes if q) for p in below),
            sum((len(nodes[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_chats(count, seed):
    """Random chats that often begin alike, and one chat that a third of the ids repeat."""
    draw = random.Random(seed)
    chats = {}
    for conv in range(count):
        turns = [(draw.choice(["user", "bot"]), "é" * draw.randrange(4)) for _ in range(draw.randrange(6))]
        chats[conv * 7 - 50] = [("user", "hi"), ("bot", "hello")] if conv % 3 == 0 else turns
    chats[10_000] = [("user", str(i % 3)) for i in range(300)]
    chats[10_001] = chats[10_000][:250] + [("user", "end")]
    return chats


@pytest.mark.parametrize("batch", [3, 10_000])
def test_nodes_equal_all_beginnings(spark, batch):
    chats = made_up_chats(150, batch)
    rows = [(conv, i, role, text, "clash", 1) for conv, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        found = prefix_tree.prefix_nodes(turns, ids)
        assert found.columns == prefix_tree.NODE_COLUMNS
        assert sorted(map(tuple, found.collect()), key=str) == plain_nodes(chats)
    finally:
        spark.conf.set(setting, before)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None, "", 1), (1, 0, "", "", "", 1), (1, 0, "", "", "", 1), (None, 0, "user", "x", "", 1)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = prefix_tree.prefix_nodes(turns).collect()
    assert sorted(map(tuple, found), key=str) == plain_nodes({1: [("", "")] * 3})
    assert prefix_tree.prefix_nodes(turns.limit(0)).collect() == []


def test_children_are_found_by_their_turn_number():
    chats = [[0, 3], [0, 5], [1], [1, 0], [1, 3, 3, 5], [7]]
    lengths = np.array([len(c) for c in chats])
    base, check = prefix_tree.pack(np.array(sum(chats, [])), np.cumsum(lengths) - lengths, lengths)
    seen = {}
    for chat in chats:
        slot = 0
        for depth, turn in enumerate(chat):
            assert check[base[slot] + turn] == slot
            slot = base[slot] + turn
            assert seen.setdefault(slot, chat[:depth + 1]) == chat[:depth + 1]
    assert len(seen) == np.count_nonzero(check >= 0) - 1
