"""The prefix trie against a plain one, over conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from payscope.llm.prefix_trie import prefix_trie, turn_lists

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows):
    """The same nodes from a dictionary of openings."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn if turn is not None else -1, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[1:] for t in sorted(turns[conv], key=lambda t: t[0]))
        ends[path].append(str(conv))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        saved[path] += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            children[path[:-1]] += 1
            leaves[path[:-1]] += leaves[path]
            saved[path[:-1]] += saved[path]
    return {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(",".join(ends[p]).encode()).hexdigest()) for p, m in members.items()}


def made_up_turns(conversations: int, seed: int) -> list[tuple]:
    """Conversations that often share openings; a third of them are copies of one."""
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        texts = ["a", "b", "é" * 40] if conv % 3 == 0 else [rng.choice("abc") for _ in range(rng.randint(1, 6))]
        rows += [(conv * 7 % 101 - 5, i, "user" if i % 2 else "system", t) for i, t in enumerate(texts)]
    return rows


@pytest.mark.parametrize("shard", [1, 3, 4096])
def test_equals_plain_trie_for_any_shard_size(spark, shard):
    rows = made_up_turns(90, 5)
    rng = random.Random(1)
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    found = [tuple(r) for r in prefix_trie(turn_lists(turns), shard).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(rows)


def test_nulls_repeats_long_conversations_and_extra_columns(spark):
    rows = [(1, None, None, None), (1, 0, "user", "hi"), (2, None, "", ""), (2, 0, "user", "hi"), (2, 1, "user", "hi"),
            (None, 0, "user", "nobody"), (3, 0, "us", "erx"), (4, 0, "user", "x"), *[(5, i, "user", f"t{i}") for i in range(1500)]]
    turns = spark.createDataFrame([(*r, "extra", 1) for r in rows], TURNS + ", node string, size int")
    assert {tuple(r) for r in prefix_trie(turn_lists(turns)).collect()} == plain_trie(rows)


def test_conversations_without_turns_and_empty_table(spark):
    lists = turn_lists(spark.createDataFrame([(8, 0, "user", "hi")], TURNS))
    bare = spark.createDataFrame([(3, [])], lists.schema)
    root, turn = sorted(prefix_trie(lists.unionByName(bare)).collect(), key=lambda r: r["depth"])
    assert (root["conv_id"], root["n_convs"], root["n_leaves"]) == (3, 2, 1)
    assert root["ends_sha256"] == hashlib.sha256(b"3").hexdigest() and turn["parent_conv_id"] == 3
    assert prefix_trie(lists.limit(0)).collect() == []
