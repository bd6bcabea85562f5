"""The trie of conversations against one built in memory, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from shopledger.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, size string"


def expected(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    digest = lambda node, convs: hashlib.sha256(
        ",".join(str(c) for c in convs if len(talks[c]) == len(node)).encode()).hexdigest()
    return sorted(((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node],
                    saved[node], digest(node, convs)) for node, convs in members.items()), key=str)


@pytest.mark.parametrize("height", [3, 8])
def test_trie_matches_one_built_in_memory(spark, height):
    rng = random.Random(height)
    long = [("user", f"turn {i}") for i in range(70)]
    talks = {c: [(rng.choice(["user", "bot"]), rng.choice(["hi", "", "é🎉 ok"])) for _ in range(rng.randrange(7))] for c in range(-20, 200)}
    talks |= {c: long[:rng.randrange(40, 71)] for c in range(5000, 5010)} | {9000: []}
    talks |= {c: [("user", "the same")] for c in range(10000, 20000, 7)}
    rows = [(c, i, role or None, text or None, "x", "y") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie(spark.createDataFrame([*rows, (None, 1, "user", "lost", "x", "y")], TURNS), ids, height)
    assert sorted(map(tuple, found.collect()), key=str) == expected(talks)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 0, "user", "second"), (2, 5, "user", "first"), (2, 7, "user", "second"), (3, 0, None, None), (3, 0, None, None)]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    talks = {1: [("user", "first"), ("user", "second")], 2: [("user", "first"), ("user", "second")], 3: [("", "")] * 2}
    assert sorted(map(tuple, found.collect()), key=str) == expected(talks)


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []
