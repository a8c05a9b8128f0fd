"""The conversation trie against one that is built turn by turn."""

import hashlib
import random

import pytest

from inkstone.llm.prefix_trie import prefix_trie


def by_hand(conversations):
    """Nodes of ``{conv_id: [(role, text), ...]}``."""
    nodes = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for path, members in nodes.items():
        under = [p for p in nodes if p[: len(path)] == path]
        leaves = [p for p in under if not any(q[:-1] == p for q in nodes if q)]
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        rows.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members),
            sum(1 for p in nodes if p and p[:-1] == path), len(leaves),
            sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in under if p),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("height", [2, 3, 32])
def test_matches_a_trie_built_turn_by_turn(spark, height):
    """Made-up turns from a small vocabulary, so that many conversations share their openings; one has no turns."""
    rng = random.Random(height)
    conversations = {i: [(rng.choice(["user", ""]), rng.choice(["é", "yes"])) for _ in range(rng.choice([1, 2, 3, 14]))] for i in range(60)}
    conversations |= {3000 + i: conversations[1] for i in range(30)} | {77: []}
    rows = [(c, n if n else None, role or None, text, "clash", 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string, depth int").repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, ids, height).collect()), key=repr) == by_hand(conversations)


def test_defined_odd_cases(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).collect() == []
    repeated = spark.createDataFrame([(1, 1, None, None), (1, 1, None, None), (None, 1, "user", "lost")], schema)
    assert [r["depth"] for r in prefix_trie(repeated).orderBy("depth").collect()] == [0, 1, 2]
