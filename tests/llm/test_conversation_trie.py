import random
from collections import defaultdict

import pytest

from tillpoint.llm import conversation_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    nodes = defaultdict(list)
    for c, said in conversations.items():
        for d in range(len(said) + 1):
            nodes[tuple(said[:d])].append(c)
    out = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = sum(not any(q[:-1] == p for q in below if q) for p in below)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        out[min(members), len(path)] = (min(nodes[path[:-1]]) if path else None, len(members), len(children), leaves, saved, ends)
    return out


@pytest.mark.parametrize("height", [None, 1, 2, 5])
def test_trie_equals_brute_force(spark, height):
    # Made-up turns: many common beginnings, nulls, repeated turn numbers, one long conversation, some without turns.
    rng = random.Random(2)
    conversations = {c: [(rng.choice(["user", ""]), rng.choice(["a", "éé", ""])) for _ in range(rng.randint(1, 6))] for c in range(60)}
    conversations |= {-3: [("user", "a")] * 23, 70: [("user", "a")] * 9, 80: [], 81: []}
    rows = [(c, i or None, role or None, text or None, "x") for c, said in conversations.items() for i, (role, text) in enumerate(said)]
    rows.append((None, 1, "user", "belongs nowhere", "x"))
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    everyone = spark.createDataFrame([(80,), (81,), (None,), (5,)], "conv_id long")
    trie = conversation_trie.build(turns, everyone, height)
    ends = defaultdict(list)
    for r in trie.ends.collect():
        ends[r["node"]].append(r["conv_id"])
    got = {(r["conv_id"], r["depth"]): (*r[3 + 1 :], sorted(ends[r["node"]])) for r in trie.nodes.select("node", "conv_id", "depth", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect()}
    assert got == brute_force(conversations)


def test_no_conversations(spark):
    assert conversation_trie.build(spark.createDataFrame([], TURNS)).nodes.count() == 0
