import numpy as np
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tillpoint.llm import simhash
from tillpoint.llm.components import components


def reach(nodes, linked):
    """Smallest node reachable from each node, by plain search."""
    first = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in first:
                first[node] = start
                todo += [n for n in nodes if n not in first and linked(node, n)]
    return first


def brute(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    rows = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in rows]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(spark, data_dir):
    real = [r[0] for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    # Made-up odd rows: null, blank, short, repeated and very long texts.
    texts = [None, "", " \n", "Ä one", "Ä ONE", "a b c", "a b c", "word " * 50000, *real, *(t + " more" for t in real[:60])]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(rows).collect()}
    want = {i: brute(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] & (1 << 64) - 1 for i, r in got.items()} == want
    groups = reach(list(want), lambda a, b: (want[a] ^ want[b]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in got.items()} == groups
    assert simhash.near_duplicates(rows.limit(0)).count() == 0


def test_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    rows = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (160, 100), (100, 101)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(rows).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(200, 260))}}


@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=40))
def test_forest_connects_the_same_groups(pairs):
    i, j = np.array(pairs, int).reshape(-1, 2).T
    node, first = simhash.forest(i, j, 16)
    kept = {frozenset(p) for p in zip(node.tolist(), first.tolist(), strict=True)}
    asked = {frozenset(p) for p in pairs}
    assert reach(range(16), lambda a, b: {a, b} in kept) == reach(range(16), lambda a, b: {a, b} in asked)
    assert len(kept) < 16
