import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillpoint.llm import divergence

ROWS = "lang string, source string, text string, value int"


def brute_force(rows, min_docs, top):
    terms = [(lang or "", source or "", [w.lower() if w.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]) for lang, source, text, _ in rows]
    out = set()
    for lang in {r[0] for r in terms}:
        own = [r for r in terms if r[0] == lang]
        docs = Counter(w for r in own for w in set(r[2]))
        kept = sorted(w for w, n in docs.items() if n >= min_docs)
        counts = defaultdict(Counter)
        for _, source, words in own:
            counts[source].update(w for w in words if docs[w] >= min_docs)
        share = {s: {w: 1 + 10**9 * (c[w] + 5) // (c.total() + 5 * len(kept)) for w in kept} for s, c in [*counts.items(), (None, sum(counts.values(), Counter()))]}
        for s in counts:
            pairs = [(-sum(abs(share[s][w] - share[t][w]) for w in kept), t) for t in counts if t != s]
            best = [(share[None][w] - share[s][w], w) for w in kept if counts[s][w] and share[s][w] > share[None][w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("tile, terms", [(256, 4096), (2, 3)])
def test_audit_equals_brute_force(spark, monkeypatch, tile, terms):
    # Made-up texts: long words with common beginnings, accents, digits, nulls, blanks and a source without kept terms.
    monkeypatch.setattr(divergence, "TILE", tile)
    monkeypatch.setattr(divergence, "TERMS", terms)
    rng = np.random.default_rng(3)
    words = ["be", "Be", "internationally", "internationalised", "international", "Éa", "éa", "x1y", "co-op", "ñ", "abcdefgh", "abcdefghi", "a"]
    rows = [(str(rng.choice(["en", "fr"])), f"s{rng.integers(5)}", " ".join(rng.choice(words, rng.integers(0, 9))), 1) for _ in range(120)]
    rows += [(None, None, None, 1), (None, "s1", "be", 1), ("en", "lonely", "unheard", 1), ("en", "lonely", "", 1), ("de", "s1", " 12 ", 1), *rows[:9]]
    frame = spark.createDataFrame(rows, ROWS)
    got = [tuple(r) for r in divergence.audit(frame.repartition(4), min_docs=6, top_terms=4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, 6, 4)
    assert divergence.audit(frame.limit(0)).count() == 0


@given(st.lists(st.binary(min_size=1, max_size=40).map(lambda b: bytes(97 + x % 2 for x in b)), max_size=30))
def test_pointers_are_sorted_by_term(words):
    data = np.frombuffer(b"".join(words), np.uint8)
    end = np.cumsum([0, *map(len, words)])
    order, new = divergence.sorted_terms(data, end[:-1], end[1:])
    assert order.tolist() == sorted(range(len(words)), key=lambda i: (words[i], i))
    found = [words[i] for i in order]
    assert new.tolist() == [i == 0 or found[i - 1] != w for i, w in enumerate(found)]
