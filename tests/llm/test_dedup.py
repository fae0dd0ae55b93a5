import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillpoint.llm import passages, suffix_dedup, word_dedup


def corpus(seed, size=60):
    """Made-up texts that share passages, with copies, periodic texts, nulls and blanks."""
    rng = random.Random(seed)
    vocabulary = ["a", "be", "cé", "dog", "e,", "word", "ñandú", "x"]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    shared = [prose(rng.randint(3, 40)) for _ in range(6)]
    texts = [None, "", " \n ", "a " * 300, "a b " * 90]
    for _ in range(size):
        parts = [prose(rng.randint(0, 25))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(shared), prose(rng.randint(0, 12))]
        texts.append(" ".join(w for p in parts for w in p))
    texts += rng.choices(texts, k=12)
    rng.shuffle(texts)
    return texts


def repeated_words(texts, window):
    rows = [(t or "").split() for t in texts]
    seen = Counter(tuple(r[i : i + window]) for r in rows for i in range(len(r) - window + 1))
    out = []
    for r in rows:
        gone = {j for i in range(len(r) - window + 1) if seen[tuple(r[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(r), len(gone), " ".join(w for j, w in enumerate(r) if j not in gone)))
    return out


@pytest.mark.parametrize("many", [16, 1])
def test_repeated_words_equal_brute_force(spark, many):
    texts = corpus(many)
    rows = spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(texts)], "doc_id long, text string, block string, n_words int").repartition(5)
    got = word_dedup.remove_repeats(rows, window=9, anchor=4, block_bytes=900, most=many).collect()
    want = repeated_words(texts, 9)
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    for r in got:
        assert (r["n_words"], r["n_removed"], r["text"] or "") == want[r["doc_id"]]
        assert (r["text"] is None) == (texts[r["doc_id"]] is None)
        assert r["block"] == "x"
    assert word_dedup.remove_repeats(rows.limit(0)).count() == 0


def repeated_bytes(texts, window):
    rows = [(t or "").encode() for t in texts]
    first = {}
    for d, r in enumerate(rows):
        for i in range(len(r) - window + 1):
            first.setdefault(r[i : i + window], d)
    out = []
    for d, r in enumerate(rows):
        gone = {j for i in range(len(r) - window + 1) if first[r[i : i + window]] < d for j in range(i, i + window)}
        spans = sum(j - 1 not in gone for j in gone)
        out.append((len(r), len(gone), spans, bytes(b for j, b in enumerate(r) if j not in gone)))
    return out


@pytest.mark.parametrize("many", [16, 1])
def test_repeated_bytes_equal_brute_force(spark, many):
    texts = corpus(many + 5)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(5)
    got = suffix_dedup.remove_repeats(rows, window=20, anchor=8, block_bytes=900, most=many).collect()
    want = repeated_bytes(texts, 20)
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    for r in got:
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]]
        assert r["text"] == (None if texts[r["doc_id"]] is None else bytes(r["kept"]).decode(errors="ignore"))
    assert suffix_dedup.remove_repeats(rows.limit(0)).count() == 0


def test_rows_without_a_key_come_last(spark):
    text = "some made-up passage that is repeated"
    rows = spark.createDataFrame([(None, text), (None, text), (7, text), (7, text)], "doc_id long, text string")
    got = suffix_dedup.remove_repeats(rows, window=20, anchor=8).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in got) == [("7", 0), ("7", 0), ("None", len(text)), ("None", len(text))]


@given(st.lists(st.lists(st.binary(min_size=3, max_size=3)), max_size=6))
def test_merge_keeps_order_and_common_prefixes(runs):
    runs = [sorted(r) for r in runs]

    def common(a, b):
        return next((i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x != y), len(a))

    coded = [[(0 if i == 0 else common(r[i - 1], s), s) for i, s in enumerate(r)] for r in runs]
    merged = list(suffix_dedup.merge([iter(c) for c in coded]))
    strings = [runs[run][at] for run, at, _ in merged]
    assert strings == sorted(s for r in runs for s in r)
    assert [c for _, _, c in merged[1:]] == [common(a, b) for a, b in zip(strings, strings[1:])]


def test_pieces_that_differ_in_the_lower_half_of_their_hash_are_not_repeats():
    def entries(*contents):
        n = len(contents)
        pieces = SimpleNamespace(anchor=np.full(n, 99, np.uint64), content=np.array(contents, np.uint64), sides=np.zeros((n, 2), np.uint8))
        return passages.piece_entries(SimpleNamespace(pieces=pieces), np.arange(n) + contents[0] % 10, 1)[0]

    a, b = 7 << 32 | 1, 7 << 32 | 2
    assert entries(a, b, a).answers(None)[1].tolist() == [True, False, True]
    blocks = {1: entries(a), 2: entries(b), 3: entries(a, b + 1)}
    replies = passages._answer(pa.Table.from_batches([passages.sent(k, e) for k, e in blocks.items()])).to_pylist()
    several = {k: e.answers([r for r in replies if r["block"] == k])[1].tolist() for k, e in blocks.items()}
    assert several == {1: [True], 2: [False], 3: [True, False]}


def test_neighbouring_windows_are_sent_together():
    """Made-up texts: two blocks whose long passages differ in one place each, so that all their windows are looked up."""
    rng = random.Random(3)
    passage = ["".join(rng.choices("abcdefghij klmnop", k=400)) for _ in range(40)]
    blocks = []
    for sign in "#%":
        rows = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": [f"{p[:200]}{sign}{p[200:]}" for p in passage]})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema) as writer:
            writer.write_batch(rows)
        blocks.append(suffix_dedup.ByteBlock(sink.getvalue().to_pybytes(), "doc_id", "text", 50, 20))
    buckets = 50
    sent = [r for i, b in enumerate(blocks) for r in passages.sent(i, b.entries(buckets, 16)[0]).to_pylist()]
    replies = []
    for bucket in {r["bucket"] for r in sent}:
        replies += passages._answer(pa.Table.from_pylist([r for r in sent if r["bucket"] == bucket])).to_pylist()
    run = blocks[0].doubtful([r for r in replies if r["block"] == 0], buckets, 16)[1]
    assert len(run.start) > 100
    assert run.sent(0).nbytes < 20 * len(run.start)
