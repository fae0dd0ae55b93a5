import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillpoint.llm import language_model


def test_base_score_and_counts_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["a", "B", "b", "cé", "d,", "e"]
    texts = [None, "", " \n", "only here", *(" ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(80))]
    rows = [(i, t, None if i == 7 else i % 4 != 0, -1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, learns boolean, score int").repartition(5)
    tokens = [[*(w.lower() for w in (t or "").split()), None] for t in texts]
    seen = Counter(w for (_, _, learns, _), row in zip(rows, tokens, strict=True) if learns for w in row)
    got = language_model.score(frame, F.col("learns"), block_bytes=300).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(texts)))
    for r in got:
        row = tokens[r["doc_id"]]
        assert (r["text"], r["n_tokens"], r["train_tokens"]) == (texts[r["doc_id"]], len(row), seen.total())
        assert r["n_known"] == sum(seen[w] > 0 for w in row)
        base = sum(math.log10((seen[w] + 0.1) / (seen.total() + 0.1 * (len(seen) + 1))) for w in row)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert -math.inf < r["score"] < 0
    assert language_model.score(frame.limit(0), F.col("learns")).count() == 0
    nothing = language_model.score(frame.where("doc_id < 3"), F.lit(False)).collect()
    assert [(r["n_known"], r["train_tokens"]) for r in nothing] == [(0, 0)] * 3


def test_word_order_of_unseen_texts_is_learned(spark):
    # Made-up language in which every word has only three followers.
    rng = random.Random(1)

    def text():
        word, out = rng.randrange(60), []
        for _ in range(80):
            out.append(f"w{word}")
            word = (word * 7 + rng.randrange(3)) % 60
        return " ".join(out)

    frame = spark.createDataFrame([(i, text(), i % 5 > 0) for i in range(400)], "doc_id long, text string, learns boolean")
    unseen = language_model.score(frame, F.col("learns")).where("not learns").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert unseen[0] / unseen[2] > math.log10(1 / 3) - 0.1
    assert unseen[0] > unseen[1] + unseen[2]


def test_probabilities_of_all_words_sum_to_one():
    # Eight words and an unknown one after a context seen 10 times.
    pair = np.array([6, 4, 0, 0, 0, 0, 0, 0, 0])
    word = np.array([9, 5, 3, 2, 2, 1, 1, 1, 0])
    for before in (10, 0):
        totals = np.stack([word, np.full(9, before), pair * (before > 0)])
        context, by_pair, alone = language_model._estimates(totals, 24)
        weights = language_model.learned_weights(np.array([[4, 8, 3, 50], [4, language_model.NEVER, 3, 9]]))
        mixed = weights[context] * np.stack([by_pair, alone, np.full(9, 1 / 9)], axis=1)
        assert mixed.sum() == pytest.approx(1)
    assert weights[4, 0] > weights[4, 2] > 0
