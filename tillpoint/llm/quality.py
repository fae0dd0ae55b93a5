"""A text quality classifier that learns from heuristic labellers instead of labels.

Each labeller looks at one trait of a text and votes good, bad or nothing.
Expectation-maximisation over the counts of all vote patterns estimates how
often each labeller is right, and so the probability that a text with given
votes is good. These probabilities train a linear scorer over hashed features
of the text's shape, which also tells texts apart on which few labellers vote.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import map_slices

BAD, GOOD, NONE = 0, 1, 2
TRAINING_TEXTS = 8_000
FEATURES = 1 << 10
KEEP_FROM = 0.5
#: Texts with fewer words have weaker features, so the share of good texts decides more.
FULL_WORDS = 15

#: Byte classes: 0 white space, 1 line end, 2 lower case, 3 capital, 4 digit, 5 sentence end, 6 comma and quotes, 7 bar, 8 to 14 other signs, 15 other characters.
_CLASSES = np.array(
    [
        1 if b == 10 else 0 if b <= 32 or b == 127 else 2 if 97 <= b <= 122 else 3 if 65 <= b <= 90 else 4 if 48 <= b <= 57
        else 5 if b in b".?" else 6 if b in b",;:'\"-()" else 7 if b == 124 else 15 if b > 127 else 8 + b % 7
        for b in range(256)
    ],
    np.uint8,
).tobytes()


@dataclass
class Shape:
    """What labellers and features look at: byte classes, their counts, and words."""

    classes: np.ndarray
    counts: np.ndarray
    words: int
    repeats: int
    distinct: int


def shape(text: str | None) -> Shape:
    raw = (text or "").encode()
    words = raw.split()
    classes = np.frombuffer(raw.translate(_CLASSES), np.uint8)
    counts = np.bincount(classes, minlength=16)
    return Shape(classes, counts, len(words), sum(map(eq, words, words[1:])), len(set(words)))


def capitals(s: Shape) -> int:
    """Shouting: running text has few capitals among its letters."""
    letters = s.counts[2] + s.counts[3] + s.counts[15]
    return BAD if letters >= 20 and s.counts[3] > 0.35 * letters else NONE


def signs(s: Shape) -> int:
    """Clutter: signs other than ordinary punctuation."""
    return BAD if s.words >= 8 and s.counts[7:15].sum() > 0.06 * len(s.classes) else NONE


def repeats(s: Shape) -> int:
    """Stuttering: words that repeat the one before."""
    return BAD if s.words >= 8 and s.repeats > 0.2 * s.words else NONE


def variety(s: Shape) -> int:
    """Few different words for the text's length."""
    return BAD if s.words >= 30 and s.distinct < 0.4 * s.words**0.7 else NONE


def tables(s: Shape) -> int:
    """Rows of cells instead of text."""
    return BAD if s.words >= 8 and s.counts[7] > 0.12 * s.words else NONE


def sentences(s: Shape) -> int:
    """Running text ends a sentence every few words."""
    return (GOOD if 0.03 * s.words <= s.counts[5] <= 0.4 * s.words else NONE) if s.words >= 5 else NONE


def prose(s: Shape) -> int:
    """Running text is nearly all small letters and spaces."""
    plain = s.counts[0] + s.counts[2] + s.counts[15]
    return (GOOD if plain >= 0.9 * len(s.classes) else BAD if plain < 0.6 * len(s.classes) else NONE) if s.words >= 5 else NONE


LABELLERS = (capitals, signs, repeats, variety, tables, sentences, prose)


def votes(text: str | None) -> int:
    """All labellers' votes as one number, a base-3 digit each."""
    seen = shape(text)
    return sum(labeller(seen) * 3**i for i, labeller in enumerate(LABELLERS))


def features(text: str | None) -> np.ndarray:
    """Hashed counts of byte-class triples and of binned word traits; shorter for short texts, which show less."""
    s = shape(text)
    out = np.zeros(FEATURES, np.float32)
    if len(s.classes) >= 3:
        c = s.classes.astype(np.uint16)
        triples = np.bincount(c[:-2] << 8 | c[1:-1] << 4 | c[2:], minlength=4096)
        at = np.flatnonzero(triples)
        np.add.at(out, at * 2654435761 % (1 << 32) >> 22, np.sqrt(triples[at] / len(c)).astype(np.float32))
    if s.words:
        for trait, share in enumerate((s.repeats / s.words, s.distinct / s.words**0.7 / 2)):
            out[(7919 * (trait + 1) + 101 * min(int(10 * share), 10)) % FEATURES] += 1
    return out * (min(1.0, s.words / FULL_WORDS) / max(float(np.linalg.norm(out)), 1e-9))


@dataclass
class QualityModel:
    """What was learned: how often each labeller is right, each vote pattern's probability, and the scorer."""

    accuracy: dict[str, float]
    posterior: dict[int, float]
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> list[float]:
        x = np.stack([features(t) for t in texts]) @ self.weights + self.bias
        blank = np.array([not (t and t.strip()) for t in texts])
        return np.where(blank, 0.0, 1 / (1 + np.exp(-np.clip(x, -30, 30)))).tolist()


def estimate(patterns: Counter, rounds: int = 50) -> tuple[dict[str, float], dict[int, float]]:
    """Labeller accuracies and P(good) per vote pattern, by expectation-maximisation.

    It starts from a plain rule, that any bad vote makes a text bad, whose share
    of good texts stays as the prior. How often each labeller votes good or bad
    on texts of either kind is then estimated in turns with the texts' kinds. A
    labeller that doesn't vote tells nothing.
    """
    keys = np.array(sorted(patterns), np.int64)
    n = np.array([patterns[k] for k in keys.tolist()], np.float64)
    is_vote = np.stack([keys[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 == v for v in (BAD, GOOD, NONE)], axis=2).astype(np.float64)
    good = np.where(is_vote[:, :, BAD].any(axis=1), 0.05, 0.95)
    prior = n @ good / n.sum()
    for _ in range(rounds):
        weight = np.stack([n * (1 - good), n * good])
        chance = np.einsum("cp,plv->clv", weight, is_vote) + 0.5
        chance /= chance.sum(axis=2, keepdims=True)
        log = np.einsum("plv,clv->pc", is_vote[:, :, :NONE], np.log(chance)[:, :, :NONE]) + np.log([1 - prior, prior])
        good = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    right = np.einsum("p,plv->lv", n * good, is_vote)[:, GOOD] + np.einsum("p,plv->lv", n * (1 - good), is_vote)[:, BAD]
    cast_votes = np.einsum("p,plv->lv", n, is_vote)[:, :2].sum(axis=1)
    accuracy = {f.__name__: float(r / c) if c else 0.5 for f, r, c in zip(LABELLERS, right, cast_votes, strict=True)}
    return accuracy, dict(zip(keys.tolist(), good.tolist(), strict=True))


def _fit(x: np.ndarray, y: np.ndarray, good: float, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels; classes weigh the same while fitting, the table's share of good texts sets the bias."""
    weights, bias, speed = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1] + 1)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    importance = y / share + (1 - y) / (1 - share)
    importance /= importance.sum()
    for _ in range(rounds):
        error = importance * (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - y)
        speed = 0.9 * speed + np.append(error @ x + 1e-5 * weights, error.sum())
        weights, bias = weights - 4 * speed[:-1], bias - 4 * speed[-1]
    good = np.clip(good, 1e-3, 1 - 1e-3)
    return weights, float(bias + np.log(good / (1 - good)))


def training_sample(rows: DataFrame, size: int) -> DataFrame:
    """The ``size`` distinct texts with the smallest hashes; only hashes are compared, so texts that aren't chosen don't move."""
    hashed = rows.select(F.xxhash64("text").alias("hash"), "text")
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(size)
    return hashed.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min("text").alias("text")).select("text")


def learn(docs: DataFrame, text: str = "text", training_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Fit the model to a table of texts; no labels are needed.

    Null and blank texts teach nothing and are left out. The votes of all other
    rows are counted, copies included, and give the share of good texts. The
    scorer is trained on the ``training_texts`` distinct texts with the smallest
    hashes, or on all if there are fewer; each is taken once, so that a text
    with many copies can't crowd out the others.
    """
    rows = docs.select(F.col(f"`{text}`").alias("text")).where(F.col("text").rlike(r"\S"))
    counts = map_slices(rows, "text", "votes int", lambda: lambda texts: [[votes(t) for t in texts]]).groupBy("votes").count()
    patterns = Counter({r["votes"]: r["count"] for r in counts.collect()})
    if not patterns:
        return QualityModel({}, {}, np.zeros(FEATURES), 0.0)
    accuracy, posterior = estimate(patterns)
    good = sum(n * posterior[k] for k, n in patterns.items()) / patterns.total()
    made = map_slices(
        training_sample(rows, training_texts), "text", "votes int, features binary",
        lambda: lambda texts: [[votes(t) for t in texts], [features(t).tobytes() for t in texts]],
    ).select("votes", "features").collect()
    x = np.stack([np.frombuffer(r["features"], np.float32) for r in made])
    y = np.array([posterior[r["votes"]] for r in made])
    return QualityModel(accuracy, posterior, *_fit(x, y, good))


def classify(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``quality`` (0 to 1) and ``keep`` (at least ``KEEP_FROM``) to every row.

    Null and blank texts have quality 0. Rows are independent: repeated rows,
    null keys and empty tables stay as they are, and input columns with the
    added names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str | None]) -> list[list]:
        scores = shared.value.score(texts)
        return [scores, [s >= KEEP_FROM for s in scores]]

    return map_slices(docs, text, "quality double, keep boolean", lambda: score)
