"""Score texts by a language model of word pairs that is learned from the same table.

The probability of a word mixes three estimates: how often it follows the word
before it, how often it occurs at all, and an equal share for every word (deleted
interpolation). The mixture depends on how often the preceding word was seen. Its
weights are learned by expectation-maximisation on a tenth of the learning texts,
whose own counts are deleted from the estimates for that purpose.

Documents are packed into blocks. Each block sends its distinct words and pairs
with their counts to buckets, which add them up and answer with the totals. A
block sends a bucket one row, and never more rows than it has distinct words and
pairs, so the exchange grows in line with the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tillpoint.llm import passages
from tillpoint.llm.batches import written

BLOCK_BYTES = 4 << 20
#: Closes every text and precedes its first word; no word holds a space.
END = xxhash.xxh3_64_intdigest(b" ")
#: Context frequencies are grouped by their number of binary digits.
CONTEXTS = 64
#: Ratios of estimates are told apart in steps of an eighth of a power of two while weights are learned.
STEPS = 8
NEVER = -(1 << 20)
_PART = "__part__"
#: Bits that tell a pair from the others in its bucket. Buckets hold the pairs of a fixed amount of text, so
#: at any size one pair in a million or fewer shares its counts with another. Words have 64 bits.
_PAIR_BITS = np.uint64(40)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: most counts are small, and the keys of a bucket begin alike."""
    return zstandard.compress(passages.planes(values.ravel()), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return passages.unplaned(zstandard.decompress(data), kind)


class Block:
    """The words of a block's texts, and the distinct keys of its words and pairs.

    ``words`` and ``pairs`` hold the keys, ascending by bucket, and the place of
    each word's or pair's key among them. ``part`` is 0 for texts that nothing
    is learned from, 2 for those that the weights are learned from.
    """

    def __init__(self, data: bytes, text: str, buckets: int):
        self.rows = passages.block_rows(data)
        words = [(t or "").encode().lower().split() for t in self.rows.column(text).to_pylist()]
        self.lengths = np.array([len(w) + 1 for w in words], np.int64)
        self.ends = np.cumsum(self.lengths)
        symbols = np.full(self.lengths.sum(), END, np.uint64)
        is_word = np.ones(len(symbols), bool)
        is_word[self.ends - 1] = False
        symbols[is_word] = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, is_word.sum())
        del words
        before = np.roll(symbols, 1)  # what precedes a text's first word is the end of another
        pairs = passages.mixed(passages.mixed(before) + symbols)
        pairs = (pairs >> _PAIR_BITS) % np.uint64(buckets) << _PAIR_BITS | pairs & ((np.uint64(1) << _PAIR_BITS) - np.uint64(1))
        self.words = np.unique(symbols, return_inverse=True)
        self.pairs = np.unique(pairs, return_inverse=True)
        self.part = np.repeat(np.asarray(self.rows.column(_PART)), self.lengths)
        self.buckets = buckets

    def sent(self, number: int) -> pa.RecordBatch:
        """A row per bucket: its keys, how often each occurs in texts to learn from, and in those for the weights."""
        out = []
        for kind, (keys, of) in enumerate((self.words, self.pairs)):
            counts = np.stack([np.bincount(of[self.part >= least], minlength=len(keys)) for least in (1, 2)])
            high = np.uint64(32)
            bucket = (keys >> _PAIR_BITS if kind else (keys >> high) * np.uint64(self.buckets) >> high).astype(np.int64)
            opening = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
            for a, b in zip(opening, [*opening[1:], len(keys)], strict=True):
                out.append((2 * int(bucket[a]) + kind, number, packed(keys[a:b]), packed(counts[:, a:b])))
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=["bucket", "block", "keys", "counts"])

    def totals(self, replies: list[dict]) -> np.ndarray:
        """Both counts over all blocks, of every word (row 0), the word before it (1) and their pair (2)."""
        replies = sorted(replies, key=lambda r: r["bucket"])
        known = [np.concatenate([unpacked(r["counts"], np.int64).reshape(2, -1) for r in replies if r["bucket"] % 2 == kind], axis=1) for kind in (0, 1)]
        word, pair = known[0][:, self.words[1]], known[1][:, self.pairs[1]]
        before = np.roll(word, 1, axis=1)
        before[:, 0] = word[:, -1]
        return np.stack([word, before, pair])


#: Buckets of words have even numbers, those of pairs odd ones.
SENT = "bucket long, block long, keys binary, counts binary"
REPLIES = "block long, bucket long, counts binary, n_words long, n_tokens long, n_held long"


def _answer(table: pa.Table) -> pa.Table:
    """Add up one bucket's counts over all blocks. The first reply also carries the bucket's totals over words."""
    keys = [unpacked(k, np.uint64) for k in table["keys"].to_pylist()]
    counts = np.concatenate([unpacked(c, np.int64).reshape(2, -1) for c in table["counts"].to_pylist()], axis=1)
    distinct, of = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.stack([np.bincount(of, c, len(distinct)).astype(np.int64) for c in counts])
    words = total * (table["bucket"][0].as_py() % 2 == 0)
    edges = np.cumsum([0, *map(len, keys)]).tolist()
    rest = [0] * (len(keys) - 1)
    return pa.table({
        "block": table["block"],
        "bucket": table["bucket"],
        "counts": pa.array([packed(total[:, of[a:b]]) for a, b in zip(edges, edges[1:], strict=False)], pa.binary()),
        "n_words": pa.array([int((words[0] > 0).sum()), *rest], pa.int64()),
        "n_tokens": pa.array([int(words[0].sum()), *rest], pa.int64()),
        "n_held": pa.array([int(words[1].sum()), *rest], pa.int64()),
    })


def _estimates(totals: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of the context's frequency; estimates by the word before and by the word alone.

    A word that was never seen before another says nothing: then the word alone decides.
    """
    word, before, pair = totals
    alone = word / max(tokens, 1)
    context = np.frexp(before.astype(np.float64))[1]
    return context, np.where(before > 0, pair / np.maximum(before, 1), alone), alone


def _ratio(estimate: np.ndarray, words: int) -> np.ndarray:
    """An estimate against an equal share, as a whole number of steps."""
    with np.errstate(divide="ignore"):
        return np.where(estimate > 0, np.rint(STEPS * np.log2(estimate * (words + 1))), NEVER).astype(np.int64)


def learned_weights(cells: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights for each class of context frequency, by expectation-maximisation.

    ``cells`` has rows (class, ratio by pair, ratio by word, held-out tokens). A
    class starts with one token divided equally, so no weight is ever zero.
    """
    context, pair, word, n = cells.reshape(-1, 4).T
    likely = np.stack([np.where(r == NEVER, 0.0, np.exp2(r / STEPS)) for r in (pair, word, np.zeros_like(word))], axis=1)
    weights = np.full((CONTEXTS, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[context] * likely
        share *= (n / share.sum(axis=1))[:, None]
        total = np.stack([np.bincount(context, s, CONTEXTS) for s in share.T], axis=1) + 1 / 3
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def score(docs: DataFrame, learns: Column, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log probability (base 10) of every text under a model of the texts for which ``learns`` holds.

    A token is what stands between ASCII white space, with A-Z in lower case;
    each text is closed by an end token. Adds ``n_tokens``, ``n_known`` (tokens
    that occur in the learning texts), ``train_tokens``, ``base_score`` (of a
    model of single words with a tenth added to every count) and ``score``.

    Null texts count as empty ones and have their end only; a null ``learns``
    is false. Repeated rows count each time, and all copies of a text are held
    out together while weights are learned. Where nothing can be learned,
    every word is as likely as any other. An empty table stays empty; input
    columns with the added names are replaced.
    """
    added = [StructField(n, LongType()) for n in ("n_tokens", "n_known", "train_tokens")]
    added += [StructField(n, DoubleType()) for n in ("base_score", "score")]
    own = [f for f in docs.schema.fields if f.name not in {a.name for a in added}]
    schema = StructType([*own, *added])
    held = F.pmod(F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))), F.lit(10)) == 0
    part = F.when(learns, F.when(held, 2).otherwise(1)).otherwise(0)
    buckets = passages.bucket_count(passages.text_bytes(docs, text))
    blocks = passages.stored_blocks(docs.select(*(F.col(f"`{f.name}`") for f in own), part.alias(_PART)), text, block_bytes, 2 * buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in passages.each(batches):
            yield Block(row["rows"], text, buckets).sent(row["block"])

    replies = written(blocks.mapInArrow(count, SENT).groupBy("bucket").applyInArrow(_answer, REPLIES), "counts")
    words, tokens, held_tokens = (n or 0 for n in replies.agg(F.sum("n_words"), F.sum("n_tokens"), F.sum("n_held")).first())
    known = blocks.join(replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "counts")).alias("replies")), "block")

    def compared(row: dict) -> pa.RecordBatch:
        block = Block(row["rows"], text, buckets)
        totals = block.totals(row["replies"])[:, :, block.part == 2]
        context, pair, word = _estimates(totals[:, 0] - totals[:, 1], tokens - held_tokens)
        cells, n = np.unique(np.stack([context, _ratio(pair, words), _ratio(word, words)]), axis=1, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (*cells, n)], names=["context", "pair", "word", "n"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(compared, passages.each(batches))  # a block is gone before the next one is read

    cells = known.mapInArrow(compare, "context long, pair long, word long, n long").groupBy("context", "pair", "word").agg(F.sum("n"))
    weights = learned_weights(np.array([tuple(r) for r in cells.collect()], np.int64))

    def rated(row: dict) -> pa.RecordBatch:
        block = Block(row["rows"], text, buckets)
        totals = block.totals(row["replies"])[:, 0]
        context, pair, word = _estimates(totals, tokens)
        mixed = (weights[context] * np.stack([pair, word, np.full(len(word), 1 / (words + 1))], axis=1)).sum(axis=1)
        plain = (totals[0] + 0.1) / (tokens + 0.1 * (words + 1))
        starts = block.ends - block.lengths
        sums = [np.add.reduceat(v, starts) for v in ((totals[0] > 0).astype(np.int64), np.log10(plain), np.log10(mixed))]
        made = [block.lengths, sums[0], np.full(len(starts), tokens), *sums[1:]]
        columns = [block.rows.column(f.name) for f in own] + [pa.array(m) for m in made]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(rated, passages.each(batches))

    return known.mapInArrow(rate, schema)
