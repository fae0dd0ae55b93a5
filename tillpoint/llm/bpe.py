"""Byte-pair encoding and decoding with a compiled lexicon of frequent words.

The vocabulary file is that of a word-level BPE: texts are NFC-normalised and
lower-cased, cut into words, written as printable byte symbols, and merged by
rank with a mark on each word's last symbol. The corpus's frequent words are
merged once, compiled into a shared-suffix lexicon and sent to every task; all
other words are merged exactly where they occur. Which words the lexicon holds
changes only the speed, never the ids.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import map_slices, slices
from tillpoint.llm.lexicon import Lexicon, compile_lexicon

LEXICON_WORDS = 60_000
CACHE_ENTRIES = 250_000
_LONG = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class WordBpe:
    """The vocabulary: cuts texts into words, merges words, and turns ids back into text."""

    def __init__(self, spec: str):
        read = json.loads(spec)
        model = read["model"]
        vocab, mark = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"].encode(): t["id"] for t in read["added_tokens"]}
        pattern = next(p for p in read["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self._words = regex.compile(pattern)
        self._cut = re.compile(b"(" + b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + b")") if self.special else None
        signs = byte_symbols()
        self._inner = [vocab[s] for s in signs]
        self._last = [vocab[s + mark] for s in signs]
        self._merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self._merges.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))
        self.tokens = [b""] * (1 + max(*vocab.values(), *self.special.values(), 0))
        for token, i in vocab.items():
            self.tokens[i] = token.encode()
        for token, i in self.special.items():
            self.tokens[i] = token

    def pieces(self, chunk: bytes) -> list[bytes | int]:
        """The words of a stretch without ASCII white space; special tokens come as their ids."""
        parts = self._cut.split(chunk) if self._cut and b"<" in chunk else [chunk]
        out: list[bytes | int] = []
        for part in parts:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                # capital sigma is lowered on its own: the vocabulary knows no word-final form
                text = unicodedata.normalize("NFC", part.decode()).replace("Σ", "σ").lower()
                out += [w.encode() for w in self._words.findall(text)]
        return out

    def merge(self, word: bytes) -> list[int]:
        """Merge a word's symbols, lowest rank first and leftmost among equals."""
        ids = [*map(self._inner.__getitem__, word[:-1]), self._last[word[-1]]]
        merges, n = self._merges, len(ids)
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        heap = [(m[0], i, m[1], ids[i], ids[i + 1]) for i in range(n - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(heap)
        while heap:
            _, i, made, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= n or ids[j] != right:
                continue
            ids[i], ids[j] = made, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if m := merges.get((made, ids[k])):
                    heapq.heappush(heap, (m[0], i, m[1], made, ids[k]))
            if (h := before[i]) >= 0 and (m := merges.get((ids[h], made))):
                heapq.heappush(heap, (m[0], h, m[1], ids[h], made))
        return [i for i in ids if i >= 0]


class Encoder:
    """Encodes texts in one task, with a bounded memory of stretches already met."""

    def __init__(self, spec: str, compiled: bytes):
        self._bpe, self._lexicon = WordBpe(spec), Lexicon(compiled)
        self._known: dict[bytes, bytes] = {}

    def _learn(self, chunks: set[bytes]) -> None:
        cut = {c: self._bpe.pieces(c) for c in chunks}
        words = list({w for parts in cut.values() for w in parts if isinstance(w, bytes)})
        ids = dict(zip(words, self._lexicon.find(words), strict=True))
        for word, found in ids.items():
            if found is None:
                ids[word] = np.array(self._bpe.merge(word), "<u4").tobytes()
        for chunk, parts in cut.items():
            self._known[chunk] = b"".join([ids[p] if isinstance(p, bytes) else p.to_bytes(4, "little") for p in parts])

    def __call__(self, texts: list[str | None]) -> list[list]:
        chunks = [(t or "").encode().split() for t in texts]
        if len(self._known) > CACHE_ENTRIES:
            self._known.clear()
        self._learn({c for row in chunks for c in row}.difference(self._known))
        ids = [b"".join(map(self._known.__getitem__, row)) for row in chunks]
        return [[len(x) // 4 for x in ids], ids]


def frequent_words(docs: DataFrame, spec: str, text: str = "text", limit: int = LEXICON_WORDS) -> list[bytes]:
    """The corpus's most frequent words, at most ``limit``.

    Every task counts all its words and passes on its own ``limit`` most
    frequent ones, so the counts that are shuffled have a fixed size per task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: Counter[bytes] = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for value in part.column("text").to_pylist():
                    chunks.update((value or "").encode().split())
                if len(chunks) > 4 * limit:
                    chunks = Counter(dict(chunks.most_common(2 * limit)))
        bpe, words = WordBpe(spec), Counter()
        for chunk, n in chunks.most_common(limit):
            for word in bpe.pieces(chunk):
                if isinstance(word, bytes) and len(word) <= _LONG:
                    words[word] += n
        top = [x for x in words.items() if x[1] > 1]
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())], names=["word", "n"]
        )

    counts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "word binary, n long")
    top = counts.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [bytes(r["word"]) for r in top.collect()]


def encode(docs: DataFrame, spec: str, text: str = "text", limit: int = LEXICON_WORDS) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers) to every row.

    ``spec`` is the vocabulary file's content. A null or empty text has no
    tokens. Rows are independent: repeated rows and null keys are kept as they
    are, an empty table gives an empty table, and input columns named
    ``n_tokens`` or ``token_ids`` are replaced.
    """
    bpe = WordBpe(spec)
    compiled = compile_lexicon((w, bpe.merge(w)) for w in frequent_words(docs, spec, text, limit))
    shared = docs.sparkSession.sparkContext.broadcast((spec, compiled))
    return map_slices(docs, text, "n_tokens long, token_ids binary", lambda: Encoder(*shared.value))


def decode(encoded: DataFrame, spec: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the tokens of every row's ids, joined by a space (empty for no or null ids)."""
    shared = encoded.sparkSession.sparkContext.broadcast(WordBpe(spec).tokens)

    def make():
        token = shared.value.__getitem__
        return lambda rows: [[b" ".join(map(token, np.frombuffer(r or b"", "<u4").tolist())).decode() for r in rows]]

    return map_slices(encoded, ids, "decoded string", make)
