"""Find passages of benchmark questions and answers in training documents.

All passages go into one Aho-Corasick automaton, and every document is read
through it once. Texts are compared as lower-case ASCII-insensitive words with
single spaces between them; word numbers lead back to places in the original.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import map_slices

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 64 << 20

#: Per byte: lower-case ASCII letters, digits and all bytes of other characters stay, the rest becomes a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def passages(items: list[tuple], window: int) -> dict[str, tuple[int, set]]:
    """Every passage with its number of words and the ids of the items that have it."""
    found: dict[str, tuple[int, set]] = {}
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            key = f" {b' '.join(own[i : i + size]).decode('latin-1')} "
            found.setdefault(key, (size, set()))[1].add(item)
    return found


class Scanner:
    """Reads texts through the automaton; one character stands for one UTF-8 byte."""

    def __init__(self, automaton: ahocorasick.Automaton | None):
        self._automaton = automaton

    def __call__(self, texts: list[str | None]) -> list[list]:
        return [list(column) for column in zip(*map(self._scan, texts), strict=True)]

    def _scan(self, text: str | None) -> tuple[int, int, list, list]:
        raw = (text or "").encode()
        plain = raw.translate(WORD_BYTES)
        own = plain.split()
        line = f" {b' '.join(own).decode('latin-1')} "
        ends = list(self._automaton.iter(line)) if self._automaton else []
        if not ends:
            return len(own), 0, [], []
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        last = np.searchsorted(spaces, [end for end, _ in ends])  # the word before the passage's closing space
        steps = np.zeros(len(own) + 1, np.int64)
        np.add.at(steps, last - [size for _, (size, _) in ends], 1)
        np.add.at(steps, last, -1)
        hit = np.concatenate([[0], np.cumsum(steps[:-1]) > 0, [0]]).astype(np.int8)
        runs = np.flatnonzero(np.diff(hit)).reshape(-1, 2)
        is_word = np.concatenate([[False], np.frombuffer(plain, np.uint8) != 32, [False]])
        edges = np.flatnonzero(is_word[1:] != is_word[:-1]).reshape(-1, 2)
        spans = [
            {"first_word": a, "last_word": b - 1, "text": raw[edges[a, 0] : edges[b - 1, 1]].decode()} for a, b in runs.tolist()
        ]
        items = {i for _, (_, ids) in ends for i in ids if i is not None}
        return len(own), int(hit.sum()), spans, sorted(items)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
    window: int = WINDOW_WORDS, max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans`` and ``hit_items`` to every document.

    A passage is ``window`` consecutive words of an item, or a whole shorter
    item. ``hit_spans`` has the runs of covered words with their original text,
    ``hit_items`` the distinct items found; an item without an id marks words
    but is not listed. Null texts have no words. Rows are independent, so
    repeated rows and null keys are kept; input columns with the added names
    are replaced. The benchmark is held by every task, so its size is checked:
    beyond ``max_bytes`` of text a ``ValueError`` asks for it to be split.
    """
    rows = benchmark.select(F.col(f"`{item}`").alias("item"), F.col(f"`{text}`").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of at most {max_bytes}")
    automaton = ahocorasick.Automaton()
    for passage, found in passages([tuple(r) for r in rows.collect()], window).items():
        automaton.add_word(passage, found)
    automaton.make_automaton()
    shared = docs.sparkSession.sparkContext.broadcast(automaton if len(automaton) else None)
    kind = rows.schema["item"].dataType.simpleString()
    added = (
        "n_words long, n_hit long, "
        f"hit_spans array<struct<first_word: long, last_word: long, text: string>>, hit_items array<{kind}>"
    )
    return map_slices(docs, text, added, lambda: Scanner(shared.value))


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that hold no benchmark passage, with their own columns only."""
    found = find_passages(docs.withColumn("__text__", F.col(f"`{text}`")), benchmark.withColumnRenamed(text, "__text__"), "__text__", **options)
    return found.where("n_hit = 0").select(*(F.col(f"`{c}`") for c in docs.columns))
