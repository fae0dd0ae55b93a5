"""Remove passages of words that stand more than once in the corpus, by parsing texts relative to it.

Every block of the corpus is indexed by its pieces (see ``passages``) and
serves as a reference for all others. A document is factored from left to
right: as long as its next piece also stands in a reference, the factor goes
on. Windows across the ends of factors are then checked one by one, so that
exactly the words of repeated windows go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillpoint.llm import passages
from tillpoint.llm.batches import written
from tillpoint.llm.passages import Entries, Text

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
BLOCK_BYTES = 4 << 20


class WordBlock:
    """A block's words, and what the other blocks say about them."""

    def __init__(self, data: bytes, text: str, window: int, anchor: int):
        self.rows = passages.block_rows(data)
        self.words = [(t or "").encode().split() for t in self.rows.column(text).to_pylist()]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        every = [w for row in self.words for w in row]
        symbols = np.fromiter(map(xxhash.xxh3_64_intdigest, every), np.uint64, len(every))
        self.text = Text(symbols, self.lengths, window, anchor)

    def parse(self, block: int, replies: list[dict] | None, buckets: int, most: int) -> tuple[np.ndarray, Entries, np.ndarray]:
        """Pieces inside factors; the keys of windows to check at factor ends, and where they start."""
        owner = np.full(len(self.text.pieces.start), block, np.int64)
        entries, many = passages.piece_entries(self.text, owner, buckets, most)
        first, several, other = entries.answers(replies)
        inside = several & ~many
        # one block shows a repeated piece's windows to the pieces that differ from it
        start, piece = self.text.windows_of(np.where(many, 3, np.where(first == block, other, 0)))
        key = self.text.hashes(start, start + self.text.window)
        spread = passages.mixed(key + np.uint64(1)) ^ self.text.pieces.anchor[piece]
        return inside, Entries(spread, key, owner[piece], 1 + inside[piece].astype(np.int64), buckets), start


def remove_repeats(
    docs: DataFrame, text: str = "text", window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS,
    block_bytes: int = BLOCK_BYTES, most: int = passages.MANY,
) -> DataFrame:
    """Take out every word that lies in a repeated window of ``window`` words.

    Words are what stands between ASCII white space. A window is repeated if
    its words also start anywhere else, in the same document or another; the
    input decides, not what is left of it. Adds ``n_words`` and ``n_removed``
    and replaces the text by the kept words, joined by a space. Null texts stay
    null and have no words. Repeated rows are repeats like any other, whatever
    their keys; an empty table stays empty.
    """
    buckets = passages.bucket_count(passages.text_bytes(docs, text))
    kept = [f for f in docs.schema.fields if f.name not in ("n_words", "n_removed")]
    blocks = passages.stored_blocks(docs.select(*(f"`{f.name}`" for f in kept)), text, block_bytes, 2 * buckets)
    schema = StructType([*kept, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in passages.each(batches):
            block = WordBlock(row["rows"], text, window, anchor)
            owner = np.full(len(block.text.pieces.start), row["block"], np.int64)
            yield passages.sent(row["block"], passages.piece_entries(block.text, owner, buckets, most)[0])

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in passages.each(batches):
            _, checked, _ = WordBlock(row["rows"], text, window, anchor).parse(row["block"], row["pieces"], buckets, most)
            yield passages.sent(row["block"], checked)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in passages.each(batches):
            block = WordBlock(row["rows"], text, window, anchor)
            inside, checked, start = block.parse(row["block"], row["pieces"], buckets, most)
            _, several, _ = checked.answers(row["windows"])
            gone = block.text.covered(block.text.pieces.start[inside], block.text.pieces.windows[inside])
            gone |= block.text.covered(start[several], 1)
            yield _cleaned(block, gone, text, schema.names)

    pieces = written(passages.answered(blocks.mapInArrow(index, passages.SENT), "pieces"), "pieces")
    parsed = blocks.join(pieces, "block", "left")
    windows = passages.answered(parsed.mapInArrow(ends, passages.SENT), "windows")
    return parsed.join(windows, "block", "left").mapInArrow(clean, schema)


def _cleaned(block: WordBlock, gone: np.ndarray, text: str, names: list[str]) -> pa.RecordBatch:
    ends = np.cumsum(block.lengths)
    texts, removed = [], []
    for words, end, old in zip(block.words, ends.tolist(), block.rows.column(text), strict=True):
        mask = gone[end - len(words) : end]
        removed.append(int(mask.sum()))
        left = [w for w, g in zip(words, mask.tolist(), strict=True) if not g] if removed[-1] else words
        texts.append(b" ".join(left).decode() if old.is_valid else None)
    columns = {n: block.rows.column(n) for n in block.rows.schema.names}
    columns |= {text: pa.array(texts, pa.string()), "n_words": pa.array(block.lengths), "n_removed": pa.array(removed, pa.int64())}
    return pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)
