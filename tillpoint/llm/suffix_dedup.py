"""Remove byte strings that an earlier document already has, by a distributed merge of sorted suffixes.

Blocks first find out which pieces of their texts occur elsewhere at all (see
``passages``). The suffixes that start in doubtful places are then sorted
within each block and sent as front-coded runs: each suffix only with what
differs from the one before. A loser tree merges the runs of all blocks and
keeps, for each waiting suffix, how much it shares with the last one taken, so
known prefixes are never compared again. Equal suffixes come out next to each
other and give the smallest document that holds them.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tillpoint.llm import passages
from tillpoint.llm.batches import written
from tillpoint.llm.passages import Text

WINDOW_BYTES = 50
ANCHOR_BYTES = 20
BLOCK_BYTES = 2 << 20
#: Suffixes whose bytes a block holds at a time while it sorts them (more if one bucket has more).
SORTED = 1 << 17
_LAST = np.iinfo(np.int64).max
_SYMBOLS = passages.mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOUND = np.dtype([("at", "<u4"), ("first", "<i8")])
_SENT = "bucket int, block long, shared binary, tails binary, owners binary"


def merge(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of (prefix shared with the string before, string).

    Gives for every string its run, its place there, and how many bytes it
    shares with the string given before it.
    """
    count = len(runs)
    shared, string, place = [0] * count, [b""] * count, [-1] * count
    ended = [False] * count

    def advance(run: int) -> None:
        shared[run], string[run] = next(runs[run], (-1, b""))
        ended[run] = shared[run] < 0
        place[run] += 1

    def play(a: int, b: int) -> tuple[int, int]:
        """The smaller string's run and the other, which remembers what it shares with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if ended[a]:
            return a, b
        known = shared[a]
        x, y = string[a][known:], string[b][known:]
        if x == y:
            shared[b] = known + len(x)
            return a, b
        differ = int.from_bytes(x) ^ int.from_bytes(y)
        same = known + len(x) - (differ.bit_length() + 7) // 8
        if x < y:
            shared[b] = same
            return a, b
        shared[a] = same
        return b, a

    for run in range(count):
        advance(run)
    losers, winners = [0] * max(count, 1), [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while count and not ended[best]:
        yield best, place[best], shared[best]
        advance(best)
        node = (best + count) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


class Run:
    """The distinct suffixes of a block in sorted order within buckets, with the smallest owner of each.

    ``windows`` views all windows of the block's bytes. A few buckets are
    sorted at a time, and suffixes are kept as places, not as copied bytes.
    """

    def __init__(self, windows: np.ndarray, start: np.ndarray, spread: np.ndarray, owner: np.ndarray, buckets: int):
        self.windows, count, width = windows, len(start), windows.shape[1]
        bucket = (spread % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
        cuts = np.unique(np.append(edges[np.searchsorted(edges, np.arange(0, count, SORTED))], count)).tolist()
        new = np.zeros(count, bool)
        for a, b in zip(cuts, cuts[1:], strict=False):
            rows = order[a:b]
            padded = np.zeros((b - a, -(-width // 8) * 8), np.uint8)
            padded[:, :width] = windows[start[rows]]
            parts = padded.view(">u8")
            within = np.lexsort((owner[rows], *parts.T[::-1], bucket[rows]))
            order[a:b] = rows[within]
            parts = parts[within]
            new[a] = True
            new[a + 1 : b] = (parts[1:] != parts[:-1]).any(axis=1) | (np.diff(bucket[order[a:b]]) > 0)
        self.of = np.empty(count, np.int64)
        self.of[order] = np.cumsum(new) - 1
        kept = order[new]
        self.start, self.bucket, self.owner = start[kept], bucket[kept], owner[kept]

    def sent(self, block: int) -> pa.RecordBatch:
        """One front-coded run per bucket."""
        rows = []
        edges = np.flatnonzero(np.diff(self.bucket, prepend=-1, append=-1)).tolist()
        for a, b in zip(edges, edges[1:], strict=False):
            own = self.windows[self.start[a:b]]
            shared = np.zeros(b - a, np.uint8)
            shared[1:] = (own[1:] != own[:-1]).argmax(axis=1)
            tails = own[np.arange(own.shape[1]) >= shared[:, None]]
            tails = pa.compress(tails.tobytes(), codec="zstd", asbytes=True)
            rows.append((int(self.bucket[a]), block, shared.tobytes(), tails, passages.planes(self.owner[a:b])))
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["bucket", "block", "shared", "tails", "owners"])

    def first_owner(self, replies: list[dict] | None) -> np.ndarray:
        """Per suffix occurrence: the smallest owner in the whole corpus."""
        first = self.owner.copy()
        for reply in replies or []:
            found = np.frombuffer(reply["found"], _FOUND)
            first[np.searchsorted(self.bucket, reply["bucket"]) + found["at"]] = found["first"]
        return first[self.of]


def _strings(shared: bytes, tails: bytes, window: int) -> Iterator[tuple[int, bytes]]:
    last, at = b"", 0
    tails = pa.decompress(tails, len(shared) * window - sum(shared), codec="zstd", asbytes=True)
    for n in shared:
        last = last[:n] + tails[at : at + window - n]
        at += window - n
        yield n, last


def _merged(table: pa.Table, window: int) -> pa.Table:
    """Tell each block which of a bucket's suffixes have a smaller owner elsewhere."""
    rows = table.to_pylist()
    owners = [array("q", passages.unplaned(r["owners"], np.int64).tobytes()) for r in rows]
    places, firsts = [array("q") for _ in rows], [array("q") for _ in rows]

    def settle(group: list[tuple[int, int]]) -> None:
        first = min(owners[run][at] for run, at in group)
        for run, at in group:
            if owners[run][at] > first:
                places[run].append(at)
                firsts[run].append(first)

    group: list[tuple[int, int]] = []
    for run, at, shared in merge([_strings(r["shared"], r["tails"], window) for r in rows]):
        if shared < window and group:
            if len(group) > 1:
                settle(group)
            group = []
        group.append((run, at))
    if len(group) > 1:
        settle(group)
    replies = []
    for row, at, first in zip(rows, places, firsts, strict=True):
        if at:
            found = np.empty(len(at), _FOUND)
            found["at"], found["first"] = at, first
            replies.append((row["block"], row["bucket"], found.tobytes()))
    return passages.reply_table(replies)


class ByteBlock:
    """A block's texts as bytes, and what the other blocks say about them."""

    def __init__(self, data: bytes, key: str, text: str, window: int, anchor: int):
        self.rows = passages.block_rows(data)
        texts = [(t or "").encode() for t in self.rows.column(text).to_pylist()]
        self.lengths = np.array([len(t) for t in texts], np.int64)
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.owner = np.array([_LAST if k is None else k for k in self.rows.column(key).to_pylist()], np.int64)
        self.text = Text(self.bytes, self.lengths, window, anchor, _SYMBOLS)

    def entries(self, buckets: int, most: int) -> tuple[passages.Entries, np.ndarray]:
        return passages.piece_entries(self.text, self.owner[self.text.pieces.doc], buckets, most)

    def doubtful(self, replies: list[dict] | None, buckets: int, most: int) -> tuple[np.ndarray, Run, np.ndarray, np.ndarray]:
        """Pieces that a smaller document has as a whole; and the other suffixes to sort, with start and owner."""
        entries, many = self.entries(buckets, most)
        owner = self.owner[self.text.pieces.doc]
        first, _, other = entries.answers(replies)
        whole = (first < owner) & ~many
        start, piece = self.text.windows_of(np.where(many, 3, np.where(first == owner, other, 0)))
        window = self.text.window
        if len(start):
            windows = np.lib.stride_tricks.sliding_window_view(self.bytes, window)
        else:
            windows = np.empty((0, window), np.uint8)
        # neighbours meet in one bucket, where they compress well, unless there are too many of them
        crowded = other[piece] & passages.CROWDED > 0
        spread = np.where(crowded, self.text.hashes(start, start + window), self.text.pieces.anchor[piece])
        return whole, Run(windows, start, spread, owner[piece], buckets), start, owner[piece]


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES,
    block_bytes: int = BLOCK_BYTES, most: int = passages.MANY,
) -> DataFrame:
    """Take out every byte that lies in a ``window``-byte string which a document with a smaller key has too.

    Texts are compared as UTF-8; the input decides, not what is left of it.
    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``
    (the remaining bytes), and replaces the text by the whole characters among
    them. Null texts stay null and have no bytes. Rows with a null key come
    after all others and, like rows with equal keys, don't affect each other.
    An empty table stays empty; input columns with the added names are replaced.
    """
    added = [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")] + [StructField("kept", BinaryType())]
    own = [f for f in docs.schema.fields if f.name not in {a.name for a in added}]
    schema = StructType([*own, *added])
    buckets = passages.bucket_count(passages.text_bytes(docs, text))
    blocks = passages.stored_blocks(docs.select(*(F.col(f"`{f.name}`") for f in own)), text, block_bytes, 2 * buckets)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in passages.each(batches):
            yield passages.sent(row["block"], ByteBlock(row["rows"], key, text, window, anchor).entries(buckets, most)[0])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in passages.each(batches):
            yield ByteBlock(row["rows"], key, text, window, anchor).doubtful(row["pieces"], buckets, most)[1].sent(row["block"])

    def cleaned(row: dict) -> pa.RecordBatch:
        block = ByteBlock(row["rows"], key, text, window, anchor)
        whole, run, start, owner = block.doubtful(row["pieces"], buckets, most)
        gone = block.text.covered(block.text.pieces.start[whole], block.text.pieces.windows[whole])
        gone |= block.text.covered(start[run.first_owner(row["suffixes"]) < owner], 1)
        return _cleaned(block, gone, text, schema.names)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(cleaned, passages.each(batches))  # a block is gone before the next one is read

    pieces = written(passages.answered(blocks.mapInArrow(index, passages.SENT), "pieces"), "pieces")
    known = blocks.join(pieces, "block", "left")
    suffixes = passages.answered(known.mapInArrow(sort, _SENT), "suffixes", lambda table: _merged(table, window))
    return known.join(suffixes, "block", "left").mapInArrow(clean, schema)


def _cleaned(block: ByteBlock, gone: np.ndarray, text: str, names: list[str]) -> pa.RecordBatch:
    ends = np.cumsum(block.lengths).tolist()
    kept, texts, removed, spans = [], [], [], []
    for start, end, old in zip([0, *ends], ends, block.rows.column(text), strict=False):
        mask = gone[start:end]
        removed.append(int(mask.sum()))
        spans.append(int((np.diff(mask.astype(np.int8), prepend=0) == 1).sum()) if removed[-1] else 0)
        kept.append(block.bytes[start:end][~mask].tobytes())
        texts.append(kept[-1].decode(errors="ignore") if old.is_valid else None)
    columns = {n: block.rows.column(n) for n in block.rows.schema.names} | {text: pa.array(texts, pa.string()), "kept": pa.array(kept, pa.binary())}
    columns |= {n: pa.array(v, pa.int64()) for n, v in (("n_bytes", block.lengths), ("n_removed", removed), ("n_spans", spans))}
    return pa.RecordBatch.from_arrays([columns[n] for n in names], names=names)
