"""Exact search for passages that occur more than once in a corpus.

Documents are packed into blocks. A passage is a window of a fixed number of
symbols (words or bytes). Each window has an anchor, the symbol group in it
whose hash is smallest, so equal windows have equal anchors wherever they
stand; consecutive windows with one anchor form a piece. Blocks first exchange
one small entry per piece: most texts are unique, and their pieces end there.
Pieces that are the same elsewhere as a whole are settled at once. Only where
an anchor continues differently are single windows looked up.

What a block sends holds each key once, however often it occurs there, so a
passage that half of the corpus shares is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import slices, work_folder

#: Distinct continuations of one anchor in a block beyond which its windows are all looked up singly.
MANY = 16
#: Distinct texts around one anchor, in all blocks, beyond which its windows are dealt out singly.
CROWD = 64
#: What a reply says of such an anchor, besides the sides (1 and 2) on which other texts go on alike.
CROWDED = 4
#: Parts of the stored blocks at most; Spark allows twice as many buckets.
MOST_PARTS = 50_000
#: Symbols that are hashed at a time.
STRETCH = 1 << 16
_REPLY = np.dtype([("at", "<u4"), ("first", "<i8"), ("several", "u1"), ("mixed", "u1")])
_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _rounded(size: int) -> int:
    return max(STRETCH, 1 << size.bit_length())


def _hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * _powers(_rounded(len(sums)))[1][start])


def planes(values: np.ndarray) -> bytes:
    """Bytes of equal weight together: their common high bytes then compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unplaned(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def stored_blocks(docs: DataFrame, text: str, block_bytes: int, parts: int) -> DataFrame:
    """Write the rows in blocks, all columns included.

    A block is a slice of rows in Arrow's stream format. The table is bucketed
    by block, so that joining the exchanged answers never moves the texts. A
    task holds the blocks of a whole part: ``parts`` should grow with the texts.
    """
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, text, block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as writer:
                    writer.write_batch(part)
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "rows"])

    parts = min(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))), MOST_PARTS)
    folder = work_folder(spark, "blocks")
    name = "blocks_" + folder.rsplit("blocks-", 1)[1].replace("-", "_")
    rows = docs.mapInArrow(pack, "block long, rows binary")
    if parts == MOST_PARTS:  # below that a part holds a block or two, and a task can write them where they belong
        rows = rows.repartition(parts, "block")
    rows.write.option("compression", "zstd").bucketBy(parts, "block").option("path", folder).saveAsTable(name)
    blocks = spark.table(name)
    spark.sql(f"drop table {name}")  # the files stay, and with them the table just read
    return blocks


def block_rows(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def each(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of Arrow batches, one at a time as they are large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


@dataclass
class Pieces:
    """Runs of windows with one anchor.

    ``start`` is the first window, ``windows`` their number, ``doc`` the
    document, ``place`` the anchor, ``sides`` short hashes of the symbols just
    before and after it (0 if no window of the piece reaches so far).
    """

    start: np.ndarray
    windows: np.ndarray
    doc: np.ndarray
    place: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    sides: np.ndarray


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse."""
    out = []
    for factor in (_FACTOR, _INVERSE):
        powers = np.full(size + 1, factor)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class Text:
    """The symbols of a block's documents, one after the other.

    They are worked on in stretches of whole documents that fit a processor's
    cache. ``table`` gives the hash of each symbol, if they aren't hashes yet.
    """

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, window: int, anchor: int, table: np.ndarray | None = None):
        self.size, self.window, self.anchor = len(symbols), window, anchor
        self.before = (window - anchor) // 2
        ends = np.cumsum(lengths)
        self._edges, self._sums, cut, doc = [0], [], [], 0
        while doc < len(lengths):
            base = self._edges[-1]
            last = max(int(np.searchsorted(ends, base + STRETCH, "right")), doc + 1)
            part = symbols[base : ends[last - 1]]
            part = part if table is None else table[part]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _powers(_rounded(len(part)))[0][: len(part)], out=sums[1:])
            self._sums.append(sums)
            self._edges.append(base + len(part))
            cut.append(self._cut(sums, lengths[doc:last], base, doc))
            doc = last
        none = [np.empty(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2] + [np.empty((0, 2), np.uint8)]
        self.pieces = Pieces(*(np.concatenate([n, *c]) for n, c in zip(none, zip(*cut) if cut else [()] * 7, strict=True)))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of symbol ranges inside documents, in order of their start; they depend on the content alone."""
        cuts = np.searchsorted(start, self._edges)
        out = [np.empty(0, np.uint64)]
        for sums, base, a, b in zip(self._sums, self._edges, cuts, cuts[1:], strict=False):
            out.append(_hashes(sums, start[a:b] - base, end[a:b] - base))
        return np.concatenate(out)

    def _cut(self, sums: np.ndarray, lengths: np.ndarray, base: int, doc: int) -> tuple[np.ndarray, ...]:
        ends = np.cumsum(lengths)
        count = np.maximum(lengths - self.window + 1, 0)
        if not count.any():
            return tuple(np.empty((0, 2), np.uint8) if i == 6 else np.empty(0, np.uint64 if i > 3 else np.int64) for i in range(7))
        n = len(sums) - self.anchor
        groups = mixed((sums[self.anchor :] - sums[:n]) * _powers(_rounded(len(sums)))[1][:n])
        low = np.uint64((1 << 32) - 1)  # the place, which also settles ties: the first of equal groups
        least = (groups & ~low) | np.arange(n, dtype=np.uint64)
        span, size = self.window - self.anchor + 1, 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if span > size:
            least = np.minimum(least[: size - span], least[span - size :])
        # a piece ends where the anchor changes or the document's last window is reached
        place = (least & low).astype(np.int64)
        within = np.repeat(count > 0, lengths)[: len(place)]
        first, last = (ends - lengths)[count > 0], (ends - self.window)[count > 0]
        new = np.concatenate([[True], place[1:] != place[:-1]])
        new[first] = True
        beyond = last[last + 1 < len(place)] + 1
        new[beyond] = True
        start = np.flatnonzero(new)
        windows = np.diff(np.append(start, len(place)))
        of = np.searchsorted(ends, start, "right")
        fits = within[start] & (start <= ends[of] - self.window)
        start, windows, of = start[fits], windows[fits], of[fits]
        place = place[start]
        content = _hashes(sums, start, start + windows - 1 + self.window)
        before, after = self.before, self.window - self.anchor - self.before
        deep, shallow = place - start >= before, place - (start + windows - 1) <= before
        sides = np.zeros((len(start), 2), np.uint8)
        sides[deep, 0] = _hashes(sums, place[deep] - before, place[deep]) >> np.uint64(56) | np.uint64(1)
        right = place[shallow] + self.anchor
        sides[shallow, 1] = _hashes(sums, right, right + after) >> np.uint64(56) | np.uint64(1)
        return start + base, windows, of + doc, place + base, groups[place], content, sides

    def windows_of(self, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Window starts and the piece of each, for pieces whose text goes on alike before (1) or after (2) the anchor."""
        chosen = np.flatnonzero(sides)
        windows = self.pieces.windows[chosen]
        piece = np.repeat(chosen, windows)
        start = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows) + self.pieces.start[piece]
        depth = self.pieces.place[piece] - start
        able = ((depth >= self.before) & (sides[piece] & 1 > 0)) | ((depth <= self.before) & (sides[piece] & 2 > 0))
        return start[able], piece[able]

    def covered(self, start: np.ndarray, windows: np.ndarray | int) -> np.ndarray:
        """Which symbols lie in a window of the given runs."""
        steps = np.zeros(self.size + 1, np.int32)
        np.add.at(steps, start, 1)
        np.add.at(steps, start + windows - 1 + self.window, -1)
        return np.cumsum(steps[:-1]) > 0


def _grouped(rest: np.ndarray, keys: tuple[np.ndarray, ...], within: tuple[np.ndarray, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal rows together, and where in it new ones open.

    Rows are equal if all of ``keys`` and ``rest`` are. Keys that differ in
    ``rest`` alone are rare, so it is sorted by only where there are any.
    """
    for columns in ((*within, *keys), (*within, rest, *keys)):
        order = np.lexsort(columns)
        same = np.logical_and.reduce([k[order][1:] == k[order][:-1] for k in keys])
        apart = rest[order][1:] != rest[order][:-1]
        if not (same & apart).any():
            break
    return order, np.flatnonzero(np.concatenate([np.ones(min(len(order), 1), bool), ~same | apart]))


class Entries:
    """A block's distinct keys in buckets, and the way from each occurrence to its key.

    ``rest`` holds what of a key doesn't fit its 64 bits.
    """

    def __init__(
        self, spread: np.ndarray, key: np.ndarray, owner: np.ndarray, weight: np.ndarray, buckets: int,
        sides: np.ndarray | None = None, rest: np.ndarray | None = None,
    ):
        bucket = (spread % np.uint64(buckets)).astype(np.int64)
        rest = np.zeros(len(key), np.uint32) if rest is None else rest
        order, opening = _grouped(rest, (key, bucket), (owner,))
        self.of = np.empty(len(order), np.int64)
        self.of[order] = np.repeat(np.arange(len(opening)), np.diff(np.append(opening, len(order))))
        self.bucket, self.key, self.owner = bucket[order][opening], key[order][opening], owner[order][opening]
        self.rest = rest[order][opening]
        total = np.add.reduceat(weight[order], opening) if len(order) else weight
        self.weight = np.minimum(total, 2).astype(np.uint8)
        self.sides = np.zeros((len(opening), 2), np.uint8) if sides is None else sides[order][opening]

    def parts(self) -> Iterator[tuple[int, slice]]:
        edges = np.flatnonzero(np.diff(self.bucket, prepend=-1, append=-1)).tolist()
        for a, b in zip(edges, edges[1:], strict=False):
            yield int(self.bucket[a]), slice(a, b)

    def answers(self, replies: list[dict] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per occurrence: the first owner anywhere, whether the key occurs more than once, and the sides on which other texts go on alike."""
        first, several, other = self.owner.copy(), self.weight >= 2, np.zeros(len(self.owner), np.uint8)
        for reply in replies or []:
            found = np.frombuffer(reply["found"], _REPLY)
            at = np.searchsorted(self.bucket, reply["bucket"]) + found["at"]
            first[at], several[at], other[at] = found["first"], found["several"], found["mixed"]
        return first[self.of], several[self.of], other[self.of]


def piece_entries(text: Text, owner: np.ndarray, buckets: int, most: int = MANY) -> tuple[Entries, np.ndarray]:
    """Keys of all pieces, and which pieces go without content.

    A key is 32 bits of the anchor and the content's whole 64-bit hash, whose
    lower half is the key's rest. Without content that hash is 0.
    """
    pieces = text.pieces
    high = (pieces.anchor // np.uint64(buckets)) << np.uint64(32)
    content = np.maximum(pieces.content, np.uint64(1))
    full = high | (content >> np.uint64(32))
    keys, at = np.unique(full, return_inverse=True)
    _, anchor, count = np.unique(keys >> np.uint64(32), return_inverse=True, return_counts=True)
    many = (count > most)[anchor][at] if len(at) else np.zeros(0, bool)
    key, rest = np.where(many, high, full), np.where(many, 0, content.astype(np.uint32)).astype(np.uint32)
    return Entries(pieces.anchor, key, owner, np.ones(len(key), np.int64), buckets, pieces.sides, rest), many


SENT = "bucket int, block long, keys binary, rests binary, owners binary, weights binary, sides binary"
REPLIES = "block long, bucket int, found binary"


def sent(block: int, entries: Entries) -> pa.RecordBatch:
    rows = [
        (bucket, block, planes(entries.key[part]), planes(entries.rest[part]), planes(entries.owner[part]), entries.weight[part].tobytes(), planes(entries.sides[part].view(np.uint16).ravel()))
        for bucket, part in entries.parts()
    ]
    kinds = (pa.int32(), pa.int64(), *(pa.binary(),) * 5)
    names = ["bucket", "block", "keys", "rests", "owners", "weights", "sides"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)


def _alike(keys: np.ndarray, rest: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """On which sides of its anchor (1 before, 2 after) each distinct key goes on like another key of that anchor.

    Adds ``CROWDED`` if that anchor has many keys.
    """
    anchors, out = keys >> np.uint64(32), np.zeros(len(keys), np.uint8)
    _, group, count = np.unique(anchors, return_inverse=True, return_counts=True)
    open_ = ((keys & np.uint64(0xFFFFFFFF)) == 0) & (rest == 0)  # stands for many keys
    endless = np.bincount(group, open_)[group] > 0
    out[endless] = 3
    shared = np.flatnonzero(count[group] > 1)
    for flag, side in ((1, sides[shared] & 255), (2, sides[shared] >> 8)):
        _, same, times = np.unique(anchors[shared] << np.uint64(8) | side, return_inverse=True, return_counts=True)
        out[shared[(times[same] > 1) & (side > 0)]] |= flag
    out[(out > 0) & (endless | (count[group] > CROWD))] |= CROWDED
    return out


def _answer(table: pa.Table) -> pa.Table:
    """Meet all blocks' entries of one bucket and tell each block what it can't know."""
    rows = table.to_pylist()
    keys = [unplaned(r["keys"], np.uint64) for r in rows]
    size = np.array([len(k) for k in keys])
    key, owner = np.concatenate(keys), np.concatenate([unplaned(r["owners"], np.int64) for r in rows])
    weight = np.concatenate([np.frombuffer(r["weights"], np.uint8) for r in rows]).astype(np.int64)
    rest = np.concatenate([unplaned(r["rests"], np.uint32) for r in rows])
    order, opening = _grouped(rest, (key,))
    spread = np.repeat(np.arange(len(opening)), np.diff(np.append(opening, len(order))))
    first = np.minimum.reduceat(owner[order], opening)[spread]
    several = (np.add.reduceat(weight[order], opening) >= 2)[spread]
    sides = np.concatenate([unplaned(r["sides"], np.uint16) for r in rows])[order][opening]
    other = _alike(key[order][opening], rest[order][opening], sides)[spread]
    source = np.repeat(np.arange(len(rows)), size)[order]
    at = order - (np.cumsum(size) - size)[source]
    told = np.flatnonzero(several | (other > 0))
    told = told[np.argsort(source[told], kind="stable")]
    found = np.empty(len(told), _REPLY)
    found["at"], found["first"], found["several"], found["mixed"] = at[told], first[told], several[told], other[told]
    edges = np.searchsorted(source[told], np.arange(len(rows) + 1))
    out = [(r["block"], r["bucket"], found[a:b].tobytes()) for r, a, b in zip(rows, edges, edges[1:], strict=False) if b > a]
    return reply_table(out)


def reply_table(rows: list[tuple]) -> pa.Table:
    kinds = (pa.int64(), pa.int32(), pa.binary())
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["block", "bucket", "found"])


def answered(entries: DataFrame, name: str, answer: Callable[[pa.Table], pa.Table] = _answer) -> DataFrame:
    """Every block's replies from all buckets, in the column ``name``."""
    replies = entries.groupBy("bucket").applyInArrow(answer, REPLIES)
    return replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "found")).alias(name))


def bucket_count(docs_bytes: int, per_bucket: int = 8 << 20) -> int:
    """So many buckets that each gets the pieces of about ``per_bucket`` bytes of text."""
    return max(1, -(-docs_bytes // per_bucket))


def text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
