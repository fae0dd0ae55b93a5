"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

Distinct fingerprints are dealt into tiles by the population counts of their
four 16-bit parts. Two fingerprints within the radius have counts that differ
by no more than the radius in total, so all other pairs of tiles are skipped;
in the rest every pair is compared by exclusive-or and bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import map_slices, written
from tillpoint.llm.components import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE = 4096
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The majority of every bit over the hashes of a text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()  # lowers A-Z only, as it works on bytes
    if not words:
        return 0
    rows = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    count = max(len(words) - shingle + 1, 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), rows), np.uint64, count)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (a 64-bit integer) to every row; texts without words have 0."""
    return map_slices(docs, text, "fingerprint long", lambda: lambda rows: [[fingerprint(t, shingle) for t in rows]])


def forest(i: np.ndarray, j: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the first of its group that connect what the links (i, j) connect."""
    first = np.arange(size)
    while len(i):
        low, high = np.minimum(first[i], first[j]), np.maximum(first[i], first[j])
        apart = low != high
        i, j = i[apart], j[apart]
        np.minimum.at(first, high[apart], low[apart])
        while (first[first] != first).any():
            first = first[first]
    moved = np.flatnonzero(first != np.arange(size))
    return moved, first[moved]


def _near(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within the radius, compared in pieces that fit a processor's cache."""
    step, found = max(1, (1 << 18) // max(len(b), 1)), []
    for start in range(0, len(a), step):
        x, y = np.nonzero(np.bitwise_count(a[start : start + step, None] ^ b) <= radius)
        found.append((x + start, y))
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _tiles(prints: DataFrame) -> DataFrame:
    """Pack (fingerprint, id) rows into tiles of equal part counts, at most ``TILE`` rows each."""
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    key = sum((c * 32**i for i, c in enumerate(counts)), F.lit(0)).cast("int")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, prints, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            cuts = [(s, min(s + TILE, end)) for start, end in zip(edges, edges[1:], strict=False) for s in range(start, end, TILE)]
            columns = [pa.array([int(keys[s]) for s, _ in cuts], pa.int32())]
            columns += [pa.array([x[s:end].tobytes() for s, end in cuts], pa.binary()) for x in (prints, ids)]
            yield pa.RecordBatch.from_arrays(columns, names=["tile", "prints", "ids"])

    rows = prints.select(key.alias("tile"), "fingerprint", "id").repartition("tile").sortWithinPartitions("tile")
    return rows.mapInArrow(pack, "tile int, prints binary, ids binary")


def links(prints: DataFrame, radius: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) between ids that connect all distinct fingerprints within the radius.

    Inside a pair of tiles only as many links are passed on as connect its
    groups, never all pairs of a group.
    """
    near = [d for d in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, d)) <= radius]
    steps = sorted({s for d in near if (s := sum(x * 32**i for i, x in enumerate(d))) >= 0})
    tiles = written(_tiles(prints), "tiles")
    other = tiles.select(F.col("tile").alias("near"), F.col("prints").alias("prints_b"), F.col("ids").alias("ids_b"))
    pairs = tiles.withColumn("near", F.explode(F.array(*(F.col("tile") + s for s in steps)))).join(other, "near")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for a, ids_a, b, ids_b in zip(*(batch.column(c).to_pylist() for c in ("prints", "ids", "prints_b", "ids_b")), strict=True):
                i, j = _near(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), radius)
                if len(i):
                    ids = np.concatenate([np.frombuffer(ids_a, np.int64), np.frombuffer(ids_b, np.int64)])
                    node, first = forest(i, j + len(a) // 8, len(ids))
                    found.append((ids[node], ids[first]))
            ends = [np.concatenate([np.empty(0, np.int64), *(f[k] for f in found)]) for k in (0, 1)]
            apart = ends[0] != ends[1]
            yield pa.RecordBatch.from_arrays([pa.array(e[apart]) for e in ends], names=["a", "b"])

    return pairs.select("prints", "ids", "prints_b", "ids_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row with a key.

    Rows whose fingerprints differ in at most ``radius`` bits are linked, and
    ``component_id`` is the smallest key that links lead to. Null and empty
    texts have fingerprint 0 and link like any other. Rows with a null key
    can't be named and are left out; repeated keys each keep their row.
    """
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    prints = written(fingerprints(rows, "text", shingle), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    found = components(links(distinct, radius))
    groups = distinct.join(found, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")
