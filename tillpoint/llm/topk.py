"""Exact top-k inner-product search by reading sorted lists without random access.

Each block of vectors keeps one sorted list per component. A query reads every
list from its better end to growing depths. What it has read bounds each
vector's score: an unread component is worth at most the last value read and
at least the list's worst. Vectors whose upper bound lies below the k-th best
lower bound can't qualify; the others' scores are resolved exactly. The bounds
of a whole block of queries are matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
DEPTHS = (0.5, 0.85)
#: Share of a block that may be left before the exact scores are worked out one by one.
FEW = 0.02


def vector_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (id, components) rows into blocks: ``ids`` and ``data`` as 64-bit integers, ``width`` components each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, data = zip(*held.pop(width), strict=True)
            return pa.RecordBatch.from_pylist(
                [{"ids": np.array(ids, np.int64).tobytes(), "data": np.array(data, np.int64).tobytes(), "width": width}],
                pa.schema([("ids", pa.binary()), ("data", pa.binary()), ("width", pa.int32())]),
            )

        for batch in batches:
            for key, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.setdefault(len(data), []).append((key, data))
                if len(held[len(data)]) == rows:
                    yield block(len(data))
        for width in list(held):
            yield block(width)

    return vectors.mapInArrow(pack, "ids binary, data binary, width int")


class SortedLists:
    """A block of vectors with one sorted list per component."""

    def __init__(self, ids: np.ndarray, data: np.ndarray):
        order = np.argsort(ids, kind="stable")  # equal scores then come by id
        self.ids, self.data = ids[order], data[order].astype(np.float64)
        self._lists = np.sort(self.data, axis=0)

    def _bounds(self, queries: np.ndarray, depth: float) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores after reading each list to a share of its length."""
        last = min(int(len(self.ids) * depth), len(self.ids) - 1)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        high, low = self._lists[-1 - last], self._lists[last]  # last values read from the top and from the bottom
        upper = up @ np.maximum(self.data, high).T + down @ np.minimum(self.data, low).T
        lower = up @ np.where(self.data >= high, self.data, self._lists[0]).T
        lower += down @ np.where(self.data <= low, self.data, self._lists[-1]).T
        return lower, upper

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id and the ids and scores of the block's k best other vectors."""
        open_, queries = np.arange(len(query_ids)), queries.astype(np.float64)
        for depth in (*DEPTHS, 1.0):
            if not len(open_):
                return
            exact = depth == 1.0
            lower, upper = (queries[open_] @ self.data.T,) * 2 if exact else self._bounds(queries[open_], depth)
            own = query_ids[open_, None] == self.ids
            lower = np.where(own, -np.inf, lower)
            rank = max(len(self.ids) - k, 0)
            least = np.partition(lower, rank, axis=1)[:, rank]
            able = (upper >= least[:, None]) & ~own
            done = able.sum(axis=1) <= max(k, FEW * len(self.ids)) if not exact else np.ones(len(open_), bool)
            for q, left in zip(open_[done].tolist(), able[done], strict=True):
                at = np.flatnonzero(left)
                scores = self.data[at] @ queries[q]
                best = np.argsort(-scores, kind="stable")[:k]
                yield int(query_ids[q]), self.ids[at[best]], scores[best].astype(np.int64)
            open_ = open_[~done]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """The k highest integer inner products of every query with all other vectors.

    Both tables have the columns ``id`` and ``components`` (arrays of whole
    numbers whose products stay below 2**53 in sum); others are ignored. Gives
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; equal scores go to the
    smaller id. A query's own vector is the one with its id. Rows with a null
    id or vector, or with a null component, take no part, vectors only meet
    queries of their own length, and repeated rows count once. With fewer than
    k other vectors all are returned; empty tables give an empty result.

    Blocks of vectors meet blocks of queries, so neither table has to fit a
    task, and each pair of blocks passes on k rows a query.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("id").cast("long"), F.col("components").cast("array<bigint>").alias("components"))
        return rows.where("id is not null and components is not null and not exists(components, x -> x is null)").dropDuplicates(["id"])

    asked = vector_blocks(usable(queries), BLOCK_QUERIES).select(
        F.col("ids").alias("query_ids"), F.col("data").alias("query_data"), "width"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, lists = None, None
        for batch in batches:
            for row in batch.to_pylist():
                shape = (-1, row["width"])
                if row["ids"] != block:
                    block = row["ids"]
                    lists = SortedLists(np.frombuffer(block, np.int64), np.frombuffer(row["data"], np.int64).reshape(len(block) // 8, row["width"]))
                asked_ids = np.frombuffer(row["query_ids"], np.int64)
                questions = np.frombuffer(row["query_data"], np.int64).reshape(len(asked_ids), shape[1])
                found = list(lists.search(asked_ids, questions, k))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                        pa.array(np.concatenate([np.empty(0, np.int64), *(i for _, i, _ in found)])),
                        pa.array(np.concatenate([np.empty(0, np.int64), *(s for _, _, s in found)])),
                    ],
                    names=["query_id", "id", "score"],
                )

    pairs = vector_blocks(usable(vectors), block_vectors).join(asked, "width")
    found = pairs.select("ids", "data", "width", "query_ids", "query_data").mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
