"""Audit how the sources of each language differ in the words they use.

Terms are found where they stand: every task points at the starts of words in the
bytes of its texts and sorts the pointers, eight bytes at a time (a multikey
quicksort). Runs of equal terms then give document frequencies and the counts of
each source, and only those are shuffled. A term's share in a source is a whole
number of billionths, so all sums are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.batches import slices, written

#: Bytes of text whose words are sorted at a time.
SHARD_BYTES = 4 << 20
#: Documents of a language that must hold a term.
MIN_DOCS = 30
#: Terms reported for each source.
TOP_TERMS = 50
#: Added to every count before shares are taken.
SMOOTHING = 5
#: Sources and terms that are compared at a time.
TILE, TERMS = 256, 4096

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z")) | (_BYTES >= 128)
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)


def sorted_terms(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the terms ``data[start:end]`` by their bytes, and where in it a new term begins.

    Equal terms keep the order they came in. No term may hold a zero byte.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))

    def key(of: np.ndarray, depth: int) -> np.ndarray:
        left = end[of] - start[of] - depth
        value = eights[np.minimum(start[of] + depth, len(data))].astype(np.uint64)
        blank = (8 * (8 - np.clip(left, 0, 8))).astype(np.uint64)
        return np.where(left > 0, value >> blank << blank, 0) if len(of) else value

    first = key(np.arange(len(start)), 0)
    order = np.argsort(first, kind="stable")
    new = np.concatenate([np.ones(min(len(order), 1), bool), np.diff(first[order]) != 0])
    at, depth = np.arange(len(order)), 8
    while True:
        run = np.cumsum(new[at])
        more = (np.bincount(run)[run] > 1) & (end[order[at]] - start[order[at]] >= depth)
        at, run = at[more], run[more]
        if not len(at):
            return order, new
        value = key(order[at], depth)
        inner = np.lexsort((value, run))
        order[at], value = order[at][inner], value[inner]
        new[at[1:]] |= (np.diff(value) != 0) & (np.diff(run) == 0)
        depth += 8


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every (lang, source, term) of a shard."""
    for batch in batches:
        for part in slices(batch, "text", SHARD_BYTES):
            groups = pa.StructArray.from_arrays([part.column("lang"), part.column("source")], ["lang", "source"]).to_pylist()
            codes = {}
            group = np.array([codes.setdefault((g["lang"], g["source"]), len(codes)) for g in groups])
            order = np.argsort(group, kind="stable")
            group, texts = group[order], part.column("text").take(pa.array(order)).cast(pa.large_binary())
            edges = np.frombuffer(texts.buffers()[1], np.int64)[: len(texts) + 1]
            data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: edges[-1]]]
            letter = np.concatenate([[False], _LETTER[data], [False]])
            opens, closes = letter[1:-1] & ~letter[:-2], letter[1:-1] & ~letter[2:]
            cuts = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]
            opens[cuts], closes[cuts - 1] = letter[1:-1][cuts], letter[1:-1][cuts - 1]
            start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            if not len(start):
                continue
            order, new = sorted_terms(data, start, end)
            doc = np.searchsorted(edges, start[order], "right") - 1
            new_doc = new | (np.diff(doc, prepend=-1) != 0)
            opening = np.flatnonzero(new | (np.diff(group[doc], prepend=-1) != 0))
            whole, first = data.tobytes(), order[opening]
            names = list(codes)
            of = [names[g] for g in group[doc[opening]].tolist()]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang for lang, _ in of], pa.string()),
                    pa.array([source for _, source in of], pa.string()),
                    pa.array([whole[a:b] for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)], pa.binary()).cast(pa.string()),
                    pa.array(np.diff(np.append(opening, len(order)))),
                    pa.array(np.add.reduceat(new_doc.astype(np.int64), opening)),
                ],
                names=["lang", "source", "term", "n", "docs"],
            )


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Counts per ``lang``, ``source`` and ``term`` of terms in at least ``min_docs`` documents of the language."""
    found = docs.mapInArrow(_counted, "lang string, source string, term string, n long, docs long")
    # dealt by term once: the document frequency and the sums need no other shuffle, and rare terms go before the sums
    everywhere = Window.partitionBy("lang", "term")
    found = found.repartition("lang", "term").withColumns({"docs": F.sum("docs").over(everywhere), "lang_n": F.sum("n").over(everywhere)})
    return found.where(F.col("docs") >= min_docs).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.any_value("lang_n").alias("lang_n"))


def _share(n: Column, total: Column) -> Column:
    """1 + floor(10^9 * n / total) in whole numbers, three digits at a time so that nothing overflows."""
    digits, rest = F.lit(1).cast("long"), n
    for place in (1_000_000, 1_000, 1):
        scaled = rest * 1000
        rest = scaled % total
        digits = digits + F.round((scaled - rest) / total).cast("long") * place
    return digits


def _distances(table: pa.Table) -> pa.Table:
    """Sums of differences in share for every pair of sources of two tiles, over the terms of one part.

    Rows without a term name the sources, with the share of a term they never use.
    """
    number, share, tile, term = (table[c].to_numpy() for c in ("number", "share", "tile", "term"))
    unused = term == 0
    names = table["source"].filter(pa.array(unused)).take(pa.array(np.argsort(number[unused])))
    numbers, first, column = np.unique(number, return_index=True, return_inverse=True)
    of, row = np.unique(term[~unused], return_inverse=True)
    shares = np.empty((1 + len(of), len(numbers)), np.int64)
    shares[:, column[unused]] = share[unused]
    shares[1 + row, column[~unused]] = share[~unused]
    tiles = tile[first]
    # row 0 has the usual shares: it stands for the terms that none of these sources uses
    weight = np.ones(1 + len(of), np.int64)
    weight[0] = table["terms"][0].as_py() * (table["part"][0].as_py() == 0) - len(of)
    apart = tiles[:, None] != tiles if table["one"][0] != table["two"][0] else ~np.eye(len(tiles), dtype=bool)
    value = np.stack([weight @ np.abs(shares - shares[:, [i]]) for i in range(len(tiles))])
    a, b = np.nonzero(apart)
    lang = pa.array([table["lang"][0].as_py()] * len(a), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value[a, b]})


def audit(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that stand out in each source.

    Terms are runs of letters (A-Z in lower case, and everything beyond ASCII)
    that at least ``min_docs`` documents of the language hold. A term's share is
    1 + floor(10^9 * (n + 5) / (N + 5 V)), for n occurrences, N of all V terms.

    Rows with ``part`` 'pair' give every other source of the language (``item``)
    with the sum of differences in share over all terms. Rows with 'term' give
    the ``top_terms`` terms whose share exceeds that in the whole language most.
    ``rank`` follows ``value``, equal values by ``item``.

    Null texts, languages and sources are empty strings. Repeated rows count each
    time. A source without terms takes part with equal shares; a source alone in
    its language has no pairs. An empty table gives no rows, and further columns
    are ignored.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = written(term_counts(docs, min_docs), "terms")
    langs = counts.groupBy("lang", "term").agg(F.any_value("lang_n").alias("n"))
    langs = langs.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"])
    of_lang = Window.partitionBy("lang")
    groups = groups.withColumn("number", F.row_number().over(of_lang.orderBy("source")) - 1)
    last = F.floor((F.count(F.lit(1)).over(of_lang) - 1) / F.lit(TILE)).cast("int")
    groups = written(groups.withColumn("tile", F.floor(F.col("number") / F.lit(TILE)).cast("int")).withColumn("last_tile", last), "sources")
    parts = 1 + (groups.agg(F.max("terms")).first()[0] or 0) // TERMS

    def smoothed(n: Column | int, total: str) -> Column:
        return _share((F.lit(n) if isinstance(n, int) else n) + SMOOTHING, F.col(total) + SMOOTHING * F.col("terms"))

    shares = counts.join(groups, ["lang", "source"]).withColumn("share", smoothed(F.col("n"), "total"))
    excess = shares.select("lang", "source", F.col("term").alias("item"), (F.col("share") - smoothed(F.col("lang_n"), "lang_total")).alias("value"))

    base = F.when(F.col("terms") > 0, smoothed(0, "total")).otherwise(0).alias("share")
    columns = ["lang", "source", "number", "tile", "last_tile", "terms"]
    unused = groups.select(*columns, base, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(0).cast("long").alias("term"))
    term = F.xxhash64("term")
    used = shares.select(*columns, "share", F.pmod(term, F.lit(parts)).cast("int").alias("part"), term.alias("term"))
    rows = unused.union(used).withColumn("other", F.explode(F.sequence(F.lit(0), "last_tile")))
    rows = rows.withColumn("one", F.least("tile", "other")).withColumn("two", F.greatest("tile", "other"))
    pairs = rows.groupBy("lang", "one", "two", "part").applyInArrow(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        found.withColumn("rank", F.row_number().over(best)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, found in (("pair", pairs), ("term", excess.where("value > 0")))
    ]
    return ranked[0].union(ranked[1].where(F.col("rank") <= top_terms))
