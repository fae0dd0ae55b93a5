"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.batches import written


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node, as (``node``, ``component``).

    ``links`` has two long columns, ``a`` and ``b``, in any direction; links
    with a null and links to itself are ignored. In each round every node moves
    to the neighbour, or itself, that comes first in a random order drawn anew,
    and the links between the places they moved to remain. A constant share of
    the nodes goes in each round, long chains included. Every round is written
    to the shared folder, so no lineage piles up and nothing reaches the driver
    but a count.
    """
    pairs = links.where("a <> b").select("a", "b")
    pairs = written(pairs.union(pairs.select("b", "a")).distinct(), "links")
    moves: list[DataFrame] = []
    while not pairs.isEmpty():
        seed = F.lit(len(moves))

        def placed(name: str, seed=seed):
            return F.struct(F.xxhash64(name, seed).alias("order"), F.col(name).alias("node"))

        first = pairs.groupBy("a").agg(F.min(placed("b")).alias("near"))
        move = written(first.select("a", F.least("near", placed("a"))["node"].alias("to")), "moves")
        left = pairs.join(move.withColumnRenamed("to", "x"), "a").select("x", F.col("b").alias("a"))
        pairs = written(left.join(move, "a").where("x <> to").select(F.col("x").alias("a"), F.col("to").alias("b")).distinct(), "links")
        moves.append(move)
    if not moves:
        return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    ends = moves.pop().withColumnRenamed("to", "end")
    while moves:
        later = ends.withColumnRenamed("a", "to")
        ends = moves.pop().join(later, "to", "left").select("a", F.coalesce("end", "to").alias("end"))
    ends = written(ends, "ends")
    smallest = ends.groupBy("end").agg(F.min("a").alias("component"))
    return ends.join(smallest, "end").select(F.col("a").alias("node"), "component")
