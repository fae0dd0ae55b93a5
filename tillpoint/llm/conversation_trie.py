"""Merge conversations that begin alike into a prefix tree, with totals of every subtree.

A node stands for the turns up to one depth; conversations that share them share
the node. Subtree totals are rolled up by bands of fixed height. First a node
adds its own figures only to its ancestors inside its band. Then the totals of
band roots reach the band roots above them, and last the remaining nodes of the
band above. Three grouped sums do it at any depth, and with bands as high as the
square root of the longest conversation no row is copied more often than that.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.batches import written

SUMS = ("n_leaves", "saved_bytes")


@dataclass
class Trie:
    """``nodes`` has a row per node; ``ends`` a row per conversation, with the node that holds its last turn."""

    nodes: DataFrame
    ends: DataFrame


def _steps(turns: DataFrame, conversations: DataFrame, height: int) -> DataFrame:
    """A row per conversation and depth: the node there, its parent and up to ``height`` nearest ancestors."""
    said = turns.select("conv_id", F.lit(True).alias("said"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    nothing = F.lit("")
    start = conversations.select("conv_id", F.lit(False), F.lit(None).cast(turns.schema["turn"].dataType), nothing, nothing)
    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)

    def prefix(salt: int):
        """64 bits that depend on every turn so far and its place."""
        turn = F.when(F.col("said"), F.xxhash64(F.lit(salt), "depth", "role", "text")).otherwise(F.lit(0).cast("long"))
        return F.bit_xor(turn).over(so_far)

    rows = said.union(start).withColumn("depth", F.row_number().over(order).cast("long") - 1)
    return rows.withColumn("node", F.struct(prefix(1).alias("a"), prefix(2).alias("b"))).select(
        "conv_id",
        "depth",
        "node",
        F.octet_length("text").cast("long").alias("bytes"),
        F.lag("node").over(order).alias("parent"),
        F.lead("depth").over(order).isNull().alias("last"),
        F.collect_list("node").over(order.rowsBetween(-height, -1)).alias("above"),
    )


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(*(F.sum(c).alias(c) for c in SUMS))


def _subtree_totals(nodes: DataFrame, steps: DataFrame, height: int) -> DataFrame:
    """Sums of ``n_leaves`` and ``saved_bytes`` over each node's subtree, the node included."""
    inner = (F.col("depth") % height).cast("int")
    near = F.when(inner > 0, F.slice("above", F.size("above") - inner + 1, inner)).otherwise(F.slice("above", 1, 0))
    own = nodes.select("node", near.alias("to"), *SUMS)
    banded = written(_summed(own.select(F.explode(F.concat(F.array("node"), "to")).alias("node"), *SUMS)), "bands")

    tops = steps.where(F.col("depth") % height == 0)
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("node", "above", F.collect_list("node").over(earlier).alias("to"))
    tops = tops.groupBy("node").agg(F.any_value("above").alias("above"), F.any_value("to").alias("to"))
    up = tops.join(banded, "node").select(F.explode(F.concat(F.array("node"), "to")).alias("node"), *SUMS)
    complete = written(_summed(up), "band-roots")

    # the first of a band root's ancestors is the band root above, which is complete already
    lower = F.slice("above", 2, max(height - 1, 0))
    down = tops.join(complete, "node").select(F.explode(lower).alias("node"), *SUMS)
    return _summed(banded.join(complete, "node", "left_anti").union(down)).union(complete)


def build(turns: DataFrame, conversations: DataFrame | None = None, height: int | None = None) -> Trie:
    """The prefix tree of conversations given as turns (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first, and equal numbers by role and
    text; a null role or text is an empty one. ``conversations`` names ids that
    may have no turns: they end at the root. Rows without an id belong to no
    conversation and are left out, repeated rows are turns of their own, other
    columns are ignored, and an empty table gives no nodes. ``height`` is that
    of a band; by default the square root of the longest conversation.

    Nodes have ``node`` (128 bits that depend on all turns so far), ``conv_id``
    (the smallest conversation that runs through it: with ``depth`` it tells
    which turn the node holds), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, and over the subtree ``n_leaves`` and ``saved_bytes``, the
    text that need not be stored or computed again where prefixes are shared.
    """
    turns = turns.where(F.col("conv_id").isNotNull())
    known = turns.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.select("conv_id").where(F.col("conv_id").isNotNull()))
    if height is None:
        longest = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
        height = math.isqrt(longest) + 1
    steps = written(_steps(turns, known.distinct(), height), "steps")
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        F.count(F.lit(1)).alias("n_convs"),
        F.max("bytes").alias("bytes"),
        F.any_value("parent").alias("parent"),
        F.any_value("above").alias("above"),
    )
    nodes = written(nodes, "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    own = nodes.select(
        "node", "depth", "above",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"),
    )
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, "parent", "left").join(_subtree_totals(own, steps, height), "node")
    columns = ("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *SUMS)
    return Trie(found.select(*columns), steps.where("last").select("node", "conv_id"))
