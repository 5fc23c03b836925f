"""The trie of all conversation beginnings, and what sharing them would save.

A node is a distinct sequence of first turns; conversations that start with it
are its members. Totals over subtrees come from an Euler tour: each node is
entered and left once, the tour through all these arcs is a linked list, its
order is found by list ranking, and running sums at a node's two arcs differ by
what lies below it. So neither depth nor fan-out of the trie limits the work of
one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larch.llm.list_ranking import list_positions
from larch.llm.storage import BROADCAST_BYTES, stored
from larch.operators.relational import lookup_join
from larch.operators.windows import ordered_scan

# Conversation ids are listed in stretches of so many numbers, which bounds each list.
ID_STRETCH = 4096
_ROOT = "0:0:0"
_NODE_BYTES = 100


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``prefix``, ``parent`` and ``chars`` for every turn.

    ``prefix`` names the turns so far: their number and two sums of 64-bit
    hashes of place, role and text. ``parent`` is the name without the turn itself.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit(1), role, text).alias("g"), F.char_length(text).alias("chars"))
    placed = ordered_scan(hashed, "conv_id", [F.col("turn").asc_nulls_first(), F.col("h"), F.col("g")], ["turn"])
    steps = placed.select("conv_id", "chars", F.col("_pos").alias("depth"),
                          *[F.xxhash64(F.lit(i), "_pos", "h", "g").cast("decimal(20,0)").alias(c) for i, c in enumerate("ab")])
    summed = ordered_scan(steps, "conv_id", [F.col("depth")], ["depth"], sums=["a", "b"])
    a, b = F.col("_run_sum_a"), F.col("_run_sum_b")
    return summed.select("conv_id", "depth", F.concat_ws(":", "depth", a, b).alias("prefix"),
                         F.concat_ws(":", F.col("depth") - 1, a - F.col("a"), b - F.col("b")).alias("parent"), "chars")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the lists of each prefix; they arrive in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for prefix, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
            if prefix != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = prefix, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        if done:
            yield pa.record_batch([pa.array(x) for x in zip(*done)], names=["prefix", "ends_sha256"])
    if digest:
        yield pa.record_batch({"prefix": [current], "ends_sha256": [digest.hexdigest()]})


def _ends(lasts: DataFrame) -> DataFrame:
    """Digest of the sorted ids of the conversations (``conv_id``, ``prefix``) that end at each prefix."""
    stretch = F.floor(F.col("conv_id") / ID_STRETCH).alias("stretch")
    lists = lasts.groupBy("prefix", stretch).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return lists.repartition("prefix").sortWithinPartitions("prefix", "stretch").select("prefix", "ids").mapInArrow(
        _digests, "prefix string, ends_sha256 string")


def _tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Links of the Euler tour: ``2 * node`` enters a node, ``2 * node + 1`` leaves it.

    Children are visited by ascending ``conv_id``.
    """
    siblings = ordered_scan(nodes.where("up IS NOT NULL").select("up", "conv_id", "node"), "up", [F.col("conv_id").desc()], ["node"])
    beside = siblings.select("node", F.col("_prev1.node").alias("sibling"))
    links = F.array(
        F.struct((2 * F.col("node")).alias("id"), F.coalesce(2 * F.col("first_child"), 2 * F.col("node") + 1).alias("next")),
        F.struct((2 * F.col("node") + 1).alias("id"), F.coalesce(2 * F.col("sibling"), 2 * F.col("up") + 1).alias("next")))
    return nodes.join(children, "node", "left").join(beside, "node", "left").select(F.inline(links))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of conversation beginnings.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are taken
    by ascending ``turn``, null first, and ties in a fixed order. A null role or
    text counts as empty, a row without ``conv_id`` is left out, other columns
    are ignored. ``conversations`` may name further ``conv_id`` that have no
    turns; they belong to the root alone. Without conversations there is no node.

    ``conv_id`` is the smallest member and, with ``depth``, names the node;
    ``parent_conv_id`` names its parent, null for the root. ``n_convs`` counts
    members, ``n_children`` child nodes. Over the subtree, node included,
    ``n_leaves`` counts nodes without children, and ``saved_tokens`` sums the
    characters of each node's last text for every member but one.
    ``ends_sha256`` is the SHA-256 of the comma-joined ids, in ascending order,
    of the conversations that end at the node.
    """
    rows = stored(_prefixes(turns), "conversation-prefixes")
    every = rows.select("conv_id").union(conversations.select("conv_id").where("conv_id IS NOT NULL")) if conversations else rows.select("conv_id")
    lasts = rows.groupBy("conv_id").agg(F.max_by("prefix", "depth").alias("prefix"))
    lasts = stored(every.distinct().join(lasts, "conv_id", "left").fillna(_ROOT, "prefix"), "conversation-ends")
    root = lasts.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(_ROOT).alias("prefix"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("string").alias("parent"),
        F.lit(0).alias("chars"), "n_convs", "conv_id")
    nodes = rows.groupBy("prefix").agg(*[F.any_value(c).alias(c) for c in ("depth", "parent", "chars")],
                                       F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).union(root)
    # Numbers are fixed once they are written.
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    above = nodes.select(F.col("prefix").alias("parent"), F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(lookup_join(nodes, above, "parent", "left", max_broadcast_rows=BROADCAST_BYTES // _NODE_BYTES), "trie-links")
    children = stored(nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min(F.struct("conv_id", "node")).getField("node").alias("first_child")), "trie-children")

    saved = ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    own = nodes.join(children, "node", "left").select("node", F.col("n_children").isNull().cast("long").alias("leaf"), saved)
    arcs = list_positions(_tour(nodes, children)).select("position", F.expr("id div 2").alias("node"), (F.col("id") % 2 == 0).alias("enters"))
    weighed = arcs.join(own, "node").select(F.lit(0).alias("tour"), "position", "node", *[
        F.when(F.col("enters"), F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saved")])
    sums = ordered_scan(weighed, "tour", [F.col("position")], ["node"], sums=["leaf", "saved"])
    # Weights are never negative, so the sum on leaving is the larger one; the node's own weight is in both.
    below = sums.groupBy("node").agg(*[(F.max(f"_run_sum_{c}") - F.min(f"_run_sum_{c}") + F.max(c)).alias(name)
                                       for c, name in (("leaf", "n_leaves"), ("saved", "saved_tokens"))])
    return (nodes.join(below, "node").join(children, "node", "left").join(_ends(lasts), "prefix", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
