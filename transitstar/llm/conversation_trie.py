"""Conversations merged into a tree of shared beginnings.

Two conversations share a node for each turn up to where they first differ, so the tree shows what a
prefix cache saves and where conversations branch. Turns become 64-bit ids and equal conversations one
weighted row. Spark sorts these rows into shards by ranges of their ids. Each shard lays its rows out as a
padded matrix, sorts it and reads the nodes off the places where neighbouring rows differ. Neighbouring
shards have only the nodes of one path in common; their parts are added up afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitstar.llm.scratch import stored

#: Turns of a shard, about; a longer conversation has a shard for itself.
SHARD_TURNS = 500_000
#: Turns of each conversation that are sorted at a time. Only longer conversations go on to the next matrix.
WIDTH = 16
#: Sorts before every turn id.
PADDING = np.iinfo(np.int64).min
NO_CONVERSATION = np.iinfo(np.int64).max

_PARTS = (
    "key string, parent_key string, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_bytes bigint, sequence string"
)


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, the ``ids`` and text ``sizes`` of its turns, and ``sequence``.

    ``sequence`` is equal for equal conversations. Turns are ordered by ``turn``, null first; those that share a
    number are ordered by their ids. A null role or text counts as empty, and rows without ``conv_id`` take no
    part. ``conversations`` may list further ones that have no turns. The turn ids of one conversation
    (24 bytes a turn) are held by one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn"), F.xxhash64(role, text).alias("id"), F.octet_length(text).cast("long").alias("size"))
    listed = turns.select("conv_id", turn.alias("turns"))
    if conversations is not None:
        nothing = F.lit(None).cast(listed.schema["turns"].dataType)
        listed = listed.union(conversations.select("conv_id", nothing))
    ordered = listed.where("conv_id is not null").groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list("turns")).alias("turns"))
    found = ordered.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))
    return found.withColumn("sequence", F.md5(F.array_join(F.col("ids").cast("array<string>"), ",")))


class _Tree:
    """The nodes of one shard's sequences, level by level from the root."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray, counts: np.ndarray, first: np.ndarray):
        self.ends = np.zeros(len(lengths), np.int64)
        self.levels = [(0, 1)]
        nodes = [(np.array([-1]), np.array([counts.sum()]), np.array([first.min()]), np.array([0]))]
        rows, node, depth, total = np.flatnonzero(lengths), np.zeros(len(lengths), np.int64), 0, 1
        while len(rows):
            width = min(WIDTH, int(lengths[rows].max()) - depth)
            columns = depth + np.arange(width)
            present = columns < lengths[rows, None]
            at = np.where(present, starts[rows, None] + columns, 0)
            turns = np.where(present, ids[at], PADDING)
            order = np.lexsort((*turns.T[::-1], node[rows]))
            rows, present, at, turns = rows[order], present[order], at[order], turns[order]
            fresh = np.ones_like(present)
            fresh[1:] = (turns[1:] != turns[:-1]) | (np.diff(node[rows]) != 0)[:, None]
            np.logical_or.accumulate(fresh, axis=1, out=fresh)
            for k in range(width):
                here = present[:, k]
                begins = fresh[:, k] & here
                at_start = np.flatnonzero(begins)
                members = np.add.reduceat(np.where(here, counts[rows], 0), at_start)
                least = np.minimum.reduceat(np.where(here, first[rows], NO_CONVERSATION), at_start)
                nodes.append((node[rows[at_start]], members, least, sizes[at[at_start, k]]))
                node[rows[here]] = total + np.cumsum(begins)[here] - 1
                self.levels.append((total, total + len(at_start)))
                total += len(at_start)
            depth += width
            rows = rows[lengths[rows] > depth]
        self.ends = node
        self.parent, self.members, self.first, self.size = (np.concatenate(x) for x in zip(*nodes, strict=True))
        self.depth = np.repeat(np.arange(len(self.levels)), [b - a for a, b in self.levels])

    def path(self, row: int, depth: int) -> np.ndarray:
        """The nodes from the root down to ``depth`` on the way to where ``row`` ends."""
        found, node = [], int(self.ends[row])
        while node >= 0:
            found.append(node)
            node = int(self.parent[node])
        return np.array(found[::-1][: depth + 1])

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Sums over each node's subtree, itself included."""
        values = values.copy()
        for begin, end in self.levels[:0:-1]:
            parent = self.parent[begin:end]
            runs = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
            values[parent[runs]] += np.add.reduceat(values[begin:end], runs)
        return values


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard. Those that other shards have too carry a ``key`` and only this shard's part of each sum.

    A node that the shard before has as well adds nothing that counts once for the node itself.
    """
    shard = shard.combine_chunks()
    lists = shard["ids"].chunk(0)
    starts, lengths = np.asarray(lists.offsets)[:-1].astype(np.int64), np.asarray(lists.value_lengths()).astype(np.int64)
    ids, sizes = np.asarray(lists.values), np.asarray(shard["sizes"].chunk(0).values)
    starts -= starts[:1]
    ids, sizes = ids[lists.offsets[0].as_py() :], sizes[shard["sizes"].chunk(0).offsets[0].as_py() :]
    tree = _Tree(starts, lengths, np.maximum(ids, PADDING + 1), sizes, np.asarray(shard["n"]), np.asarray(shard["first"]))

    total = len(tree.parent)
    keys = np.full(total, None, object)
    earlier = np.zeros(total, bool)
    for side in ("before", "after"):
        for row in np.flatnonzero(np.asarray(shard[side].is_valid())):
            common = tree.path(row, shard[side][row].as_py())
            digest = xxhash.xxh3_128()
            for depth, node in enumerate(common):
                if depth:
                    digest.update(ids[starts[row] + depth - 1].tobytes())
                keys[node] = f"{depth}-{digest.hexdigest()}"
            earlier[common] |= side == "before"

    own, shared = ~earlier, np.array([key is not None for key in keys])
    children = np.bincount(tree.parent[1:][own[1:]], minlength=total)
    leaves = tree.add_up(((children == 0) & ~shared).astype(np.int64))
    saved = tree.add_up((tree.members - own) * tree.size)
    sequence = np.full(total, None, object)
    sequence[tree.ends] = shard["sequence"].to_pylist()
    parent = np.maximum(tree.parent, 0)
    parent_key = np.where(tree.parent < 0, None, keys[parent])
    inside = (tree.parent >= 0) & ~shared[parent]
    columns = {
        "key": pa.array(keys, pa.string()),
        "parent_key": pa.array(parent_key, pa.string()),
        "conv_id": pa.array(tree.first, pa.int64()),
        "depth": pa.array(tree.depth, pa.int64()),
        "parent_conv_id": pa.array(tree.first[parent], pa.int64(), mask=~inside),
        "n_convs": pa.array(tree.members, pa.int64()),
        "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()),
        "saved_bytes": pa.array(saved, pa.int64()),
        "sequence": pa.array(sequence, pa.string()),
    }
    return pa.table(columns)


def _common_start(a: Column, b: Column) -> Column:
    """The number of leading elements that two different arrays share; null if one of them is null."""
    return F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)) - 1


def prefix_trie(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the tree over ``sequences``, as :func:`turn_sequences` returns them.

    Each node is named by ``conv_id``, the smallest conversation that passes through it, and ``depth``, its number
    of turns. ``parent_conv_id`` names its parent (null for the root). ``n_convs`` counts the conversations through the
    node, ``n_children`` its children, and ``n_leaves`` the childless nodes of its subtree. ``saved_bytes`` adds up, over
    the subtree, the text bytes that a cache of shared beginnings saves. ``sequence`` is that of the
    conversations which end at the node, null if none does. No sequences give no nodes.
    """
    distinct = sequences.groupBy("sequence", "ids", "sizes").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"))
    turns = sequences.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    ranges = distinct.repartitionByRange(1 + turns // shard_turns, "ids").withColumn("shard", F.spark_partition_id())
    rows = stored(ranges, "sequence-shards")

    borders, shards = rows.groupBy("shard").agg(F.min("ids").alias("low"), F.max("ids").alias("high")), Window.orderBy("shard")
    borders = borders.select(
        "shard", "low", "high",
        _common_start(F.col("low"), F.lag("high").over(shards)).alias("before"),
        _common_start(F.col("high"), F.lead("low").over(shards)).alias("after"),
    )
    marked = rows.join(borders, "shard").select(
        "shard", "ids", "sizes", "n", "first", "sequence",
        F.when(F.col("ids") == F.col("low"), F.col("before")).alias("before"),
        F.when(F.col("ids") == F.col("high"), F.col("after")).alias("after"),
    )
    parts = stored(marked.groupBy("shard").applyInArrow(_shard_nodes, _PARTS), "trie-parts")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    shared = stored(
        parts.where("key is not null").groupBy("key", "parent_key", "depth").agg(
            F.min("conv_id").alias("conv_id"), *sums, F.max("sequence").alias("sequence")
        ),
        "border-nodes",
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "sequence"]
    nodes = parts.where("key is null").unionByName(shared, allowMissingColumns=True)
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("parent_key is not null").drop("parent_conv_id").join(above, "parent_key")
    return nodes.where("parent_key is null").select(*columns).union(below.select(*columns))

