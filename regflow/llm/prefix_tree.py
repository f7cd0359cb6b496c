"""The tree of shared openings of conversations.

Conversations that begin with the same turns share a path from the root. Each node is one such opening. Turns are
laid out in columns by position, and ``ROLLUP`` over these columns aggregates all openings together. Long
conversations go on in further blocks of columns; a block is keyed by the node that the blocks before it lead to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regflow.workspace import new_workspace

#: Turns of one block of columns.
BLOCK = 8
#: Ids that are hashed as one piece of text.
PIECE_IDS = 500
SLOTS = [f"t{i}" for i in range(1, BLOCK + 1)]


def turn_id(role: Column, text: Column) -> Column:
    """16 bytes that stand for role and text, and 4 with the text's length in bytes."""
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(F.unhex(digest), F.unhex(F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def text_bytes(turn: Column) -> Column:
    return F.coalesce(F.conv(F.hex(F.substring(turn, 17, 4)), 16, 10).cast("long"), F.lit(0))


def _xor(values: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), values)


def _marks(place: Column, turn: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its place. Those of all turns of an opening, combined by exclusive or, name its node."""
    known = lambda h: F.when(turn.isNotNull(), h).otherwise(0)
    return known(F.xxhash64(place, turn)), known(F.xxhash64(turn, place))


def blocks_of(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and block of turns (``t1`` to ``t8``).

    ``k1, k2`` name the node before the block and ``before`` is the text up to it in bytes; ``e1, e2``, ``turns`` and
    ``bytes`` describe the whole conversation. A conversation without turns has one block without any.
    """
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        turn_id(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]).alias("id"))
    # A conversation's turns pass one task in order, as rows of a few dozen bytes that may spill.
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "id")
    placed = turns.withColumn("place", F.row_number().over(order))
    one, two = _marks(F.col("place"), F.col("id"))
    slot, block = (F.col("place") - 1) % BLOCK, F.floor((F.col("place") - 1) / BLOCK).cast("int")
    blocks = placed.groupBy("conv_id", block.alias("block")).agg(
        *[F.max(F.when(slot == i, F.col("id"))).alias(name) for i, name in enumerate(SLOTS)],
        F.bit_xor(one).alias("x1"), F.bit_xor(two).alias("x2"), F.sum(text_bytes(F.col("id"))).alias("size"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "conv_id", "block", *SLOTS, *[F.coalesce(v.over(earlier), F.lit(0)).alias(name) for v, name in (
            (F.bit_xor("x1"), "k1"), (F.bit_xor("x2"), "k2"), (F.sum("size"), "before"))],
        F.bit_xor("x1").over(whole).alias("e1"), F.bit_xor("x2").over(whole).alias("e2"),
        F.sum("n").over(whole).alias("turns"), F.sum("size").over(whole).alias("bytes"))
    silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where(F.col("conv_id").isNotNull()).distinct().join(
        blocks.select("conv_id"), "conv_id", "left_anti")
    nothing = {c: F.lit(None if c in SLOTS else 0).cast(t) for c, t in blocks.dtypes if c != "conv_id"}
    return blocks.unionByName(silent.withColumns(nothing))


def openings(blocks: DataFrame, measures: str) -> DataFrame:
    """All nodes, by one roll-up: their names, their parents' names, ``depth``, ``before`` (bytes of the turns above) and ``measures``."""
    rolled = blocks.sparkSession.sql(f"""
        SELECT block, k1, k2, {', '.join(SLOTS)}, {BLOCK} - bit_count(grouping_id()) AS level, min(before) AS before, {measures}
        FROM {{blocks}} GROUP BY block, k1, k2, ROLLUP({', '.join(SLOTS)})""", blocks=blocks)
    last = F.coalesce(*[F.col(t) for t in reversed(SLOTS)])
    level, depth = F.col("level"), F.col("block") * BLOCK + F.col("level")
    # Levels beyond a conversation's end repeat its last node; level 0 of a later block is the last node of the block before.
    reached = F.element_at(F.array(*[F.col(t).isNotNull() for t in SLOTS]), F.greatest(level, F.lit(1)).cast("int"))
    nodes = rolled.where(F.when(level == 0, F.col("block") == 0).otherwise(reached))
    marks = [_marks((F.col("block") * BLOCK + i + 1).cast("int"), F.col(t)) for i, t in enumerate(SLOTS)]
    own = _marks(depth.cast("int"), last)
    names = {f"node{j + 1}": _xor([F.col(f"k{j + 1}"), *[m[j] for m in marks]]) for j in (0, 1)}
    above = F.col("before") + reduce(lambda a, b: a + b, [text_bytes(F.col(t)) for t in SLOTS]) - text_bytes(last)
    given = [c for c in rolled.columns if c not in ("block", "k1", "k2", "level", "before", *SLOTS)]
    return nodes.select(
        *[v.alias(name) for name, v in names.items()], *[F.when(depth > 0, _xor([names[f"node{j + 1}"], own[j]])).alias(f"parent{j + 1}") for j in (0, 1)],
        depth.cast("long").alias("depth"), above.alias("before"), *given)


def digests_of_ids(ids: DataFrame) -> DataFrame:
    """SHA-256 (``ends_sha256``) of the ``conv_id`` of each ``node1, node2``, ascending and joined by commas.

    Ids are sorted and joined over all tasks; then one task per node reads the joined pieces one after another.
    """
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            new = (b["node1"].diff() != 0) | (b["node2"].diff() != 0)
            new |= (b.groupby(new.cumsum()).cumcount() % PIECE_IDS == 0)
            cut = np.flatnonzero(new)
            text = b["conv_id"].astype(str).tolist()
            yield b.iloc[cut].assign(ids=[",".join(text[i:j]) for i, j in zip(cut, [*cut[1:], len(b)])])

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = sha = None
        for b in batches:
            done = []
            for one, two, ids in zip(b["node1"], b["node2"], b["ids"]):
                if node != (one, two):
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (one, two), hashlib.sha256(ids.encode())
                else:
                    sha.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["node1", "node2", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=["node1", "node2", "ends_sha256"])

    keys = ["node1", "node2"]
    pieces = ids.repartitionByRange(*keys, "conv_id").sortWithinPartitions(*keys, "conv_id").mapInPandas(join, "node1 long, node2 long, conv_id long, ids string")
    return pieces.repartition(*keys).sortWithinPartitions(*keys, "conv_id").mapInPandas(digest, "node1 long, node2 long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: an opening that at least one conversation has, from the empty one (the root) on.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``, null first; equal numbers by a hash of role
    and text. Null roles and texts are empty; rows without a ``conv_id`` are left out; repeated rows are turns of
    their own. ``conversations`` may list ids that have no turns at all; they count at the root.

    ``conv_id`` is the smallest id that has the opening, ``parent_conv_id`` that of the node above. ``n_convs`` counts the
    conversations of a node, ``n_children`` the nodes right below it and ``n_leaves`` the nodes without children from
    it on down. ``saved_tokens`` is the text that is stored once instead of for each conversation, in bytes, from the node on
    down. ``ends_sha256`` covers the ids that end at the node.
    """
    spark, folder = turns.sparkSession, new_workspace(turns.sparkSession, "prefix-tree")

    def store(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = store(blocks_of(turns, turns if conversations is None else conversations), "blocks")
    # A node belongs to its smallest conversation. From its first own node on, all nodes of a conversation are its own.
    first = openings(blocks, "min(conv_id) AS conv_id, max(turns) AS longest")
    owners = store(first.groupBy("conv_id").agg(F.min("before").alias("shared"), F.max((F.col("longest") == F.col("depth")).cast("int")).alias("leaf")), "owners")
    known = blocks.join(owners, "conv_id", "left").withColumns({"shared": F.coalesce("shared", "bytes"), "leaf": F.coalesce("leaf", F.lit(0))})
    # Conversations share what lies above their own nodes. The smallest ``shared`` of a node is that of its owner.
    nodes = store(openings(known, "min(conv_id) AS conv_id, count(*) AS n_convs, sum(leaf) AS n_leaves, sum(shared) - min(shared) AS shared"), "nodes")

    keys = ["node1", "node2"]
    above = nodes.select("node1", "node2", F.col("conv_id").alias("parent_conv_id")).withColumnsRenamed({"node1": "parent1", "node2": "parent2"})
    children = nodes.where("depth > 0").groupBy(F.col("parent1").alias("node1"), F.col("parent2").alias("node2")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = digests_of_ids(blocks.where("block = 0").select(F.col("e1").alias("node1"), F.col("e2").alias("node2"), "conv_id"))
    return nodes.join(children, keys, "left").join(ends, keys, "left").join(above, ["parent1", "parent2"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of openings of the stored conversations."""
    return prefix_tree(spark.read.parquet(f"{data_dir}/conversations.parquet"))
