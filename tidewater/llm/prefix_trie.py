"""What conversations have in common at their beginnings, as a trie of prefixes.

A node stands for one sequence of first turns, and its members are the
conversations that start with it.  The trie tells how much text a prefix cache or
shared training batches would save.

A prefix is known by a digest that each turn extends, so equal prefixes meet in one
aggregation.  Totals over subtrees are then summed in shards: a node with at most
about the square root of all conversations as members is light, and the subtree
below the first light node of a path lies in one shard.  A shard's nodes get the slots
of a minimal perfect hash over their digests, their counts lie in flat arrays, and
the arrays are added up from the deepest level to the shard's tops through the slots
of the parents.  The few heavy nodes above are summed last, in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import slices, whole_groups
from tidewater.session import stored

ROOT = bytes(16)

STEPS = "conv_id long, depth long, node binary, parent binary, n_chars long, ends boolean"
TOTALS = "node binary, parent_conv long, n_children long, n_leaves long, saved long"


def _steps(turns: DataFrame) -> DataFrame:
    """Every conversation's way through the trie: one row for the root and one for each turn."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()),
                        ("n_chars", pa.int64()), ("ends", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in slices(batches):
            rows = []
            for conv_id, is_turn, role, text in zip(*(batch.column(c).to_pylist()
                                                      for c in ("conv_id", "is_turn", "role", "text"))):
                if last is None or last[0] != conv_id:
                    if last:
                        rows.append((*last, True))
                    last = (conv_id, 0, ROOT, None, 0)
                if is_turn:
                    rows.append((*last, False))
                    said = f"{len(role)}:{role}{text}".encode()
                    node = hashlib.blake2b(last[2] + said, digest_size=16).digest()
                    last = (conv_id, last[1] + 1, node, last[2], len(text))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*last, True), schema.types)], schema=schema)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    return ordered.mapInArrow(run, STEPS)


def _words(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys[:, 0] + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for word in (keys[:, 1], np.uint64(level)):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) ^ word
    return x ^ (x >> np.uint64(32))


class Slots:
    """A minimal perfect hash: ``n`` distinct digests take the slots 0 to n-1.

    Each level is a bit array in which a digest owns the bit that no other one hits; the
    rest go on to the next level.  A slot is the number of bits set before.  Each slot
    keeps its digest, so digests that are not in the table are told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, taken, left = [], 0, keys
        while len(left):
            at = _mixed(left, len(self.levels)) % np.uint64(2 * len(left))
            alone = np.bincount(at.astype(np.int64), minlength=2 * len(left)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            left = left[~alone[at]]
        self.keys = keys
        slots = self.find(keys, verify=False)
        self.keys = np.empty_like(keys)
        self.keys[slots] = keys

    def find(self, keys: np.ndarray, verify: bool = True) -> np.ndarray:
        """The slot of each key, -1 for keys that the table does not hold."""
        slots, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, before) in enumerate(self.levels):
            at = _mixed(keys[left], level) % np.uint64(len(alone))
            hit = alone[at]
            slots[left[hit]] = before[at[hit]]
            left = left[~hit]
        if verify:
            slots[(self.keys[slots] != keys).any(axis=1)] = -1
        return slots


def _totals(nodes: DataFrame) -> DataFrame:
    """Sums over the subtree of every node, within the shards that ``top`` names.

    ``children``, ``leaves`` and ``below`` are what a node gets from other shards.
    """
    schema = pa.schema([("node", pa.binary()), *((n, pa.int64()) for n in ("parent_conv", "n_children", "n_leaves", "saved"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["top"]):
            keys = _words(table.column("node").to_pylist())
            slots = Slots(keys)
            own = slots.find(keys)

            def flat(name: str) -> np.ndarray:
                values = np.empty(len(own), np.int64)
                values[own] = table.column(name).to_numpy()
                return values

            parent = np.empty(len(own), np.int64)
            parent[own] = slots.find(_words([p or b"\xff" * 16 for p in table.column("parent").to_pylist()]))
            depth, conv, inside = flat("depth"), flat("conv_id"), parent >= 0
            children = flat("children") + np.bincount(parent[inside], minlength=len(own))
            leaves = flat("leaves") + (children == 0)
            saved = flat("below") + (flat("n_convs") - 1) * flat("n_chars")
            deepest_first = np.argsort(-depth, kind="stable")
            for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1):
                level = level[inside[level]]
                np.add.at(leaves, parent[level], leaves[level])
                np.add.at(saved, parent[level], saved[level])
            of_parent = pa.array(conv[parent], mask=~inside)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k.tobytes() for k in slots.keys]), of_parent, *map(pa.array, (children, leaves, saved))],
                schema=schema)

    return nodes.repartition("top").sortWithinPartitions("top").mapInArrow(run, TOTALS)


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids ``conv_id`` of every ``node``.

    Ranges of ids are joined to texts side by side; one hash then takes a node's texts in order.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: dict[bytes, list[int]] = {}
            for node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(node, []).append(conv_id)
            if runs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(runs)), pa.array([ids[0] for ids in runs.values()]),
                     pa.array([",".join(map(str, ids)) for ids in runs.values()])], ["node", "first", "ids"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in slices(batches):
            done = []
            for node, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == last:
                    digest.update(b",")
                else:
                    done += [(last, digest.hexdigest())] if digest else []
                    last, digest = node, hashlib.sha256()
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = (ends.select("node", "conv_id").repartitionByRange(parts, "node", "conv_id")
             .sortWithinPartitions("node", "conv_id").mapInArrow(joined, "node binary, first long, ids string"))
    return (texts.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(hashed, "node binary, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
               turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The trie over all conversations, one row per node.

    ``conversations`` adds the ids of conversations that may have no turn; they belong to
    the root alone.  Turns are ordered by turn, then role, then text, so ties and
    repeated rows have one defined order; a null turn comes first.  Null roles and texts count
    as empty.  Turns without a conversation id belong to no conversation.  Without
    conversations there is no node.  Other columns play no part.

    Returns, with a node named by its smallest member and its depth: ``conv_id, depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.
    ``saved_tokens`` are the characters of last turns that members after the first repeat,
    and ``n_leaves`` the childless nodes, both over the whole subtree.  ``ends_sha256``
    covers the ids of the members that end at the node.

    A task holds one conversation's part of the trie, or the heavy nodes: as many as the
    longest conversation has turns, times the square root of the number of conversations.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.lit(True).alias("is_turn"),
                        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).cast("long").alias("conv_id"), F.lit(False).alias("is_turn"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    steps = stored(_steps(rows.filter("conv_id IS NOT NULL")), "trie-steps")

    nodes = stored(steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars")), "trie-nodes")
    root = nodes.filter("depth = 0").first()
    heavy_from = isqrt(root.n_convs if root else 0) + 1
    heavy, light = nodes.filter(F.col("n_convs") > heavy_from), nodes.filter(F.col("n_convs") <= heavy_from)

    none = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "below")]
    tops = (steps.join(heavy.select("node"), "node", "left_anti").groupBy("conv_id")
            .agg(F.min(F.struct("depth", "node")).getField("node").alias("top")))
    below = stored(_totals(light.join(tops, "conv_id").select("*", *none)), "trie-shards")

    from_shards = (below.filter("parent_conv IS NULL").join(light.select("node", "parent"), "node").groupBy("parent")
                   .agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("below"))
                   .withColumnRenamed("parent", "node"))
    above = _totals(heavy.join(from_shards, "node", "left").fillna(0, ["children", "leaves", "below"])
                    .withColumn("top", F.lit(ROOT)))

    parents = heavy.select(F.col("node").alias("parent"), F.col("conv_id").alias("heavy_conv"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (nodes.join(below.union(above), "node").join(parents, "parent", "left")
            .join(_id_digests(steps.filter("ends")), "node", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv", "heavy_conv").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", nothing).alias("ends_sha256")))
