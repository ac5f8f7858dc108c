"""A Merkle manifest of a table: one root digest that vouches for every row.

Each row has a digest.  Within a group the digests, in row order, are hashed
``FAN_OUT`` at a time, level by level, until one is left; the groups' digests are
hashed to one root in the same way.

Only every third level is stored.  What lies between two stored levels is a tile:
an aligned subtree of at most 512 nodes, which a task hashes again when it needs
the nodes inside.  Proofs are made from the root down, tile by tile: a tile gets
the siblings that its top has above it, adds those inside it, and forgets its
inner nodes.  So no task holds more than a tile and the path above it, whatever the
size of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import whole_groups
from tidewater.session import stored

FAN_OUT = 8
#: Levels from one stored level to the next.
STORED_EVERY = 3
TILE = FAN_OUT ** STORED_EVERY

NODES = "grp string, pos long, size long, digest string"
PATHS = "grp string, pos long, path array<string>, subroot string"
PROOFS = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


@dataclass
class Manifest:
    """The stored levels of every group's tree and of the tree over the groups."""
    root: str | None
    groups: list[DataFrame]
    top: list[DataFrame]


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of the row's values: each ``-`` if null, else its length in bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Rows with their place ``pos`` in the group ``grp`` and the group's ``size``.

    Ranges of rows are numbered side by side; a table with one row for each range and
    group then says how many rows come before.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(rows.repartitionByRange(parts, "grp", *order).sortWithinPartitions("grp", *order)
                  .withColumn("row_no", F.monotonically_increasing_id())
                  .withColumn("chunk", F.shiftright("row_no", 33)), "manifest-order")
    group = Window.partitionBy("grp")
    before = (rows.groupBy("grp", "chunk").agg(F.min("row_no").alias("first"), F.count("*").alias("n"))
              .select(F.col("grp").alias("of_grp"), F.col("chunk").alias("of_chunk"),
                      (F.sum("n").over(group.orderBy("chunk")) - F.col("n") - F.col("first")).alias("shift"),
                      F.sum("n").over(group).alias("size")))
    same = (F.col("chunk") == F.col("of_chunk")) & F.col("grp").eqNullSafe(F.col("of_grp"))
    return (rows.join(before, same).withColumn("pos", F.col("row_no") + F.col("shift"))
            .drop("row_no", "chunk", "of_grp", "of_chunk", "shift"))


def _height(size: int) -> int:
    """Levels from a stored level of ``size`` nodes to the next stored one, or to its root."""
    height = 0
    while size > 1 and height < STORED_EVERY:
        size, height = -(-size // FAN_OUT), height + 1
    return height


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """A tile's nodes, from the stored ones up to its top."""
    levels = [digests]
    for _ in range(_height(size)):
        below = levels[-1]
        levels.append([_hash("".join(below[i:i + FAN_OUT])) for i in range(0, len(below), FAN_OUT)])
    return levels


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    for table in whole_groups(batches, ["grp", "tile"]):
        columns = {name: table.column(name).to_pylist() for name in table.column_names}
        keys = list(zip(columns["grp"], columns["tile"]))
        edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for start, stop in zip(edges, edges[1:]):
            if columns["pos"][stop - 1] >= 0:  # an empty table leaves a path without nodes
                yield {name: values[start:stop] for name, values in columns.items()}


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2048) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _by_tile(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("grp", "tile").sortWithinPartitions("grp", "tile", "pos")


def _next_stored(nodes: DataFrame) -> DataFrame:
    schema = pa.schema([("grp", pa.string()), ("pos", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tops() -> Iterator[tuple]:
            for tile in _tiles(batches):
                size = tile["size"][0]
                yield (tile["grp"][0], tile["tile"][0], -(-size // FAN_OUT ** _height(size)),
                       _levels(tile["digest"], size)[-1][0])
        return _batches(tops(), schema)

    tiles = nodes.filter("size > 1").selectExpr("grp", f"pos div {TILE} AS tile", "pos", "size", "digest")
    return stored(_by_tile(tiles).mapInArrow(run, NODES), "manifest-level")


def _tree(leaves: DataFrame) -> list[DataFrame]:
    """The stored levels over numbered leaves; a group ends at the level where it has one node."""
    levels = [leaves]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        levels.append(_next_stored(levels[-1]))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """``grp, digest, level`` of every tree's root."""
    found = [nodes.filter("size = 1").select("grp", "digest", F.lit(k).alias("level")) for k, nodes in enumerate(levels)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0]


def build_manifest(rows: DataFrame) -> Manifest:
    """The manifest of ``rows``: ``grp``, ``doc_id``, the row's digest ``leaf``, and any columns that come along.

    Rows are ordered by ``doc_id``, null first; rows with one id by digest, so that
    repeated rows and ties have one defined order.  A null group is a group.  An empty
    table has no root.
    """
    leaves = stored(rows.withColumnRenamed("leaf", "digest"), "manifest-leaves")
    groups = _tree(stored(_in_order(leaves, ["doc_id", "digest"]), "manifest-leaves"))
    names = _roots(groups).select(F.lit(None).cast("string").alias("grp"), F.col("grp").alias("name"), "digest", "level")
    top = _tree(stored(_in_order(names, ["name"]), "manifest-groups"))
    root = _roots(top).first()
    return Manifest(root and root.digest, groups, top)


def _siblings(levels: list[list[str]], i: int) -> list[str]:
    """The digests left and right of node ``i`` in its run, then of its parent, up to the tile's top."""
    sides = []
    for nodes in levels[:-1]:
        first = i - i % FAN_OUT
        sides += ["".join(nodes[first:i]), "".join(nodes[i + 1:first + FAN_OUT])]
        i //= FAN_OUT
    return sides


def _under(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """The nodes by tile, each tile after a row (``pos`` -1) with the path above it."""
    above = parents.select("grp", F.col("pos").alias("tile"), F.lit(-1).cast("long").alias("pos"), "path", "subroot")
    return _by_tile(nodes.withColumn("tile", F.expr(f"pos div {TILE}")).unionByName(above, allowMissingColumns=True))


def _paths(nodes: DataFrame, parents: DataFrame, named: bool = False) -> DataFrame:
    """Every node's path to the root; ``named`` nodes are the roots of groups, which their paths then lead to."""
    strings = pa.list_(pa.string())
    schema = pa.schema([("grp", pa.string()), ("pos", pa.int64()), ("path", strings), ("subroot", pa.string())]
                       + [("level", pa.int32())] * named)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for tile in _tiles(batches):
                levels = _levels(tile["digest"][1:], tile["size"][1])
                for i, digest in enumerate(levels[0]):
                    path = _siblings(levels, i) + tile["path"][0]
                    if named:
                        yield tile["name"][i + 1], 0, path, digest, tile["level"][i + 1]
                    else:
                        yield tile["grp"][0], tile["pos"][i + 1], path, tile["subroot"][0]
        return _batches(found(), schema, 64)

    return stored(_under(nodes, parents).mapInArrow(run, PATHS + ", level int" * named), "manifest-paths")


def _proofs(leaves: DataFrame, parents: DataFrame) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), *((name, pa.string()) for name in
                                                  ("leaf", "subroot", "proof_sha256", "folded_root"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for tile in _tiles(batches):
                levels = _levels(tile["digest"][1:], tile["size"][1])
                for i, leaf in enumerate(levels[0]):
                    path = _siblings(levels, i) + tile["path"][0]
                    node = tile["received"][i + 1]
                    for left, right in zip(path[::2], path[1::2]):
                        node = _hash(left + node + right)
                    yield tile["doc_id"][i + 1], leaf, tile["subroot"][0], _hash("".join(path)), node
        return _batches(found(), schema)

    return _under(leaves, parents).mapInArrow(run, PROOFS)


def check_received(manifest: Manifest) -> DataFrame:
    """Each row's proof, and whether the digest ``received`` for it leads to the root.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``:
    ``proof_sha256`` covers the siblings on the way from the row to the root, from left to
    right on each level; ``folded_root`` is what the received digest and those siblings give.
    """
    spark = manifest.groups[0].sparkSession
    last = len(manifest.top) - 1
    parents = spark.createDataFrame([(None, 0, [], None)], PATHS)
    for k in range(last, 0, -1):
        parents = _paths(manifest.top[k], parents)
    entries = _paths(manifest.top[0], parents, named=True)

    parents = None
    for k in range(len(manifest.groups) - 1, -1, -1):
        ends_here = entries.filter(F.col("level") == k).drop("level")
        above = ends_here if parents is None else parents.union(ends_here)
        if k:
            parents = _paths(manifest.groups[k], above)
    root = F.lit(manifest.root).cast("string")
    return (_proofs(manifest.groups[0], above)
            .select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                    F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")))


def verify_copies(docs: DataFrame, columns: list[str], received: dict[str, str], id_col: str = "doc_id",
                  group_col: str = "lang") -> DataFrame:
    """Check a copy of ``docs`` against the manifest of the originals.

    ``columns`` make up a row's digest; ``received`` names, for those that a copy may
    have changed, the columns that hold the copy's values.  Returns the columns of
    ``check_received``, one row for each row of ``docs``.  Nulls are values of their own,
    texts count whole, and other columns of ``docs``, whatever their names, play no part.
    """
    rows = docs.select(F.col(group_col).cast("string").alias("grp"), F.col(id_col).cast("long").alias("doc_id"),
                       row_digest(columns).alias("leaf"),
                       row_digest([received.get(c, c) for c in columns]).alias("received"))
    return check_received(build_manifest(rows))
