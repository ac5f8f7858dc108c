"""Groups of owners whose sets of items overlap, and items that owners have together."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.components import components
from tidewater.operators.skew import join_busy_keys
from tidewater.session import stored

#: Items are dealt into so many blocks at least, more if a block would hold more rows than this.
LEAST_BLOCKS, ROWS_PER_BLOCK = 8, 8_000_000
FOUND = pa.schema([(c, pa.int32()) for c in ("block", "place", "other_block", "other_place")] + [("owners", pa.int64())])


def _shared_twice(sets: DataFrame) -> DataFrame:
    """``a, b`` (a < b) for every two sets with two items or more in common.

    ``sets`` has ``owner, item`` and the owner's ``commonest`` item.  Of two shared items
    one is not the commonest of either set, so only the others are joined: the items that
    most sets hold rarely bring pairs together by themselves.
    """
    rarer = sets.where("item <> commonest")
    left, right = (rarer.select("item", F.col("owner").alias(o), F.col("commonest").alias(f"{o}_commonest")) for o in "ab")
    pairs = stored(join_busy_keys(left, right, ["item"]).where("a < b").groupBy("a", "b", "a_commonest", "b_commonest")
                   .agg(F.count("*").alias("shared")), "overlap-pairs")
    is_sure = (F.col("shared") > 1) | (F.col("a_commonest") == F.col("b_commonest"))
    # The second shared item may be the commonest of one set and a rarer one of the other.
    crossed = F.array(F.struct(F.col("a").alias("owner"), F.col("b_commonest").alias("item")),
                      F.struct(F.col("b").alias("owner"), F.col("a_commonest").alias("item")))
    found = pairs.where(~is_sure).select("a", "b", F.inline(crossed)).join(rarer, ["owner", "item"], "left_semi")
    return pairs.where(is_sure).select("a", "b").unionByName(found.select("a", "b").distinct())


def overlapping_owners(members: DataFrame) -> DataFrame:
    """``owner, group_id, members, linked`` for every owner linked to another.

    ``members`` has ``owner, item`` (long ids); repeated rows and rows with a null make no
    difference.  Two owners are linked when they have at least two items in common.  A group is what links
    connect, named by its least owner; ``linked`` counts an owner's direct links.

    Owners with equal sets are compared as one and counted by their number, so a
    crowd that does the same thing costs no more than one of it.
    """
    members = members.dropna(subset=["owner", "item"]).select("owner", "item").distinct()
    spread = members.groupBy("item").agg(F.count("*").alias("owners")).where("owners > 1")
    members = stored(members.join(spread, "item"), "overlap-members")
    sets = members.groupBy("owner").agg(
        F.max_by("item", F.struct("owners", "item")).alias("commonest"), F.count("*").alias("items"),
        F.bit_xor(F.xxhash64("item")).alias("hash"), F.bit_xor(F.xxhash64("item", F.lit(1))).alias("other_hash")).where("items > 1")
    same = ["items", "hash", "other_hash"]
    firsts = sets.groupBy(same).agg(F.min("owner").alias("first"), F.count("*").alias("size"), F.first("commonest").alias("commonest"))
    firsts = stored(firsts, "overlap-sets")

    links = stored(_shared_twice(members.join(firsts.select(F.col("first").alias("owner"), "commonest"), "owner")), "overlap-links")
    sizes = firsts.select(F.col("first").alias("b"), "size")
    linked = (links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).join(sizes, "b")
              .groupBy(F.col("a").alias("first")).agg(F.sum("size").alias("others")))
    roots = components(links).select(F.col("node").alias("first"), "root")
    grouped = stored(firsts.join(linked, "first", "left").join(roots, "first", "left").select(
        *same, "size", F.coalesce("root", "first").alias("group_id"),
        (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("linked")).where("linked > 0"), "overlap-groups")
    totals = grouped.groupBy("group_id").agg(F.sum("size").alias("members"))
    return (sets.select("owner", *same).join(grouped, same).join(totals, "group_id")
            .select("owner", "group_id", "members", "linked"))


def _best_shared(mine: pa.ListArray, theirs: pa.ListArray, k: int, same_block: bool) -> tuple[np.ndarray, ...]:
    """Each item of one block with its ``k`` best of the other.  Row by row, the arrays hold what one owner has of each."""
    ends = theirs.offsets.to_numpy()
    baskets = np.split(theirs.values.to_numpy().astype(np.intp)[:ends[-1]], ends[:-1])[1:]
    items, owners = mine.flatten().to_numpy(), np.repeat(np.arange(len(mine)), np.diff(mine.offsets.to_numpy()))
    order = np.argsort(items, kind="stable")
    places, starts = np.unique(items[order], return_index=True)
    found = []
    for place, held_by in zip(places.tolist(), np.split(owners[order], starts[1:])):
        shared = np.bincount(np.concatenate([baskets[i] for i in held_by.tolist()]))
        if same_block:
            shared[place] = 0
        least = np.partition(shared, -k)[-k] if len(shared) > k else 1
        others = np.flatnonzero(shared >= max(least, 1))
        others = others[np.argsort(-shared[others], kind="stable")][:k]
        found.append((np.full(len(others), place), others, shared[others]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _shared_in_cell(k: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """For two blocks of items, the ``k`` best partners that each item has in the other block."""
    def run(key: tuple, cell: pa.Table) -> pa.Table:
        blocks = [v.as_py() for v in key]
        sides = [cell[c].combine_chunks() for c in ("items", "others")]
        same = blocks[0] == blocks[1]
        ways = []
        for a, b in [(0, 1)] if same else [(0, 1), (1, 0)]:
            place, other_place, owners = _best_shared(sides[a], sides[b], k, same)
            columns = [np.full(len(place), blocks[a]), place, np.full(len(place), blocks[b]), other_place, owners]
            ways.append(pa.table(columns, names=FOUND.names).cast(FOUND))
        return pa.concat_tables(ways)
    return run


def most_shared(members: DataFrame, k: int) -> DataFrame:
    """``item, rank, other_item, owners``: for each item the ``k`` others that most of its owners also have.

    ``members`` has ``owner, item``; repeated rows and rows with a null make no difference, and
    ties go by the other item.  Two items that many owners have bring one pair per owner, far more
    than there are rows.  Items are therefore dealt into blocks, and each two blocks meet in a
    task that adds up its pairs in place and returns only the best of them.
    """
    blocks = max(LEAST_BLOCKS, math.ceil(members.count() / ROWS_PER_BLOCK))
    members = members.dropna(subset=["owner", "item"]).select("owner", "item").distinct()
    in_order = Window.partitionBy("block").orderBy("item")
    places = stored(members.select("item").distinct().withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"))
                    .withColumn("place", F.row_number().over(in_order) - 1), "overlap-places")
    sets = members.join(places, "item").groupBy("owner", "block").agg(F.collect_list("place").alias("items"))
    cells = (sets.join(sets.toDF("owner", "other_block", "others"), "owner").where("block <= other_block").drop("owner")
             .repartition(blocks * (blocks + 1) // 2, "block", "other_block"))
    found = cells.groupBy("block", "other_block").applyInArrow(
        _shared_in_cell(k), "block int, place int, other_block int, other_place int, owners long")
    best = Window.partitionBy("block", "place").orderBy(F.col("owners").desc(), "other_item")
    return (found.join(places.toDF("other_item", "other_block", "other_place"), ["other_block", "other_place"])
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(places, ["block", "place"]).select("item", "rank", "other_item", "owners"))
