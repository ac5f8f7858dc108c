"""Shards of nearly equal bytes that never split a group of equal texts.

Groups are put in the order of their digests and cut into contiguous shards.
The smallest capacity for which a greedy pass needs no more than the wanted
shards is found by search; each check asks the stored running totals where the
next shard ends, so no list of groups leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import stored

PROBES = 15
SUBSHARDS = 1024


def running_totals(groups: DataFrame) -> DataFrame:
    """``digest, bytes, total`` with the bytes of all groups up to each digest.

    Two levels: 4,096 blocks by leading digits get their offset from a table of
    that bounded size, and within a block a window adds up.  The result is
    stored in order, so a look-up by total reads few row groups.
    """
    groups = groups.withColumn("block", F.substring(F.hex("digest"), 1, 3))
    blocks = groups.groupBy("block").agg(F.sum("bytes").alias("block_bytes"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("block", F.coalesce(F.sum("block_bytes").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("block").orderBy("digest").rowsBetween(Window.unboundedPreceding, 0)
    return stored(groups.repartitionByRange("block")
                  .withColumn("within", F.sum("bytes").over(within))
                  .join(F.broadcast(offsets), "block")
                  .select("digest", "bytes", (F.col("offset") + F.col("within")).alias("total")), "shard-totals")


def _greedy_cuts(totals: DataFrame, capacities: list[int], shards: int, largest: int) -> list[list[int]]:
    """For each capacity, where its shards end when each takes all that fits."""
    ends = [[0] for _ in capacities]
    for _ in range(shards):
        limits = [e[-1] + c for e, c in zip(ends, capacities)]
        near = totals.filter(F.col("total").between(min(limits) - largest, max(limits)))
        found = near.agg(*[F.max(F.when(F.col("total") <= x, F.col("total"))).alias(f"c{i}")
                           for i, x in enumerate(limits)]).first()
        for e, x in zip(ends, found):
            e.append(e[-1] if x is None else max(x, e[-1]))
    return ends


def minimax_cuts(totals: DataFrame, shards: int) -> list[bytes]:
    """The last digest of every shard but the final one, at the smallest capacity
    that holds everything in ``shards`` contiguous shards.

    The search narrows the capacity ``PROBES + 1``-fold per pass.
    """
    total, largest = totals.agg(F.max("total"), F.max("bytes")).first()
    if total is None:
        return []
    low, high = max(-(-total // shards), largest), -(-total // shards) + largest
    best = None
    while best is None or low < high:
        capacities = sorted({low + (high - low) * i // PROBES for i in range(PROBES + 1)})
        ends = _greedy_cuts(totals, capacities, shards, largest)
        first = next(i for i, e in enumerate(ends) if e[-1] == total)
        best, high = ends[first], capacities[first]
        low = capacities[first - 1] + 1 if first else high
    cuts = sorted({e for e in best[1:] if e < total})
    return [bytes(r.digest) for r in totals.filter(F.col("total").isin(cuts)).orderBy("total").collect()] if cuts else []


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its shard and its place in it.

    ``size`` is the UTF-8 length plus one; null texts count as empty.  Equal
    texts share a shard, and the largest shard is as small as contiguous cuts
    allow.  ``slot`` counts from 0 without gaps in every shard.  With fewer
    groups than shards the last shards stay empty; an empty table gives an empty
    result.  ``law`` names what holds (``bytes``); ``grown_shard`` is null, since
    one more shard moves the cuts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_no"), F.col(id_col).alias("doc_id"),
                              F.unhex(F.sha2(text, 256)).alias("digest"),
                              (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32")), "shard-rows")
    totals = running_totals(rows.groupBy("digest").agg(F.sum("size").alias("bytes")))
    shard = F.lit(0)
    for cut in minimax_cuts(totals, shards):
        shard = shard + (F.col("digest") > F.lit(cut)).cast("int")
    placed = rows.withColumn("shard", shard).withColumn("part", F.pmod(F.xxhash64("row_no"), F.lit(SUBSHARDS)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
               .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row_no"))
    return (placed.withColumn("place", place).join(F.broadcast(offsets), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("offset") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
