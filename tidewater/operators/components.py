"""Connected components of a graph given as pairs of long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored


def components(pairs: DataFrame) -> DataFrame:
    """``node, root`` for every node of the pairs ``a, b`` but the roots, where the
    root is the least id of the component.

    Each round ties a node's greater neighbours, then its smaller ones, to the
    least id around it, until every component is a star.  Rounds grow with the
    logarithm of the longest chain, and each is stored, so none is computed twice.
    """
    edges = stored(pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "components")
    before = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        both = edges.union(edges.select("b", "a"))
        around = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        greater = (both.join(around, "a").filter("b > a")
                   .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        around = greater.groupBy("a").agg(F.min("b").alias("least"))
        tied = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        edges = stored(greater.join(around, "a").select(tied.alias("a"), F.col("least").alias("b")).distinct(),
                       "components")
