"""Joins whose busy keys are dealt out over many tasks.

A frequent-items sketch of each side finds the keys that hold too many rows for one
task.  The rows of such a key are cut into parts on both sides, and each part of one side
meets each part of the other in a task of its own: every pair comes out once.  Other
keys are joined as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored

#: So many of a side's busiest keys are found; any with over a thousandth of its rows is among them.
MOST_HOT_KEYS = 1000
TRACKED_KEYS = 10_000


def _busy(side: DataFrame, name: str, rows_per_task: int) -> DataFrame:
    """``side, _code, parts``: each busy key and into how many parts this side's rows are cut."""
    top = side.agg(F.expr(f"approx_top_k(_code, {MOST_HOT_KEYS}, {TRACKED_KEYS})").alias("top"))
    return (top.select(F.inline("top")).where(F.col("count") > rows_per_task)
            .select(F.lit(name).alias("side"), F.col("item").alias("_code"), F.ceil(F.col("count") / rows_per_task).alias("parts")))


def join_busy_keys(left: DataFrame, right: DataFrame, keys: list[str], rows_per_task: int = 100_000) -> DataFrame:
    """Inner equi-join on ``keys``; apart from them the sides have no column name in common."""
    code = F.xxhash64(*keys).alias("_code")
    left, right = (stored(side.select("*", code), "join-side") for side in (left, right))
    busy = _busy(left, "left", rows_per_task).union(_busy(right, "right", rows_per_task)).collect()
    if not busy:
        return left.drop("_code").join(right.drop("_code"), keys)
    parts = {(r.side, r["_code"]): r.parts for r in busy}
    hot = left.sparkSession.createDataFrame([(c, parts.get(("left", c), 1), parts.get(("right", c), 1)) for c in {c for _, c in parts}],
                                            "_code long, _n_left int, _n_right int")

    def dealt(side: DataFrame, own: str, other: str, own_at: str, other_at: str) -> DataFrame:
        place = F.pmod(F.xxhash64(F.lit(own), *[c for c in side.columns if c != "_code"]), F.col(own))
        # at most MOST_HOT_KEYS keys of each side
        rows = side.join(F.broadcast(hot), "_code", "left").fillna(1, ["_n_left", "_n_right"])
        return (rows.withColumn(own_at, place.cast("int"))
                .withColumn(other_at, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .drop("_n_left", "_n_right", "_code"))

    cells = ["_left_part", "_right_part"]
    return (dealt(left, "_n_left", "_n_right", *cells).join(dealt(right, "_n_right", "_n_left", *reversed(cells)), [*keys, *cells])
            .drop(*cells))
