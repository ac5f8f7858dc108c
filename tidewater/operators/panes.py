"""Sliding windows that count each row once.

Rows are first counted per pane, the widest step that divides both the window's
length and its slide.  A window is then put together from the panes it covers, by
cutting time into blocks as long as a window: a window reaches from somewhere in one
block into the next, so it is a tail of the first and a head of the second.  Tails and
heads are running totals over the panes, whatever the window's length, and a block
is all that a task must hold of a busy key.

Between two changes all windows hold the same rows.  They stay one row (a *run*)
until somebody asks for single windows.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import floor_time

def window_runs(df: DataFrame, time_col: str, size_s: int, slide_s: int, keys: list[str] | None = None,
                range_col: str | None = None) -> DataFrame:
    """Runs of neighbouring windows with the same rows.

    Windows are ``size_s`` long, half-open and start at every multiple of ``slide_s``
    since the epoch.  A run has its ``first_start`` and ``last_start`` in epoch seconds, the
    number ``n`` of rows and their least and greatest ``range_col`` (a timestamp, by default
    the time itself), ``low`` and ``high``.
    Rows without a time are left out.
    """
    keys, pane = keys or [], gcd(size_s, slide_s)
    at = F.unix_seconds(floor_time(time_col, pane))
    panes = (df.where(F.col(time_col).isNotNull()).groupBy(*keys, at.alias("_pane"))
             .agg(F.count(F.lit(1)).alias("n"), F.min(range_col or time_col).alias("low"),
                  F.max(range_col or time_col).alias("high")))

    own = F.struct("n", "low", "high")
    begins = F.col("_pane") - F.pmod("_pane", F.lit(size_s))
    none = F.lit(None).cast("struct<n:long,low:timestamp,high:timestamp>")
    changes = F.array(
        F.struct(begins.alias("_block"), begins.alias("_at"), none.alias("_leaves"), none.alias("_enters")),
        F.struct(begins.alias("_block"), (F.col("_pane") + pane).alias("_at"), own.alias("_leaves"), none.alias("_enters")),
        F.struct((begins - size_s).alias("_block"), (F.col("_pane") - size_s + pane).alias("_at"), none.alias("_leaves"),
                 own.alias("_enters")))
    rows = panes.select(*keys, F.inline(changes))

    block = Window.partitionBy(*keys, "_block")
    tail = block.orderBy(F.col("_at").desc()).rangeBetween(Window.unboundedPreceding, -1)
    head = block.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = {"n": F.coalesce(F.sum("_leaves.n").over(tail), F.lit(0)) + F.coalesce(F.sum("_enters.n").over(head), F.lit(0)),
            "low": F.least(F.min("_leaves.low").over(tail), F.min("_enters.low").over(head)),
            "high": F.greatest(F.max("_leaves.high").over(tail), F.max("_enters.high").over(head))}
    until = F.coalesce(F.lead("_at").over(block.orderBy("_at")), F.col("_block") + size_s)
    runs = rows.select(*keys, "_at", until.alias("_until"), *[c.alias(name) for name, c in both.items()])
    first = F.col("_at") + F.pmod(-F.col("_at"), F.lit(slide_s))
    last = F.col("_until") - pane
    return (runs.where(F.col("n") > 0)
            .select(*keys, first.alias("first_start"), (last - F.pmod(last, F.lit(slide_s))).alias("last_start"), "n", "low", "high")
            .where("first_start <= last_start"))


def sliding_summary(df: DataFrame, time_col: str, size_s: int, slide_s: int, count_col: str = "events",
                    min_col: str = "min_event", max_col: str = "max_event", keys: list[str] | None = None,
                    range_col: str | None = None) -> DataFrame:
    """Count and time range of every non-empty sliding window (and key)."""
    starts = F.explode(F.sequence("first_start", "last_start", F.lit(slide_s).cast("long")))
    return (window_runs(df, time_col, size_s, slide_s, keys, range_col)
            .select(*(keys or []), starts.alias("_start"), "n", "low", "high")
            .select(*(keys or []), F.timestamp_seconds("_start").alias("window_start"),
                    F.timestamp_seconds(F.col("_start") + size_s).alias("window_end"),
                    F.col("n").alias(count_col), F.col("low").alias(min_col), F.col("high").alias(max_col)))


def busiest_window(df: DataFrame, keys: list[str], time_col: str, size_s: int, slide_s: int = 1) -> DataFrame:
    """Per key, its rows (``events``), the most that one window holds (``peak_events``)
    and the start of the latest such window (``peak_start``).  ``slide_s`` divides ``size_s``."""
    runs = window_runs(df, time_col, size_s, slide_s, keys)
    in_windows = F.sum(F.col("n") * ((F.col("last_start") - F.col("first_start")) / slide_s + 1).cast("long"))
    peak = F.max(F.struct("n", "last_start"))
    return (runs.groupBy(*keys).agg(in_windows.alias("_in_windows"), peak.alias("_peak"))
            # every row lies in as many windows as slides fit into one
            .select(*keys, F.expr(f"_in_windows div {size_s // slide_s}").alias("events"),
                    F.col("_peak.n").alias("peak_events"), F.timestamp_seconds("_peak.last_start").alias("peak_start")))
