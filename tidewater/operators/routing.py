"""Routing events: split by a predicate, merge tagged streams, divert late rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import col_, floor_time
from tidewater.operators.ordered import chunk_rows, running_max

MAIN_TAG = "Stream-1"
SIDE_TAG = "Stream-2"
MAIN_LABEL = "Customer Records in Trail"
SIDE_LABEL = "Sales Rep Records in Trail"


def split_by(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """(rows where the condition holds, all other rows, null included)."""
    hit = F.coalesce(condition, F.lit(False))
    return df.where(hit), df.where(~hit)


def is_customer(entity: str | Column = "entity") -> Column:
    """The main-branch predicate of the audit router: entity exactly Customer."""
    return col_(entity).eqNullSafe(F.lit("Customer"))


def labelled_branches(events: DataFrame, entity: str = "entity") -> DataFrame:
    """Every event with the label under which its branch is monitored."""
    label = F.when(is_customer(entity), F.lit(MAIN_LABEL)).otherwise(F.lit(SIDE_LABEL))
    return events.withColumn("label", label)


def merge_tagged(main: DataFrame, side: DataFrame, main_cols: list[str], side_cols: list[str],
                 main_tag: str = MAIN_TAG, side_tag: str = SIDE_TAG) -> DataFrame:
    """Bag union of two branches of different shape, each row tagged with its
    branch.  ``main_cols`` and ``side_cols`` are projected to one shape."""
    m = main.select(F.lit(main_tag).alias("stream_tag"), *main_cols)
    s = side.select(F.lit(side_tag).alias("stream_tag"), *side_cols)
    return m.unionByName(s)


def watermark_before_arrival(df: DataFrame, event_time: str, arrival: str, out: str = "watermark",
                             chunks: int | None = None) -> DataFrame:
    """Add, for each row, the greatest event time among rows that arrived
    strictly earlier (null when none did): the event-time watermark a
    zero-delay stream has reached when the row arrives.

    A running maximum in arrival order over the whole input; it runs as a
    chunked ordered scan, so no single task sees every row.
    """
    with_us = df.withColumn("_arrival_us", F.unix_micros(F.col(arrival)))
    chunked = chunk_rows(with_us, [], ["_arrival_us"], chunks)
    return (running_max(chunked, [], ["_arrival_us"], event_time, out, strictly_before="_arrival_us")
            .drop("_arrival_us", "_chunk"))


def is_late(event_time: str, watermark: str, window_seconds: int = 1) -> Column:
    """A row is late when the end of its window is at or before the
    watermark."""
    end = F.timestamp_micros(F.unix_micros(floor_time(event_time, window_seconds))
                             + F.lit(window_seconds * 1_000_000))
    return F.coalesce(end <= F.col(watermark), F.lit(False))
