"""Ordered scans per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(user).orderBy(time)`` puts every row of a user in
one task, so a user that holds a third of the data serialises a third of the
job.  Here the rows are range-partitioned on ``(keys, order)`` into chunks of
bounded size: a hot key is split over many consecutive chunks, and equal sort
keys never straddle two chunks.  Window functions then run per
``(keys, chunk)``, and the only thing a chunk needs from earlier chunks (a
running total, a last row, a running maximum) is carried in with a join.

Only the first key of a chunk can continue from an earlier chunk, so each
carry table holds at most one row per chunk.  That bound (the number of
chunks, not the data volume) is what makes broadcasting it safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

CHUNK = "_chunk"


def chunk_rows(df: DataFrame, keys: list[str], order: list[str], chunks: int | None = None) -> DataFrame:
    """Range-partition rows on ``keys + order``, label each with its chunk and
    materialise the result.

    Range bounds come from sampling, and a sample of shuffled input can differ
    between two executions of the same plan.  The chunked rows are read by
    more than one branch (local windows and carry tables), so they are written
    once with ``checkpoint`` to the shared checkpoint folder: every branch then
    sees the same chunks, and a lost executor recomputes nothing upstream.
    Project ``df`` to the columns the scan needs before calling.

    ``chunks`` defaults to ``spark.sql.shuffle.partitions``; size it so that a
    chunk fits one task.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *keys, *order)
            .withColumn(CHUNK, F.spark_partition_id())
            .checkpoint(eager=True))


def _join_carry(df: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a carry table (at most one row per chunk) on keys and chunk."""
    c = carry.select(*[F.col(k).alias(f"_ck_{k}") for k in keys], F.col(CHUNK).alias("_ck_chunk"),
                     *[F.col(x) for x in carry.columns if x not in keys and x != CHUNK])
    cond = [F.col(CHUNK) == F.col("_ck_chunk")] + [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in keys]
    joined = df.join(F.broadcast(c), reduce(lambda a, b: a & b, cond), "left")
    return joined.drop("_ck_chunk", *[f"_ck_{k}" for k in keys])


def _chunk_window(keys: list[str], order: list[str]) -> Window:
    return Window.partitionBy(*keys, CHUNK).orderBy(*order)


def _earlier_chunks(keys: list[str]) -> Window:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    return w.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)


def running_sum(chunked: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                peers: bool = True) -> DataFrame:
    """Running sum of ``value`` per key in ``order``.

    With ``peers`` rows equal on all order columns share one total (a RANGE
    frame); otherwise each row adds itself in turn.
    """
    w = _chunk_window(keys, order)
    w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers
         else w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.withColumn("_local", F.sum(value).over(w))
    carry = (chunked.groupBy(*keys, CHUNK).agg(F.sum(value).alias("_chunk_total"))
             .withColumn("_offset", F.sum("_chunk_total").over(_earlier_chunks(keys)))
             .where(F.col("_offset").isNotNull())
             .select(*keys, CHUNK, "_offset"))
    return (_join_carry(local, carry, keys)
            .withColumn(out, F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0)))
            .drop("_local", "_offset"))


def previous_row(chunked: DataFrame, keys: list[str], order: list[str], cols: list[str],
                 prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the key's previous row in ``order``
    (null for the key's first row)."""
    w = _chunk_window(keys, order)
    local = chunked.select("*", *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols],
                           (F.row_number().over(w) == 1).alias("_first"))
    last = (chunked.groupBy(*keys, CHUNK)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")))
    carry = (last.withColumn("_carry", F.lag("_last").over(
                (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(CHUNK)))
             .where(F.col("_carry").isNotNull())
             .select(*keys, CHUNK, "_carry"))
    joined = _join_carry(local, carry, keys)
    return (joined.select("*", *[F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}"))
                                 .alias(f"{prefix}{c}") for c in cols])
            .drop("_first", "_carry", *[f"_lag_{c}" for c in cols]))


def running_max(chunked: DataFrame, keys: list[str], order: list[str], value: str | Column, out: str,
                strictly_before: str | None = None) -> DataFrame:
    """Running maximum of ``value`` per key in ``order``.

    With ``strictly_before`` (a single integral order column) the maximum is
    over rows whose value of that column is strictly smaller, so rows tied on
    it see only what came before all of them.
    """
    v = F.col(value) if isinstance(value, str) else value
    chunked = chunked.withColumn("_v", v)
    if strictly_before:
        w = Window.partitionBy(*keys, CHUNK).orderBy(strictly_before).rangeBetween(Window.unboundedPreceding, -1)
    else:
        w = _chunk_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumn("_local", F.max("_v").over(w))
    carry = (chunked.groupBy(*keys, CHUNK).agg(F.max("_v").alias("_chunk_max"))
             .withColumn("_carry", F.max("_chunk_max").over(_earlier_chunks(keys)))
             .where(F.col("_carry").isNotNull())
             .select(*keys, CHUNK, "_carry"))
    return (_join_carry(local, carry, keys)
            .withColumn(out, F.greatest("_local", "_carry"))
            .drop("_v", "_local", "_carry"))


def sessionize(df: DataFrame, keys: list[str], time_col: str, gap_ms: int, tie_break: list[str] | None = None,
               chunks: int | None = None) -> DataFrame:
    """Add ``session_start``: a key's rows sorted by time form one session
    while each gap to the previous row is at most ``gap_ms``."""
    order = [time_col] + list(tie_break or [])
    chunked = chunk_rows(df, keys, order, chunks)
    with_prev = previous_row(chunked, keys, order, [time_col], prefix="_prev_")
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col(f"_prev_{time_col}"))
    marked = with_prev.withColumn(
        "_start", F.when(F.col(f"_prev_{time_col}").isNull() | (gap > gap_ms * 1000), F.col(time_col)))
    return running_max(marked, keys, order, "_start", "session_start").drop("_start", f"_prev_{time_col}", CHUNK)
