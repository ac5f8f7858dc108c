"""Message topics as sources: live through Spark's Kafka source, or archived
as Parquet tables in the same record layout (key, value, topic, partition,
offset, timestamp).

The Kafka source needs the ``spark-sql-kafka`` package on the cluster's
classpath; the archived form needs nothing and is what the batch reports use.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import floor_time
from tidewater.sources.tables import table_stream


def topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 max_offsets_per_trigger: int | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Records of ``topic`` as a stream.  ``starting='latest'`` reads only
    records produced after the first start; on restart the query's checkpoint,
    not a consumer group, says where to resume."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def replay_offsets(topic: str, partition: int, start: int, n: int | None) -> tuple[str, str]:
    """``startingOffsets`` / ``endingOffsets`` JSON for offsets
    ``[start, start + n)`` of one partition (to the end when ``n`` is None)."""
    begin = json.dumps({topic: {str(partition): start}})
    end = json.dumps({topic: {str(partition): -1 if n is None else start + n}})
    return begin, end


def topic_replay(spark: SparkSession, servers: str, topic: str, partition: int, start: int,
                 n: int | None) -> DataFrame:
    """A slice of one partition read as a batch; other partitions are never
    assigned."""
    begin, end = replay_offsets(topic, partition, start, n)
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("assign", json.dumps({topic: [partition]}))
            .option("startingOffsets", begin).option("endingOffsets", end).load())


def time_index(records: DataFrame, seconds: int = 60) -> DataFrame:
    """``topic, partition, minute, first_offset``: the least offset that was appended in each
    minute (or other step) of a log.  Written once per archived log, it spares
    ``replay_from`` the search through the log."""
    return (records.groupBy("topic", "partition", floor_time("timestamp", seconds).alias("minute"))
            .agg(F.min("offset").alias("first_offset")))


def replay_from(records: DataFrame, moment: datetime, index: DataFrame | None = None, seconds: int = 60) -> DataFrame:
    """Every record from a moment on: in each partition the record with the least offset
    among those appended at or after ``moment``, and all with greater offsets, also those
    with an earlier time.

    With a ``time_index`` only the records of the moment's own minute are searched for the first
    offset; without one the append times of the whole log are.  The least first offset of all
    partitions goes into the scan, so that older files and row groups are skipped.
    """
    at = F.lit(moment).cast("timestamp")
    appended = records.where(F.col("timestamp") >= at)
    if index is not None:
        next_minute = floor_time(at, seconds) + F.make_dt_interval(secs=F.lit(seconds))
        near = appended.where(F.col("timestamp") < next_minute).select("topic", "partition", F.col("offset").alias("first_offset"))
        appended = near.unionByName(index.where(F.col("minute") >= next_minute).drop("minute"))
    else:
        appended = appended.select("topic", "partition", F.col("offset").alias("first_offset"))
    starts = appended.groupBy("topic", "partition").agg(F.min("first_offset").alias("_first")).collect()  # one row a partition
    spark = records.sparkSession
    begins = spark.createDataFrame(starts, "topic string, partition int, _first long")
    least = min((r["_first"] for r in starts), default=0)
    return (records.where(F.col("offset") >= least).join(F.broadcast(begins), ["topic", "partition"])
            .where(F.col("offset") >= F.col("_first")).drop("_first"))


def archived_topic_stream(spark: SparkSession, data_dir: str, table: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """An archived topic replayed as a stream (every record once, resumable
    through the query checkpoint)."""
    return table_stream(spark, data_dir, table, max_files_per_trigger)
