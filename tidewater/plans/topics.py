"""Health and replay reports over the archived message logs.

The three logs (``audit_log``, ``activity_log``, ``tweet_log``) share the
record envelope (key, value, topic, partition, offset, append timestamp), so
these reports work on any of them; they never decode more than they must.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import time_to_epoch_ms, utc_clock, utc_hour
from tidewater.operators import ordered, panes, windows
from tidewater.operators.decode import parse_object, post_event_time, with_activity, with_audit, with_parsed
from tidewater.plans.activity import DECODED_ACTIVITY_SQL
from tidewater.plans.audit import DECODED_TOPIC_EVENTS_SQL, file_lines, topic_events
from tidewater.plans.posts import good_posts
from tidewater.session import stored
from tidewater.sinks.text import print_in_tasks
from tidewater.sources.tables import read_table
from tidewater.sources.topics import replay_from

#: From when on the logs are replayed unless a caller names another moment.
INCIDENT = datetime(2019, 11, 10, 14, 5, tzinfo=timezone.utc)
LOG_TABLES = ["audit_log", "activity_log", "tweet_log"]


def _logs(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    parts = [read_table(spark, data_dir, t).select(*cols) for t in LOG_TABLES]
    return reduce(DataFrame.unionByName, parts)


def _union_sql(cols: str) -> str:
    return " UNION ALL ".join(f"SELECT {cols} FROM {t}" for t in LOG_TABLES)


def stream_rate_monitor(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Records per source per five-second window of arrival time."""
    sources = [windows.labelled_rate(file_lines(spark, data_dir), "audit_files", "modified_at", seconds)]
    sources += [windows.labelled_rate(read_table(spark, data_dir, t), t, "timestamp", seconds) for t in LOG_TABLES]
    return reduce(DataFrame.unionByName, sources)


STREAM_RATE_MONITOR_SQL = """
WITH a AS (SELECT 'audit_files' AS source, modified_at AS t FROM (SELECT DISTINCT file_name, line_no, modified_at FROM audit_files)
           UNION ALL SELECT 'audit_log', "timestamp" FROM audit_log
           UNION ALL SELECT 'activity_log', "timestamp" FROM activity_log
           UNION ALL SELECT 'tweet_log', "timestamp" FROM tweet_log)
SELECT source, epoch_ms(w) AS window_start, epoch_ms(w + 5000) AS window_end, count(*) AS records
FROM (SELECT source, floor(epoch_ms(t) / 5000)::BIGINT * 5000 AS w FROM a) GROUP BY source, w
"""


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: records, offset range and gaps, null keys and
    values, first and last append."""
    logs = _logs(spark, data_dir, ["topic", "partition", "offset", "key", "value", "timestamp"])
    return (logs.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                 F.min("timestamp").alias("first_append"), F.max("timestamp").alias("last_append"))
            .withColumn("missing_offsets", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
            .select("topic", "partition", "records", "min_offset", "max_offset", "missing_offsets",
                    "null_keys", "null_values", "first_append", "last_append"))


TOPIC_PARTITION_STATS_SQL = f"""
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min("timestamp") AS first_append, max("timestamp") AS last_append
FROM ({_union_sql('topic, "partition", "offset", key, value, "timestamp"')}) GROUP BY 1, 2
"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: records, distinct (key, value) payloads, repeats and the
    largest number of copies of one payload.

    Payloads are grouped by their SHA-256 digests (null stays null), so the
    shuffle moves 64 bytes per record instead of whole payloads; equal digests
    stand for equal bytes.
    """
    logs = _logs(spark, data_dir, ["topic", "key", "value"])
    copies = (logs.groupBy("topic", F.sha2("key", 256).alias("_k"), F.sha2("value", 256).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_copies")))
    return (copies.groupBy("topic")
            .agg(F.sum("_copies").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_payloads"),
                 F.max("_copies").alias("max_copies"))
            .withColumn("repeated_records", F.col("records") - F.col("distinct_payloads"))
            .select("topic", "records", "distinct_payloads", "repeated_records", "max_copies"))


DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT topic, CAST(sum(c) AS BIGINT) AS records, count(*) AS distinct_payloads,
       CAST(sum(c) AS BIGINT) - count(*) AS repeated_records, max(c) AS max_copies
FROM (SELECT topic, key, value, count(*) AS c FROM ({_union_sql('topic, key, value')}) GROUP BY ALL)
GROUP BY topic
"""


def late_arrival_report(spark: SparkSession, data_dir: str, late_ms: int = 60000) -> DataFrame:
    """Per topic and event hour: decodable records, those appended more than
    ``late_ms`` after their event time, and the worst delay."""
    def delays(df: DataFrame, event_time) -> DataFrame:
        return df.select("topic", event_time.alias("_et"), "timestamp").where(F.col("_et").isNotNull())

    audit = with_audit(read_table(spark, data_dir, "audit_log"), F.col("value").cast("string"))
    activity = with_activity(read_table(spark, data_dir, "activity_log"), F.col("value").cast("string"))
    posts = with_parsed(read_table(spark, data_dir, "tweet_log"),
                        post_ms=parse_object("value", "timestamp_ms string")["timestamp_ms"])
    rows = reduce(DataFrame.unionByName, [
        delays(audit.where("decoded"), F.col("event_time")),
        delays(activity.where("decoded"), F.col("event_time")),
        delays(posts, post_event_time("post_ms")),
    ])
    delay = time_to_epoch_ms("timestamp") - time_to_epoch_ms("_et")
    return (rows.withColumn("_delay", delay)
            .groupBy("topic", utc_hour("_et").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("_delay") > late_ms, 1)).alias("late_records"),
                 F.max("_delay").alias("max_delay_ms")))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (
  SELECT 'audit-events' AS topic, event_time, arrival FROM ({DECODED_TOPIC_EVENTS_SQL})
  UNION ALL SELECT 'user-activity', event_time, arrival FROM ({DECODED_ACTIVITY_SQL})
  UNION ALL SELECT topic, epoch_ms(CAST(json_extract_string(txt, '$.timestamp_ms') AS BIGINT)), "timestamp"
            FROM (SELECT *, decode(value) AS txt FROM tweet_log)
            WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'
              AND regexp_full_match(json_extract_string(txt, '$.timestamp_ms'), '[0-9]+'))
SELECT topic, date_trunc('hour', event_time) AS hour, count(*) AS records,
       count(*) FILTER (WHERE epoch_ms(arrival) - epoch_ms(event_time) > 60000) AS late_records,
       max(epoch_ms(arrival) - epoch_ms(event_time)) AS max_delay_ms
FROM t GROUP BY 1, 2
"""


def records_as_text(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (null stays null) with their position."""
    return records.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                          "partition", "offset", "timestamp")


def topic_resume_dump(spark: SparkSession, data_dir: str, table: str = "audit_log") -> DataFrame:
    """Every record of the topic once, as text, with its position."""
    return records_as_text(read_table(spark, data_dir, table))


TOPIC_RESUME_DUMP_SQL = """
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp" FROM audit_log
"""


def replay_range(records: DataFrame, partition: int, start: int, n: int | None) -> DataFrame:
    """Records of one partition with ``start <= offset < start + n`` (to the
    end when ``n`` is None).  The filters reach the Parquet scan, so other
    partitions' row groups can be skipped."""
    cond = (F.col("partition") == partition) & (F.col("offset") >= start)
    if n is not None:
        cond = cond & (F.col("offset") < start + n)
    return records.where(cond)


def topic_partition_replay(spark: SparkSession, data_dir: str, partition: int = 0, start: int = 15,
                           n: int | None = 5, table: str = "audit_log") -> DataFrame:
    """A slice of one partition: ``n`` offsets from ``start``."""
    r = replay_range(read_table(spark, data_dir, table), partition, start, n)
    return records_as_text(r).drop("timestamp")


TOPIC_PARTITION_REPLAY_SQL = """
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset" FROM audit_log
WHERE "partition" = 0 AND "offset" >= 15 AND "offset" < 20
"""


def topic_replay_from_time(spark: SparkSession, data_dir: str, moment: datetime = INCIDENT) -> DataFrame:
    """All records of every log from a moment on, by partition, as after an incident."""
    columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    logs = [replay_from(read_table(spark, data_dir, t).select(*columns), moment) for t in LOG_TABLES]
    return reduce(DataFrame.unionByName, logs).select(*columns)


TOPIC_REPLAY_FROM_TIME_SQL = f"""
WITH t AS ({_union_sql('topic, "partition", "offset", "timestamp", key, value')}),
f AS (SELECT topic, "partition", min("offset") AS first FROM t WHERE "timestamp" >= TIMESTAMP '2019-11-10 14:05:00' GROUP BY 1, 2)
SELECT t.* FROM t JOIN f ON t.topic = f.topic AND t."partition" = f."partition" AND t."offset" >= f.first
"""


def arrival_summaries(events: DataFrame, size_s: int = 10, slide_s: int = 5, gap_ms: int = 5000) -> DataFrame:
    """Sliding windows and sessions by arrival clock of ``source, user, arrival, event_time``
    rows, with the times of day between which their events happened."""
    clock = [utc_clock("low").alias("start_time"), utc_clock("high").alias("end_time"), F.col("n").alias("events")]
    sliding = panes.sliding_summary(events, "arrival", size_s, slide_s, "n", "low", "high", ["source"], "event_time")
    sessions = (ordered.sessionize(events.where(F.col("user").isNotNull()), ["source", "user"], "arrival", gap_ms)
                .groupBy("source", "user", "session_start")
                .agg(F.min("event_time").alias("low"), F.max("event_time").alias("high"), F.count(F.lit(1)).alias("n")))
    return (sliding.select("source", F.lit("Sliding Summary").alias("report"), F.lit(None).cast("string").alias("user"),
                           F.col("window_start").alias("opened"), *clock)
            .unionByName(sessions.select("source", F.lit("Session Summary").alias("report"), "user",
                                         F.col("session_start").alias("opened"), *clock)))


def arrival_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window report of the audit and post streams by arrival clock; each task also
    prints its lines."""
    columns = ["user", "arrival", "event_time"]
    audit = topic_events(spark, data_dir).select(F.lit("audit_log").alias("source"), *columns)
    posts = good_posts(spark, data_dir).select(
        F.lit("tweet_log").alias("source"), F.col("post.user.name").alias("user"), F.col("timestamp").alias("arrival"),
        post_event_time("post.timestamp_ms").alias("event_time")).where(F.col("event_time").isNotNull())
    report = stored(arrival_summaries(stored(audit.unionByName(posts), "arrivals")), "arrival-report")
    print_in_tasks(report, "%s %s %s: %s to %s, %s events", "source", "report", "user", "start_time", "end_time", "events")
    return report
