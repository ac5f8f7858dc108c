"""Audit-trail analytics over the watched-folder lines and the audit topic.

Inputs:

* ``audit_files`` -- lines of audit CSV files dropped into a watched folder
  (file name, line number, raw line, file time); a line may be listed twice;
* ``audit_log``   -- the audit topic archived as log records (key, value,
  partition, offset, append time); producer retries are separate records.

A line decodes into (id, user, entity, operation, event time, duration,
count) by the rule in ``operators.decode``; lines that do not decode are left
out of the reports and kept by the decode jobs' quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import time_to_epoch_ms, utc_date, utc_hour
from tidewater.operators import ordered, routing, windows
from tidewater.operators.decode import AUDIT_COLUMNS, split_decoded, with_audit
from tidewater.operators.skew import join_busy_keys
from tidewater.plans.activity import DECODED_ACTIVITY_SQL, activity_events
from tidewater.session import run_folder
from tidewater.sinks.archive import pack_lines
from tidewater.sinks.text import hour_folder
from tidewater.sources.tables import read_table

FILE_KEY = ["file_name", "line_no"]


def file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit file lines, each (file name, line number) once.

    Rows sharing a file name and line number are whole copies, so a hash
    ``distinct`` removes them without the sort a keyed ``dropDuplicates``
    would need.
    """
    return read_table(spark, data_dir, "audit_files").distinct()


def decode_file_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded events, quarantined raw lines) of audit file lines."""
    good, bad = split_decoded(with_audit(lines, "line"))
    good = good.select(*FILE_KEY, *AUDIT_COLUMNS, F.col("modified_at").alias("arrival"))
    return good, bad.select(*FILE_KEY, "line", "modified_at")


def decode_topic_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded events, quarantined raw records) of audit topic records."""
    good, bad = split_decoded(with_audit(records, F.col("value").cast("string")))
    good = good.select("partition", "offset", *AUDIT_COLUMNS, F.col("timestamp").alias("arrival"))
    return good, bad.select("partition", "offset", "value")


def file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_file_lines(file_lines(spark, data_dir))[0]


def topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_topic_records(read_table(spark, data_dir, "audit_log"))[0]


# ------------------------------------------------------------------ SQL fragments

def _sql_decoded(source: str, text: str, keep: str) -> str:
    """SQL yielding decoded audit events of ``source`` (a FROM item) whose
    text column is ``text``; ``keep`` lists columns carried along."""
    num = "regexp_full_match(a[{i}], '[+-]?[0-9]+') AND try_cast(a[{i}] AS {t}) IS NOT NULL"
    checks = " AND ".join(num.format(i=i, t=t) for i, t in ((1, "INTEGER"), (5, "BIGINT"), (6, "INTEGER"), (7, "INTEGER")))
    return f"""SELECT {keep}, CAST(a[1] AS INTEGER) AS id, a[2] AS "user", a[3] AS entity, a[4] AS operation,
       epoch_ms(CAST(a[5] AS BIGINT)) AS event_time, CAST(a[6] AS INTEGER) AS duration, CAST(a[7] AS INTEGER) AS "count"
FROM (SELECT *, string_split(replace({text}, '"', ''), ',') AS a FROM {source})
WHERE {text} IS NOT NULL AND len(a) >= 7 AND {checks}"""


_FILE_LINES = "(SELECT DISTINCT file_name, line_no, line, modified_at FROM audit_files)"
DECODED_FILE_EVENTS_SQL = _sql_decoded(_FILE_LINES, "line", "file_name, line_no, modified_at AS arrival")
DECODED_TOPIC_EVENTS_SQL = _sql_decoded("(SELECT *, decode(value) AS txt FROM audit_log)", "txt",
                                "\"partition\", \"offset\", \"timestamp\" AS arrival")

# ------------------------------------------------------------------ decode reports


def audit_file_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed audit events of the watched-folder lines."""
    return file_events(spark, data_dir).select(*FILE_KEY, "id", "user", "entity", "operation", "event_time",
                                               "duration", "count", "arrival")


AUDIT_FILE_DECODE_SQL = f"""SELECT file_name, line_no, id, "user", entity, operation, event_time, duration, "count", arrival
FROM ({DECODED_FILE_EVENTS_SQL})"""


def audit_topic_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed audit events of the audit topic records."""
    return topic_events(spark, data_dir).select("partition", "offset", "id", "user", "entity", "operation",
                                                "event_time", "duration", "count", "arrival")


AUDIT_TOPIC_DECODE_SQL = f"""SELECT "partition", "offset", id, "user", entity, operation, event_time, duration, "count", arrival
FROM ({DECODED_TOPIC_EVENTS_SQL})"""


# ------------------------------------------------------------------ windows

def audit_file_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded file events per five-second event-time window."""
    return windows.tumbling_count(file_events(spark, data_dir), "event_time", 5, first_col="first_event")


AUDIT_FILE_WINDOW_COUNTS_SQL = f"""
SELECT epoch_ms(w) AS window_start, epoch_ms(w + 5000) AS window_end, min(event_time) AS first_event,
       count(*) AS events
FROM (SELECT *, floor(epoch_ms(event_time) / 5000)::BIGINT * 5000 AS w FROM ({DECODED_FILE_EVENTS_SQL}))
GROUP BY w
"""


def audit_window_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines that the five-second window job writes, with their hour folder."""
    counts = audit_file_window_counts(spark, data_dir)
    return counts.select(hour_folder("window_start").alias("folder"), windows.count_line("first_event", "events").alias("line"))


AUDIT_WINDOW_TEXT_LINES_SQL = f"""
SELECT strftime(epoch_ms(w), '%Y-%m-%d--%H') AS folder,
       '(' || min(epoch_ms(event_time)) || ',' || count(*) || ')' AS line
FROM (SELECT *, floor(epoch_ms(event_time) / 5000)::BIGINT * 5000 AS w FROM ({DECODED_FILE_EVENTS_SQL}))
GROUP BY w
"""


def audit_sliding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic events per ten-second window sliding by five seconds."""
    return windows.sliding_summary(topic_events(spark, data_dir), "event_time", 10, 5)


AUDIT_SLIDING_SUMMARY_SQL = f"""
WITH e AS ({DECODED_TOPIC_EVENTS_SQL}),
s AS (SELECT event_time, floor(epoch_ms(event_time) / 5000)::BIGINT * 5000 AS w FROM e
      UNION ALL
      SELECT event_time, floor(epoch_ms(event_time) / 5000)::BIGINT * 5000 - 5000 AS w FROM e)
SELECT epoch_ms(w) AS window_start, epoch_ms(w + 10000) AS window_end, count(*) AS events,
       min(event_time) AS min_event, max(event_time) AS max_event
FROM s GROUP BY w
"""


def audit_user_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Per user, sessions of topic events split by more than ``gap_ms``."""
    return windows.session_summary(topic_events(spark, data_dir), "user", "event_time", gap_ms)


def _sql_sessions(events: str, key: str, gap_ms: int, count_col: str) -> str:
    return f"""
WITH e AS (SELECT {key} AS k, event_time FROM ({events})),
g AS (SELECT *, CASE WHEN lag(event_time) OVER (PARTITION BY k ORDER BY event_time) IS NULL
                       OR epoch_ms(event_time) - epoch_ms(lag(event_time) OVER (PARTITION BY k ORDER BY event_time)) > {gap_ms}
                     THEN 1 ELSE 0 END AS s FROM e),
n AS (SELECT *, sum(s) OVER (PARTITION BY k ORDER BY event_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT k, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS {count_col}
FROM n GROUP BY k, sid
"""


AUDIT_USER_SESSIONS_SQL = _sql_sessions(DECODED_TOPIC_EVENTS_SQL, '"user"', 5000, "events")


def audit_file_topic_join(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """File and topic events of the same user in the same five-second window,
    one row per pair."""
    f = file_events(spark, data_dir).select("user", "event_time", *FILE_KEY)
    t = topic_events(spark, data_dir).select("user", "event_time", "partition", "offset")
    return windows.join_in_window(f, t, "user", "event_time", seconds, FILE_KEY, ["partition", "offset"])


AUDIT_FILE_TOPIC_JOIN_SQL = f"""
WITH f AS (SELECT "user", floor(epoch_ms(event_time) / 5000)::BIGINT AS w, file_name, line_no FROM ({DECODED_FILE_EVENTS_SQL})),
t AS (SELECT "user", floor(epoch_ms(event_time) / 5000)::BIGINT AS w, "partition", "offset" FROM ({DECODED_TOPIC_EVENTS_SQL}))
SELECT f."user", epoch_ms(f.w * 5000) AS window_start, f.file_name, f.line_no, t."partition", t."offset"
FROM f JOIN t ON f."user" = t."user" AND f.w = t.w
"""


def audit_user_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC hour: events by operation and total duration."""
    e = topic_events(spark, data_dir)
    op = F.col("operation")
    return (e.groupBy("user", utc_hour("event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(op == "Create", 1)).alias("creates"),
                 F.count(F.when(op == "Modify", 1)).alias("modifies"),
                 F.count(F.when(op == "Query", 1)).alias("queries"),
                 F.count(F.when(op == "Delete", 1)).alias("deletes"),
                 F.sum("duration").cast("bigint").alias("total_duration")))


AUDIT_USER_OPERATION_COUNTS_SQL = f"""
SELECT "user", date_trunc('hour', event_time) AS hour, count(*) AS events,
       count(*) FILTER (WHERE operation = 'Create') AS creates,
       count(*) FILTER (WHERE operation = 'Modify') AS modifies,
       count(*) FILTER (WHERE operation = 'Query') AS queries,
       count(*) FILTER (WHERE operation = 'Delete') AS deletes,
       CAST(sum(duration) AS BIGINT) AS total_duration
FROM ({DECODED_TOPIC_EVENTS_SQL}) GROUP BY 1, 2
"""


def audit_hourly_distinct_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC hour (HyperLogLog++, relative
    standard deviation ``rsd``): a fixed-size sketch per hour, merged across
    tasks, instead of a shuffle of every (hour, user) pair."""
    e = topic_events(spark, data_dir)
    return (e.groupBy(utc_hour("event_time").alias("hour"))
            .agg(F.approx_count_distinct("user", rsd).alias("distinct_users")))


# Exact counts that the estimate is checked against.
EXACT_HOURLY_DISTINCT_USERS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, count(DISTINCT "user") AS distinct_users
FROM ({DECODED_TOPIC_EVENTS_SQL}) GROUP BY 1
"""


# ------------------------------------------------------------------ keyed sequences

def audit_running_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of duration per user in (event time, id) order; events
    tied on both share one total."""
    e = file_events(spark, data_dir).select(*FILE_KEY, "user", "event_time", "id", "duration")
    chunked = ordered.chunk_rows(e, ["user"], ["event_time", "id"])
    out = ordered.running_sum(chunked, ["user"], ["event_time", "id"], "duration", "running_duration")
    return out.select(*FILE_KEY, "user", "event_time", F.col("running_duration").cast("bigint"))


AUDIT_RUNNING_DURATION_SQL = f"""
SELECT file_name, line_no, "user", event_time,
       CAST(sum(duration) OVER (PARTITION BY "user" ORDER BY event_time, id
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_duration
FROM ({DECODED_FILE_EVENTS_SQL})
"""


def delete_alerts(events: DataFrame, threshold_ms: int = 3000, operation: str = "Delete",
                  order: list[str] | None = None) -> DataFrame:
    """Rows of ``operation`` that follow the user's previous such row by less
    than ``threshold_ms`` (a gap of 0 alerts, the threshold does not).

    Other operations neither alert nor reset.  The previous row is found by a
    skew-safe ordered scan per user.
    """
    order = order or ["event_time", "id"]
    deletes = events.where(F.col("operation") == operation)
    chunked = ordered.chunk_rows(deletes, ["user"], order)
    with_prev = ordered.previous_row(chunked, ["user"], order, ["event_time"], prefix="previous_")
    gap = time_to_epoch_ms("event_time") - time_to_epoch_ms("previous_event_time")
    return (with_prev.withColumn("gap_ms", gap)
            .where(F.col("previous_event_time").isNotNull() & (F.col("gap_ms") < threshold_ms))
            .withColumnRenamed("previous_event_time", "previous_time")
            .drop(ordered.CHUNK))


def audit_delete_alerts(spark: SparkSession, data_dir: str, threshold_ms: int = 3000) -> DataFrame:
    """Deletes by a user less than three seconds after the user's previous
    Delete."""
    e = file_events(spark, data_dir).select(*FILE_KEY, "user", "operation", "event_time", "id")
    alerts = delete_alerts(e, threshold_ms, order=["event_time", "id", *FILE_KEY])
    return alerts.select(*FILE_KEY, "user", "event_time", "previous_time", "gap_ms")


AUDIT_DELETE_ALERTS_SQL = f"""
WITH d AS (SELECT *, lag(event_time) OVER (PARTITION BY "user" ORDER BY event_time, id, file_name, line_no) AS previous_time
           FROM ({DECODED_FILE_EVENTS_SQL}) WHERE operation = 'Delete')
SELECT file_name, line_no, "user", event_time, previous_time, epoch_ms(event_time) - epoch_ms(previous_time) AS gap_ms
FROM d WHERE previous_time IS NOT NULL AND epoch_ms(event_time) - epoch_ms(previous_time) < 3000
"""


def delete_alert_trail(spark: SparkSession, data_dir: str, look_back_s: int = 300) -> DataFrame:
    """For each delete alert, everything its user did in the ``look_back_s`` before, the
    alert included, from the audit trail and the user activity.

    Alerts and events meet per user and stretch of time, so a busy user's trail is put
    together by many tasks.
    """
    alerts = audit_delete_alerts(spark, data_dir).select(
        F.col("file_name").alias("alert_file"), F.col("line_no").alias("alert_line"), "user", F.col("event_time").alias("alert_time"))
    stretch = F.floor(F.unix_seconds("alert_time") / look_back_s)
    alerts = alerts.withColumn("stretch", F.explode(F.array(stretch - 1, stretch)))
    done = [file_events(spark, data_dir).select("user", F.lit("audit").alias("source"), "event_time", F.col("operation").alias("done")),
            activity_events(spark, data_dir).select("user", F.lit("activity").alias("source"), "event_time", F.col("action").alias("done"))]
    events = done[0].unionByName(done[1]).withColumn("stretch", F.floor(F.unix_seconds("event_time") / look_back_s))
    before = time_to_epoch_ms("alert_time") - time_to_epoch_ms("event_time")
    return (join_busy_keys(alerts, events, ["user", "stretch"]).where(before.between(0, look_back_s * 1000))
            .select("alert_file", "alert_line", "user", "alert_time", "source", "event_time", "done"))


DELETE_ALERT_TRAIL_SQL = f"""
WITH a AS ({AUDIT_DELETE_ALERTS_SQL}),
e AS (SELECT "user", 'audit' AS source, event_time, operation AS done FROM ({DECODED_FILE_EVENTS_SQL})
      UNION ALL SELECT "user", 'activity', event_time, action FROM ({DECODED_ACTIVITY_SQL}))
SELECT a.file_name AS alert_file, a.line_no AS alert_line, a."user", a.event_time AS alert_time, e.source, e.event_time, e.done
FROM a JOIN e ON a."user" = e."user" AND epoch_ms(a.event_time) - epoch_ms(e.event_time) BETWEEN 0 AND 300000
"""


def audit_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the many small audit files into one archive per day of arrival; returns the
    index, which finds every original line again.  Bad and empty lines are packed too."""
    lines = file_lines(spark, data_dir).withColumn("archive", utc_date("modified_at"))
    index = pack_lines(lines, "archive", ["modified_at", *FILE_KEY], "line", run_folder(spark, "audit-archive"))
    return index.select("archive", "archive_line", "byte_offset", *FILE_KEY)


AUDIT_FILE_ARCHIVE_SQL = f"""
SELECT CAST(modified_at AS DATE) AS archive, row_number() OVER w AS archive_line,
       CAST(coalesce(sum(octet_length(encode(line)) + 1) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT)
         AS byte_offset, file_name, line_no
FROM {_FILE_LINES} WINDOW w AS (PARTITION BY CAST(modified_at AS DATE) ORDER BY modified_at, file_name, line_no)
"""


def audit_login_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every topic event, whether its user was logged in then, and since when.

    Logins, logouts and audit events go through one ordered scan per user; at equal
    times the activity comes first.  The latest login or logout is the greatest by
    (event time, id, partition, offset), so a running maximum carries it along.
    """
    audit = topic_events(spark, data_dir).select("user", "event_time", F.lit(1).alias("kind"), "partition", "offset", "operation")
    seen = F.struct("event_time", "id", "partition", "offset", "action").alias("seen")
    activity = (activity_events(spark, data_dir).where(F.col("action").isin("login", "logout"))
                .select("user", "event_time", F.lit(0).alias("kind"), seen))
    order = ["event_time", "kind"]
    chunked = ordered.chunk_rows(audit.unionByName(activity, allowMissingColumns=True), ["user"], order)
    state = ordered.running_max(chunked, ["user"], order, "seen", "last_seen").where("kind = 1")
    logged_in = F.coalesce(F.col("last_seen.action") == "login", F.lit(False))
    return state.select("partition", "offset", "user", "operation", "event_time", logged_in.alias("logged_in"),
                        F.when(logged_in, F.col("last_seen.event_time")).alias("login_time"))


AUDIT_LOGIN_STATE_SQL = f"""
WITH a AS ({DECODED_TOPIC_EVENTS_SQL}), s AS (SELECT * FROM ({DECODED_ACTIVITY_SQL}) WHERE action IN ('login', 'logout')),
j AS (SELECT a."partition", a."offset", a."user", a.operation, a.event_time, s.action, s.event_time AS since,
             row_number() OVER (PARTITION BY a."partition", a."offset"
                                ORDER BY s.event_time DESC, s.id DESC, s."partition" DESC, s."offset" DESC) AS n
      FROM a LEFT JOIN s ON a."user" = s."user" AND s.event_time <= a.event_time)
SELECT "partition", "offset", "user", operation, event_time, coalesce(action = 'login', false) AS logged_in,
       CASE WHEN action = 'login' THEN since END AS login_time
FROM j WHERE n = 1
"""


def audit_trail_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds as one trail: each distinct event once, with how many file lines
    and topic records hold it."""
    feeds = [file_events(spark, data_dir).select(*AUDIT_COLUMNS, F.lit(1).alias("file"), F.lit(0).alias("topic")),
             topic_events(spark, data_dir).select(*AUDIT_COLUMNS, F.lit(0).alias("file"), F.lit(1).alias("topic"))]
    return (feeds[0].unionByName(feeds[1]).groupBy(*AUDIT_COLUMNS)
            .agg(F.sum("file").alias("file_lines"), F.sum("topic").alias("topic_records")))


_SQL_AUDIT_COLUMNS = 'id, "user", entity, operation, event_time, duration, "count"'
AUDIT_TRAIL_MERGED_SQL = f"""
SELECT {_SQL_AUDIT_COLUMNS}, CAST(sum(f) AS BIGINT) AS file_lines, CAST(sum(1 - f) AS BIGINT) AS topic_records
FROM (SELECT {_SQL_AUDIT_COLUMNS}, 1 AS f FROM ({DECODED_FILE_EVENTS_SQL})
      UNION ALL SELECT {_SQL_AUDIT_COLUMNS}, 0 FROM ({DECODED_TOPIC_EVENTS_SQL}))
GROUP BY ALL
"""


# ------------------------------------------------------------------ routing

def audit_branch_rates(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Events of both branches of the entity split per window of arrival."""
    branches = routing.labelled_branches(file_events(spark, data_dir))
    return (windows.tumbling_count(branches, "arrival", seconds, keys=["label"], count_col="records")
            .select("label", "window_start", "window_end", "records"))


AUDIT_BRANCH_RATES_SQL = f"""
SELECT label, epoch_ms(w) AS window_start, epoch_ms(w + 5000) AS window_end, count(*) AS records
FROM (SELECT CASE WHEN entity = 'Customer' THEN 'Customer Records in Trail' ELSE 'Sales Rep Records in Trail' END AS label,
             floor(epoch_ms(arrival) / 5000)::BIGINT * 5000 AS w
      FROM ({DECODED_FILE_EVENTS_SQL}))
GROUP BY label, w
"""


def audit_entity_split_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer events (main) and all others (side) merged as a tagged
    stream of (user, 1)."""
    e = file_events(spark, data_dir)
    main, side = routing.split_by(e, routing.is_customer("entity"))
    cols = [F.col("user"), F.lit(1).alias("n"), *FILE_KEY]
    merged = routing.merge_tagged(main, side, cols, cols)
    return merged.select(*FILE_KEY, "stream_tag", "user", "n")


AUDIT_ENTITY_SPLIT_MERGE_SQL = f"""
SELECT file_name, line_no, CASE WHEN entity = 'Customer' THEN 'Stream-1' ELSE 'Stream-2' END AS stream_tag,
       "user", 1 AS n
FROM ({DECODED_FILE_EVENTS_SQL})
"""


def classify_late(events: DataFrame, window_seconds: int = 1) -> DataFrame:
    """Add ``late``: the event's window closed before it arrived, against a
    zero-delay watermark over earlier arrivals."""
    wm = routing.watermark_before_arrival(events, "event_time", "arrival", "_watermark")
    return wm.withColumn("late", routing.is_late("event_time", "_watermark", window_seconds)).drop("_watermark")


def audit_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded file line with whether it arrived after its one-second
    window had closed."""
    e = file_events(spark, data_dir).select(*FILE_KEY, "event_time", "arrival")
    return classify_late(e).select(*FILE_KEY, "event_time", "arrival", "late")


_SQL_LATE = f"""
WITH e AS ({DECODED_FILE_EVENTS_SQL}),
w AS (SELECT *, max(event_time) OVER (ORDER BY epoch_us(arrival)
                                      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM e)
SELECT *, coalesce(epoch_ms(floor(epoch_ms(event_time) / 1000)::BIGINT * 1000 + 1000) <= wm, false) AS late FROM w
"""

AUDIT_LATE_SPLIT_SQL = f"SELECT file_name, line_no, event_time, arrival, late FROM ({_SQL_LATE})"


def audit_event_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time events per one-second event-time window, with the summary
    line published per window."""
    e = classify_late(file_events(spark, data_dir).select(*FILE_KEY, "event_time", "arrival"))
    on_time = e.where(~F.col("late"))
    counts = windows.tumbling_count(on_time, "event_time", 1, first_col="_first")
    first_ms = time_to_epoch_ms("_first")
    return counts.select("window_start", "window_end", first_ms.alias("first_event_ms"), "events",
                         F.concat(first_ms.cast("string"), F.lit(" = "), F.col("events").cast("string")).alias("message"))


AUDIT_EVENT_TIME_SUMMARY_SQL = f"""
SELECT epoch_ms(w) AS window_start, epoch_ms(w + 1000) AS window_end, min(epoch_ms(event_time)) AS first_event_ms,
       count(*) AS events, CAST(min(epoch_ms(event_time)) AS VARCHAR) || ' = ' || CAST(count(*) AS VARCHAR) AS message
FROM (SELECT *, floor(epoch_ms(event_time) / 1000)::BIGINT * 1000 AS w FROM ({_SQL_LATE}) WHERE NOT late)
GROUP BY w
"""


# ------------------------------------------------------------------ publish

def publish_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unkeyed records a publish of every file line appends: each
    (file, line) once, undecoded, as UTF-8 bytes."""
    return file_lines(spark, data_dir).select(F.col("line").cast("binary").alias("value"))


PUBLISH_VALUES_SQL = "SELECT encode(line) AS value FROM (SELECT DISTINCT file_name, line_no, line FROM audit_files)"

