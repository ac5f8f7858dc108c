"""User-activity analytics over the archived activity topic (``activity_log``).

A record's value is ``id,user,action,timestamp``; actions are login, logout,
viewVideo, viewLink and viewReview, though damaged or re-cased ones occur.
Producer retries are separate records unless a report says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.columns import time_to_epoch_ms, utc_date, utc_hour
from tidewater.operators import ordered, panes, windows
from tidewater.operators.decode import ACTIVITY_COLUMNS, split_decoded, with_activity
from tidewater.sources.tables import read_table

RECORD_ORDER = ["event_time", "id", "partition", "offset"]


def decode_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded activity events, quarantined raw records)."""
    good, bad = split_decoded(with_activity(records, F.col("value").cast("string")))
    good = good.select("partition", "offset", *ACTIVITY_COLUMNS, F.col("timestamp").alias("arrival"))
    return good, bad.select("partition", "offset", "value")


def activity_events(spark: SparkSession, data_dir: str, distinct_payloads: bool = False) -> DataFrame:
    """Decoded activity events; with ``distinct_payloads`` records with equal
    key and value (producer retries) count once."""
    records = read_table(spark, data_dir, "activity_log")
    if distinct_payloads:
        records = records.dropDuplicates(["key", "value"])
    return decode_records(records)[0]


def _sql_decoded(source: str) -> str:
    num = "regexp_full_match(a[{i}], '[+-]?[0-9]+') AND try_cast(a[{i}] AS {t}) IS NOT NULL"
    checks = " AND ".join(num.format(i=i, t=t) for i, t in ((1, "INTEGER"), (4, "BIGINT")))
    return f"""SELECT "partition", "offset", CAST(a[1] AS INTEGER) AS id, a[2] AS "user", a[3] AS action,
       epoch_ms(CAST(a[4] AS BIGINT)) AS event_time, "timestamp" AS arrival
FROM (SELECT *, string_split(replace(decode(value), '"', ''), ',') AS a FROM {source})
WHERE value IS NOT NULL AND len(a) >= 4 AND {checks}"""


DECODED_ACTIVITY_SQL = _sql_decoded("activity_log")
_DISTINCT_PAYLOADS = ("(SELECT DISTINCT ON (key, value) * FROM activity_log)")
DECODED_DISTINCT_ACTIVITY_SQL = _sql_decoded(_DISTINCT_PAYLOADS)


def activity_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed activity events of every record."""
    return activity_events(spark, data_dir)


ACTIVITY_DECODE_SQL = DECODED_ACTIVITY_SQL


def action_durations(events: DataFrame, order: list[str] | None = None) -> DataFrame:
    """How long each action lasted until the user's next action.

    Per user in ``order``, a record that is not ``login`` emits the user's
    previous action and the time since it, unless that previous action was
    ``logout`` (which closes the user's state) or there is none.  The previous
    record comes from a skew-safe ordered scan, so a very busy user does not
    land in one task.
    """
    order = order or RECORD_ORDER
    chunked = ordered.chunk_rows(events.select("user", "action", *order), ["user"], order)
    prev = ordered.previous_row(chunked, ["user"], order, ["action", "event_time"], prefix="prev_")
    emits = (prev.where(F.col("prev_action").isNotNull() & (F.col("prev_action") != "logout")
                        & (F.col("action") != "login")))
    return emits.select("partition", "offset", "user", F.col("prev_action").alias("action"),
                        F.col("prev_event_time").alias("started"), F.col("event_time").alias("ended"),
                        (time_to_epoch_ms("event_time") - time_to_epoch_ms("prev_event_time")).alias("duration_ms"))


def activity_action_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durations of actions by the activity job's keyed-state rule."""
    return action_durations(activity_events(spark, data_dir))


_SQL_DURATIONS = f"""
WITH p AS (SELECT *, lag(action) OVER w AS prev_action, lag(event_time) OVER w AS prev_time
           FROM ({DECODED_ACTIVITY_SQL})
           WINDOW w AS (PARTITION BY "user" ORDER BY event_time, id, "partition", "offset"))
SELECT "partition", "offset", "user", prev_action AS action, prev_time AS started, event_time AS ended,
       epoch_ms(event_time) - epoch_ms(prev_time) AS duration_ms
FROM p WHERE prev_action IS NOT NULL AND prev_action <> 'logout' AND action <> 'login'
"""

ACTIVITY_ACTION_DURATIONS_SQL = _SQL_DURATIONS


def action_duration_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of durations per action.

    ``percentile_approx`` keeps a bounded quantile sketch per action and task
    and merges them, so a common action never gathers its durations in one
    place; rank error is at most ``1 / accuracy`` of the count.
    """
    d = action_durations(activity_events(spark, data_dir))
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("action").agg(F.count(F.lit(1)).alias("durations"), q.alias("_q"))
            .select("action", "durations", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def activity_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user and action in ten-second event-time windows."""
    return windows.tumbling_count(activity_events(spark, data_dir), "event_time", 10, keys=["user", "action"])


ACTIVITY_WINDOW_COUNTS_SQL = f"""
SELECT epoch_ms(w) AS window_start, epoch_ms(w + 10000) AS window_end, "user", action, count(*) AS events
FROM (SELECT *, floor(epoch_ms(event_time) / 10000)::BIGINT * 10000 AS w FROM ({DECODED_ACTIVITY_SQL}))
GROUP BY w, "user", action
"""


def activity_hourly_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour and action: events and distinct users, retries once."""
    e = activity_events(spark, data_dir, distinct_payloads=True)
    return (e.groupBy(utc_hour("event_time").alias("hour"), "action")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user").alias("users")))


ACTIVITY_HOURLY_ACTION_MIX_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, action, count(*) AS events, count(DISTINCT "user") AS users
FROM ({DECODED_DISTINCT_ACTIVITY_SQL}) GROUP BY 1, 2
"""


def activity_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and UTC day: logins, logouts, views and the span of activity."""
    e = activity_events(spark, data_dir, distinct_payloads=True)
    a = F.col("action")
    return (e.groupBy("user", utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(a == "login", 1)).alias("logins"),
                 F.count(F.when(a == "logout", 1)).alias("logouts"),
                 F.count(F.when(a.isin("viewVideo", "viewLink", "viewReview"), 1)).alias("views"),
                 F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")))


ACTIVITY_DAILY_ENGAGEMENT_SQL = f"""
SELECT "user", CAST(event_time AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE action = 'login') AS logins,
       count(*) FILTER (WHERE action = 'logout') AS logouts,
       count(*) FILTER (WHERE action IN ('viewVideo', 'viewLink', 'viewReview')) AS views,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM ({DECODED_DISTINCT_ACTIVITY_SQL}) GROUP BY 1, 2
"""


def activity_session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions from a login to the next logout, with their length and views.

    Of repeated deliveries the first counts.  Views are numbered by one ordered
    scan; a second one, over logins and logouts only, pairs each logout with the
    record before it, and the difference of the two numbers is the session's views.
    """
    records = read_table(spark, data_dir, "activity_log")
    first = F.min_by(F.struct("partition", "offset", "value"), F.struct("timestamp", "partition", "offset")).alias("first")
    once = (records.groupBy("key", F.sha2("value", 256).alias("digest")).agg(first, F.min("timestamp").alias("timestamp"))
            .select("first.*", "timestamp"))
    events = decode_records(once)[0].select("user", "action", *RECORD_ORDER)
    views = F.col("action").isin("viewVideo", "viewLink", "viewReview").cast("int")
    chunked = ordered.chunk_rows(events.withColumn("view", views), ["user"], RECORD_ORDER)
    counted = ordered.running_sum(chunked, ["user"], RECORD_ORDER, "view", "views")
    doors = counted.where(F.col("action").isin("login", "logout")).select("user", "action", "views", *RECORD_ORDER)
    pairs = ordered.previous_row(ordered.chunk_rows(doors, ["user"], RECORD_ORDER), ["user"], RECORD_ORDER,
                                 ["action", "event_time", "views"], prefix="last_")
    return (pairs.where("action = 'logout' AND last_action = 'login'")
            .select("partition", "offset", "user", F.col("last_event_time").alias("session_start"),
                    F.col("event_time").alias("session_end"),
                    (time_to_epoch_ms("event_time") - time_to_epoch_ms("last_event_time")).alias("length_ms"),
                    (F.col("views") - F.col("last_views")).alias("views")))


_FIRST_DELIVERIES = """(SELECT * FROM activity_log
  QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") = 1)"""
ACTIVITY_SESSION_LENGTHS_SQL = f"""
WITH e AS (SELECT *, sum(CASE WHEN action IN ('viewVideo', 'viewLink', 'viewReview') THEN 1 ELSE 0 END)
                     OVER (PARTITION BY "user" ORDER BY event_time, id, "partition", "offset") AS v
           FROM ({_sql_decoded(_FIRST_DELIVERIES)})),
d AS (SELECT *, lag(action) OVER w AS last_action, lag(event_time) OVER w AS session_start, lag(v) OVER w AS last_v
      FROM e WHERE action IN ('login', 'logout') WINDOW w AS (PARTITION BY "user" ORDER BY event_time, id, "partition", "offset"))
SELECT "partition", "offset", "user", session_start, event_time AS session_end,
       epoch_ms(event_time) - epoch_ms(session_start) AS length_ms, CAST(v - last_v AS BIGINT) AS views
FROM d WHERE action = 'logout' AND last_action = 'login'
"""


def user_peak_hour(spark: SparkSession, data_dir: str, seconds: int = 3600) -> DataFrame:
    """Each user's busiest hour to the second, for rate limits and capacity planning.

    An hour may start at any second.  Producer retries count once.
    """
    return panes.busiest_window(activity_events(spark, data_dir, distinct_payloads=True), ["user"], "event_time", seconds)


USER_PEAK_HOUR_SQL = f"""
WITH e AS (SELECT "user" AS u, epoch_ms(event_time) // 1000 AS s FROM ({DECODED_DISTINCT_ACTIVITY_SQL})),
p AS (SELECT u, s, count(*) OVER (PARTITION BY u ORDER BY s RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n FROM e)
SELECT u AS "user", count(*) AS events, max(n) AS peak_events, epoch_ms(max_by(s, (n, s))::BIGINT * 1000) AS peak_start
FROM p GROUP BY u
"""
