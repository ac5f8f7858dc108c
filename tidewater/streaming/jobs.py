"""Structured Streaming forms of the jobs.

Every job takes a streaming DataFrame (a watched folder, a topic, or an
archived topic replayed as a stream), an output folder and a checkpoint
folder, and returns the started ``StreamingQuery``.  Restarting with the same
checkpoint resumes where the last committed micro-batch ended:

* jobs with several outputs write each micro-batch's parts under its stream and
  batch id with ``foreachBatch``, so a replayed batch overwrites its own output:
  no loss and no duplicates;
* windows are counted with a watermark and written once, when they close;
* keyed-state jobs hold each key's rows until the watermark has passed them, apply
  their rule in event-time order, and write through the exactly-once file sink;
* the late-event split stores each batch's highest event time beside its
  output, so a replay classifies rows exactly as the first run did.

The default trigger is ``availableNow`` (process what is there, then stop);
pass ``{"processingTime": "1 second"}`` to run continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.columns import epoch_ms_to_time, time_to_epoch_ms
from tidewater.operators import windows
from tidewater.operators.routing import is_customer, is_late, labelled_branches, merge_tagged, split_by
from tidewater.plans import posts
from tidewater.session import setting
from tidewater.sinks.batches import read_batch, read_part, write_parts
from tidewater.sinks.index import batch_winners
from tidewater.sinks.text import stream_hourly_text
from tidewater.streaming import state

Decoder = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BRANCHES = "branches"
#: How long the keyed jobs wait for late records.
LATEST_ARRIVAL = "30 minutes"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def _start_parts(stream: DataFrame, parts: Callable[[DataFrame, int], dict[str, DataFrame]], out_dir: str,
                 checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Write what ``parts`` makes of each micro-batch, which is read once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_parts(parts(batch, batch_id), out_dir, checkpoint, batch_id)
        finally:
            batch.unpersist()

    return _trigger(stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint), trigger).start()


def start_decode(stream: DataFrame, decode: Decoder, out_dir: str, checkpoint: str, dedup_keys: list[str] | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Decode each micro-batch into ``out_dir/events`` and
    ``out_dir/quarantine`` (bad rows with their raw text).

    ``dedup_keys`` drops rows repeated within a micro-batch (a file line
    listed twice is in the same file, hence the same batch).
    """
    def parts(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        good, bad = decode(batch.dropDuplicates(dedup_keys) if dedup_keys else batch)
        return {"events": good, "quarantine": bad}

    return _start_parts(stream, parts, out_dir, checkpoint, trigger)


def read_output(spark, out_dir: str, part: str = "events") -> DataFrame:
    """Rows a ``foreachBatch`` job has written, all batches together."""
    return read_part(spark, out_dir, part)


def start_window_counts(events: DataFrame, out_dir: str, checkpoint: str, seconds: int = 5,
                        delay: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """Count events per tumbling event-time window and append each closed
    window as one text line, ``(first event ms,events)``, into hourly folders.  A window closes when the watermark (greatest event time
    minus ``delay``) passes its end; rows later than that are not counted."""
    counts = (events.withWatermark("event_time", delay)
              .groupBy(F.window("event_time", f"{seconds} seconds").alias("window"))
              .agg(F.min("event_time").alias("first_event"), F.count(F.lit(1)).alias("events")))
    lines = counts.select(windows.count_line("first_event", "events").alias("line"),
                          F.col("window.start").alias("window_start"))
    return stream_hourly_text(lines, "line", "window_start", out_dir, checkpoint, trigger)


def start_rate_monitor(stream: DataFrame, label: str, time_col: str, out_dir: str, checkpoint: str, seconds: int = 5,
                       delay: str = "1 minute", trigger: dict | None = None) -> StreamingQuery:
    """A labelled throughput monitor: one row per window, written as it closes."""
    rates = windows.labelled_rate(stream.withWatermark(time_col, delay), label, time_col, seconds)
    return _to_parquet(rates, out_dir, checkpoint, trigger)


def start_sliding_summary(events: DataFrame, out_dir: str, checkpoint: str, size_s: int = 10, slide_s: int = 5,
                          delay: str = "1 minute", trigger: dict | None = None, time_col: str = "event_time") -> StreamingQuery:
    """Count and time range of every sliding window, written as it closes.  With
    ``time_col="arrival"`` windows go by arrival clock."""
    summary = windows.sliding_summary(events.withWatermark(time_col, delay), time_col, size_s, slide_s)
    return _to_parquet(summary, out_dir, checkpoint, trigger)


def start_session_summary(events: DataFrame, key: str, out_dir: str, checkpoint: str, gap_ms: int = 5000,
                          delay: str = "1 minute", trigger: dict | None = None, time_col: str = "event_time") -> StreamingQuery:
    """Every session of a key, by event time or by ``arrival``, written once the
    watermark shows that it is over."""
    summary = windows.streaming_session_summary(events.withWatermark(time_col, delay), key, time_col, gap_ms)
    return _to_parquet(summary, out_dir, checkpoint, trigger)


def start_window_join(left: DataFrame, right: DataFrame, key: str, left_cols: list[str], right_cols: list[str],
                      out_dir: str, checkpoint: str, seconds: int = 5, delay: str = "1 minute",
                      trigger: dict | None = None) -> StreamingQuery:
    """Pairs of events of two streams with equal key in the same window.

    Both sides have a watermark, so a window's rows leave the state store once
    neither stream can add to it.
    """
    pairs = windows.join_streams_in_window(left.withWatermark("event_time", delay), right.withWatermark("event_time", delay),
                                           key, "event_time", seconds, left_cols, right_cols)
    return _to_parquet(pairs, out_dir, checkpoint, trigger)


def start_entity_split(events: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Deliver Customer events whole to ``main``, all others as ``(user, 1)`` to
    ``side``, and both as one tagged output to ``merged``.

    The job counts both branches as it runs: ``branch_totals`` reads them from its progress.
    """
    def parts(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        main, side = split_by(batch, is_customer("entity"))
        pair = [F.col("user"), F.lit(1).alias("n")]
        return {"main": main, "side": side.select(*pair), "merged": merge_tagged(main, side, pair, pair)}

    customers = F.count_if(is_customer("entity"))
    counted = events.observe(BRANCHES, customers.alias("main"), (F.count(F.lit(1)) - customers).alias("side"))
    return _start_parts(counted, parts, out_dir, checkpoint, trigger)


def branch_totals(query: StreamingQuery) -> list[tuple[int, int, int]]:
    """(batch, events in ``main``, events in ``side``) of an entity split's latest micro-batches."""
    seen = [(p.batchId, p.observedMetrics.get(BRANCHES)) for p in query.recentProgress]
    return [(batch, row.main, row.side) for batch, row in seen if row]


def start_branch_monitor(events: DataFrame, out_dir: str, checkpoint: str, seconds: int = 5, delay: str = "1 minute",
                         trigger: dict | None = None) -> StreamingQuery:
    """Events of both branches of the entity split per window of arrival."""
    rates = windows.tumbling_count(labelled_branches(events).withWatermark("arrival", delay), "arrival", seconds,
                                   keys=["label"], count_col="records")
    return _to_parquet(rates, out_dir, checkpoint, trigger)


def start_post_delivery(raw: DataFrame, out_dir: str, checkpoint: str, terms: list[str] | None = None,
                        threshold: int = posts.FOLLOWER_THRESHOLD, trigger: dict | None = None) -> StreamingQuery:
    """The post chain on a stream of raw records: ``published`` posts that mention
    a term, keyed; ``popular`` ones, forwarded; ``quarantine`` for what does not
    decode; ``without_id`` for posts the index cannot take; and ``updates`` for the
    index, which ``sinks.index.current_documents`` reads."""
    def parts(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        kept, bad = posts.ingest_posts(batch, terms, threshold=threshold)
        winners, _ = batch_winners(kept.select("key", "value", "timestamp", F.col("src_partition").alias("partition"),
                                               F.col("src_offset").alias("offset")))
        record = ["key", "value"]
        return {"published": kept.select(*record), "popular": kept.where("important").select(*record), "quarantine": bad,
                "without_id": kept.where("id_str IS NULL").select(*record), "updates": winners}

    return _start_parts(raw, parts, out_dir, checkpoint, trigger)


def start_post_consumer(records: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Read posts as a named consumer: the fields of ``posts.consumer_fields`` to ``posts``, and
    records that do not decode to ``quarantine`` with their raw value and the reason."""
    def parts(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        fields, bad = posts.consumer_fields(batch)
        return {"posts": fields, "quarantine": bad}

    return _start_parts(records, parts, out_dir, checkpoint, trigger)


def start_follower_filter(records: DataFrame, out_dir: str, checkpoint: str, threshold: int = posts.FOLLOWER_THRESHOLD,
                          trigger: dict | None = None) -> StreamingQuery:
    """Forward records of authors with more than ``threshold`` followers, key and value byte for byte."""
    return _to_parquet(posts.popular_posts(records, threshold).select("key", "value"), out_dir, checkpoint, trigger)


def _start_keyed(events: DataFrame, rule: state.KeyedRule, columns: dict[str, Column], delay: str, out_dir: str,
                 checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Run a keyed rule per user.  Its state needs the RocksDB store, which a query takes over at its start."""
    found = state.in_event_order(events, "user", rule, delay).withColumns(columns)
    with setting(events.sparkSession, STATE_STORE, ROCKSDB):
        return _to_parquet(found.drop("event_ms", "previous_ms", "started_ms", "ended_ms"), out_dir, checkpoint, trigger)


def _to_parquet(df: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    w = (df.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
         .outputMode("append"))
    return _trigger(w, trigger).start()


def start_delete_alerts(events: DataFrame, out_dir: str, checkpoint: str, threshold_ms: int = 3000,
                        delay: str = LATEST_ARRIVAL, trigger: dict | None = None) -> StreamingQuery:
    """Alerts for Deletes less than ``threshold_ms`` after the user's previous Delete."""
    return _start_keyed(events.where(F.col("operation") == "Delete"), state.close_repeats(threshold_ms),
                        {"event_time": epoch_ms_to_time("event_ms"), "previous_time": epoch_ms_to_time("previous_ms")},
                        delay, out_dir, checkpoint, trigger)


def start_action_durations(events: DataFrame, out_dir: str, checkpoint: str, delay: str = LATEST_ARRIVAL,
                           trigger: dict | None = None) -> StreamingQuery:
    """How long each action of a user lasted until the next one."""
    return _start_keyed(events, state.action_durations(),
                        {"started": epoch_ms_to_time("started_ms"), "ended": epoch_ms_to_time("ended_ms")},
                        delay, out_dir, checkpoint, trigger)


def start_running_duration(events: DataFrame, out_dir: str, checkpoint: str, delay: str = LATEST_ARRIVAL,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running duration per user, one output per event."""
    return _start_keyed(events, state.running_duration(), {"event_time": epoch_ms_to_time("event_ms")},
                        delay, out_dir, checkpoint, trigger)


def start_late_split(events: DataFrame, out_dir: str, checkpoint: str, window_seconds: int = 1,
                     trigger: dict | None = None) -> StreamingQuery:
    """Split each micro-batch into ``on_time`` and ``late`` rows against the
    greatest event time of all earlier micro-batches (a zero-delay watermark).

    Each batch stores the greatest event time so far under ``marks`` and reads only
    the mark of the batch before it, so a replayed batch splits the same way.
    """
    def parts(batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        mark = read_batch(batch.sparkSession, out_dir, "marks", checkpoint, batch_id - 1).first()[0] if batch_id else None
        tagged = batch.withColumn("_wm", F.lit(mark).cast("timestamp"))
        late = is_late("event_time", "_wm", window_seconds)
        return {"on_time": tagged.where(~late).drop("_wm"), "late": tagged.where(late).drop("_wm"),
                "marks": batch.agg(F.greatest(F.max("event_time"), F.lit(mark).cast("timestamp")).alias("max_event"))}

    return _start_parts(events, parts, out_dir, checkpoint, trigger)


def window_summaries(events: DataFrame, seconds: int = 1) -> DataFrame:
    """Final summary messages of a stream's windows, one each, for any sink.

    With a zero-delay watermark a window closes as soon as an event after its end
    has been seen; events that come later are not counted (``start_late_split``
    keeps them).
    """
    timed = events.withWatermark("event_time", "0 seconds")
    return window_summary_messages(windows.tumbling_count(timed, "event_time", seconds, first_col="first_event"))


def start_window_summaries(events: DataFrame, out_dir: str, checkpoint: str, seconds: int = 1,
                           trigger: dict | None = None) -> StreamingQuery:
    """Publish window summaries to an archived topic; ``sinks.topics.stream_to_topic``
    sends the same messages to a broker."""
    return _to_parquet(window_summaries(events, seconds), out_dir, checkpoint, trigger)


def window_summary_messages(counts: DataFrame) -> DataFrame:
    """Summary records per window, keyed by window start for readers that
    drop repeats: value ``<first event ms> = <events>``."""
    first_ms = time_to_epoch_ms("first_event")
    return counts.select(F.col("window_start").cast("string").alias("key"),
                         F.concat(first_ms.cast("string"), F.lit(" = "), F.col("events").cast("string")).alias("value"))


def start_copy(stream: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every record to a Parquet folder (a resumable consumer that
    keeps its position in the checkpoint)."""
    return _to_parquet(stream, out_dir, checkpoint, trigger)
