"""Streaming jobs: stream equals batch over several micro-batches, and a
restart from the checkpoint neither loses nor repeats rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tidewater.plans import activity, audit, posts
from tidewater.sinks import index
from tidewater.sources.files import folder_line_stream
from tidewater.streaming import jobs


def _slices(df, order_col, n, folder, prefix):
    """Write ``df`` as ``n`` time-ordered Parquet files, one per slice."""
    key = F.col(order_col)
    if dict(df.dtypes)[order_col] == "timestamp":
        key = F.unix_millis(key)
    keyed = df.withColumn("_k", key)
    bounds = keyed.approxQuantile("_k", [i / n for i in range(1, n)], 0.0)
    edges = [None] + bounds + [None]
    paths = []
    for i in range(n):
        part = keyed
        if edges[i] is not None:
            part = part.where(F.col("_k") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_k") < edges[i + 1])
        part = part.drop("_k")
        tmp = f"{folder}/_tmp{i}"
        part.coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        paths.append((f"{tmp}/{src}", f"{folder}/{prefix}-{i:03d}.parquet"))
    return paths


def _publish(pair):
    os.link(*pair)


def _stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
            .option("pathGlobFilter", "*.parquet").parquet(folder))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_folder_decode_resumes_without_loss_or_repeats(spark, scratch_dir):
    folder = f"{scratch_dir}/incoming"
    os.makedirs(folder)
    # made-up audit files for the test: good lines, a damaged one, an empty one
    files = {
        "audit_trail_1.csv": '"1","ann","Customer","Delete","1000","2","3"\n',
        "audit_trail_2.csv": '"2","bob","SalesRep","Query","2000","1","1"\n"3","bob","Customer","Create","x","1","1"\n',
        "audit_trail_3.csv": '4,ann,Customer,Modify,3000,5,2\n\n5,cy,SalesRep,Delete,4000,1,4\n',
    }

    def write(name):
        with open(f"{folder}/{name}", "w") as fh:
            fh.write(files[name])

    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    write("audit_trail_1.csv")
    write("audit_trail_2.csv")
    jobs.start_decode(folder_line_stream(spark, folder), audit.decode_file_lines, out, cp).awaitTermination()
    write("audit_trail_3.csv")
    jobs.start_decode(folder_line_stream(spark, folder), audit.decode_file_lines, out, cp).awaitTermination()
    events = jobs.read_output(spark, out)
    quarantine = jobs.read_output(spark, out, "quarantine")
    assert sorted(r["id"] for r in events.collect()) == [1, 2, 4, 5]
    assert sorted((r["file_name"], r["line_no"]) for r in quarantine.collect()) == [
        ("audit_trail_2.csv", 2), ("audit_trail_3.csv", 2)]
    assert events.select("file_name", "line_no").distinct().count() == 4


KEYED_JOBS = {
    "delete alerts": (jobs.start_delete_alerts, audit.file_events, audit.audit_delete_alerts, {"operation": "Delete"}),
    "action durations": (jobs.start_action_durations, activity.activity_events, activity.activity_action_durations, {}),
    "running duration": (jobs.start_running_duration, audit.file_events, audit.audit_running_duration, {}),
}


@pytest.mark.parametrize("job", KEYED_JOBS)
def test_keyed_stream_equals_batch_though_events_come_batches_late(spark, sf0001, scratch_dir, job):
    """Every third event comes one batch later than its time says; the job is restarted after each batch."""
    start, events, batch, closing = KEYED_JOBS[job]
    events = events(spark, sf0001)
    low, high = events.agg(F.min(F.unix_millis("event_time")), F.max(F.unix_millis("event_time"))).first()
    number = F.floor((F.unix_millis("event_time") - low) * 3 / (high - low + 1)) + (F.crc32(F.col("id").cast("string")) % 3 == 0).cast("int")
    # one made-up event a year later shows the watermark that all others have come
    last = events.limit(1).withColumns({"event_time": F.lit("2020-11-01").cast("timestamp"), "user": F.lit("last"),
                                        **{c: F.lit(v) for c, v in closing.items()}})
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    for _ in _batches(spark, f"{scratch_dir}/src", [*[events.where(number == i) for i in range(4)], last]):
        query = start(_stream(spark, f"{scratch_dir}/src", events.schema), out, cp, delay="4 days")
        query.awaitTermination()
    want = batch(spark, sf0001)
    _same(spark.read.parquet(out).select(*want.columns), want)


def test_idle_users_leave_no_state_behind(spark, scratch_dir):
    """Deletes of many users, then one much later: only the last user's row waits."""
    row = "id int, user string, operation string, event_time timestamp, file_name string, line_no int"
    at = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    frames = [spark.createDataFrame([(i, f"u{i}", "Delete", at(s), "f", i) for i in users], row)
              for s, users in ((0, range(20)), (100, [1]), (200, [1]), (300, [1]))]
    for _ in _batches(spark, f"{scratch_dir}/src", frames):
        query = jobs.start_delete_alerts(_stream(spark, f"{scratch_dir}/src", frames[0].schema), f"{scratch_dir}/out",
                                         f"{scratch_dir}/cp", delay="1 second")
        query.awaitTermination()
    kept = query.recentProgress[-1].stateOperators[0].numRowsTotal
    assert kept <= 12, "the state of 20 idle users is gone"


def test_late_split_replays_the_same_way(spark, scratch_dir):
    def ms(x):
        return dt.datetime.fromtimestamp(x / 1000, dt.timezone.utc).replace(tzinfo=None)

    src = f"{scratch_dir}/events"
    os.makedirs(src)
    for i, batch in enumerate([[1000, 5500], [1200, 5100], [1300], [20000]]):
        df = spark.createDataFrame([(ms(t),) for t in batch], "event_time timestamp")
        tmp = f"{scratch_dir}/_b{i}"
        df.coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.link(f"{tmp}/{name}", f"{src}/batch-{i}.parquet")
    schema = "event_time timestamp"
    for run in ("first", "replay"):
        out, cp = f"{scratch_dir}/{run}", f"{scratch_dir}/cp-{run}"
        jobs.start_late_split(_stream(spark, src, schema), out, cp).awaitTermination()
        late = sorted(r["event_time"] for r in jobs.read_output(spark, out, "late").collect())
        assert late == [ms(1200), ms(1300)]
        assert jobs.read_output(spark, out, "on_time").count() == 4


def test_index_upsert_stream_matches_batch_and_replays(spark, sf0001, scratch_dir):
    log = spark.read.parquet(f"{sf0001}/tweet_log.parquet")
    stored = spark.read.parquet(f"{sf0001}/tweet_index.parquet")
    src = f"{scratch_dir}/log"
    os.makedirs(src)
    for p in _slices(log, "offset", 3, scratch_dir, "log"):
        _publish((p[0], p[1].replace(scratch_dir, src)))
    idx = f"{scratch_dir}/index"
    index.start_upsert(_stream(spark, src, log.schema), idx, f"{scratch_dir}/cp1").awaitTermination()
    first = index.current_documents(spark, idx, stored)
    _same(first, posts.upsert_documents(stored, log))
    first_rows = sorted(map(tuple, first.collect()))
    index.start_upsert(_stream(spark, src, log.schema), idx, f"{scratch_dir}/cp2").awaitTermination()
    assert sorted(map(tuple, index.current_documents(spark, idx, stored).collect())) == first_rows


def test_window_counts_written_as_hourly_text(spark, sf0001, scratch_dir):
    events = audit.file_events(spark, sf0001)
    src = f"{scratch_dir}/events"
    os.makedirs(src)
    for p in _slices(events, "event_time", 3, scratch_dir, "events"):
        _publish((p[0], p[1].replace(scratch_dir, src)))
    out, cp = f"{scratch_dir}/text", f"{scratch_dir}/cp"
    jobs.start_window_counts(_stream(spark, src, events.schema), out, cp, delay="0 seconds").awaitTermination()
    lines = spark.read.text(out).collect()
    assert lines, "closed windows are written"
    want = {(r["folder"], r["line"]) for r in audit.audit_window_text_lines(spark, sf0001).collect()}
    got = [(r["hour"], r["value"]) for r in lines]
    assert len(got) == len(set(got)) and set(got) <= want


def _batches(spark, folder, frames):
    """Publish each frame as one file, so that each is one micro-batch; yields after each."""
    os.makedirs(folder)
    for i, df in enumerate(frames):
        df.coalesce(1).write.parquet(f"{folder}-tmp/{i}")
        part = next(f for f in os.listdir(f"{folder}-tmp/{i}") if f.endswith(".parquet"))
        os.rename(f"{folder}-tmp/{i}/{part}", f"{folder}/{i}.parquet")
        yield


EVENT = "user string, entity string, seconds double"


def _events(spark, rows):
    times = F.timestamp_millis((F.col("seconds") * 1000).cast("long"))
    return spark.createDataFrame([(u, e, float(s)) for u, e, s in rows], EVENT).select("user", "entity", times.alias("event_time"), times.alias("arrival"))


def test_window_over_two_batches_gives_one_message(spark, scratch_dir):
    frames = [_events(spark, r) for r in ([("a", "C", 1.1), ("a", "C", 2.2)], [("b", "C", 2.7), ("b", "C", 3.5)], [("a", "C", 1.5), ("a", "C", 9.0)], [("a", "C", 20.0)])]
    src, out, cp = (f"{scratch_dir}/{n}" for n in ("src", "out", "cp"))
    for _ in _batches(spark, src, frames):  # restarted after every batch
        jobs.start_window_summaries(_stream(spark, src, frames[0].schema), out, cp).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert [v for _, v in got] == ["1100 = 1", "2200 = 2", "3500 = 1", "9000 = 1"]
    assert len({k for k, _ in got}) == len(got)


def test_entity_split_delivers_both_branches_and_monitors_them(spark, scratch_dir):
    frames = [_events(spark, r) for r in ([("a", "Customer", 1), ("b", "customer", 2)], [("c", None, 3), ("d", "Customer", 300)], [("e", "x", 900)])]
    src, out, totals = f"{scratch_dir}/src", f"{scratch_dir}/out", []
    for _ in _batches(spark, src, frames):
        stream = lambda: _stream(spark, src, frames[0].schema)
        split = jobs.start_entity_split(stream(), out, f"{scratch_dir}/cp1")
        split.awaitTermination()
        totals += jobs.branch_totals(split)
        jobs.start_branch_monitor(stream(), f"{scratch_dir}/rates", f"{scratch_dir}/cp2").awaitTermination()
    assert totals == [(0, 1, 1), (1, 1, 1), (2, 0, 1)]
    main, side, merged = (jobs.read_output(spark, out, p) for p in ("main", "side", "merged"))
    assert sorted(r.user for r in main.collect()) == ["a", "d"] and main.columns == frames[0].columns
    assert sorted(tuple(r) for r in side.collect()) == [("b", 1), ("c", 1), ("e", 1)]
    assert sorted(tuple(r) for r in merged.collect()) == [("Stream-1", "a", 1), ("Stream-1", "d", 1)] + [("Stream-2", u, 1) for u in "bce"]
    rates = spark.read.parquet(f"{scratch_dir}/rates").collect()
    assert sorted((r.label.split()[0], r.records) for r in rates) == [("Customer", 1), ("Customer", 1), ("Sales", 2)]


def test_late_events_stay_aside_and_other_read_errors_are_raised(spark, scratch_dir):
    frames = [_events(spark, r) for r in ([("a", "C", 10)], [("b", "C", 3), ("c", "C", 11)])]
    src, out, cp = (f"{scratch_dir}/{n}" for n in ("src", "out", "cp"))
    for _ in _batches(spark, src, frames):
        jobs.start_late_split(_stream(spark, src, frames[0].schema), out, cp).awaitTermination()
    assert [r.user for r in jobs.read_output(spark, out, "late").collect()] == ["b"]
    for d, _, names in os.walk(f"{out}/marks"):
        for n in names:
            if n.endswith(".parquet"):
                with open(f"{d}/{n}", "wb") as f:
                    f.write(b"damaged for the test")
    _events(spark, [("d", "C", 1)]).coalesce(1).write.mode("append").parquet(src)
    with pytest.raises(Exception):
        jobs.start_late_split(_stream(spark, src, frames[0].schema), out, cp).awaitTermination()


def test_two_streams_update_one_index(spark, scratch_dir):
    """Posts made up for the test."""
    schema = "partition int, offset long, timestamp timestamp, key string, value string"
    rows = lambda n, word: spark.createDataFrame(
        [(0, i, dt.datetime(2024, 1, n), None, f'{{"id":{i},"id_str":"{i}","text":"{word}","user":{{"followers_count":{i * 9000}}}}}') for i in range(n, n + 2)]
        + [(0, 9, dt.datetime(2024, 1, n), None, "{"), (0, 8, dt.datetime(2024, 1, n), None, '{"text":"bitcoin"}')], schema)
    out = f"{scratch_dir}/index"
    for n, word in ((1, "bitcoin one"), (2, "bitcoin two")):
        frame = rows(n, word)
        for _ in _batches(spark, f"{scratch_dir}/src{n}", [frame]):
            jobs.start_post_delivery(_stream(spark, f"{scratch_dir}/src{n}", frame.schema), out, f"{scratch_dir}/cp{n}").awaitTermination()
    docs = {r.id_str: r.doc for r in index.current_documents(spark, out).collect()}
    assert set(docs) == {"1", "2", "3"} and "one" in docs["1"] and "two" in docs["2"]
    count = lambda part: jobs.read_output(spark, out, part).count()
    assert [count(p) for p in ("published", "popular", "quarantine", "without_id")] == [6, 3, 2, 2]


def test_snapshot_replaces_the_batches_it_covers(spark, sf0001, scratch_dir):
    log, stored = spark.read.parquet(f"{sf0001}/tweet_log.parquet"), spark.read.parquet(f"{sf0001}/tweet_index.parquet")
    part = F.crc32(F.col("offset").cast("string")) % 4
    idx, src, cp = f"{scratch_dir}/index", f"{scratch_dir}/src", f"{scratch_dir}/cp"
    for i, _ in enumerate(_batches(spark, src, [log.where(part == i) for i in range(4)])):
        index.start_upsert(_stream(spark, src, log.schema), idx, cp).awaitTermination()
        if i == 1:
            index.compact(spark, idx, stored)  # covers batch 0
    want = posts.upsert_documents(stored, log)
    _same(index.current_documents(spark, idx), want)
    index.compact(spark, idx)
    for d, _, names in os.walk(f"{idx}/updates"):
        if not d.endswith("batch=3"):
            for n in names:
                if n.endswith(".parquet"):
                    with open(f"{d}/{n}", "wb") as f:
                        f.write(b"damaged for the test: nobody reads it any more")
    _same(index.current_documents(spark, idx), want)
    index.upsert_batch(log.where(part == 1), 1, idx, cp)  # a replay of a covered batch
    _same(index.current_documents(spark, idx), want)


def test_post_consumer_and_follower_filter_resume(spark, sf0001, scratch_dir):
    """Both jobs are restarted after each of three batches; odd payloads are made up for the test."""
    log = spark.read.parquet(f"{sf0001}/tweet_log.parquet").select("key", "value", "partition", "offset")
    odd = spark.createDataFrame([(b"k", b"{", 0, -1), (None, b'{"user":{"followers_count":"20000"}, "x": 1 }', 0, -2)], log.schema)
    third = F.crc32(F.col("offset").cast("string")) % 2
    src = f"{scratch_dir}/src"
    for _ in _batches(spark, src, [log.where(third == 0), log.where(third == 1), odd]):
        jobs.start_post_consumer(_stream(spark, src, log.schema), f"{scratch_dir}/read", f"{scratch_dir}/cp1").awaitTermination()
        jobs.start_follower_filter(_stream(spark, src, log.schema), f"{scratch_dir}/popular", f"{scratch_dir}/cp2").awaitTermination()
    fields, bad = posts.consumer_fields(log.unionByName(odd))
    _same(jobs.read_output(spark, f"{scratch_dir}/read", "posts").select(*fields.columns), fields)
    _same(jobs.read_output(spark, f"{scratch_dir}/read", "quarantine").select(*bad.columns), bad)
    assert bad.where("value = X'7B' AND reason = 'invalid_json'").count() == 1
    popular = spark.read.parquet(f"{scratch_dir}/popular")
    _same(popular, posts.popular_posts(log.unionByName(odd)).select("key", "value"))
    assert popular.where("key IS NULL").count() == 1
