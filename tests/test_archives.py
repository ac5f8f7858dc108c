"""Packed files, numbered lines of large files, and replays from a moment."""

import datetime as dt
import glob
import os

from tidewater.plans import topics
from tidewater.sinks.archive import pack_lines
from tidewater.sources import topics as logs
from tidewater.sources.files import lines_of_files, numbered_lines


def test_every_line_stands_at_its_offset(spark, scratch_dir):
    lines = [(f"day{i % 3}", i // 50, f"f{i:03d}", "" if i % 7 == 0 else f"line {i} é中" * (i % 5)) for i in range(400)]
    frame = spark.createDataFrame(lines, "day string, t int, name string, line string")
    index = pack_lines(frame, "day", ["t", "name"], "line", f"{scratch_dir}/a")
    packed = {}
    for day in ("day0", "day1", "day2"):
        parts = sorted(glob.glob(f"{scratch_dir}/a/archives/day={day}/part-*"), key=os.path.basename)
        assert len(parts) > 1, "an archive is written by several tasks"
        packed[day] = b"".join(open(p, "rb").read() for p in parts)
    text = {(d, n): line for d, _, n, line in lines}
    rows = index.collect()
    assert len(rows) == 400
    for r in rows:
        want = text[r.day, r.name].encode() + b"\n"
        assert packed[r.day][r.byte_offset:r.byte_offset + len(want)] == want
    for day in packed:
        ordered_rows = sorted((r for r in rows if r.day == day), key=lambda r: r.archive_line)
        assert [r.archive_line for r in ordered_rows] == list(range(1, len(ordered_rows) + 1))
        assert [(r.t, r.name) for r in ordered_rows] == sorted((r.t, r.name) for r in ordered_rows)
    pack_lines(frame, "day", ["t", "name"], "line", f"{scratch_dir}/b")
    for day in packed:
        again = sorted(glob.glob(f"{scratch_dir}/b/archives/day={day}/part-*"), key=os.path.basename)
        assert b"".join(open(p, "rb").read() for p in again) == packed[day]


def test_lines_read_in_many_tasks_are_numbered_as_in_a_whole_read(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/files")
    texts = {"long.csv": "".join(f"{i}," * (i % 9) + ("\r\n" if i % 5 == 0 else "\n") for i in range(3000)), "short.csv": "a\n\nb", "empty.csv": ""}
    for name, text in texts.items():
        with open(f"{scratch_dir}/files/{name}", "w", newline="") as f:
            f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        got = numbered_lines(spark, f"{scratch_dir}/files", "*.csv").select("file_name", "line_no", "line").collect()
        assert spark.read.text(f"{scratch_dir}/files").rdd.getNumPartitions() > 5
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    whole = lines_of_files(spark.createDataFrame([(n, t, None) for n, t in texts.items() if t], "file_name string, value string, modified_at timestamp"))
    assert sorted(map(tuple, got)) == sorted(map(tuple, whole.select("file_name", "line_no", "line").collect()))


def test_replay_with_an_index_equals_one_without(spark, sf0001):
    records = spark.read.parquet(f"{sf0001}/activity_log.parquet")
    index = logs.time_index(records)
    some = range(1, records.count())
    for moment, expected in ((dt.datetime(2019, 11, 7, 14, 5), some), (dt.datetime(2019, 11, 7, 14, 5, 31, 5), some),
                             (dt.datetime(2019, 1, 1), [records.count()]), (dt.datetime(2030, 1, 1), [0])):
        want, got = (sorted((r.partition, r.offset) for r in logs.replay_from(records, moment, i).collect()) for i in (None, index))
        assert got == want and len(want) in expected


def test_replay_takes_later_offsets_with_earlier_times(spark):
    at = lambda s: dt.datetime(2024, 5, 1, 12, 0, s)
    rows = [("t", 0, 1, at(1)), ("t", 0, 2, at(9)), ("t", 0, 3, at(5)), ("t", 0, 5, at(20)), ("t", 1, 1, at(2)), ("u", 1, 4, at(8))]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")
    for index in (None, logs.time_index(records, 2)):
        got = logs.replay_from(records, at(8), index, 2)
        assert sorted((r.topic, r.partition, r.offset) for r in got.collect()) == [("t", 0, 2), ("t", 0, 3), ("t", 0, 5), ("u", 1, 4)]


def test_report_by_arrival_clock(spark):
    """Two sources; the last event of ``a`` comes 5.0004 s after the one before, which opens a new session."""
    at = lambda s: dt.datetime(2024, 5, 1, 12, 0) + dt.timedelta(seconds=s)
    rows = [("x", "a", at(1), at(-3)), ("x", "a", at(6), at(-70)), ("x", None, at(7), at(0)), ("x", "a", at(11.0004), at(3)), ("y", "a", at(1), at(1))]
    got = topics.arrival_summaries(spark.createDataFrame(rows, "source string, user string, arrival timestamp, event_time timestamp"))
    found = {tuple(r) for r in got.collect()}
    session, sliding = "Session Summary", "Sliding Summary"
    assert found == {
        ("x", session, "a", at(1), "11:58:50", "11:59:57", 2), ("x", session, "a", at(11.0004), "12:00:03", "12:00:03", 1),
        ("y", session, "a", at(1), "12:00:01", "12:00:01", 1),
        ("x", sliding, None, at(-5), "11:59:57", "11:59:57", 1), ("x", sliding, None, at(0), "11:58:50", "12:00:00", 3),
        ("x", sliding, None, at(5), "11:58:50", "12:00:03", 3), ("x", sliding, None, at(10), "12:00:03", "12:00:03", 1),
        ("y", sliding, None, at(-5), "12:00:01", "12:00:01", 1), ("y", sliding, None, at(0), "12:00:01", "12:00:01", 1)}
