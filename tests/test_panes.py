"""Sliding windows from panes against windows counted row by row."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import panes


def _rows(n, span, seed=0):
    """Times in milliseconds, partly before 1970, in clusters with long gaps between them."""
    rng = random.Random(seed)
    return [(rng.choice("aab"), rng.choice([-span, 0, 7 * span]) + rng.randrange(span)) for _ in range(n)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, ms long").select("k", F.timestamp_millis("ms").alias("t"))


def _windows(times, size, slide):
    """Start in seconds -> times inside, for every non-empty window."""
    found = {}
    for ms in times:
        start = ms // 1000 // slide * slide
        while (start + size) * 1000 > ms:
            found.setdefault(start, []).append(ms)
            start -= slide
    return found


@pytest.mark.parametrize("size,slide", [(10, 5), (60, 1), (7, 3), (5, 5), (4, 10)])
def test_summary_equals_counting_every_row_in_every_window(spark, size, slide):
    rows = _rows(150, 90_000)
    got = panes.sliding_summary(_frame(spark, rows), "t", size, slide).select(
        F.unix_seconds("window_start"), F.unix_seconds("window_end"), "events", F.unix_millis("min_event"), F.unix_millis("max_event"))
    want = [(s, s + size, len(m), min(m), max(m)) for s, m in _windows([ms for _, ms in rows], size, slide).items()]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_busiest_window_of_each_key_is_the_latest_with_most_rows(spark):
    rows = _rows(400, 200_000, seed=1) + [("once", 5_500)]
    got = {r.k: (r.events, r.peak_events, r.start) for r in
           panes.busiest_window(_frame(spark, rows), ["k"], "t", 30).withColumn("start", F.unix_seconds("peak_start")).collect()}
    for key in ("a", "b", "once"):
        times = [ms for k, ms in rows if k == key]
        peak = max((len(m), s) for s, m in _windows(times, 30, 1).items())
        assert got[key] == (len(times), *peak)


def test_long_windows_do_not_copy_rows(spark):
    """A one-hour window that slides by a second holds each row 3,600 times; runs of windows stay few."""
    rows = _frame(spark, [("a", 1000 * s) for s in range(0, 20_000, 10)])
    assert panes.window_runs(rows, "t", 3600, 1).count() <= 3 * 2000
    assert panes.window_runs(rows.where("false"), "t", 3600, 1).count() == 0
