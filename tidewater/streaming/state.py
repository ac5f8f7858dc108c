"""Rules that keep state per key, applied in event-time order.

Records of one key can arrive in any order and some come minutes late.  Each key
therefore holds its rows until the stream's watermark has passed them; only then
does the rule see them, sorted, so the result is that of a batch job over the same
rows.  The watermark's delay says how long to wait.  Rows that come later still are
left out, and Spark counts them in the query's progress
(``numRowsDroppedByWatermark``).

What a key holds is its rows of the last ``delay`` and the few values of its rule.
A rule that looks back only so far says so with ``look_back_ms``: an idle key's values
then go once the watermark shows that they cannot matter any more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidewater.functions.columns import time_to_epoch_ms

#: What a rule returns: output rows and the key's new values, None for none.
Applied = tuple[list[tuple], tuple | None]


@dataclass(frozen=True)
class KeyedRule:
    """``apply`` gets a key, its next rows in ``order`` and the values that the rows before left."""
    columns: str
    order: list[str]
    values: str
    output: str
    apply: Callable[[str, list[Row], tuple | None], Applied]
    look_back_ms: int | None = None


class InEventOrder(StatefulProcessor):
    """Holds a key's rows until the watermark passes them, then applies the rule.

    One timer per key, at its earliest waiting row, wakes it.
    """

    def __init__(self, rule: KeyedRule):
        self.rule = rule

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", f"event_ms long, {self.rule.columns}")
        self.values = handle.getValueState("values", self.rule.values)
        self.times = handle.getValueState("times", "due long, last long")
        columns = [c.split()[0] for c in self.rule.columns.split(", ")]
        self.make_row = Row("event_ms", *columns)
        self.to_output = Row(*[c.split()[0] for c in self.rule.output.split(", ")])
        self.place = [(["event_ms", *columns]).index(c) for c in self.rule.order]

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = [tuple(r)[1:] for r in rows]  # without the key
        first = min(r[0] for r in new)
        self.waiting.appendList(new)
        due, last = self.times.get() if self.times.exists() else (None, None)
        if due is None or first < due:
            self.handle.registerTimer(first)
            self.times.update((first, last))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        due, last = self.times.get() if self.times.exists() else (None, None)
        if due is None:
            if last is not None and last + self.rule.look_back_ms <= watermark:
                self.values.clear()
                self.times.clear()
            return
        if due > watermark:
            return
        rows = sorted(self.waiting.get(), key=lambda r: [r[i] for i in self.place])
        ready = [self.make_row(*r) for r in rows if r[0] <= watermark]
        later = [tuple(r) for r in rows if r[0] > watermark]
        found, values = self.rule.apply(key[0], ready, tuple(self.values.get()) if self.values.exists() else None)
        if values is None:
            self.values.clear()
        else:
            self.values.update(values)
        if later:
            self.waiting.put(later)
            due = min(r[0] for r in later)
            self.handle.registerTimer(due)
            self.times.update((due, None))
        else:
            self.waiting.clear()
            if values is not None and self.rule.look_back_ms is not None:
                last = max(r.event_ms for r in ready)
                self.handle.registerTimer(last + self.rule.look_back_ms)
                self.times.update((None, last))
            else:
                self.times.clear()
        for row in found:
            yield self.to_output(*row)

    def close(self) -> None:
        pass


def in_event_order(events: DataFrame, key: str, rule: KeyedRule, delay: str) -> DataFrame:
    """The rule's output over a stream of ``events`` with an ``event_time``; times come
    out as epoch milliseconds."""
    columns = [c.split()[0] for c in rule.columns.split(", ")]
    rows = (events.where(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
            .select(key, time_to_epoch_ms("event_time").alias("event_ms"), *columns, "event_time"))
    return rows.groupBy(key).transformWithState(InEventOrder(rule), rule.output, "append", "EventTime")


def close_repeats(threshold_ms: int) -> KeyedRule:
    """Rows that follow the key's previous row by less than ``threshold_ms``.

    A row older than that can cause no alert, so idle keys keep nothing.
    """
    def apply(key: str, rows: list[Row], values: tuple | None) -> Applied:
        found, last = [], values and values[0]
        for r in rows:
            if last is not None and r.event_ms - last < threshold_ms:
                found.append((r.file_name, r.line_no, key, r.event_ms, last, r.event_ms - last))
            last = r.event_ms
        return found, (last,)

    return KeyedRule("id int, file_name string, line_no int", ["event_ms", "id", "file_name", "line_no"], "last_ms long",
                     "file_name string, line_no int, user string, event_ms long, previous_ms long, gap_ms long",
                     apply, threshold_ms)


def action_durations() -> KeyedRule:
    """How long each action lasted: every record but ``login`` ends the action before
    it, unless that was ``logout``."""
    def apply(key: str, rows: list[Row], values: tuple | None) -> Applied:
        found = []
        for r in rows:
            if values and r.action != "login":
                action, since = values
                found.append((r.partition, r.offset, key, action, since, r.event_ms, r.event_ms - since))
            values = None if r.action == "logout" else (r.action, r.event_ms)
        return found, values

    return KeyedRule("id int, partition int, offset long, action string", ["event_ms", "id", "partition", "offset"],
                     "action string, since_ms long", "partition int, offset long, user string, action string, started_ms long, "
                     "ended_ms long, duration_ms long", apply)


def running_duration() -> KeyedRule:
    """The key's total duration up to each row; rows tied on time and id share one total."""
    def apply(key: str, rows: list[Row], values: tuple | None) -> Applied:
        total, found, tied = values[0] if values else 0, [], []
        for i, r in enumerate(rows):
            total += r.duration
            tied.append(r)
            if i + 1 == len(rows) or (rows[i + 1].event_ms, rows[i + 1].id) != (r.event_ms, r.id):
                found += [(t.file_name, t.line_no, key, t.event_ms, total) for t in tied]
                tied = []
        return found, (total,)

    return KeyedRule("id int, file_name string, line_no int, duration int", ["event_ms", "id"], "total long",
                     "file_name string, line_no int, user string, event_ms long, running_duration long", apply)
