"""Plain-text sinks: report lines, line files and hourly text folders."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.columns import col_, format_line, utc_hour


def write_lines(df: DataFrame, line: str, path: str) -> None:
    """Write one UTF-8 line per row into ``path``, replacing earlier output."""
    df.select(F.col(line).alias("value")).write.mode("overwrite").text(path)


def report_lines(df: DataFrame, fmt: str, *cols: str) -> DataFrame:
    """Rows rendered as fixed-width report lines (``line`` column), for
    ``show`` or a console sink."""
    return df.select(format_line(fmt, *cols).alias("line"))


def print_lines(df: DataFrame, fmt: str, *cols: str) -> None:
    """Print every report line, fetching one partition at a time."""
    for row in report_lines(df, fmt, *cols).toLocalIterator():
        print(row.line)


def print_in_tasks(df: DataFrame, fmt: str, *cols: str) -> None:
    """Print every report line from the task that holds it, to its executor's output:
    for reports that are too long for one console."""
    def show(rows: Iterator[Row]) -> None:
        for row in rows:
            print(row.line)

    report_lines(df, fmt, *cols).foreachPartition(show)


def hour_folder(ts: str) -> Column:
    """``YYYY-MM-DD--HH`` of the UTC hour holding an instant, computed from
    epoch seconds so the session time zone does not matter."""
    secs = F.unix_seconds(utc_hour(ts))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int")).cast("string")
    hour = F.lpad(F.pmod(F.floor(secs / F.lit(3600)), F.lit(24)).cast("string"), 2, "0")
    return F.concat_ws("--", day, hour)


def stream_hourly_text(stream: DataFrame, line: str, time_col: str, path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append each row as a UTF-8 line into an hourly folder
    (``hour=YYYY-MM-DD--HH``, UTC) below ``path``; exactly once through the file
    sink's log and the checkpoint."""
    out = stream.select(col_(line).alias("value"), hour_folder(time_col).alias("hour"))
    w = (out.writeStream.format("text").partitionBy("hour").outputMode("append")
         .option("checkpointLocation", checkpoint).option("path", path))
    return w.trigger(**(trigger or {"availableNow": True})).start()
