"""Column expressions shared by the jobs.

Every function here returns a Spark ``Column`` built from built-in functions, so
it runs inside whole-stage code generation and never calls back into Python.
None depends on the session time zone: time buckets are computed from epoch
microseconds, which keeps hourly and daily reports identical whatever zone a
cluster runs in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits: the only text accepted as an integer
# field.  ``try_cast`` alone would also accept surrounding white space.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# Order dates are written year/month/day with a one- or two-digit day.
ORDER_DATE_PATTERN = "yyyy/MM/d"
ORDER_DATE_SHAPE = r"^[0-9]{4}/[0-9]{2}/[0-9]{1,2}\z"

MICROS_PER_SECOND = 1_000_000

#: Epoch milliseconds from the first to the last instant of the years 1 to 9999, which a timestamp holds.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text: str | Column, type_name: str = "int") -> Column:
    """Parse ``text`` as an integer of ``type_name``; null unless it is an
    optionally signed digit run that fits the type."""
    t = col_(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def strip_quotes(text: str | Column) -> Column:
    """Remove every double quote from the text."""
    return F.translate(col_(text), '"', "")


def split_fields(text: str | Column, sep: str = ",") -> Column:
    """Split on every separator, keeping empty and trailing pieces."""
    return F.split(col_(text), sep, -1)


def epoch_ms_to_time(ms: str | Column) -> Column:
    """Epoch milliseconds as a timestamp (an instant, independent of zone); null
    outside the years 1 to 9999, as when a producer sends nanoseconds."""
    return F.timestamp_millis(F.when(col_(ms).between(FIRST_MS, LAST_MS), col_(ms)))


def time_to_epoch_ms(ts: str | Column) -> Column:
    return F.unix_millis(col_(ts))


def floor_time(ts: str | Column, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    unit = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def utc_hour(ts: str | Column) -> Column:
    return floor_time(ts, 3600)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(86400)).cast("int"))


def parse_order_date(text: str | Column) -> Column:
    """Order date text as a DATE, null for anything that is not a real
    ``yyyy/MM/d`` date (ISO text, 2019/11/31, month 13, null)."""
    t = col_(text)
    return F.when(t.rlike(ORDER_DATE_SHAPE), F.try_to_date(t, ORDER_DATE_PATTERN))


def split_tags(text: str | Column) -> Column:
    """Colon-separated tag text as an array of tags.

    Null or empty text is one empty tag, text made only of colons is no tag,
    otherwise trailing colons are dropped and the rest is split on every colon,
    keeping empty pieces between colons.  Tags are not trimmed or case-folded.
    """
    t = col_(text)
    return (
        F.when(t.isNull() | (t == ""), F.array(F.lit("")))
        .when(t.rlike(r"^:+\z"), F.array().cast("array<string>"))
        .otherwise(F.split(F.regexp_replace(t, r":+\z", ""), ":", -1))
    )


def routing_key(location: str | Column, terms: list[str]) -> Column:
    """``<location>_<term>_<term>...``, with the text ``null`` for a missing
    location, as the post ingest keys its records."""
    return F.concat_ws("_", F.coalesce(col_(location), F.lit("null")), *[F.lit(t) for t in terms])


def word_tokens(text: str | Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(col_(text)), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def letter_runs(text: str | Column) -> Column:
    """Maximal runs of Unicode letters and digits, each lower-cased by itself, in
    order; lower-casing first would split words whose small letters need a mark."""
    return F.transform(F.regexp_extract_all(col_(text), F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def utc_clock(ts: str | Column) -> Column:
    """The UTC time of day of an instant as ``HH:mm:ss``."""
    s = F.pmod(F.unix_seconds(col_(ts)), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), (s % 3600 / 60).cast("int"), (s % 60).cast("int"))


def mentions_any(text: str | Column, terms: list[str]) -> Column:
    """True when the text holds any term as a whole token, ignoring case."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms])
    return F.coalesce(F.arrays_overlap(word_tokens(text), wanted), F.lit(False))


def url_host(url: str | Column) -> Column:
    """Host of a URL: text after the first ``://`` up to ``/ ? # :``, lower-cased.
    Null when there is no ``://`` or the host is empty."""
    u = col_(url)
    host = F.lower(F.regexp_extract(u, r"^[\s\S]*?://([^/?#:]*)", 1))
    return F.when(u.contains("://") & (host != ""), host)


def format_line(fmt: str, *cols: str | Column) -> Column:
    """printf-style report line, for example ``'%15s  %10s'``."""
    return F.format_string(fmt, *[col_(c) for c in cols])
