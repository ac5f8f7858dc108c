"""Decoding raw text records into typed events, with quarantine.

Audit and activity lines are comma-separated: every double quote is deleted
first, so a quoted comma still splits.  Extra trailing fields are ignored; a
line with too few fields, a non-integer numeric field or a time that no timestamp
holds does not decode.
Posts are JSON objects decoded against ``schemas.post_schema``; a record that
is not one JSON object, or whose fields hold the wrong JSON type at any typed
depth, does not decode.

Each ``with_*`` function adds typed columns and a boolean ``decoded`` column
(or a ``decode_error`` reason) to any DataFrame, batch or streaming, so that a
job can send good rows on and keep the raw bad rows in a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import schemas
from tidewater.functions.columns import (col_, epoch_ms_to_time, split_fields, strict_int,
                                         strip_quotes)

AUDIT_COLUMNS = ["id", "user", "entity", "operation", "event_time", "duration", "count"]
ACTIVITY_COLUMNS = ["id", "user", "action", "event_time"]


def _decode_fields(df: DataFrame, text: str | Column, spec: list[tuple[str, int, str | None]],
                   min_fields: int) -> DataFrame:
    """Split the text once and add the typed fields of ``spec`` (name, index,
    integer type or None for text) plus ``decoded``.

    The parsed record comes out of a one-element ``inline`` generator: a filter
    on ``decoded`` then stays above the parse instead of being pushed below it
    with the split expression copied into the predicate, so each line is
    split once, after any redistribution of the input.
    """
    keep = df.columns
    staged = df.withColumn("_fields", split_fields(strip_quotes(col_(text))))
    f = F.col("_fields")
    parsed = [(strict_int(F.get(f, i), t) if t else F.get(f, i)).alias(n) for n, i, t in spec]
    record = F.struct(*parsed, F.coalesce(F.size(f), F.lit(-1)).alias("_n"))
    out = staged.select(*keep, F.inline(F.array(record)))
    ok = F.col("_n") >= min_fields
    for n, _, t in spec:
        if t:
            ok = ok & F.col(n).isNotNull()
    return out.withColumn("decoded", F.coalesce(ok, F.lit(False))).drop("_n")


def _with_event_time(df: DataFrame) -> DataFrame:
    timed = df.withColumn("event_time", epoch_ms_to_time("_ts_ms")).drop("_ts_ms")
    return timed.withColumn("decoded", F.col("decoded") & F.col("event_time").isNotNull())


def with_audit(df: DataFrame, text: str | Column) -> DataFrame:
    """Add the seven audit fields (``timestamp`` as ``event_time``) and
    ``decoded``."""
    spec = [("id", 0, "int"), ("user", 1, None), ("entity", 2, None), ("operation", 3, None),
            ("_ts_ms", 4, "bigint"), ("duration", 5, "int"), ("count", 6, "int")]
    return _with_event_time(_decode_fields(df, text, spec, 7))


def with_activity(df: DataFrame, text: str | Column) -> DataFrame:
    """Add the four activity fields (``timestamp`` as ``event_time``) and
    ``decoded``."""
    spec = [("id", 0, "int"), ("user", 1, None), ("action", 2, None), ("_ts_ms", 3, "bigint")]
    return _with_event_time(_decode_fields(df, text, spec, 4))


def split_decoded(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows) of a frame carrying ``decoded``."""
    return df.where("decoded").drop("decoded"), df.where(~F.col("decoded")).drop("decoded")


# ----------------------------------------------------------------------- posts

_CORRUPT = "_corrupt_record"
JSON_WHITESPACE = " \t\n\r"
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# One JSON string; members with a null value, with the comma that goes with them.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
NULL_MEMBER = rf',\s*{_STRING}\s*:\s*null(?=\s*[,}}])|{_STRING}\s*:\s*null\s*(?:,|(?=}}))|({_STRING})'
NULL_IN_MAP = r'"sizes"\s*:\s*\{[^\[\]]*null'


def _member(text: Column) -> Column:
    """The text as the only member of an object: the reader then has to find the
    end of that object right after the value, and reports anything left over."""
    return F.concat(F.lit('{"v":'), text, F.lit("}"))


def holds_one_object(value: str | Column) -> Column:
    """True when the bytes or text look like one JSON object from the first to
    the last character; ``parse_object`` then settles the syntax inside."""
    text = col_(value).cast("string")
    trimmed = F.trim(text, F.lit(JSON_WHITESPACE))
    single = F.size(F.json_object_keys(_member(text))) == 1
    return F.coalesce(F.is_valid_utf8(col_(value)) & trimmed.startswith("{") & trimmed.endswith("}") & single, F.lit(False))


def parse_object(value: str | Column, fields: str) -> Column:
    """The named ``fields`` (``name type, ...``) of a payload as a struct; null
    unless the payload is exactly one valid JSON object."""
    parsed = F.from_json(_member(col_(value).cast("string")), f"v struct<{fields}>", STRICT_JSON)
    return F.when(holds_one_object(value), parsed["v"])


def with_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-element generator, so that a filter on them
    stays above the parse and each payload is parsed once."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def with_post(df: DataFrame, value: str | Column = "value",
              depth: int = schemas.DEFAULT_POST_DEPTH) -> DataFrame:
    """Add ``post`` (the decoded post struct, null unless it decodes) and
    ``decode_error``: null for a good record, else ``null_value``,
    ``invalid_json`` (not UTF-8 text holding exactly one JSON object) or
    ``type_mismatch`` (a typed field holds the wrong JSON type).

    Null entries of maps are left out, as null fields are, so that encoding and
    decoding again gives the same post.
    """
    v = col_(value)
    text = v.cast("string")
    text = F.when(text.rlike(NULL_IN_MAP), F.regexp_replace(text, NULL_MEMBER, "$1")).otherwise(text)
    schema = T.StructType([T.StructField("v", schemas.post_schema(depth)), T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json(_member(text), schema, {**STRICT_JSON, "columnNameOfCorruptRecord": _CORRUPT})
    out = with_parsed(df, _parsed=parsed, _one_object=holds_one_object(v))
    corrupt = F.col(f"_parsed.{_CORRUPT}").isNotNull()
    syntax_ok = F.from_json(_member(text), "v string", STRICT_JSON)["v"].isNotNull()
    reason = (F.when(v.isNull(), F.lit("null_value"))
              .when(~F.col("_one_object") | (corrupt & ~syntax_ok), F.lit("invalid_json"))
              .when(corrupt, F.lit("type_mismatch")))
    return (out.withColumn("decode_error", reason)
            .withColumn("post", F.when(F.col("decode_error").isNull(), F.col("_parsed.v")))
            .drop("_parsed", "_one_object"))


def encode_post(post: str | Column) -> Column:
    """Post struct as UTF-8 JSON bytes, null fields left out; null stays null."""
    p = col_(post)
    return F.when(p.isNotNull(), F.to_json(p, {"ignoreNullFields": "true"}).cast("binary"))


def flat_post_columns(post: str = "post") -> list[Column]:
    """The commonly reported post fields, flattened."""
    p = post
    return [
        F.col(f"{p}.id").alias("id"),
        F.col(f"{p}.id_str").alias("id_str"),
        F.col(f"{p}.created_at").alias("created_at"),
        F.col(f"{p}.text").alias("text"),
        F.col(f"{p}.extended_tweet.full_text").alias("full_text"),
        F.col(f"{p}.lang").alias("lang"),
        post_event_time(F.col(f"{p}.timestamp_ms")).alias("event_time"),
        F.col(f"{p}.user.id").alias("user_id"),
        F.col(f"{p}.user.name").alias("user_name"),
        F.col(f"{p}.user.screen_name").alias("user_screen_name"),
        F.col(f"{p}.user.location").alias("user_location"),
        F.col(f"{p}.user.followers_count").alias("followers_count"),
        F.col(f"{p}.retweet_count").alias("retweet_count"),
        F.col(f"{p}.favorite_count").alias("favorite_count"),
        F.col(f"{p}.retweeted_status.id").alias("retweeted_id"),
        F.col(f"{p}.quoted_status.id").alias("quoted_id"),
        F.col(f"{p}.in_reply_to_status_id").alias("in_reply_to_id"),
        F.transform(F.col(f"{p}.entities.hashtags"), lambda h: h["text"]).alias("hashtags"),
    ]


def post_event_time(timestamp_ms: str | Column) -> Column:
    """Event time of a post from its ``timestamp_ms`` text: null unless the
    text is a run of digits that fits a BIGINT."""
    t = col_(timestamp_ms)
    return epoch_ms_to_time(F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint")))
