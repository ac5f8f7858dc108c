"""Allow and block lists for URLs, looked up by each rule's rarest token.

A rule names a host and a path prefix; it fits that host and all its subdomains.
Each rule becomes a regular expression, filed under the one of its literal
tokens that the fewest URLs contain.  A URL's tokens fetch the rules filed under
them, and only those expressions run, so the cost per URL hardly depends on the
length of the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import stored

SEPARATORS = "[./]"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``(verdict, host, path)`` triples as the table that ``judge_urls`` takes."""
    rows = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path"))
                     for v, h, p in rules])
    return spark.range(1).select(F.inline(rows))


def _quoted(literal: Column) -> Column:
    return F.regexp_replace(literal, r"([\\^$.|?*+(){}\[\]])", r"\\$1")


def _tokens(address: Column) -> Column:
    """Distinct tokens, and the empty one, which rules without a whole token use."""
    return F.array_distinct(F.concat(F.split(address, SEPARATORS), F.array(F.lit(""))))


def rule_index(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule with its regular expression and its rarest literal token.

    A path prefix may end inside a token of the URL, so what follows its last
    separator is no whole token and is left out.
    """
    path = F.coalesce("path", F.lit(""))
    whole = F.concat("host", F.regexp_replace(path, r"[^./]+$", ""))
    named = rules.select("verdict", F.concat("host", path).alias("rule"),
                         F.concat(F.lit(r"^(?:[^/]*\.)?"), _quoted(F.col("host")),
                                  F.when(path == "", "(?:/|$)").otherwise(_quoted(path))).alias("pattern"),
                         F.explode(_tokens(whole)).alias("token"))
    seen = addresses.select(F.explode(_tokens(F.col("address"))).alias("token"))
    counts = (seen.join(named.select("token").distinct(), "token")
              .groupBy("token").agg(F.count("*").alias("n")))
    rarity = F.struct(F.col("token") == "", F.coalesce("n", F.lit(0)), "token")
    return (named.join(counts, "token", "left").groupBy("rule", "verdict", "pattern")
            .agg(F.min_by("token", rarity).alias("token")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides; of equally long ones the last in
    alphabetical order.  Without a fitting rule ``rule`` is null and the verdict
    is ``otherwise``.  Null, repeated and malformed URLs are judged like any
    other; an empty table gives an empty result.  The index is stored, so Spark
    knows its size and broadcasts it only while it is small.  Only row numbers travel with
    the tokens, so a URL of very many tokens costs no more than its length.
    """
    address = F.concat("host", "path").alias("address")
    parsed = stored(pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
                    .select("*", address, F.monotonically_increasing_id().alias("row_no")), "url-addresses")
    index = stored(rule_index(parsed, rules), "url-rules")
    candidates = parsed.select("row_no", F.explode(_tokens(F.col("address"))).alias("token")).join(index, "token").drop("token")
    best = F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best")
    fitting = (candidates.join(parsed.select("row_no", "address"), "row_no").where("address RLIKE pattern")
               .groupBy("row_no").agg(best))
    return (parsed.join(fitting, "row_no", "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
