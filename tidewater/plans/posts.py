"""Post (tweet) pipeline and reports over the archived post topic.

``tweet_log`` holds raw posts as JSON in log records; ``tweet_index`` holds
the documents a search index held before a run.  Posts are decoded against the
post schema (``operators.decode.with_post``); records that do not decode are
quarantined with a reason.  Later versions of a post arrive under the same id,
so most reports work on *current posts*: per id, the decodable record with the
greatest (append time, partition, offset).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import mentions_any, routing_key, strict_int, url_host, utc_date, utc_hour
from tidewater.operators import ordered, overlap, windows
from tidewater.operators.decode import (encode_post, flat_post_columns, parse_object, post_event_time, with_parsed,
                                        with_post)
from tidewater.session import stored
from tidewater.sources.tables import read_table

# Terms the post ingest keeps, as configured for the feed.
DEFAULT_TERMS = ["bitcoin"]
FOLLOWER_THRESHOLD = 10000
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post record with ``post`` and ``decode_error`` added."""
    return with_post(read_table(spark, data_dir, "tweet_log"), "value")


def good_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value decodes as a post (null values left out)."""
    return decoded_records(spark, data_dir).where(F.col("decode_error").isNull())


def latest_per_id(posts: DataFrame, id_col: Column, fields: dict[str, Column],
                  order: list[str] | None = None) -> DataFrame:
    """Per id, ``fields`` of the record with the greatest ``order`` values,
    and ``versions`` (records with that id).

    One aggregation with ``max_by``: partial aggregation keeps one candidate per
    id and task, so a post that arrives often is shuffled once per task.
    """
    order = order or ARRIVAL_ORDER
    winner = F.max_by(F.struct(*[c.alias(n) for n, c in fields.items()]), F.struct(*order))
    return (posts.where(id_col.isNotNull())
            .groupBy(id_col.alias("id"))
            .agg(winner.alias("_w"), F.count(F.lit(1)).alias("versions"))
            .select("id", *[F.col(f"_w.{n}").alias(n) for n in fields], "versions"))


def current_posts(spark: SparkSession, data_dir: str, fields: dict[str, Column]) -> DataFrame:
    """Current version of every post id, holding only ``fields``."""
    return latest_per_id(good_posts(spark, data_dir), F.col("post.id"), fields)


# ------------------------------------------------------------------ decode and quarantine

def tweet_decode_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post fields of every record that decodes, and of null records."""
    d = decoded_records(spark, data_dir)
    keep = d.where(F.col("decode_error").isNull() | (F.col("decode_error") == "null_value"))
    return keep.select("partition", "offset", *flat_post_columns("post"))


def tweet_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that do not decode, with the reason: null_value,
    invalid_json or type_mismatch."""
    d = decoded_records(spark, data_dir)
    return d.where(F.col("decode_error").isNotNull()).select("partition", "offset",
                                                             F.col("decode_error").alias("reason"))


def tweet_reencode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded posts encoded back to JSON without null fields."""
    return good_posts(spark, data_dir).select("partition", "offset", encode_post("post").alias("value"))


def ingest_posts(raw: DataFrame, terms: list[str] | None = None, value: str = "value",
                 threshold: int = FOLLOWER_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The ingest step: (kept keyed records, quarantined records).

    Records that do not decode are quarantined with the reason; decoded posts
    whose text holds a term as a whole token (any case) are kept, keyed by
    ``<author location>_<terms>`` and re-encoded without null fields.  They are
    ``important`` when their author has more than ``threshold`` followers.
    """
    terms = terms or DEFAULT_TERMS
    d = with_post(raw, value)
    bad = d.where(F.col("decode_error").isNotNull()).drop("post")
    kept = (d.where(F.col("decode_error").isNull() & mentions_any(F.col("post.text"), terms))
            .select(F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
                    F.col("post.id_str").alias("id_str"),
                    routing_key(F.col("post.user.location"), terms).alias("key"), encode_post("post").alias("value"),
                    F.coalesce(F.col("post.user.followers_count") > threshold, F.lit(False)).alias("important"), "timestamp"))
    return kept, bad


def tweet_ingest_publish(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Keyed, re-encoded posts that mention a term, ready to publish."""
    return ingest_posts(read_table(spark, data_dir, "tweet_log"), terms)[0].drop("important", "timestamp")


def keyword_post_delivery(spark: SparkSession, data_dir: str, terms: list[str] | None = None) -> DataFrame:
    """The search index after a run of the whole post chain: per id the latest
    post that mentions a term, with its record and whether it was forwarded as
    important, and the stored documents that no such post replaces.

    ``streaming.jobs.start_post_delivery`` runs the chain on a stream.
    """
    kept, _ = ingest_posts(read_table(spark, data_dir, "tweet_log"), terms)
    new = kept.select("id_str", F.col("value").cast("string").alias("doc"), "src_partition", "src_offset", "important",
                      "timestamp", F.lit(True).alias("new"))
    old = read_table(spark, data_dir, "tweet_index").select("id_str", "doc", F.lit(False).alias("new"))
    columns = ["src_partition", "src_offset", "important", "doc"]
    return (latest_per_id(new.unionByName(old, allowMissingColumns=True), F.col("id_str"), {c: F.col(c) for c in columns},
                          ["new", "timestamp", "src_partition", "src_offset"])
            .select(F.col("id").alias("id_str"), *columns))


def consumer_fields(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, text, author name and position of each good or null record, raw records that do not decode)."""
    d = with_post(records, "value")
    good = F.col("decode_error").isNull() | (F.col("decode_error") == "null_value")
    fields = d.where(good).select(F.col("key").cast("string").alias("key"), F.col("post.text").alias("text"),
                                  F.col("post.user.name").alias("user_name"), "partition", "offset")
    return fields, d.where(~good).select("partition", "offset", "value", F.col("decode_error").alias("reason"))


def tweet_consumer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, text, author name and position of each good or null record."""
    return consumer_fields(read_table(spark, data_dir, "tweet_log"))[0]


# ------------------------------------------------------------------ raw-payload jobs

def with_follower_count(records: DataFrame, out: str = "followers") -> DataFrame:
    """Add ``user.followers_count`` of the raw JSON payload: a JSON integer or a
    digit string; 0 for anything else, broken JSON included."""
    count = parse_object("value", "user struct<followers_count:string>")["user"]["followers_count"]
    return (with_parsed(records, _count=count)
            .withColumn(out, F.coalesce(strict_int("_count", "bigint"), F.lit(0).cast("bigint"))).drop("_count"))


def popular_posts(records: DataFrame, threshold: int = FOLLOWER_THRESHOLD) -> DataFrame:
    """Records whose author has more than ``threshold`` followers, key and
    payload untouched."""
    return with_follower_count(records, "_followers").where(F.col("_followers") > threshold).drop("_followers")


def popular_tweet_filter(spark: SparkSession, data_dir: str, threshold: int = FOLLOWER_THRESHOLD) -> DataFrame:
    """Records forwarded by the follower filter."""
    return popular_posts(read_table(spark, data_dir, "tweet_log"), threshold).select("key", "value", "partition",
                                                                                    "offset")


POPULAR_TWEET_FILTER_SQL = """
WITH t AS (SELECT *, decode(value) AS txt FROM tweet_log),
f AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     THEN json_extract(txt, '$.user.followers_count') END AS fc FROM t)
SELECT key, value, "partition", "offset" FROM f
WHERE (CASE WHEN json_type(fc) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(fc AS BIGINT)
            WHEN json_type(fc) = 'VARCHAR' AND regexp_full_match(json_extract_string(fc, '$'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(fc, '$') AS BIGINT)
            ELSE 0 END) > 10000
"""


def routing_key_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, payload bytes and append span per record key."""
    r = read_table(spark, data_dir, "tweet_log")
    return (r.groupBy(F.col("key").cast("string").alias("key_text"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
                 F.min("timestamp").alias("first_append"), F.max("timestamp").alias("last_append")))


ROUTING_KEY_VOLUME_SQL = """
SELECT decode(key) AS key_text, count(*) AS records, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS value_bytes,
       min("timestamp") AS first_append, max("timestamp") AS last_append
FROM tweet_log GROUP BY 1
"""


def with_document_id(records: DataFrame) -> DataFrame:
    """Add ``id_str``, the JSON string at the top level of the raw payload; null when
    the payload is not a JSON object or ``id_str`` is absent or not a string."""
    parsed = with_parsed(records, _id=parse_object("value", "id_str variant")["id_str"])
    text = F.when(F.schema_of_variant("_id") == "STRING", F.variant_get("_id", "$", "string"))
    return parsed.withColumn("id_str", text).drop("_id")


def upsert_documents(documents: DataFrame, records: DataFrame) -> DataFrame:
    """Documents after upserting ``records``: per id the record with the
    greatest (append time, partition, offset) replaces the stored document;
    stored documents without a record stay.  Idempotent: replaying records
    gives the same result."""
    new = with_document_id(records).select(
        "id_str", F.col("value").cast("string").alias("doc"), F.lit(True).alias("from_log"), *ARRIVAL_ORDER)
    old = documents.select("id_str", "doc", F.lit(False).alias("from_log"))
    return (latest_per_id(new.unionByName(old, allowMissingColumns=True), F.col("id_str"),
                          {"doc": F.col("doc"), "from_log": F.col("from_log")}, ["from_log", *ARRIVAL_ORDER])
            .select(F.col("id").alias("id_str"), "doc", "from_log"))


def tweet_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index's documents after upserting the post log."""
    return upsert_documents(read_table(spark, data_dir, "tweet_index"), read_table(spark, data_dir, "tweet_log"))


TWEET_INDEX_UPSERT_SQL = """
WITH l AS (SELECT *, decode(value) AS txt FROM tweet_log),
g AS (SELECT *, json_extract_string(txt, '$.id_str') AS id_str FROM l
      WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
        AND json_type(txt, '$.id_str') = 'VARCHAR'),
r AS (SELECT id_str, txt, row_number() OVER (PARTITION BY id_str ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn FROM g),
w AS (SELECT id_str, txt AS doc FROM r WHERE rn = 1)
SELECT id_str, doc, true AS from_log FROM w
UNION ALL
SELECT id_str, doc, false AS from_log FROM tweet_index WHERE id_str NOT IN (SELECT id_str FROM w)
"""


# ------------------------------------------------------------------ current-post reports

def tweet_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post id, the current record's position and counts, and how many
    decodable versions arrived."""
    return current_posts(spark, data_dir, {
        "partition": F.col("partition"), "offset": F.col("offset"),
        "favorite_count": F.col("post.favorite_count"), "retweet_count": F.col("post.retweet_count")})


def _hashtag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post id, event time, hashtag) once per distinct lower-cased hashtag of
    each current post with an event time."""
    cur = current_posts(spark, data_dir, {
        "event_time": post_event_time(F.col("post.timestamp_ms")),
        "tags": F.transform(F.col("post.entities.hashtags"), lambda h: F.lower(h["text"]))})
    tags = F.array_distinct(F.filter(F.col("tags"), lambda t: t.isNotNull()))
    return (cur.where(F.col("event_time").isNotNull())
            .select("id", "event_time", F.explode(tags).alias("hashtag")))


def hashtag_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts per UTC hour and lower-cased hashtag."""
    h = _hashtag_posts(spark, data_dir)
    return h.groupBy(utc_hour("event_time").alias("hour"), "hashtag").agg(F.count(F.lit(1)).alias("posts"))


def top_hashtags_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags per UTC day (ties by hashtag text)."""
    h = _hashtag_posts(spark, data_dir)
    counts = h.groupBy(utc_date("event_time").alias("day"), "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("day").orderBy(F.col("posts").desc(), F.col("hashtag").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", F.col("rank").cast("int"), "hashtag", "posts"))


def author_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author id: current posts, retweets, highest follower count and
    first and last post time."""
    cur = current_posts(spark, data_dir, {
        "user_id": F.col("post.user.id"), "is_retweet": F.col("post.retweeted_status").isNotNull(),
        "followers": F.col("post.user.followers_count"),
        "event_time": post_event_time(F.col("post.timestamp_ms"))})
    return (cur.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("is_retweet"), 1)).alias("retweets"),
                 F.max("followers").alias("max_followers"), F.min("event_time").alias("first_post"),
                 F.max("event_time").alias("last_post")))


def retweet_counts_per_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct current posts retweeting each original, and whether the
    original itself is a current post."""
    cur = current_posts(spark, data_dir, {"original_id": F.col("post.retweeted_status.id")})
    roles = F.array(F.struct(F.col("id").alias("original_id"), F.lit(0).alias("retweet")),
                    F.struct(F.col("original_id"), F.lit(1).alias("retweet")))
    return (cur.select(F.inline(roles)).where(F.col("original_id").isNotNull()).groupBy("original_id")
            .agg(F.sum("retweet").alias("retweets"), (F.min("retweet") == 0).alias("original_in_log"))
            .where(F.col("retweets") > 0))


def tweet_language_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts and distinct authors per UTC hour and language."""
    cur = current_posts(spark, data_dir, {"lang": F.col("post.lang"), "user_id": F.col("post.user.id"),
                                          "event_time": post_event_time(F.col("post.timestamp_ms"))})
    return (cur.where(F.col("event_time").isNotNull())
            .groupBy(utc_hour("event_time").alias("hour"), "lang")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors")))


def url_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and distinct linking posts per web host of current posts."""
    cur = current_posts(spark, data_dir, {
        "urls": F.transform(F.col("post.entities.urls"), lambda u: u["expanded_url"])})
    links = cur.select("id", F.explode("urls").alias("url")).select("id", url_host("url").alias("host"))
    return (links.where(F.col("host").isNotNull()).groupBy("host")
            .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("id").alias("posts")))


def follower_quantiles_by_lang_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of author followers per
    language over current posts (bounded quantile sketches, merged)."""
    cur = current_posts(spark, data_dir, {"lang": F.col("post.lang"),
                                          "followers": F.col("post.user.followers_count")})
    q = F.percentile_approx("followers", [0.5, 0.99], accuracy)
    return (cur.where(F.col("followers").isNotNull()).groupBy("lang")
            .agg(F.count(F.lit(1)).alias("posts"), q.alias("_q"))
            .select("lang", "posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


# ------------------------------------------------------------------ every decodable record

def _timed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (good_posts(spark, data_dir)
            .select(post_event_time(F.col("post.timestamp_ms")).alias("event_time"),
                    F.col("post.user.id").alias("user_id"), F.col("post.user.name").alias("user_name"))
            .where(F.col("event_time").isNotNull()))


def tweet_sliding_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable records per ten-second event-time window sliding by five."""
    return windows.sliding_summary(_timed_posts(spark, data_dir), "event_time", 10, 5, count_col="posts")


def tweet_name_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """Posting sessions per author display name (namesakes share)."""
    p = _timed_posts(spark, data_dir).where(F.col("user_name").isNotNull())
    return windows.session_summary(p, "user_name", "event_time", gap_ms, count_col="posts")


def approx_distinct_authors_hourly(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per UTC hour (HyperLogLog++ sketches)."""
    p = _timed_posts(spark, data_dir).where(F.col("user_id").isNotNull())
    return p.groupBy(utc_hour("event_time").alias("hour")).agg(
        F.approx_count_distinct("user_id", rsd).alias("authors"))


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which an author's name, handle and location stayed the same, as
    the current posts show them, in order of event time and id.

    Ordered scans find where the profile changes and number the periods, so an
    author with very many posts is spread over many tasks.
    """
    profile = ["name", "screen_name", "location"]
    cur = current_posts(spark, data_dir, {
        "user_id": F.col("post.user.id"), "event_time": post_event_time(F.col("post.timestamp_ms")),
        **{c: F.col(f"post.user.{c}") for c in profile}}).drop("versions")
    order = ["event_time", "id"]
    chunked = ordered.chunk_rows(cur.where("user_id IS NOT NULL AND event_time IS NOT NULL"), ["user_id"], order)
    before = ordered.previous_row(chunked, ["user_id"], order, ["id", *profile], prefix="last_")
    same = F.col("last_id").isNotNull()
    for c in profile:
        same = same & F.col(c).eqNullSafe(F.col(f"last_{c}"))
    marked = before.withColumn("opens", (~same).cast("int"))
    numbered = ordered.running_sum(marked, ["user_id"], order, "opens", "period")
    first = F.min_by(F.struct("id", *profile), F.struct(*order)).alias("first")
    periods = (numbered.groupBy("user_id", "period")
               .agg(first, F.min("event_time").alias("valid_from"), F.count(F.lit(1)).alias("posts")))
    after = periods.select("user_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return (periods.join(after, ["user_id", "period"], "left")
            .select("user_id", F.col("first.id").alias("first_post_id"), *[F.col(f"first.{c}").alias(c) for c in profile],
                    "valid_from", "valid_to", "posts"))


def influence_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, steps: int = 8) -> DataFrame:
    """``author_id, retweeters, influence`` from ``u, v, weight`` rows (u retweets v).

    Influence is the fixed point of weighted PageRank, whose sum is 1; authors who
    retweet nobody pass their share on to all.  What all receive alike only scales
    the solution, so the sums run without it and are scaled to 1 at the end.  The
    result is stored every ``steps`` steps, until no author's value grew by more
    than ``tolerance`` of itself; what is left to grow is then smaller still.
    """
    edges = stored(edges.join(edges.groupBy("u").agg(F.sum("weight").alias("total")), "u")
                   .select("u", "v", (F.col("weight") / F.col("total")).alias("share")), "influence-edges")
    authors = (edges.select(F.inline(F.array(F.struct(F.col("u").alias("author_id"), F.lit(0).alias("n")),
                                             F.struct(F.col("v").alias("author_id"), F.lit(1).alias("n")))))
               .groupBy("author_id").agg(F.sum("n").alias("retweeters")))
    ranks = stored(authors.withColumn("influence", F.lit(1.0)), "influence")
    own = ranks.select("author_id", F.lit(0.0).alias("given"))
    growth = 1.0
    while growth > tolerance:
        new = ranks
        for _ in range(steps):
            given = (edges.join(new.select(F.col("author_id").alias("u"), "influence"), "u")
                     .select(F.col("v").alias("author_id"), (F.col("share") * F.col("influence")).alias("given")))
            new = given.unionByName(own).groupBy("author_id").agg((1 + damping * F.sum("given")).alias("influence"))
        ranks = stored(ranks.withColumnRenamed("influence", "before").join(new, "author_id"), "influence")
        growth, total = ranks.agg(F.max(F.col("influence") / F.col("before")) - 1, F.sum("influence")).first()
        ranks = ranks.drop("before")
        if total is None:
            return ranks
    return ranks.withColumn("influence", F.col("influence") / total)


def author_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every author in the network of retweets between authors."""
    cur = current_posts(spark, data_dir, {"u": F.col("post.user.id"), "v": F.col("post.retweeted_status.user.id")})
    return influence_rank(cur.where("u <> v").groupBy("u", "v").agg(F.count(F.lit(1)).alias("weight")))


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors who retweeted at least two of the same posts as another, and the group
    that such links connect."""
    cur = current_posts(spark, data_dir, {"owner": F.col("post.user.id"), "item": F.col("post.retweeted_status.id")})
    return overlap.overlapping_owners(cur).withColumnRenamed("owner", "author_id")


# ------------------------------------------------------------------ reply threads

def thread_roots(posts: DataFrame, id_col: str = "id", parent_col: str = "in_reply_to") -> DataFrame:
    """Root and depth of every post's reply thread by pointer jumping.

    Posts without a parent in the input are settled at once.  In each round every
    open post looks at the post it points to: a settled one settles it, an open
    one passes on its own pointer, which doubles the distance covered.  A thread
    of depth d thus takes about log2(d) rounds over the posts still open, each
    stored in the shared folder.  Once a round settles nothing, what is left hangs
    on a cycle: those posts have a null root and depth.
    """
    links = posts.select(F.col(id_col).alias("id"), F.col(parent_col).alias("reply_to"))
    parents = links.select(F.col("id").alias("parent"))
    links = stored(links.join(parents, links["reply_to"] == parents["parent"], "left"), "thread-links")
    settled = links.where("parent IS NULL").select("id", F.col("id").alias("root_id"), F.lit(0).alias("depth"),
                                                   F.col("reply_to").isNotNull().alias("parent_missing"))
    done = [settled]
    left = links.where("parent IS NOT NULL").select("id", F.col("parent").alias("points_to"), F.lit(1).alias("steps"))
    while True:
        roots = settled.select(F.col("id").alias("points_to"), "root_id", F.col("depth").alias("further"), "parent_missing")
        jumps = left.select(F.col("id").alias("points_to"), F.col("points_to").alias("next"), F.col("steps").alias("more"))
        moved = stored(left.join(roots, "points_to", "left").join(jumps, "points_to", "left").select(
            "id", "root_id", (F.col("steps") + F.coalesce("further", "more", F.lit(0))).alias("steps"), "parent_missing",
            F.coalesce("next", "points_to").alias("points_to")), "thread-round")
        new = moved.where("root_id IS NOT NULL").select("id", "root_id", F.col("steps").alias("depth"), "parent_missing")
        left = moved.where("root_id IS NULL").select("id", "points_to", "steps")
        if new.isEmpty():
            break
        done.append(new)
        settled = reduce(DataFrame.unionByName, done)
    hanging = left.select("id", F.lit(None).cast("bigint").alias("root_id"), F.lit(None).cast("int").alias("depth"),
                          F.lit(False).alias("parent_missing"))
    return settled.unionByName(hanging)


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root post and depth of every current post's reply thread."""
    cur = current_posts(spark, data_dir, {"in_reply_to": F.col("post.in_reply_to_status_id")})
    return thread_roots(cur.select("id", "in_reply_to"))


def post_thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reply-thread root among current posts: posts in the thread (the
    root included), its greatest depth, and whether the root replies to a post
    outside the log."""
    roots = reply_thread_roots(spark, data_dir)
    return (roots.groupBy("root_id")
            .agg(F.count(F.lit(1)).alias("posts"), F.max("depth").alias("max_depth"),
                 F.max(F.col("parent_missing").cast("int")).cast("boolean").alias("root_parent_missing")))

