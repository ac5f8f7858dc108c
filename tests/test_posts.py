"""Post decoding, re-encoding and current versions against a brute-force
Python decoder over every record of the post log."""

import json

import duckdb
import pytest
from pyspark.sql import functions as F

from post_reference import decode
from tidewater import schemas
from tidewater.operators.decode import with_post
from tidewater.plans import posts


@pytest.fixture(scope="module")
def raw(sf001):
    con = duckdb.connect()
    rows = con.execute(f"SELECT \"partition\", \"offset\", \"timestamp\", value FROM '{sf001}/tweet_log.parquet'").fetchall()
    schema = schemas.post_schema()
    return [(p, o, ts, v, *decode(v, schema)) for p, o, ts, v in rows]


def test_bad_records_match_reference(spark, sf001, raw):
    want = {(p, o): reason for p, o, _, _, _, reason in raw if reason}
    got = {(r["partition"], r["offset"]): r["reason"] for r in posts.tweet_bad_records(spark, sf001).collect()}
    assert got == want
    assert set(want.values()) >= {"null_value", "invalid_json", "type_mismatch"}


def test_decode_flat_matches_reference(spark, sf001, raw):
    want = {}
    for p, o, _, _, post, reason in raw:
        if reason not in (None, "null_value"):
            continue
        post = post or {}
        user = post.get("user") or {}
        tags = ((post.get("entities") or {}).get("hashtags"))
        want[(p, o)] = (post.get("id"), post.get("id_str"), post.get("text"), post.get("lang"), user.get("id"),
                        user.get("name"), user.get("followers_count"), post.get("retweet_count"),
                        (post.get("retweeted_status") or {}).get("id"), post.get("in_reply_to_status_id"),
                        None if tags is None else [h and h.get("text") for h in tags])
    got = {}
    for r in posts.tweet_decode_flat(spark, sf001).collect():
        got[(r["partition"], r["offset"])] = (r["id"], r["id_str"], r["text"], r["lang"], r["user_id"], r["user_name"],
                                              r["followers_count"], r["retweet_count"], r["retweeted_id"],
                                              r["in_reply_to_id"], r["hashtags"])
    assert got == want


def test_latest_versions_match_reference(spark, sf001, raw):
    best = {}
    for p, o, ts, _, post, reason in raw:
        if reason or post.get("id") is None:
            continue
        cur = best.get(post["id"])
        n = 1 + (cur[1] if cur else 0)
        if cur is None or (ts, p, o) > cur[0]:
            best[post["id"]] = ((ts, p, o), n, post.get("favorite_count"))
        else:
            best[post["id"]] = (cur[0], n, cur[2])
    got = {r["id"]: ((r["partition"], r["offset"]), r["versions"], r["favorite_count"])
           for r in posts.tweet_latest_versions(spark, sf001).collect()}
    assert got == {k: ((v[0][1], v[0][2]), v[1], v[2]) for k, v in best.items()}


def _has_null_key(obj) -> bool:
    if isinstance(obj, dict):
        return any(v is None or _has_null_key(v) for v in obj.values())
    if isinstance(obj, list):
        return any(_has_null_key(x) for x in obj)
    return False


def test_reencode_round_trips(spark, sf001):
    original = posts.good_posts(spark, sf001).select("partition", "offset", F.col("post").alias("a"))
    encoded = posts.tweet_reencode(spark, sf001)
    again = with_post(encoded, "value").select("partition", "offset", F.col("post").alias("b"), "decode_error", "value")
    joined = original.join(again, ["partition", "offset"])
    assert joined.count() == original.count()
    assert joined.where(F.col("decode_error").isNotNull() | (F.to_json("a") != F.to_json("b"))).count() == 0
    for r in encoded.limit(200).collect():
        assert not _has_null_key(json.loads(bytes(r["value"])))


def test_ingest_keeps_whole_token_mentions(spark):
    # made-up posts for the test
    rows = [(0, 0, '{"id":1,"id_str":"1","text":"Buy #Bitcoin now!","user":{"location":"Oslo"}}'),
            (0, 1, '{"id":2,"id_str":"2","text":"bitcoins everywhere","user":{"location":"Oslo"}}'),
            (0, 2, '{"id":3,"id_str":"3","text":"bit coin","user":null}'),
            (0, 3, '{"id":4,"id_str":"4","text":"BITCOIN","user":{"name":"x"}}'),
            (0, 4, '{"id":"5","text":"bitcoin"}'),
            (0, 5, None)]
    df = spark.createDataFrame(rows, "partition int, offset long, value string").withColumn("timestamp", F.timestamp_seconds("offset"))
    kept, bad = posts.ingest_posts(df.withColumn("value", F.col("value").cast("binary")))
    assert sorted((r["id_str"], r["key"]) for r in kept.collect()) == [("1", "Oslo_bitcoin"), ("4", "null_bitcoin")]
    assert sorted(r["offset"] for r in bad.collect()) == [4, 5]


def test_follower_filter_edge_cases(spark):
    # made-up payloads for the test
    rows = ['{"user":{"followers_count":"20000"}}', '{"user":null}', "{}", "{bad", '{"user":{"followers_count":10000}}',
            '{"user":{"followers_count":10001}}', '{"user":{"followers_count":" 20000"}}', None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "offset long, value string")
    kept = posts.popular_posts(df.withColumn("value", F.col("value").cast("binary")))
    assert sorted(r["offset"] for r in kept.collect()) == [0, 5]


def test_upsert_is_idempotent(spark, sf001):
    index = spark.read.parquet(f"{sf001}/tweet_index.parquet")
    log = spark.read.parquet(f"{sf001}/tweet_log.parquet")
    once = posts.upsert_documents(index, log)
    twice = posts.upsert_documents(index, log.unionByName(log.limit(300)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.select("id_str").distinct().count() == once.count()


def test_thread_sizes_partition_current_posts(spark, sf001, raw):
    sizes = posts.post_thread_sizes(spark, sf001).collect()
    current = {post["id"] for _, _, _, _, post, reason in raw if not reason and post.get("id") is not None}
    assert sum(r["posts"] for r in sizes) == len(current)
    roots = {r["id"]: r for r in posts.reply_thread_roots(spark, sf001).collect()}
    for r in sizes:
        assert roots[r["root_id"]]["depth"] == 0
        assert r["max_depth"] == max(x["depth"] for x in roots.values() if x["root_id"] == r["root_id"])


def test_thread_roots_follow_links(spark):
    # made-up reply links: a chain 1<-2<-3<-4, a reply to a post outside the input, and a two-post cycle
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7)]
    df = spark.createDataFrame(rows, "id long, in_reply_to long")
    got = {r["id"]: (r["root_id"], r["depth"], r["parent_missing"]) for r in posts.thread_roots(df).collect()}
    assert got[4] == (1, 3, False) and got[1] == (1, 0, False)
    assert got[6] == (5, 1, True) and got[5] == (5, 0, True)
    assert set(got) == {r[0] for r in rows}
