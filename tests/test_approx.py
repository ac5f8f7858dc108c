"""Approximate reports stay within their stated error of exact answers."""

from pyspark.sql import functions as F

from compare import duck_connect
from tidewater.plans import activity, audit, posts


def test_distinct_users_within_five_percent(spark, sf001):
    got = {r["hour"]: r["distinct_users"] for r in audit.audit_hourly_distinct_users_approx(spark, sf001).collect()}
    want = dict(duck_connect(sf001).execute(audit.EXACT_HOURLY_DISTINCT_USERS_SQL).fetchall())
    assert set(got) == {h.replace(tzinfo=None) for h in want}
    for h, n in want.items():
        assert abs(got[h.replace(tzinfo=None)] - n) <= 0.05 * n


def test_distinct_authors_within_five_percent(spark, sf001):
    decoded = posts.good_posts(spark, sf001)
    exact = {r["hour"]: r["n"] for r in decoded.selectExpr(
        "post.user.id AS uid", "timestamp_millis(try_cast(post.timestamp_ms AS bigint)) AS t")
        .where("uid IS NOT NULL AND t IS NOT NULL")
        .selectExpr("timestamp_seconds(floor(unix_seconds(t) / 3600) * 3600) AS hour", "uid")
        .groupBy("hour").agg(F.count_distinct("uid").alias("n")).collect()}
    got = {r["hour"]: r["authors"] for r in posts.approx_distinct_authors_hourly(spark, sf001).collect()}
    assert set(got) == set(exact)
    for h, n in exact.items():
        assert abs(got[h] - n) <= 0.05 * n


def _rank_ok(values, q, v, tol=0.01):
    """v is a value whose rank in the sorted values lies within tol*n of q*n."""
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_duration_quantiles_rank_error(spark, sf001):
    exact = {}
    for r in activity.activity_action_durations(spark, sf001).select("action", "duration_ms").collect():
        exact.setdefault(r["action"], []).append(r["duration_ms"])
    rows = activity.action_duration_quantiles_approx(spark, sf001).collect()
    assert {r["action"] for r in rows} == set(exact)
    for r in rows:
        vals = sorted(exact[r["action"]])
        assert r["durations"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col])


def test_follower_quantiles_rank_error(spark, sf001):
    cur = posts.current_posts(spark, sf001, {"lang": posts.F.col("post.lang"),
                                             "followers": posts.F.col("post.user.followers_count")})
    exact = {}
    for r in cur.where("followers IS NOT NULL").collect():
        exact.setdefault(r["lang"], []).append(r["followers"])
    for r in posts.follower_quantiles_by_lang_approx(spark, sf001).collect():
        vals = sorted(exact[r["lang"]])
        assert r["posts"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.99, r["p99"])
