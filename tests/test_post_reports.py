"""Reports over the post log against plain Python over every decoded record."""

import datetime as dt
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import duckdb
import pytest

from post_reference import decode
from tidewater import schemas
from tidewater.plans import orders, posts

EPOCH = dt.datetime(1970, 1, 1)


def event_time(post):
    ms = post.get("timestamp_ms")
    return EPOCH + dt.timedelta(milliseconds=int(ms)) if ms and ms.isdigit() else None


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


@pytest.fixture(scope="module")
def records(sf001):
    rows = duckdb.sql(f"""SELECT "partition", "offset", "timestamp", key, value FROM '{sf001}/tweet_log.parquet'""").fetchall()
    return [(p, o, t, k, v, *decode(v, schemas.post_schema())) for p, o, t, k, v in rows]


@pytest.fixture(scope="module")
def good(records):
    return [post for *_, post, reason in records if not reason]


@pytest.fixture(scope="module")
def current(records):
    best = {}
    for p, o, t, _, _, post, reason in records:
        if not reason and post["id"] is not None and (post["id"] not in best or (t, p, o) > best[post["id"]][0]):
            best[post["id"]] = ((t, p, o), post)
    return [post for _, post in best.values()]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def user(post):
    return post["user"] or {}


def test_consumer_fields(spark, sf001, records):
    want = Counter((k and bytes(k).decode(), post and post["text"], post and user(post).get("name"), p, o)
                   for p, o, _, k, _, post, reason in records if reason in (None, "null_value"))
    assert rows(posts.tweet_consumer_fields(spark, sf001)) == want


def hashtag_counts(current, bucket):
    counts = Counter()
    for post in current:
        t, tags = event_time(post), (post["entities"] or {}).get("hashtags") or []
        if t:
            counts.update((bucket(t), tag) for tag in {h["text"].lower() for h in tags if h and h["text"] is not None})
    return counts


def test_hashtags(spark, sf001, current):
    want = Counter((*k, n) for k, n in hashtag_counts(current, hour).items())
    assert want and rows(posts.hashtag_hourly_counts(spark, sf001)) == want
    days = defaultdict(list)
    for (day, tag), n in hashtag_counts(current, dt.datetime.date).items():
        days[day].append((-n, tag))
    top = Counter((day, i, tag, -n) for day, tags in days.items() for i, (n, tag) in enumerate(sorted(tags)[:10], 1))
    assert rows(posts.top_hashtags_daily(spark, sf001)) == top


def test_authors(spark, sf001, current):
    by = defaultdict(list)
    for post in current:
        if user(post).get("id") is not None:
            by[post["user"]["id"]].append(post)
    some = lambda f, values: f([v for v in values if v is not None], default=None)
    want = Counter((u, len(ps), sum(p["retweeted_status"] is not None for p in ps),
                    some(max, [p["user"]["followers_count"] for p in ps]), some(min, map(event_time, ps)),
                    some(max, map(event_time, ps))) for u, ps in by.items())
    assert rows(posts.author_post_stats(spark, sf001)) == want


def test_retweets(spark, sf001, current):
    ids = {p["id"] for p in current}
    n = Counter((p["retweeted_status"] or {}).get("id") for p in current)
    want = Counter((o, k, o in ids) for o, k in n.items() if o is not None)
    assert rows(posts.retweet_counts_per_original(spark, sf001)) == want


def test_languages_and_links(spark, sf001, current):
    groups = defaultdict(list)
    for post in current:
        if event_time(post):
            groups[hour(event_time(post)), post["lang"]].append(user(post).get("id"))
    want = Counter((*k, len(v), len({a for a in v if a is not None})) for k, v in groups.items())
    assert rows(posts.tweet_language_hourly(spark, sf001)) == want
    links = defaultdict(list)
    for post in current:
        for url in (post["entities"] or {}).get("urls") or []:
            host = url and url["expanded_url"] and urlsplit(url["expanded_url"]).hostname
            if host:
                links[host].append(post["id"])
    assert rows(posts.url_domain_counts(spark, sf001)) == Counter((h, len(v), len(set(v))) for h, v in links.items())


def test_windows_and_sessions(spark, sf001, good):
    windows, names = defaultdict(list), defaultdict(list)
    for post in good:
        t = event_time(post)
        if t:
            start = EPOCH + dt.timedelta(seconds=(t - EPOCH) // dt.timedelta(seconds=5) * 5)
            for s in (start, start - dt.timedelta(seconds=5)):
                windows[s].append(t)
            if user(post).get("name") is not None:
                names[post["user"]["name"]].append(t)
    want = Counter((s, s + dt.timedelta(seconds=10), len(v), min(v), max(v)) for s, v in windows.items())
    assert rows(posts.tweet_sliding_summary(spark, sf001)) == want
    sessions = Counter()
    for name, times in names.items():
        times.sort()
        first = 0
        for i in range(1, len(times) + 1):
            if i == len(times) or times[i] - times[i - 1] > dt.timedelta(seconds=5):
                sessions[name, times[first], times[i - 1], i - first] += 1
                first = i
    assert rows(posts.tweet_name_sessions(spark, sf001)) == sessions


def test_profile_history(spark, sf001, current):
    by, want = defaultdict(list), Counter()
    for post in current:
        if user(post).get("id") is not None and event_time(post):
            by[post["user"]["id"]].append((event_time(post), post["id"], tuple(post["user"][c] for c in ("name", "screen_name", "location"))))
    for u, seen in by.items():
        seen.sort(key=lambda x: x[:2])
        starts = [i for i in range(len(seen)) if i == 0 or seen[i][2] != seen[i - 1][2]]
        for a, b in zip(starts, [*starts[1:], len(seen)]):
            want[u, seen[a][1], *seen[a][2], seen[a][0], seen[b][0] if b < len(seen) else None, b - a] += 1
    assert rows(posts.author_profile_history(spark, sf001)) == want


def test_delivery_refreshes_the_index(spark, sf001, records):
    import json
    import re
    stored = dict(duckdb.sql(f"SELECT id_str, doc FROM '{sf001}/tweet_index.parquet'").fetchall())
    best = {}
    for p, o, t, _, _, post, reason in records:
        if reason or post["id_str"] is None or "bitcoin" not in re.findall(r"[^\W_]+", (post["text"] or "").lower()):
            continue
        if post["id_str"] not in best or (t, p, o) > best[post["id_str"]][0]:
            best[post["id_str"]] = ((t, p, o), (user(post).get("followers_count") or 0) > 10000, post["text"])
    got = {r.id_str: r for r in posts.keyword_post_delivery(spark, sf001).collect()}
    assert set(got) == set(stored) | set(best)
    for i, r in got.items():
        if i in best:
            (_, p, o), important, text = best[i]
            assert (r.src_partition, r.src_offset, r.important, json.loads(r.doc)["text"]) == (p, o, important, text)
        else:
            assert (r.src_partition, r.src_offset, r.important, r.doc) == (None, None, None, stored[i])


def test_first_orders_are_orders(spark, sf001):
    got, every = rows(orders.first_n_orders(spark, sf001)), rows(spark.read.parquet(f"{sf001}/purchase_orders.parquet"))
    assert sum(got.values()) == 5 and got <= every
