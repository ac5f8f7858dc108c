"""Phrases, ranked search and nested posts against plain Python over every post."""

import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from post_reference import decode
from tidewater.operators import phrases, search
from tidewater.plans import post_search
from tidewater.schemas import post_schema

WORD = re.compile(r"[^\W_]+")


def words(text):
    return [w.lower() for w in WORD.findall(text)] if isinstance(text, str) else []


def _objects(records):
    """(record, parsed value) of values that are one JSON object."""
    for r in records:
        try:
            value = json.loads(bytes(r.value).decode())
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            yield r, value


def _brute_matches(texts, wanted):
    found = Counter()
    by_length = defaultdict(set)
    for p in wanted:
        by_length[len(p.split(" "))].add(p)
    for key, text in texts:
        tokens = words(text)
        for n, some in by_length.items():
            for i in range(len(tokens) - n + 1):
                if (p := " ".join(tokens[i:i + n])) in some:
                    found[p, key] += 1
    return found


def test_tracked_phrases_equal_reading_every_post(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/tweet_log.parquet").orderBy("timestamp", "partition", "offset").collect()
    posts = {}
    for r in log:
        post, problem = decode(r.value, post_schema())
        if not problem and post["id"] is not None:
            posts[post["id"]] = post["text"]
    documents = [json.loads(r.doc) for r in spark.read.parquet(f"{sf0001}/tweet_index.parquet").collect()]
    tracked = {" ".join(words(d.get("text"))[:n]) for d in documents for n in range(1, 6)} - {""}
    got = {(r.phrase, r.id): r.matches for r in post_search.tracked_phrase_matches(spark, sf0001).collect()}
    assert got == dict(_brute_matches(posts.items(), tracked)) and got


def test_thousands_of_phrases_with_common_and_repeated_words(spark):
    """Texts and 3,905 phrases of one to five words, all made of five words."""
    letters = "abcde"
    texts = [(i, " ".join(letters[(i * i + j * (i + j)) % 5] for j in range(i % 40))) for i in range(60)] + [(60, None), (61, "A a,A-a! ß a")]
    wanted = [""]
    for _ in range(5):
        wanted += [f"{p} {c}".strip() for p in wanted for c in letters]
    wanted = sorted(set(wanted)) + ["zebra", "a"]
    got = phrases.find_phrases(spark.createDataFrame(texts, "id int, text string"), spark.createDataFrame([(p,) for p in wanted], "phrase string"))
    assert {(r.phrase, r.id): r.matches for r in got.collect()} == dict(_brute_matches(texts, set(wanted) - {""}))


def test_a_text_is_looked_up_once_per_place_and_phrase_length(spark):
    """However many phrases share a word, a text brings no more rows."""
    texts = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["a"]), (3, []), (4, None)], "id int, tokens array<string>")
    assert sorted(map(tuple, phrases.word_runs(texts, [1, 3, 2]).collect())) == [
        (1, "a"), (1, "a"), (1, "a b"), (1, "a b a"), (1, "b"), (1, "b a"), (2, "a")]
    none = spark.createDataFrame([("",), ("!",)], "phrase string")
    assert phrases.find_phrases(spark.createDataFrame([(1, "a")], "id int, text string"), none).count() == 0


def test_post_sightings_equal_walking_every_payload(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/tweet_log.parquet")
    assert _rows(post_search.post_sightings(spark, sf0001)) == _walk(log.collect())


def _whole(value):
    return value if isinstance(value, int) and not isinstance(value, bool) and -2**63 <= value < 2**63 else None


def _walk(records):
    seen = defaultdict(list)

    def visit(post, level):
        if _whole(post.get("id")) is not None:
            seen[post["id"]].append((level, _whole(post.get("favorite_count")), _whole(post.get("retweet_count"))))
        for inner in (post.get("retweeted_status"), post.get("quoted_status")):
            if isinstance(inner, dict):
                visit(inner, level + 1)

    for _, post in _objects(records):
        visit(post, 0)
    most = lambda values: max((v for v in values if v is not None), default=None)
    return {k: (sum(s[0] == 0 for s in v), sum(s[0] > 0 for s in v), max(s[0] for s in v), most(s[1] for s in v), most(s[2] for s in v))
            for k, v in seen.items()}


def _rows(found):
    return {r.id: tuple(r)[1:] for r in found.collect()}


def test_posts_six_levels_deep_and_odd_fields(spark):
    """Payloads made up for the test."""
    deep = {"id": 7, "favorite_count": 3}
    for i in range(6):
        deep = {"id": i, "retweet_count": i, ("retweeted_status", "quoted_status")[i % 2]: deep}
    odd = [deep, deep, {"id": "8", "quoted_status": {"id": 1, "favorite_count": "9", "retweet_count": True}}, {"id": 2.0}, {"id": 2**70},
           {"id": 3, "retweeted_status": '{"id": 4}', "quoted_status": [{"id": 5}], "user": 5}, {}, [{"id": 6}],
           {"retweeted_status": {"id": 5}, "quoted_status": {"id": 5, "favorite_count": None}}]
    values = [json.dumps(v) for v in odd] + ["", "{", '{"id": 1} {"id": 1}', '{"id": 9, "a": {"b": 1, "b": 2}, "id": 10}', None]
    records = spark.createDataFrame([(None if v is None else v.encode(),) for v in values] + [(b'{"id": 1, "x": "\xff"}',)], "value binary")
    seen = post_search.sightings(records)
    got = seen.groupBy("id").agg(F.count_if(F.col("level") == 0), F.count_if(F.col("level") > 0), F.max("level"), F.max("favorites"), F.max("retweets"))
    assert _rows(got) == _walk(records.collect())
    assert post_search.sightings(records.where("false")).count() == 0


def _brute_search(texts, searches, top):
    tokens = {k: words(t) for k, t in texts.items()}
    n, mean = len(tokens), sum(map(len, tokens.values())) / len(tokens)
    counts = {k: Counter(t) for k, t in tokens.items()}
    held = Counter(w for c in counts.values() for w in c)
    out = {}
    for s in searches:
        terms = set(words(s))
        scores = {}
        for k, c in counts.items():
            if terms & c.keys():
                scores[k] = sum(math.log(1 + (n - held[w] + .5) / (held[w] + .5)) * c[w] / (c[w] + 1.2 * (.25 + .75 * len(tokens[k]) / mean))
                                for w in terms if c[w])
        best = sorted(scores, key=lambda k: (-round(scores[k], 6), k))[:top]
        out |= {(s, i + 1): (k, pytest.approx(scores[k], abs=1e-6)) for i, k in enumerate(best)}
    return out


def test_hashtag_search_equals_scoring_every_document(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/tweet_log.parquet").orderBy("timestamp", "partition", "offset").collect()
    documents = {r.id_str: json.loads(r.doc) for r in spark.read.parquet(f"{sf0001}/tweet_index.parquet").collect()}
    documents |= {d["id_str"]: d for _, d in _objects(log) if isinstance(d.get("id_str"), str)}
    tags = {h["text"].lower() for d in documents.values() for h in (d.get("entities") or {}).get("hashtags") or []}
    want = _brute_search({k: d.get("text") for k, d in documents.items()}, tags, 10)
    got = {(r.search, r.rank): (r.id_str, r.score) for r in post_search.hashtag_search_results(spark, sf0001).collect()}
    assert got == want and got


def test_written_index_answers_further_searches(spark, scratch_dir):
    texts = {"1": "Red fish, red boat", "2": "blue fish", "3": None, "4": "", "5": "boat"}
    search.write_index(spark.createDataFrame(list(texts.items()), "id_str string, text string"), f"{scratch_dir}/index")
    for asked in (["red boat", "fish FISH", "none", ""], ["blue"]):
        got = search.search(spark, f"{scratch_dir}/index", spark.createDataFrame([(s,) for s in asked], "search string"), 2)
        assert {(r.search, r.rank): (r.id, r.score) for r in got.collect()} == _brute_search(texts, asked, 2)


def test_search_in_many_blocks_of_documents_and_searches(spark, scratch_dir, monkeypatch):
    """A word in every document and every search, with ties across the blocks."""
    monkeypatch.setattr(search, "ROWS_PER_BLOCK", 20)
    texts = {str(i): " ".join(["red"] * (1 + i % 3) + [f"w{i % 7}"]) for i in range(60)}
    asked = ["red", "Red!", *[f"red w{i}" for i in range(9)], *[f"w{i} w{i + 1}" for i in range(6)], "none"]
    search.write_index(spark.createDataFrame(list(texts.items()), "id_str string, text string"), f"{scratch_dir}/index")
    got = search.search(spark, f"{scratch_dir}/index", spark.createDataFrame([(s,) for s in asked], "search string"), 5)
    assert {(r.search, r.rank): (r.id, r.score) for r in got.collect()} == _brute_search(texts, asked, 5)
