import re

from tidewater.llm.queries import SITE_RULES, page_url_verdicts
from tidewater.llm.url_rules import judge_urls, rule_table


def expected(url, rules, otherwise="allow"):
    """Every rule tried on every URL."""
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, otherwise)))


def test_odd_urls_and_rules(spark):
    rules = [*SITE_RULES, ("block", "a+b.example", ""), ("block", "example.com", "/private"), ("allow", "com", "")]
    urls = ["http://example.net", "http://example.net/", "https://EN.Example.NET/en/a?x=/de/", "http://notexample.com/de/",
            "http://a.example.com/de/x", "http://example.com/privateer", "http://example.com/other/private", None, "", "no scheme",
            "http://a+b.example", "http://aab.example/", "ftp://x.org/fr/#://net/", "http://net/", "http://net:80/", "://",
            "http://example.com/de/\nnet/", "http://x.org/fr/" + "a/" * 20_000,
            "http://long.example.com/de/" + "/".join(f"t{i}" for i in range(20_000))]
    pages = spark.createDataFrame([(i // 2 if i < 4 else i, u, "") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = judge_urls(pages, rule_table(spark, rules)).select("host", "path", "rule", "verdict").collect()
    assert sorted(map(tuple, got), key=str) == sorted((expected(u, rules) for u in urls), key=str)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, rule_table(spark, SITE_RULES)).count() == 0


def test_all_pages_as_by_trying_every_rule(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()}
    got = page_url_verdicts(spark, sf001).collect()
    assert len(got) == len(urls)
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: expected(u, SITE_RULES) for i, u in urls.items()}
