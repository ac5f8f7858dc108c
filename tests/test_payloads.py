"""A payload counts as a post only when it is exactly one valid JSON object."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators.decode import encode_post, with_activity, with_audit, with_post
from tidewater.plans import posts, topics
from tidewater.functions.columns import split_tags

# Payloads made up for the test.
GOOD = b'{"id":7,"id_str":"7","id_str":"8","timestamp_ms":"1000","user":{"followers_count":20000}}'
BROKEN = [GOOD + GOOD, GOOD + b" zzz }", GOOD + b"," + GOOD, GOOD + b',"w":' + GOOD, GOOD.replace(b'"id"', b"'id'"),
          b'{"id":7,"id_str":"7","coordinates":NaN,"user":{"followers_count":20000}}', GOOD[:-1], b"[" + GOOD + b"]",
          b"\xff" + GOOD, GOOD[:-2] + b',"name":"\xff"}}', b"null", b""]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(0, i, dt.datetime(2024, 1, 1), "posts", bytearray(v)) for i, v in enumerate([GOOD, *BROKEN])]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, topic string, value binary")


def test_broken_payloads_are_quarantined(records):
    got = {r.offset: r.decode_error for r in with_post(records).select("offset", "decode_error").collect()}
    assert got == {0: None, **{i: "invalid_json" for i in range(1, len(BROKEN) + 1)}}


def test_broken_payloads_have_no_followers_and_no_id(records):
    assert [r.offset for r in posts.popular_posts(records).collect()] == [0]
    ids = posts.with_document_id(records).where("id_str IS NOT NULL").select("offset", "id_str").collect()
    assert [tuple(r) for r in ids] == [(0, "8")], "of a repeated key the last value counts"


def test_id_must_be_a_string(spark):
    rows = [(v,) for v in ('{"id_str":5}', '{"id_str":true}', '{"id_str":{"a":1}}', '{"id_str":null}', "{}", '{"id_str":"5"}')]
    df = spark.createDataFrame(rows, "value string").withColumn("value", F.col("value").cast("binary"))
    assert [r.id_str for r in posts.with_document_id(df).collect()] == [None] * 5 + ["5"]


def test_text_is_no_number(spark):
    rows = [('{"place":{"bounding_box":{"coordinates":[[["NaN"]]]}}}',), ('{"place":{"bounding_box":{"coordinates":[[[1]]]}}}',)]
    assert [r.decode_error for r in with_post(spark.createDataFrame(rows, "value string")).collect()] == ["type_mismatch", None]


def test_null_map_entries_are_left_out(spark):
    media = '{"id":1,"text":"\\":null, \\"","entities":{"media":[{"sizes":{"large": null ,"small":{"w":1},"thumb":null}}]}}'
    df = with_post(spark.createDataFrame([(media,)], "value string"))
    encoded = df.select(encode_post("post").alias("value"))
    assert bytes(encoded.first().value).decode() == media.replace('"large": null ,', "").replace(',"thumb":null', "")
    assert with_post(encoded).first().post == df.first().post


def test_a_final_line_break_is_no_part_of_a_number(spark):
    lines = spark.createDataFrame([("1,a,login,5\n",), ("1,a,login,5",), ("1,a,C,D,5,1,2\n",)], "line string")
    assert [r.decoded for r in with_activity(lines, "line").collect()] == [False, True, False]
    assert [r.decoded for r in with_audit(lines, "line").collect()] == [False, False, False]
    tags = spark.createDataFrame([("a:\n",), (":\n",), ("a::",)], "t string").select(split_tags("t").alias("t"))
    assert [r.t for r in tags.collect()] == [["a", "\n"], ["", "\n"], ["a"]]


def test_late_report_parses_each_post_once(spark, sf0001):
    plan = topics.late_arrival_report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
