"""Report inputs that the tables lack: missing discounts, reply cycles, many users."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import reports
from tidewater.plans import orders, posts, scores
from tidewater.sinks.text import print_lines
from tidewater.sources.csv import read_order_export
from tidewater.sources.files import lines_of_files
from tidewater.sources.tables import table_stream


@pytest.mark.parametrize("read", [lambda df: df.count(), lambda df: df.select("quantity").collect(), lambda df: df.collect()])
def test_every_missing_discount_fails(spark, read):
    bought = spark.createDataFrame([("a", None), ("b", 1)], "product string, quantity int")
    discounts = spark.createDataFrame([("b", 0.1)], "product string, discount double")
    with pytest.raises(Exception, match="no discount for product a"):
        read(reports.with_discount(bought, discounts))
    assert reports.with_discount(bought.where("product = 'b'"), discounts).count() == 1


def test_threads_chains_and_cycles(spark):
    """A chain of 40 posts, a reply to a missing post, and three posts in a circle with one hanging on."""
    rows = [(i, i - 1 if i > 1 else None) for i in range(1, 41)] + [(50, 999), (60, 62), (61, 60), (62, 61), (63, 60)]
    got = {r.id: tuple(r)[1:] for r in posts.thread_roots(spark.createDataFrame(rows, "id long, in_reply_to long")).collect()}
    assert {i: got[i] for i in range(1, 41)} == {i: (1, i - 1, False) for i in range(1, 41)}
    assert got[50] == (50, 0, True) and all(got[i][0] is None for i in (60, 61, 62, 63)) and len(got) == len(rows)


def test_hourly_distinct_counts_stay_within_five_percent(spark):
    users = spark.range(168 * 30_000).select((F.col("id") % 168).alias("hour"), F.floor(F.col("id") / 168).alias("user"))
    rsd = posts.approx_distinct_authors_hourly.__defaults__[0]
    got = users.groupBy("hour").agg(F.approx_count_distinct("user", rsd).alias("n")).collect()
    assert len(got) == 168 and all(abs(r.n / 30_000 - 1) < 0.05 for r in got)


def test_influence_solves_its_equation(spark):
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 1), (3, 2, 1), (4, 1, 2), (5, 6, 1)]
    got = {r.author_id: r for r in posts.influence_rank(spark.createDataFrame(edges, "u long, v long, weight long")).collect()}
    r, n = {a: x.influence for a, x in got.items()}, 6
    idle = sum(r[a] for a in r if all(u != a for u, _, _ in edges))
    for v in r:
        given = sum(r[u] * w / sum(x for a, _, x in edges if a == u) for u, t, w in edges if t == v)
        assert abs(r[v] / (0.15 / n + 0.85 * (given + idle / n)) - 1) < 1e-3
    assert abs(sum(r.values()) - 1) < 1e-6 and {a: x.retweeters for a, x in got.items()} == {1: 2, 2: 2, 3: 1, 4: 0, 5: 0, 6: 1}


def test_subjects_are_trimmed_of_any_white_space(spark, scratch_dir):
    rows = [("ann", "\tPhysics \n", 0.5, 2.0), ("bob", "physics", 0.5, 1.0)]
    spark.createDataFrame(rows, "student string, subject string, class_score double, test_score double").write.parquet(
        f"{scratch_dir}/student_scores.parquet")
    assert [(r.subject, r.students) for r in scores.score_subject_stats(spark, scratch_dir).collect()] == [("physics", 2)]


def test_every_report_line_is_printed(spark, capsys):
    print_lines(spark.range(50), "%5s", "id")
    assert len(capsys.readouterr().out.splitlines()) == 50


def test_empty_last_lines_are_kept(spark):
    files = spark.createDataFrame([("a\n\n", "x"), ("a\n", "y"), ("", "z")], "value string, file_name string").withColumn("modified_at", F.lit(None))
    assert [(r.file_name, r.line) for r in lines_of_files(files).collect()] == [("x", "a"), ("x", ""), ("y", "a"), ("z", "")]


def test_tables_of_part_files_stream(spark, scratch_dir):
    spark.range(20).repartition(3).write.parquet(f"{scratch_dir}/t.parquet")
    out = f"{scratch_dir}/out"
    (table_stream(spark, scratch_dir, "t").writeStream.trigger(availableNow=True).option("checkpointLocation", f"{scratch_dir}/cp")
     .format("parquet").start(out).awaitTermination())
    assert spark.read.parquet(out).count() == 20


def test_order_export_with_bad_rows(spark, scratch_dir):
    with open(f"{scratch_dir}/orders.csv", "w") as f:
        f.write("No,Who,What,When,Items,Price,Tags\n1,Ann,Dock,2019/11/5,2,30.5,Promo:Gift\n2,Bob,Dock,2019/11/31,2,30.5,\n"
                "x,Cy,Dock,2019/11/05,2,30.5,\n4,Di,Dock,2019/11/05,two,30.5,\n5,Ed,Dock\n")
    good, bad = orders.split_order_intake(read_order_export(spark, f"{scratch_dir}/orders.csv"))
    assert [tuple(r) for r in good.collect()] == [(1, "Ann", "Dock", dt.date(2019, 11, 5), 2, 30.5, "Promo:Gift")]
    assert {r.customer for r in bad.collect()} == {"Bob", "Cy", "Di", "Ed"}
