"""Boundary cases on small tables built here, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import decode, ordered, reports, routing
from tidewater.operators.decode import split_decoded, with_activity, with_audit
from tidewater.plans.activity import action_durations
from tidewater.plans.audit import delete_alerts
from tidewater.plans.orders import split_order_intake
from tidewater.sinks.topics import producer_options
from tidewater.sources import csv, topics

ORDERS = [
    (1, "Ada", "Pen", "2019/11/01", 2, 10.0, "a:b"),
    (2, "Ada", "Ink", "2019/11/10", 1, 4.0, ""),
    (3, "Bo", "Pen", "2019/11/11", 3, 10.0, "a:"),
    (4, "Bo", "Pad", "2019/11/5", 4, 2.5, ":"),
    (5, "Cy", "Ink", "2019/10/31", 5, 4.0, "a::b"),
]
ORDER_SCHEMA = "order_id long, customer string, product string, order_date string, quantity int, rate double, tags string"


def ms(x):
    return dt.datetime.fromtimestamp(x / 1000, dt.timezone.utc).replace(tzinfo=None)


def test_tags_split_rule(spark):
    df = spark.createDataFrame(ORDERS + [(6, "Di", "Pen", None, 1, 1.0, None), (7, "Ed", "Pen", "x", 1, 1.0, "::")],
                               ORDER_SCHEMA)
    got = sorted((r["customer"], r["tag"]) for r in reports.explode_tags(df, "tags", keep=["customer"]).collect())
    assert got == sorted([("Ada", "a"), ("Ada", "b"), ("Ada", ""), ("Bo", "a"), ("Cy", "a"), ("Cy", ""), ("Cy", "b"),
                          ("Di", "")])


def test_half_open_range_and_quantity_per_order(spark):
    df = reports.order_value(reports.with_order_date(spark.createDataFrame(ORDERS, ORDER_SCHEMA)))
    row = reports.range_summary(df, "order_day", dt.date(2019, 11, 1), dt.date(2019, 11, 11)).first()
    assert (row["orders_in_range"], row["total_quantity"], row["total_value"]) == (3, 7, 34.0)
    assert row["average_items"] == 7 / 5
    filtered = reports.range_summary(df, "order_day", dt.date(2019, 11, 1), dt.date(2019, 11, 11),
                                     denominator="filtered").first()
    assert filtered["average_items"] == 7 / 3


def test_order_intake_quarantine_law(spark):
    rows = ORDERS + [ORDERS[0], (8, "Ed", "Pen", "2019/11/31", 1, 1.0, ""), (9, "Ed", "Pen", "2019-11-07", 1, 1.0, ""),
                     (10, "Ed", "Pen", "2019/11/07", None, 1.0, ""), (1, "Ada", "Pen", "2019/11/01", 3, 10.0, "a:b")]
    df = spark.createDataFrame(rows, ORDER_SCHEMA)
    good, bad = split_order_intake(df)
    assert good.count() + bad.count() == df.distinct().count()
    assert sorted(r["order_id"] for r in bad.collect()) == [8, 9, 10]
    assert good.where("order_id = 1").count() == 2


def test_discount_lookup_fails_on_missing_product(spark):
    orders = spark.createDataFrame(ORDERS, ORDER_SCHEMA)
    discounts = spark.createDataFrame([("Pen", 0.1), ("Ink", 0.05)], "product string, discount double")
    try:
        reports.with_discount(orders, discounts).collect()
    except Exception as e:
        assert "no discount for product Pad" in str(e)
    else:
        raise AssertionError("a product without a discount must fail the job")
    kept = reports.with_discount(orders, discounts, on_missing="default", default_rate=0.0).count()
    assert kept == 5


def test_top_student_tie_goes_to_greatest_name(spark):
    df = spark.createDataFrame([("a", "Math", 0.5, 2.0), ("b", "Math", 0.1, 2.0), ("c", "Math", 0.9, None)],
                               "student string, subject string, class_score double, test_score double")
    assert reports.top_per_group(df, "subject", "test_score", "student").first()["student"] == "b"


def test_audit_decode_rule(spark):
    # made-up audit lines for the test
    lines = ['"1","a","Customer","Delete","1000","2","3"', '1,a,Customer,Delete,1000,2,3,extra',
             '"1","a,b","Customer","Delete","1000","2","3"', '1,a,Customer,Delete,1x00,2,3', '', '1,a,Customer,Delete',
             ' 1,a,Customer,Delete,1000,2,3', '+1,a ,Customer,delete,1000,2,3', None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, line string")
    good, bad = split_decoded(with_audit(df, "line"))
    assert sorted(r["n"] for r in good.collect()) == [0, 1, 7]
    row = good.where("n = 7").first()
    assert (row["id"], row["user"], row["operation"], row["event_time"]) == (1, "a ", "delete", ms(1000))
    assert bad.count() == 6


def test_activity_decode_rule(spark):
    lines = ["1,u,login,5", "1,u,login", "x,u,login,5", "1,u,login,5?", '"2","u","logout","7",more']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "n int, line string")
    good, _ = split_decoded(with_activity(df, "line"))
    assert sorted(r["n"] for r in good.collect()) == [0, 4]


def _events(spark, rows):
    return spark.createDataFrame([(u, ms(t)) for u, t in rows], "user string, event_time timestamp")


def test_delete_alert_rule(spark):
    rows = [("a", "Delete", 0, 1), ("a", "Query", 1000, 2), ("a", "Delete", 2999, 3), ("b", "Delete", 3000, 4),
            ("a", "Delete", 5999, 5), ("a", "Delete", 5000, 6), ("b", "Delete", 6000, 7), ("b", "Delete", 6000, 8)]
    df = spark.createDataFrame([(u, o, ms(t), i) for u, o, t, i in rows],
                               "user string, operation string, event_time timestamp, id int")
    got = sorted((r["user"], r["gap_ms"]) for r in delete_alerts(df).collect())
    assert got == [("a", 999), ("a", 2001), ("a", 2999), ("b", 0)]


def test_action_duration_rule(spark):
    a = [("login", 0), ("viewVideo", 1000), ("logout", 4000), ("viewLink", 5000), ("login", 7000), ("viewReview", 7500)]
    rows = [(0, i, "a", act, ms(t), i) for i, (act, t) in enumerate(a)]
    rows += [(1, 0, "b", "logout", ms(100), 0), (1, 1, "b", "logout", ms(200), 1)]
    df = spark.createDataFrame(rows, "partition int, offset long, user string, action string, event_time timestamp, id int")
    got = sorted((r["user"], r["action"], r["duration_ms"]) for r in action_durations(df).collect())
    assert got == sorted([("a", "login", 1000), ("a", "viewVideo", 3000), ("a", "login", 500)])


def test_late_split_against_earlier_arrivals(spark):
    batches = [[1000, 5500], [1200, 5100], [1300], [20000]]
    rows = [(ms(t), ms(1_000_000 + b)) for b, ts in enumerate(batches) for t in ts]
    df = spark.createDataFrame(rows, "event_time timestamp, arrival timestamp")
    wm = routing.watermark_before_arrival(df, "event_time", "arrival", "wm")
    late = sorted(r["event_time"] for r in wm.where(routing.is_late("event_time", "wm")).collect())
    assert late == [ms(1200), ms(1300)]


def test_chunked_scans_match_brute_force_with_a_hot_key(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randrange(20)}"
        rows.append((user, ms(rnd.randrange(0, 200_000)), rnd.randrange(5), rnd.randrange(1, 10)))
    rows += [(None, ms(5), 0, 3), (None, ms(5), 0, 4)]
    df = spark.createDataFrame(rows, "user string, event_time timestamp, id int, duration int")
    chunked = ordered.chunk_rows(df, ["user"], ["event_time", "id"], chunks=13)
    got_sum = ordered.running_sum(chunked, ["user"], ["event_time", "id"], "duration", "total").collect()
    got_prev = ordered.previous_row(chunked, ["user"], ["event_time", "id"], ["event_time"]).collect()
    by_user = {}
    for u, t, i, d in rows:
        by_user.setdefault(u, []).append((t, i, d))
    want_sum, want_prev = {}, {}
    for u, evs in by_user.items():
        evs.sort()
        for t, i, d in evs:
            want_sum[(u, t, i)] = sum(x[2] for x in evs if (x[0], x[1]) <= (t, i))
        keys = sorted({(t, i) for t, i, _ in evs})
        for k0, k1 in zip([None] + keys[:-1], keys):
            want_prev[(u, *k1)] = k0[0] if k0 else None
    assert all(r["total"] == want_sum[(r["user"], r["event_time"], r["id"])] for r in got_sum)
    assert len(got_sum) == len(rows)
    unique = [r for r in got_prev if sum(1 for x in rows if (x[0], x[1], x[2]) == (r["user"], r["event_time"], r["id"])) == 1]
    assert all(r["prev_event_time"] == want_prev[(r["user"], r["event_time"], r["id"])] for r in unique)
    assert chunked.select(ordered.CHUNK).distinct().count() > 5


def test_times_that_no_timestamp_holds_are_bad_lines(spark):
    """Nanoseconds and other long numbers, made up for the test, end no job."""
    times = ["1572825600000", "1572825600000000000", "-9223372036854775808", "253402300799999", "253402300800000"]
    lines = spark.createDataFrame([(f"1,u,Customer,Query,{t},1,1", f"1,u,login,{t}", t) for t in times], "a string, b string, t string")
    for decoded in (decode.with_audit(lines, "a"), decode.with_activity(lines, "b")):
        assert [r.decoded for r in decoded.collect()] == [True, False, False, True, False]
        assert decoded.where("decoded = (event_time IS NULL)").count() == 0
    assert [r.ok for r in lines.select(decode.post_event_time("t").isNotNull().alias("ok")).collect()] == [True, False, False, True, False]


def test_csv_readers(spark, scratch_dir):
    with open(f"{scratch_dir}/orders.csv", "w") as f:
        f.write('id,name\n1,"a, b"\n2,c\n')
    typed = csv.read_csv_typed(spark, f"{scratch_dir}/orders.csv", T.StructType().add("n", T.IntegerType()).add("label", T.StringType()))
    assert [tuple(r) for r in typed.collect()] == [(1, "a, b"), (2, "c")]
    named = csv.read_csv_named(spark, f"{scratch_dir}/orders.csv", ["first", "second"])
    assert [tuple(r) for r in named.collect()][1] == ("2", "c") and named.columns == ["first", "second"]
    with pytest.raises(Exception):
        csv.read_csv_typed(spark, f"{scratch_dir}/orders.csv", T.StructType().add("n", T.IntegerType()).add("label", T.IntegerType())).collect()
    assert {tuple(r) for r in csv.literal_table(spark, {"a": 1, "b": 2}, "k string, v int").collect()} == {("a", 1), ("b", 2)}


def test_topic_options():
    assert topics.replay_offsets("t", 3, 15, 5) == ('{"t": {"3": 15}}', '{"t": {"3": 20}}')
    assert topics.replay_offsets("t", 3, 15, None)[1] == '{"t": {"3": -1}}'
    options = producer_options("host:9092")
    assert options["kafka.acks"] == "all" and options["kafka.enable.idempotence"] == "true"
