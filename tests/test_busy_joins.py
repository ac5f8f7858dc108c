"""Joins with busy keys: every pair once, and the busy key spread over tasks."""

from collections import Counter

from pyspark.sql import functions as F

from tidewater.operators.skew import join_busy_keys


def test_busy_key_is_joined_by_many_tasks_without_loss(spark):
    """One of 41 keys holds a third of the left rows and many of the right ones; some rows are equal."""
    left = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 40 + 1).alias("k"), (F.col("id") % 900).alias("l"))
    right = spark.range(300).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 40 + 1).alias("k"), F.col("id").alias("r"))
    want = left.join(right, "k")
    got = join_busy_keys(left, right, ["k"], rows_per_task=50)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = join_busy_keys(left, right, ["k"], 50).where("k = 0").select(F.spark_partition_id()).distinct().count()
        assert want.where("k = 0").select(F.spark_partition_id()).distinct().count() == 1 and tasks > 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_keys_without_partner_or_value_give_no_pair(spark):
    left = spark.createDataFrame([(None, 1), (1, 2), (2, 3)], "k int, l int")
    right = spark.createDataFrame([(None, 1), (1, 5), (1, 5)], "k int, r int")
    for rows_per_task in (1, 100):
        assert sorted(map(tuple, join_busy_keys(left, right, ["k"], rows_per_task).collect())) == [(1, 2, 5), (1, 2, 5)]
