"""Score-sheet reports over ``student_scores``.

Rows are (student, subject, class_score, test_score); names repeat across
students, retakes add rows, and some subjects carry odd case or spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import reports
from tidewater.sources.tables import read_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "student_scores")


def with_total(df: DataFrame) -> DataFrame:
    """Add ``total = class_score + test_score`` (null when either is null)."""
    return df.withColumn("total", F.col("class_score") + F.col("test_score"))


def subject_row_count(spark: SparkSession, data_dir: str, subject: str = "Physics") -> DataFrame:
    """Rows whose subject equals ``subject`` exactly, after adding totals."""
    rows = reports.filter_equals(with_total(_scores(spark, data_dir)), "subject", subject)
    return rows.agg(F.count(F.lit(1)).alias("rows"))


SUBJECT_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM student_scores WHERE subject = 'Physics'"


def student_average_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of class plus test score per student text over all subjects."""
    return reports.mean_per(with_total(_scores(spark, data_dir)), "student", "total", "average_total")


STUDENT_AVERAGE_TOTAL_SQL = """
SELECT student, avg(class_score + test_score) AS average_total FROM student_scores GROUP BY student
"""


def top_student_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject the student with the highest test score (greatest name on
    a tie)."""
    return reports.top_per_group(_scores(spark, data_dir), "subject", "test_score", "student")


TOP_STUDENT_PER_SUBJECT_SQL = """
SELECT subject, max(student) AS student, top_score FROM (
  SELECT s.subject, s.student, m.top_score
  FROM student_scores s JOIN (SELECT subject, max(test_score) AS top_score FROM student_scores
                              WHERE test_score IS NOT NULL GROUP BY subject) m
    ON s.subject = m.subject AND s.test_score = m.top_score)
GROUP BY subject, top_score
"""


def score_subject_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject (trimmed, lower-cased): rows, distinct students and test and
    class score statistics."""
    df = _scores(spark, data_dir).withColumn("subject", F.lower(F.regexp_replace("subject", r"^\s+|\s+\z", "")))
    return df.groupBy("subject").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("student").alias("students"),
        F.avg("test_score").alias("mean_test"), F.min("test_score").alias("min_test"),
        F.max("test_score").alias("max_test"), F.avg("class_score").alias("mean_class"))


SCORE_SUBJECT_STATS_SQL = """
SELECT lower(trim(subject)) AS subject, count(*) AS rows, count(DISTINCT student) AS students,
       avg(test_score) AS mean_test, min(test_score) AS min_test, max(test_score) AS max_test,
       avg(class_score) AS mean_class
FROM student_scores GROUP BY 1
"""
