"""CSV exports and small literal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header line, double quotes honoured, fields typed by
    position; a row that does not fit the schema fails the read."""
    return (spark.read.schema(schema).option("header", "true").option("enforceSchema", "true")
            .option("mode", "FAILFAST").csv(path))


ORDER_EXPORT = "order_id string, customer string, product string, order_date string, quantity string, rate string, tags string"


def read_order_export(spark: SparkSession, path: str) -> DataFrame:
    """An order export as text fields, bound by position; short rows get nulls.
    The intake types the rows and sets aside those that do not fit."""
    return spark.read.schema(ORDER_EXPORT).option("header", "true").option("enforceSchema", "true").csv(path)


def read_csv_named(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """CSV bound to the caller's field names by position: the header line is
    skipped whatever it says, quotes are not interpreted and every field is
    text."""
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    return (spark.read.schema(schema).option("header", "true").option("enforceSchema", "true")
            .option("quote", "\u0000").csv(path))


def literal_table(spark: SparkSession, rows: list[tuple] | dict, schema: T.StructType | str) -> DataFrame:
    """A small in-memory table; a dict becomes one row per entry."""
    data = list(rows.items()) if isinstance(rows, dict) else rows
    return spark.createDataFrame(data, schema)
