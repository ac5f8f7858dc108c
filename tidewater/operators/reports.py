"""Batch report transforms over order, vendor, discount and score tables.

Every transform is ``f(df, ..., column names, parameters) -> DataFrame`` and
runs no action.  Lookups are joined after the fact rows have been
aggregated per lookup key wherever the arithmetic allows, so the join and its
shuffle see one row per product rather than one per order line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import col_, parse_order_date, split_tags

def order_value(df: DataFrame, quantity: str = "quantity", rate: str = "rate", out: str = "order_value") -> DataFrame:
    """Add ``quantity * rate``; null when either is null."""
    return df.withColumn(out, F.col(quantity) * F.col(rate))


def with_order_date(df: DataFrame, text: str = "order_date", out: str = "order_day") -> DataFrame:
    """Add the parsed order date (null when the text is not a real date)."""
    return df.withColumn(out, parse_order_date(text))


def in_date_range(date: str | Column, lo: dt.date, hi: dt.date) -> Column:
    """Half-open range ``lo <= date < hi``; false for a null date."""
    d = col_(date)
    return F.coalesce((d >= F.lit(lo)) & (d < F.lit(hi)), F.lit(False))


def filter_date_range(df: DataFrame, date: str, lo: dt.date, hi: dt.date) -> DataFrame:
    return df.where(in_date_range(date, lo, hi))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive)."""
    return df.where(F.col(column) == F.lit(value))


def explode_tags(df: DataFrame, tags: str = "tags", keep: list[str] | None = None, out: str = "tag") -> DataFrame:
    """One row per tag of each row (bag semantics; see ``split_tags``)."""
    return df.select(*(keep or []), F.explode(split_tags(tags)).alias(out))


def range_summary(df: DataFrame, date: str, lo: dt.date, hi: dt.date, quantity: str = "quantity",
                  rate: str = "rate", denominator: str = "all") -> DataFrame:
    """One-row summary of rows in ``[lo, hi)``: count, quantity, value and
    quantity per order.

    ``denominator='all'`` divides the in-range quantity by the number of all
    rows, as the order report does; ``'filtered'`` divides by in-range rows.
    One pass, one row out, nothing shuffled but partial aggregates.
    """
    inr = in_date_range(date, lo, hi)
    agg = df.agg(
        F.count(F.when(inr, F.lit(1))).alias("orders_in_range"),
        F.sum(F.when(inr, F.col(quantity))).cast("bigint").alias("total_quantity"),
        F.sum(F.when(inr, F.col(quantity) * F.col(rate))).alias("total_value"),
        F.count(F.lit(1)).alias("_all_rows"),
    )
    denom = F.col("_all_rows") if denominator == "all" else F.col("orders_in_range")
    return agg.select("orders_in_range", "total_quantity", "total_value",
                      F.try_divide(F.col("total_quantity").cast("double"), denom).alias("average_items"))


def product_summary(df: DataFrame, product: str = "product", value: str = "order_value") -> DataFrame:
    """Per product: rows, total value and average value per row."""
    return (df.groupBy(product)
            .agg(F.count(F.lit(1)).alias("orders"), F.sum(value).alias("total_value"))
            .withColumn("average_value", F.col("total_value") / F.col("orders")))


def count_per(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    """Rows per value of ``key`` (not a distinct count), null key included."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def items_per_vendor(orders: DataFrame, vendors: DataFrame, product: str = "product",
                     quantity: str = "quantity", vendor: str = "vendor") -> DataFrame:
    """Sum of quantity per vendor over the inner join of orders and vendor rows
    on product.

    Every order pairs with every vendor row of its product, so a vendor's
    total is the sum, over its vendor rows, of the product's order quantity.
    Orders are summed per product first; the join then sees one row per
    product instead of one per order line.
    """
    per_product = orders.groupBy(product).agg(F.sum(quantity).alias("_q"))
    return (vendors.select(product, vendor)
            .join(per_product, product, "inner")
            .groupBy(vendor).agg(F.sum("_q").cast("bigint").alias("items")))


def with_discount(orders: DataFrame, discounts: DataFrame, product: str = "product",
                  discount: str = "discount", on_missing: str = "error", default_rate: float = 0.0) -> DataFrame:
    """Add ``discount`` from a lookup keyed by product (keys must be unique).

    A product without a lookup row fails the job (``on_missing='error'``),
    takes ``default_rate`` (``'default'``) or drops out (``'drop'``).  The failure
    comes from a filter, so it strikes whatever columns are read, and when rows
    are only counted.  Spark broadcasts the lookup while its size allows.
    """
    lookup = discounts.select(product, F.col(discount).alias("_d"), F.lit(True).alias("_hit"))
    how = "inner" if on_missing == "drop" else "left"
    joined = orders.join(lookup, product, how)
    if on_missing == "error":
        problem = F.concat(F.lit("no discount for product "), F.coalesce(F.col(product), F.lit("null")))
        joined = joined.where(F.when(F.col("_hit").isNull(), F.raise_error(problem).cast("boolean")).otherwise(F.lit(True)))
        d = F.col("_d")
    elif on_missing == "default":
        d = F.when(F.col("_hit").isNull(), F.lit(default_rate)).otherwise(F.col("_d"))
    else:
        d = F.col("_d")
    return joined.withColumn(discount, d.cast("double")).drop("_d", "_hit")


def top_per_group(df: DataFrame, group: str, score: str, name: str, score_out: str = "top_score") -> DataFrame:
    """Per group the row with the greatest score; ties go to the greatest name.
    Rows with a null score are ignored.  One aggregation, no sort."""
    return (df.where(F.col(score).isNotNull())
            .groupBy(group)
            .agg(F.max(score).alias(score_out),
                 F.max_by(F.col(name), F.struct(F.col(score), F.col(name))).alias(name))
            .select(group, name, score_out))


def mean_per(df: DataFrame, key: str, value: str | Column, out: str) -> DataFrame:
    return df.groupBy(key).agg(F.avg(col_(value)).alias(out))


def first_n(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return df.limit(n)
