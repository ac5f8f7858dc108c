"""Order, vendor and discount reports over the purchase order export.

Inputs (tables of a data folder):

* ``purchase_orders`` -- order lines as exported, untyped dates, dirty rows;
* ``product_vendor``  -- vendor lookup, fixed size, neither column unique;
* ``product_discounts`` -- the product catalog with one discount per product.

Each report is a function ``(spark, data_dir) -> DataFrame`` that plans the
whole job lazily.  The ``*_SQL`` constants state the same results in plain SQL
over the tables as views; the tests compare both.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import parse_order_date
from tidewater.operators import reports
from tidewater.operators.overlap import most_shared
from tidewater.session import run_folder
from tidewater.sinks.text import report_lines, write_lines
from tidewater.sources.tables import read_table

# The order report's date range: the first ten days of November 2019.
RANGE_LO = dt.date(2019, 11, 1)
RANGE_HI = dt.date(2019, 11, 11)

RAW_ORDER_COLUMNS = ["order_id", "customer", "product", "order_date", "quantity", "rate", "tags"]

# Shared SQL fragment: the parsed order date, null unless a real yyyy/MM/d date.
_SQL_DATE = ("CASE WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{1,2}') "
             "THEN CAST(try_strptime(order_date, '%Y/%m/%d') AS DATE) END")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_orders")


# ------------------------------------------------------------------ intake

def split_order_intake(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed good rows, raw bad rows) of distinct raw order rows.

    ``raw`` may hold numbers or, from a CSV file, their text.  A row is bad when its
    date does not parse or order id, quantity or rate is null or no number.
    Repeated identical rows collapse to one; rows sharing an order id but
    differing elsewhere are all kept.
    """
    distinct = raw.select(*RAW_ORDER_COLUMNS).distinct()
    typed = {"order_id": F.col("order_id").try_cast("bigint"), "order_date": parse_order_date("order_date"),
             "quantity": F.col("quantity").try_cast("int"), "rate": F.col("rate").try_cast("double")}
    fits = reduce(lambda a, b: a & b, [c.isNotNull() for c in typed.values()])
    good = distinct.where(fits).select(*[typed.get(c, F.col(c)).alias(c) for c in RAW_ORDER_COLUMNS])
    return good, distinct.where(~fits)


def order_intake_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders table: distinct rows whose date, quantity and rate type."""
    return split_order_intake(_orders(spark, data_dir))[0]


def write_order_intake(raw: DataFrame, out_dir: str) -> None:
    """Write the typed orders to ``out_dir/orders`` and the rows set aside to
    ``out_dir/quarantine``, replacing earlier output."""
    good, bad = split_order_intake(raw)
    good.write.mode("overwrite").parquet(f"{out_dir}/orders")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")


ORDER_INTAKE_CLEAN_SQL = f"""
SELECT order_id, customer, product, {_SQL_DATE} AS order_date, quantity, rate, tags
FROM (SELECT DISTINCT * FROM purchase_orders)
WHERE {_SQL_DATE} IS NOT NULL AND quantity IS NOT NULL AND rate IS NOT NULL
"""


# ------------------------------------------------------------------ catalog export

def product_list_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write catalog product names as text lines (replacing earlier output)
    and return the lines read back from the folder."""
    target = out_dir or run_folder(spark, "product_list_export")
    write_lines(read_table(spark, data_dir, "product_discounts"), "product", target)
    return spark.read.text(target).select(F.col("value").alias("line"))


PRODUCT_LIST_EXPORT_SQL = "SELECT product AS line FROM product_discounts"


# ------------------------------------------------------------------ vendors

def vendor_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor lookup rows per vendor (repeats counted, null vendor included)."""
    return reports.count_per(read_table(spark, data_dir, "product_vendor"), "vendor", "products")


def vendor_report(counts: DataFrame) -> DataFrame:
    """The vendor report as printed: one fixed-width line per vendor."""
    return report_lines(counts, "%15s  %10s", "vendor", "products")


VENDOR_PRODUCT_COUNTS_SQL = "SELECT vendor, count(*) AS products FROM product_vendor GROUP BY vendor"


def vendor_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered quantity per vendor over the order-vendor join on product."""
    return reports.items_per_vendor(_orders(spark, data_dir), read_table(spark, data_dir, "product_vendor"))


VENDOR_ITEM_TOTALS_SQL = """
SELECT v.vendor, CAST(sum(o.quantity) AS BIGINT) AS items
FROM purchase_orders o JOIN product_vendor v ON o.product = v.product
GROUP BY v.vendor
"""


def discounted_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row's value after its product's discount; a product with
    no discount fails the job."""
    orders = reports.with_discount(_orders(spark, data_dir), read_table(spark, data_dir, "product_discounts"))
    return orders.select("order_id", "product",
                         (F.col("quantity") * F.col("rate") * (F.lit(1.0) - F.col("discount"))).alias("discounted_value"))


DISCOUNTED_ORDER_VALUES_SQL = """
SELECT o.order_id, o.product, o.quantity * o.rate * (1 - d.discount) AS discounted_value
FROM purchase_orders o JOIN product_discounts d ON o.product = d.product
"""


def vendor_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, gross and net revenue per vendor over distinct typed orders.

    Orders take their discount through a broadcast lookup and are summed per
    product before meeting the vendor rows, so the vendor join is product-sized.
    """
    good, _ = split_order_intake(_orders(spark, data_dir))
    valued = reports.with_discount(good, read_table(spark, data_dir, "product_discounts"), on_missing="drop")
    per_product = (valued.groupBy("product").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("quantity") * F.col("rate")).alias("_gross"),
        F.sum(F.col("quantity") * F.col("rate") * (F.lit(1.0) - F.col("discount"))).alias("_net")))
    vendors = read_table(spark, data_dir, "product_vendor").select("product", "vendor")
    return (vendors.join(per_product, "product", "inner")
            .groupBy("vendor")
            .agg(F.sum("_n").cast("bigint").alias("lines"), F.sum("_gross").alias("gross"),
                 F.sum("_net").alias("net")))


VENDOR_NET_REVENUE_SQL = f"""
WITH o AS (
  SELECT product, quantity, rate FROM (SELECT DISTINCT * FROM purchase_orders)
  WHERE {_SQL_DATE} IS NOT NULL AND quantity IS NOT NULL AND rate IS NOT NULL
)
SELECT v.vendor, count(*) AS lines, sum(o.quantity * o.rate) AS gross,
       sum(o.quantity * o.rate * (1 - d.discount)) AS net
FROM o JOIN product_vendor v ON o.product = v.product
       JOIN product_discounts d ON o.product = d.product
GROUP BY v.vendor
"""


def product_vendor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog product: vendor rows and distinct non-null vendors (0 and 0
    for a product without vendor rows)."""
    catalog = read_table(spark, data_dir, "product_discounts").select("product")
    per_product = (read_table(spark, data_dir, "product_vendor").groupBy("product")
                   .agg(F.count(F.lit(1)).alias("vendor_rows"), F.count_distinct("vendor").alias("vendors")))
    return (catalog.join(per_product, "product", "left")
            .select("product", F.coalesce("vendor_rows", F.lit(0)).cast("bigint").alias("vendor_rows"),
                    F.coalesce("vendors", F.lit(0)).cast("bigint").alias("vendors")))


PRODUCT_VENDOR_COVERAGE_SQL = """
SELECT c.product, count(v.product) AS vendor_rows, count(DISTINCT v.vendor) AS vendors
FROM product_discounts c LEFT JOIN product_vendor v ON c.product = v.product
GROUP BY c.product
"""


# ------------------------------------------------------------------ order reports

def _valued_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = reports.with_order_date(_orders(spark, data_dir))
    return reports.order_value(orders)


def order_range_summary(spark: SparkSession, data_dir: str, lo: dt.date = RANGE_LO,
                        hi: dt.date = RANGE_HI) -> DataFrame:
    """Count, quantity and value of orders in ``[lo, hi)`` and their quantity
    per order over all orders."""
    return reports.range_summary(_valued_orders(spark, data_dir), "order_day", lo, hi)


ORDER_RANGE_SUMMARY_SQL = f"""
WITH o AS (SELECT *, {_SQL_DATE} AS d FROM purchase_orders),
f AS (SELECT *, (d >= DATE '2019-11-01' AND d < DATE '2019-11-11') AS inr FROM o)
SELECT count(*) FILTER (WHERE inr) AS orders_in_range,
       CAST(sum(quantity) FILTER (WHERE inr) AS BIGINT) AS total_quantity,
       sum(quantity * rate) FILTER (WHERE inr) AS total_value,
       CAST(sum(quantity) FILTER (WHERE inr) AS DOUBLE) / count(*) AS average_items
FROM f
"""


def product_value_summary(spark: SparkSession, data_dir: str, lo: dt.date = RANGE_LO,
                          hi: dt.date = RANGE_HI) -> DataFrame:
    """Per product with in-range orders: orders, total value, average value."""
    in_range = reports.filter_date_range(_valued_orders(spark, data_dir), "order_day", lo, hi)
    return reports.product_summary(in_range)


PRODUCT_VALUE_SUMMARY_SQL = f"""
SELECT product, count(*) AS orders, sum(quantity * rate) AS total_value,
       sum(quantity * rate) / count(*) AS average_value
FROM purchase_orders
WHERE {_SQL_DATE} >= DATE '2019-11-01' AND {_SQL_DATE} < DATE '2019-11-11'
GROUP BY product
"""


def customer_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (customer, tag) row per tag of every order row."""
    return reports.explode_tags(_orders(spark, data_dir), "tags", keep=["customer"])


_SQL_TAGS = """CASE WHEN tags IS NULL OR tags = '' THEN ['']
     WHEN regexp_full_match(tags, ':+') THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(tags, ':+$', ''), ':') END"""

CUSTOMER_TAGS_SQL = f"SELECT customer, unnest({_SQL_TAGS}) AS tag FROM purchase_orders"


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses and distinct customers per tag."""
    tags = reports.explode_tags(_orders(spark, data_dir), "tags", keep=["customer"])
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_uses"),
                                   F.count_distinct("customer").alias("customers"))


TAG_FREQUENCY_SQL = f"""
SELECT tag, count(*) AS tag_uses, count(DISTINCT customer) AS customers
FROM (SELECT customer, unnest({_SQL_TAGS}) AS tag FROM purchase_orders)
GROUP BY tag
"""


def first_n_orders(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` order rows as stored, for a quick look."""
    return reports.first_n(_orders(spark, data_dir).select(*RAW_ORDER_COLUMNS), n)


def daily_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order date and product: rows, items and revenue of distinct rows
    with a real date."""
    distinct = _orders(spark, data_dir).select(*RAW_ORDER_COLUMNS).distinct()
    dated = reports.with_order_date(distinct).where(F.col("order_day").isNotNull())
    return (dated.groupBy(F.col("order_day").alias("order_date"), "product")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("items"),
                 F.sum(F.col("quantity") * F.col("rate")).alias("revenue")))


DAILY_PRODUCT_REVENUE_SQL = f"""
SELECT {_SQL_DATE} AS order_date, product, count(*) AS orders,
       CAST(sum(quantity) AS BIGINT) AS items, sum(quantity * rate) AS revenue
FROM (SELECT DISTINCT * FROM purchase_orders)
WHERE {_SQL_DATE} IS NOT NULL
GROUP BY 1, 2
"""


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: distinct orders, distinct lines, value, first and last
    real order date."""
    distinct = reports.with_order_date(_orders(spark, data_dir).select(*RAW_ORDER_COLUMNS).distinct())
    return distinct.groupBy("customer").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity") * F.col("rate")).alias("total_value"),
        F.min("order_day").alias("first_date"),
        F.max("order_day").alias("last_date"))


CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customer, count(DISTINCT order_id) AS orders, count(*) AS lines,
       sum(quantity * rate) AS total_value, min({_SQL_DATE}) AS first_date, max({_SQL_DATE}) AS last_date
FROM (SELECT DISTINCT * FROM purchase_orders)
GROUP BY customer
"""


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others that most of its customers also bought."""
    found = most_shared(_orders(spark, data_dir).select(F.col("customer").alias("owner"), F.col("product").alias("item")), k)
    return found.toDF("product", "rank", "other_product", "customers")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer, product FROM purchase_orders),
p AS (SELECT b.product, o.product AS other_product, count(*) AS customers
      FROM b JOIN b AS o ON b.customer = o.customer AND b.product <> o.product GROUP BY 1, 2)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY customers DESC, other_product) AS INTEGER) AS rank,
       other_product, customers
FROM p QUALIFY row_number() OVER (PARTITION BY product ORDER BY customers DESC, other_product) <= 10
"""


def customer_reorder_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each customer is likely to order a product again: the last purchase date plus
    the median gap between the purchase dates so far.

    A pair's dates are a set of calendar days, so they stay few however many orders it has.
    """
    orders = read_table(spark, data_dir, "purchase_orders").select("customer", "product", parse_order_date("order_date").alias("day"))
    days = (orders.where(F.col("day").isNotNull()).groupBy("customer", "product")
            .agg(F.array_sort(F.collect_set("day")).alias("days")).where("size(days) > 1"))
    n = F.size("days") - 1
    gaps = F.array_sort(F.zip_with(F.slice("days", 2, n), F.slice("days", 1, n), F.date_diff))
    middle = (F.get("gaps", F.floor((F.size("gaps") - 1) / 2).cast("int")) + F.get("gaps", F.floor(F.size("gaps") / 2).cast("int"))) / 2
    return (days.withColumn("gaps", gaps)
            .select("customer", "product", F.size("days").cast("bigint").alias("purchases"), F.array_max("days").alias("last_date"),
                    middle.alias("typical_gap"))
            .withColumn("next_date", F.date_add("last_date", F.floor(F.col("typical_gap") + 0.5).cast("int"))))


CUSTOMER_REORDER_DATES_SQL = """
WITH d AS (SELECT DISTINCT customer, product, CAST(try_strptime(order_date, '%Y/%m/%d') AS DATE) AS day FROM purchase_orders
           WHERE regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{1,2}')),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY customer, product ORDER BY day) AS gap FROM d WHERE day IS NOT NULL),
m AS (SELECT customer, product, count(*) AS purchases, max(day) AS last_date, CAST(median(gap) AS DOUBLE) AS typical_gap
      FROM g GROUP BY customer, product HAVING count(*) > 1)
SELECT *, last_date + CAST(floor(typical_gap + 0.5) AS INTEGER) AS next_date FROM m
"""
