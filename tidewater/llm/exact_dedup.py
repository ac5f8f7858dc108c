"""Exact duplicate removal by merging runs of text digests in a tree.

Every scan partition reduces its rows to a run of distinct digests, each with
the row it would keep.  Rounds then merge the runs of neighbouring partitions,
``FAN_IN`` at a time, until one run is left; each round keeps one row per digest,
so a text that fills a third of the corpus is down to one row per run before the
first shuffle and never gathers in one task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import stored

RUNS = 256
FAN_IN = 16


def folded_text(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                with_document: bool = False) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they agree after lower-casing A-Z; null counts as
    empty.  Equality is judged on SHA-256 and verified at every merge by the
    byte length and a second, independent hash.  The greatest id stays; ids that
    are null come last, and of rows repeated with one id exactly one stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` and, with
    ``with_document``, the whole input row as the struct ``document`` (so input
    columns of any name pass through).  An empty table gives an empty result.
    """
    text = folded_text(F.col(text_col))
    columns = [F.monotonically_increasing_id().alias("row_no"), F.col(id_col).alias("doc_id"),
               F.unhex(F.sha2(text, 256)).alias("digest"),
               F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("check")]
    if with_document:
        columns.append(F.struct("*").alias("document"))
    rows = stored(docs.select(*columns), "exact-dedup")

    key = ["digest", "n_bytes", "check"]
    best = F.max(F.struct("doc_id", "row_no")).alias("best")
    run = F.spark_partition_id() % RUNS
    merged = rows.groupBy(*key, F.floor(run / FAN_IN).alias("run")).agg(best, F.count("*").alias("group_size"))
    runs = RUNS // FAN_IN
    while runs > 1:
        runs = -(-runs // FAN_IN)
        merged = (merged.groupBy(*key, F.floor(F.col("run") / FAN_IN).alias("run"))
                  .agg(F.max("best").alias("best"), F.sum("group_size").alias("group_size")))

    groups = merged.filter("group_size > 1").drop("run")
    out = rows.join(groups, key, "left")
    result = [F.col("doc_id"),
              F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
              F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
              F.coalesce(F.col("best.row_no") == F.col("row_no"), F.lit(True)).alias("kept"),
              F.lower(F.hex("digest")).alias("text_sha256")]
    return out.select(*result, *(["document"] if with_document else []))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, columns unchanged."""
    return mark_copies(docs, id_col, text_col, with_document=True).filter("kept").select("document.*")


MARK_COPIES_SQL = """
WITH t AS (
  SELECT doc_id,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY folded) AS keep_id,
       count(*) OVER (PARTITION BY folded) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY folded) AS kept,
       sha256(folded) AS text_sha256
FROM t
"""
