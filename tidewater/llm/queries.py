"""The corpus operators over the tables of a data folder, one function
``(spark, data_dir) -> DataFrame`` per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (decontamination, exact_dedup, jaccard_join, license_scan, piece_codec, repeated_passages, sharding,
                           toxicity, url_rules)
from tidewater.sources.tables import table_path

#: Language folders of example sites that are kept out of or let into the corpus.
SITE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
              ("allow", "org", "/fr/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays of its group of equal texts."""
    return exact_dedup.mark_copies(_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every page, whether the site rules allow or block its URL."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), url_rules.rule_table(spark, SITE_RULES))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, with nearly equal bytes per shard."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"))


def read_piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model file's content, which the driver sends to the tasks.

    By default the 32,000-piece model in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_ids, ids, restored``: a document's ids, and whether they decode to its text."""
    return (piece_codec.encode_documents(docs, model, keep=["doc_id"])
            .select("document.doc_id", F.size("ids").alias("n_ids"), "ids", "restored"))


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, checked by decoding them."""
    return encoded(_table(spark, data_dir, "documents"), read_piece_model())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, verbatim or edited, with the item."""
    return decontamination.contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeated_passages.remove_repeats(_table(spark, data_dir, "documents"), with_kept=False)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's grade and expected severity of toxic language."""
    return toxicity.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near copies and its number of links."""
    return jaccard_join.mark_near_copies(_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's license notices."""
    return license_scan.license_report(license_scan.scan_licenses(_table(spark, data_dir, "documents")))
