"""A raw corpus made into token ids: each stage keeps part of what it gets.

A stage is a function of ``(spark, docs, data_dir)``.  Its result is stored as
Parquet and read back as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import queries
from tidewater.llm.decontamination import drop_contaminated
from tidewater.llm.exact_dedup import drop_copies
from tidewater.llm.jaccard_join import drop_near_copies
from tidewater.llm.toxicity import drop_toxic
from tidewater.session import stored
from tidewater.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model does not judge toxic."""
    return drop_toxic(docs, spark.read.parquet(table_path(data_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every class of near copies."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def as_piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, checked by decoding them."""
    return queries.encoded(docs, queries.read_piece_model())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("piece ids", as_piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the last one's result."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
