"""Ranked text search over a written inverted index.

The index has one row per word and document that holds it, and the number of documents
and of their words.  A search reads only the rows of its words, so documents are
tokenised once, however many searches follow.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import letter_runs
from tidewater.session import stored

K1, B = 1.2, 0.75

#: Rows of the index, or words of searches, that one task scores at a time.
ROWS_PER_BLOCK = 500_000


def write_index(documents: DataFrame, index_dir: str, id_col: str = "id_str", text_col: str = "text") -> None:
    """Write ``words`` (sorted by word, so that a search skips other files' row groups)
    and ``size`` below ``index_dir``.  A null text has no words but counts as a document."""
    tokens = documents.select(F.col(id_col).alias("id"), F.coalesce(letter_runs(text_col), F.array().cast("array<string>")).alias("t"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Counted after the exchange, where a task has one part of the words instead of all those of its documents.
    (tokens.select("id", F.size("t").alias("length"), F.explode("t").alias("word"))
     .repartitionByRange(parts, "word", "id")
     .groupBy("word", "id").agg(F.count(F.lit(1)).alias("times"), F.first("length").alias("length"))
     .sortWithinPartitions("word", "id").write.parquet(f"{index_dir}/words"))
    (tokens.agg(F.count(F.lit(1)).alias("documents"), F.avg(F.size("t")).alias("mean_length")).write.parquet(f"{index_dir}/size"))


def _best_in_block(top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``top`` documents of a block of the index for each search of a block of searches."""
    def run(held: pa.Table, asked: pa.Table) -> pa.Table:
        ids = held["id"].combine_chunks().dictionary_encode()
        names, document = ids.dictionary, ids.indices.to_numpy()
        by_name = np.empty(len(names), np.int64)
        by_name[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
        word, part = held["word_no"].to_numpy(), held["part"].to_numpy()
        order = np.argsort(word, kind="stable")
        word, document, part = word[order], document[order], part[order]
        search = asked["search"].combine_chunks().dictionary_encode()
        by_search = np.argsort(search.indices.to_numpy(), kind="stable")
        terms = asked["term_no"].to_numpy()[by_search]
        begin, end = np.searchsorted(word, terms), np.searchsorted(word, terms, "right")
        limits = np.append(np.unique(search.indices.to_numpy()[by_search], return_index=True)[1], len(terms))
        found = []
        for no in range(len(search.dictionary)):
            rows = [slice(begin[t], end[t]) for t in range(limits[no], limits[no + 1])]
            some, at = np.unique(np.concatenate([document[r] for r in rows]), return_inverse=True)
            score = np.round(np.bincount(at, np.concatenate([part[r] for r in rows]), len(some)), 6)
            if len(some) > top:
                near = score >= np.partition(score, -top)[-top]
                some, score = some[near], score[near]
            best = np.lexsort((by_name[some], -score))[:top]
            found.append((np.full(len(best), no), some[best], score[best]))
        no, some, score = (np.concatenate(c) for c in zip(*found)) if found else ([], [], [])
        return pa.table({"search": search.dictionary.take(pa.array(no, "int64")), "id": names.take(pa.array(some, "int64")),
                         "score": pa.array(score, "float64")})
    return run


def search(spark: SparkSession, index_dir: str, searches: DataFrame, top: int = 10) -> DataFrame:
    """``search, rank, id, score``: the ``top`` documents for each text in column ``search``.

    Documents are scored by BM25 over the distinct words of the search; ties go by id.
    A word that many documents hold and many searches name would bring a row for each two of
    them.  Documents and searches are therefore dealt into blocks, and a task that has one of
    each returns only the best documents it has.
    """
    words, size = spark.read.parquet(f"{index_dir}/words"), spark.read.parquet(f"{index_dir}/size").first()
    terms = stored(searches.select("search").distinct().select("search", F.explode(F.array_distinct(letter_runs("search"))).alias("word")),
                   "search-terms")
    held = stored(words.join(terms.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("word_no", F.monotonically_increasing_id()), "search-words")
    parts, blocks = (max(1, math.ceil((n or 0) / ROWS_PER_BLOCK)) for n in (terms.count(), held.agg(F.sum("n")).first()[0]))
    weight = F.log(1 + (F.lit(size.documents) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    long = K1 * (1 - B + B * F.col("length") / F.lit(size.mean_length))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(name: str, n: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(n)).cast("int")

    documents = words.join(held, "word").select("id", "word_no", (weight * F.col("times") / (F.col("times") + long)).alias("part"),
                                                dealt("id", blocks).alias("block"), every(parts).alias("search_block"))
    asked = terms.join(held, "word").select("search", F.col("word_no").alias("term_no"), every(blocks).alias("block"), dealt("search", parts).alias("search_block"))
    cell = ["block", "search_block"]
    found = documents.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(_best_in_block(top), "search string, id string, score double")
    best = Window.partitionBy("search").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("search", "rank", "id", "score")
