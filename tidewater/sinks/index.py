"""A document set keyed by id, upserted from a stream of raw JSON records.

Each micro-batch's winning record per id is written under its stream and batch
id, so a replayed batch overwrites its own output and the upsert is idempotent.  The
current documents are the latest version per id across the stored documents
and every batch.

``compact`` folds batches into a snapshot, which records up to which batch of each
stream it reaches.  Readers then take the newest snapshot and only later batches, so
reading costs as much after a thousand batches as after ten.  Old files stay where they
are; whoever owns the folder may remove batches that the newest snapshot covers.

A search index is the same DataFrame written through the index's Spark connector with
``id_str`` as the document id.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.plans.posts import ARRIVAL_ORDER, latest_per_id, with_document_id
from tidewater.sinks.batches import write_parts

DOCUMENTS = "id_str string, doc string, timestamp timestamp, partition int, offset long"
#: ``number`` counts the snapshots; one row for each stream says which was its last batch in it.
COVERED = "number long, snapshot string, stream string, batch long"


def batch_winners(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-id winning records with their order, records without an id)."""
    with_id = with_document_id(records)
    winners = latest_per_id(with_id, F.col("id_str"), {
        "doc": F.col("value").cast("string"), **{c: F.col(c) for c in ARRIVAL_ORDER}}).withColumnRenamed("id", "id_str")
    missing = with_id.where(F.col("id_str").isNull()).select("partition", "offset", "value")
    return winners.drop("versions"), missing


def upsert_batch(batch: DataFrame, batch_id: int, index_dir: str, checkpoint: str) -> None:
    """Write one micro-batch's winners and quarantined records.  Empty
    batches write nothing; a failed write raises, so the batch is retried and
    its positions are not committed."""
    if batch.isEmpty():
        return
    batch = batch.persist()
    try:
        winners, missing = batch_winners(batch)
        write_parts({"updates": winners, "quarantine": missing}, index_dir, checkpoint, batch_id)
    finally:
        batch.unpersist()


def start_upsert(records: DataFrame, index_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    return (records.writeStream.foreachBatch(lambda df, i: upsert_batch(df, i, index_dir, checkpoint))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _newest_snapshot(spark: SparkSession, index_dir: str) -> list:
    """The ``COVERED`` rows of the newest snapshot; none before the first."""
    try:
        rows = spark.read.schema(COVERED).parquet(f"{index_dir}/covered")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    newest = rows.agg(F.max(F.struct("number", "snapshot")).alias("newest")).first().newest
    return rows.where((F.col("number") == newest.number) & (F.col("snapshot") == newest.snapshot)).collect()


def _later_updates(spark: SparkSession, index_dir: str, covered: list) -> DataFrame:
    """Updates of batches that the snapshot does not reach; the others' files are not read."""
    later: Column = F.lit(True)
    for row in covered:
        later = later & ((F.col("stream") != row.stream) | (F.col("batch") > row.batch))
    return spark.read.schema(f"{DOCUMENTS}, stream string, batch long").parquet(f"{index_dir}/updates").where(later)


def _versions(spark: SparkSession, index_dir: str, stored: DataFrame | None, covered: list, updates: DataFrame) -> DataFrame:
    """The latest version per id of the stored documents, the snapshot and ``updates``, with its order."""
    versions = updates.drop("stream", "batch").withColumn("from_log", F.lit(True))
    if covered:
        snapshot = spark.read.schema(f"{DOCUMENTS}, from_log boolean").parquet(f"{index_dir}/snapshots/{covered[0].snapshot}")
        versions = versions.unionByName(snapshot)
    if stored is not None:
        versions = versions.unionByName(stored.select("id_str", "doc", F.lit(False).alias("from_log")), allowMissingColumns=True)
    columns = ["doc", "from_log", *ARRIVAL_ORDER]
    return latest_per_id(versions, F.col("id_str"), {c: F.col(c) for c in columns}, ["from_log", *ARRIVAL_ORDER])


def current_documents(spark: SparkSession, index_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """(id_str, doc, from_log): the latest update per id, else the stored
    document."""
    covered = _newest_snapshot(spark, index_dir)
    current = _versions(spark, index_dir, stored, covered, _later_updates(spark, index_dir, covered))
    return current.select(F.col("id").alias("id_str"), "doc", "from_log")


def compact(spark: SparkSession, index_dir: str, stored: DataFrame | None = None) -> None:
    """Fold all batches but each stream's newest into a new snapshot.

    The newest may still be written.  A snapshot counts once its ``covered`` rows are
    there, in one file, so a run that fails leaves the old one in place.  ``stored`` documents
    become part of the snapshot; later calls need not name them again.
    """
    covered = _newest_snapshot(spark, index_dir)
    updates = _later_updates(spark, index_dir, covered)
    ends = {r.stream: r.batch - 1 for r in updates.groupBy("stream").agg(F.max("batch").alias("batch")).collect()}
    reach = {**{r.stream: r.batch for r in covered}, **ends}
    if not reach:
        return
    complete = F.lit(False)
    for stream, batch in ends.items():
        complete = complete | ((F.col("stream") == stream) & (F.col("batch") <= batch))
    number, name = (covered[0].number + 1 if covered else 1), uuid.uuid4().hex
    (_versions(spark, index_dir, stored, covered, updates.where(complete)).withColumnRenamed("id", "id_str").drop("versions")
     .write.parquet(f"{index_dir}/snapshots/{name}"))
    rows = [(number, name, stream, batch) for stream, batch in reach.items()]
    spark.createDataFrame(rows, COVERED).coalesce(1).write.mode("append").parquet(f"{index_dir}/covered")
