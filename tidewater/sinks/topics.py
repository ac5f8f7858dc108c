"""Message topics as sinks through Spark's Kafka sink.

Writes are at least once: after a failure a retried task may append a record
again, never lose one.  Readers that need exactly once drop repeats by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def producer_options(servers: str, acks: str = "all", compression: str = "snappy", idempotent: bool = True,
                     linger_ms: int = 20, batch_bytes: int = 32 * 1024) -> dict[str, str]:
    """Producer settings: acknowledgement from all replicas, compressed
    batches, idempotent retries."""
    return {
        "kafka.bootstrap.servers": servers,
        "kafka.acks": acks,
        "kafka.compression.type": compression,
        "kafka.enable.idempotence": str(idempotent).lower(),
        "kafka.linger.ms": str(linger_ms),
        "kafka.batch.size": str(batch_bytes),
    }


def write_topic(records: DataFrame, servers: str, topic: str, **producer) -> None:
    """Append records (``value`` and optionally ``key``, both text or bytes)
    to ``topic``; equal keys land in the same partition."""
    cols = [c for c in ("key", "value") if c in records.columns]
    (records.select(*cols).write.format("kafka").options(**producer_options(servers, **producer))
     .option("topic", topic).save())


def stream_to_topic(records: DataFrame, servers: str, topic: str, checkpoint: str, trigger: dict | None = None,
                    **producer) -> StreamingQuery:
    cols = [c for c in ("key", "value") if c in records.columns]
    w = (records.select(*cols).writeStream.format("kafka").options(**producer_options(servers, **producer))
         .option("topic", topic).option("checkpointLocation", checkpoint))
    return w.trigger(**(trigger or {"processingTime": "1 second"})).start()
