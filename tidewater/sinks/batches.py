"""Output of ``foreachBatch`` jobs: one folder per stream and micro-batch.

A stream keeps its id in its checkpoint.  A batch replayed after a restart
therefore overwrites its own output, while another stream that writes to the same
place never touches it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def write_parts(parts: dict[str, DataFrame], out_dir: str, checkpoint: str, batch_id: int) -> None:
    """Write each part of a micro-batch below ``out_dir/<part>``."""
    for name, df in parts.items():
        stream = stream_id(df.sparkSession, checkpoint)
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}/stream={stream}/batch={batch_id}")


def read_part(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    """Rows of one part, all streams and batches together."""
    return spark.read.parquet(f"{out_dir}/{part}").drop("stream", "batch")


def read_batch(spark: SparkSession, out_dir: str, part: str, checkpoint: str, batch_id: int) -> DataFrame:
    """What one micro-batch of this stream wrote to ``part``."""
    return spark.read.parquet(f"{out_dir}/{part}/stream={stream_id(spark, checkpoint)}/batch={batch_id}")
