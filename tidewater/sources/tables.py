"""Parquet tables of a data folder, read as batches or as streams.

A data folder holds one ``<name>.parquet`` per table, a file or a folder of part
files.  Reading goes through ``spark.read`` so that column pruning and filters
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Session setting: deal each table's rows out to so many partitions after the scan.
SCAN_PARTITIONS = "spark.tidewater.scanPartitions"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table as a batch DataFrame, partitioned as its files are.

    Spark cannot split a row group, so a table written as a single one is decoded
    by one task.  A session that works on such tables can set
    ``spark.tidewater.scanPartitions``; without it nothing is moved.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    parts = spark.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(parts)) if parts else df


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a streaming source.

    Each file of ``<name>.parquet``, and of ``<name>*.parquet`` slices added
    later, is read once, whether they are files or folders of part files; the
    schema is fixed from the current table.
    """
    reader = spark.readStream.schema(spark.read.parquet(table_path(base_dir, name)).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
