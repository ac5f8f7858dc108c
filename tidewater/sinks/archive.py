"""Many small text files packed into few large ones, with an index that finds every line.

Lines are range-partitioned by archive and order, so an archive of any size is written by
many tasks: its part files, joined in order of their names, are the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import ordered


def pack_lines(lines: DataFrame, archive: str, order: list[str], line: str, archive_dir: str) -> DataFrame:
    """Write each line, unchanged, into its archive and return the index.

    ``order`` gives every line of an archive its own place.  Below ``archive_dir`` come
    ``archives/<archive>=<value>/`` with the part files and ``index``, which has all columns but
    the text, and each line's ``archive_line`` (from 1) and ``byte_offset``.
    """
    keys = [archive]
    size = (F.octet_length(line) + 1).cast("long")
    chunked = ordered.chunk_rows(lines.withColumns({"_bytes": size, "_one": F.lit(1).cast("long")}), keys, order)
    (chunked.sortWithinPartitions(archive, *order).select(F.col(line).alias("value"), archive)
     .write.partitionBy(archive).text(f"{archive_dir}/archives"))
    places = ordered.running_sum(chunked.drop(line), keys, order, "_one", "archive_line")
    ends = ordered.running_sum(places, keys, order, "_bytes", "_end")
    index = ends.withColumn("byte_offset", F.col("_end") - F.col("_bytes")).drop("_bytes", "_one", "_end", ordered.CHUNK)
    index.write.parquet(f"{archive_dir}/index")
    return lines.sparkSession.read.schema(index.schema).parquet(f"{archive_dir}/index")
