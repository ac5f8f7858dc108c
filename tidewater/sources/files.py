"""Text files as lines with their numbers: watched folders of small files as streams,
and files of any size in many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import stored


def lines_of_files(files: DataFrame) -> DataFrame:
    """(file_name, line_no, line, modified_at) from whole-file rows
    (``value``, ``file_name``, ``modified_at``).  A final line break does not
    make an extra empty line; empty lines inside a file are kept."""
    pieces = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n", -1)
    return files.select("file_name", "modified_at", F.posexplode(pieces).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "modified_at")


def folder_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                       glob: str = "*.csv") -> DataFrame:
    """Lines of the text files that appear in ``folder``, each file read once.

    Files are read whole (audit files hold a few lines each), so every line
    keeps its file name, line number and the file's modification time, which
    stands for its arrival.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true").option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select(
        "value", F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"))
    return lines_of_files(files)


def numbered_lines(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """(file_name, line_no, line, modified_at) of text files of any size below ``path``.

    Spark reads a large file in splits, each in its own task, and a split does not know how
    many lines come before it.  So the lines are written once with their place in their
    split; the splits' line counts, added up in file order, then number them.  Line breaks are
    as in ``folder_line_stream``.  Files of one name in different folders are told apart
    while counting.
    """
    files = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(path)
    lines = stored(files.select(
        F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"), F.col("_metadata.file_name").alias("file_name"),
        F.regexp_replace("value", r"\r\z", "").alias("line"), F.col("_metadata.file_modification_time").alias("modified_at")),
        "split-lines")
    before = Window.partitionBy("_path").orderBy("_split")
    splits = (lines.groupBy("_path", "_split").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .select("_path", "_split", (F.sum("_n").over(before) - F.col("_n") - F.col("_first") + 1).alias("_shift")))
    return lines.join(splits, ["_path", "_split"]).select("file_name", (F.col("_row") + F.col("_shift")).alias("line_no"), "line", "modified_at")
