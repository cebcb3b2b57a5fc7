"""Rolled text log files: one row per line with the file it came from.

A folder of log files is read with Spark's text source, once or as a stream
that picks up new files; ``file_name`` comes from the file metadata, so jobs
can group or order by file without parsing paths by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_lines(spark: SparkSession, path: str, stream: bool = False,
                   files_per_batch: int | None = None) -> DataFrame:
    """``file_name, line`` for every line of the text files under ``path``."""
    reader = spark.readStream if stream else spark.read
    if stream and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.format("text").load(path)
    return lines.select(F.col("_metadata.file_name").alias("file_name"),
                        F.col("value").alias("line"))


def write_log_files(lines: DataFrame, out: str) -> None:
    """Write ``(file_name, line_no, line)`` rows back as one text file per name.

    Lines keep their order within a file; used to rebuild log folders from a
    table of lines.
    """
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", F.col("line").alias("value"))
     .write.partitionBy("file_name").text(out))
