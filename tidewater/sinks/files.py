"""Text part files rolled by a row limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_rolled_text(df: DataFrame, out: str, max_rows: int, mode: str = "errorifexists") -> None:
    """Write the single string column ``value`` as text part files.

    Each task starts a new part file after ``max_rows`` rows, so no part file
    exceeds the limit whatever the partition sizes.
    """
    df.write.mode(mode).option("maxRecordsPerFile", max_rows).text(out)


def read_rolled_text(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the part files under ``path`` as column ``value``."""
    return spark.read.text(path)
