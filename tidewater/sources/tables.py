"""Loading the named Parquet tables of a data folder, at rest or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The files of ``<root>/<name>.parquet`` as a stream.

    The braces make the path a pattern, which a file stream accepts for a
    table of one file as well as for a folder of files.
    """
    return (spark.readStream.schema(read_table(spark, root, name).schema)
            .parquet(f"{root.rstrip('/')}/{{{name}}}.parquet"))
