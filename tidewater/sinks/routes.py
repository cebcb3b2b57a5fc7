"""One job feeding several targets from a single scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_routes(df: DataFrame, target: Column, out: str, mode: str = "errorifexists") -> None:
    """Write ``df`` so that each value of ``target`` becomes its own table.

    One write partitioned by the target column: every target is a folder
    ``target=<name>`` under ``out`` (a null target goes to Spark's default
    partition), and the input is read once for all of them.
    """
    df.withColumn("target", target).write.mode(mode).partitionBy("target").parquet(out)
