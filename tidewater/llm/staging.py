"""Intermediate tables kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidewater.session import scratch_path


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return it as read back.

    The rows survive the loss of any executor, are computed once however
    often they are used, and have a size that Spark's planner knows.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty one where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
