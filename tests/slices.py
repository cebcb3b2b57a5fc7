"""Small tables written as one file per slice, so that a stream takes several batches.

A stream source that lists a folder picks up files oldest first.  Writing a
table's rows as successive slices, one write per slice, gives a folder that
a file stream reads back in arrival order, one slice per micro-batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stage_slices(df: DataFrame, order: list[str | Column], out: str, slices: int,
                 start: int = 0, stop: int | None = None) -> list[str]:
    """Write slices ``start..stop-1`` of ``df`` (cut by ``order``) under ``out``.

    Slices are written one after another, so their files appear in order.
    The cut uses range partitioning on ``order``; it is computed once into a
    staging table so every slice is taken from the same cut.
    """
    stop = slices if stop is None else stop
    staging = f"{out.rstrip('/')}_staging"
    spark = df.sparkSession
    try:
        staged = spark.read.parquet(staging)
    except AnalysisException:
        cut = df.repartitionByRange(slices, *order).withColumn("_slice", F.spark_partition_id())
        cut.write.partitionBy("_slice").parquet(staging)
        staged = spark.read.parquet(staging)
    written = []
    for i in range(start, stop):
        path = f"{out.rstrip('/')}/slice-{i:05d}"
        staged.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(path)
        written.append(path)
    return written


def read_slices(spark: SparkSession, folder: str, schema, per_batch: int = 1) -> DataFrame:
    """Stream the slice files of ``folder``, ``per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch)
            .option("recursiveFileLookup", "true").parquet(folder))
