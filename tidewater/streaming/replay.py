"""Replaying a table as a stream that arrives in order, part by part."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arriving(df: DataFrame, order: str, folder: str, slices: int = 4) -> Iterator[DataFrame]:
    """Write ``df`` to ``folder`` once, in ``slices`` parts, and yield a stream after each.

    The parts are ranges of the column ``order`` with about equally many rows;
    nulls come first.  Each is written by as many tasks as the scan has.  A job
    that runs on every yielded stream with the same checkpoint sees the new part
    only, as it would when started again after more input has arrived.
    """
    shares = [i / slices for i in range(1, slices)]
    cuts = df.agg(F.percentile_approx(order, shares).cast("array<string>")).first()[0] or []
    later = [(F.col(order) > F.lit(cut).cast(df.schema[order].dataType)).cast("int") for cut in cuts]
    part = F.coalesce(reduce(lambda a, b: a + b, later, F.lit(0)), F.lit(0))
    df.withColumn("_part", part).write.partitionBy("_part").parquet(folder)
    for i in range(len(cuts) + 1):
        # A part can be empty where many rows are equal; the first is always there if any row is.
        arrived = ",".join(str(k) for k in range(i + 1))
        yield df.sparkSession.readStream.schema(df.schema).parquet(f"{folder}/_part={{{arrived}}}")
