"""Consecutive row numbers over a total order without a one-task window.

``row_number()`` over an unpartitioned window moves every row into a single
task.  ``number_rows`` range-partitions the rows on the order, numbers them
inside each partition, and adds the number of rows of the same group held by
earlier partitions (a table with one row per partition and group).  This is
the distributed form of zip-with-index.  It needs the session's checkpoint
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order: list[str | Column], by: list[str] | None = None,
                name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``by`` group in ``order``.

    ``order`` must be unique within a group so the numbering is deterministic.
    """
    by = list(by or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*by, *order]
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    # The partition ids are used twice below; each recomputation would sample
    # new range bounds, so the tagged rows are checkpointed to the shared
    # checkpoint folder once (reliably, so a lost executor cannot change them).
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_cnt"),
                                             F.min("_idx").alias("_first"))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_pid").alias("_opid"),
                            *[F.col(b).alias(f"_ob{j}") for j, b in enumerate(by)],
                            "_first",
                            F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    cond = [tagged["_pid"] == offsets["_opid"]]
    cond += [tagged[b].eqNullSafe(offsets[f"_ob{j}"]) for j, b in enumerate(by)]
    out = tagged.join(offsets, cond, "inner")
    out = out.withColumn(name, (F.col("_off") + F.col("_idx") - F.col("_first") + 1).cast("long"))
    return out.drop("_pid", "_idx", "_opid", "_first", "_off",
                    *[f"_ob{j}" for j in range(len(by))])
