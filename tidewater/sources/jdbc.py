"""Bounded, range-partitioned scans of database tables over JDBC.

The key range ``[lower, upper]`` is found with one aggregate query pushed
to the database, then Spark reads ``partitions`` ranges of the key in
parallel, one connection per task.  Every row is read exactly once:
Spark's first and last ranges are open-ended and rows with a null key are
read by the first range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               props: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=props or {}).first()
    return row[0], row[1]


def read_ranges(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                props: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of the integer ``key``."""
    props = dict(props or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)
