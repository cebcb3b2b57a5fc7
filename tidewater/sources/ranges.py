"""Reading a stored table in separate ranges of a key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def store_by_key(rows: DataFrame, path: str, key: str) -> None:
    """Write ``rows`` sorted by ``key``, so that a range is found in few files."""
    rows.repartitionByRange(key).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)


def read_key_ranges(spark: SparkSession, path: str, key: str, ranges: int = 8) -> DataFrame:
    """All rows of the table at ``path``, read in ranges of about equal row counts.

    The first range is open below (and takes null keys), the last open above,
    so no row is missed or read twice.  The files are listed once, so rows
    stored later take no part.
    """
    stored = spark.read.parquet(path)
    cuts = stored.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)])).first()[0] or []
    value, cuts = F.col(key), sorted(set(cuts))
    if not cuts:
        return stored
    parts = [value.isNull() | (value < cuts[0]),
             *[(value >= low) & (value < high) for low, high in zip(cuts, cuts[1:])], value >= cuts[-1]]
    return reduce(DataFrame.unionAll, [stored.filter(part) for part in parts])
