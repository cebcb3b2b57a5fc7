"""Writing to database tables over JDBC: batched appends and keyed upserts.

Appends insert by column name in batches from ``writers`` parallel tasks,
each task committing its own transaction.  On a stream, ``foreachBatch``
runs one append per micro-batch; a batch id column lets a replayed batch be
deleted before it is written again, so rows are not duplicated.

Upserts stage the batch's last row per key in a table; ``merge_statement``
gives the ``MERGE`` the database then runs, so the key decides between
update and insert there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append_rows(df: DataFrame, url: str, table: str, batch_size: int = 1_000,
                writers: int = 5, props: dict[str, str] | None = None) -> None:
    """Insert every row once, ``batch_size`` rows per statement batch."""
    props = dict(props or {})
    props["batchsize"] = str(batch_size)
    # coalesce never adds partitions, so this caps the number of connections.
    df.coalesce(writers).write.mode("append").jdbc(url, table, properties=props)


def last_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` per key (a narrower key than the rows')."""
    values = [c for c in df.columns if c not in keys]
    last = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_r"))
    return last.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def merge_statement(target: str, staging: str, keys: list[str], columns: list[str]) -> str:
    """SQL ``MERGE`` applying a staging table to the target by key."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")
