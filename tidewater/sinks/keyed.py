"""Keyed tables on plain files: upsert by key, idempotent under replay.

Every write is one *batch* stored in its own folder ``_batch=<id>``; writing
the same batch id again replaces that folder, so a replayed micro-batch
changes nothing.  Reading keeps, per key, the row of the highest batch (and
the highest ``_seq`` inside it when rows carry one) and drops keys whose
winning row is a delete.

Now and then the current rows are written as a *base*.  A read opens the newest
base and the batches after it only.  Nothing is removed: bases lie beside the
batches in folders of their own, and the small table ``_newest`` says which
batches each one holds.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELETED = "_deleted"
SEQ = "_seq"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch of upserts (optionally with ``_deleted`` and ``_seq``)."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/_batch={int(batch_id)}")


def write_base(rows: DataFrame, path: str, through: int) -> None:
    """Store ``rows`` as what the batches up to ``through`` amount to."""
    path = path.rstrip("/")
    folder = f"_bases/{through}-{uuid.uuid4().hex}"
    rows.withColumn("_batch", F.lit(int(through))).write.parquet(f"{path}/{folder}")
    rows.sparkSession.range(1).select(F.lit(int(through)).alias("through"), F.lit(folder).alias("folder")) \
        .write.mode("append").parquet(f"{path}/_newest")


def _newest_base(spark: SparkSession, path: str, before: int | None) -> tuple[int, str] | None:
    try:
        bases = spark.read.parquet(f"{path}/_newest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if before is not None:
        bases = bases.filter(F.col("through") < before)
    newest = bases.agg(F.max(F.struct("through", "folder"))).first()[0]
    return newest and (newest["through"], f"{path}/{newest['folder']}")


def read_log(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest base and all later batches, up to but without the batch ``before``."""
    path = path.rstrip("/")
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.filter(F.col("_batch") < before)
    base = _newest_base(spark, path, before)
    if base is None:
        return rows
    return rows.filter(F.col("_batch") > base[0]).unionByName(spark.read.parquet(base[1]), allowMissingColumns=True)


def last_writes(log: DataFrame, keys: list[str], by_seq: bool) -> DataFrame:
    """``keys`` and, as ``_w``, the other columns of the key's last write."""
    order = [] if by_seq else [F.col("_batch")]
    if SEQ in log.columns:
        order.append(F.col(SEQ))
    deleted = F.coalesce(F.col(DELETED), F.lit(False)) if DELETED in log.columns else F.lit(False)
    values = [F.col(c) for c in log.columns if c not in (*keys, "_batch", DELETED)]
    return log.groupBy(*keys).agg(
        F.max_by(F.struct(*values, deleted.alias(DELETED)), F.struct(*order)).alias("_w"))


def read_current(spark: SparkSession, path: str, keys: list[str],
                 by_seq: bool = False, before: int | None = None) -> DataFrame:
    """The table's current rows: last write per key wins, deletes removed.

    The last write is the highest batch (then ``_seq``); with ``by_seq`` it
    is the highest ``_seq`` alone, for changes that carry their own source
    position, so a replayed old change can never override a newer one.
    With ``before`` the table is read as it was before that batch.
    The winner is chosen with ``max_by`` in a grouped aggregation, which
    combines map-side, so a hot key does not gather its history in one task.
    """
    log = read_log(spark, path, before)
    values = [c for c in log.columns if c not in (*keys, "_batch", DELETED, SEQ)]
    return (last_writes(log, keys, by_seq).filter(~F.col(f"_w.{DELETED}"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values]))


def write_current_base(spark: SparkSession, path: str, keys: list[str], through: int, by_seq: bool = False) -> None:
    """Store the current rows as a base.

    Deleted keys are kept where source positions decide, since an older change
    may still arrive.
    """
    latest = last_writes(read_log(spark, path, through + 1), keys, by_seq)
    if not by_seq:
        latest = latest.filter(~F.col(f"_w.{DELETED}"))
    write_base(latest.select(*keys, "_w.*"), path, through)
