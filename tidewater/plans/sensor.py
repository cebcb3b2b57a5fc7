"""Water-level sensors: running values, alarms, changelogs and layout.

Readings are processed in arrival order (``recv_seq``, unique).  Sensors
are skewed, so every per-sensor running value is computed with the chunked
prefix aggregation: a busy sensor's readings are split into ranges of
``recv_seq`` processed in parallel, then stitched with carried totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import Prefix, running, with_previous
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table

# Arrival positions per chunk when splitting one sensor's history.
SEQ_CHUNK = 1 << 16


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings")


def _chunk(size: int | None) -> Column | None:
    return None if size is None else F.floor(F.col("recv_seq") / F.lit(size))


def running_values(readings: DataFrame, specs: list[Prefix], chunk: int | None = SEQ_CHUNK) -> DataFrame:
    return running(readings, ["id"], ["recv_seq"], specs, chunk=_chunk(chunk))


def running_sum(readings: DataFrame, chunk: int | None = SEQ_CHUNK) -> DataFrame:
    out = running_values(readings, [Prefix("vc_sum", "sum", F.col("vc").cast("long"))], chunk)
    return out.select("recv_seq", "id", "ts", "vc", "vc_sum")


def running_sum_stream(readings: DataFrame) -> DataFrame:
    """``running_sum`` on a stream of readings, in arrival (``recv_seq``) order."""
    from tidewater.streaming.patterns import running_stream
    out = running_stream(readings, "id", "recv_seq", [("vc_sum", "sum", "vc")], ["ts", "vc"],
                         "id string, recv_seq bigint, ts bigint, vc int, vc_sum bigint")
    return out.select("recv_seq", "id", "ts", "vc", "vc_sum")


def sensor_running_sum(spark: SparkSession, root: str) -> DataFrame:
    """``recv_seq, id, ts, vc, vc_sum``: the sensor's running level total per reading."""
    return running_sum(_readings(spark, root))


def running_max(readings: DataFrame, chunk: int | None = SEQ_CHUNK) -> DataFrame:
    """Running maximum level; ``first_ts`` is the sensor's first reading's ts."""
    out = running_values(readings, [
        Prefix("vc_max", "max", F.col("vc")),
        Prefix("_first", "min", F.struct("recv_seq", "ts"))], chunk)
    return out.select("recv_seq", "id", F.col("_first.ts").alias("first_ts"), "vc_max")


def sensor_running_max(spark: SparkSession, root: str) -> DataFrame:
    """``recv_seq, id, first_ts, vc_max``: running maximum with the first reading's time."""
    return running_max(_readings(spark, root))


def running_max_by(readings: DataFrame, chunk: int | None = SEQ_CHUNK) -> DataFrame:
    """The reading holding the highest level so far; the earlier one wins a tie."""
    best = F.when(F.col("vc").isNotNull(),
                  F.struct(F.col("vc"), (-F.col("recv_seq")).alias("neg_seq"),
                           F.col("recv_seq"), F.col("ts")))
    out = running_values(readings, [Prefix("_best", "max", best)], chunk)
    return out.select("recv_seq", "id", F.col("_best.recv_seq").alias("max_seq"),
                      F.col("_best.ts").alias("max_ts"), F.col("_best.vc").alias("max_vc"))


def sensor_running_max_by(spark: SparkSession, root: str) -> DataFrame:
    """``recv_seq, id, max_seq, max_ts, max_vc``: the reading with the highest level so far."""
    return running_max_by(_readings(spark, root))


def running_reduce(readings: DataFrame, chunk: int | None = SEQ_CHUNK) -> DataFrame:
    """Keep the id, take the latest-arrived ts, sum the levels so far."""
    out = running_values(readings, [Prefix("vc_sum", "sum", F.col("vc").cast("long"))], chunk)
    return out.select("recv_seq", "id", "ts", "vc_sum")


def sensor_running_reduce(spark: SparkSession, root: str) -> DataFrame:
    """``recv_seq, id, ts, vc_sum``: own time and the running level total."""
    return running_reduce(_readings(spark, root))


def running_count_sum(readings: DataFrame, chunk: int | None = SEQ_CHUNK) -> DataFrame:
    out = running_values(readings, [Prefix("cnt", "count", F.lit(1)),
                                    Prefix("vc_total", "sum", F.col("vc").cast("double"))], chunk)
    return out.select("recv_seq", "id", F.col("cnt").cast("long"), "vc_total")


def sensor_running_count_sum(spark: SparkSession, root: str) -> DataFrame:
    """``recv_seq, id, cnt, vc_total``: running reading count and level total."""
    return running_count_sum(_readings(spark, root))


def delta_alarms(readings: DataFrame, limit: int = 20, chunk: int | None = SEQ_CHUNK) -> DataFrame:
    """Readings whose level differs from the previous non-null level by >= limit."""
    valued = readings.filter(F.col("vc").isNotNull())
    prev = with_previous(valued, ["id"], "recv_seq", ["vc"], chunk=_chunk(chunk))
    return (prev.filter(F.abs(F.col("vc") - F.col("prev_vc")) >= limit)
            .select("recv_seq", "id", "ts", "vc", "prev_vc"))


def sensor_delta_alarm(spark: SparkSession, root: str) -> DataFrame:
    """``recv_seq, id, ts, vc, prev_vc`` for level jumps of 20 or more."""
    return delta_alarms(_readings(spark, root))


def sensor_changelog_append(spark: SparkSession, root: str) -> DataFrame:
    """Each reading as an insert of an append-only changelog."""
    return _readings(spark, root).select(F.col("recv_seq").alias("seq"), F.lit("+I").alias("op"),
                                         "id", "ts", "vc")


def count_changelog(readings: DataFrame, retract: bool, chunk: int | None = SEQ_CHUNK) -> DataFrame:
    """Running count per sensor as a retract (-U/+U) or upsert (+U) changelog."""
    counted = running_values(readings, [Prefix("cnt", "count", F.lit(1))], chunk)
    cnt = F.col("cnt").cast("long")
    if not retract:
        return counted.select("recv_seq", F.when(cnt == 1, "+I").otherwise("+U").alias("op"),
                              "id", cnt.alias("cnt"))
    row = lambda pos, op, value: F.struct(F.lit(pos).alias("pos"), F.lit(op).alias("op"),
                                          value.alias("cnt"))
    rows = F.when(cnt == 1, F.array(row(1, "+I", cnt))).otherwise(
        F.array(row(0, "-U", cnt - 1), row(1, "+U", cnt)))
    out = counted.select("recv_seq", "id", F.explode(rows).alias("_r"))
    return out.select("recv_seq", F.col("_r.pos").alias("pos"), F.col("_r.op").alias("op"),
                      "id", F.col("_r.cnt").alias("cnt"))


def sensor_count_retract(spark: SparkSession, root: str) -> DataFrame:
    """``recv_seq, pos, op, id, cnt``: the per-sensor count as a retract changelog."""
    return count_changelog(_readings(spark, root), retract=True)


def sensor_count_upsert(spark: SparkSession, root: str) -> DataFrame:
    """``recv_seq, op, id, cnt``: the per-sensor count as an upsert changelog."""
    return count_changelog(_readings(spark, root), retract=False)


def bucket_of(key: Column, n: int) -> Column:
    """Stable hash bucket in [0, n); equal keys (and all nulls) share a bucket."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def write_bucketed(readings: DataFrame, out: str, n: int = 16) -> None:
    """Write readings co-located by sensor into ``n`` bucket folders.

    Adaptive execution splits the rows of a busy bucket over several tasks and files.
    """
    (readings.withColumn("bucket", bucket_of(F.col("id"), n))
     .hint("rebalance", F.col("bucket")).write.mode("errorifexists").partitionBy("bucket").parquet(out))


def sensor_bucket_layout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Readings with ``bucket``, written co-located by sensor into 16 bucket folders."""
    out = out or scratch_path(spark, "sensor_buckets")
    write_bucketed(_readings(spark, root), out)
    return spark.read.parquet(out).select("recv_seq", "id", "ts", "vc", "bucket")


def rebalance(df: DataFrame, n: int = 8) -> DataFrame:
    """Round-robin rows into n partitions of near-equal size, whatever the key skew."""
    return df.repartition(n)


def sensor_rebalance(spark: SparkSession, root: str) -> DataFrame:
    """The readings spread evenly over 8 partitions."""
    return rebalance(_readings(spark, root).select("recv_seq", "id", "ts", "vc"))


_W = "window w as (partition by id order by recv_seq rows between unbounded preceding and current row)"

SENSOR_RUNNING_SUM_SQL = f"""
select recv_seq, id, ts, vc, sum(vc) over w::bigint as vc_sum from sensor_readings {_W}"""

SENSOR_RUNNING_MAX_SQL = f"""
select recv_seq, id, first_value(ts) over w as first_ts, max(vc) over w as vc_max
from sensor_readings {_W}"""

SENSOR_RUNNING_MAX_BY_SQL = f"""
with b as (select *, max(case when vc is not null then (vc, -recv_seq, recv_seq, ts) end) over w
                     as best from sensor_readings {_W})
select recv_seq, id, best[3] as max_seq, best[4] as max_ts, best[1] as max_vc from b"""

SENSOR_RUNNING_REDUCE_SQL = f"""
select recv_seq, id, ts, sum(vc) over w::bigint as vc_sum from sensor_readings {_W}"""

SENSOR_RUNNING_COUNT_SUM_SQL = f"""
select recv_seq, id, count(*) over w::bigint as cnt, sum(vc) over w::double as vc_total
from sensor_readings {_W}"""

SENSOR_DELTA_ALARM_SQL = """
with p as (select *, lag(vc) over (partition by id order by recv_seq) as prev_vc
           from sensor_readings where vc is not null)
select recv_seq, id, ts, vc, prev_vc from p where abs(vc - prev_vc) >= 20"""

SENSOR_CHANGELOG_APPEND_SQL = """
select recv_seq as seq, '+I' as op, id, ts, vc from sensor_readings"""

SENSOR_COUNT_RETRACT_SQL = f"""
with c as (select recv_seq, id, count(*) over w::bigint as cnt from sensor_readings {_W})
select recv_seq, 1 as pos, case when cnt = 1 then '+I' else '+U' end as op, id, cnt from c
union all
select recv_seq, 0, '-U', id, cnt - 1 from c where cnt > 1"""

SENSOR_COUNT_UPSERT_SQL = f"""
with c as (select recv_seq, id, count(*) over w::bigint as cnt from sensor_readings {_W})
select recv_seq, case when cnt = 1 then '+I' else '+U' end as op, id, cnt from c"""

SENSOR_REBALANCE_SQL = "select recv_seq, id, ts, vc from sensor_readings"
