"""Login monitoring: failure bursts, failure timers and time formats.

Logins arrive roughly in time order; about 6% are up to 10 s late, so every
pattern is matched in event-time order (``event_time`` seconds, then the
arrival offset ``log_offset``), never in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.timefmt import MS_PER_DAY, UTC8_MS, local_text_from_seconds
from tidewater.operators.patterns import timer_alerts, with_following
from tidewater.sources.tables import read_table

# Time chunk (seconds) used to split a busy user's logins across tasks.
CHUNK_SECONDS = 3600


def _logins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "login_events")


def consecutive_failures(logins: DataFrame, within: int = 5,
                         chunk: int | None = CHUNK_SECONDS) -> DataFrame:
    """Three adjacent ``fail`` rows of a user spanning less than ``within`` seconds.

    Any other row between them breaks the run; overlapping runs are all
    reported, one row per first failure.
    """
    rows = logins.filter(F.col("user_id").isNotNull())
    ahead = with_following(rows, ["user_id"], ["event_time", "log_offset"], "event_time",
                           ["event_type", "event_time", "ip"], 2, within, chunk)
    fail = F.lit("fail")
    match = ((F.col("event_type") == fail) & (F.col("event_type_next1") == fail)
             & (F.col("event_type_next2") == fail)
             & (F.col("event_time_next2") - F.col("event_time") < within))
    return ahead.filter(match).select(
        "user_id", F.col("log_offset").alias("first_offset"),
        F.col("event_time").alias("first_time"), F.col("ip").alias("ip1"),
        F.col("ip_next1").alias("ip2"), F.col("ip_next2").alias("ip3"))


CONSECUTIVE_SCHEMA = ("user_id string, first_offset bigint, first_time bigint, ip1 string, "
                      "ip2 string, ip3 string")


def _three_fails(within: int):
    def match(rows):
        # rows are [event_time, log_offset, event_type, ip], oldest first
        if all(r[2] == "fail" for r in rows) and rows[-1][0] - rows[0][0] < within:
            return rows[0][1], rows[0][0], rows[0][3], rows[1][3], rows[2][3]
        return None
    return match


def consecutive_failures_stream(logins: DataFrame, within: int = 5,
                                late: str = "10 seconds") -> DataFrame:
    """The same alerts on a login stream whose rows may arrive up to ``late`` late."""
    from tidewater.streaming.patterns import sequence_matches
    rows = logins.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return sequence_matches(rows, "user_id", "event_time", "log_offset", ["event_type", "ip"], 3,
                            _three_fails(within), CONSECUTIVE_SCHEMA, 1000, within * 1000, late)


def login_fail_consecutive(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, first_offset, first_time, ip1, ip2, ip3`` for each run of three failures."""
    return consecutive_failures(_logins(spark, root))


def failure_timer(logins: DataFrame, wait: int = 2, n: int = 2,
                  chunk: int | None = CHUNK_SECONDS) -> DataFrame:
    """Alerts for n+ failures within ``wait`` seconds of a first failure.

    Exactly ``fail`` is a failure and exactly ``success`` a success; other
    rows are ignored.  Rows without a user are not a user's logins.
    """
    rows = logins.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    alerts = timer_alerts(rows, "user_id", "event_time", "log_offset",
                          F.col("event_type") == "fail", F.col("event_type") == "success",
                          wait, n, chunk_width=chunk)
    return alerts.select(F.col("key").alias("user_id"), "first_time", "last_time", "fails")


def failure_timer_stream(logins: DataFrame, wait: int = 2, n: int = 2,
                         late: str = "10 seconds") -> DataFrame:
    """``failure_timer`` on a login stream, with event-time timers."""
    from tidewater.streaming.patterns import timer_alerts_stream
    rows = (logins.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
                          & F.col("event_type").isin("fail", "success"))
            .withColumn("is_fail", F.col("event_type") == "fail"))
    return timer_alerts_stream(rows, "user_id", "event_time", "log_offset", "is_fail", wait, n,
                               "user_id string, first_time bigint, last_time bigint, fails int",
                               1000, late)


def login_fail_timer(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, first_time, last_time, fails`` for each failure list that fired an alert."""
    return failure_timer(_logins(spark, root))


def time_formats(logins: DataFrame) -> DataFrame:
    """Local UTC+8 text, that text parsed back to UTC, epoch ms and day index.

    The zone-free UTC time is obtained by parsing the local text and
    shifting it back by the offset, so the round trip is part of the job.
    """
    rows = logins.filter(F.col("event_time").isNotNull())
    ms = F.col("event_time") * F.lit(1000)
    local_text = local_text_from_seconds(F.col("event_time"), UTC8_MS)
    parsed = F.to_timestamp_ntz(local_text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return rows.select(
        "log_offset", local_text.alias("local_text"),
        F.timestamp_add("MILLISECOND", F.lit(-UTC8_MS), parsed).alias("utc_time"),
        ms.alias("epoch_ms"),
        F.floor((ms + F.lit(UTC8_MS)) / F.lit(MS_PER_DAY)).cast("long").alias("day_index"))


def login_time_formats(spark: SparkSession, root: str) -> DataFrame:
    """``log_offset, local_text, utc_time, epoch_ms, day_index`` per login with a time."""
    return time_formats(_logins(spark, root))


def processing_time_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Each login stamped with processing time, current timestamp and epoch seconds.

    The three clocks are read once per query (per micro-batch on a stream),
    so all rows of one run carry the same values.
    """
    logins = _logins(spark, root)
    return logins.select("log_offset", "user_id", "event_type",
                         F.current_timestamp().alias("proc_time"),
                         F.now().alias("current_ts"),
                         F.localtimestamp().alias("local_ts"),
                         F.unix_timestamp().alias("epoch_seconds"))


LOGIN_FAIL_CONSECUTIVE_SQL = """
with l as (select *, lead(event_type, 1) over w as t1, lead(event_type, 2) over w as t2,
                  lead(ip, 1) over w as i1, lead(ip, 2) over w as i2,
                  lead(event_time, 2) over w as e2
           from login_events where user_id is not null
           window w as (partition by user_id order by event_time, log_offset))
select user_id, log_offset as first_offset, event_time as first_time, ip as ip1, i1 as ip2,
       i2 as ip3
from l where event_type = 'fail' and t1 = 'fail' and t2 = 'fail' and e2 - event_time < 5"""

LOGIN_TIME_FORMATS_SQL = """
select log_offset,
       strftime(make_timestamp((event_time + 28800) * 1000000), '%Y-%m-%d %H:%M:%S')
         as local_text,
       make_timestamp(event_time * 1000000) as utc_time, event_time * 1000 as epoch_ms,
       (event_time * 1000 + 28800000) // 86400000 as day_index
from login_events where event_time is not null"""
