"""Purchase metrics: daily windows, bucketed distinct counts, cumulative windows.

``row_time`` is a zone-free timestamp read as UTC; days are UTC days unless
a job says UTC+8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timefmt import MS_PER_DAY, ms_from_ntz, ntz_from_ms
from tidewater.sources.tables import read_table

STEPS_PER_DAY = 17_280  # 5-second steps in a day


def _purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases")


def _day_start_ms() -> F.Column:
    return F.floor(ms_from_ntz(F.col("row_time")) / F.lit(MS_PER_DAY)) * F.lit(MS_PER_DAY)


def bucketed_daily(purchases: DataFrame, buckets: int = 1024) -> DataFrame:
    """Daily pv, price sum/max/min and exact uv per dim, merged from user buckets.

    Users are split into ``buckets`` by ``pmod(user_id, buckets)``; a user
    falls in one bucket, so per-bucket distinct counts add up exactly while
    a hot (day, dim) group is spread over many aggregation keys.
    """
    day = _day_start_ms().cast("long").alias("window_start")
    per_bucket = (purchases.groupBy(day, "dim", F.pmod(F.col("user_id"), F.lit(buckets)).alias("_b"))
                  .agg(F.count(F.lit(1)).alias("pv"), F.sum("price").alias("sum_price"),
                       F.max("price").alias("max_price"), F.min("price").alias("min_price"),
                       F.countDistinct("user_id").alias("uv")))
    return per_bucket.groupBy("window_start", "dim").agg(
        F.sum("pv").cast("long").alias("pv"), F.sum("sum_price").cast("long").alias("sum_price"),
        F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"),
        F.sum("uv").cast("long").alias("uv"))


def daily_bucketed_pv_uv(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, dim, pv, sum_price, max_price, min_price, uv`` per UTC day."""
    return bucketed_daily(_purchases(spark, root))


def daily_windows(purchases: DataFrame) -> DataFrame:
    """Tumbling one-day event-time windows per dim."""
    w = F.window("row_time", "1 day")
    out = purchases.groupBy(w.alias("w"), "dim").agg(F.count(F.lit(1)).alias("purchases"),
                                                      F.sum("price").alias("revenue"))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "dim", "purchases", "revenue")


def purchase_daily_window(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, window_end, dim, purchases, revenue`` per one-day window."""
    return daily_windows(_purchases(spark, root))


def cumulative_windows(purchases: DataFrame, step_ms: int = 5_000,
                       period_ms: int = MS_PER_DAY) -> DataFrame:
    """Windows [day, day + k*step) growing through each day: revenue and users so far.

    Rows are never copied per window (a day holds 17,280 of them).  Prices
    are summed per step; each user is counted once, at the first step of the
    day it appears in; steps are filled from the day's first non-empty step
    to its end with ``sequence``; running sums over the steps of each day (at
    most 17,280 rows per day) give every window.
    """
    ms = ms_from_ntz(F.col("row_time"))
    rows = purchases.select(
        (F.floor(ms / F.lit(period_ms)) * F.lit(period_ms)).cast("long").alias("day"),
        F.floor((ms % F.lit(period_ms)) / F.lit(step_ms)).cast("int").alias("step"),
        "price", "user_id")
    per_step = rows.groupBy("day", "step").agg(F.sum("price").alias("_price"))
    new_users = (rows.groupBy("day", "user_id").agg(F.min("step").alias("step"))
                 .groupBy("day", "step").agg(F.count(F.lit(1)).alias("_new")))
    return windows_from_steps(per_step, new_users, step_ms, period_ms)


def windows_from_steps(per_step: DataFrame, new_users: DataFrame, step_ms: int,
                       period_ms: int) -> DataFrame:
    """Cumulative windows from per-step revenue and per-step new-user counts.

    ``per_step`` has ``day, step, _price``; ``new_users`` has ``day, step,
    _new``.  Steps are filled from each day's first step to its end and the
    running sums over a day's steps (at most ``period_ms / step_ms`` rows)
    give each window's revenue and distinct users.
    """
    steps_per_period = period_ms // step_ms
    grid = (per_step.groupBy("day").agg(F.min("step").alias("_s0"))
            .select("day", F.explode(F.sequence("_s0", F.lit(steps_per_period - 1))).alias("step")))
    filled = (grid.join(per_step, ["day", "step"], "left")
              .join(new_users, ["day", "step"], "left"))
    w = Window.partitionBy("day").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        ntz_from_ms(F.col("day")).alias("window_start"),
        (F.col("day") + (F.col("step") + 1) * F.lit(step_ms)).cast("long").alias("window_end"),
        F.sum("_price").over(w).cast("long").alias("sum_price"),
        F.coalesce(F.sum("_new").over(w), F.lit(0)).cast("long").alias("distinct_users"))


def purchase_cumulative_windows(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, window_end, sum_price, distinct_users`` per cumulative window."""
    return cumulative_windows(_purchases(spark, root))


def purchase_cumulative_alert(spark: SparkSession, root: str, limit: int = 10_000) -> DataFrame:
    """Cumulative windows whose revenue so far is strictly above ``limit``."""
    return cumulative_windows(_purchases(spark, root)).filter(F.col("sum_price") > limit)


def daily_totals(purchases: DataFrame, offset_hours: int = 8, limit: int = 10_000) -> DataFrame:
    """Per local day: last purchase time, price total and an over-limit flag."""
    local_day = F.date_format(F.col("row_time") + F.expr(f"INTERVAL {offset_hours} HOURS"),
                              "yyyy-MM-dd")
    out = purchases.groupBy(local_day.alias("day")).agg(F.max("row_time").alias("last_time"),
                                                        F.sum("price").alias("total"))
    return out.withColumn("alert", F.coalesce(F.col("total") > limit, F.lit(False)))


def daily_total_alert(spark: SparkSession, root: str) -> DataFrame:
    """``day, last_time, total, alert`` per UTC+8 day."""
    return daily_totals(_purchases(spark, root))


def dim_stats(purchases: DataFrame) -> DataFrame:
    """Count, priced count, mean (double and truncated integer) and max price per dim."""
    out = purchases.groupBy("dim").agg(
        F.count(F.lit(1)).alias("purchases"), F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"), F.sum("price").alias("_sum"),
        F.max("price").alias("max_price"))
    avg_int = F.when(F.col("priced") > 0, F.expr("_sum div priced"))
    return out.select("dim", "purchases", "priced", "avg_price", avg_int.alias("avg_price_int"),
                      "max_price")


def purchase_stats_per_dim(spark: SparkSession, root: str) -> DataFrame:
    """``dim, purchases, priced, avg_price, avg_price_int, max_price``."""
    return dim_stats(_purchases(spark, root))


CSV_SCHEMA = "dim BIGINT, user_id BIGINT, price BIGINT, row_time TIMESTAMP_NTZ"
CSV_OPTIONS = {"quote": "|", "nullValue": "\\N", "comment": "#",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS"}


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read purchases exported as CSV: ``|`` quotes, ``\\N`` nulls, ``#`` comment lines.

    The declared schema is applied (nothing is inferred) and comment lines
    are skipped.
    """
    return spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).csv(path)


DAILY_BUCKETED_PV_UV_SQL = """
select (epoch_ms(date_trunc('day', row_time)))::bigint as window_start, dim,
       count(*)::bigint as pv, sum(price)::bigint as sum_price, max(price) as max_price,
       min(price) as min_price, count(distinct user_id)::bigint as uv
from purchases group by 1, 2"""

PURCHASE_DAILY_WINDOW_SQL = """
select date_trunc('day', row_time)::timestamp as window_start,
       (date_trunc('day', row_time) + interval 1 day)::timestamp as window_end, dim,
       count(*)::bigint as purchases, sum(price)::bigint as revenue
from purchases group by 1, 2, 3"""

PURCHASE_CUMULATIVE_WINDOWS_SQL = """
with p as (select date_trunc('day', row_time)::timestamp as d,
                  ((epoch_ms(row_time) - epoch_ms(date_trunc('day', row_time))) // 5000)::int
                    as step, price, user_id from purchases),
s as (select d, step, sum(price) as sp from p group by 1, 2),
f as (select d, user_id, min(step) as step from p group by 1, 2),
n as (select d, step, count(*) as nu from f group by 1, 2),
g as (select d, unnest(range(min(step), 17280)) as step from p group by d),
c as (select g.d, g.step, s.sp, n.nu from g left join s using (d, step) left join n using (d, step))
select d as window_start, (epoch_ms(d) + (step + 1) * 5000)::bigint as window_end,
       (sum(sp) over w)::bigint as sum_price,
       coalesce(sum(nu) over w, 0)::bigint as distinct_users
from c window w as (partition by d order by step rows between unbounded preceding and current row)"""

PURCHASE_CUMULATIVE_ALERT_SQL = f"""
select * from ({PURCHASE_CUMULATIVE_WINDOWS_SQL}) where sum_price > 10000"""

DAILY_TOTAL_ALERT_SQL = """
select strftime(row_time + interval 8 hour, '%Y-%m-%d') as day, max(row_time) as last_time,
       sum(price)::bigint as total, coalesce(sum(price) > 10000, false) as alert
from purchases group by 1"""

PURCHASE_STATS_PER_DIM_SQL = """
select dim, count(*)::bigint as purchases, count(price)::bigint as priced,
       avg(price)::double as avg_price,
       (case when count(price) > 0 then trunc(sum(price) / count(price)) end)::bigint
         as avg_price_int,
       max(price) as max_price
from purchases group by dim"""

