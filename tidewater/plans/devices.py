"""Device behaviour from the app log: warehouse, places, retention, funnel, visits.

A device sends anything from one message to a large share of the log.  Every
job therefore reduces a device's messages by grouped aggregation (per day, per
half hour, per page) before anything looks at the device as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.json import explode_json_array
from tidewater.functions.timefmt import UTC8_MS, local_date_from_ms
from tidewater.plans.app_log import EVENT_TS, GOOD_APP_LOG
from tidewater.session import scratch_path
from tidewater.sources.app_log import (APP_EVENT_SCHEMA, event_time_ms, is_new_flag, parsed_app_log)
from tidewater.sources.tables import read_table
from tidewater.sources.topic import is_good, parse_json_value

#: A visit ends after this many milliseconds without an event.
VISIT_GAP_MS = 1_800_000
#: The events that lead from a product to its payment, in order.
FUNNEL = ("productView", "addCart", "submitOrder", "pay")
ARRIVAL = ("kafka_ts", "topic", "kafka_partition", "kafka_offset")


def _device_id() -> Column:
    return F.when(F.col("v.deviceId") != "", F.col("v.deviceId"))


def _coordinate(name: str) -> Column:
    return F.col(f"v.{name}").try_cast("double")


def with_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Add province and city by equal ``lon`` and ``lat``, null where no place is known.

    Copies of a place never multiply rows.
    """
    return rows.join(places.select("lon", "lat", "province", "city").dropDuplicates(["lon", "lat"]),
                     ["lon", "lat"], "left")


# ---------------------------------------------------------------- warehouse

def build_warehouse(records: DataFrame, places: DataFrame, out: str) -> str:
    """Write the cleaned event table and the quarantine; return the event table's folder.

    The log is read and parsed once, into ``messages`` partitioned by outcome:
    ``outcome=bad`` is the quarantine with the raw text.  Good messages with
    equal text are one event, at the place where it first arrived.
    """
    good = F.coalesce(is_good("v"), F.lit(False))
    parsed = records.withColumn("v", parse_json_value(F.col("msg_value"), APP_EVENT_SCHEMA))
    typed = parsed.select(
        *ARRIVAL, F.when(good, "good").otherwise("bad").alias("outcome"),
        F.when(~good, F.col("msg_value")).alias("raw_value"), F.sha2("msg_value", 256).alias("digest"),
        _device_id().alias("device_id"), F.col("v.deviceType").alias("device_type"),
        F.col("v.eventId").alias("event_id"), event_time_ms().alias("event_ts"),
        _coordinate("longitude").alias("lon"), _coordinate("latitude").alias("lat"))
    typed.write.mode("errorifexists").partitionBy("outcome").parquet(f"{out}/messages")

    messages = (records.sparkSession.read.schema(typed.schema).parquet(f"{out}/messages")
                .filter("outcome = 'good'").drop("outcome", "raw_value"))
    arrival = F.struct(*ARRIVAL)
    columns = [c for c in messages.columns if c != "digest"]
    events = messages.groupBy("digest").agg(F.min_by(F.struct(*columns), arrival).alias("m")).select("m.*")
    firsts = (events.filter("device_id is not null").groupBy("device_type", "device_id")
              .agg(F.min(arrival).alias("first")).select("first.*", F.lit(1).alias("is_first")))
    # Positions are unique, so a busy device's events spread over the join.
    flagged = events.join(firsts, list(ARRIVAL), "left")
    table = with_places(flagged, places).select(
        "topic", "kafka_partition", "kafka_offset", "device_id", "device_type", "event_id", "event_ts",
        "province", "city", F.coalesce("is_first", F.lit(0)).alias("is_first"))
    table.write.mode("errorifexists").parquet(f"{out}/events")
    return f"{out}/events"


def app_events_warehouse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every app message once, with its place and a flag on each device's first message."""
    return spark.read.parquet(build_warehouse(
        read_table(spark, root, "app_log_records"), read_table(spark, root, "geo_places"),
        out or scratch_path(spark, "app_events_warehouse")))


def launches_by_province(records: DataFrame, places: DataFrame) -> DataFrame:
    """Launches per province and new-user flag; coordinates are counted before the lookup."""
    launches = (parsed_app_log(records.select("msg_value")).filter(F.col("v.eventId") == "launch")
                .groupBy(_coordinate("longitude").alias("lon"), _coordinate("latitude").alias("lat"),
                         is_new_flag().alias("is_new"))
                .agg(F.count(F.lit(1)).alias("n")))
    return with_places(launches, places).groupBy("province", "is_new").agg(F.sum("n").alias("launches"))


def launches_by_province_from_table(spark: SparkSession, root: str) -> DataFrame:
    """``province, is_new, launches`` by recorded reverse-geocoding answers."""
    return launches_by_province(read_table(spark, root, "app_log_records"), read_table(spark, root, "geo_places"))


# ---------------------------------------------------------------- retention

def retention(records: DataFrame) -> DataFrame:
    """Devices of each first day that sent a message so many days later (UTC+8 days)."""
    day = local_date_from_ms(F.unix_millis("kafka_ts"), UTC8_MS)
    # A device has one entry per day of the log, however many messages it sent.
    active = (parsed_app_log(records.select("kafka_ts", "msg_value")).filter(_device_id().isNotNull())
              .groupBy(F.col("v.deviceType").alias("device_type"), F.col("v.deviceId").alias("device_id"))
              .agg(F.collect_set(day).alias("days")))
    return (active.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
            .groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
            .agg(F.count(F.lit(1)).alias("devices")))


def device_retention(spark: SparkSession, root: str) -> DataFrame:
    """``first_day, days_later, devices``."""
    return retention(read_table(spark, root, "app_log_records"))


# ---------------------------------------------------------------- funnel

def funnel(records: DataFrame, work: str, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Devices per UTC+8 day that reached each of ``steps`` one after the other.

    A step is reached at its earliest event at or after the step before.  Each
    step's times, one row per device and day, are written under ``work``, so
    the next step starts from them.
    """
    spark = records.sparkSession
    events = (parsed_app_log(records.select("msg_value"))
              .select(_device_id().alias("device_id"), F.col("v.eventId").alias("event_id"),
                      event_time_ms().alias("ts"))
              .filter(F.col("event_id").isin(*steps) & F.col("device_id").isNotNull() & F.col("ts").isNotNull())
              .withColumn("day", local_date_from_ms(F.col("ts"), UTC8_MS)))
    events.write.mode("errorifexists").partitionBy("event_id").parquet(f"{work}/events")
    events = spark.read.schema(events.schema).parquet(f"{work}/events")
    for number, event in enumerate(steps, 1):
        rows = events.filter(F.col("event_id") == event)
        if number > 1:
            before = spark.read.parquet(f"{work}/reached/step={number - 1}")
            rows = rows.join(before, ["device_id", "day"]).filter("ts >= at")
        (rows.groupBy("device_id", "day").agg(F.min("ts").alias("at"))
         .write.mode("errorifexists").parquet(f"{work}/reached/step={number}"))
    reached = spark.read.parquet(f"{work}/reached")
    counts = reached.groupBy("day").agg(F.array(*[F.struct(
        F.lit(number).alias("step"), F.lit(event).alias("event_id"),
        F.count_if(F.col("step") == number).alias("devices")) for number, event in enumerate(steps, 1)]).alias("s"))
    return counts.select("day", F.inline("s"))


def purchase_funnel(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """``day, step, event_id, devices`` from product view to payment."""
    return funnel(read_table(spark, root, "app_log_records"), work or scratch_path(spark, "purchase_funnel"))


# ---------------------------------------------------------------- visits

def visits(records: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Each device's events cut where more than ``gap_ms`` pass without one.

    Events of one device within the same ``gap_ms`` of the clock always share
    a visit.  They are combined first, so the ordered pass over a device sees
    at most 48 rows a day for the default gap.
    """
    ts = F.col("ts")
    parsed = (parsed_app_log(records)
              .select(F.sha2("msg_value", 256).alias("digest"), _device_id().alias("device_id"),
                      event_time_ms().alias("ts"),
                      F.when(F.col("v.eventId") == "pageView",
                             F.try_element_at("v.properties", F.lit("pageId"))).alias("page"))
              .filter("device_id is not null and ts is not null"))
    units = (parsed.distinct()
             .groupBy("device_id", (ts - F.pmod(ts, F.lit(gap_ms))).alias("slot"), "page")
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n")))
    slots = units.groupBy("device_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("device_id").orderBy("slot")
    before = F.lag("last").over(in_order)
    starts = slots.withColumn("start", F.when(before.isNull() | (F.col("first") - before > gap_ms), F.col("first")))
    placed = starts.select("device_id", "slot", F.max("start").over(in_order).alias("visit_start"))
    return (units.join(placed, ["device_id", "slot"]).groupBy("device_id", "visit_start")
            .agg(F.max("last").alias("visit_end"), F.sum("n").alias("events"),
                 F.count_distinct("page").alias("pages")))


def device_visits(spark: SparkSession, root: str) -> DataFrame:
    """``device_id, visit_start, visit_end, events, pages``."""
    return visits(read_table(spark, root, "app_log_records"))


# ---------------------------------------------------------------- active devices

def daily_device_sketches(records: DataFrame) -> DataFrame:
    """``day, event_id, records`` and ``devices``, a sketch of the day's distinct devices.

    The day is that of arrival in UTC+8.  A device is a type and an id; a missing type is one of its own.
    """
    device = F.concat(F.coalesce(F.concat(F.lit("t"), "v.deviceType"), F.lit("")), F.lit("\n"), "v.deviceId")
    day = local_date_from_ms(F.unix_millis("kafka_ts"), UTC8_MS)
    return (parsed_app_log(records).filter(_device_id().isNotNull())
            .groupBy(day.alias("day"), F.col("v.eventId").alias("event_id"))
            .agg(F.count(F.lit(1)).alias("records"), F.hll_sketch_agg(device, F.lit(14)).alias("devices")))


def active_devices(daily: DataFrame, periods: tuple[int, ...] = (1, 3, 7)) -> DataFrame:
    """Records and distinct devices of the last days up to each day, per event and in all.

    Each day's sketch goes into every period that holds the day, so no record is read again.
    """
    spans = F.explode(F.array(*[F.lit(days) for days in periods])).alias("days")
    ends = daily.select("day").distinct().withColumnRenamed("day", "end")
    reached = (daily.select("*", spans).select("*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("later"))
               .withColumn("end", F.date_add("day", F.col("later"))).join(ends, "end"))
    level = F.explode(F.array(F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("event")),
                              F.struct(F.lit("event").alias("level"), F.col("event_id").alias("event")))).alias("part")
    return (reached.select("end", "days", "records", "devices", level)
            .groupBy("part.level", F.col("end").alias("day"), "days", F.col("part.event").alias("event_id"))
            .agg(F.sum("records").alias("records"),
                 F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices")))


def active_devices_by_period(spark: SparkSession, root: str, summary: str | None = None) -> DataFrame:
    """``level, day, days, event_id, records, devices`` over the last 1, 3 and 7 days, from stored daily sketches."""
    summary = summary or scratch_path(spark, "device_sketches")
    daily_device_sketches(read_table(spark, root, "app_log_records")).write.mode("errorifexists").parquet(summary)
    return active_devices(spark.read.parquet(summary))


# ---------------------------------------------------------------- usage reports

def usage_rows(reports: DataFrame) -> DataFrame:
    """One row per entry of the ``data`` array of each JSON text in ``report``.

    The report's own fields stand beside every entry; a report with an empty
    array keeps one row without package and active time.
    """
    head = F.from_json("report", "userId string, day string, begintime bigint, endtime bigint")
    rows = explode_json_array(reports.select("report", head.alias("h")), "report", "$.data",
                              "package STRING, activetime INT", outer=True)
    return rows.select(F.col("h.userId").alias("user_id"), "h.day", "h.begintime", "h.endtime",
                       "package", "activetime")


APP_EVENTS_WAREHOUSE_SQL = f"""
with m as (select *, row_number() over (partition by msg_value
                                        order by kafka_ts, topic, kafka_partition, kafka_offset) as copy
           from {GOOD_APP_LOG}),
e as (select topic, kafka_partition, kafka_offset, kafka_ts, nullif(j->>'deviceId', '') as device_id,
             j->>'deviceType' as device_type, j->>'eventId' as event_id, {EVENT_TS} as event_ts,
             try_cast(j->>'longitude' as double) as lon, try_cast(j->>'latitude' as double) as lat
      from m where copy = 1),
g as (select lon, lat, any_value(province) as province, any_value(city) as city from geo_places group by all)
select topic, kafka_partition, kafka_offset, device_id, device_type, event_id, event_ts, province, city,
       (device_id is not null and row_number() over (
           partition by device_type, device_id
           order by kafka_ts, topic, kafka_partition, kafka_offset) = 1)::int as is_first
from e left join g using (lon, lat)"""

LAUNCHES_BY_PROVINCE_SQL = f"""
with g as (select lon, lat, any_value(province) as province from geo_places group by all)
select province, (case when j->>'isNew' = '1' then 1 else 0 end)::int as is_new, count(*)::bigint as launches
from {GOOD_APP_LOG} left join g on lon = try_cast(j->>'longitude' as double)
                               and lat = try_cast(j->>'latitude' as double)
where j->>'eventId' = 'launch' group by 1, 2"""

DEVICE_RETENTION_SQL = f"""
with d as (select distinct j->>'deviceType' as t, j->>'deviceId' as d,
                  (kafka_ts at time zone 'UTC' + interval 8 hour)::date as day
           from {GOOD_APP_LOG} where j->>'deviceId' <> ''),
f as (select *, min(day) over (partition by t, d) as first_day from d)
select first_day, (day - first_day)::int as days_later, count(*)::bigint as devices from f group by 1, 2"""

PURCHASE_FUNNEL_SQL = f"""
with e as (select j->>'deviceId' as d, j->>'eventId' as k, {EVENT_TS} as ts from {GOOD_APP_LOG}
           where j->>'deviceId' <> ''),
x as (select *, make_timestamp((ts + 28800000) * 1000)::date as day from e where ts is not null),
s1 as (select d, day, min(ts) as since from x where k = 'productView' group by all),
s2 as (select d, day, min(ts) as since from x join s1 using (d, day) where k = 'addCart' and ts >= since group by d, day),
s3 as (select d, day, min(ts) as since from x join s2 using (d, day) where k = 'submitOrder' and ts >= since group by d, day),
s4 as (select d, day, min(ts) as since from x join s3 using (d, day) where k = 'pay' and ts >= since group by d, day),
days as (select distinct day from s1),
n as (select 1 as step, 'productView' as event_id, day from s1 union all select 2, 'addCart', day from s2
      union all select 3, 'submitOrder', day from s3 union all select 4, 'pay', day from s4),
k as (select * from (values (1, 'productView'), (2, 'addCart'), (3, 'submitOrder'), (4, 'pay')) as k(step, event_id))
select days.day, k.step::int as step, k.event_id, count(n.day)::bigint as devices
from days cross join k left join n on n.day = days.day and n.step = k.step group by 1, 2, 3"""

DEVICE_VISITS_SQL = f"""
with e as (select distinct msg_value, j->>'deviceId' as device_id, {EVENT_TS} as ts,
                  case when j->>'eventId' = 'pageView' then j->'properties'->>'pageId' end as page
           from {GOOD_APP_LOG} where j->>'deviceId' <> ''),
g as (select *, ts - lag(ts) over (partition by device_id order by ts) as gap from e where ts is not null),
v as (select *, sum((coalesce(gap, 1800001) > 1800000)::int) over (
                    partition by device_id order by ts range unbounded preceding) as visit from g)
select device_id, min(ts) as visit_start, max(ts) as visit_end, count(*)::bigint as events,
       count(distinct page)::bigint as pages
from v group by device_id, visit"""
