"""App-log analytics: ingest, launches, new devices, product and page views.

All jobs start from the app-log topic records.  A record is *good* when its
value is a JSON object; jobs that count events use good records only, and
the ingest job routes the rest to a quarantine.  Resent copies of a message
(same content at a later offset) are separate records and count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.timefmt import UTC8_MS, local_day_text
from tidewater.sinks import keyed
from tidewater.session import scratch_path
from tidewater.sources.app_log import (EVENT_COLUMNS, event_time_ms, is_new_flag, parsed_app_log,
                                       write_events)
from tidewater.sources.tables import read_table
from tidewater.sources.topic import header_rows, last_header


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_log_records")


# ---------------------------------------------------------------- ingest

def app_log_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Typed app events read back from the day-partitioned event table."""
    out = out or scratch_path(spark, "app_log_ingest")
    write_events(_records(spark, root), out)
    return spark.read.parquet(out).filter(F.col("outcome") == "good").select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- launches

def launch_counts(records: DataFrame) -> DataFrame:
    """Launches per (os, new-user flag) plus a total per flag, in one pass.

    Grouping sets expand each row into both groupings before one aggregation,
    so the totals are true counts rather than sums of running counts.
    """
    launches = (parsed_app_log(records).filter(F.col("v.eventId") == "launch")
                .select(F.col("v.osName").alias("os_name"), is_new_flag().alias("is_new")))
    grouped = launches.groupingSets([["os_name", "is_new"], ["is_new"]], "os_name", "is_new")
    out = grouped.agg(F.count(F.lit(1)).alias("launches"),
                      F.grouping("os_name").alias("_g"))
    return out.select(F.when(F.col("_g") == 1, "all").otherwise("os").alias("level"),
                      "os_name", "is_new", "launches")


def launches_by_os(spark: SparkSession, root: str) -> DataFrame:
    """``level, os_name, is_new, launches``: launches per OS and new-user flag plus a total per flag."""
    return launch_counts(_records(spark, root))


# ---------------------------------------------------------------- devices

def _arrival() -> F.Column:
    return F.struct("kafka_ts", "kafka_partition", "kafka_offset")


def _device_records(records: DataFrame) -> DataFrame:
    return (parsed_app_log(records)
            .filter(F.col("v.deviceId").isNotNull() & (F.col("v.deviceId") != ""))
            .select("kafka_partition", "kafka_offset", "kafka_ts",
                    F.col("v.deviceType").alias("device_type"),
                    F.col("v.deviceId").alias("device_id")))


def first_seen(rows: DataFrame) -> DataFrame:
    """The earliest arrival per (device type, device id) of device records."""
    return rows.groupBy("device_type", "device_id").agg(F.min(_arrival()).alias("first"))


def flag_new_devices(records: DataFrame, work: str) -> DataFrame:
    """Every device record with ``is_first`` = 1 for its scope's earliest arrival.

    The earliest arrival comes from an aggregation (map-side combined) joined
    back on the device, instead of a window that would put one busy device's
    records in one task; adaptive execution splits a skewed join partition.
    The log is parsed once, into ``work``, and the few columns needed are used twice.
    """
    parsed = _device_records(records)
    parsed.write.mode("errorifexists").parquet(work)
    rows = records.sparkSession.read.schema(parsed.schema).parquet(work)
    firsts = first_seen(rows).select(F.col("device_type").alias("_t"),
                                        F.col("device_id").alias("_d"), "first")
    joined = rows.join(firsts, rows.device_type.eqNullSafe(firsts._t)
                       & (rows.device_id == firsts._d), "left")
    return joined.select("kafka_partition", "kafka_offset", "device_type", "device_id",
                         (_arrival() == F.col("first")).cast("int").alias("is_first"))


def new_device_flag(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """``kafka_partition, kafka_offset, device_type, device_id, is_first``: 1 on each device's earliest record."""
    return flag_new_devices(_records(spark, root), work or scratch_path(spark, "new_device_flag"))


def daily_new_device_counts(records: DataFrame) -> DataFrame:
    """New devices per UTC+8 day of their first arrival and device type."""
    firsts = first_seen(_device_records(records))
    day = local_day_text(F.unix_millis(F.col("first.kafka_ts")), UTC8_MS, "yyyy-MM-dd")
    return (firsts.groupBy(day.alias("day"), "device_type")
            .agg(F.count(F.lit(1)).alias("new_devices")))


def daily_new_devices(spark: SparkSession, root: str) -> DataFrame:
    """``day, device_type, new_devices``: devices first seen per UTC+8 day and device type."""
    return daily_new_device_counts(_records(spark, root))


# ---------------------------------------------------------------- product views

def product_views(records: DataFrame) -> DataFrame:
    """Product views per product id and UTC+8 day (``yyyyMMdd``)."""
    good = parsed_app_log(records)
    views = (good.filter(F.col("v.eventId") == "productView")
             .select(F.try_element_at("v.properties", F.lit("productId")).alias("product_id"),
                     event_time_ms().alias("ts"))
             .filter(F.col("product_id").isNotNull() & F.col("ts").isNotNull()))
    return (views.groupBy("product_id", local_day_text(F.col("ts"), UTC8_MS).alias("day"))
            .agg(F.count(F.lit(1)).alias("views")))


def daily_product_views(spark: SparkSession, root: str) -> DataFrame:
    """``product_id, day, views``: product views per product and UTC+8 day (``yyyyMMdd``)."""
    return product_views(_records(spark, root))


def write_view_hashes(views: DataFrame, store: str, batch_id: int) -> None:
    """Write counts to the hash store: hash ``access-<day>``, field product id.

    Each write overwrites the fields it carries; writing a batch again leaves
    the store as it was.
    """
    fields = views.select(F.concat(F.lit("access-"), F.col("day")).alias("hash_key"),
                          F.col("product_id").alias("field"),
                          F.col("views").cast("string").alias("value"))
    keyed.write_batch(fields, store, batch_id)


def product_views_kv_sink(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Final content of the per-day product-view hash store."""
    store = store or scratch_path(spark, "product_views_kv")
    write_view_hashes(product_views(_records(spark, root)), store, 0)
    return keyed.read_current(spark, store, ["hash_key", "field"])


# ---------------------------------------------------------------- page windows

def page_views(records: DataFrame) -> DataFrame:
    """``page_id`` and ``event_time`` of every page view."""
    good = parsed_app_log(records)
    return (good.filter(F.col("v.eventId") == "pageView")
            .select(F.try_element_at("v.properties", F.lit("pageId")).alias("page_id"),
                    F.timestamp_millis(event_time_ms()).alias("event_time"))
            .filter(F.col("page_id").isNotNull() & F.col("event_time").isNotNull()))


def counts_per_window(views: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000) -> DataFrame:
    """Views per page in sliding event-time windows (epoch-ms bounds)."""
    win = F.window("event_time", f"{size_ms} milliseconds", f"{slide_ms} milliseconds")
    counted = views.groupBy(win.alias("w"), "page_id").agg(F.count(F.lit(1)).alias("views"))
    return counted.select(F.unix_millis("w.start").alias("window_start"),
                          F.unix_millis("w.end").alias("window_end"), "page_id", "views")


def page_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, window_end, page_id, views``: page views in 10 s windows sliding by 5 s."""
    return counts_per_window(page_views(_records(spark, root)))


def top_pages(windowed: DataFrame, n: int = 2) -> DataFrame:
    """The n most viewed pages per window; ties by page id.

    A row-number filter over a window lets Spark apply the limit per group
    before the shuffle, so each window ships at most n rows per partition.
    """
    w = Window.partitionBy("window_start", "window_end").orderBy(F.desc("views"), "page_id")
    ranked = windowed.withColumn("page_rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("page_rank") <= n).select(
        "window_start", "window_end", "page_rank", "page_id", "views")


def topn_pages_sliding(spark: SparkSession, root: str) -> DataFrame:
    """``window_start, window_end, page_rank, page_id, views``: the two most viewed pages per window."""
    return top_pages(counts_per_window(page_views(_records(spark, root))))


# ---------------------------------------------------------------- metadata

def header_summary(records: DataFrame) -> DataFrame:
    """Partition, offset, broker time, the last ``sdk`` header and header count."""
    return records.select(
        "kafka_partition", "kafka_offset", "kafka_ts",
        last_header(F.col("headers"), "sdk").alias("sdk"),
        F.when(F.col("headers").isNull(), 0).otherwise(F.size("headers"))
        .cast("int").alias("header_count"))


def topic_header_sdk(spark: SparkSession, root: str) -> DataFrame:
    """``kafka_partition, kafka_offset, kafka_ts, sdk, header_count`` for every record."""
    return header_summary(_records(spark, root))


def app_log_headers_exploded(spark: SparkSession, root: str) -> DataFrame:
    """``kafka_partition, kafka_offset, pos, header_key, header_value``: one row per header."""
    return header_rows(_records(spark, root), keep_empty=False)


def app_log_headers_outer(spark: SparkSession, root: str) -> DataFrame:
    """As the exploded headers, with one row of nulls for a record without headers."""
    return header_rows(_records(spark, root), keep_empty=True)


def json_fields(records: DataFrame) -> DataFrame:
    """Top-level fields as text ("" when missing or null) and properties facts."""
    good = parsed_app_log(records)
    props = F.col("v.properties")

    def text(field: str) -> F.Column:
        # Scalar fields are parsed as text: numbers keep their digits and
        # strings lose their quotes, as in the message.
        return F.coalesce(F.col(f"v.{field}"), F.lit(""))

    return good.select(
        "kafka_partition", "kafka_offset", text("eventId").alias("event_id"),
        text("osName").alias("os_name"), text("isNew").alias("is_new"),
        F.try_element_at(props, F.lit("productId")).alias("product_id"),
        F.coalesce(F.size(props), F.lit(0)).cast("int").alias("properties_size"))


def app_log_json_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level message fields as text ("" when missing) plus product id and property count."""
    return json_fields(_records(spark, root))


def event_counts(records: DataFrame) -> DataFrame:
    """Records per eventId and how many carry an account."""
    good = parsed_app_log(records)
    return good.groupBy(F.col("v.eventId").alias("event_id")).agg(
        F.count(F.lit(1)).alias("events"), F.count("v.account").alias("with_account"))


def app_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """``event_id, events, with_account``: records per event id and those carrying an account."""
    return event_counts(_records(spark, root))


# ---------------------------------------------------------------- reference SQL

GOOD_APP_LOG = """(select * from
   (select *, (case when json_valid(msg_value) then msg_value end)::json as j
    from app_log_records)
   where json_type(j) = 'OBJECT')"""

EVENT_TS = "coalesce(try_cast(j->>'timeStamp' as bigint), try_cast(j->>'timestamp' as bigint))"

APP_LOG_INGEST_SQL = f"""
select kafka_partition, kafka_offset, nullif(j->>'deviceId', '') as device_id,
       j->>'eventId' as event_id, j->>'deviceType' as device_type, j->>'osName' as os_name,
       j->>'account' as account, j->>'sessionId' as session_id,
       try_cast(j->>'latitude' as double) as latitude,
       try_cast(j->>'longitude' as double) as longitude,
       {EVENT_TS} as event_ts,
       (case when j->>'isNew' = '1' then 1 else 0 end)::int as is_new,
       coalesce(map(json_keys(j->'properties'),
                    list_transform(json_keys(j->'properties'), lambda k: (j->'properties')->>k)),
                map()) as properties
from {GOOD_APP_LOG}"""

LAUNCHES_BY_OS_SQL = f"""
with l as (select j->>'osName' as os_name,
                  (case when j->>'isNew' = '1' then 1 else 0 end)::int as is_new
           from {GOOD_APP_LOG} where j->>'eventId' = 'launch')
select 'os' as level, os_name, is_new, count(*)::bigint as launches from l group by os_name, is_new
union all
select 'all', null, is_new, count(*)::bigint from l group by is_new"""

_DEVICE_FIRSTS = f"""
with d as (select kafka_partition, kafka_offset, kafka_ts, j->>'deviceType' as device_type,
                  j->>'deviceId' as device_id
           from {GOOD_APP_LOG} where coalesce(j->>'deviceId', '') <> ''),
r as (select *, row_number() over (partition by device_type, device_id
                                   order by kafka_ts, kafka_partition, kafka_offset) as rn from d)"""

NEW_DEVICE_FLAG_SQL = _DEVICE_FIRSTS + """
select kafka_partition, kafka_offset, device_type, device_id, (rn = 1)::int as is_first from r"""

DAILY_NEW_DEVICES_SQL = _DEVICE_FIRSTS + """
select strftime(kafka_ts at time zone 'UTC' + interval 8 hour, '%Y-%m-%d') as day, device_type,
       count(*)::bigint as new_devices
from r where rn = 1 group by 1, 2"""

_PRODUCT_VIEWS = f"""
with v as (select j->'properties'->>'productId' as product_id, {EVENT_TS} as ts
           from {GOOD_APP_LOG} where j->>'eventId' = 'productView')"""

DAILY_PRODUCT_VIEWS_SQL = _PRODUCT_VIEWS + """
select product_id, strftime(make_timestamp((ts + 28800000) * 1000), '%Y%m%d') as day,
       count(*)::bigint as views
from v where product_id is not null and ts is not null group by 1, 2"""

PRODUCT_VIEWS_KV_SINK_SQL = _PRODUCT_VIEWS + """
select 'access-' || strftime(make_timestamp((ts + 28800000) * 1000), '%Y%m%d') as hash_key,
       product_id as field, count(*)::varchar as value
from v where product_id is not null and ts is not null group by 1, 2"""

_PAGE_WINDOWS = f"""
with v as (select j->'properties'->>'pageId' as page_id, {EVENT_TS} as ts
           from {GOOD_APP_LOG} where j->>'eventId' = 'pageView'),
w as (select page_id, unnest([floor(ts / 5000)::bigint * 5000 - 5000,
                              floor(ts / 5000)::bigint * 5000]) as window_start
      from v where page_id is not null and ts is not null),
c as (select window_start, window_start + 10000 as window_end, page_id,
             count(*)::bigint as views from w group by 1, 2, 3)"""

PAGE_WINDOW_COUNTS_SQL = _PAGE_WINDOWS + " select * from c"

TOPN_PAGES_SLIDING_SQL = _PAGE_WINDOWS + """
select window_start, window_end, page_rank::int as page_rank, page_id, views
from (select *, row_number() over (partition by window_start order by views desc, page_id)
             as page_rank from c)
where page_rank <= 2"""

# The windows that have ended three days before the latest view.
TOPN_PAGES_CLOSED_SQL = TOPN_PAGES_SLIDING_SQL + """
and window_end <= (select max(window_start) from c) - 259200000"""

TOPIC_HEADER_SDK_SQL = """
select kafka_partition, kafka_offset, kafka_ts,
       decode(list_filter(headers, lambda h: h.key = 'sdk')[-1].value) as sdk,
       coalesce(len(headers), 0)::int as header_count
from app_log_records"""

APP_LOG_HEADERS_EXPLODED_SQL = """
select kafka_partition, kafka_offset, pos::int as pos, h.key as header_key,
       decode(h.value) as header_value
from (select kafka_partition, kafka_offset, unnest(headers) as h,
             unnest(generate_series(1, len(headers))) as pos
      from app_log_records where len(headers) > 0)"""

APP_LOG_HEADERS_OUTER_SQL = APP_LOG_HEADERS_EXPLODED_SQL + """
union all
select kafka_partition, kafka_offset, null, null, null from app_log_records
where headers is null or len(headers) = 0"""

APP_LOG_JSON_FIELDS_SQL = f"""
select kafka_partition, kafka_offset, coalesce(j->>'eventId', '') as event_id,
       coalesce(j->>'osName', '') as os_name, coalesce(j->>'isNew', '') as is_new,
       j->'properties'->>'productId' as product_id,
       coalesce(len(json_keys(j->'properties')), 0)::int as properties_size
from {GOOD_APP_LOG}"""

APP_EVENT_COUNTS_SQL = f"""
select j->>'eventId' as event_id, count(*)::bigint as events,
       count(j->>'account')::bigint as with_account
from {GOOD_APP_LOG} group by 1"""
