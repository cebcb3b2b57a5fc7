"""Jobs that run as streams over a table and read their sink back.

Where the order of arrival shows in the result, the table arrives in parts and
the job is resumed from its checkpoint for each.  The other jobs stream the
table's own files.  The returned DataFrame is the sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.activity import activity_fields
from tidewater.plans.cdc import score_columns
from tidewater.session import scratch_path
from tidewater.sinks import keyed
from tidewater.sources.tables import read_table, stream_table
from tidewater.streaming import changes, jobs
from tidewater.streaming.replay import arriving


def resumable_sensor_count(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Sensor counts from a stream that stops and resumes as input arrives.

    Each run starts from the last one's checkpoint: offsets already
    committed are not read again and the counts continue from the saved
    state, so the final table equals the batch counts.
    """
    work = work or scratch_path(spark, "resumable_sensor_count")
    readings = read_table(spark, root, "sensor_readings").select("recv_seq", "id", "vc")
    table, checkpoint = f"{work}/counts", f"{work}/checkpoint"
    for stream in arriving(readings, "recv_seq", f"{work}/input", slices=2):
        jobs.sensor_counts_stream(stream, table, checkpoint)
    return keyed.read_current(spark, table, ["id"]).select("id", "readings", "vc_total")


def sensor_state_as_table(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The saved keyed state of the sensor count stream, one row per sensor."""
    work = work or scratch_path(spark, "sensor_state")
    stream = stream_table(spark, root, "sensor_readings")
    jobs.sensor_counts_stream(stream, f"{work}/counts", f"{work}/checkpoint")
    state = jobs.read_state(spark, f"{work}/checkpoint")
    return state.select(F.col("key.id").alias("id"), F.to_json("value").alias("state"))


def app_log_late_rows(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per-minute app event counts with a 5-second watermark, closed windows only."""
    work = work or scratch_path(spark, "app_log_late_rows")
    records = read_table(spark, root, "app_log_records").select("kafka_ts", "msg_value")
    for stream in arriving(records, "kafka_ts", f"{work}/input"):
        jobs.late_row_counts_stream(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def app_log_watermark_column(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each app event beside the watermark current when it was processed."""
    work = work or scratch_path(spark, "app_log_watermark")
    records = read_table(spark, root, "app_log_records").select(
        "kafka_partition", "kafka_offset", "kafka_ts", "msg_value")
    for stream in arriving(records, "kafka_ts", f"{work}/input"):
        jobs.watermark_column_stream(stream, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out").select(
        "kafka_partition", "kafka_offset", "event_ts", "watermark_ms", "batch_id")


def daily_login_window_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Login attempts per processing-time minute, keyed by event date."""
    work = work or scratch_path(spark, "daily_login_window")
    stream = stream_table(spark, root, "login_events")
    jobs.login_minute_counts_stream(stream, f"{work}/table", f"{work}/checkpoint")
    return keyed.read_current(spark, f"{work}/table", ["event_date"])


def purchase_early_fire(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Latest (partial or final) daily aggregate per day and dim."""
    work = work or scratch_path(spark, "purchase_early_fire")
    purchases = read_table(spark, root, "purchases").select("dim", "price", "row_time")
    for stream in arriving(purchases, "row_time", f"{work}/input"):
        jobs.early_fire_stream(stream, f"{work}/table", f"{work}/checkpoint")
    return keyed.read_current(spark, f"{work}/table", ["window_start", "dim"])


RESUMABLE_SENSOR_COUNT_SQL = """
select id, count(*)::bigint as readings, sum(vc)::bigint as vc_total
from sensor_readings group by id"""


def order_payment_left_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Orders with their payments, kept current by two streams without a time limit.

    An order stands alone until its payment arrives, however late that is.
    """
    work = work or scratch_path(spark, "order_payment_left_stream")
    orders = stream_table(spark, root, "shop_orders").select("order_id", "order_ts")
    payments = stream_table(spark, root, "payments").select("order_id", "pay_id", "pay_money")
    changes.left_join_changes_stream(orders, payments, "order_id", work)
    return changes.after_changes(spark.read.parquet(f"{work}/changes"))


def cdc_avg_score_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Mean score per gender, kept current by a stream over the change feed."""
    work = work or scratch_path(spark, "cdc_avg_score_stream")
    changes.score_sums_stream(stream_table(spark, root, "change_records"), work, f"{work}/checkpoint")
    return changes.mean_scores(spark, work)


def activity_uv_sketch_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Page views and approximate visitors per activity and event from the sketches a stream stores."""
    work = work or scratch_path(spark, "activity_uv_sketches")
    events = activity_fields(stream_table(spark, root, "activity_lines"))
    jobs.visitor_sketches_stream(events, f"{work}/sketches", f"{work}/checkpoint")
    return jobs.read_visitor_sketches(spark, f"{work}/sketches")


def topn_pages_closed_windows(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The two most viewed pages of each window, emitted when no more views can arrive for it."""
    work = work or scratch_path(spark, "topn_pages_closed")
    jobs.closed_top_pages_stream(stream_table(spark, root, "app_log_records"), f"{work}/top", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/top").drop("_batch")


def order_payment_interval_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Orders paired with payments within 10 minutes, joined as two watermarked streams."""
    work = work or scratch_path(spark, "order_payment_interval_stream")
    orders, payments = stream_table(spark, root, "shop_orders"), stream_table(spark, root, "payments")
    jobs.interval_pair_stream(orders, payments, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def cdc_mirror_scores_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The scores mirror kept by a stream over the change feed, read back by key."""
    work = work or scratch_path(spark, "cdc_mirror_scores_stream")
    stream = stream_table(spark, root, "change_records")
    jobs.mirror_stream(stream, f"{work}/table", f"{work}/checkpoint")
    cur = keyed.read_current(spark, f"{work}/table", ["table_name", "row_id"], by_seq=True)
    return cur.filter(F.col("table_name") == "scores").select(*score_columns())
