import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.slices import read_slices, stage_slices
from tidewater.plans import app_log as L
from tidewater.plans import cdc as C
from tidewater.plans import video as V
from tidewater.sinks import keyed
from tidewater.sources.app_log import EVENT_COLUMNS
from tidewater.streaming import jobs


def _stream(spark, df, order, work, start=0, stop=None, slices=4):
    stage_slices(df, order, f"{work}/in", slices, start, stop)
    return read_slices(spark, f"{work}/in", df.schema)


def test_ingest_stream_resumes_and_equals_batch(spark, odd_dir, tmp_path):
    records = spark.read.parquet(f"{odd_dir}/app_log_records.parquet")
    w = str(tmp_path)
    order = ["kafka_ts", "kafka_partition", "kafka_offset"]
    jobs.ingest_stream(_stream(spark, records, order, w, 0, 2), f"{w}/out", f"{w}/cp")
    jobs.ingest_stream(_stream(spark, records, order, w, 2, 4), f"{w}/out", f"{w}/cp")
    events = spark.read.parquet(f"{w}/out").filter("outcome = 'good'")
    assert_same(events.select(*EVENT_COLUMNS),
                odd_dir, L.APP_LOG_INGEST_SQL)
    bad = spark.read.parquet(f"{w}/out").filter("outcome = 'bad'")
    assert bad.count() + events.count() == records.count()


def test_mirror_stream_equals_batch(spark, odd_dir, tmp_path):
    feed = spark.read.parquet(f"{odd_dir}/change_records.parquet")
    w = str(tmp_path)
    jobs.mirror_stream(_stream(spark, feed, ["topic", "kafka_partition", "kafka_offset"], w),
                       f"{w}/t", f"{w}/cp")
    cur = keyed.read_current(spark, f"{w}/t", ["table_name", "row_id"], by_seq=True)
    scores = cur.filter(F.col("table_name") == "scores").select(
        F.col("row_id").alias("id"), F.col("image")["name"].alias("name"),
        F.col("image")["gender"].alias("gender"),
        F.try_element_at("image", F.lit("score")).try_cast("double").alias("score"))
    assert_same(scores, odd_dir, C.CDC_MIRROR_SCORES_SQL)


def test_lookup_stream_equals_batch(spark, odd_dir, tmp_path):
    plays = spark.read.parquet(f"{odd_dir}/video_plays.parquet")
    areas = spark.read.parquet(f"{odd_dir}/country_areas.parquet")
    w = str(tmp_path)
    jobs.lookup_stream(_stream(spark, plays, ["play_id"], w), lambda: V.current_areas(areas),
                       f"{w}/out", f"{w}/cp", refresh_seconds=0)
    out = spark.read.parquet(f"{w}/out").select(*V.PLAY_COLUMNS, "area")
    assert_same(out, odd_dir, V.VIDEO_AREA_LOOKUP_SQL)


def test_daily_pv_uv_stream_emits_closed_days(spark, odd_dir, tmp_path):
    from tidewater.plans import purchases as P
    purchases = spark.read.parquet(f"{odd_dir}/purchases.parquet")
    # Made-up closing row far in the future, so every real day's window closes.
    closing = spark.sql("select -1L as dim, 0L as user_id, cast(null as bigint) as price, "
                        "timestamp_ntz'2100-01-01 00:00:00' as row_time")
    w = str(tmp_path)
    stage_slices(purchases, ["row_time"], f"{w}/in", 3)
    closing.write.parquet(f"{w}/in/slice-99999")
    stream = read_slices(spark, f"{w}/in", purchases.schema)
    jobs.daily_pv_uv_stream(stream, f"{w}/out", f"{w}/cp")
    out = spark.read.parquet(f"{w}/out").filter("dim <> -1")
    assert_same(out.select("window_start", "dim", "pv", "sum_price", "max_price", "min_price", "uv"),
                odd_dir, P.DAILY_BUCKETED_PV_UV_SQL)


def test_consecutive_failures_stream_equals_batch(spark, small_dir, tmp_path):
    from tidewater.plans import login as LG
    logins = spark.read.parquet(f"{small_dir}/login_events.parquet")
    w = str(tmp_path)
    stage_slices(logins, ["log_offset"], f"{w}/in", 4)
    # Made-up closing login far in the future, so the watermark passes every real row.
    spark.createDataFrame([(10**12, "closing", None, "success", 4102444800)], logins.schema) \
        .write.parquet(f"{w}/in/slice-99999")
    stream = read_slices(spark, f"{w}/in", logins.schema)
    matches = LG.consecutive_failures_stream(stream)
    q = (matches.writeStream.outputMode("append").format("parquet").option("path", f"{w}/out")
         .option("checkpointLocation", f"{w}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(f"{w}/out").collect()), key=str)
    want = sorted(map(tuple, LG.consecutive_failures(logins).collect()), key=str)
    assert got == want and len(want) > 0


def test_event_counts_stream_equals_batch(spark, odd_dir, tmp_path):
    records = spark.read.parquet(f"{odd_dir}/app_log_records.parquet")
    w = str(tmp_path)
    stream = _stream(spark, records, ["kafka_ts", "kafka_partition", "kafka_offset"], w)
    jobs.event_counts_stream(stream, f"{w}/t", f"{w}/cp")
    assert_same(keyed.read_current(spark, f"{w}/t", ["event_id"]), odd_dir, L.APP_EVENT_COUNTS_SQL)


@pytest.mark.parametrize("which", ["keyword", "repeat"])
def test_chat_pattern_streams_equal_batch(spark, small_dir, tmp_path, which):
    from tidewater.plans import chat as CH
    chat = spark.read.parquet(f"{small_dir}/chat_messages.parquet")
    w = str(tmp_path)
    stage_slices(chat, ["ts", "msg_id"], f"{w}/in", 4)
    # Made-up closing message far in the future, so the watermark passes every real row.
    spark.createDataFrame([(10**15, "r", "closing", None, "bye", 4102444800000)], chat.schema) \
        .write.parquet(f"{w}/in/slice-99999")
    stream = read_slices(spark, f"{w}/in", chat.schema)
    matches = (CH.keyword_bursts_stream(stream) if which == "keyword"
               else CH.repeated_messages_stream(stream))
    q = (matches.writeStream.outputMode("append").format("parquet").option("path", f"{w}/out")
         .option("checkpointLocation", f"{w}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(f"{w}/out").collect()), key=str)
    batch = CH.keyword_bursts(chat) if which == "keyword" else CH.repeated_messages(chat)
    want = sorted(map(tuple, batch.collect()), key=str)
    assert got == want


def test_failure_timer_stream_equals_batch(spark, odd_dir, tmp_path):
    from tidewater.plans import login as LG
    logins = spark.read.parquet(f"{odd_dir}/login_events.parquet")
    w = str(tmp_path)
    stage_slices(logins, ["log_offset"], f"{w}/in", 4)
    # Made-up closing login far in the future, so the watermark passes every real row.
    spark.createDataFrame([(10**12, "closing", None, "success", 4102444800)], logins.schema) \
        .write.parquet(f"{w}/in/slice-99999")
    stream = read_slices(spark, f"{w}/in", logins.schema)
    q = (LG.failure_timer_stream(stream).writeStream.outputMode("append").format("parquet")
         .option("path", f"{w}/out").option("checkpointLocation", f"{w}/cp")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(f"{w}/out").collect()), key=str)
    want = sorted(map(tuple, LG.failure_timer(logins).collect()), key=str)
    assert got == want and len(want) > 0


def test_cumulative_windows_from_stream_equal_batch(spark, odd_dir, tmp_path):
    from tidewater.plans import purchases as P
    purchases = spark.read.parquet(f"{odd_dir}/purchases.parquet")
    w = str(tmp_path)
    jobs.cumulative_steps_stream(_stream(spark, purchases, ["row_time"], w), f"{w}/work")
    assert_same(jobs.cumulative_from_steps(spark, f"{w}/work"), odd_dir,
                P.PURCHASE_CUMULATIVE_WINDOWS_SQL)


def test_running_sum_stream_equals_batch(spark, odd_dir, tmp_path):
    from tidewater.plans import sensor as S
    readings = spark.read.parquet(f"{odd_dir}/sensor_readings.parquet")
    w = str(tmp_path)
    out = S.running_sum_stream(_stream(spark, readings, ["recv_seq"], w))
    q = (out.writeStream.outputMode("append").format("parquet").option("path", f"{w}/out")
         .option("checkpointLocation", f"{w}/cp").trigger(availableNow=True).start())
    q.awaitTermination()
    assert_same(spark.read.parquet(f"{w}/out"), odd_dir, S.SENSOR_RUNNING_SUM_SQL)


def test_rolled_word_counts_stream_equals_batch(spark, small_dir, tmp_path):
    import glob

    from tidewater.plans import words as W
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    w = str(tmp_path)
    jobs.word_counts_rolled_stream(_stream(spark, docs, ["doc_id"], w), f"{w}/out", f"{w}/cp", 500)
    assert_same(jobs.read_rolled_counts(spark, f"{w}/out"), small_dir, W.WORD_COUNT_NORMALIZED_SQL)
    sizes = [sum(1 for _ in open(f, encoding="utf-8")) for f in glob.glob(f"{w}/out/*/part-*")]
    assert sizes and max(sizes) <= 500


def test_topic_dump_stream_with_record_schema(spark, small_dir, tmp_path):
    from tidewater.sources.topic import RECORD_SCHEMA, read_topic_dump
    records = spark.read.parquet(f"{small_dir}/app_log_records.parquet")
    w = str(tmp_path)
    stage_slices(records, ["kafka_ts", "kafka_partition", "kafka_offset"], f"{w}/topic", 3)
    stream = read_topic_dump(spark, f"{w}/topic/*", RECORD_SCHEMA, stream=True, files_per_batch=1)
    jobs.event_counts_stream(stream, f"{w}/t", f"{w}/cp")
    assert_same(keyed.read_current(spark, f"{w}/t", ["event_id"]), small_dir, L.APP_EVENT_COUNTS_SQL)


def test_top_ranks_stream_equals_batch(spark, odd_dir, tmp_path):
    from tidewater.plans import cdc as C
    feed = spark.read.parquet(f"{odd_dir}/change_records.parquet")
    w = str(tmp_path)
    stream = _stream(spark, feed, ["topic", "kafka_partition", "kafka_offset"], w)
    jobs.top_ranks_stream(stream, f"{w}/mirror", f"{w}/ranks", f"{w}/cp")
    ranks = keyed.read_current(spark, f"{w}/ranks", ["gender", "name_rank"])
    assert_same(ranks.select("gender", "name_rank", "name", "total"), odd_dir,
                C.CDC_TOP2_PER_GENDER_SQL)
