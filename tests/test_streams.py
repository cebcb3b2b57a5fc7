import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.slices import read_slices, stage_slices
from tidewater.plans import purchases as P
from tidewater.plans import streams as ST
from tidewater.sinks import keyed
from tidewater.streaming import jobs
from tidewater.streaming.replay import arriving


def test_resumed_stream_equals_batch(spark, odd_dir):
    assert_same(ST.resumable_sensor_count(spark, odd_dir), odd_dir, ST.RESUMABLE_SENSOR_COUNT_SQL)


def test_replayed_batch_changes_nothing(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    keyed.write_batch(df, str(tmp_path / "t"), 0)
    keyed.write_batch(df.withColumn("v", F.col("v") + 10), str(tmp_path / "t"), 1)
    keyed.write_batch(df.withColumn("v", F.col("v") + 10), str(tmp_path / "t"), 1)
    got = sorted(map(tuple, keyed.read_current(spark, str(tmp_path / "t"), ["k"]).collect()))
    assert got == [("a", 11), ("b", 12)]


def test_state_table_has_batch_counts(spark, small_dir):
    state = {r.id: r.state for r in ST.sensor_state_as_table(spark, small_dir).collect()}
    batch = spark.read.parquet(f"{small_dir}/sensor_readings.parquet").groupBy("id").count()
    for r in batch.collect():
        assert f'"count":{r["count"]}' in state[r.id]


def test_watermark_never_decreases(spark, small_dir):
    rows = ST.app_log_watermark_column(spark, small_dir).collect()
    by_batch = {}
    for r in rows:
        by_batch.setdefault(r.batch_id, set()).add(r.watermark_ms)
    marks = [by_batch[b] for b in sorted(by_batch)]
    assert all(len(m) == 1 for m in marks)
    values = [next(iter(m)) for m in marks]
    assert values[0] is None
    assert values[1:] == sorted(values[1:])


def _app_records(spark, seconds, first_offset):
    """Made-up app events at the given seconds of 2026-05-04, in one topic partition."""
    rows = [("app", 0, first_offset + i, json.dumps({"eventId": "e", "timeStamp": 1777852800000 + 1000 * s}))
            for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, msg_value string")


def _arrive(spark, df, folder, part):
    df.write.parquet(f"{folder}/{part}")
    return spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(folder)


def test_late_row_is_dropped_from_its_closed_window(spark, tmp_path):
    w = str(tmp_path)
    # The event at 130 s closes the first two minutes; the one at 30 s then comes too late.
    for part, seconds in enumerate([[10, 20, 70, 130], [30, 140], [400]]):
        stream = _arrive(spark, _app_records(spark, seconds, 10 * part), f"{w}/in", part)
        jobs.late_row_counts_stream(stream, f"{w}/out", f"{w}/cp")
    got = {(r.window_start - 1777852800000) // 1000: r.events for r in spark.read.parquet(f"{w}/out").collect()}
    assert got == {0: 2, 60: 1, 120: 2}


def test_watermark_survives_a_restart(spark, tmp_path):
    w = str(tmp_path)
    for part, seconds in enumerate([[10, 100], [20, 30], [40]]):
        stream = _arrive(spark, _app_records(spark, seconds, 10 * part), f"{w}/in", part)
        jobs.watermark_column_stream(stream, f"{w}/out", f"{w}/cp")
    rows = spark.read.parquet(f"{w}/out").orderBy("kafka_offset").collect()
    assert [r.watermark_ms for r in rows] == [None, None] + 3 * [1777852800000 + 95_000]


def test_replayed_table_arrives_whole_and_in_order(spark, tmp_path):
    df = spark.createDataFrame([(i if i % 7 else None,) for i in range(50)], "k long")
    parts = []
    for i, stream in enumerate(arriving(df, "k", f"{tmp_path}/in")):
        assert stream.isStreaming
        parts.append([r.k for r in spark.read.parquet(f"{tmp_path}/in/_part={i}").collect()])
    assert len(parts) == 4 and sorted(map(str, sum(parts, []))) == sorted(str(r.k) for r in df.collect())
    known = [[k for k in p if k is not None] for p in parts]
    assert all(max(a) < min(b) for a, b in zip(known, known[1:])) and all(None not in p for p in parts[1:])


def test_early_fire_final_equals_daily_windows(spark, small_dir):
    fired = {(r.window_start, r.dim): (r.purchases, r.revenue)
             for r in ST.purchase_early_fire(spark, small_dir).collect()}
    daily = P.purchase_daily_window(spark, small_dir).select(
        F.unix_millis(F.col("window_start").cast("timestamp")).alias("ws"), "dim", "purchases",
        "revenue").collect()
    assert fired == {(r.ws, r.dim): (r.purchases, r.revenue) for r in daily}


def test_activity_stream_rollup_equals_batch(spark, small_dir, tmp_path):
    from tidewater.plans import activity as A
    lines = spark.read.parquet(f"{small_dir}/activity_lines.parquet")
    work = str(tmp_path)
    stage_slices(lines, ["file_name", "line_no"], f"{work}/in", 3)
    stream = A.activity_fields(read_slices(spark, f"{work}/in", lines.schema))
    jobs.activity_user_counts_stream(stream, f"{work}/t", f"{work}/cp")
    assert_same(jobs.rollup_pv_uv(spark, f"{work}/t"), small_dir, A.ACTIVITY_PV_UV_SQL)


def test_sql_script_job(spark, odd_dir):
    from tidewater.plans import scripts
    assert_same(scripts.sql_script_job(spark, odd_dir), odd_dir, scripts.SQL_SCRIPT_JOB_SQL)
    assert_same(scripts.sql_script_job(spark, odd_dir), odd_dir, scripts.SQL_SCRIPT_JOB_SQL)


def test_activity_text_files_as_stream(spark, odd_dir, tmp_path):
    from tidewater.plans import activity as A
    from tidewater.sources.text import read_log_lines, write_log_files
    logs = str(tmp_path / "logs")
    write_log_files(spark.read.parquet(f"{odd_dir}/activity_lines.parquet"), logs)
    stream = A.activity_fields(read_log_lines(spark, logs, stream=True, files_per_batch=5))
    jobs.activity_user_counts_stream(stream, str(tmp_path / "t"), str(tmp_path / "cp"))
    assert_same(jobs.rollup_pv_uv(spark, str(tmp_path / "t")), odd_dir, A.ACTIVITY_PV_UV_SQL)


def test_watermark_column_matches_batch_rule(spark, small_dir):
    streamed = ST.app_log_watermark_column(spark, small_dir)
    rows = streamed.collect()
    top = {}
    for r in rows:
        top[r.batch_id] = max(r.event_ts, top.get(r.batch_id, 0))
    for r in rows:
        earlier = [t for batch, t in top.items() if batch < r.batch_id]
        assert r.watermark_ms == (max(earlier) - 5_000 if earlier else None)


def test_login_minutes_with_supplied_arrival(spark, tmp_path):
    # Made-up logins with a supplied ingest time: two minutes for one date.
    rows = [(1, "u1", "fail", 1777852800, "2026-05-04 00:00:10"),
            (2, "u1", "fail", 1777852801, "2026-05-04 00:00:20"),
            (3, "u2", "success", 1777852802, "2026-05-04 00:01:05")]
    schema = "log_offset long, user_id string, event_type string, event_time long, arrived string"
    df = spark.createDataFrame(rows, schema).withColumn("arrived", F.to_timestamp("arrived"))
    w = str(tmp_path)
    stage_slices(df, ["log_offset"], f"{w}/in", 1)
    stream = read_slices(spark, f"{w}/in", df.schema)
    jobs.login_minute_counts_stream(stream, f"{w}/t", f"{w}/cp", arrival_col="arrived")
    got = [(r.event_date, r.attempts) for r in keyed.read_current(spark, f"{w}/t", ["event_date"]).collect()]
    assert got == [("2026-05-04", 1)]


def test_visitor_sketches_merge_over_batches(spark, small_dir, tmp_path):
    from tidewater.plans import activity as A
    work = str(tmp_path)
    lines = spark.read.parquet(f"{small_dir}/activity_lines.parquet")
    stage_slices(lines, ["file_name", "line_no"], f"{work}/in", 4)
    stream = A.activity_fields(read_slices(spark, f"{work}/in", lines.schema))
    jobs.visitor_sketches_stream(stream, f"{work}/t", f"{work}/cp", base_every=3)
    exact = {(r.activity, r.event): r for r in A.activity_pv_uv(spark, small_dir).collect()}
    got = jobs.read_visitor_sketches(spark, f"{work}/t").collect()
    assert len(got) == len(exact)
    for r in got:
        uv = exact[r.activity, r.event].uv
        assert r.pv == exact[r.activity, r.event].pv
        assert abs(r.uv_approx - uv) <= (2 if uv < 40 else 0.05 * uv)


def test_each_window_is_ranked_once_when_it_closes(spark, small_dir, tmp_path):
    from tidewater.plans import app_log as L
    work = str(tmp_path)
    records = spark.read.parquet(f"{small_dir}/app_log_records.parquet").select("kafka_ts", "msg_value")
    for stream in arriving(records, "kafka_ts", f"{work}/in"):
        jobs.closed_top_pages_stream(stream, f"{work}/out", f"{work}/cp")
    got = spark.read.parquet(f"{work}/out")
    assert got.groupBy("window_start", "page_rank").count().filter("count > 1").isEmpty()
    assert got.select("_batch").distinct().count() > 1
    assert_same(got.drop("_batch"), small_dir, L.TOPN_PAGES_CLOSED_SQL)
