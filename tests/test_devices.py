"""Device jobs against DuckDB, and small cases worked out by hand."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.plans import devices
from tidewater.sources.app_log import parsed_app_log

JOBS = [(devices.app_events_warehouse, devices.APP_EVENTS_WAREHOUSE_SQL),
        (devices.launches_by_province_from_table, devices.LAUNCHES_BY_PROVINCE_SQL),
        (devices.device_retention, devices.DEVICE_RETENTION_SQL),
        (devices.purchase_funnel, devices.PURCHASE_FUNNEL_SQL),
        (devices.device_visits, devices.DEVICE_VISITS_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_sql(spark, job, sql, tables):
    root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert assert_same(job(spark, root), root, sql) > 0


def messages(spark, rows):
    """Log records made up for the tests, from (device, event, time, page)."""
    return spark.createDataFrame(
        [(json.dumps({"deviceId": d, "eventId": e, "timeStamp": t, "properties": {"pageId": p}}),)
         for d, e, t, p in rows], "msg_value string")


def test_visit_ends_after_more_than_the_gap(spark):
    gap = devices.VISIT_GAP_MS
    rows = [("a", "pageView", 5, "x"), ("a", "pageView", 5 + gap, "x"), ("a", "launch", 6 + 2 * gap, "y"),
            ("a", "launch", 6 + 2 * gap, "y"), ("", "launch", 7, "y")]
    got = sorted(map(tuple, devices.visits(messages(spark, rows)).collect()))
    assert got == [("a", 5, 5 + gap, 2, 1), ("a", 6 + 2 * gap, 6 + 2 * gap, 1, 0)]


def test_funnel_needs_the_steps_in_order(spark, tmp_path):
    rows = [("a", "addCart", 1, ""), ("a", "productView", 2, ""), ("a", "addCart", 2, ""), ("a", "pay", 9, ""),
            ("b", "addCart", 1, ""), ("b", "productView", 2, "")]
    got = devices.funnel(messages(spark, rows), str(tmp_path / "funnel")).orderBy("step").collect()
    assert [r.devices for r in got] == [2, 1, 0, 0]


def test_bad_messages_are_set_aside_with_their_text(spark, small_dir, tmp_path):
    records = spark.read.parquet(f"{small_dir}/app_log_records.parquet")
    places = spark.read.parquet(f"{small_dir}/geo_places.parquet")
    broken = records.limit(1).withColumn("msg_value", F.lit("[made up, no object"))
    devices.build_warehouse(broken, places, str(tmp_path / "w"))
    assert [r.raw_value for r in spark.read.parquet(str(tmp_path / "w/messages/outcome=bad")).collect()] == [
        "[made up, no object"]
    assert spark.read.parquet(str(tmp_path / "w/events")).count() == 0


def test_usage_report_without_entries_keeps_a_row(spark):
    # Reports made up for the test.
    texts = ['{"userId":"u","day":"2026-05-04","begintime":1,"endtime":2,"data":[]}',
             '{"userId":"w","day":"2026-05-04","begintime":3,"endtime":4,'
             '"data":[{"package":"p","activetime":7},{"package":"q","activetime":8}]}']
    rows = devices.usage_rows(spark.createDataFrame([(t,) for t in texts], "report string")).collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("u", "2026-05-04", 1, 2, None, None), ("w", "2026-05-04", 3, 4, "p", 7), ("w", "2026-05-04", 3, 4, "q", 8)]


def test_active_devices_are_close_to_exact_counts(spark, odd_dir):
    records = spark.read.parquet(f"{odd_dir}/app_log_records.parquet")
    got = {(r.level, r.day, r.days, r.event_id): (r.records, r.devices)
           for r in devices.active_devices_by_period(spark, odd_dir).collect()}
    rows = parsed_app_log(records).filter("v.deviceId <> ''").selectExpr(
        "cast(date_add(date'1970-01-01', cast(floor((unix_millis(kafka_ts) + 28800000) / 86400000) as int)) as date) as day",
        "v.eventId as event", "v.deviceType as type", "v.deviceId as id").collect()
    want = {}
    for end in {r.day for r in rows}:
        for days in (1, 3, 7):
            for r in rows:
                if 0 <= (end - r.day).days < days:
                    for key in (("all", end, days, None), ("event", end, days, r.event)):
                        want.setdefault(key, []).append((r.type, r.id))
    assert got.keys() == want.keys()
    for key, found in want.items():
        exact = len(set(found))
        assert got[key][0] == len(found)
        assert abs(got[key][1] - exact) <= (2 if exact < 40 else 0.05 * exact)
