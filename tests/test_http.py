"""HTTP pieces driven through an in-process transport (no server is started)."""

import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators import geo
from tidewater.sinks.http import json_payloads, post_rows
from tidewater.sources.app_log import app_events
from tidewater.sources.http import parse_bodies, poll_once


def fake_fetch(method, url, body, timeout):
    """Made-up service for tests: answers by URL shape."""
    if "bad" in url:
        return 503, "down"
    if "lng=" in url:
        lng = float(url.split("lng=")[1].split("&")[0])
        if lng > 100:
            return 500, ""
        return 200, json.dumps({"province": f"P{int(lng) % 5}", "city": f"C{int(lng) % 7}"})
    if method == "POST":
        return 200, ""
    return 200, json.dumps({"value": len(url)})


def test_poll_turns_200_responses_into_rows(spark):
    eps = spark.createDataFrame([("http://svc/a", None, None), ("http://svc/bb", "POST", "{}")],
                                "url string, method string, body string")
    rows = parse_bodies(poll_once(eps, fake_fetch), "value int").select("url", "data.value").collect()
    assert sorted(map(tuple, rows)) == [("http://svc/a", 12), ("http://svc/bb", None)]


def test_poll_fails_on_other_status(spark):
    eps = spark.createDataFrame([("http://svc/bad", None, None)], "url string, method string, body string")
    with pytest.raises(Exception) as err:
        poll_once(eps, fake_fetch).collect()
    assert "503" in str(err.value)


def test_post_rows_wire_format(spark):
    df = spark.sql("select 1 as id, true as ok, date'2026-05-04' as d, "
                   "timestamp_ntz'2026-05-04 01:02:03' as t, cast(null as string) as n")
    payload = json.loads(json_payloads(df).first().payload)
    assert payload == {"id": 1, "ok": 1, "d": "2026-05-04", "t": "2026-05-04 01:02:03", "n": None}
    assert [r.status for r in post_rows(df, "http://svc/in", fake_fetch).collect()] == [200]


def test_geo_enrich_keeps_rows_and_nulls_failures(spark, small_dir):
    events, _ = app_events(spark.read.parquet(f"{small_dir}/app_log_records.parquet"))
    out = geo.enrich_places(events, "http://geo", fetch=fake_fetch)
    assert out.count() == events.count()
    bad = out.filter((F.col("longitude") > 100) & F.col("province").isNotNull()).count()
    assert bad == 0
    good = out.filter((F.col("longitude") > 0) & (F.col("longitude") <= 100)).select(
        "longitude", "province").collect()
    assert all(r.province == f"P{int(r.longitude) % 5}" for r in good)
    counts = geo.launches_by_province(events, "http://geo", fetch=fake_fetch)
    assert counts.agg(F.sum("launches")).first()[0] == events.filter("event_id = 'launch'").count()


def test_jdbc_upsert_helpers(spark):
    from tidewater.sinks.jdbc import last_per_key, merge_statement
    df = spark.createDataFrame([("u1", "d1", 5, 1), ("u1", "d1", 7, 2), ("u2", "d1", 1, 1)],
                               "user_id string, day string, amount int, seq int")
    got = sorted(map(tuple, last_per_key(df, ["user_id", "day"], "seq").collect()))
    assert got == [("u1", "d1", 7, 2), ("u2", "d1", 1, 1)]
    sql = merge_statement("daily", "daily_stage", ["user_id", "day"], ["user_id", "day", "amount"])
    assert sql.startswith("MERGE INTO daily t USING daily_stage s ON t.user_id = s.user_id")
    assert "UPDATE SET amount = s.amount" in sql


def test_poll_stream_writes_one_folder_per_trigger(spark, tmp_path):
    import time

    from tidewater.sources.http import poll_stream
    eps = spark.createDataFrame([("http://svc/a", None, None)], "url string, method string, body string")
    query = poll_stream(spark, eps, str(tmp_path / "out"), str(tmp_path / "cp"), every="1 second",
                        fetch=fake_fetch)
    try:
        deadline = time.time() + 60
        while time.time() < deadline and len(list((tmp_path / "out").glob("_batch=*/_SUCCESS"))) < 2:
            time.sleep(0.5)
    finally:
        query.stop()
    done = [str(p.parent) for p in (tmp_path / "out").glob("_batch=*/_SUCCESS")]
    polled = spark.read.option("basePath", str(tmp_path / "out")).parquet(*done)
    assert polled.select("_batch").distinct().count() >= 2
    assert {r.status for r in polled.collect()} == {200}
