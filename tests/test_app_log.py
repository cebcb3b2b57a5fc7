import pytest

from tests.oracle import assert_same
from tidewater.plans import app_log as L

CASES = [
    (L.app_log_ingest, L.APP_LOG_INGEST_SQL),
    (L.launches_by_os, L.LAUNCHES_BY_OS_SQL),
    (L.new_device_flag, L.NEW_DEVICE_FLAG_SQL),
    (L.daily_new_devices, L.DAILY_NEW_DEVICES_SQL),
    (L.daily_product_views, L.DAILY_PRODUCT_VIEWS_SQL),
    (L.product_views_kv_sink, L.PRODUCT_VIEWS_KV_SINK_SQL),
    (L.page_window_counts, L.PAGE_WINDOW_COUNTS_SQL),
    (L.topn_pages_sliding, L.TOPN_PAGES_SLIDING_SQL),
    (L.topic_header_sdk, L.TOPIC_HEADER_SDK_SQL),
    (L.app_log_headers_exploded, L.APP_LOG_HEADERS_EXPLODED_SQL),
    (L.app_log_headers_outer, L.APP_LOG_HEADERS_OUTER_SQL),
    (L.app_log_json_fields, L.APP_LOG_JSON_FIELDS_SQL),
    (L.app_event_counts, L.APP_EVENT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_launch_totals_are_sums(spark, odd_dir):
    rows = L.launches_by_os(spark, odd_dir).collect()
    for flag in {r.is_new for r in rows}:
        total = [r.launches for r in rows if r.level == "all" and r.is_new == flag]
        parts = sum(r.launches for r in rows if r.level == "os" and r.is_new == flag)
        assert total == [parts]


def test_one_first_per_device(spark, odd_dir):
    df = L.new_device_flag(spark, odd_dir)
    bad = (df.groupBy("device_type", "device_id").sum("is_first")
           .filter("`sum(is_first)` <> 1").count())
    assert bad == 0
