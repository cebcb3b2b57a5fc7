import pytest

from tests.oracle import assert_same
from tidewater.plans import cdc as C
from tidewater.plans import trade as TR

CASES = [
    (C.cdc_decode, C.CDC_DECODE_SQL),
    (C.cdc_members_typed, C.CDC_MEMBERS_TYPED_SQL),
    (C.cdc_simplify, C.CDC_SIMPLIFY_SQL),
    (C.cdc_mirror_scores, C.CDC_MIRROR_SCORES_SQL),
    (C.cdc_avg_score_by_gender, C.CDC_AVG_SCORE_BY_GENDER_SQL),
    (C.cdc_top2_per_gender, C.CDC_TOP2_PER_GENDER_SQL),
    (C.cdc_ordered_feed, C.CDC_ORDERED_FEED_SQL),
    (C.cdc_sync_database, C.CDC_SYNC_DATABASE_SQL),
    (C.change_key_value_columns, C.CHANGE_KEY_VALUE_COLUMNS_SQL),
    (TR.trade_upsert_mirror, TR.TRADE_UPSERT_MIRROR_SQL),
    (TR.trade_delete_flag, TR.TRADE_DELETE_FLAG_SQL),
    (TR.trade_change_encode, TR.TRADE_CHANGE_ENCODE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_balance_decoding(spark):
    from pyspark.sql import functions as F
    from tidewater.operators.cdc import signed_decimal_from_base64
    df = spark.createDataFrame([("AQ==",), ("/w==",), ("ALEb",), (None,)], "b string")
    got = [r[0] for r in df.select(signed_decimal_from_base64(F.col("b"))).collect()]
    assert [None if g is None else float(g) for g in got] == [0.01, -0.01, 453.39, None]
