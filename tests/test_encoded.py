"""Encoded values, range reads and the scores history on small made-up rows."""

import base64
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.functions.encoded import signed_integer
from tidewater.operators.cdc import signed_decimal_from_base64
from tidewater.plans import cdc
from tidewater.plans.order_documents import orders_from_documents
from tidewater.sources.ranges import read_key_ranges, store_by_key


def test_signed_integers_of_every_length(spark):
    values = [0, 1, -1, 127, -128, 255, 2 ** 63 - 1, -2 ** 63, 2 ** 63, -2 ** 64 - 5, 10 ** 30, -10 ** 30]
    rows = [(i, base64.b64encode(v.to_bytes((v.bit_length() // 8) + 1, "big", signed=True)).decode())
            for i, v in enumerate(values)]
    got = spark.createDataFrame(rows, "i int, b string").select("i", signed_integer(F.col("b")).alias("v"))
    assert [int(r.v) for r in got.orderBy("i").collect()] == values


def test_decimal_beyond_its_precision_is_null(spark):
    texts = [base64.b64encode(v.to_bytes(n, "big", signed=True)).decode()
             for v, n in ((-1, 8), (2 ** 70, 9), (1, 20))]
    got = spark.createDataFrame([(t,) for t in texts], "b string").select(signed_decimal_from_base64(F.col("b")))
    assert [r[0] for r in got.collect()] == [Decimal("-0.01"), None, None]


def test_ranges_cover_every_row_once(spark, tmp_path):
    rows = spark.createDataFrame([(None,), (1,), (1,), (5,), (10 ** 15,), (-7,)], "k long")
    store_by_key(rows, str(tmp_path / "t"), "k")
    got = [r.k for r in read_key_ranges(spark, str(tmp_path / "t"), "k", ranges=4).collect()]
    assert sorted(got, key=str) == sorted([None, 1, 1, 5, 10 ** 15, -7], key=str)
    store_by_key(rows.limit(0), str(tmp_path / "none"), "k")
    assert read_key_ranges(spark, str(tmp_path / "none"), "k").count() == 0


def test_order_documents_load_by_declared_schema(spark, tmp_path):
    (tmp_path / "orders.json").write_text(
        '{"id":1,"buyer":{"user":"u","status":null},"payments":[{"name":"9","info":{"money":50,"ts":1}}]}\n'
        '{"id":2,"buyer":{"user":null,"status":"NEW"},"payments":[]}\n')
    got = sorted(map(tuple, orders_from_documents(spark, str(tmp_path)).collect()))
    assert got == [(1, "u", None, 1, "9", "50", None, None), (2, None, "NEW", 0, None, None, None, None)]


def test_scores_history_equals_sql_and_ends_at_the_mirror(spark):
    for tables in ("sf0.001", "odd"):
        root = os.path.join(os.environ["TEST_DATA_DIR"], tables)
        history = cdc.cdc_scores_history(spark, root)
        assert assert_same(history, root, cdc.CDC_SCORES_HISTORY_SQL) > 0
        assert_same(history.filter("is_current").select("id", "name", "gender", "score"), root,
                    cdc.CDC_MIRROR_SCORES_SQL)
