"""Records at the edge of what their formats allow, made up for the tests."""

from pyspark.sql import functions as F

from tidewater.functions.text import words_on_space
from tidewater.plans.activity import csv_three_fields
from tidewater.plans.purchases import dim_stats
from tidewater.sources.app_log import app_events, parsed_app_log


def test_carriage_return_after_a_space_is_a_word(spark):
    df = spark.createDataFrame([("a \r",), ("b  ",)], "text string")
    assert [r[0] for r in df.select(words_on_space(F.col("text"))).collect()] == [["a", "\r"], ["b"]]


def test_quoted_comma_stays_in_its_field(spark):
    lines = ['"a,b",c,d', "a,b", "a,b,c", "a,b,c,d", "", "#a,b,c"]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no bigint, line string")
    assert sorted(tuple(r)[1:] for r in csv_three_fields(df).collect()) == [(0, "a,b", "c", "d"), (2, "a", "b", "c")]


def test_odd_properties_leave_the_message_good(spark):
    values = ['{"deviceId":"d","properties":"x"}', '{"properties":[]}', '{"properties":{"k":"v","n":1}}', '{"a":1', "[]"]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset bigint, msg_value string")
    good, bad = app_events(df)
    assert {r["kafka_offset"]: r["properties"] for r in good.collect()} == {0: {}, 1: {}, 2: {"k": "v", "n": "1"}}
    assert sorted(r["kafka_offset"] for r in bad.collect()) == [3, 4]
    assert parsed_app_log(df).count() == 3


def test_integer_mean_is_exact(spark):
    df = spark.createDataFrame([(1, 9007199254740993), (2, -7), (2, 2), (3, None)], "dim bigint, price bigint")
    assert {r["dim"]: r["avg_price_int"] for r in dim_stats(df).collect()} == {1: 9007199254740993, 2: -2, 3: None}
