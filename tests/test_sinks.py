import glob
import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators.cdc import changelog, current_images, envelopes
from tidewater.plans import cdc as C
from tidewater.plans import sensor as S
from tidewater.plans import trade as TR
from tidewater.plans import video as V
from tidewater.plans import words as W


def test_rolled_files_respect_row_limit(spark, small_dir, tmp_path):
    out = str(tmp_path / "rolled")
    W.word_count_rolling_files(spark, small_dir, out=out, max_rows=37)
    sizes = [sum(1 for _ in open(f, encoding="utf-8")) for f in glob.glob(f"{out}/part-*")]
    assert sizes and max(sizes) <= 37


def test_buckets_colocate_each_sensor(spark, odd_dir, tmp_path):
    df = S.sensor_bucket_layout(spark, odd_dir, out=str(tmp_path / "b"))
    per_id = df.groupBy("id").agg(F.countDistinct("bucket").alias("n"),
                                  F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    assert per_id.filter("n > 1 or lo < 0 or hi > 15").count() == 0
    assert df.count() == spark.read.parquet(f"{odd_dir}/sensor_readings.parquet").count()


def test_rebalance_gives_even_partitions(spark, small_dir):
    df = S.sensor_rebalance(spark, small_dir)
    sizes = df.groupBy(F.spark_partition_id().alias("p")).count().collect()
    total = sum(r["count"] for r in sizes)
    assert len(sizes) == 8
    assert all(abs(r["count"] - total / 8) <= total / 8 * 0.1 + 1 for r in sizes)


def test_trade_envelopes_round_trip(spark, odd_dir):
    env = TR.trade_change_encode(spark, odd_dir)
    records = env.select(F.col("envelope").alias("msg_value"),
                         F.lit(0).alias("kafka_partition"), "kafka_offset")
    # Envelopes carry no source block; the offset is their position.
    schema = "before map<string,string>, after map<string,string>, op string"
    parsed = records.withColumn("e", F.from_json("msg_value", schema))
    rows = parsed.select(
        F.col("e.op").alias("op"), "kafka_offset",
        F.coalesce(F.col("e.after"), F.col("e.before"))["prd_code"].alias("prd_code"),
        F.col("e.after").alias("after"))
    last = rows.groupBy("prd_code").agg(F.max_by(F.struct("op", "after"), "kafka_offset").alias("l"))
    applied = sorted((r.prd_code, r.l.after["trans_date"], r.l.after["total_amount"],
                      r.l.after["turnover_amount"])
                     for r in last.collect() if r.l.op != "d")
    mirror = sorted((r.prd_code, r.trans_date, r.total_amount, r.turnover_amount)
                    for r in TR.trade_upsert_mirror(spark, odd_dir).collect())
    assert applied == mirror


def test_topic_values_parse_back_to_rows(spark, odd_dir):
    back = V.plays_to_topic(spark, odd_dir).collect()
    plays = {r.play_id: r.asDict() for r in spark.read.parquet(f"{odd_dir}/video_plays.parquet").collect()}
    assert len(back) == len(plays)
    for m in back:
        value = json.loads(m.value)
        assert set(value) == {"play_id", "vid", "uid", "start_time", "country"}
        assert value == plays[int(m.key)]


def test_sync_refuses_table_without_key(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/change_records.parquet").withColumn(
        "msg_key", F.lit(None).cast("string"))
    with pytest.raises(ValueError):
        C.sync_database(feed, str(tmp_path / "sync"))


def test_replaying_changes_leaves_mirror_unchanged(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/change_records.parquet")
    once = current_images(changelog(envelopes(feed)), ["table_name", "row_id"])
    twice = current_images(changelog(envelopes(feed.unionByName(feed))), ["table_name", "row_id"])
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))


def test_topic_refuses_updating_rows(spark):
    from tidewater.sinks.topic import refuse_updating
    changes = spark.createDataFrame([("+I", 1), ("-U", 1), ("+U", 2)], "op string, cnt long")
    with pytest.raises(ValueError):
        refuse_updating(changes)
    refuse_updating(changes.filter("op = '+I'"))
