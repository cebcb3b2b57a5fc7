"""Incrementally kept joins and aggregations equal the batch result after every batch."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tests.slices import read_slices, stage_slices
from tidewater.plans import cdc
from tidewater.sinks import keyed
from tidewater.streaming import changes


@pytest.mark.parametrize("slices", [1, 3])
def test_mean_scores_follow_updates_and_deletes(spark, odd_dir, tmp_path, slices):
    work = str(tmp_path)
    feed = spark.read.parquet(f"{odd_dir}/change_records.parquet")
    stage_slices(feed, ["topic", "kafka_partition", "kafka_offset"], f"{work}/in", slices)
    # The first part arrives a second time at the end.
    spark.read.parquet(f"{work}/in/slice-00000").write.parquet(f"{work}/in/slice-99999")
    changes.score_sums_stream(read_slices(spark, f"{work}/in", feed.schema), f"{work}/t", f"{work}/cp", base_every=2)
    assert_same(changes.mean_scores(spark, f"{work}/t"), odd_dir, cdc.CDC_AVG_SCORE_BY_GENDER_SQL)


@pytest.mark.parametrize("by_seq", [False, True])
def test_a_base_replaces_the_batches_before_it(spark, tmp_path, by_seq):
    path = str(tmp_path / "t")
    schema = "k int, v string, _seq int, _deleted boolean"
    batches = [[(1, "a", 1, False), (2, "b", 2, False), (3, "c", 3, False)], [(1, "A", 4, False), (2, None, 5, True)],
               [(2, "late", 1, False), (4, "d", 6, False)]]
    for i, rows in enumerate(batches):
        keyed.write_batch(spark.createDataFrame(rows, schema), path, i)
        plain = sorted(map(tuple, keyed.read_current(spark, path, ["k"], by_seq).collect()))
        if i == 1:
            keyed.write_current_base(spark, path, ["k"], 1, by_seq)
            assert sorted(map(tuple, keyed.read_current(spark, path, ["k"], by_seq).collect())) == plain
    assert plain == [(1, "A"), *([] if by_seq else [(2, "late")]), (3, "c"), (4, "d")]
    read = keyed.read_log(spark, path).select(F.input_file_name()).distinct().collect()
    assert len(read) >= 2 and not any("_batch=0" in f[0] or "_batch=1" in f[0] for f in read)
    assert sorted(map(tuple, keyed.read_current(spark, path, ["k"], by_seq, before=1).collect())) == [(1, "a"), (2, "b"), (3, "c")]
