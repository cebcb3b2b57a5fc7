"""Small worked cases with hand-computed results."""
from tidewater.plans import sensor as S

READINGS = "recv_seq long, id string, ts long, vc int"


def test_reduce_sums_levels_and_keeps_latest_time(spark):
    # Made-up readings 1, 11, 21 of one sensor.
    df = spark.createDataFrame([(1, "s1", 1, 1), (2, "s1", 11, 11), (3, "s1", 21, 21)], READINGS)
    got = [(r.ts, r.vc_sum) for r in S.running_reduce(df).orderBy("recv_seq").collect()]
    assert got == [(1, 1), (11, 12), (21, 33)]


def test_running_max_keeps_first_reading_and_max_by_keeps_whole_row(spark):
    # Made-up readings (ts, vc) = (1, 1) then (11, 11).
    df = spark.createDataFrame([(1, "s1", 1, 1), (2, "s1", 11, 11)], READINGS)
    last_max = S.running_max(df).orderBy("recv_seq").collect()[-1]
    assert (last_max.first_ts, last_max.vc_max) == (1, 11)
    last_by = S.running_max_by(df).orderBy("recv_seq").collect()[-1]
    assert (last_by.max_ts, last_by.max_vc) == (11, 11)


def test_busy_bucket_is_written_by_several_tasks(spark, tmp_path):
    # Made-up readings, two thirds of them from one sensor.
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        S.write_bucketed(spark.range(0, 200000, 1, 16).selectExpr(
            "id as recv_seq", "if(id % 3 > 0, 'busy', string(id)) as id", "id as ts", "1 as vc"), str(tmp_path / "b"))
    finally:
        spark.conf.set(size, before)
    assert max(len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "b").glob("bucket=*")) > 1
    assert spark.read.parquet(str(tmp_path / "b")).count() == 200000
