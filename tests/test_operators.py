import pytest
from pyspark.sql import functions as F

from tidewater.operators.running import Prefix, running, with_previous
from tidewater.operators.sequence import number_rows


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_number_rows_is_consecutive_per_group(spark, parts):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 1000).alias("o"))
    out = number_rows(df, ["o"], by=["g"], partitions=parts).collect()
    for g in range(3):
        rows = sorted((r.o, r.seq) for r in out if r.g == g)
        assert [s for _, s in rows] == list(range(1, len(rows) + 1))


def test_running_chunked_equals_single_window(spark):
    # Made-up skewed keys: key "hot" holds most rows, one key is null.
    rows = [("hot" if i % 5 else ("cold" if i % 2 else None), i, (i * 37) % 11 or None)
            for i in range(400)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    specs = [Prefix("s", "sum", F.col("v")), Prefix("c", "count", F.lit(1)),
             Prefix("m", "max", F.col("v")), Prefix("f", "min", F.struct("seq", "v"))]
    for inclusive in (True, False):
        a = running(df, ["k"], ["seq"], specs, chunk=F.floor(F.col("seq") / 13), inclusive=inclusive)
        b = running(df, ["k"], ["seq"], specs, chunk=None, inclusive=inclusive)
        key = lambda r: r.seq
        assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_with_previous_matches_lag(spark):
    rows = [("a" if i % 3 else "b", i * 2, i) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = {r.o: r.prev_v for r in with_previous(df, ["k"], "o", ["v"],
                                               chunk=F.floor(F.col("o") / 9)).collect()}
    last = {}
    for k, o, v in rows:
        assert got[o] == last.get(k)
        last[k] = v
