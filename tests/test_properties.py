"""Properties on generated inputs: chunking and partitioning never change results."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.running import Prefix, running
from tidewater.operators.sequence import number_rows

ROWS = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
                          st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def fold(rows):
    """Running sum, count and max per key, computed directly."""
    state, out = {}, {}
    for seq, (key, value) in enumerate(rows):
        s, c, m = state.get(key, (None, 0, None))
        if value is not None:
            s = value if s is None else s + value
            m = value if m is None else max(m, value)
        c += 1
        state[key] = (s, c, m)
        out[seq] = (s, c, m)
    return out


@SETTINGS
@given(rows=ROWS, chunk=st.integers(1, 9), parts=st.integers(1, 5))
def test_running_matches_fold(spark, rows, chunk, parts):
    df = spark.createDataFrame([(k, i, v) for i, (k, v) in enumerate(rows)],
                               "k string, seq long, v long").repartition(parts)
    out = running(df, ["k"], ["seq"], [Prefix("s", "sum", F.col("v")), Prefix("c", "count", F.lit(1)),
                                       Prefix("m", "max", F.col("v"))],
                  chunk=F.floor(F.col("seq") / chunk))
    got = {r.seq: (r.s, r.c, r.m) for r in out.collect()}
    assert got == fold(rows)


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 6))
def test_numbering_is_dense_whatever_the_partitions(spark, rows, parts):
    df = spark.createDataFrame([(k, (i * 7919) % 1000003) for i, (k, _) in enumerate(rows)],
                               "k string, o long")
    out = number_rows(df, ["o"], by=["k"], partitions=parts).collect()
    for key in {r.k for r in out}:
        seqs = [r.seq for r in sorted((r for r in out if r.k == key), key=lambda r: r.o)]
        assert seqs == list(range(1, len(seqs) + 1))
