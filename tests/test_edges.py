"""Empty inputs and events exactly on a time bound."""

from pyspark.sql import functions as F

from tidewater.operators.running import Prefix, running
from tidewater.plans import activity as A
from tidewater.plans import chat as CH
from tidewater.plans import login as LG
from tidewater.plans import purchases as P

LOGINS = "log_offset long, user_id string, ip string, event_type string, event_time long"


def test_empty_inputs_give_empty_results(spark):
    lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert A.pv_uv(A.activity_fields(lines)).count() == 0
    assert A.running_pv_uv(A.activity_fields(lines)).count() == 0
    logins = spark.createDataFrame([], LOGINS)
    assert LG.consecutive_failures(logins).count() == 0
    assert LG.failure_timer(logins).count() == 0
    purchases = spark.createDataFrame([], "dim long, user_id long, price long, row_time timestamp_ntz")
    assert P.cumulative_windows(purchases).count() == 0
    assert P.bucketed_daily(purchases).count() == 0
    empty = spark.createDataFrame([], "k string, seq long, v long")
    assert running(empty, ["k"], ["seq"], [Prefix("s", "sum", F.col("v"))],
                   chunk=F.floor(F.col("seq") / 4)).count() == 0


def test_three_failures_need_strictly_less_than_five_seconds(spark):
    # Made-up logins: a run spanning exactly 5 s, then one spanning 4 s.
    rows = [(1, "u", "a", "fail", 100), (2, "u", "b", "fail", 102), (3, "u", "c", "fail", 105),
            (4, "u", "d", "fail", 200), (5, "u", "e", "fail", 202), (6, "u", "f", "fail", 204)]
    got = [(r.first_offset, r.ip1, r.ip3) for r in
           LG.consecutive_failures(spark.createDataFrame(rows, LOGINS)).collect()]
    assert got == [(4, "d", "f")]


def test_keyword_burst_bound_is_strict(spark):
    # Made-up chat: the fifth keyword exactly 10 s after the first does not match.
    rows = [(i, "r", "u", None, "TMD", 1_000 + 2_500 * i) for i in range(5)]
    df = spark.createDataFrame(rows, "msg_id long, room_id string, user_id string, ip string, "
                                     "msg string, ts long")
    assert CH.keyword_bursts(df).count() == 0
    closer = df.withColumn("ts", F.when(F.col("msg_id") == 4, F.col("ts") - 1).otherwise(F.col("ts")))
    assert CH.keyword_bursts(closer).count() == 1
