import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.plans import activity as A


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_pv_uv_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert assert_same(A.activity_pv_uv(spark, d), d, A.ACTIVITY_PV_UV_SQL) > 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_running_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(A.activity_running_pv_uv(spark, d), d, A.ACTIVITY_RUNNING_PV_UV_SQL)


def test_running_small_chunks_equal_single_window(spark, odd_dir):
    events = A.activity_fields(spark.read.parquet(f"{odd_dir}/activity_lines.parquet"))
    a = A.running_pv_uv(events, chunk_size=3).collect()
    b = A.running_pv_uv(events, chunk_size=None).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_validate_and_csv_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(A.activity_lines_validate(spark, d), d, A.ACTIVITY_LINES_VALIDATE_SQL)
    assert_same(A.activity_csv_drop_malformed(spark, d), d, A.ACTIVITY_CSV_DROP_MALFORMED_SQL)


def test_fixture_case(spark):
    # Seven lines: one user views three times and joins twice, another does each once.
    rows = [("f", i, line) for i, line in enumerate(
        ["u1,A1,view", "u1,A1,view", "u1,A1,view", "u1,A1,join", "u1,A1,join",
         "u2,A1,view", "u2,A1,join"])]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {(r.event, r.pv, r.uv) for r in A.pv_uv(A.activity_fields(lines)).collect()}
    assert got == {("view", 4, 2), ("join", 3, 2)}


def test_uv_approx_within_bounds(spark, odd_dir):
    exact = {(r.activity, r.event): r.uv for r in A.activity_pv_uv(spark, odd_dir).collect()}
    for r in A.activity_uv_approx(spark, odd_dir).collect():
        e = exact[(r.activity, r.event)]
        assert abs(r.uv_approx - e) <= (2 if e < 40 else 0.05 * e)


def test_odd_lines(spark):
    # Made-up lines covering the odd shapes: BOM, spaces, case, short and long rows.
    rows = [("f", 1, "﻿u1,A1,view"), ("f", 2, ""), ("f", 3, "# note"),
            ("f", 4, " u2 , A1 ,VIEW "), ("f", 5, "u3,A1"), ("f", 6, "u4,A1,view,x"),
            ("f", 7, ",A1,view"), ("f", 8, "u5,A1,dance")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    v = {r.line_no: (r.status, r.uid, r.event, r.reason)
         for r in A.validate_lines(lines).collect()}
    assert v[1] == ("ok", "u1", "view", None)
    assert v[4] == ("ok", "u2", "view", None)
    assert v[5][3] == "field_count" and v[6][3] == "field_count"
    assert v[7][3] == "empty_field" and v[8][3] == "unknown_event"
    csv = {r.line_no: (r.uid, r.event) for r in A.csv_three_fields(lines).collect()}
    assert set(csv) == {1, 4, 7, 8}
    assert csv[7] == (None, "view") and csv[4] == (" u2 ", "VIEW ")
    pv = A.activity_fields(lines).filter(F.col("line_no") == 1).first()
    assert pv.uid == "﻿u1"
