import json

import pytest
from pyspark.sql import functions as F

from tidewater.functions.json import explode_json_array
from tidewater.functions.sql import register_sql_functions
from tidewater.functions.text import json_field_text
from tidewater.sources.generated import Field, generate
from tidewater.sources.jsonl import read_json_lines

SCHEMA = ("id INT, name STRUCT<nick: STRING, formal: STRING, height: INT>, "
          "tags MAP<STRING, STRING>, friends ARRAY<STRUCT<name: STRING, info: MAP<STRING, STRING>>>")


def _write(tmp_path, lines):
    path = tmp_path / "in.json"
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def test_json_lines_nested_and_error_modes(spark, tmp_path):
    # Made-up people records; the third line is deliberately truncated.
    lines = [json.dumps({"id": 1, "name": {"nick": "a", "formal": "A", "height": 170},
                         "tags": {"k": 1}, "friends": [{"name": "b", "info": {"x": "1"}}]}),
             json.dumps({"id": 2, "name": {"nick": "c"}}),
             '{"id": 3, "name": {"ni']
    path = _write(tmp_path, lines)
    rows = read_json_lines(spark, path, SCHEMA, "drop").orderBy("id").collect()
    assert [r.id for r in rows] == [1, 2]
    assert rows[0].name.height == 170 and rows[0].tags == {"k": "1"}
    assert rows[0].friends[0].info["x"] == "1" and rows[1].friends is None
    first = read_json_lines(spark, path, SCHEMA, "drop").select(
        F.try_element_at("friends", F.lit(1))["info"]["x"].alias("x"),
        F.try_element_at("friends", F.lit(2)).alias("missing")).orderBy("x").collect()
    assert [r.x for r in first] == [None, "1"] and all(r.missing is None for r in first)
    assert read_json_lines(spark, path, SCHEMA, "null").count() == 3
    with pytest.raises(Exception):
        read_json_lines(spark, path, SCHEMA, "fail").collect()


def test_generated_table_is_seeded_and_bounded(spark):
    fields = [Field("dim", "int", 1, 8), Field("user_id", "int", 1, 100_000), Field("tag", "string", length=5)]
    a = generate(spark, 1000, fields, seed=7, partitions=4)
    b = generate(spark, 1000, fields, seed=7, partitions=2)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    stats = a.agg(F.min("dim"), F.max("dim"), F.min(F.length("tag")), F.count("*")).first()
    assert stats[0] >= 1 and stats[1] <= 8 and stats[2] == 5 and stats[3] == 1000


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql("select add_suffix(null) a, add_suffix('u1') b, concat_fields('u', null) c, "
                    "json_field('{\"k\": 5}', 'k') d, json_field('{\"k\": 5}', 'z') e, "
                    "format_time(timestamp'2026-05-04 01:02:03') f").first()
    assert tuple(row) == ("null_suffix", "u1_suffix", "u,null", "5", "", "2026-05-04 01:02:03")


def test_explode_json_array_inner_and_outer(spark):
    # Made-up app usage lines: one with two packages, one with none.
    usage = [(1, json.dumps({"userId": 1, "data": [{"package": "p1", "activetime": 120000},
                                                  {"package": "p2", "activetime": 80000}]})),
             (2, json.dumps({"userId": 2, "data": []}))]
    df = spark.createDataFrame(usage, "k int, line string")
    inner = explode_json_array(df, "line", "$.data", "package STRING, activetime INT")
    assert sorted(r.activetime for r in inner.collect()) == [80000, 120000]
    outer = explode_json_array(df, "line", "$.data", "package STRING, activetime INT", outer=True)
    assert sorted((r.k, r.activetime) for r in outer.collect() if r.k == 2) == [(2, None)]
    assert df.select(json_field_text(F.col("line"), "missing").alias("m")).first().m == ""


def test_generated_stream_emits_bounded_fields(spark, tmp_path):
    import time

    from tidewater.sources.generated import rate_stream
    fields = [Field("dim", "int", 1, 8), Field("tag", "string", length=4)]
    generated = rate_stream(spark, 20, fields, seed=3)
    query = (generated.writeStream.format("parquet")
             .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "cp"))
             .trigger(processingTime="1 second").start())
    rows = []
    try:
        deadline = time.time() + 60
        while time.time() < deadline and not rows:
            time.sleep(1)
            if (tmp_path / "out" / "_spark_metadata").exists():
                rows = spark.read.schema(generated.schema).parquet(str(tmp_path / "out")).collect()
    finally:
        query.stop()
    assert rows and all(1 <= r.dim <= 8 and len(r.tag) == 4 for r in rows)
