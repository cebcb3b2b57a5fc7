"""Jobs over the captured change feed of the ``shop`` database.

The feed mixes the ``scores`` and ``members`` tables.  Jobs decode it into a
changelog, keep mirrors of the tables current (deletes included), aggregate
and rank over the mirrors, and replicate every captured table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.cdc import (changelog, current_images, envelopes,
                                     signed_decimal_from_base64)
from tidewater.operators.running import Prefix, running
from tidewater.operators.sequence import number_rows
from tidewater.session import scratch_path
from tidewater.sinks import keyed
from tidewater.sources.tables import read_table


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_records")


def decode(records: DataFrame) -> DataFrame:
    """Changelog rows with the table and the image as a string map."""
    rows = changelog(envelopes(records))
    return rows.select("kafka_partition", "kafka_offset", "topic", "kind", "table_name",
                       "row_id", "image")


def cdc_decode(spark: SparkSession, root: str) -> DataFrame:
    """``kafka_partition, kafka_offset, topic, kind, table_name, row_id, image``: the changelog rows."""
    return decode(_feed(spark, root))


def members_typed(records: DataFrame) -> DataFrame:
    """Typed member images of r, c and u envelopes (after image)."""
    env = envelopes(records).filter((F.col("e.source.table") == "members")
                                    & F.col("e.op").isin("r", "c", "u"))

    def field(name: str) -> F.Column:
        return F.try_element_at("e.after", F.lit(name))

    return env.select(
        "kafka_partition", "kafka_offset",
        field("id").try_cast("long").alias("id"), field("nick").alias("nick"),
        field("age").try_cast("int").alias("age"),
        F.date_from_unix_date(field("birthday").try_cast("int")).alias("birthday"),
        F.timestamp_micros(field("created_at").try_cast("long")).alias("created_at"),
        signed_decimal_from_base64(field("balance")).alias("balance"),
        F.when(field("is_vip") == "1", True).when(field("is_vip") == "0", False).alias("is_vip"))


def cdc_members_typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed member images (dates, instants, decimals, flags) of r, c and u envelopes."""
    return members_typed(_feed(spark, root))


def simplify(records: DataFrame) -> DataFrame:
    """Each envelope as db, table, op name and before/after JSON ({} when absent)."""
    env = envelopes(records)
    parts = F.split("topic", r"\.", -1)
    op_name = (F.when(F.col("e.op").isin("r", "c"), "insert")
               .when(F.col("e.op") == "u", "update").otherwise("delete"))

    def image(name: str) -> F.Column:
        text = F.get_json_object("msg_value", f"$.{name}")
        return F.when(F.col(f"e.{name}").isNotNull(), text).otherwise(F.lit("{}"))

    return env.select("kafka_partition", "kafka_offset",
                      F.try_element_at(parts, F.lit(2)).alias("db"),
                      F.try_element_at(parts, F.lit(3)).alias("table_name"),
                      op_name.alias("op_name"), image("before").alias("before"),
                      image("after").alias("after"))


def cdc_simplify(spark: SparkSession, root: str) -> DataFrame:
    """``kafka_partition, kafka_offset, db, table_name, op_name, before, after`` per envelope."""
    return simplify(_feed(spark, root))


def current_rows(records: DataFrame) -> DataFrame:
    """Current image per (table, id) after applying the whole feed."""
    return current_images(changelog(envelopes(records)), ["table_name", "row_id"])


def score_columns(image: str = "image", id_col: str = "row_id") -> list[F.Column]:
    """Typed ``id, name, gender, score`` of a scores row image held as a string map."""
    def field(name: str) -> F.Column:
        return F.try_element_at(image, F.lit(name))
    return [F.col(id_col).alias("id"), field("name").alias("name"),
            field("gender").alias("gender"), field("score").try_cast("double").alias("score")]


def scores_mirror(records: DataFrame) -> DataFrame:
    """The current ``scores`` table: id, name, gender, score."""
    cur = current_rows(records).filter(F.col("table_name") == "scores")
    return cur.select(*score_columns())


def cdc_mirror_scores(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The scores mirror written as a table keyed by id and read back.

    Rows carry their source position as the upsert sequence, so applying the
    same changes again leaves the table unchanged.
    """
    table = table or scratch_path(spark, "cdc_mirror_scores")
    cur = current_rows(_feed(spark, root)).filter(F.col("table_name") == "scores")
    rows = cur.select(*score_columns(), F.col("change_pos").alias(keyed.SEQ))
    keyed.write_batch(rows, table, 0)
    return keyed.read_current(spark, table, ["id"], by_seq=True).select("id", "name", "gender", "score")


def scores_history(records: DataFrame, chunk_bytes: int = 1 << 24) -> DataFrame:
    """Every version of each scores row with the time span in which it was valid.

    A row's changes are numbered along the binlog, in parallel stretches of
    ``chunk_bytes``; a version ends where the change with the next number begins.
    """
    op = F.col("e.op")
    changes = (envelopes(records).filter(F.col("e.source.table") == "scores")
               .select("e.source.file", "e.source.pos", "e.source.row", "e.source.ts_ms", op.alias("op"),
                       F.when(op == "d", F.col("e.before")).otherwise(F.col("e.after")).alias("image"))
               .dropDuplicates(["file", "pos", "row"])
               .withColumn("id", F.try_element_at("image", F.lit("id")).try_cast("long")))
    numbered = running(changes, ["id"], ["file", "pos", "row"],
                       [Prefix("change", "count", F.lit(1)),
                        Prefix("version", "count", F.when(F.col("op") != "d", 1))],
                       chunk=F.struct("file", F.floor(F.col("pos") / chunk_bytes).alias("part")))
    following = numbered.select("id", (F.col("change") - 1).alias("change"), F.col("ts_ms").alias("valid_to"),
                                F.lit(True).alias("followed"))
    return (numbered.join(following, ["id", "change"], "left").filter("op <> 'd'")
            .select(F.col("id"), F.col("version").cast("int"), *score_columns(id_col="id")[1:],
                    F.col("ts_ms").alias("valid_from"), "valid_to", F.col("followed").isNull().alias("is_current")))


def cdc_scores_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The scores history, written as a table and read back."""
    table = table or scratch_path(spark, "cdc_scores_history")
    scores_history(_feed(spark, root)).write.mode("errorifexists").parquet(table)
    return spark.read.parquet(table)


def avg_score_by_gender(scores: DataFrame) -> DataFrame:
    return scores.groupBy("gender").agg(F.count(F.lit(1)).alias("students"),
                                        F.avg("score").alias("avg_score"))


def cdc_avg_score_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """``gender, students, avg_score`` over the current scores rows."""
    return avg_score_by_gender(scores_mirror(_feed(spark, root)))


def top_names_per_gender(scores: DataFrame, n: int = 2) -> DataFrame:
    """Names with the highest total score per gender; ties by name."""
    totals = scores.groupBy("gender", "name").agg(F.sum("score").alias("total"))
    w = Window.partitionBy("gender").orderBy(F.desc("total"), "name")
    ranked = totals.withColumn("name_rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("name_rank") <= n).select("gender", "name_rank", "name", "total")


def cdc_top2_per_gender(spark: SparkSession, root: str) -> DataFrame:
    """``gender, name_rank, name, total``: the two names with the highest total score."""
    return top_names_per_gender(scores_mirror(_feed(spark, root)))


def ordered_feed(records: DataFrame) -> DataFrame:
    """Per table, de-duplicated changes numbered from 1: snapshot rows first."""
    env = envelopes(records)
    rows = env.select(F.col("e.source.table").alias("table_name"),
                      F.col("e.op").alias("op"),
                      F.coalesce(F.try_element_at("e.after", F.lit("id")),
                                 F.try_element_at("e.before", F.lit("id")))
                      .try_cast("long").alias("id"),
                      (F.col("e.op") == "r").alias("is_snapshot"),
                      F.col("e.source.file").alias("_file"), F.col("e.source.pos").alias("_pos"),
                      F.col("e.source.row").alias("_row"))
    unique = rows.dropDuplicates(["table_name", "_file", "_pos", "_row"])
    unique = unique.withColumn("_later", (~F.col("is_snapshot")).cast("int"))
    numbered = number_rows(unique, ["_later", "_file", "_pos", "_row"], by=["table_name"])
    return numbered.select("table_name", "seq", "op", "id", "is_snapshot")


def cdc_ordered_feed(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, seq, op, id, is_snapshot``: each table's de-duplicated feed, snapshot first."""
    return ordered_feed(_feed(spark, root))


def sync_database(records: DataFrame, out: str, name: str = "sink_%s") -> DataFrame:
    """Replicate every table of the feed into its own target ``sink_<table>``.

    Tables and their key columns are discovered from the feed (the key is the
    set of fields of the message key; a table without one is an error, a single
    message that lost its key is not, since the row image holds the id).  The
    decoded current state of all tables is staged once, partitioned by
    table; each target then reads only its own partition, takes its columns
    from the union of its image fields and is written as its own table.
    Returns ``(target, id)`` of every row present at the end.
    """
    spark = records.sparkSession
    env = envelopes(records)
    keys = (env.groupBy(F.col("e.source.table").alias("table_name"))
            .agg(F.collect_set(F.json_object_keys("msg_key")).alias("key_sets")))
    # One row per captured table: the table layout, not the data.
    layout = {r.table_name: r.key_sets for r in keys.collect()}
    for table, key_sets in layout.items():
        if not key_sets or any(not k for k in key_sets):
            raise ValueError(f"table {table} has changes without a key; cannot replicate it")
        if len({tuple(k) for k in key_sets}) != 1 or list(key_sets[0]) != ["id"]:
            raise ValueError(f"table {table} must be keyed by id, found {key_sets}")
    staged_path = f"{out}/_staged"
    state = current_images(changelog(env), ["table_name", "row_id"])
    state.write.mode("errorifexists").partitionBy("table_name").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    columns = (staged.select("table_name", F.explode(F.map_keys("image")).alias("c"))
               .groupBy("table_name").agg(F.sort_array(F.collect_set("c")).alias("cols")))
    # One row per table with its column names; each table is then written
    # from its own partition of the staged state.
    tables = [(name % r.table_name, r.table_name, r.cols) for r in columns.collect()]

    def write_target(target: str, table: str, cols: list[str]) -> DataFrame:
        rows = staged.filter(F.col("table_name") == table)
        typed = rows.select(*[F.try_element_at("image", F.lit(c)).alias(c) for c in cols])
        typed = typed.withColumn("id", F.col("id").try_cast("long"))
        path = f"{out}/{target}"
        typed.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path).select(F.lit(target).alias("target"), "id")

    if not tables:
        return spark.createDataFrame([], "target string, id bigint")
    # The targets are independent jobs; submitting them together lets the
    # scheduler run them side by side instead of one table after another.
    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        results = list(pool.map(lambda t: write_target(*t), tables))
    out_df = results[0]
    for df in results[1:]:
        out_df = out_df.unionByName(df)
    return out_df


def cdc_sync_database(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """``target, id`` of every row left in the replicated ``sink_<table>`` tables."""
    return sync_database(_feed(spark, root), out or scratch_path(spark, "cdc_sync_database"))


def key_value_columns(records: DataFrame) -> DataFrame:
    """Id from the message key; operation and time from the message value."""
    return records.select(
        "topic", "kafka_partition", "kafka_offset",
        F.get_json_object("msg_key", "$.id").try_cast("long").alias("key_id"),
        F.get_json_object("msg_value", "$.op").alias("op"),
        F.get_json_object("msg_value", "$.ts_ms").try_cast("long").alias("ts_ms"))


def change_key_value_columns(spark: SparkSession, root: str) -> DataFrame:
    """``topic, kafka_partition, kafka_offset, key_id, op, ts_ms`` from message key and value."""
    return key_value_columns(_feed(spark, root))


# ---------------------------------------------------------------- reference SQL

ENVELOPES_SQL = """(select *, j->'source' as s from
   (select *, (case when json_valid(msg_value) then msg_value end)::json as j
    from change_records)
   where json_type(j) = 'OBJECT' and j->>'op' in ('r', 'c', 'u', 'd'))"""

_CHANGES = f"""
with e as {ENVELOPES_SQL},
ch as (select kafka_partition, kafka_offset, topic, s->>'table' as table_name,
              s->>'file' as f, (s->>'pos')::bigint as p, (s->>'row')::int as r,
              case when j->>'op' = 'u' then '-U' else '-D' end as kind, 0 as sub,
              j->'before' as img
       from e where j->>'op' in ('u', 'd')
       union all
       select kafka_partition, kafka_offset, topic, s->>'table', s->>'file',
              (s->>'pos')::bigint, (s->>'row')::int,
              case when j->>'op' = 'u' then '+U' else '+I' end, 1, j->'after'
       from e where j->>'op' in ('r', 'c', 'u'))"""

CDC_DECODE_SQL = _CHANGES + """
select kafka_partition, kafka_offset, topic, kind, table_name,
       try_cast(img->>'id' as bigint) as row_id,
       map(json_keys(img), list_transform(json_keys(img), lambda k: img->>k)) as image
from ch"""

_CURRENT = _CHANGES + """,
ranked as (select *, try_cast(img->>'id' as bigint) as id,
                  row_number() over (partition by table_name, try_cast(img->>'id' as bigint)
                                     order by f desc, p desc, r desc, sub desc) as rn
           from ch),
cur as (select * from ranked where rn = 1 and kind in ('+I', '+U'))"""

CDC_MIRROR_SCORES_SQL = _CURRENT + """
select id, img->>'name' as name, img->>'gender' as gender,
       try_cast(img->>'score' as double) as score
from cur where table_name = 'scores'"""

CDC_AVG_SCORE_BY_GENDER_SQL = _CURRENT + """
select img->>'gender' as gender, count(*)::bigint as students,
       avg(try_cast(img->>'score' as double)) as avg_score
from cur where table_name = 'scores' group by 1"""

CDC_TOP2_PER_GENDER_SQL = _CURRENT + """,
t as (select img->>'gender' as gender, img->>'name' as name,
             sum(try_cast(img->>'score' as double)) as total
      from cur where table_name = 'scores' group by 1, 2)
select gender, name_rank::int as name_rank, name, total
from (select *, row_number() over (partition by gender order by total desc, name) as name_rank
      from t)
where name_rank <= 2"""

CDC_SYNC_DATABASE_SQL = _CURRENT + """
select 'sink_' || table_name as target, id from cur"""

CDC_MEMBERS_TYPED_SQL = f"""
with e as {ENVELOPES_SQL},
m as (select kafka_partition, kafka_offset, j->'after' as a
      from e where s->>'table' = 'members' and j->>'op' in ('r', 'c', 'u')),
b as (select *, from_base64(a->>'balance') as raw from m),
h as (select *, hex(raw) as hx, octet_length(raw) as n from b)
select kafka_partition, kafka_offset, try_cast(a->>'id' as bigint) as id, a->>'nick' as nick,
       try_cast(a->>'age' as int) as age,
       ('1970-01-01'::date + try_cast(a->>'birthday' as int)) as birthday,
       make_timestamp(try_cast(a->>'created_at' as bigint)) as created_at,
       (case when n = 0 or hx is null then null
             when left(hx, 1) in ('8','9','A','B','C','D','E','F')
             then ('0x' || hx)::uhugeint::hugeint - (2::hugeint << (8 * n - 1))
             else ('0x' || hx)::uhugeint::hugeint end / 100)::decimal(18, 2) as balance,
       case a->>'is_vip' when '1' then true when '0' then false end as is_vip
from h"""

CDC_SIMPLIFY_SQL = f"""
with e as {ENVELOPES_SQL}
select kafka_partition, kafka_offset, split_part(topic, '.', 2) as db,
       split_part(topic, '.', 3) as table_name,
       case j->>'op' when 'u' then 'update' when 'd' then 'delete' else 'insert' end as op_name,
       case when json_type(j->'before') = 'OBJECT' then (j->'before')::varchar else '{{}}' end
         as before,
       case when json_type(j->'after') = 'OBJECT' then (j->'after')::varchar else '{{}}' end
         as after
from e"""

CDC_ORDERED_FEED_SQL = f"""
with e as {ENVELOPES_SQL},
u as (select distinct s->>'table' as table_name, j->>'op' as op,
             try_cast(coalesce(j->'after'->>'id', j->'before'->>'id') as bigint) as id,
             j->>'op' = 'r' as is_snapshot, s->>'file' as f, (s->>'pos')::bigint as p,
             (s->>'row')::int as r
      from e)
select table_name, row_number() over (partition by table_name
                                      order by (not is_snapshot), f, p, r)::bigint as seq,
       op, id, is_snapshot
from u"""

CHANGE_KEY_VALUE_COLUMNS_SQL = """
select topic, kafka_partition, kafka_offset, try_cast(k->>'id' as bigint) as key_id,
       v->>'op' as op, try_cast(v->>'ts_ms' as bigint) as ts_ms
from (select *, (case when json_valid(msg_key) then msg_key end)::json as k,
             (case when json_valid(msg_value) then msg_value end)::json as v
      from change_records)"""

CDC_SCORES_HISTORY_SQL = f"""
with e as {ENVELOPES_SQL},
c as (select distinct s->>'file' as f, (s->>'pos')::bigint as p, (s->>'row')::int as r, j->>'op' as op,
             (s->>'ts_ms')::bigint as ts,
             (case when j->>'op' = 'd' then j->'before' else j->'after' end)::varchar as img
      from e where s->>'table' = 'scores'),
v as (select *, try_cast(img::json->>'id' as bigint) as id from c),
n as (select *, count(*) filter (op <> 'd') over w as version, lead(ts) over w as valid_to,
             lead(op) over w is null as is_current
      from v window w as (partition by id order by f, p, r))
select id, version::int as version, img::json->>'name' as name, img::json->>'gender' as gender,
       try_cast(img::json->>'score' as double) as score, ts as valid_from, valid_to, is_current
from n where op <> 'd'"""
