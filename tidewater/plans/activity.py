"""Activity-log metrics: page views (pv) and unique visitors (uv).

Activity events arrive as rolled text log files with lines ``uid,activity,
event``.  Lines are split on commas; a line with fewer than three fields
(blank lines, comments, two-field lines) is skipped and extra fields are
ignored.  Fields are used exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import Prefix, running
from tidewater.session import scratch_path
from tidewater.sinks import keyed
from tidewater.sources.tables import read_table

# Chunk of line numbers per (file, activity, event) used to split hot groups
# when computing running values.
LINE_CHUNK = 1 << 16


def activity_fields(lines: DataFrame) -> DataFrame:
    """Positional fields of usable lines: ``file_name, line_no, uid, activity, event``.

    ``line_no`` is kept when the input has it (tables of lines do, raw text
    files read as a stream do not).
    """
    parts = F.split(F.col("line"), ",", -1)
    position = [c for c in ("file_name", "line_no") if c in lines.columns]
    return (lines.withColumn("_p", parts)
            .filter(F.size("_p") >= 3)
            .select(*position,
                    F.col("_p")[0].alias("uid"), F.col("_p")[1].alias("activity"),
                    F.col("_p")[2].alias("event")))


def pv_uv(events: DataFrame) -> DataFrame:
    """pv = lines per (activity, event); uv = distinct uid among them.

    Spark plans the distinct count as two aggregations, the first keyed by
    ``(activity, event, uid)``, so a hot activity is spread over its users and
    both stages aggregate map-side before shuffling.
    """
    return events.groupBy("activity", "event").agg(
        F.count(F.lit(1)).alias("pv"), F.countDistinct("uid").alias("uv"))


def pv_uv_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """pv exact; uv from a HyperLogLog++ sketch of fixed size per group."""
    return events.groupBy("activity", "event").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("uid", rsd).alias("uv_approx"))


#: Registers of a visitor sketch, as a power of 2: estimates err by 0.8% on average.
SKETCH_SIZE = 14


def visitor_sketches(events: DataFrame) -> DataFrame:
    """``activity, event, pv`` and ``visitors``, a sketch of the distinct uid values.

    Rows of different inputs can be merged.  A sketch takes no empty texts, hence the letter.
    """
    return events.groupBy("activity", "event").agg(
        F.count(F.lit(1)).alias("pv"),
        F.hll_sketch_agg(F.concat(F.lit("u"), "uid"), F.lit(SKETCH_SIZE)).alias("visitors"))


def merged_sketches(rows: DataFrame) -> DataFrame:
    """One row per group from the ``visitor_sketches`` of several inputs."""
    return rows.groupBy("activity", "event").agg(
        F.sum("pv").alias("pv"), F.hll_union_agg("visitors").alias("visitors"))


def running_pv_uv(events: DataFrame, chunk_size: int | None = LINE_CHUNK) -> DataFrame:
    """Row-by-row pv and uv per (activity, event) in file and line order.

    A line is a user's first for its group when it is the smallest
    ``(file_name, line_no)`` of that ``(activity, event, uid)``; uv is the
    running count of such lines.  The minimum comes from an aggregation and a
    join (skew-safe) rather than a window per user.
    """
    pos = F.struct("file_name", "line_no")
    firsts = (events.groupBy("activity", "event", "uid")
              .agg(F.min(pos).alias("_first")))
    flagged = events.join(firsts, ["activity", "event", "uid"], "left")
    flagged = flagged.withColumn("_is_first", (pos == F.col("_first")).cast("int"))
    chunk = None
    if chunk_size:
        chunk = F.struct(F.col("file_name"), F.floor(F.col("line_no") / F.lit(chunk_size)))
    out = running(flagged, ["activity", "event"], ["file_name", "line_no"],
                  [Prefix("pv", "count", F.lit(1)), Prefix("uv", "sum", F.col("_is_first"))],
                  chunk=chunk)
    return out.select("file_name", "line_no", "activity", "event", "uid",
                      F.col("pv").cast("long"), F.col("uv").cast("long"))


_EVENTS = ("view", "join", "share", "sign")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Classify every line as ok (typed fields) or bad (with a reason).

    A leading byte-order mark is removed first.  A line is ok with exactly
    three comma-separated fields, each non-empty after trimming spaces, and an
    event that lower-cases to one of view, join, share, sign.
    """
    clean = F.regexp_replace(F.col("line"), "^\\x{FEFF}", "")
    parts = F.split(clean, ",", -1)
    t = [F.btrim(parts[i], F.lit(" ")) for i in range(3)]
    reason = (F.when(F.size(parts) != 3, "field_count")
              .when((t[0] == "") | (t[1] == "") | (t[2] == ""), "empty_field")
              .when(~F.lower(t[2]).isin(*_EVENTS), "unknown_event"))
    ok = reason.isNull()
    return lines.select(
        "file_name", "line_no",
        F.when(ok, "ok").otherwise("bad").alias("status"),
        F.when(ok, t[0]).alias("uid"), F.when(ok, t[1]).alias("activity"),
        F.when(ok, F.lower(t[2])).alias("event"),
        reason.alias("reason"))


def csv_three_fields(lines: DataFrame) -> DataFrame:
    """Lines parsed as CSV records ``uid, activity, event``; wrong field counts dropped.

    Empty lines and ``#`` comments give no row.  Fields keep their spaces and
    an empty field becomes null, as Spark's CSV reader does by default.
    """
    schema = "uid STRING, activity STRING, event STRING, _malformed STRING"
    records = lines.filter((F.col("line") != "") & ~F.col("line").startswith("#"))
    parsed = records.withColumn(
        "_r", F.from_csv(F.col("line"), schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed"}))
    return (parsed.filter(F.col("_r._malformed").isNull())
            .select("file_name", "line_no", "_r.uid", "_r.activity", "_r.event"))


def activity_pv_uv(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """pv and exact uv per activity and event type, kept in a keyed table.

    The counts are upserted by (activity, event) and the table's current
    content is returned; the stream form updates the same kind of table.
    """
    table = table or scratch_path(spark, "activity_pv_uv")
    keyed.write_batch(pv_uv(activity_fields(read_table(spark, root, "activity_lines"))), table, 0)
    return keyed.read_current(spark, table, ["activity", "event"]).select(
        "activity", "event", "pv", "uv")


def activity_uv_approx(spark: SparkSession, root: str) -> DataFrame:
    """pv and sketch-estimated uv per activity and event type."""
    return pv_uv_approx(activity_fields(read_table(spark, root, "activity_lines")))


def activity_running_pv_uv(spark: SparkSession, root: str) -> DataFrame:
    """Running pv and uv per activity and event, one row per used line."""
    return running_pv_uv(activity_fields(read_table(spark, root, "activity_lines")))


def activity_lines_validate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every line with status, typed fields when ok, reason when bad.

    One write puts good lines and bad ones into partitions of their own, and
    both are read back.
    """
    out = out or scratch_path(spark, "activity_lines_validate")
    checked = validate_lines(read_table(spark, root, "activity_lines"))
    checked.write.partitionBy("status").parquet(out)
    return spark.read.schema(checked.schema).parquet(out).select(checked.columns)


def activity_csv_drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Lines read as three-column CSV, malformed ones dropped."""
    return csv_three_fields(read_table(spark, root, "activity_lines"))


ACTIVITY_FIELDS_SQL = """
  select file_name, line_no, p[1] as uid, p[2] as activity, p[3] as event
  from (select file_name, line_no, string_split(line, ',') as p from activity_lines)
  where len(p) >= 3"""

ACTIVITY_PV_UV_SQL = f"""
select activity, event, count(*)::bigint as pv, count(distinct uid)::bigint as uv
from ({ACTIVITY_FIELDS_SQL}) group by activity, event"""

ACTIVITY_RUNNING_PV_UV_SQL = f"""
with f as ({ACTIVITY_FIELDS_SQL}),
firsts as (select *, row_number() over (partition by activity, event, uid
                                         order by file_name, line_no) = 1 as is_first from f)
select file_name, line_no, activity, event, uid,
       count(*) over w::bigint as pv,
       sum(is_first::int) over w::bigint as uv
from firsts
window w as (partition by activity, event order by file_name, line_no
             rows between unbounded preceding and current row)"""

ACTIVITY_LINES_VALIDATE_SQL = """
with c as (select file_name, line_no, string_split(regexp_replace(line, '^' || chr(65279), ''), ',') as p
           from activity_lines),
t as (select file_name, line_no, len(p) as n,
             trim(p[1], ' ') as a, trim(p[2], ' ') as b, trim(p[3], ' ') as e from c),
r as (select *, case when n <> 3 then 'field_count'
                     when a = '' or b = '' or e = '' then 'empty_field'
                     when lower(e) not in ('view', 'join', 'share', 'sign') then 'unknown_event'
                end as reason from t)
select file_name, line_no, case when reason is null then 'ok' else 'bad' end as status,
       case when reason is null then a end as uid,
       case when reason is null then b end as activity,
       case when reason is null then lower(e) end as event, reason
from r"""

ACTIVITY_CSV_DROP_MALFORMED_SQL = """
with c as (select file_name, line_no, string_split(line, ',') as p from activity_lines
           where line <> '' and not starts_with(line, '#'))
select file_name, line_no, nullif(p[1], '') as uid, nullif(p[2], '') as activity,
       nullif(p[3], '') as event
from c where len(p) = 3"""
