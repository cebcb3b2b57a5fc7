"""Loading keyed trade messages into warehouse tables.

Messages carry product trade totals keyed by ``prd_code``; ``kafka_offset``
orders them and ``op_type`` says insert, update or (exactly ``D``) delete.
Values are kept as sent text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.cdc import envelope_json
from tidewater.operators.running import with_previous
from tidewater.sinks import keyed
from tidewater.sinks.topic import read_topic_messages, write_topic_messages
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table

VALUES = ["trans_date", "total_amount", "turnover_amount", "op_type"]
IMAGE = ["trans_date", "prd_code", "total_amount", "turnover_amount"]
# Offsets per chunk when a hot product code's history is split for ordering.
OFFSET_CHUNK = 1 << 20


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_messages").filter(F.col("prd_code").isNotNull())


def _is_delete(op_type: F.Column) -> F.Column:
    """Exactly ``D`` deletes; a null operation is not a delete."""
    return op_type.eqNullSafe("D")


def latest_per_code(messages: DataFrame) -> DataFrame:
    """The greatest-offset message per product code (map-side combined)."""
    last = messages.groupBy("prd_code").agg(
        F.max_by(F.struct(*VALUES), F.col("kafka_offset")).alias("_m"))
    return last.select("prd_code", *[F.col(f"_m.{c}").alias(c) for c in VALUES])


def upsert_trades(messages: DataFrame, table: str, batch_id: int) -> None:
    """Upsert one batch into the keyed table; ``op_type`` exactly D deletes."""
    batch = latest_per_code(messages).withColumn(keyed.DELETED, _is_delete(F.col("op_type")))
    keyed.write_batch(batch, table, batch_id)


def trade_upsert_mirror(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The warehouse table after loading all messages, read back by key."""
    table = table or scratch_path(spark, "trade_upsert_mirror")
    upsert_trades(_messages(spark, root), table, 0)
    cur = keyed.read_current(spark, table, ["prd_code"])
    return cur.select("prd_code", "trans_date", "total_amount", "turnover_amount", "op_type")


def with_delete_flag(messages: DataFrame) -> DataFrame:
    """Last message per code with ``delete_sign`` 1 for an exact ``D``."""
    return latest_per_code(messages).withColumn(
        "delete_sign", _is_delete(F.col("op_type")).cast("int"))


def trade_delete_flag(spark: SparkSession, root: str) -> DataFrame:
    """One row per product code: its last message's values and ``delete_sign``."""
    return with_delete_flag(_messages(spark, root))


def change_envelopes(messages: DataFrame, chunk: int | None = OFFSET_CHUNK) -> DataFrame:
    """Change envelopes (before/after images, op c/u/d) in offset order per code.

    A code has a current image after any non-delete message, and that image
    is the message's values, so each message only needs its predecessor.
    The predecessor is found with a skew-safe running maximum of the offset
    plus a join, not a window holding a hot code's whole history.
    """
    cols = [*IMAGE, "op_type"]
    rows = messages.select("kafka_offset", *cols, F.lit(True).alias("present"))
    prev = with_previous(rows, ["prd_code"], "kafka_offset",
                         [c for c in cols if c != "prd_code"] + ["present"],
                         chunk=None if chunk is None else F.floor(F.col("kafka_offset") / chunk))
    has_image = F.col("prev_present").isNotNull() & ~_is_delete(F.col("prev_op_type"))
    before = F.struct(F.col("prev_trans_date").alias("trans_date"), F.col("prd_code"),
                      F.col("prev_total_amount").alias("total_amount"),
                      F.col("prev_turnover_amount").alias("turnover_amount"))
    after = F.struct(*[F.col(c) for c in IMAGE])
    is_delete = _is_delete(F.col("op_type"))
    op = F.when(is_delete, "d").when(has_image, "u").otherwise("c")
    env = (prev.filter(~is_delete | has_image)
           .withColumn("op", op)
           .withColumn("envelope", envelope_json(
               F.when(has_image, before), F.when(~is_delete, after), F.col("op"))))
    return env.select("kafka_offset", "prd_code", "op", "envelope")


def trade_change_encode(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """Envelopes published to a topic keyed by product code, then read back."""
    topic = topic or scratch_path(spark, "trade_change_topic")
    env = change_envelopes(_messages(spark, root))
    write_topic_messages(env.select(F.col("prd_code").alias("key"), F.col("envelope").alias("value"),
                                    F.col("kafka_offset").alias("seq"), "op"), topic)
    back = read_topic_messages(spark, topic)
    return back.select(F.col("seq").alias("kafka_offset"), F.col("key").alias("prd_code"),
                       "op", F.col("value").alias("envelope"))


_VALID = "(select * from trade_messages where prd_code is not null)"

TRADE_UPSERT_MIRROR_SQL = f"""
select prd_code, trans_date, total_amount, turnover_amount, op_type
from (select *, row_number() over (partition by prd_code order by kafka_offset desc) rn
      from {_VALID})
where rn = 1 and op_type is distinct from 'D'"""

TRADE_DELETE_FLAG_SQL = f"""
select prd_code, trans_date, total_amount, turnover_amount, op_type,
       (op_type is not distinct from 'D')::int as delete_sign
from (select *, row_number() over (partition by prd_code order by kafka_offset desc) rn
      from {_VALID})
where rn = 1"""

TRADE_CHANGE_ENCODE_SQL = f"""
with p as (select *, lag(trans_date) over w as p_date, lag(total_amount) over w as p_total,
                  lag(turnover_amount) over w as p_turn, lag(op_type) over w as p_op,
                  lag(kafka_offset) over w as p_off
           from {_VALID} window w as (partition by prd_code order by kafka_offset)),
f as (select *, p_off is not null and p_op is distinct from 'D' as has_image from p),
o as (select *, case when op_type = 'D' then 'd' when has_image then 'u' else 'c' end as op
      from f where op_type is distinct from 'D' or has_image)
select kafka_offset, prd_code, op,
       to_json(struct_pack(
         before := case when has_image then struct_pack(trans_date := p_date, prd_code := prd_code,
                   total_amount := p_total, turnover_amount := p_turn) end,
         after := case when op_type is distinct from 'D' then struct_pack(
                   trans_date := trans_date, prd_code := prd_code, total_amount := total_amount,
                   turnover_amount := turnover_amount) end,
         op := op))::varchar as envelope
from o"""
