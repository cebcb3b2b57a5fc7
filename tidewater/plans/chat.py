"""Live-room chat: spam detection, labels and a queue-to-queue forwarder.

Rows with the same ``msg_id`` are redeliveries of one message, so the
pattern jobs de-duplicate by id first.  Messages of a user are matched in
``(ts, msg_id)`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import add_suffix, concat_fields, last_token
from tidewater.operators.patterns import with_following
from tidewater.session import scratch_path
from tidewater.sinks.topic import read_topic_messages, write_topic_messages
from tidewater.sources.tables import read_table

# Time chunk (ms) used to split a busy user's messages across tasks.
CHUNK_MS = 3_600_000


def _chat(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chat_messages")


def keyword_bursts(chat: DataFrame, keyword: str = "TMD", n: int = 5, within_ms: int = 10_000,
                   chunk: int | None = CHUNK_MS) -> DataFrame:
    """Users sending exactly ``keyword`` n times within ``within_ms``.

    Other messages may lie between; each keyword message followed by n-1
    more of the user's keyword messages, the last less than ``within_ms``
    later, gives one row for that first message.
    """
    # Copies of a message are equal, so the keyword is looked for first.
    hits = chat.filter(F.col("msg") == keyword).select("user_id", "msg_id", "ts").dropDuplicates(["msg_id"])
    ahead = with_following(hits, ["user_id"], ["ts", "msg_id"], "ts", ["ts"], n - 1, within_ms, chunk)
    return (ahead.filter(F.col(f"ts_next{n - 1}") < F.col("ts") + within_ms)
            .select("user_id", F.col("msg_id").alias("first_msg_id"), F.col("ts").alias("first_ts")))


def chat_keyword_spam(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, first_msg_id, first_ts`` for each burst of five keyword messages in 10 s."""
    return keyword_bursts(_chat(spark, root))


def repeated_messages(chat: DataFrame, n: int = 5, within_ms: int = 10_000,
                      chunk: int | None = CHUNK_MS) -> DataFrame:
    """n successive equal, non-null messages of a user within ``within_ms``."""
    msgs = chat.dropDuplicates(["msg_id"]).select("user_id", "msg_id", "ts", "msg")
    ahead = with_following(msgs, ["user_id"], ["ts", "msg_id"], "ts", ["ts", "msg"], n - 1,
                           within_ms, chunk)
    same = F.col("msg").isNotNull()
    for i in range(1, n):
        same = same & (F.col(f"msg_next{i}") == F.col("msg"))
    last_ts = F.col(f"ts_next{n - 1}")
    return (ahead.filter(same & (last_ts - F.col("ts") < within_ms))
            .select("user_id", F.col("msg_id").alias("first_msg_id"),
                    F.col("ts").alias("first_ts"), last_ts.alias("last_ts"), "msg"))


def chat_repeat_spam(spark: SparkSession, root: str) -> DataFrame:
    """``user_id, first_msg_id, first_ts, last_ts, msg`` for five equal messages in a row in 10 s."""
    return repeated_messages(_chat(spark, root))


def keyword_bursts_stream(chat: DataFrame, keyword: str = "TMD", n: int = 5,
                          within_ms: int = 10_000, late: str = "10 seconds") -> DataFrame:
    """``keyword_bursts`` on a chat stream, matched in event-time order.

    Redelivered messages are dropped with a watermarked de-duplication on
    ``msg_id`` first (redeliveries arrive within ``late`` of the original).
    """
    from tidewater.streaming.patterns import sequence_matches

    def match(rows):
        # rows are [ts, msg_id], oldest first
        return (rows[0][1], rows[0][0]) if rows[-1][0] < rows[0][0] + within_ms else None

    hits = (_unique_stream(chat, late).filter(F.col("msg") == keyword)
            .select("user_id", "msg_id", "ts", "_arrival"))
    return sequence_matches(hits, "user_id", "ts", "msg_id", [], n, match,
                            "user_id string, first_msg_id bigint, first_ts bigint", 1,
                            within_ms, None)


def repeated_messages_stream(chat: DataFrame, n: int = 5, within_ms: int = 10_000,
                             late: str = "10 seconds") -> DataFrame:
    """``repeated_messages`` on a chat stream, matched in event-time order."""
    from tidewater.streaming.patterns import sequence_matches

    def match(rows):
        # rows are [ts, msg_id, msg], oldest first
        first = rows[0][2]
        if first is not None and all(r[2] == first for r in rows) \
                and rows[-1][0] - rows[0][0] < within_ms:
            return rows[0][1], rows[0][0], rows[-1][0], first
        return None

    msgs = _unique_stream(chat, late).select("user_id", "msg_id", "ts", "msg", "_arrival")
    return sequence_matches(msgs, "user_id", "ts", "msg_id", ["msg"], n, match,
                            "user_id string, first_msg_id bigint, first_ts bigint, "
                            "last_ts bigint, msg string", 1, within_ms, None)


def _unique_stream(chat: DataFrame, late: str) -> DataFrame:
    """Chat rows with redeliveries removed, keeping the watermarked ``_arrival``.

    De-duplication state is kept only ``late`` back; the same watermark then
    drives the pattern matcher.
    """
    stamped = chat.withColumn("_arrival", F.timestamp_millis("ts")).withWatermark("_arrival", late)
    return stamped.dropDuplicatesWithinWatermark(["msg_id"])


def user_labels(chat: DataFrame) -> DataFrame:
    """Suffixed user label, ``user,ip`` with nulls as text, upper-cased message."""
    return chat.select("msg_id", add_suffix(F.col("user_id")).alias("user_label"),
                       concat_fields(F.col("user_id"), F.col("ip")).alias("user_ip"),
                       F.upper("msg").alias("upper_msg"))


def chat_user_labels(spark: SparkSession, root: str) -> DataFrame:
    """``msg_id, user_label, user_ip, upper_msg`` for every chat row."""
    return user_labels(_chat(spark, root))


def forward_last_token(chat: DataFrame) -> DataFrame:
    """Each message's last token and a JSON payload ready for the next queue."""
    tok = last_token(F.col("msg"))
    payload = F.to_json(F.struct("msg_id", "user_id", tok.alias("last_token")),
                        {"ignoreNullFields": "false"})
    return chat.select("msg_id", tok.alias("last_token"), payload.alias("payload"))


def chat_last_token_forward(spark: SparkSession, root: str, queue: str | None = None) -> DataFrame:
    """Read the chat queue, forward payloads to the output queue, read them back."""
    queue = queue or scratch_path(spark, "chat_forward_queue")
    out = forward_last_token(_chat(spark, root))
    write_topic_messages(out.select(F.col("msg_id").cast("string").alias("key"),
                                    F.col("payload").alias("value"), "msg_id", "last_token"), queue)
    return read_topic_messages(spark, queue).select(
        "msg_id", "last_token", F.col("value").alias("payload"))


_UNIQUE = "(select * from chat_messages qualify row_number() over (partition by msg_id) = 1)"

CHAT_KEYWORD_SPAM_SQL = f"""
with k as (select user_id, msg_id, ts, lead(ts, 4) over (partition by user_id
                                                         order by ts, msg_id) as t4
           from {_UNIQUE} where msg = 'TMD')
select user_id, msg_id as first_msg_id, ts as first_ts from k where t4 < ts + 10000"""

CHAT_REPEAT_SPAM_SQL = f"""
with m as (select user_id, msg_id, ts, msg,
                  lead(msg, 1) over w as m1, lead(msg, 2) over w as m2,
                  lead(msg, 3) over w as m3, lead(msg, 4) over w as m4, lead(ts, 4) over w as t4
           from {_UNIQUE} window w as (partition by user_id order by ts, msg_id))
select user_id, msg_id as first_msg_id, ts as first_ts, t4 as last_ts, msg
from m where msg is not null and m1 = msg and m2 = msg and m3 = msg and m4 = msg
  and t4 - ts < 10000"""

CHAT_USER_LABELS_SQL = """
select msg_id, coalesce(user_id, 'null') || '_suffix' as user_label,
       coalesce(user_id, 'null') || ',' || coalesce(ip, 'null') as user_ip, upper(msg) as upper_msg
from chat_messages"""

CHAT_LAST_TOKEN_FORWARD_SQL = """
with t as (select msg_id, user_id, nullif(regexp_extract(msg, '(\\S+)\\s*$', 1), '') as last_token
           from chat_messages)
select msg_id, last_token,
       to_json(struct_pack(msg_id := msg_id, user_id := user_id, last_token := last_token))::varchar
         as payload
from t"""
