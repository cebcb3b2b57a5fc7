"""Publishing keyed messages to a topic.

``write_topic_messages`` appends ``key``/``value`` messages (plus a ``seq``
that lets readers drop redelivered copies) to a topic.  With a broker
address it uses Spark's Kafka sink; otherwise the topic is a folder of
Parquet dumps with the same columns, which is how topics are exchanged with
jobs and tests that have no broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def refuse_updating(df: DataFrame) -> None:
    """Append-only topics cannot take changelog rows that retract earlier ones."""
    if "op" in df.columns and df.schema["op"].dataType.simpleString() == "string":
        kinds = {"-U", "-D", "+U"}
        if df.filter(F.col("op").isin(*kinds)).limit(1).count():
            raise ValueError("input carries update or delete rows; use an upsert topic")


def write_topic_messages(df: DataFrame, topic: str, bootstrap: str | None = None) -> None:
    """Append messages with columns ``key``, ``value`` and optionally ``seq``."""
    if bootstrap:
        (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
         .option("topic", topic).save())
        return
    df.write.mode("append").parquet(topic)


def read_topic_messages(spark: SparkSession, topic: str) -> DataFrame:
    """All messages of a Parquet topic folder."""
    return spark.read.parquet(topic)


def latest_per_key(messages: DataFrame, order: str = "seq") -> DataFrame:
    """Upsert-topic view: the latest value per key; a null value deletes the key."""
    last = messages.groupBy("key").agg(F.max_by("value", F.col(order)).alias("value"))
    return last.filter(F.col("value").isNotNull())
