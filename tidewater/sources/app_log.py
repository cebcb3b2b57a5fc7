"""The mobile app's event log as read from its topic.

Each message is one JSON object describing an app event.  Producers differ:
an old SDK spells the time field ``timestamp`` instead of ``timeStamp`` and
some send ``isNew`` as the string ``"1"``.  Scalar fields are therefore read
as text and cast, so one odd type never turns a whole message into garbage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.timefmt import local_date_from_ms
from tidewater.sources.topic import is_good, keep_where_parsed, parse_json_value, split_good_bad

_TEXT_FIELDS = ["deviceId", "deviceType", "eventId", "osName", "osVersion", "appVersion",
                "releaseChannel", "carrier", "netType", "account", "sessionId",
                "latitude", "longitude", "timeStamp", "isNew"]

APP_EVENT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in _TEXT_FIELDS]
    + [T.StructField("properties", T.StringType())])

EVENT_COLUMNS = ["kafka_partition", "kafka_offset", "device_id", "event_id", "device_type",
                 "os_name", "account", "session_id", "latitude", "longitude", "event_ts",
                 "is_new", "properties"]


def event_time_ms(value_col: str = "msg_value", parsed: str = "v") -> Column:
    """Epoch ms from ``timeStamp``, falling back to the old SDK's ``timestamp``."""
    return F.coalesce(F.col(f"{parsed}.timeStamp").try_cast("long"),
                      F.get_json_object(F.col(value_col), "$.timestamp").try_cast("long"))


def is_new_flag(parsed: str = "v") -> Column:
    """1 when isNew is 1 or "1", else 0 (also when missing)."""
    return F.when(F.col(f"{parsed}.isNew") == "1", 1).otherwise(0).cast("int")


def with_properties(good: DataFrame) -> DataFrame:
    """Parse ``v.properties`` into a map; anything but an object of values gives null.

    It is read as text first, so that an odd value there leaves the rest of
    the message good.
    """
    properties = F.from_json("v.properties", "map<string,string>")
    return good.withColumn("v", F.col("v").withField("properties", properties))


def parsed_app_log(records: DataFrame) -> DataFrame:
    """Good app-log records (value is a JSON object) with the parsed value as ``v``."""
    parsed = parse_json_value(F.col("msg_value"), APP_EVENT_SCHEMA)
    return with_properties(keep_where_parsed(records.withColumn("v", parsed), is_good("v")))


def typed_events(good: DataFrame, *more: Column) -> DataFrame:
    """Project parsed records onto the typed event columns and ``more``."""
    return good.select(
        "kafka_partition", "kafka_offset",
        F.when(F.col("v.deviceId") != "", F.col("v.deviceId")).alias("device_id"),
        F.col("v.eventId").alias("event_id"),
        F.col("v.deviceType").alias("device_type"),
        F.col("v.osName").alias("os_name"),
        F.col("v.account").alias("account"),
        F.col("v.sessionId").alias("session_id"),
        F.col("v.latitude").try_cast("double").alias("latitude"),
        F.col("v.longitude").try_cast("double").alias("longitude"),
        event_time_ms().alias("event_ts"),
        is_new_flag().alias("is_new"),
        F.coalesce(F.col("v.properties"),
                   F.create_map().cast("map<string,string>")).alias("properties"), *more)


def app_events(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events and the quarantine of unparsable messages."""
    good, bad = split_good_bad(records, "msg_value", APP_EVENT_SCHEMA)
    return typed_events(with_properties(good)), bad


def write_events(records: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write every record once: typed events and the quarantine of unparsable messages.

    The partition ``outcome=good`` holds the events by UTC day of event time;
    those without a usable time have the null day.  ``outcome=bad`` holds each
    bad message's place and, in ``raw_value``, its text.
    """
    parsed = records.withColumn("v", parse_json_value(F.col("msg_value"), APP_EVENT_SCHEMA))
    labelled = with_properties(parsed.withColumn("_good", is_good("v")))
    day = F.date_format(local_date_from_ms(F.col("event_ts")), "yyyy-MM-dd")
    (typed_events(labelled, F.when(~F.col("_good"), F.col("msg_value")).alias("raw_value"),
                  F.when(F.col("_good"), "good").otherwise("bad").alias("outcome"))
     .withColumn("day", F.when(F.col("outcome") == "good", day))
     .write.mode(mode).partitionBy("outcome", "day").parquet(path))
