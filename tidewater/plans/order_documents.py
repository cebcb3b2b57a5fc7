"""Orders that arrive as nested JSON lines or as encoded row images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.encoded import signed_integer, time_of_day_ms, timestamp_from_count
from tidewater.sources.jsonl import read_json_lines

ORDER_DOCUMENT = ("id bigint, buyer struct<user: string, status: string>, "
                  "payments array<struct<name: string, info: map<string, string>>>")
UNITS = ("milli", "micro", "nano")
ORDER_IMAGE = ("order_id bigint, ts_milli bigint, ts_micro bigint, ts_nano bigint, ts_iso string, "
               "time_milli bigint, time_micro bigint, time_nano bigint, price_text string, "
               "price_number decimal(10,2), price_scaled struct<scale: int, value: string>")


def orders_from_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per order document, with its first two payments."""
    def payment(i: int) -> list:
        entry = F.get("payments", F.lit(i - 1))
        return [entry["name"].alias(f"pay{i}"), F.try_element_at(entry["info"], F.lit("money")).alias(f"money{i}")]

    return read_json_lines(spark, path, ORDER_DOCUMENT).select(
        F.col("id").alias("order_id"), F.col("buyer.user").alias("user_id"), "buyer.status",
        F.size("payments").alias("payments"), *payment(1), *payment(2))


def typed_order_images(images: DataFrame) -> DataFrame:
    """Typed columns of the JSON row images in ``image``, each field by its encoding."""
    rows = images.select(F.from_json("image", ORDER_IMAGE).alias("i")).select("i.*")
    scaled = signed_integer(F.col("price_scaled.value")) / F.pow(F.lit(10), "price_scaled.scale").cast("decimal(11,0)")
    return rows.select(
        "order_id", *[timestamp_from_count(F.col(f"ts_{u}"), u).alias(f"ts_{u}") for u in UNITS],
        F.col("ts_iso").try_cast("timestamp").alias("ts_iso"),
        *[time_of_day_ms(F.col(f"time_{u}"), u).alias(f"time_{u}") for u in UNITS],
        F.col("price_text").try_cast("decimal(10,2)").alias("price_text"), "price_number",
        scaled.try_cast("decimal(10,2)").alias("price_scaled"))
