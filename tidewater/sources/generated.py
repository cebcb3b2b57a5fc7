"""Seeded tables generated in parallel, for load tests and demos.

Rows come from ``spark.range``; every field is a pure function of the row
id, the field's position and a seed (a hash), so each task generates its own
slice with no coordination and a rerun gives the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    """A generated column: ``kind`` is ``int`` (``low..high``) or ``string`` (``length``)."""

    name: str
    kind: str
    low: int = 0
    high: int = 0
    length: int = 8


def _value(field: Field, position: int, seed: int) -> Column:
    h = F.xxhash64(F.col("id"), F.lit(position), F.lit(seed))
    if field.kind == "int":
        return (F.lit(field.low) + F.pmod(h, F.lit(field.high - field.low + 1))).alias(field.name)
    if field.kind == "string":
        text = F.sha2(F.concat_ws(":", F.col("id").cast("string"), F.lit(position), F.lit(seed)), 256)
        return F.substring(text, 1, field.length).alias(field.name)
    raise ValueError(f"unknown field kind {field.kind}")


def generate(spark: SparkSession, rows: int, fields: list[Field], seed: int = 0,
             partitions: int | None = None) -> DataFrame:
    """A table of ``rows`` rows with one column per field, plus ``id``."""
    base = spark.range(0, rows, numPartitions=partitions)
    return base.select("id", *[_value(f, i, seed) for i, f in enumerate(fields)])


def rate_stream(spark: SparkSession, rows_per_second: int, fields: list[Field],
                seed: int = 0) -> DataFrame:
    """The same fields on an unbounded stream emitting ``rows_per_second``."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    base = ticks.select(F.col("value").alias("id"), F.col("timestamp").alias("generated_at"))
    return base.select("id", "generated_at", *[_value(f, i, seed) for i, f in enumerate(fields)])
