"""Change-data-capture envelopes: decode, order, apply and encode.

An envelope is a JSON object with ``before``/``after`` row images, a
``source`` block (database, table, binlog file, position, row) and ``op``
(``r`` snapshot read, ``c`` create, ``u`` update, ``d`` delete).  Images are
decoded as string maps so one decoder serves every table; typed columns are
derived per table with casts.  The source position ``(file, pos, row)``
orders changes; ``-U`` sorts before ``+U`` of the same envelope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.encoded import signed_integer
from tidewater.sources.topic import is_good, keep_where_parsed, parse_json_value

IMAGE = T.MapType(T.StringType(), T.StringType())

SOURCE = T.StructType([
    T.StructField("version", T.StringType()), T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()), T.StructField("db", T.StringType()),
    T.StructField("table", T.StringType()), T.StructField("server_id", T.LongType()),
    T.StructField("file", T.StringType()), T.StructField("pos", T.LongType()),
    T.StructField("row", T.IntegerType()),
])

ENVELOPE = T.StructType([
    T.StructField("before", IMAGE), T.StructField("after", IMAGE),
    T.StructField("source", SOURCE), T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
])

OPS = ("r", "c", "u", "d")


def envelopes(records: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Records whose value is a change envelope with op r, c, u or d, parsed as ``e``.

    Tombstones (null values), heartbeats and unparsable values are dropped.
    """
    tagged = records.withColumn("e", parse_json_value(F.col(value_col), ENVELOPE))
    return keep_where_parsed(tagged, is_good("e") & F.col("e.op").isin(*OPS))


def position() -> Column:
    """Source position of an envelope: binlog file, offset, row in event."""
    return F.struct(F.col("e.source.file").alias("file"), F.col("e.source.pos").alias("pos"),
                    F.col("e.source.row").alias("row"))


def changelog(env: DataFrame) -> DataFrame:
    """One changelog row per image: +I for r/c, -D for d, -U then +U for u.

    Adds ``kind``, ``image`` (string map), ``table_name``, ``row_id`` and the
    ordering struct ``change_pos`` = (file, pos, row, 0 for -U/-D or 1).
    """
    op = F.col("e.op")

    def row(kind: str, image: str, sub: int) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(f"e.{image}").alias("image"),
                        F.lit(sub).alias("sub"))

    images = (F.when(op.isin("r", "c"), F.array(row("+I", "after", 1)))
              .when(op == "d", F.array(row("-D", "before", 0)))
              .otherwise(F.array(row("-U", "before", 0), row("+U", "after", 1))))
    rows = env.withColumn("_c", F.explode(images))
    return rows.select(
        "*", F.col("_c.kind").alias("kind"), F.col("_c.image").alias("image"),
        F.col("e.source.table").alias("table_name"),
        F.try_element_at("_c.image", F.lit("id")).try_cast("long").alias("row_id"),
        F.struct(F.col("e.source.file").alias("file"), F.col("e.source.pos").alias("pos"),
                 F.col("e.source.row").alias("row"), F.col("_c.sub").alias("sub"))
        .alias("change_pos")).drop("_c")


def current_images(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Apply a changelog: per key the last change decides; -U and -D remove.

    ``max_by`` in a grouped aggregation picks the last change, combining
    map-side, so a much-updated key never gathers its history in one task.
    An envelope delivered twice has one position, so it counts once.
    """
    last = changes.groupBy(*keys).agg(
        F.max_by(F.struct("kind", "image", "change_pos"), F.col("change_pos")).alias("_w"))
    return (last.filter(F.col("_w.kind").isin("+I", "+U"))
            .select(*keys, F.col("_w.image").alias("image"), F.col("_w.change_pos").alias("change_pos")))


def signed_decimal_from_base64(b64: Column, scale: int = 2, precision: int = 18) -> Column:
    """Decode base64 of a big-endian two's-complement unscaled integer.

    ``"AQ=="`` is 0.01 and ``"/w=="`` is -0.01 at scale 2.  A value that does
    not fit the precision gives null.
    """
    return (signed_integer(b64) / F.lit(10 ** scale)).try_cast(f"decimal({precision},{scale})")


def envelope_json(before: Column, after: Column, op: Column) -> Column:
    """Envelope text ``{"before":..,"after":..,"op":..}`` with nulls written."""
    return F.to_json(F.struct(before.alias("before"), after.alias("after"), op.alias("op")),
                     {"ignoreNullFields": "false"})
