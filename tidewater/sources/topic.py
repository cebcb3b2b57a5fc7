"""Message-topic records: parsing values, reading headers, key and value fields.

A topic is handled as a DataFrame with the record schema of Spark's Kafka
source (``topic, partition, offset, timestamp, key, value, headers``); the
jobs use the column names ``kafka_partition``, ``kafka_offset``, ``kafka_ts``,
``msg_key`` and ``msg_value``.  ``read_topic`` reads a live broker when the
Kafka connector is on the classpath; ``read_topic_dump`` reads the same
records from Parquet dumps, as a batch or as a stream of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType())]))),
])


def read_topic(spark: SparkSession, bootstrap: str, topics: str,
               starting_offsets: str = "earliest", stream: bool = True) -> DataFrame:
    """Read topics from a broker and rename columns to the record schema."""
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap)
           .option("subscribe", topics)
           .option("startingOffsets", starting_offsets)
           .option("includeHeaders", "true")
           .load())
    return raw.select(
        "topic", F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"), "headers")


def read_topic_dump(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    stream: bool = False, files_per_batch: int | None = None) -> DataFrame:
    """Read topic records dumped as Parquet, once or as a growing folder."""
    if not stream:
        return spark.read.parquet(path)
    reader = spark.readStream.schema(schema or RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def with_schema_corrupt(schema: T.StructType) -> T.StructType:
    """The value schema plus the column that receives unparsable text."""
    return T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])


def parse_json_value(col: str | Column, schema: T.StructType) -> Column:
    """Parse a JSON object column by a declared schema.

    Fields are matched by exact name and absent fields are null.  Text that
    is not a JSON object (null, truncated, an array, a string or a number)
    leaves its raw text in the corrupt-record field; ``is_good`` tells the
    two apart on the parsed column.
    """
    return F.from_json(col, with_schema_corrupt(schema),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def keep_where_parsed(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter on a predicate over an already parsed column, parsing only once.

    Catalyst pushes a deterministic filter below the projection that computes
    its inputs (and below any repartition), inlining ``from_json`` into the
    filter: every message would be parsed twice, and before a redistribution
    meant to spread the parsing.  A projection holding a non-deterministic
    column cannot have filters pushed through it, so a guard column is added
    beside the parsed one and the filter reads both: the filter stays above
    the single parse.
    """
    guarded = df.withColumn("_guard", F.spark_partition_id())
    return guarded.filter(F.when(F.col("_guard") >= 0, predicate)).drop("_guard")


def is_good(parsed_col: str) -> Column:
    """True for a parsed column holding a JSON object (no corrupt text)."""
    return F.col(parsed_col).isNotNull() & F.col(parsed_col)[CORRUPT].isNull()


def split_good_bad(records: DataFrame, value_col: str, schema: T.StructType,
                   parsed_name: str = "v") -> tuple[DataFrame, DataFrame]:
    """Split records into parsed good ones and a quarantine of bad ones.

    The quarantine keeps partition, offset and the raw text, so bad messages
    can be inspected or replayed; it never feeds the result.
    """
    tagged = records.withColumn(parsed_name, parse_json_value(F.col(value_col), schema))
    ok = keep_where_parsed(tagged, is_good(parsed_name))
    bad = (keep_where_parsed(tagged, ~is_good(parsed_name))
           .select("kafka_partition", "kafka_offset", F.col(value_col).alias("raw_value")))
    return ok, bad


def last_header(headers: str | Column, key: str) -> Column:
    """Value of the last header named exactly ``key`` as UTF-8 text, else null."""
    matching = F.filter(headers, lambda h: h["key"] == F.lit(key))
    return F.when(F.size(matching) > 0,
                  F.element_at(matching, -1)["value"].cast("string"))


def header_rows(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per header with its 1-based position, key and UTF-8 value.

    With ``keep_empty`` a record without headers keeps one row of nulls.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rows = records.select("kafka_partition", "kafka_offset",
                          explode("headers").alias("_pos", "_h"))
    return rows.select(
        "kafka_partition", "kafka_offset",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_h.key").alias("header_key"),
        F.col("_h.value").cast("string").alias("header_value"))
