"""Word counts over document text.

Two tokenisations are offered: the plain one splits lines on single spaces
(case-sensitive, punctuation kept), the normalised one takes lower-cased runs
of ASCII letters, digits and underscore.  Counting explodes the words and
aggregates; partial aggregation before the shuffle keeps frequent words
from concentrating rows on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import normalized_words, words_on_space
from tidewater.sinks.files import read_rolled_text, write_rolled_text
from tidewater.sinks.routes import write_routes
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table


def count_words(docs: DataFrame, words) -> DataFrame:
    """``word, cnt`` over all documents for a tokeniser ``text -> array``."""
    return (docs.select(F.explode(words(F.col("text"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Counts of space-separated words, case-sensitive."""
    return count_words(read_table(spark, root, "documents"), words_on_space)


def word_count_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Counts of lower-cased ASCII word runs."""
    return count_words(read_table(spark, root, "documents"), normalized_words)


def counts_by_source(docs: DataFrame) -> DataFrame:
    """``source, word, cnt``; a null source is its own group."""
    return (docs.select("source", F.explode(normalized_words(F.col("text"))).alias("word"))
            .groupBy("source", "word").agg(F.count(F.lit(1)).alias("cnt")))


def word_count_by_source(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts per source, each source also written to its own target table.

    The counts are computed from one scan and written once, partitioned by
    target (``words_<source>``), so every source's table is one folder of the
    same write; the result is all targets read back.
    """
    counts = counts_by_source(read_table(spark, root, "documents"))
    out = out or scratch_path(spark, "word_count_by_source")
    write_routes(counts, F.concat(F.lit("words_"), F.col("source")), out)
    return spark.read.parquet(out).select("source", "word", "cnt")


def word_count_rolling_files(spark: SparkSession, root: str, out: str | None = None,
                             max_rows: int = 10_000) -> DataFrame:
    """Word counts written as rolled text part files, then read back."""
    counts = count_words(read_table(spark, root, "documents"), normalized_words)
    out = out or scratch_path(spark, "word_count_rolling_files")
    write_rolled_text(counts.select(F.concat_ws("\t", "word", F.col("cnt").cast("string"))
                                    .alias("value")), out, max_rows)
    back = read_rolled_text(spark, out)
    parts = F.split(F.col("value"), "\t", 2)
    return back.select(parts[0].alias("word"), parts[1].cast("long").alias("cnt"))


WORD_COUNT_SQL = """
with lines as (select unnest(string_split(text, chr(10))) as line from documents),
t as (select rtrim(line, ' ') as l from lines where line <> ''),
w as (select unnest(string_split(l, ' ')) as word from t where l <> '')
select word, count(*)::bigint as cnt from w group by word"""

WORD_COUNT_NORMALIZED_SQL = """
with w as (select unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) as word from documents)
select lower(word) as word, count(*)::bigint as cnt from w group by lower(word)"""

WORD_COUNT_BY_SOURCE_SQL = """
with w as (select source, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) as word
           from documents)
select source, lower(word) as word, count(*)::bigint as cnt from w group by source, lower(word)"""
