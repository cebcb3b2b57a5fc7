"""Token counts through a digest cache.

Counting tokens is the expensive step of sizing a corpus, and corpora repeat:
copies inside one crawl, and most texts from one crawl to the next.  Counts
are therefore stored by (content digest, tokenizer version).  A run joins its
digests to the stored counts, encodes each distinct text that is missing once,
and appends the new counts to the cache.

Null texts count as empty.  Equal texts get equal counts; an empty table
leaves the cache as it is and returns no rows.  A cache entry written twice
by overlapping runs holds the same count and is read once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import read_or_empty
from tidewater.llm.tokenizer import encoder, tokenizer_version
from tidewater.session import scratch_path
from tidewater.sources.tables import read_table

CACHE_SCHEMA = "digest binary, version string, n_tokens bigint"


def token_counter(tokenizer: str):
    """A column function counting the tokens of texts with ``tokenizer``."""

    @F.pandas_udf("bigint")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(tokenizer)
        for batch in texts:
            yield pd.Series([len(encode(text)) for text in batch], dtype="int64")

    return count


def with_token_counts(docs: DataFrame, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of the whole ``text``, using ``cache``.

    ``cache`` is a folder shared by all executors; it is created by the first
    run and grows by the distinct texts that each run sees first.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))
    stored = read_or_empty(spark, cache, CACHE_SCHEMA).filter(F.col("version") == version)
    # Copies meet in the map-side half of this aggregation, so a text that
    # fills a third of the corpus moves once per task.
    distinct = docs.select(digest.alias("digest"), content.alias("content")) \
        .groupBy("digest").agg(F.first("content").alias("content"))
    misses = distinct.join(stored, "digest", "left_anti")
    (misses.select("digest", F.lit(version).alias("version"),
                   token_counter(tokenizer)("content").alias("n_tokens"))
     .write.mode("append").parquet(cache))
    counts = (read_or_empty(spark, cache, CACHE_SCHEMA).filter(F.col("version") == version)
              .groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens")))
    columns = [docs[c] for c in docs.columns if c != "n_tokens"]
    return (docs.select(*columns, digest.alias("_digest")).join(counts, "_digest", "left")
            .drop("_digest"))


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None,
                          cache: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Pass a lasting ``cache`` folder to reuse counts between runs; without one
    the run starts with an empty cache.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"))
    counted = with_token_counts(docs, tokenizer, cache or scratch_path(spark, "token_counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
