"""From raw documents to packed training windows, in five stages.

``STAGES`` names the stages in order.  Each takes ``(spark, docs, tables_dir)``
and returns the documents it keeps, with their columns; the last returns
packed pieces.  ``run`` applies them to the documents table and writes every
stage's result to the shared folder before the next one reads it, so a lost
executor costs one stage's tasks at most.

Documents are told apart by doc_id.  Rows without one pass the filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import contaminated_pairs
from tidewater.llm.line_dedup import without_repeated_passages
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality import judged_documents
from tidewater.llm.simhash import near_duplicate_groups
from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the plain limits or lie far outside their group."""
    return docs.join(judged_documents(docs).filter("not kept").select("doc_id"), "doc_id", "left_anti") \
        .select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; every document stays."""
    cut = without_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text"))
                             .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    others = near_duplicate_groups(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, edited copies included."""
    leaks = contaminated_pairs(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into windows of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
