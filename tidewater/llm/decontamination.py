"""Finding benchmark items in training documents, edited copies included.

Documents and items meet through word n-grams.  One that few items hold is a
rare seed: a document that has it is aligned with those items by Smith-Waterman.
An n-gram that many items hold, such as "which of the following is", says little
by itself, so it pairs a document only with items of which a rarer pair of
neighbouring words stands close by.  No alignment is lost by that: one that
covers enough of an item must hold some of its rarest word pairs (see
``rare_pairs``).  A pair of texts is reported if the best local alignment covers
enough of the item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table


def words(text: str) -> Column:
    """Lower-cased runs of letters and digits of a text column, in order."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def hashed_words(text: str) -> Column:
    return F.transform(words(text), lambda w: F.xxhash64(w))


def runs(words: str, n: int) -> Column:
    """A hash for every run of ``n`` neighbours in an array of word hashes, then nulls."""
    return F.transform(words, lambda _, i: F.when(
        i <= F.size(words) - n, F.xxhash64(*[F.get(words, i + k) for k in range(n)])))


def ngrams(texts: DataFrame, key: str, n: int) -> DataFrame:
    """``key``, position (from 0) and hash of every run of ``n`` of ``words``.

    Fewer words are one run.
    """
    # Hashed row by row, as Spark compiles that, unlike functions over the elements of an array.
    run = F.xxhash64(*[F.get("words", F.col("at") + k) for k in range(n)])
    gram = F.when(F.col("at") <= F.size("words") - n, run).when(
        (F.col("at") == 0) & (F.size("words") < n), F.xxhash64("words"))
    # The outer form keeps the planner from testing the array's size below the
    # projection of its words, which would split the text again for every word.
    return (texts.select(key, "words", F.posexplode_outer("words").alias("at", "word"))
            .select(key, "at", gram.alias("gram")).filter("gram is not null"))


def rare_pairs(items: DataFrame, coverage: float) -> DataFrame:
    """``item`` and ``pair``: for each item, rare pairs of neighbouring words that any copy must share.

    An alignment that scores s has at least s - 1 pairs of neighbours in common
    with the item, as every error ends at most one run of matches.  An item of L
    words has L - 1 pairs, so of any L - s + 1 at least one is shared.  These are the
    ones that the fewest items hold.
    """
    pairs = ngrams(items, "item", 2).withColumnRenamed("gram", "pair")
    holders = pairs.groupBy("pair").agg(F.countDistinct("item").alias("holders"))
    length = items.select("item", F.size("words").alias("length"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("holders", "pair", "at"))
    return (pairs.join(holders, "pair").join(length, "item").withColumn("rank", rank)
            .filter(F.col("rank") <= F.col("length") - F.ceil(coverage * F.col("length")) + 1)
            .select("item", "pair").distinct())


def candidate_pairs(texts: DataFrame, items: DataFrame, n: int, coverage: float, few: int) -> DataFrame:
    """doc_id and item that may align, with the first and last place (``low``, ``high``) of shared n-grams.

    ``texts`` and ``items`` hold their words as hashes.  N-grams of more than
    ``few`` items need a rare word pair beside them; the number, at least 1,
    changes the work and not the result.
    """
    seeds = staged(ngrams(items, "item", n).select("item", "gram").distinct()
                   .join(items.select("item", reach("words").alias("reach")), "item"), "seeds")
    grams = staged(seeds.groupBy("gram").agg((F.count(F.lit(1)) > few).alias("common"),
                                             F.max("reach").alias("reach")), "seeds")
    hits = staged(ngrams(texts, "doc_id", n).join(grams, "gram").groupBy("gram", "common", "reach", "doc_id")
                  .agg(F.min("at").alias("low"), F.max("at").alias("high")), "hits")
    rare = hits.filter("not common").join(seeds.drop("reach"), "gram").select("doc_id", "item", "low", "high")

    start = F.greatest(F.col("low") - F.col("reach"), F.lit(0))
    # Written by itself, so that the planner knows its size and need not shuffle all texts for few rows.
    common = staged(hits.filter("common"), "hits")
    beside = (common.join(texts, "doc_id")
              .select("doc_id", "gram", "low", "high",
                      F.slice("words", start + 1, F.col("high") - start + F.col("reach")).alias("near"))
              .select("doc_id", "gram", "low", "high", F.explode(F.array_distinct(runs("near", 2))).alias("pair")))
    evidence = staged(seeds.join(grams.filter("common").select("gram"), "gram")
                      .join(rare_pairs(items, coverage), "item").select("gram", "pair", "item"), "seeds")
    confirmed = beside.join(evidence, ["gram", "pair"]).select("doc_id", "item", "low", "high")
    return rare.union(confirmed).groupBy("doc_id", "item").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def reach(words: str) -> Column:
    """How far from a shared n-gram an alignment may go: it may lie anywhere in the item."""
    return F.size(words) * 2


def local_alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences and where it ends in ``text``.

    A match counts 1; a replaced, missing or extra word costs 1.
    """
    row = np.zeros(len(text) + 1, dtype=np.int64)
    steps = np.arange(len(text) + 1)
    best, end = 0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(text == word, 1, -1), row[1:] - 1)
        np.maximum(new, 0, out=new)
        # Extra words of the text: each step to the right costs 1.
        row = np.maximum.accumulate(new + steps) - steps
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def may_align(item: np.ndarray, text: np.ndarray, coverage: float) -> bool:
    """Whether ``text`` has enough of the item's words close together to score ``coverage`` of it.

    Such an alignment has at most ``1 - coverage`` of the item's length in
    errors, so it spans at most ``2 - coverage`` of that length.
    """
    known = np.concatenate([[0], np.cumsum(np.isin(text, item))])
    span = min(int(np.ceil((2 - coverage) * len(item))) + 1, len(text))
    return bool((known[span:] - known[:len(known) - span]).max() >= coverage * len(item))


def _align(batches: Iterator[pd.DataFrame], coverage: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        pairs = [(np.asarray(item), np.asarray(text)) for item, text in zip(batch["item_words"], batch["near"])]
        found = [local_alignment(*pair) if may_align(*pair, coverage) else (-1, 0) for pair in pairs]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "item": batch["item"],
            "aligned": [score for score, _ in found],
            "item_words": batch["item_words"].map(len),
            "end_word": batch["from_word"] + [end for _, end in found]})


def contaminated_pairs(docs: DataFrame, benchmark: DataFrame, n: int = 5, coverage: float = 0.5,
                       few: int = 4) -> DataFrame:
    """Pairs of doc_id and item_id whose texts align over ``coverage`` of the item.

    Also returns the alignment score ``aligned``, the item's word count and the
    word of the document where the alignment ends.  The texts must share ``n``
    words in a row.  An item of fewer words is found where it is a document's
    whole text; inside longer texts it would be everyday language.  Null texts
    give no pair, and rows without an id are left out.  Where ids repeat, every
    text is compared and the pair's best score is returned.
    """
    named = staged(benchmark.filter("item_id is not null").select("item_id", hashed_words("text").alias("words"))
                   .filter(F.size("words") > 0).select("item_id", F.xxhash64("words").alias("item"), "words"), "items")
    items = staged(named.select("item", "words").dropDuplicates(["item"]), "items")
    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    hashed = lambda texts: texts.select("doc_id", hashed_words("text").alias("words"))
    pairs = staged(candidate_pairs(hashed(texts), items, n, coverage, few), "pairs")

    start = F.greatest(F.col("low") - reach("item_words"), F.lit(0))
    # Only texts that are in a pair are split into words again, and each of them once.
    paired = hashed(texts.join(pairs.select("doc_id"), "doc_id", "left_semi"))
    near = (paired.join(pairs, "doc_id").join(items.withColumnRenamed("words", "item_words"), "item")
            .select("doc_id", "item", "item_words", start.alias("from_word"),
                    F.slice("words", start + 1, F.col("high") - start + reach("item_words")).alias("near")))
    scored = near.mapInPandas(lambda batches: _align(batches, coverage), "doc_id bigint, item bigint, aligned bigint, "
                                                                         "item_words bigint, end_word bigint")
    best = F.max(F.struct("aligned", "item_words", "end_word")).alias("best")
    return (scored.filter(F.col("aligned") >= coverage * F.col("item_words"))
            .join(named.select("item", "item_id"), "item").groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.*"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item's id and score."""
    return contaminated_pairs(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
