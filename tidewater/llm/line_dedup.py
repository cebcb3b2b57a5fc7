"""Removal of passages that repeat across documents, by content-defined chunks.

A text's lines are grouped into chunks whose borders depend on content alone:
a rolling hash over the hashes of two neighbouring lines closes a chunk where
it hits a fixed remainder, and a line as long as a paragraph is a chunk of its
own.  Text inserted or removed elsewhere therefore leaves the chunks of a
shared passage as they are, and equal passages give equal chunks in every
document.

A chunk counts as a passage if it has several lines or is one long line.
Short lines may share too few borders for that, so the shortest stretches over
a word limit are passages too, from every line on and up to every line.  They
cover each line of every longer run that two places share, whatever surrounds it.

Of passages that occur more than once, the first occurrence (smallest doc_id,
then position) stays and the others are removed.  Digests find the candidates;
removal waits until the bytes of all occurrences were compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table


def _lines(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def passages(docs: DataFrame, divisor: int = 3, paragraph_words: int = 25,
             min_words: int = 10) -> DataFrame:
    """doc_id, first line (from 1), lines and digest of every chunk that is a passage.

    A chunk closes after one line in ``divisor`` on average.  A line of
    ``paragraph_words`` or more stands alone.  Chunks under ``min_words`` words
    are no passages.
    """
    words = F.transform(_lines("text"), lambda x: F.length(x) - F.length(F.translate(x, " ", "")) + 1)
    hashes = F.transform(_lines("text"), lambda x: F.xxhash64(x))
    lines = docs.select("doc_id", words.alias("words"), hashes.alias("hashes"))

    def closes(_, i: Column) -> Column:
        rolling = F.xxhash64(F.get("hashes", i - 1), F.get("hashes", i))
        return ((F.pmod(rolling, F.lit(divisor)) == 0) | (i == F.size("hashes") - 1)
                | (F.get("words", i) >= paragraph_words)
                | (F.coalesce(F.get("words", i + 1), F.lit(0)) >= paragraph_words))

    numbered = F.transform("hashes", lambda _, i: i)
    ends = lines.withColumn("ends", F.filter(numbered, closes))
    # Every text has a last line, so the outer form adds no row; it keeps the
    # planner from testing the array's size ahead of the projections above.
    chunks = ends.select("doc_id", "words", "hashes", "ends",
                         F.posexplode_outer("ends").alias("k", "last")).withColumn("first", F.coalesce(F.get("ends", F.col("k") - 1), F.lit(-1)) + 2)
    size = F.col("last") - F.col("first") + 2
    total = F.aggregate(F.slice("words", F.col("first"), size), F.lit(0), lambda a, b: a + b)
    body = F.slice("hashes", F.col("first"), size)
    return (chunks.filter((total >= min_words) & ((size > 1) | (total >= paragraph_words)))
            .select("doc_id", "first", size.alias("lines"),
                    F.xxhash64(body).alias("digest"), F.xxhash64(F.lit(1), body).alias("digest2")))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64."""
    factors = np.full(n, base % 2 ** 64, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _digests(hashes: np.ndarray, first: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Polynomial digests of the runs ``first`` to ``end`` (exclusive), equal wherever a run lies."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(base, len(hashes)), dtype=np.uint64)])
    return ((sums[end] - sums[first]) * _powers(pow(base, -1, 2 ** 64), len(hashes))[first]).view(np.int64)


def stretches(docs: DataFrame, over_words: int = 50, paragraph_words: int = 25) -> DataFrame:
    """The shortest runs of lines with more than ``over_words`` words, as ``passages`` gives them.

    One run starts and one ends at every line that has enough words after or
    before it.  Single lines of ``paragraph_words`` are left to ``passages``.
    """
    words = F.transform(_lines("text"), lambda x: F.size(F.filter(
        F.split(F.translate(x, "\t\r", "  "), " "), lambda w: w != "")))
    hashes = F.transform(_lines("text"), lambda x: F.xxhash64(x))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, lines = (batch.column(k) for k in range(3))
            sizes = counts.value_lengths().to_numpy(zero_copy_only=False)
            counts = counts.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            lines = lines.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            doc, at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(lines))
            stop = np.cumsum(sizes)[doc]
            start = stop - sizes[doc]
            total = np.concatenate([[0], np.cumsum(counts)])
            end = np.searchsorted(total, total[:-1] + over_words, side="right")
            begin = np.searchsorted(total, total[1:] - over_words, side="left") - 1
            onward = end <= stop
            # A run that is the shortest both ways is given once.
            back = (begin >= start) & (end[begin] != at + 1)
            first, last = np.concatenate([at[onward], begin[back]]), np.concatenate([end[onward], at[back] + 1])
            kept = (last - first > 1) | (counts[first] < paragraph_words)
            first, last = first[kept], last[kept]
            yield pa.RecordBatch.from_arrays([
                ids.take(pa.array(doc[first])), pa.array((first - start[first] + 1).astype(np.int32)),
                pa.array((last - first).astype(np.int32)), pa.array(_digests(lines, first, last, 0x9E3779B97F4A7C13)),
                pa.array(_digests(lines, first, last, 0xC2B2AE3D27D4EB4F))],
                ["doc_id", "first", "lines", "digest", "digest2"])

    return docs.select("doc_id", words.alias("words"), hashes.alias("hashes")).mapInArrow(
        runs, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, first int, lines int, digest bigint, digest2 bigint")


def _joined(spans: str) -> Column:
    """The lines of ``spans`` as disjoint runs in order, after an empty first one."""
    run = lambda first, end: F.struct(first.alias("first"), end.alias("end"))
    closed = lambda a: F.concat(a["runs"], F.array(run(a["first"], a["end"])))
    state = lambda runs, first, end: F.struct(runs.alias("runs"), first.alias("first"), end.alias("end"))
    return F.aggregate(
        F.array_sort(spans), state(F.array().cast("array<struct<first:int,end:int>>"), F.lit(0), F.lit(0)),
        lambda a, s: F.when(s["first"] <= a["end"], state(a["runs"], a["first"], F.greatest(a["end"], s["end"])))
        .otherwise(state(closed(a), s["first"], s["end"])), closed)


def _equal_passages(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """``digest`` and ``digest2`` of the passages whose occurrences are equal byte by byte.

    Passages overlap, so their text is not compared as a whole: they are equal if
    the hashes of their lines are, and lines with equal hashes are equal.
    """
    # One row per document with repeats: at most one entry per chunk of it.
    span = F.struct("first", (F.col("first") + F.col("lines")).alias("end"), "digest", "digest2")
    suspects = occurrences.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(span).alias("spans"))
    runs = F.filter(_joined("spans"), lambda run: run["end"] > run["first"])
    none = F.lit(None).cast("bigint")
    parts = F.concat("spans", F.transform(runs, lambda run: F.struct(
        run["first"].alias("first"), run["end"].alias("end"), none.alias("digest"), none.alias("digest2"))))
    found = (docs.select("doc_id", "text").join(suspects, F.col("doc_id") == F.col("_doc"))
             .select(_lines("text").alias("all"), F.transform(_lines("text"), lambda x: F.xxhash64(x)).alias("hashes"),
                     F.explode(parts).alias("s")))

    def item(digest: Column, digest2: Column, hashes: Column, line: Column) -> Column:
        return F.struct(digest.alias("digest"), digest2.alias("digest2"), hashes.alias("hashes"), line.alias("line"))

    size = F.col("s.end") - F.col("s.first")
    lines = F.transform(F.slice("all", F.col("s.first"), size), lambda x: item(
        F.xxhash64(x), none, F.lit(None).cast("array<bigint>"), x))
    passage = item(F.col("s.digest"), F.col("s.digest2"), F.slice("hashes", F.col("s.first"), size), F.lit(None).cast("string"))
    bodies = found.select(F.explode(F.when(F.col("s.digest").isNull(), lines).otherwise(F.array(passage))).alias("b")).select("b.*")
    # All are equal exactly if the smallest equals the largest.
    same = lambda column: F.min(column) == F.max(column)
    compared = staged(bodies.groupBy("digest", "digest2").agg(
        F.coalesce(same("hashes"), same("line")).alias("equal"), F.min("hashes").alias("hashes")), "compared")
    equal = compared.filter("equal and digest2 is not null")
    clashes = compared.filter("not equal and digest2 is null").select(F.col("digest").alias("hash"))
    if not clashes.isEmpty():
        unlike = equal.select("digest", "digest2", F.explode("hashes").alias("hash")).join(clashes, "hash")
        equal = equal.join(unlike, ["digest", "digest2"], "left_anti")
    return equal.select("digest", "digest2")


def without_repeated_passages(docs: DataFrame, divisor: int = 3, paragraph_words: int = 25,
                              min_words: int = 10, over_words: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and what was cut.

    Every run of lines with more than ``over_words`` words that an earlier place
    holds is cut, and so are the shorter ``passages``.

    Adds ``removed_lines`` and ``repeated_passages``, the number of separate runs
    of lines that the document shares with another place, its own first
    occurrences included.
    Every row stays; a text that held nothing else becomes empty.  Texts
    without repeats, null texts and rows without a doc_id keep their value.
    Rows that repeat a doc_id are cut alike.
    """
    place = F.struct("doc_id", "first")
    named = docs.filter("doc_id is not null")
    found = staged(passages(named, divisor, paragraph_words, min_words)
                   .unionByName(stretches(named, over_words, paragraph_words)), "passages")
    repeated = (found.groupBy("digest", "digest2").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("kept"))
                .filter("n > 1").drop("n"))
    occurrences = staged(found.join(repeated, ["digest", "digest2"]), "repeats")

    equal = _equal_passages(docs, occurrences)
    # Where a passage overlaps its own first occurrence, that one stays whole.
    end = F.col("first") + F.col("lines")
    begin = F.when(F.col("kept.doc_id") == F.col("doc_id"), F.greatest("first", F.col("kept.first") + F.col("lines"))
                   ).otherwise(F.col("first"))
    cuts = (occurrences.join(equal, ["digest", "digest2"]).groupBy(F.col("doc_id").alias("_doc"))
            .agg(F.collect_set(F.struct("first", end.alias("end"))).alias("_shared"),
                 F.collect_set(F.when(place != F.col("kept"), F.struct(begin.alias("first"), end.alias("end")))).alias("_cuts"))
            .select("_doc", (F.size(_joined("_shared")) - 1).alias("_shared"), _joined("_cuts").alias("_cuts")))

    # The documents may have columns of the same names.
    runs, shared = cuts["_cuts"], cuts["_shared"]
    removed = F.aggregate(runs, F.lit(0), lambda n, c: n + c["end"] - c["first"])
    rest = F.filter(_lines(docs["text"]), lambda _, i: ~F.exists(runs, lambda c: (i + 1 >= c["first"]) & (i + 1 < c["end"])))
    own = [c for c in docs.columns if c not in ("removed_lines", "repeated_passages")]
    return (docs.join(cuts, docs["doc_id"] == cuts["_doc"], "left")
            .select(*[F.when(F.size(runs) > 1, F.concat_ws("\n", rest)).otherwise(docs[c]).alias(c)
                      if c == "text" else docs[c] for c in own],
                    F.coalesce(removed, F.lit(0)).cast("bigint").alias("removed_lines"),
                    F.coalesce(shared, F.lit(0)).cast("bigint").alias("repeated_passages")))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return without_repeated_passages(docs)
