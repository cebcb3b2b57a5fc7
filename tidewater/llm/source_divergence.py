"""How the vocabulary of each source differs from the others of its language.

A source whose words are distributed unlike those of its neighbours is worth a
look: another genre, machine output, or text in the wrong language.  The audit
reads the texts twice:

1. In how many documents does each term occur?  Terms in too few are left out,
   exactly, so that typing errors do not swell the tables.
2. How often does each source use the terms that stay?  A minimal perfect hash
   gives every kept term of a language its own slot, and the second pass counts in
   dense arrays with one slot per term.  Foreign terms hash to some slot as well,
   so the term stored for the slot is compared before it counts.

The hash is cut into shards of limited size, and a limited number of terms is
broadcast at a time; a vocabulary beyond that takes one more reading of the
texts for each further ``at_once`` terms.

Shares are whole numbers in units of 1e-9, with one occurrence added to every
term, and all arithmetic is exact.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table

#: Terms are runs of ASCII letters and all characters beyond ASCII, in UTF-8; A-Z count as a-z.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Different terms that a task counts before it passes them on.
HELD_TERMS = 400_000
#: Slots that a task holds in dense arrays before it passes the counts on.
HELD_SLOTS = 1 << 24


def _named(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])


def _term_lists(batch: pa.RecordBatch) -> Iterator[tuple[str, str, list[bytes]]]:
    """Language, source and terms of every text."""
    texts = batch.column("text").cast(pa.binary())
    for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
        yield lang, source, text.as_py().translate(TERM_BYTES).split()


def frequent_terms(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """lang and term of all terms that stand in ``min_docs`` documents of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, terms in seen.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(terms), pa.string()), pa.array(list(terms), pa.binary()).cast(pa.string()),
                    pa.array(list(terms.values()), pa.int64())], ["lang", "term", "n"])
            seen.clear()

        for batch in batches:
            for lang, _, terms in _term_lists(batch):
                seen[lang].update(set(terms))
                if len(seen[lang]) > HELD_TERMS:
                    yield from counted()
        yield from counted()

    return (docs.mapInArrow(count, "lang string, term string, n bigint").groupBy("lang", "term")
            .agg(F.sum("n").alias("n")).filter(F.col("n") >= min_docs).select("lang", "term"))


def hashed(terms: list[bytes]) -> np.ndarray:
    """The hash that Spark's xxhash64 gives each term, unsigned."""
    return np.fromiter((xxhash.xxh64_intdigest(t, 42) for t in terms), np.uint64, len(terms))


def _mixed(hashes: np.ndarray, level: int) -> np.ndarray:
    """Another hash of each hash for every level."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) >> np.uint64(20)


@dataclass
class PerfectHash:
    """A minimal perfect hash: its n terms have the slots 0 to n - 1.

    Each level has twice as many places as there are terms left.  A term alone at
    its place is done, the others go on to the next level; the slot is the number
    of taken places before the term's own.  Terms whose 64-bit hashes are equal
    would never part and get the last slots.
    """

    #: Whether each place is taken, as bits, by level.
    levels: list[bytes]
    #: How many terms the levels place.
    placed: int
    #: The terms by slot, separated by spaces.
    written: str

    @classmethod
    def of(cls, terms: list[bytes], hashes: np.ndarray) -> PerfectHash:
        """The hash of different ``terms``."""
        _, first, times = np.unique(hashes, return_index=True, return_counts=True)
        left, levels, order = first[times == 1], [], []
        placed = len(left)
        while len(left):
            places = (_mixed(hashes[left], len(levels)) % np.uint64(2 * len(left))).astype(np.int64)
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            levels.append(np.packbits(alone).tobytes())
            done = alone[places]
            order += left[done][np.argsort(places[done])].tolist()
            left = left[~done]
        order += sorted(set(range(len(terms))) - set(order))
        return cls(levels, placed, b" ".join(terms[i] for i in order).decode())

    @cached_property
    def terms(self) -> np.ndarray:
        """The stored terms by slot."""
        return np.array(self.written.encode().split(b" "), dtype=object)

    @cached_property
    def _places(self) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Size, taken places and the slot of each place, by level."""
        places, before = [], 0
        for level in self.levels:
            size = 2 * (self.placed - before)
            taken = np.unpackbits(np.frombuffer(level, np.uint8), count=size).astype(bool)
            places.append((size, taken, before + np.cumsum(taken) - 1))
            before += int(taken.sum())
        return places

    @cached_property
    def _others(self) -> dict[bytes, int]:
        return {term: self.placed + i for i, term in enumerate(self.terms[self.placed:])}

    def slots(self, terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The slot of each of ``terms``, -1 for those that the hash was not built for."""
        slots, left = np.full(len(terms), -1), np.arange(len(terms))
        for level, (size, taken, slot) in enumerate(self._places):
            place = (_mixed(hashes[left], level) % np.uint64(size)).astype(np.int64)
            hit = taken[place]
            slots[left[hit]] = slot[place[hit]]
            left = left[~hit]
        found = np.flatnonzero(slots >= 0)
        slots[found[self.terms[slots[found]] != terms[found]]] = -1
        if self._others:
            for i in np.flatnonzero(slots < 0):
                slots[i] = self._others.get(terms[i], -1)
        return slots


def hash_shards(kept: DataFrame, shards: int) -> DataFrame:
    """The fields of a perfect hash of the terms of each ``lang`` and ``shard``, and its ``size``."""

    def build(table: pa.Table) -> pa.Table:
        terms = table["term"].cast(pa.binary()).to_pylist()
        made = PerfectHash.of(terms, hashed(terms))
        return pa.table({"lang": table["lang"][:1], "shard": table["shard"][:1], "size": pa.array([len(terms)], pa.int64()),
                         "levels": pa.array([made.levels], pa.list_(pa.binary())),
                         "placed": pa.array([made.placed], pa.int32()), "written": [made.written]})

    shard = F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int").alias("shard")
    return kept.select("lang", shard, "term").groupBy("lang", "shard").applyInArrow(
        build, "lang string, shard int, size bigint, levels array<binary>, placed int, written string")


def counted_slots(docs: DataFrame, hashes: dict[tuple[str, int], PerfectHash], shards: int) -> DataFrame:
    """How often each source uses the terms of ``hashes``.

    Returns lang, source, shard and two arrays, the ``slots`` that occur and their ``counts``,
    once or more for each task.
    """
    known = docs.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense: dict[tuple[str, str, int], np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), counts in dense.items():
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang]), pa.array([source]), pa.array([shard], pa.int32()),
                    pa.array([used.astype(np.int32)]), pa.array([counts[used]])],
                    ["lang", "source", "shard", "slots", "counts"])
            dense.clear()

        def add(lang: str, source: str, words: Counter) -> None:
            terms, times = np.array(list(words), dtype=object), np.fromiter(words.values(), np.int64, len(words))
            digests = hashed(terms)
            # Spark takes the remainder of the signed hash.
            parts = np.mod(digests.view(np.int64), shards)
            for shard in np.unique(parts).tolist():
                table = known.value.get((lang, shard))
                if table:
                    own = parts == shard
                    slots = table.slots(terms[own], digests[own])
                    key = lang, source, shard
                    if key not in dense:
                        dense[key] = np.zeros(len(table.terms), dtype=np.int64)
                    dense[key][slots[slots >= 0]] += times[own][slots >= 0]

        for batch in batches:
            words: dict[tuple[str, str], Counter] = defaultdict(Counter)
            for lang, source, terms in _term_lists(batch):
                words[lang, source].update(terms)
                if len(words[lang, source]) > HELD_TERMS:
                    add(lang, source, words.pop((lang, source)))
            for (lang, source), times in words.items():
                add(lang, source, times)
                if sum(map(len, dense.values())) > HELD_SLOTS:
                    yield from counted()
        yield from counted()

    return docs.mapInArrow(count, "lang string, source string, shard int, slots array<int>, counts array<bigint>")


def shares(counts: np.ndarray, total: np.ndarray | int, n_terms: int) -> np.ndarray:
    """1 + floor(1e9 * (count + 1) / (total + n_terms)), by long division so that nothing overflows."""
    whole, rest = np.divmod(counts + 1, total + n_terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + n_terms)
        whole = whole * 1000 + digits
    return whole + 1


def _compared(lang: str, terms: np.ndarray, n_terms: int, sources: list[str], totals: np.ndarray,
              counts: np.ndarray, top: int) -> Iterator[tuple[str, str, str, str, int]]:
    """Divergence between the sources, and their most telling terms, over one shard's slots."""
    everywhere = shares(counts.sum(axis=0), int(totals.sum()), n_terms)
    sums = np.zeros((len(sources), len(sources)), dtype=np.int64)
    own = np.empty_like(counts)
    width = max(1, (1 << 20) // len(sources))
    for i in range(0, counts.shape[1], width):
        own[:, i:i + width] = part = shares(counts[:, i:i + width], totals[:, None], n_terms)
        for k, share in enumerate(part):
            sums[k] += ((share - part) ** 2 // part).sum(axis=1)
    for k, source in enumerate(sources):
        for other, value in zip(sources, sums[k].tolist()):
            if other != source:
                yield lang, source, "pair", other, value
        more = np.flatnonzero((counts[k] > 0) & (own[k] > everywhere))
        values = (own[k][more] - everywhere[more]) ** 2 // everywhere[more]
        if len(more) > top:
            high = values >= np.partition(values, -top)[-top]
            more, values = more[high], values[high]
        for value, term in nsmallest(top, zip((-values).tolist(), terms[more])):
            yield lang, source, "term", term.decode(), -value


def divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, shard_terms: int = 1 << 15,
               at_once: int = 1 << 21) -> DataFrame:
    """lang, source, part, item, value and rank for every source of every language.

    Part ``pair`` gives each other source of the language and how far this one is from
    it; part ``term`` the ``top`` terms that this source uses more than the language
    as a whole.  With p this source's share of a term and q the other's, a term adds
    floor((p - q)**2 / q).  Ranks start at the highest value; equal ones go by item.

    Null texts, languages and sources count as empty strings.  A language
    without a frequent term has pairs of value 0 and no terms; an empty table gives no rows.
    """
    docs = _named(docs)
    kept = staged(frequent_terms(docs, min_docs), "terms")
    shards = max(1, math.ceil(kept.count() / shard_terms))
    spans = staged(hash_shards(kept, shards), "term_shards")
    spark, step = docs.sparkSession, max(1, at_once // shard_terms)
    passes = []
    for first in range(0, shards, step):
        rows = spans.filter(F.col("shard").between(first, first + step - 1)).toLocalIterator()
        hashes = {(row["lang"], row["shard"]): PerfectHash(row["levels"], row["placed"], row["written"]) for row in rows}
        passes.append(staged(counted_slots(docs, hashes, shards), "term_counts"))
    counts = reduce(DataFrame.unionAll, passes)

    totals = counts.groupBy("lang", "source").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("total"))
    groups = staged(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                    .select("lang", "source", F.coalesce("total", F.lit(0).cast("bigint")).alias("total")), "sources")
    # Every shard is compared over all sources of its language, also those that use none of its terms.
    sized = spans.groupBy("lang").agg(F.sum("size").alias("n_terms"))
    members = spans.join(sized, "lang").join(
        groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")), "lang")

    def compare(used: pa.Table, shard: pa.Table) -> pa.Table:
        row = shard.to_pylist()[0]
        terms = PerfectHash(row["levels"], row["placed"], row["written"]).terms
        sources = [s["source"] for s in row["sources"]]
        at = {source: k for k, source in enumerate(sources)}
        dense = np.zeros((len(sources), len(terms)), dtype=np.int64)
        for source, slots, times in zip(used["source"].to_pylist(), used["slots"], used["counts"]):
            dense[at[source]][slots.values.to_numpy()] += times.values.to_numpy()
        found = _compared(row["lang"], terms, row["n_terms"], sources,
                          np.array([s["total"] for s in row["sources"]]), dense, top)
        schema = pa.schema([(c, pa.string()) for c in ("lang", "source", "part", "item")] + [("value", pa.int64())])
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)] or
                                    [pa.array([], t) for t in schema.types], schema=schema)

    found = staged(counts.groupBy("lang", "shard").cogroup(members.groupBy("lang", "shard")).applyInArrow(
        compare, "lang string, source string, part string, item string, value bigint"), "divergence")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang") \
        .filter("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("bigint").alias("value"))
    summed = found.filter("part = 'pair'").unionByName(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.filter("part = 'term'").unionByName(summed).withColumn("rank", F.row_number().over(order))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return divergence(read_table(spark, root, "documents"))
