"""Near-duplicate documents by SimHash and a binary trie joined with itself.

A document's fingerprint takes the majority of each bit over the hashes of its
word shingles.  Documents whose fingerprints differ in few bits are linked,
and linked documents form a component.

The links come from walking a binary trie of the distinct fingerprints against
itself: starting from the pair (root, root), a pair of nodes leads to the pairs
of their children, the differing bits add up along the way, and a pair is
dropped as soon as it exceeds its error budget.  Two fingerprints that differ
in at most k bits differ in at most k // 2 within one of their halves, so the
walk runs twice, once with each half leading, and allows k // 2 differences in
the leading half.  That keeps the upper levels of the trie narrow and loses no
pair.

Spark holds the top levels: fingerprints are grouped by the pair of top-level
nodes they can meet in, and each group walks its own part of the trie.  Copies
share one fingerprint and take part once, so a text that fills a third of the
corpus adds one leaf.  A group returns links that connect its fingerprints
(one fewer than their number at most), never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import component_roots
from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table

#: Pairs of trie nodes held in memory at a time.
FRONTIER = 1 << 19


def simhash(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text; 0 for one without words.

    A-Z count as a-z, and words are runs without ASCII white space.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(seed)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 255):  # so many ones fit a byte
        part = hashes[i:i + 255].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the fingerprint of ``text`` as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([simhash(t, shingle) for t in batch], dtype=np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint(F.coalesce("text", F.lit(""))).alias("fingerprint"))


def _join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the components of each pair i, j; ``root`` points to smaller indexes."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root[:] = up


def walk_trie(keys: np.ndarray, top: int, differing: int, max_bits: int) -> np.ndarray:
    """Connect the sorted distinct ``keys`` that differ in at most ``max_bits`` bits.

    The keys share their first ``top`` bits, or, if ``differing`` is over 0, fall
    into two nodes of that depth with so many differing bits and only pairs
    across count.  At most max_bits // 2 of the first 32 bits may differ.  Returns each key's root: the index
    of a key connected to it, its own for one per component.

    A trie node is a range of the sorted keys.
    """
    root = np.arange(len(keys))
    half = max_bits // 2
    if differing:
        middle = int(np.searchsorted(keys >> np.uint64(64 - top), keys[-1] >> np.uint64(64 - top)))
        if middle == 0:
            return root
        start = [0, middle, middle, len(keys), differing]
    else:
        start = [0, len(keys), 0, len(keys), 0]
    stack = [(63 - top, np.array([start]).T)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            cut = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :cut]), (bit, pairs[:, cut:])]
            continue
        a0, a1, b0, b1, used = pairs
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaves.any():
            i, j = a0[leaves], b0[leaves]
            near = np.bitwise_count(keys[i] ^ keys[j]) <= max_bits
            _join_roots(root, i[near], j[near])
            a0, a1, b0, b1, used = pairs[:, ~leaves]
        if not len(a0):
            continue
        low = np.uint64(bit)
        split = lambda first: np.searchsorted(keys, (keys[first] >> low | np.uint64(1)) << low)
        # The first key of a node with the bit set starts its right child.
        am, bm = np.clip(split(a0), a0, a1), np.clip(split(b0), b0, b1)
        same = a0 == b0
        across = ~same
        children = np.concatenate([
            np.stack([a0, am, b0, bm, used]), np.stack([am, a1, bm, b1, used]),
            np.stack([a0, am, bm, b1, used + 1]),
            np.stack([am, a1, b0, bm, used + 1])[:, across]], axis=1)
        a0, a1, b0, b1, used = children
        alive = (a1 > a0) & (b1 > b0) & (used <= (half if bit >= 32 else max_bits))
        alive &= (a0 != b0) | (a1 - a0 > 1)
        stack.append((bit - 1, children[:, alive]))
    return root


def fingerprint_links(distinct: DataFrame, max_bits: int = 3, leaves_per_node: int = 4096) -> DataFrame:
    """Links a, b that connect all fingerprints within ``max_bits`` bits of each other.

    ``distinct`` has one row per fingerprint.  The top levels of the trie are as
    many as give nodes of about ``leaves_per_node`` fingerprints.
    """
    count = distinct.count()
    top = min(20, max(1, math.ceil(math.log2(max(count, 1) / leaves_per_node + 1))))
    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1)
             for bits in combinations(range(top), n)]
    value = F.col("fingerprint")
    led = F.explode(F.array(F.struct(F.lit(0).alias("turn"), value.alias("key")),
                            F.struct(F.lit(32).alias("turn"),
                                     F.shiftleft(value, 32).bitwiseOR(F.shiftrightunsigned(value, 32)).alias("key"))))
    node = F.shiftrightunsigned("key", 64 - top).cast("int")
    meetings = F.explode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.struct(
        m.alias("mask"), F.least(node, node.bitwiseXOR(m)).alias("node"))))

    def connect(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(group["key"].to_numpy().view(np.uint64))
        turn, mask = int(group["turn"].iloc[0]), int(group["mask"].iloc[0])
        root = walk_trie(keys, top, mask.bit_count(), max_bits)
        if turn:
            keys = keys << np.uint64(32) | keys >> np.uint64(32)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": keys[moved].view(np.int64), "b": keys[root[moved]].view(np.int64)})

    return (distinct.select(led.alias("led")).select("led.*").select("*", meetings.alias("met"))
            .select("turn", "key", "met.*").groupBy("turn", "mask", "node")
            .applyInPandas(connect, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits.  Null and wordless texts have fingerprint zero
    and link like any other.  Rows with equal ids or texts are judged each on
    its own; a component without any doc_id has a null component_id.
    """
    prints = staged(fingerprints(docs, shingle), "simhash")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    distinct = staged(first, "simhash")
    roots = component_roots(fingerprint_links(distinct, max_bits))
    member = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    component = member.join(smallest, "root").select("fingerprint", "component_id")
    return (prints.join(component, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents: 3-word shingles, 3 bits."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
