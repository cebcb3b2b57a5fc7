"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again by a random direction, at the
centre of the vectors in the node.  Vectors close to a cut go down both sides,
so that few similar pairs are parted, and every tree cuts elsewhere, so that a
pair parted in one meets in another.  Vectors are compared only within leaves,
and pairs with a high enough cosine are linked; linked vectors form a component.

The trees are fitted on a bounded sample; every vector goes down every tree.
Below the depth that the sample can fill, nodes keep the centre of the last one
that it did, so leaves stay small in a table of any size.

Copies of a vector take part once, with their number.  A leaf returns how many
links each vector has there and one link per vector to its component, never
all pairs.  A pair that meets in several leaves counts in the first of them.
Leaves that stay large, because many vectors lie closer together than the
overlap, are compared in blocks by many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import component_roots
from tidewater.llm.simhash import _join_roots
from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table

#: Sampled vectors that a node needs for a centre of its own.
FITTED = 32
#: Vectors of a leaf that are compared with the rest of it at a time.
ROWS = 128
#: Error allowed for cosines in single precision; closer ones are computed again.
ROUNDING = 1e-4


def unit_vectors(column: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors in double precision with length 1, filled up to ``width`` with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(sizes), width))
    vectors[np.arange(width) < sizes[:, None]] = values
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass
class Tree:
    """One tree: a direction per level, and where each fitted node is cut on every level."""

    directions: np.ndarray
    cuts: np.ndarray
    #: The node below on either side; the node itself where the sample ends.
    below: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, depth: int, seed: int) -> Tree:
        random = np.random.default_rng(seed)
        directions = random.standard_normal((depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        seen = sample @ directions.T
        cuts, below, open_nodes = [], [], [(0, np.arange(len(sample)))]
        cuts.append(seen.mean(axis=0) if len(sample) else np.zeros(depth))
        below.append([0, 0])
        for level in range(depth):
            deeper = []
            for node, members in open_nodes:
                right = seen[members, level] > cuts[node][level]
                for side, part in enumerate((members[~right], members[right])):
                    below[node][side] = node
                    if len(part) >= FITTED:
                        below[node][side] = len(cuts)
                        deeper.append((len(cuts), part))
                        cuts.append(seen[part].mean(axis=0))
                        below.append([len(below)] * 2)
            open_nodes = deeper
        return cls(directions, np.array(cuts), np.array(below))

    def leaves(self, vectors: np.ndarray, overlap: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's index and the number of a leaf that it falls into."""
        seen = vectors @ self.directions.T
        at, node, leaf = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
        for level in range(len(self.directions)):
            beyond = seen[at, level] - self.cuts[node, level]
            left, right = beyond <= overlap, beyond > -overlap
            node = np.concatenate([self.below[node[left], 0], self.below[node[right], 1]])
            leaf = np.concatenate([leaf[left] * 2, leaf[right] * 2 + 1])
            at = np.concatenate([at[left], at[right]])
        return at, leaf


def _leaf_numbers(distinct: DataFrame, forest: list[Tree], width: int, overlap: float) -> DataFrame:
    """``distinct`` with ``leaves``, the numbers of all leaves of each vector in all trees."""
    known = distinct.sparkSession.sparkContext.broadcast(forest)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = unit_vectors(batch.column("embedding"), width)
            found = [tree.leaves(vectors, overlap) for tree in known.value]
            at = np.concatenate([at for at, _ in found])
            leaf = np.concatenate([leaf * len(found) + k for k, (_, leaf) in enumerate(found)])
            order = np.lexsort((leaf, at))
            offsets = pa.array(np.searchsorted(at[order], np.arange(len(batch) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(leaf[order], pa.int64()))],
                [*batch.schema.names, "leaves"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    return distinct.mapInArrow(assign, f"{schema}, leaves array<bigint>")


def _met_before(earlier: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the vectors i and j have a number in common; -1 is none."""
    met = np.zeros(len(i), dtype=bool)
    for column in earlier.T:
        own = column[i]
        met |= (own >= 0) & (earlier[j] == own[:, None]).any(axis=1)
    return met


def links_in_leaf(vectors: np.ndarray, copies: np.ndarray, earlier: np.ndarray, first: np.ndarray,
                  second: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's number of links, copies included, and the root of its component.

    Pairs of one vector from ``first`` and one from ``second`` are compared, two
    lists of indexes that are the same or have nothing in common.  Pairs that share
    a number in ``earlier`` are joined but not counted.
    """
    counts, root = np.zeros(len(vectors), dtype=np.int64), np.arange(len(vectors))
    single = vectors.astype(np.float32)
    others = single[second].T
    same = first is second
    for start in range(0, len(first), ROWS):
        cosine = single[first[start:start + ROWS]] @ others
        i, j = np.nonzero(cosine >= min_cosine - ROUNDING)
        close = cosine[i, j] < min_cosine + ROUNDING
        i, j = first[start + i], second[j]
        kept = i != j
        kept[close] &= np.einsum("ij,ij->i", vectors[i[close]], vectors[j[close]]) >= min_cosine
        i, j = i[kept], j[kept]
        _join_roots(root, i, j)
        new = ~_met_before(earlier, i, j)
        i, j = i[new], j[new]
        np.add.at(counts, i, copies[j])
        if not same:
            np.add.at(counts, j, copies[i])
    return counts, root


def leaf_links(distinct: DataFrame, width: int, min_cosine: float, block: int = 4096) -> DataFrame:
    """``node``, ``other`` and ``links`` for the linked vectors of every leaf.

    ``distinct`` has the columns node, copies, embedding and leaves.
    ``other`` connects the vector to its component in the leaf.
    """
    placed = distinct.select("node", F.explode("leaves").alias("leaf"), F.size("embedding").alias("size"))
    large = staged(placed.groupBy("leaf", "size").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
                   .filter("blocks > 1"), "large_leaves")
    # A vector of a large leaf meets those of each block in a task of its own.
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    cells = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(
        F.least(own, k).alias("a"), F.greatest(own, k).alias("b")))
    rows = (distinct.select("*", F.explode("leaves").alias("leaf"), F.size("embedding").alias("size"))
            .join(large, ["leaf", "size"], "left").select("*", own.alias("own"), F.explode(cells).alias("cell"))
            .select("node", "copies", "embedding", "leaves", "leaf", "size", "own", "cell.a", "cell.b"))

    def compare(table: pa.Table) -> pa.Table:
        leaf, a, b = (table[c][0].as_py() for c in ("leaf", "a", "b"))
        numbers = table["leaves"].combine_chunks()
        sizes = numbers.value_lengths().to_numpy(zero_copy_only=False)
        earlier = np.full((len(sizes), sizes.max()), -1)
        earlier[np.arange(sizes.max()) < sizes[:, None]] = numbers.flatten().to_numpy(zero_copy_only=False)
        # Within a tree and between trees, leaves come in the order of their numbers.
        earlier = np.where(earlier < leaf, earlier, -1)
        earlier = earlier[:, (earlier >= 0).any(axis=0)]
        own, nodes = table["own"].to_numpy(), table["node"].to_numpy()
        first = np.flatnonzero(own == a)
        counts, root = links_in_leaf(
            unit_vectors(table["embedding"], width), table["copies"].to_numpy(), earlier,
            first, first if a == b else np.flatnonzero(own == b), min_cosine)
        linked = np.flatnonzero((counts > 0) | (root != np.arange(len(root))))
        return pa.table({"node": nodes[linked], "other": nodes[root[linked]], "links": counts[linked]})

    return rows.groupBy("leaf", "size", "a", "b").applyInArrow(compare, "node bigint, other bigint, links bigint")


def _usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all of them zero."""
    wrong = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, wrong) & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, trees: int = 4, leaf_size: int = 512,
                           sample: int = 16384, overlap: float = 0.35) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    ``n_links`` is the number of other rows linked directly, ``component_id`` the
    smallest vec_id reachable over links.  Rows whose vec_id is that one are kept.

    The trees are fitted on about ``sample`` vectors.  ``overlap`` is the share of
    the distance of two barely similar vectors that still crosses a cut, in
    standard deviations.  Vectors that are null, zero or have null or non-finite
    components link with nothing, nor do vectors of different lengths.  Rows with
    equal ids or vectors are judged each on its own; a component without any
    vec_id has a null component_id.
    """
    vector = F.when(_usable("embedding"), F.col("embedding"))
    rows = vectors.select("vec_id", vector.alias("embedding"))
    key = F.xxhash64("embedding").alias("key"), F.xxhash64(F.lit(1), "embedding").alias("key2")
    distinct = staged(
        rows.filter("embedding is not null").groupBy(*key)
        .agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
        .withColumn("node", F.monotonically_increasing_id()), "vectors")

    count, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    share = min(1.0, sample / max(count, 1))
    fitted_on = distinct.filter(F.pmod("key2", F.lit(1 << 20)) < share * (1 << 20)).select("embedding").toArrow()
    seen = unit_vectors(fitted_on["embedding"], width) if len(fitted_on) else np.zeros((0, width or 1))
    depth = max(0, math.ceil(math.log2(max(count, 1) / leaf_size)))
    forest = [Tree.fitted(seen, depth, seed) for seed in range(trees if depth else 1)]
    distance = math.sqrt((2 - 2 * min_cosine) / (width or 1))
    placed = staged(_leaf_numbers(distinct.select("node", "copies", "embedding"), forest, width or 1, overlap * distance), "leaves")
    links = staged(leaf_links(placed, width or 1, min_cosine), "vector_links")

    roots = component_roots(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    member = (distinct.select("key", "key2", "node", "copies", "first").join(counted, "node", "left")
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    found = member.join(smallest, "root").select(
        "key", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    hashed = rows.select("vec_id", F.col("embedding").isNotNull().alias("usable"), *key)
    judged = hashed.filter("usable").join(found, ["key", "key2"]).select("vec_id", "n_links", "component_id").unionAll(
        hashed.filter("not usable").select("vec_id", F.lit(0).cast("bigint"), F.col("vec_id")))
    return judged.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
