"""Near-duplicate vectors against a comparison of all pairs, over vectors made up for the tests."""

import numpy as np
import pytest

from tidewater.llm.embedding_dedup import near_duplicate_vectors

SCHEMA = "vec_id bigint, embedding array<float>, node string, links int"


def brute_force(vectors, min_cosine=0.95):
    """Links and smallest reachable id by vec_id; equal lengths and usable vectors only."""
    def unit(v):
        if not v or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, dtype=np.float32).astype(float)
        return v / np.linalg.norm(v)
    units = [unit(v) for v in vectors]
    near = {i: {j for j, b in enumerate(units) if j != i and a is not None and b is not None
                and len(a) == len(b) and a @ b >= min_cosine} for i, a in enumerate(units)}
    lowest = list(range(len(vectors)))
    for _ in vectors:
        lowest = [min([lowest[i], *(lowest[j] for j in near[i])]) for i in near]
    return {i: (len(near[i]), lowest[i], lowest[i] == i) for i in near}


def groups(seed, n, size, width=16, spread=0.04):
    """``n`` groups of ``size`` vectors around random centres."""
    r = np.random.default_rng(seed)
    centres = r.standard_normal((n, width))
    return [[float(x) for x in np.float32(c + spread * r.standard_normal(width))] for c in centres for _ in range(size)]


ODD = [None, [], [0.0] * 16, [1.0] * 16, [2.0] * 16, [1.0] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15,
       [None] + [1.0] * 15, [-0.0] * 15 + [1.0], [0.0] * 15 + [1.0], [1e38] * 16, [1e-40] * 16]


@pytest.mark.parametrize("vectors", [
    ODD, [], [[1.0, 2.0]] * 50, groups(1, 40, 3) + groups(2, 1, 80) + ODD])
def test_links_and_components_equal_all_pairs(spark, vectors):
    rows = spark.createDataFrame([(i, v, "own", None) for i, v in enumerate(vectors)], SCHEMA).repartition(3)
    got = near_duplicate_vectors(rows, leaf_size=4096).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == brute_force(vectors)
    assert len(got) == len(vectors)


def test_small_leaves_find_nearly_all_links(spark):
    """Pairs barely over the threshold, in trees that go deeper than their sample."""
    r = np.random.default_rng(3)
    a, b = r.standard_normal((2, 1500, 32))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = 0.952 * a + np.sqrt(1 - 0.952 ** 2) * b
    vectors = np.vstack([a, near]).astype(float).tolist()
    rows = spark.createDataFrame([(i, v, "own", None) for i, v in enumerate(vectors)], SCHEMA)
    got = {r["vec_id"]: r for r in near_duplicate_vectors(rows, leaf_size=64, sample=200).collect()}
    assert sum(got[i]["n_links"] == 1 for i in range(3000)) >= 0.9 * 3000
    assert all(got[i + 1500]["component_id"] in (i, i + 1500) for i in range(1500))


def test_large_leaves_are_compared_in_blocks(spark):
    from tidewater.llm import embedding_dedup
    vectors = groups(4, 2, 60)
    rows = spark.createDataFrame([(i, 1, v, [0]) for i, v in enumerate(vectors)],
                                 "node bigint, copies bigint, embedding array<float>, leaves array<bigint>")
    links = embedding_dedup.leaf_links(rows, 16, 0.95, block=25).groupBy("node").sum("links").collect()
    assert {r[0]: r[1] for r in links} == {i: n for i, (n, _, _) in brute_force(vectors).items() if n}


def test_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(7, [1.0, 0.0], "", 0), (7, [1.0, 0.0], "", 0), (None, [1.0, 0.01], "", 0),
                                  (None, [0.0, 1.0], "", 0), (9, [1.0, 0.02], "", 0)], SCHEMA)
    got = sorted(((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in near_duplicate_vectors(rows).collect()))
    assert got == [(0, 0, 0), (0, 3, 7), (7, 3, 7), (7, 3, 7), (9, 3, 7)]
