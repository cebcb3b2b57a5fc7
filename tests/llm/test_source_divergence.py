"""Source divergence against whole-number brute force, over texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewater.llm.source_divergence import PerfectHash, divergence, hashed, shares

SCHEMA = "text string, lang string, source string, term string, n int"


def brute_force(docs, top):
    in_docs, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = ["".join(c.lower() if c < "\x80" else c for c in term) for term in found]
        in_docs[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    rows = []
    for lang, n in in_docs.items():
        kept = [t for t in n if n[t] >= 3]
        own = {s: c for (x, s), c in used.items() if x == lang}

        def share(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        everywhere, by = share(sum(own.values(), Counter())), {s: share(c) for s, c in own.items()}
        far = lambda p, q: (p - q) ** 2 // q
        for s, p in by.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), o.encode()) for o, q in by.items() if o != s]
            terms = [(-far(p[t], everywhere[t]), t.encode()) for t in kept if own[s][t] and p[t] > everywhere[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(rows)


def texts(seed, n):
    r = random.Random(seed)
    words = ["Ab", "ab", "é", "É", "日本", "😀", "x-y", "don't", "A1b", *(f"w{chr(97 + i)}" for i in range(20))]
    return [(" ".join(r.choice(words[:r.randint(3, len(words))]) for _ in range(r.randint(0, 60))),
             r.choice(["en", "fr", None]), r.choice(["a", "b", "c", "é", None, ""])) for _ in range(n)]


@pytest.mark.parametrize("docs", [
    [], [(None, None, None)], [("only once", "en", "a"), ("other", "en", "b"), (None, "en", "c")],
    [("same words " * 9000, "en", "a")] * 4, texts(1, 150) + [(None, "en", "empty")] * 2])
@pytest.mark.parametrize("limits", [{}, {"shard_terms": 5, "at_once": 10}])
def test_divergence_equals_brute_force(spark, docs, limits):
    table = spark.createDataFrame([(*d, "own", 1) for d in docs], SCHEMA).repartition(3)
    got = divergence(table, top=7, **limits).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, got)) == brute_force(docs, 7)


def test_perfect_hash_has_a_slot_for_each_term_and_none_for_others():
    terms = [f"t{i}".encode() for i in range(5000)]
    hashes = hashed(terms)
    hashes[10:13] = hashes[10]  # as if three terms had the same 64-bit hash
    table = PerfectHash.of(terms, hashes)
    slots = table.slots(np.array(terms, dtype=object), hashes)
    assert sorted(slots) == list(range(5000))
    assert [table.terms[s] for s in slots] == terms
    others = np.array([f"o{i}".encode() for i in range(5000)], dtype=object)
    assert (table.slots(others, hashed(others)) == -1).all()


def test_shares_stay_exact_for_huge_counts():
    counts = np.array([0, 10 ** 13, 3 * 10 ** 13])
    want = [1 + 10 ** 9 * (int(c) + 1) // (4 * 10 ** 13 + 3) for c in counts]
    assert shares(counts, 4 * 10 ** 13, 3).tolist() == want
