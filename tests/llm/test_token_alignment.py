"""Alignment of two tokenizers against a plain walk over both, over texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tidewater.llm.token_alignment import alignment_report, common_values

SCHEMA = "doc_id bigint, text string, row string, pair int"
PARTS = ["a", " ", "  ", "\n", "\t", "é", "日本", "<s>", "<|endoftext|>", "▁", "foo", "🙂", "\r\n", "x1", "\x00",
         "<0x0A>", "ﬁ", " ", "The quick", "don't", "12345", "̈"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_force(texts, files):
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = {bytes([b]).decode("latin-1"): b for b in range(256)}
    shown = {c: b for b in range(256) for c in [chr(b)] if 33 <= b < 127 or 161 <= b < 173 or b >= 174}
    shown |= {chr(256 + i): b for i, b in enumerate(b for b in letters.values() if b not in shown.values())}
    results, count = [], Counter()
    for text in texts:
        a = b = []
        if text:
            a = [(i, bytes(shown[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
            if any(b"".join(p for _, p in side) != (" " + text).encode() for side in (a, b)):
                a = b = []
        ends = [{sum(len(p) for _, p in side[:k + 1]): k for k in range(len(side))} for side in (a, b)]
        links, groups, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            k, m = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(str(x) for x, _ in a[i:k]) + "|" + ",".join(str(x) for x, _ in b[j:m]))
            links.append((a[k - 1][0], b[m - 1][0]))
            i, j = k, m
        count.update(links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        results.append((len(a), len(b), len(groups), links, digest))
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return {i: (n_a, n_b, n, len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), digest)
            for i, (n_a, n_b, n, links, digest) in enumerate(results)}


def mixed(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice(PARTS) for _ in range(r.randint(1, 25))) for _ in range(n)]


@pytest.mark.parametrize("texts", [
    [], [None, ""], ["same text"] * 30, [None, "", " ", "  a ", "x" * 5000, "The quick brown fox " * 300, *mixed(1, 300)]])
def test_report_equals_a_plain_walk(spark, files, texts):
    table = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = alignment_report(table, *files).collect()
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert {r["doc_id"]: tuple(r[c] for c in columns) for r in got} == brute_force(texts, files)


def test_common_values_of_lists_of_any_length():
    r = np.random.default_rng(2)
    for n, m in [(0, 0), (0, 5), (1, 1000), (3000, 40), (2000, 2000), (70, 71)]:
        a, b = (np.sort(r.choice(4000, size, replace=False)) for size in (n, m))
        i, j = common_values(a, b)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))
