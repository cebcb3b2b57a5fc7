"""Alignment of two tokenizers over the same texts.

To move embeddings or scores from one vocabulary to another one needs to know
which tokens of one stand for which tokens of the other.  Both tokenizers cut
the same bytes, so the offsets where a token of each ends at once cut a text
into groups, the smallest stretches that both cover with whole tokens.

The common ends come from a galloping intersection: the shorter list of ends
drives an exponential and then binary search into the longer one.  The indexes
found slice both token lists into groups, and how far an index has moved on
since the group before is the number of tokens in the group.

The last two tokens of a group are linked.  How often two ids are linked in
all texts tells regular translations from accidents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import staged
from tidewater.llm.tokenizer import BYTE_OF, LONG_RUN, _byte_level
from tidewater.sources.tables import read_table

#: Ends of the shorter list that are searched for together.
STRIDE = 64
#: Words whose pieces a worker remembers.
REMEMBERED = 1 << 19


class ByteTokens:
    """A byte-level vocabulary of *tokenizers*; special strings are plain text."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()
        self.model.encode_special_tokens = True
        self.fast = _byte_level(spec)
        entries = sorted(spec["model"]["vocab"].items(), key=lambda entry: entry[1])
        self.bytes = [bytes(map(BYTE_OF.__getitem__, entry)) for entry, _ in entries]
        self.sizes = np.array([len(b) for b in self.bytes])

    def encode(self, text: str) -> list[int]:
        """The ids of a space and ``text``."""
        if self.fast and not LONG_RUN.search(text):
            return self.fast.encode_ordinary(" " + text)
        return self.model.encode(" " + text, add_special_tokens=False).ids


class PieceTokens(dict):
    """A *sentencepiece* model, which puts a space before the text itself.

    No piece continues after a space that follows another character, so a text's
    pieces are those of its words.  Those are remembered, as a mapping from each
    word with the spaces before it to its ids.
    """

    WORD = re.compile(" +[^ ]*")

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                      for i, piece in enumerate(pieces)]
        self.sizes = np.array([len(b) for b in self.bytes])
        self.by_word = not any(re.search("[^▁]▁", piece) for piece in pieces)

    def __missing__(self, word: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        # The model adds a space only to texts that hold something.
        self[word] = ids = self.model.encode(word[1:]) if len(word) > 1 else [self.model.piece_to_id("▁")]
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a space and ``text``."""
        if not self.by_word:
            return self.model.encode(text)
        return list(chain.from_iterable(map(self.__getitem__, self.WORD.findall(" " + text))))


@lru_cache(maxsize=4)
def tokens(path: str) -> ByteTokens | PieceTokens:
    """The tokenizer of a file, loaded once per Python worker."""
    return PieceTokens(path) if path.endswith(".model") else ByteTokens(path)


def common_values(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``a`` and where in ``b`` the values stand that both hold; both ascend strictly."""
    if len(a) > len(b):
        return common_values(b, a)[::-1]
    found, at = np.empty(len(a), dtype=np.int64), 0
    for i in range(0, len(a), STRIDE):
        sought, reach = a[i:i + STRIDE], STRIDE
        while at + reach < len(b) and b[at + reach - 1] < sought[-1]:
            reach *= 2
        found[i:i + STRIDE] = at + np.searchsorted(b[at:at + reach], sought)
        at = int(found[i + len(sought) - 1])
    inside = np.flatnonzero(found < len(b))
    hits = inside[b[found[inside]] == a[inside]]
    return hits, found[hits]


@lru_cache(maxsize=2)
def _written_ids(n: int) -> list[str]:
    """Every id under ``n`` as text, followed by each mark that can stand after it."""
    return [f"{i}{mark}" for i in range(n) for mark in ",|;"]


def written_groups(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n_ids: int) -> str:
    """``a1,a2|b1;a3|b2,b3``: the ids (under ``n_ids``) of each group, whose last tokens are given."""
    size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    # Tokens of b stand after those of a in their own group, and the other way round.
    place_a = np.arange(len(a)) + np.repeat(last_b + 1 - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(last_a + 1, size_b)
    entries = np.empty(len(a) + len(b), dtype=np.int64)
    entries[place_a], entries[place_b] = a * 3, b * 3
    entries[place_a[last_a]] += 1
    entries[place_b[last_b]] += 2
    return "".join(map(_written_ids(n_ids).__getitem__, entries.tolist()))[:-1]


def _aligned(text: str | None, first: ByteTokens | PieceTokens, second: ByteTokens | PieceTokens) -> tuple:
    """Both token counts, groups, digest of the groups, linked id pairs and how often each is linked."""
    none = (0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64))
    if not text:
        return none
    whole = b" " + text.encode()
    ids, ends = [], []
    for side in (first, second):
        found = side.encode(text)
        if b"".join(map(side.bytes.__getitem__, found)) != whole:
            return none
        ids.append(np.array(found, dtype=np.int64))
        ends.append(np.cumsum(side.sizes[ids[-1]]))
    last = common_values(*ends)
    n_ids = max(len(first.bytes), len(second.bytes))
    groups = hashlib.sha256(written_groups(*ids, *last, n_ids).encode()).hexdigest()
    pairs, times = np.unique(ids[0][last[0]] << 32 | ids[1][last[1]], return_counts=True)
    return len(ids[0]), len(ids[1]), len(last[0]), groups, pairs, times


def aligned_texts(docs: DataFrame, first: str, second: str) -> DataFrame:
    """Token counts, groups and linked id pairs of every text under two tokenizers.

    Returns doc_id, n_a, n_b, n_groups, groups_sha256 and the arrays ``pairs`` (the
    id of ``first`` times 2**32 plus that of ``second``) and ``times``.
    Null and empty texts, and those that a tokenizer does not give back byte by
    byte, have no tokens.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokens(first), tokens(second)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                n_a, n_b, n_groups, digests, pairs, times = zip(*(_aligned(t.as_py(), a, b) for t in part.column(1)))
                offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), *(pa.array(n, pa.int64()) for n in (n_a, n_b, n_groups)), pa.array(digests, pa.string()),
                    *(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int64())) for x in (pairs, times))],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])

    return docs.select("doc_id", "text").mapInArrow(
        align, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, "
               "groups_sha256 string, pairs array<bigint>, times array<bigint>")


def link_counts(links: DataFrame) -> DataFrame:
    """``count`` of each linked ``pair`` in all texts, and whether it is the ``best`` of its second id.

    ``links`` has the columns pair and n.
    """
    counts = links.groupBy("pair").agg(F.sum("n").alias("count"))
    second = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    return counts.select("pair", "count", (F.col("count") == F.max("count").over(second)).alias("best"))


def alignment_report(docs: DataFrame, first: str, second: str) -> DataFrame:
    """How well two tokenizers agree on every text, one row per row of ``docs``.

    Adds to the figures of ``aligned_texts`` the number of links, ``n_best``, the
    links to the id of ``first`` most often linked with that of ``second`` (ties
    count), and ``count_sum``, the sum over all links of how often their ids are
    linked in all texts.  Rows that repeat a doc_id are judged each on its own.
    """
    texts = staged(aligned_texts(docs, first, second).withColumn("row", F.monotonically_increasing_id()), "alignment")
    links = (texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
             .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("n")))
    counts = staged(link_counts(links), "link_counts")
    scores = (links.join(counts, "pair").groupBy("row")
              .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                   F.sum(F.col("n") * F.col("count")).alias("count_sum")))
    none = F.lit(0).cast("bigint")
    return texts.join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")


def document_token_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Byte-level tokens and word pieces of every document, aligned."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return alignment_report(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                            os.path.join(folder, "piece_bpe_32k.model"))
