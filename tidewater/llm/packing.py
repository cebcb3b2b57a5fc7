"""Packing documents into fixed training windows by least squares.

Every document becomes its token ids followed by an end id.  Full windows are
cut off its front and stand alone; what remains is a tail shorter than the
window.  Tails are packed by their length histogram, after *non-negative
least-squares histogram packing*:

1. enumerate the combinations of up to three lengths that fill a window;
2. solve for non-negative repeat counts whose use of each length comes
   closest to the histogram;
3. round the counts, keep what the histogram can serve;
4. pack the residual tails greedily, longest first, cutting a tail where that
   fills a window.

The histogram, the combinations and the resulting plan are bounded by the
window length, however many documents there are, so the plan is made on the
driver; numbering the tails and placing them runs on the executors.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import staged
from tidewater.llm.tokenizer import encoder
from tidewater.operators.sequence import number_rows
from tidewater.sources.tables import read_table

#: Tails can be cut at multiples of this many ids.
GRID = 16


def combinations(window: int) -> np.ndarray:
    """Every way to fill ``window`` with two or three lengths, as rows a >= b >= c.

    Pairs have c = 0.
    """
    found = []
    for a in range(-(-window // 3), window):
        rest = window - a
        b = np.arange(-(-rest // 2), min(a, rest) + 1)
        found.append(np.stack([np.full_like(b, a), b, rest - b], axis=1))
    return np.concatenate(found) if found else np.empty((0, 3), dtype=np.int64)


def solve_repeats(combos: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts x that minimise |A x - histogram|.

    A counts how often each combination uses each length.  Multiplicative
    updates keep x non-negative and never raise the squared error.
    """
    target = histogram.astype(float)
    target[0] = 0
    pull = target[combos].sum(axis=1)
    x = np.where(pull > 0, pull / max(pull.sum(), 1.0) * target.sum() / 3, 0.0)
    for _ in range(steps):
        used = np.bincount(combos.ravel(), np.repeat(x, 3), len(target))
        used[0] = 0
        x *= pull / np.maximum(used[combos].sum(axis=1), 1e-12)
    return x


def plan_windows(histogram: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Place every tail: rows (length, first, last, start, stop, sequence, offset).

    A row places ids start..stop of the tails numbered first..last-1 among
    those of ``length``: tail first+i goes to window sequence+i at ``offset``.
    Returns the rows and the number of windows.
    """
    rows: list[tuple[int, ...]] = []
    sequences = 0
    taken = np.zeros_like(histogram)
    combos = combinations(window)
    repeats = solve_repeats(combos, histogram)
    # Rounding the running total keeps the number of windows; rounding each
    # count would lose all those below one half.
    whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    for k in np.flatnonzero(whole):
        lengths = [int(n) for n in combos[k] if n]
        n = min([int(whole[k]), *((histogram[a] - taken[a]) // lengths.count(a) for a in lengths)])
        if n <= 0:
            continue
        offset = 0
        for a in lengths:
            rows.append((a, taken[a], taken[a] + n, 0, a, sequences, offset))
            taken[a] += n
            offset += a
        sequences += int(n)

    # Residual pieces by length; each is (tail length, first, last, start).
    pool: dict[int, list[tuple[int, int, int, int]]] = {}
    for a in np.flatnonzero(histogram - taken):
        pool[int(a)] = [(int(a), int(taken[a]), int(histogram[a]), 0)]
    while pool:
        longest = max(pool)
        chosen, gap = [(longest, longest)], window - longest
        left = {a: sum(p[2] - p[1] for p in pieces) for a, pieces in pool.items()}
        left[longest] -= 1
        while gap:
            fits = [a for a, n in left.items() if n > 0 and a <= gap]
            cut = gap // GRID * GRID
            larger = [a for a, n in left.items() if n > 0 and a > gap]
            if gap in fits or (fits and not (larger and cut)):
                size = part = max(fits)
            elif larger and cut:
                size, part = max(larger), cut
            else:
                break
            chosen.append((size, part))
            left[size] -= 1
            gap -= part
        sizes = [size for size, _ in chosen]
        heads = {size: pool[size][-1] for size in sizes}
        # At least one: a length whose last group is too short takes from the next.
        n = max(1, min((heads[s][2] - heads[s][1]) // sizes.count(s) for s in heads))
        offset = 0
        for size, part in chosen:
            length, first, last, start = pool[size].pop()
            rows.append((length, first, first + n, start, start + part, sequences, offset))
            if first + n < last:
                pool[size].append((length, first + n, last, start))
            if part < size:
                pool.setdefault(size - part, []).insert(0, (length, first, first + n, start + part))
            offset += part
        pool = {a: pieces for a, pieces in pool.items() if pieces}
        sequences += n
    return np.array(rows, dtype=np.int64).reshape(-1, 7), sequences


def crc_after(whole: int, head: int, length: int) -> int:
    """CRC-32 of the last ``length`` bytes, given those of all bytes and of the rest."""
    zeros = bytes(length)
    return whole ^ zlib.crc32(zeros, head) ^ zlib.crc32(zeros)


def encode_documents(docs: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """One row per document: its tokens, the CRC-32 of each full window and its tail.

    ``marks`` holds the CRC-32 of the tail's first 16, 32, ... ids and last of
    all of them, so that a piece cut from it later needs no second encoding.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(tokenizer)
        for batch in batches:
            tokens, full, tails, marks = [], [], [], []
            for text in batch["text"]:
                ids = ids_of(text).tobytes() + end
                cut = len(ids) // (4 * window) * 4 * window
                full.append([zlib.crc32(ids[i:i + 4 * window]) for i in range(0, cut, 4 * window)])
                crc, seen = 0, []
                for i in range(cut, len(ids), 4 * GRID):
                    crc = zlib.crc32(ids[i:i + 4 * GRID], crc)
                    seen.append(crc)
                tokens.append(len(ids) // 4)
                tails.append((len(ids) - cut) // 4)
                marks.append(seen)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "doc_tokens": tokens, "full": full,
                                "tail": tails, "marks": marks})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        encode, "doc_id bigint, doc_tokens bigint, full array<bigint>, tail bigint, marks array<bigint>")


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    Returns one row per piece: doc_id, start and length in the document's ids,
    the CRC-32 of the ids, doc_tokens, sequence_id and offset in the sequence.
    The pieces of a sequence follow each other without gaps from offset 0.
    Null and empty texts hold the end id alone.  Documents that share an id or
    a text are packed each on its own; an empty table gives no pieces.
    """
    # Written first: numbering reads its rows twice, and encoding is the costly part.
    encoded = number_rows(staged(encode_documents(docs, tokenizer, window, end_id), "packing"),
                          ["doc_id"], by=["tail"], name="rank")
    histogram = np.zeros(window, dtype=np.int64)
    for row in encoded.groupBy("tail").count().collect():  # one row per length below the window
        histogram[row["tail"]] = row["count"]
    histogram[0] = 0
    plan, sequences = plan_windows(histogram, window)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    bounds = np.searchsorted(plan[:, 0], np.arange(window + 1))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, tokens, tail, marks, rank in zip(
                    batch["doc_id"], batch["doc_tokens"], batch["tail"], batch["marks"], batch["rank"]):
                own = plan[bounds[tail]:bounds[tail + 1]]
                for _, first, _, start, stop, sequence, offset in own[(own[:, 1] < rank) & (rank <= own[:, 2])]:
                    crc = int(marks[-1] if stop == tail else marks[stop // GRID - 1])
                    if start:
                        crc = crc_after(crc, int(marks[start // GRID - 1]), 4 * int(stop - start))
                    out.append((doc, tokens - tail + start, stop - start, crc, tokens,
                                sequence + rank - 1 - first, offset))
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                             "sequence_id", "offset"])

    tails = encoded.filter("tail > 0").select("doc_id", "doc_tokens", "tail", "marks", "rank").mapInPandas(
        place, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
               "sequence_id bigint, offset bigint")
    full = (encoded.select("doc_id", "doc_tokens", F.posexplode("full").alias("part", "ids_crc32"))
            .select("doc_id", (F.col("part") * F.lit(window).cast("bigint")).alias("start"),
                    F.lit(window).cast("bigint").alias("length"), "ids_crc32", "doc_tokens",
                    (F.monotonically_increasing_id() + sequences).alias("sequence_id"),
                    F.lit(0).cast("bigint").alias("offset")))
    return full.union(tails)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, one row per piece."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, root, "documents"), tokenizer)
