"""Secrets in text: known forms, and strings that compress badly near sensitive words.

Assignments to password-like names, access key ids and long hexadecimal
strings have known forms.  Other secrets are recognised by their novelty: a
word or identifier costs few extra bytes when its surroundings and a dictionary
of the corpus's identifiers are already known to a compressor, random
characters cost nearly their full length.  Every long mixed string near a
sensitive word is therefore compressed with zstandard together with its
surroundings, primed with that dictionary, and reported if the bytes it adds
come close to its own length.  Further copies of the string are taken out of the
surroundings first, as a secret set in one line is often used in the next.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.staging import staged
from tidewater.sources.tables import read_table

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Begins with the digit, so that other characters are passed over without looking at what stands around them.
HEX = re.compile(r"[0-9a-f](?<![0-9a-f]{2})[0-9a-f]{31,}")
KINDS = ("assign", "access", "hex")
#: Words near which a random string is likely a secret.
SENSITIVE = ("passw", "passphrase", "secret", "token", "apikey", "api_key", "api-key", "access key",
             "private key", "credential", "authorization", "bearer")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the secrets with known forms, by start and kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ("passw", "secret", "token", "api")):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def added_bytes(compress, before: str, candidate: str, after: str) -> int:
    """Compressed bytes that ``candidate`` adds to its surroundings."""
    rest = len(compress((before + after).encode()))
    return len(compress((before + candidate + after).encode())) - rest


def surroundings(text: str, start: int, end: int, reach: int) -> tuple[str, str]:
    """``reach`` characters before and after a string, without further copies of it.

    The parts of an assignment such as ``name=value`` that are long enough to be
    candidates themselves count as copies too.
    """
    low, high = max(0, start - reach), min(len(text), end + reach)
    value = text[start:end]
    copies = [value, *(part for part in value.split("=") if 16 <= len(part) < len(value))]
    for copy in copies:
        # A copy across the edge would leave a piece of itself.
        cut = text.find(copy, max(0, low - len(copy) + 1), min(start, low + len(copy) - 1))
        low = cut + len(copy) if cut >= 0 else low
        cut = text.find(copy, max(end, high - len(copy) + 1), high + len(copy) - 1)
        high = cut if cut >= 0 else high
    before, after = text[low:start], text[end:high]
    for copy in copies:
        before, after = before.replace(copy, ""), after.replace(copy, "")
    return before, after


def novel_strings(text: str, compress, share: float, reach: int = 60) -> list[tuple[int, int]]:
    """Mixed strings within ``reach`` characters of a sensitive word that add ``share`` of their length."""
    # Bytes have only A to Z lower-cased, so that places stay the same.
    lower = text.lower() if text.isascii() else text.encode().lower().decode()
    if not any(word in lower for word in SENSITIVE):
        return []
    found = []
    for m in CANDIDATE.finditer(text):
        value, start, end = m[0], m.start(), m.end()
        if sum(any(c in kind for c in value) for kind in (
                "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) < 2:
            continue
        before, after = lower[max(0, start - reach):start], lower[end:end + reach]
        if any(word in before or word in after for word in SENSITIVE):
            before, after = surroundings(text, start, end, 4 * reach)
            if added_bytes(compress, before, value, after) >= share * len(value):
                found.append((start, end))
    return found


def identifier_dictionary(docs: DataFrame, entries: int = 4096) -> bytes:
    """The ``entries`` identifiers that fill most of the corpus, the foremost last.

    Only names without digits enter, so that a secret copied into many
    documents does not become part of what counts as known.
    """
    # Names are matched rather than split apart, so that short words and what lies between are never made into rows.
    names = docs.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_]{4,}+"), F.lit(0))).alias("name"))
    # Written first, so that the tasks choose the entries and only these reach the driver.
    top = staged(names.groupBy("name").agg((F.count(F.lit(1)) * F.length("name")).alias("weight"))
                 .orderBy(F.desc("weight"), "name").limit(entries), "identifiers")
    rows = sorted(top.collect(), key=lambda r: (-r["weight"], r["name"]))
    return " ".join(r["name"] for r in reversed(rows)).encode()


def secrets(docs: DataFrame, share: float = 0.6, entries: int = 4096) -> DataFrame:
    """Counts and spans of secrets in the whole ``text`` of every row.

    ``base_sha256`` is the digest of the spans with known forms, written as
    kind:start:end in code points, by start and then kind, joined by commas;
    ``spans`` holds these and, as kind ``novel``, the strings found by
    compression.  A null text counts as empty and has no spans.  Rows that
    share an id are searched each on its own.
    """
    dictionary = identifier_dictionary(docs, entries)
    written = lambda spans: ",".join(f"{(*KINDS, 'novel')[kind]}:{start}:{end}" for start, end, kind in spans)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        primed = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT) \
            if len(dictionary) >= 8 else None
        compress = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False).compress
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base = known_secrets(text)
                more = [(start, end, 3) for start, end in novel_strings(text, compress, share)
                        if not any(a < end and start < b for a, b, _ in base)]
                rows.append((*[sum(kind == k for _, _, kind in base) for k in range(3)],
                             hashlib.sha256(written(base).encode()).hexdigest(),
                             written(sorted(base + more, key=lambda s: (s[0], s[2])))))
            out = pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        scan, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secrets(read_table(spark, root, "documents").select("doc_id", "text"))
