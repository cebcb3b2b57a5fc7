"""Token ids of whole texts from a public tokenizer file.

``.json`` files are those of *tokenizers*, ``.model`` files those of
*sentencepiece*.  No begin, end or other special tokens are added; special
strings inside a text get their own id, as both libraries do by default.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How a byte-level vocabulary splits text before merging.
BYTE_LEVEL = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
              r"|\s++$|\s+(?!\S)|\s")
#: Such vocabularies write each byte as a printable character: itself, or for
#: bytes without one (controls, spaces, the soft hyphen) the next from U+0100.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in _SHOWN} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}
#: Unbroken runs from this length on go to *tokenizers*, whose merging stays
#: fast for them.
LONG_RUN = re.compile(r"(?<!\S)\S{2000}|(?<!\s)\s{2000}")


def _byte_level(spec: dict):
    """A *tiktoken* encoding of a plain byte-level vocabulary, or None.

    It gives the ids that *tokenizers* gives, several times faster.
    """
    import tiktoken
    split = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens", [])
    if (spec["model"]["type"] != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True)
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
        return None
    special = {t["content"]: t["id"] for t in added}
    ranks = {bytes(map(BYTE_OF.__getitem__, token)): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """The function from a text to its ids, one per tokenizer file and Python worker."""
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: np.array(model.encode(text), dtype="<u4")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    with open(path, encoding="utf-8") as f:
        fast = _byte_level(json.load(f))

    def encode(text: str) -> np.ndarray:
        if fast and not LONG_RUN.search(text):
            return fast.encode_to_numpy(text, allowed_special="all")
        return np.array(model.encode(text, add_special_tokens=False).ids, dtype="<u4")

    return encode


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: counts of one version never serve another."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()
