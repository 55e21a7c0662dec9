"""Byte-level BPE ids of whole texts."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of this kind.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Character classes outside these blocks may differ between the two libraries' Unicode versions.
BEYOND_LATIN = re.compile("[^\x00-ɏ]")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def read_vocabulary(tokenizer_file: str) -> tuple[dict[bytes, int], list[str]]:
    """Id of every token by its bytes, and the strings of the special ones."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = _byte_letters(), {t["content"] for t in content["added_tokens"]}
    return {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}, sorted(special)


class BytePairEncoder:
    """Ids equal to those of the tokenizers library for a byte-level BPE file, without added special tokens.

    Latin texts go through tiktoken, which merges the same vocabulary several
    times faster; texts with other letters or with a special token's string go
    through the library itself, which is loaded at the first of them.
    """

    def __init__(self, tokenizer_file: str):
        self.file = tokenizer_file
        ranks, special = read_vocabulary(tokenizer_file)
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.other = re.compile("|".join([BEYOND_LATIN.pattern, *map(re.escape, special)]))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.file)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; null and empty texts have none."""
        if not text:
            return np.zeros(0, np.uint32)
        if self.other.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=2)
def byte_pair_encoder(tokenizer_file: str) -> BytePairEncoder:
    """The encoder of this Python process for a vocabulary file."""
    return BytePairEncoder(tokenizer_file)
