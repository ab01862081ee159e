"""Token ids of whole texts by a public tokenizer file, inside tasks."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Both libraries split these characters alike; for later ones their Unicode editions differ.
_UNUSUAL = re.compile("[^\x00-ӿ‐-‧‰-⁞]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Ids as the `tokenizers` library gives them for a byte-level BPE file.

    Its ids follow the order of the merges, so `tiktoken` can take them as ranks and
    encodes most texts several times faster. Texts with unusual characters go to
    `tokenizers` itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        added = {t.content: k for k, t in self.library.get_added_tokens_decoder().items()}
        to_byte = byte_characters()
        ranks = {bytes(to_byte[c] for c in t): k for t, k in vocabulary.items() if t not in added}
        self.fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def ids(self, text: str) -> np.ndarray:
        if _UNUSUAL.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)
