"""Byte-pair vocabularies from files of ranks: one base64 token and its rank a line."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> bytes:
    """The vocabulary file ``path``; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes, controls: tuple[str, ...] = ()) -> tiktoken.Encoding:
    """The encoding of a vocabulary; ``controls`` get the ids after its last."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges,
                             special_tokens={c: len(merges) + k for k, c in enumerate(controls)})
