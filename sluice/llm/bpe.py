"""Byte-level BPE token ids for whole Arrow columns."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names.

    The same vocabulary as a tokenizers file, with its special tokens, lies beside it.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


@lru_cache(maxsize=2)
def load(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file; kept for the life of a Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(_twin(path), encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _twin(path: str) -> str:
    return os.path.splitext(path)[0] + ".json"


@lru_cache(maxsize=4)
def _library(path: str, special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(_twin(path))
    tokenizer.encode_special_tokens = not special
    return tokenizer


@lru_cache(maxsize=2)
def token_bytes(path: str) -> np.ndarray:
    """Length in bytes of every token id."""
    encoding = load(path)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.max_token_value + 1)])


def encode(path: str, text: str, special: bool = False) -> np.ndarray:
    """Token ids of one whole text.

    Names of special tokens in it are ordinary text, or with ``special`` become those tokens.
    """
    try:
        return load(path).encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
    except ValueError:  # its splitting pattern gives up on runs of about a million blanks
        return np.array(_library(path, special).encode(text, add_special_tokens=False).ids, np.uint32)
