"""Locate, validate and index the tokenizer file used by the token operators."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np

DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes that a tokenizer file stores unchanged. The rest map in order to code points from U+0100.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), start=0x100)
)


class Vocabulary(NamedTuple):
    """A compact numeric representation of a tokenizer, a few hundred kilobytes in size.

    Tokens are indexed in merge order, after the 256 single bytes. ``merges`` holds the left and
    right indices of each merged token, and ``ids`` maps each index to the tokenizer's id.
    """

    merges: np.ndarray
    ids: np.ndarray
    special_ids: dict[bytes, int]


def read_tokenizer(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizers`` file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The file is read on the driver, so executors need neither the file nor the memory to parse
    it. It must describe a plain byte-level BPE, the only kind that can be compiled.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError("name a tokenizer file, or its folder in TOKENIZER_DIR")
        path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    rules = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    tokens, merges = index_merges(tuple(map(_token_bytes, rule)) for rule in rules)
    token_to_id = {
        _token_bytes(token): token_id for token, token_id in model["vocab"].items()
    }
    return Vocabulary(
        merges,
        np.array([token_to_id[token] for token in tokens], "<u4"),
        {token["content"].encode(): token["id"] for token in spec["added_tokens"]},
    )


def index_merges(
    rules: Iterable[tuple[bytes, bytes]],
) -> tuple[list[bytes], np.ndarray]:
    """Return the bytes of every token in merge order, and the merge rules as index pairs."""
    token_to_index = {bytes([byte]): byte for byte in range(256)}
    merges = []
    for left, right in rules:
        if (
            left not in token_to_index
            or right not in token_to_index
            or left + right in token_to_index
        ):
            raise ValueError("each merge must form a new token from two earlier ones")
        merges.append((token_to_index[left], token_to_index[right]))
        token_to_index[left + right] = len(token_to_index)
    return list(token_to_index), np.array(merges, np.int32).reshape(-1, 2)


def _token_bytes(written: str) -> bytes:
    """Decode a token from its tokenizer file representation to raw bytes."""
    return written.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
