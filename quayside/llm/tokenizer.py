"""A byte-level BPE tokenizer, compiled into two finite-state transducers.

The first pre-tokenizes text into words using a prefix scan over per-chunk state maps. The second
consumes the bytes of each distinct word, and its transitions emit token counts. Counts and ids
match the ``tokenizers`` library and are computed several times faster.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import islice

import numpy as np
from pyspark.sql import SparkSession

from quayside.llm.batches import (
    split_bytes,
    concat_bytes,
    lengths_to_offsets,
    cache_per_worker,
)
from quayside.llm.merge_transducer import MergeTransducer
from quayside.llm.split_transducer import END_OF_TEXT, SplitTransducer
from quayside.llm.tokenizer_file import read_tokenizer
from quayside.operators.tasks import register_pickle_by_value

ID_BYTES = 4


class CompiledTokenizer:
    """A transducer-based tokenizer built from a vocabulary. Input texts are UTF-8 bytes."""

    def __init__(
        self, merges: np.ndarray, ids: np.ndarray, special_ids: dict[bytes, int]
    ) -> None:
        self._splitter = SplitTransducer()
        self._merger = MergeTransducer(merges)
        self._ids = ids
        self._special_ids = {
            token: token_id.to_bytes(ID_BYTES, "little")
            for token, token_id in special_ids.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            b"(%b)" % (b"|".join(map(re.escape, longest_first)) or b"(?!)")
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text."""
        segments_by_text = [self._special.split(text)[::2] for text in texts]
        distinct_words, word_indices, segment_offsets = self._words(segments_by_text)
        text_offsets = segment_offsets[
            lengths_to_offsets([len(segments) for segments in segments_by_text])[:-1]
        ]
        # Each segment's end marker counts as one token. It stands in for the special token that
        # follows, except after a text's last segment, so subtract 1.
        return (
            np.add.reduceat(
                self._merger.count(*distinct_words)[word_indices], text_offsets
            )
            - 1
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as little-endian uint32."""
        parts_by_text = [self._special.split(text) for text in texts]
        distinct_words, word_indices, segment_offsets = self._words(
            [parts[::2] for parts in parts_by_text]
        )
        tokens, counts = self._merger.encode(*distinct_words)
        ids_by_word = split_bytes(
            self._ids[tokens], lengths_to_offsets(counts) * ID_BYTES
        )
        ids, offsets = concat_bytes(ids_by_word.take(word_indices))
        bounds = offsets[segment_offsets].tolist()
        encoded_segments = (
            ids[start : end - ID_BYTES] for start, end in zip(bounds, bounds[1:])
        )
        for parts in parts_by_text:
            parts[1::2] = [
                self._special_ids[special_token] for special_token in parts[1::2]
            ]
            parts[0::2] = islice(encoded_segments, len(parts[0::2]))
        return [b"".join(parts) for parts in parts_by_text]

    def _words(
        self, segments_by_text: list[list[bytes]]
    ) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
        """Split the segments between special tokens into words, ending each segment with a marker.

        Returns the distinct words, the dictionary index of each word, and the segment offsets
        measured in words.
        """
        all_segments = [
            segment for segments in segments_by_text for segment in segments
        ]
        data = END_OF_TEXT.join([*all_segments, b""])
        offsets = np.append(self._splitter.word_starts(data), len(data))
        words = split_bytes(data, offsets).dictionary_encode()
        segment_offsets = np.searchsorted(
            offsets, lengths_to_offsets([len(segment) + 1 for segment in all_segments])
        )
        return concat_bytes(words.dictionary), words.indices.to_numpy(), segment_offsets


def make_tokenizer_getter(
    spark: SparkSession, path: str | None
) -> Callable[[], CompiledTokenizer]:
    """Return a getter for use in tasks that compiles the tokenizer once per Python worker."""
    return cache_per_worker(spark, CompiledTokenizer, *read_tokenizer(path))


register_pickle_by_value(__name__)
