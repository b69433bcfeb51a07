"""Weighted word shingles, their probability Jaccard similarity, and sketches that estimate it.

The sketch follows Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash Algorithms for the
(Probability) Jaccard Similarity" (2020). Each shingle generates a Poisson process with a rate equal
to its weight, and each arrival is assigned to a random register. A register stores the shingle with
the earliest arrival. Two texts match in a register with probability equal to their similarity.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.batches import to_utf8_bytes, lengths_to_offsets
from quayside.operators.tasks import register_pickle_by_value

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
_ARRIVALS_PER_PASS = 1 << 17


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted shingle hashes, including duplicates, and the per-text offsets.

    Texts are lowercased and split on whitespace. A text with fewer than ``width`` words,
    including an empty one, produces a single shingle.
    """
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(encoded.dictionary)), np.uint64
    )
    word_counts = pc.list_value_length(words).to_numpy()
    starts = lengths_to_offsets(word_counts + width)

    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[_concat_ranges(starts[:-1], word_counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * _GOLDEN + padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(word_counts - width + 1, 1)
    hashes = _mix_hash(rolling_hashes[_concat_ranges(starts[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    return hashes, offsets


def sketches(hashes: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Return the hash of the earliest-arriving shingle for each text and register.

    A shingle's weight is its occurrence count. Sampling stops for a shingle once its latest arrival
    time reaches the maximum over its text's registers, which takes one or two draws in a long text.
    """
    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    shingles = hashes[run_starts]
    weights = np.diff(run_starts, append=len(hashes))
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[run_starts]

    min_times = np.full((len(offsets) - 1) * num_registers, np.inf)
    registers = np.zeros(len(min_times), np.uint64)
    last_times, num_draws = np.zeros(len(shingles)), 0
    while len(shingles):
        batch_size = max(1, min(num_draws // 2, _ARRIVALS_PER_PASS // len(shingles)))
        draw_ids = np.arange(
            num_draws + 1, num_draws + batch_size + 1, dtype=np.uint64
        )[:, None]
        bits = _mix_hash(shingles + draw_ids * _GOLDEN).view(np.int64)
        uniform = ((bits >> 24 & 2**40 - 1) + 0.5) / 2**40
        times = last_times - np.log(uniform).cumsum(axis=0) / weights
        slots = text_ids * num_registers + ((bits & 2**24 - 1) * num_registers >> 24)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        is_min = times == min_times[slots]
        registers[slots[is_min]] = np.broadcast_to(shingles, is_min.shape)[is_min]

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, num_registers).max(axis=1)[text_ids]
        )
        shingles = shingles[active]
        weights = weights[active]
        text_ids = text_ids[active]
        last_times = times[-1][active]
        num_draws = num_draws + batch_size
    return registers.reshape(-1, num_registers)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact probability Jaccard similarity of two multisets of shingle hashes.

    This is the sum over shared shingles i of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]),
    which reduces to the standard Jaccard similarity if no shingle is repeated. With shingles sorted
    by x / y, the inner sum uses the y term for those before i and the x term for the rest.
    """
    left_hashes, x = np.unique(left, return_counts=True)
    right_hashes, y = np.unique(right, return_counts=True)
    right_indices = right_hashes.searchsorted(left_hashes).clip(max=len(y) - 1)
    is_shared = right_hashes[right_indices] == left_hashes
    x, y = x[is_shared], y[right_indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    y_prefix_sum = len(right) - y.sum() + y.cumsum() - y
    x_suffix_sum = len(left) - x.cumsum() + x
    return float((1 / (y_prefix_sum / y + x_suffix_sum / x)).sum())


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)


register_pickle_by_value(__name__)
