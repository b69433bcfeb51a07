"""Content-defined chunking with a gear rolling hash.

Chunk boundaries are placed at local minima of the hash. A boundary depends only on the
surrounding bytes, so an insertion affects only nearby cut points. Unlike mask-based chunking,
this produces neither tiny chunks nor a long tail of large ones (Bjørner, Blass and Gurevich,
"Content-Dependent Chunking for Differential Compression", 2010).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import xxhash

from quayside.operators.tasks import register_pickle_by_value

HASH_WINDOW = 16
# Cut points are more than this many bytes apart, and about twice as far apart on average.
LOCAL_MIN_RADIUS = 20
MAX_CHUNK_BYTES = 160

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
_SHIFT = 32 // HASH_WINDOW
_MAX_HASH_PADDING = np.full(LOCAL_MIN_RADIUS, np.iinfo(np.uint32).max, np.uint32)


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute the 32-bit hash ``(previous << 2) + GEAR[byte]`` at each byte by prefix doubling."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    span = 1
    while span < HASH_WINDOW:
        hashes[span:] += hashes[:-span] << np.uint32(_SHIFT * span)
        span *= 2
    return hashes


def find_cut_points(data: bytes) -> list[int]:
    """Return the offset after each local minimum of the hash, plus 0 and ``len(data)``."""
    hashes = gear_hashes(data)
    window_min = np.concatenate([_MAX_HASH_PADDING, hashes, _MAX_HASH_PADDING])
    span = 1
    while span < LOCAL_MIN_RADIUS:
        step = min(span, LOCAL_MIN_RADIUS - span)
        window_min = np.minimum(window_min[:-step], window_min[step:])
        span = span + step
    is_cut = hashes < np.minimum(
        window_min[: len(data)], window_min[LOCAL_MIN_RADIUS + 1 :]
    )
    return [0, *(np.flatnonzero(is_cut[:-1]) + 1).tolist(), len(data)]


def chunk_offsets(data: bytes, cuts: list[int] | None = None) -> list[int]:
    """Return the start offset of each chunk, followed by the final end offset.

    Pass ``cuts`` to reuse a precomputed result of :func:`find_cut_points`.
    """
    # Repetitive data has no strict local minimum, so it is split at the maximum chunk size.
    ranges = (
        range(*bounds, MAX_CHUNK_BYTES)
        for bounds in pairwise(cuts or find_cut_points(data))
    )
    return [*(start for starts in ranges for start in starts), len(data)]


def find_anchor_chunks(data: bytes, spans: np.ndarray) -> np.ndarray:
    """Return the start and end of the longest context-independent chunk in each span.

    Only cut points determined entirely by the span's own bytes are used, so identical spans get
    identical anchors. A span with fewer than two such cut points is its own anchor.
    """
    cuts = find_cut_points(data)
    offsets = np.array(chunk_offsets(data, cuts))
    cuts = np.array(cuts)
    inner_cuts = cuts.searchsorted(
        spans + [LOCAL_MIN_RADIUS + HASH_WINDOW, 1 - LOCAL_MIN_RADIUS]
    ) - [0, 1]
    bounds = offsets.searchsorted(cuts).take(inner_cuts, mode="clip")
    # The longest chunk has the smallest sort key; the key modulo len(offsets) is its index.
    sort_keys = np.arange(len(offsets))
    sort_keys[:-1] -= np.diff(offsets) * len(offsets)
    longest = np.minimum.reduceat(sort_keys, bounds.ravel())[::2, None] % len(offsets)
    return np.where(
        bounds[:, :1] < bounds[:, 1:],
        offsets.take(longest + [0, 1], mode="clip"),
        spans,
    )


register_pickle_by_value(__name__)
