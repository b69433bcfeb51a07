"""A compact parity bitmap of a text's shingles, used to prune dissimilar pairs without recall loss.

A sketch cannot reliably distinguish a similarity of 0.75 from 0.8, and a large group of edited
copies produces many such pairs. Here, each distinct shingle flips one bit. The Hamming distance
between two bitmaps is a lower bound on the size of the symmetric difference of the shingle sets,
and is nearly tight when that difference is small (Sandes, Teodoro and Melo, "Bitmap Filter:
Speeding Up Exact Set Similarity Joins with Bitwise Operations", 2020).
"""

from __future__ import annotations

import numpy as np

from quayside.operators.tasks import register_pickle_by_value

_SIGNATURE_BITS = 4096


def parity_summary(hashes: np.ndarray) -> bytes:
    """Serialize the total and distinct shingle counts and the parity bitmap as 64-bit words."""
    distinct = np.unique(hashes)
    bits = (
        np.bincount(
            (distinct % _SIGNATURE_BITS).astype(np.intp), minlength=_SIGNATURE_BITS
        )
        % 2
    )
    return (
        np.array([len(hashes), len(distinct)], np.uint64).tobytes()
        + np.packbits(bits).tobytes()
    )


def similarity_upper_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return an upper bound on the probability Jaccard similarity for each pair of summaries.

    If a and b are the fractions of each text's weight on shared shingles, the similarity is at
    most 1 / (1 / a + 1 / b - 1).
    """
    hamming_distance = np.bitwise_count(left[:, 2:] ^ right[:, 2:]).sum(axis=1)
    size_diff = left[:, 1].astype(float) - right[:, 1]
    a = 1 - (hamming_distance + size_diff).clip(min=0) / 2 / left[:, 0]
    b = 1 - (hamming_distance - size_diff).clip(min=0) / 2 / right[:, 0]
    return a * b / np.maximum(a + b - a * b, np.finfo(float).tiny)


register_pickle_by_value(__name__)
