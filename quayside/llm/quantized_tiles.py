"""Exact k-nearest-neighbour search, using int8-quantized dot products to prune candidates."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quayside.operators.tasks import register_pickle_by_value

_TILE_QUERIES, _TILE_CANDIDATES = 128, 4096
_MAX_EXACT_BATCH_VALUES = 1 << 21
# Dot products of int8 codes are exact in float32 up to this many dimensions.
_MAX_FLOAT32_DIMENSIONS = 2**24 // 127**2
# Upper bound on the float64 rounding error in a distance, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-6


class QuantizedVectors(NamedTuple):
    """Vectors approximated as ``scales * codes``, with their squared norms and error bounds."""

    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray


def quantize(vectors: np.ndarray) -> QuantizedVectors:
    """Quantize vectors to int8 codes with a per-vector scale."""
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    codes = np.rint(vectors / scales[:, None])
    dequantized = codes * scales[:, None]
    squared_norms = np.square(dequantized).sum(axis=1)
    errors = np.linalg.norm(
        vectors - dequantized, axis=1
    ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
    return QuantizedVectors(codes.astype(np.int8), scales, squared_norms, errors)


def distance_bounds(
    queries: QuantizedVectors, candidates: QuantizedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's true distance, by the triangle inequality."""
    # NumPy's integer matmul is slow, so use BLAS with a float type wide enough to stay exact.
    dtype = (
        np.float32 if queries.codes.shape[1] <= _MAX_FLOAT32_DIMENSIONS else np.float64
    )
    dot_products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    squared_distances = (
        dot_products * candidates.scales * (-2 * queries.scales[:, None])
    )
    squared_distances += queries.squares[:, None] + candidates.squares
    estimates = np.sqrt(squared_distances.clip(min=0))
    errors = queries.errors[:, None] + candidates.errors
    return estimates - errors, estimates + errors


def find_k_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and ids of each query's ``k`` nearest neighbours, excluding its own id.

    Distances are padded with infinity. A pair's exact distance is computed only if its lower
    bound exceeds neither the k-th upper bound in its tile nor the k-th distance found so far.
    """
    top_distances = np.full((len(queries), k), np.inf)
    top_ids = np.zeros((len(queries), k), np.int64)
    # Distances are translation-invariant, so centre the vectors to reduce quantization error.
    origin = np.median(vectors[:: len(vectors) // 255 + 1], axis=0).astype(float)
    query_tiles = [
        (rows, quantize(queries[rows] - origin))
        for rows in _tile_slices(len(queries), _TILE_QUERIES)
    ]
    for columns in _tile_slices(len(vectors), _TILE_CANDIDATES):
        candidates = quantize(vectors[columns] - origin)
        for rows, query_tile in query_tiles:
            lower, upper = distance_bounds(query_tile, candidates)
            is_self_match = query_ids[rows, None] == ids[columns]
            upper[is_self_match] = np.inf
            thresholds = np.partition(np.hstack([top_distances[rows], upper]), k - 1)[
                :, k - 1 : k
            ]
            row_idx, column_idx = np.nonzero(~((lower > thresholds) | is_self_match))
            distances = _exact_distances(
                queries[rows], row_idx, vectors[columns], column_idx
            )
            _update_top_k(
                top_distances[rows],
                top_ids[rows],
                row_idx,
                distances,
                ids[columns][column_idx],
            )
    return top_distances, top_ids


def _tile_slices(count: int, size: int) -> list[slice]:
    return [slice(start, start + size) for start in range(0, count, size)]


def _exact_distances(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(rows))
    for batch in _tile_slices(
        len(rows), max(1, _MAX_EXACT_BATCH_VALUES // queries.shape[1])
    ):
        differences = queries[rows[batch]].astype(float) - vectors[columns[batch]]
        distances[batch] = np.sqrt(np.square(differences).sum(axis=1))
    return distances


def _update_top_k(
    top_distances: np.ndarray,
    top_ids: np.ndarray,
    rows: np.ndarray,
    distances: np.ndarray,
    ids: np.ndarray,
) -> None:
    num_queries, k = top_distances.shape
    rows = np.concatenate([np.repeat(np.arange(num_queries), k), rows])
    distances = np.append(top_distances, distances)
    ids = np.append(top_ids, ids)
    order = np.lexsort((ids, distances, rows))
    top_idx = order[
        np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    top_distances[:], top_ids[:] = distances[top_idx], ids[top_idx]


register_pickle_by_value(__name__)
