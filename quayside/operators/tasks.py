"""Helpers for operators that run NumPy code on executors."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def encode(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode equal-length columns; return the shared dictionary and their indices."""
    chunks = [chunk for column in columns for chunk in column.chunks]
    encoded = pa.concat_arrays(chunks).dictionary_encode()
    return encoded.dictionary, np.split(
        encoded.indices.to_numpy().astype(np.int64), len(columns)
    )


register_pickle_by_value(__name__)
