"""Helpers for running vectorized numpy code over a task's texts in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quayside.operators.tasks import register_pickle_by_value

Built = TypeVar("Built")

SLICE_BYTES = 2 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 * SLICE_BYTES


def batched_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on slices of about 2 MiB of its first argument.

    The first argument must be a string or binary column without nulls. Individual values are
    never split, regardless of size. Both the JVM and Python hold several copies of each Arrow
    batch, so the session's batch size is set to a few megabytes unless already configured. This
    setting does not affect results.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_SETTING, None) is None:
        conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)

    def apply(*columns: pa.Array) -> pa.Array:
        with _use_system_memory_pool():
            batches = (
                [column[rows] for column in columns]
                for rows in _iter_slices(columns[0])
            )
            return pa.concat_arrays(
                [func(*batch).cast(return_type) for batch in batches]
            )

    # Marked nondeterministic only to stop Spark re-evaluating it for each filter on its result.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily calls ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split a byte buffer at the given offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_bytes(parts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets. Inverse of :func:`split_bytes`."""
    _, offset_buffer, data = parts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        parts.offset : parts.offset + len(parts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@contextmanager
def _use_system_memory_pool() -> Iterator[None]:
    """Switch Arrow to the system allocator that numpy uses, and release unused memory on exit.

    Workers are reused, so two separate allocators would each retain their peak allocation.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        system_pool.release_unused()


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    starts = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // SLICE_BYTES)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(values)])
    )


register_pickle_by_value(__name__)
