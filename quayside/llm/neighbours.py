"""Exact k-nearest-neighbour search using a block matrix join.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is cogrouped.
Within a group, 8-bit quantized dot products bound every distance, and only pairs that the bounds
cannot prune are computed in double precision. A per-query heap merges the results across groups.
The bounds always hold, so the result is identical to a brute-force search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.quantized_tiles import find_k_nearest
from quayside.operators.skew import shuffle_tasks
from quayside.operators.tasks import register_pickle_by_value
from quayside.sources.workspace import materialize

_RESULT_TYPE = pa.struct(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_ROWS_PER_BATCH = 10_000


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 1 << 22
) -> DataFrame:
    """Return each query's ``k`` nearest candidates (all, if fewer), excluding its own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the Euclidean distance. Ties go to
    the smaller id. A block holds at most roughly ``block_values`` vector components.

    A row is skipped if its id or vector is null, or if the vector is empty, zero, or has a null
    or non-finite component. Only vectors of the same dimension are compared. Duplicate rows count
    once, and queries with the same id share one ranking.
    """
    queries = _filter_valid_embeddings(queries)
    candidates = _filter_valid_embeddings(candidates)
    query_blocks = _estimate_num_blocks(queries, block_values)
    candidate_blocks = max(
        _estimate_num_blocks(candidates, block_values),
        shuffle_tasks(candidates) // query_blocks,
    )

    def group_blocks(
        df: DataFrame, block_col: str, num_blocks: int, other_col: str, num_other: int
    ):
        block_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_blocks)).cast(
            "int"
        )
        other_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_other - 1)))
        replicated = df.withColumn(block_col, block_id).withColumn(
            other_col, other_block_ids
        )
        keys = ("query_block", "candidate_block", "dimensions")
        return replicated.repartition(shuffle_tasks(df), *keys).groupBy(*keys)

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = _iter_top_k(batches, k)
        while rows := list(islice(ranked, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, _RESULT_TYPE))

    left = group_blocks(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    right = group_blocks(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    return (
        left.cogroup(right)
        .applyInArrow(search, "query_id long, score double, vec_id long")
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_top_k, "query_id long, rank int, vec_id long, score double")
    )


def _filter_valid_embeddings(df: DataFrame) -> DataFrame:
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    # Spark orders NaN above every other number, so the infinity check also rejects NaN.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return materialize(
        df.where(
            F.col("vec_id").isNotNull()
            & has_no_nulls
            & (max_abs > 0)
            & (max_abs < np.inf)
        )
        .select(F.col("vec_id").cast("long"), vector.alias("embedding"))
        .distinct()
        .withColumn("dimensions", F.size("embedding"))
    )


def _estimate_num_blocks(df: DataFrame, block_values: int) -> int:
    return (df.agg(F.sum("dimensions")).first()[0] or 0) // block_values + 1


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    def unpack(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = block["embedding"].combine_chunks().flatten().to_numpy()
        return block["vec_id"].to_numpy(), values.reshape(len(block), -1)

    if len(queries) and len(candidates):
        distances, ids = find_k_nearest(*unpack(queries), *unpack(candidates), k)
    else:
        distances = np.empty((0, k))
        ids = np.empty((0, k), np.int64)
    is_valid = np.isfinite(distances)
    query_ids = queries["vec_id"].to_numpy()[np.nonzero(is_valid)[0]]
    return pa.table(
        {"query_id": query_ids, "score": distances[is_valid], "vec_id": ids[is_valid]}
    )


def _iter_top_k(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[tuple[int, int, int, float]]:
    """Yield the top ``k`` rows per query using a bounded heap. Input must be sorted by query."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for query_id, neighbours in groupby(rows, key=itemgetter(0)):
        for rank, (_, score, vec_id) in enumerate(
            heapq.nsmallest(k, neighbours), start=1
        ):
            yield query_id, rank, vec_id, score


register_pickle_by_value(__name__)
