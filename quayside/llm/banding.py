"""Locality-sensitive hashing (LSH) banding to find candidate pairs for exact comparison.

Sketches that match on an entire band share a bucket. A skewed bucket may hold a large part of the
corpus, so buckets are processed in blocks of a few hundred members and their pairs are never fully
enumerated: :func:`generate_spanning_pairs` emits just enough pairs to connect each block, and
:func:`generate_cross_component_pairs` then compares the components that remain disconnected.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import concat_bytes
from quayside.llm.parity_filter import similarity_upper_bound
from quayside.operators.skew import lookup_join, shuffle_tasks
from quayside.operators.tasks import register_pickle_by_value

_PAIRS_PER_BATCH = 1 << 16
_MARGIN_DEVIATIONS = 4.0
_FLOAT_TOLERANCE = 1e-9


class LshConfig(NamedTuple):
    """The similarity threshold and sketch dimensions. Sketches have one byte per register.

    With the defaults, the false negative rate is about 1 in 10,000 at a similarity of exactly
    0.8, and less than 1 in a million at 0.85.
    """

    threshold: float = 0.8
    bands: int = 32
    rows: int = 6
    block_members: int = 256

    @property
    def registers(self) -> int:
        return self.bands * self.rows

    @property
    def least_similarity(self) -> float:
        """The threshold minus a tolerance for floating-point rounding error."""
        return self.threshold - _FLOAT_TOLERANCE

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching registers for a pair to plausibly meet the threshold."""
        stddev = math.sqrt(self.registers * self.threshold * (1 - self.threshold))
        return self.registers * self.threshold - _MARGIN_DEVIATIONS * stddev


class _Block(NamedTuple):
    nodes: np.ndarray
    sketches: np.ndarray
    roots: np.ndarray | None = None
    parities: np.ndarray | None = None


def assign_buckets(nodes: DataFrame, config: LshConfig) -> DataFrame:
    """Return one row per ``node`` and ``bucket``, with its ``sketch``, except singleton buckets."""
    band_hashes = F.transform(
        F.sequence(F.lit(0), F.lit(config.bands - 1)),
        lambda band: F.xxhash64(
            band, F.substring("sketch", band * config.rows + 1, config.rows)
        ),
    )
    assignments = nodes.select(
        "node", F.posexplode(band_hashes).alias("band", "bucket")
    )
    shared_buckets = (
        assignments.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    return lookup_join(assignments, shared_buckets, ["bucket"], "inner").join(
        nodes, "node"
    )


def generate_spanning_pairs(members: DataFrame, config: LshConfig) -> DataFrame:
    """Return the edges of each block's maximum spanning forest, weighted by matching registers.

    Each block yields fewer pairs than it has members.
    """

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in _iter_blocks(batch["block"]):
            edges = _max_spanning_forest(
                _count_matching_registers(block, block), config.least_agreement
            )
            yield block.nodes[edges]

    blocks = _group_into_blocks(
        members, F.col("size") / config.block_members, ["node", "sketch"]
    )
    return _generate_candidate_pairs(blocks, generate_pairs)


def find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one component ``root``.

    Each row gets its bucket's ``size``, the root of the bucket's ``largest`` component and the
    number of members outside that component as ``outsiders``.
    """
    bucket_stats = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
    )
    members = members.drop("size", "largest", "outsiders")
    return lookup_join(
        members, bucket_stats.where("outsiders > 0"), ["bucket"], "inner"
    )


def generate_cross_component_pairs(
    unresolved: DataFrame, config: LshConfig
) -> DataFrame:
    """Return the distinct pairs with different roots that pass the sketch and ``parity`` filters.

    Members of a bucket's largest component need no comparison with each other, so only blocks of
    the remaining members are compared against the whole bucket.
    """

    def compare_blocks(
        left: _Block, right: _Block, band: int, largest_root: int
    ) -> np.ndarray:
        pair_mask = (right.roots == largest_root) | (left.roots[:, None] < right.roots)
        rows, columns = np.nonzero(
            pair_mask
            & (_count_matching_registers(left, right) >= config.least_agreement)
        )
        matches = left.sketches[rows] == right.sketches[columns]
        is_first_band = (
            matches.reshape(-1, config.bands, config.rows).all(2).argmax(1) == band
        )
        rows = rows[is_first_band]
        columns = columns[is_first_band]
        parities = left.parities[rows].view(np.uint64), right.parities[columns].view(
            np.uint64
        )
        is_candidate = similarity_upper_bound(*parities) >= config.least_similarity
        return np.column_stack([left.nodes[rows], right.nodes[columns]])[is_candidate]

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        blocks = _iter_blocks(batch["outside"]), _iter_blocks(batch["block"])
        return map(
            compare_blocks,
            *blocks,
            batch["band"].to_pylist(),
            batch["largest"].to_pylist(),
        )

    fields = ["node", "sketch", "root", "parity"]
    block_size = config.block_members
    outside_blocks = _group_into_blocks(
        unresolved.where("root != largest"), F.col("outsiders") / block_size, fields
    )
    all_blocks = _group_into_blocks(
        unresolved, F.col("size") / block_size, fields, "band", "largest"
    )
    block_pairs = all_blocks.join(
        outside_blocks.withColumnRenamed("block", "outside"), "bucket"
    )
    return _generate_candidate_pairs(
        block_pairs.repartition(shuffle_tasks(block_pairs)), generate_pairs
    )


def _group_into_blocks(
    members: DataFrame, num_blocks: Column, fields: list[str], *extra_keys: str
) -> DataFrame:
    block_id = F.pmod(F.xxhash64("node", "bucket"), F.ceil(num_blocks)).alias("part")
    block = F.sort_array(F.collect_list(F.struct(*fields))).alias("block")
    return members.groupBy("bucket", block_id, *extra_keys).agg(block).drop("part")


def _generate_candidate_pairs(
    blocks: DataFrame, generate_pairs: Callable[[pa.RecordBatch], Iterator[np.ndarray]]
) -> DataFrame:
    def to_record_batch(chunks: list[np.ndarray]) -> pa.RecordBatch:
        pairs = np.concatenate([np.empty((0, 2), np.int64), *chunks])
        return pa.record_batch({"low": pairs.min(axis=1), "high": pairs.max(axis=1)})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks, num_buffered = [], 0
        for pairs in (
            pairs for batch in batches for pairs in generate_pairs(batch) if len(pairs)
        ):
            chunks.append(pairs)
            num_buffered += len(pairs)
            if num_buffered >= _PAIRS_PER_BATCH:
                yield to_record_batch(chunks)
                chunks, num_buffered = [], 0
        yield to_record_batch(chunks)

    return blocks.mapInArrow(process_partition, "low long, high long").distinct()


def _iter_blocks(column: pa.ListArray) -> Iterator[_Block]:
    def to_ndarray(field: pa.Array) -> np.ndarray:
        if pa.types.is_integer(field.type):
            return field.to_numpy()
        return concat_bytes(field.cast(pa.large_binary()))[0].reshape(len(field), -1)

    fields = [to_ndarray(field) for field in column.flatten().flatten()]
    offsets = (column.offsets.to_numpy() - column.offsets[0].as_py()).tolist()
    for row_slice in map(slice, offsets, offsets[1:]):
        yield _Block(*(field[row_slice] for field in fields))


def _count_matching_registers(left: _Block, right: _Block) -> np.ndarray:
    return (left.sketches[:, None] == right.sketches).sum(axis=2, dtype=np.int16)


def _max_spanning_forest(weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Build a maximum spanning forest with Prim's algorithm, omitting edges below ``min_weight``."""
    best_weight = weights[0].copy()
    parent = np.zeros(len(weights), np.intp)
    best_weight[0], edges = -1, []
    for _ in range(len(weights) - 1):
        node = best_weight.argmax()
        if best_weight[node] >= min_weight:
            edges.append((node, parent[node]))
        best_weight[node] = -1
        improved = (weights[node] > best_weight) & (best_weight >= 0)
        best_weight[improved], parent[improved] = weights[node, improved], node
    return np.array(edges, np.intp).reshape(-1, 2)


register_pickle_by_value(__name__)
