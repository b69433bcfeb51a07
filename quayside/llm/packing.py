"""Packing of tokenized documents into training sequences using minimum bin slack.

Planning runs on the driver but needs only the histogram of piece lengths, which has at most one
entry per possible length. Each piece is then assigned a slot in the plan by its rank among pieces
of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.bin_slack import plan_bins
from quayside.llm.tokenizer import ID_BYTES
from quayside.sources.workspace import materialize

SEQUENCE_TOKENS = 2048

_PIECES_PER_SALT_BUCKET = 256
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "abreast",
    "first_sequence",
    "first_offset",
)


def pack_sequences(docs: DataFrame, capacity: int) -> DataFrame:
    """Pack the ``ids`` of each ``doc_id`` into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``,
    ``doc_tokens``, ``sequence_id`` (0-based), ``offset`` within the sequence, and ``ids``. A
    document is split only if it exceeds ``capacity``, into full sequences and a remainder.

    Every row is packed, including duplicates and rows with a null ``doc_id``; null or empty
    ``ids`` produce no pieces. Other columns are ignored. Pieces of equal length are placed in an
    order determined only by their content, so the result does not depend on partitioning.
    """
    spark = docs.sparkSession
    pieces = materialize(_split_into_pieces(docs, capacity), compression="zstd")
    histogram = dict(pieces.groupBy("length").count().collect())
    # Safe to broadcast: at most a few patterns per possible length, regardless of the piece count.
    plan = F.broadcast(_build_placement_plan(spark, histogram, capacity))
    rank = F.col("rank")
    placed = _with_rank_in_length(pieces, histogram).join(plan, "length")
    placed = placed.where((rank >= F.col("first_rank")) & (rank < F.col("end_rank")))
    return placed.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        F.expr("first_sequence + (rank - first_rank) div abreast").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % abreast * length").alias("offset"),
        "ids",
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``capacity`` and piece ``lengths``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated, F.lit(capacity * ID_BYTES), padding).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    tokens = F.col("doc_tokens")
    start = F.col("start")
    starts = F.when(
        tokens > 0, F.sequence(F.lit(0).cast("long"), tokens - 1, F.lit(capacity))
    )
    return (
        docs.select(
            "doc_id", "ids", F.expr(f"length(ids) div {ID_BYTES}").alias("doc_tokens")
        )
        .withColumn("start", F.explode(starts))
        .select(
            "doc_id",
            "start",
            F.least(tokens - start, F.lit(capacity)).alias("length"),
            "doc_tokens",
            F.substring("ids", start * ID_BYTES + 1, capacity * ID_BYTES).alias("ids"),
        )
    )


def _with_rank_in_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a 0-based ``rank`` among pieces of the same length.

    Frequent lengths are salted into hash buckets to avoid skew. Each bucket is ranked separately
    and offset by the total size of the preceding buckets. For very large counts, bucket size grows
    with the square root of the count, which keeps both the size and the number of buckets small.
    """
    salt_counts = [
        (length, min(-(-n // _PIECES_PER_SALT_BUCKET), int(n**0.5)))
        for length, n in histogram.items()
    ]
    salted = pieces.join(
        F.broadcast(
            _create_dataframe(pieces.sparkSession, salt_counts, "length", "lots")
        ),
        "length",
    )
    salted = salted.withColumn("lot", F.pmod(F.xxhash64("doc_id", "start"), "lots"))
    length_window = Window.partitionBy("length").orderBy("lot")
    offsets = salted.groupBy("length", "lot").count()
    offsets = offsets.withColumn(
        "shift", F.sum("count").over(length_window) - F.col("count")
    )
    salt_window = Window.partitionBy("length", "lot").orderBy(
        "doc_id", "start", "doc_tokens", "ids"
    )
    return salted.join(offsets, ["length", "lot"]).withColumn(
        "rank", F.col("shift") + F.row_number().over(salt_window) - 1
    )


def _build_placement_plan(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return the rank range, pieces per sequence and start position for each pattern and length."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pattern in plan_bins(histogram, capacity):
        offset = 0
        for length, per_bin in pattern.counts.items():
            first_rank = next_rank[length]
            next_rank[length] += per_bin * pattern.bins
            placements.append(
                (length, first_rank, next_rank[length], per_bin, sequence_id, offset)
            )
            offset += length * per_bin
        sequence_id += pattern.bins
    return _create_dataframe(spark, placements, *_PLACEMENT_COLUMNS)


def _create_dataframe(
    spark: SparkSession, rows: list[tuple[int, ...]], *names: str
) -> DataFrame:
    columns = [
        pa.array([row[index] for row in rows], pa.int64())
        for index in range(len(names))
    ]
    return spark.createDataFrame(pa.table(columns, names=names))
