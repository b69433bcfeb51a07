"""Near-duplicate clustering with ProbMinHash sketches, LSH banding and exact verification.

Texts with identical shingles are collapsed into one node before any comparison. Two nodes share an
edge if their exact probability Jaccard similarity meets the threshold, and each connected
component is a cluster. Only the edges needed to determine the components are verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.banding import (
    LshConfig,
    assign_buckets,
    generate_cross_component_pairs,
    generate_spanning_pairs,
    find_unresolved_members,
)
from quayside.llm.batches import batched_udf, split_bytes
from quayside.llm.columns import text_or_empty, unique_column_name
from quayside.llm.joins import join_by_size
from quayside.llm.parity_filter import parity_summary
from quayside.llm.probminhash import probability_jaccard, shingle_hashes, sketches
from quayside.operators.components import connected_components
from quayside.operators.skew import lookup_join
from quayside.sources.workspace import materialize

SHINGLE_WORDS = 5

_SIGNATURE_TYPE = pa.struct([("node", pa.int64()), ("sketch", pa.binary())])
_SHINGLE_DETAILS_TYPE = pa.struct(
    [("shingles", pa.list_(pa.int64())), ("parity", pa.binary())]
)


def cluster_near_duplicates(
    docs: DataFrame, config: LshConfig = LshConfig(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (its cluster's minimum id) and ``class_size``.

    Full texts are compared after lowercasing and normalizing whitespace. Null, empty and blank
    texts form one cluster. A text shorter than a shingle matches only its exact duplicates. Each
    duplicate row gets its own output row. ``class_id`` is null only if every ``doc_id`` in the
    cluster is null. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    clusters = _assign_clusters(docs, config, shingle_words)
    return clusters.select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: LshConfig = LshConfig(), shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per cluster of :func:`cluster_near_duplicates`, with all its columns.

    The row with the smallest ``doc_id`` is kept. Ties are broken by row content.
    """
    count_col = unique_column_name(docs, "twins")
    duplicates = _assign_clusters(docs, config, shingle_words).where("class_size > 1")
    canonical_count = F.count_if(F.col("key") == F.col("first"))
    key_counts = materialize(
        duplicates.groupBy("key").agg(canonical_count.alias(count_col))
    )
    joined = join_by_size(docs, _row_key(), key_counts.where(F.col(count_col) != 1))
    unique = joined.where(F.col(count_col).isNull())
    if key_counts.where(F.col(count_col) > 1).isEmpty():
        return unique.drop(count_col)
    window = Window.partitionBy(_row_key()).orderBy(F.to_json(F.struct("*")))
    ties = joined.where(F.col(count_col) > 1).withColumn(
        count_col, F.row_number().over(window)
    )
    return unique.union(ties.where(F.col(count_col) == 1)).drop(count_col)


def _row_key() -> Column:
    """Build a row key that is unique unless both id and text repeat, and sorts null ids last."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty("text")).alias("hash"),
    )


def _assign_clusters(
    docs: DataFrame, config: LshConfig, shingle_words: int
) -> DataFrame:
    """Return each row's ``key``, its cluster's minimum key as ``first``, and ``class_size``."""
    signature = _signature(config, shingle_words)
    hashed = docs.select(_row_key().alias("key"), signature.alias("signed"))
    hashed = materialize(hashed.select("key", "signed.*"))
    nodes = hashed.groupBy("node").agg(
        F.min("key").alias("key"), F.min("sketch").alias("sketch")
    )
    nodes = materialize(nodes)
    members = materialize(assign_buckets(nodes, config))
    shingles = _compute_node_shingles(
        members.select("key", "node").distinct(), docs, shingle_words
    )

    def find_components(pairs: DataFrame, roots: DataFrame | None = None) -> DataFrame:
        return connected_components(
            _verify_pairs(pairs, _with_root(shingles, roots), config)
        )

    roots = find_components(generate_spanning_pairs(members, config))
    # Buckets of size two are already resolved by their spanning tree.
    unresolved = materialize(
        find_unresolved_members(_with_root(members.where("size > 2"), roots))
    )
    unresolved = _prune_large_buckets(unresolved, shingles, config)
    unresolved = unresolved.join(shingles.select("node", "parity"), "node")
    merged_roots = find_components(
        generate_cross_component_pairs(unresolved, config), roots
    )
    rows = _with_root(hashed.select("key", "node"), roots)
    rows = _with_root(rows.select("key", F.col("root").alias("node")), merged_roots)
    stats = rows.groupBy("root").agg(
        F.min("key").alias("first"), F.count("*").alias("class_size")
    )
    return lookup_join(rows, stats, ["root"])


def _signature(config: LshConfig, shingle_words: int) -> Column:
    """Build a struct of ``node``, a 64-bit hash of the text's weighted shingles, and ``sketch``."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, shingle_words)
        nodes = np.add.reduceat(hashes, offsets[:-1]).view(np.int64)
        low_bytes = sketches(hashes, offsets, config.registers).astype(np.uint8)
        packed = split_bytes(
            low_bytes.ravel(), np.arange(len(texts) + 1) * config.registers
        )
        return pa.StructArray.from_arrays([nodes, packed], _SIGNATURE_TYPE.names)

    return batched_udf(compute_signatures, _SIGNATURE_TYPE)(text_or_empty("text"))


def _compute_node_shingles(
    nodes: DataFrame, docs: DataFrame, shingle_words: int
) -> DataFrame:
    """Rescan the texts to compute ``shingles`` and ``parity`` for the given nodes only."""

    def compute_details(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_hashes(texts, shingle_words)
        shingles = pa.ListArray.from_arrays(
            offsets.astype(np.int32), hashes.view(np.int64)
        )
        parities = pa.array(map(parity_summary, np.split(hashes, offsets[1:-1])))
        return pa.StructArray.from_arrays(
            [shingles, parities], _SHINGLE_DETAILS_TYPE.names
        )

    texts = join_by_size(docs.select("doc_id", "text"), _row_key(), nodes, "inner")
    details = batched_udf(compute_details, _SHINGLE_DETAILS_TYPE)(
        text_or_empty("text")
    ).alias("details")
    node_details = texts.select("node", details).select("node", "details.*")
    return materialize(node_details.dropDuplicates(["node"]))


def _prune_large_buckets(
    unresolved: DataFrame, shingles: DataFrame, config: LshConfig
) -> DataFrame:
    """Prune buckets whose ``outsiders`` exceed the block size, in linear time with no recall loss.

    Such buckets arise when many different texts share a passage. A text's similarity to any text
    in another cluster is at most the fraction of its shingles that also occur in other clusters.
    """
    is_oversized = F.col("outsiders") > config.block_members
    members = unresolved.where(is_oversized).select("node", "root")
    if members.isEmpty():
        return unresolved
    with_totals = shingles.join(members.distinct(), "node").withColumn(
        "total", F.size("shingles")
    )
    occurrences = with_totals.select(
        "node", "root", "total", F.explode("shingles").alias("hash")
    )
    shared = occurrences.groupBy("hash").agg(
        (F.min("root") < F.max("root")).alias("is_shared")
    )
    candidates = (
        lookup_join(occurrences, shared.where("is_shared"), ["hash"], "inner")
        .groupBy("node")
        .agg(
            (F.count("*") / F.max("total") >= config.least_similarity).alias(
                "is_hopeful"
            )
        )
    )
    pruned = unresolved.join(candidates, "node", "left").where(
        ~is_oversized | F.col("is_hopeful")
    )
    return find_unresolved_members(materialize(pruned.drop("is_hopeful")))


def _verify_pairs(
    pairs: DataFrame, shingles: DataFrame, config: LshConfig
) -> DataFrame:
    """Return both component roots of each pair whose exact similarity meets the threshold."""

    @F.arrow_udf("double")
    def similarity(low: pa.Array, high: pa.Array) -> pa.Array:
        sides = ((row.values.to_numpy() for row in side) for side in (low, high))
        return pa.array(map(probability_jaccard, *sides), pa.float64())

    for endpoint in ("low", "high"):
        lookup = shingles.select("node", "root", "shingles")
        pairs = pairs.join(
            lookup.toDF(endpoint, f"{endpoint}_root", f"{endpoint}_shingles"), endpoint
        )
    is_similar = similarity("low_shingles", "high_shingles") >= config.least_similarity
    return pairs.where(is_similar).select("low_root", "high_root")


def _with_root(df: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Add the component ``root`` of each row's ``node``. A node without edges is its own root."""
    if roots is None:
        return df.withColumn("root", F.col("node"))
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
