"""Fuzzy join on edit distance, using blocking to avoid a cross join.

Each string gets signatures such that any two strings within two edits share at least one. An
equi-join on signature generates candidate pairs, which are then verified by edit distance. Long
strings in an oversized block differ only in the segments that their shared signature omits, so
they are blocked again on those segments.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.frames import union_all
from quayside.operators.skew import shuffle_tasks
from quayside.sources.workspace import materialize

MAX_EDITS = 2

_MAX_SHORT_TEXT_LENGTH = 48
_NUM_SEGMENTS = 8
_MAX_BLOCK_SIZE = 8

# Builds an output value from a signature and the text that the signature omits.
SignatureEmitter = Callable[[Column, Column], Column]


def find_fuzzy_matches(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return all ``probe`` and ``entry`` pairs within two edits, with their ``edit_distance``.

    Each input has a single column of distinct values, named ``probe`` and ``entry`` respectively.
    """
    distance = F.levenshtein("probe", "entry", MAX_EDITS).alias("edit_distance")
    pairs = candidate_pairs(probes, entries).select("probe", "entry", distance)
    return pairs.where(F.col("edit_distance") >= 0).distinct()


def candidate_pairs(probes: DataFrame, entries: DataFrame) -> DataFrame:
    """Return candidate pairs, with one row per shared signature.

    ``rest`` holds the part of a string still to be compared, and ``crowd`` identifies the block
    of strings that match on everything else. Each iteration shrinks ``rest`` to a quarter.
    """
    initial_block_id = F.lit(0).cast("bigint")
    probes = probes.withColumns({"crowd": initial_block_id, "rest": F.col("probe")})
    entries = entries.withColumns({"crowd": initial_block_id, "rest": F.col("entry")})
    candidate_dfs = []
    while True:
        blocks = entries.select(
            F.explode(_entry_segments(_emit_signature)).alias("crowd")
        ).groupBy("crowd")
        oversized_blocks = materialize(
            blocks.count().where(F.col("count") > _MAX_BLOCK_SIZE).select("crowd")
        )
        entry_signatures = _explode_signatures(
            entries, _entry_segments(_emit_signature), _MAX_SHORT_TEXT_LENGTH
        ).join(oversized_blocks.toDF("signature"), "signature", "left_anti")
        probe_signatures = _explode_signatures(
            probes, _probe_segments(_emit_signature), _MAX_SHORT_TEXT_LENGTH + MAX_EDITS
        )
        # Force a sort-merge join: Spark would estimate the broadcast size from before the explode.
        candidate_dfs.append(
            entry_signatures.join(probe_signatures.hint("merge"), "signature").drop(
                "signature"
            )
        )
        if oversized_blocks.isEmpty():
            return union_all(candidate_dfs)
        entries = _filter_to_blocks(
            entries, _entry_segments(_emit_with_remainder), oversized_blocks
        )
        probes = _filter_to_blocks(
            probes, _probe_segments(_emit_with_remainder), oversized_blocks
        )


def _emit_signature(signature: Column, rest: Column) -> Column:
    return signature


def _emit_with_remainder(signature: Column, rest: Column) -> Column:
    return F.struct(signature.alias("crowd"), rest.alias("rest"))


def _explode_signatures(
    texts: DataFrame, segment_signatures: Column, max_short_length: int
) -> DataFrame:
    rest = F.col("rest")
    deletion_signatures = F.when(
        F.length(rest) <= max_short_length, _deletion_signatures(rest)
    ).otherwise(F.array())
    signatures = F.explode(
        F.array_distinct(F.concat(deletion_signatures, segment_signatures))
    )
    # The explode can produce hundreds of rows per string, so repartition across all tasks first.
    repartitioned = texts.repartition(shuffle_tasks(texts))
    return repartitioned.select(texts.columns[0], signatures.alias("signature"))


def _filter_to_blocks(
    texts: DataFrame, block_assignments: Column, blocks: DataFrame
) -> DataFrame:
    exploded = texts.repartition(shuffle_tasks(texts)).select(
        texts.columns[0], F.inline(block_assignments)
    )
    return materialize(
        exploded.join(blocks, "crowd", "left_semi").select(*texts.columns).distinct()
    )


def _entry_segments(emit: SignatureEmitter) -> Column:
    length = F.length("rest")
    signatures = _segment_signatures(F.col("rest"), length, F.lit(0), emit)
    return F.when(length > _MAX_SHORT_TEXT_LENGTH, signatures).otherwise(F.array())


def _probe_segments(emit: SignatureEmitter) -> Column:
    length = F.length("rest")
    offsets = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    signatures = _flat_map(
        offsets,
        lambda length_delta: _flat_map(
            offsets,
            lambda shift: _segment_signatures(
                F.col("rest"), length + length_delta, shift, emit
            ),
        ),
    )
    return F.when(length + MAX_EDITS > _MAX_SHORT_TEXT_LENGTH, signatures).otherwise(
        F.array()
    )


def _flat_map(items: Column, func: Callable[..., Column]) -> Column:
    return F.flatten(F.transform(items, func))


def _deletion_signatures(text: Column) -> Column:
    """Hash every variant of ``text`` with up to two characters deleted.

    Strings that share a hash are at most four edits apart, so a common word does not create an
    oversized block.
    """
    past_end = F.length(text) + 1

    def delete_char(position: Column, source: Column) -> Column:
        return F.overlay(source, F.lit(""), position, 1)

    single_deletions = F.transform(
        F.sequence(F.lit(1), past_end), lambda first_pos: delete_char(first_pos, text)
    )
    return _flat_map(
        single_deletions,
        lambda rest, index: F.transform(
            F.sequence(index + 1, past_end),
            lambda second_pos: F.xxhash64("crowd", delete_char(second_pos, rest)),
        ),
    )


def _segment_signatures(
    text: Column, entry_length: Column, shift: Column, emit: SignatureEmitter
) -> Column:
    """Hash every variant of a long string that omits two of the entry's equal-length segments.

    Two edits affect at most two segments. The prefix before them keeps its offset from the start,
    the suffix after them keeps its offset from the end, and the middle moves by ``shift``.
    """

    def segment_start(index: Column) -> Column:
        return F.floor(entry_length.cast("bigint") * index / _NUM_SEGMENTS).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return F.substr(text, start + 1, end - start)

    def build_signature(omitted: Column) -> Column:
        prefix_length = segment_start(omitted[0])
        middle_start = segment_start(omitted[0] + 1) + shift
        middle_end = segment_start(omitted[1]) + shift
        suffix_length = entry_length - segment_start(omitted[1] + 1)
        hashed_parts = (
            F.left(text, prefix_length),
            substring(middle_start, middle_end),
            F.right(text, suffix_length),
        )
        omitted_parts = substring(prefix_length, middle_start), substring(
            middle_end, F.length(text) - suffix_length
        )
        return emit(
            F.xxhash64("crowd", entry_length, omitted, *hashed_parts),
            F.concat(*omitted_parts),
        )

    return F.transform(
        F.lit([list(pair) for pair in combinations(range(_NUM_SEGMENTS), 2)]),
        build_signature,
    )
