"""Passage-level deduplication using content-defined chunking.

A window is a passage of exactly the minimum length, and is removed if an identical one precedes
it. Each window is anchored at a chunk determined by its own bytes, and consecutive windows with
the same anchor form a segment. Most anchors are unique, which rules out their windows as
duplicates. A segment whose digest occurred earlier is removed entirely. Individual windows are
compared only where the remaining segments still share an anchor. No duplicate is missed, and all
comparisons use only digests and offsets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import to_utf8_bytes, batched_udf, lengths_to_offsets
from quayside.llm.columns import text_or_empty, unique_column_name
from quayside.llm.gear_chunks import find_anchor_chunks
from quayside.llm.joins import join_by_size
from quayside.operators.tasks import register_pickle_by_value
from quayside.sources.workspace import materialize

_WINDOW_TYPE = pa.struct(
    [
        ("digest", pa.int64()),
        ("start", pa.int32()),
        ("size", pa.int32()),
        ("repeated", pa.bool_()),
    ]
)
_SEGMENT_TYPE = pa.struct(
    [*_WINDOW_TYPE, ("anchor", pa.int64()), ("number", pa.int32())]
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RESULT_TYPE = pa.struct([("text", pa.string()), ("removed", _SPANS_TYPE)])
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_MAX_WORD_BYTES = 24


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove duplicate passages of at least ``min_words`` words from ``text``.

    A passage is a duplicate if it occurs under a smaller ``doc_id`` or earlier in the same text.
    Within a text, the earlier occurrence must end before the duplicate begins, so a run of one
    repeated word keeps its first ``min_words`` words.

    Adds or replaces the ``removed`` column: the ``start`` and exclusive ``end`` of each passage,
    in code points of the original text. Passages match byte for byte and are trimmed to word
    boundaries; in text without spaces, 24 bytes count as a word. A fully duplicated document
    becomes empty.

    All rows are returned. Null and empty texts are unchanged. Rows that share an id are not
    deduplicated against each other. Null ids sort last.
    """
    texts = docs.select(
        _row_key().alias("doc"), text_or_empty("text").cast("binary").alias("data")
    )
    temp_col = unique_column_name(docs, "passages")
    joined = join_by_size(
        docs,
        _row_key(),
        _merged(_find_repeated_spans(texts, min_words)).toDF("key", temp_col),
    )

    def deduplicate_batch(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        rows = zip(to_utf8_bytes(texts), bounds.to_pylist())
        return pa.array(
            [
                _remove_passages(data, row_bounds or [], min_words)
                for data, row_bounds in rows
            ],
            _RESULT_TYPE,
        )

    # Only send texts with repeated spans to the Python worker.
    has_repeats = F.col(temp_col).isNotNull()
    result = batched_udf(deduplicate_batch, _RESULT_TYPE)(
        text_or_empty(F.when(has_repeats, F.col("text"))), temp_col
    )
    deduped_text = F.when(
        F.size(F.col(temp_col).removed) > 0, F.col(temp_col).text
    ).otherwise(F.col("text"))
    joined = joined.withColumn(temp_col, result)
    return joined.withColumns(
        {"text": deduped_text, "removed": F.col(temp_col).removed}
    ).drop(temp_col)


def _row_key() -> Column:
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return F.struct(rank.alias("rank"), F.hash(text_or_empty("text")).alias("version"))


def _find_repeated_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return ``doc``, ``start`` and ``size`` for spans that together cover all repeated windows."""
    segments = _build_segments(texts, min_words)
    candidates = materialize(
        _flag_cross_document_repeats(materialize(_filter_shared_anchors(segments)))
    )
    windows = _expand_to_windows(
        texts, _filter_shared_anchors(candidates.where("NOT repeated")), min_words
    )
    flagged_spans = candidates.unionByName(
        _flag_cross_document_repeats(windows), allowMissingColumns=True
    )
    return flagged_spans.where("repeated").select("doc", "start", "size")


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    shared_anchors = (
        segments.groupBy("anchor").count().where("count > 1").select("anchor")
    )
    return segments.join(materialize(shared_anchors), "anchor")


def _flag_cross_document_repeats(spans: DataFrame) -> DataFrame:
    """Flag spans whose digest occurs under a smaller id as ``repeated``, keeping existing flags."""
    rank = F.col("doc.rank")
    first_occurrences = spans.groupBy("digest").agg(
        F.min(rank).alias("owner"), F.max(rank).alias("last")
    )
    first_occurrences = materialize(
        first_occurrences.where("owner < last").drop("last")
    )
    is_repeated = F.col("repeated") | (rank > F.coalesce("owner", rank))
    return (
        spans.join(first_occurrences, "digest", "left")
        .withColumn("repeated", is_repeated)
        .drop("owner")
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each ``doc``'s overlapping or adjacent spans into alternating start and end offsets."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    start = F.col("start")
    end = F.col("start") + F.col("size")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opening", F.when(start > F.coalesce(prev_max_end, F.lit(-1)), start)
        )
        .withColumn("run", F.max("opening").over(doc_window))
        .groupBy("doc", "run")
        .agg(F.max(end).alias("end"))
        .groupBy("doc")
        .agg(F.flatten(F.sort_array(F.collect_list(F.array("run", "end")))))
    )


def _build_segments(texts: DataFrame, min_words: int) -> DataFrame:
    """Return one row per segment, with its anchor digest and its index (``number``) in the text."""

    def segment_text(data: bytes) -> list[np.ndarray]:
        windows, anchors, boundaries = _anchored_windows(data, min_words)
        spans = np.column_stack(
            [windows[boundaries[:-1], 0], windows[boundaries[1:] - 1, 1]]
        )
        # Salt with the window count: identical bytes hold more windows if they start in a long word.
        fingerprints = _fingerprint_spans(data, spans, salt=np.diff(boundaries))
        return [*fingerprints, _hash_spans(data, anchors), np.arange(len(spans))]

    def segment_batch(batch: pa.Array) -> pa.Array:
        return _to_struct_lists(
            [segment_text(data) for data in to_utf8_bytes(batch)], _SEGMENT_TYPE
        )

    return _materialize_spans(
        texts, batched_udf(segment_batch, pa.list_(_SEGMENT_TYPE))("data")
    )


def _expand_to_windows(
    texts: DataFrame, segments: DataFrame, min_words: int
) -> DataFrame:
    """Expand the given segments into their windows, looking up each text only once."""

    def expand_text(data: bytes, segment_indices: list[int]) -> list[np.ndarray]:
        windows, _, boundaries = _anchored_windows(data, min_words)
        segment_windows = [
            windows[boundaries[idx] : boundaries[idx + 1]]
            for idx in sorted(segment_indices)
        ]
        return _fingerprint_spans(data, np.concatenate(segment_windows))

    def expand_batch(batch: pa.Array, segment_indices: pa.Array) -> pa.Array:
        return _to_struct_lists(
            list(map(expand_text, to_utf8_bytes(batch), segment_indices.to_pylist())),
            _WINDOW_TYPE,
        )

    segments_by_doc = (
        segments.groupBy("doc").agg(F.collect_set("number")).toDF("key", "numbers")
    )
    spans = batched_udf(expand_batch, pa.list_(_WINDOW_TYPE))("data", "numbers")
    return _materialize_spans(
        join_by_size(texts, F.col("doc"), segments_by_doc, "inner"), spans
    )


def _materialize_spans(texts: DataFrame, spans: Column) -> DataFrame:
    return materialize(texts.select("doc", spans.alias("spans"))).select(
        "doc", F.inline("spans")
    )


def _anchored_windows(
    data: bytes, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a text's windows, each segment's anchor, and segment boundaries as window indices."""
    windows = _window_spans(data, min_words)
    anchors = find_anchor_chunks(data, windows)
    is_boundary = np.ones(len(windows) + 1, bool)
    anchor_changed = anchors[1:] != anchors[:-1]
    is_boundary[1:-1] = anchor_changed[:, 0] | anchor_changed[:, 1]
    boundaries = np.flatnonzero(is_boundary)
    return windows, anchors[boundaries[:-1]], boundaries


def _window_spans(data: bytes, min_words: int) -> np.ndarray:
    """Return the byte range of the window at each word, and at each character of a long word."""
    padded = np.frombuffer(b" " + data + b" ", np.uint8)
    is_space = _IS_SPACE.take(padded)
    is_continuation = padded[1:] & 0xC0 == 0x80
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    sizes = ends - starts
    is_long = sizes > _MAX_WORD_BYTES
    if not is_long.any():
        ends = ends[min_words - 1 :]
        return np.column_stack([starts[: len(ends)], ends])

    piece_counts = -(-sizes // _MAX_WORD_BYTES)
    word_idx, piece_idx = _enumerate_groups(piece_counts)
    piece_ends = np.minimum(
        starts[word_idx] + (piece_idx + 1) * _MAX_WORD_BYTES, ends[word_idx]
    )
    word_idx, byte_offset = _enumerate_groups(np.where(is_long, sizes, 1))
    window_starts = starts[word_idx] + byte_offset
    remaining_words = min_words + (window_starts - ends[word_idx]) // _MAX_WORD_BYTES
    last_piece = piece_counts.cumsum()[word_idx] + remaining_words - 1
    ends_within_word = np.minimum(
        window_starts + min_words * _MAX_WORD_BYTES, ends[word_idx]
    )
    window_ends = np.where(
        remaining_words > 0, piece_ends.take(last_piece, mode="clip"), ends_within_word
    )
    while (splits_character := is_continuation[window_ends]).any():
        window_ends -= splits_character
    return np.column_stack([window_starts, window_ends])[
        (last_piece < len(piece_ends)) & ~is_continuation[window_starts]
    ]


def _enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    groups = np.arange(len(counts)).repeat(counts)
    return groups, np.arange(len(groups)) - lengths_to_offsets(counts)[groups]


def _fingerprint_spans(
    data: bytes, spans: np.ndarray, salt: np.ndarray | int = 0
) -> list[np.ndarray]:
    """Return each span's digest, start and size, and whether a duplicate ends before it begins."""
    digests, (starts, ends) = _hash_spans(data, spans) ^ salt, spans.T
    _, first_idx, inverse = np.unique(digests, return_index=True, return_inverse=True)
    return [digests, starts, ends - starts, ends[first_idx][inverse] <= starts]


def _hash_spans(data: bytes, spans: np.ndarray) -> np.ndarray:
    slices = (data[start:end] for start, end in zip(*spans.T.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(spans)
    ).view(np.int64)


def _to_struct_lists(
    rows: list[list[np.ndarray]], struct_type: pa.StructType
) -> pa.Array:
    """Convert rows holding one array per field into an Arrow array of struct lists."""
    fields = [
        pa.array(np.concatenate(arrays), field.type)
        for arrays, field in zip(zip(*rows), struct_type)
    ]
    offsets = lengths_to_offsets([len(row[0]) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, struct_type.names)
    )


def _remove_passages(
    data: bytes, bounds: list[int], min_words: int
) -> tuple[str, list[tuple[int, int]]]:
    """Remove passages of at least ``min_words`` words and return the text and the removed spans.

    ``bounds`` holds alternating start and end byte offsets.
    """
    kept_parts = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in zip(bounds[0::2], bounds[1::2]):
        if len(bounds) == 2 and end - start == len(data.strip()):
            start, end = 0, len(data)
        start, end = _snap_to_word_boundary(data, start, 1), _snap_to_word_boundary(
            data, end, -1
        )
        word_count = sum(
            -(-len(word) // _MAX_WORD_BYTES) for word in data[start:end].split()
        )
        if word_count >= min_words:
            kept_parts.append(data[byte_offset:start].decode())
            char_start = char_offset + len(kept_parts[-1])
            byte_offset = end
            char_offset = char_start + len(data[start:end].decode())
            removed_spans.append((char_start, char_offset))
    return "".join([*kept_parts, data[byte_offset:].decode()]), removed_spans


def _snap_to_word_boundary(data: bytes, offset: int, step: int) -> int:
    """Move ``offset`` inwards to a word boundary, falling back to a UTF-8 character boundary."""
    for candidate in range(offset, offset + step * _MAX_WORD_BYTES, step):
        outer, inner = (
            data[candidate - 1 : candidate],
            data[candidate : candidate + 1],
        )[::step]
        if candidate in (0, len(data)) or (outer.isspace() and not inner.isspace()):
            return candidate
    while data[offset] & 0xC0 == 0x80:
        offset += step
    return offset


register_pickle_by_value(__name__)
