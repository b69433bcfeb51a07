"""Tests that sequence packing places every token exactly once and minimizes padding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from quayside.llm.bin_slack import BinPattern, find_best_subset_sum, plan_bins
from quayside.llm.packing import assemble_sequences, pack_sequences
from quayside.llm.queries import packed_pieces
from quayside.llm.token_ids import with_token_ids
from tests.llm.support import (
    write_data_dir,
    documents,
    random_text,
    read_rows,
    collect_rows,
)


def sequence_lengths(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@pytest.mark.parametrize("seed", range(30))
def test_best_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    length_counts = {
        length: rng.randint(0, 5) for length in rng.sample(range(3, 40), 4)
    }
    capacity = rng.randint(0, 90)
    count_combinations = product(
        *(range(count + 1) for count in length_counts.values())
    )
    subset_sums = [np.dot(list(length_counts), counts) for counts in count_combinations]
    best_subset = find_best_subset_sum(length_counts, capacity)
    assert best_subset <= Counter(length_counts)
    assert sum(best_subset.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


def test_bin_plan_beats_first_fit_and_does_not_grow_with_item_counts():
    # First-fit decreasing would pack 5 and 4 together and need a third bin.
    plan = list(plan_bins({5: 10**12, 4: 10**12, 3: 3 * 10**12, 2: 10**12}, 10))
    assert plan == [BinPattern({5: 2}, 5 * 10**11), *plan[1:]]
    assert list(plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        BinPattern({5: 1, 3: 1, 2: 1}, 1),
        BinPattern({4: 1, 3: 2}, 1),
    ]


def test_packs_all_tokens_with_high_utilization_on_sample_data(
    spark, sample_dir, library_ids
):
    token_ids_by_doc = {
        row["doc_id"]: [*library_ids(row["text"]), 1]
        for row in read_rows(sample_dir, "documents")
    }
    pieces = sorted(
        collect_rows(packed_pieces(spark, sample_dir)), key=lambda piece: piece["start"]
    )
    packed_counts = Counter()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        packed_counts[piece["doc_id"]] += piece["length"]
        piece_token_ids = np.array(
            token_ids[piece["start"] :][: piece["length"]], "<u4"
        )
        assert piece["ids_crc32"] == zlib.crc32(piece_token_ids)
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048 and sum(lengths) / (2048 * len(lengths)) > 0.995


def test_round_trip_preserves_tokens_with_edge_cases_and_skewed_lengths(
    spark, library_ids
):
    texts = [
        None,
        "",
        "twice",
        "twice",
        random_text(random.Random(0), 5000),
        " a" * 15,
        *["a copy"] * 900,
    ]
    table = documents(
        texts, [None, 1, 2, 2, *range(3, 905)], ids_=texts, length=texts, start=texts
    )
    tokenized_df = with_token_ids(spark.createDataFrame(table))
    pieces_df = pack_sequences(tokenized_df, 16)
    rows = collect_rows(pieces_df)
    assert max(sequence_lengths(rows)) == 16

    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(pieces_df, 16, pad_id=7))
    }
    reconstructed = defaultdict(list)
    for piece in sorted(rows, key=lambda piece: piece["start"]):
        sequence = sequences[piece["sequence_id"]]
        token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert len(token_ids) == 16 and set(token_ids[sum(sequence["lengths"]) :]) <= {
            7
        }
        reconstructed[piece["doc_id"]] += token_ids[piece["offset"] :][
            : piece["length"]
        ]
    expected = defaultdict(list)
    for row in table.to_pylist():
        expected[row["doc_id"]] += [*library_ids(row["text"]), 1]
    assert reconstructed == expected

    repartitioned_rows = collect_rows(pack_sequences(tokenized_df.repartition(3), 16))
    assert sorted(map(repr, repartitioned_rows)) == sorted(map(repr, rows))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert packed_pieces(
        spark, write_data_dir(tmp_path, documents=documents([]))
    ).isEmpty()
