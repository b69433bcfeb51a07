"""Tests that near-duplicate clusters match the connected components of an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm.banding import (
    LshConfig,
    assign_buckets,
    generate_cross_component_pairs,
    generate_spanning_pairs,
    find_unresolved_members,
)
from quayside.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from quayside.llm.parity_filter import parity_summary, similarity_upper_bound
from quayside.llm.probminhash import probability_jaccard, shingle_hashes, sketches
from quayside.llm.queries import document_duplicate_classes
from tests.llm.support import (
    write_data_dir,
    documents,
    random_text,
    read_rows,
    without_broadcasts,
    random_words,
)
from tests.support import values


def shingles(text):
    words = (text or "").lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def reference_similarity(x, y):
    weight_pair_counts = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        n_shared
        / sum(
            count * max(a / weight_a, b / weight_b)
            for (a, b), count in weight_pair_counts.items()
        )
        for (weight_a, weight_b), n_shared in weight_pair_counts.items()
        if weight_a and weight_b
    )


def classes_by_brute_force(texts):
    shingle_counts = {doc_id: shingles(text) for doc_id, text in texts.items()}
    hash_sets = {
        doc_id: set(map(hash, counts)) for doc_id, counts in shingle_counts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if b in clusters[a] or hash_sets[a].isdisjoint(hash_sets[b]):
            continue
        if reference_similarity(shingle_counts[a], shingle_counts[b]) >= 0.8 - 1e-9:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    )


def edited(rng, words, n_edits):
    edited_words = list(words)
    for i in rng.sample(range(len(edited_words)), n_edits):
        edited_words[i] = f"x{rng.random()}"
    return edited_words


def test_sketches_approximate_exact_probability_jaccard():
    rng = random.Random(0)
    body = random_text(rng, 200)
    repeated_phrase = random_text(rng, 12) + " "
    texts = [body + " " + repeated_phrase * 2, body[:900] + " " + repeated_phrase * 15]
    hashes, offsets = shingle_hashes(pa.array(texts), 5)
    exact_similarity = probability_jaccard(*np.split(hashes, offsets[1:-1]))
    assert exact_similarity == pytest.approx(
        reference_similarity(*map(shingles, texts))
    )
    sketch_a, sketch_b = sketches(hashes, offsets, 8192)
    assert (sketch_a == sketch_b).mean() == pytest.approx(exact_similarity, abs=0.02)


def test_sketch_is_independent_of_other_texts_in_batch():
    rng = random.Random(1)
    texts = [random_text(rng, n_words) for n_words in (0, 3, 40, 20_000)]
    unbatched_sketches = [
        sketches(*shingle_hashes(pa.array([text]), 5), 192)[0] for text in texts
    ]
    assert (
        sketches(*shingle_hashes(pa.array(texts), 5), 192) == unbatched_sketches
    ).all()


@pytest.mark.parametrize("size", [1, 5, 300, 30_000])
def test_parity_upper_bound_holds_and_is_tight_for_short_texts(size):
    rng = np.random.default_rng(size)
    for max_repeats in [1, 4] * 20:
        hash_pool = rng.integers(2**63, size=size + size // 4 + 1)
        pair = [
            rng.permutation(hash_pool)[:size].repeat(
                rng.integers(max_repeats, size=size) + 1
            )
            for _ in "xy"
        ]
        summaries = (
            np.frombuffer(parity_summary(hashes), np.uint64)[None] for hashes in pair
        )
        slack = similarity_upper_bound(*summaries)[0] - probability_jaccard(*pair)
        assert slack > -1e-12 and (slack < 0.03 or max_repeats > 1 or size > 300)


def test_skewed_bucket_limits_candidates_and_keeps_all_cross_component_pairs(spark):
    rng = random.Random(2)
    # All sketches match on the first band, and on five of every six remaining registers.
    noisy_sketches = [
        [rng.randrange(256) if i > 5 and i % 6 == 0 else 0 for i in range(192)]
        for _ in range(700)
    ]
    nodes_df = spark.createDataFrame(
        pa.table({"node": range(700), "sketch": list(map(bytes, noisy_sketches))})
    )
    members_df = assign_buckets(nodes_df, LshConfig()).where("band = 0")
    assert 690 < generate_spanning_pairs(members_df, LshConfig()).count() < 700
    parity = F.lit(parity_summary(np.arange(9)))
    labeled_df = members_df.withColumns(
        {"root": F.least("node", F.lit(2)), "parity": parity}
    )
    expected = [(low, high) for low in (0, 1) for high in range(low + 1, 700)]
    assert (
        sorted(
            values(
                generate_cross_component_pairs(
                    find_unresolved_members(labeled_df), LshConfig()
                )
            )
        )
        == expected
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    actual = values(document_duplicate_classes(spark, sample_dir))
    assert sorted(actual) == classes_by_brute_force(texts)


def test_handles_large_clusters_transitive_chains_and_threshold_pairs(spark):
    rng = random.Random(3)
    base_words, passage, threshold_words = (
        random_words(rng, 150),
        random_text(rng, 100),
        random_words(rng, 104),
    )
    texts = [" ".join(edited(rng, base_words, rng.randint(1, 4))) for _ in range(150)]
    texts += [f"{passage} {random_text(rng, rng.randint(10, 30))}" for _ in range(80)]
    texts += [" ".join(base_words := edited(rng, base_words, 2)) for _ in range(25)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:84]),
        " ".join(threshold_words[21:]),
        *["a copy"] * 200,
    ]
    docs_df = spark.createDataFrame(documents(texts))
    with without_broadcasts(spark):
        actual = values(cluster_near_duplicates(docs_df, LshConfig(block_members=16)))
    assert sorted(actual) == classes_by_brute_force(dict(enumerate(texts)))


def test_keeps_one_row_per_cluster_with_nulls_and_duplicate_ids(spark):
    long_text = random_text(random.Random(4), 300_000)
    rows = [
        (5, None, "blank"),
        (6, " \n", "gone"),
        (None, "Two  Words", "gone"),
        (7, "two words", "named"),
        (None, "nameless", "alone"),
        (8, "repeated row", "first"),
        (8, "repeated row", "gone"),
        (8, "same id", "other text"),
        (9, long_text, "long"),
        (10, long_text + " more", "gone"),
    ]
    ids, texts, labels = zip(*rows)
    table = documents(
        texts, ids, twins=labels, key=labels, node=labels, decision=labels
    )
    deduplicated_df = drop_near_duplicates(spark.createDataFrame(table))
    assert deduplicated_df.columns == table.column_names
    assert sorted(values(deduplicated_df, "twins")) == sorted(
        label for label in labels if label != "gone"
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, documents=documents([]))
    assert document_duplicate_classes(spark, data_dir).isEmpty()
