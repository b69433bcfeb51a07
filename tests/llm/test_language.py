"""Tests for language identification, including accuracy on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.byte_network import WINDOW_BYTES, ByteNetwork
from quayside.llm.language import LanguageModel, fit_language_model, identify_language
from quayside.llm.queries import document_languages
from tests.llm.support import (
    write_data_dir,
    documents,
    random_text,
    read_rows,
    collect_rows,
)
from tests.support import values

# Three synthetic languages, derived from the same syllables by character substitution.
LETTERS = {
    "la": {},
    "lb": str.maketrans("aeiou", "ouaei"),
    "lc": str.maketrans("abdeiklmnoprstu", "абдеиклмнопрсту"),
}


def random_text_in_language(language, num_words, seed=0):
    return random_text(random.Random(seed), num_words).translate(LETTERS[language])


@pytest.fixture(scope="module")
def model(spark):
    languages = [*LETTERS] * 30
    texts = [
        random_text_in_language(language, 100, seed)
        for seed, language in enumerate(languages, 1)
    ]
    table = documents(
        [*texts, None, "123", "unlabelled"], lang=[*languages, "x", "y", None]
    )
    return fit_language_model(spark.createDataFrame(table), rows_per_language=20)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(weights.astype(float) for weights in ByteNetwork.initial(3, rng))
    )
    windows = rng.integers(97, 110, (5, 64), np.uint8)
    labels = np.array([0, 1, 2, 0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[range(5), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[index], rel=1e-3
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = collect_rows(document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert np.mean(is_correct) > 0.98


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == list(LETTERS)


def test_prediction_uses_full_text_and_is_independent_of_batch(model):
    mixed_text = (
        random_text_in_language("la", 3000)
        + " "
        + random_text_in_language("lb", 100_000)
    )
    texts = [
        mixed_text,
        random_text_in_language("lc", 10).upper(),
        random_text_in_language("la", 20) + " 1234567890" * 500,
    ]
    batch_predictions = model.predict(pa.array(texts)).to_pylist()
    assert [row["lang_pred"] for row in batch_predictions] == ["lb", "lc", "la"]
    individual_scores = [
        model.predict(pa.array([text]))[0]["score"].as_py() for text in texts
    ]
    assert individual_scores == pytest.approx(
        [row["score"] for row in batch_predictions]
    )


def test_windows_are_weighted_equally_regardless_of_position():
    class FirstByteClassifier:
        def probabilities(self, windows):
            return np.eye(2)[windows[:, 0] - ord("a")]

    splits = [
        ("a", 45, "b"),
        ("a", 30, "b"),
        ("b", 70, "a"),
        ("a", 50, "b"),
        ("b", 50, "a"),
    ]
    texts = [
        (a * percent * WINDOW_BYTES).ljust(100 * WINDOW_BYTES, b)
        for a, percent, b in splits
    ]
    rows = (
        LanguageModel(["la", "lb"], FirstByteClassifier())
        .predict(pa.array(texts))
        .to_pylist()
    )
    assert [row["lang_pred"] for row in rows] == ["lb", "lb", "lb", "la", "lb"]
    assert [row["score"] for row in rows] == pytest.approx([0.55, 0.7, 0.7, 0.5, 0.5])


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    texts = [
        None,
        "",
        "12 !? 🙂",
        random_text_in_language("lb", 30),
        random_text_in_language("lb", 30),
    ]
    table = documents(
        texts, [None, 1, 2, 3, 3], score=list("abcde"), fields=list("vwxyz")
    )
    result_df = identify_language(spark.createDataFrame(table), model)
    assert values(result_df, "lang_pred", "fields") == list(
        zip(["und"] * 3 + ["lb"] * 2, "vwxyz")
    )
    assert values(result_df, "score")[:3] == [0, 0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(20) if zlib.crc32(b"%d" % doc_id) % 4 == 2
    ]
    table = documents(
        ["some words"] * len(held_out_ids),
        held_out_ids,
        lang=["la"] * len(held_out_ids),
    )
    result_df = document_languages(spark, write_data_dir(tmp_path, documents=table))
    assert set(values(result_df, "held_out", "lang_pred", "score")) == {
        (True, "und", 0)
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert document_languages(
        spark, write_data_dir(tmp_path, documents=documents([]))
    ).isEmpty()
