"""Tests that the compiled tokenizer matches the tokenizer library's token counts and IDs."""

import os
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm.merge_transducer import MergeTransducer
from quayside.llm.queries import document_token_counts
from quayside.llm.split_transducer import Kind, SplitTransducer, State, transition
from quayside.llm.token_counts import count_tokens
from quayside.llm.tokenizer import CompiledTokenizer
from quayside.llm.tokenizer_file import index_merges, read_tokenizer
from tests.llm.support import (
    write_data_dir,
    documents,
    physical_plan,
    random_text,
    read_rows,
    collect_rows,
)
from tests.support import values

FRAGMENTS = [
    *"stmdrvelA'  \n\t1.é漢🙂\xa0　\x1c\x85²́\0",
    "<|endoftext|>",
    "<|",
    "the",
    "'ll",
]


@pytest.fixture(scope="module")
def compiled():
    return CompiledTokenizer(*read_tokenizer())


def assert_matches_library(tokenizer, library_ids, texts):
    utf8_texts = [text.encode() for text in texts]
    expected = list(map(library_ids, texts))
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(utf8_texts)
    ] == expected
    assert tokenizer.count(utf8_texts).tolist() == list(map(len, expected))


def test_matches_library_on_all_short_texts_of_representative_characters(
    compiled, library_ids
):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in product("srel'1. \n　", repeat=size)
    ]
    assert_matches_library(compiled, library_ids, texts)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_matches_library_on_arbitrary_texts(compiled, library_ids, texts):
    assert_matches_library(compiled, library_ids, texts)


def test_matches_library_on_concatenated_tokens_and_long_runs(
    compiled, library, library_ids
):
    rng = random.Random(0)
    tokens = sorted(
        filter(str.isascii, library.get_vocab(False)), key=library.token_to_id
    )
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 12))) for _ in range(3000)]
    runs = [
        unit * size
        for unit in ("a", "ab", "=", " ", "\n", "0", "漢")
        for size in (33, 64, 5001)
    ]
    assert_matches_library(compiled, library_ids, texts + runs)


def test_prefix_scan_matches_sequential_state_transitions():
    kinds = random.Random(1).choices(list(Kind), k=1001)
    states = [State.START]
    for kind in kinds[:-1]:
        states.append(transition(states[-1], kind)[0])
    assert SplitTransducer().entry_states(np.array(kinds, np.uint8)).tolist() == states


@pytest.mark.parametrize("seed", range(20))
def test_random_merge_rules_match_naive_bpe_with_low_transition_limit(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            merges.append((left, right))
            tokens.append(left + right)
    token_bytes, indexed_merges = index_merges(merges)
    transducer = MergeTransducer(indexed_merges, max_transitions=30)
    for size in (5, 30, 90):
        symbols = rng.choices([b"a", b"b"], k=size)
        token_ids, token_counts = transducer.encode(
            np.frombuffer(b"".join(symbols), np.uint8), np.array([0, size])
        )
        for rule in merges:
            i = 0
            while i < len(symbols):
                if tuple(symbols[i : i + 2]) == rule:
                    symbols[i : i + 2] = [b"".join(rule)]
                i += 1
        assert ([token_bytes[token_id] for token_id in token_ids], token_counts[0]) == (
            symbols,
            len(symbols),
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_match_library_on_sample_data(spark, sample_dir, library_ids):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    token_counts = {doc_id: len(library_ids(text)) for doc_id, text in texts.items()}
    result_df = document_token_counts(spark, sample_dir)
    assert "Exchange" not in physical_plan(result_df)
    assert sorted(values(result_df)) == sorted(
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in token_counts.items()
    )


def test_handles_edge_cases_and_column_name_collisions(spark, library_ids):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "<|endoftext|>",
        random_text(random.Random(2), 400_000),
        "end",
    ]
    table = documents(texts, [None, 1, 2, 2, 3, 4, 5], n_tokens=["mine"] * 7)
    rows = collect_rows(count_tokens(spark.createDataFrame(table).coalesce(1)))
    assert [row["n_tokens"] for row in rows] == [
        len(library_ids(text)) for text in texts
    ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_ids):
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert values(count_tokens(invalid_utf8_df), "n_tokens") == [
        len(library_ids("a�b"))
    ]


def test_over_limit_threshold_is_exclusive_and_empty_input_returns_no_rows(
    spark, tmp_path
):
    data_dir = write_data_dir(tmp_path, documents=documents([" a" * 512, " a" * 513]))
    assert values(document_token_counts(spark, data_dir), "over_limit") == [False, True]
    assert document_token_counts(
        spark, write_data_dir(tmp_path, documents=documents([]))
    ).isEmpty()
