"""Tests that deduplication keeps the first occurrence of long passages and preserves other text."""

import random
import re
from itertools import pairwise

import pytest
import xxhash

from quayside.llm.gear_chunks import MAX_CHUNK_BYTES, chunk_offsets, gear_hashes
from quayside.llm.queries import documents_without_repeats
from quayside.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    write_data_dir,
    documents,
    random_text,
    read_rows,
    collect_rows,
    without_broadcasts,
)
from tests.support import values


def chunks(data):
    return [data[start:end] for start, end in pairwise(chunk_offsets(data))]


def spans_by_brute_force(texts, min_words=50):
    seen, spans_per_text = set(), []
    for text in texts:
        word_spans = [word.span() for word in re.finditer(r"\S+", text)]
        first_end_offsets = {}
        spans = []
        for (start, _), (_, end) in zip(word_spans, word_spans[min_words - 1 :]):
            if (
                first_end_offsets.setdefault(text[start:end], end) <= start
                or text[start:end] in seen
            ):
                spans.append(
                    (spans.pop()[0] if spans and start <= spans[-1][1] else start, end)
                )
        seen.update(first_end_offsets)
        spans_per_text.append(spans)
    return spans_per_text


def removed_spans(spark, texts, min_words=50):
    result_df = remove_repeated_passages(
        spark.createDataFrame(documents(texts)), min_words
    )
    rows = collect_rows(result_df.orderBy("doc_id"))
    return [[(span["start"], span["end"]) for span in row["removed"]] for row in rows]


def test_gear_hashes_match_sequential_rolling_hash():
    data = random.Random(0).randbytes(200)
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(
            ((rolling_hashes[-1] << 2) + xxhash.xxh32_intdigest(bytes([byte]))) % 2**32
        )
    assert gear_hashes(data).tolist() == rolling_hashes[1:]


@pytest.mark.parametrize(
    "data", [b"", b"a", b"ab" * 5000, random.Random(1).randbytes(9999)], ids=len
)
def test_chunks_respect_max_size_and_reconstruct_input(data):
    assert b"".join(chunks(data)) == data
    assert all(0 < len(chunk) <= MAX_CHUNK_BYTES for chunk in chunks(data))


def test_insertion_changes_only_adjacent_chunks():
    data = random_text(random.Random(2), 3000).encode()
    assert (
        len(set(chunks(data[:700] + b"inserted" + data[700:])) - set(chunks(data))) <= 3
    )


def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    rng, texts, expected = random.Random(3), [], []
    for passage_index in range(200):
        n_words = rng.choice([30, 49, 50, 51, 300])
        passage = random_text(rng, n_words)
        for copy_index in range(300 if passage_index == 0 else 3):
            prefix = f"{random_text(rng, rng.randint(0, 80))} é{copy_index} "
            suffix = f" {copy_index}🙂 {random_text(rng, rng.randint(0, 80))}"
            texts.append(prefix + passage + suffix)
            expected.append(
                prefix + suffix if copy_index and n_words >= 50 else texts[-1]
            )
    with without_broadcasts(spark):
        result_df = remove_repeated_passages(spark.createDataFrame(documents(texts)))
        assert values(result_df.orderBy("doc_id"), "text") == expected


def test_removes_duplicate_single_word_runs_regardless_of_context(spark):
    # Synthetic low-quality text: one repeated word, with different surrounding text each time.
    rng, texts = random.Random(5), []
    for n_words in range(49, 101):
        word = chr(ord("a") + n_words % 26) * (1 if n_words < 75 else rng.randint(2, 9))
        run = rng.choice(" \n").join([word] * n_words)
        texts += [
            f"{random_text(rng, rng.randint(0, 40))} <{n} {run} {n}> {random_text(rng, 9)}"
            for n in "12"
        ]
    actual = removed_spans(spark, texts)
    assert actual == spans_by_brute_force(texts)
    assert [len(spans) for spans in actual[1::2]] == [0] + [1] * 51


def test_detects_passage_with_frequent_line_near_its_boundary(spark):
    rng, texts = random.Random(6), []
    for _ in range(40):
        line = random_text(rng, 25)
        passage = f"{random_text(rng, 3)}\n{line}\n{random_text(rng, 24)}"
        for copy_index, shared_text in enumerate([f"\n{line}\n", passage, passage]):
            texts.append(
                f"{random_text(rng, 30)} <{copy_index} {shared_text} {copy_index}> {random_text(rng, 30)}"
            )
    actual = removed_spans(spark, texts)
    assert actual == spans_by_brute_force(texts)
    assert [len(spans) for spans in actual] == [0, 0, 1] * 40


def test_deduplicates_within_document_and_keeps_first_occurrence(spark):
    rng = random.Random(7)
    long_passage = random_text(rng, 50)
    short_passage = random_text(rng, 49)
    texts = [
        f"{long_passage} 1 {long_passage} 2 {long_passage}",
        f"{short_passage} 3 {short_passage}",
        " ".join("a" * 130),
    ]
    result_df = remove_repeated_passages(spark.createDataFrame(documents(texts)))
    assert values(result_df.orderBy("doc_id"), "text") == [
        f"{long_passage} 1  2 ",
        texts[1],
        "a " * 50,
    ]


@pytest.mark.parametrize("size", [5, 50])
def test_matches_brute_force_on_texts_built_from_shared_fragments(spark, size):
    rng = random.Random(8)
    fragments = [random_text(rng, rng.randint(1, 60)) for _ in range(25)]
    fragments += [
        " ".join([random_text(rng, rng.randint(1, 9))] * rng.randint(5, 60))
        for _ in range(12)
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(150)]
    assert removed_spans(spark, texts, size) == spans_by_brute_force(texts, size)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(documents_without_repeats(spark, sample_dir))
    }

    def hash_windows(text):
        words = text.split(" ")
        return {hash(tuple(words[i : i + 52])) for i in range(len(words) - 51)}

    preceding_text, seen_hashes = "", set()
    for doc, expected in zip(docs, spans_by_brute_force(doc["text"] for doc in docs)):
        row, text = rows_by_id[doc["doc_id"]], doc["text"]
        spans = [
            tuple(map(int, span.split(":")))
            for span in row["removed_spans"].split(",")
            if span
        ]
        assert (
            len(text) - len(row["text"])
            == row["removed_chars"]
            == sum(end - start for start, end in spans)
        )
        assert spans == expected
        boundary_offsets = [
            offset for start, end in spans for offset in (start, end - 20)
        ]
        assert all(
            text[offset : offset + 20] in preceding_text + text[:offset]
            for offset in boundary_offsets
        )
        assert hash_windows(row["text"]).isdisjoint(seen_hashes)
        preceding_text += text
        seen_hashes |= hash_windows(text)


def test_handles_edge_cases_and_column_name_collisions(spark):
    rng = random.Random(4)
    duplicate_text, null_id_text, intra_doc_text, long_text = (
        random_text(rng, n_words) for n_words in (80, 80, 80, 400_000)
    )
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(600))
    rows = [
        (0, None, None),
        (1, "", ""),
        (2, duplicate_text, duplicate_text),
        (2, duplicate_text, duplicate_text),
        (3, duplicate_text, ""),
        (3, duplicate_text, ""),
        (None, null_id_text, ""),
        (4, null_id_text, null_id_text),
        (5, f"{intra_doc_text} {intra_doc_text}", f"{intra_doc_text} "),
        (6, long_text, long_text),
        (7, f"start {long_text} end", "start  end"),
        (8, cjk_text, cjk_text),
        (9, "é" * 30 + cjk_text + "é" * 30, "é" * 60),
    ]
    ids, texts, expected = zip(*rows)
    table = documents(texts, ids, passages=expected, removed=ids, doc=ids, key=ids)
    result_rows = collect_rows(remove_repeated_passages(spark.createDataFrame(table)))
    assert len(result_rows) == len(rows)
    assert [
        row["doc_id"] for row in result_rows if row["text"] != row["passages"]
    ] == []


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, documents=documents([]))
    assert documents_without_repeats(spark, data_dir).isEmpty()
