"""Tests for Merkle root fingerprints and tree-based document diffs."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm.merkle import (
    edited_paragraphs,
    fingerprint_documents,
    likeness,
    merkle_tree,
)
from tests.llm.support import documents, physical_plan, random_text
from tests.support import values


def digest(level, parts):
    return hashlib.sha256(":".join([level, *parts]).encode()).hexdigest()


def reference_merkle_root(text):
    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(digest("paragraph", [line]))
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return digest("root", [digest("section", leaves) for leaves in sections if leaves])


def compare_trees(spark, pairs, compare_fn):
    before, after = zip(*pairs)
    texts_df = spark.createDataFrame(pa.table({"before": before, "after": after}))
    trees_df = texts_df.select(
        *(merkle_tree(name).alias(name) for name in texts_df.columns)
    )
    return values(
        trees_df.select(compare_fn(F.col("before"), F.col("after")).alias("result"))
    )


def test_roots_match_reference_with_edge_cases_and_column_name_collision(spark):
    long_text = "\n".join(f"line {i}" for i in range(100_000))
    texts = [
        None,
        "",
        "\n",
        "a",
        "a",
        "a\n",
        "a\nb",
        "b\na",
        "a\n\nb",
        "🙂\r\né",
        long_text,
    ]
    docs_df = spark.createDataFrame(documents(texts, tree=texts))
    result_df = fingerprint_documents(docs_df.repartition(2))
    assert not re.search("Python|Pandas|MapInArrow", physical_plan(result_df))
    actual = values(result_df, "text", "tree.root")
    assert len(actual) == len(texts) and dict(actual) == {
        text: reference_merkle_root(text) for text in texts
    }
    assert len({root for _, root in actual}) == len(texts) - 2


def test_similarity_is_fraction_of_shared_characters(spark):
    pairs = [
        (None, ""),
        ("a\nb", "a\nb"),
        ("a", "b"),
        ("aaaa\nbb", "aaaa\nccc"),
        ("a\nb", "b\na"),
    ]
    assert compare_trees(spark, pairs, likeness) == pytest.approx(
        [1, 1, 0, 8 / 14, 4 / 5]
    )


def test_edit_offsets_are_in_code_points(spark):
    rng = random.Random(0)
    lines = ["🙂 " + random_text(rng, 8) for _ in range(20_000)]
    edited_lines = [
        "new",
        *lines[:500],
        "edited é",
        *lines[501:9000],
        *lines[9001:],
        "new",
    ]
    before = "\n".join(lines)
    after = "\n".join(edited_lines)
    pairs = [(before, after), (after, before), (before, before)]
    added, removed, self_diff = compare_trees(spark, pairs, edited_paragraphs)
    assert [after[leaf["start"] : leaf["end"]] for leaf in added] == [
        "new",
        "edited é",
        "new",
    ]
    assert [before[leaf["start"] : leaf["end"]] for leaf in removed] == [
        lines[500],
        lines[9000],
    ]
    assert self_diff == []


def test_insertion_does_not_change_later_sections(spark):
    text = "\n".join(random_text(random.Random(seed), 6) for seed in range(400))

    def count_new_sections(before, after):
        return F.size(F.array_except(after.sections.digest, before.sections.digest))

    assert compare_trees(spark, [(text, "inserted\n" + text)], count_new_sections) == [
        1
    ]


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(spark.createDataFrame(documents([]))).isEmpty()
