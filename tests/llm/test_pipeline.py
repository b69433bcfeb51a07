"""Tests that each stage's output propagates to the packed sequences. Email addresses are synthetic."""

import random

import numpy as np

import corpus_pipeline
from quayside.sources.workspace import materialize
from tests.llm.support import (
    write_data_dir,
    documents,
    random_text,
    read_rows,
    collect_rows,
)


def test_stage_outputs_with_edge_cases_and_column_name_collisions(
    spark, sample_dir, library_ids
):
    sample_docs = read_rows(sample_dir, "documents")[:300]
    english_text, french_text = (
        next(
            doc["text"]
            for doc in sample_docs
            if doc["lang"] == lang and len(doc["text"]) > 3000
        )
        for lang in ("en", "fr")
    )
    rng = random.Random(0)
    clean_text, pii_prefix, long_text = (
        " ".join(rng.choices(english_text.split(), k=k)) for k in (300, 300, 200_000)
    )
    injected_texts = {
        1000: None,
        1001: "",
        1002: "12 345 678",
        1003: f"{english_text[:1400]} {french_text[:1800]}",
        1004: clean_text,
        1005: clean_text.replace(" ", " the ", 1),
        1006: f"{pii_prefix} ann@example.com",
        None: long_text,
    }
    rows = [
        *sample_docs,
        *({"doc_id": doc_id, "text": text} for doc_id, text in injected_texts.items()),
        sample_docs[0],
    ]
    ids, texts, langs, sources = (
        [row.get(name) for row in rows] for name in ("doc_id", "text", "lang", "source")
    )
    colliding_columns = dict.fromkeys(
        ["score", "spans", "n_tokens", "key", "ids_crc32", "a.b"], langs
    )
    table = documents(texts, ids, lang=langs, source=sources, **colliding_columns)

    docs_df, stage_outputs = spark.createDataFrame(table), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert docs_df.columns == table.column_names
        stage_outputs[name] = {row["doc_id"]: row for row in collect_rows(docs_df)}
    assert stage_outputs["language_id"].keys() & injected_texts == {
        1004,
        1005,
        1006,
        None,
    }
    assert len(stage_outputs["language_id"]) > 0.95 * len(sample_docs)
    assert stage_outputs["near_dedup"].keys() & injected_texts == {1004, 1006, None}
    assert stage_outputs["pii"].keys() == stage_outputs["near_dedup"].keys()
    assert stage_outputs["pii"][1004] == stage_outputs["near_dedup"][1004]
    redacted_row = stage_outputs["pii"][1006]
    assert (redacted_row["text"], redacted_row["n_chars"]) == (
        f"{pii_prefix} [EMAIL]",
        len(pii_prefix) + 8,
    )
    assert (
        docs_df.count() == len(stage_outputs["mixing"])
        and stage_outputs["mixing"].keys() < stage_outputs["pii"].keys()
    )

    reconstructed = {doc_id: [] for doc_id in stage_outputs["mixing"]}
    for piece in collect_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir).orderBy("start")
    ):
        reconstructed[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert reconstructed == {
        doc_id: [*library_ids(row["text"]), 1]
        for doc_id, row in stage_outputs["mixing"].items()
    }


def test_packs_unlabeled_documents(spark, tmp_path):
    texts = [random_text(random.Random(seed), 30) for seed in range(20)]
    pieces_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, documents=documents([*texts, None]))
    )
    assert 15 <= pieces_df.count() <= 17


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_dir(tmp_path, documents=documents([]))
    ).isEmpty()
