"""Tests that source mixing respects the entropy target, epoch limit and token budget."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.mixing import MixtureConfig, sample_mixture, mix_sources
from quayside.llm.queries import source_mixture
from quayside.llm.temperature import SourceSizes
from tests.llm.support import (
    write_data_dir,
    documents,
    read_rows,
    collect_rows,
    without_broadcasts,
)
from tests.support import values

SIZES = SourceSizes(np.array([100.0, 1_000.0, 50_000.0]), np.array([2.0, 1.0, 1.0]))


def test_exponent_satisfies_binding_constraint():
    entropy_exponent = SIZES.choose_exponent(
        51_200, target_entropy=0.8, max_epochs=math.inf
    )
    assert SIZES.entropy(entropy_exponent) == pytest.approx(0.8)
    epoch_exponent = SIZES.choose_exponent(51_200, target_entropy=0.8, max_epochs=3)
    assert epoch_exponent > entropy_exponent and SIZES.most_epochs(
        epoch_exponent, 51_200
    ) == pytest.approx(3)
    assert SIZES.choose_exponent(51_200, target_entropy=0.01, max_epochs=3) == 1


def test_epoch_limit_selects_square_root_sampling_for_one_to_nine_ratio():
    sizes = SourceSizes(np.array([100.0, 900.0]), np.ones(2))
    assert sizes.choose_exponent(
        1000, target_entropy=1, max_epochs=2.5
    ) == pytest.approx(0.5)


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixtureConfig(budget_share=2, max_epochs=1)


@pytest.mark.usefixtures("tiny_tasks")
def test_fills_source_quotas_with_full_epochs_and_remainder(spark):
    rng = random.Random(0)
    sources = ["hot"] * 3000 + ["mid"] * 400 + [None] * 60
    token_counts = [rng.randint(1, 200) for _ in sources]
    table = pa.table(
        {"doc_id": range(len(sources)), "source": sources, "n_tokens": token_counts}
    )
    config = MixtureConfig(
        budget_share=1, target_entropy=0.9, max_epochs=3.5, block_tokens=2000
    )
    rows = collect_rows(sample_mixture(spark.createDataFrame(table), config))

    tokens_by_source = {
        name: sum(n for n, source in zip(token_counts, sources) if source == name)
        for name in set(sources)
    }
    weights = {
        name: total ** rows[0]["exponent"] for name, total in tokens_by_source.items()
    }
    for name, total in tokens_by_source.items():
        source_rows = sorted(
            (row for row in rows if row["source"] == name),
            key=lambda row: row["position"],
        )
        quota = sum(token_counts) * weights[name] / sum(weights.values())
        assert abs(sum(row["n_tokens"] for row in source_rows) - quota) <= 100
        copies_by_doc = Counter(row["doc_id"] for row in source_rows)
        copy_counts = {
            copies_by_doc[doc_id]
            for doc_id, source in enumerate(sources)
            if source == name
        }
        assert copy_counts == {math.floor(quota / total), math.ceil(quota / total)}
        if name is None:
            epoch_orders = [
                [row["doc_id"] for row in source_rows if row["epoch"] == epoch]
                for epoch in (0, 1)
            ]
            assert (
                quota / total == pytest.approx(3.5)
                and epoch_orders[0] != epoch_orders[1]
            )

    with without_broadcasts(spark):
        repartitioned_rows = collect_rows(
            sample_mixture(spark.createDataFrame(table).repartition(5), config)
        )
    assert sorted(map(repr, repartitioned_rows)) == sorted(map(repr, rows))


def test_meets_token_budget_on_sample_data(spark, sample_dir, library_ids):
    token_counts = {
        row["doc_id"]: len(library_ids(row["text"]))
        for row in read_rows(sample_dir, "documents")
    }
    rows = values(source_mixture(spark, sample_dir), "doc_id", "n_tokens")
    assert set(rows) <= set(token_counts.items())
    assert sum(count for _, count in rows) == pytest.approx(
        0.8 * sum(token_counts.values()), rel=0.02
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    texts = [None, "", "nameless", "twice", "twice", "long " * 100_000]
    table = documents(
        texts, [0, 1, None, 2, 2, 3], n_tokens=list("abcdef"), key=list("uvwxyz")
    )
    mixed_df = mix_sources(spark.createDataFrame(table), MixtureConfig(budget_share=2))
    assert mixed_df.columns == table.column_names
    assert sorted(values(mixed_df, "n_tokens")) == list("ccddeeff")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert source_mixture(
        spark, write_data_dir(tmp_path, documents=documents([]))
    ).isEmpty()
