"""Tests that the block matrix k-nearest-neighbour join matches a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.neighbours import find_nearest_neighbours
from quayside.llm.quantized_tiles import distance_bounds, find_k_nearest, quantize
from quayside.llm.queries import embedding_neighbours
from tests.llm.support import write_data_dir, run_reference_sql, collect_rows


def embeddings(ids, vectors):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return pa.table(
        {**columns, "score": columns["vec_id"], "dimensions": columns["vec_id"]}
    )


def assert_matches_brute_force(result_df, data_dir):
    actual, expected = (
        sorted(tuple(row.values()) for row in rows)
        for rows in (
            collect_rows(result_df),
            run_reference_sql("embedding_neighbours", data_dir, "embeddings"),
        )
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_distance_bounds_hold_at_any_magnitude(dimensions):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(80, dimensions)) * 10.0 ** rng.integers(-30, 30, (80, 1))
    exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    lower, upper = distance_bounds(quantize(vectors), quantize(vectors))
    assert (lower <= exact_distances).all() and (exact_distances <= upper).all()


def test_distance_bounds_prune_most_pairs_without_losing_neighbours_across_tiles():
    vectors = np.random.default_rng(1).normal(size=(9000, 32))
    ids = np.arange(9000)
    lower, upper = distance_bounds(quantize(vectors[:150]), quantize(vectors))
    assert (lower <= np.sort(upper)[:, 10:11]).mean() < 0.005
    _, actual = find_k_nearest(ids[:150], vectors[:150], ids, vectors, 10)
    expected = [
        np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]
        for query in vectors[:150]
    ]
    assert (actual == expected).all()


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_matches_brute_force(embedding_neighbours(spark, sample_dir), sample_dir)


def test_handles_duplicates_ties_and_edge_cases_across_blocks(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-2, 3, (1500, 4)).astype(float)
    vectors[::3] = [1, 2, 3, 4] + rng.normal(0, 1e-6, (500, 4)) * rng.integers(
        2, size=(500, 1)
    )
    edge_cases = [
        None,
        [],
        [0, -0.0, 0, 0],
        [1, None, 1, 1],
        [1, math.nan, 1, 1],
        [1, -math.inf, 1, 1],
    ]
    edge_cases += [[1, 1], [1, 2], [3e38, 0, 0, 1e-40], [5]]
    ids = [*range(1500), *range(1500, 2500, 100), None, 0, 1]
    rows = [*vectors.tolist(), *edge_cases, [1, 2, 3, 4], *vectors[:2].tolist()]
    data_dir = write_data_dir(tmp_path, embeddings=embeddings(ids, rows))
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    result_df = find_nearest_neighbours(
        embeddings_df.where("vec_id % 100 = 0"), embeddings_df, 10, block_values=60
    )
    assert_matches_brute_force(result_df, data_dir)


def test_empty_input_returns_no_rows(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, embeddings=embeddings([], []))
    assert embedding_neighbours(spark, data_dir).isEmpty()
