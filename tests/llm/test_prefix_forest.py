"""Test the hash-prefix forest against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from crestcast.llm.prefix_forest import Forest, ForestSpec, nearest_neighbours
from crestcast.sources.tables import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_rows


def search(spark, rows, spec=ForestSpec()):
    df = with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    )
    return nearest_neighbours(df.filter("vec_id % 20 = 0"), df, 10, spec)


def brute_force(vectors, step=20):
    neighbours = []
    for query_id in range(0, len(vectors), step):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1).tolist()
        top_k = sorted(
            (distance, i) for i, distance in enumerate(distances) if i != query_id
        )[:10]
        neighbours += [
            (query_id, rank, i, distance) for rank, (distance, i) in enumerate(top_k, 1)
        ]
    return neighbours


def generate_vectors(kind):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 32))
    if kind == "unit":
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "scaled":
        return 100 + vectors * rng.lognormal(0, 1, (3000, 1))
    return vectors / 20 + rng.standard_normal((100, 32))[rng.integers(0, 100, 3000)]


@pytest.mark.parametrize("kind", ["unit", "scaled", "clustered"])
def test_recall_meets_target_across_shards_and_blocks(spark, kind):
    vectors = generate_vectors(kind)
    actual = to_sorted_rows(
        search(spark, enumerate(vectors), ForestSpec(shard_rows=1500, block_rows=80))
    )
    expected = {(query_id, vec_id) for query_id, _, vec_id, _ in brute_force(vectors)}
    assert len(actual) == len(expected)
    assert (
        np.mean([(query_id, vec_id) in expected for query_id, _, vec_id, _ in actual])
        >= 0.95
    )
    distances = [
        math.dist(vectors[query_id], vectors[vec_id])
        for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, rel=1e-12)


def test_full_recall_is_exact_and_breaks_ties_by_smallest_id(spark):
    vectors = np.random.default_rng(2).integers(1, 4, (400, 4)).astype(float)
    actual_df = search(
        spark, enumerate(vectors), ForestSpec(trees=5, recall=1, shard_rows=150)
    )
    assert_same_rows(actual_df, brute_force(vectors))


def test_small_radius_scans_few_candidates_even_without_close_neighbours():
    vectors = generate_vectors("clustered")
    forest = Forest(np.arange(len(vectors)), vectors, ForestSpec())
    for queries in (vectors[:50], np.random.default_rng(9).standard_normal((50, 32))):
        hashed_queries = zip(queries, forest.hash_strings(queries), strict=True)
        assert (
            np.mean(
                [forest.nearest(-1, *query, 0.5, 10)[2] for query in hashed_queries]
            )
            < 60
        )


def test_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [9.0, 9.0]),
        (1, [3.0, 5.0]),
        (2, [3.0, 4.0]),
    ]
    rows = [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    rows += [*valid_rows, (None, [3.0, 4.0]), (3, [3.0])]
    assert_same_rows(search(spark, rows), [(0, 1, 2, 0.0), (0, 2, 1, 1.0)])
    assert search(spark, valid_rows[:1]).isEmpty()
    assert search(spark, []).isEmpty()


def test_heavily_duplicated_row_counts_once(spark):
    vectors = np.random.default_rng(3).standard_normal((60, 4))
    rows = [*enumerate(vectors), *[(20, vectors[20])] * 5000]
    assert_same_rows(
        search(spark, rows, ForestSpec(recall=1, shard_rows=40)), brute_force(vectors)
    )
