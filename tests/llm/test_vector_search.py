"""Test the vector index against brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from playtally.llm import queries, vector_search
from playtally.llm.vector_search import (
    SIGNIFICANCE,
    adaptive_distances,
    build_index,
    probes_for_recall,
    search,
)
from tests.builders import make_df
from tests.cross_check import get_data_folder
from tests.llm.corpora import exported, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def reference_nearest_neighbours(
    rows: list[tuple], query_ids, k: int = 5
) -> dict[tuple[int, int], float]:
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    score_by_pair = {}
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id]).sum(axis=1)
        nearest = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        score_by_pair |= {(query_id, ids[row]): scores[row] for row in nearest}
    return score_by_pair


def collect_scores(result_df) -> dict[tuple[int, int], float]:
    return {
        (row.query_id, row.vec_id): row.score
        for row in result_df.orderBy("query_id", "rank").collect()
    }


def test_adaptive_distances_prunes_far_pairs_and_keeps_almost_all_near_pairs():
    rng = np.random.default_rng(1)
    vectors = np.repeat(
        rng.standard_normal((50, 128)), 20, axis=0
    ) + 0.5 * rng.standard_normal((1000, 128))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    exact = np.square(vectors[::20, None] - vectors).sum(axis=2)
    thresholds = np.sort(exact, axis=1)[:, 10]
    actual = adaptive_distances(
        vectors[::20], np.split(vectors, 8, axis=1), thresholds, SIGNIFICANCE
    )
    assert np.isfinite(actual[exact <= thresholds[:, None]]).mean() > 0.99
    assert np.allclose(
        actual[np.isfinite(actual)], exact[np.isfinite(actual)], atol=1e-5
    )
    partial_distances = adaptive_distances(
        vectors[::20], np.split(vectors, 8, axis=1)[:2], thresholds, SIGNIFICANCE
    )
    assert np.isfinite(partial_distances).mean() < 0.1


def test_recall_when_one_third_of_vectors_are_identical(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTORS_PER_PART", 100)
    monkeypatch.setattr(vector_search, "QUERIES_PER_PART", 10)
    rng = np.random.default_rng(2)
    vectors = (
        rng.standard_normal((40, 40))[rng.integers(40, size=3000)]
        + rng.standard_normal((3000, 40)) / 2
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    index = build_index(vectors_df, sample_rows=1000)
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    probes = probes_for_recall(index, queries_df, 5, sample_queries=60)
    actual = collect_scores(search(index, queries_df, 5, probes))
    expected = reference_nearest_neighbours(rows, range(0, 3000, 25))

    assert index.list_sizes.sum() == 3000 and probes < len(index.centroids) / 2
    assert index.parts.selectExpr("max(size(rows))").first()[0] < 200
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)
    assert [vec_id for query_id, vec_id in actual if query_id == 75] == [0, 3, 6, 9, 12]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e38, 3e38]),
        (2, [3e38, 3e38]),
        (3, [-1e-40, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
    )
    result_rows = (
        search(build_index(vectors_df), vectors_df, 5, 1)
        .orderBy("query_id", "rank")
        .collect()
    )
    pairs = [(row.query_id, row.vec_id) for row in result_rows]
    assert pairs == [(1, 2), (1, 2), (1, 3), (2, 1), (2, 3), (3, 2), (3, 2), (3, 1)]
    assert [row.score for row in result_rows[:3]] == pytest.approx(
        [0.5**0.5, 0.5**0.5, -1]
    )


def test_empty_index_returns_no_results(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    index = build_index(empty_df)
    assert search(index, empty_df, 5, probes_for_recall(index, empty_df, 5)).isEmpty()


def test_nearest_embeddings_query_meets_target_recall_with_exact_scores(spark):
    rows = [
        (row["vec_id"], row["embedding"]) for row in exported("embeddings", "sf0.1")
    ]
    actual = collect_scores(queries.nearest_embeddings(spark, get_data_folder("sf0.1")))
    expected = reference_nearest_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    )
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )
