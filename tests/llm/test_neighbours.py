from collections import defaultdict

import numpy as np
import pytest

from siltbed.llm import jobs
from siltbed.llm.hamming import HammingBall, BinaryEncoder, MultiIndex
from siltbed.llm.neighbours import VectorIndex
from tests.llm.support import frame, sample_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def recall(results: list, vectors: dict[int, np.ndarray], k: int) -> float:
    """Validate ranks and scores, then return recall@k against a brute-force search."""
    by_query, hits = defaultdict(list), []
    for row in sorted(results):
        by_query[row.query_id].append(row)
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-12
        )
    for query_id, rows in by_query.items():
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        exact_top_k = sorted(
            vectors.keys() - {query_id},
            key=lambda n: (-vectors[query_id] @ vectors[n], n),
        )[:k]
        hits += [row.vec_id in exact_top_k for row in rows]
    return np.mean(hits)


@pytest.mark.parametrize("n_tables", [1, 3, 8])
def test_probing_matches_brute_force_at_each_radius(n_tables):
    rng = np.random.default_rng(n_tables)
    codes = rng.integers(0, 1 << 12, (3000, n_tables), dtype=np.uint16)
    codes[:1000] &= codes[1000:2000] & codes[2000:]
    distances = np.bitwise_count(codes ^ codes[0]).sum(axis=1)
    ball = HammingBall(MultiIndex(codes), codes[0])
    within_radius = []
    while ball.radius < 12 * n_tables:
        within_radius += ball.grow(
            min(12 * n_tables, ball.radius + rng.integers(1, 6))
        ).tolist()
        assert (
            sorted(within_radius) == np.flatnonzero(distances <= ball.radius).tolist()
        )


def test_learned_rotation_reduces_quantization_error(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = (
        rng.choice([-1.0, 1.0], (2000, 12)) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    )
    learned_rotation = BinaryEncoder.fit(vectors, 1).rotation
    monkeypatch.setattr("siltbed.llm.hamming._LEARNING_ROUNDS", 0)
    initial_rotation = BinaryEncoder.fit(vectors, 1).rotation
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(12), abs=1e-9)
    assert (
        np.abs(vectors @ learned_rotation).mean()
        > np.abs(vectors @ initial_rotation).mean()
    )


def test_job_meets_recall_target(spark, sample_dir):
    rows = sample_rows(sample_dir, "embeddings", "vec_id", "embedding")
    vectors = {vec_id: np.array(vector) for vec_id, vector in rows}
    results = jobs.find_nearest_neighbours(spark, sample_dir).collect()
    assert {row.query_id for row in results} == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    assert recall(results, vectors, 20) >= 0.95


def test_sharded_search_meets_recall_target_with_skewed_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(1500, 40)) + 0.3) * rng.lognormal(0, 0.5, (1500, 1))
    matrix[1000:] = matrix[0]
    vectors_df = frame(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    index = VectorIndex.build(vectors_df, sample_size=300)
    results = index.search(
        vectors_df.where("vec_id % 25 = 0"), k=10, shard_size=400
    ).collect()
    assert recall(results, dict(enumerate(matrix)), 10) >= 0.95


def test_search_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (4, [2.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
    ]
    rows += [(2, [-1.0, 0.0]), (5, None), (6, []), (7, [0.0, 0.0]), (8, [1.0, None])]
    rows += [(9, [1.0, float("nan")]), (10, [float("inf"), 1.0]), (None, [9.0, 9.0])]
    vectors_df = with_conflicting_columns(
        frame(spark, rows, VECTOR_SCHEMA), "id", "score", "tile"
    )
    results_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 1 OR vec_id > 4")
    )
    assert sorted(results_df.collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 4, 2.0),
        (1, 3, 2, -1.0),
    ]


def test_empty_index_yields_no_results(spark):
    index = VectorIndex.build(frame(spark, [], VECTOR_SCHEMA))
    assert index.search(frame(spark, [(1, [1.0, 2.0])], VECTOR_SCHEMA)).collect() == []
