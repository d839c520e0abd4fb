from collections import defaultdict

import numpy as np
import pytest

from hirelake.llm import neighbours, queries
from hirelake.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import assert_rows, create_df


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<float>", rows)
    )


def recall_against_brute_force(neighbours_df, matrix: np.ndarray, k: int) -> float:
    """Return recall@k, assuming vector IDs are row indices and every 20th vector is a query."""
    results_by_query, hits = defaultdict(list), []
    for row in sorted(neighbours_df.collect()):
        results_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(results_by_query[row.query_id])
        assert row.score == pytest.approx(
            matrix[row.query_id] @ matrix[row.vec_id], rel=1e-12
        )
    for query_id in range(0, len(matrix), 20):
        assert (
            results_by_query[query_id] == sorted(set(results_by_query[query_id]))
            and len(results_by_query[query_id]) == k
        )
        exact_ranking = np.argsort(
            -(matrix * matrix[query_id]).sum(axis=1), kind="stable"
        )
        retrieved_ids = {vec_id for _, vec_id in results_by_query[query_id]}
        hits += [
            neighbour_id in retrieved_ids
            for neighbour_id in exact_ranking[exact_ranking != query_id][:k]
        ]
    return float(np.mean(hits))


def test_recall_with_varying_norms_skewed_buckets_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 40)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.4, (3000, 1))
    matrix[::3] = matrix[0]
    matrix[1:900:3] = matrix[1] + rng.normal(0, 0.01, (300, 24))
    matrix = matrix.astype(np.float32).astype(float)
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, bucket_rows=20
    )
    assert result.recall >= 0.95 and result.probes < 16
    assert recall_against_brute_force(result.neighbours, matrix, 5) >= 0.9


def test_recall_on_generated_embeddings(spark, tables_dir):
    rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(tables_dir, "embeddings")
    )
    matrix = np.array([embedding for _, embedding in rows])
    neighbours_df = queries.nearest_embeddings(spark, tables_dir)
    assert recall_against_brute_force(neighbours_df, matrix, 20) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = make_vectors_df(
        spark, [*vectors, vectors[1], (1, [-3.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result = neighbours.find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert_rows(result.neighbours, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(8)] for row in range(8)
    ]
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.array(signs) / 8**0.5)


def test_multiprobe_starts_at_primary_bucket_and_covers_all_buckets():
    hash_family = CrossPolytopeHash.draw(dimension=3, bits=5, tables=2, seed=0)
    points = np.random.default_rng(1).normal(size=(50, 3))
    probed_buckets = hash_family.buckets(points, probes=99)
    assert (probed_buckets[:, :, :1] == hash_family.buckets(points * 1e30)).all()
    assert (np.sort(probed_buckets.reshape(50, -1)) == np.arange(64)).all()
