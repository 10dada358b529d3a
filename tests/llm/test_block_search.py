import numpy as np
import pytest
from pyspark.sql import functions as F

from evenkeel.llm import jobs, jobs_sql
from evenkeel.llm.block_search import BlockIndex, top_k
from evenkeel.session import create_small_dataframe
from tests.llm.corpus import query_corpus, save
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(vectors.items()):
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vectors[vec_id]))
            for vec_id in vectors
            if vec_id != query_id
        }
        scores = {
            vec_id: min(max(score, -(2**63)), 2**63 - 1)
            for vec_id, score in scores.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


@pytest.mark.parametrize("largest", [2, 10**5, 10**10])
def test_tiled_search_matches_brute_force_with_ties_and_large_components(
    spark, largest
):
    rng = np.random.default_rng(largest)
    vectors = {
        vec_id: rng.integers(-largest, largest, rng.integers(5)).tolist()
        for vec_id in range(-20, 100)
    }
    edge_case_rows = [
        (None, [1]),
        (500, None),
        (501, [1, None]),
        (7, vectors[7]),
        (7, [largest + 1]),
    ]
    df = create_small_dataframe(
        spark, [*vectors.items(), *edge_case_rows], VECTORS_SCHEMA
    ).withColumn("shard", F.lit("x"))
    result_df = top_k(df, df, 5, block_size=2, shard_rows=12, query_rows=70)
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(vectors, 5)


def test_search_prunes_blocks_below_kth_score():
    centroids = np.repeat(np.eye(50), 80, axis=0)
    vectors = (
        40 * centroids + np.random.default_rng(0).integers(-2, 3, centroids.shape)
    ).astype(np.float32)
    index = BlockIndex(np.arange(len(vectors)), vectors, 8)
    ids, scores = index.search(vectors[123], 10, None)
    assert (
        ids.tolist() == np.argsort(-vectors @ vectors[123], kind="stable")[:10].tolist()
    )
    assert (
        scores.tolist() == (vectors[ids] @ vectors[123]).tolist()
        and index.n_scored_blocks == 10
    )


def test_batched_search_shares_and_prunes_blocks():
    centroids = np.repeat(np.eye(50), 80, axis=0)
    vectors = (
        40 * centroids + np.random.default_rng(0).integers(-2, 3, centroids.shape)
    ).astype(np.float32)
    index = BlockIndex(np.arange(len(vectors)), vectors, 8)
    queries = vectors[120:200]
    ids, scores = index.search(queries, 10, None)
    expected_ids = np.argsort(-queries @ vectors.T, kind="stable")[:, :10]
    assert ids.tolist() == expected_ids.ravel().tolist()
    assert (
        scores.tolist()
        == np.take_along_axis(queries @ vectors.T, expected_ids, axis=1)
        .ravel()
        .tolist()
    )
    assert index.n_scored_blocks <= 30


@pytest.mark.parametrize("k", [3, 400])
def test_top_k_handles_many_queries_with_duplicates_nulls_and_empty_vectors(spark, k):
    rng = np.random.default_rng(k)
    vectors = {
        vec_id: [2, 2] if vec_id % 3 else rng.integers(-3, 3, vec_id % 4).tolist()
        for vec_id in range(300)
    }
    edge_case_rows = [
        (None, [9]),
        (1, None),
        (2, [-9, None]),
        (300, [None]),
        (4, [2, 2]),
        (4, [2, 3]),
    ]
    df = create_small_dataframe(
        spark, [*edge_case_rows, *vectors.items()], VECTORS_SCHEMA
    )
    assert sorted(map(tuple, top_k(df, df, k).collect())) == brute_force_knn(vectors, k)


def test_top_k_handles_single_row_and_empty_inputs(spark):
    df = create_small_dataframe(spark, [(1, [3])], VECTORS_SCHEMA)
    assert (
        top_k(df, df, 3).count()
        == top_k(df, df.limit(0), 3).count()
        == top_k(df.limit(0), df, 3).count()
        == 0
    )
    assert list(map(tuple, top_k(df, df, 3, skip_own=False).collect())) == [
        (1, 1, 1, 9)
    ]


def test_job_floors_components_and_drops_invalid_vectors(spark, tmp_path):
    invalid_vectors = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        *zip(range(20, 100, 20), invalid_vectors),
    ]
    data_dir = save(
        create_small_dataframe(spark, rows, "vec_id long, embedding array<float>"),
        tmp_path,
        "embeddings",
    )
    assert sorted(map(tuple, jobs.nearest_vectors(spark, data_dir).collect())) == [
        (0, 1, 1, 1984),
        (0, 2, 2, 1984),
    ]


def test_job_matches_reference_sql(spark, study_dir):
    expected = query_corpus(study_dir, "embeddings", jobs_sql.NEAREST_VECTORS_SQL)
    assert_same_rows(jobs.nearest_vectors(spark, study_dir), expected)
