import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evenkeel.llm import jobs, jobs_sql
from evenkeel.llm.components import connected_components
from evenkeel.llm.forests import build_spanning_forest
from evenkeel.llm.minhash import MinHash
from evenkeel.llm.near_duplicates import group_near_duplicates
from evenkeel.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_corpus,
    documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def find_component_roots(ids, edges) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def brute_force_near_duplicates(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    pairs = combinations([doc_id for doc_id in texts if shingles[doc_id]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_pct * len(shingles[a] | shingles[b])
    ]
    roots = find_component_roots(texts, edges)
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in sorted(texts)
    ]


def test_groups_match_brute_force_on_edge_cases_chains_and_threshold_pairs(spark):
    words = generate_text(1, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 6)]
    # The first text has 20 shingles. The second shares 17 (exactly at the threshold) and the third 16 (just below).
    borderline = [
        " ".join(words[350:374]),
        " ".join(words[350:371]),
        " ".join(words[354:374]),
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS * 2, *chain, *borderline, f"{EDGE_CASE_TEXTS[-1]} more"],
            -5,
        )
    )
    docs_df = documents(
        spark, [*texts.items(), (3, texts[3]), (None, "one")]
    ).withColumn("kept", F.lit("x"))
    assert sorted(
        map(tuple, group_near_duplicates(docs_df, MinHash(0.85)).collect())
    ) == brute_force_near_duplicates(texts, 85)


def test_splitting_large_bucket_into_blocks_preserves_groups(spark):
    rng = random.Random(0)
    texts = [generate_text(2, 80).split()]
    for _ in range(150):
        edited = list(rng.choice(texts))
        for _ in range(rng.choice([1, 1, 1, 2])):
            edited[rng.randrange(80)] = f"edit{rng.random()}"
        texts.append(edited)
    texts = dict(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))
    grouped_df = group_near_duplicates(
        documents(spark, texts.items()), block_rows=16, block_bytes=5_000
    )
    expected = brute_force_near_duplicates(texts, 80)
    assert (
        sorted(map(tuple, grouped_df.collect())) == expected
        and 5 < sum(row[-1] for row in expected) < 75
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, study_dir):
    expected = query_corpus(study_dir, "documents", jobs_sql.NEAR_DUPLICATE_GROUPS_SQL)
    assert_same_rows(jobs.near_duplicate_groups(spark, study_dir), expected)


@pytest.mark.parametrize("n_bits", [1, 2, 4])
@pytest.mark.parametrize("n_shared", [0, 10, 18])
def test_jaccard_estimates_correct_for_hash_collisions(n_bits, n_shared):
    minhash = MinHash(shingle_words=1, n_bits=n_bits)

    def compute_signatures(first_word: int) -> np.ndarray:
        texts = [
            " ".join(f"{pair}-{word}" for word in range(first_word, first_word + 20))
            for pair in range(300)
        ]
        return minhash.unpack(minhash.sketch(pa.array(texts))[2])

    estimates = minhash.estimate(
        compute_signatures(0), compute_signatures(20 - n_shared)
    )
    assert (
        estimates.mean() == pytest.approx(n_shared / (40 - n_shared), abs=0.015)
        and estimates.std() < 0.075
    )


def test_fully_connected_bucket_needs_one_comparison_per_member():
    comparison_counts = []

    def always_match(left: np.ndarray, _right: np.ndarray) -> np.ndarray:
        comparison_counts.append(len(left))
        return np.ones(len(left), bool)

    assert build_spanning_forest(
        np.repeat([0, 1], 500), np.zeros(1_000, bool), always_match
    ).shape == (2, 998)
    assert sum(comparison_counts) == 998


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(120), 120)),
        *((999, leaf) for leaf in range(200, 300)),
        (400, 401),
        (5, 5),
    ]
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), links_per_task=60
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        find_component_roots(set(sum(edges, ())), edges).items()
    )
