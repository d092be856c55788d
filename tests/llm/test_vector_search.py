import math
import random

import numpy as np
import pytest

from reelyard.llm import vector_search
from reelyard.llm.queries import nearest_embeddings
from reelyard.llm.sql import TOP_INNER_PRODUCTS
from reelyard.llm.vector_search import (
    approximate_vectors,
    build_index,
    find_candidate_blocks,
    quantise,
    refine_candidates,
    score_bounds,
    search,
)
from reelyard.operators.frames import literal_table
from tests.llm.corpus import run_duckdb_query, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = {
            n: sum(x * y for x, y in zip(vectors[query_id], vectors[n]))
            for n in vectors
            if n != query_id
        }
        scores = {
            n: max(min(score, 2**63 - 1), 1 - 2**63) for n, score in scores.items()
        }
        top_k_ids = sorted(scores, key=lambda n: (-scores[n], n))[:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, start=1)
        ]
    return sorted(results)


def test_sample_data_matches_reference_sql(spark, sample_inputs):
    expected = run_duckdb_query(TOP_INNER_PRODUCTS, sample_inputs, "embeddings")
    assert sorted(nearest_embeddings(spark, sample_inputs).collect()) == expected


def test_multi_block_search_handles_ties_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_BLOCK", 500)
    rng = random.Random(1)
    vectors = {
        n: [rng.randint(-3, 3) if n % 3 else 3 for _ in range(4)]
        for n in range(-300, 300)
    }
    vectors_df = literal_table(spark, vectors.items(), VECTOR_SCHEMA)
    result_df = search(
        build_index(vectors_df), vectors_df.filter("vec_id % 2 = 0"), k=7
    )
    assert sorted(result_df.collect()) == brute_force_knn(
        vectors, range(-300, 300, 2), 7
    )


def test_score_bounds_hold_and_prune_most_candidates():
    vectors = np.random.default_rng(1).normal(0, 1_000, (4_000, 32)).astype(np.int64)
    for query, (lower, upper) in zip(
        vectors[:20], score_bounds(*approximate_vectors(vectors), vectors[:20])
    ):
        exact_scores = vectors @ query
        candidate_indices, scores = refine_candidates(
            query, vectors, upper, np.sort(lower)[-5], 5
        )
        assert np.all((lower <= exact_scores) & (exact_scores <= upper))
        assert scores[:5].tolist() == sorted(exact_scores, reverse=True)[:5]
        assert len(candidate_indices) < 0.03 * len(vectors)


def test_stored_index_prunes_most_blocks_without_exact_vectors(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_BLOCK", 1_000)
    vectors = dict(
        enumerate(
            np.random.default_rng(1).integers(-40_000, 40_000, (8_000, 9)).tolist()
        )
    )
    vectors_df = literal_table(spark, vectors.items(), VECTOR_SCHEMA)
    build_index(vectors_df).write.parquet(f"{tmp_path}/index")
    index_df = spark.read.parquet(f"{tmp_path}/index")
    queries_df = vectors_df.filter("vec_id < 20")

    assert index_df.count() > 80
    assert (
        find_candidate_blocks(index_df.drop("vectors"), queries_df, k=3).count()
        < 20 * 10
    )
    assert sorted(search(index_df, queries_df, k=3).collect()) == brute_force_knn(
        vectors, range(20), 3
    )


def test_handles_skew_from_high_norm_vector_matching_every_query(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(vector_search, "COMPONENTS_PER_BLOCK", 60)
    vectors = {n: [1 + n % 7, 1 + n % 11] for n in range(150)} | {150: [500, 500]}
    vectors_df = literal_table(spark, vectors.items(), VECTOR_SCHEMA)
    assert sorted(
        search(build_index(vectors_df), vectors_df, k=2).collect()
    ) == brute_force_knn(vectors, vectors, 2)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, []),
        (3, [1.0]),
        (4, [0.25, 1.0, 9.0]),
        (5, [2.0**52, 0.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (1, [0.0]),
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        literal_table(
            spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
        )
    )
    vectors_df = embeddings_df.withColumn("vector", quantise("embedding"))
    vectors = {n: [math.floor(256 * x) for x in vector] for n, vector in valid_rows}
    assert sorted(
        search(build_index(vectors_df), vectors_df, k=5).collect()
    ) == brute_force_knn(vectors, vectors, 5)


@pytest.mark.parametrize(
    "indexed, asked", [([], [(1, [1])]), ([(1, [1])], []), ([(1, [])], [(1, [])])]
)
def test_empty_input_or_self_match_returns_no_results(spark, indexed, asked):
    index_df = build_index(literal_table(spark, indexed, VECTOR_SCHEMA))
    assert (
        search(index_df, literal_table(spark, asked, VECTOR_SCHEMA), k=5).collect()
        == []
    )
