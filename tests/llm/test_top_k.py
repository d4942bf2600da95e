"""Tests top-k search with the threshold algorithm against brute-force pairwise scoring."""

import math
import operator

import numpy as np
import pyarrow as pa
import pytest

from buyodds.llm import jobs, jobs_sql
from buyodds.llm.cones import build_cone_index
from buyodds.llm.top_k import BlockIndex, SortedListIndex, quantise, top_k_search
from tests.llm.corpus import make_documents_df
from tests.support import assert_tables_equal, run_sql, to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(vectors.items()):
        candidates = (
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(("width", "spread"), [(1, 3), (2, 2), (3, 50), (16, 4)])
def test_sorted_list_index_returns_top_k_with_ties(width, spread):
    vectors, queries = np.split(
        np.random.default_rng(width).integers(-spread, spread + 1, (360, width)), [300]
    )
    rows, scores, _ = SortedListIndex(vectors).search(queries, 7)
    assert (rows == np.argsort(-queries @ vectors.T, kind="stable")[:, :7]).all()
    assert (scores == np.take_along_axis(queries @ vectors.T, rows, axis=1)).all()


def test_search_stops_when_upper_bound_falls_below_kth_score():
    vectors = np.arange(10_000)[:, None] * [1, 1, -1] + np.random.default_rng(
        0
    ).integers(9, size=(10_000, 3))
    _, _, depths = SortedListIndex(vectors).search(
        np.array([[1, 2, -1], [-1, 0, 3]]), 5
    )
    assert depths.max() <= 16


def test_min_score_reduces_search_depth_without_dropping_qualifying_rows():
    vectors, queries = np.split(
        np.random.default_rng(2).integers(-50, 51, (4020, 3)), [4000]
    )
    index = SortedListIndex(vectors)
    all_rows, all_scores, full_depths = index.search(queries, 40)
    min_scores = all_scores[:, 1]
    rows, scores, depths = index.search(queries, 40, min_scores)
    assert np.array_equal(
        rows[scores >= min_scores[:, None]], all_rows[all_scores >= min_scores[:, None]]
    )
    assert depths.sum() < 0.6 * full_depths.sum()


def test_scores_never_exceed_cone_upper_bound(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-9, 10, (300, 3)) * rng.choice(
        [0, 1, 1, 1, 30, 10**7], (300, 1)
    )
    indexed_df, cones = build_cone_index(
        quantise(
            make_documents_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
            scale=1,
        ),
        12,
    )
    cone_ids = [cone for _, cone in to_sorted_tuples(indexed_df.select("id", "cone"))]
    queries = rng.integers(-9, 10, (20, 3))
    candidate_cones = cones.within_reach(
        pa.array(queries.repeat(300, axis=0).tolist()), (queries @ vectors.T).ravel()
    )
    assert all(
        cone in candidates
        for cone, candidates in zip(
            cone_ids * 20, candidate_cones.to_pylist(), strict=True
        )
    )
    is_large = np.abs(vectors).max(axis=1) > 10**6
    is_small = np.abs(vectors).max(axis=1) < 10
    assert not set(np.array(cone_ids)[is_large]) & set(np.array(cone_ids)[is_small])


def test_prunes_most_blocks_for_clustered_vectors_with_exact_results(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-40, 41, (16, 64))[
        rng.integers(16, size=1600)
    ] + rng.integers(-9, 10, (1600, 64))
    vectors_df = quantise(
        make_documents_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), scale=1
    )
    index = BlockIndex.build(vectors_df, block_rows=64)
    _, remaining_probes_df = index.first_pass(vectors_df, 5)
    assert remaining_probes_df.count() < 0.1 * len(vectors) * sum(
        index.n_blocks.values()
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    top_k_ids = np.argsort(-scores, kind="stable")[:, :5]
    expected = [
        (query_id, rank + 1, vec_id, scores[query_id, vec_id])
        for (query_id, rank), vec_id in np.ndenumerate(top_k_ids)
    ]
    assert (
        to_sorted_tuples(top_k_search(vectors_df, vectors_df, 5, block_rows=64))
        == expected
    )


def test_breaks_zero_vector_ties_by_id(spark):
    vectors = {vec_id: [0, 0] for vec_id in range(12)}
    vectors_df = quantise(
        make_documents_df(spark, vectors.items(), VECTORS_SCHEMA), scale=1
    )
    assert to_sorted_tuples(
        top_k_search(vectors_df, vectors_df, 2, block_rows=4)
    ) == brute_force_top_k(vectors, 2)


def test_blocked_search_matches_brute_force_with_duplicate_vectors(spark):
    samples = np.random.default_rng(1).integers(-3, 4, (150, 4)).tolist()
    vectors = {n - 20: samples[0 if n % 3 == 0 else n] for n in range(150)}
    vectors_df = quantise(
        make_documents_df(spark, vectors.items(), VECTORS_SCHEMA), scale=1
    )
    assert to_sorted_tuples(
        top_k_search(vectors_df, vectors_df, 6, block_rows=14, block_queries=60)
    ) == brute_force_top_k(vectors, 6)


def test_handles_edge_case_vectors(spark):
    large_value = 2_000_000_001
    vectors = {
        1: [],
        2: [-1],
        3: [0, 0, 0],
        4: [large_value, 1],
        5: [large_value + 2, 2],
        6: [large_value + 2, 1],
        7: [5, 5],
    }
    invalid_vectors = [None, [1, None], [math.nan, 1], [math.inf], [-math.inf]]
    rows = [
        (vec_id, [x / 2 + 0.25 for x in vector]) for vec_id, vector in vectors.items()
    ]
    rows += [rows[-1], (7, [1, 9]), (None, [1, 1]), *enumerate(invalid_vectors, 10)]
    vectors_df = quantise(make_documents_df(spark, rows, VECTORS_SCHEMA), scale=2)
    assert to_sorted_tuples(
        top_k_search(vectors_df, vectors_df, 20)
    ) == brute_force_top_k(vectors, 20)


def test_clamps_components_and_scores_to_int64_range(spark):
    vectors_df = quantise(
        make_documents_df(
            spark,
            [(1, [1e300, 0]), (2, [-1e300, 0]), (3, [1, 0]), (4, [0, 7])],
            VECTORS_SCHEMA,
        ),
        scale=1,
    )
    actual = to_sorted_tuples(top_k_search(vectors_df.filter("id = 1"), vectors_df, 3))
    assert actual == [(1, 1, 3, 2**63 - 1), (1, 2, 4, 0), (1, 3, 2, -(2**63))]


def test_returns_no_rows_for_empty_input_or_single_vector(spark):
    single_df = quantise(
        make_documents_df(spark, [(1, [1.0])], VECTORS_SCHEMA), scale=1
    )
    empty_df = quantise(make_documents_df(spark, [], VECTORS_SCHEMA), scale=1)
    assert all(
        top_k_search(*inputs, 3).isEmpty()
        for inputs in [
            (single_df, single_df),
            (single_df, empty_df),
            (empty_df, single_df),
        ]
    )


def test_job_matches_reference_sql(spark, small_data):
    assert_tables_equal(
        jobs.nearest_embeddings(spark, small_data),
        run_sql(small_data, jobs_sql.NEAREST_EMBEDDINGS),
    )
