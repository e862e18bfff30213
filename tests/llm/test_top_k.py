"""Tests for pruned top-k vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from churnlake.llm import top_k
from churnlake.llm.top_k import (
    EUCLIDEAN,
    INNER_PRODUCT,
    Vectors,
    compute_segment_statistics,
    prune_candidate_pairs,
    top_k_search,
)
from tests.helpers import assert_same_rows, table, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns


def make_embeddings_df(spark, element_type, rows):
    return with_conflicting_columns(
        table(spark, f"vec_id long, embedding array<{element_type}>", rows)
    )


def test_distance_lower_bounds_tighten_with_finer_segments():
    left, right = np.random.default_rng(0).normal(size=(2, 500, 45))
    diffs = [
        compute_segment_statistics(left, length)
        - compute_segment_statistics(right, length)
        for length in (32, 8, 2)
    ]
    assert np.all(
        np.diff(
            [np.square(diff).sum(axis=1) for diff in (*diffs, left - right)], axis=0
        )
        >= -1e-9
    )


def test_bounds_prune_cross_cluster_pairs():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(50, 64)), 10, axis=0) + rng.normal(
        scale=0.1, size=(500, 64)
    )
    block = Vectors.from_arrow(
        pa.table({"id": np.arange(500), "vector": vectors.tolist()})
    )
    rows, columns = prune_candidate_pairs(
        block, block, np.arange(500), np.full(500, -4.0), EUCLIDEAN
    )
    assert len(rows) == 5000 and np.all(rows // 10 == columns // 10)


@pytest.mark.parametrize("metric", [INNER_PRODUCT, EUCLIDEAN])
@pytest.mark.parametrize("kind", ["long", "double"])
def test_results_match_brute_force_across_blocks_with_many_ties(spark, metric, kind):
    vectors = np.random.default_rng(2).integers(-3, 4, (2600, 11))
    vectors[::3] = vectors[0]
    vectors = vectors if kind == "long" else vectors / 4
    corpus_df = make_embeddings_df(spark, kind, enumerate(vectors.tolist()))
    neighbors_df = top_k_search(
        corpus_df.filter("vec_id % 50 = 0"), corpus_df, 7, metric, block_rows=(20, 1300)
    )
    expected = []
    for query_id in range(0, len(vectors), 50):
        scores = (
            vectors @ vectors[query_id]
            if metric == INNER_PRODUCT
            else np.square(vectors - vectors[query_id]).sum(axis=1)
        )
        order = np.argsort(
            -scores if metric == INNER_PRODUCT else scores, kind="stable"
        )
        expected += [
            (query_id, rank, n, scores[n])
            for rank, n in enumerate(order[order != query_id][:7], 1)
        ]
    assert_same_rows(collect_sorted_tuples(neighbors_df), expected)


def test_returns_results_for_all_queries_when_block_exceeds_batch_size(spark):
    vectors = np.random.default_rng(3).integers(-50, 50, (1500, 6))
    corpus_df = make_embeddings_df(spark, "long", enumerate(vectors.tolist()))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    assert collect_sorted_tuples(
        top_k_search(corpus_df, corpus_df, 1), "query_id", "vec_id"
    ) == list(enumerate(scores.argmax(axis=1)))


def test_block_size_grows_with_row_count_up_to_memory_limit():
    sizes = [
        top_k.choose_block_size(count // 20, count, 64, 100)
        for count in (10**3, 10**6, 10**9, 10**11)
    ]
    assert (
        sizes[0]
        < sizes[1]
        < sizes[2]
        == sizes[3]
        == 64 * top_k.choose_block_size(10**9, 10**9, 4096, 100)
    )


def test_ignores_invalid_vectors_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    corpus_df = make_embeddings_df(
        spark,
        "float",
        [
            *[(1, [1.0, 2.0]), (2, [3.0, -4.0])] * 2,
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 3),
        ],
    )
    assert collect_sorted_tuples(top_k_search(corpus_df, corpus_df, 20)) == [
        (1, 1, 2, -5.0),
        (2, 1, 1, -5.0),
    ]
    assert (
        collect_sorted_tuples(top_k_search(corpus_df, corpus_df.limit(0), 20))
        == collect_sorted_tuples(top_k_search(corpus_df.limit(0), corpus_df, 20))
        == []
    )
