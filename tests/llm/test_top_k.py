import math

import numpy as np
import pytest

from sessionmill.llm import queries
from sessionmill.llm.top_k import TopKAccumulator, KdTree, quantize, search_top_k
from tests.llm.support import with_clashing_columns
from tests.support import assert_matches_sql


def create_vectors_df(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[i])), i)
            for i in vectors
        ]
        top_hits = sorted(hit for hit in scores if hit[1] != query_id)[:k]
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_hits, 1)
        ]
    return results


@pytest.mark.parametrize("shard_rows", [7, 100, 10_000])
def test_search_matches_brute_force_with_ties_and_skew(spark, shard_rows):
    points = np.random.RandomState(0).randint(-3, 4, (300, 4))
    points[::3] = [3, 3, -3, 3]
    vectors = dict(enumerate(points.tolist(), -50))
    vectors_df = with_clashing_columns(
        create_vectors_df(spark, vectors.items()), "shard", "id", "score"
    )
    result_df = search_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        12,
        shard_rows=shard_rows,
        leaf_rows=4,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, range(-40, 250, 20), 12
    )


def test_fractional_vectors_are_searched_as_doubles(spark):
    vectors = dict(enumerate(np.random.RandomState(1).normal(size=(200, 3)).tolist()))
    vectors_df = create_vectors_df(spark, vectors.items(), "double")
    result_df = search_top_k(
        vectors_df, vectors_df.filter("vec_id < 9"), 5, shard_rows=60, leaf_rows=2
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        hit[:3] for hit in brute_force_top_k(vectors, range(9), 5)
    ]


def make_best_hits(kth_scores, k=5):
    return TopKAccumulator(
        k, np.array(kth_scores, float), np.zeros(len(kth_scores), np.int64)
    )


def test_bounding_boxes_and_kth_score_prune_leaves():
    points = np.random.RandomState(2).randint(-999, 999, (4096, 3)).astype(float)
    tree = KdTree(points, np.arange(4096), leaf_rows=16)
    hits = make_best_hits([-math.inf])
    n_scored = tree.search(points[:1], hits)
    assert n_scored < len(points) / 10
    assert hits.rank()[1].tolist() == np.argsort(-points @ points[0])[:5].tolist()
    assert tree.search(points[:1], make_best_hits([1e9])) == 0
    # A fully pruned query is not scored against leaves visited by other queries in its batch.
    assert (
        tree.search(points[[0, 0]], make_best_hits([-math.inf, 1e9])) < 1.5 * n_scored
    )


def test_multiple_query_batches_match_brute_force(spark):
    vectors = dict(
        enumerate(np.random.RandomState(3).randint(-4, 5, (700, 3)).tolist())
    )
    vectors_df = create_vectors_df(spark, vectors.items())
    result_df = search_top_k(vectors_df, vectors_df, 3, leaf_rows=16)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, range(700), 3
    )


def test_bounds_propagate_across_shards_with_mixed_magnitudes(spark):
    vectors = dict(enumerate(np.random.RandomState(4).randint(-3, 4, (40, 2)).tolist()))
    vectors |= {40: [2**24, 1], 41: [2**24, 0], 42: [-(2**30), 1], 43: [-(2**30), 2]}
    vectors_df = create_vectors_df(spark, vectors.items())
    result_df = search_top_k(vectors_df, vectors_df, 2, shard_rows=3, leaf_rows=1)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, range(44), 2
    )


def test_handles_duplicate_ragged_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.01]),
        (1, [0.5, 0.5]),
        (1, [0.5, 0.5]),
        (2, [1.0]),
        (3, []),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [1.0, -math.inf]),
    ]
    vectors_df = quantize(
        create_vectors_df(
            spark, [*valid_rows, *invalid_rows, (None, [9.0, 9.0])], "float"
        ),
        64,
    )
    result_df = search_top_k(vectors_df, vectors_df.filter("vec_id IN (0, 6)"))
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 4096),
        (0, 2, 1, 2016),
        (0, 3, 3, 0),
    ]


def test_large_scores_stay_exact_and_saturate_on_overflow(spark):
    rows = [(0, [2**31, 1]), (1, [2**30, 0]), (2, [2**30, 1]), (3, [2**62, 0])]
    vectors_df = create_vectors_df(spark, rows)
    hits = sorted(
        search_top_k(vectors_df, vectors_df.filter("vec_id = 0"), leaf_rows=1).collect()
    )
    assert [row[2:] for row in hits] == [(3, 2**63 - 1), (2, 2**61 + 1), (1, 2**61)]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_vectors_df(spark, [(0, [1])])
    empty_df = create_vectors_df(spark, [])
    for vectors_df, queries_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert search_top_k(vectors_df, queries_df).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.nearest_embeddings(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, queries.NEAREST_EMBEDDINGS)
