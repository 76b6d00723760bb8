from itertools import combinations
from math import inf, nan

import numpy as np
import pytest

from tests.llm.support import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, rows_of
from tiffin.llm import queries
from tiffin.llm.cover_tree import CoverTree, DualTreeSearch, euclidean_distances
from tiffin.llm.top_k import top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<double>"


def brute_force_top_k(points: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (points @ points[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def make_clustered_points(
    seed: int, num_points: int, num_dims: int, spread: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 30, (12, num_dims))
    return np.floor(
        centres[rng.integers(12, size=num_points)]
        + rng.normal(0, spread, (num_points, num_dims))
    )


def run_search(points: np.ndarray, k: int, leaf_rows: int) -> DualTreeSearch:
    ids = np.arange(len(points))
    trees = CoverTree(ids[::5], points[::5], leaf_rows), CoverTree(
        ids, points, leaf_rows
    )
    search = DualTreeSearch(*trees, k, np.full(len(ids[::5]), -inf))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(points, ids[::5], k)
    ]
    assert sorted(zip(*search.run())) == sorted(expected)
    return search


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_points(1, 500, 3, 4)
    tree = CoverTree(np.arange(500), points, leaf_rows=1)
    for node in np.flatnonzero(~tree.is_leaf):
        children, scale = tree.children[node], tree.radii[node] / 1.3
        assert (tree.centres[children[0]] == tree.centres[node]).all()
        assert sorted(np.concatenate([tree.rows[c] for c in children])) == sorted(
            tree.rows[node]
        )
        assert (
            euclidean_distances(points[tree.rows[node]], tree.centres[node]).max()
            == tree.radii[node]
        )
        assert (tree.radii[children] <= scale).all()
        for centre_a, centre_b in combinations(tree.centres[children], 2):
            assert np.linalg.norm(centre_a - centre_b) > scale


@pytest.mark.parametrize("width, spread", [(1, 3), (2, 0), (3, 0.5), (8, 5), (64, 100)])
@pytest.mark.parametrize("k, leaf_rows", [(1, 1), (7, 8), (2000, 64)])
def test_search_is_exact_with_ties_and_duplicates(width, spread, k, leaf_rows):
    points = make_clustered_points(width, 1500, width, spread)
    points[:10] = 0
    run_search(points, k, leaf_rows)


def test_search_prunes_most_pairs_on_clustered_data():
    points = make_clustered_points(2, 6000, 8, 2)
    assert run_search(points, 5, 32).scored_pairs < 0.2 * 1200 * 6000


def test_skewed_data_matches_brute_force_across_cells_and_blocks(spark):
    points = make_clustered_points(3, 600, 6, 6)
    points[::3] = points[0]
    points[1:200:3] = points[1] + np.random.default_rng(1).integers(2, size=(67, 6))
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(enumerate(points.tolist()), VECTORS_SCHEMA)
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 2 = 0"), vectors_df, 5, 40, leaf_rows=4
    )
    assert sorted(result_df.collect()) == brute_force_top_k(points, range(0, 600, 2), 5)


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [(None, [9.0]), (6, None), (7, [9.0, None]), (8, [nan]), (9, [-inf])]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [-3.0]),
        (3, []),
        (4, [0.0, -1.0]),
    ]
    candidates_df = spark.createDataFrame(invalid_rows + valid_rows, VECTORS_SCHEMA)
    queries_df = spark.createDataFrame(
        [*invalid_rows, *valid_rows[:2], (5, [0.0, -1.0, 8.0])], VECTORS_SCHEMA
    )
    assert sorted(top_inner_products(queries_df, candidates_df, 9).collect()) == [
        *[(1, 1, 2, 3), (1, 2, 3, 0), (1, 3, 4, -2)],
        *[(5, 1, 4, 1), (5, 2, 2, 0), (5, 3, 3, 0), (5, 4, 1, -2)],
    ]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (0, [2**30, 1]),
        (1, [2**30, 1]),
        (2, [2**30, 3]),
        (3, [2**30, 2]),
        (4, [2**40, 0]),
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    result_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 3)
    expected = [(0, 1, 4, 2**63 - 1), (0, 2, 2, 2**60 + 3), (0, 3, 3, 2**60 + 2)]
    assert sorted(result_df.collect()) == expected


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [1.0]), (2, [1.0])], VECTORS_SCHEMA)
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).isEmpty()
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).isEmpty()


def test_nearest_embeddings_match_reference_sql(spark, corpus):
    actual = rows_of(queries.nearest_embeddings(spark, corpus))
    assert_same_rows(actual, run_corpus_sql(corpus, queries.NEAREST_EMBEDDINGS_SQL))


def test_non_finite_embeddings_are_excluded_when_quantised(spark, tmp_path):
    rows = [
        (0, [0.5, -0.01]),
        (1, [1.0, 1.0]),
        (2, [nan, 1.0]),
        (3, [inf, 1.0]),
        (20, [None, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.nearest_embeddings(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 31 * 64)
    ]
