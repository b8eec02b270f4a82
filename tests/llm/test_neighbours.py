"""Tests for nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from admart.llm import jobs
from admart.llm.buckets import MEMBER_BYTES
from admart.llm.neighbours import LearnedIndex, find_nearest_neighbours
from admart.llm.routing import partition_graph, l2_normalise, build_knn_graph
from admart.llm.tables import read_table
from admart.runtime import create_local_dataframe
from tests.data import values
from tests.llm.corpus import with_conflicting_columns

COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((32, 16))
    return centres[np.arange(count) % 31] + 0.35 * rng.standard_normal((count, 16))


def brute_force(matrix: np.ndarray, k: int = 20) -> list[tuple]:
    results = []
    for query_id in range(0, len(matrix), 20):
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    graph = build_knn_graph(l2_normalise(make_clustered_vectors(2001)))
    partition_ids = partition_graph(graph, 3, np.random.default_rng(0))
    assert sorted(np.bincount(partition_ids)) == [250] * 7 + [251]
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.1


def test_index_built_from_small_sample_reaches_high_recall_with_few_probes(spark):
    matrix = make_clustered_vectors(6000)
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = LearnedIndex.build(vectors_df, sample_rows=1500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert len(index.sizes) == 16 and index.sizes.sum() == 6000
    actual_recall = recall(
        values(index.search(queries_df, 20, probes=4)), brute_force(matrix)
    )
    assert actual_recall > 0.9
    assert index.recall_by_probes(queries_df, 20, sample_queries=300)[
        3
    ] == pytest.approx(actual_recall)


def test_job_meets_recall_target_with_exact_scores(spark, large_dir):
    rows = read_table(spark, large_dir, "embeddings").orderBy("vec_id").collect()
    matrix = np.array([row.embedding for row in rows])
    actual = values(jobs.nearest_neighbours(spark, large_dir), *COLUMNS)
    expected = brute_force(matrix)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    exact_scores = [
        matrix[query_id] @ matrix[vec_id] for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, rel=1e-13)


def test_tiled_search_handles_skew_and_breaks_ties_by_id(spark):
    matrix = make_clustered_vectors(900)
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    index = LearnedIndex.build(vectors_df)
    neighbours_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"), 20, 8, tile_bytes=25 * MEMBER_BYTES
    )
    assert values(neighbours_df) == brute_force(matrix)


def test_search_adds_probes_until_it_has_enough_candidates(spark):
    vectors_df = make_vectors_df(spark, enumerate(make_clustered_vectors(600).tolist()))
    neighbours_df = LearnedIndex.build(vectors_df).search(
        vectors_df.filter("vec_id < 3"), 400, probes=1
    )
    assert values(neighbours_df.groupBy("query_id").count()) == [
        (0, 400),
        (1, 400),
        (2, 400),
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *[(0, [1.0, 2.0])] * 2,
        *[(1, [-1.0])] * 2,
        (2, [3.0, 0.5, 9.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, [*rows, *zip(range(20, 200, 20), invalid_vectors)])
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    )
    assert values(neighbours_df, *COLUMNS) == [
        (0, 1, 2, 4.0),
        (0, 2, 1, -1.0),
        (0, 3, 1, -1.0),
    ]


def test_returns_empty_without_candidates_or_queries(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(0, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert find_nearest_neighbours(vectors_df, queries_df).isEmpty()
