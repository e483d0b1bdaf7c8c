"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from terrasift.llm import jobs
from terrasift.llm.hnsw import NO_NODE, HnswGraph, sample_levels
from terrasift.llm.neighbours import GraphSettings, NeighbourIndex
from tests.helpers import frame, session_settings, collect_tuples
from tests.llm.corpora import stored, with_clashing_columns
from tests.llm.definitions import find_nearest_neighbour_ids

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(results, vectors, k):
    expected = find_nearest_neighbour_ids(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], k
    )
    assert [(row.query_id, row["rank"]) for row in results] == [
        (query_id, n + 1) for query_id in expected for n in range(k)
    ]
    for row in results:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
    return np.mean([row.vec_id in expected[row.query_id] for row in results])


def test_hnsw_builds_layers_and_meets_recall_on_clustered_vectors_with_varying_norms():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(20, 24))[rng.integers(0, 20, 3000)] + rng.normal(
        0, 0.3, (3000, 24)
    )
    vectors *= rng.lognormal(0, 0.3, (3000, 1))
    graph = HnswGraph(vectors, sample_levels(3000, 16), 16)
    graph.build(64)
    assert (
        graph.levels[0] >= 2
        and graph.slots.ndim == 1
        and (graph.slots != NO_NODE).mean() > 0.5
    )
    exact_neighbours = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(*pair).mean()
                for pair in zip(exact_neighbours, graph.search(vectors[:200], 128))
            ]
        )
        >= 0.9
    )


def test_merges_results_across_shards_and_passes_with_duplicate_vectors(spark):
    matrix = np.random.default_rng(1).normal(size=(2400, 32))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = frame(spark, VECTOR_SCHEMA, vectors.items())
    index = NeighbourIndex.build(vectors_df, GraphSettings(shard_rows=200))
    assert sorted(collect_tuples(index.nodes.selectExpr("explode(vec_ids)"))) == [
        (vec_id,) for vec_id in vectors
    ]
    actual = sorted(index.search(vectors_df.where("vec_id % 20 = 0"), 20).collect())
    assert recall(actual, vectors, 20) >= 0.95
    assert [row.vec_id for row in actual[:20]] == list(range(3, 63, 3))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        two_pass_df = index.search(
            vectors_df.where("vec_id % 20 = 0"), 20, visits_per_pass=6 * 120
        )
    assert sorted(two_pass_df.collect()) == actual


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (5, [2, 1]),
        (3, [2, -1]),
        (3, [-9, 0]),
        (4, [-1e200, 0]),
        (6, [1, 1, 1]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, []), (9, [0, 0])]
    invalid_rows += [(10, [9, None]), (11, [9, math.nan]), (12, [math.inf, 0])]
    vectors_df = with_clashing_columns(
        frame(spark, VECTOR_SCHEMA, valid_rows + invalid_rows)
    )
    actual = NeighbourIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id > 5"), 20
    )
    assert sorted(collect_tuples(actual)) == [
        (0, 1, 3, 2),
        (0, 2, 5, 2),
        (0, 3, 4, -1e200),
    ]


def test_handles_empty_tables(spark):
    empty_df = frame(spark, VECTOR_SCHEMA, [])
    single_row_df = frame(spark, VECTOR_SCHEMA, [(0, [1.0])])
    assert NeighbourIndex.build(empty_df).search(single_row_df, 3).collect() == []
    assert (
        NeighbourIndex.build(single_row_df)
        .search(single_row_df.union(empty_df), 3)
        .collect()
        == []
    )


def test_job_meets_recall_target(spark, sample_dir):
    actual = sorted(jobs.search_embeddings(spark, sample_dir).collect())
    assert (
        recall(actual, stored(sample_dir, "embeddings", "vec_id", "embedding"), 20)
        >= 0.95
    )
