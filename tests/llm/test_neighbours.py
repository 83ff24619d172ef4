"""Test that nearest-neighbour search meets its recall target against brute force and is exact at confidence 1.0."""

import math

import numpy as np
import pytest

from effortbook.llm import neighbours
from effortbook.llm.kd_tree import KdTree
from effortbook.llm.neighbours import build_index, measure_recall, nearest_neighbours
from effortbook.llm.queries import embedding_neighbours
from tests.support import assert_same_rows, read_rows, collect_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in ("score", "cell", "norm", "query", "rank")),
    )


def find_neighbours_brute_force(rows, k=20):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    results = []
    for query_id, query_vector in zip(
        ids[ids % 20 == 0].tolist(), vectors[ids % 20 == 0]
    ):
        scores = (vectors * query_vector).sum(axis=1)
        top_indices = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id][:k]
        results += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_indices, 1)
        ]
    return results


def recall(actual, exact):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in exact}
    ) / len(exact)


def test_kd_tree_radius_search_covers_all_points_in_range():
    points = np.random.default_rng(0).normal(size=(2_000, 3))
    tree = KdTree.fit(points, 64)
    rows, leaves, _ = tree.within(points[:50], np.full(50, 0.2))
    query_indices, neighbour_indices = np.nonzero(
        ((points[:50, None] - points) ** 2).sum(axis=2) <= 0.2
    )
    assert set(zip(query_indices, tree.locate(points)[neighbour_indices])) <= set(
        zip(rows, leaves)
    )
    assert len(rows) < 50 * 64 / 4 and np.bincount(tree.locate(points)).max() <= 32


def test_recall_on_sample_embeddings(spark, sample_data):
    embeddings = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_data, "embeddings")
    }
    actual = collect_rows(embedding_neighbours(spark, sample_data))
    exact = find_neighbours_brute_force(list(embeddings.items()))
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in exact)
    assert recall(actual, exact) >= 0.95
    assert all(
        score
        == pytest.approx(
            np.dot(embeddings[query_id], embeddings[neighbour_id]), abs=1e-12
        )
        for query_id, _, neighbour_id, score in actual
    )


def test_clustered_queries_skip_most_shards(spark, monkeypatch):
    rng = np.random.default_rng(1)
    probe_counts = []
    original_visit = neighbours._visit
    vectors = np.repeat(rng.normal(size=(50, 24)), 80, axis=0) + rng.normal(
        0, 0.03, (4_000, 24)
    )
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )

    def spy_visit(index, probes_df, k):
        probe_counts.append(probes_df.count())
        return original_visit(index, probes_df, k)

    monkeypatch.setattr(neighbours, "_visit", spy_visit)
    df = make_vectors_df(spark, rows)
    neighbours_df = nearest_neighbours(
        build_index(df, shard_rows=300, sample_rows=2_000), df.where("vec_id % 20 = 0")
    )
    assert (
        recall(collect_rows(neighbours_df), find_neighbours_brute_force(rows)) >= 0.95
    )
    assert sum(probe_counts) < 200 * 16 / 3


def test_handles_unequal_norms_skew_and_invalid_rows(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 6)) * rng.uniform(0.2, 3, (900, 1))
    vectors[::3] = 2
    rows = list(enumerate(vectors.tolist(), -100))
    invalid_vectors = [None, [], [0.0] * 6, [1.0, None], [math.nan] * 6, [math.inf] * 6]
    df = make_vectors_df(
        spark,
        rows
        + [(1_000 + 20 * n, vector) for n, vector in enumerate(invalid_vectors)]
        + [(None, [9.0] * 6)],
    )
    queries_df = df.where("vec_id % 20 = 0")
    exact = find_neighbours_brute_force(rows)
    index = build_index(df, confidence=1.0, shard_rows=150)
    assert (
        index.points.groupBy("cell", "part").count().agg({"count": "max"}).first()[0]
        < 200
    )
    assert_same_rows(collect_rows(nearest_neighbours(index, queries_df)), exact)
    assert (
        recall(
            collect_rows(
                nearest_neighbours(build_index(df, shard_rows=150), queries_df)
            ),
            exact,
        )
        >= 0.95
    )


def test_small_input_with_short_vectors_and_duplicate_rows(spark):
    df = make_vectors_df(
        spark,
        [
            (0, [1.0, 2.0]),
            (0, [1.0, 2.0]),
            (1, [-3.0]),
            (2, [1.0, 1.0]),
            (2, [1.0, 1.0]),
        ],
    )
    neighbours_df = nearest_neighbours(build_index(df), df.where("vec_id = 0"))
    assert_same_rows(
        collect_rows(neighbours_df),
        [(0, 1, 2, 3.0), (0, 2, 2, 3.0), (0, 3, 1, -3.0)] * 2,
    )


def test_handles_empty_shards_and_query_groups(spark):
    rows = [(20 * n, [1.0, 2.0]) for n in range(12)]
    df = make_vectors_df(spark, rows)
    assert_same_rows(
        collect_rows(nearest_neighbours(build_index(df, shard_rows=1), df, 3)),
        find_neighbours_brute_force(rows, 3),
    )


def test_measured_recall_matches_recall_against_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(400, 12))
    rows = list(enumerate(vectors.tolist()))
    df = make_vectors_df(spark, rows)
    low_confidence_index = build_index(df, confidence=0.3)
    queries_df = df.where("vec_id % 20 = 0")
    expected = recall(
        collect_rows(nearest_neighbours(low_confidence_index, queries_df)),
        find_neighbours_brute_force(rows),
    )
    assert expected < 0.9 and measure_recall(
        low_confidence_index, queries_df
    ) == pytest.approx(expected)


def test_empty_index(spark):
    assert nearest_neighbours(
        build_index(make_vectors_df(spark, [])), make_vectors_df(spark, [(0, [1.0])])
    ).isEmpty()
