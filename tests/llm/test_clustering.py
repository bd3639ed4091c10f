"""Test k-means with ns-bounds against a brute-force reference that compares every vector with every centroid."""

import hashlib
import math
import random

import numpy as np
import pytest

from packlens.llm import queries
from packlens.llm.clustering import Bounds, Centroids, collect_centroids, k_means
from tests.llm.corpora import run_embeddings_sql, with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, create_df
from tests.test_lost_tasks import fail_first_attempt

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_kmeans(rows, k, rounds):
    """Run brute-force k-means and return each row's ``(id, cluster, squared distance)`` and the centroids."""

    def find_nearest(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), cluster_id)
            for cluster_id, centroid in enumerate(centroids)
        )

    shuffled = sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).digest(),
            row[1],
        ),
    )
    centroids = [vector for _, vector in shuffled[:k]]
    for _ in range(rounds):
        assignments = [find_nearest(vector)[1] for _, vector in rows]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), cluster in zip(rows, assignments)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return [
        (i, find_nearest(vector)[1], min(find_nearest(vector)[0], 2**63 - 1))
        for i, vector in rows
    ], centroids


@pytest.mark.parametrize(
    ("spread", "bounds", "rounds"),
    [(2, 16, 3), (100, 3, 5), (10**5, 1, 3), (2**62, 2, 2)],
)
def test_clusters_match_brute_force(spark, spread, bounds, rounds):
    rng = random.Random(33)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(3)]) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 300)] + [rows[7], (None, [0, 0, 0])]
    invalid_rows = [
        (900, None),
        (901, [1, None, 3]),
        (902, [1, 2]),
        (903, [1, 2, 3, 4]),
        (904, []),
    ]
    df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, rows + invalid_rows)
    ).repartition(3)
    members_df, clusters_df = k_means(df, 7, 3, rounds, bounds_per_vector=bounds)
    expected, centroids = reference_kmeans(rows, 7, rounds)
    assert_same_rows(members_df, expected)
    distances_by_cluster = [
        [row[2] for row in expected if row[1] == cluster_id] for cluster_id in range(7)
    ]
    expected_clusters = [
        (n, centroids[n], len(distances), min(sum(distances), 2**63 - 1))
        for n, distances in enumerate(distances_by_cluster)
    ]
    assert_same_rows(clusters_df, expected_clusters)


@pytest.mark.parametrize("groups", [1, 4, 30])
def test_bounds_keep_assignments_exact_and_prune_most_distances_as_centroids_drift(
    groups,
):
    rng = np.random.default_rng(34)
    vectors = rng.integers(-200, 200, (3000, 2))
    history = rng.integers(-200, 200, (1, 30, 2))
    bounds = Bounds.unknown(3000, groups)
    distance_counts = []
    for _ in range(25):
        distance_counts.append(Centroids(history, groups).assign(vectors, bounds))
        assert (
            bounds.cluster
            == ((vectors[:, None] - history[-1]) ** 2).sum(axis=2).argmin(axis=1)
        ).all()
        history = np.concatenate(
            [history, history[-1:] + rng.integers(-1, 2, (1, 30, 2))]
        )
    assert sum(distance_counts[1:]) < 0.25 * 24 * 3000 * 30


def test_oscillating_centroids_do_not_loosen_bounds():
    vectors = np.array([[0], [100]])
    bounds = Bounds.unknown(2, 2)
    history = np.array([[[0], [100]], [[20], [80]]] * 10)
    distance_counts = [
        Centroids(history[: iteration + 1], 2).assign(vectors, bounds)
        for iteration in range(20)
    ]
    assert distance_counts[0] > 0 == sum(distance_counts[1:]) and list(
        bounds.cluster
    ) == [0, 1]


def test_handles_fewer_vectors_than_clusters_string_ids_and_task_retries(spark):
    rows = [("a", [1]), ("b", [1]), ("c", [9])]
    df = create_df(spark, "vec_id string, vector array<long>", rows)
    assert_same_rows(
        k_means(fail_first_attempt(df), 16, 1, 3).members,
        reference_kmeans(rows, 16, 3)[0],
    )


def test_resumes_from_stored_centroids_and_assigns_new_vectors(spark, tmp_path):
    rng = random.Random(61)
    rows = [(i, [rng.randint(-99, 99) for _ in range(2)]) for i in range(200)]
    df, (expected, centroids) = create_df(spark, VECTOR_SCHEMA, rows), reference_kmeans(
        rows, 5, 3
    )
    k_means(df, 5, 2, rounds=1).clusters.write.parquet(str(tmp_path / "clusters"))
    members_df, clusters_df = k_means(
        df,
        5,
        2,
        2,
        start=collect_centroids(spark.read.parquet(str(tmp_path / "clusters"))),
    )
    assert_same_rows(members_df, expected)
    assert collect_centroids(clusters_df) == centroids

    nearby_df = create_df(
        spark, VECTOR_SCHEMA, [(i, [x + 1, y]) for i, (x, y) in enumerate(centroids)]
    )
    assert_same_rows(
        k_means(nearby_df, 5, 2, 0, start=centroids).members,
        [(i, i, 1) for i in range(5)],
    )
    assert (
        collect_centroids(
            k_means(nearby_df.limit(0), 5, 2, 1, start=centroids).clusters
        )
        == centroids
    )
    with pytest.raises(ValueError, match="3 components"):
        k_means(df, 5, 3, 1, start=centroids)


def test_edge_case_embeddings_match_reference_sql(spark, tmp_path):
    rng = random.Random(35)
    vectors = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(60)]
    vectors += [vectors[0]] * 30 + [
        None,
        [0.5] * 63,
        *([invalid] + [0.5] * 63 for invalid in (None, math.nan, math.inf)),
    ]
    rows = [{"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors)]
    corpus_dir = write_corpus(tmp_path, embeddings=rows + rows[:3])
    assert_same_rows(
        queries.embedding_clusters(spark, corpus_dir),
        run_embeddings_sql(corpus_dir, queries.EMBEDDING_CLUSTERS_SQL),
    )


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    expected = run_embeddings_sql(sample_dir, queries.EMBEDDING_CLUSTERS_SQL)
    assert_same_rows(queries.embedding_clusters(spark, sample_dir), expected)
