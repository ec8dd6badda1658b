"""Tests for scan-based and join-based k-means iterations, using synthetic listens."""

from unittest.mock import Mock

from playstats.learning.tastes import segment_users
from playstats.operators import clustering
from playstats.operators.clustering import refine_clusters, normalize_vectors
from tests.support import assert_rows, create_df


def test_segment_users_runs_only_one_join_based_iteration(spark, monkeypatch):
    listens = spark.range(0, 12_000, numPartitions=2).selectExpr(
        "string(id % 400) AS user_name",
        "string(pmod(xxhash64(id), 90)) AS recording_msid",
    )
    tags = spark.range(90).selectExpr(
        "string(id) AS recording_msid", "string(id) AS tag"
    )
    monkeypatch.setattr(
        clustering, "_distances", distances_spy := Mock(wraps=clustering._distances)
    )
    assert segment_users(listens, tags).count() == 400
    assert distances_spy.call_count == 1


def test_scans_match_joins_and_are_skipped_for_large_centroids(spark, monkeypatch):
    entries = [
        (point, *entry)
        for point in range(24)
        for entry in zip("ab" if point < 12 else "ba", (90, point + 1))
    ]
    vectors = normalize_vectors(
        create_df(
            spark, "point int, feature string, value int", [*entries, (3, None, 2)]
        )
    )
    # Cluster 9 starts with the two outermost points and becomes empty when both are reassigned.
    initial_assignments = [
        (point, 9 if point in (0, 23) else 2 if point < 5 else 5) for point in range(24)
    ]
    initial_df = create_df(spark, "point int, cluster int", initial_assignments)
    expected = (
        refine_clusters(vectors, initial_df, 1e-9).select("point", "cluster").collect()
    )
    assert {row.cluster for row in expected} == {2, 5}
    assert_rows(clustering.advance_clusters(vectors, initial_df, 1e-9), expected)

    monkeypatch.setattr(clustering, "MAX_MEAN_VALUES", 8)
    assert_rows(
        clustering.advance_clusters(vectors, initial_df, 1e-9), initial_assignments
    )
