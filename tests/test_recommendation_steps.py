"""Test that the recommendation steps avoid unnecessary data movement. All rows are synthetic."""

from datetime import datetime
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstats.learning import recommendations
from playstats.learning.queries import recommendation_quality
from playstats.operators.clustering import refine_clusters, normalize_vectors
from playstats.session import using_settings
from playstats.sources.dataset import table_path
from tests.support import assert_rows, counting_bytes, create_df

LISTEN_SCHEMA = "user_name string, recording_msid string, listened_at timestamp_ntz"
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_plays_are_counted_once_for_model_and_baseline(spark, tmp_path, monkeypatch):
    plays = [("ann", "a", 1), ("bob", "b", 1), ("ann", "b", 4)]
    rows = [(user, track, datetime(2019, month, 2)) for user, track, month in plays]
    create_df(spark, LISTEN_SCHEMA, rows).write.parquet(
        table_path(str(tmp_path), "listens")
    )
    monkeypatch.setattr(
        recommendations,
        "track_plays",
        track_plays_spy := Mock(wraps=recommendations.track_plays),
    )
    assert_rows(recommendation_quality(spark, str(tmp_path)), [(2, 1, 1)])
    assert track_plays_spy.call_count == 1


def test_holdout_listens_of_unrecommended_tracks_are_not_shuffled(spark, tmp_path):
    holdout = spark.range(50_000).selectExpr(
        "string(id % 7) AS user_name", "md5(string(id)) AS recording_msid"
    )
    recommended = spark.range(8).selectExpr(
        "'0' AS user_name", "md5(string(id)) AS recording_msid", "id"
    )
    with counting_bytes(spark, tmp_path) as metrics:
        assert_rows(
            recommendations.count_hits(
                recommended, recommended.filter("id < 3"), holdout
            ),
            [(8, 2, 1)],
        )
    assert 0 < metrics["moved"] < holdout.count()


def test_clustering_iteration_io_is_under_half_a_centroid_row_per_entry(
    spark, tmp_path
):
    entries, points, clusters = 200_000, 160, 16
    vectors = normalize_vectors(
        spark.range(entries).selectExpr(
            f"id % {points}", "pmod(xxhash64(id), 50000)", "1 + id"
        )
    )
    initial_assignments = spark.range(points).selectExpr(
        "id AS point", f"int(id % {clusters}) AS cluster"
    )
    with using_settings(spark, NO_BROADCAST), counting_bytes(
        spark, tmp_path
    ) as metrics:
        assert (
            refine_clusters(vectors, initial_assignments, tolerance=1).count() == points
        )
    assert 0 < metrics["moved"] < entries * clusters * 8 / 2


@pytest.mark.parametrize(
    "feature", ["feature", "IF(feature IS NULL, NULL, struct(feature))"]
)
def test_distances_are_exact_with_frequent_rare_and_null_features(spark, feature):
    rng = np.random.default_rng(0)
    values = rng.random((300, 400)) * (rng.random((300, 400)) < 0.03)
    values[:, 1] = 1
    rows = [
        (int(point), int(dim) or None, values[point, dim])
        for point, dim in np.argwhere(values)
    ]
    entries = create_df(
        spark, "point long, feature long, value double", rows
    ).withColumn("feature", F.expr(feature))
    initial_assignments = spark.range(300).selectExpr(
        "id AS point", "int(id % 3) AS cluster"
    )

    unit_vectors = values / np.linalg.norm(values, axis=1, keepdims=True)
    centroids = np.array(
        [unit_vectors[point % 3 :: 3].mean(axis=0) for point in range(300)]
    )
    # Dimension 0 is the null feature: it counts toward the centroid's norm but never matches in the dot product.
    squared_distances = (
        1
        - 2 * (unit_vectors * centroids)[:, 1:].sum(axis=1)
        + (centroids**2).sum(axis=1)
    )
    expected = [
        (point, point % 3, float(squared**0.5))
        for point, squared in enumerate(squared_distances)
    ]
    with using_settings(spark, NO_BROADCAST):
        assert_rows(
            refine_clusters(
                normalize_vectors(entries), initial_assignments, tolerance=1
            ),
            expected,
        )
