"""Cluster listeners by play history so that models can pool data across similar users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.operators.clustering import refine_clusters, normalize_vectors
from playstats.operators.joins import join_dimension
from playstats.operators.ranking import top
from playstats.scratch import materialize_all, transient


@transient
def listener_groups(plays: DataFrame, groups: int = 16) -> DataFrame:
    """Assign each ``user_name`` from ``track_plays`` to one of at most ``groups`` clusters, returned as ``group``.

    Users are clustered on all their recordings with TF-IDF weighting: frequent plays raise a recording's weight
    and a large audience lowers it, since widely played recordings say little about individual taste.
    """
    users, listener_counts = materialize_all(
        *(plays.groupBy(key).count() for key in ("user_name", "recording_msid"))
    )
    tf_idf = F.log1p("listen_count") * F.log((users.count() + 1) / F.col("count"))
    plays_with_counts = join_dimension(
        plays, listener_counts, "recording_msid", spread_by="user_name"
    )
    vectors = normalize_vectors(
        plays_with_counts.select("user_name", "recording_msid", tf_idf)
    )
    # Seed the clusters with a deterministic sample of users, weighted toward those with more recordings.
    sample_key = F.pmod(F.xxhash64("user_name"), F.lit(2**32)) / F.col("count")
    seeds = (
        top(users, [sample_key, "user_name"], groups)
        .select("user_name", "position")
        .toDF("point", "cluster")
    )
    return (
        refine_clusters(vectors, seeds)
        .select("point", "cluster")
        .toDF("user_name", "group")
    )
