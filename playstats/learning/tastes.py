"""Segment users with k-means on the tags of the tracks they play."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.analytics.plays import join_track_plays
from playstats.operators.clustering import (
    advance_clusters,
    refine_clusters,
    normalize_vectors,
)
from playstats.scratch import materialize, transient

_SKETCH_DIMENSIONS = 128
_TOLERANCE = 1e-9


@transient
def segment_users(
    listens: DataFrame, track_tags: DataFrame, segments: int = 8, seed: int = 0
) -> DataFrame:
    """Return the ``top_tag``, ``segment`` and centroid ``distance`` for each user with a tagged listen.

    A user's profile is their L2-normalized vector of listen counts, with one dimension per tag. The segments
    are fitted on these profiles until no user is closer to another segment's centroid.
    """
    tagged_plays = join_track_plays(listens, track_tags.select("recording_msid", "tag"))
    counts = materialize(
        tagged_plays.groupBy("user_name", "tag").agg(
            F.sum("listen_count").alias("listens")
        )
    )
    top_tags = counts.groupBy("user_name").agg(
        F.min(F.struct(-F.col("listens"), "tag"))["tag"].alias("top_tag")
    )
    profiles = normalize_vectors(counts)
    warm_start = advance_clusters(
        profiles, _initialize_clusters(profiles, segments, seed), _TOLERANCE
    )
    assignments = refine_clusters(profiles, warm_start, _TOLERANCE)
    return top_tags.join(
        assignments.toDF("user_name", "segment", "distance"), "user_name"
    )


def _initialize_clusters(profiles: DataFrame, segments: int, seed: int) -> DataFrame:
    """Run k-means on profiles reduced by signed feature hashing. This warm start saves most later iterations."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    sign = F.pmod(F.hash("feature"), F.lit(2)) * 2 - 1
    bucket = (
        F.pmod(F.xxhash64("feature"), F.lit(_SKETCH_DIMENSIONS))
        .cast("int")
        .alias("bucket")
    )
    buckets = F.map_from_entries(F.collect_list(F.struct("bucket", "value"))).alias(
        "buckets"
    )
    dense = F.transform(
        F.sequence(F.lit(0), F.lit(_SKETCH_DIMENSIONS - 1)),
        lambda index: F.zeroifnull(F.col("buckets")[index]),
    )
    sums = profiles.groupBy("point", bucket).agg(
        F.sum(sign * F.col("value")).alias("value")
    )
    sketches = materialize(
        sums.groupBy("point")
        .agg(buckets)
        .select("point", array_to_vector(dense).alias("features"))
    )
    return (
        KMeans(k=segments, seed=seed, predictionCol="cluster")
        .fit(sketches)
        .transform(sketches)
    )
