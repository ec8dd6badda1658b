"""Affinity analyses: track transitions, artist and user similarity, artist PageRank and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.analytics.habits import favourite_artists
from playstats.analytics.plays import (
    artist_plays,
    artist_transitions,
    track_transitions,
    with_artist_name,
)
from playstats.operators.communities import item_communities
from playstats.operators.joins import join_dimension
from playstats.operators.pagerank import pagerank
from playstats.operators.ranking import top_per_group
from playstats.operators.set_similarity import find_similar_sets
from playstats.scratch import materialize, transient


def next_tracks(listens: DataFrame, n: int = 3) -> DataFrame:
    """Return each recording's ``n`` most frequent successors within a session, with transition probabilities."""
    transition_counts = track_transitions(listens).groupBy("source", "target").count()
    outgoing_totals = transition_counts.groupBy("source").agg(
        F.sum("count").alias("leaving")
    )
    top_transitions = top_per_group(
        transition_counts, ["source"], [F.desc("count"), "target"], n
    )
    return top_transitions.join(outgoing_totals, "source").select(
        F.col("source").alias("recording_msid"),
        "position",
        F.col("target").alias("next_recording_msid"),
        F.col("count").alias("transition_count"),
        (F.col("count") / F.col("leaving")).alias("probability"),
    )


@transient
def similar_artists(
    listens: DataFrame,
    tracks: DataFrame,
    n: int = 5,
    favourites: int = 10,
    min_shared_fans: int = 2,
) -> DataFrame:
    """Return the ``n`` most similar artists for each artist, by Jaccard similarity of their fans.

    A user is a fan of their ``favourites`` most played artists. This caps the number of pairs generated
    per user, so the cost is linear in the number of users, however many fans a popular artist has.
    """
    user_favourites = favourite_artists(artist_plays(listens, tracks), favourites)
    user_favourites = materialize(
        user_favourites.groupBy("user_name").agg(
            F.collect_list("artist_msid").alias("artists")
        )
    )
    fans = user_favourites.select("artists", F.explode("artists").alias("artist_msid"))
    fan_counts = materialize(
        fans.groupBy("artist_msid").agg(F.count("*").alias("fans"))
    )
    union_size = F.col("fans") + F.col("other_fans") - F.col("shared_fans")
    pairs = (
        fans.withColumn(
            "similar_artist_msid",
            F.explode(F.array_remove("artists", F.col("artist_msid"))),
        )
        .groupBy("artist_msid", "similar_artist_msid")
        .agg(F.count("*").alias("shared_fans"))
        .filter(F.col("shared_fans") >= min_shared_fans)
        .join(fan_counts, "artist_msid")
        .join(
            fan_counts.toDF("similar_artist_msid", "other_fans"), "similar_artist_msid"
        )
        .withColumn("similarity", F.col("shared_fans") / union_size)
    )
    order_by = [F.desc("similarity"), F.desc("shared_fans"), "similar_artist_msid"]
    return top_per_group(pairs, ["artist_msid"], order_by, n).select(
        "artist_msid", "position", "similar_artist_msid", "shared_fans", "similarity"
    )


def artist_rank(
    listens: DataFrame, tracks: DataFrame, iterations: int = 20
) -> DataFrame:
    """Run PageRank on the artist transition graph, weighting each edge by its distinct user count."""
    transitions = artist_transitions(listens, tracks)
    edges = transitions.groupBy("source", "target").agg(
        F.count_distinct("user_name").alias("weight")
    )
    return pagerank(edges, iterations).withColumnRenamed("node", "artist_msid")


@transient
def artist_communities(
    listens: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Cluster artists that have listens into communities (scenes) by shared listeners.

    A community is named after its artist with the most listeners. ``scene_loyalty`` is the share of an artist's
    listeners assigned to the same community: near 1 for a niche artist, and low for a mainstream one.
    """
    assignments = item_communities(
        artist_plays(listens, tracks).select("user_name", "artist_msid")
    )
    communities = assignments.groupBy("community").agg(
        F.min(F.struct(-F.col("links"), "item"))["item"].alias("artist_msid"),
        F.count("*").alias("scene_size"),
    )
    communities = with_artist_name(communities, artists).withColumnsRenamed(
        {"artist_msid": "scene_msid", "artist_name": "scene_name"}
    )
    members = join_dimension(
        assignments, materialize(communities), "community", "item"
    ).withColumnRenamed("item", "artist_msid")
    return with_artist_name(members, artists).select(
        "artist_msid",
        "artist_name",
        "scene_msid",
        "scene_name",
        "scene_size",
        F.col("links").alias("listener_count"),
        (F.col("links_inside") / F.col("links")).alias("scene_loyalty"),
    )


def similar_users(
    listens: DataFrame, tracks: DataFrame, threshold: float = 0.5, min_artists: int = 10
) -> DataFrame:
    """Find pairs of users with similar artist sets. Reported values are exact, but a few pairs may be missed."""
    user_artists = artist_plays(listens, tracks).select("user_name", "artist_msid")
    return find_similar_sets(user_artists, threshold, min_artists).toDF(
        "user_a", "user_b", "shared_artists", "similarity"
    )
