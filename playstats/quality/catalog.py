"""Completeness and duplicate checks for the track catalog."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.numbers import or_zero, percent
from playstats.operators.components import connected_components
from playstats.operators.edit_distance import pairs_within_one_edit
from playstats.operators.joins import join_dimension
from playstats.operators.keys import flag_present
from playstats.scratch import materialize, transient

OPTIONAL_TRACK_COLUMNS = (
    "release_msid",
    "recording_mbid",
    "release_group_mbid",
    "isrc",
    "spotify_id",
    "tracknumber",
    "track_mbid",
)

# Tracks that match on any of these identifiers are the same recording.
RECORDING_IDENTIFIERS = ("recording_mbid", "isrc", "spotify_id")


def metadata_coverage(
    tracks: DataFrame, track_tags: DataFrame, track_works: DataFrame, listens: DataFrame
) -> DataFrame:
    """Return the count and percentage of tracks that have each optional field populated, and of their listens."""
    presence_flags = tracks.select(
        "recording_msid",
        *[
            (F.col(name).cast("string") != "").alias(name)
            for name in OPTIONAL_TRACK_COLUMNS
        ]
    )
    for field, links in (("tags", track_tags), ("works", track_works)):
        presence_flags = flag_present(
            presence_flags,
            links.select("recording_msid").distinct(),
            ["recording_msid"],
            field,
        )

    # Aggregate to one row of totals, which exists even if there are no tracks, then explode it to one row per field.
    field_stats = [
        F.struct(
            F.lit(field).alias("detail"),
            F.count_if(field).alias("track_count"),
            F.sum(F.when(F.col(field), F.col("listens"))).alias("listen_count"),
        )
        for field in (*OPTIONAL_TRACK_COLUMNS, "tags", "works")
    ]
    totals = _with_listen_counts(presence_flags, listens).agg(
        F.count("*").alias("tracks"),
        F.sum("listens").alias("listens"),
        F.array(field_stats).alias("details"),
    )
    return totals.select("tracks", "listens", F.inline("details")).select(
        "detail",
        "track_count",
        percent("track_count", "tracks").alias("track_percent"),
        or_zero("listen_count"),
        percent(or_zero("listen_count"), "listens").alias("listen_percent"),
    )


def find_duplicate_titles(tracks: DataFrame, min_length: int = 5) -> DataFrame:
    """Find pairs of tracks by the same artist whose titles have an edit distance of at most 1.

    ASCII case and leading or trailing spaces are ignored. Titles shorter than ``min_length`` are skipped, as they
    are too short for one edit to indicate a typo.
    """
    title = F.translate(F.trim("track_name"), ascii_uppercase, ascii_lowercase).alias(
        "title"
    )
    normalized = tracks.select("artist_msid", "recording_msid", title).filter(
        F.length("title") >= min_length
    )
    return pairs_within_one_edit(normalized, "artist_msid", "recording_msid", "title")


def find_duplicate_recordings(tracks: DataFrame) -> DataFrame:
    """Find tracks transitively linked by shared identifiers, with each cluster's lowest key as ``canonical_msid``."""
    identifiers = tracks.unpivot(
        "recording_msid", RECORDING_IDENTIFIERS, "kind", "value"
    ).filter("value != ''")
    identifier = F.struct("kind", "value").alias("identifier")
    # Linking each track to the lowest key with the same identifier connects them without generating all pairs.
    shared_ids = (
        identifiers.groupBy(identifier)
        .agg(F.min("recording_msid").alias("lowest"), F.count("*").alias("tracks"))
        .filter("tracks > 1")
    )
    track_identifiers = identifiers.select("recording_msid", identifier)
    edges = join_dimension(
        track_identifiers,
        materialize(shared_ids),
        "identifier",
        spread_by="recording_msid",
    )
    return connected_components(edges.select("recording_msid", "lowest")).toDF(
        "recording_msid", "canonical_msid"
    )


@transient
def recording_clusters(tracks: DataFrame, listens: DataFrame) -> DataFrame:
    """Cluster the track keys that refer to the same recording, linked transitively by shared identifiers.

    Every track gets the lowest key of its cluster as ``canonical_msid``, and the cluster's size and listen count.
    """
    members = materialize(
        _with_listen_counts(tracks.select("recording_msid"), listens)
        .join(find_duplicate_recordings(tracks), "recording_msid", "left")
        .withColumn("canonical_msid", F.coalesce("canonical_msid", "recording_msid"))
    )
    clusters = members.groupBy("canonical_msid").agg(
        F.count("*").alias("cluster_size"), F.sum("listens").alias("cluster_listens")
    )
    return join_dimension(
        members, materialize(clusters), "canonical_msid", spread_by="recording_msid"
    ).select("recording_msid", "canonical_msid", "cluster_size", "cluster_listens")


def find_tag_variants(track_tags: DataFrame) -> DataFrame:
    """Find tags that differ from their most common spelling, ``usual_tag``, only in case or surrounding spaces.

    The loads store tags without normalizing them, so each variant splits a genre in the reports by tag.
    """
    tags = (
        track_tags.groupBy("tag")
        .agg(F.count("*").alias("track_count"))
        .withColumn("plain", F.lower(F.trim("tag")))
    )
    most_common = tags.groupBy("plain").agg(
        F.min(F.struct(-F.col("track_count"), "tag"))["tag"].alias("usual_tag"),
        F.max("track_count").alias("usual_track_count"),
    )
    return (
        tags.join(most_common, "plain")
        .filter(F.col("tag") != F.col("usual_tag"))
        .drop("plain")
    )


def _with_listen_counts(tracks: DataFrame, listens: DataFrame) -> DataFrame:
    counts = listens.groupBy("recording_msid").agg(F.count("*").alias("listens"))
    return tracks.join(counts, "recording_msid", "left").select(
        *tracks.columns, or_zero("listens")
    )
