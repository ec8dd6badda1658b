"""Joins and aggregations of the listens table that are shared by several analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.operators.joins import join_dimension
from playstats.operators.numbering import number_rows
from playstats.operators.sequences import crowded_slices, with_previous
from playstats.scratch import materialize

# Inactivity longer than this ends a listening session.
SESSION_GAP_SECONDS = 1800


def with_artist_msid(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add the ``artist_msid`` of each listen's recording. Listens of unknown recordings are dropped."""
    return join_dimension(
        listens, track_artist_mapping(tracks), "recording_msid", spread_by="listened_at"
    )


def track_artist_mapping(tracks: DataFrame) -> DataFrame:
    """Return the mapping from ``recording_msid`` to ``artist_msid``."""
    return tracks.select("recording_msid", "artist_msid")


def with_artist_name(df: DataFrame, artists: DataFrame) -> DataFrame:
    """Add ``artist_name``, which is null for an unknown artist."""
    return df.join(artists.select("artist_msid", "artist_name"), "artist_msid", "left")


def index_recordings(listens: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Dictionary-encode ``recording_msid`` as a zero-based ``number``; return the mapping and the encoded listens.

    The encoding preserves key order and takes a fraction of the space in a shuffle. Null keys in listens stay null.
    """
    distinct_keys = materialize(listens.select("recording_msid").distinct())
    recording_index = materialize(
        number_rows(distinct_keys, ["recording_msid"], "number")
    )
    # Join on the key's hash, falling back to the key itself if there is a hash collision.
    join_key = F.xxhash64("recording_msid")
    if recording_index.agg(F.count("*") > F.count_distinct(join_key)).first()[0]:
        join_key = F.col("recording_msid")
    lookup = materialize(
        recording_index.dropna().select(join_key.alias("_key"), "number")
    )
    joined = join_dimension(
        listens.withColumn("_key", join_key),
        lookup,
        "_key",
        spread_by="listened_at",
        how="left",
    )
    return recording_index, joined.withColumn("recording_msid", F.col("number")).select(
        listens.columns
    )


def track_plays(listens: DataFrame, *period: Column) -> DataFrame:
    """Compute ``listen_count`` per user and recording, and per period if one is given."""
    return listens.groupBy(*period, "user_name", "recording_msid").agg(
        F.count("*").alias("listen_count")
    )


def join_track_plays(
    listens: DataFrame, dimension: DataFrame, *period: Column, how: str = "inner"
) -> DataFrame:
    """Join ``track_plays`` to a table with any number of rows per recording, spreading hot keys across tasks."""
    plays = track_plays(listens, *period)
    return join_dimension(
        plays, dimension, "recording_msid", spread_by="user_name", how=how, like=listens
    )


def artist_plays(listens: DataFrame, tracks: DataFrame, *period: Column) -> DataFrame:
    """Compute ``listen_count`` per user and artist, and per period if one is given."""
    grouped = with_artist_msid(listens, tracks).groupBy(
        *period, "user_name", "artist_msid"
    )
    return grouped.agg(F.count("*").alias("listen_count"))


def audiences(plays: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``listener_count`` and ``listen_count`` per group. ``plays`` must have one row per user and group."""
    return plays.groupBy(*group_columns).agg(
        F.count("*").alias("listener_count"),
        F.sum("listen_count").alias("listen_count"),
    )


def track_transitions(listens: DataFrame) -> DataFrame:
    """Return ``user_name``, ``source`` and ``target`` for each in-session transition to a different recording."""
    return _transitions(listens, listens, ["recording_msid"])


def artist_transitions(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each in-session transition to a different artist. Listens of unknown recordings are skipped."""
    return _transitions(
        listens, with_artist_msid(listens, tracks), ["recording_msid", "artist_msid"]
    )


def co_play_edges(listens: DataFrame) -> DataFrame:
    """Build ``source``-``target`` edges whose ``weight`` counts the users who played both recordings consecutively.

    Each edge is emitted in both directions. Counting distinct users stops one account's repeat plays from dominating.
    """
    pairs = (
        track_transitions(listens)
        .groupBy(
            F.least("source", "target").alias("a"),
            F.greatest("source", "target").alias("b"),
        )
        .agg(F.count_distinct("user_name").alias("weight"))
    )
    return pairs.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("source", "target"), "weight"
    )


def _transitions(
    listens: DataFrame, events: DataFrame, value_columns: list[str]
) -> DataFrame:
    """Return changes in the last of ``value_columns``. Skew is detected on ``listens``, which is cheaper to scan."""
    skewed_slices = crowded_slices(listens, ["user_name"], "listened_at")
    event_pairs = with_previous(
        events,
        ["user_name"],
        "listened_at",
        value_columns,
        SESSION_GAP_SECONDS,
        crowded=skewed_slices,
    )
    transitions = event_pairs.select(
        "user_name", f"previous.{value_columns[-1]}", value_columns[-1]
    ).toDF("user_name", "source", "target")
    return transitions.filter(F.col("source") != F.col("target"))
