"""Publishing the listens in layouts suited to downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.files import Location, publish
from playstats.model import CREATED_AT, LISTENS
from playstats.operators.joins import join_dimension
from playstats.scratch import materialize, temporary_folder
from playstats.sources.monthly import MONTH_COLUMN, read_months


def build_track_details(
    tracks: DataFrame, artists: DataFrame, releases: DataFrame, track_tags: DataFrame
) -> DataFrame:
    """Return one row per recording that has a track or a tag, with its names and sorted ``tags``."""
    tags = track_tags.groupBy("recording_msid").agg(
        F.sort_array(F.collect_list("tag")).alias("tags")
    )
    for dimension, join_key, name_col in (
        (artists, "artist_msid", "artist_name"),
        (releases, "release_msid", "release_name"),
    ):
        tracks = join_dimension(
            tracks,
            dimension.select(join_key, name_col),
            join_key,
            spread_by="recording_msid",
            how="left",
        )
    details = tracks.join(tags, "recording_msid", "full")
    return details.select(
        "recording_msid",
        "track_name",
        "artist_msid",
        "artist_name",
        "release_name",
        "tags",
    )


def publish_listen_history(
    listens: DataFrame, details: DataFrame, folder: Location
) -> DataFrame:
    """Write every listen with its track details as ``listen_history``, replacing any previous version.

    ``details`` is pre-joined by ``build_track_details``, so the listens need one join instead of four.
    Returns the written table.
    """
    with temporary_folder(folder.spark) as temp_folder:
        details = materialize(details, temp_folder)
        enriched = join_dimension(
            listens.select(*LISTENS.key),
            details,
            "recording_msid",
            "listened_at",
            how="left",
        )
        enriched = enriched.select(
            *LISTENS.key, *details.drop("recording_msid").columns
        )
        enriched = enriched.withColumn("tags", F.coalesce("tags", F.array()))
        output_location = publish(folder, "listen_history", enriched.write.parquet)
    return folder.spark.read.schema(enriched.schema).parquet(output_location.path)


def describe_months(folder: Location) -> DataFrame:
    """Return summary statistics for each monthly partition of listens."""
    return (
        read_months(folder)
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("listen_count"),
            F.count_distinct("user_name").alias("user_count"),
            F.min("listened_at").alias("first_listen"),
            F.max("listened_at").alias("last_listen"),
            F.max(CREATED_AT).alias("last_loaded"),
        )
    )
