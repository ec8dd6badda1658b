"""Merge duplicate tracks that represent the same recording."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.functions.numbers import or_zero
from playstats.model import CREATED_AT, LISTENS, TRACK_TAGS, TRACK_WORKS, TRACKS, Table
from playstats.operators.joins import join_dimension
from playstats.operators.keys import prefilter_by_keys
from playstats.quality.catalog import find_duplicate_recordings
from playstats.scratch import materialize, transient
from playstats.session import run_concurrently
from playstats.sources.store import Store


@transient
def merge_duplicate_recordings(spark: SparkSession, store_location: str) -> DataFrame:
    """Merge tracks linked by shared identifiers into the lowest key, reassigning their listens, tags and works.

    Rows that end up with the same key are deduplicated, keeping the earliest ``created_at``. Returns each canonical
    track's ``recording_msid`` with its ``tracks_removed`` and ``listens_moved`` counts.
    """
    store = Store(spark, store_location)
    store.create()
    duplicates = find_duplicate_recordings(store.read(TRACKS)).filter(
        "recording_msid != canonical_msid"
    )
    rekey_jobs = [
        partial(_rekey_merged_rows, store, table, duplicates)
        for table in (LISTENS, TRACK_TAGS, TRACK_WORKS)
    ]
    moved_listens, *_ = run_concurrently(spark, rekey_jobs)
    store.rewrite(TRACKS, removed=duplicates)

    removed_counts = duplicates.groupBy("canonical_msid").agg(
        F.count("*").alias("tracks_removed")
    )
    moved_counts = moved_listens.groupBy("canonical_msid").agg(
        F.count("*").alias("listens_moved")
    )
    canonical_id = F.col("canonical_msid").alias("recording_msid")
    return removed_counts.join(moved_counts, "canonical_msid", "left").select(
        canonical_id, "tracks_removed", or_zero("listens_moved")
    )


def _rekey_merged_rows(store: Store, table: Table, merged: DataFrame) -> DataFrame:
    """Rekey rows that reference merged tracks to their ``canonical_msid``. Returns those rows with their old keys."""
    stored, key = store.read(table), list(table.key)
    salt_column, *_ = (name for name in reversed(key) if name != "recording_msid")
    affected = materialize(
        join_dimension(
            prefilter_by_keys(stored, merged, TRACKS.key),
            merged,
            "recording_msid",
            salt_column,
        )
    )
    rekeyed = affected.withColumn("recording_msid", F.col("canonical_msid")).select(
        stored.columns
    )
    conflicts = materialize(
        prefilter_by_keys(stored, rekeyed, key).join(rekeyed, key, "left_semi")
    )
    deduplicated = (
        rekeyed.unionByName(conflicts)
        .groupBy(key)
        .agg(F.min(CREATED_AT).alias(CREATED_AT))
    )
    store.rewrite(
        table,
        removed=affected.drop("canonical_msid").unionByName(conflicts),
        added=deduplicated,
    )
    return affected
