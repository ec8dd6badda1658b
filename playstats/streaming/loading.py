"""Streaming ingestion of event files into the store, and of a feed of listens into clean tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstats.files import publish_if_absent
from playstats.ingest.loaders import run_main_load
from playstats.model import LISTENS, TRACKS
from playstats.operators.frames import union_all
from playstats.operators.joins import join_dimension
from playstats.operators.keys import filter_new_keys
from playstats.scratch import materialize
from playstats.session import run_concurrently
from playstats.sources.event_files import stream_lines, with_position
from playstats.sources.history import filter_new_listens
from playstats.sources.keyed_table import DELETED
from playstats.sources.store import Store
from playstats.streaming.job import (
    FeedJob,
    filter_complete_listens,
    deduplicate_listens,
    start_stream,
)

_LISTEN_SCHEMA = "user_name string, recording_msid string, listened_at timestamp_ntz, received_at timestamp_ntz"


def load_arriving_files(
    spark: SparkSession,
    input_folder: str,
    store_location: str,
    checkpoint: str,
    files_per_batch: int = 1000,
    every: str | None = None,
    load_time: datetime | None = None,
) -> StreamingQuery:
    """Run the main load on each micro-batch of JSON Lines files arriving in a folder.

    The checkpoint only tracks which files were read. Rows are deduplicated against the store, so batches are
    idempotent and late events are never dropped. Without ``every``, the query processes available input and stops.
    """
    store = Store(spark, store_location)
    store.create()

    def load_batch(lines: DataFrame, _batch_id: int) -> None:
        run_main_load(store, with_position(lines), load_time)

    writer = stream_lines(
        spark, input_folder, files_per_batch
    ).writeStream.foreachBatch(load_batch)
    return start_stream(writer, checkpoint, every)


class NewListens(FeedJob):
    """Deduplicates an at-least-once feed into a table of the listens that are not already in ``history``."""

    def __init__(self, spark: SparkSession, location: str, history: DataFrame):
        super().__init__(spark, location)
        self.history = history
        self.output = self.location / "new_listens"
        self.output.make_folder()

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_listens(feed)

    def apply(self, changes: DataFrame, version: int) -> None:
        new_listens = filter_new_listens(changes, self.history)
        publish_if_absent(self.output, f"batch={version}", new_listens.write.parquet)

    def result(self) -> DataFrame:
        return (
            self.spark.read.schema(LISTENS.values)
            .parquet(self.output.path)
            .select(*LISTENS.key)
        )


class HeldListens(FeedJob):
    """Buffers listens of recordings missing from ``tracks`` until their metadata arrives on a track feed.

    Takes two feeds: listens, then tracks. A listen's release time is the later of its own first arrival and the
    first arrival of its track metadata, regardless of which feed is ahead.
    """

    def __init__(self, spark: SparkSession, location: str, tracks: DataFrame):
        super().__init__(spark, location)
        self.tracks = tracks
        track_arrival_schema = "recording_msid string, described_at timestamp_ntz"
        self.described = self.table(
            "described", track_arrival_schema, TRACKS.key, "recording_msid"
        )
        self.held = self.table("held", _LISTEN_SCHEMA, LISTENS.key, "recording_msid")
        self.released = self.table(
            "released",
            f"{_LISTEN_SCHEMA}, released_at timestamp_ntz",
            LISTENS.key,
            "recording_msid",
        )

    def changes(self, listens: DataFrame, incoming_tracks: DataFrame) -> DataFrame:
        # In the combined stream, track rows are identified by a null user_name.
        track_arrivals = incoming_tracks.dropna(subset=TRACKS.required).select(
            "recording_msid", "received_at"
        )
        return union_all(
            [
                filter_complete_listens(listens).select(*LISTENS.key, "received_at"),
                track_arrivals,
            ]
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        unmatched = materialize(filter_new_keys(changes, self.tracks, TRACKS.key))
        incoming_listens = unmatched.dropna(subset="user_name")
        known_tracks = self.described.read(
            before=version, matching=unmatched.select(*TRACKS.key).distinct()
        )
        track_updates = materialize(
            _find_new_or_earlier_descriptions(
                unmatched.filter(F.col("user_name").isNull()), known_tracks
            )
        )

        # Reprocess stored listens if they are redelivered or their recording has new track metadata.
        lookup_keys = [
            incoming_listens.select(*LISTENS.key),
            track_updates.select(*TRACKS.key),
        ]
        held, released = (
            union_all(table.read(before=version, matching=keys) for keys in lookup_keys)
            for table in (self.held, self.released)
        )
        listen_updates = _with_release_time(
            union_all([incoming_listens, held, released]),
            known_tracks.union(track_updates),
        )
        listen_updates = materialize(listen_updates.subtract(released))

        is_released = F.col("released_at").isNotNull()
        upserts = {
            self.described: track_updates,
            self.held: listen_updates.withColumn(DELETED, is_released),
            self.released: listen_updates.filter(is_released),
        }
        run_concurrently(
            self.spark,
            [partial(table.upsert, df, version) for table, df in upserts.items()],
        )

    def result(self) -> DataFrame:
        tables = {"held": self.held, "released": self.released}
        listens = union_all(
            table.read().withColumn("status", F.lit(status))
            for status, table in tables.items()
        )
        return listens.select(*LISTENS.key, "status", "released_at")


def _find_new_or_earlier_descriptions(
    incoming_tracks: DataFrame, known_tracks: DataFrame
) -> DataFrame:
    """Return each recording's earliest metadata arrival time, where it is new or earlier than the stored one."""
    combined = known_tracks.union(
        incoming_tracks.select("recording_msid", "received_at")
    )
    return (
        combined.groupBy("recording_msid")
        .agg(F.min("described_at").alias("described_at"))
        .subtract(known_tracks)
    )


def _with_release_time(listens: DataFrame, track_arrivals: DataFrame) -> DataFrame:
    received_at = F.min("received_at")
    described_at = F.min("described_at")
    released_at = F.when(
        described_at.isNotNull(), F.greatest(received_at, described_at)
    )
    return (
        join_dimension(
            listens,
            track_arrivals,
            "recording_msid",
            spread_by="listened_at",
            how="left",
        )
        .groupBy(*LISTENS.key)
        .agg(received_at.alias("received_at"), released_at.alias("released_at"))
    )
