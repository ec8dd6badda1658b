"""Streaming jobs exposed as named queries on a dataset folder.

Each query replays the dataset's archived input in several micro-batches, stopping and restarting once, and returns
the job's final stored result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playstats.analytics.charts import artist_totals
from playstats.model import ARTISTS, LISTENS, TRACKS
from playstats.scratch import scratch_folder, temporary_folder
from playstats.sources.dataset import (
    SANDBOX_LOAD_TIME,
    read_table,
    read_tables,
    sandbox_store,
)
from playstats.sources.event_files import write_lines
from playstats.streaming import loading, reports
from playstats.streaming.job import FeedJob
from playstats.streaming.replay import BATCHES, Replay, replay_feeds, run_with_restart


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archived lines into an empty store, and return track and listen totals per artist."""
    lines = read_table(spark, folder, "listen_lines")
    store = sandbox_store(spark, folder)
    with temporary_folder(spark) as temp_folder:
        replay = Replay(
            temp_folder,
            lambda path: write_lines(lines, path, "line_no", multiple_of=BATCHES),
        )
        paths = (
            replay.inbox.path,
            store.location.path,
            (temp_folder / "progress").path,
        )
        start = partial(
            loading.load_arriving_files,
            spark,
            *paths,
            replay.files_per_batch,
            load_time=SANDBOX_LOAD_TIME
        )
        run_with_restart([replay], lambda: start().awaitTermination())
    return artist_totals(store.read(LISTENS), store.read(TRACKS), store.read(ARTISTS))


def stream_new_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's listens that are not already in the store, each written exactly once."""
    return _replay(spark, folder, loading.NewListens, "listens")


def stream_held_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's listens of unknown tracks, marked as held, or as released once track metadata has arrived."""
    job = loading.HeldListens(
        spark, _job_location(spark), read_table(spark, folder, "tracks")
    )
    return replay_feeds(
        job, *read_tables(spark, folder, "incoming_listens", "incoming_tracks")
    )


def stream_top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten users by listen count across the stored history and the feed."""
    return _replay(spark, folder, reports.TopUsers, "listens")


def stream_first_track(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's first track in the feed, updated whenever an earlier listen arrives."""
    return _replay(spark, folder, reports.FirstTracks, "tracks")


def stream_top_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top three days by listen count in the feed."""
    return _replay(spark, folder, reports.TopDays)


def stream_rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's daily and rolling seven-day active users, restating past days for late-arriving listens."""
    return _replay(spark, folder, reports.ActiveUsers)


def stream_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the feed's listens, extending and merging sessions as late listens arrive."""
    return _replay(spark, folder, reports.Sessions)


def stream_daily_artist_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Count the feed's listens per artist and day, and how many of them arrived more than a day late."""
    return _replay(spark, folder, reports.ArtistPlays, "tracks")


def _job_location(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream").path


def _replay(
    spark: SparkSession, folder: str, job_type: type[FeedJob], *lookup_tables: str
) -> DataFrame:
    job = job_type(
        spark, _job_location(spark), *read_tables(spark, folder, *lookup_tables)
    )
    return replay_feeds(job, read_table(spark, folder, "incoming_listens"))
