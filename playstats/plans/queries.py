"""The scheduled jobs as named queries on a dataset folder. Their outputs are written to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from playstats.ingest.pending import rehearsal
from playstats.model import LISTENS
from playstats.plans import publishing, whole_run
from playstats.plans.refresh import ActiveUsersReport, UserDaysTable
from playstats.plans.track_history import TrackHistory
from playstats.reports.standard import user_days
from playstats.scratch import scratch_folder
from playstats.sources.dataset import SANDBOX_LOAD_TIME, read_table, read_tables
from playstats.sources.history import filter_new_listens
from playstats.sources.monthly import rewrite_months


def ingest_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived lines into an empty store, export all reports, and return the active-user report."""
    with rehearsal(spark, folder) as (input_path, store):
        paths = (input_path, store.location.path, scratch_folder(spark, "reports").path)
        return whole_run.ingest_and_report(spark, *paths, SANDBOX_LOAD_TIME)[
            "daily_active_users"
        ]


def refresh_user_days(spark: SparkSession, folder: str) -> DataFrame:
    """Build the listen counts per user and day, merge in the incoming listens, and return the changed rows."""
    history, incoming = _read_history_and_arrivals(spark, folder)
    table = UserDaysTable(scratch_folder(spark, "summaries"))
    table.build(history)
    return table.refresh(
        history.union(filter_new_listens(incoming, history).distinct()), incoming
    )


def refresh_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build the seven-day active-user report, refresh it with the incoming listens, and return old and new counts."""
    history, incoming = _read_history_and_arrivals(spark, folder)
    report = ActiveUsersReport(scratch_folder(spark, "summaries"))
    report.build(user_days(history))
    return report.refresh(incoming)


def track_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Store each track's metadata as its first version, merge in the incoming tracks, and return all versions."""
    history = TrackHistory(scratch_folder(spark, "history"))
    history.build(read_table(spark, folder, "tracks"))
    history.merge(read_table(spark, folder, "incoming_tracks"))
    return history.read()


def partition_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the listens into compacted monthly partitions, and return statistics for each partition."""
    target = scratch_folder(spark, "listens")
    rewrite_months(read_table(spark, folder, "listens"), target)
    return publishing.describe_months(target)


def listen_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a denormalized table of the listens with their track, artist, release and tags."""
    details = publishing.build_track_details(
        *read_tables(spark, folder, "tracks", "artists", "releases", "track_tags")
    )
    listens = read_table(spark, folder, "listens")
    return publishing.publish_listen_history(
        listens, details, scratch_folder(spark, "published")
    )


def _read_history_and_arrivals(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [
        df.select(*LISTENS.key).dropna()
        for df in read_tables(spark, folder, "listens", "incoming_listens")
    ]
