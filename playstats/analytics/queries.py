"""Named queries that run each analysis against a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from playstats.analytics import (
    affinities,
    audience,
    charts,
    durations,
    estimates,
    habits,
)
from playstats.scratch import materialize, transient
from playstats.sources.dataset import read_table, read_tables


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-free daily series of listens, listeners, recordings and user growth."""
    return audience.daily_activity(read_table(spark, folder, "listens"))


def active_user_stickiness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact active users over four trailing periods, and the DAU/MAU ratio."""
    return audience.stickiness(read_table(spark, folder, "listens"))


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    return audience.retention_cohorts(read_table(spark, folder, "listens"))


def weekly_user_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each week's change in active users into new, retained, returned and lapsed users."""
    return audience.weekly_user_flow(read_table(spark, folder, "listens"))


def listening_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Count listens and listeners by weekday and hour."""
    return audience.listening_clock(read_table(spark, folder, "listens"))


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the user dimension that the data model lacks: volume, variety, and first and last activity."""
    return habits.user_summary(*read_tables(spark, folder, "listens", "tracks"))


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's longest and current streak of consecutive listening days."""
    return habits.streaks(read_table(spark, folder, "listens"))


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's listens, starting a new session after more than 30 minutes of inactivity."""
    return habits.sessions(read_table(spark, folder, "listens"))


def listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly listening time per user, inferring track durations from the gaps between listens."""
    return durations.listening_time(read_table(spark, folder, "listens"))


def monthly_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Count the recordings and artists that each user played for the first time in each month."""
    return habits.monthly_discovery(*read_tables(spark, folder, "listens", "tracks"))


def top_artists_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's five most played artists and their share of that user's listens."""
    return habits.top_artists_per_user(
        *read_tables(spark, folder, "listens", "tracks", "artists")
    )


def top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most played tracks with their artists and listener counts."""
    return charts.top_tracks(
        *read_tables(spark, folder, "listens", "tracks", "artists")
    )


@transient
def weekly_artist_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Return each week's top 20 artists by listener count, with their rank in the previous week."""
    return charts.weekly_artist_chart(
        *read_tables(spark, folder, "listens", "tracks", "artists")
    )


def release_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each release's mean completion rate and how many listeners played every track."""
    return charts.release_completion(
        *read_tables(spark, folder, "listens", "tracks", "releases")
    )


def monthly_tag_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each tag's monthly share of listens."""
    return charts.monthly_tag_shares(
        *read_tables(spark, folder, "listens", "track_tags")
    )


def work_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate listens by composition, across covers and medleys."""
    return charts.work_listens(
        *read_tables(spark, folder, "listens", "track_works", "works")
    )


def next_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three tracks most often played right after each track."""
    return affinities.next_tracks(read_table(spark, folder, "listens"))


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most similar artists for each artist, by Jaccard similarity of their fans."""
    return affinities.similar_artists(*read_tables(spark, folder, "listens", "tracks"))


def artist_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank artists by PageRank on the artist transition graph."""
    return affinities.artist_rank(*read_tables(spark, folder, "listens", "tracks"))


def artist_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster artists into communities that share many listeners internally and few externally."""
    return affinities.artist_communities(
        *read_tables(spark, folder, "listens", "tracks", "artists")
    )


def approx_similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of users with similar artist sets, such as users with similar tastes or duplicate accounts."""
    return affinities.similar_users(*read_tables(spark, folder, "listens", "tracks"))


def approx_rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rolling 7-day and 30-day active users from one stored sketch per day."""
    sketches = materialize(
        estimates.daily_user_sketches(read_table(spark, folder, "listens"))
    )
    return estimates.rolling_users_from_sketches(sketches)


def approx_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each artist's distinct listeners, per month and over all time."""
    return estimates.artist_listeners(*read_tables(spark, folder, "listens", "tracks"))


def approx_daily_listen_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly p50, p90 and p99 of listens per user-day."""
    return estimates.daily_listen_quantiles(read_table(spark, folder, "listens"))


def approx_heavy_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Find recordings that account for at least 0.1% of all listens."""
    return estimates.heavy_hitter_tracks(read_table(spark, folder, "listens"))
