"""Per-user listening metrics: volume, variety, streaks, sessions and favourites."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.analytics.plays import (
    SESSION_GAP_SECONDS,
    track_artist_mapping,
    artist_plays,
    join_track_plays,
    with_artist_name,
)
from playstats.functions.numbers import percent
from playstats.functions.times import day_of, month_of, time_slot
from playstats.operators.frames import total
from playstats.operators.ranking import top_per_group
from playstats.operators.sequences import number_sessions, slot_spans
from playstats.reports.standard import user_days


def user_summary(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return one row per user with listening volume, variety, and first and last activity."""
    activity = listens.groupBy("user_name").agg(
        F.count("*").alias("listen_count"),
        F.count_distinct(day_of("listened_at")).alias("active_days"),
        F.min("listened_at").alias("first_listen"),
        F.max("listened_at").alias("last_listen"),
    )
    distinct_counts = (
        join_track_plays(listens, track_artist_mapping(tracks), how="left")
        .groupBy("user_name")
        .agg(
            F.count("*").alias("recording_count"),
            F.count_distinct("artist_msid").alias("artist_count"),
        )
    )
    return activity.join(distinct_counts, "user_name").select(
        "user_name",
        "listen_count",
        "active_days",
        "recording_count",
        "artist_count",
        "first_listen",
        "last_listen",
        percent("listen_count", total(listens, F.count("*"))).alias(
            "percent_of_listens"
        ),
    )


def streaks(listens: DataFrame) -> DataFrame:
    """Summarise each user's streaks of consecutive listening days: the count, the longest and the current one."""
    day_number = F.row_number().over(Window.partitionBy("user_name").orderBy("date"))
    # Gaps and islands: within a streak the date and row number both increase by one, so their difference is its key.
    user_streaks = (
        user_days(listens)
        .withColumn("run", F.unix_date("date") - day_number)
        .groupBy("user_name", "run")
        .agg(
            F.min("date").alias("start"),
            F.max("date").alias("end"),
            F.count("*").cast("int").alias("days"),
        )
    )
    streak_stats = user_streaks.groupBy("user_name").agg(
        F.count("*").alias("streak_count"),
        F.max("days").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("days"), "start")).alias("longest_start"),
        F.max_by("days", "end").alias("latest_days"),
        F.max("end").alias("latest_end"),
    )
    is_current = F.col("latest_end") == total(listens, day_of(F.max("listened_at")))
    current_days = F.when(is_current, F.col("latest_days")).otherwise(0)
    return streak_stats.withColumn("current_days", current_days).drop(
        "latest_days", "latest_end"
    )


def sessions(listens: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize each user's listens, starting a new session after more than ``gap_seconds`` of inactivity.

    Sessions are numbered on one row per user and time slot. Listens are never sorted by user: they are joined
    to their slot's session number and aggregated, so even a very long session is distributed across tasks.
    """
    spans = slot_spans(listens, "user_name", "listened_at", gap_seconds)
    session_numbers = number_sessions(spans, "user_name", gap_seconds).select(
        "user_name", "slot", "session_no"
    )
    session_recordings = (
        listens.withColumn("slot", time_slot("listened_at", gap_seconds))
        .join(session_numbers, ["user_name", "slot"])
        .groupBy("user_name", "session_no", "recording_msid")
        .agg(
            F.min("listened_at").alias("first"),
            F.max("listened_at").alias("last"),
            F.count("*").alias("plays"),
        )
    )
    return session_recordings.groupBy("user_name", "session_no").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("plays").alias("listen_count"),
        F.count("*").alias("recording_count"),
        F.min(F.struct("first", "recording_msid"))["recording_msid"].alias(
            "opening_recording_msid"
        ),
    )


def monthly_discovery(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Count the recordings and artists that each user played for the first time in each month."""

    def is_first_month(item_column: str) -> Column:
        return F.col("listen_month") == F.min("listen_month").over(
            Window.partitionBy("user_name", item_column)
        )

    artist_stats = (
        join_track_plays(
            listens,
            track_artist_mapping(tracks),
            month_of("listened_at").alias("listen_month"),
        )
        .withColumn("is_new", is_first_month("recording_msid"))
        .groupBy("user_name", "listen_month", "artist_msid")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.count("*").alias("recording_count"),
            F.count_if("is_new").alias("new_recording_count"),
        )
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("listen_count", "recording_count", "new_recording_count")
    ]
    repeat_count = F.col("listen_count") - F.col("new_recording_count")
    return (
        artist_stats.withColumn("is_new", is_first_month("artist_msid"))
        .groupBy("user_name", "listen_month")
        .agg(*sum_exprs, F.count_if("is_new").alias("new_artist_count"))
        .withColumn("repeat_percent", percent(repeat_count, "listen_count"))
    )


def favourite_artists(plays: DataFrame, n: int) -> DataFrame:
    """Select each user's top ``n`` artists from play counts per user and artist, breaking ties by lowest key."""
    return top_per_group(
        plays, ["user_name"], [F.desc("listen_count"), "artist_msid"], n
    )


def top_artists_per_user(
    listens: DataFrame, tracks: DataFrame, artists: DataFrame, n: int = 5
) -> DataFrame:
    """Return each user's ``n`` most played artists, with their share of the user's listens."""
    plays = artist_plays(listens, tracks)
    user_totals = plays.groupBy("user_name").agg(
        F.sum("listen_count").alias("user_total")
    )
    return with_artist_name(
        favourite_artists(plays, n).join(user_totals, "user_name"), artists
    ).select(
        "user_name",
        "position",
        "artist_msid",
        "artist_name",
        "listen_count",
        percent("listen_count", "user_total").alias("percent_of_user"),
    )
