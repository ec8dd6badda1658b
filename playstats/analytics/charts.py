"""Charts and listen aggregates by track, artist, release, tag and composition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.analytics.plays import (
    artist_plays,
    audiences,
    join_track_plays,
    track_plays,
    with_artist_name,
)
from playstats.functions.numbers import or_zero, percent
from playstats.functions.times import month_of, week_of
from playstats.operators.frames import total
from playstats.operators.joins import join_dimension
from playstats.operators.ranking import top, top_per_group
from playstats.scratch import materialize, transient


def top_tracks(
    listens: DataFrame, tracks: DataFrame, artists: DataFrame, k: int = 100
) -> DataFrame:
    """Return the ``k`` most played tracks, breaking ties by most listeners, then by lowest key.

    Counting distinct listeners is expensive, so tracks with fewer listens than the ``k``-th are pruned first.
    """
    counts = (
        listens.groupBy("recording_msid")
        .count()
        .join(tracks, "recording_msid", "left_semi")
    )
    min_listens = total(counts.orderBy(F.desc("count")).limit(k), F.min("count"))
    candidates = materialize(
        counts.filter(F.col("count") >= min_listens).select("recording_msid")
    )
    candidate_listens = join_dimension(
        listens, candidates, "recording_msid", spread_by="listened_at"
    )
    track_stats = audiences(track_plays(candidate_listens), "recording_msid").join(
        tracks, "recording_msid"
    )
    chart = top(
        track_stats,
        [F.desc("listen_count"), F.desc("listener_count"), "recording_msid"],
        k,
    )
    columns = (
        "position",
        "recording_msid",
        "track_name",
        "artist_name",
        "listen_count",
        "listener_count",
    )
    return with_artist_name(chart, artists).select(*columns).orderBy("position")


def weekly_artist_chart(
    listens: DataFrame, tracks: DataFrame, artists: DataFrame, k: int = 20
) -> DataFrame:
    """Return each week's top ``k`` artists by listener count, with their overall rank in the previous week.

    Ranking all artists of a week would sort them in a single task. Instead, the previous rank is computed by
    counting the artists that ranked at least as high, which runs in parallel.
    """
    plays = artist_plays(listens, tracks, week_of("listened_at").alias("week_start"))
    sort_key = F.struct(-F.col("listener_count"), -F.col("listen_count"), "artist_msid")
    weekly_stats = materialize(
        audiences(plays, "week_start", "artist_msid")
    ).withColumn("standing", sort_key)
    order_by = [F.desc("listener_count"), F.desc("listen_count"), "artist_msid"]
    chart = top_per_group(weekly_stats.drop("standing"), ["week_start"], order_by, k)

    # Both broadcasts hold at most k rows per calendar week.
    previous_week_keys = chart.select(
        F.date_sub("week_start", 7).alias("week_start"), "artist_msid"
    )
    previous_week_stats = weekly_stats.join(
        F.broadcast(previous_week_keys), ["week_start", "artist_msid"]
    )
    previous_ranks = (
        weekly_stats.select("week_start", F.col("standing").alias("rival"))
        .join(F.broadcast(previous_week_stats), "week_start")
        .filter(F.col("rival") <= F.col("standing"))
        .groupBy(F.date_add("week_start", 7).alias("week_start"), "artist_msid")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    return with_artist_name(
        chart.join(previous_ranks, ["week_start", "artist_msid"], "left"), artists
    ).select(
        "week_start",
        "position",
        "artist_msid",
        "artist_name",
        "listener_count",
        "listen_count",
        "previous_position",
    )


def release_completion(
    listens: DataFrame, tracks: DataFrame, releases: DataFrame
) -> DataFrame:
    """Compute each multi-track release's mean completion rate and how many listeners played every track."""
    release_tracks = tracks.select("recording_msid", "release_msid").dropna()
    multi_track_releases = releases.join(
        release_tracks.groupBy("release_msid")
        .agg(F.count("*").alias("track_count"))
        .filter("track_count > 1"),
        "release_msid",
    )
    # Pre-aggregate listeners into a histogram per release before joining to the release's track count.
    histogram = (
        join_track_plays(listens, release_tracks)
        .groupBy("release_msid", "user_name")
        .agg(F.count("*").alias("tracks_heard"))
        .groupBy("release_msid", "tracks_heard")
        .agg(F.count("*").alias("listeners"))
    )
    listeners = F.coalesce("listeners", F.lit(0))
    tracks_heard = F.col("tracks_heard")
    complete_listeners = F.when(
        tracks_heard == F.col("track_count"), listeners
    ).otherwise(0)
    mean_percent = percent(
        F.sum(listeners * tracks_heard), F.sum(listeners) * F.col("track_count")
    )
    return (
        multi_track_releases.join(histogram, "release_msid", "left")
        .groupBy("release_msid", "release_name", "track_count")
        .agg(
            F.sum(listeners).alias("listener_count"),
            F.sum(complete_listeners).alias("complete_listener_count"),
            mean_percent.alias("mean_percent_heard"),
        )
    )


def monthly_tag_shares(listens: DataFrame, track_tags: DataFrame) -> DataFrame:
    """Compute each tag's monthly listens, listeners and share of all listens, plus its previous month's listens."""
    month = month_of("listened_at").alias("listen_month")
    tag_stats = (
        join_track_plays(listens, track_tags.select("recording_msid", "tag"), month)
        .groupBy("listen_month", "tag")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.count_distinct("user_name").alias("listener_count"),
        )
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_totals = F.broadcast(
        listens.groupBy(month).agg(F.count("*").alias("month_total"))
    )
    month_number = F.year("listen_month") * 12 + F.month("listen_month")
    previous_month_window = (
        Window.partitionBy("tag").orderBy(month_number).rangeBetween(-1, -1)
    )
    return tag_stats.join(monthly_totals, "listen_month").select(
        *tag_stats.columns,
        percent("listen_count", "month_total").alias("percent_of_month"),
        F.coalesce(F.sum("listen_count").over(previous_month_window), F.lit(0)).alias(
            "previous_count"
        ),
    )


@transient
def work_listens(
    listens: DataFrame, track_works: DataFrame, works: DataFrame
) -> DataFrame:
    """Aggregate listens by composition. ``split_listens`` divides each medley listen evenly among its works."""
    medleys = (
        track_works.groupBy("recording_msid")
        .agg(F.count("*").alias("works"))
        .filter("works > 1")
    )
    share = (1 / F.coalesce("works", F.lit(1))).alias("share")
    work_shares = track_works.join(medleys, "recording_msid", "left").select(
        "recording_msid", "work_mbid", share
    )
    work_stats = (
        join_track_plays(listens, materialize(work_shares))
        .groupBy("work_mbid")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.count_distinct("user_name").alias("listener_count"),
            F.sum(F.col("listen_count") * F.col("share")).alias("split_listens"),
        )
    )
    recording_counts = track_works.groupBy("work_mbid").agg(
        F.count("*").alias("recording_count")
    )
    metric_columns = (
        "recording_count",
        "listen_count",
        "listener_count",
        "split_listens",
    )
    return (
        works.join(recording_counts, "work_mbid", "left")
        .join(work_stats, "work_mbid", "left")
        .select("work_mbid", *map(or_zero, metric_columns))
    )


def artist_totals(
    listens: DataFrame, tracks: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return the track count and listen count for every artist, both defaulting to 0."""
    artist_stats = (
        tracks.join(listens.groupBy("recording_msid").count(), "recording_msid", "left")
        .groupBy("artist_msid")
        .agg(F.count("*").alias("track_count"), F.sum("count").alias("listen_count"))
    )
    return artists.join(artist_stats, "artist_msid", "left").select(
        "artist_msid", "artist_name", or_zero("track_count"), or_zero("listen_count")
    )
