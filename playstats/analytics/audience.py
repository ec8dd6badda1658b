"""Audience metrics over time: active users, growth, retention and hourly activity.

Listens are first aggregated to one row per user and day or week. A per-user window partition is then bounded
by the number of days or weeks, regardless of that user's listen count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.numbers import or_zero, percent
from playstats.functions.times import day_of, week_of
from playstats.operators.calendar import (
    fill_calendar,
    over_series,
    running_total,
    rolling_distinct_count,
)
from playstats.reports.standard import user_days


def daily_activity(listens: DataFrame) -> DataFrame:
    """Return a gap-free daily series of listens, listeners, recordings, new users and cumulative users."""
    is_first_day = (
        F.row_number().over(Window.partitionBy("user_name").orderBy("date")) == 1
    )
    daily_users = (
        user_days(listens)
        .withColumn("is_first_day", is_first_day)
        .groupBy("date")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.count("*").alias("user_count"),
            F.count_if("is_first_day").alias("new_user_count"),
        )
    )
    daily_recordings = listens.groupBy(day_of("listened_at").alias("date")).agg(
        F.count_distinct("recording_msid").alias("recording_count")
    )
    series = daily_users.join(daily_recordings, "date").select(
        "date", "listen_count", "user_count", "recording_count", "new_user_count"
    )
    return fill_calendar(series).withColumn(
        "users_to_date", running_total("new_user_count")
    )


def stickiness(listens: DataFrame) -> DataFrame:
    """Compute exact active users over 1, 7, 30 and 90 trailing days, and the DAU/MAU ratio."""
    periods = {f"users_{days}d": days for days in (1, 7, 30, 90)}
    counts = rolling_distinct_count(user_days(listens), "user_name", periods)
    return counts.select(
        "date", *periods, F.try_divide("users_1d", "users_30d").alias("stickiness")
    )


def retention_cohorts(listens: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort, from its first active week to the last week in the data."""
    week_offset = (
        (F.datediff("week_start", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    cohorts = (
        _weekly_active_users(listens)
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("user_name"))
        )
        .groupBy("cohort_week", "week_start")
        .count()
        .groupBy("cohort_week")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week_start", "count"))).alias(
                "users_by_week"
            ),
            F.max("week_start").alias("last_week"),
        )
        .withColumn("last_week", over_series(F.max("last_week")))
    )
    weeks = F.sequence("cohort_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    users_by_week = F.col("users_by_week")
    return (
        cohorts.withColumn("week_start", F.explode(weeks))
        .select(
            "cohort_week",
            week_offset,
            users_by_week[F.col("cohort_week")].alias("cohort_size"),
            F.coalesce(users_by_week[F.col("week_start")], F.lit(0)).alias(
                "active_users"
            ),
        )
        .withColumn("retention_percent", percent("active_users", "cohort_size"))
    )


def weekly_user_flow(listens: DataFrame) -> DataFrame:
    """Split weekly active users into new, retained and returned, and count users lapsed since the previous week."""
    previous_active_week = F.lag("week_start").over(
        Window.partitionBy("user_name").orderBy("week_start")
    )
    gap_days = F.col("days_away")
    weekly_counts = (
        _weekly_active_users(listens)
        .withColumn("days_away", F.datediff("week_start", previous_active_week))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap_days.isNull()).alias("new_users"),
            F.count_if(gap_days == 7).alias("retained_users"),
            F.count_if(gap_days > 7).alias("returned_users"),
        )
    )
    previous_active_users = F.lag("active_users", default=0).over(
        Window.orderBy("week_start")
    )
    series = fill_calendar(weekly_counts, "week_start", step_days=7)
    return series.withColumn(
        "lapsed_users", previous_active_users - F.col("retained_users")
    )


def listening_clock(listens: DataFrame) -> DataFrame:
    """Count listens and listeners for each of the 168 hours of the week, in UTC. Monday is weekday 1."""
    hour_of_week = (
        F.weekday(day_of("listened_at")) * 24 + F.hour("listened_at")
    ).alias("hour")
    hourly_counts = listens.groupBy(hour_of_week).agg(
        F.count("*").alias("listen_count"),
        F.count_distinct("user_name").alias("user_count"),
    )
    all_hours = listens.sparkSession.range(0, 7 * 24, numPartitions=1).select(
        F.col("id").cast("int").alias("hour")
    )
    series = all_hours.join(F.broadcast(hourly_counts), "hour", "left").select(
        ((F.col("hour") / 24).cast("int") + 1).alias("weekday"),
        (F.col("hour") % 24).alias("hour_of_day"),
        or_zero("listen_count"),
        or_zero("user_count"),
    )
    return series.withColumn(
        "percent_of_listens",
        percent("listen_count", over_series(F.sum("listen_count"))),
    )


def _weekly_active_users(listens: DataFrame) -> DataFrame:
    return listens.select(
        "user_name", week_of("listened_at").alias("week_start")
    ).distinct()
