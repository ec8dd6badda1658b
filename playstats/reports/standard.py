"""The five standard reports. User names are matched exactly, and ties are broken deterministically."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.functions.numbers import percent
from playstats.functions.times import day_of, in_date_range, midnight
from playstats.operators.calendar import rolling_distinct_count
from playstats.operators.keys import drop_orphans
from playstats.operators.ranking import top_per_group

REPORT_DAY = date(2019, 3, 1)
ACTIVE_PERIOD_DAYS = 7


def listens_per_user(listens: DataFrame) -> DataFrame:
    """Return the ``listen_count`` for each ``user_name``."""
    return listens.groupBy("user_name").agg(F.count("*").alias("listen_count"))


def user_days(listens: DataFrame) -> DataFrame:
    """Return the ``listen_count`` for each ``user_name`` and ``date`` with at least one listen."""
    by_user_day = listens.groupBy("user_name", day_of("listened_at").alias("date"))
    return by_user_day.agg(F.count("*").alias("listen_count"))


def listens_on(listens: DataFrame, day: date) -> DataFrame:
    """Filter listens to one calendar day."""
    return listens.filter(in_date_range("listened_at", day, day))


def count_users(listens: DataFrame) -> DataFrame:
    """Return a single row with the exact number of distinct users as ``user_count``."""
    return listens.agg(F.count_distinct("user_name").alias("user_count"))


def top_users_order() -> list[Column]:
    """Return the sort order for ranking users: ``listen_count`` descending, then ``user_name`` ascending."""
    return [F.desc("listen_count"), F.asc("user_name")]


def get_top_users(user_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by ``listen_count``, in rank order."""
    return user_totals.orderBy(top_users_order()).limit(k)


def get_top_days(daily_counts: DataFrame, n: int = 3) -> DataFrame:
    """Return each user's top ``n`` days by ``listen_count``, ranked in ``position``. Ties go to the earlier date."""
    return top_per_group(
        daily_counts, ["user_name"], [F.desc("listen_count"), "date"], n
    )


def active_users(
    daily_counts: DataFrame, period_days: int = ACTIVE_PERIOD_DAYS
) -> DataFrame:
    """Aggregate user-days into a gap-free ``date`` series of rolling ``active`` and ``all_time`` user counts."""
    return rolling_distinct_count(daily_counts, "user_name", {"active": period_days})


def get_first_listens(listens: DataFrame) -> DataFrame:
    """Return each user's earliest listen, breaking ties by the lowest ``recording_msid``."""
    return top_per_group(
        listens, ["user_name"], ["listened_at", "recording_msid"], 1
    ).drop("position")


def with_track_names(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add ``track_name``. Rows whose recording is not in ``tracks`` are dropped."""
    return listens.join(tracks.select("recording_msid", "track_name"), "recording_msid")


def top_users(listens: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` users with the most listens."""
    return get_top_users(listens_per_user(listens), k)


def users_on_day(listens: DataFrame, day: date = REPORT_DAY) -> DataFrame:
    """Return a single row with the number of users who listened on ``day``."""
    return count_users(listens_on(listens, day))


def first_track_per_user(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return each user's earliest listen of a known track. Track names are joined last, to one row per user."""
    first_listens = get_first_listens(
        drop_orphans(listens, tracks, "recording_msid", spread_by="listened_at")
    )
    return with_track_names(first_listens, tracks).select(
        "user_name",
        "recording_msid",
        "track_name",
        F.col("listened_at").alias("first_listen"),
    )


def top_days_per_user(listens: DataFrame, n: int = 3) -> DataFrame:
    """Return each user's top ``n`` days by listen count."""
    return format_top_days_report(get_top_days(user_days(listens), n))


def format_top_days_report(daily_counts: DataFrame) -> DataFrame:
    """Apply the top-days report's schema and sort order to user-day counts."""
    report = daily_counts.select(
        F.col("user_name").alias("user"),
        F.col("listen_count").alias("number_of_listens"),
        "date",
    )
    return report.orderBy("user", F.desc("number_of_listens"), "date")


def rolling_active_users(
    listens: DataFrame, period_days: int = ACTIVE_PERIOD_DAYS
) -> DataFrame:
    """Return the count and percentage of users active in the rolling window ending on each day."""
    return format_active_users_report(active_users(user_days(listens), period_days))


def format_active_users_report(counts: DataFrame, *extra_cols: str) -> DataFrame:
    """Apply the active-user report's schema and sort order to a series of ``date``, ``active`` and ``all_time``."""
    return counts.select(
        midnight("date").alias("date"),
        *extra_cols,
        F.col("active").alias("number_active_users"),
        percent("active", "all_time").alias("percentage_active_users"),
    ).orderBy("date")
