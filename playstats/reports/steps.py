"""The individual steps of the standard reports, exposed as named queries on a dataset folder.

Use them to trace how a metric is computed. Most return an intermediate result using the same code as the reports.
The exceptions are ``date_bounds``, ``day_and_lookback`` and ``join_trailing_days``: they explicitly build the rolling
windows that are implicit in the active-user report's running sums.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.functions.numbers import percent
from playstats.functions.times import day_of
from playstats.model import LISTENS
from playstats.operators.calendar import fill_calendar
from playstats.operators.frames import total
from playstats.operators.joins import join_dimension
from playstats.operators.ranking import top
from playstats.reports import standard
from playstats.scratch import scratch_folder
from playstats.sources.csv_files import read_csv, write_csv
from playstats.sources.dataset import read_table, read_tables


def count_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count listens per user."""
    return standard.listens_per_user(read_table(spark, folder, "listens"))


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten users with the most listens, with their ranks."""
    return top(count_by_user(spark, folder), standard.top_users_order(), 10)


def filter_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listens on 2019-03-01."""
    return standard.listens_on(
        read_table(spark, folder, "listens"), standard.REPORT_DAY
    )


def count_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct users across all listens."""
    return standard.count_users(read_table(spark, folder, "listens"))


def join_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every listen of a known track, with the track name."""
    listens, tracks = read_tables(spark, folder, "listens", "tracks")
    joined = join_dimension(
        listens,
        tracks.select("recording_msid", "track_name"),
        "recording_msid",
        "listened_at",
    )
    return joined.select(*LISTENS.key, "track_name")


def earliest_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's earliest listen, whether or not its track is known."""
    return standard.get_first_listens(read_table(spark, folder, "listens")).select(
        *LISTENS.key
    )


def count_by_user_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count listens per user and day."""
    return standard.user_days(read_table(spark, folder, "listens"))


def top_n_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top three days by listen count, with their ranks."""
    return standard.get_top_days(count_by_user_day(spark, folder))


def sort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all user-days as in the top-days report: by user, then by listen count descending."""
    return standard.format_top_days_report(count_by_user_day(spark, folder))


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest listen dates."""
    first_day = day_of(F.min("listened_at"))
    last_day = day_of(F.max("listened_at"))
    return read_table(spark, folder, "listens").agg(
        first_day.alias("first_day"), last_day.alias("last_day")
    )


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Return every date from the first listen to the last."""
    return fill_calendar(
        read_table(spark, folder, "listens")
        .select(day_of("listened_at").alias("date"))
        .distinct()
    )


def day_and_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Return each date in the active-user report with the start date of its rolling window."""
    return date_spine(spark, folder).withColumn(
        "period_start", F.date_sub("date", standard.ACTIVE_PERIOD_DAYS - 1)
    )


def join_trailing_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users counted on each date of the active-user report, or one null-user row if there are none."""
    active_dates = F.explode(
        F.sequence("date", F.date_add("date", standard.ACTIVE_PERIOD_DAYS - 1))
    )
    active_users = (
        count_by_user_day(spark, folder)
        .select(active_dates.alias("date"), "user_name")
        .distinct()
    )
    counts = standard.active_users(count_by_user_day(spark, folder))
    # Joining from the date spine would shuffle each day's users into one task, so union the empty days instead.
    empty_days = counts.filter("active = 0").select("date", F.lit(None))
    return active_users.filter(F.col("date") <= total(counts, F.max("date"))).union(
        empty_days
    )


def count_distinct_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct user count per day, with 0 for days without listens."""
    return attach_total(spark, folder).drop("all_users")


def attach_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's user count alongside the all-time user count."""
    counts = standard.active_users(count_by_user_day(spark, folder), period_days=1)
    return counts.withColumnsRenamed({"active": "user_count", "all_time": "all_users"})


def percent_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's user count as a percentage of all users."""
    return attach_total(spark, folder).select(
        "date", percent("user_count", "all_users").alias("percent_of_users")
    )


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export all track names as CSV and read them back as a consumer would."""
    track_names = read_table(spark, folder, "tracks").select(
        "recording_msid", "track_name"
    )
    return read_csv(
        write_csv(track_names, scratch_folder(spark, "reports"), "track_names"),
        track_names.schema,
    )
