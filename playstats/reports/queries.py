"""The standard reports exposed as named queries on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.functions.times import midnight
from playstats.operators.frames import union_all
from playstats.reports import export, standard
from playstats.scratch import scratch_folder
from playstats.sources.dataset import read_table, read_tables

# Maps report-specific columns to the common schema used to union all reports.
_COMMON_COLUMN_NAMES = {
    "user": "user_name",
    "date": "moment",
    "first_listen": "moment",
    "listen_count": "amount",
    "user_count": "amount",
    "number_of_listens": "amount",
    "number_active_users": "amount",
    "percentage_active_users": "percentage",
}


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten users with the most listens."""
    return standard.top_users(read_table(spark, folder, "listens"))


def users_on_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who listened on 2019-03-01."""
    return standard.users_on_day(read_table(spark, folder, "listens"))


def first_track_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first track that each user listened to."""
    return standard.first_track_per_user(
        *read_tables(spark, folder, "listens", "tracks")
    )


def top_days_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's top three days by listen count."""
    return standard.top_days_per_user(read_table(spark, folder, "listens"))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rolling seven-day active user count and its percentage of all users for each day."""
    return standard.rolling_active_users(read_table(spark, folder, "listens"))


def export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five reports as CSV, read them back as a consumer would, and return their union."""
    listens, tracks = read_tables(spark, folder, "listens", "tracks")
    reports = export.write_reports(listens, tracks, scratch_folder(spark, "reports"))
    combined = union_all(
        report.withColumnsRenamed(_COMMON_COLUMN_NAMES).withColumn(
            "report", F.lit(name)
        )
        for name, report in reports.items()
    )
    timestamp = midnight("moment").alias("moment")
    return combined.select(
        "report",
        "user_name",
        "recording_msid",
        "track_name",
        timestamp,
        "amount",
        "percentage",
    )
