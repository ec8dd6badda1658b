"""Export the standard reports as CSV."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.files import Location
from playstats.model import LISTENS, TRACKS
from playstats.reports import standard
from playstats.scratch import materialize, temporary_folder
from playstats.session import run_concurrently
from playstats.sources.csv_files import read_csv, write_csv
from playstats.sources.store import Store


def export_reports(
    spark: SparkSession, store_location: str, output_folder: str
) -> dict[str, DataFrame]:
    """Write the five standard reports for a store to a folder, overwriting any previous versions.

    Returns DataFrames backed by the written files, keyed by report name.
    """
    store = Store(spark, store_location)
    return write_reports(
        store.read(LISTENS), store.read(TRACKS), Location(spark, output_folder)
    )


def write_reports(
    listens: DataFrame, tracks: DataFrame, output: Location
) -> dict[str, DataFrame]:
    """Write the same reports as ``export_reports``, from DataFrames instead of a store.

    Four of the reports only need listen counts per user and day, so that aggregate is computed once.
    """
    with temporary_folder(output.spark) as temp_folder:
        user_days, first_tracks = run_concurrently(
            output.spark,
            [
                partial(materialize, standard.user_days(listens), temp_folder),
                partial(standard.first_track_per_user, listens, tracks),
            ],
        )
        user_totals = user_days.groupBy("user_name").agg(
            F.sum("listen_count").alias("listen_count")
        )
        # Downstream consumers depend on these report names.
        reports = {
            "top_10_users": standard.get_top_users(user_totals),
            "users_march_1_2019": standard.count_users(
                user_days.filter(F.col("date") == standard.REPORT_DAY)
            ),
            "first_song_per_user": first_tracks,
            "top_3_days_per_user": standard.format_top_days_report(
                standard.get_top_days(user_days)
            ),
            "daily_active_users": standard.format_active_users_report(
                standard.active_users(user_days)
            ),
        }
        run_concurrently(
            output.spark,
            [
                partial(write_csv, report, output, name)
                for name, report in reports.items()
            ],
        )
    return {
        name: read_csv(output / name, report.schema) for name, report in reports.items()
    }
