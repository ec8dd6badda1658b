"""Checks for anomalies in the stored listens that satisfy the primary key but distort the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.times import day_of
from playstats.model import CREATED_AT, LISTENS
from playstats.operators.calendar import fill_calendar
from playstats.operators.ranking import top_per_group
from playstats.operators.sequences import sliding_counts, with_previous


def near_duplicates(listens: DataFrame, within_seconds: int = 30) -> DataFrame:
    """Find duplicate submissions: listens within ``within_seconds`` of the user's previous listen of the recording."""
    partition_cols = ["user_name", "recording_msid"]
    lagged = with_previous(listens, partition_cols, "listened_at", [], within_seconds)
    return lagged.dropna(subset="previous").select(
        *LISTENS.key, F.col("previous.listened_at").alias("previous_at")
    )


def summarize_late_arrivals(listens: DataFrame, grace_days: int = 1) -> DataFrame:
    """Summarize late-arriving listens per load date, showing how far back reports must be restated."""
    is_late = F.col("delay") > grace_days
    # Null out the user for on-time listens, so they aggregate to a few rows per load before the shuffle.
    delays = (
        listens.withColumn(
            "delay", F.datediff(day_of(CREATED_AT), day_of("listened_at"))
        )
        .groupBy(
            day_of(CREATED_AT).alias("load_date"),
            "delay",
            F.when(is_late, F.col("user_name")).alias("user"),
        )
        .count()
    )
    return delays.groupBy("load_date").agg(
        F.sum("count").alias("listen_count"),
        F.sum(F.when(is_late, F.col("count")).otherwise(0)).alias("late_count"),
        F.count_distinct("user").alias("late_user_count"),
        F.count_distinct(F.when(is_late, F.col("delay"))).alias("restated_day_count"),
        F.max("delay").alias("max_delay_days"),
    )


def peak_listen_rate(listens: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Return each user's peak listen count over a sliding window, and the end of the first window to reach it.

    Far more listens than could be played in ``window_seconds`` indicate an automated account.
    """
    counts = sliding_counts(listens, "user_name", "listened_at", window_seconds)
    return top_per_group(
        counts, ["user_name"], [F.desc("count"), "listened_at"], 1
    ).select(
        "user_name",
        F.col("count").alias("peak_listens"),
        F.col("listened_at").alias("peak_end"),
    )


def find_volume_anomalies(
    listens: DataFrame, radius_days: int = 7, factor: float = 2
) -> DataFrame:
    """Find days whose listen count is far from the centered rolling median: lost or duplicate batches, or spikes.

    The ``finding`` is ``missing`` for zero listens, and ``low`` or ``high`` for a deviation beyond ``factor``.
    """
    daily_counts = listens.groupBy(day_of("listened_at").alias("date")).agg(
        F.count("*").alias("listen_count")
    )
    window = Window.orderBy("date").rowsBetween(-radius_days, radius_days)
    count = F.col("listen_count")
    median = F.col("usual_count")
    low_volume_label = F.when(count == 0, "missing").otherwise("low")
    finding = F.when(count * factor < median, low_volume_label).when(
        count > median * factor, "high"
    )
    series = fill_calendar(daily_counts).withColumn(
        "usual_count", F.percentile("listen_count", 0.5).over(window)
    )
    return series.withColumn("finding", finding).dropna(subset="finding")
