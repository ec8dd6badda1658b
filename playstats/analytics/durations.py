"""Listening time. The data model has no track durations, so they are inferred from the gaps between listens."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.analytics.plays import SESSION_GAP_SECONDS
from playstats.functions.times import elapsed_seconds, month_of
from playstats.operators.frames import total, union_all
from playstats.operators.joins import join_dimension
from playstats.operators.sequences import crowded_slices, with_previous
from playstats.scratch import materialize, transient


@transient
def listening_time(
    listens: DataFrame, longest_gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute ``listen_count``, ``measured_count`` and ``listening_seconds`` per user and ``listen_month``.

    A listen is measured if the user's next listen follows within ``longest_gap`` whole seconds, and that gap is its
    duration. Other durations are imputed with the recording's median positive gap, falling back to the global
    median and then to 0.
    """
    gaps = materialize(_with_measured_gaps(listens, longest_gap))
    histogram = gaps.filter("gap > 0").groupBy("recording_msid", "gap").count()
    global_median = _lower_median(
        histogram.groupBy("gap").agg(F.sum("count").alias("count"))
    ).toDF("usual")
    # Materialize the per-recording and global medians in one job so they share the histogram's scan and shuffle.
    medians = materialize(
        union_all([_lower_median(histogram, "recording_msid"), global_median])
    )
    durations = medians.drop("usual").dropna()
    default_duration = total(medians, F.max("usual"))

    # Measured listens need no duration lookup, so a null key collapses them to one row per user and month.
    lookup_key = F.when(F.isnull("gap"), F.col("recording_msid")).alias(
        "recording_msid"
    )
    plays = gaps.groupBy("user_name", "listen_month", lookup_key).agg(
        F.count("*").alias("listens"),
        F.count("gap").alias("measured"),
        F.sum("gap").alias("seconds"),
    )
    plays_with_durations = join_dimension(
        materialize(plays),
        durations,
        "recording_msid",
        spread_by="user_name",
        how="left",
    )
    imputed_seconds = (F.col("listens") - F.col("measured")) * F.coalesce(
        "length", default_duration, F.lit(0)
    )
    return (
        plays_with_durations.withColumn(
            "seconds", F.zeroifnull("seconds") + imputed_seconds
        )
        .groupBy("user_name", "listen_month")
        .agg(
            F.sum("listens").alias("listen_count"),
            F.sum("measured").alias("measured_count"),
            F.sum("seconds").alias("listening_seconds"),
        )
    )


def _with_measured_gaps(listens: DataFrame, longest_gap: int) -> DataFrame:
    """Return each listen's user, month, recording and ``gap`` to the next listen (null if unmeasured)."""
    sequence_args = (listens, ["user_name"], "listened_at")
    listen_pairs = with_previous(
        *sequence_args,
        ["recording_msid"],
        longest_gap + 1,
        crowded=crowded_slices(*sequence_args),
        reverse=True,
        keep_untimed=True
    ).withColumnRenamed("previous", "next")
    gap_seconds = F.floor(
        elapsed_seconds("next.listened_at") - elapsed_seconds("listened_at")
    ).cast("long")
    return listen_pairs.withColumn("seconds", gap_seconds).select(
        "user_name",
        month_of("listened_at").alias("listen_month"),
        "recording_msid",
        F.when(F.col("seconds") <= longest_gap, F.col("seconds")).alias("gap"),
    )


def _lower_median(histogram: DataFrame, *group_columns: str) -> DataFrame:
    """Return each group's lower median ``gap`` as ``length``. Windows hold at most one row per whole-second gap."""
    window = Window.partitionBy(*group_columns)
    at_or_above_median = 2 * F.sum("count").over(window.orderBy("gap")) >= F.sum(
        "count"
    ).over(window)
    return (
        histogram.withColumn("upper", at_or_above_median)
        .filter("upper")
        .groupBy(*group_columns)
        .agg(F.min("gap").alias("length"))
    )
