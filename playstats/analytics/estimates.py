"""Approximate aggregations using mergeable sketches, for when exact results would shuffle too much data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.analytics.plays import with_artist_msid
from playstats.functions.times import day_of, month_of
from playstats.operators.frames import total
from playstats.reports.standard import user_days
from playstats.scratch import materialize

# HyperLogLog with 2**14 registers: at most about 16 kB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def daily_user_sketches(listens: DataFrame) -> DataFrame:
    """Build one HLL sketch of ``users`` per ``date``. Sketches from later loads can be appended to stored ones."""
    return listens.groupBy(day_of("listened_at").alias("date")).agg(
        _user_sketch().alias("users")
    )


def rolling_users_from_sketches(
    sketches: DataFrame, periods: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate ``users_<n>d`` for every day and each period of ``n`` trailing days, from sketches alone."""
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    exploded_sketches = sketches.withColumn("age", day_offsets).withColumn(
        "date", F.date_add("date", "age")
    )
    estimates = exploded_sketches.groupBy("date").agg(
        *[
            _estimate_distinct_count(F.when(F.col("age") < days, F.col("users"))).alias(
                f"users_{days}d"
            )
            for days in periods
        ]
    )
    calendar = sketches.select(
        F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date")
    )
    return calendar.join(estimates, "date", "left").fillna(0)


def artist_listeners(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return exact listens and estimated distinct listeners per artist and ``period`` (each month, plus ``all``)."""
    monthly_sketches = (
        with_artist_msid(listens, tracks)
        .groupBy("artist_msid", month_of("listened_at").alias("month"))
        .agg(F.count("*").alias("listen_count"), _user_sketch().alias("users"))
    )
    periods = F.array(
        F.col("month").cast("string").substr(1, len("yyyy-MM")), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("artist_msid", "period")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            _estimate_distinct_count(F.col("users")).alias("listener_estimate"),
        )
    )


def daily_listen_quantiles(listens: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate monthly p50, p90 and p99 of listens per user-day, with a relative rank error of ``1 / accuracy``."""
    quantiles = F.percentile_approx("listen_count", [0.5, 0.9, 0.99], accuracy)
    return (
        user_days(listens)
        .groupBy(month_of("date").alias("listen_month"))
        .agg(
            F.count("*").alias("user_day_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
            F.max("listen_count").alias("max_listens"),
        )
    )


def heavy_hitter_tracks(listens: DataFrame, share: float = 0.001) -> DataFrame:
    """Find recordings with at least ``share`` of all listens, without shuffling a count for every recording.

    The first pass builds a count-min sketch with ``64 / share`` buckets. Each bucket is summed independently,
    and its count is an upper bound for every recording in it. The second pass counts only the recordings in
    heavy buckets (at most one bucket in 64), so the returned estimates are exact.
    """
    bucket = F.pmod(F.xxhash64("recording_msid"), F.lit(int(64 / share)))
    bucketed_listens = listens.select("recording_msid", bucket.alias("cell"))
    bucket_counts = materialize(bucketed_listens.groupBy("cell").count())
    # Small enough to broadcast: at most 1 / share buckets can reach the threshold.
    heavy_buckets = F.broadcast(
        bucket_counts.filter(
            F.col("count") / total(bucket_counts, F.sum("count")) >= share
        )
    )
    return (
        bucketed_listens.join(heavy_buckets, "cell", "left_semi")
        .groupBy("recording_msid")
        .agg(F.count("*").alias("listen_estimate"))
        .withColumn("total_listens", total(bucket_counts, F.sum("count")))
        .filter(F.col("listen_estimate") / F.col("total_listens") >= share)
    )


def _user_sketch() -> Column:
    # Hash the names first: the sketch ignores the empty string, which is a valid user name.
    return F.hll_sketch_agg(F.xxhash64("user_name"), SKETCH_PRECISION)


def _estimate_distinct_count(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))
