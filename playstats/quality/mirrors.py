"""Detect duplicate accounts: one listener reporting the same recordings at the same seconds under several names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.numbers import percent
from playstats.operators.joins import join_dimension
from playstats.operators.keys import prefilter_by_keys
from playstats.operators.numbering import rows_before
from playstats.reports.standard import listens_per_user
from playstats.scratch import materialize, transient


@transient
def mirrored_accounts(
    listens: DataFrame, min_listens: int = 10, min_percent: float = 50
) -> DataFrame:
    """Return each account that mirrors one whose name sorts earlier, with the first such name as ``same_as``.

    Two accounts mirror each other if ``shared_listens`` is at least ``min_listens`` and ``percent_shared``, relative
    to the smaller account, is at least ``min_percent``. Both metrics are exact, however many other accounts have the
    same plays. Accounts with the same listen count and shared plays are compared through one representative, so a
    group of identical accounts is never expanded into pairs, regardless of its size.
    """
    plays = _find_shared_plays(listens)
    fingerprint = F.struct(
        F.count("*"), *(F.bit_xor(F.xxhash64(F.lit(seed), "play")) for seed in (1, 2))
    ).alias("content")
    account_stats = (
        plays.groupBy("user_name")
        .agg(fingerprint)
        .join(listens_per_user(listens), "user_name")
    )
    accounts = materialize(
        account_stats.select(
            "user_name", F.struct("content", "listen_count").alias("kind")
        )
    )
    groups = materialize(
        accounts.groupBy("kind").agg(F.min("user_name").alias("model"))
    )
    representatives = groups.select(
        F.col("model").alias("user_name"), "kind.listen_count"
    )
    plays = materialize(
        join_dimension(plays, representatives, "user_name", spread_by="play")
    )

    pairs = _find_overlapping_accounts(plays, min_listens, min_percent)
    symmetric_pairs = F.stack(
        F.lit(2), "user_name", "other", "other", "user_name"
    ).alias("model", "same_as")
    grouped_pairs = pairs.select(
        symmetric_pairs, "shared_listens", "percent_shared"
    ).groupBy("model")
    first_matches = grouped_pairs.agg(
        F.min(F.struct("same_as", "shared_listens", "percent_shared")).alias("lowest")
    )
    matched = join_dimension(
        accounts,
        materialize(groups.join(first_matches, "model")),
        "kind",
        spread_by="user_name",
    )
    return matched.select("user_name", "lowest.*").filter("same_as < user_name")


def _find_shared_plays(listens: DataFrame) -> DataFrame:
    """Return ``user_name``, ``play`` and the account count (``holders``) for plays shared by multiple accounts."""
    plays = listens.select(
        "user_name", F.struct("recording_msid", "listened_at").alias("play")
    )
    shared = materialize(
        plays.groupBy("play").agg(F.count("*").alias("holders")).filter("holders > 1")
    )
    return materialize(
        join_dimension(
            prefilter_by_keys(plays, shared, ["play"]),
            shared,
            "play",
            spread_by="user_name",
        )
    )


def _find_overlapping_accounts(
    plays: DataFrame, min_listens: int, min_percent: float
) -> DataFrame:
    """Return the (``user_name``, ``other``) pairs that meet both overlap thresholds, including self-pairs.

    ``other`` has at least as many listens as ``user_name``. Candidate generation uses prefix filtering: it skips an
    account's most widely shared plays as long as they are too few to meet the thresholds on their own.
    """

    def meets_thresholds(count_col: str) -> Column:
        return (F.col(count_col) >= min_listens) & (
            percent(count_col, "listen_count") >= min_percent
        )

    histogram = plays.groupBy("user_name", "listen_count", "holders").count()
    running_count = rows_before(
        "count", Window.partitionBy("user_name").orderBy(F.desc("holders"))
    ) + F.col("count")
    qualifying_bins = histogram.withColumn("commonest", running_count).filter(
        meets_thresholds("commonest")
    )
    cutoffs = materialize(
        qualifying_bins.groupBy("user_name").agg(F.max("holders").alias("most_holders"))
    )
    rare_plays = join_dimension(plays, cutoffs, "user_name", spread_by="play").filter(
        "holders <= most_holders"
    )

    other_plays = plays.select(
        "play",
        F.col("user_name").alias("other"),
        F.col("listen_count").alias("other_count"),
    )
    matches = join_dimension(
        other_plays, materialize(rare_plays), "play", spread_by="other"
    ).filter("listen_count <= other_count")
    candidates = materialize(matches.select("user_name", "other").distinct())
    shared_plays = join_dimension(
        plays, candidates, "user_name", spread_by="play"
    ).join(other_plays, ["other", "play"])
    overlap_counts = shared_plays.groupBy("user_name", "other", "listen_count").agg(
        F.count("*").alias("shared_listens")
    )
    mirrored_pairs = overlap_counts.filter(meets_thresholds("shared_listens"))
    return mirrored_pairs.withColumn(
        "percent_shared", percent("shared_listens", "listen_count")
    )
