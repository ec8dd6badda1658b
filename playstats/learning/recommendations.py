"""Recommend unheard tracks based on the plays of similar listeners.

Listeners are clustered into a few groups, and all tracks are ranked within each group by listener share. For a
user who has heard ``n`` recordings, the top ``k`` unheard ones are within the group's top ``n + k``. The results
are therefore exact for the model, and both training and scoring are linear in the number of plays.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.analytics.plays import index_recordings, track_plays
from playstats.learning.listener_groups import listener_groups
from playstats.operators.frames import total
from playstats.operators.joins import join_dimension
from playstats.operators.keys import prefilter_by_keys
from playstats.operators.numbering import number_rows
from playstats.operators.ranking import top_per_group
from playstats.scratch import materialize, transient

# Smoothing prior: each group gets this many pseudo-listeners of average taste, to stabilize scores in small groups.
PRIOR_LISTENERS = 20
_RANKS_PER_ROW = 10_000

IndexedPlays = tuple[DataFrame, DataFrame]


@transient
def recommend(
    listens: DataFrame,
    k: int = 10,
    groups: int = 16,
    numbered: IndexedPlays | None = None,
) -> DataFrame:
    """Return each user's top ``k`` unheard recordings by group ``score``, with their ``position``.

    Pass a precomputed ``index_plays(listens)`` as ``numbered`` to avoid recomputing it.
    """
    recordings, plays = numbered or index_plays(listens)
    return _with_recording_keys(
        _top_unheard_tracks(plays, listener_groups(plays, groups), k), recordings
    )


@transient
def most_popular_unheard(
    listens: DataFrame, k: int = 10, numbered: IndexedPlays | None = None
) -> DataFrame:
    """Return the popularity baseline: each user's top ``k`` unheard recordings by listener count."""
    recordings, plays = numbered or index_plays(listens)
    single_group = materialize(
        plays.select("user_name", F.lit(0).alias("group")).distinct()
    )
    return _with_recording_keys(_top_unheard_tracks(plays, single_group, k), recordings)


def count_hits(
    recommended: DataFrame, baseline: DataFrame, later_listens: DataFrame
) -> DataFrame:
    """Return one row with the recommendation count and the model and baseline hits in ``later_listens``."""
    join_keys = ["user_name", "recording_msid"]
    is_model = F.col("is_model")
    is_hit = F.col("is_hit")
    pairs = recommended.select(*join_keys, F.lit(True).alias("is_model")).union(
        baseline.select(*join_keys, F.lit(False))
    )
    possible_hits = prefilter_by_keys(
        later_listens,
        materialize(pairs.select("recording_msid").distinct()),
        ["recording_msid"],
    )
    played = (
        possible_hits.select(join_keys).distinct().withColumn("is_hit", F.lit(True))
    )
    return pairs.join(played, join_keys, "left").agg(
        F.count_if(is_model).alias("recommendations"),
        F.count_if(is_model & is_hit).alias("hits"),
        F.count_if(~is_model & is_hit).alias("baseline_hits"),
    )


def index_plays(listens: DataFrame) -> IndexedPlays:
    """Return the recording index and ``track_plays`` keyed by its integer ids, which all later shuffles use.

    Sorting by user makes the names compress well and lets per-user aggregations run mostly map-side.
    """
    recordings, indexed_listens = index_recordings(listens)
    return recordings, materialize(
        track_plays(indexed_listens).orderBy("user_name", "recording_msid")
    )


def _with_recording_keys(lists: DataFrame, recordings: DataFrame) -> DataFrame:
    indexed = materialize(lists.withColumnRenamed("recording_msid", "number"))
    joined = join_dimension(
        indexed, recordings, "number", spread_by="user_name", how="left"
    )
    return joined.select("user_name", "position", "recording_msid", "score")


def _top_unheard_tracks(plays: DataFrame, users: DataFrame, k: int) -> DataFrame:
    user_depths = materialize(
        plays.groupBy("user_name")
        .agg((F.count("*") + k).alias("depth"))
        .join(users, "user_name")
    )
    heard = materialize(
        join_dimension(
            plays, user_depths, "user_name", spread_by="recording_msid"
        ).drop("listen_count")
    )
    rankings = number_rows(
        _group_listener_shares(heard, users),
        ["group", F.desc("score"), "recording_msid"],
        "rank",
    )
    # One row per group, so this is small enough to broadcast.
    bounds = F.broadcast(
        rankings.groupBy("group").agg(
            F.min("rank").alias("top"), F.max("rank").alias("bottom")
        )
    )

    user_ranges = user_depths.join(bounds, "group").withColumn(
        "last", F.least(F.col("top") + F.col("depth") - 1, "bottom")
    )
    cutoffs = F.broadcast(
        user_ranges.groupBy("group", "top").agg(F.max("last").alias("deepest"))
    )
    candidates = materialize(
        rankings.join(cutoffs, "group").filter("rank <= deepest").drop("deepest")
    )

    # Collect heard ranks into one row per user and rank chunk, so only each chunk's first k unheard ranks are exploded.
    chunk_keys = ["user_name", "first"]
    chunk_start = (
        F.col("rank") - (F.col("rank") - F.col("top")) % _RANKS_PER_ROW
    ).alias("first")
    heard_ranks = _heard_ranks(heard, candidates).select(
        "user_name", "rank", chunk_start
    )
    heard_by_chunk = (
        heard_ranks.repartition(*chunk_keys)
        .groupBy(chunk_keys)
        .agg(F.collect_list("rank").alias("taken"))
    )
    chunks = user_ranges.withColumn(
        "first", F.explode(F.sequence("top", "last", F.lit(_RANKS_PER_ROW)))
    )
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, "last"))
    gaps = F.slice(F.array_except(ranks, F.coalesce("taken", F.array())), 1, k)
    unheard = chunks.join(heard_by_chunk.hint("merge"), chunk_keys, "left").select(
        "user_name", F.explode(gaps).alias("rank")
    )
    top_k = materialize(top_per_group(unheard, ["user_name"], ["rank"], k))
    scored = join_dimension(top_k, candidates, "rank", spread_by="user_name")
    return scored.select("user_name", "position", "recording_msid", "score")


def _heard_ranks(heard: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the ranks each user has heard within the first ``depth`` ranks of their group, starting at ``top``."""
    join_key = F.struct("group", "recording_msid").alias("entry")
    plays = heard.dropna(subset="recording_msid").select("user_name", "depth", join_key)
    ranks = rankings.select(join_key, "rank", "top")
    # Broadcast each group's first chunk of ranks. It covers most users, so their plays avoid a shuffle.
    top_ranks = F.broadcast(ranks.filter(F.col("rank") < F.col("top") + _RANKS_PER_ROW))
    is_heavy_user = F.col("depth") > _RANKS_PER_ROW
    heavy_user_ranks = join_dimension(
        plays.filter(is_heavy_user), ranks, "entry", spread_by="user_name"
    )
    return (
        plays.filter(~is_heavy_user)
        .join(top_ranks, "entry")
        .unionByName(heavy_user_ranks)
        .filter("rank < top + depth")
    )


def _group_listener_shares(heard: DataFrame, users: DataFrame) -> DataFrame:
    """Compute ``score`` for every ``group`` and recording: the smoothed share of the group that heard it."""
    counts = heard.groupBy("recording_msid", "group").count().groupBy("recording_msid")
    by_group = F.map_from_entries(F.collect_list(F.struct("group", "count"))).alias(
        "by_group"
    )
    group_sizes = total(
        users.groupBy("group").count(), F.collect_list(F.struct("group", "count"))
    )
    listener_counts = counts.agg(
        by_group, F.sum("count").alias("listeners")
    ).withColumn("sizes", group_sizes)
    pseudocount = PRIOR_LISTENERS * F.col("listeners") / total(users, F.count("*"))
    score = (F.zeroifnull(F.col("by_group")[F.col("group")]) + pseudocount) / (
        F.col("count") + PRIOR_LISTENERS
    )
    return listener_counts.select("*", F.inline("sizes")).select(
        "group", "recording_msid", score.alias("score")
    )
