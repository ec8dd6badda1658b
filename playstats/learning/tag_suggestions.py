"""Suggest tags for untagged tracks, such as those from the bulk load.

The model uses tagged tracks to estimate each tag's probability given the artist, the release, and the audience
(the listener group that plays the track most). A tag's score for an untagged track is the weighted sum of
these three probabilities and the tag's global frequency.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.analytics.plays import track_plays
from playstats.learning.listener_groups import listener_groups
from playstats.operators.frames import total, union_all
from playstats.operators.joins import join_dimension
from playstats.operators.keys import flag_present
from playstats.operators.ranking import top_per_group
from playstats.scratch import materialize, materialize_all, transient

# Score weights for each context field and for a tag's global frequency.
CONTEXT_WEIGHTS = {"artist_msid": 0.5, "release_msid": 0.25, "audience": 0.24}
COMMON_WEIGHT = 0.01

# Sentinel audience for tracks with no plays.
_NO_AUDIENCE = -1


@transient
def suggest_tags(
    tracks: DataFrame, track_tags: DataFrame, listens: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` tags, with ``position`` and ``score``, for each track missing from ``track_tags``.

    Each distinct (artist, release, audience) is scored once. Tags seen on neither the artist nor the release
    score the same across an audience, so only the audience's top ``k`` need to be added as candidates.
    """
    track_contexts = materialize(_with_contexts(tracks, listens))
    by_artist, by_release, by_audience = materialize_all(
        *(_tag_scores(track_contexts, track_tags, field) for field in CONTEXT_WEIGHTS)
    )
    untagged = materialize(
        track_contexts.join(track_tags, "recording_msid", "left_anti")
    )
    contexts, priors = materialize_all(
        untagged.select("context", "context.*").distinct(),
        _prior_tag_scores(untagged, by_audience, track_tags),
    )

    order = [F.desc("score"), "tag"]
    top_audience_tags = materialize(
        top_per_group(priors, ["audience"], order, k).select("audience", "tag")
    )
    sources = {
        "artist_msid": by_artist,
        "release_msid": by_release,
        "audience": top_audience_tags,
    }
    candidates = union_all(
        join_dimension(contexts, scores, field, spread_by="context")
        for field, scores in sources.items()
    )
    join_key = F.struct("audience", "tag").alias("entry")
    context_scores = materialize(
        candidates.groupBy("context", join_key).agg(
            F.zeroifnull(F.sum("score")).alias("own")
        )
    )
    with_priors = join_dimension(
        context_scores, priors.select(join_key, "score"), "entry", spread_by="context"
    )
    scores = with_priors.select(
        "context", "entry.tag", (F.col("own") + F.col("score")).alias("score")
    )
    top_k = materialize(top_per_group(scores, ["context"], order, k))
    suggestions = join_dimension(untagged, top_k, "context", spread_by="recording_msid")
    return suggestions.select("recording_msid", "position", "tag", "score")


def suggestion_quality(suggestions: DataFrame, held_out_tags: DataFrame) -> DataFrame:
    """Return one row: the number of tracks with both suggestions and held-out tags, and the share with a match."""
    flagged = flag_present(
        suggestions, held_out_tags, ["recording_msid", "tag"], "is_right"
    )
    return (
        flagged.join(held_out_tags, "recording_msid", "left_semi")
        .groupBy("recording_msid")
        .agg(F.some("is_right").alias("is_right"))
        .agg(
            F.count("*").alias("held_out_tracks"),
            F.avg(F.col("is_right").cast("int")).alias("right_share"),
        )
    )


def _with_contexts(tracks: DataFrame, listens: DataFrame) -> DataFrame:
    """Return each ``recording_msid`` with a ``context`` struct of its artist, release and audience."""
    plays = materialize(track_plays(listens))
    group_plays = join_dimension(
        plays, listener_groups(plays), "user_name", spread_by="recording_msid"
    )
    top_group = F.max_by("group", F.struct("count", "group")).alias("audience")
    audiences = (
        group_plays.groupBy("recording_msid", "group")
        .count()
        .groupBy("recording_msid")
        .agg(top_group)
    )
    with_audience = tracks.join(audiences, "recording_msid", "left").fillna(
        _NO_AUDIENCE, "audience"
    )
    return with_audience.select(
        "recording_msid", F.struct(*CONTEXT_WEIGHTS).alias("context")
    )


def _tag_scores(
    track_contexts: DataFrame, track_tags: DataFrame, field: str
) -> DataFrame:
    """Compute weighted tag probabilities per context value. Adding 1 to the denominator discounts small samples."""
    tracks = track_contexts.select("recording_msid", f"context.{field}").dropna()
    tag_counts = tracks.join(track_tags, "recording_msid").groupBy(field, "tag").count()
    track_counts = (
        tracks.join(track_tags, "recording_msid", "left_semi")
        .groupBy(field)
        .agg(F.count("*").alias("tracks"))
    )
    score = CONTEXT_WEIGHTS[field] * F.col("count") / (F.col("tracks") + 1)
    return tag_counts.join(track_counts, field).select(
        field, "tag", score.alias("score")
    )


def _prior_tag_scores(
    untagged: DataFrame, by_audience: DataFrame, track_tags: DataFrame
) -> DataFrame:
    """Compute every tag's prior ``score`` per audience, ignoring artist and release. Assumes few audiences."""
    global_score = COMMON_WEIGHT * F.col("count") / total(track_tags, F.count("*"))
    audiences = total(untagged, F.collect_set("context.audience"))
    by_tag = (
        track_tags.groupBy("tag")
        .count()
        .select("tag", global_score.alias("score"), audiences.alias("audiences"))
    )
    combined = by_audience.union(by_tag.select(F.explode("audiences"), "tag", "score"))
    return combined.groupBy("audience", "tag").agg(F.sum("score").alias("score"))
