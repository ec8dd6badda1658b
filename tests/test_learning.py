"""Test the models for quality on held-out data, data leakage, and valid output on edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from playstats.analytics.queries import artist_communities
from playstats.learning import queries
from playstats.learning.lapses import predict_lapses
from playstats.learning.recommendations import recommend
from playstats.learning.tag_suggestions import suggest_tags
from playstats.sources.dataset import read_table, table_path
from tests import datasets
from tests.support import assert_rows, create_df

LISTEN_SCHEMA = "user_name string, recording_msid string, listened_at timestamp_ntz"


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(folder, name))


def group_into_sets(df: pd.DataFrame, key_col: str, value_col: str) -> dict[str, set]:
    return defaultdict(set, df.groupby(key_col)[value_col].agg(set).to_dict())


def ranked_lists(rows, key_col: str, item_col: str) -> dict[str, list]:
    """Return each key's items in rank order, asserting consecutive positions and finite, non-increasing scores."""
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.position):
        rows_by_key[row[key_col]].append(row)
    for ranked in rows_by_key.values():
        scores = [row.score for row in ranked]
        assert [row.position for row in ranked] == list(range(1, len(ranked) + 1))
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)
    return {
        key: [row[item_col] for row in ranked] for key, ranked in rows_by_key.items()
    }


def area_under_roc(positives, negatives) -> float:
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def test_recommendations_are_personalized_and_no_worse_than_popularity_baseline(
    spark, sample_data
):
    listens = table(sample_data, "listens")
    is_training = listens.listened_at < "2019-04-01"
    train, holdout = (
        group_into_sets(listens[mask], "user_name", "recording_msid")
        for mask in (is_training, ~is_training)
    )
    listener_counts = Counter(
        recording for recordings in train.values() for recording in recordings
    )
    popular = sorted(
        listener_counts, key=lambda recording: (-listener_counts[recording], recording)
    )
    baseline = {
        user: [recording for recording in popular if recording not in train[user]][:10]
        for user in train
    }

    rankings = ranked_lists(
        queries.recommend_tracks(spark, sample_data).collect(),
        "user_name",
        "recording_msid",
    )
    assert rankings.keys() == train.keys()
    assert all(
        len(set(rankings[user]) & (listener_counts.keys() - train[user]))
        == len(baseline[user])
        for user in train
    )
    hits, baseline_hits = (
        sum(len(holdout[user] & set(recs[user])) for user in train)
        for recs in (rankings, baseline)
    )
    assert hits >= baseline_hits
    assert sum(
        set(rankings[user]) != set(baseline[user]) for user in train
    ) > 0.9 * len(train)
    assert queries.recommendation_quality(spark, sample_data).first()[1:] == (
        hits,
        baseline_hits,
    )


def test_recommends_all_unheard_tracks_when_few_remain(spark):
    history = {"all": "abc", "": "a", "two": "ab"}
    rows = [
        (user, track, datetime(2019, 1, ord(track) - 90))
        for user in history
        for track in history[user]
    ]
    rankings = ranked_lists(
        recommend(create_df(spark, LISTEN_SCHEMA, rows)).collect(),
        "user_name",
        "recording_msid",
    )
    assert rankings == {"": ["b", "c"], "two": ["c"]}


def test_tracks_from_similar_users_rank_above_popular_tracks(spark):
    start = datetime(2019, 1, 1)
    history = {"fan": range(24)} | {f"fan {user}": range(30) for user in range(40)}
    rows = [
        (user, f"niche {n:02}", start + timedelta(days=n))
        for user, tracks in history.items()
        for n in tracks
    ]
    rows += [
        (f"user {user}", f"hit {n}", start) for user in range(50) for n in range(30)
    ]
    recommended = recommend(create_df(spark, LISTEN_SCHEMA, rows), groups=6)
    rankings = ranked_lists(recommended.collect(), "user_name", "recording_msid")
    assert rankings["fan"][:6] == [f"niche {n}" for n in range(24, 30)]


def test_lapsed_users_score_higher_than_retained_users(spark, sample_data):
    listens = table(sample_data, "listens")
    last_listens = (
        listens[listens.listened_at < "2019-04-17"]
        .groupby("user_name")
        .listened_at.max()
        .to_dict()
    )
    retained = set(
        listens[
            listens.listened_at.between("2019-04-17", "2019-05-01", inclusive="left")
        ].user_name
    )

    rows = queries.predict_lapsed_users(spark, sample_data).collect()
    assert {row.user_name: row.last_listen for row in rows} == last_listens
    assert all(0 <= row.lapse_probability <= 1 for row in rows)
    auc = area_under_roc(
        [row.lapse_probability for row in rows if row.user_name not in retained],
        [row.lapse_probability for row in rows if row.user_name in retained],
    )
    assert auc > 0.85
    assert queries.lapse_model_quality(
        spark, sample_data
    ).first().area_under_roc == pytest.approx(auc)


def test_lapse_probability_is_one_half_with_insufficient_history(spark):
    listens = create_df(
        spark, LISTEN_SCHEMA, [("ann", "a", datetime(2019, 4, 16, 23, 59, 59))]
    )
    assert [
        row.lapse_probability
        for row in predict_lapses(listens, date(2019, 4, 17)).collect()
    ] == [0.5]


def test_tag_suggestion_hit_rate_on_held_out_tracks(spark, sample_data):
    tags = group_into_sets(table(sample_data, "track_tags"), "recording_msid", "tag")
    train = {
        recording: track_tags
        for recording, track_tags in tags.items()
        if recording[-1] not in "012"
    }
    rankings = ranked_lists(
        queries.suggest_track_tags(spark, sample_data).collect(),
        "recording_msid",
        "tag",
    )

    assert (
        rankings.keys()
        == set(table(sample_data, "tracks").recording_msid) - train.keys()
    )
    vocabulary = set.union(*train.values())
    assert all(len(vocabulary & set(suggested)) == 3 for suggested in rankings.values())
    hits = [
        bool(tags[recording] & set(rankings[recording]))
        for recording in rankings.keys() & tags.keys()
    ]
    assert np.mean(hits) > 0.75
    assert queries.tag_suggestion_quality(spark, sample_data).first() == (
        len(hits),
        pytest.approx(np.mean(hits)),
    )


def test_cold_start_track_falls_back_to_most_common_tags(spark):
    tracks = create_df(
        spark,
        "recording_msid string, artist_msid string, release_msid string",
        [("new", "nobody", None)],
    )
    tags = create_df(
        spark,
        "recording_msid string, tag string",
        [("x", ""), ("x", "rock"), ("y", "rock")],
    )
    suggestions = suggest_tags(tracks, tags, create_df(spark, LISTEN_SCHEMA, []))
    assert ranked_lists(suggestions.collect(), "recording_msid", "tag") == {
        "new": ["rock", ""]
    }


def test_low_ranked_tag_ranks_first_on_combined_artist_and_release_score(spark):
    catalog = [
        ("new", "artist", "release"),
        ("same artist", "artist", None),
        ("same release", "guest", "release"),
    ]
    tracks = create_df(
        spark, "recording_msid string, artist_msid string, release_msid string", catalog
    )
    tag_rows = [
        (track, tag)
        for track, *_ in catalog[1:]
        for tag in [*(f"{track} {n}" for n in range(15)), "zydeco"]
    ]
    tags = create_df(spark, "recording_msid string, tag string", tag_rows)
    suggestions = suggest_tags(tracks, tags, create_df(spark, LISTEN_SCHEMA, []))
    assert (
        ranked_lists(suggestions.collect(), "recording_msid", "tag")["new"][0]
        == "zydeco"
    )


@pytest.mark.parametrize(
    ("query", "name", "is_training"),
    [
        (
            queries.recommend_tracks,
            "listens",
            lambda row: row["listened_at"] < datetime(2019, 4, 1),
        ),
        (
            queries.predict_lapsed_users,
            "listens",
            lambda row: row["listened_at"] < datetime(2019, 4, 17),
        ),
        (
            queries.suggest_track_tags,
            "track_tags",
            lambda row: row["recording_msid"][-1] not in "012",
        ),
    ],
    ids=["recommendations", "lapses", "tags"],
)
def test_held_out_rows_do_not_leak_into_predictions(
    spark, awkward_data, tmp_path, query, name, is_training
):
    tables = datasets.awkward()
    train = list(filter(is_training, tables[name]))
    assert 0 < len(train) < len(tables[name])
    assert_rows(
        query(spark, awkward_data),
        query(spark, datasets.write(tmp_path, tables | {name: train})),
    )


@pytest.mark.parametrize("dataset", ["sample_data", "awkward_data"])
def test_taste_clusters_explain_variance_and_report_exact_distances(
    spark, request, dataset
):
    folder = request.getfixturevalue(dataset)
    tagged_listens = table(folder, "listens").merge(
        table(folder, "track_tags"), on="recording_msid"
    )
    counts = pd.crosstab(tagged_listens.user_name, tagged_listens.tag)
    profiles = counts.div(np.linalg.norm(counts, axis=1), axis=0)

    result = queries.cluster_user_tastes(spark, folder)
    users = (
        pd.DataFrame(result.collect(), columns=result.columns)
        .set_index("user_name")
        .sort_index()
    )
    assert list(users.index) == list(profiles.index)
    assert users.segment.between(0, 7).all()
    assert list(users.top_tag) == list(counts.idxmax(axis=1))
    distances = np.linalg.norm(
        profiles - profiles.groupby(users.segment).transform("mean"), axis=1
    )
    assert np.abs(users.distance - distances).max() < 1e-6
    centroids = profiles.groupby(users.segment).mean().to_numpy()
    assert (
        distances
        <= np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2).min(axis=1)
        + 1e-6
    ).all()
    assert (distances**2).sum() < 0.65 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_listener_overlap_is_higher_within_artist_communities_than_between_them(
    spark, sample_data
):
    listens = table(sample_data, "listens").merge(
        table(sample_data, "tracks"), on="recording_msid"
    )
    listeners = group_into_sets(listens, "artist_msid", "user_name")
    rows = artist_communities(spark, sample_data).collect()
    assert {row.artist_msid: row.listener_count for row in rows} == {
        a: len(users) for a, users in listeners.items()
    }
    sizes = Counter(row.scene_msid for row in rows)
    assert 4 <= len(sizes) <= 16 and all(
        row.scene_size == sizes[row.scene_msid] for row in rows
    )

    similarities = {True: [], False: []}
    for a in rows:
        for b in rows:
            if a.artist_msid < b.artist_msid:
                users_a = listeners[a.artist_msid]
                users_b = listeners[b.artist_msid]
                similarities[a.scene_msid == b.scene_msid].append(
                    len(users_a & users_b) / len(users_a | users_b)
                )
    assert np.mean(similarities[True]) > 2 * np.mean(similarities[False])
