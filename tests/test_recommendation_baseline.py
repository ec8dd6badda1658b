"""Test the popularity baseline for exact results and low shuffle and write volume, using synthetic listens."""

from datetime import datetime

from playstats.learning import recommendations
from playstats.learning.queries import recommendation_quality
from playstats.sources.dataset import table_path
from tests.support import assert_rows, counting_bytes, create_df
from tests.test_recommendation_bytes import (
    KEY_BYTES,
    LISTENS,
    USERS,
    listens_with_long_keys,
)


def test_model_and_baseline_io_is_under_two_keys_per_listen(spark, tmp_path):
    listens_with_long_keys(spark).write.parquet(table_path(str(tmp_path), "listens"))
    with counting_bytes(spark, tmp_path) as metrics:
        assert (
            recommendation_quality(spark, str(tmp_path)).first().recommendations
            == 10 * USERS
        )
    assert 0 < metrics["moved"] < 2 * LISTENS * KEY_BYTES


def test_unheard_tracks_are_found_across_rank_chunks(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 2)
    played_tracks = {"all": "abcdefgh", "most": "abcdef", "gaps": "abdf", "one": "a"}
    rows = [
        (user, track, datetime(2019, 1, 1))
        for user in played_tracks
        for track in played_tracks[user]
    ]
    listens = create_df(
        spark,
        "user_name string, recording_msid string, listened_at timestamp_ntz",
        rows,
    )
    expected_tracks = {"most": "gh", "gaps": "ceg", "one": "bdf"}
    expected = [
        (user, *entry)
        for user in expected_tracks
        for entry in enumerate(expected_tracks[user], 1)
    ]
    assert_rows(
        recommendations.most_popular_unheard(listens, k=3).drop("score"), expected
    )
