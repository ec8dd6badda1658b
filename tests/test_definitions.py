"""Tests for every named query against its SQL definition on sample, edge-case and empty datasets."""

from functools import partial

import pytest

from playstats.definitions import sql_definition
from playstats.registry import named_queries
from playstats.session import run_concurrently, using_settings
from tests.support import assert_matches_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]


@pytest.fixture(scope="module")
def sessions(spark, sample_data, awkward_data, empty_data) -> dict:
    """Create one SparkSession per dataset to run them concurrently, as each is too small to use all cores."""
    return {
        folder: spark.newSession() for folder in (sample_data, awkward_data, empty_data)
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, sessions, name):
    def check_dataset(folder: str) -> None:
        try:
            assert_matches_sql(
                QUERIES[name](sessions[folder], folder),
                sql_definition(QUERIES[name]),
                folder,
            )
        except Exception as error:
            error.add_note(f"on the dataset {folder}")
            raise

    run_concurrently(spark, [partial(check_dataset, folder) for folder in sessions])


@pytest.mark.parametrize(
    "name",
    [
        "first_track_per_user",
        "listen_history",
        "top_tracks",
        "next_tracks",
        "artist_rank",
        "recording_clusters",
        "mirrored_accounts",
        "merge_duplicate_recordings",
        "insert_tracks_if_absent",
        "stream_first_track",
        "stream_daily_artist_plays",
    ],
)
def test_query_matches_sql_definition_without_auto_broadcast(spark, awkward_data, name):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            QUERIES[name](spark, awkward_data),
            sql_definition(QUERIES[name]),
            awkward_data,
        )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_definition_handles_empty_tables(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).count() == (
        1 if name.endswith("_quality") else 0
    )
