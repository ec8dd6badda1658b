"""The feed jobs under failures and unkind orders of arrival."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playstats.definitions import sql_definition
from playstats.files import Location
from playstats.model import INCOMING_LISTENS, INCOMING_TRACKS
from playstats.sources.dataset import read_table, read_tables
from playstats.streaming import queries
from playstats.streaming.job import read_feed
from playstats.streaming.loading import HeldListens, NewListens
from playstats.streaming.replay import Replay, run_with_restart
from playstats.streaming.reports import (
    ActiveUsers,
    ArtistPlays,
    FirstTracks,
    Sessions,
    TopDays,
    TopUsers,
)
from tests.support import assert_matches_sql, assert_rows, create_df

NOON = datetime(2019, 3, 1, 12)
JOBS = {
    NewListens: (queries.stream_new_listens, ["listens"]),
    HeldListens: (queries.stream_held_listens, ["tracks"]),
    TopUsers: (queries.stream_top_users, ["listens"]),
    FirstTracks: (queries.stream_first_track, ["tracks"]),
    TopDays: (queries.stream_top_days, []),
    ActiveUsers: (queries.stream_rolling_active_users, []),
    Sessions: (queries.stream_sessions, []),
    ArtistPlays: (queries.stream_daily_artist_plays, ["tracks"]),
}


@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.__name__)
def test_shuffled_arrivals_and_a_batch_that_runs_twice_change_nothing(
    spark, awkward_data, tmp_path, job_type
):
    query, lookups = JOBS[job_type]
    schemas = {"incoming_listens": INCOMING_LISTENS}
    if job_type is HeldListens:
        schemas["incoming_tracks"] = INCOMING_TRACKS

    def deliver(half: int) -> list:
        for name in schemas:
            rows = read_table(spark, awkward_data, name).filter(
                F.pmod(F.xxhash64("*"), F.lit(2)) == half
            )
            rows.write.parquet(str(tmp_path / name), mode="append")
        return [
            read_feed(spark, str(tmp_path / name), schema)
            for name, schema in schemas.items()
        ]

    class DiesBeforeSavingProgress(job_type):
        def apply(self, changes, version):
            super().apply(changes, version)
            raise InterruptedError

    arguments = (
        spark,
        str(tmp_path / "job"),
        *read_tables(spark, awkward_data, *lookups),
    )
    job_type(*arguments).catch_up(*deliver(0))
    feeds = deliver(1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        DiesBeforeSavingProgress(*arguments).catch_up(*feeds)
    restarted = job_type(*arguments)
    restarted.catch_up(*feeds)
    assert_matches_sql(restarted.result(), sql_definition(query), awkward_data)


@pytest.mark.parametrize("files", [3, 4, 8])
def test_a_replay_has_files_for_the_job_before_and_after_its_restart(
    spark, tmp_path, files
):
    replay = Replay(
        Location(spark, str(tmp_path)),
        spark.range(0, files, numPartitions=files).write.parquet,
    )
    arrived = []
    run_with_restart([replay], lambda: arrived.append(len(replay.inbox.names())))
    assert replay.files_per_batch < arrived[0] < arrived[1] == files


@pytest.fixture
def send(spark, tmp_path):
    """Let listens of one user arrive, given as minutes after noon, and return the job's result."""

    def send_to(job, *minutes: int):
        messages = [(0, NOON, "ann", "track", at(minute)) for minute in minutes]
        create_df(spark, INCOMING_LISTENS.toDDL(), messages).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        job.catch_up(read_feed(spark, str(tmp_path / "feed"), INCOMING_LISTENS))
        return job.result()

    return send_to


def at(minutes: int) -> datetime:
    return NOON + timedelta(minutes=minutes)


def test_a_late_listen_merges_two_sessions_and_only_they_are_rewritten(
    spark, tmp_path, send
):
    job = Sessions(spark, str(tmp_path / "job"))
    assert send(job, 0, 60, 500).count() == 3
    assert_rows(
        send(job, 30, 60, -30),
        [("ann", at(-30), at(60), 4), ("ann", at(500), at(500), 1)],
    )
    assert job.sessions.written_in(2).count() == 1


def test_late_listens_bring_back_a_day_that_had_dropped_out(spark, tmp_path, send):
    job = TopDays(spark, str(tmp_path / "job"), n=1)
    assert_rows(send(job, 0, 1440, 1441), [("ann", 2, date(2019, 3, 2))])
    assert_rows(send(job, 0, 1, 1441), [("ann", 2, date(2019, 3, 1))])


def test_a_job_can_keep_running_and_leaves_the_session_as_it_was(spark, tmp_path, send):
    job = TopDays(spark, str(tmp_path / "job"))
    send(job, 0)
    settings = spark.conf.getAll
    running = job.start(
        read_feed(spark, str(tmp_path / "feed"), INCOMING_LISTENS), every="1 second"
    )
    running.processAllAvailable()
    assert running.isActive and spark.conf.getAll == settings
    running.stop()
