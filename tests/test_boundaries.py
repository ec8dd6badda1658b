"""Tests for query boundary conditions, using synthetic listens and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from playstats.functions.times import from_unix_seconds
from playstats.registry import named_queries
from tests import datasets
from tests.support import assert_rows, create_df

# A Monday.
START = datetime(2019, 3, 4)
DAY, WEEK = 86_400, 7 * 86_400


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def day(offset: int) -> date:
    return at(offset * DAY).date()


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on (user, recording, seconds since START) tuples. Each recording ID is also its artist ID."""

    def run_query(name: str, plays: list[tuple]):
        listens = [
            {"user_name": user, "recording_msid": msid, "listened_at": at(seconds)}
            for user, msid, seconds in plays
        ]
        tracks = [
            {"recording_msid": msid, "track_name": msid, "artist_msid": msid}
            for msid in {play[1] for play in plays}
        ]
        return named_queries()[name](
            spark, datasets.write(tmp_path, {"listens": listens, "tracks": tracks})
        )

    return run_query


def test_session_ends_only_when_gap_exceeds_1800_seconds(run):
    sessions = run(
        "listening_sessions",
        [("ann", "a", seconds) for seconds in (-900, 900, 2701, 4501)],
    )
    result_df = sessions.select("session_start", "session_end", "listen_count")
    assert_rows(result_df, [(at(-900), at(900), 2), (at(2701), at(4501), 2)])


def test_near_duplicate_threshold_is_30_seconds_inclusive(run):
    plays = [
        ("ann", "a", -10),
        ("ann", "a", 20),
        ("ann", "a", 51),
        ("ann", "b", 52),
        ("Ann", "a", 52),
    ]
    assert_rows(run("near_duplicate_listens", plays), [("ann", "a", at(20), at(-10))])


def test_peak_rate_excludes_window_start_and_picks_earliest_peak(run):
    plays = [
        (user, "a", seconds)
        for user, last in (("ann", 3600), ("bo", 3599))
        for seconds in (0, 1800, last)
    ]
    assert_rows(
        run("peak_listen_rate", plays), [("ann", 2, at(1800)), ("bo", 3, at(3599))]
    )


def test_previous_position_can_exceed_chart_size_and_is_null_after_empty_week(run):
    plays = [("ann", f"artist {number:02}", 0) for number in range(1, 26)]
    plays += [
        ("ann", "artist 25", WEEK),
        ("ann", "new", 2 * WEEK - 1),
        ("ann", "artist 25", 3 * WEEK),
    ]
    chart = run("weekly_artist_chart", plays).select(
        "week_start", "position", "artist_msid", "previous_position"
    )
    first_week = [
        (day(0), position, f"artist {position:02}", None) for position in range(1, 21)
    ]
    later_weeks = [
        (day(7), 1, "artist 25", 25),
        (day(7), 2, "new", None),
        (day(21), 1, "artist 25", None),
    ]
    assert_rows(chart, first_week + later_weeks)


def test_longest_streak_breaks_ties_by_earliest_start(run):
    plays = [("ann", "a", offset * DAY) for offset in (0, 1, 3, 4)] + [
        ("bo", "a", DAY - 1),
        ("bo", "a", DAY),
    ]
    assert_rows(
        run("listening_streaks", plays),
        [("ann", 2, 2, day(0), 2), ("bo", 1, 2, day(0), 0)],
    )


def test_user_flow_reports_empty_weeks_and_reactivated_users(run):
    plays = [
        ("ann", "a", 0),
        ("bo", "a", WEEK - 1),
        ("ann", "a", 2 * WEEK),
        ("cy", "a", 2 * WEEK),
    ]
    expected = [
        (day(0), 2, 2, 0, 0, 0),
        (day(7), 0, 0, 0, 0, 2),
        (day(14), 2, 1, 0, 1, 0),
    ]
    assert_rows(run("weekly_user_flow", plays), expected)


def test_imputes_missing_durations_with_lower_median(run):
    plays = [
        ("ann", "a", 0),
        ("ann", "a", 100),
        ("ann", "b", 1900),
        ("ann", "c", 1900),
        ("ann", "a", 3701),
    ]
    # Measured durations are 100, 1,800 and 0 seconds. The last two listens get the lower median of 100 and 1,800.
    assert_rows(run("listening_time", plays), [("ann", date(2019, 3, 1), 5, 3, 2100)])


def test_detects_mirrored_accounts_despite_overlap_with_larger_accounts(run):
    times_by_user = {
        "x": range(100),
        "y": range(100),
        "z": range(40, 140),
        "a": range(30),
        "b": range(30, 60),
    }
    plays = [
        (user, "t", second)
        for user, seconds in times_by_user.items()
        for second in seconds
    ]
    plays += [(user, user, second) for user in "ab" for second in range(200)]
    plays += [
        (user, "few", second) for user in ("nine", "nine too") for second in range(9)
    ]
    assert_rows(
        run("mirrored_accounts", plays), [("y", "x", 100, 100.0), ("z", "x", 60, 60.0)]
    )


def test_reports_are_sorted_with_deterministic_tie_breaking(run):
    plays = [
        (user, "a", seconds) for user in ("bo", "ann", "Cy") for seconds in (DAY, 0)
    ] + [("Cy", "b", DAY)]
    assert run("top_users", plays).collect() == [("Cy", 3), ("ann", 2), ("bo", 2)]
    tied_rows = [(user, 1, day(offset)) for user in ("ann", "bo") for offset in (0, 1)]
    assert run("top_days_per_user", plays).collect() == [
        ("Cy", 2, day(1)),
        ("Cy", 1, day(0)),
        *tied_rows,
    ]


def test_floors_unix_timestamps_regardless_of_precision(spark):
    cases = {
        "1551398399." + "9" * 60: "2019-02-28 23:59:59",
        "1.551398399" + "9" * 40 + "e+9": "2019-02-28 23:59:59",
        "15513984e2": "2019-03-01 00:00:00",
        "-0." + "0" * 50 + "1": "1969-12-31 23:59:59",
        "-1.000": "1969-12-31 23:59:59",
        "5e-300": "1970-01-01 00:00:00",
        "1e300": None,
    }
    input_df = create_df(spark, "given string", [(text,) for text in cases])
    result_df = input_df.withColumn("time", from_unix_seconds(F.col("given")))
    assert_rows(result_df.selectExpr("given", "string(time)"), cases.items())
