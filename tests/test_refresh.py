"""Test that incremental refreshes of stored summaries match a full rebuild and are idempotent."""

from datetime import date, datetime, timedelta

import pytest

from playstats.files import Location
from playstats.plans.refresh import ActiveUsersReport, UserDaysTable
from playstats.reports.standard import rolling_active_users, user_days
from tests.support import assert_rows, create_df, stopping_after

HISTORY = [("ann", 0), ("ann", 0.5), ("bo", 3), ("ann", 12), ("", 20)]


def listens(spark, plays):
    rows = [
        (user, "track", datetime(2019, 3, 1) + timedelta(days=day))
        for user, day in plays
    ]
    return create_df(
        spark,
        "user_name string, recording_msid string, listened_at timestamp_ntz",
        rows,
    )


def test_user_days(spark, tmp_path):
    new_plays = [("ann", 0), ("ann", 0.25), ("ann", 0.25), ("bo", 3), ("cy", -9)]
    all_listens = listens(spark, sorted({*HISTORY, *new_plays}))
    summary = UserDaysTable(Location(spark, str(tmp_path)))
    summary.build(listens(spark, HISTORY))

    changes = summary.refresh(all_listens, listens(spark, new_plays))
    assert_rows(
        changes,
        [
            ("ann", date(2019, 3, 1), 2, 3, "update"),
            ("cy", date(2019, 2, 20), 0, 1, "insert"),
        ],
    )
    assert summary.refresh(all_listens, listens(spark, new_plays)).isEmpty()
    assert_rows(summary.table.read(), user_days(all_listens))


@pytest.mark.parametrize(
    ("history", "arrived"),
    [
        (HISTORY, [("cy", 6), ("bo", 9)]),
        (HISTORY, [("cy", -15)]),
        (HISTORY, [("bo", 40)]),
        (HISTORY, []),
        ([], HISTORY),
    ],
    ids=["late", "before the start", "long after the end", "nothing", "no history"],
)
def test_active_users(spark, tmp_path, history, arrived):
    all_listens = listens(spark, history + arrived)
    expected = rolling_active_users(all_listens).collect()
    report = ActiveUsersReport(Location(spark, str(tmp_path)))
    report.build(user_days(listens(spark, history)))
    for _ in range(2):
        restated = report.refresh(listens(spark, arrived))
        assert_rows(report.read(), expected)
    assert all(
        row.users_before == row.number_active_users for row in restated.collect()
    )


def test_late_listen_writes_one_partition_and_interrupted_refresh_recovers(
    spark, tmp_path, monkeypatch
):
    history = [(user, day) for user in ("ann", "bo") for day in range(0, 100, 9)]
    report = ActiveUsersReport(Location(spark, str(tmp_path)))
    report.build(user_days(listens(spark, history)))
    paths_before = set(tmp_path.glob("active_counts/user_days/part=*/*"))
    with stopping_after(monkeypatch, 1):
        report.refresh(listens(spark, [("cy", 50)]))
    assert (
        len(set(tmp_path.glob("active_counts/user_days/part=*/*")) - paths_before) == 1
    )
    report.refresh(listens(spark, [("ann", 52)]))
    assert_rows(
        report.read(),
        rolling_active_users(listens(spark, [*history, ("cy", 50), ("ann", 52)])),
    )
