"""Test the scan cost and edge-case handling of the listening time query, using synthetic listens."""

import random
from datetime import datetime, timedelta

import pytest

from playstats.analytics import queries
from playstats.definitions import sql_definition
from playstats.model import LISTENS
from tests import datasets
from tests.support import assert_matches_sql, counting_bytes

APRIL_1 = datetime(2019, 4, 1)
MARCH = APRIL_1.date().replace(month=3)
APRIL = APRIL_1.date()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def dataset(folder, plays: list[tuple]) -> str:
    """Write a listens dataset from (user, recording, seconds since APRIL_1) tuples."""
    times = [
        None if seconds is None else APRIL_1 + timedelta(seconds=seconds)
        for *_, seconds in plays
    ]
    listens = [
        dict(zip(LISTENS.key, (*play[:2], time))) for play, time in zip(plays, times)
    ]
    return datasets.write(folder, {"listens": listens})


def test_listens_are_not_rescanned_after_computing_gaps(spark, tmp_path):
    plays = [
        (f"user {number % 10}", f"track {number % 7}", number * 20)
        for number in range(10_000)
    ]
    folder = dataset(tmp_path, plays)
    with counting_bytes(spark, tmp_path) as metrics:
        assert_matches_sql(
            queries.listening_time(spark, folder),
            sql_definition(queries.listening_time),
            folder,
        )
    # Expect one scan of the listens to compute gaps, then two scans of the gaps (medians and totals).
    assert metrics["rows_read"] < 3.5 * len(plays)
