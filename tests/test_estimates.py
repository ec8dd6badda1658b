"""Compare approximate aggregations with exact results."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from playstats.analytics import estimates, queries
from playstats.definitions import sql_definition
from playstats.functions.times import moment
from playstats.scratch import materialize
from tests.support import assert_rows, run_sql


@pytest.fixture(params=["sample_data", "awkward_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 0.03 * exact


def test_rolling_active_users(spark, folder):
    exact = {
        row[0]: row[2:4]
        for row in run_sql(sql_definition(queries.active_user_stickiness), folder)[1]
    }
    estimated = {
        row.date: row[1:]
        for row in queries.approx_rolling_active_users(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(
        is_close(*pair) for day in exact for pair in zip(estimated[day], exact[day])
    )


def test_sketches_stay_small_and_accurate_for_many_users_and_appended_loads(spark):
    def build_sketches(start_id: int, end_id: int, day: int):
        time = moment(datetime(2019, 3, day)).alias("listened_at")
        return estimates.daily_user_sketches(
            spark.range(start_id, end_id).select(F.hex("id").alias("user_name"), time)
        )

    sketches = materialize(
        build_sketches(0, 200_000, 1)
        .union(build_sketches(100_000, 300_000, 1))
        .union(build_sketches(250_000, 400_000, 10))
    )
    assert max(len(row.users) for row in sketches.collect()) < 17_000
    estimated = {
        row.date.day: row[1:]
        for row in estimates.rolling_users_from_sketches(sketches).collect()
    }
    exact = {
        1: (300_000, 300_000),
        7: (300_000, 300_000),
        8: (0, 300_000),
        10: (150_000, 400_000),
    }
    assert all(
        is_close(*pair) for day in exact for pair in zip(estimated[day], exact[day])
    )


def test_artist_listeners(spark, folder):
    sql = """
        SELECT artist_msid, period, count(*), count(DISTINCT user_name)
        FROM listens JOIN tracks USING (recording_msid), unnest([strftime(listened_at, '%Y-%m'), 'all']) t (period)
        GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in run_sql(sql, folder)[1]}
    estimated = {
        row[:3]: row[3]
        for row in queries.approx_artist_listeners(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    assert all(is_close(estimated[key], exact[key]) for key in exact)


def test_daily_listen_quantiles(spark, folder):
    counts_by_month = defaultdict(list)
    for day, count in run_sql(
        "SELECT listened_at::DATE, count(*) FROM listens GROUP BY user_name, 1", folder
    )[1]:
        counts_by_month[day.replace(day=1)].append(count)
    rows = queries.approx_daily_listen_quantiles(spark, folder).collect()
    assert {row.listen_month for row in rows} == counts_by_month.keys()
    for row in rows:
        counts = counts_by_month[row.listen_month]
        assert (row.user_day_count, row.max_listens) == (len(counts), max(counts))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in counts
            assert (
                sum(count < value for count in counts)
                <= (quantile + 0.002) * len(counts) + 1
            )
            assert (
                sum(count <= value for count in counts)
                >= (quantile - 0.002) * len(counts) - 1
            )


@pytest.mark.parametrize(
    "where", ["id < 100", "id >= 9900", "id % 100 = 0"], ids=["first", "last", "spread"]
)
def test_heavy_hitter_at_threshold_is_found_regardless_of_row_order(spark, where):
    listens = spark.range(0, 10_000, numPartitions=3).selectExpr(
        f"if({where}, 'hit', string(id)) AS recording_msid"
    )
    assert_rows(
        estimates.heavy_hitter_tracks(listens, share=0.01), [("hit", 100, 10_000)]
    )


def test_similar_users(spark, folder):
    sql = """
        WITH heard AS (
            SELECT user_name, artist_msid, count(*) OVER (PARTITION BY user_name) AS size
            FROM listens JOIN tracks USING (recording_msid)
            GROUP BY user_name, artist_msid
            QUALIFY size >= 10
        )
        SELECT a.user_name, b.user_name, count(*), count(*) / (a.size + b.size - count(*)) AS similarity
        FROM heard a JOIN heard b ON a.artist_msid = b.artist_msid AND a.user_name < b.user_name
        GROUP BY a.user_name, b.user_name, a.size, b.size
        HAVING similarity >= 0.5
    """
    exact = set(run_sql(sql, folder)[1])
    found = {
        tuple(row) for row in queries.approx_similar_users(spark, folder).collect()
    }
    assert exact and found <= exact
    assert len(found) >= int(0.9 * len(exact))
    assert {pair for pair in exact if pair[3] >= 0.7} <= found
