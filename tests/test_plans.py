"""Test the physical plan properties that determine whether a query scales to large data."""

import inspect
import re

import pytest

from playstats.registry import named_queries
from playstats.session import using_settings

QUERIES = named_queries()


@pytest.fixture
def plan(spark, awkward_data, capsys):
    """Return a function that captures a named query's physical plan with automatic broadcast joins disabled."""

    def explain(name: str) -> str:
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with using_settings(spark, settings):
            inspect.unwrap(QUERIES[name])(spark, awkward_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "rolling_active_users",
        "join_trailing_days",
        "retention_cohorts",
        "listening_clock",
        "listening_streaks",
        "user_summary",
        "metadata_coverage",
        "weekly_artist_chart",
        "approx_rolling_active_users",
        "parse_event_lines",
    ],
)
def test_plan_has_no_cartesian_product_or_python_udf(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan(name))


def test_date_filter_is_pushed_down_and_columns_are_pruned(plan):
    physical_plan = plan("users_on_day")
    assert (
        "GreaterThanOrEqual(listened_at,2019-03-01T00:00), LessThan(listened_at,2019-03-02T00:00)"
        in physical_plan
    )
    assert (
        "ReadSchema: struct<user_name:string,listened_at:timestamp_ntz>"
        in physical_plan
    )


def test_unused_nested_fields_are_pruned(plan):
    metadata = "struct<artist_name:string,additional_info:struct<artist_msid:string>>"
    assert f"ReadSchema: struct<event_no:bigint,track_metadata:{metadata}>" in plan(
        "first_row_per_key"
    )


@pytest.mark.parametrize(
    "name", ["rolling_active_users", "active_user_stickiness", "weekly_user_flow"]
)
def test_time_series_use_single_scan_and_no_join(plan, name):
    physical_plan = plan(name)
    assert physical_plan.count("FileScan") == 1 and "Join" not in physical_plan


def test_field_validation_parses_each_line_once(plan):
    assert plan("parse_event_lines").count("StructField(track_name") == 1


def test_top_users_avoids_full_sort(plan):
    assert "TakeOrderedAndProject(limit=10" in plan("top_users")


@pytest.mark.parametrize(
    "name",
    [
        "first_track_per_user",
        "top_days_per_user",
        "top_artists_per_user",
        "next_tracks",
        "peak_listen_rate",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["near_duplicate_listens", "peak_listen_rate", "next_tracks"]
)
def test_user_history_is_partitioned_by_time_slice(plan, name):
    assert re.search(
        r"hashpartitioning\(user_name#\d+, (recording_msid#\d+, )?_slice", plan(name)
    )
