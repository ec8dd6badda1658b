"""Test strict JSON parsing and field-level cleaning. The corrupted lines are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playstats.functions.identifiers import (
    canonical_uuid,
    is_uuid,
    lower_case_uuid,
    track_number,
)
from playstats.functions.numbers import percent
from playstats.functions.times import (
    FIRST_SECOND,
    LAST_SECOND,
    from_unix_seconds,
    moment,
    day_pruning_filter,
)
from playstats.ingest.events import parse_lines, validate_lines
from playstats.ingest.staging import stage_lines
from playstats.scratch import scratch_folder
from tests.datasets import ABSENT, INVALID_JSON_OBJECTS, line, uuid
from tests.support import create_df

VALID_LINE = line(tags=["a", None], tracknumber=7, player={"build": [1.5, True]})
FRAGMENTS = [
    *"{}[]\",:'\\ \t\n\x00-.e0",
    "null",
    "NaN",
    "/**/",
    ",{}",
    '],"items":[{},',
    '{"_seal":"0"}',
    VALID_LINE,
]


def is_single_json_object(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def create_lines_df(spark, texts):
    return create_df(spark, "position long, line string", list(enumerate(texts)))


def values(spark, function, inputs) -> list:
    return [
        row[0]
        for row in create_lines_df(spark, inputs)
        .select(function(F.col("line")))
        .collect()
    ]


@st.composite
def damaged_lines(draw) -> str:
    text = draw(
        st.sampled_from(
            [VALID_LINE, '{"track_metadata":[{"a":1}],"user_name":"x"}', "{}"]
        )
    )
    for _ in range(draw(st.integers(1, 2))):
        start = draw(st.one_of(st.integers(0, len(text)), st.just(len(text))))
        text = (
            text[:start]
            + draw(st.sampled_from(FRAGMENTS))
            + text[start + draw(st.integers(0, 3)) :]
        )
    return text


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(damaged_lines(), min_size=300, max_size=300))
def test_both_parsers_match_strict_json_parser(spark, texts):
    lines = create_lines_df(spark, texts + INVALID_JSON_OBJECTS)
    expected = {
        position for position, text in enumerate(texts) if is_single_json_object(text)
    }
    explicit_schema_df = parse_lines(lines).dropna(subset="event")
    staged_df = stage_lines(lines, scratch_folder(spark, "test"), "lines")
    for parsed in (explicit_schema_df, staged_df):
        assert {row.position for row in parsed.select("position").collect()} == expected


def test_validation_reports_first_matching_rejection_reason(spark):
    reasons = {
        VALID_LINE + VALID_LINE: "malformed_json",
        "{}": "missing_required",
        line(user=None, recording="bad"): "missing_required",
        line(time=1551398400000): "missing_required",
        '{"user_name":"x","listened_at":1,"track_metadata":[]}': "missing_required",
        '{"user_name":"x","listened_at":1,"track_metadata":{}}': "invalid_key",
        line(artist=ABSENT): "invalid_key",
        line(recording=uuid("c", 1) + "\n"): "invalid_key",
        line(
            user="",
            recording=uuid("C", 1),
            release_msid="bad",
            tags="text",
            isrc={"a": 1},
        ): None,
    }
    assert (
        dict(
            validate_lines(create_lines_df(spark, reasons))
            .select("line", "reason")
            .collect()
        )
        == reasons
    )


def test_missing_release_name_defaults_to_empty_and_null_is_preserved(spark):
    lines = create_lines_df(
        spark,
        [line(names={"release_name": name}) for name in (ABSENT, None, "null", 1979)],
    )
    assert [
        row[0] for row in validate_lines(lines).select("release_name").collect()
    ] == ["", None, "null", "1979"]


def test_duplicate_json_key_uses_last_value(spark):
    lines = create_lines_df(spark, [line(user="first")[:-1] + ', "user_name": "last"}'])
    assert validate_lines(lines).select("user_name", "reason").collect() == [
        ("last", None)
    ]
    assert (
        stage_lines(lines, scratch_folder(spark, "test"), "lines")
        .first()
        .event.toPython()["user_name"]
        == "last"
    )


def test_uuids(spark):
    key = uuid("c", 1)
    texts = [
        key,
        key.upper(),
        f" {key}",
        f"{key}\n",
        key.replace("-", ""),
        key.replace("0", "٠"),
        "",
        None,
    ]
    assert values(spark, is_uuid, texts) == [True, True] + [False] * 6
    assert values(spark, canonical_uuid, texts) == [key, key] + [None] * 6
    assert values(spark, lower_case_uuid, texts) == [key] + [None] * 7


def test_track_numbers(spark):
    valid = {"7": 7, "0": 0, "0" * 30 + "7": 7, "2147483647": 2147483647}
    cases = valid | dict.fromkeys(
        ["2147483648", "3/12", "A1", "-1", "+1", " 7", "7\n", "7.0", "٧", ""]
    )
    assert values(spark, track_number, cases) == list(cases.values())


def test_unix_seconds(spark):
    valid = {
        "1551398400": datetime(2019, 3, 1),
        "1541289600": datetime(2018, 11, 4),
        "1551398399.99999999999": datetime(2019, 2, 28, 23, 59, 59),
        "1.5513984E9": datetime(2019, 3, 1),
        "-0.5": datetime(1969, 12, 31, 23, 59, 59),
        str(FIRST_SECOND): datetime.min,
        f"{LAST_SECOND}.9": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid = [
        str(FIRST_SECOND - 1),
        str(LAST_SECOND + 1),
        "9" * 60,
        "1e999",
        " 5",
        "5d",
        "0x10",
        "NaN",
        "",
        None,
    ]
    actual = values(
        spark, lambda text: from_unix_seconds(text).cast("string"), [*valid, *invalid]
    )
    assert actual == [str(time) for time in valid.values()] + [None] * len(invalid)


@pytest.mark.parametrize("zone", [UTC, timezone(timedelta(hours=9))])
def test_timezone_aware_datetime_is_converted_to_utc(spark, zone):
    time = datetime(2019, 6, 1, tzinfo=UTC).astimezone(zone)
    assert spark.range(1).select(moment(time)).first()[0] == datetime(2019, 6, 1)


@pytest.mark.parametrize(
    ("days", "max_ranges", "kept"),
    [
        ([], 3, []),
        ([5], 3, [5]),
        ([9, 1, 2, 4], 3, [1, 2, 4, 9]),
        ([9, 1, 2, 4], 2, [1, 2, 3, 4, 9]),
    ],
)
def test_day_pruning_filter_merges_closest_ranges_first(spark, days, max_ranges, kept):
    boundaries = [
        (day, datetime(2019, 3, day, *time))
        for day in range(1, 12)
        for time in ((0,), (23, 59, 59, 999_999))
    ]
    predicate = day_pruning_filter(
        "time", [date(2019, 3, day) for day in days], max_ranges
    )
    rows = (
        create_df(spark, "day int, time timestamp_ntz", boundaries)
        .filter(predicate)
        .collect()
    )
    assert [row.day for row in rows] == sorted(kept * 2)


def test_percentages_are_unrounded_doubles(spark):
    percentages = [
        percent(F.lit(part), F.lit(total)) for part, total in ((7, 100), (1, 3), (0, 0))
    ]
    assert spark.range(1).select(percentages).first() == (7.0, 100 / 3, None)
