"""Test staging of batches with conflicting fields and types. The events are synthetic."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from playstats.files import Location
from playstats.ingest.events import bulk_events
from playstats.ingest.repairs import recovered_events
from playstats.ingest.staging import stage_lines, stage_together, stage_with_schema
from playstats.model import TEXT
from playstats.operators.nested import (
    describe_fields,
    extract_field,
    integer_or_null,
    get_leaf_fields,
)
from tests.datasets import event, line, uuid
from tests.support import assert_rows, create_df

TRACK_SCHEMA = "recording_msid string, artist_msid string, track_name string"


@pytest.fixture
def stage(spark, tmp_path):
    def stage_events(name: str, *events: dict):
        lines = create_df(
            spark,
            "position long, line string",
            list(enumerate(map(json.dumps, events))),
        )
        return stage_lines(lines, Location(spark, str(tmp_path)), name)

    return stage_events


def test_batch_is_staged_only_once(stage):
    first = stage("delivery", {"a": 1})
    assert stage("delivery", {"b": 2}).inputFiles() == first.inputFiles()


def test_infers_field_types(stage):
    staged = stage(
        "delivery",
        {
            "whole": 1,
            "part": 1,
            "both": 1,
            "list": [],
            "Name": True,
            "nest": {"empty": {}},
            "mixed": {"a": 1},
        },
        {
            "whole": 10**20,
            "part": 2.0,
            "both": "",
            "list": [{}, 1],
            "name": "x",
            "nest": None,
            "mixed": [1],
            "": 0,
        },
        {"whole": None, "part": None, "nest": {"deep": {"er": False}}, "never": None},
    )
    assert_rows(
        get_leaf_fields(describe_fields(staged, "event", "position")),
        [
            ("whole", "integer", 2, 0),
            ("part", "number", 2, 0),
            ("both", "text", 2, 0),
            ("list", "array", 2, 0),
            ("mixed", "text", 2, 0),
            ("Name", "boolean", 1, 0),
            ("name", "text", 1, 1),
            ("", "integer", 1, 1),
            ("nest.deep.er", "boolean", 1, 2),
        ],
    )


def test_integers_are_preserved_in_mixed_numeric_field(stage):
    staged = stage("delivery", *[{"n": value} for value in (200, 1.5, 3.0, None)])
    integers = staged.select(
        "position", integer_or_null(extract_field(staged, "event.n", VariantType()))
    )
    assert_rows(integers, enumerate([200, None, None, None]))


@pytest.mark.parametrize(
    "broken", ["text", {"additional_info": [1]}], ids=["metadata", "additional info"]
)
def test_bulk_load_tolerates_event_with_mismatched_schema(stage, broken):
    events = bulk_events(
        stage("delivery", event(tracknumber=7), {"track_metadata": broken})
    )
    assert_rows(
        events.select("recording_msid", "tracknumber"),
        [(uuid("c", 1), 7), (None, None)],
    )


@pytest.mark.parametrize("order", [1, -1])
def test_combined_batches_preserve_all_fields_and_values(spark, tmp_path, stage, order):
    events = {
        "old": {
            "id": 1,
            "info": {"number": 7, "only_old": [{"a": 1}]},
            "shape": {"x": 1},
            "blank": {"y": 2},
        },
        "new": {
            "info": {"only_new": True, "number": "3/12", "only_old": [{"b": "2"}]},
            "shape": "flat",
            "blank": {},
        },
    }
    batches = {
        name: stage(name, payload) for name, payload in list(events.items())[::order]
    }
    combined = stage_together(batches, Location(spark, str(tmp_path)), "combined")
    assert {
        row[0]: json.loads(row[1])
        for row in combined.select("source", F.to_json("event")).collect()
    } == events
    assert_rows(
        combined.select(extract_field(combined, "event.info.number", TEXT)),
        [("7",), ("3/12",)],
    )


def test_applies_only_unambiguous_repairs(spark):
    key = uuid("c", 1)
    repairs = {
        line(time=1551398400999, artist=f" {uuid('a', 1)} "): [
            "time_in_milliseconds",
            "artist_key_respelled",
        ],
        line(recording=key.replace("-", "").upper()): ["recording_key_respelled"],
        json.dumps(event(recording=key[:-1]) | {"recording_msid": key}): [
            "recording_key_from_top_level"
        ],
    }
    unrepaired = [
        line(),
        line(time="yesterday"),
        line(recording=key[:-1]),
        line(None, 1551398400999),
        "{",
    ]
    lines = create_df(
        spark, "line string", [(text,) for text in [*repairs, *unrepaired]]
    )
    recovered = recovered_events(lines, create_df(spark, TRACK_SCHEMA, []))
    expected = [
        (text, names, key, "2019-03-01 00:00:00") for text, names in repairs.items()
    ]
    assert_rows(
        recovered.selectExpr(
            "line", "repairs", "recording_msid", "string(listened_at)"
        ),
        expected,
    )


def test_top_level_key_fallback_requires_matching_artist_and_title(spark):
    tracks = [(1, 1, "Dawn"), (2, 1, "Dusk"), (3, 2, "Dawn")]
    stored = [
        (uuid("c", recording), uuid("a", artist), title)
        for recording, artist, title in tracks
    ]
    lines = [
        (json.dumps(event(recording="cut") | {"recording_msid": uuid("c", number)}),)
        for number in (1, 2, 3, 4)
    ]
    recovered = recovered_events(
        create_df(spark, "line string", lines), create_df(spark, TRACK_SCHEMA, stored)
    )
    assert_rows(recovered.select("recording_msid"), [(uuid("c", 1),)])


def test_object_with_dynamic_keys_is_fully_profiled_but_stays_variant(
    spark, tmp_path, stage
):
    events = [
        {"player": {"build": number}, "by_id": {f"id{number}": number}}
        for number in range(3000)
    ]
    staged = stage("delivery", *events, {"once": "x"})
    typed, fields = stage_with_schema(staged, Location(spark, str(tmp_path)), "typed")
    assert get_leaf_fields(fields).count() == 3002
    assert typed.dtypes[1] == (
        "event",
        "struct<by_id:variant,once:string,player:struct<build:bigint>>",
    )
    values = typed.select(
        "event.player.build",
        "event.once",
        extract_field(typed, "event.by_id.id2999", TEXT),
    )
    assert_rows(
        values.filter("position >= 2999"), [(2999, None, "2999"), (None, "x", None)]
    )
