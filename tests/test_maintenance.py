"""Test the jobs that modify stored rows, using small synthetic stores and hand-computed expected results."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playstats.files import Location
from playstats.ingest.loaders import (
    REJECTED_LINES,
    load_delivery,
    load_delivery_in_bulk,
)
from playstats.ingest.staging import stage_lines
from playstats.maintenance.erasure import erase_users
from playstats.maintenance.merging import merge_duplicate_recordings
from playstats.maintenance.references import (
    RepairReport,
    orphan_table_name,
    repair_references,
)
from playstats.maintenance.undo import undo_load
from playstats.model import (
    ARTISTS,
    INCOMING_TRACKS,
    LISTENS,
    RELEASES,
    TRACK_TAGS,
    TRACK_WORKS,
    TRACKS,
    WORKS,
)
from playstats.plans.track_history import TrackHistory
from playstats.session import run_concurrently
from playstats.sources.store import Store
from tests.datasets import line, uuid, write_lines
from tests.support import assert_rows, create_df, stopping_after

EARLY, BAD, LATE, NOW = (datetime(2019, 1, day, 3) for day in (2, 3, 4, 5))
MARCH, APRIL, MAY = (datetime(2019, month, 1) for month in (3, 4, 5))


def track(
    key: str,
    artist: str = "a",
    release: str | None = None,
    loaded=EARLY,
    isrc=None,
    link=None,
) -> tuple:
    return key, "Dawn", artist, release, None, None, isrc, link, None, None, loaded


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def populate_store(store: Store, tables: dict) -> None:
    dfs = {
        table: create_df(store.spark, table.schema.toDDL(), rows)
        for table, rows in tables.items()
    }
    run_concurrently(
        store.spark, [partial(store.append, *entry) for entry in dfs.items()]
    )


def assert_store_rows(store: Store, tables: dict) -> None:
    for table, rows in tables.items():
        assert_rows(store.read(table), rows)


def list_parquet_files(store: Store, pattern: str = "**") -> set[Path]:
    return set(Path(store.location.path).glob(f"{pattern}/*.parquet"))


def test_erasure_removes_all_user_data_and_skips_unaffected_partitions(
    spark, store, tmp_path, monkeypatch
):
    lines = [
        line("gone"),
        line("gone", artist=None),
        line("gone")[:-9],
        line("ann"),
        line("ann", artist=None),
    ]
    for load in (load_delivery, load_delivery_in_bulk):
        load(
            spark,
            write_lines(tmp_path / "in" / "events.jsonl", lines),
            store.location.path,
            NOW,
        )
    populate_store(
        store, {LISTENS: [("gone", "t", APRIL, EARLY), ("Gone", "t", MAY, EARLY)]}
    )
    store.compact_listens()
    may_files = list_parquet_files(store, "listens/listen_month=2019-05-01")

    requests = create_df(
        spark, "user_name string", [("gone",), ("gone",), (None,), ("ann ",)]
    )
    erase = partial(
        erase_users, spark, store.location.path, requests, str(tmp_path / "retired")
    )
    with stopping_after(monkeypatch, 2):
        erase()
    assert_rows(erase(), [(APRIL.date(), 1, 1)])
    assert_store_rows(
        store, {LISTENS: [("ann", uuid("c", 1), MARCH, NOW), ("Gone", "t", MAY, EARLY)]}
    )
    assert list_parquet_files(store, "listens/listen_month=2019-05-01") == may_files
    assert_rows(store.read_quarantine(REJECTED_LINES).select("line"), [(lines[-1],)])
    for file in (files := list_parquet_files(store)):
        assert (
            spark.read.parquet(str(file))
            .filter(F.to_json(F.struct("*")).contains("gone"))
            .isEmpty()
        ), file
    assert erase().isEmpty() and list_parquet_files(store) == files


@pytest.mark.parametrize("renames", [2, 10])
def test_undo_load_retains_rows_referenced_by_other_loads(
    spark, store, monkeypatch, renames
):
    retained = {
        ARTISTS: [("needed", "", BAD), ("old", "", EARLY)],
        RELEASES: [("needed", None, None, BAD)],
        TRACKS: [
            track("heard again", "needed", loaded=BAD),
            track("newer", "old", "needed", LATE),
        ],
        TRACK_TAGS: [("heard again", "rock", BAD)],
        WORKS: [("needed", BAD)],
        TRACK_WORKS: [("heard again", "needed", BAD)],
        LISTENS: [("ann", "heard again", MARCH, LATE), ("ann", "orphan", MARCH, EARLY)],
    }
    removed = {
        ARTISTS: [("unused", "", BAD)],
        RELEASES: [("unused", None, None, BAD)],
        TRACKS: [track("heard once", "unused", "unused", BAD)],
        TRACK_TAGS: [("heard once", "rock", BAD), ("newer", "pop", BAD)],
        WORKS: [("unused", BAD)],
        TRACK_WORKS: [("heard once", "unused", BAD)],
        LISTENS: [("bo", "heard again", MARCH, BAD), ("bo", "heard once", APRIL, BAD)],
    }
    populate_store(
        store, {table: retained[table] + removed[table] for table in retained}
    )
    with stopping_after(monkeypatch, renames):
        undo_load(spark, store.location.path, date(2019, 1, 3))
    assert (
        undo_load(spark, store.location.path, date(2019, 1, 3))
        .filter("outcome = 'kept'")
        .count()
        == 6
    )
    assert_store_rows(store, retained)


def test_merge_resolves_transitive_matches_and_deduplicates_rows(
    spark, store, monkeypatch
):
    tracks = [
        track("1", isrc="x"),
        track("2", isrc="x", link="y"),
        track("3", link="y"),
        track("4", isrc="y", link=""),
    ]
    unaffected = [
        ("ann", "4", MARCH, EARLY),
        ("ann", "orphan", MARCH, EARLY),
        ("bo", "1", MAY, LATE),
    ]
    to_merge = [
        ("ann", "1", MARCH, LATE),
        ("ann", "2", MARCH, EARLY),
        ("ann", "3", APRIL, LATE),
    ]
    tags = [("2", "rock", LATE), ("3", "rock", BAD), ("1", "Rock", NOW)]
    populate_store(
        store, {TRACKS: tracks, LISTENS: unaffected + to_merge, TRACK_TAGS: tags}
    )
    with stopping_after(monkeypatch, 4):
        merge_duplicate_recordings(spark, store.location.path)
    assert_rows(
        merge_duplicate_recordings(spark, store.location.path).drop("listens_moved"),
        [("1", 2)],
    )
    merged = [("ann", "1", MARCH, EARLY), ("ann", "1", APRIL, LATE)]
    assert_store_rows(
        store,
        {
            TRACKS: tracks[::3],
            LISTENS: unaffected + merged,
            TRACK_TAGS: [("1", "rock", BAD), tags[2]],
        },
    )
    assert merge_duplicate_recordings(spark, store.location.path).isEmpty()


def test_repair_backfills_parents_from_events_and_quarantines_remaining_orphans(
    spark, store, tmp_path, monkeypatch
):
    (a1, a2, a3), (c1, c2, c3, c4) = (
        [uuid(kind, n) for n in range(1, stop)] for kind, stop in (("a", 4), ("c", 5))
    )
    listens = [("ann", key, MARCH, EARLY) for key in (c1, c2, c3, c4)]
    tracks = [track(c1, a1, "lost release"), track(c2, a3)]
    populate_store(
        store,
        {
            ARTISTS: [(a1, "", EARLY)],
            TRACKS: tracks,
            LISTENS: listens,
            TRACK_WORKS: [(c2, "work", EARLY)],
        },
    )
    lines = [
        line(recording=3, artist=None),
        line(recording=3, artist=2),
        line(recording=3),
        line(recording=2),
    ]
    numbered_lines = create_df(
        spark, "position long, line string", list(enumerate(lines))
    )
    delivery = stage_lines(numbered_lines, Location(spark, str(tmp_path)), "in")

    repair = partial(repair_references, spark, store.location.path, delivery, NOW)
    with stopping_after(monkeypatch, 5):
        repair()
    assert repair().changed[TRACKS] == 1
    parents = {
        ARTISTS: [(a1, "", EARLY), (a2, "The Owls", NOW)],
        WORKS: [("work", NOW)],
    }
    assert_store_rows(
        store, parents | {TRACKS: [track(c1, a1), track(c3, a2, loaded=NOW)]}
    )
    assert_store_rows(store, {LISTENS: listens[::2], TRACK_WORKS: []})
    assert_rows(
        store.read_quarantine(orphan_table_name(LISTENS)),
        [(*row, "unknown_track") for row in listens[1::2]],
    )
    assert_rows(
        store.read_quarantine(orphan_table_name(TRACKS)),
        [(*tracks[1], "unknown_artist")],
    )
    assert repair() == RepairReport()


def test_track_history_merge_is_idempotent_for_overlapping_batches(spark, tmp_path):
    def create_incoming_df(*updates: tuple):
        rows = [
            (number, time, *track(key, isrc=isrc)[:-1])
            for number, key, isrc, time in updates
        ]
        return create_df(spark, INCOMING_TRACKS.toDDL(), rows)

    first_batch = [
        (-1, "old", None, BAD),
        (2, "old", "", LATE),
        (3, "new", "x", MARCH),
        (4, None, "x", MARCH),
    ]
    second_batch = [(70_000, "old", "", NOW), (70_001, "old", None, BAD)]
    second_batch += [(200_000, "old", None, MAY), (200_001, "old", "y", MAY)]
    history = TrackHistory(Location(spark, str(tmp_path)))
    history.build(
        create_df(spark, TRACKS.schema.toDDL(), [track("old"), track("quiet")])
    )
    for batch in (first_batch, first_batch + second_batch, second_batch):
        history.merge(create_incoming_df(*batch))
    periods = [(None, EARLY, LATE), ("", LATE, BAD), (None, BAD, MAY), ("y", MAY, None)]
    expected_versions = [
        ("old", number, *period) for number, period in enumerate(periods, start=1)
    ]
    stored = history.read().select(
        "recording_msid", "version_no", "isrc", "valid_from", "valid_to"
    )
    assert_rows(
        stored,
        [
            *expected_versions,
            ("quiet", 1, None, EARLY, None),
            ("new", 1, "x", MARCH, None),
        ],
    )
