"""Test the main and bulk loaders from input files to stored tables, using synthetic events."""

import gzip
import os
from datetime import datetime
from pathlib import Path

import pytest

from playstats.ingest.loaders import (
    MAIN_TABLES,
    REJECTED_LINES,
    load_delivery,
    load_delivery_in_bulk,
    read_discarded_ids,
)
from playstats.model import ARTISTS, LISTENS, RELEASES, TABLES, TRACK_TAGS, TRACKS
from playstats.quality import constraints
from playstats.session import using_settings
from playstats.sources.event_files import scan_numbered_lines
from playstats.sources.store import Store
from playstats.streaming.loading import load_arriving_files
from tests.datasets import ABSENT, line, uuid, write_lines
from tests.support import assert_rows

MONDAY = datetime(2019, 6, 3)
TUESDAY = datetime(2019, 6, 4)
A1, A2, A3 = (uuid("a", number) for number in (1, 2, 3))
C1, C2, C3, C4 = (uuid("c", number) for number in (1, 2, 3, 4))
B1, D1 = uuid("b", 1), uuid("d", 1)

FIRST_LINE = line(
    release_msid=B1,
    recording_mbid=D1.upper(),
    tracknumber=7,
    tags=["rock", "rock", "Rock"],
)
DELIVERY = [
    FIRST_LINE,
    FIRST_LINE,
    line(
        recording=2,
        names={"track_name": 'Dusk, "live"', "artist_name": "the owls"},
        tracknumber="3/12",
    ),
    line(
        time=1551484799,
        names={"track_name": "Dawn (edit)"},
        isrc="late",
        tags=["pop", None],
    ),
    line(
        "Bo B",
        1551398399,
        3,
        2,
        {"track_name": ABSENT, "artist_name": "Ёж"},
        release_msid="",
    ),
    '{"user_name":"x"',
    line(
        ABSENT,
        recording=4,
        artist=3,
        names={"track_name": "Boo", "artist_name": "Ghost"},
    ),
    line("cy", artist=ABSENT),
    line("cy", recording=5, artist=ABSENT),
]


def collect_tables(store: Store, tables=MAIN_TABLES) -> dict:
    return {
        table: sorted(map(tuple, store.read(table).collect()), key=repr)
        for table in tables
    }


def assert_constraints_hold(store: Store) -> None:
    tables = {table: store.read(table) for table in TABLES}
    assert constraints.find_duplicate_keys(tables).collect() == []
    assert constraints.find_orphan_keys(tables).collect() == []
    assert constraints.count_null_violations(tables).collect() == []


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    return write_lines(tmp_path_factory.mktemp("delivery") / "events.jsonl", DELIVERY)


@pytest.fixture(scope="module")
def loaded(spark, delivery, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    load_delivery(spark, delivery, store.location.path, MONDAY)
    return store


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


def test_deduplication_keeps_all_values_from_first_record(loaded):
    assert_rows(loaded.read(ARTISTS), [(A1, "The Owls", MONDAY), (A2, "Ёж", MONDAY)])
    assert_rows(loaded.read(RELEASES), [(B1, None, "", MONDAY)])
    assert_rows(
        loaded.read(TRACKS),
        [
            (C1, "Dawn", A1, B1, D1, None, None, None, 7, None, MONDAY),
            (C2, 'Dusk, "live"', A1, *[None] * 7, MONDAY),
            (C3, "", A2, *[None] * 7, MONDAY),
        ],
    )
    assert_rows(
        loaded.read(TRACK_TAGS), [(C1, tag, MONDAY) for tag in ("rock", "Rock", "pop")]
    )
    assert_rows(
        loaded.read(LISTENS).drop("created_at"),
        [
            ("ann", C1, datetime(2019, 3, 1)),
            ("ann", C2, datetime(2019, 3, 1)),
            ("ann", C1, datetime(2019, 3, 1, 23, 59, 59)),
            ("Bo B", C3, datetime(2019, 2, 28, 23, 59, 59)),
        ],
    )
    assert_constraints_hold(loaded)


def test_repeated_load_writes_no_rows_or_files(spark, delivery, loaded):
    files = set(Path(loaded.location.path).rglob("*"))
    report = load_delivery(spark, delivery, loaded.location.path, TUESDAY)
    assert report.records == 7
    assert [(load.offered, load.added) for load in report.tables] == [
        (5, 0),
        (2, 0),
        (5, 0),
        (7, 0),
        (5, 0),
    ]
    assert set(Path(loaded.location.path).rglob("*")) == files


def test_rejected_lines_are_quarantined_with_source_location_and_reason(loaded):
    reasons = {
        6: "malformed_json",
        7: "missing_required",
        8: "invalid_key",
        9: "invalid_key",
    }
    expected = [
        ("events.jsonl", number, DELIVERY[number - 1], reason)
        for number, reason in reasons.items()
    ]
    assert_rows(loaded.read_quarantine(REJECTED_LINES), expected)


@pytest.mark.parametrize(
    "last_table", [ARTISTS, TRACKS, TRACK_TAGS], ids=lambda table: table.name
)
def test_interrupted_load_preserves_constraints_and_completes_on_restart(
    spark, delivery, loaded, store, last_table
):
    def interrupt(table_load):
        if table_load.table is last_table:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_delivery(spark, delivery, store.location.path, MONDAY, interrupt)
    assert store.read(last_table).count() > 0
    assert store.read(LISTENS).count() == 0
    assert_constraints_hold(store)

    load_delivery(spark, delivery, store.location.path, MONDAY)
    assert collect_tables(store) == collect_tables(loaded)
    assert store.read_quarantine(REJECTED_LINES).count() == 4


@pytest.mark.parametrize("load", [load_delivery, load_delivery_in_bulk])
def test_reloading_modified_file_inserts_only_new_keys(spark, store, tmp_path, load):
    path = tmp_path / "in" / "events.jsonl"
    load(spark, write_lines(path, [line()]), store.location.path, MONDAY)
    late_event = line(time=0, recording=2, names={"artist_name": "Renamed"})
    load(spark, write_lines(path, [late_event, line()]), store.location.path, TUESDAY)

    assert_rows(store.read(ARTISTS), [(A1, "The Owls", MONDAY)])
    listens = [
        ("ann", C1, datetime(2019, 3, 1), MONDAY),
        ("ann", C2, datetime(1970, 1, 1), TUESDAY),
    ]
    assert_rows(store.read(LISTENS), listens)


@pytest.mark.parametrize("load", [load_delivery, load_delivery_in_bulk])
def test_files_in_subfolders_load_in_path_order(spark, store, tmp_path, load):
    for folder, name in (("05/02", "a"), ("05/01", "b")):
        write_lines(
            tmp_path / "in" / folder / f"{name}.jsonl",
            [line(names={"artist_name": folder})],
        )
    assert load(spark, str(tmp_path / "in"), store.location.path, MONDAY).records == 2
    assert_rows(store.read(ARTISTS), [(A1, "05/01", MONDAY)])


def test_listens_at_min_and_max_timestamps_are_stored_once(spark, store, tmp_path):
    folder = write_lines(
        tmp_path / "in" / "events.jsonl",
        [line(time=-62135596800), line(time=253402300799)],
    )
    reports = [load_delivery(spark, folder, store.location.path) for _ in range(2)]
    assert [report.tables[-1].added for report in reports] == [2, 0]
    times = store.read(LISTENS).selectExpr("string(listened_at)")
    assert_rows(times, [("0001-01-01 00:00:00",), ("9999-12-31 23:59:59",)])


def test_bulk_load_validates_records_per_table(spark, delivery, store):
    report = load_delivery_in_bulk(spark, delivery, store.location.path, MONDAY)
    assert report.records == 8
    assert_rows(store.read(ARTISTS).select("artist_msid"), [(A1,), (A2,), (A3,)])
    assert_rows(store.read(RELEASES), [(B1, None, None, MONDAY)])
    assert_rows(
        store.read(TRACKS).select("recording_msid", "recording_mbid"),
        [(c, None) for c in (C1, C2, C3, C4)],
    )
    assert_rows(
        store.read(LISTENS).filter("user_name = 'cy'").select("recording_msid"), [(C1,)]
    )
    assert store.read(TRACK_TAGS).count() == 0
    assert_constraints_hold(store)

    rerun_report = load_delivery_in_bulk(spark, delivery, store.location.path, TUESDAY)
    assert [load.added for load in rerun_report.tables] == [0, 0, 0, 0]
    assert len((store.location / "staging").names()) == 1


@pytest.mark.parametrize("load", [load_delivery, load_delivery_in_bulk])
def test_floats_are_nulled_in_track_number_and_preserved_in_track_name(
    spark, store, tmp_path, load
):
    cases = {
        1: (7.0, 2.0),
        2: (7, 2),
        3: ("7", "2"),
        4: (7.5, 2.5),
        5: (10**20, 10**20),
    }
    lines = [
        line(recording=n, tracknumber=number, names={"track_name": name})
        for n, (number, name) in cases.items()
    ]
    load(
        spark,
        write_lines(tmp_path / "in" / "events.jsonl", lines),
        store.location.path,
        MONDAY,
    )
    stored = (
        store.read(TRACKS)
        .orderBy("recording_msid")
        .select("tracknumber", "track_name")
        .collect()
    )
    assert stored == [
        (None, "2.0"),
        (7, "2"),
        (7, "2"),
        (None, "2.5"),
        (None, str(10**20)),
    ]


def test_discarded_ids_are_recorded_once_across_reruns(spark, store, tmp_path):
    lines = ["", line(None, track_mbid="rejected")]
    lines += [line(recording_mbid=f" {D1}", release_mbid="", track_mbid=D1.upper())]
    lines += [line(track_mbid={"a": [1, "b"]}, release_mbid=7, recording_mbid=None)] * 2
    folder = write_lines(tmp_path / "in" / "events.jsonl", lines)
    assert [
        load_delivery(spark, folder, store.location.path).discarded_ids
        for _ in range(2)
    ] == [5, 5]
    expected = [(3, "recording_mbid", f" {D1}")]
    non_string_ids = [("track_mbid", '{"a":[1,"b"]}'), ("release_mbid", "7")]
    expected += [(number, *entry) for number in (4, 5) for entry in non_string_ids]
    assert_rows(read_discarded_ids(store), [("events.jsonl", *row) for row in expected])
    assert len((store.location / "quarantine" / "discarded_ids").names()) == 1


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    files = {
        "B.txt": ["", "x"],
        "a b+%41.txt": [f"line {number}" for number in range(600)],
        "ä.txt": ["same"] * 3,
    }
    files["b ö+m.txt"] = ["\ufeffmarked", "\ufefftwice"]
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    files["z.txt.gz"] = ["packed", "too"]
    (tmp_path / "z.txt.gz").write_bytes(gzip.compress(b"packed\r\ntoo"))

    with using_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        scanned = scan_numbered_lines(spark, str(tmp_path))
    expected = [
        (name, number, text)
        for name in sorted(files)
        for number, text in enumerate(files[name], 1)
    ]
    assert_rows(
        scanned,
        [
            (name, number, order, text)
            for order, (name, number, text) in enumerate(expected, 1)
        ],
    )


def test_streaming_load_matches_batch_load_even_after_checkpoint_loss(
    spark, loaded, store, tmp_path
):
    def run_stream(checkpoint: str) -> None:
        paths = (str(tmp_path / "in"), store.location.path, str(tmp_path / checkpoint))
        load_arriving_files(spark, *paths, load_time=MONDAY).awaitTermination()

    for name, lines in (("1.jsonl", DELIVERY[:3]), ("2.jsonl", DELIVERY[3:])):
        write_lines(tmp_path / "in" / name, lines)
        run_stream("progress")
    assert collect_tables(store) == collect_tables(loaded)

    run_stream("fresh-progress")
    assert collect_tables(store) == collect_tables(loaded)


def test_streaming_load_ingests_late_file_with_old_modification_time(
    spark, store, tmp_path
):
    paths = (str(tmp_path / "in"), store.location.path, str(tmp_path / "progress"))
    for user, modified_at in (("ann", datetime.now()), ("bo", MONDAY)):
        file = tmp_path / "in" / f"{user}.jsonl"
        write_lines(file, [line(user)])
        os.utime(file, (modified_at.timestamp(),) * 2)
        load_arriving_files(spark, *paths).awaitTermination()
    assert_rows(store.read(LISTENS).select("user_name"), [("ann",), ("bo",)])
