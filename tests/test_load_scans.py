"""Test how often the loaders scan a delivery and the store, using synthetic events and listens."""

from datetime import datetime

import pytest

from playstats.ingest.loaders import load_delivery
from playstats.ingest.queries import ingest_full, ingest_resume
from playstats.model import ARTISTS, LISTENS, TABLES, TRACKS
from playstats.session import using_settings
from playstats.sources.dataset import SANDBOX_LOAD_TIME
from playstats.sources.store import Store
from tests import datasets
from tests.datasets import line, uuid, write_lines
from tests.support import assert_rows, counting_bytes, create_df

MARCH_1 = datetime(2019, 3, 1)
C1 = uuid("c", 1)
HISTORY = [(f"user {number}", C1, MARCH_1, MARCH_1) for number in range(5000)]
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def dataset(folder, lines: list[str], listens: list[tuple]) -> str:
    archive = [
        {"line_no": number, "file_name": "events.jsonl", "line": text}
        for number, text in enumerate(lines)
    ]
    stored = [dict(zip(LISTENS.schema.names, listen)) for listen in listens]
    return datasets.write(folder, {"listen_lines": archive, "listens": stored})


def test_load_interrupted_at_parent_table_does_not_scan_history(spark, tmp_path):
    def interrupt(table_load):
        if table_load.table is TRACKS:
            raise InterruptedError

    store = Store(spark, str(tmp_path / "store"))
    store.append(LISTENS, create_df(spark, LISTENS.schema.toDDL(), HISTORY))
    delivery = write_lines(tmp_path / "in" / "events.jsonl", [line()])
    with counting_bytes(spark, tmp_path) as metrics, pytest.raises(InterruptedError):
        load_delivery(spark, delivery, store.location.path, progress=interrupt)
    assert store.read(TRACKS).count() == 1
    assert metrics["rows_read"] < len(HISTORY)


def test_resumed_load_is_read_back_in_one_scan(spark, tmp_path):
    folder = dataset(tmp_path, [line("ann"), line("user 7")], HISTORY)
    with counting_bytes(spark, tmp_path) as metrics:
        assert_rows(ingest_resume(spark, folder), [("ann", C1, MARCH_1)])
    # Expect four history scans: the copy, the second run's key lookup, the read-back, and the diff against the input.
    assert metrics["rows_read"] < 5 * len(HISTORY)


def test_resumed_load_adds_only_new_listens_despite_duplicates_and_nulls(
    spark, tmp_path
):
    stored = [("bo", C1, MARCH_1, SANDBOX_LOAD_TIME)] * 2 + [
        ("ann", None, MARCH_1, MARCH_1),
        ("ann", C1, None, None),
    ]
    # The last line is intentionally malformed.
    lines = [
        line("ann"),
        line("ann"),
        line("bo"),
        line(""),
        line(None),
        "",
        '{"user_name":',
    ]
    assert_rows(
        ingest_resume(spark, dataset(tmp_path, lines, stored)),
        [("ann", C1, MARCH_1), ("", C1, MARCH_1)],
    )


def test_main_load_counts_rows_without_extra_scans(spark, tmp_path):
    lines = [
        line(f"user {number}", recording=number, tags=["rock"])
        for number in range(1, 1000)
    ]
    delivery = write_lines(tmp_path / "in" / "events.jsonl", lines)
    with using_settings(spark, NO_BROADCAST), counting_bytes(
        spark, tmp_path
    ) as metrics:
        report = load_delivery(spark, delivery, str(tmp_path / "store"))
    assert [(load.offered, load.added) for load in report.tables] == [
        (999, 1),
        (0, 0),
        *[(999, 999)] * 3,
    ]
    # Expect eight input scans: one to parse, one for each of the five tables, and two for the history lookup.
    assert metrics["rows_read"] <= 8 * len(lines)


def test_stored_rows_are_counted_without_a_scan(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.create()
    store.append(
        LISTENS,
        create_df(spark, LISTENS.schema.toDDL(), [*HISTORY, HISTORY[0], (None,) * 4]),
    )
    with using_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "8k"}
    ), counting_bytes(spark, tmp_path) as metrics:
        assert store.row_counts() == dict.fromkeys(TABLES, 0) | {
            LISTENS: len(HISTORY) + 2
        }
    assert metrics["rows_read"] < 100
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_incoming_row_counts_include_duplicates_and_exclude_nulls(spark, tmp_path):
    lines = [line(release_msid=uuid("b", 1), tags=["rock", None, "rock", ""])] * 2
    lines += [
        line("bo", release_msid="", tags=None),
        line("cy", tags="rock"),
        line("cy", tags=[None]),
    ]
    # These lines are intentionally invalid and should be rejected.
    lines += [
        line(None, release_msid=uuid("b", 2), tags=["pop"]),
        line(artist=datasets.ABSENT, tags=["pop"]),
        "",
    ]
    stored = [("bo", C1, MARCH_1, MARCH_1)] * 2 + [(None, C1, None, MARCH_1)]
    expected = [
        ("artists", 0, 5, 1, 1),
        ("releases", 0, 2, 1, 1),
        ("tracks", 0, 5, 1, 1),
        ("track_tags", 0, 6, 2, 2),
    ]
    assert_rows(
        ingest_full(spark, dataset(tmp_path, lines, stored)),
        [*expected, ("listens", 3, 5, 2, 5)],
    )


def test_stored_keys_are_prefiltered_only_when_table_is_larger_than_delivery(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    artists = create_df(
        spark,
        ARTISTS.schema.toDDL(),
        [(str(key), "name", MARCH_1) for key in range(500)],
    )
    store.append(ARTISTS, artists)
    incoming = artists.filter("artist_msid = '7'")
    with using_settings(spark, NO_BROADCAST):
        assert_rows(store.keys_near(ARTISTS, incoming, offered_count=1), [("7",)])
        assert (
            store.keys_near(
                ARTISTS, incoming.crossJoin(spark.range(1000)), offered_count=1000
            ).count()
            == 500
        )
