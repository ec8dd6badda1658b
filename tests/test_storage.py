"""Test the store, published outputs, keyed tables and scratch storage."""

import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playstats.files import Location, publish
from playstats.ingest import inserts
from playstats.model import ARTISTS, LISTENS, RELEASES, TABLES, TRACKS
from playstats.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_all,
    temporary_folder,
    transient,
)
from playstats.session import using_settings
from playstats.sources.csv_files import read_csv, write_csv
from playstats.sources.dataset import read_table, sandbox_store
from playstats.sources.history import filter_new_listens
from playstats.sources.keyed_table import KeyedTable
from playstats.sources.monthly import read_months, rewrite_months
from playstats.sources.store import Store
from tests.datasets import EDGE_CASE_STRINGS
from tests.support import assert_rows, create_df, stopping_after

NOW = datetime(2019, 6, 1)
LISTEN_SCHEMA = "user_name string, recording_msid string, listened_at timestamp_ntz, created_at timestamp_ntz"


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


def create_monthly_listens(spark, *months: int, user: str = "ann"):
    return create_df(
        spark,
        LISTEN_SCHEMA,
        [(user, "track", datetime(2019, month, 15), NOW) for month in months],
    )


def list_parquet_files(path) -> set[Path]:
    return set(Path(path).glob("*.parquet"))


def test_new_store_registers_empty_sql_views(spark, folder):
    store = Store(spark, folder.path)
    store.create()
    store.register_views()
    for table in TABLES:
        assert spark.table(table.name).schema == table.schema
        assert spark.sql(f"SELECT * FROM {table.name}").isEmpty()
    schema = spark.read.parquet(store.folder(TRACKS).path).schema
    assert schema["recording_msid"].metadata == {"primary_key": True, "required": True}
    assert schema["release_msid"].metadata == {
        "primary_key": False,
        "required": False,
        "parent": "releases",
    }


@pytest.mark.parametrize(
    ("table", "feed", "number"),
    [
        (TRACKS, "incoming_tracks", "offer_no"),
        (LISTENS, "incoming_listens", "arrival_no"),
    ],
    ids=["tracks", "listens"],
)
def test_insert_if_absent_appends_only_inserted_rows(
    spark, awkward_data, table, feed, number
):
    store = sandbox_store(spark, awkward_data, table, *table.parents)
    before = store.read(table).collect()
    incoming = read_table(spark, awkward_data, feed)

    outcomes = inserts.insert_if_absent(store, table, incoming, number, NOW).collect()
    inserted = [
        (*[row[name] for name in table.columns], NOW)
        for row in outcomes
        if row.outcome == "inserted"
    ]
    rejected = [
        row for row in outcomes if row.outcome.startswith(("missing", "unknown"))
    ]
    assert inserted and rejected

    rerun_outcomes = inserts.insert_if_absent(
        store, table, incoming, number, datetime(2020, 1, 1)
    )
    assert rerun_outcomes.filter("outcome = 'inserted'").isEmpty()
    assert_rows(store.read(table), before + inserted)
    assert_rows(store.read_quarantine(table.name), rejected)


def test_fill_track_gaps_updates_only_null_values(spark, awkward_data):
    store = sandbox_store(spark, awkward_data, TRACKS)
    before = {row.recording_msid: row for row in store.read(TRACKS).collect()}
    incoming = read_table(spark, awkward_data, "incoming_tracks")

    filled_count = sum(
        row.filled_count for row in inserts.fill_track_gaps(store, incoming).collect()
    )
    after = store.read(TRACKS).collect()
    replaced = [
        old
        for row in after
        for old, new in zip(before[row.recording_msid], row)
        if old != new
    ]
    assert len(after) == len(before)
    assert filled_count > 0 and replaced == [None] * filled_count
    assert inserts.fill_track_gaps(store, incoming).isEmpty()


def test_key_lookup_prunes_partitions_to_incoming_months(spark, folder):
    store = Store(spark, folder.path)
    store.append(
        LISTENS,
        create_monthly_listens(spark, 1, 2, 3).union(
            create_monthly_listens(spark, 2, user="bo")
        ),
    )
    candidate_keys = store.keys_near(LISTENS, create_monthly_listens(spark, 2, 7))
    assert all(
        "listen_month=2019-02-01" in path for path in candidate_keys.inputFiles()
    )
    assert_rows(candidate_keys, [("ann", "track", datetime(2019, 2, 15))])


def test_month_overwrite_is_idempotent_and_preserves_other_partitions(
    spark, folder, tmp_path
):
    rewrite_months(create_monthly_listens(spark, 1, 2), folder)
    january_files = list_parquet_files(tmp_path / "listen_month=2019-01-01")
    for _ in range(2):
        rewrite_months(create_monthly_listens(spark, 2, user="bo"), folder)
    assert list_parquet_files(tmp_path / "listen_month=2019-01-01") == january_files
    stored = read_months(folder).select("user_name", "listen_month")
    assert_rows(stored, [("ann", date(2019, 1, 1)), ("bo", date(2019, 2, 1))])


def test_compaction_merges_files_of_selected_month(spark, folder, tmp_path):
    store = Store(spark, folder.path)
    for user in ("ann", "bo", "cy"):
        store.append(LISTENS, create_monthly_listens(spark, 1, 2, user=user))
    before = store.read(LISTENS).collect()
    store.compact_listens([date(2019, 2, 20)])
    assert_rows(store.read(LISTENS), before)
    assert [
        len(list_parquet_files(month))
        for month in sorted(tmp_path.glob("listens/listen_month=*"))
    ] == [3, 1]


def test_full_compaction_preserves_rows(spark, folder, tmp_path):
    store = Store(spark, folder.path)
    artists = [(key, "name", NOW) for key in "abc"]
    for artist in artists:
        store.append(ARTISTS, create_df(spark, ARTISTS.schema.toDDL(), [artist]))
    store.compact()
    assert_rows(store.read(ARTISTS), artists)
    assert len(list_parquet_files(tmp_path / "artists")) == 1
    assert sum(store.row_counts().values()) == len(artists)


def test_failed_write_preserves_published_version(spark, folder):
    publish(folder, "numbers", spark.range(2).write.parquet)

    def write_then_fail(path: str) -> None:
        spark.range(9).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(folder, "numbers", write_then_fail)
    assert folder.names() == ["numbers"]
    assert spark.read.parquet((folder / "numbers").path).count() == 2


def test_next_load_completes_update_interrupted_between_renames(
    spark, folder, monkeypatch
):
    store = Store(spark, folder.path)
    schema = "artist_msid string, artist_name string, created_at timestamp_ntz"
    store.append(
        ARTISTS, create_df(spark, schema, [("a", "old", NOW), ("b", "kept", NOW)])
    )
    original_take = Location.take

    def fail_at_last_rename(self, source, name):
        if self.path == folder.path:
            raise InterruptedError
        return original_take(self, source, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "take", fail_at_last_rename)
        store.update(ARTISTS, create_df(spark, schema, [("a", "new", NOW)]))
    store.create()
    assert_rows(store.read(ARTISTS), [("a", "new", NOW), ("b", "kept", NOW)])
    assert store.read(RELEASES).isEmpty()


def test_csv_round_trips_through_spark_and_stdlib_readers(spark, folder, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        "x" * 50_000,
        "\r",
        "\n",
        "\x00",
        "\ufeffmark",
        "\x85\u2028",
        '","',
        ' "a" ',
        '\\"',
        'a"\n"',
    ]
    rows = [(text, number, datetime(2018, 11, 4)) for number, text in enumerate(texts)]
    report = create_df(
        spark, "name string, number long, time timestamp_ntz", rows
    ).coalesce(1)
    write_csv(report.limit(1), folder, "report")
    assert_rows(read_csv(write_csv(report, folder, "report"), report.schema), rows)

    (part_file,) = (tmp_path / "report").glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [
            report.columns,
            *[list(map(str, row)) for row in rows],
        ]
    text = part_file.read_text(encoding="utf-8")
    assert "\nann ,4,2018-11-04 00:00:00\n" in text and '\n"say ""hi"", twice",' in text


def test_keyed_table_matches_reference_dict_across_snapshots(spark, folder):
    table = KeyedTable(folder, "key int, value int", ["key"], snapshot_every=3)
    states = [{}]
    for version in range(8):
        changes = [
            (key, version, (key + version) % 4 == 0) for key in range(version % 3, 6, 2)
        ]
        table.upsert(create_df(spark, "key int, value int, _deleted boolean", changes))
        state = states[-1] | {
            key: None if deleted else value for key, value, deleted in changes
        }
        states.append({key: value for key, value in state.items() if value is not None})

    assert sum(name.endswith("snapshot") for name in (folder / "part=0").names()) == 3
    for version, state in enumerate(states):
        assert_rows(table.read(before=version), state.items())
    assert_rows(
        table.written_in(6), [item for item in states[7].items() if item[1] == 6]
    )
    assert_rows(
        table.read(matching=create_df(spark, "key int", [(3,), (3,), (9,)])), [(3, 7)]
    )


def test_keyed_table_version_is_written_only_once(spark, folder):
    table = KeyedTable(folder, "key int, value int", ["key"])
    for value in (1, 2):
        table.upsert(create_df(spark, "key int, value int", [(0, value)]), version=5)
    assert_rows(table.read(), [(0, 1)])


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    (tmp_path / "foreign").touch()
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with using_settings(spark, allow_core_confs), using_settings(
        spark, {CHECKPOINT_SETTING: str(tmp_path)}
    ):
        with temporary_folder(spark) as scratch_dir:
            files = materialize(spark.range(3), scratch_dir).inputFiles()
        assert files and all(str(tmp_path) in path for path in files)
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


@pytest.mark.parametrize("renames", range(6))
def test_all_rows_are_readable_after_interrupted_compaction(
    spark, folder, monkeypatch, renames
):
    store = Store(spark, folder.path)
    artists = [(key, "name", NOW) for key in "ab"]
    for user, artist in zip(("ann", "bo"), artists):
        store.append(LISTENS, create_monthly_listens(spark, 3, user=user))
        store.append(ARTISTS, create_df(spark, ARTISTS.schema.toDDL(), [artist]))
    with stopping_after(monkeypatch, renames):
        store.compact()
    assert_rows(
        store.listens_on([date(2019, 3, 15)]).select("user_name"), [("ann",), ("bo",)]
    )
    assert_rows(store.read(ARTISTS), artists)
    store.append(LISTENS, create_monthly_listens(spark, 3, user="cy"))
    assert store.read(LISTENS).count() == 3


def test_single_day_read_lists_only_one_month_partition(spark, folder):
    store = Store(spark, folder.path)
    store.append(LISTENS, create_monthly_listens(spark, 1, 2, 3))
    day_listens = store.listens_on([date(2019, 2, 15)])
    assert day_listens.count() == 1 and all(
        "listen_month=2019-02-01" in path for path in day_listens.inputFiles()
    )
    assert store.listens_on([date(2019, 2, 16)]).isEmpty()
    assert (
        filter_new_listens(create_monthly_listens(spark, 2, 4), store.history()).count()
        == 1
    )


def test_key_lookup_prefilters_large_table_for_small_batch(spark, folder):
    store = Store(spark, folder.path)
    artists = create_df(
        spark, ARTISTS.schema.toDDL(), [(str(key), "name", NOW) for key in range(500)]
    )
    store.append(ARTISTS, artists)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            store.keys_near(ARTISTS, artists.filter("artist_msid = '7'")), [("7",)]
        )


def test_keyed_table_reads_and_compacts_only_affected_partitions(
    spark, folder, tmp_path
):
    table = KeyedTable(
        folder, "key int, value int", ["key"], F.col("key") % 3, snapshot_every=2
    )
    table.upsert(create_df(spark, "key int, value int", [(key, 0) for key in range(5)]))
    unaffected_paths = set(tmp_path.glob("part=0/*/*"))
    for value in (1, 2):
        table.upsert(
            create_df(
                spark,
                "key int, value int, _deleted boolean",
                [(1, value, False), (2, value, True)],
            )
        )
    assert set(tmp_path.glob("part=0/*/*")) == unaffected_paths
    (path,) = table.read(matching=create_df(spark, "key int", [(4,)])).inputFiles()
    assert "part=1" in path
    assert_rows(table.read(), [(0, 0), (1, 2), (3, 0), (4, 0)])


def test_partially_written_upsert_is_never_visible(spark, folder, monkeypatch):
    table = KeyedTable(folder, "key int, value int", ["key"], F.col("key") % 3)
    with stopping_after(monkeypatch, 2):
        table.upsert(
            create_df(spark, "key int, value int", [(key, 1) for key in range(3)])
        )
    assert table.read().isEmpty()
    table.upsert(create_df(spark, "key int, value int", [(0, 2)]))
    assert_rows(table.read(), [(0, 2)])


def test_transient_step_cleans_up_intermediate_files(spark, tmp_path):
    @transient
    def duplicate_rows(df):
        first, second = materialize_all(df, df)
        return first.union(second)

    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with using_settings(spark, allow_core_confs), using_settings(
        spark, {CHECKPOINT_SETTING: str(tmp_path)}
    ):
        result = transient(duplicate_rows)(spark.range(3))
    assert result.count() == 6
    assert {path.as_uri() for path in tmp_path.rglob("*.parquet")} == set(
        result.inputFiles()
    )
