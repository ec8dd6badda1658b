"""End-to-end CLI tests, from synthetic event files to report files."""

import csv
from pathlib import Path

import pytest

from playstats.cli import main
from playstats.model import TABLES
from playstats.registry import named_queries
from playstats.sources.dataset import sandbox_store
from tests.datasets import line, uuid, write_lines

MARCH_1, DAY = 1551398400, 86400

pytestmark = pytest.mark.usefixtures("spark")


def read_report(folder: Path) -> list[list[str]]:
    """Return the header followed by the data rows of all CSV part files."""
    parts = [
        list(csv.reader(part.read_text("utf-8").splitlines()))
        for part in sorted(folder.glob("*.csv"))
    ]
    return [parts[0][0], *[row for part in parts for row in part[1:]]]


def test_run_command_writes_five_reports(tmp_path):
    lines = [
        line(time=MARCH_1 + seconds)
        for seconds in (0, 0, DAY - 1, DAY, 2 * DAY, 3 * DAY)
    ]
    lines += [
        line("†zoë", MARCH_1 + 12 * DAY, 2, names={"track_name": 'Dusk, "live"'}),
        line(recording=2),
    ]
    lines += [line("Bo B", MARCH_1 - 1), "not JSON"]
    input_path = write_lines(tmp_path / "in" / "a.jsonl", lines)
    store = str(tmp_path / "store")
    output_dir = tmp_path / "out"
    assert main(["create", store]) == 0
    assert main(["report", store, str(output_dir)]) == 0
    assert read_report(output_dir / "users_march_1_2019") == [["user_count"], ["0"]]

    assert (
        main(["run", input_path, store, str(output_dir), "--load-time", "2019-06-01"])
        == 0
    )
    assert read_report(output_dir / "top_10_users") == [
        ["user_name", "listen_count"],
        ["ann", "6"],
        ["Bo B", "1"],
        ["†zoë", "1"],
    ]
    assert read_report(output_dir / "users_march_1_2019") == [["user_count"], ["1"]]
    header, *first_tracks = read_report(output_dir / "first_song_per_user")
    assert header == ["user_name", "recording_msid", "track_name", "first_listen"]
    assert sorted(first_tracks) == [
        ["Bo B", uuid("c", 1), "Dawn", "2019-02-28 23:59:59"],
        ["ann", uuid("c", 1), "Dawn", "2019-03-01 00:00:00"],
        ["†zoë", uuid("c", 2), 'Dusk, "live"', "2019-03-13 00:00:00"],
    ]
    assert read_report(output_dir / "top_3_days_per_user") == [
        ["user", "number_of_listens", "date"],
        ["Bo B", "1", "2019-02-28"],
        ["ann", "3", "2019-03-01"],
        ["ann", "1", "2019-03-02"],
        ["ann", "1", "2019-03-03"],
        ["†zoë", "1", "2019-03-13"],
    ]
    header, *days = read_report(output_dir / "daily_active_users")
    assert header == ["date", "number_active_users", "percentage_active_users"]
    assert days[0] == ["2019-02-28 00:00:00", "1", "33.333333333333336"]
    assert "".join(day[1] for day in days) == "12222221111001"
    assert main(["check", store]) == 0


def test_ingests_compacts_and_queries_store(spark, tmp_path, capsys):
    input_path = write_lines(tmp_path / "in" / "a.jsonl", [line()])
    store = str(tmp_path / "store")
    main(["ingest", input_path, store, "--bulk"])
    assert "1 records processed" in capsys.readouterr().out
    write_lines(tmp_path / "in" / "b.jsonl", [line("bo")])
    main(["follow", input_path, store, str(tmp_path / "progress")])
    main(["compact", store, "--month", "2019-03-01"])
    main(
        [
            "sql",
            store,
            "SELECT user_name FROM listens ORDER BY 1",
            "--save",
            str(tmp_path / "users"),
        ]
    )
    assert sorted(spark.read.parquet(str(tmp_path / "users")).collect()) == [
        ("ann",),
        ("bo",),
    ]


def test_check_command_fails_on_orphaned_records(spark, awkward_data, capsys):
    assert (
        main(["check", sandbox_store(spark, awkward_data, *TABLES).location.path]) == 1
    )
    assert "missing parents" in capsys.readouterr().out


def test_lists_and_runs_named_queries(awkward_data, capsys):
    main(["list"])
    assert [text.split()[0] for text in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )
    main(["query", "top_users", awkward_data])
    assert "listen_count" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", awkward_data])
