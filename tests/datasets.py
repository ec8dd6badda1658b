"""Small test datasets. All names, keys and events are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playstats.sources.dataset import SCHEMAS, table_path

EPOCH = datetime(1970, 1, 1)
ABSENT = object()

EDGE_CASE_STRINGS = [
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    "zoë",
    "zoë",
    "�",
    "～",
    "\U0001f3b5",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nlines",
    "mac\rlines",
    "\ttab",
    "#hash",
    "null",
]

TITLES = [
    "Night Song",
    " NIGHT SONG  ",
    "Night Songs",
    "Might Song",
    "Nigt Song",
    "Nihgt Song",
    "\tNight Song",
    "Night Söng",
    "Night SÖng",
    "Night S\U0001f3b5ng",
    "aaaaa",
    "aaaaaa",
    "aaaa",
    "la" * 400,
    "la" * 200 + "x" + "la" * 200,
]

INVALID_JSON_OBJECTS = [
    "",
    "  ",
    "null",
    "17",
    '"text"',
    "plain text",
    "[]",
    '{"user_name":"x"',
    '{"user_name":"x",}',
    '{"user_name":NaN}',
    '{"user_name":01}',
    '{"user_name":"raw\nbreak"}',
    '{"unknown":"bad \\q escape"}',
    '{"track_metadata":"wrong type"} and junk',
]


def uuid(prefix_digit: str, number: int) -> str:
    """Build a readable UUID from a hex digit identifying the entity type and a sequence number."""
    return f"{prefix_digit * 8}-0000-0000-0000-{number:012d}"


def event(
    user="ann", time=1551398400, recording=1, artist=1, names=None, **info
) -> dict:
    """Build a nested event. Integer recording and artist values become UUIDs, and ``ABSENT`` omits a field."""

    def drop_absent(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if value is not ABSENT}

    keys = {
        "recording_msid": (
            uuid("c", recording) if isinstance(recording, int) else recording
        ),
        "artist_msid": uuid("a", artist) if isinstance(artist, int) else artist,
    }
    metadata = {
        "artist_name": "The Owls",
        "track_name": "Dawn",
        "additional_info": drop_absent(keys | info),
    }
    return drop_absent(
        {
            "user_name": user,
            "listened_at": time,
            "track_metadata": drop_absent(metadata | (names or {})),
        }
    )


def line(*args, **kwargs) -> str:
    """Build an ``event`` and serialize it as a JSON line."""
    return json.dumps(event(*args, **kwargs))


def write_lines(path: Path, lines: list[str]) -> str:
    """Write a JSON Lines file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{text}\n" for text in lines), encoding="utf-8")
    return str(path.parent)


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset as Parquet and return its directory. Omitted tables are empty, and omitted fields are null."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, table_path(str(data_dir), name))
    return str(data_dir)


def awkward(seed: int = 0) -> dict[str, list[dict]]:
    """Generate an edge-case dataset with ties, gaps, boundary values, orphan keys, nulls and unusual strings."""
    rng = random.Random(seed)
    tables = _generate_catalog(rng)
    plays = _generate_plays(rng)
    stored_plays = [play for play in plays if rng.random() < 0.7]
    tables["listens"] = [
        play
        | {
            "created_at": play["listened_at"]
            + timedelta(days=rng.choice([-3, 0, 1, 1, 2, 40]))
        }
        for play in stored_plays
    ]
    tables["incoming_listens"] = _generate_messages(rng, plays)
    tables["incoming_tracks"] = [
        _inject_nulls(rng, _generate_track(rng, rng.randrange(30, 56)))
        | {"offer_no": number * 3, "received_at": datetime(2019, 5, rng.randint(1, 9))}
        for number in range(70)
    ]
    tables["staged_events"] = [
        _staged(rng, number * 2, rng.choice(plays)) for number in range(250)
    ]
    tables["listen_lines"] = _generate_lines(rng, plays)
    for rows in tables.values():
        rng.shuffle(rows)
    user_names = ["Ann", "Ann", "", None, "nobody", "ANN", EDGE_CASE_STRINGS[5]]
    tables["erasure_requests"] = [
        {"request_no": number, "user_name": name, "requested_at": datetime(2019, 5, 1)}
        for number, name in enumerate(user_names)
    ]
    return tables


def _generate_catalog(rng: random.Random) -> dict[str, list[dict]]:
    tags = {
        (rng.randrange(48), rng.choice(["rock", "Rock", "rock ", "", "pop", "～"]))
        for _ in range(60)
    }
    links = {(rng.randrange(48), rng.randrange(12)) for _ in range(30)}
    tables = {
        "artists": [
            {"artist_msid": uuid("a", n), "artist_name": rng.choice(EDGE_CASE_STRINGS)}
            for n in range(22)
        ],
        "releases": [
            {"release_msid": uuid("b", n), "release_name": rng.choice([None, "", "LP"])}
            for n in range(9)
        ],
        "tracks": [_generate_track(rng, number) for number in range(44)],
        "track_tags": [
            {"recording_msid": uuid("c", n), "tag": tag} for n, tag in sorted(tags)
        ],
        "works": [{"work_mbid": uuid("e", n)} for n in range(2, 15)],
        "track_works": [
            {"recording_msid": uuid("c", n), "work_mbid": uuid("e", w)}
            for n, w in sorted(links)
        ],
    }
    tables["tracks"] += [
        _generate_track(rng, 100 + number)
        | {"track_name": title, "artist_msid": uuid("a", 0)}
        for number, title in enumerate(TITLES)
    ]
    for rows in tables.values():
        for row in rows:
            row["created_at"] = datetime(2019, 1, rng.randint(1, 28))
    return tables


def _generate_track(rng: random.Random, number: int) -> dict:
    return {
        "recording_msid": uuid("c", number),
        "track_name": rng.choice(EDGE_CASE_STRINGS + TITLES),
        "artist_msid": uuid("a", number % 26),
        "release_msid": rng.choice([None, uuid("b", rng.randrange(11))]),
        "recording_mbid": rng.choice([None, uuid("d", rng.randrange(25))]),
        "release_group_mbid": rng.choice([None, uuid("d", 99)]),
        "isrc": rng.choice([None, "", f"code{rng.randrange(12)}"]),
        "spotify_id": rng.choice([None, "", f"code{rng.randrange(12)}"]),
        "tracknumber": rng.choice([None, 0, 7]),
    }


def _generate_plays(rng: random.Random) -> list[dict]:
    """Generate bursts of listens around calendar boundaries, with gaps on both sides of every threshold."""
    days = [
        datetime(2018, 11, 4),
        datetime(2018, 12, 31),
        datetime(2019, 2, 17),
        datetime(2019, 4, 30),
    ]
    days += [
        datetime(2019, 2, 26) + timedelta(days=offset)
        for offset in (*range(9), 33, 34, 49, 50)
    ]
    gaps = [0, 1, 30, 30.5, 31, 200, 1799, 1800, 1800.5, 1801, 3600]
    plays = set()
    for _ in range(110):
        user = rng.choice(EDGE_CASE_STRINGS + ["ann"] * 8)
        time = rng.choice(days) + timedelta(
            seconds=rng.choice([0, -1, -1800, 6 * 3600 - 30, 12 * 3600 - 1])
        )
        recording = rng.randrange(50)
        for _ in range(rng.randint(1, 12)):
            plays.add((user, uuid("c", recording), time))
            time += timedelta(seconds=rng.choice(gaps))
            recording = rng.choice([recording, recording + 1, rng.randrange(50)])
    plays |= {
        (cloned_user, *play[1:])
        for play in plays
        if play[0] == "Ann"
        for cloned_user in ("Ann 2", "Ann 3")
    }
    return [
        dict(zip(("user_name", "recording_msid", "listened_at"), play))
        for play in sorted(plays)
    ]


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.05 else value for name, value in row.items()}


def _generate_messages(rng: random.Random, plays: list[dict]) -> list[dict]:
    out_of_range_plays = [
        plays[0] | {"listened_at": day}
        for day in (datetime(2018, 10, 1), datetime(2019, 6, 1))
    ]
    messages = []
    for number, play in enumerate(rng.choices(plays, k=500) + out_of_range_plays):
        delay = timedelta(seconds=rng.choice([-60, 5, 86400, 86401, 90 * 86400]))
        arrival = {
            "arrival_no": number - 10,
            "received_at": play["listened_at"] + delay,
        }
        messages += [_inject_nulls(rng, play) | arrival] * rng.choice([1, 1, 1, 2])
    return messages


def _generate_dirty_event(rng: random.Random, play: dict) -> dict:
    def maybe_corrupt(value: str):
        corrupted = [
            value.upper(),
            value.upper(),
            "",
            value[:-1],
            f" {value}",
            f"{value}\n",
            None,
            ABSENT,
        ]
        return rng.choice([value] * 25 + corrupted + [value.replace("-", "")])

    epoch_seconds = int((play["listened_at"] - EPOCH).total_seconds())
    name_fields = ("artist_name", "track_name", "release_name")
    mbid_fields = ("release_mbid", "recording_mbid", "release_group_mbid", "track_mbid")
    track_numbers = [
        "7",
        "07",
        "3/12",
        "-1",
        " 7",
        "7\n",
        "٧",
        "2147483647",
        "2147483648",
        "",
        None,
        ABSENT,
    ]
    return event(
        rng.choice([play["user_name"]] * 15 + [None, ABSENT]),
        rng.choice([epoch_seconds] * 15 + [epoch_seconds * 1000, None, ABSENT]),
        maybe_corrupt(
            rng.choice(
                [play["recording_msid"]] * 4 + [uuid("c", rng.randrange(200, 240))]
            )
        ),
        maybe_corrupt(uuid("a", rng.randrange(30))),
        {
            name: rng.choice(
                [*EDGE_CASE_STRINGS[:5], rng.choice(EDGE_CASE_STRINGS), None, ABSENT]
            )
            for name in name_fields
        },
        release_msid=maybe_corrupt(uuid("b", rng.randrange(25))),
        **{name: maybe_corrupt(uuid("d", rng.randrange(9))) for name in mbid_fields},
        isrc=rng.choice(["", "code", None, ABSENT]),
        tracknumber=rng.choice(track_numbers),
        tags=rng.choice(
            [["rock", "rock", "Rock"], ["", None, "new"], [], None, ABSENT]
        ),
        work_mbids=rng.choice(
            [[uuid("e", rng.randrange(20)), uuid("E", 3), None, "junk"], [], None]
        ),
    )


def _staged(rng: random.Random, event_no: int, play: dict) -> dict:
    staged = _generate_dirty_event(rng, play)
    staged["recording_msid"] = rng.choice(
        [play["recording_msid"], play["recording_msid"].upper(), "junk"]
    )
    staged["track_metadata"] = _inject_nulls(rng, staged["track_metadata"])
    return _inject_nulls(rng, staged) | {"event_no": event_no}


def _generate_lines(rng: random.Random, plays: list[dict]) -> list[dict]:
    valid = line()
    lines = [
        json.dumps(_generate_dirty_event(rng, play), ensure_ascii=False)
        for play in rng.choices(plays, k=250)
    ]
    lines += INVALID_JSON_OBJECTS + [
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        f"{valid}]",
        valid.replace('"', "'"),
    ]
    lines += [
        f" {valid}\t",
        valid.replace(", ", ",\r\n"),
        "{}",
        '{"user_name":"x","listened_at":1,"track_metadata":{}}',
    ]
    lines += [
        line(time=time)
        for time in ("1551398401", 1551398402.75, "1551398403.5", "soon", "", True, [1])
    ]
    lines += [line(tags=tags) for tags in ("rock", {"isrc": "no"}, [7, "eight"])]
    lines += [
        valid.replace("1551398400", "1.5513984e9"),
        line(
            recording=300,
            names={"track_name": 1979},
            tracknumber=7,
            duration_ms=200_000,
        ),
        line(
            recording=301,
            tracknumber=-1,
            duration_ms="200",
            player={"name": "amp", "offline": False},
        ),
        line(
            duration_ms=1.5, player={"Name": "twin", "settings": {}}, comment="x" * 5000
        ),
        line(
            **{
                "odd.name": 1,
                "odd `name`": 2.0,
                "huge": 10**20,
                "mixed": {"a": 1},
                "never": None,
            }
        ),
        line(huge=1, mixed="text", lists=[{"a": 1}, {"b": [1.5]}]),
    ]
    rng.shuffle(lines)
    file_names = ["a.jsonl", "B.jsonl", "a b+c%20.jsonl", "ä.jsonl", "z.jsonl"]
    return [
        {"line_no": number * 7 - 100, "file_name": rng.choice(file_names), "line": text}
        for number, text in enumerate(lines)
    ]
