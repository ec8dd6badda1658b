"""The listening-history data model: seven stored tables and their input schemas.

Timestamps are ``timestamp_ntz`` values in UTC. ``*_msid`` columns are internal UUID keys and
``*_mbid`` columns are UUIDs from an external catalog; both are stored in lowercase. There is no user
table: users are identified by their exact name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()

CREATED_AT = "created_at"


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False, repr=False)
class Table:
    """A stored table and its constraints.

    Parquet does not enforce constraints: the loaders enforce them and ``playstats.quality`` validates them.

    Attributes:
        name: The table's directory name in a store.
        entity: The entity that each row represents.
        values: The columns supplied by a load. The stored table also has ``created_at``.
        key: The primary key.
        not_null: Required non-key columns.
        parents: Tables referenced by foreign keys. Each foreign key has the same name as the parent's key.
    """

    name: str
    entity: str
    values: StructType
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    parents: tuple[Table, ...] = ()

    @property
    def columns(self) -> list[str]:
        return self.values.fieldNames()

    @property
    def schema(self) -> StructType:
        return StructType([*self.values, StructField(CREATED_AT, TIME)])

    @property
    def required(self) -> list[str]:
        return [*self.key, *self.not_null]

    def constraints_of(self, column: str) -> dict[str, bool | str]:
        """Return a column's ``primary_key`` and ``required`` flags, plus its ``parent`` table for a foreign key."""
        parents = {
            "parent": parent.name for parent in self.parents if column in parent.key
        }
        return {
            "primary_key": column in self.key,
            "required": column in self.required,
            **parents,
        }

    def __repr__(self) -> str:
        return f"Table({self.name})"


ARTISTS = Table(
    "artists",
    "artist",
    struct(artist_msid=TEXT, artist_name=TEXT),
    key=("artist_msid",),
    not_null=("artist_name",),
)
RELEASES = Table(
    "releases",
    "release",
    struct(release_msid=TEXT, release_mbid=TEXT, release_name=TEXT),
    key=("release_msid",),
)
TRACKS = Table(
    "tracks",
    "track",
    struct(
        recording_msid=TEXT,
        track_name=TEXT,
        artist_msid=TEXT,
        release_msid=TEXT,
        recording_mbid=TEXT,
        release_group_mbid=TEXT,
        isrc=TEXT,
        spotify_id=TEXT,
        tracknumber=IntegerType(),
        track_mbid=TEXT,
    ),
    key=("recording_msid",),
    not_null=("track_name", "artist_msid"),
    parents=(ARTISTS, RELEASES),
)
TRACK_TAGS = Table(
    "track_tags",
    "track_tag",
    struct(recording_msid=TEXT, tag=TEXT),
    key=("recording_msid", "tag"),
    parents=(TRACKS,),
)
WORKS = Table("works", "work", struct(work_mbid=TEXT), key=("work_mbid",))
TRACK_WORKS = Table(
    "track_works",
    "track_work",
    struct(recording_msid=TEXT, work_mbid=TEXT),
    key=("recording_msid", "work_mbid"),
    parents=(TRACKS, WORKS),
)
LISTENS = Table(
    "listens",
    "listen",
    struct(user_name=TEXT, recording_msid=TEXT, listened_at=TIME),
    key=("user_name", "recording_msid", "listened_at"),
    parents=(TRACKS,),
)

# In dependency order: parent tables precede their children.
TABLES = (ARTISTS, RELEASES, TRACKS, TRACK_TAGS, WORKS, TRACK_WORKS, LISTENS)

# The string fields of an event's track_metadata.additional_info object.
INFO_FIELDS = (
    "artist_msid",
    "recording_msid",
    "release_msid",
    "release_mbid",
    "recording_mbid",
    "release_group_mbid",
    "track_mbid",
    "isrc",
    "spotify_id",
    "tracknumber",
)

# An archived delivery of raw JSON lines.
LISTEN_LINES = struct(line_no=LongType(), file_name=TEXT, line=TEXT)

# A delivery that is parsed but not cleaned.
STAGED_EVENTS = struct(
    event_no=LongType(),
    user_name=TEXT,
    listened_at=LongType(),
    recording_msid=TEXT,
    track_metadata=struct(
        artist_name=TEXT,
        track_name=TEXT,
        release_name=TEXT,
        additional_info=struct(
            **dict.fromkeys(INFO_FIELDS, TEXT),
            tags=ArrayType(TEXT),
            work_mbids=ArrayType(TEXT),
        ),
    ),
)

# Feeds of cleaned rows that have not been validated against any constraint.
INCOMING_LISTENS = StructType(
    [*struct(arrival_no=LongType(), received_at=TIME), *LISTENS.values]
)
INCOMING_TRACKS = StructType(
    [*struct(offer_no=LongType(), received_at=TIME), *TRACKS.values]
)

# Requests from users to delete their listens.
ERASURE_REQUESTS = struct(request_no=LongType(), user_name=TEXT, requested_at=TIME)
