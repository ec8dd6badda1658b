"""Parsing, flattening, validation and cleaning of listening events.

An event passes through three stages, and its other columns, such as ``position``, are preserved throughout:

- nested: the raw ``event`` struct column;
- record: sixteen flattened columns, with ``listened_at`` as a timestamp and defaults for missing names;
- clean: a record whose identifiers and track number are valid or null.

The main load accepts or rejects each record as a whole. The bulk load keeps the usable fields of every record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, VariantType

from playstats.functions.identifiers import (
    canonical_uuid,
    is_uuid,
    lower_case_uuid,
    track_number,
)
from playstats.functions.times import from_unix_seconds
from playstats.model import INFO_FIELDS, TEXT, struct
from playstats.operators.frames import with_column_evaluated_once
from playstats.operators.nested import extract_field, extract_field_as_text
from playstats.operators.strict_json import parse_objects
from playstats.sources.event_files import POSITION

EVENT = "event"
METADATA = f"{EVENT}.track_metadata"
INFO = f"{METADATA}.additional_info"

KEYS = ("artist_msid", "recording_msid", "release_msid")
CHECKED_MBIDS = ("recording_mbid", "release_mbid", "track_mbid")
_UUID_FIELDS = (*KEYS, *CHECKED_MBIDS, "release_group_mbid")

MALFORMED_JSON = "malformed_json"
MISSING_REQUIRED = "missing_required"
INVALID_KEY = "invalid_key"
REASONS = (MALFORMED_JSON, MISSING_REQUIRED, INVALID_KEY)

# String fields accept any JSON value as text. Variants preserve full timestamp precision, distinguish a
# null name from a missing one, and accept tags of any type.
EVENT_SCHEMA = struct(
    user_name=TEXT,
    listened_at=VariantType(),
    track_metadata=struct(
        artist_name=TEXT,
        track_name=TEXT,
        release_name=VariantType(),
        additional_info=struct(**dict.fromkeys(INFO_FIELDS, TEXT), tags=VariantType()),
    ),
)

# A staged variant is unpacked with a single cast. Fields where numeric formatting matters stay variants.
_STAGED_SCHEMA = struct(
    user_name=VariantType(),
    listened_at=TEXT,
    track_metadata=struct(
        **dict.fromkeys(("artist_name", "track_name", "release_name"), VariantType()),
        additional_info=struct(
            **{
                name: TEXT if name in _UUID_FIELDS else VariantType()
                for name in INFO_FIELDS
            },
            tags=ArrayType(TEXT),
            work_mbids=ArrayType(TEXT),
        ),
    ),
)

RECORD_COLUMNS = (
    "user_name",
    "listened_at",
    "artist_name",
    "track_name",
    "release_name",
    *INFO_FIELDS,
    "tags",
)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into an ``event`` struct, which is null unless the line is a single strict JSON object."""
    return parse_objects(lines_df, "line", EVENT_SCHEMA, EVENT)


def nest_staged(staged_df: DataFrame) -> DataFrame:
    """Pack staged columns into an ``event`` struct, using ``event_no`` as the position."""
    fields = [name for name in staged_df.columns if name != "event_no"]
    return staged_df.select(
        "event_no", F.col("event_no").alias(POSITION), F.struct(*fields).alias(EVENT)
    )


def flatten(df: DataFrame) -> DataFrame:
    """Flatten ``event`` into the record columns and ``work_mbids``. It may be a variant or a struct of any schema."""
    if isinstance(df.schema[EVENT].dataType, VariantType):
        staged_df = df.withColumnRenamed(EVENT, "_staged")
        df = with_column_evaluated_once(
            staged_df, EVENT, F.col("_staged").try_cast(_STAGED_SCHEMA)
        ).drop("_staged")

    def extract_text(path: str) -> Column:
        # Numeric formatting is irrelevant for UUID fields, since a number is never a valid UUID.
        return (
            extract_field(df, path, TEXT)
            if path.endswith(_UUID_FIELDS)
            else extract_field_as_text(df, path)
        )

    return df.withColumns(
        {
            "user_name": extract_text(f"{EVENT}.user_name"),
            "listened_at": from_unix_seconds(
                extract_field(df, f"{EVENT}.listened_at", TEXT)
            ),
            "artist_name": F.coalesce(
                extract_text(f"{METADATA}.artist_name"), F.lit("")
            ),
            "track_name": F.coalesce(extract_text(f"{METADATA}.track_name"), F.lit("")),
            "release_name": extract_text(f"{METADATA}.release_name"),
            **{name: extract_text(f"{INFO}.{name}") for name in INFO_FIELDS},
            "release_msid": F.nullif(extract_text(f"{INFO}.release_msid"), F.lit("")),
            "tags": F.coalesce(
                extract_field(df, f"{INFO}.tags", ArrayType(TEXT)), F.array()
            ),
            "work_mbids": extract_field(df, f"{INFO}.work_mbids", ArrayType(TEXT)),
        }
    )


def has_required_fields() -> Column:
    """Return whether a record has a user, a valid timestamp and track metadata."""
    return (
        F.col("user_name").isNotNull()
        & F.col("listened_at").isNotNull()
        & F.col(METADATA).isNotNull()
    )


def rejection_reason() -> Column:
    """Return the first applicable reason for the main load to reject a record, or null if it is accepted."""
    return (
        F.when(F.col(EVENT).isNull(), MALFORMED_JSON)
        .when(~has_required_fields(), MISSING_REQUIRED)
        .when(
            ~(is_uuid(F.col("artist_msid")) & is_uuid(F.col("recording_msid"))),
            INVALID_KEY,
        )
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a record and add the main load's rejection ``reason``, if any.

    In the main load, a missing release name defaults to an empty string, while an explicit null stays null.
    """
    release_name = F.when(F.col(f"{METADATA}.release_name").isNull(), "").otherwise(
        F.col("release_name")
    )
    return flatten(parse_lines(lines_df)).withColumns(
        {"release_name": release_name, "reason": rejection_reason()}
    )


def discarded_ids() -> Column:
    """Return a (``field_name``, ``invalid_value``) struct for each non-empty catalog identifier that is not a UUID."""

    def build_invalid_entry(name: str) -> Column:
        entry = F.array(
            F.struct(
                F.lit(name).alias("field_name"), F.col(name).alias("invalid_value")
            )
        )
        return F.when((F.col(name) != "") & ~is_uuid(F.col(name)), entry).otherwise(
            F.array()
        )

    return F.concat(*map(build_invalid_entry, CHECKED_MBIDS))


def clean(records_df: DataFrame, *, keep_upper_case_mbids: bool) -> DataFrame:
    """Normalise UUIDs to lower case, and replace malformed UUIDs and invalid track numbers with null.

    Without ``keep_upper_case_mbids``, a recording, release or track MBID in upper case counts as malformed.
    """
    clean_mbid = canonical_uuid if keep_upper_case_mbids else lower_case_uuid
    return records_df.withColumns(
        {
            **{
                name: canonical_uuid(F.col(name))
                for name in (*KEYS, "release_group_mbid")
            },
            **{name: clean_mbid(F.col(name)) for name in CHECKED_MBIDS},
            "tracknumber": track_number(F.col("tracknumber")),
        }
    )


def accepted_events(lines_df: DataFrame) -> DataFrame:
    """Return cleaned events for the lines that pass the main load's validation."""
    return clean(
        validate_lines(lines_df).filter(F.col("reason").isNull()),
        keep_upper_case_mbids=True,
    )


def bulk_events(nested_df: DataFrame) -> DataFrame:
    """Return all events, cleaned with the bulk load's rules. Any key column may be null."""
    return clean(flatten(nested_df), keep_upper_case_mbids=False)
