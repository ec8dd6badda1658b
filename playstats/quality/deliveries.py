"""Checks on a batch of nested events that report what the loads silently discard or assume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.identifiers import canonical_uuid, is_uuid
from playstats.ingest.events import CHECKED_MBIDS, EVENT, INFO, METADATA
from playstats.model import TEXT
from playstats.operators.nested import extract_field
from playstats.sources.event_files import POSITION

# The key field and name field of each entity that an event describes.
_NAMED_ENTITIES = {
    "artist": ("artist_msid", "artist_name"),
    "release": ("release_msid", "release_name"),
    "track": ("recording_msid", "track_name"),
}


def find_invalid_ids(events: DataFrame) -> DataFrame:
    """Return ``position``, ``field_name`` and ``invalid_value`` for each catalog identifier that cleaning discards.

    Empty values are not reported, nor are events with a missing user or timestamp.
    """
    has_user_and_time = (
        extract_field(events, f"{EVENT}.user_name", TEXT).isNotNull()
        & extract_field(events, f"{EVENT}.listened_at", TEXT).isNotNull()
    )
    value = F.col("invalid_value")
    return (
        events.filter(has_user_and_time)
        .select(
            POSITION,
            *[
                extract_field(events, f"{INFO}.{name}", TEXT).alias(name)
                for name in CHECKED_MBIDS
            ],
        )
        .unpivot(POSITION, CHECKED_MBIDS, "field_name", "invalid_value")
        .filter((value != "") & ~is_uuid(value))
    )


def find_recording_id_mismatches(events: DataFrame) -> DataFrame:
    """Find events whose top-level and nested recording IDs differ or are missing. Loads use only the nested ID."""
    top_level_id = canonical_uuid(F.col("top_msid"))
    nested_id = canonical_uuid(F.col("nested_msid"))
    mismatch_type = (
        F.when(
            top_level_id.isNull(),
            F.when(nested_id.isNull(), "neither").otherwise("only_nested"),
        )
        .when(nested_id.isNull(), "only_top")
        .when(top_level_id != nested_id, "different")
    )
    keys = events.select(
        POSITION,
        extract_field(events, f"{EVENT}.recording_msid", TEXT).alias("top_msid"),
        extract_field(events, f"{INFO}.recording_msid", TEXT).alias("nested_msid"),
    )
    return keys.withColumn("problem", mismatch_type).dropna(subset="problem")


def find_name_conflicts(events: DataFrame) -> DataFrame:
    """Find keys with conflicting names, and return the first name (the one stored) and the most common one."""
    entity_structs = [
        F.struct(
            F.lit(entity).alias("entity"),
            canonical_uuid(extract_field(events, f"{INFO}.{key_field}", TEXT)).alias(
                "msid"
            ),
            extract_field(events, f"{METADATA}.{name_field}", TEXT).alias("name"),
        )
        for entity, (key_field, name_field) in _NAMED_ENTITIES.items()
    ]
    name_counts = (
        events.select(POSITION, F.inline(F.array(entity_structs)))
        .dropna(subset=["msid", "name"])
        .groupBy("entity", "msid", "name")
        .agg(F.count("*").alias("events"), F.min(POSITION).alias("first_seen"))
    )
    return (
        name_counts.groupBy("entity", "msid")
        .agg(
            F.count("*").alias("name_count"),
            F.sum("events").alias("event_count"),
            F.min_by("name", "first_seen").alias("first_name"),
            F.min_by("name", F.struct(-F.col("events"), "first_seen")).alias(
                "usual_name"
            ),
            F.max("events").alias("usual_count"),
        )
        .filter(F.col("name_count") > 1)
    )
