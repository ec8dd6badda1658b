"""Recover events from lines rejected by the main load when the intended value is unambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.functions.identifiers import canonical_uuid, is_uuid
from playstats.functions.times import from_unix_seconds
from playstats.ingest.events import (
    EVENT,
    RECORD_COLUMNS,
    accepted_events,
    clean,
    rejection_reason,
    validate_lines,
)
from playstats.operators.keys import prefilter_by_keys
from playstats.scratch import materialize, transient

_FROM_TOP_LEVEL = "recording_key_from_top_level"
_IDENTITY = ["recording_msid", "artist_msid", "track_name"]


@transient
def recovered_events(lines: DataFrame, tracks: DataFrame) -> DataFrame:
    """Repair rejected lines and return the cleaned events that now pass the main load's validation.

    They can be loaded like accepted events. The ``repairs`` column lists the fixes applied to each:

    - ``time_in_milliseconds``: a 13-digit epoch timestamp was truncated to seconds;
    - ``artist_key_respelled``, ``recording_key_respelled``: a key was trimmed or its missing dashes were added;
    - ``recording_key_from_top_level``: an invalid nested key was replaced with the event's top-level key. The two
      sometimes differ, so ``tracks`` or an accepted line must have that key with the same artist and title.
    """
    raw_timestamp = F.col(f"{EVENT}.listened_at").try_cast("string")
    repaired_timestamp = from_unix_seconds(
        F.regexp_extract(raw_timestamp, r"\A([0-9]{10})[0-9]{3}\z", 1)
    )
    artist_key = _normalize_uuid("artist_msid")
    recording_key = _normalize_uuid("recording_msid")
    top_level_key = canonical_uuid(F.get_json_object("line", "$.recording_msid"))
    repair_conditions = {
        "time_in_milliseconds": F.col("listened_at").isNull(),
        "artist_key_respelled": ~is_uuid(F.col("artist_msid")),
        "recording_key_respelled": ~is_uuid(F.col("recording_msid"))
        & recording_key.isNotNull(),
        _FROM_TOP_LEVEL: recording_key.isNull(),
    }
    rejected = validate_lines(lines).dropna(subset="reason")
    repaired = rejected.withColumns(
        {
            "listened_at": F.coalesce("listened_at", repaired_timestamp),
            "artist_msid": artist_key,
            "recording_msid": F.coalesce(recording_key, top_level_key),
            "repairs": F.array_compact(
                F.array(
                    *[F.when(cond, name) for name, cond in repair_conditions.items()]
                )
            ),
        }
    )
    cleaned = clean(
        repaired.filter(rejection_reason().isNull()), keep_upper_case_mbids=True
    )
    cleaned = materialize(cleaned.select(*lines.columns, *RECORD_COLUMNS, "repairs"))

    needs_verification = F.array_contains("repairs", _FROM_TOP_LEVEL)
    unverified = cleaned.filter(needs_verification)
    known_tracks = prefilter_by_keys(
        tracks.select(_IDENTITY).union(accepted_events(lines).select(_IDENTITY)),
        unverified,
        _IDENTITY,
    )
    return cleaned.filter(~needs_verification).unionByName(
        unverified.join(known_tracks.distinct(), _IDENTITY)
    )


def _normalize_uuid(key_col: str) -> Column:
    with_dashes = F.regexp_replace(
        F.trim(key_col), r"\A(\w{8})(\w{4})(\w{4})(\w{4})(\w{12})\z", "$1-$2-$3-$4-$5"
    )
    return canonical_uuid(with_dashes)
