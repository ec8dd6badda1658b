"""Extract candidate rows for each table from cleaned events and deduplicate them by key."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.functions.identifiers import canonical_uuid
from playstats.model import LISTENS, TRACKS, Table
from playstats.operators.keys import first_per_key, flag_present, drop_orphans
from playstats.sources.event_files import POSITION


def extract_candidates(events: DataFrame, table: Table) -> DataFrame:
    """Extract a table's candidate rows from cleaned events, keeping duplicates and each event's ``position``.

    Array columns are exploded to one row per element. Rows with a null in a required column are dropped.
    """
    if "tag" in table.columns:
        events = events.withColumn("tag", F.explode("tags"))
    if "work_mbid" in table.columns:
        events = events.withColumn("work_mbid", F.explode("work_mbids"))
        events = events.withColumn("work_mbid", canonical_uuid(F.col("work_mbid")))
    return events.select(POSITION, *table.columns).dropna(subset=table.required)


def candidate_count(table: Table) -> Column:
    """Return the number of rows ``extract_candidates`` produces per cleaned event, for a table in the main load."""
    is_complete = reduce(
        and_, [F.col(name).isNotNull() for name in table.required if name != "tag"]
    )
    row_count = F.array_size(F.array_compact("tags")) if "tag" in table.columns else 1
    return F.when(is_complete, row_count).otherwise(0)


def listens_of_known_tracks(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Return candidate listens whose recording is in ``tracks`` or among the events' candidate tracks.

    This prevents orphaned listens in the bulk load, where an event can have a recording but no artist.
    """
    track_keys = tracks.select(*TRACKS.key).union(
        extract_candidates(events, TRACKS).select(*TRACKS.key).distinct()
    )
    return drop_orphans(
        extract_candidates(events, LISTENS),
        track_keys,
        "recording_msid",
        spread_by="listened_at",
    )


def deduplicate_candidates(candidates: DataFrame, table: Table) -> DataFrame:
    """Keep the first candidate row for each key, even if it contains nulls."""
    if set(table.columns) == set(table.key):
        return candidates.select(table.columns).distinct()
    return first_per_key(candidates, table.key, POSITION).select(table.columns)


def flag_new_rows(
    df: DataFrame, existing: DataFrame, table: Table, flag_col: str = "is_new"
) -> DataFrame:
    """Add a boolean column that is true when the row's key is not in ``existing``."""
    return flag_present(df, existing, table.key, flag_col).withColumn(
        flag_col, ~F.col(flag_col)
    )
