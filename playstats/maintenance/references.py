"""Restore referential integrity in the store."""

from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.ingest.events import RECORD_COLUMNS, bulk_events
from playstats.ingest.loaders import load_tables
from playstats.ingest.offers import extract_candidates, deduplicate_candidates
from playstats.model import (
    ARTISTS,
    LISTENS,
    RELEASES,
    TEXT,
    TRACK_TAGS,
    TRACK_WORKS,
    TRACKS,
    WORKS,
    Table,
)
from playstats.operators.frames import union_all
from playstats.operators.joins import join_dimension
from playstats.operators.keys import prefilter_by_keys
from playstats.scratch import materialize, materialize_all, working_space
from playstats.session import run_concurrently
from playstats.sources.event_files import POSITION
from playstats.sources.store import Store

_TRACK_CHILD_TABLES = (LISTENS, TRACK_TAGS, TRACK_WORKS)


@dataclass
class RepairReport:
    """Row counts per table: ``restored``, ``set_aside`` (quarantined) and ``changed`` (release set to null)."""

    restored: Counter[Table] = field(default_factory=Counter)
    set_aside: Counter[Table] = field(default_factory=Counter)
    changed: Counter[Table] = field(default_factory=Counter)


def orphan_table_name(table: Table) -> str:
    """Return the name of the quarantine table for a table's orphaned rows."""
    return f"orphaned_{table.name}"


def repair_references(
    spark: SparkSession, store_location: str, delivery: DataFrame, load_time: datetime
) -> RepairReport:
    """Restore missing parents from a delivery of nested events, and set aside the rows that stay without one.

    Parents are cleaned as in the bulk load. A work needs no event, as it is only a key. A track without its artist
    goes to the quarantine with its listens, tags and works; one without its release only loses that reference.
    """
    store = Store(spark, store_location)
    report = RepairReport()
    store.create()
    with working_space(spark):
        track_refs = union_all(
            store.read(table).select(*TRACKS.key) for table in _TRACK_CHILD_TABLES
        )
        events, missing_track_keys = materialize_all(
            bulk_events(delivery).select(POSITION, *RECORD_COLUMNS),
            _find_missing_parent_keys(store, TRACKS, track_refs),
        )
        report.restored.update(
            _restore_missing_parents(store, events, missing_track_keys, load_time)
        )

        orphaned_tracks = _find_referencing_rows(
            store, TRACKS, _find_missing_parent_keys(store, ARTISTS, store.read(TRACKS))
        )
        invalid_keys = materialize(
            _find_missing_parent_keys(store, TRACKS, missing_track_keys).union(
                orphaned_tracks.select(*TRACKS.key)
            )
        )

        def quarantine_children(table: Table) -> None:
            report.set_aside[table] = _quarantine_rows(
                store,
                table,
                _find_referencing_rows(store, table, invalid_keys),
                "unknown_track",
            )

        run_concurrently(
            spark,
            [partial(quarantine_children, table) for table in _TRACK_CHILD_TABLES],
        )
        report.set_aside[TRACKS] = _quarantine_rows(
            store, TRACKS, orphaned_tracks, "unknown_artist"
        )

        tracks_missing_release = _find_referencing_rows(
            store,
            TRACKS,
            _find_missing_parent_keys(store, RELEASES, store.read(TRACKS)),
        )
        store.update(
            TRACKS,
            tracks_missing_release.withColumn("release_msid", F.lit(None).cast(TEXT)),
        )
        report.changed[TRACKS] = tracks_missing_release.count()
    return report


def _find_missing_parent_keys(
    store: Store, parent: Table, children: DataFrame
) -> DataFrame:
    """Return the distinct foreign keys in ``children`` that are missing from the parent table."""
    return (
        children.select(*parent.key)
        .dropna()
        .distinct()
        .join(store.read(parent), list(parent.key), "left_anti")
    )


def _find_referencing_rows(store: Store, table: Table, keys: DataFrame) -> DataFrame:
    """Materialize and return the stored rows that reference any of the given keys."""
    keys, (join_key,) = materialize(keys), keys.columns
    salt_column, *_ = (name for name in reversed(table.key) if name != join_key)
    matches = join_dimension(
        prefilter_by_keys(store.read(table), keys, [join_key]),
        keys,
        join_key,
        spread_by=salt_column,
    )
    return materialize(matches.select(table.schema.names))


def _restore_missing_parents(
    store: Store, events: DataFrame, missing_track_keys: DataFrame, load_time: datetime
) -> dict[Table, int]:
    candidates = {
        TRACKS: materialize(
            join_dimension(
                extract_candidates(events, TRACKS),
                missing_track_keys,
                *TRACKS.key,
                spread_by=POSITION,
            )
        )
    }
    tracks = union_all(
        [store.read(TRACKS), deduplicate_candidates(candidates[TRACKS], TRACKS)]
    )
    for parent in (ARTISTS, RELEASES):
        missing_keys = materialize(_find_missing_parent_keys(store, parent, tracks))
        candidates[parent] = join_dimension(
            extract_candidates(events, parent),
            missing_keys,
            *parent.key,
            spread_by=POSITION,
        )
    candidates[WORKS] = materialize(
        _find_missing_parent_keys(store, WORKS, store.read(TRACK_WORKS))
    )
    return {
        load.table: load.added for load in load_tables(store, candidates, load_time)
    }


def _quarantine_rows(
    store: Store, table: Table, orphans: DataFrame, reason: str
) -> int:
    if count := orphans.count():
        store.quarantine(
            orphan_table_name(table), orphans.withColumn("reason", F.lit(reason))
        )
        store.rewrite(table, removed=orphans)
    return count
