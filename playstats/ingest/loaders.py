"""The main and bulk loads, which ingest JSON-lines files into the store.

Both parse a delivery once, materialize it, and populate the model tables from the result. Existing rows are
never overwritten, and new keys are deduplicated by keeping the first line. They handle invalid lines differently:

- the main load accepts a whole line or quarantines it with a reason, and also loads tags;
- the bulk load extracts the usable fields for each table, and keeps the delivery's raw fields in staging.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playstats.ingest.events import (
    INVALID_KEY,
    REASONS,
    RECORD_COLUMNS,
    bulk_events,
    clean,
    discarded_ids,
    validate_lines,
)
from playstats.ingest.offers import (
    flag_new_rows,
    listens_of_known_tracks,
    candidate_count,
    extract_candidates,
    deduplicate_candidates,
)
from playstats.ingest.staging import stage_lines
from playstats.model import (
    ARTISTS,
    LISTENS,
    RELEASES,
    TABLES,
    TRACK_TAGS,
    TRACK_WORKS,
    TRACKS,
    WORKS,
    Table,
)
from playstats.operators.frames import union_all
from playstats.scratch import materialize, working_space
from playstats.session import run_concurrently
from playstats.sources.event_files import (
    POSITION,
    delivery_id,
    number_lines,
    read_lines,
)
from playstats.sources.store import STAGING, Store

log = logging.getLogger(__name__)

MAIN_TABLES = (ARTISTS, RELEASES, TRACKS, TRACK_TAGS, LISTENS)
BULK_TABLES = (ARTISTS, RELEASES, TRACKS, LISTENS)
REJECTED_LINES = "lines"
DISCARDED_IDS = "discarded_ids"

# Load order: tables referenced by foreign keys, then the rest. Within each group, parents precede their children.
_PARENT_TABLES = [
    table for table in TABLES if any(table in other.parents for other in TABLES)
]
_LOAD_GROUPS = (
    _PARENT_TABLES,
    [table for table in TABLES if table not in _PARENT_TABLES],
)


@dataclass(frozen=True)
class TableLoad:
    """Load metrics for one table. ``offered`` counts candidate rows before deduplication."""

    table: Table
    offered: int
    added: int


@dataclass(frozen=True)
class LoadReport:
    """Load summary: the processed record count, per-table metrics and the discarded identifier count."""

    records: int
    tables: list[TableLoad]
    discarded_ids: int = 0


Progress = Callable[[TableLoad], None]


def log_progress(load: TableLoad) -> None:
    """Log the row counts of a completed table load."""
    log.info("%s: %d rows offered, %d added", load.table.name, load.offered, load.added)


def load_delivery(
    spark: SparkSession,
    input_path: str,
    store_location: str,
    load_time: datetime | None = None,
    progress: Progress = log_progress,
) -> LoadReport:
    """Run the main load. It is idempotent: a rerun on the same input, even after a failure, adds only missing rows.

    Args:
        spark: The Spark session.
        input_path: A JSON-lines file, or a folder or glob of them.
        store_location: Path to the store. Missing tables are created.
        load_time: The ``created_at`` of new rows, in UTC. Defaults to now.
        progress: Callback invoked after each table is loaded.
    """
    store = Store(spark, store_location)
    store.create()
    return run_main_load(store, read_lines(spark, input_path), load_time, progress)


def run_main_load(
    store: Store,
    lines_df: DataFrame,
    load_time: datetime | None = None,
    progress: Progress = log_progress,
) -> LoadReport:
    """Run the main load on lines read from files. The store's tables must already exist."""
    with working_space(store.spark):
        invalid_ids = F.when(F.col("reason").isNull(), discarded_ids())
        validated_df = clean(
            validate_lines(lines_df).withColumn("discarded", invalid_ids),
            keep_upper_case_mbids=True,
        )
        rejected_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        validated_df = validated_df.select(
            POSITION, "file_name", rejected_line, "reason", "discarded", *RECORD_COLUMNS
        )
        observation = Observation()
        validated_df = materialize(
            validated_df.observe(observation, *_line_count_aggregates())
        )
        totals = observation.get
        accepted_df = validated_df.filter(F.col("reason").isNull())
        candidates = {
            table: extract_candidates(accepted_df, table) for table in MAIN_TABLES
        }
        candidate_counts = {table: totals[table.name] for table in MAIN_TABLES}
        quarantine_task = partial(_write_quarantine, store, validated_df, totals)
        load_task = partial(
            load_tables, store, candidates, load_time, progress, candidate_counts
        )
        (record_count, discarded_count), table_loads = run_concurrently(
            store.spark, [quarantine_task, load_task]
        )
    return LoadReport(record_count, table_loads, discarded_count)


def read_discarded_ids(store: Store) -> DataFrame:
    """Read the file, line, field and value of each catalog identifier that a main load replaced with null."""
    schema = (
        "file_name string, line_in_file bigint, field_name string, invalid_value string"
    )
    return store.read_quarantine(DISCARDED_IDS, schema)


def load_delivery_in_bulk(
    spark: SparkSession,
    input_path: str,
    store_location: str,
    load_time: datetime | None = None,
    progress: Progress = log_progress,
) -> LoadReport:
    """Run the bulk load. Takes the same arguments as ``load_delivery``.

    The delivery is staged under ``staging`` in the store and reused on reruns.
    """
    store = Store(spark, store_location)
    store.create()
    staged_df = stage_lines(
        read_lines(spark, input_path),
        store.location / STAGING,
        delivery_id(spark, input_path),
    )
    with working_space(spark):
        events_df = materialize(
            bulk_events(staged_df).select(POSITION, *RECORD_COLUMNS).drop("tags")
        )
        candidates = {
            table: extract_candidates(events_df, table)
            for table in (ARTISTS, RELEASES, TRACKS)
        }
        candidates[LISTENS] = listens_of_known_tracks(events_df, store.read(TRACKS))
        return LoadReport(
            events_df.count(), load_tables(store, candidates, load_time, progress)
        )


def load_works(store: Store, events_df: DataFrame, load_time: datetime) -> DataFrame:
    """Load ``works`` and then ``track_works`` from cleaned events. Their tracks must already be loaded.

    Returns the distinct track-work links, flagged with ``is_new_work`` and ``is_new_link``.
    """
    candidates_df = extract_candidates(
        events_df.dropna(subset=TRACKS.required), TRACK_WORKS
    )
    links_df = flag_new_rows(
        materialize(deduplicate_candidates(candidates_df, TRACK_WORKS)),
        store.read(WORKS),
        WORKS,
        "is_new_work",
    )
    load_tables(store, {WORKS: links_df}, load_time)
    return append_new_rows(store, TRACK_WORKS, links_df, load_time).withColumnRenamed(
        "is_new", "is_new_link"
    )


def append_new_rows(
    store: Store, table: Table, df: DataFrame, load_time: datetime
) -> DataFrame:
    """Append rows with new keys, and return all rows with an ``is_new`` flag. Input keys must be unique."""
    flagged_df = flag_new_rows(df, store.keys_near(table, df), table)
    store.append_new(table, flagged_df.filter("is_new"), load_time)
    return flagged_df


def load_tables(
    store: Store,
    offers: Mapping[Table, DataFrame],
    load_time: datetime | None = None,
    progress: Progress = log_progress,
    offered: Mapping[Table, int] | None = None,
) -> list[TableLoad]:
    """Deduplicate each table's candidate rows and append those with new keys.

    Parent tables are committed first, so an interrupted load never leaves orphan rows. The other tables start
    only afterwards, so a failure in a parent table does not waste a scan of the listens table.

    Pass known per-table candidate counts as ``offered`` to avoid the scans needed to compute them.
    """
    load_time = load_time or datetime.now(UTC)
    table_loads = []
    for tables in _LOAD_GROUPS:
        if group := {table: offers[table] for table in tables if table in offers}:
            table_loads += _load_group(
                store, group, offered or _count_candidates(group), load_time, progress
            )
    return table_loads


def _load_group(
    store: Store,
    offers: Mapping[Table, DataFrame],
    offered: Mapping[Table, int],
    load_time: datetime,
    progress: Progress,
) -> list[TableLoad]:
    """Write each table's new rows to a hidden temporary store concurrently, then commit the files in table order."""
    with store.location.draft() as temp_folder:
        temp_store = Store(store.spark, temp_folder.path)

        def write_new_rows(table: Table) -> TableLoad:
            existing_keys_df = store.keys_near(table, offers[table], offered[table])
            new_df = deduplicate_candidates(offers[table], table).join(
                existing_keys_df, list(table.key), "left_anti"
            )
            return TableLoad(
                table, offered[table], temp_store.append_new(table, new_df, load_time)
            )

        table_loads = run_concurrently(
            store.spark, [partial(write_new_rows, table) for table in offers]
        )
        for table_load in table_loads:
            if table_load.added:
                store.absorb(table_load.table, temp_store)
            progress(table_load)
    return table_loads


def _count_candidates(offers: Mapping[Table, DataFrame]) -> dict[Table, int]:
    table_names_df = union_all(
        df.select(F.lit(table.name).alias("table")) for table, df in offers.items()
    )
    counts = dict(table_names_df.groupBy("table").count().collect())
    return {table: counts.get(table.name, 0) for table in offers}


def _line_count_aggregates() -> list[Column]:
    """Build count aggregates for accepted lines, rejections by reason, discarded IDs and candidates per table."""
    is_accepted = F.col("reason").isNull()
    per_line_counts = {
        "accepted": F.when(is_accepted, 1),
        **{reason: F.when(F.col("reason") == reason, 1) for reason in REASONS},
        DISCARDED_IDS: F.array_size("discarded"),
        **{
            table.name: F.when(is_accepted, candidate_count(table))
            for table in MAIN_TABLES
        },
    }
    return [
        F.coalesce(F.sum(count), F.lit(0)).alias(name)
        for name, count in per_line_counts.items()
    ]


def _write_quarantine(
    store: Store, screened: DataFrame, totals: Mapping[str, int]
) -> tuple[int, int]:
    """Quarantine rejected lines and discarded IDs, and return the processed record and discarded ID counts."""
    rejection_counts = {reason: totals[reason] for reason in REASONS if totals[reason]}
    accepted_count = totals["accepted"]
    discarded_count = totals[DISCARDED_IDS]
    if rejection_counts or discarded_count:
        numbered_df = number_lines(screened)
        line_key = ("file_name", "line_in_file")
        outputs = {}
        if rejection_counts:
            outputs[REJECTED_LINES] = numbered_df.dropna(subset="reason").select(
                *line_key, "line", "reason"
            )
        if discarded_count:
            outputs[DISCARDED_IDS] = numbered_df.filter(F.size("discarded") > 0).select(
                *line_key, F.inline("discarded")
            )
        run_concurrently(
            store.spark,
            [partial(store.quarantine, *output) for output in outputs.items()],
        )
    record_count = accepted_count + rejection_counts.get(INVALID_KEY, 0)
    log.info(
        "%d records processed, %d accepted; lines set aside: %s",
        record_count,
        accepted_count,
        rejection_counts or "none",
    )
    if discarded_count:
        log.warning(
            "%d malformed catalog identifiers were discarded; see the table %s",
            discarded_count,
            DISCARDED_IDS,
        )
    return record_count, discarded_count
