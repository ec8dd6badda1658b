"""Named queries that parse, stage and load the pending inputs of a dataset folder.

Loads run against a sandbox copy of the dataset's tables and report the resulting changes.
"""

from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from playstats.functions.times import moment
from playstats.ingest import (
    accounting,
    events,
    inserts,
    loaders,
    paging,
    repairs,
    staging,
)
from playstats.ingest.offers import (
    listens_of_known_tracks,
    extract_candidates,
    deduplicate_candidates,
)
from playstats.ingest.pending import (
    archived_lines,
    lines_with_schema,
    rehearsal,
    staged_delivery,
    staged_lines,
)
from playstats.model import (
    ARTISTS,
    CREATED_AT,
    LISTENS,
    RELEASES,
    TABLES,
    TEXT,
    TRACK_TAGS,
    TRACK_WORKS,
    TRACKS,
    WORKS,
    Table,
)
from playstats.operators.frames import summary_frame
from playstats.operators.nested import extract_field, integer_or_null, get_leaf_fields
from playstats.scratch import materialize, scratch_folder
from playstats.session import run_concurrently
from playstats.sources.dataset import (
    SANDBOX_LOAD_TIME,
    read_table,
    restore_tables,
    sandbox_store,
    table_path,
)
from playstats.sources.event_files import POSITION, with_file_positions
from playstats.sources.history import filter_new_listens
from playstats.sources.monthly import MONTH_COLUMN


def create_store(spark: SparkSession, folder: str) -> DataFrame:
    """Create a store, restore the dataset into it, rerun creation, and describe each stored column."""
    store = sandbox_store(spark, folder)
    store.create()
    initial_counts = store.row_counts(TABLES)
    restore_tables(store, folder, *TABLES)
    store.create()
    counts_after_rerun = store.row_counts(TABLES)

    def describe_columns(table: Table) -> list[tuple]:
        dtypes = spark.read.parquet(store.folder(table).path).drop(MONTH_COLUMN).dtypes
        counts = (initial_counts[table], counts_after_rerun[table])
        return [
            (table.name, name, position, data_type, name in table.key, *counts)
            for position, (name, data_type) in enumerate(dtypes, start=1)
        ]

    columns_per_table = run_concurrently(
        spark, [partial(describe_columns, table) for table in TABLES]
    )
    return summary_frame(
        spark,
        [column for columns in columns_per_table for column in columns],
        "table_name string, column_name string, position int, data_type string, in_primary_key boolean, "
        "rows_when_new bigint, rows_after_repeat bigint",
    )


def ingest_full(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main load on the archived lines and return initial, candidate, added and final row counts per table."""
    return _run_load_with_counts(
        loaders.load_delivery, loaders.MAIN_TABLES, spark, folder
    )


def ingest_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bulk load on the archived lines and return initial, candidate, added and final row counts per table."""
    return _run_load_with_counts(
        loaders.load_delivery_in_bulk, loaders.BULK_TABLES, spark, folder
    )


def ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt the main load after it writes the tracks, rerun it, and return the newly added listens."""

    def interrupt_after_tracks(table_load: loaders.TableLoad) -> None:
        if table_load.table is TRACKS:
            raise InterruptedError

    with rehearsal(spark, folder, *loaders.MAIN_TABLES) as (delivery_path, store):
        run_load = partial(
            loaders.load_delivery,
            spark,
            delivery_path,
            store.location.path,
            SANDBOX_LOAD_TIME,
        )
        with suppress(InterruptedError):
            run_load(progress=interrupt_after_tracks)
        run_load()
    # Both runs write the same load timestamp. Filtering on it avoids comparing the full history with itself.
    loaded_listens = store.read(LISTENS).filter(
        F.col(CREATED_AT) == moment(SANDBOX_LOAD_TIME)
    )
    return filter_new_listens(
        materialize(loaded_listens.select(*LISTENS.key)),
        read_table(spark, folder, "listens"),
    )


def ingest_discarded_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived lines into an empty store and return the catalog identifiers reported as discarded."""
    store = sandbox_store(spark, folder)
    store.create()
    lines = with_file_positions(read_table(spark, folder, "listen_lines"), "line_no")
    loaders.run_main_load(store, lines, SANDBOX_LOAD_TIME)
    return loaders.read_discarded_ids(store)


def parse_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sixteen uncleaned fields of each archived line that has a user, a timestamp and track metadata."""
    records = events.validate_lines(archived_lines(spark, folder)).filter(
        events.has_required_fields()
    )
    return records.select("line_no", *events.RECORD_COLUMNS)


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the archived lines that the main load rejects and return them with their rejection reasons."""
    rejected = events.validate_lines(archived_lines(spark, folder)).dropna(
        subset="reason"
    )
    store = sandbox_store(spark, folder)
    store.quarantine(
        "archived_lines", rejected.select("line_no", "file_name", "line", "reason")
    )
    return store.read_quarantine("archived_lines")


def recover_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return listens from rejected lines that can be repaired unambiguously, with the repairs applied to each."""
    recovered = repairs.recovered_events(
        archived_lines(spark, folder), read_table(spark, folder, "tracks")
    )
    return recovered.select("line_no", *LISTENS.key, "artist_msid", "repairs")


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lines read, records parsed, lines accepted and new listens for each archived file."""
    return accounting.counts_per_file(
        archived_lines(spark, folder), read_table(spark, folder, "listens")
    )


def stage_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the archived lines with an inferred schema and return its leaf fields."""
    _, fields = lines_with_schema(spark, folder)
    return get_leaf_fields(fields).withColumnRenamed("first", "first_line_no")


def union_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Union the archived lines with the staged delivery and select a mix of shared and source-specific fields."""
    raw_staged_events = spark.read.parquet(table_path(folder, "staged_events"))
    deliveries = {
        "listen_lines": staged_lines(spark, folder),
        "staged_events": events.nest_staged(raw_staged_events),
    }
    combined = staging.stage_together(
        deliveries, scratch_folder(spark, "staging"), "combined"
    )
    return combined.select(
        "source",
        F.col(POSITION).alias("source_no"),
        extract_field(combined, f"{events.EVENT}.user_name", TEXT).alias("user_name"),
        extract_field(combined, f"{events.INFO}.recording_msid", TEXT).alias(
            "recording_msid"
        ),
        extract_field(combined, f"{events.INFO}.tracknumber", TEXT).alias(
            "tracknumber"
        ),
        integer_or_null(
            extract_field(combined, f"{events.INFO}.duration_ms", VariantType())
        ).alias("duration_ms"),
        extract_field(combined, f"{events.INFO}.player.name", TEXT).alias(
            "player_name"
        ),
    )


def page_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate the staged delivery's distinct tracks in key order, 10,000 per page."""
    return paging.paginate_tracks(events.bulk_events(staged_delivery(spark, folder)))


def compare_loaders(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the results of the main and bulk load rules on the staged delivery."""
    return accounting.compare_rules(staged_delivery(spark, folder))


def load_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Append the staged delivery's new artists and return the updated artists table."""
    store = sandbox_store(spark, folder, ARTISTS)
    candidates = extract_candidates(
        events.bulk_events(staged_delivery(spark, folder)), ARTISTS
    )
    loaders.load_tables(store, {ARTISTS: candidates}, SANDBOX_LOAD_TIME)
    return store.read(ARTISTS)


def load_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per release in the staged delivery and append those flagged ``is_new``."""
    candidates = extract_candidates(
        events.bulk_events(staged_delivery(spark, folder)), RELEASES
    )
    return _load_table(
        spark, folder, RELEASES, deduplicate_candidates(candidates, RELEASES)
    )


def load_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per recording in the archived lines under the main load rules, and append the new ones."""
    candidates = extract_candidates(
        events.accepted_events(archived_lines(spark, folder)), TRACKS
    )
    return _load_table(
        spark, folder, TRACKS, deduplicate_candidates(candidates, TRACKS)
    )


def load_tracks_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per recording in the staged delivery under the bulk load rules, and append the new ones."""
    candidates = extract_candidates(
        events.bulk_events(staged_delivery(spark, folder)), TRACKS
    )
    return _load_table(
        spark, folder, TRACKS, deduplicate_candidates(candidates, TRACKS)
    )


def load_track_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (recording, tag) pairs across all accepted lines and append the new ones."""
    candidates = extract_candidates(
        events.accepted_events(archived_lines(spark, folder)), TRACK_TAGS
    )
    tag_counts = candidates.groupBy(*TRACK_TAGS.key).agg(
        F.count("*").alias("mention_count")
    )
    return _load_table(spark, folder, TRACK_TAGS, tag_counts)


def load_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct listens in the staged delivery under the bulk load rules, and append the new ones."""
    cleaned = events.bulk_events(staged_delivery(spark, folder))
    candidates = listens_of_known_tracks(cleaned, read_table(spark, folder, "tracks"))
    return _load_table(
        spark,
        folder,
        LISTENS,
        candidates.groupBy(*LISTENS.key).agg(F.count("*").alias("event_count")),
    )


def load_track_works(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged delivery's recording-to-work links and append any new works and links."""
    store = sandbox_store(spark, folder, WORKS, TRACK_WORKS)
    return loaders.load_works(
        store, events.bulk_events(staged_delivery(spark, folder)), SANDBOX_LOAD_TIME
    )


def insert_tracks_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert incoming tracks subject to the table's constraints and return each row's outcome."""
    store = sandbox_store(spark, folder, ARTISTS, RELEASES, TRACKS)
    candidates = read_table(spark, folder, "incoming_tracks")
    outcomes = inserts.insert_if_absent(
        store, TRACKS, candidates, "offer_no", SANDBOX_LOAD_TIME
    )
    return outcomes.select("offer_no", "recording_msid", "outcome")


def insert_listens_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert incoming listens subject to the table's constraints and return each row's outcome."""
    store = sandbox_store(spark, folder, TRACKS, LISTENS)
    candidates = read_table(spark, folder, "incoming_listens")
    outcomes = inserts.insert_if_absent(
        store, LISTENS, candidates, "arrival_no", SANDBOX_LOAD_TIME
    )
    return outcomes.select("arrival_no", "outcome")


def fill_track_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill null columns of stored tracks from incoming tracks and return the updated rows."""
    store = sandbox_store(spark, folder, TRACKS)
    updated = inserts.fill_track_gaps(
        store, read_table(spark, folder, "incoming_tracks")
    )
    return updated.select("recording_msid", *inserts.MERGEABLE, "filled_count")


def _run_load_with_counts(
    load_fn: Callable, tables: tuple[Table, ...], spark: SparkSession, folder: str
) -> DataFrame:
    with rehearsal(spark, folder, *tables) as (delivery_path, store):
        before = store.row_counts(tables)
        report = load_fn(spark, delivery_path, store.location.path, SANDBOX_LOAD_TIME)
    after = store.row_counts(tables)
    return summary_frame(
        spark,
        [
            (
                load.table.name,
                before[load.table],
                load.offered,
                load.added,
                after[load.table],
            )
            for load in report.tables
        ],
        "table_name string, rows_before bigint, rows_offered bigint, rows_added bigint, rows_after bigint",
    )


def _load_table(
    spark: SparkSession, folder: str, table: Table, df: DataFrame
) -> DataFrame:
    store, df = run_concurrently(
        spark, [partial(sandbox_store, spark, folder, table), partial(materialize, df)]
    )
    return loaders.append_new_rows(store, table, df, SANDBOX_LOAD_TIME)
