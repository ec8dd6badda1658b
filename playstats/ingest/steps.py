"""Individual load steps exposed as named queries on a dataset folder.

Each query runs one step on the pending input, using the same code as the loaders. Use them to trace a
row that was rejected, modified or dropped as a duplicate.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.ingest import events, loaders, paging, staging
from playstats.ingest.offers import extract_candidates, deduplicate_candidates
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
    TRACKS,
)
from playstats.operators.frames import summary_frame
from playstats.operators.nested import describe_fields, extract_field, get_leaf_fields
from playstats.scratch import scratch_folder
from playstats.sources.dataset import SANDBOX_LOAD_TIME, sandbox_store
from playstats.sources.event_files import POSITION, scan_numbered_lines


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived lines in the order a load reads them from files."""
    with rehearsal(spark, folder) as (delivery_path, _):
        return scan_numbered_lines(spark, delivery_path).select("source_order", "line")


def parse_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each archived line is exactly one strictly valid JSON object."""
    parsed = events.parse_lines(archived_lines(spark, folder))
    return parsed.select("line_no", F.col(events.EVENT).isNotNull().alias("is_object"))


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each archived JSON object has a user, a valid timestamp and track metadata."""
    return _line_records(spark, folder).select(
        "line_no", events.has_required_fields().alias("is_complete")
    )


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the names and tags of each archived JSON object, using the main load's defaults for missing values."""
    return _line_records(spark, folder).select(
        "line_no", "artist_name", "track_name", "release_name", "tags"
    )


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UTC timestamp of each archived JSON object, or null if it has no valid Unix time."""
    return _line_records(spark, folder).select("line_no", "listened_at")


def scan_json_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived JSON object's player and comment, which are only available through schema inference."""
    staged, _ = lines_with_schema(spark, folder)
    return staged.select(
        F.col(POSITION).alias("line_no"),
        extract_field(staged, f"{events.INFO}.player.name", TEXT).alias("player_name"),
        extract_field(staged, f"{events.INFO}.comment", TEXT).alias("comment"),
    )


def stage_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived JSON object's user, timestamp and keys as the bulk load reads them from staging."""
    staged = events.bulk_events(staged_lines(spark, folder))
    return staged.select(
        F.col(POSITION).alias("line_no"), "user_name", "listened_at", *events.KEYS
    )


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the archived lines and the staged delivery by name, and count the events that populate each field."""
    deliveries = {
        "lines": staged_lines(spark, folder),
        "staged": staged_delivery(spark, folder),
    }
    combined = staging.stage_together(
        deliveries, scratch_folder(spark, "staging"), "combined"
    )
    return get_leaf_fields(describe_fields(combined, events.EVENT, POSITION)).select(
        "field_path", "filled_count"
    )


def flatten_events(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the sixteen fields of each staged event into columns, without cleaning them."""
    return events.flatten(staged_delivery(spark, folder)).select(
        "event_no", *events.RECORD_COLUMNS
    )


def blank_key_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged event's release key before and after flattening, which converts empty keys to null."""
    return _select_raw_and_cleaned(
        events.flatten(staged_delivery(spark, folder)), "release_msid"
    )


def count_keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged events with a non-null recording key, valid or not."""
    return events.flatten(staged_delivery(spark, folder)).agg(
        F.count("recording_msid").alias("keyed_count")
    )


def canonical_uuids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged event's artist, recording and release keys as lowercase UUIDs, or null if invalid."""
    return _bulk_events(spark, folder).select("event_no", *events.KEYS)


def clean_uuids(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each staged event's catalog identifiers using the main load rules, which accept uppercase values."""
    cleaned = events.clean(
        events.flatten(staged_delivery(spark, folder)), keep_upper_case_mbids=True
    )
    return cleaned.select("event_no", *events.CHECKED_MBIDS)


def clean_uuids_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each staged event's catalog identifiers using the bulk load rules, which discard uppercase values."""
    return _bulk_events(spark, folder).select("event_no", *events.CHECKED_MBIDS)


def clean_track_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and cleaned track number of each staged event."""
    return _select_raw_and_cleaned(_bulk_events(spark, folder), "tracknumber")


def keep_valid_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate tracks from the staged events whose recording and artist keys are valid UUIDs."""
    return extract_candidates(_bulk_events(spark, folder), TRACKS).select(
        POSITION, "recording_msid", "artist_msid"
    )


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate listens from the staged events, dropping rows with a null in any key column."""
    return extract_candidates(_bulk_events(spark, folder), LISTENS)


def explode_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per tag in each accepted line, including duplicates."""
    return extract_candidates(
        events.accepted_events(archived_lines(spark, folder)), TRACK_TAGS
    )


def first_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the staged delivery's artists, keeping the first-seen name for each."""
    return deduplicate_candidates(
        extract_candidates(_bulk_events(spark, folder), ARTISTS), ARTISTS
    )


def page_by_key(
    spark: SparkSession, folder: str, offset: int = 0, size: int = 10_000
) -> DataFrame:
    """Return one page of the staged delivery's distinct tracks in key order. Defaults to the first page."""
    return paging.fetch_page(
        paging.paginate_tracks(_bulk_events(spark, folder)), offset, size
    )


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the missing tables in a partially populated store and return each table's primary key and row count."""
    store = sandbox_store(spark, folder, ARTISTS, RELEASES, TRACKS)
    store.create()
    rows = [
        (table.name, list(table.key), count)
        for table, count in store.row_counts(TABLES).items()
    ]
    return summary_frame(
        spark, rows, "table_name string, primary_key array<string>, row_count bigint"
    )


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tracks table from a sandbox store."""
    return sandbox_store(spark, folder, TRACKS).read(TRACKS)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the staged delivery's tags, skipping existing ones, and return all keys in the tags table."""
    store = sandbox_store(spark, folder, TRACK_TAGS)
    loaders.load_tables(
        store, {TRACK_TAGS: extract_candidates(_bulk_events(spark, folder), TRACK_TAGS)}
    )
    return store.read(TRACK_TAGS).select(*TRACK_TAGS.key)


def stamp_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged delivery's releases and return the creation timestamp of every stored release."""
    store = sandbox_store(spark, folder, RELEASES)
    loaders.load_tables(
        store,
        {RELEASES: extract_candidates(_bulk_events(spark, folder), RELEASES)},
        SANDBOX_LOAD_TIME,
    )
    return store.read(RELEASES).select("release_msid", CREATED_AT)


def _line_records(spark: SparkSession, folder: str) -> DataFrame:
    return events.validate_lines(archived_lines(spark, folder)).dropna(
        subset=events.EVENT
    )


def _bulk_events(spark: SparkSession, folder: str) -> DataFrame:
    return events.bulk_events(staged_delivery(spark, folder))


def _select_raw_and_cleaned(records: DataFrame, col_name: str) -> DataFrame:
    return records.select(
        "event_no", F.col(f"{events.INFO}.{col_name}").alias("given"), col_name
    )
