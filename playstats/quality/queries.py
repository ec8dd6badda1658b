"""Data quality checks exposed as named queries on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.ingest.pending import staged_delivery
from playstats.model import LISTENS, TABLES, TRACKS, Table
from playstats.operators.frames import union_all
from playstats.quality import catalog, constraints, deliveries, history, mirrors
from playstats.sources.dataset import read_table, read_tables
from playstats.sources.event_files import POSITION

# Maps each target table to its incoming feed and the feed's sequence number column.
_FEEDS = {
    TRACKS: ("incoming_tracks", "offer_no"),
    LISTENS: ("incoming_listens", "arrival_no"),
}


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the primary keys that would be duplicated if the feeds were appended to the store without validation."""
    incoming = {
        table: read_table(spark, folder, feed) for table, (feed, _) in _FEEDS.items()
    }
    return constraints.find_duplicate_keys(_read_stored_tables(spark, folder), incoming)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the foreign key values in the store that have no parent row."""
    return constraints.find_orphan_keys(_read_stored_tables(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed rows that have a null in a required column."""
    return union_all(
        constraints.find_null_violations(
            read_table(spark, folder, feed), table, sequence_col
        ).select(F.lit(feed).alias("table_name"), "*")
        for table, (feed, sequence_col) in _FEEDS.items()
    )


def invalid_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog identifiers in the staged delivery that cleaning discards as invalid."""
    return deliveries.find_invalid_ids(
        staged_delivery(spark, folder)
    ).withColumnRenamed(POSITION, "event_no")


def recording_id_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the staged events whose top-level and nested recording keys do not match."""
    mismatches = deliveries.find_recording_id_mismatches(staged_delivery(spark, folder))
    return mismatches.withColumnRenamed(POSITION, "event_no")


def name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the artists, releases and tracks that have conflicting names in the staged delivery."""
    return deliveries.find_name_conflicts(staged_delivery(spark, folder))


def near_duplicate_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plays that were reported again within 30 seconds."""
    return history.near_duplicates(read_table(spark, folder, "listens"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the arrival delay of the listens in each nightly load."""
    return history.summarize_late_arrivals(read_table(spark, folder, "listens"))


def peak_listen_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's peak hour of listening, to help detect automated accounts."""
    return history.peak_listen_rate(read_table(spark, folder, "listens"))


def mirrored_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that duplicate another account's listens to the second, inflating user counts."""
    return mirrors.mirrored_accounts(read_table(spark, folder, "listens"))


def volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days with no listens, or with less than half or more than twice the volume of surrounding days."""
    return history.find_volume_anomalies(read_table(spark, folder, "listens"))


def metadata_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the completeness of optional track metadata, by tracks and by listens."""
    tables = read_tables(
        spark, folder, "tracks", "track_tags", "track_works", "listens"
    )
    return catalog.metadata_coverage(*tables)


def duplicate_track_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return tracks by the same artist that have different keys and titles within an edit distance of one."""
    return catalog.find_duplicate_titles(read_table(spark, folder, "tracks"))


def recording_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster track keys into recordings by shared identifiers, with their listen counts."""
    return catalog.recording_clusters(*read_tables(spark, folder, "tracks", "listens"))


def tag_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tags that are spelling variants of a more frequent tag."""
    return catalog.find_tag_variants(read_table(spark, folder, "track_tags"))


def _read_stored_tables(spark: SparkSession, folder: str) -> dict[Table, DataFrame]:
    return {table: read_table(spark, folder, table.name) for table in TABLES}
