"""Named queries that run each maintenance job on a sandbox copy of a dataset's tables and report the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.functions.numbers import or_zero
from playstats.ingest.pending import staged_delivery
from playstats.maintenance import erasure, merging, references, undo
from playstats.model import CREATED_AT, LISTENS, TABLES, TRACK_TAGS, TRACK_WORKS, TRACKS
from playstats.operators.frames import summary_frame
from playstats.scratch import scratch_folder
from playstats.sources.dataset import SANDBOX_LOAD_TIME, read_table, sandbox_store
from playstats.sources.monthly import MONTH_COLUMN

BAD_LOAD_DATE = date(2019, 1, 3)


def erase_users(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the user erasure requests and report before and after counts for each month."""
    store = sandbox_store(spark, folder, LISTENS)
    requests = read_table(spark, folder, "erasure_requests")
    erased_counts = erasure.erase_users(
        spark, store.location.path, requests, scratch_folder(spark, "retired").path
    )
    aggregates = F.count("*").alias("rows_after"), F.count_distinct("user_name").alias(
        "users_after"
    )
    return erased_counts.join(
        store.history().groupBy(MONTH_COLUMN).agg(*aggregates), MONTH_COLUMN, "full"
    ).select(
        MONTH_COLUMN,
        (or_zero("rows_after") + or_zero("rows_erased")).alias("rows_before"),
        *map(or_zero, ("rows_erased", "users_erased", "rows_after", "users_after")),
        F.isnotnull("rows_erased").alias("rewritten"),
    )


def undo_load(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the 2019-01-03 load and report whether each of its rows was removed or kept."""
    return undo.undo_load(
        spark, sandbox_store(spark, folder, *TABLES).location.path, BAD_LOAD_DATE
    )


def merge_duplicate_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate recordings and summarize each canonical track they were merged into."""
    store = sandbox_store(spark, folder, TRACKS, TRACK_TAGS, TRACK_WORKS, LISTENS)
    canonical_tracks = report = merging.merge_duplicate_recordings(
        spark, store.location.path
    )
    aggregates_by_table = {
        LISTENS: [
            F.count("*").alias("listen_count"),
            F.min(CREATED_AT).alias("first_loaded"),
        ],
        TRACK_TAGS: [F.count("*").alias("tag_count")],
        TRACK_WORKS: [F.count("*").alias("work_count")],
    }
    for table, aggregates in aggregates_by_table.items():
        report = report.join(
            store.read(table).groupBy(*TRACKS.key).agg(*aggregates),
            "recording_msid",
            "left",
        )
    counts = map(or_zero, ("listen_count", "tag_count", "work_count"))
    return report.select(*canonical_tracks.columns, *counts, "first_loaded")


def repair_references(spark: SparkSession, folder: str) -> DataFrame:
    """Restore missing parents from the staged delivery, set aside the remaining orphans, and count both per table."""
    store = sandbox_store(spark, folder, *TABLES)
    counts_before = store.row_counts()
    report = references.repair_references(
        spark, store.location.path, staged_delivery(spark, folder), SANDBOX_LOAD_TIME
    )
    counts = (
        counts_before,
        report.restored,
        report.set_aside,
        report.changed,
        store.row_counts(),
    )
    return summary_frame(
        spark,
        [(table.name, *(count[table] for count in counts)) for table in TABLES],
        "table_name string, rows_before bigint, rows_restored bigint, rows_set_aside bigint, rows_changed bigint, "
        "rows_after bigint",
    )
