"""Storage for the seven model tables, as plain Parquet folders under one location.

Loads only append rows with new keys, and write parent tables before child tables. They are therefore idempotent
and can be restarted at any point without cleanup. A store supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from playstats.files import (
    Location,
    current_folders,
    finish_replacement,
    finish_replacements,
    publish,
)
from playstats.functions.times import moment, day_pruning_filter
from playstats.model import CREATED_AT, LISTENS, TABLES, Table
from playstats.operators.frames import (
    checksum,
    empty_frame,
    estimated_bytes,
    summary_frame,
)
from playstats.operators.joins import fits_broadcast
from playstats.operators.keys import MAX_BROADCAST_HASHES, prefilter_by_keys
from playstats.session import private_session, run_concurrently
from playstats.sources import monthly
from playstats.sources.history import prefilter_history, listens_per_day

QUARANTINE = "quarantine"
STAGING = "staging"

# Approximate size of a key in a compressed file, based on a UUID.
_KEY_BYTES = 16
# Only Spark's V2 Parquet reader can compute a count from file footers.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Store:
    """The model tables at ``location``, a folder on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location)

    def create(self) -> None:
        """Create any missing tables as empty, readable tables. Existing tables are unchanged."""
        finish_replacements(self.location)
        self._finish_rewrite(LISTENS)
        existing = self.location.names()
        missing = [table for table in TABLES if table.name not in existing]
        run_concurrently(
            self.spark, [partial(self._create, table) for table in missing]
        )

    def folder(self, table: Table) -> Location:
        """Return the location of a table's files."""
        return self.location / table.name

    def read(self, table: Table) -> DataFrame:
        """Read a table's current rows, even after an interrupted rewrite. Later appends are not visible."""
        if table is LISTENS:
            return self.history().drop(monthly.MONTH_COLUMN)
        parent_folder = current_folders(self.location).get(table.name, self.location)
        return self.spark.read.schema(table.schema).parquet(
            (parent_folder / table.name).path
        )

    def listens_on(self, days: Collection[date]) -> DataFrame:
        """Read the listens for the given days, listing only their month partitions."""
        return (
            self.history(days)
            .filter(day_pruning_filter("listened_at", days, max_ranges=len(days)))
            .drop(monthly.MONTH_COLUMN)
        )

    def history(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the listens for the given months (all by default), including ``listen_month`` for partition pruning."""
        return monthly.read_months(self.folder(LISTENS), months)

    def row_counts(self, tables: Sequence[Table] = TABLES) -> dict[Table, int]:
        """Return each table's row count from its Parquet footers."""
        pushdown_store = Store(
            private_session(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS),
            self.location.path,
        )
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, [pushdown_store.read(table).count for table in tables]
                ),
            )
        )

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name, for use in ``spark.sql``."""
        for table in TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def keys_near(
        self, table: Table, incoming: DataFrame, offered_count: int | None = None
    ) -> DataFrame:
        """Return candidate keys from a table: a superset of those that also occur in ``incoming``.

        Prefiltering a catalog table costs an extra scan and shuffle of the incoming rows. It is skipped if the table
        has fewer keys than ``offered_count``, the optional incoming row count including duplicates.
        """
        if table is LISTENS:
            day_counts = listens_per_day(incoming)
            return prefilter_history(self.history(day_counts), incoming, day_counts)
        keys = self.read(table).select(*table.key)
        if (
            fits_broadcast(keys)
            or estimated_bytes(keys) <= (offered_count or 0) * _KEY_BYTES
        ):
            return keys
        # A batch too large to broadcast may still have few enough distinct keys, so pass None to have them counted.
        max_key_count = (
            offered_count if (offered_count or 0) <= MAX_BROADCAST_HASHES else None
        )
        return prefilter_by_keys(
            keys, incoming.select(*table.key).distinct(), table.key, max_key_count
        )

    def append(self, table: Table, df: DataFrame) -> int:
        """Append rows without validation and return their count. All columns are required, including ``created_at``."""
        self._finish_rewrite(table)
        if table is LISTENS:
            df = monthly.rebalance_by_month(df)
            partition_column = monthly.MONTH_COLUMN
        else:
            df = df.select(table.schema.fieldNames())
            partition_column = None
        observation = Observation()
        writer = df.observe(observation, F.count("*").alias("rows")).write
        writer.parquet(
            self.folder(table).path, mode="append", partitionBy=partition_column
        )
        return observation.get["rows"]

    def append_new(self, table: Table, df: DataFrame, load_time: datetime) -> int:
        """Append rows known to be new, with ``created_at`` set to the load time, and return their count."""
        return self.append(table, df.withColumn(CREATED_AT, moment(load_time)))

    def absorb(self, table: Table, staging_store: Store) -> None:
        """Move a table's files into this store from a staging store on the same file system."""
        source = staging_store.folder(table)
        target = self.folder(table)
        if table is LISTENS:
            for month in source.names():
                (target / month).take_all(source / month)
        else:
            target.take_all(source)

    def update(self, table: Table, updates: DataFrame) -> None:
        """Rewrite the table, replacing existing rows by key with ``updates``, which must have all columns."""
        if set(table.columns) == set(table.key):
            raise ValueError(f"{table.name} has no columns to update outside its key")
        self.rewrite(table, removed=updates, added=updates)

    def rewrite(
        self, table: Table, removed: DataFrame, added: DataFrame | None = None
    ) -> None:
        """Delete the rows whose keys are in ``removed``, which should be materialized, and insert ``added``.

        For listens, only the month partitions of the removed rows are rewritten, each atomically; the added rows must
        belong to those partitions. Nothing is written if ``removed`` is empty.
        """
        if removed.isEmpty():
            return
        self._finish_rewrite(table)
        months = monthly.get_distinct_months(removed) if table is LISTENS else None
        existing = (
            self.history(months).drop(monthly.MONTH_COLUMN)
            if months
            else self.read(table)
        )
        df = existing.join(removed, list(table.key), "left_anti")
        df = df if added is None else df.unionByName(added)
        if months:
            monthly.rewrite_months(df, self.folder(table), months)
        else:
            self._replace(table, df)

    def compact(self) -> None:
        """Compact the small files left by repeated loads in every table."""
        self.create()
        self.compact_listens()
        for table in TABLES:
            if table is not LISTENS and len(self.folder(table).names()) > 1:
                self._replace(table, self.read(table))

    def compact_listens(self, months: list[date] | None = None) -> None:
        """Compact the small files in the given month partitions (all by default)."""
        folder = self.folder(LISTENS)
        finish_replacements(folder)
        monthly.rewrite_months(monthly.read_months(folder, months), folder)

    def quarantine(self, name: str, rejected: DataFrame) -> None:
        """Write a load's rejected rows, which must be distinct, to the quarantine table ``name``.

        The output folder is named after a checksum of the rows, so rerunning a load does not store them twice.
        """
        folder = self.location / QUARANTINE / name
        with folder.draft() as staging:
            staged_folder = staging / "rows"
            rejected.write.parquet(staged_folder.path)
            content_checksum = checksum(
                self.spark.read.schema(rejected.schema).parquet(staged_folder.path)
            )
            if not (folder / content_checksum).exists():
                folder.take(staged_folder, content_checksum)

    def read_quarantine(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the quarantine table ``name``, deduplicating rows rejected by multiple loads.

        If ``schema`` is given and the table was never written, return an empty DataFrame.
        """
        folder = self.location / QUARANTINE / name
        if schema and not folder.names():
            return summary_frame(self.spark, [], schema)
        return self.spark.read.parquet(folder.path, recursiveFileLookup=True).distinct()

    def _finish_rewrite(self, table: Table) -> None:
        # Recover only this table, since a job may be rewriting others concurrently.
        if table is LISTENS:
            finish_replacements(self.folder(table))
        else:
            finish_replacement(self.location, table.name)

    def _create(self, table: Table) -> None:
        # An empty file stores the schema. In a table partitioned by month, it needs a placeholder partition.
        folder = self.folder(table)
        if table is LISTENS:
            folder = folder / monthly.month_name(date(1970, 1, 1))
        _with_constraint_metadata(
            empty_frame(self.spark, table.schema), table
        ).write.parquet(folder.path, mode="ignore")

    def _replace(self, table: Table, df: DataFrame) -> None:
        publish(
            self.location,
            table.name,
            _with_constraint_metadata(df.hint("rebalance"), table).write.parquet,
        )


def _with_constraint_metadata(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns with their constraints as metadata, so that the files are self-describing."""
    return df.select(
        [
            F.col(name).alias(name, metadata=table.constraints_of(name))
            for name in table.schema.names
        ]
    )
