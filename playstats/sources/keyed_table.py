"""Merge-on-read result tables that support upserts and deletes on plain Parquet.

A table is partitioned by its key. Each commit adds a versioned delta folder with only the changed rows to every
affected partition, and readers keep the latest row per key. Once a partition has accumulated enough deltas, its next
commit is written as a snapshot. Read and write costs therefore scale with the affected partitions, not the table.
Readers need nothing older than a partition's second-latest snapshot, so older folders can be expired.

A write is committed once its marker exists in ``versions``. Files left by a failed attempt are never read.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import chain
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from playstats.files import Location, run_in_parallel
from playstats.operators.frames import empty_frame
from playstats.operators.keys import first_per_key, prepare_for_lookup

DELETED = "_deleted"
_VERSION = "_version"
_PARTITION_COLUMN = "part"


def partition_by_hash(column: str, num_partitions: int) -> Column:
    """Return a partition expression that hashes a key column."""
    return F.pmod(F.xxhash64(column), F.lit(num_partitions))


def partition_by_days(column: str, days: int = 16) -> Column:
    """Return a partition expression that groups a date column into ranges of ``days`` days."""
    return F.floor(F.unix_date(column) / days)


class KeyedTable:
    """A table with one row per ``key``. Key columns must not be null.

    ``part`` is an integer partition expression derived from the key, and must not change for the life of the table.
    If it is omitted, the table has a single partition.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        key: Sequence[str],
        part: Column | None = None,
        snapshot_every: int = 20,
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.part = F.lit(0) if part is None else part
        self.snapshot_every = snapshot_every
        self._versions = folder / "versions"

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(map(_parse_version, self._versions.names()), default=-1)

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Args:
            before: Ignore this version and later ones, so that a retried step reads the same data as its first attempt.
            matching: Values for a subset of the key columns, which must include those used by ``part``. Only matching
                rows are returned, and only their partitions are read.
        """
        partitions = self._parts()
        if matching is not None and partitions:
            partitions &= {
                f"{_PARTITION_COLUMN}={value}"
                for (value,) in matching.select(self.part).distinct().collect()
            }
        active_folders = [
            _folders_since_snapshot(folders)
            for folders in self._folders(partitions, before)
        ]
        df = self._scan(chain(*active_folders))
        if matching is not None:
            df = prepare_for_lookup(df, matching, matching.columns).join(
                matching, matching.columns, "left_semi"
            )
        has_deltas = any(len(folders) > 1 for folders in active_folders)
        return (
            (self._newest(df) if has_deltas else df)
            .filter(~F.col(DELETED))
            .select(self.schema.fieldNames())
        )

    def written_in(self, version: int) -> DataFrame:
        """Return the rows inserted or updated by the given version."""
        df = self._scan(
            path
            for path in chain(*self._folders(self._parts()))
            if _parse_version(path.name) == version
        )
        return df.filter((F.col(_VERSION) == version) & ~F.col(DELETED)).select(
            self.schema.fieldNames()
        )

    def upsert(self, changes: DataFrame, version: int | None = None) -> int:
        """Upsert ``changes``, which must have at most one row per key. A row with ``_deleted`` true deletes its key.

        Returns the version, which defaults to the next one. Nothing is written if the table is already at or past it.
        """
        latest = self.latest_version()
        version = latest + 1 if version is None else version
        if version <= latest:
            return version
        is_deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
        df = changes.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema],
            F.lit(version).cast("long").alias(_VERSION),
            is_deleted.alias(DELETED),
        )
        commit_id = f"{version:012d}-{uuid4().hex}"
        with self.folder.draft() as staging:
            affected_partitions = self._write(df, staging / "changes")
            existing = dict(
                zip(
                    affected_partitions,
                    map(_folders_since_snapshot, self._folders(affected_partitions)),
                )
            )
            to_compact = [
                part
                for part in affected_partitions
                if len(existing[part]) >= self.snapshot_every
            ]
            if to_compact:
                merged = self._scan(
                    path
                    for part in to_compact
                    for path in (*existing[part], staging / "changes" / part)
                )
                self._write(
                    self._newest(merged).filter(~F.col(DELETED)), staging / "snapshot"
                )

            def move_partition(part: str) -> None:
                kind = "snapshot" if part in to_compact else "changes"
                # A partition whose rows were all deleted gets an empty snapshot.
                (staging / kind / part).make_folder()
                (self.folder / part).take(
                    staging / kind / part,
                    f"{commit_id}-{kind if existing[part] else 'snapshot'}",
                )

            run_in_parallel(
                partial(move_partition, part) for part in affected_partitions
            )
        (self._versions / commit_id).make_folder()
        return version

    def _parts(self) -> set[str]:
        return {
            name for name in self.folder.names() if name.startswith(_PARTITION_COLUMN)
        }

    def _folders(
        self, partitions: Iterable[str], before: int | None = None
    ) -> list[list[Location]]:
        """List each partition's committed folders in version order."""
        committed = {
            name
            for name in self._versions.names()
            if before is None or _parse_version(name) < before
        }

        def list_committed(part: Location) -> list[Location]:
            return [
                part / name
                for name in part.names()
                if name.rpartition("-")[0] in committed
            ]

        return run_in_parallel(
            partial(list_committed, self.folder / part) for part in partitions
        )

    def _write(self, df: DataFrame, folder: Location) -> list[str]:
        df.withColumn(_PARTITION_COLUMN, self.part).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.parquet(folder.path, partitionBy=_PARTITION_COLUMN)
        return folder.names()

    def _scan(self, folders: Iterable[Location]) -> DataFrame:
        spark = self.folder.spark
        paths = [folder.path for folder in folders]
        schema = StructType(
            [
                *self.schema,
                StructField(_VERSION, LongType()),
                StructField(DELETED, BooleanType()),
            ]
        )
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_frame(spark, schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, -F.col(_VERSION))


def _parse_version(name: str) -> int:
    return int(name.partition("-")[0])


def _folders_since_snapshot(folders: list[Location]) -> list[Location]:
    return folders[
        max(
            (
                i
                for i, folder in enumerate(folders)
                if folder.name.endswith("-snapshot")
            ),
            default=0,
        ) :
    ]
