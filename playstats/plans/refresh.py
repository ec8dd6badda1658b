"""Incremental refresh of stored aggregates after new and late-arriving listens have been loaded.

A refresh reads only the data around the incoming listens. It is idempotent, and batches may overlap earlier ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.files import Location, current_folders, publish
from playstats.functions.times import day_of, day_pruning_filter
from playstats.operators.keys import prefilter_by_keys
from playstats.reports import standard
from playstats.reports.active_counts import ActiveCounts
from playstats.scratch import materialize
from playstats.sources.history import listens_per_day
from playstats.sources.keyed_table import KeyedTable, partition_by_days

_USER_DAY_KEY = ["user_name", "date"]


class UserDaysTable:
    """Table of listen counts per user and day, stored in ``folder``."""

    def __init__(self, folder: Location):
        schema = "user_name string, date date, listen_count bigint"
        self.table = KeyedTable(
            folder / "user_days", schema, _USER_DAY_KEY, partition_by_days("date")
        )

    def build(self, listens: DataFrame) -> None:
        """Build the table from the full history, unless it already exists."""
        self.table.upsert(standard.user_days(listens), version=0)

    def refresh(self, listens: DataFrame, incoming: DataFrame) -> DataFrame:
        """Upsert the user days changed by ``incoming``. ``listens`` must already include the incoming listens.

        Returns the changed rows with ``listens_before``, ``listens_after`` and the ``action`` taken.
        """
        affected_keys = materialize(
            standard.user_days(incoming).select(_USER_DAY_KEY).dropna()
        )
        pruned = listens.filter(
            day_pruning_filter("listened_at", listens_per_day(incoming))
        )
        candidates = prefilter_by_keys(
            pruned.withColumn("date", day_of("listened_at")),
            affected_keys,
            _USER_DAY_KEY,
        )
        new_counts = standard.user_days(candidates).join(
            affected_keys, _USER_DAY_KEY, "left_semi"
        )
        old_counts = self.table.read(matching=affected_keys)
        version = self.table.upsert(new_counts.subtract(old_counts))
        changed = self.table.written_in(version).join(
            old_counts.toDF(*_USER_DAY_KEY, "before"), _USER_DAY_KEY, "left"
        )
        return changed.select(
            *_USER_DAY_KEY,
            F.coalesce("before", F.lit(0)).alias("listens_before"),
            F.col("listen_count").alias("listens_after"),
            F.when(F.col("before").isNull(), "insert")
            .otherwise("update")
            .alias("action"),
        )


class ActiveUsersReport:
    """Report of active users over trailing windows, stored in ``folder``."""

    NAME = "active_users"
    COLUMNS = (
        "date timestamp_ntz, number_active_users bigint, percentage_active_users double"
    )

    def __init__(
        self, folder: Location, period_days: int = standard.ACTIVE_PERIOD_DAYS
    ):
        self.folder = folder
        self.counts = ActiveCounts(folder / "active_counts", period_days)

    def read(self) -> DataFrame:
        """Read the current version of the report."""
        parent_folder = current_folders(self.folder).get(self.NAME, self.folder)
        return self.folder.spark.read.schema(self.COLUMNS).parquet(
            (parent_folder / self.NAME).path
        )

    def build(self, user_days: DataFrame) -> None:
        """Add rows of ``user_name`` and ``date``, such as those of ``UserDaysTable``, and write the report."""
        self.counts.add(user_days)
        publish(
            self.folder,
            self.NAME,
            standard.format_active_users_report(self.counts.series()).write.parquet,
        )

    def refresh(self, incoming: DataFrame) -> DataFrame:
        """Restate the days affected by new or late-arriving listens, without reading the history.

        Other days keep their counts, but all percentages are recomputed from the new number of users. Returns the
        new report with the old counts as ``users_before``.
        """
        old_counts = materialize(
            self.read().select(
                "date", F.col("number_active_users").alias("users_before")
            )
        )
        self.build(standard.user_days(incoming))
        return old_counts.join(self.read(), "date", "right")
