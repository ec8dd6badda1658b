"""Exact active user counts, maintained incrementally."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.files import Location
from playstats.operators.calendar import fill_calendar, over_series, running_total
from playstats.operators.frames import union_all
from playstats.scratch import materialize, working_space
from playstats.session import run_concurrently
from playstats.sources.keyed_table import (
    KeyedTable,
    partition_by_days,
    partition_by_hash,
)

_USER_DAY_KEY = ["user_name", "date"]
_DELTA_COLUMNS = ("users_on_day", "step", "new_users")


class ActiveCounts:
    """Rolling active user counts, stored in ``folder`` as user-days, users and daily deltas (``steps``).

    A user is added to the count on every active day, and subtracted when the period expires or on the next active day.
    A new user-day therefore only affects deltas within one period of it, and only those days are read.
    """

    def __init__(self, folder: Location, period_days: int, num_partitions: int = 4):
        self.period_days = period_days
        self.user_days = KeyedTable(
            folder / "user_days",
            "user_name string, date date",
            _USER_DAY_KEY,
            partition_by_days("date"),
        )
        self.users = KeyedTable(
            folder / "users",
            "user_name string",
            ["user_name"],
            partition_by_hash("user_name", num_partitions),
        )
        delta_schema = ", ".join(
            ["date date", *(f"{name} bigint" for name in _DELTA_COLUMNS)]
        )
        self.steps = KeyedTable(folder / "steps", delta_schema, ["date"])

    def add(self, user_days: DataFrame, version: int | None = None) -> None:
        """Update the counts with the (``user_name``, ``date``) pairs that are not already stored.

        The deltas are written last. If a call is interrupted before then, the next call completes that version first.
        """
        latest_version = self.user_days.latest_version()
        with working_space(user_days.sparkSession):
            self._count(latest_version)
            version = latest_version + 1 if version is None else version
            if version > latest_version:
                incoming = materialize(user_days.select(_USER_DAY_KEY).distinct())
                existing = self.user_days.read(before=version, matching=incoming)
                self.user_days.upsert(
                    incoming.join(existing, _USER_DAY_KEY, "left_anti"), version
                )
                self._count(version)

    def series(self) -> DataFrame:
        """Return ``users_on_day``, ``active`` and ``all_time`` for each ``date`` from the first to last active day."""
        counts = fill_calendar(self.steps.read()).select(
            "date",
            "users_on_day",
            running_total("step").alias("active"),
            over_series(F.sum("new_users")).alias("all_time"),
            over_series(F.max(F.when(F.col("users_on_day") > 0, F.col("date")))).alias(
                "end"
            ),
        )
        return counts.filter(F.col("date") <= F.col("end")).drop("end")

    def _count(self, version: int) -> None:
        """Apply a version of ``user_days`` to the ``users`` and ``steps`` tables, unless it is already applied."""
        if version <= self.steps.latest_version():
            return
        new_days = self.user_days.written_in(version)
        date_range = F.sequence(
            F.date_sub("date", self.period_days - 1),
            F.date_add("date", self.period_days - 1),
        )
        lookup_keys = {
            self.user_days: new_days.select(
                "user_name", F.explode(date_range).alias("date")
            ),
            self.users: new_days.select("user_name"),
        }
        reads = [
            partial(table.read, before=version, matching=keys)
            for table, keys in lookup_keys.items()
        ]
        nearby_days, existing_users = run_concurrently(new_days.sparkSession, reads)
        first_days = new_days.groupBy("user_name").agg(F.min("date").alias("date"))
        new_users = materialize(
            first_days.join(existing_users, "user_name", "left_anti")
        )
        deltas = union_all(
            [
                self._changes(new_days, nearby_days),
                new_users.select("date", F.lit(1).alias("new_users")),
            ]
        )
        stored_deltas = self.steps.read(before=version)
        totals = union_all(
            [deltas.withColumn("is_changed", F.lit(True)), stored_deltas]
        ).groupBy("date")
        totals = totals.agg(
            F.max("is_changed").alias("is_changed"),
            *(F.zeroifnull(F.sum(c)).alias(c) for c in _DELTA_COLUMNS),
        )
        self.users.upsert(new_users, version)
        self.steps.upsert(totals.filter("is_changed"), version)

    def _changes(self, new_days: DataFrame, nearby_days: DataFrame) -> DataFrame:
        """Compute the count deltas for new user-days.

        To avoid double counting, each new day's active interval is clipped: it starts no earlier than the end of the
        previous active day's period, and stops no later than the next already stored active day.
        """
        days = new_days.withColumn("is_new", F.lit(True)).union(
            nearby_days.withColumn("is_new", F.lit(False))
        )
        user_window = Window.partitionBy("user_name")
        next_stored_date = F.min(F.when(~F.col("is_new"), F.col("date"))).over(
            user_window.orderBy(F.desc("date"))
        )
        start = F.greatest(
            "date",
            F.date_add(
                F.lag("date").over(user_window.orderBy("date")), self.period_days
            ),
        )
        intervals = days.withColumns(
            {
                "start": start,
                "stop": F.least(F.date_add("date", self.period_days), next_stored_date),
            }
        )

        def build_delta(day: Column, users_on_day: int, step: int) -> Column:
            return F.struct(
                day.alias("date"),
                F.lit(users_on_day).alias("users_on_day"),
                F.lit(step).alias("step"),
            )

        increment = build_delta(F.least("start", "stop"), 0, 1)
        decrement = build_delta(F.col("stop"), 0, -1)
        deltas = F.array(build_delta(F.col("date"), 1, 0), increment, decrement)
        return intervals.filter("is_new").select(F.inline(deltas))
