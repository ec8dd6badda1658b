"""Streaming reports maintained incrementally from a feed of listens. Each micro-batch writes only changed rows.

Regardless of arrival order and batch boundaries, each report converges to the result of its batch equivalent on
the deduplicated feed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstats.analytics.plays import SESSION_GAP_SECONDS, track_artist_mapping
from playstats.functions.times import day_of
from playstats.model import LISTENS, TRACKS
from playstats.operators.frames import union_all
from playstats.operators.joins import join_dimension
from playstats.operators.keys import prepare_for_lookup
from playstats.operators.ranking import top
from playstats.operators.sequences import number_sessions, slot_spans
from playstats.reports import standard
from playstats.reports.active_counts import ActiveCounts
from playstats.scratch import materialize
from playstats.sources.history import filter_new_listens
from playstats.sources.keyed_table import DELETED, KeyedTable, partition_by_days
from playstats.streaming.job import (
    FeedJob,
    filter_complete_listens,
    deduplicate_listens,
    deduplicate_stream,
)


class TopUsers(FeedJob):
    """The top ``k`` users by listen count across ``history`` and the feed."""

    def __init__(
        self, spark: SparkSession, location: str, history: DataFrame, k: int = 10
    ):
        super().__init__(spark, location)
        self.history = history
        self.k = k
        schema = "user_name string, listen_count bigint, streamed_count bigint"
        self.totals = self.table("totals", schema, ["user_name"], "user_name")
        self.ranking = KeyedTable(
            self.location / "ranking", f"position int, {schema}", ["position"]
        )

    def prepare(self) -> None:
        self.totals.upsert(
            standard.listens_per_user(self.history).withColumn(
                "streamed_count", F.lit(0)
            ),
            version=0,
        )
        self._rank(version=0)

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_listens(feed)

    def apply(self, changes: DataFrame, version: int) -> None:
        deltas = standard.listens_per_user(filter_new_listens(changes, self.history))
        _increment_counts(
            self.totals,
            deltas.withColumn("streamed_count", F.col("listen_count")),
            version,
        )
        self._rank(version)

    def result(self) -> DataFrame:
        return standard.get_top_users(self.ranking.read().drop("position"), self.k)

    def _rank(self, version: int) -> None:
        # Totals never decrease, so only users updated in this version can enter the ranking.
        changed = self.totals.written_in(version)
        unchanged = (
            self.ranking.read(before=version)
            .drop("position")
            .join(changed, "user_name", "left_anti")
        )
        self.ranking.upsert(
            top(changed.union(unchanged), standard.top_users_order(), self.k), version
        )


class FirstTracks(FeedJob):
    """Each user's first listen of a known track, updated when an earlier listen arrives."""

    def __init__(self, spark: SparkSession, location: str, tracks: DataFrame):
        super().__init__(spark, location)
        self.tracks = tracks
        schema = "user_name string, recording_msid string, track_name string, first_listen timestamp_ntz"
        self.firsts = self.table("first_tracks", schema, ["user_name"], "user_name")

    def changes(self, feed: DataFrame) -> DataFrame:
        return filter_complete_listens(feed).select(*LISTENS.key)

    def apply(self, changes: DataFrame, version: int) -> None:
        # The result table is the only state needed: a duplicate is never earlier than the original listen.
        sort_key = F.struct("first_listen", "recording_msid")
        existing = self.firsts.read(
            before=version, matching=changes.select("user_name").distinct()
        )
        names = prepare_for_lookup(
            self.tracks.select("recording_msid", "track_name"), changes, TRACKS.key
        )
        incoming = standard.get_first_listens(
            join_dimension(changes.distinct(), names, "recording_msid", "listened_at")
        )
        joined = incoming.withColumnRenamed("listened_at", "first_listen").join(
            existing.select("user_name", sort_key.alias("stored")), "user_name", "left"
        )
        self.firsts.upsert(
            joined.filter(F.col("stored").isNull() | (sort_key < F.col("stored"))),
            version,
        )

    def result(self) -> DataFrame:
        return self.firsts.read()


class TopDays(FeedJob):
    """Each user's top ``n`` days by listen count."""

    def __init__(self, spark: SparkSession, location: str, n: int = 3):
        super().__init__(spark, location)
        self.n = n
        schema = "user_name string, position int, date date, listen_count bigint"
        self.days = self.table(
            "top_days", schema, ["user_name", "position"], "user_name"
        )
        schema = "user_name string, date date, listen_count bigint"
        self.counts = KeyedTable(
            self.location / "user_days",
            schema,
            ["user_name", "date"],
            partition_by_days("date"),
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_listens(feed)

    def apply(self, changes: DataFrame, version: int) -> None:
        _increment_counts(self.counts, standard.user_days(changes), version)
        changed = self.counts.written_in(version)
        # Counts never decrease, so only the previous top days and the changed days can be in the new top n.
        previous_top = self.days.read(
            before=version, matching=changed.select("user_name")
        )
        candidates = union_all([previous_top, changed]).groupBy("user_name", "date")
        candidates = candidates.agg(F.max("listen_count").alias("listen_count"))
        self.days.upsert(standard.get_top_days(candidates, self.n), version)

    def result(self) -> DataFrame:
        return standard.format_top_days_report(self.days.read())


class ActiveUsers(FeedJob):
    """Exact active user counts per day and trailing window, with past days restated when late listens arrive."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        period_days: int = standard.ACTIVE_PERIOD_DAYS,
    ):
        super().__init__(spark, location)
        self.counts = ActiveCounts(self.location, period_days, self.parts)

    def changes(self, feed: DataFrame) -> DataFrame:
        return filter_complete_listens(feed).select(
            "user_name", day_of("listened_at").alias("date")
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        self.counts.add(changes, version)

    def result(self) -> DataFrame:
        return standard.format_active_users_report(self.counts.series(), "users_on_day")


class Sessions(FeedJob):
    """Listening sessions, extended and merged when late listens fill a gap."""

    def __init__(
        self, spark: SparkSession, location: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, location)
        self.gap_seconds = gap_seconds
        schema = (
            "user_name string, start timestamp_ntz, end timestamp_ntz, count bigint"
        )
        self.sessions = self.table(
            "sessions", schema, ["user_name", "start"], "user_name"
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        return deduplicate_listens(feed)

    def apply(self, changes: DataFrame, version: int) -> None:
        # A session is fully described by its bounds and its count, so earlier listens are never read again.
        existing = self._sessions_near(changes, version)
        incoming = slot_spans(changes, "user_name", "listened_at", self.gap_seconds)
        spans = union_all(
            [
                existing.withColumn("is_new", F.lit(False)),
                incoming.withColumn("is_new", F.lit(True)),
            ]
        )

        session_window = Window.partitionBy("user_name", "session_no")
        merged = number_sessions(spans, "user_name", self.gap_seconds).withColumns(
            {
                "end": F.max("end").over(session_window),
                "count": F.sum("count").over(session_window),
                "has_grown": F.max("is_new").over(session_window),
                DELETED: F.col("start") > F.min("start").over(session_window),
            }
        )
        # Upsert each changed session under its earliest start, and delete the existing sessions merged into it.
        updates = merged.filter(
            F.col("has_grown") & ~(F.col("is_new") & F.col(DELETED))
        )
        self.sessions.upsert(
            updates.select("user_name", "start", "end", "count", DELETED).distinct(),
            version,
        )

    def result(self) -> DataFrame:
        return self.sessions.read().toDF(
            "user_name", "session_start", "session_end", "listen_count"
        )

    def _sessions_near(self, listens: DataFrame, version: int) -> DataFrame:
        gap = timedelta(seconds=self.gap_seconds)
        bounds = (F.min("listened_at") - gap).alias("earliest"), (
            F.max("listened_at") + gap
        ).alias("latest")
        ranges = listens.groupBy("user_name").agg(*bounds)
        existing = self.sessions.read(
            before=version, matching=ranges.select("user_name")
        )
        return (
            existing.join(ranges, "user_name")
            .filter("end >= earliest AND start <= latest")
            .select(existing.columns)
        )


class ArtistPlays(FeedJob):
    """Listens per artist and day, and how many of them first arrived more than ``grace_hours`` late."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tracks: DataFrame,
        grace_hours: int = 24,
    ):
        super().__init__(spark, location)
        self.tracks = tracks
        self.grace = timedelta(hours=grace_hours)
        schema = "artist_msid string, date date, listen_count bigint, late_count bigint"
        self.plays = KeyedTable(
            self.location / "artist_plays",
            schema,
            ["artist_msid", "date"],
            partition_by_days("date"),
        )

    def changes(self, feed: DataFrame) -> DataFrame:
        # Every message emits a late_count of +1, and an on-time message also emits -1 to retract it. Late and
        # on-time messages can arrive in either order, and deduplication keeps each delta once per listen.
        is_on_time = F.col("received_at") <= F.col("listened_at") + self.grace
        late_delta = F.explode(
            F.when(is_on_time, F.array(F.lit(1), F.lit(-1))).otherwise(
                F.array(F.lit(1))
            )
        )
        return deduplicate_stream(
            filter_complete_listens(feed).select(
                *LISTENS.key, late_delta.alias("late_count")
            )
        )

    def apply(self, changes: DataFrame, version: int) -> None:
        artists = prepare_for_lookup(
            track_artist_mapping(self.tracks), changes, TRACKS.key
        )
        deltas = join_dimension(
            changes, artists, "recording_msid", spread_by="listened_at"
        ).withColumns(
            {
                "date": day_of("listened_at"),
                "listen_count": F.greatest("late_count", F.lit(0)),
            }
        )
        _increment_counts(self.plays, deltas, version)

    def result(self) -> DataFrame:
        return self.plays.read()


def _increment_counts(table: KeyedTable, deltas: DataFrame, version: int) -> None:
    """Add ``deltas`` to the counts in ``table``, treating every non-key column as a count."""
    sums = [
        F.sum(name).alias(name) for name in table.schema.names if name not in table.key
    ]
    deltas = materialize(deltas.groupBy(table.key).agg(*sums))
    existing = table.read(before=version, matching=deltas.select(table.key))
    table.upsert(existing.unionByName(deltas).groupBy(table.key).agg(*sums), version)
