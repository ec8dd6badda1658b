"""Shared support for streaming jobs: checkpointing, restarts, and idempotent micro-batches.

No job sets a watermark. Listens arrive months late and duplicates arrive far apart, so a watermark would drop
late data and miss duplicates. Jobs that deduplicate therefore keep every listen in state: on disk in RocksDB,
partitioned evenly across executors by the full listen key, at a cost of one lookup per message.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from playstats.files import Location
from playstats.model import LISTENS
from playstats.scratch import materialize, working_space
from playstats.session import using_settings
from playstats.sources.event_files import file_stream_reader
from playstats.sources.keyed_table import KeyedTable, partition_by_hash

# State store defaults, used unless the session overrides them.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session's settings on start, so only one job at a time may override and restore them.
_START_LOCK = Lock()


def read_feed(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream."""
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def filter_complete_listens(feed: DataFrame) -> DataFrame:
    """Drop messages with a null user, recording or listen timestamp."""
    return feed.dropna(subset=LISTENS.key)


def deduplicate_listens(feed: DataFrame) -> DataFrame:
    """Emit each complete listen key once, in the first micro-batch that contains it."""
    return deduplicate_stream(filter_complete_listens(feed).select(*LISTENS.key))


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the first micro-batch that contains it.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle. It emits a row in every batch
    that contains it, so a row is new only if all its occurrences have the same batch timestamp.
    """
    grouped = df.withColumn("_batch", F.current_timestamp()).groupBy(df.columns)
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def start_stream(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with the trigger interval ``every``, such as ``"1 minute"``, or with ``availableNow`` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class FeedJob(ABC):
    """Base class for streaming jobs that maintain result tables and a checkpoint under ``location``.

    A new instance with the same location resumes from the checkpoint. Each micro-batch writes its changes
    under its own version number, so retrying a failed batch neither loses nor duplicates rows.
    """

    # Number of hash partitions per result table. For a large feed, increase it before the first start.
    parts = 4

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Location(spark, location)

    def table(
        self, name: str, schema: str, key: Sequence[str], partition_key: str
    ) -> KeyedTable:
        """Return a result table hash-partitioned by one key column, so that a batch reads only affected partitions."""
        return KeyedTable(
            self.location / name,
            schema,
            key,
            partition_by_hash(partition_key, self.parts),
        )

    @abstractmethod
    def changes(self, *feeds: DataFrame) -> DataFrame:
        """Return the stream of per-batch changes, to be run in update output mode."""

    @abstractmethod
    def apply(self, changes: DataFrame, version: int) -> None:
        """Write one micro-batch's changes to the result tables. Versions start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def prepare(self) -> None:
        """Write version 0 of the result tables, if the job has initial state."""

    def start(
        self,
        *feeds: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the job.

        Args:
            feeds: The input streams.
            every: Trigger interval. If omitted, the job processes all available input and stops.
            state_partitions: Defaults to the session's shuffle partition count. Cannot change after the first start.
        """
        self.prepare()
        writer = (
            self.changes(*feeds)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )
        with _START_LOCK:
            settings = {
                name: self.spark.conf.get(name, value)
                for name, value in _STATE_SETTINGS.items()
            }
            if state_partitions:
                settings["spark.sql.shuffle.partitions"] = str(state_partitions)
            with using_settings(self.spark, settings):
                return start_stream(writer, (self.location / "progress").path, every)

    def catch_up(self, *feeds: DataFrame, state_partitions: int | None = None) -> None:
        """Process all currently available input, blocking until done."""
        self.start(*feeds, state_partitions=state_partitions).awaitTermination()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators exactly once. It also moves the remaining work to
        # the job's own session, since Spark disables adaptive query execution in a stateful stream's session.
        with working_space(self.spark):
            self.apply(materialize(batch), batch_id + 1)
