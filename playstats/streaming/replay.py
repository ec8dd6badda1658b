"""Replay archived input through a streaming job, for backfills and test runs."""

import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from playstats.files import Location, Writer
from playstats.operators.frames import partitions_for
from playstats.scratch import temporary_folder
from playstats.sources.event_files import repartition_ordered
from playstats.streaming.job import FeedJob, read_feed

BATCHES = 3


class Replay:
    """Stages the files from ``write`` under ``folder`` and moves them to the source folder ``inbox`` in name order."""

    def __init__(self, folder: Location, write: Writer):
        self._archive = folder / "archive"
        write(self._archive.path)
        self._names = self._archive.names()
        self._delivered = 0
        self._first_second = int(time.time()) - len(self._names)
        self.files_per_batch = max(len(self._names) // BATCHES, 1)
        self.inbox = folder / "inbox"
        self.inbox.make_folder()

    def deliver(self, deferred_batches: int = 0) -> None:
        """Move pending files to ``inbox``, except those in the last ``deferred_batches`` batches."""
        end = max(
            len(self._names) - deferred_batches * self.files_per_batch, self._delivered
        )
        for index in range(self._delivered, end):
            moved_file = self.inbox.take(
                self._archive / self._names[index], self._names[index]
            )
            # The file source processes files by modification time, oldest first.
            moved_file.set_modified(self._first_second + index)
        self._delivered = end


def run_with_restart(replays: Sequence[Replay], run_job: Callable[[], object]) -> None:
    """Deliver all but the last batch and run the job to completion, then deliver the rest and restart it."""
    for deferred_batches in (1, 0):
        for replay in replays:
            replay.deliver(deferred_batches)
        run_job()


def replay_feeds(job: FeedJob, *archives: DataFrame) -> DataFrame:
    """Replay archived feeds through a job, ordered by ``received_at`` and message number, and return its result."""
    with temporary_folder(job.spark) as folder:
        replays, feeds = [], []
        for index, archive in enumerate(archives):
            partitioned = repartition_ordered(
                archive, "received_at", archive.columns[0], multiple_of=BATCHES
            )
            replay = Replay(folder / f"feed-{index}", partitioned.write.parquet)
            replays.append(replay)
            feeds.append(
                read_feed(
                    job.spark, replay.inbox.path, archive.schema, replay.files_per_batch
                )
            )
        state_partitions = max(map(partitions_for, archives))
        run_with_restart(
            replays, partial(job.catch_up, *feeds, state_partitions=state_partitions)
        )
    return job.result()
