"""Read a dataset folder's pending deliveries in the formats the loaders expect."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.ingest.events import nest_staged
from playstats.ingest.staging import stage_lines, stage_with_schema
from playstats.model import Table
from playstats.scratch import scratch_folder, temporary_folder
from playstats.session import run_concurrently
from playstats.sources.dataset import read_table, sandbox_store
from playstats.sources.event_files import POSITION, write_lines
from playstats.sources.store import Store


def archived_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dataset's raw JSON lines, using ``line_no`` as the position."""
    return read_table(spark, folder, "listen_lines").withColumn(
        POSITION, F.col("line_no")
    )


@contextmanager
def rehearsal(
    spark: SparkSession, folder: str, *tables: Table
) -> Iterator[tuple[str, Store]]:
    """Write the dataset's raw lines to temporary delivery files and copy the given tables to a sandbox store.

    Yields the delivery path and the store. The path is only valid inside the ``with`` block.
    """
    with temporary_folder(spark) as temp_dir:
        delivery_path = (temp_dir / "delivery").path
        write_delivery = partial(
            write_lines,
            read_table(spark, folder, "listen_lines"),
            delivery_path,
            "line_no",
        )
        _, store = run_concurrently(
            spark, [write_delivery, partial(sandbox_store, spark, folder, *tables)]
        )
        yield delivery_path, store


def staged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the dataset's raw lines into events and stage them in the scratch folder."""
    return stage_lines(
        archived_lines(spark, folder), scratch_folder(spark, "staging"), "listen_lines"
    )


def lines_with_schema(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the dataset's raw lines as nested events with an inferred schema, along with that schema's fields."""
    return stage_with_schema(
        staged_lines(spark, folder), scratch_folder(spark, "staging"), "listen_lines"
    )


def staged_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read the dataset's pre-staged delivery as nested events."""
    return nest_staged(read_table(spark, folder, "staged_events"))
