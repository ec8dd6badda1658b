"""Access to a dataset folder: a read-only export of the store and its pending inputs.

Each table is stored at ``<folder>/<name>.parquet``. The library's named queries run on such a folder.
Queries that write use a sandbox, so a load can be dry-run before it modifies the real store.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playstats import model
from playstats.model import Table
from playstats.scratch import scratch_folder
from playstats.session import run_concurrently
from playstats.sources.store import Store

# Sandbox loads use a fixed load time, so that their results can be compared between runs.
SANDBOX_LOAD_TIME = datetime(2019, 6, 1)

SCHEMAS = {
    **{table.name: table.schema for table in model.TABLES},
    "listen_lines": model.LISTEN_LINES,
    "staged_events": model.STAGED_EVENTS,
    "incoming_listens": model.INCOMING_LISTENS,
    "incoming_tracks": model.INCOMING_TRACKS,
    "erasure_requests": model.ERASURE_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a dataset folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple dataset tables, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def sandbox_store(spark: SparkSession, folder: str, *tables: Table) -> Store:
    """Create a store in a scratch folder, containing copies of only the given dataset tables."""
    store = Store(spark, scratch_folder(spark, "store").path)
    restore_tables(store, folder, *tables)
    return store


def restore_tables(store: Store, folder: str, *tables: Table) -> None:
    """Append the given dataset tables to a store unchanged, preserving their load times."""
    append_actions = [
        partial(store.append, table, read_table(store.spark, folder, table.name))
        for table in tables
    ]
    run_concurrently(store.spark, append_actions)
