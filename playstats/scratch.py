"""Scratch storage in the shared folder configured by ``spark.checkpoint.dir``.

Intermediate tables are written there rather than cached, so they survive executor loss. Each scratch
folder gets a new random name, and only those folders are ever deleted.
"""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import ParamSpec
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from playstats.files import Location
from playstats.session import run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"

P = ParamSpec("P")

_WORKING_FOLDER: ContextVar[Location | None] = ContextVar(
    "working_folder", default=None
)


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create an empty folder that is deleted when the application exits."""
    folder = (
        Location(spark, _get_checkpoint_dir(spark)) / f"playstats-{label}-{uuid4().hex}"
    )
    file_system, path = folder.hadoop
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def temporary_folder(spark: SparkSession) -> AbstractContextManager[Location]:
    """Return a context manager for a new folder that is deleted when the ``with`` block exits."""
    return Location(spark, _get_checkpoint_dir(spark)).draft()


def materialize(rows: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, so they are computed only once.

    Besides truncating the lineage, this gives Spark accurate size statistics: a small table is broadcast before the
    other side of a join is shuffled, and a large one is joined with skew handling. Without a ``folder``, the
    table is kept until the innermost ``working_space`` exits or, if there is none, until the application exits.
    """
    folder = folder or _default_folder(rows.sparkSession)
    path = (folder / uuid4().hex).path
    rows.write.parquet(path)
    return folder.spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Open a scope in which tables materialized without an explicit folder are deleted on exit."""
    with temporary_folder(spark) as folder:
        token = _WORKING_FOLDER.set(folder)
        try:
            yield
        finally:
            _WORKING_FOLDER.reset(token)


def transient(step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to run in its own ``working_space``, keeping only its materialized result.

    The step's first argument must be a session or a DataFrame. Row order is not preserved.
    """

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        first_arg = [*args, *kwargs.values()][0]
        spark = (
            first_arg if isinstance(first_arg, SparkSession) else first_arg.sparkSession
        )
        result_folder = _default_folder(spark)
        with working_space(spark):
            return materialize(step(*args, **kwargs), result_folder)

    return wrapper


def _default_folder(spark: SparkSession) -> Location:
    return _WORKING_FOLDER.get() or scratch_folder(spark, "table")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playstats-"))
    return spark.sparkContext.getCheckpointDir()
