"""Path helpers and atomic output publishing for any file system that Spark supports.

An output is written to a hidden temporary path and renamed once complete, so a failed job never publishes
partial output. As with Structured Streaming checkpoints, the file system must support atomic renames. A
replaced output is not deleted: it is archived in a sibling ``_replaced`` folder until an operator expires it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession

T = TypeVar("T")
Writer = Callable[[str], object]

_READY = "_ready"
_REPLACED = "_replaced"
_DRAFT = "_draft-"

# File system calls are I/O-bound, so run many of them concurrently.
_IO_EXECUTOR = ThreadPoolExecutor(32, "playstats-files")


class Location:
    """A file or folder. ``location / name`` returns a child, and ``path`` is the path to pass to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def hadoop(self) -> tuple:
        """The Hadoop ``FileSystem`` and ``Path`` of this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self.hadoop
        return file_system.exists(path)

    def make_folder(self) -> None:
        file_system, path = self.hadoop
        file_system.mkdirs(path)

    def set_modified(self, unix_seconds: int) -> None:
        file_system, path = self.hadoop
        file_system.setTimes(path, unix_seconds * 1000, -1)

    def names(self, hidden: bool = False) -> list[str]:
        """Return the sorted names of the entries visible to Spark, or only the hidden ones if ``hidden`` is set."""
        file_system, path = self.hadoop
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if name.startswith(("_", ".")) == hidden)

    def take(self, source: Location, name: str) -> Location:
        """Move ``source`` into this folder as ``name``, which must not already exist."""
        target = self / name
        if target.exists():
            raise FileExistsError(target.path)
        self.make_folder()
        return source._move_to(target)

    def take_all(self, source: Location) -> None:
        """Move all visible entries of ``source`` into this folder in parallel. Their names must not collide."""
        self.make_folder()
        run_in_parallel(
            partial((source / name)._move_to, self / name) for name in source.names()
        )

    def _move_to(self, target: Location) -> Location:
        file_system, path = self.hadoop
        if not file_system.rename(path, target.hadoop[1]):
            raise OSError(f"could not move {self.path} to {target.path}")
        return target

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a hidden temporary subfolder with a random name. Anything left in it is deleted on exit."""
        temp_folder = self / f"{_DRAFT}{uuid4().hex}"
        try:
            yield temp_folder
        finally:
            file_system, path = temp_folder.hadoop
            file_system.delete(path, True)


def run_in_parallel(calls: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent file system calls in parallel, and return their results once all have finished."""
    futures = [_IO_EXECUTOR.submit(call) for call in calls]
    wait(futures)
    return [future.result() for future in futures]


def publish_if_absent(folder: Location, name: str, writer: Writer) -> Location:
    """Publish the output of ``writer`` to ``folder / name``, unless that path already exists."""
    return folder / name if (folder / name).exists() else publish(folder, name, writer)


def publish(folder: Location, name: str, writer: Writer) -> Location:
    """Create or replace ``folder / name`` with the output of ``writer``, which may read the previous version."""
    with folder.draft() as temp_folder:
        writer(temp_folder.path)
        return replace_with(folder, name, temp_folder)


def replace_with(folder: Location, name: str, source: Location) -> Location:
    """Move a completed output to ``folder / name``, replacing any previous version."""
    finish_replacement(folder, name)
    if not (folder / name).exists():
        return folder.take(source, name)
    (folder / _READY).take(source, name)
    return _promote_ready_output(folder, name)


def current_folders(folder: Location) -> dict[str, Location]:
    """Map each output name to the folder containing its latest version, even during a replacement."""
    names_before = folder.names()
    pending_names = (folder / _READY).names()
    names_after = folder.names()
    return dict.fromkeys([*names_before, *names_after], folder) | dict.fromkeys(
        pending_names, folder / _READY
    )


def move_stale_outputs(folder: Location, target: Location) -> None:
    """Move replaced versions, and temporary folders left by killed jobs, from ``folder`` to ``target``."""
    for name in folder.names(hidden=True):
        if name.startswith((_REPLACED, _DRAFT)):
            target.take(folder / name, f"{folder.name}-{uuid4().hex}")


def finish_replacement(folder: Location, name: str) -> None:
    """Complete the replacement of ``folder / name`` if it was interrupted between renames."""
    if (folder / _READY / name).exists():
        _promote_ready_output(folder, name)


def finish_replacements(folder: Location) -> None:
    """Complete every interrupted replacement in a folder. Must not run while a replacement is in progress."""
    for name in (folder / _READY).names():
        _promote_ready_output(folder, name)


def _promote_ready_output(folder: Location, name: str) -> Location:
    if (folder / name).exists():
        (folder / _REPLACED).take(
            folder / name, f"{name}.{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        )
    return folder.take(folder / _READY / name, name)
