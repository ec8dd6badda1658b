"""Test helpers for comparing DataFrames with Python values and the queries' SQL definitions."""

import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from playstats.files import Location
from playstats.operators.frames import summary_frame
from playstats.sources.dataset import SCHEMAS, table_path

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and a list of rows."""
    return summary_frame(spark, rows, schema)


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so rounding errors do not affect the order."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual: DataFrame | list, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = sort_rows(
        expected.collect() if isinstance(expected, DataFrame) else expected
    )
    mismatches = [pair for pair in zip(actual, expected) if not _rows_match(*pair)]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)}; got, wanted: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got, wanted: {mismatches[:3]}"


def run_sql(sql: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a dataset folder and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )
        result = connection.sql(sql)
        dtypes = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        return dtypes, result.fetchall()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query on a dataset folder."""
    expected_dtypes, expected_rows = run_sql(sql, folder)
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, wanted {expected_dtypes}"
    assert_rows(df, expected_rows)


@contextmanager
def stopping_after(monkeypatch: pytest.MonkeyPatch, renames: int) -> Iterator[None]:
    """Allow ``renames`` folder renames, fail the next, and assert that the block raises ``InterruptedError``."""
    original_take = Location.take
    call_counter = count()

    def take_or_raise(*args) -> Location:
        if next(call_counter) >= renames:
            raise InterruptedError
        return original_take(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "take", take_or_raise)
        yield


@contextmanager
def counting_bytes(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated with the block's Spark task metrics on exit.

    The keys are ``moved`` (shuffle, spill and output bytes), ``returned`` (result bytes) and ``rows_read`` (input rows).
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(120_000)
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as events:
        for task in (
            json.loads(line)["Task Metrics"]
            for line in events
            if '"Task Metrics"' in line
        ):
            metrics["moved"] += (
                task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                + task["Disk Bytes Spilled"]
            )
            metrics["moved"] += task["Output Metrics"]["Bytes Written"]
            metrics["returned"] += task["Result Size"]
            metrics["rows_read"] += task["Input Metrics"]["Records Read"]


def _rows_match(left: tuple, right: tuple) -> bool:
    def values_match(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) if both_floats else a == b
        )

    return len(left) == len(right) and all(map(values_match, left, right))
