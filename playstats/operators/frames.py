"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MIN_PARTITION_BYTES = 256 * 1024


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows to be empty."""
    return (
        spark.range(1)
        .limit(0)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    )


def summary_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of counts or metadata. Uses Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return empty_frame(spark, struct_type)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=struct_type.fieldNames()),
        struct_type,
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def total(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``rows`` as a scalar subquery that any other DataFrame can use."""
    return rows.agg(aggregate).scalar()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a scan, this is the file size scaled to the columns read."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def partitions_for(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, or fewer if the table is too small to use them all.

    Intended for cases that adaptive query execution cannot tune: a fixed number of files, and streaming state.
    """
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max_partitions, estimated_bytes(rows) // _MIN_PARTITION_BYTES + 1)


def checksum(rows: DataFrame) -> str:
    """Return an order-independent hex checksum of a set of distinct rows."""
    return rows.agg(F.hex(F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0)))).collect()[
        0
    ][0]


def with_column_evaluated_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that it is evaluated exactly once per row.

    After a plain ``withColumn``, Spark inlines the expression into every filter that references the column.
    It cannot do that with the output of a generator.
    """
    return rows.select("*", F.explode(F.array(expression)).alias(name))
