"""Helpers for assigning row positions from keys alone, even when many rows are duplicates.

Identical rows are indistinguishable, so they share a key and each gets a copy index. Each copy can then be assigned
its own position, independent of partitioning. The full rows are joined back at the end.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from playstats.llm.rows import fingerprint, join_distinct, packed, shuffle_partitions
from playstats.operators.joins import join_dimension
from playstats.operators.keys import prefilter_by_keys
from playstats.scratch import materialize

# Up to this many copies of a row stay together. The overflow is distributed across tasks to avoid skew.
_COPIES_PER_PIECE = 10_000

# Spark's JSON output drops microseconds by default, which would give distinct rows the same key.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def pack_with_row_key(df: DataFrame, **inputs: Column) -> DataFrame:
    """Apply ``packed`` with the named inputs and add a fingerprint ``key`` shared only by identical rows."""
    return packed(df, **inputs).withColumn(
        "key", fingerprint(*_hashable_parts(F.col("row"), df.schema))
    )


def with_copy_index(keys: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index within each ``key``. The key must determine all other columns."""
    counts = materialize(keys.groupBy(*keys.columns).count())
    step = F.lit(_COPIES_PER_PIECE)
    last_index = F.col("count") - 1
    overflow = counts.filter(last_index >= step).withColumn(
        "first", F.explode(F.sequence(step, last_index, step))
    )
    repartitioned = overflow.repartition(
        shuffle_partitions(keys.sparkSession), "key", "first"
    )
    indices = F.sequence("first", F.least(F.col("first") + step - 1, last_index))
    return (
        counts.withColumn("first", F.lit(0))
        .union(repartitioned)
        .select(*keys.columns, F.explode(indices).alias("copy"))
    )


def join_original_rows(positions: DataFrame, keyed_rows: DataFrame) -> DataFrame:
    """Join ``row`` from ``keyed_rows`` onto a materialized table with ``key`` and ``copy``. Rows are shuffled once."""
    rows = keyed_rows.select("key", "row")
    is_overflow = F.col("copy") >= _COPIES_PER_PIECE
    joined = join_distinct(rows, positions.filter(~is_overflow), "inner")
    overflow = positions.filter(is_overflow)
    if overflow.isEmpty():
        return joined
    skewed_keys = materialize(overflow.select("key").distinct())
    skewed_rows = join_distinct(
        prefilter_by_keys(rows, skewed_keys, ["key"]), skewed_keys, "inner"
    )
    return joined.unionByName(
        join_dimension(overflow, skewed_rows, "key", spread_by="copy")
    )


def _hashable_parts(value: Column, kind: DataType) -> Iterator[Column]:
    """Yield hash inputs with null flags and JSON collections, as Spark hashes skip nulls and reject maps and variants."""
    yield value.isNull()
    if isinstance(kind, StructType):
        for field in kind:
            yield from _hashable_parts(value[field.name], field.dataType)
    elif isinstance(kind, ArrayType | MapType | VariantType):
        yield F.to_json(value, _MICROSECOND_TIMESTAMP_OPTIONS)
    else:
        yield value
