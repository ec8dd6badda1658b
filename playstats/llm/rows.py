"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstats.operators.numbering import rows_before
from playstats.operators.ranking import top_per_group
from playstats.scratch import materialize
from playstats.session import with_settings

# Slices are hash-partitioned, so several are needed per partition to balance the load.
_SLICES_PER_PARTITION = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_batch_bytes(df: DataFrame, max_bytes: int = 2 << 20) -> DataFrame:
    """Limit Arrow batches sent to Python to about ``max_bytes``. The JVM and Python both hold several copies of each."""
    return with_settings(
        df, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct alongside the given columns, to avoid name clashes with temporary columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append the result columns, which replace input columns with the same names."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in input_columns), *result_columns
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("version")
    )


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns into a non-null 128-bit key."""
    return F.struct(
        *(F.xxhash64(F.lit(half), *columns).alias(half) for half in ("high", "low"))
    )


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the column values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def join_distinct(df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and join a materialized table on that key, shuffling ``df`` only once.

    The key is first cast to the table's key type, whose fields are all nullable. Otherwise Spark would cast it for the
    join and shuffle again. An anti join also adds a shuffle, because Spark pushes it below the window.
    """
    keyed_df = df.withColumn(
        "key", F.col("key").cast(results_df.schema["key"].dataType)
    )
    return (
        top_per_group(keyed_df, ["key"], ["key"], 1)
        .drop("position")
        .join(results_df, "key", how)
    )


class RunningTotals(NamedTuple):
    """``rows`` is the input with ``before`` and ``total`` added; ``groups`` holds the ``total`` for each ``group``."""

    rows: DataFrame
    groups: DataFrame


def running_totals(
    df: DataFrame, amount: Column, ties: Sequence[str | Column]
) -> RunningTotals:
    """Compute the exclusive prefix sum of ``amount`` within each ``group``, ordered by ``place`` and then ``ties``.

    ``group`` must not be null, and ``place`` should be uniform over [0, 1). Groups are bucketed into slices by
    ``place``. Each slice is summed separately and offset by the preceding slices, so no task processes a whole group.
    """
    num_slices = _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    sliced_df = df.withColumns(
        {"slice": F.floor(F.col("place") * num_slices), "amount": amount}
    )
    sums_df = sliced_df.groupBy("group", "slice").agg(F.sum("amount").alias("amount"))
    window = Window.partitionBy("group")
    offset = rows_before("amount", window.orderBy("slice")).alias("shift")
    offsets_df = materialize(
        sums_df.select(
            "group", "slice", offset, F.sum("amount").over(window).alias("total")
        )
    )
    prefix_sum = F.col("shift") + rows_before(
        "amount", Window.partitionBy("group", "slice").orderBy("place", *ties)
    )
    result_df = sliced_df.join(offsets_df, ["group", "slice"]).select(
        *df.columns, prefix_sum.alias("before"), "total"
    )
    return RunningTotals(result_df, offsets_df.select("group", "total").distinct())


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [``start``, ``stop``) ranges into a sorted ``spans`` array for each ``key``."""
    window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    runs = flagged_df.withColumn("run", F.count_if("opens").over(window)).groupBy(
        "key", "run"
    )
    merged_df = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
            "span"
        )
    )
    return merged_df.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def total_span_length(spans_column: str) -> Column:
    """Return the total length of an array of disjoint spans."""
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
