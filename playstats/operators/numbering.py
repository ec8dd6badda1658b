"""Consecutive global row numbering without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playstats.scratch import materialize


def rows_before(size_col: str, window: WindowSpec) -> Column:
    """Return the total row count of all preceding partitions, given a summary with one row per partition."""
    return F.sum(size_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(size_col)


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add a zero-based row number column in the given order.

    Each task sorts and numbers one range partition, then adds the row count of the preceding partitions. Range
    boundaries are sampled, so the partitions are materialized to ensure that both steps read the same ones.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.min("_serial").alias("first_serial")
    )
    offset = rows_before("size", Window.orderBy("_range")) - F.col("first_serial")
    # Safe to broadcast: one row per shuffle partition, regardless of table size.
    offsets = F.broadcast(partition_stats.select("_range", offset.alias("_shift")))
    return sorted_df.join(offsets, "_range").select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
