"""Top-k selections, overall and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[str | Column]


def top(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows in order, with a 1-based ``position``. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``position``.

    For ``k`` up to 1,000 Spark also applies the limit before the shuffle, so a skewed group shuffles only ``k``
    rows per task. A group total in the same window would prevent that: aggregate and join it instead.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)
