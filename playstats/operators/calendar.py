"""Time series operators: date gap filling and exact rolling distinct counts.

The unpartitioned windows in this module run after aggregation, on one row per day. Their input is bounded
by the date range, not by the data volume.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(value_column: str, date_column: str = "date") -> Column:
    """Return the cumulative sum of a column, including the current day, for a series with one row per day."""
    return F.sum(value_column).over(
        Window.orderBy(date_column).rowsBetween(Window.unboundedPreceding, 0)
    )


def over_series(aggregate: Column) -> Column:
    """Evaluate an aggregate over an entire series that has one row per period."""
    return aggregate.over(Window.partitionBy())


def fill_calendar(
    series: DataFrame, date_column: str = "date", step_days: int = 1
) -> DataFrame:
    """Fill in missing dates between the first and last date of a count series, with 0 in all other columns."""
    fill_until = F.coalesce(
        F.date_sub(F.lead(date_column).over(Window.orderBy(date_column)), step_days),
        date_column,
    )
    dates = F.sequence(date_column, "_until", F.expr(f"INTERVAL {int(step_days)} DAYS"))
    is_original = F.col("_day") == F.col(date_column)
    counts = [
        F.when(is_original, F.col(name)).otherwise(0).alias(name)
        for name in series.columns
        if name != date_column
    ]
    return (
        series.withColumn("_until", fill_until)
        .withColumn("_day", F.explode(dates))
        .select(F.col("_day").alias(date_column), *counts)
    )


def rolling_distinct_count(
    activity: DataFrame, id_column: str, periods: Mapping[str, int]
) -> DataFrame:
    """Compute the exact number of distinct active ids in trailing windows for each day.

    Daily distinct counts are not additive, and joining each day to its window multiplies the rows. Instead,
    each id emits a +1 delta on every active day and a -1 delta when the window expires or on its next active
    day, whichever comes first. The running sum of these deltas is the distinct count. This requires a single
    scan, and the cost is independent of the window length.

    Args:
        activity: Rows with ``id_column`` and ``date``. Duplicates are allowed.
        id_column: The column whose distinct values are counted.
        periods: The window length in days for each output column. Windows end on the row's date, inclusive.

    Returns:
        One row per ``date`` from the first to the last active day, with a column for each entry in
        ``periods`` and ``all_time``, the distinct count over the entire input.
    """
    if any(length < 1 for length in periods.values()):
        raise ValueError("a period must be at least one day long")

    def build_delta(
        day: Column, increments: Mapping[str, int], is_last_day: Column
    ) -> Column:
        fields = [F.lit(increments.get(name, 0)).alias(name) for name in periods]
        return F.struct(
            day.alias("date"), is_last_day.cast("int").alias("last_days"), *fields
        )

    entry_delta = build_delta(
        F.col("date"), dict.fromkeys(periods, 1), F.col("next_date").isNull()
    )
    exit_deltas = [
        build_delta(
            F.least(F.date_add("date", length), "next_date"), {name: -1}, F.lit(False)
        )
        for name, length in periods.items()
    ]
    daily_deltas = (
        activity.select(id_column, "date")
        .distinct()
        .withColumn(
            "next_date",
            F.lead("date").over(Window.partitionBy(id_column).orderBy("date")),
        )
        .select(F.inline(F.array(entry_delta, *exit_deltas)))
        .groupBy("date")
        .agg(*[F.sum(name).alias(name) for name in ("last_days", *periods)])
    )
    # Each id has exactly one last active day, so counting those gives all_time. The latest one ends the series.
    counts = fill_calendar(daily_deltas).select(
        "date",
        *[running_total(name).alias(name) for name in periods],
        over_series(F.sum("last_days")).alias("all_time"),
        over_series(F.max(F.when(F.col("last_days") > 0, F.col("date")))).alias("end"),
    )
    return counts.filter(F.col("date") <= F.col("end")).drop("end")
