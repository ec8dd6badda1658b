"""Time arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from itertools import chain, pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unix seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?([0-9]+)(?:\.[0-9]+)?(?:[eE]([+-]?[0-9]{1,3}))?\z"


def moment(value: date | datetime) -> Column:
    """Build a timestamp literal. Dates map to midnight, and timezone-aware datetimes are converted to UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(UTC).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def from_unix_seconds(value: Column) -> Column:
    """Convert Unix seconds, given as a number or numeric string, to a UTC timestamp floored to the second.

    Returns null for non-numeric strings and values outside the years 1 to 9999, such as epoch milliseconds.
    """
    text = value.cast("string")
    # Fast path: nearly all values are integers, which skip the string-based floor.
    seconds = F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long")).when(
        text.rlike(_NUMBER_PATTERN), _floor_numeric_string(text)
    )
    return F.when(
        seconds.between(FIRST_SECOND, LAST_SECOND),
        F.timestamp_add("SECOND", seconds, moment(date(1970, 1, 1))),
    )


def day_pruning_filter(
    timestamp: str | Column, days: Iterable[date], max_ranges: int = 16
) -> Column:
    """Build a range predicate covering the given days, to enable data skipping with Parquet statistics.

    If the days need more than ``max_ranges`` ranges, the shortest gaps between them also match.
    """
    days = sorted(days)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if (next_day - prev_day).days > 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = sorted([*days[:1], *chain.from_iterable(largest_gaps), *days[-1:]])
    return reduce(
        or_,
        [in_date_range(timestamp, *span) for span in zip(bounds[::2], bounds[1::2])],
        F.lit(False),
    )


def in_date_range(timestamp: str | Column, first_day: date, last_day: date) -> Column:
    """Return whether a timestamp is within an inclusive date range. Supports predicate pushdown."""
    return (_to_column(timestamp) >= moment(first_day)) & (
        _to_column(timestamp) < moment(last_day) + timedelta(days=1)
    )


def elapsed_seconds(timestamp: str | Column) -> Column:
    """Convert a timestamp to exact seconds since year 1, for measuring gaps and bucketing by time."""
    return (_to_column(timestamp) - moment(date.min)).cast("decimal(18, 6)")


def time_slot(timestamp: str | Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp."""
    return F.floor(
        (_to_column(timestamp) - moment(date.min)).cast("long") / bucket_seconds
    )


def day_of(timestamp: str | Column) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(timestamp).cast("date")


def week_of(timestamp: str | Column) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.trunc(day_of(timestamp), "week")


def month_of(timestamp: str | Column) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def midnight(day: str | Column) -> Column:
    """Return the timestamp at the start of a day."""
    return _to_column(day).cast("timestamp_ntz")


def _floor_numeric_string(text: Column) -> Column:
    """Floor a numeric string using string operations, since a numeric cast would round high-precision values first."""
    integer_part, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2)
    )
    digits = F.concat(F.lit("0"), F.regexp_replace(text, "[-.]|[eE].*", ""))
    decimal_pos = (
        F.greatest(
            F.length(integer_part) + F.zeroifnull(exponent.try_cast("int")), F.lit(0)
        )
        + 1
    )
    is_negative = text.startswith("-")
    has_fraction = F.substr(digits, decimal_pos + 1).rlike("[1-9]")
    truncated = F.rpad(digits, decimal_pos, "0").try_cast("long") * F.when(
        is_negative, -1
    ).otherwise(1)
    return truncated - (is_negative & has_fraction).cast("int")


def _to_column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value
