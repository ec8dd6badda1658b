"""Look up incoming listens in the listening history, which is far too large to shuffle on every load.

Only the days present in the incoming batch are read, and rows are prefiltered by the batch's keys during the scan.
This reads the incoming batch more than once, so it should be materialized.
"""

from datetime import date

from pyspark.sql import DataFrame

from playstats.functions.times import day_of, day_pruning_filter
from playstats.model import LISTENS
from playstats.operators.keys import prefilter_by_keys
from playstats.sources.monthly import MONTH_COLUMN


def listens_per_day(incoming: DataFrame) -> dict[date, int]:
    """Count listens per day, ignoring rows with null keys. The collected result has only one entry per day."""
    return dict(
        incoming.dropna(subset=LISTENS.key)
        .groupBy(day_of("listened_at"))
        .count()
        .collect()
    )


def prefilter_history(
    history: DataFrame, incoming: DataFrame, day_counts: dict[date, int] | None = None
) -> DataFrame:
    """Return candidate keys from ``history``: a superset of those that also occur in ``incoming``.

    If ``history`` has a ``listen_month`` column, as returned by ``Store.history``, other months' partitions are pruned.
    """
    day_counts = listens_per_day(incoming) if day_counts is None else day_counts
    if MONTH_COLUMN in history.columns:
        history = history.filter(
            history[MONTH_COLUMN].isin(
                [day.replace(day=1).isoformat() for day in day_counts]
            )
        )
    history_keys = history.filter(day_pruning_filter("listened_at", day_counts)).select(
        *LISTENS.key
    )
    return prefilter_by_keys(
        history_keys, incoming, LISTENS.key, offered_count=sum(day_counts.values())
    )


def filter_new_listens(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the incoming listens that are not already in ``history``."""
    return incoming.join(
        prefilter_history(history, incoming), list(LISTENS.key), "left_anti"
    )
