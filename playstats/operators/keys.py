"""Deduplicating, filtering and matching rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.operators.joins import fits_broadcast, join_dimension
from playstats.scratch import materialize

# Maximum number of 64-bit key hashes to broadcast. At this limit, the hash table takes up to about 0.5 GB.
MAX_BROADCAST_HASHES = 8_000_000


def first_per_key(df: DataFrame, key: Sequence[str], order: str | Column) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``. Columns of different rows are never mixed.

    Partial aggregation means that a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in key]
    first_rows = df.groupBy(*key).agg(
        F.min_by(F.struct(*value_cols), order).alias("_first")
    )
    return first_rows.select(*key, "_first.*").select(df.columns)


def flag_present(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``lookup``, whose keys must be unique."""
    flagged_keys = lookup.select(*key, F.lit(True).alias(flag_col))
    return df.join(flagged_keys, list(key), "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def prefilter_by_keys(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    offered_count: int | None = None,
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Drop rows of a large table that cannot match any key in ``incoming``, without a shuffle.

    Hashes of the incoming keys are broadcast if there are at most ``max_hashes``; otherwise nothing is
    dropped. The result keeps every match but may have false positives, so join it on the actual key afterwards.
    """
    incoming = incoming.select(*key).dropna()
    if (incoming.count() if offered_count is None else offered_count) > max_hashes:
        return existing
    hashes = incoming.select(F.xxhash64(*key).alias("_offered_hash"))
    return existing.join(
        F.broadcast(hashes), F.xxhash64(*key) == F.col("_offered_hash"), "left_semi"
    )


def prepare_for_lookup(
    existing: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter a table for an inner or semi join with a batch, unless Spark will broadcast either side."""
    if fits_broadcast(batch) or fits_broadcast(existing):
        return existing
    return prefilter_by_keys(existing, batch.select(*key).distinct(), key)


def filter_new_keys(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in the much larger ``existing`` table."""
    return incoming.join(
        prefilter_by_keys(existing.select(*key), incoming, key), list(key), "left_anti"
    )


def drop_orphans(
    children: DataFrame, parents: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Keep the child rows whose key exists in ``parents``: a semi join optimized for few orphans.

    If ``parents`` is too large to broadcast, the orphan keys are found first. As long as there are few of them,
    ``children`` is still not shuffled. ``spread_by`` is passed to ``join_dimension``.
    """
    if fits_broadcast(parents.select(key)):
        return children.join(parents, key, "left_semi")
    children = children.dropna(subset=key)
    orphan_keys = materialize(
        children.select(key).distinct().join(parents, key, "left_anti")
    )
    return join_dimension(children, orphan_keys, key, spread_by, "left_anti")
