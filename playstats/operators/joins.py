"""Hot key detection and salted joins between large, skewed fact tables and dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.operators.frames import estimated_bytes, total
from playstats.scratch import materialize

# Maximum salt bucket size as a fraction of an average shuffle partition. Several buckets can hash to the same
# partition, so each must be much smaller than a partition to keep the tasks balanced.
_MAX_SALT_BUCKET_SHARE = 0.05


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within Spark's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def salt_bucket_count(df: DataFrame, share: Column) -> Column:
    """Return the number of salt buckets needed for a key with the given share of the rows in ``df``."""
    return F.ceil(
        share
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / _MAX_SALT_BUCKET_SHARE
    )


def find_hot_keys(df: DataFrame, key: str, sample: float = 0.01) -> DataFrame:
    """Return the keys that are too frequent for one task, with their salt bucket count in ``_pieces``.

    Frequencies are estimated from a sample, which affects only how work is distributed, never query results. The
    table is materialized so that all readers see the same keys. It has a broadcast hint, since fewer than
    ``1 / _MAX_SALT_BUCKET_SHARE`` keys per shuffle partition can be hot.
    """
    counts = df.select(key).sample(sample, seed=0).groupBy(key).count()
    bucket_count = salt_bucket_count(
        df, F.col("count") / total(counts, F.sum("count"))
    ).alias("_pieces")
    return F.broadcast(
        materialize(
            counts.select(key, bucket_count).filter("_pieces > 1").repartition(1)
        )
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    sample: float = 0.01,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-resistant inner, left or anti join on ``key``, with the same result as a plain join.

    A dimension within Spark's broadcast threshold is joined directly. Otherwise the facts of each hot key are
    salted by the hash of ``spread_by``, and that key's dimension row is replicated for every salt. Finding hot keys
    takes an extra scan, so if ``facts`` is expensive, pass a cheap table with a similar key distribution as ``like``.
    """
    if fits_broadcast(dimension):
        return facts.join(dimension, key, how)
    hot_keys = find_hot_keys(facts if like is None else like, key, sample)
    bucket_count = F.coalesce("_pieces", F.lit(1))
    # Null keys never match, so their rows can go to any partition.
    salt = F.when(F.isnull(key), F.xxhash64(spread_by)).otherwise(
        F.pmod(F.xxhash64(spread_by), bucket_count)
    )
    salted_facts = facts.join(hot_keys, key, "left").select(
        *facts.columns, salt.alias("_piece")
    )
    all_salts = F.explode(F.sequence(F.lit(0), bucket_count - 1)).alias("_piece")
    salted_dimension = dimension.join(hot_keys, key, "left").select(
        *dimension.columns, all_salts
    )
    return salted_facts.join(salted_dimension, [key, "_piece"], how).drop("_piece")
