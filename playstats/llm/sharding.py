"""Sharding by proportional stratified interleaving.

The rows of each source are ranked in a seeded random order. Dividing each rank by the source's row count
distributes the source evenly over [0, 1), so after sorting by this fractional rank, every contiguous range of rows
has the same source mix as the full corpus. The sorted rows are then split into equal-sized shards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.llm.copies import pack_with_row_key, with_copy_index, join_original_rows
from playstats.llm.rows import running_totals, seeded_uniform, unpack_rows
from playstats.scratch import materialize, transient


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, source_column: str = "source"
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. Each shard, and each contiguous range of its slots, preserves the overall
    source proportions. Assignments are computed on keys only, so the full rows are shuffled just once. The result
    is determined by the row values and the seed, regardless of partitioning.

    A null source is treated as its own source, and nulls in other columns are allowed. Duplicate rows are all kept
    and assigned independently. If there are fewer rows than shards, some shards are empty. Existing ``shard`` and
    ``slot`` columns are overwritten.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = pack_with_row_key(
        docs, group=F.struct(F.col(source_column).alias("source"))
    )
    assignments = _assign_shard_slots(keyed.select("key", "group"), shards, seed)
    return unpack_rows(join_original_rows(assignments, keyed), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


@transient
def _assign_shard_slots(keys: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return the ``shard`` and ``slot`` for each (``key``, ``copy``) pair."""
    return _split_into_shards(
        materialize(_fractional_ranks(with_copy_index(keys), seed)), shards
    )


def _fractional_ranks(indexed_keys: DataFrame, seed: int) -> DataFrame:
    randomized = indexed_keys.withColumn("place", seeded_uniform(seed, "key", "copy"))
    ranked = running_totals(randomized, F.lit(1), ties=["key", "copy"]).rows
    # Use a random offset per source. With a shared offset, all single-row sources would land in the same shard.
    fractional_rank = (F.col("before") + seeded_uniform(seed, "group")) / F.col("total")
    return ranked.select("key", "copy", fractional_rank.alias("place"))


def _split_into_shards(fractional_ranks: DataFrame, shards: int) -> DataFrame:
    ranked = running_totals(
        fractional_ranks.withColumn("group", F.lit(0)), F.lit(1), ties=["key", "copy"]
    ).rows
    sharded = ranked.withColumn("shard", F.expr(f"before * {shards:d} DIV total"))
    first_rank = F.expr(f"(shard * total + {shards - 1:d}) DIV {shards:d}")
    return sharded.select(
        "key",
        "copy",
        F.col("shard").cast("int"),
        (F.col("before") - first_rank).alias("slot"),
    )
