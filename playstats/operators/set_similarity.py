"""Set similarity self-join that avoids comparing all pairs.

Candidates come from MinHash LSH (Broder, 1997; Indyk and Motwani, 1998) and are then verified exactly, so there
can be false negatives but no false positives. Sets remain (owner, item) rows throughout and are never collected.

Two optimizations keep frequent items from causing a quadratic number of pairs per bucket, and neither reduces
recall. Identical sets are deduplicated before the search, and hot buckets are split by their sets' rarest items,
at least one of which two similar sets must share (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.files import Location
from playstats.scratch import materialize, temporary_folder

_ITEMS_PER_CHUNK = 20_000
_BITMAP_WORDS = 8


def find_similar_sets(
    members: DataFrame,
    threshold: float = 0.5,
    min_size: int = 1,
    num_bands: int = 64,
    hashes_per_band: int = 4,
    crowded_above: int = 200,
) -> DataFrame:
    """Find pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    A pair with similarity ``s`` is found with probability ``1 - (1 - s ** hashes_per_band) ** num_bands``: by
    default 98% at 0.5, and more than 99.9% at 0.6 or above.

    Args:
        members: Distinct rows of two columns, the owner and an item of its set.
        threshold: The minimum similarity to report.
        min_size: The minimum set size. Smaller sets are excluded.
        num_bands: The number of LSH bands. A pair must collide in at least one to become a candidate.
        hashes_per_band: The number of MinHash values that must match in a band.
        crowded_above: Buckets with more sets than this are split.

    Returns:
        Owners ``a`` and ``b`` with ``a < b``, the number of ``shared`` items and the ``similarity``.
    """
    with temporary_folder(members.sparkSession) as folder:
        owners, sets = _deduplicate_sets(
            materialize(members.toDF("owner", "item"), folder), min_size, folder
        )
        buckets = materialize(
            _assign_lsh_buckets(sets, num_bands, hashes_per_band), folder
        )
        buckets = _split_hot_buckets(buckets, sets, threshold, crowded_above, folder)
        similar = _count_shared_items(
            _find_candidate_pairs(buckets, sets, threshold), sets
        ).filter(F.col("similarity") >= threshold)
        identical = (
            owners.groupBy("set", "size")
            .count()
            .filter("count > 1")
            .select("set", "set", "size", F.lit(1.0))
        )
        pairs = (
            materialize(similar.union(identical), folder)
            .join(owners.select("set", "owner"), "set")
            .join(owners.select("set", "owner").toDF("other_set", "other"), "other_set")
            .filter(
                (F.col("set") != F.col("other_set")) | (F.col("owner") < F.col("other"))
            )
        )
        ordered_owners = [
            F.least("owner", "other").alias("a"),
            F.greatest("owner", "other").alias("b"),
        ]
        return materialize(pairs.select(*ordered_owners, "shared", "similarity"))


def _deduplicate_sets(
    members: DataFrame, min_size: int, folder: Location
) -> tuple[DataFrame, DataFrame]:
    """Assign IDs to distinct sets and return their ``owner`` rows and ``item`` rows, with ``set`` and ``size``."""
    # Identify identical sets by a 128-bit content fingerprint.
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
        for half in ("high", "low")
    ]
    owners = members.groupBy("owner").agg(*fingerprint, F.count("*").alias("size"))
    owners = materialize(owners.filter(F.col("size") >= min_size), folder)
    distinct_sets = owners.groupBy("high", "low", "size").agg(
        F.min("owner").alias("example")
    )
    distinct_sets = materialize(
        distinct_sets.withColumn("set", F.monotonically_increasing_id()), folder
    )
    # Co-locate each set's items so that its MinHash values are partially aggregated before the shuffle.
    items = (
        members.join(distinct_sets, F.col("owner") == F.col("example"))
        .select("set", "size", "item")
        .repartition(
            "set", F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / _ITEMS_PER_CHUNK))
        )
        .sortWithinPartitions("set")
    )
    return owners.join(distinct_sets, ["high", "low", "size"]), materialize(
        items, folder
    )


def _assign_lsh_buckets(
    sets: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    min_hashes = [
        F.min(F.xxhash64("item_hash", "band", F.lit(index)))
        for index in range(hashes_per_band)
    ]
    return (
        sets.withColumn("item_hash", F.xxhash64("item"))
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("set", "size", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _split_hot_buckets(
    buckets: DataFrame,
    sets: DataFrame,
    threshold: float,
    max_bucket_size: int,
    folder: Location,
) -> DataFrame:
    hot_buckets = materialize(
        buckets.groupBy("bucket").count().filter(F.col("count") > max_bucket_size),
        folder,
    )
    if hot_buckets.isEmpty():
        return buckets
    frequencies = materialize(sets.groupBy("item").count(), folder)
    hot_bucket_sets = buckets.join(hot_buckets, "bucket", "left_semi")
    prefix_items = (
        sets.join(hot_bucket_sets, "set", "left_semi")
        .join(frequencies, "item")
        .withColumn(
            "rarity",
            F.row_number().over(Window.partitionBy("set").orderBy("count", "item")),
        )
        .filter(
            F.col("rarity") <= F.col("size") - F.floor(F.col("size") * threshold) + 1
        )
    )
    sub_buckets = hot_bucket_sets.join(prefix_items.select("set", "item"), "set")
    sub_buckets = sub_buckets.withColumn("bucket", F.xxhash64("bucket", "item")).drop(
        "item"
    )
    return materialize(
        buckets.join(hot_buckets, "bucket", "left_anti").unionByName(sub_buckets),
        folder,
    )


def _find_candidate_pairs(
    buckets: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Find the pairs that share a bucket and may reach the threshold.

    The symmetric difference of two sets is at least as large as their size difference, and as the Hamming distance
    of their bitmaps, in which every item flips one bit (Sandes, Teodoro and Melo, 2017). These bounds prune nearly
    all spurious collisions before any items are compared.
    """

    def may_reach_threshold(min_difference: Column) -> Column:
        total_size = F.col("size") + F.col("other_size")
        return (total_size - min_difference) / (
            total_size + min_difference
        ) >= threshold

    word_exprs = [
        f"bit_xor(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0))"
        for word in range(_BITMAP_WORDS)
    ]
    bits = sets.select(
        "set", F.pmod(F.hash("item"), F.lit(64 * _BITMAP_WORDS)).alias("bit")
    )
    bitmaps = bits.groupBy("set").agg(F.array(*map(F.expr, word_exprs)).alias("own"))
    hamming_distance = sum(
        F.expr(f"bit_count(own[{word}] ^ other[{word}])")
        for word in range(_BITMAP_WORDS)
    )
    return (
        buckets.join(
            buckets.withColumnsRenamed({"set": "other_set", "size": "other_size"}),
            "bucket",
        )
        .filter(
            (F.col("set") < F.col("other_set"))
            & may_reach_threshold(F.abs(F.col("size") - F.col("other_size")))
        )
        .drop("bucket")
        .distinct()
        .join(bitmaps, "set")
        .join(bitmaps.toDF("other_set", "other"), "other_set")
        .filter(may_reach_threshold(hamming_distance))
        .drop("own", "other")
    )


def _count_shared_items(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    items = sets.select("set", "item")
    union_size = F.col("size") + F.col("other_size") - F.col("shared")
    return (
        candidates.join(items, "set")
        .join(items.toDF("other_set", "item"), ["other_set", "item"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .select(
            "set",
            "other_set",
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )
