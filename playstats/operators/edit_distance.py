"""An exact similarity join for texts within edit distance 1 that avoids comparing all pairs in a group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.scratch import materialize, transient


@transient
def pairs_within_one_edit(
    rows: DataFrame, group: str, key: str, text: str
) -> DataFrame:
    """Find row pairs within a group whose texts are equal or differ by one inserted or substituted code point.

    The search runs on distinct texts; rows with equal texts are paired only in the final joins, which produce
    only result rows. Returns ``group``, the lower key as ``<key>_a``, the higher key as ``<key>_b`` and
    ``edit_count``.
    """
    records = materialize(
        rows.select(
            F.col(group).alias("group"),
            F.col(key).alias("key"),
            F.col(text).alias("text"),
        )
    )
    texts = records.groupBy("group", "text").count()
    exact_matches = texts.filter("count > 1").select(
        "group", "text", F.col("text").alias("other")
    )
    matches = materialize(
        exact_matches.union(_find_one_edit_pairs(texts.drop("count")))
    )
    other_records = records.withColumnsRenamed({"key": "other_key", "text": "other"})
    edit_count = (F.col("text") != F.col("other")).cast("int")
    return (
        matches.join(records, ["group", "text"])
        .join(other_records, ["group", "other"])
        .filter((edit_count == 1) | (F.col("key") < F.col("other_key")))
        .select(
            F.col("group").alias(group),
            F.least("key", "other_key").alias(f"{key}_a"),
            F.greatest("key", "other_key").alias(f"{key}_b"),
            edit_count.alias("edit_count"),
        )
    )


def _find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return each pair of texts in a group with edit distance 1 exactly once, as ``text`` and ``other``.

    Two texts differ by a substitution if deleting the same position from both makes them equal, and by an
    insertion if deleting a character from one gives the other. Joining on hashes of these deletion variants
    therefore yields only true pairs, however many texts share a prefix or suffix.
    """
    texts = materialize(_filter_by_shared_half(texts))
    deletions = texts.filter("text != ''").withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("text")))
    )
    deletion_variant = F.overlay("text", F.lit(""), "place", F.lit(1))
    deletions = materialize(
        deletions.select(
            _text_id("text").alias("id"),
            "place",
            _text_id(deletion_variant).alias("rest"),
        )
    )
    substitutions = deletions.join(
        deletions.withColumnRenamed("id", "other_id"), ["place", "rest"]
    ).filter("id < other_id")
    candidates = substitutions.select("id", "other_id").union(
        deletions.select("id", "rest")
    )
    text_lookup = texts.select(_text_id("text").alias("id"), "group", "text")
    return (
        candidates.join(text_lookup.toDF("other_id", "group", "other"), "other_id")
        .join(text_lookup, ["id", "group"])
        .filter(F.levenshtein("text", "other", 1) == 1)
        .select("group", "text", "other")
        .distinct()
    )


def _filter_by_shared_half(texts: DataFrame) -> DataFrame:
    """Drop texts that cannot have a match (the majority) before generating one deletion variant per character.

    A single edit leaves the first or the second half of the shorter text intact. Each text can be either the
    shorter one of a pair or one character longer.
    """
    half_hashes = [
        F.xxhash64("group", shorter_length, F.lit(side), half)
        for shorter_length in (F.length("text"), F.length("text") - 1)
        for side, half in enumerate(
            (
                F.left("text", F.floor(shorter_length / 2)),
                F.right("text", F.ceil(shorter_length / 2)),
            )
        )
    ]
    signatures = texts.select(
        _text_id("text").alias("id"), F.explode(F.array(half_hashes)).alias("half")
    )
    candidates = signatures.join(
        materialize(signatures.groupBy("half").count().filter("count > 1")),
        "half",
        "left_semi",
    )
    return texts.join(candidates, _text_id("text") == F.col("id"), "left_semi")


def _text_id(text: str | Column) -> Column:
    return F.xxhash64("group", text)
