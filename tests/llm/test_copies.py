"""Tests for whole-row keys and duplicate row indexing."""

from collections import Counter

from pyspark.sql import functions as F

from playstats.llm import copies
from playstats.llm.copies import pack_with_row_key, with_copy_index, join_original_rows
from playstats.scratch import materialize
from playstats.session import using_settings
from tests.llm.corpus import NO_BROADCAST
from tests.support import assert_rows


def test_nearly_identical_rows_have_distinct_keys(spark):
    expressions = [
        "timestamp_micros(id)",
        "array(timestamp_micros(id))",
        "map('at', CAST(timestamp_micros(id) AS timestamp_ntz))",
        "CAST(IF(id = 0, X'FE', X'FF') AS string)",
        "named_struct('a', IF(id = 0, 'x', NULL), 'b', IF(id = 1, 'x', NULL))",
        "array(IF(id = 0, 'x', NULL), IF(id = 1, 'x', NULL))",
        "IF(id = 0, NULL, named_struct('a', CAST(NULL AS int)))",
        "parse_json(CAST(id AS string))",
    ]
    for expression in expressions:
        df = spark.range(2).selectExpr(f"{expression} AS `a.b`", "NULL AS key")
        assert sorted(
            Counter(pack_with_row_key(df.union(df)).select("key").collect()).values()
        ) == [2, 2], expression


def test_skewed_duplicates_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(copies, "_COPIES_PER_PIECE", 50)
    counts = {0: 6000, 1: 51, 2: 50, 3: 49, 4: 1}
    keyed = pack_with_row_key(spark.createDataFrame(Counter(counts).elements(), "int"))
    with using_settings(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}):
        indexed = materialize(
            with_copy_index(keyed.select("key")).withColumn(
                "numbered_in", F.spark_partition_id()
            )
        )
        rows = (
            join_original_rows(indexed, keyed)
            .withColumn("joined_in", F.spark_partition_id())
            .collect()
        )
    expected = [
        (value, copy_index)
        for value, count in counts.items()
        for copy_index in range(count)
    ]
    assert_rows([(row.row.value, row["copy"]) for row in rows], expected)
    for partition_id_col in ("numbered_in", "joined_in"):
        assert max(Counter(row[partition_id_col] for row in rows).values()) < 1500
