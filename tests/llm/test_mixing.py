"""Tests for source mixing: target sizes, epoch limits and curriculum order."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from playstats.llm import queries
from playstats.llm.mixing import count_words, mix_sources
from playstats.session import using_settings
from tests.llm.corpus import NO_BROADCAST
from tests.support import assert_rows, create_df

DOC_SIZE_SCHEMA = "doc_id long, source string, words long"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def test_redistributes_unused_budget_of_exhausted_sources(spark):
    sources = ["a"] * 2 + ["b"] * 11 + ["c"] * 60 + [None] * 27
    docs = create_df(
        spark,
        DOC_SIZE_SCHEMA,
        [(doc_id, source, 10) for doc_id, source in enumerate(sources)],
    )
    schedules = create_df(
        spark,
        SCHEDULE_SCHEMA,
        [("a", [4.0]), ("b", [3.0]), ("c", [1.0]), (None, [0.0, 4.0])],
    )
    rows = mix_sources(docs, schedules, F.col("words")).collect()
    # Of 1,000 words, a is allocated 400 but capped at 60, then b 470 but capped at 330. The other 610 are split 1:2.
    targets = {"a": 60, "b": 330, "c": 610 / 3, None: 1220 / 3}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    used_rows = [row for row in rows if row.uses]
    assert Counter(row.source for row in used_rows) == {
        "a": 6,
        "b": 33,
        "c": 20,
        None: 41,
    }
    assert Counter(row.doc_id for row in used_rows) == {
        row.doc_id: row.uses for row in used_rows
    }
    assert (
        max(row.uses for row in rows) == 3 and len({row.doc_id for row in rows}) == 100
    )


def test_output_follows_schedules_regardless_of_partitioning(spark):
    docs = create_df(
        spark,
        DOC_SIZE_SCHEMA,
        [(doc_id, "abc"[doc_id % 3], 1) for doc_id in range(1200)],
    )
    schedules = create_df(
        spark,
        SCHEDULE_SCHEMA,
        [("a", [2.0, 0.0]), ("b", [1.0]), ("c", [0.0, 0.0, 4.0])],
    )
    rows = mix_sources(docs, schedules, F.col("words")).collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    for progress in (0.1, 0.5, 0.8, 1.0):
        expected_fractions = {
            "a": 1 - (1 - progress) ** 2,
            "b": progress,
            "c": 4 * max(progress - 0.5, 0) ** 2,
        }
        counts = Counter(row.source for row in rows if row.position <= progress)
        assert all(
            abs(counts[source] - 400 * fraction) <= 0.5
            for source, fraction in expected_fractions.items()
        )
    with using_settings(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "3"}):
        assert (
            mix_sources(docs.repartition(5), schedules, F.col("words")).collect()
            == rows
        )


def test_handles_edge_case_rows(spark):
    input_rows = [
        (1, None, "a"),
        (2, " \n", "a"),
        *[(3, "x\u00a0y z", "a")] * 2,
        (None, "w " * 200_000, "a"),
    ]
    input_rows += [(4, "no schedule", "b"), (5, "no weight", "c"), (6, "", "d")]
    schema = "doc_id long, text string, source string, size string, total int"
    docs = create_df(spark, schema, [(*row, "x", 7) for row in input_rows])
    schedules = [
        ("a", [1.0]),
        ("a", [0.0]),
        ("b", None),
        ("c", [None, -1.0]),
        ("d", [1.0]),
        ("absent", [5.0]),
    ]
    mixed_df = mix_sources(
        docs,
        create_df(spark, SCHEDULE_SCHEMA, schedules),
        count_words("text"),
        budget=9,
        max_epochs=2,
    )
    used_rows = [
        (doc_id, size, epoch, 7)
        for doc_id, size in [(3, 2), (3, 2), (None, 200_000)]
        for epoch in (0, 1)
    ]
    unused_rows = [
        (doc_id, size, None, 7)
        for doc_id, size in [(1, 0), (2, 0), (4, 2), (5, 2), (6, 0)]
    ]
    assert_rows(
        mixed_df.select("doc_id", "size", "epoch", "total"), used_rows + unused_rows
    )


def test_duplicate_rows_are_spread_evenly_across_output(spark):
    docs = create_df(
        spark, DOC_SIZE_SCHEMA, [(max(doc_id, 300), "a", 1) for doc_id in range(900)]
    )
    mixed_df = mix_sources(
        docs, create_df(spark, SCHEDULE_SCHEMA, [("a", [1.0])]), F.col("words")
    )
    bucket_counts = Counter(
        int(3 * row.position) for row in mixed_df.filter("doc_id = 300").collect()
    )
    assert bucket_counts.total() == 301 and all(
        70 < bucket_counts[bucket] < 130 for bucket in range(3)
    )


def test_query_samples_each_source_to_target_size(spark, sample_data):
    rows = queries.curriculum_mix(spark, sample_data).collect()
    sizes = [
        (doc.doc_id, len(doc.text.encode().split()))
        for doc in queries.read_corpus(spark, sample_data).collect()
    ]
    assert_rows([(row.doc_id, row.size) for row in rows], sizes)
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted({row.source for row in rows}))
    }
    for source, weight in weights.items():
        source_rows = [row for row in rows if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(
            sum(size for _, size in sizes) * weight / sum(weights.values())
        )
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )


def test_empty_tables(spark, empty_corpus):
    assert queries.curriculum_mix(spark, empty_corpus).collect() == []
