"""Tests for the corpus pipeline on synthetic documents, edge-case rows and empty input."""

from collections import Counter

import corpus_pipeline
from playstats.llm.queries import read_corpus
from playstats.scratch import materialize
from tests.llm.corpus import generate_text
from tests.llm.test_sharding import assert_balanced
from tests.support import create_df


def test_each_stage_handles_synthetic_and_edge_case_rows(spark, sample_data):
    benchmark_text = read_corpus(spark, sample_data, "benchmark").first().text
    # Document -3 contains synthetic low-quality text.
    test_rows = [
        (-1, generate_text(1, 300)),
        (-2, generate_text(2, 50_000)),
        (-3, generate_text(3, 300).upper().replace(" ", "!! ")),
    ]
    test_rows += [
        (-4, generate_text(6, 300)),
        (-5, f"{generate_text(6, 300)} More."),
        (-6, generate_text(6, 300)),
        (-6, generate_text(6, 300)),
    ]
    test_rows += [
        (-7, f"{generate_text(7, 300)} {benchmark_text}"),
        (None, generate_text(8, 300)),
    ]
    blank_rows = [(-8, None), (-9, "")]

    def with_conflicting_columns(rows: list[tuple]):
        schema = "doc_id long, text string, source string, row int, key int, size int, words int, uses int"
        return create_df(spark, schema, [(*row, None, 1, 2, 3, 4, 5) for row in rows])

    docs = read_corpus(spark, sample_data).unionByName(
        with_conflicting_columns(test_rows), allowMissingColumns=True
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs.filter("text != ''").unionByName(
            with_conflicting_columns(blank_rows), allowMissingColumns=True
        )
        docs = materialize(stage(spark, input_df, sample_data))
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        rows = docs.filter("source IS NULL").collect()
        assert all(
            (row.row, row.key, row.size, row.words, row.uses) == (1, 2, 3, 4, 5)
            for row in rows
        )
        ids_by_stage[name] = Counter(row.doc_id for row in rows)

    assert ids_by_stage["quality"] - Counter([-8, -9]) == Counter(
        [-1, -2, -4, -5, -6, -6, -7, None]
    )
    assert ids_by_stage["near_duplicates"] == Counter([-1, -2, -6, -7, -8, -9, None])
    assert ids_by_stage["decontamination"] == Counter([-1, -2, -6, -8, -9, None])
    assert ids_by_stage["mixing"] and ids_by_stage["mixing"] <= Counter(
        [-1, -2, -6, None] * 3
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] + Counter([-8, -9])
    assert_balanced(docs.select("shard", "slot").collect(), 24)


def test_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
