"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import math
import random

import pytest

from playstats.definitions import sql_definition
from playstats.llm import queries
from playstats.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from playstats.session import using_settings
from tests.llm.corpus import (
    DOC_SCHEMA,
    NO_BROADCAST,
    assert_matches_corpus_sql,
    generate_text,
    split_words,
)
from tests.support import assert_rows, create_df

ITEM_SCHEMA = "item_id long, text string"


def brute_force(text: str | None, items: list[tuple], overlap: OverlapConfig) -> tuple:
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        window_size = min(len(item_words), overlap.window_words)
        width = min(window_size, overlap.shingle_words)
        offsets = range(window_size - width + 1)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for start in range(len(words) - window_size + 1):
                matches = sum(
                    item_words[item_start + i :][:width]
                    == words[start + i : start + i + width]
                    for i in offsets
                )
                if matches >= math.ceil(overlap.containment * len(offsets)):
                    matched_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(item_ids - {None})


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(5), OverlapConfig(7, shingle_words=2, containment=0.6)],
    ids=["whole", "part"],
)
def test_prefix_filter_has_no_false_negatives(spark, overlap):
    rng = random.Random(0)
    docs = [
        (n, " ".join(rng.choices("aAbcdé", k=rng.randint(0, 40)))) for n in range(80)
    ]
    items = [
        (n, "-".join(rng.choices("abcdé", k=rng.randint(4, 12)))) for n in range(12)
    ]
    items += [(20, "é é"), (21, "x"), (3, "d d d")]
    docs += [(80, "x"), (81, "y X y")]
    with using_settings(spark, NO_BROADCAST):
        rows = find_contamination(
            create_df(spark, DOC_SCHEMA, docs),
            create_df(spark, ITEM_SCHEMA, items),
            overlap,
        ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            [i for span in row.spans for i in range(*span)],
            row.item_ids,
        )
        for row in rows
    ]
    assert_rows(
        actual, [(doc_id, *brute_force(text, items, overlap)) for doc_id, text in docs]
    )


def test_edge_case_rows(spark):
    item = generate_text(1, 12).lower()
    nine_words = " ".join(item.split()[:9])
    items = create_df(
        spark,
        ITEM_SCHEMA,
        [(7, item), (7, item), (10, item), (None, "no id"), (8, None), (9, "...")],
    )
    cases = [
        (1, None, 0, [], []),
        (2, "", 0, [], []),
        (3, nine_words, 9, [], []),
        (3, f"so {item} {item}", 25, [(1, 25)], [7, 10]),
        (None, "No, ID! or no id", 5, [(0, 2), (3, 5)], []),
        (None, "clean", 1, [], []),
        (
            4,
            f"{generate_text(2, 100_000)} {item}",
            100_012,
            [(100_000, 100_012)],
            [7, 10],
        ),
    ] * 2
    docs = create_df(
        spark,
        f"{DOC_SCHEMA}, key int, words int",
        [(*case[:2], 5, 6) for case in cases],
    )
    actual = [
        (*row[:2], list(map(tuple, row.spans)), row.item_ids)
        for row in find_contamination(docs, items).collect()
    ]
    assert_rows(actual, [(doc_id, *expected) for doc_id, _, *expected in cases])
    assert_rows(
        drop_contaminated(docs, items),
        [(*case[:2], 5, 6) for case in cases if not case[3]],
    )


def test_empty_benchmark_finds_no_contamination(spark):
    assert_rows(
        find_contamination(
            create_df(spark, DOC_SCHEMA, [(1, "a b")]),
            create_df(spark, ITEM_SCHEMA, []),
        ),
        [(1, 2, [], [])],
    )


def test_query_matches_sql_definition(spark, sample_data, empty_corpus):
    query = queries.benchmark_contamination
    for corpus_dir in (sample_data, empty_corpus):
        assert_matches_corpus_sql(
            query(spark, corpus_dir), sql_definition(query), corpus_dir
        )
