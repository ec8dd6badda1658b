"""Tests for the n-gram Jaccard join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from playstats.llm import queries
from playstats.llm.jaccard_join import (
    LSHForestConfig,
    drop_near_duplicates,
    link_documents,
)
from playstats.session import using_settings
from tests.llm.corpus import (
    DOC_SCHEMA,
    NO_BROADCAST,
    expected_components,
    generate_text,
    split_words,
)
from tests.support import assert_rows, create_df


def brute_force(docs: list[tuple]) -> list[tuple]:
    tokenized_docs = [split_words(text) for _, text in docs]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    intersections = np.array([[len(a & b) for b in shingle_sets] for a in shingle_sets])
    unions = (
        np.add.outer(intersections.diagonal(), intersections.diagonal()) - intersections
    )
    return expected_components(
        [doc_id for doc_id, _ in docs], 5 * intersections >= 4 * unions
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def test_prefix_depth_decreases_until_target_recall_is_met():
    config = LSHForestConfig()
    assert config.depth_for({0.95: 100}) == 8
    assert config.depth_for({0.95: 90, 0.8: 10}) == 7
    assert config.depth_for({0.8: 100}) == 6
    with pytest.raises(ValueError, match="too few"):
        LSHForestConfig(trees=2)


def test_links_match_brute_force_for_dense_clusters_and_chains(spark):
    rng = random.Random(0)
    texts = [
        generate_text(seed, 100) + " " + generate_text(999, 60) for seed in range(80)
    ]
    texts += [
        apply_random_edits(generate_text(500, 400), rng.choice([1, 2, 3, 7]), rng)
        for _ in range(100)
    ]
    texts += (
        [apply_random_edits(texts[0], rng.randint(1, 3), rng) for _ in range(150)]
        + [texts[1]] * 100
        + [texts[2]]
    )
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    with using_settings(spark, NO_BROADCAST):
        assert_rows(
            link_documents(
                create_df(spark, DOC_SCHEMA, docs), LSHForestConfig(block_size=16)
            ),
            brute_force(docs),
        )


def test_deduplication_keeps_one_document_per_component_in_sparse_cluster(spark):
    rng = random.Random(1)
    original = generate_text(1, 200)
    texts = [original] + [
        apply_random_edits(original, rng.choice([1, 3, 4, 6]), rng) for _ in range(200)
    ]
    texts += [apply_random_edits(text, 3, rng) for text in texts[:60]]
    docs = list(enumerate(texts))
    expected = [(doc_id,) for doc_id, *_, is_root in brute_force(docs) if is_root]
    assert 1 < len(expected) < 100
    assert_rows(
        drop_near_duplicates(
            create_df(spark, DOC_SCHEMA, docs), LSHForestConfig(block_size=16)
        ).select("doc_id"),
        expected,
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    nine_words = "a b c d e f g h i"
    cases = [
        (1, None, 0, 1),
        (2, None, 0, 2),
        (3, "", 1, 3),
        (4, "", 1, 3),
        (5, "...", 0, 5),
        (None, nine_words, 0, None),
    ]
    cases += [
        (6, "Two words", 2, 6),
        (6, "Two words", 2, 6),
        (7, "TWO, words!", 2, 6),
        (7, "two words more", 0, 7),
    ]
    # Sharing 4 of 5 shingles is exactly at the Jaccard threshold, and 3 of 4 is below it.
    cases += [
        (8, nine_words, 1, 8),
        (9, nine_words[:-2], 1, 8),
        (10, nine_words[:-4], 0, 10),
    ]
    cases += [
        (11, long_text, 1, 11),
        (12, f"{long_text} end", 1, 11),
        (13, f"{long_text} {generate_text(2, 60_000)}", 0, 13),
    ]
    docs = create_df(
        spark,
        f"{DOC_SCHEMA}, node int, kept int",
        [(*case[:2], 0, 0) for case in cases],
    )
    assert_rows(
        link_documents(docs),
        [(doc_id, degree, root, doc_id == root) for doc_id, _, degree, root in cases],
    )
    assert_rows(
        drop_near_duplicates(docs),
        {(*case[:2], 0, 0) for case in cases if case[0] == case[3]},
    )


def test_query_matches_brute_force(spark, sample_data, empty_corpus):
    docs = queries.read_corpus(spark, sample_data).select("doc_id", "text").collect()
    assert_rows(queries.near_duplicate_documents(spark, sample_data), brute_force(docs))
    assert queries.near_duplicate_documents(spark, empty_corpus).collect() == []
