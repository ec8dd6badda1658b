"""Tests for spherical cap filters and embedding links against brute force over all directions and pairs."""

from itertools import product

import numpy as np
import pytest

from playstats.definitions import sql_definition
from playstats.llm import queries
from playstats.llm.cap_filters import CapFilters, ProductCode, normalize_rows
from playstats.llm.embedding_dedup import link_embeddings
from playstats.session import using_settings
from tests.llm.corpus import (
    NO_BROADCAST,
    assert_matches_corpus_sql,
    expected_components,
)
from tests.support import assert_rows, create_df


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_exactly_the_directions_above_threshold():
    rng = np.random.default_rng(0)
    code = ProductCode.draw(rng, 24, 3, 8, 7)
    vectors = normalize_rows(rng.standard_normal((200, 24)))
    directions = np.array(
        [
            code.words[:, range(3), indices].sum(axis=1)
            for indices in product(range(7), repeat=3)
        ]
    )
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    expected = np.nonzero(vectors @ directions.T >= 0.4)
    assert len(expected[0]) > 500 and np.array_equal(
        code.list_decode(vectors, 0.4), expected
    )


@pytest.mark.parametrize(
    ("dimensions", "population"), [(3, 10), (64, 10_000), (64, 10**8), (300, 10**6)]
)
def test_pairs_at_threshold_achieve_target_recall(dimensions, population):
    rng = np.random.default_rng(1)
    filters = CapFilters(dimensions, population, threshold=0.93, recall=0.99, seed=0)
    vectors = normalize_rows(rng.standard_normal((1000, dimensions)))
    matches = map(filters.passed, (vectors, rotate_vectors(vectors, 0.93, rng)))
    left, right = (
        np.split(filter_ids, np.cumsum(counts)[:-1]) for filter_ids, counts in matches
    )
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(left, right)]) >= 0.98


@pytest.mark.parametrize(
    ("dimensions", "filled"), [(129, 129), (4096, 4096), (4096, 3)]
)
def test_high_dimensional_vectors_preserve_recall_with_small_codebooks(
    dimensions, filled
):
    rng = np.random.default_rng(3)
    filters = CapFilters(dimensions, 10**5, threshold=0.93, recall=0.99, seed=0)
    assert sum(code.words.nbytes for code in filters.codes) < 64 << 20
    vectors = normalize_rows(rng.standard_normal((1000, filled)))
    pairs = np.pad(
        [vectors, rotate_vectors(vectors, 0.93, rng)],
        [(0, 0), (0, 0), (0, dimensions - filled)],
    )
    left, right = (
        np.split(filter_ids, np.cumsum(counts)[:-1])
        for filter_ids, counts in map(filters.passed, pairs)
    )
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(left, right)]) >= 0.98


def test_links_match_brute_force_for_dense_clusters_and_chains(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((150, 32)))
    clusters = np.concatenate(
        [
            rotate_vectors(np.tile(base[0], (100, 1)), cosine, rng)
            for cosine in (0.962, 0.992)
        ]
    )
    clusters = np.concatenate(
        [clusters, rotate_vectors(np.tile(base[50], (100, 1)), 0.991, rng)]
    )
    chain = [base[1]]
    for _ in range(40):
        chain.append(rotate_vectors(chain[-1], 0.935, rng))
    below_threshold = rotate_vectors(base[2:30], 0.929, rng)
    vectors = np.concatenate(
        [
            base,
            clusters,
            chain,
            below_threshold,
            np.tile(clusters[0], (60, 1)),
            7 * base[30:40],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    df = create_df(
        spark,
        "vec_id long, embedding array<double>, label int",
        list(zip(ids, vectors.tolist(), labels)),
    )
    with using_settings(spark, NO_BROADCAST):
        assert_rows(
            link_embeddings(df, within="label", block_size=20),
            expected_components(ids, adjacency),
        )


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    cases = [
        (10 + n, vector, 0, 0, 10 + n) for n, vector in enumerate(invalid_vectors * 2)
    ]
    cases += [
        (30, [1.0, 0.0], None, 0, 30),
        (31, [1.0, 0.0], None, 0, 31),
        (None, [1.0, 0.0], 0, 0, None),
    ]
    cases += [(1, [1.0, 0.0], 0, 3, 1)] * 2 + [
        (2, [1e300, 1e299], 0, 3, 1),
        (3, [1e-300, 0.0], 0, 3, 1),
    ]
    cases += [
        (3, [-1.0, 0.0], 0, 0, 3),
        (4, [1.0, 0.0, 0.0], 0, 0, 4),
        (5, [1.0, 0.0], 1, 0, 5),
        (6, [1.0], 0, 0, 6),
    ]
    cases += [(7, [1.0] * 500, 0, 1, 7), (8, [2.0] * 499 + [0.0], 0, 1, 7)]
    schema = "vec_id long, embedding array<double>, label int, id int, kept int"
    df = create_df(spark, schema, [(*case[:3], 0, 0) for case in cases])
    assert_rows(
        link_embeddings(df, within="label"),
        [(c[0], *c[3:], c[0] == c[4]) for c in cases],
    )


def test_query_matches_sql_definition(spark, sample_data, empty_corpus):
    query = queries.embedding_duplicates
    for corpus_dir in (sample_data, empty_corpus):
        assert_matches_corpus_sql(
            query(spark, corpus_dir), sql_definition(query), corpus_dir
        )
