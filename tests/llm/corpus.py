"""Helpers for small synthetic corpora, and Python reference implementations of shared operator logic."""

import random
import re
import string

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from playstats.sources.dataset import table_path
from tests.support import SPARK_TYPES, assert_rows

DOC_SCHEMA = "doc_id long, text string"
TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")

# Disable automatic broadcast joins to get the query plans used for large tables.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ble ción de er gé ha in ko lu mé nd or pa qui re st th ün ver".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    sentences = []
    while num_words:
        sentence_length = min(num_words, rng.randint(4, 14))
        words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= sentence_length
    return " ".join(sentences)


def split_words(text: str | None) -> list[str]:
    """Tokenize text into words, lowercasing ASCII letters only."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def assert_matches_corpus_sql(result: DataFrame, sql: str, corpus_dir: str) -> None:
    """Assert that ``result`` matches the schema and rows of a DuckDB query on a corpus directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(corpus_dir, name)}'"
            )
        expected = connection.sql(sql)
        assert result.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_rows(result, expected.fetchall())


def expected_components(ids: list[int], adjacency: np.ndarray) -> list[tuple]:
    """Compute connected components from an adjacency matrix.

    Return (ID, degree, root ID, is root) for each node, where the root is the smallest ID in its component.
    """
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    roots = np.array(ids)
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = new_roots
    return [
        (node, degree, root, node == root)
        for node, degree, root in zip(
            ids, adjacency.sum(axis=1).tolist(), roots.tolist()
        )
    ]
