"""Fixture for a corpus directory with empty tables."""

import pyarrow.parquet as pq
import pytest

from playstats.sources.dataset import table_path
from tests.llm.corpus import TABLES


@pytest.fixture(scope="session")
def empty_corpus(sample_data, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for name in TABLES:
        pq.write_table(
            pq.read_schema(table_path(sample_data, name)).empty_table(),
            table_path(corpus_dir, name),
        )
    return corpus_dir
