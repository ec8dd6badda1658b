"""Tests for the suffix index and passage deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from playstats.llm import queries
from playstats.llm.passages import ShardingConfig, remove_repeated_passages
from playstats.llm.segments import split_into_segments
from playstats.llm.suffix_index import SuffixIndex
from tests.llm.corpus import DOC_SCHEMA, generate_text
from tests.support import assert_rows, create_df


def brute_force(docs: list[tuple], window_size: int = 50) -> list[tuple]:
    """Return the expected document ID, removed spans and retained bytes for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_seen = {}
    results = [(None, [], data) for doc_id, data in rows if doc_id is None]
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        removed_mask = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - window_size + 1):
            if (
                first_seen.setdefault(data[start : start + window_size], doc_id)
                < doc_id
            ):
                removed_mask[start : start + window_size] = True
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False)).reshape(-1, 2).tolist()
        )
        results.append(
            (doc_id, spans, np.frombuffer(data, np.uint8)[~removed_mask[:-1]].tobytes())
        )
    return results


def collect_results(df) -> list[tuple]:
    return [
        (row.doc_id, list(map(list, row.spans)), bytes(row.kept_bytes))
        for row in df.collect()
    ]


def test_suffix_index_finds_first_match_and_keeps_levels_sorted_and_compacted():
    text = np.random.default_rng(0).choice(np.array([0, 255], np.uint8), 20_015)
    data = text.tobytes()
    index = SuffixIndex(text, 16)
    first_seen = {}
    for batch in np.array_split(np.arange(20_000), 100):
        assert index.add(batch).tolist() == [
            first_seen.setdefault(data[pos : pos + 16], pos) for pos in batch
        ]
        ranks = [len(level.positions).bit_length() for level in index.levels]
        assert ranks == sorted(set(ranks), reverse=True)
    suffixes = [[data[pos:] for pos in level.positions] for level in index.levels]
    assert all(level == sorted(level) for level in suffixes) and sum(
        map(len, suffixes)
    ) == len(first_seen)


def test_duplicates_and_hot_anchors_do_not_cause_skew():
    def find_hot_anchors(texts: list[str], known_hot_anchors: np.ndarray) -> np.ndarray:
        zeros = [0] * len(texts)
        docs = pa.record_batch(
            {"id": range(len(texts)), "version": zeros, "offset": zeros, "text": texts}
        )
        anchors, counts = np.unique(
            split_into_segments(docs, 50, known_hot_anchors)["anchor"],
            return_counts=True,
        )
        return anchors[counts > 100]

    no_anchors = np.empty(0, np.int64)
    assert not len(find_hot_anchors([generate_text(0)] * 1000, no_anchors))
    skewed_texts = [
        f"{generate_text(seed, 10)} a phrase that all these texts have {generate_text(-seed, 10)}"
        for seed in range(1000)
    ]
    assert len(hot_anchors := find_hot_anchors(skewed_texts, no_anchors)) and not len(
        find_hot_anchors(skewed_texts, hot_anchors)
    )


@pytest.mark.parametrize(
    ("size", "layout"),
    [
        (50, ShardingConfig(150, passes=3, sample=1.0)),
        (50, ShardingConfig(150, passes=1, sample=1.0, most_split=2)),
        (17, ShardingConfig(passes=1)),
    ],
)
def test_deduplication_matches_brute_force(spark, size, layout):
    rng = random.Random(0)
    shared_texts = [generate_text(1, 200), "ab" * 100, "\0" * 150, "é€😀" * 30]

    def sample_fragment() -> str:
        source = rng.choice([*shared_texts, generate_text(rng.randrange(10**6), 20)])
        return source[rng.randrange(60) :][: rng.randint(1, 110)]

    ids = rng.sample(range(-200, 200), 300)
    docs = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randint(0, 6))))
        for doc_id in ids
    ]
    assert_rows(
        collect_results(
            remove_repeated_passages(create_df(spark, DOC_SCHEMA, docs), size, layout)
        ),
        brute_force(docs, size),
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text(1).encode("ascii", "ignore").decode()[:50]
    long_text = generate_text(2, 150_000)
    docs = [
        (1, None),
        (2, ""),
        (3, passage * 2),
        (3, passage * 2),
        (3, f"x{passage}"),
        (4, passage),
        (4, passage[1:]),
    ]
    docs += [
        (None, passage),
        (None, generate_text(3)),
        (5, generate_text(3)),
        (6, long_text),
        (7, f"new {long_text[-5000:]}"),
        (8, long_text),
    ]
    docs += [(9, f"{generate_text(4)}é"), (10, f"{generate_text(4)}è")]
    deduped_df = remove_repeated_passages(
        create_df(
            spark,
            f"{DOC_SCHEMA}, Spans int, version int",
            [(*doc, 0, 7) for doc in docs],
        )
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "version",
        "spans",
        "kept_bytes",
        "kept_text",
    ]
    assert_rows(collect_results(deduped_df), brute_force(docs))
    assert_rows(
        deduped_df.filter("doc_id IN (1, 7, 10)").select("kept_text", "version"),
        [("", 7), ("new ", 7), ("�", 7)],
    )


def test_query_matches_brute_force(spark, sample_data, empty_corpus):
    expected = []
    for doc_id, spans, kept_bytes in brute_force(
        queries.read_corpus(spark, sample_data).select("doc_id", "text").collect()
    ):
        num_removed = sum(stop - start for start, stop in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + num_removed,
                num_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert_rows(queries.repeated_passages(spark, sample_data), expected)
    assert queries.repeated_passages(spark, empty_corpus).collect() == []
