"""Tests for grammar compression and token files: lossless round trips and parity with the tokenizer."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playstats.llm import encoders, queries
from playstats.llm.grammar import Grammar, compress
from playstats.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import DOC_SCHEMA, generate_text
from tests.support import assert_rows, create_df

WORD_LEVEL = queries.TOKENIZER_FILE
BYTE_LEVEL = "byte_bpe_50k.json"


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids + [1] for encoding in encodings]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 200)),
        max_size=12,
    ),
    st.sampled_from([4, 50_000, 200_000]),
    st.data(),
)
def test_any_range_decompresses_to_original_ids(runs, num_terminals, data):
    ids = (
        num_terminals
        - 1
        - np.array(
            [symbol for run, repeats in runs for symbol in run * repeats], np.int64
        )
    )
    grammar = Grammar.from_record(compress(ids, num_terminals).to_record())
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert np.array_equal(grammar.expand(0, len(ids)), ids)
    assert np.array_equal(grammar.expand(start, stop), ids[start:stop])


def test_compression_nests_rules_and_is_lossless_when_rule_table_is_full():
    assert len(compress(np.tile([7, 8, 9], 10_000), 10).symbols) < 40
    ids = np.random.default_rng(0).integers(0, 150, 400_000)
    grammar = compress(ids, 57_000)
    assert len(grammar.rules) == 65_536 - 57_000 and len(grammar.symbols) < 0.8 * len(
        ids
    )
    assert np.array_equal(grammar.expand(123_456, 345_678), ids[123_456:345_678])


def test_word_encoder_matches_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(encoders, "_BYTES_AT_ONCE", 200)
    monkeypatch.setattr(encoders, "_MOST_WORDS", 400)
    monkeypatch.setattr(encoders, "_SLOT_BITS", 8)
    fragments = [
        *"aJΣİß.,'1😀漢   \t\n\r\x00\x01\x1c\x85\xa0\u0301\u030c\u2003",
        "'s",
        "'ll",
        "<|endoftext|>",
        "x" * 30,
    ]
    rng = np.random.default_rng(0)
    texts = [
        "".join(fragments[i] for i in rng.integers(0, len(fragments), size))
        for size in rng.integers(0, 30, 3000)
    ]
    texts += [generate_text(1, 2000), "😀" * 4000]
    encoder = encoders.WordEncoder(
        Path(tokenizer_path(WORD_LEVEL)).read_text(encoding="utf-8"), end_id=1
    )
    ids, counts = encoder.encode(pa.array(texts, pa.binary()))
    assert [
        tokens.tolist() for tokens in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected_token_ids(WORD_LEVEL, texts)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_edge_case_rows_round_trip_through_token_files(spark, tmp_path, name):
    docs = [
        (-5, None),
        (0, ""),
        (1, generate_text(1)),
        (1, generate_text(1)),
        (2, generate_text(2, 100_000)),
        (3, "É \n"),
        (None, "last"),
    ]
    input_df = create_df(
        spark,
        f"{DOC_SCHEMA}, part int, id int",
        [(*doc, 0, 0) for doc in reversed(docs)],
    )
    path = str(tmp_path / "tokens")
    write_token_files(
        input_df,
        path,
        tokenizer_path(name),
        end_id=1,
        by_word=name == WORD_LEVEL,
        shard_bytes=300,
    )
    expected = expected_token_ids(name, [text for _, text in docs])
    offsets = np.cumsum([0, *map(len, expected)]).tolist()
    actual = [
        (*row[:3], np.frombuffer(row.ids, "<u4").tolist())
        for row in read_token_files(spark, path).collect()
    ]
    assert_rows(
        actual,
        [
            (doc[0], start, len(ids), ids)
            for doc, start, ids in zip(docs, offsets, expected)
        ],
    )
    stream = np.concatenate(expected).astype("<u4")
    for start, stop in [
        (1, 5000),
        (70_001, 70_009),
        (len(stream) - 9, len(stream) + 9),
        (10**9, 10**9 + 1),
    ]:
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert b"".join(chunk.ids for chunk in chunks) == stream[start:stop].tobytes()


def test_by_word_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        write_token_files(
            create_df(spark, DOC_SCHEMA, []),
            str(tmp_path),
            tokenizer_path(BYTE_LEVEL),
            end_id=1,
            by_word=True,
        )


def test_query_matches_reference_tokenizer(spark, sample_data, empty_corpus):
    docs = sorted(queries.read_corpus(spark, sample_data).collect())
    expected, start = [], 0
    for doc, ids in zip(
        docs, expected_token_ids(WORD_LEVEL, [doc.text for doc in docs])
    ):
        expected.append(
            (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert_rows(queries.token_file_contents(spark, sample_data), expected)
    assert queries.token_file_contents(spark, empty_corpus).collect() == []
