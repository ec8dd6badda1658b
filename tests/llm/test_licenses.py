"""Tests for license scanning against a brute-force search, and for SPDX parsing against hand-computed cases."""

import pytest

from playstats.llm import queries
from playstats.llm.license_expressions import parse_expression
from playstats.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.corpus import DOC_SCHEMA, generate_text, split_words
from tests.support import assert_rows, create_df


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("MIT", ["mit"], 0.1),
        ("MIT OR GPL-2.0+", ["gpl-2.0+", "mit"], 0.1),
        ("MIT and GPL-3.0-or-later.", ["gpl-3.0-or-later", "mit"], 0.7),
        ("MIT OR Apache-2.0 AND AGPL-3.0", ["agpl-3.0", "apache-2.0", "mit"], 0.1),
        ("(MIT OR Apache-2.0) AND AGPL-3.0 */", ["agpl-3.0", "apache-2.0", "mit"], 0.8),
        (
            "GFDL-1.3 AND GPL-2.0 WITH Classpath-exception-2.0",
            ["gfdl-1.3", "gpl-2.0"],
            0.6,
        ),
        ("GPL-2.0 WITH Classpath-exception-2.0\nand more", ["gpl-2.0"], 0.525),
        ("CC-BY-NC-SA-4.0 -->", ["cc-by-nc-sa-4.0"], 0.9),
        ("LicenseRef-Own", ["licenseref-own"], 0.9),
        pytest.param("(" * 5000 + "CC0-1.0" + ")" * 5000, ["cc0-1.0"], 0.0, id="deep"),
    ],
)
def test_parses_valid_expressions(expression, labels, restriction):
    assert parse_expression(expression.encode())[0] == (
        labels,
        pytest.approx(restriction),
    )


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "OR MIT", "(MIT", "MIT)", "()", "MIT GPL", "MIT (GPL)", "\nMIT"],
)
def test_rejects_malformed_expressions(expression):
    assert parse_expression(expression.encode())[0] is None


def test_parses_very_long_expressions_and_identifiers():
    license_ids = [f"licenseref-{number:06}" for number in range(100_000)]
    assert parse_expression(
        " AND ".join(license_ids).encode() + b" OR MIT WITH (a OR b)"
    )[0].labels == [*license_ids, "mit"]
    assert parse_expression(b"GPL" + b"-x" * 1_000_000)[0].restriction == 0.7


def test_detects_license_notices_and_spdx_tags(spark):
    cases = {
        None: (0, [], 0.0),
        "": (0, [], 0.0),
        "acc by, cc bye, ÇC by": (6, [], 0.0),
        "ALL\n--rights_Reserved": (3, ["reserved"], 1.0),
        "CC BY-NC 4.0": (5, ["cc-by", "cc-by-nc"], 0.9),
        "the Lesser General Public License": (5, ["gpl", "lgpl"], 0.5),
        "é // SPDX-License-Identifier: (MIT OR GPL-2.0)\ncc by": (
            11,
            ["cc-by", "gpl-2.0", "mit"],
            0.2,
        ),
        "SPDX-License-Identifier: MIT OR": (5, ["malformed-tag"], 0.9),
        "an SPDX license identifier is a tag": (7, [], 0.0),
        generate_text(1, 200_000) + " MIT License": (200_002, ["mit"], 0.1),
    }
    rows = [(None, text, "clash", 7) for text in cases] * 2
    scanned = scan_licenses(
        create_df(spark, f"{DOC_SCHEMA}, notices string, extra int", rows)
    )
    assert_rows(
        scanned.select("n_words", "licenses", "restriction", "extra"),
        [(*r, 7) for r in cases.values()] * 2,
    )


def test_reports_positions_of_all_overlapping_phrases(spark):
    scanned = scan_licenses(
        create_df(spark, DOC_SCHEMA, [(1, "Ü a a a b")]),
        {"a a": "x", "A-a, b": "y", "...": "z"},
    )
    assert [tuple(notice[:3]) for notice in scanned.first().notices] == [
        (1, 3, "a a"),
        (2, 5, "A-a, b"),
        (2, 4, "a a"),
    ]


def test_query_matches_brute_force(spark, sample_data):
    expected = []
    for doc in queries.read_corpus(spark, sample_data).collect():
        words = split_words(doc.text)
        matches = [
            (start, label)
            for phrase, label in BASE_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        bounds = min(starts, default=None), max(starts, default=None)
        expected.append((doc.doc_id, len(words), len(matches), *bounds, labels))
    assert any(row[2] for row in expected)
    assert_rows(
        queries.license_notices(spark, sample_data).drop("labels", "score"), expected
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert queries.license_notices(spark, empty_corpus).collect() == []
