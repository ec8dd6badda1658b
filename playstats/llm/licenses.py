"""Licence detection: a single Aho-Corasick pass over a text's words finds notice phrases and SPDX identifier tags."""

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playstats.llm.batches import WORD_FOLDING
from playstats.llm.license_expressions import (
    UNKNOWN_RESTRICTION,
    LicenseTerms,
    parse_expression,
    get_restriction_score,
)

# Licence notice phrases mapped to their labels. The base phrases cover the three broad licence categories.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
PHRASES = BASE_PHRASES | {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "into the public domain": "public-domain",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
}
SPDX_TAG = "spdx license identifier"

_MALFORMED_TERMS = LicenseTerms(["malformed-tag"], UNKNOWN_RESTRICTION)
_NOTICES_SCHEMA = "array<struct<start: long, stop: long, phrase: string, labels: array<string>, restriction: double>>"


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = PHRASES, text_column: str = "text"
) -> DataFrame:
    """Scan each row's full text for licence notices and add the results as columns. Does not shuffle.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A phrase matches
    wherever its words appear consecutively, regardless of the separators between them.

    - ``n_words``: the number of words.
    - ``notices``: all matched phrases and tags in text order, including overlaps. Each has zero-based ``start`` and
      ``stop`` word offsets, the ``phrase``, its ``labels`` and its ``restriction``. A tag's labels are the licences
      in its expression, or ``malformed-tag``.
    - ``licenses``: the sorted distinct labels.
    - ``restriction``: the score of the strictest notice, from 0 to 1. Notices contained in a longer one are ignored,
      so the Lesser General Public License is not mistaken for the General Public License.

    A null or empty text has no words, no notices and restriction 0. Duplicate rows get identical results. The four
    columns overwrite any input columns with the same names.
    """
    scanned = docs.withColumn("notices", _scan(F.col(text_column), phrases))
    sorted_notices = F.array_sort(
        "notices.found",
        lambda a, b: (
            2 * F.sign(a["start"] - b["start"]) + F.sign(b["stop"] - a["stop"])
        ).cast("int"),
    )
    with_notices = scanned.withColumns(
        {"n_words": F.col("notices.n_words"), "notices": sorted_notices}
    )
    return with_notices.withColumns(
        {
            "licenses": distinct_notice_labels(F.col("notices")),
            "restriction": _strictest_restriction(F.col("notices")),
        }
    )


def distinct_notice_labels(notices: Column) -> Column:
    """Return the sorted distinct labels of an array of notices."""
    return F.sort_array(F.array_distinct(F.flatten(notices["labels"])))


def _strictest_restriction(notices: Column) -> Column:
    def make_state(stop: Column, restriction: Column) -> Column:
        return F.struct(
            stop.cast("long").alias("stop"), restriction.alias("restriction")
        )

    def merge_notice(acc: Column, notice: Column) -> Column:
        updated = make_state(
            notice["stop"], F.greatest(acc["restriction"], notice["restriction"])
        )
        return F.when(notice["stop"] > acc["stop"], updated).otherwise(acc)

    return F.aggregate(notices, make_state(F.lit(0), F.lit(0.0)), merge_notice)[
        "restriction"
    ]


def _scan(text: Column, phrases: Mapping[str, str]) -> Column:
    result_type = DataType.fromDDL(f"n_words long, found {_NOTICES_SCHEMA}")
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(phrases)
        for texts in batches:
            yield pa.array(
                [_scan_text(text.as_py() or b"", automaton) for text in texts],
                arrow_type,
            )

    return scan(text.cast("binary"))


def _to_space_delimited(words: list[bytes]) -> str:
    """Join and pad words with single spaces so that only whole words match. Decodes one character per byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(phrases: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    terms_by_phrase = {
        phrase: LicenseTerms([label], get_restriction_score(label))
        for phrase, label in phrases.items()
    } | {SPDX_TAG: None}
    for phrase, terms in terms_by_phrase.items():
        if words := phrase.encode().translate(WORD_FOLDING).split():
            automaton.add_word(_to_space_delimited(words), (phrase, len(words), terms))
    automaton.make_automaton()
    return automaton


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton
) -> tuple[int, list[tuple]]:
    normalized = text.translate(WORD_FOLDING)
    words = normalized.split()
    delimited = _to_space_delimited(words)
    notices = []
    stop = 0
    count_offset = 0
    word_ends = None
    parse_offset = 0
    for match_end, (phrase, length, terms) in automaton.iter(delimited):
        stop += delimited.count(" ", count_offset, match_end)
        count_offset = match_end
        if terms is None:
            word_ends = word_ends or [
                word.end() for word in re.finditer(rb"[^ ]+", normalized)
            ]
            colon_offset = word_ends[stop - 1]
            if colon_offset < parse_offset or not text.startswith(b":", colon_offset):
                continue
            terms, parse_offset = parse_expression(text, colon_offset + 1)
        notices.append((stop - length, stop, phrase, *(terms or _MALFORMED_TERMS)))
    return len(words), notices
