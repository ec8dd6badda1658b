"""Benchmark decontamination as a prefix-filtered set similarity join, using only DataFrame functions.

Each window of a benchmark item is a set of (shingle, offset) pairs. A document span that contains ``t`` of the
window's ``m`` shingles must contain at least one of any ``m - t + 1`` (Chaudhuri, Ganti and Kaushik, "A primitive
operator for similarity joins", 2006). Only that prefix of each window is joined, in ascending order of corpus
frequency. Length and position filters prune more candidates, and the rest are verified word by word.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.rows import (
    ascii_lower,
    document_key,
    fingerprint,
    merge_spans,
    packed,
    unpack_rows,
)
from playstats.operators.frames import with_column_evaluated_once
from playstats.operators.joins import join_dimension
from playstats.operators.keys import prefilter_by_keys
from playstats.scratch import materialize, transient

# Matches a run of ASCII alphanumeric or non-ASCII characters. Separators are listed individually so that Java
# uses a lookup table, which is more than twice as fast as testing character ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a document span to benchmark text.

    A window is any ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a
    span of the same length if at least a ``containment`` fraction of its ``shingle_words``-word shingles appear at
    the same offsets. A containment of 1 requires a word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit in a window, and containment must lie in (0, 1]"
            )


@transient
def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, contaminated ``spans`` and matching ``item_ids`` for every row of ``docs``.

    ``items`` must have ``item_id`` and ``text`` columns. A word is a run of ASCII alphanumeric or non-ASCII
    characters, with A-Z lowercased. Spans are maximal, sorted ``[start, stop)`` ranges of zero-based word
    offsets. Item ids are distinct and sorted.

    Null and empty texts in either input have no words. Each row is matched on its own text, even if its id is
    null or duplicated. Items with a null id contribute to ``spans`` but not ``item_ids``. Other columns are ignored.
    """
    texts = docs.select(document_key(id_column, text_column), text_column).toDF(
        "key", "text"
    )
    windows = materialize(_item_windows(items, overlap))
    matches = _find_window_matches(texts, windows, overlap)
    doc_windows = matches.select("key", "window").distinct()
    doc_items = join_dimension(
        doc_windows,
        windows.select("window", "item_id"),
        "window",
        spread_by="key",
        like=matches,
    )
    item_ids = doc_items.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    contaminated = materialize(merge_spans(matches).join(item_ids, "key"))
    word_counts = texts.select(
        "key",
        F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN)))
        .cast("long")
        .alias("n_words"),
    )
    result_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return word_counts.join(contaminated, "key", "left").select(
        F.col("key.id").alias(id_column), "n_words", *result_cols
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    keyed = packed(
        docs, key=document_key(id_column, text_column), text=F.col(text_column)
    )
    matches = _find_window_matches(
        keyed.drop("row"), _item_windows(items, overlap), overlap
    )
    return unpack_rows(
        keyed.drop("text").join(
            materialize(matches.select("key").distinct()), "key", "left_anti"
        )
    )


def _with_words(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(_WORD_PATTERN), 0)
    return (
        with_column_evaluated_once(df, "words", words)
        .drop("text")
        .filter(F.size("words") > 0)
    )


def _shingle_hash(start_column: str, overlap: OverlapConfig) -> Column:
    """Hash the ``width`` words beginning at the offset in ``start_column``."""
    offsets = range(overlap.shingle_words)
    words = (
        F.when(F.col("width") > offset, F.get("words", F.col(start_column) + offset))
        for offset in offsets
    )
    return F.xxhash64(*words).alias("shingle")


def _item_windows(items: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one row per item and distinct window, with ``item_id``, ``words`` and the fingerprint ``window``."""
    length = F.least(F.size("words"), F.lit(overlap.window_words))
    window_start = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    starts = _with_words(items.select("item_id", "text")).withColumn(
        "first", window_start
    )
    windows = starts.select(
        "item_id", F.slice("words", "first", overlap.window_words).alias("words")
    ).distinct()
    return windows.withColumn("window", fingerprint(F.col("words")))


def _window_shingles(windows: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Explode distinct windows into ``n_shingles`` shingles of ``width`` words, with offsets and required match count."""
    width = F.least(F.size("words"), F.lit(overlap.shingle_words))
    n_shingles = F.size("words") - width + 1
    min_matches = F.ceil(F.round(n_shingles * overlap.containment, 9))
    distinct_windows = windows.select("window", "words").distinct()
    with_sizes = distinct_windows.withColumns(
        {"width": width, "n_shingles": n_shingles, "required": min_matches}
    )
    offsets = with_sizes.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("n_shingles") - 1))
    )
    return offsets.select("*", _shingle_hash("offset", overlap))


def _document_shingles(
    texts: DataFrame, widths: list[int], overlap: OverlapConfig
) -> DataFrame:
    """Return each shingle of the given widths and its ``position``. Filter before shuffling: rows carry all ``words``."""
    with_widths = _with_words(texts).withColumn(
        "width", F.explode(F.lit(widths).cast("array<int>"))
    )
    last_start = F.size("words") - F.col("width")
    positions = with_widths.filter(last_start >= 0).withColumn(
        "position", F.explode(F.sequence(F.lit(0), last_start))
    )
    return positions.select(
        "key", "words", "position", _shingle_hash("position", overlap)
    )


def _prefixes(shingles: DataFrame, corpus: DataFrame) -> DataFrame:
    """Select each window's prefix: enough of its rarest shingles in the corpus that any match must contain one."""
    prefiltered = prefilter_by_keys(
        corpus.select("shingle"), shingles.select("shingle").distinct(), ["shingle"]
    )
    counts = materialize(prefiltered.groupBy("shingle").count())
    with_counts = join_dimension(
        shingles, counts, "shingle", spread_by="window", how="left"
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("count"), "offset")
    )
    prefixes = with_counts.withColumn("rarity", rarity_rank).filter(
        "rarity <= n_shingles - required + 1 AND count > 0"
    )
    return materialize(prefixes.drop("rarity", "count"))


@transient
def _find_window_matches(
    texts: DataFrame, windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return every ``window`` match with its document ``key``, ``start`` and ``stop``. May contain duplicates."""
    shingles = materialize(_window_shingles(windows, overlap))
    widths = [width for (width,) in shingles.select("width").distinct().collect()]
    corpus = _document_shingles(texts, widths, overlap)
    prefixes = _prefixes(shingles, corpus)

    # Each probe row keeps only the words that a window containing its shingle could cover.
    context_start = F.greatest(
        F.col("position") - (overlap.window_words - overlap.shingle_words), F.lit(0)
    )
    context = F.slice(
        "words",
        context_start + 1,
        F.col("position") - context_start + overlap.window_words,
    )
    probes = prefilter_by_keys(corpus, prefixes, ["shingle"]).select(
        "key",
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        context_start.alias("first"),
        context.alias("nearby"),
    )
    candidates = join_dimension(
        materialize(probes), prefixes, "shingle", spread_by="key"
    )

    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    matching_shingles = F.filter(
        F.sequence(F.lit(1), "n_shingles"),
        lambda pos: F.slice("words", pos, "width")
        == F.slice("nearby", start - F.col("first") + pos, "width"),
    )
    verified = candidates.filter(
        F.when(in_bounds, F.size(matching_shingles) >= F.col("required"))
    )
    return verified.select(
        "key", "window", start.alias("start"), (start + length).alias("stop")
    )
