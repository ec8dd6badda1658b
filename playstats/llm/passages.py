"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

A suffix array of the whole corpus does not fit on one machine, so suffixes are partitioned by content (see
``segments``): all suffixes with a long common prefix go to the same small shard. Each shard finds the long matches by
inserting its suffixes in batches, in document id order, into O(log n) suffix arrays (see ``suffix_index``).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    iter_sorted_groups,
    text_bytes,
    text_slices,
)
from playstats.llm.rows import merge_spans, packed, shuffle_partitions, unpack_rows
from playstats.llm.segments import (
    MIN_WINDOW_BYTES,
    PACK_SCHEMA,
    split_into_segments,
    pack_segments,
    tag_segments,
    unpack_segments,
)
from playstats.llm.suffix_index import SuffixIndex
from playstats.operators.frames import union_all
from playstats.scratch import materialize, transient
from playstats.session import with_settings

# Amount of text that a task splits into segments at a time.
_CHUNK_BYTES = 2 << 20
_PIECE_BYTES = _CHUNK_BYTES // 8
_SUFFIXES_PER_BATCH = 1 << 15
_PASS_SPARK_CONF = {
    # Clean up each pass's shuffle files before the next pass writes its own.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each task runs two Python workers, and segments need several times the memory of their raw or packed form.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_CHUNK_BYTES),
}


@dataclass(frozen=True)
class ShardingConfig:
    """Tuning options for distributing the search. They do not affect the result.

    Each shard indexes about ``shard_bytes`` of text. Shards are processed in ``passes``, each of which scans the
    corpus but shuffles only its own shards, so more passes need less disk. Hot anchors, which would skew a shard, are
    detected on a ``sample`` fraction of the documents. The ``most_split`` most frequent are sent to every task, at
    eight bytes each, and split across shards. Any others stay unsplit and make their shards larger.
    """

    shard_bytes: int = 1 << 19
    passes: int = 2
    sample: float = 0.01
    most_split: int = 1 << 20


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    layout: ShardingConfig = ShardingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes before any removal, and ids are integers. Adds ``spans`` (the maximal removed
    ranges, as [``start``, ``stop``)), ``kept_bytes`` (the remaining bytes) and ``kept_text`` (those bytes decoded,
    with U+FFFD for partially removed characters), overwriting input columns with the same names.

    Null text is treated as empty. Duplicates within a document or between rows with the same id are kept. Rows with a
    null id cannot be ordered, so they are left intact and never cause removals from other rows.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    df = packed(docs, id=F.col(id_column).cast("long"), text=text)
    total_bytes, num_ids, num_unique_ids = df.agg(
        F.sum(F.length("text")), F.count("id"), F.count_distinct("id")
    ).first()
    # The version distinguishes texts that share an id. If ids are unique, use a constant, which is cheap to shuffle.
    df = df.withColumn(
        "version",
        F.xxhash64("text") if num_unique_ids < num_ids else F.lit(0).cast("long"),
    )
    texts = df.select("id", "version", "text").filter(
        F.isnotnull("id") & (F.length("text") >= min_bytes)
    )
    spans_df = _repeated_spans(texts, total_bytes or 1, min_bytes, layout)
    joined = df.withColumn("key", F.struct("id", "version")).join(
        spans_df, "key", "left"
    )
    deduped = joined.withColumn("spans", F.coalesce("spans", F.array())).withColumn(
        "kept_bytes", _text_outside_spans()
    )
    decoded = deduped.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return unpack_rows(decoded, "spans", "kept_bytes", "kept_text")


@transient
def _repeated_spans(
    texts: DataFrame, total_bytes: int, min_bytes: int, layout: ShardingConfig
) -> DataFrame:
    """Find the duplicate ``spans`` of each ``key`` that has any. Long texts are split so no window is searched twice."""
    offsets = F.explode(
        F.sequence(F.lit(0), F.length("text") - min_bytes, F.lit(_PIECE_BYTES))
    )
    piece = F.substring("text", F.col("offset") + 1, _PIECE_BYTES + min_bytes - 1)
    pieces = with_settings(
        texts.withColumn("offset", offsets).withColumn("text", piece), _PASS_SPARK_CONF
    )
    partitions = shuffle_partitions(texts.sparkSession)
    shards = math.ceil(total_bytes / layout.shard_bytes / layout.passes / partitions)
    search = _ShardedSearch(
        min_bytes,
        _find_hot_anchors(pieces, min_bytes, layout),
        layout.passes,
        partitions,
        shards,
    )
    matches_df = union_all(
        [
            materialize(search.repeats(pieces, pass_index))
            for pass_index in range(layout.passes)
        ]
    )
    return merge_spans(
        matches_df.select(F.struct("id", "version").alias("key"), "start", "stop")
    )


def _text_outside_spans() -> Column:
    """Concatenate the bytes of ``text`` outside its ``spans``. Casts between binary and string preserve the bytes."""
    starts = F.array_prepend(F.col("spans.stop"), F.lit(0))
    stops = F.array_append(F.col("spans.start"), F.length("text"))
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring("text", start + 1, stop - start).cast("string"),
    )
    return F.concat_ws("", gaps).cast("binary")


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], _CHUNK_BYTES)
    )


def _find_hot_anchors(
    texts: DataFrame, min_bytes: int, layout: ShardingConfig
) -> np.ndarray:
    """Find the anchors that would each double a shard's size, such as a common phrase used in many contexts.

    The threshold is roughly 30,000 contexts, regardless of corpus size. Results are sorted by descending frequency.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            yield split_into_segments(chunk, min_bytes, np.empty(0, np.int64)).select(
                ["anchor", "settled"]
            )

    segments_per_shard = layout.shard_bytes / (0.3 * min_bytes)
    sample_df = texts.sample(layout.sample, seed=0).mapInArrow(
        extract_anchors, "anchor long, settled boolean"
    )
    anchor_counts = sample_df.filter("NOT settled").groupBy("anchor").count()
    hot_anchors = anchor_counts.filter(
        F.col("count") > layout.sample * segments_per_shard
    )
    return (
        hot_anchors.orderBy(F.desc("count"), "anchor")
        .limit(layout.most_split)
        .toArrow()["anchor"]
        .to_numpy()
    )


@dataclass(frozen=True)
class _ShardedSearch:
    """Multi-pass duplicate search that routes segments by anchor.

    The low 32 bits select the pass and shuffle partition, and the high 32 bits select a shard within that partition.
    """

    min_bytes: int
    crowded: np.ndarray
    passes: int
    parts: int
    shards: int

    def repeats(self, texts: DataFrame, pass_index: int) -> DataFrame:
        """Find the duplicate byte ranges for one pass. Spark's sort spills, so a task holds one shard at a time."""
        packed_df = texts.mapInArrow(
            lambda batches: self._deal_to_parts(batches, pass_index), PACK_SCHEMA
        )
        shards = packed_df.repartitionById(self.parts, "slot").mapInArrow(
            self._deal_to_shards, PACK_SCHEMA
        )
        return shards.sortWithinPartitions("slot").mapInArrow(
            self._match, "id long, version long, start int, stop int"
        )

    def _deal_to_parts(
        self, batches: Iterator[pa.RecordBatch], pass_index: int
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            segments = split_into_segments(chunk, self.min_bytes, self.crowded)
            partition_keys, pass_indices = np.divmod(
                segments["anchor"].to_numpy() & 0xFFFFFFFF, self.passes
            )
            rows = np.flatnonzero(pass_indices == pass_index)
            yield pack_segments(
                tag_segments(segments),
                rows,
                partition_keys[rows] % self.parts,
                compressed=True,
            )

    def _deal_to_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            segments = unpack_segments(chunk, compressed=True)
            yield pack_segments(
                segments,
                np.arange(len(segments)),
                segments["tag"].to_numpy() % self.shards,
                compressed=False,
            )

    def _match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_batch in iter_sorted_groups(batches, "slot"):
            yield _repeated_ranges(
                unpack_segments(shard_batch, compressed=False), self.min_bytes
            )


def _repeated_ranges(segments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Find the duplicate byte ranges in a shard.

    These are the ``settled`` segments (known duplicates), plus runs of other windows that also occur under a smaller id.
    """
    ids, starts, sizes, tags, settled = (
        np.asarray(segments[n]) for n in ("id", "start", "size", "tag", "settled")
    )
    candidates = _rows_with_shared_anchors(np.flatnonzero(~settled), tags, ids)
    text, offsets = text_bytes(segments["text"].take(candidates))
    window_counts = sizes[candidates] - min_bytes + 1
    positions = concat_ranges(offsets[:-1], window_counts)
    id_by_byte = np.repeat(ids[candidates], sizes[candidates])

    is_duplicate = np.zeros(len(text) + 1, bool)
    if len(candidates):
        index = SuffixIndex(text, min_bytes)
        for batch in np.array_split(
            positions, math.ceil(len(positions) / _SUFFIXES_PER_BATCH)
        ):
            is_duplicate[batch] = id_by_byte[index.add(batch)] < id_by_byte[batch]

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    run_segments = np.searchsorted(offsets, run_starts, "right") - 1
    shift = starts[candidates[run_segments]] - offsets[run_segments]
    keys = segments.select(["id", "version"]).take(
        np.concatenate([candidates[run_segments], np.flatnonzero(settled)])
    )
    start = np.concatenate([run_starts + shift, starts[settled]], dtype=np.int32)
    stop = np.concatenate(
        [run_stops + min_bytes - 1 + shift, (starts + sizes)[settled]], dtype=np.int32
    )
    return keys.append_column("start", pa.array(start)).append_column(
        "stop", pa.array(stop)
    )


def _rows_with_shared_anchors(
    rows: np.ndarray, tags: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return the rows whose anchor also occurs in another document, sorted by id. Only these can contain a match."""
    rows = rows[np.argsort(tags[rows])]
    bounds = run_bounds(tags[rows])
    id_differs = ids[rows] != np.repeat(ids[rows[bounds[:-1]]], np.diff(bounds))
    rows = rows[
        np.repeat(np.diff(sizes_to_offsets(id_differs)[bounds]) > 0, np.diff(bounds))
    ]
    return rows[np.argsort(ids[rows])]
