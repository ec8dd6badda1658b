"""Split texts into segments that can be matched independently, and pack them for a shuffle.

A window is the first ``min_bytes`` bytes of a suffix. Its anchor (minimizer) is the minimum hash of its fixed-length
substrings, so identical windows have the same anchor wherever they occur (Roberts et al., "Reducing storage
requirements for biological sequence comparison", 2004). Adjacent windows usually share an anchor and are grouped
into one segment, so about four bytes are shuffled per window rather than fifty.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from playstats.llm.batches import (
    combined_hash,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    text_bytes,
)

MIN_WINDOW_BYTES = 16

# One row per chunk and destination ``slot``: an array for each segment column, plus the concatenated texts.
PACK_SCHEMA = (
    "slot int, id array<long>, version array<long>, start array<int>, size array<int>, tag array<int>, "
    "settled array<boolean>, text binary"
)

_HASH_BATCH_SIZE = 1 << 15


def split_into_segments(
    docs: pa.RecordBatch, min_bytes: int, hot_anchors: np.ndarray
) -> pa.RecordBatch:
    """Split documents into segments: ``id``, ``version``, ``start``, ``size``, ``anchor``, ``settled`` and ``text``.

    Each row of ``docs`` holds a document's ``text`` starting at ``offset``, and every window belongs to exactly one
    segment. A window whose anchor is in ``hot_anchors`` becomes its own segment, anchored by a hash of the full window.
    A segment is marked ``settled`` if it duplicates one with a smaller id in this batch. It then needs no text and is
    partitioned by id, which avoids skew when a passage occurs in a very large number of documents.
    """
    docs = docs.sort_by("id")
    data, offsets = text_bytes(docs["text"])
    padded = np.concatenate([data, np.zeros(min_bytes, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    run_starts, run_anchors = _anchor_runs(uint64_view, len(data), min_bytes)
    bounds = np.sort(np.concatenate([run_starts, offsets, offsets[1:] - min_bytes + 1]))
    bounds = bounds[run_bounds(bounds)[:-1]]
    fits_in_doc = (
        bounds[:-1] + min_bytes
        <= offsets[np.searchsorted(offsets, bounds[:-1], "right")]
    )
    starts, window_counts = bounds[:-1][fits_in_doc], np.diff(bounds)[fits_in_doc]
    anchors = run_anchors[np.searchsorted(run_starts, starts, "right") - 1]

    is_hot = np.isin(anchors.view(np.int64), hot_anchors)
    splits = np.where(is_hot, window_counts, 1)
    starts, anchors, is_hot = (
        concat_ranges(starts, splits),
        np.repeat(anchors, splits),
        np.repeat(is_hot, splits),
    )
    sizes = np.repeat(window_counts // splits, splits) + min_bytes - 1
    anchors[is_hot] = combined_hash(
        uint64_view[starts[is_hot] + offset] for offset in _word_offsets(min_bytes)
    )

    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    ids = docs["id"].to_numpy()[doc_indices]
    texts = _substrings(padded, starts, sizes)
    is_duplicate = _find_duplicate_segments(texts, ids, anchors)
    anchors[is_duplicate] = combined_hash([ids[is_duplicate].view(np.uint64)])
    return pa.record_batch(
        {
            "id": ids,
            "version": docs["version"].take(doc_indices),
            "start": (
                starts + (docs["offset"].to_numpy() - offsets[:-1])[doc_indices]
            ).astype(np.int32),
            "size": sizes.astype(np.int32),
            "anchor": anchors.view(np.int64),
            "settled": is_duplicate,
            "text": texts,
        }
    )


def tag_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Replace ``anchor`` with its high 32 bits as ``tag``. The low 32 bits are used for routing."""
    tags = (segments["anchor"].to_numpy() >> 32).astype(np.int32)
    return segments.set_column(
        segments.schema.get_field_index("anchor"), "tag", pa.array(tags)
    )


def pack_segments(
    segments: pa.RecordBatch, rows: np.ndarray, slots: np.ndarray, compressed: bool
) -> pa.RecordBatch:
    """Pack the selected rows of tagged segments into one ``PACK_SCHEMA`` row per destination slot."""
    sorted_keys = np.sort(slots.astype(np.int64) << 32 | rows)
    slots = sorted_keys >> 32
    rows = sorted_keys & 0xFFFFFFFF
    bounds = run_bounds(slots)
    metadata = segments.drop_columns("text").take(rows)
    data, offsets = text_bytes(
        segments["text"].take(pa.array(rows, mask=np.asarray(metadata["settled"])))
    )
    encode = zstandard.ZstdCompressor(level=1).compress if compressed else bytes
    texts = pa.array(
        [encode(data[start:stop].data) for start, stop in pairwise(offsets[bounds])],
        pa.binary(),
    )
    list_columns = {
        name: to_list_array(metadata[name], np.diff(bounds))
        for name in metadata.column_names
    }
    return pa.record_batch(
        {"slot": slots[bounds[:-1]].astype(np.int32), **list_columns, "text": texts}
    )


def unpack_segments(packed_batch: pa.RecordBatch, compressed: bool) -> pa.RecordBatch:
    """Unpack ``PACK_SCHEMA`` rows into tagged segments. Known duplicates (``settled``) have empty text."""
    columns = {
        name: packed_batch[name].flatten() for name in packed_batch.column_names[1:-1]
    }
    decode = zstandard.ZstdDecompressor().decompress if compressed else memoryview
    data = b"".join(decode(text.as_buffer()) for text in packed_batch["text"])
    offsets = sizes_to_offsets(
        pc.if_else(columns["settled"], 0, columns["size"]).to_numpy()
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.record_batch(
        columns
        | {"text": pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)}
    )


def _word_offsets(length: int) -> list[int]:
    """Return the offsets of the 8-byte words that cover a string of the given length."""
    return [*range(0, length - 8, 8), length - 8]


def _anchor_runs(
    uint64_view: np.ndarray, num_windows: int, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each run of windows that share an anchor.

    ``uint64_view`` holds the 8-byte word starting at every byte offset.
    """
    ngram_len = max(8, min_bytes * 2 // 5)
    ngrams_per_window = min_bytes - ngram_len + 1
    starts, anchors = [], []
    for batch_start in range(0, num_windows, _HASH_BATCH_SIZE):
        num_ngrams = (
            min(_HASH_BATCH_SIZE, num_windows - batch_start) + ngrams_per_window - 1
        )
        words = uint64_view[
            batch_start : batch_start + num_ngrams + ngram_len - 8
        ].copy()
        min_hashes = combined_hash(
            words[offset : offset + num_ngrams] for offset in _word_offsets(ngram_len)
        )
        width = 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        run_starts = run_bounds(min_hashes)[:-1]
        starts.append(batch_start + run_starts)
        anchors.append(min_hashes[run_starts])
    # Minimum hashes are biased towards small values, so rehash them to spread them over all 64 bits.
    return np.concatenate(starts), combined_hash([np.concatenate(anchors)])


def _substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Copy overlapping substrings via Arrow binary views (length, prefix, buffer, offset). Sizes must exceed 12 bytes."""
    prefixes = np.ndarray(len(data) - 3, np.int32, data, strides=(1,))[starts]
    views = np.stack(
        [sizes, prefixes, np.zeros_like(starts), starts], axis=1, dtype=np.int32
    )
    buffers = [None, pa.py_buffer(views), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers).cast(
        pa.large_binary()
    )


def _find_duplicate_segments(
    texts: pa.Array, ids: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return a mask of the segments that duplicate one with a smaller id.

    The input must be sorted by id. Only segments that share an anchor can be duplicates.
    """
    sorted_keys = np.sort(
        anchors >> np.uint64(32) << np.uint64(32) | np.arange(len(ids), dtype=np.uint64)
    )
    anchor_counts = np.diff(run_bounds(sorted_keys >> np.uint64(32)))
    candidates = np.sort(
        sorted_keys[np.repeat(anchor_counts > 1, anchor_counts)].astype(np.uint32)
    )
    codes = texts.take(candidates).dictionary_encode().indices.to_numpy()
    first_occurrences = candidates[run_bounds(np.maximum.accumulate(codes))[:-1]]
    is_duplicate = np.zeros(len(ids), bool)
    is_duplicate[candidates] = ids[first_occurrences[codes]] < ids[candidates]
    return is_duplicate
