"""Arrow and NumPy steps that the corpus operators share inside their tasks."""

import string
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in chunks of about this many bytes, whose intermediate arrays stay in the processor's cache.
CHUNK_BYTES = 1 << 19

# A word is a run of ASCII letters and digits and of characters beyond ASCII. For bytes.translate, this table puts
# A to Z in lower case and turns every byte between words into a space.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
WORD_FOLDING = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

# 2**64 divided by the golden ratio, the usual multiplier for hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several items starts when they are laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for every start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one stops."""
    changed = np.ones(len(columns[0]) + 1, bool)
    changed[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def slice_by_capacity(sizes: np.ndarray, capacity: int) -> Iterator[slice]:
    """Cut consecutive items into slices that exceed the capacity by less than their last item."""
    return (
        slice(start, stop)
        for start, stop in pairwise(
            run_bounds(sizes_to_offsets(sizes)[:-1] // capacity).tolist()
        )
    )


def combined_hash(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One 64-bit hash per row of several unsigned 64-bit columns."""
    state = np.uint64(0)
    for column in columns:
        state = state + column
        state *= _GOLDEN_RATIO_64
        state ^= state >> np.uint64(32)
    return state * _GOLDEN_RATIO_64


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive values as lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """The groups of a partition that is sorted by integer keys. Many small groups cost far less than in a UDF."""

    def parts() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise(run_bounds(*columns).tolist()):
                yield tuple(column[start] for column in columns), batch[start:stop]

    for _, group in groupby(parts(), itemgetter(0)):
        yield pa.concat_batches([part for _, part in group])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array, capacity: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut an array into slices of whole texts with about ``capacity`` bytes."""
    return slice_by_capacity(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), capacity
    )


class TokenizedTexts(NamedTuple):
    """The words of several texts end to end, as ``codes`` into a ``vocabulary``, and their ``counts`` per text."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """The pieces of each text between ASCII white space. Null has none."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    filled = pc.binary_length(split.values).to_numpy() > 0
    encoded = split.values.dictionary_encode()
    counts = np.diff(sizes_to_offsets(filled)[split.offsets.to_numpy()])
    return TokenizedTexts(
        encoded.indices.to_numpy()[filled], encoded.dictionary, counts
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The words of each text, with A to Z in lower case. Null has none."""
    data, offsets = text_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(WORD_FOLDING)),
    ]
    return split_on_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
