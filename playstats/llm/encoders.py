"""Per-task text tokenization, either on full texts or through a word-level token id cache."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from playstats.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    text_bytes,
    text_slices,
)
from playstats.llm.grammar import symbol_type

_BYTES_AT_ONCE = 1 << 17
# Cache keys are a word's bytes padded with 0xFF, which never occurs in UTF-8. Longer words always miss the cache.
_KEY_BYTES = 32
_KEY_PADDING_MASKS = np.triu(
    np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)
).view(np.uint64)
_KEY_MULTIPLIERS = (
    np.random.default_rng(0).integers(0, 2**64, _KEY_BYTES // 8, np.uint64) | 1
)
# The cache uses about 130 MB when full, at which point it is reset.
_SLOT_BITS = 23
_MOST_WORDS = 1 << 21
# Uncached words are encoded in batches, delimited by this control character.
_WORD_DELIMITER = b" \x01 "
_WORDS_PER_CALL = 128


class Encoder:
    """Encodes each text in full, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.end_id = end_id
        self.terminals = max(end_id, *self.tokenizer.get_vocab().values()) + 1
        self.symbol = symbol_type(self.terminals)

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the token count per text."""
        chunks = [
            self._encode_texts(texts[rows])
            for rows in text_slices(texts, _BYTES_AT_ONCE)
        ]
        ids, counts = map(np.concatenate, zip(*chunks))
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

    def _encode_texts(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_each(texts.to_pylist())

    def _encode_each(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._ids(text) for text in texts]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, self.symbol)


class WordEncoder(Encoder):
    """Tokenizes each distinct word once and assembles texts from the cached token ids.

    Texts are split on ASCII whitespace, and between an ASCII letter and a full stop or comma. The result matches
    full-text encoding provided the tokenizer also splits there and discards whitespace.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        super().__init__(tokenizer_json, end_id)
        self._divider = self._ids(_WORD_DELIMITER)
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._keys = np.zeros((_MOST_WORDS, _KEY_BYTES // 8), np.uint64)
        self._bounds = np.zeros(_MOST_WORDS + 1, np.int32)
        self._known_ids = np.empty(8 * _MOST_WORDS, self.symbol)
        # Entry 0 is a sentinel for unused slots. It holds the empty word, so no lookup matches it.
        self._keys[0], self._entries = _KEY_PADDING_MASKS[0], 1

    def suits_tokenizer(self) -> bool:
        """Return whether word-level and full-text encoding produce the same ids for a sample text."""
        sample = " One  word,\tit's\n2 wörds. So...\r\n".encode()
        return np.array_equal(
            self._encode_texts(pa.array([sample]))[0], self._ids(sample)
        )

    def _encode_texts(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        starts, stops = _word_bounds(data, offsets)
        padded = data.tobytes() + bytes(_KEY_BYTES)
        chunks = (
            slice(start, start + _BYTES_AT_ONCE)
            for start in range(0, len(starts) + 1, _BYTES_AT_ONCE)
        )
        ids, counts = map(
            np.concatenate,
            zip(
                *(
                    self._look_up(padded, starts[chunk], stops[chunk])
                    for chunk in chunks
                )
            ),
        )
        return ids, np.diff(sizes_to_offsets(counts)[np.searchsorted(starts, offsets)])

    def _look_up(
        self, text: bytes, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' token ids and the token count per word. A cache miss overwrites its hash table slot."""
        if (
            self._entries + len(starts) > _MOST_WORDS
            or self._bounds[self._entries] > 7 * _MOST_WORDS
        ):
            self._slots[:], self._entries = 0, 1
        sizes = np.minimum(stops - starts, _KEY_BYTES)
        prefixes = np.ndarray(
            len(text) - _KEY_BYTES + 1, f"S{_KEY_BYTES}", text, strides=(1,)
        )[starts]
        keys = prefixes.view(np.uint64).reshape(
            -1, _KEY_BYTES // 8
        ) | _KEY_PADDING_MASKS.take(sizes, axis=0)
        slots = (keys @ _KEY_MULTIPLIERS >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots).astype(np.intp)
        key_mismatch = (self._keys.take(entries, axis=0) != keys).ravel().view(
            np.uint32
        ) > 0
        misses = np.flatnonzero(key_mismatch | (sizes == _KEY_BYTES))
        if len(misses):
            entries[misses] = self._learn(
                [
                    text[a:b]
                    for a, b in zip(starts[misses].tolist(), stops[misses].tolist())
                ]
            )
            self._keys[entries[misses]], self._slots[slots[misses]] = (
                keys[misses],
                entries[misses],
            )
        id_starts = self._bounds.take(entries)
        counts = self._bounds.take(entries + 1) - id_starts
        return self._known_ids.take(concat_ranges(id_starts, counts)), counts

    def _learn(self, words: list[bytes]) -> list[int]:
        """Encode and cache the words, and return the cache entry index of each."""
        unique_words = list(dict.fromkeys(words))
        entry_by_word = dict(zip(unique_words, range(self._entries, _MOST_WORDS)))
        for start in range(0, len(unique_words), _WORDS_PER_CALL):
            ids, counts = self._encode_together(
                unique_words[start : start + _WORDS_PER_CALL]
            )
            bounds = self._bounds[self._entries] + sizes_to_offsets(counts)
            if bounds[-1] > len(self._known_ids):
                self._known_ids = np.resize(self._known_ids, 2 * bounds[-1])
            self._known_ids[bounds[0] : bounds[-1]] = ids
            self._bounds[self._entries : self._entries + len(bounds)] = bounds
            self._entries += len(counts)
        return list(map(entry_by_word.get, words))

    def _encode_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, falling back to one call per word if the delimiter id cannot separate them."""
        if len(self._divider) == 1:
            ids = self._ids(_WORD_DELIMITER.join([b"", *words, b""]))
            is_delimiter = ids == self._divider[0]
            if np.count_nonzero(is_delimiter) == len(words) + 1:
                return ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter)) - 1
        return self._encode_each(words)


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] != is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & ~is_space),
        np.flatnonzero(is_boundary[1:] & ~is_space) + 1,
    )
