"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000).

The most frequent pairs of adjacent symbols become rules, their occurrences are replaced by the rules' symbols,
and the pairs are recounted. Each round replaces many pairs at once, so it needs only a few vectorized passes. Early
rounds replace fewer pairs, since replacing the most frequent ones has the largest effect on the other counts.
"""

from dataclasses import dataclass

import numpy as np

from playstats.llm.batches import sizes_to_offsets, concat_ranges, run_bounds

# Storing a rule and its length costs four symbols, so replacing a rarer pair would not save space.
_MIN_PAIR_FREQUENCY = 5
_FIRST_ROUND_RULES = 256
_ROUND_GROWTH = 4
# Symbols use two bytes if that leaves room for at least _FEWEST_RULES rules, and four bytes otherwise.
_FEWEST_RULES, _MOST_RULES = 1 << 13, 1 << 16
_SYMBOLS_PER_MARK = 256
_TABLE_BITS = 19


def symbol_type(n_terminals: int) -> np.dtype:
    """Return the symbol dtype for a grammar over ``n_terminals`` token ids."""
    return np.dtype("<u2" if n_terminals + _FEWEST_RULES <= 1 << 16 else "<u4")


@dataclass(frozen=True)
class Grammar:
    """Token ids compressed into ``symbols``. Symbols below ``terminals`` are ids; ``terminals + n`` refers to rule n.

    ``rules`` holds each rule's two symbols and ``lengths`` the number of ids it expands to. ``marks`` is a seek index
    holding the uncompressed offset of every 256th symbol, followed by the total number of ids.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray

    def to_record(self) -> dict:
        """Serialize the fields to a dict, with arrays as little-endian bytes."""
        return {
            name: value if name == "terminals" else value.tobytes()
            for name, value in vars(self).items()
        }

    @classmethod
    def from_record(cls, record: dict) -> "Grammar":
        symbol_dtype = symbol_type(record["terminals"])
        dtypes = {
            "rules": (symbol_dtype, 2),
            "lengths": "<u4",
            "symbols": symbol_dtype,
            "marks": "<i8",
        }
        return cls(
            record["terminals"],
            **{
                name: np.frombuffer(record[name], dtype)
                for name, dtype in dtypes.items()
            },
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``. Only the symbols between the enclosing ``marks`` are expanded."""
        first_mark = np.searchsorted(self.marks, start, "right") - 1
        last_mark = np.searchsorted(self.marks, stop)
        symbols = self.symbols[
            first_mark * _SYMBOLS_PER_MARK : last_mark * _SYMBOLS_PER_MARK
        ].astype(np.intp)
        lengths = np.concatenate([np.ones(self.terminals, np.int64), self.lengths])
        is_used = np.bincount(symbols, minlength=len(lengths)) > 0
        offsets = sizes_to_offsets(lengths * is_used)

        # Expand each distinct symbol once, top-down. The length of a rule's left child gives the right child's offset.
        expansions = np.empty(offsets[-1], "<u4")
        pending = np.flatnonzero(is_used)
        targets = offsets[pending]
        while len(pending):
            is_terminal = pending < self.terminals
            expansions[targets[is_terminal]] = pending[is_terminal]
            (left, right), targets = (
                self.rules[pending[~is_terminal] - self.terminals].T,
                targets[~is_terminal],
            )
            pending = np.concatenate([left, right])
            targets = np.concatenate([targets, targets + lengths[left]])
        ids = expansions[concat_ranges(offsets[symbols], lengths[symbols])]
        return ids[start - self.marks[first_mark] : stop - self.marks[first_mark]]


def compress(ids: np.ndarray, n_terminals: int) -> Grammar:
    """Compress a sequence of token ids into a grammar. All ids must be below ``n_terminals``."""
    dtype = symbol_type(n_terminals)
    max_symbols = min(n_terminals + _MOST_RULES, np.iinfo(dtype).max + 1)
    symbols = ids.astype(dtype)
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(n_terminals, np.int64)
    rules_per_round = _FIRST_ROUND_RULES
    while len(lengths) < max_symbols and len(symbols) > _MIN_PAIR_FREQUENCY:
        pairs = np.ndarray(
            len(symbols) - 1,
            f"<u{2 * dtype.itemsize}",
            symbols,
            strides=symbols.strides,
        ).copy()
        frequent_pairs = _most_frequent_pairs(
            pairs, min(rules_per_round, max_symbols - len(lengths))
        )
        if not len(frequent_pairs):
            break
        selected_pairs, positions, pair_indices = _find_pair_occurrences(
            pairs, frequent_pairs
        )
        symbols[positions] = len(lengths) + pair_indices.astype(dtype)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[positions + 1] = False
        symbols = symbols.compress(keep_mask)
        new_rules = selected_pairs.view(dtype).reshape(-1, 2)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
        rules_per_round *= _ROUND_GROWTH
    offsets = sizes_to_offsets(lengths[symbols])
    marks = np.append(offsets[:-1:_SYMBOLS_PER_MARK], offsets[-1]).astype("<i8")
    return Grammar(
        n_terminals, rules, lengths[n_terminals:].astype("<u4"), symbols, marks
    )


def _most_frequent_pairs(pairs: np.ndarray, limit: int) -> np.ndarray:
    """Return the top ``limit`` pairs that meet the minimum frequency, in ascending order of frequency."""
    sorted_pairs = np.sort(pairs)
    repeats = sorted_pairs.compress(
        sorted_pairs[: 1 - _MIN_PAIR_FREQUENCY]
        == sorted_pairs[_MIN_PAIR_FREQUENCY - 1 :]
    )
    bounds = run_bounds(repeats)
    return repeats[bounds[np.argsort(np.diff(bounds), kind="stable")[-limit:]]]


def _find_pair_occurrences(
    pairs: np.ndarray, frequent_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs selected for replacement, the positions to replace, and the pair index at each position.

    On a hash collision, the less frequent pair is deferred to the next round. Within a run of overlapping
    occurrences, every other one is selected, starting from the left.
    """

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        bits = 8 * keys.itemsize
        return keys * keys.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits)) >> (
            bits - _TABLE_BITS
        )

    table = np.zeros(1 << _TABLE_BITS, np.uint16)
    np.maximum.at(
        table,
        hash_to_slots(frequent_pairs),
        np.arange(len(frequent_pairs), dtype=np.uint16),
    )
    selected_pairs = frequent_pairs[
        table[hash_to_slots(frequent_pairs)] == np.arange(len(frequent_pairs))
    ]
    table[:] = 0
    table[hash_to_slots(selected_pairs)] = np.arange(len(selected_pairs))
    pair_indices = table.take(hash_to_slots(pairs))
    positions = np.flatnonzero(selected_pairs.take(pair_indices) == pairs)
    run_starts = np.maximum.accumulate(positions * (np.diff(positions, prepend=-2) > 1))
    positions = positions.compress((positions - run_starts) & 1 == 0)
    return selected_pairs, positions, pair_indices[positions]
