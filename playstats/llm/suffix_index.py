"""An incremental suffix array index over one text shard, using the logarithmic method (Bentley and Saxe, 1980).

Suffixes are added in batches. Each batch is sorted into a suffix array, searched against every level for long
matches, and then added as a new level. Levels of similar size are merged, so there are O(log n) levels and each
suffix takes part in O(log n) merges.
"""

from typing import NamedTuple

import numpy as np

from playstats.llm.batches import run_bounds


class SuffixArray(NamedTuple):
    """Suffix start ``positions`` in lexicographic byte order, with the fixed-length prefix of each suffix."""

    positions: np.ndarray
    prefixes: np.ndarray

    def take(self, indices: np.ndarray) -> "SuffixArray":
        return SuffixArray(self.positions.take(indices), self.prefixes.take(indices))

    def in_order(self) -> "SuffixArray":
        """Stable-sort by prefix. NumPy's stable sort merges runs, so two sorted halves take linear time."""
        return self.take(np.argsort(self.prefixes, kind="stable"))

    def merged_with(self, other: "SuffixArray") -> "SuffixArray":
        return SuffixArray(*map(np.concatenate, zip(self, other))).in_order()


class SuffixIndex:
    """An index of the suffixes of ``text`` added so far. Two suffixes match if their first ``depth`` bytes are equal.

    Only the first of any matching suffixes is stored, so repeated passages use no additional memory.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.levels: list[SuffixArray] = []
        self._prefixes = np.ndarray(
            len(text) - depth + 1, f"S{depth}", text, strides=(1,)
        )

    def add(self, positions: np.ndarray) -> np.ndarray:
        """Index a batch of suffixes and return the position of each one's first-added match, which may be itself."""
        batch = SuffixArray(positions, self._prefixes[positions])
        order = np.argsort(batch.prefixes, kind="stable")
        batch = batch.take(order)
        bounds = run_bounds(batch.prefixes)
        batch = batch.take(bounds[:-1])
        first_positions = batch.positions.copy()
        unmatched = np.arange(len(first_positions))
        for level in self.levels:
            candidates = level.take(
                np.searchsorted(level.prefixes[:-1], batch.prefixes)
            )
            is_match = candidates.prefixes == batch.prefixes
            first_positions[unmatched[is_match]] = candidates.positions[is_match]
            batch = batch.take(np.flatnonzero(~is_match))
            unmatched = unmatched[~is_match]
        self._push(batch)
        result = np.empty_like(positions)
        result[order] = np.repeat(first_positions, np.diff(bounds))
        return result

    def _push(self, level: SuffixArray) -> None:
        while (
            self.levels
            and len(self.levels[-1].positions).bit_length()
            <= len(level.positions).bit_length()
        ):
            level = self.levels.pop().merged_with(level)
        if len(level.positions):
            self.levels.append(level)
