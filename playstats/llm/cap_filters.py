"""Spherical-cap filters built from random product codes.

A filter is a direction; a unit vector passes it if their inner product exceeds the cap height. Similar vectors
tend to pass the same filters. A product code's directions are all concatenations of one random codeword per
block of coordinates, so billions of directions need only a few hundred inner products, and the filters a vector
passes can be enumerated without testing the rest (Becker, Ducas, Gama and Laarhoven, "New directions in nearest
neighbor searching with applications to lattice sieving", 2016).
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from playstats.llm.batches import sizes_to_offsets, concat_ranges

# Expected number of filters a vector passes per code.
_PASSED_PER_CODE = 2
# Enough directions per vector that unrelated vectors rarely collide in a filter.
_DIRECTIONS_PER_VECTOR = 1000
_MOST_WORDS = 1024
_MIN_BLOCK_WIDTH = 16
_CALIBRATION_PAIRS = 2000
# Longer vectors are projected down to this many dimensions, which shifts a cosine of 0.93 by about +/-0.01.
_MAX_DIMENSIONS = 128


class ProductCode(NamedTuple):
    """A random product code. ``words[:, block, word]`` is a block's codeword, rotated back into the input space."""

    words: np.ndarray

    @classmethod
    def draw(
        cls,
        rng: np.random.Generator,
        dimensions: int,
        n_blocks: int,
        width: int,
        n_words: int,
    ) -> "ProductCode":
        rotation = np.linalg.qr(rng.standard_normal((n_blocks * width, dimensions)))[0]
        codebooks = normalize_rows(
            rng.standard_normal((n_blocks, n_words, width))
        ) / math.sqrt(n_blocks)
        rotated = codebooks @ rotation.reshape(n_blocks, width, dimensions)
        return cls(np.ascontiguousarray(rotated.transpose(2, 0, 1), np.float32))

    def list_decode(
        self, vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and direction id of every pair with an inner product of at least ``height``.

        A vector's slack is the margin by which its best direction exceeds the height. Block by block, each partial
        direction is extended with the codewords whose loss against the block's best fits in the remaining slack.
        """
        dimensions, n_blocks, n_words = self.words.shape
        products = (vectors @ self.words.reshape(dimensions, -1)).reshape(
            -1, n_blocks, n_words
        )
        block_max = products.max(axis=2)
        initial_slack = block_max.sum(axis=1) - np.float32(height)
        rows = np.arange(len(vectors))
        directions = np.zeros(len(vectors), np.int64)
        slack = initial_slack
        for block in range(n_blocks):
            within_slack = (
                products[:, block] >= (block_max[:, block] - initial_slack)[:, None]
            )
            candidate_rows, candidate_words = np.divmod(
                np.flatnonzero(within_slack), n_words
            )
            losses = (
                block_max[candidate_rows, block]
                - products[candidate_rows, block, candidate_words]
            )
            counts = np.bincount(candidate_rows, minlength=len(vectors))
            prefix_idx = np.repeat(np.arange(len(rows)), counts[rows])
            candidate_idx = concat_ranges(sizes_to_offsets(counts)[rows], counts[rows])
            slack = slack[prefix_idx] - losses[candidate_idx]
            prefix_idx = prefix_idx[slack >= 0]
            candidate_idx = candidate_idx[slack >= 0]
            slack = slack[slack >= 0]
            rows = rows[prefix_idx]
            directions = (
                directions[prefix_idx] * n_words + candidate_words[candidate_idx]
            )
        return rows, directions


class CapFilters:
    """Independent product codes, sized so that a pair at the threshold shares a filter with probability ``recall``.

    The number of directions scales with ``population``, which keeps random collisions per vector constant.
    Per-code recall is estimated on random pairs at exactly the threshold; more similar pairs have higher
    recall. Construction is deterministic, so the same arguments give the same filters in every task.

    Each code uses its own random projection of high-dimensional vectors, so the codes stay small and independent.
    """

    def __init__(
        self,
        dimensions: int,
        population: int,
        threshold: float,
        recall: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        n_chunks, dimensions = math.ceil(dimensions / _MAX_DIMENSIONS), min(
            dimensions, _MAX_DIMENSIONS
        )
        n_directions = max(population, 1) * _DIRECTIONS_PER_VECTOR
        n_blocks = math.ceil(math.log(n_directions, _MOST_WORDS))
        n_words = math.ceil(n_directions ** (1 / n_blocks))
        width = max(math.ceil(dimensions / n_blocks), _MIN_BLOCK_WIDTH)
        self.height = _cap_height(
            n_blocks * width, _PASSED_PER_CODE / n_words**n_blocks
        )
        code_recall = self._share_caught(
            ProductCode.draw(rng, n_blocks * width, n_blocks, width, n_words),
            threshold,
            rng,
        )
        n_codes = math.ceil(math.log1p(-recall) / math.log1p(-code_recall))
        self.codes = [
            ProductCode.draw(rng, dimensions, n_blocks, width, n_words)
            for _ in range(n_codes)
        ]
        self._signs = rng.choice(
            np.array([-1, 1], np.int8), (n_codes + 1, n_chunks, dimensions)
        )

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of the filters each unit vector passes, and the count per vector."""
        projections = self._views(vectors.astype(np.float32))
        decoded = [
            code.list_decode(projection, self.height)
            for code, projection in zip(self.codes, projections)
        ]
        rows = np.concatenate([rows for rows, _ in decoded])
        filters = np.concatenate(
            [
                directions * len(decoded) + code
                for code, (_, directions) in enumerate(decoded)
            ]
        )
        return filters[np.argsort(rows, kind="stable")], np.bincount(
            rows, minlength=len(vectors)
        )

    def _views(self, vectors: np.ndarray) -> Iterable[np.ndarray]:
        """Return the unit vectors for each code, projected down if they exceed ``_MAX_DIMENSIONS``.

        Random sign flips and a Hartley transform first spread each vector across all coordinates while preserving
        angles. Each projection then sums the vector's chunks with its own random signs.
        """
        _, n_chunks, dimensions = self._signs.shape
        if n_chunks == 1:
            return [vectors] * len(self.codes)
        spectrum = np.fft.fft(
            vectors * self._signs[0].ravel()[: vectors.shape[1]], n_chunks * dimensions
        )
        chunks = (spectrum.real - spectrum.imag).reshape(-1, n_chunks, dimensions)
        return (
            normalize_rows((chunks * signs).sum(axis=1)) for signs in self._signs[1:]
        )

    def _share_caught(
        self, code: ProductCode, threshold: float, rng: np.random.Generator
    ) -> float:
        """Estimate one code's recall for pairs at the threshold, minus two standard errors."""
        left, orthogonal = normalize_rows(
            rng.standard_normal((2, _CALIBRATION_PAIRS, len(code.words)))
        )
        orthogonal = normalize_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        decoded = (
            set(zip(*map(np.ndarray.tolist, code.list_decode(side, self.height))))
            for side in (left, right)
        )
        n_matched = len({row for row, _ in set.intersection(*decoded)})
        if n_matched < 10:
            raise ValueError(
                f"cap filters cannot find pairs as far apart as cosine {threshold} among so many vectors"
            )
        return (n_matched - 2 * math.sqrt(n_matched)) / _CALIBRATION_PAIRS


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each vector. Dividing by the largest magnitude first avoids overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _cap_height(dimensions: int, area_fraction: float) -> float:
    """Return the height above which a spherical cap covers ``area_fraction`` of the sphere."""
    heights = np.linspace(1, 0, 100_001)
    areas = np.cumsum((1 - heights**2) ** ((dimensions - 3) / 2))
    return float(heights[np.searchsorted(areas, 2 * area_fraction * areas[-1])])
