"""Spherical-cap filters from random product codes.

The construction follows Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving". A filter is a unit direction, and a unit vector passes it when their inner product
reaches a threshold, the cap height. Similar vectors tend to pass the same filters, while unrelated ones rarely do.

A product code rotates the space, splits the coordinates into blocks and samples a few random codewords per block. Each
combination of one codeword per block defines a direction. This gives millions of directions, yet the filters that a
vector passes can be enumerated from its inner products with the per-block codewords alone.
"""

import math
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from jetsieve.llm.arrays import concat_ranges

# Maximum dimensionality of the filters. Longer vectors are first reduced with a count sketch.
MAX_DIMENSIONS = 512

# Candidate (number of blocks, codewords per block) shapes, in increasing order of code size.
_CODE_SHAPES = [(2, n) for n in (1, 2, 4, 8, 16, 32, 64, 128, 256, 512)] + [
    (3, n) for n in (128, 192, 288, 432, 640)
]
# Shuffling a vector to one more bucket costs about as much as this many comparisons within the bucket.
_COMPARISONS_PER_BUCKET = 128
_NUM_TRIAL_PAIRS = 2_000
_SKETCH_BITS = 128


def count_sketch(matrix: np.ndarray, n_dimensions: int) -> np.ndarray:
    """Resize rows to ``n_dimensions`` by zero-padding them, or by summing their slices with random signs.

    The sum is a count sketch. It runs in linear time and changes a high cosine similarity by well under 0.01.
    """
    signs = np.random.default_rng(0).choice([-1.0, 1.0], matrix.shape[1])
    padded = np.pad(matrix * signs, ((0, 0), (0, -matrix.shape[1] % n_dimensions)))
    sketch = padded.reshape(len(matrix), -1, n_dimensions).sum(axis=1)
    sketch[~sketch.any(axis=1), 0] = 1
    return sketch


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def _cap_area_fraction(height: float, n_dimensions: int) -> float:
    """Return the fraction of the unit sphere whose inner product with a fixed direction is at least ``height``."""
    angles = np.linspace(0, np.pi, 20_000)
    density = np.sin(angles) ** (n_dimensions - 2)
    return density[np.cos(angles) >= height].sum() / density.sum()


class CapFilters(NamedTuple):
    """Independent product codes. ``words[code, block, word]`` is a codeword expressed in the unrotated space."""

    words: np.ndarray
    height: float

    @classmethod
    def design(
        cls,
        n_dimensions: int,
        min_cosine: float,
        n_vectors: int,
        recall: float = 0.98,
        n_codes: int = 16,
        seed: int = 0,
    ) -> "CapFilters":
        """Choose the lowest-cost codes for ``n_vectors`` such that a pair at ``min_cosine`` shares a filter with
        probability at least ``recall``. More similar pairs are missed far less often. Larger datasets get larger
        codes: each vector then passes more filters, but bucket sizes stay roughly constant.

        The height is calibrated on random pairs. No input data is needed: under random rotations, the collision
        probability of a pair depends only on its angle.
        """
        rng = np.random.default_rng(seed)
        best = None
        min_cost = math.inf
        left, orthogonal = normalize_rows(
            rng.standard_normal((2, _NUM_TRIAL_PAIRS, n_dimensions), np.float32)
        )
        orthogonal = normalize_rows(
            orthogonal - np.vecdot(orthogonal, left)[:, None] * left
        )
        right = min_cosine * left + (1 - min_cosine**2) ** 0.5 * orthogonal
        for n_blocks, n_words in _CODE_SHAPES:
            width = n_blocks * max(-(-n_dimensions // n_blocks), 2)
            codes = [
                _generate_random_code(rng, n_blocks, n_words, width)[..., :n_dimensions]
                for _ in range(n_codes)
            ]
            words = np.array(codes, np.float32)
            shared_heights = np.max(
                [_shared_cap_height(left, right, code) for code in words], axis=0
            )
            height = float(np.quantile(shared_heights, 1 - recall))
            cap_fraction = _cap_area_fraction(height, width)
            cost = (
                n_codes
                * n_words**n_blocks
                * cap_fraction
                * (1 + n_vectors * cap_fraction / _COMPARISONS_PER_BUCKET)
            )
            if (
                cost > 1.25 * min_cost
                and n_vectors * cap_fraction < _COMPARISONS_PER_BUCKET
            ):
                break
            if cost < min_cost:
                best, min_cost = cls(words, height), cost
        return best

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (row index, filter id) pairs for all filters that each unit vector passes. A vector that
        passes none falls back to its best filter, so a group of near-duplicates is never left without a bucket.

        Each block's codewords are tried in descending score order, and a partial combination is pruned once the best
        codewords of the remaining blocks can no longer bring it to the height. Every surviving one yields a match.
        """
        n_codes, n_blocks, n_words, n_dimensions = self.words.shape
        scores = (
            vectors.astype(np.float32) @ self.words.reshape(-1, n_dimensions).T
        ).reshape(-1, n_blocks, n_words)
        block_max = scores.max(axis=2)
        code_max = block_max.sum(axis=1, dtype=float).reshape(-1, n_codes)
        slack = (
            code_max - np.minimum(code_max.max(axis=1, keepdims=True), self.height)
        ).ravel()
        searches = np.flatnonzero(slack >= 0)
        losses = block_max[searches, :, None] - scores[searches]
        slack = slack[searches]
        search_idx = np.arange(len(searches))
        remaining_slack = slack
        filters = searches % n_codes
        for block in range(n_blocks):
            candidate_search, word_idx = np.nonzero(losses[:, block] <= slack[:, None])
            # Complex numbers sort by real part first, so a single binary search handles all vectors.
            candidates = candidate_search + 1j * losses[
                candidate_search, block, word_idx
            ].astype(float)
            order = np.argsort(candidates)
            starts = np.searchsorted(candidate_search, search_idx)
            counts = (
                np.searchsorted(
                    candidates[order], search_idx + 1j * remaining_slack, side="right"
                )
                - starts
            )
            selected = order[concat_ranges(starts, counts)]
            search_idx = candidate_search[selected]
            remaining_slack = remaining_slack.repeat(counts) - candidates[selected].imag
            filters = filters.repeat(counts) * n_words + word_idx[selected]
        rows = searches[search_idx] // n_codes
        order = np.lexsort((filters, rows))
        return rows[order], filters[order]


class SignSketch(NamedTuple):
    """A random-hyperplane (SimHash) signature. Its Hamming distance prunes most candidates in a bucket without
    needing their vectors (Ducas, "Shortest vector from lattice sieving: a few dimensions for free").
    """

    normals: np.ndarray

    @classmethod
    def design(cls, n_dimensions: int) -> "SignSketch":
        return cls(
            np.random.default_rng(1).standard_normal((n_dimensions, _SKETCH_BITS))
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.normals > 0, axis=1).view(np.int64)

    @staticmethod
    def max_distance(min_cosine: float, miss_rate: float = 1e-4) -> int:
        """Return the Hamming distance that a pair at ``min_cosine`` exceeds with probability below ``miss_rate``."""
        p = math.acos(min_cosine) / math.pi
        n = _SKETCH_BITS
        cdf = accumulate(
            math.comb(n, bits) * p**bits * (1 - p) ** (n - bits)
            for bits in range(n + 1)
        )
        return sum(probability < 1 - miss_rate for probability in cdf)


def _generate_random_code(
    rng: np.random.Generator, n_blocks: int, n_words: int, width: int
) -> np.ndarray:
    """Sample codewords on disjoint coordinate blocks, rotated by sign flips and Hartley transforms, not a matrix."""
    words = normalize_rows(
        rng.standard_normal((n_blocks, n_words, 1, width // n_blocks))
    )
    words = (words * np.eye(n_blocks)[:, None, :, None]).reshape(
        n_blocks, n_words, width
    ) / n_blocks**0.5
    for signs in rng.choice([-1, 1], (3, width)):
        spectrum = np.fft.fft(words * signs, norm="ortho")
        words = spectrum.real - spectrum.imag
    return words


def _shared_cap_height(
    left: np.ndarray, right: np.ndarray, code: np.ndarray
) -> np.ndarray:
    """For each pair, return the height at which both vectors pass the code's filter nearest to their midpoint."""
    nearest = sum(words[((left + right) @ words.T).argmax(axis=1)] for words in code)
    return np.minimum(np.vecdot(left, nearest), np.vecdot(right, nearest))
