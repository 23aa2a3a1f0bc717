"""Word shingling, MinHash signatures, and pairwise comparison of two blocks of texts."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sessionmill.llm.words import combine_hashes, hash_windows, hash_words
from sessionmill.llm.workers import sizes_to_offsets, slice_by_size

N_BANDS = 32
_VALUES_PER_ROUND = 32
_MIN_VALUES = 128
_SHINGLES_PER_PASS = 1024
_PAIRS_PER_PASS = 1 << 16


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold and false-negative tolerances for near-duplicate detection.

    Texts are compared as sets of lowercase shingles of ``shingle_words`` words. A shorter or empty
    text is a single shingle. LSH banding misses a pair at the threshold with probability at most
    ``band_miss_chance``. A candidate pair is pruned without verification once its posterior
    probability of reaching the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-8
    band_miss_chance: float = 5e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"Out of range: {self}")
        if self._miss_chance(1) > self.band_miss_chance:
            raise ValueError(f"{N_BANDS} bands would miss too many pairs for {self}")

    def _miss_chance(self, band_size: int) -> float:
        return (1 - self.threshold**band_size) ** N_BANDS

    @cached_property
    def band_values(self) -> int:
        """The largest band size whose miss rate at the threshold is within ``band_miss_chance``."""
        return max(
            n for n in range(1, 17) if self._miss_chance(n) <= self.band_miss_chance
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        n_values = max(_MIN_VALUES, N_BANDS * self.band_values)
        return (
            np.random.RandomState(0).randint(
                1 << 32, size=(2, n_values, 1), dtype=np.uint32
            )
            | 1
        )

    def posterior(self, n_equal: int, n_compared: int) -> float:
        """Return P(similarity >= threshold) given ``n_equal`` of ``n_compared`` MinHashes match.

        Under a uniform prior the similarity follows Beta(equal + 1, unequal + 1), whose upper tail
        is a binomial sum.
        """
        n, p = n_compared + 1, self.threshold
        return sum(
            math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(n_equal + 1)
        )

    @cached_property
    def least_equal(self) -> dict[int, int]:
        """The minimum matches to pass each pruning round, keyed by the values compared so far."""
        sample_sizes = range(
            _VALUES_PER_ROUND, self._permutations.shape[1] + 1, _VALUES_PER_ROUND
        )
        return {
            n: next(
                (
                    n_equal
                    for n_equal in range(n)
                    if self.posterior(n_equal, n) >= self.tolerance
                ),
                n,
            )
            for n in sample_sizes
        }

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingles as 64-bit hashes, including duplicates."""
        for batch_slice in slice_by_size(texts):
            words, offsets = hash_words(pc.utf8_lower(texts[batch_slice]))
            windows = hash_windows(words, self.shingle_words)
            for start, end in pairwise(offsets.tolist()):
                if end - start >= self.shingle_words:
                    yield windows[start : end - self.shingle_words + 1]
                else:
                    yield hash_windows(words[start:end], end - start)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        multipliers, increments = self._permutations
        hashes32 = (shingles ^ shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_PASS):
            permuted = multipliers * hashes32[start : start + _SHINGLES_PER_PASS]
            permuted += increments
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature band to an LSH bucket. Texts that share a bucket are candidates."""
        bands = signatures[:, : N_BANDS * self.band_values].reshape(
            len(signatures), -1, N_BANDS
        )
        return combine_hashes(*bands.swapaxes(0, 1), np.arange(N_BANDS)).view(np.int64)

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the row pairs that may still reach the threshold after all pruning rounds."""
        batches = [pairs[:0]]
        for start in range(0, len(pairs), _PAIRS_PER_PASS):
            candidates = pairs[start : start + _PAIRS_PER_PASS]
            n_equal = 0
            for n_compared, min_equal in self.least_equal.items():
                values = signatures[:, n_compared - _VALUES_PER_ROUND : n_compared]
                n_equal += np.count_nonzero(
                    values[candidates[:, 0]] == values[candidates[:, 1]], axis=1
                )
                candidates = candidates[n_equal >= min_equal]
                n_equal = n_equal[n_equal >= min_equal]
            batches.append(candidates)
        return np.concatenate(batches)

    def verify(self, shingles: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
        """Return the pairs whose exact Jaccard similarity reaches the threshold.

        ``pairs`` must be sorted by the first row index.
        """
        if not len(pairs):
            return pairs
        rows = np.unique(pairs).tolist()
        distinct = [sorted_unique(shingles[row]) for row in rows]
        vocabulary, codes = np.unique(np.concatenate(distinct), return_inverse=True)
        sizes = np.zeros(len(shingles), np.int64)
        sizes[rows] = [len(row_shingles) for row_shingles in distinct]
        shingle_sets = dict(zip(rows, np.split(codes, np.cumsum(sizes[rows])[:-1])))
        in_left = np.zeros(len(vocabulary), np.int32)
        left_rows, starts = np.unique(pairs[:, 0], return_index=True)
        overlaps = []
        for left, right_rows in zip(
            left_rows.tolist(), np.split(pairs[:, 1], starts[1:])
        ):
            in_left[shingle_sets[left]] = 1
            hits = in_left[
                np.concatenate([shingle_sets[right] for right in right_rows.tolist()])
            ]
            overlaps.append(
                np.add.reduceat(hits, sizes_to_offsets(sizes[right_rows])[:-1])
            )
            in_left[shingle_sets[left]] = 0
        n_shared = np.concatenate(overlaps)
        return pairs[n_shared / (sizes[pairs].sum(axis=1) - n_shared) >= self.threshold]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. The input must not be empty."""
    ordered = np.sort(values)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
