"""Shingle sets, MinHash LSH bands, odd sketches, and near-duplicate clustering within a block.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) hashes the MinHash samples into a bitmap, each
flipping one bit. Samples that two sets share cancel in the XOR of their sketches, so its population
count measures only the few samples in which similar sets differ.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from gridframe.llm.arrays import (
    changes,
    list_sums,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from gridframe.llm.texts import Texts, window_hashes

# Maximum LSH false negative rate for a pair exactly at the threshold. It drops quickly above it.
_MISS_RATE = 1e-5
# Number of standard errors an estimate may fall below the threshold and still get an exact check.
_SLACK = 6


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes per text. The hashes of text i start at `offsets[i]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, width: int) -> "ShingleSets":
        """Build `width`-word shingles, ignoring ASCII case. Shorter non-blank texts yield one."""
        words = texts.lowered().words()
        padded_offsets = sizes_to_offsets(words.counts + width - 1)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = window_hashes(padded_hashes, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = changes(hashes) | changes(parent_indices(offsets))
        return cls(hashes[is_first], sizes_to_offsets(list_sums(is_first, offsets)))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a fingerprint of each set as two 64-bit integers."""
        hash_pairs = np.column_stack((self.hashes, mix64(self.hashes)))
        return list_sums(hash_pairs, self.offsets, np.uint64)


@dataclass(frozen=True)
class MinHash:
    """Detects near duplicates: shingle sets with a Jaccard similarity of at least `threshold`."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_samples: int = 256
    sketch_bits: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie in (0, 1], and shingle_words be positive"
            )
        if self.sketch_bits < 64 or self.sketch_bits % 64:
            raise ValueError("sketch_bits must be a positive multiple of 64")
        if self.miss_rate(1) > _MISS_RATE:
            raise ValueError(f"{self.n_samples} samples are too few for this threshold")

    def miss_rate(self, band_width: int) -> float:
        """Return the probability that a pair exactly at the threshold shares no LSH band."""
        return (1 - self.threshold**band_width) ** (self.n_samples // band_width)

    @property
    def band_width(self) -> int:
        """The largest (most selective) band width that meets the false negative rate target."""
        widths = range(1, self.n_samples + 1)
        return max(width for width in widths if self.miss_rate(width) <= _MISS_RATE)

    def samples(self, sets: ShingleSets) -> np.ndarray:
        """Compute MinHash signatures from `n_samples` permutations. Empty sets use minimum 0."""
        elements = (sets.hashes >> 32).astype(np.uint32) | 1
        factors = mix64(np.arange(self.n_samples)).astype(np.uint32) | 1
        non_empty = np.flatnonzero(sets.sizes)
        starts = sets.offsets[non_empty]
        min_hashes = [
            np.minimum.reduceat(elements * factor, starts) for factor in factors
        ]
        samples = np.zeros((len(sets.sizes), self.n_samples), np.uint64)
        samples[non_empty] = np.transpose(min_hashes)
        return mix64(samples << 32 | np.arange(self.n_samples, dtype=np.uint64))

    def bands(self, samples: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band for each signature."""
        width = self.band_width
        n_bands = self.n_samples // width
        return (
            samples[:, : n_bands * width]
            .reshape(len(samples), n_bands, width)
            .sum(axis=2)
        )

    def odd_sketches(self, samples: np.ndarray) -> np.ndarray:
        """Hash each signature into `sketch_bits` bins and pack their parities into 64-bit words."""
        bin_offsets = np.arange(len(samples))[:, None] * self.sketch_bits
        bins = bin_offsets + (samples % self.sketch_bits).astype(np.int64)
        parities = (
            np.bincount(bins.ravel(), minlength=len(samples) * self.sketch_bits) & 1
        )
        return np.packbits(parities).view(np.uint64).reshape(len(samples), -1)

    def estimates(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of one set to each of the others from odd sketches."""
        n_odd = np.bitwise_count(others ^ sketch).sum(axis=1)
        parity_bias = np.maximum(1 - 2 * n_odd / self.sketch_bits, 1e-300)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.n_samples) * np.log(parity_bias), 0
        )

    @property
    def least_estimate(self) -> float:
        """The lowest similarity estimate expected for a true near-duplicate pair."""
        return self.threshold - _SLACK * self._standard_error

    @property
    def _standard_error(self) -> float:
        """The standard error of an estimate at the threshold, from sampling and bit collisions."""
        load = 8 * self.n_samples * (1 - self.threshold) / self.sketch_bits
        collision_var = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.n_samples) ** 2
        )
        return math.sqrt(
            self.threshold * (1 - self.threshold) / self.n_samples + collision_var
        )

    def components(
        self,
        texts: Texts,
        bands: np.ndarray,
        sketches: np.ndarray,
        n_probes: int,
        skip: int = 0,
    ) -> np.ndarray:
        """Label each text with the lowest index in its connected component of verified matches.

        Each of the first `n_probes` texts is compared with later texts, from index `skip` on, that
        are not already in its component. A match must share an LSH band, pass the sketch filter,
        and have an exact Jaccard similarity that meets the threshold.
        """
        sets = ShingleSets.of(texts, self.shingle_words)
        sizes = sets.sizes
        differences = _SymmetricDifferences(sets)
        threshold = Fraction(self.threshold).limit_denominator()
        min_estimate = self.least_estimate
        by_band = np.ascontiguousarray(bands.T)
        labels = np.arange(len(texts))
        for probe in range(n_probes):
            start = max(probe + 1, skip)
            shares_band = (by_band[:, start:] == by_band[:, [probe]]).any(axis=0)
            others = start + np.flatnonzero(
                shares_band & (labels[start:] != labels[probe])
            )
            others = others[
                self.estimates(sketches[probe], sketches[others]) >= min_estimate
            ]
            if len(others):
                total_size = sizes[probe] + sizes[others]
                diff_size = differences.of(probe, others)
                overlap = total_size - diff_size
                union = total_size + diff_size
                matches = others[
                    threshold.denominator * overlap >= threshold.numerator * union
                ]
                should_merge = np.zeros(len(labels), bool)
                should_merge[labels[np.append(matches, probe)]] = True
                labels[should_merge[labels]] = should_merge.argmax()
        return labels


class _SymmetricDifferences:
    """Computes exact symmetric difference sizes between shingle sets.

    Toggling a shingle in every set leaves these sizes unchanged. Toggling the shingles found in a
    majority of sets reduces each near duplicate to its edits, which keeps the inverted index small.
    """

    def __init__(self, sets: ShingleSets):
        n_sets = len(sets.sizes)
        set_ids = parent_indices(sets.offsets)
        _, shingles, counts = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        is_common = 2 * counts > n_sets
        common_shingles = np.flatnonzero(is_common)
        common_mask = is_common[shingles]
        is_missing = np.ones((n_sets, len(common_shingles)), bool)
        is_missing[
            set_ids[common_mask], (np.cumsum(is_common) - 1)[shingles[common_mask]]
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.concatenate((set_ids[~common_mask], missing_rows))
        shingles = np.concatenate(
            (shingles[~common_mask], common_shingles[missing_cols])
        )

        self._n_edits = np.bincount(set_ids, minlength=n_sets)
        self._edits = shingles[np.argsort(set_ids, kind="stable")]
        self._edit_offsets = sizes_to_offsets(self._n_edits)
        self._n_holders = np.bincount(shingles)
        self._holders = set_ids[np.argsort(shingles)]
        self._holder_offsets = sizes_to_offsets(self._n_holders)

    def of(self, probe: int, others: np.ndarray) -> np.ndarray:
        """Return the size of the symmetric difference between set `probe` and each of `others`."""
        edits = self._edits[self._edit_offsets[probe] : self._edit_offsets[probe + 1]]
        postings = self._holders[
            concat_ranges(self._holder_offsets[edits], self._n_holders[edits])
        ]
        n_shared = np.bincount(postings, minlength=len(self._n_edits))[others]
        return self._n_edits[probe] + self._n_edits[others] - 2 * n_shared
