"""Parity sketches of shingle sets, used to bound Jaccard similarity.

Every shingle flips one bit of its set's sketch. Shared shingles cancel when two sketches are
XORed, so their Hamming distance is at most the size of the sets' symmetric difference. At
similarity ``t``, that size is at most ``(1 - t) / t`` times the smaller set's size, a bound called
the *allowance*. A sketch has more blocks than its allowance, so by the pigeonhole principle any
``allowance + 1`` of its blocks include one shared with a similar set.

The block count depends on set size: band ``b`` covers sizes with bit length ``b``. A pair is compared in
the band of its smaller set, so each set is also sketched in the lower bands that could contain a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from churnlake.llm.batches import find_run_starts
from churnlake.llm.shingles import HASH_MULTIPLIER, ShingleSets

_BLOCK_BITS = 16
_MIN_BLOCKS = 32
# Blocks per unit of allowance. The extra blocks let prefix filtering skip those containing only boilerplate.
_OVERPROVISION_FACTOR = 1.3


@dataclass(frozen=True)
class ParitySketcher:
    """Builds parity sketches to find pairs with Jaccard similarity of at least ``threshold``."""

    threshold: Fraction

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowest and highest band to sketch for each set size."""
        min_match_sizes = -(
            -sizes * self.threshold.numerator // self.threshold.denominator
        )
        return np.frexp(min_match_sizes)[1], np.frexp(sizes)[1]

    def block_keys(
        self, sets: ShingleSets
    ) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
        """For each band, yield the blocks' set indices and their ``key``, ``band`` and ``allowance`` columns.

        A key is the XOR of the full hashes assigned to a block, which avoids the collisions that the
        block's few bits would have in a large corpus. Empty blocks are omitted; the rare sets left
        with too few blocks for the pigeonhole principle all get the same extra sentinel key.
        """
        sizes, all_set_indices = sets.sizes, sets.owners
        min_bands, max_bands = self.bands(sizes)
        for band in range(1, int(max_bands.max(initial=0)) + 1):
            in_band = (min_bands <= band) & (band <= max_bands)
            if not in_band.any():
                continue
            shingle_mask = np.repeat(in_band, sizes)
            hashes = sets.hashes[shingle_mask]
            set_indices = all_set_indices[shingle_mask]
            starts = find_run_starts(set_indices, self._block_of(hashes, band))
            allowances = self._allowance(np.minimum(sizes, 2**band - 1))
            sparse_sets = np.flatnonzero(
                in_band
                & (np.bincount(set_indices[starts], minlength=len(sets)) <= allowances)
            )
            block_set_indices = np.concatenate([set_indices[starts], sparse_sets])
            keys = np.concatenate(
                [
                    np.bitwise_xor.reduceat(hashes, starts),
                    np.zeros(len(sparse_sets), np.uint64),
                ]
            )
            keys ^= np.uint64(band * int(HASH_MULTIPLIER) % 2**64)
            bands = np.full(len(keys), band, np.int32)
            yield block_set_indices, {
                "key": keys.view(np.int64),
                "band": bands,
                "allowance": allowances[block_set_indices],
            }

    def sketches(self, sets: ShingleSets, band: int) -> np.ndarray:
        """Return each set's parity sketch as a row of 64-bit words."""
        bits = (
            self._block_of(sets.hashes, band) * _BLOCK_BITS + sets.hashes % _BLOCK_BITS
        )
        words = np.zeros(
            (len(sets), -(-self._blocks(band) * _BLOCK_BITS // 64)), np.uint64
        )
        np.bitwise_xor.at(
            words,
            (sets.owners, (bits // 64).astype(np.int64)),
            np.uint64(1) << bits % 64,
        )
        return words

    def similar_pairs(
        self,
        sets: ShingleSets,
        band: int,
        probes: np.ndarray,
        labels: np.ndarray,
        merge: bool,
    ) -> Iterator[tuple[int, int, float]]:
        """Match the sets at ``probes`` against sets with other labels: filter by sketch, then verify exactly.

        With ``merge``, each match merges two labels, so only the pairs needed to connect the sets
        are verified and yielded.
        """
        sketches = self.sketches(sets, band)
        sizes = sets.sizes
        labels = labels.copy()
        pending = np.ones(len(sets), bool)
        for probe in probes:
            pending[probe] = False
            others = np.flatnonzero(pending & (labels != labels[probe]))
            hamming = np.bitwise_count(sketches[others] ^ sketches[probe]).sum(
                axis=1, dtype=np.int64
            )
            total_sizes = sizes[others] + sizes[probe]
            max_overlaps = (
                total_sizes - np.maximum(hamming, np.abs(sizes[others] - sizes[probe]))
            ) // 2
            candidates = others[self.is_similar(max_overlaps, total_sizes)]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                overlap = sets.overlap(probe, candidate)
                total_size = sizes[probe] + sizes[candidate]
                if self.is_similar(overlap, total_size):
                    yield probe, candidate, overlap / (total_size - overlap)
                    if merge:
                        labels[labels == labels[candidate]] = labels[probe]
                        candidates = candidates[labels[candidates] != labels[probe]]

    def is_similar(self, overlap, total_size):
        """Check whether two sets meet the threshold, given their overlap and summed sizes. Accepts numbers or columns."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    def within_allowance(self, n_differences, smaller_size):
        """Check whether ``n_differences`` is within the smaller set's allowance. Accepts numbers or columns."""
        return self.is_similar(smaller_size, 2 * smaller_size + n_differences)

    def _allowance(self, smaller_size):
        return (
            smaller_size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _blocks(self, band: int) -> int:
        return max(
            _MIN_BLOCKS, int(_OVERPROVISION_FACTOR * self._allowance(2**band - 1)) + 1
        )

    def _block_of(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Range-partition hashes into blocks, so each block is contiguous within a sorted set."""
        return (hashes >> 32) * self._blocks(band) >> 32
