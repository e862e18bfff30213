"""Sets of word shingles, hashed to 64 bits, for one batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from churnlake.llm.batches import sizes_to_offsets, find_run_starts

# 2**64 divided by the golden ratio: an odd multiplier that mixes low bits into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored as a flat hash array with offsets, each set sorted in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        """Lowercase A-Z, split on ASCII whitespace and hash every window of ``shingle_size`` words.

        A shorter text produces a single shingle of all its words. A text with no words produces none.
        """
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.greater(pc.binary_length(token_lists.flatten()), 0)
        words = (
            token_lists.flatten()
            .cast(pa.large_binary())
            .filter(is_word)
            .dictionary_encode()
        )
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.indices.to_numpy()
        ]

        word_counts = np.bincount(text_indices, minlength=len(texts))
        remaining_words = np.cumsum(word_counts)[text_indices] - np.arange(
            len(text_indices)
        )
        hashes = np.zeros_like(word_hashes)
        for offset in range(shingle_size):
            hashes += np.roll(word_hashes, -offset) * (remaining_words > offset)
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> 32
        is_shingle_start = (
            remaining_words >= np.minimum(word_counts, shingle_size)[text_indices]
        )
        hashes = hashes[is_shingle_start]
        text_indices = text_indices[is_shingle_start]

        for text_hashes in np.split(hashes, find_run_starts(text_indices)):
            text_hashes.sort()
        distinct = find_run_starts(text_indices, hashes)
        return cls(
            hashes[distinct],
            sizes_to_offsets(np.bincount(text_indices[distinct], minlength=len(texts))),
        )

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "ShingleSets":
        """Build the sets from an ``array<long>`` column."""
        return cls(
            lists.flatten().to_numpy().view(np.uint64),
            sizes_to_offsets(pc.list_value_length(lists).to_numpy()),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the sets to an ``array<long>`` column."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.hashes.view(np.int64)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the set that each hash belongs to."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set for equality comparison."""
        return pa.array(
            [
                xxhash.xxh3_128_digest(self[index].tobytes())
                for index in range(len(self))
            ],
            pa.binary(),
        )

    def overlap(self, left_index: int, right_index: int) -> int:
        """Return the intersection size of two non-empty sets."""
        left, right = self[left_index], self[right_index]
        return int(
            np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]
