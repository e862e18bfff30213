"""Score the tokens in a batch of texts and find the maximal-scoring segments."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnlake.llm.batches import sizes_to_offsets, find_run_starts

# Prefix lengths used as stems. Each word also counts towards its stems, so rare and unseen forms can be scored.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Sentinel weight marking a word as non-toxic, regardless of its stem weights.
NON_TOXIC_WEIGHT = -np.inf


class Segment(NamedTuple):
    """Token range ``[start, end)``, with the cumulative score before and after it."""

    start: int
    end: int
    before: float
    after: float


@dataclass(frozen=True)
class Tokens:
    """Lowercased alphanumeric tokens for a batch of texts, dictionary-encoded as indices into ``vocabulary``."""

    vocabulary: pa.Array
    indexes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts, splitting on whitespace first so the slower steps run once per distinct string."""
        whitespace_split = pc.ascii_split_whitespace(texts)
        raw_tokens = whitespace_split.flatten().dictionary_encode()
        parts = pc.split_pattern_regex(
            pc.utf8_lower(raw_tokens.dictionary), r"[^\pL\pM\pN]+"
        )
        words = pc.if_else(
            pc.equal(parts.flatten(), ""), None, parts.flatten()
        ).dictionary_encode()
        word_id_lists = pa.ListArray.from_arrays(parts.offsets, words.indices).take(
            raw_tokens.indices
        )
        word_ids = word_id_lists.flatten()
        text_indices = pc.list_parent_indices(whitespace_split).take(
            pc.list_parent_indices(word_id_lists)
        )
        return cls(
            words.dictionary,
            word_ids.drop_null().to_numpy(),
            text_indices.filter(word_ids.is_valid()).to_numpy(),
        )

    def terms(self) -> list[pa.Array]:
        """Return the vocabulary, then one array per stem length. Stems end in ``*`` and are null for shorter words."""
        lengths = pc.utf8_length(self.vocabulary)
        stems = (
            pc.if_else(
                pc.less(lengths, size),
                None,
                pc.utf8_replace_slice(self.vocabulary, size, 2**31 - 1, "*"),
            )
            for size in STEM_LENGTHS
        )
        return [self.vocabulary, *stems]

    def texts_with_word(self, classes: np.ndarray, class_count: int) -> np.ndarray:
        """Return the document frequency of each word in each class."""
        pairs = np.sort(self.owners << 32 | self.indexes)
        pairs = pairs[find_run_starts(pairs)]
        flat_indices = (pairs & 0xFFFFFFFF) * class_count + classes[pairs >> 32]
        return np.bincount(
            flat_indices, minlength=len(self.vocabulary) * class_count
        ).reshape(-1, class_count)


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Find all maximal-scoring segments, from left to right, in linear time (Ruzzo and Tompa, 1999)."""
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_indices = np.flatnonzero(scores > 0)
    segments: list[Segment] = []
    # For each segment, the index of the nearest preceding segment with a lower starting cumulative score.
    predecessors: list[int] = []
    for index, before, after in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        start, left = index, len(segments) - 1
        while True:
            while left >= 0 and segments[left].before >= before:
                left = predecessors[left]
            if left < 0 or segments[left].after >= after:
                break
            start = segments[left].start
            before = segments[left].before
            merge_index = left
            left = predecessors[merge_index]
            del segments[merge_index:], predecessors[merge_index:]
        segments.append(Segment(start, index + 1, before, after))
        predecessors.append(left)
    return segments


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of ``terms``, with one column of ``weights`` per model. The last row is for out-of-vocabulary tokens."""

    terms: pa.Array
    weights: np.ndarray

    def segments(
        self, texts: pa.Array, model_indices: np.ndarray
    ) -> Iterator[tuple[int, list[Segment]]]:
        """Yield each text's token count and maximal-scoring segments under its assigned model."""
        tokens = Tokens.of_texts(texts)
        terms = tokens.terms()
        term_rows = (
            pc.index_in(pa.concat_arrays(terms), self.terms)
            .fill_null(-1)
            .to_numpy()
            .reshape(len(terms), -1)
        )
        word_weights = np.where(
            self.weights[term_rows[0]] == NON_TOXIC_WEIGHT,
            self.weights[-1],
            self.weights[term_rows].max(axis=0),
        )
        scores = word_weights[tokens.indexes, model_indices[tokens.owners]]
        offsets = sizes_to_offsets(
            np.bincount(tokens.owners, minlength=len(texts))
        ).tolist()
        texts_with_positive_token = set(tokens.owners[scores > 0].tolist())
        for text_index, (start, end) in enumerate(zip(offsets, offsets[1:])):
            yield end - start, (
                find_maximal_segments(scores[start:end])
                if text_index in texts_with_positive_token
                else []
            )
