"""Passage-level deduplication using content-defined chunking.

A rolling gear hash marks a chunk boundary wherever its top bits are zero (Xia et al., 2016).
Boundaries depend only on the immediately preceding bytes, so a passage is chunked the same way
regardless of its position or earlier insertions. Chunks are a few words long, so little is missed at
either end of a passage. Because such short chunks also repeat by chance, each digest covers the
following chunks too, up to the minimum passage length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.batches import sizes_to_offsets, iter_text_slices, split_text_batches
from churnlake.llm.tables import select_id_and_text, stored

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
_WINDOW = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
# The character-level fallback counts 2 ** 3 characters as one word to keep chunk sizes similar.
_WORD_BITS = 3
_COUNT_COLUMNS = ("n_chunks", "repeated_bytes", "removed_bytes")
_CLEANED_TYPE = pa.struct(
    [("text", pa.binary()), *((name, pa.int64()) for name in _COUNT_COLUMNS)]
)


@dataclass(frozen=True)
class ChunkedText:
    """A text's UTF-8 bytes, its chunk digests and the byte range each digest covers."""

    data: bytes
    n_chunks: int
    starts: list[int]
    ends: list[int]
    digests: list[int]


@dataclass(frozen=True)
class GearChunker:
    """Splits text before one in ``2 ** mask_bits`` words, into chunks of ``min_bytes`` to about ``max_bytes``.

    If ``max_words`` consecutive words have no cut point (e.g. very repetitive text), it splits at the lowest hash.
    Spans over ``max_bytes`` with no cut point (e.g. minified code or base64) fall back to character boundaries.
    Consecutive whole chunks can count as a duplicate passage once they reach ``passage_bytes`` bytes or
    ``passage_words`` whitespace-delimited words, whichever comes first.
    """

    mask_bits: int = 2
    max_words: int = 8
    min_bytes: int = 8
    max_bytes: int = 256
    passage_bytes: int = 128
    passage_words: int = 24

    def chunk(self, texts: pa.Array) -> Iterator[ChunkedText]:
        """Split each text into chunks and compute their digests. ``texts`` must not contain nulls."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Left-pad each text with spaces so its hashes are independent of the previous text.
        padding = b" " * _WINDOW
        offsets = (
            sizes_to_offsets(np.array([len(data) + _WINDOW for data in encoded]))
            + _WINDOW
        )
        buffer = np.frombuffer(padding + padding.join(encoded), np.uint8)
        precedes_word = (buffer[:-1] <= 0x20) & (buffer[1:] > 0x20)
        word_starts = np.flatnonzero(precedes_word) + 1
        points = self._cut_points(buffer, precedes_word, offsets)
        for data, offset, text_points in zip(
            encoded, offsets, np.split(points, np.searchsorted(points, offsets))[1:]
        ):
            boundaries = np.array(self._cuts(data, (text_points - offset).tolist()))
            words_before = np.searchsorted(word_starts, offset + boundaries)
            end_indices = np.minimum(
                np.searchsorted(boundaries, boundaries + self.passage_bytes),
                np.searchsorted(words_before, words_before + self.passage_words),
            )
            ends = boundaries[end_indices[end_indices < len(boundaries)]].tolist()
            starts = boundaries[: len(ends)].tolist()
            digests = [
                xxhash.xxh3_64_intdigest(data[start:end]) - 2**63
                for start, end in zip(starts, ends)
            ]
            yield ChunkedText(data, len(boundaries) - 1, starts, ends, digests)

    def _cut_points(
        self, data: np.ndarray, precedes_word: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Select cut points by rolling hash from word starts, falling back to character starts."""
        # Doubling the window four times vectorizes hash = (hash << 1) + gear[byte] over all bytes.
        hashes = _GEAR_TABLE[data]
        for width in (1, 2, 4, 8):
            hashes[width:] += hashes[:-width] << width
        # Scripts without spaces use characters of three or more bytes, so treat each as a word start.
        word_starts = np.flatnonzero(precedes_word | (data[1:] >= 0xE0)) + 1
        word_points = _chosen(
            word_starts, hashes, offsets, self.mask_bits, self.max_words
        )
        edges = np.concatenate([word_points, offsets, offsets - _WINDOW, [len(data)]])
        bounds = np.sort(edges[edges <= len(data)])
        gaps = np.diff(bounds)
        if gaps.max(initial=0) <= self.max_bytes:
            return word_points
        char_starts = np.flatnonzero(
            np.repeat(gaps > self.max_bytes, gaps)
            & (data > 0x20)
            & (data & 0xC0 != 0x80)
        )
        char_points = _chosen(
            char_starts,
            hashes,
            bounds,
            self.mask_bits + _WORD_BITS,
            self.max_words << _WORD_BITS,
        )
        return np.union1d(word_points, char_points)

    def _cuts(self, data: bytes, points: list[int]) -> list[int]:
        """Return a text's chunk boundaries, dropping or adding cut points to enforce the size limits."""
        boundaries, last, size = [0], 0, len(data)
        for point in [*points, size]:
            while point - last > self.max_bytes:
                last += self.max_bytes
                while last < point and data[last] & 0xC0 == 0x80:
                    last += 1
                boundaries.append(last)
            if point - last >= self.min_bytes or last < point == size:
                boundaries.append(last := point)
        return boundaries


def _chosen(
    starts: np.ndarray,
    hashes: np.ndarray,
    bounds: np.ndarray,
    mask_bits: int,
    window_size: int,
) -> np.ndarray:
    """Select starts whose hash has ``mask_bits`` leading zeros or is a sliding-window minimum between bounds."""
    start_hashes = hashes[starts - 1]
    span_indices = np.searchsorted(bounds, starts, side="right")
    is_cut_point = start_hashes >> max(_WINDOW - mask_bits, 0) == 0
    num_windows = max(len(starts) - window_size + 1, 0)
    shifts = [slice(offset, offset + num_windows) for offset in range(window_size)]
    window_min = reduce(np.minimum, (start_hashes[shift] for shift in shifts))
    is_same_span = span_indices[shifts[0]] == span_indices[shifts[-1]]
    for shift in shifts:
        is_cut_point[shift] |= is_same_span & (start_hashes[shift] == window_min)
    return starts[is_cut_point]


def remove_repeated_passages(
    documents: DataFrame,
    chunker: GearChunker = GearChunker(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that also occur earlier in the same document or in a document with a smaller id.

    Returns every row with ``n_chunks``, ``repeated_bytes`` (bytes in duplicated passages, including
    the first occurrence) and ``removed_bytes``. Null and empty texts are unchanged. Duplicate rows
    count as one document and get the same result. A row with a null id is only deduplicated
    against itself. Passages are compared by 64-bit digests, and removal never splits a character.
    """

    @F.arrow_udf(f"text binary, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}")
    def clean_texts(
        texts: pa.Array, first_seen: pa.Array, seen_before: pa.Array
    ) -> pa.Array:
        results = [pa.array([], _CLEANED_TYPE)]
        for rows in iter_text_slices(texts):
            inputs = zip(
                chunker.chunk(texts[rows]),
                _iter_digest_sets(first_seen[rows]),
                _iter_digest_sets(seen_before[rows]),
            )
            results.append(
                pa.array(
                    [_remove_repeated_chunks(*args) for args in inputs], _CLEANED_TYPE
                )
            )
        return pa.concat_arrays(results)

    records_df = documents.select(
        F.col(id_column).alias("id"), F.struct("*").alias("record")
    )
    text = F.col("record")[text_column]
    shared_digests_df = _find_shared_digests(
        select_id_and_text(documents, id_column, text_column), chunker
    )
    cleaned_df = records_df.join(shared_digests_df, "id", "left").select(
        "record",
        clean_texts(F.coalesce(text, F.lit("")), "first_here", "seen_before").alias(
            "cleaned"
        ),
    )
    columns = {
        name: F.col("record")[name] for name in documents.drop(*_COUNT_COLUMNS).columns
    }
    columns[text_column] = F.when(
        text.isNotNull(), F.col("cleaned.text").cast("string")
    )
    columns |= {name: F.col("cleaned")[name] for name in _COUNT_COLUMNS}
    return cleaned_df.select(*(column.alias(name) for name, column in columns.items()))


def _find_shared_digests(texts_df: DataFrame, chunker: GearChunker) -> DataFrame:
    """Collect the digests each ``id`` shares: in ``first_here`` if it is their lowest id, else in ``seen_before``."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            digests = [list(set(text.digests)) for text in chunker.chunk(batch["text"])]
            yield pa.record_batch(
                {"id": batch["id"], "digests": pa.array(digests, pa.list_(pa.int64()))}
            )

    digests_df = stored(
        texts_df.filter(F.col("id").isNotNull()).mapInArrow(
            compute_digests, "id long, digests array<long>"
        )
    )
    chunks_df = digests_df.select("id", F.explode("digests").alias("digest"))
    id_ranges_df = chunks_df.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    shared_df = chunks_df.join(
        stored(id_ranges_df.filter(F.col("first") < F.col("last")).drop("last")),
        "digest",
    )
    is_first = F.col("id") == F.col("first")
    return stored(
        shared_df.groupBy("id").agg(
            F.collect_set(F.when(is_first, F.col("digest"))).alias("first_here"),
            F.collect_set(F.when(~is_first, F.col("digest"))).alias("seen_before"),
        )
    )


def _iter_digest_sets(digest_lists: pa.ListArray) -> Iterator[set[int]]:
    return (
        set(digests.values.to_numpy().tolist()) if digests.is_valid else set()
        for digests in digest_lists
    )


def _remove_repeated_chunks(
    text: ChunkedText, first_seen: set[int], seen_before: set[int]
) -> tuple[bytes, int, int, int]:
    """Return one deduplicated text with its chunk count, repeated byte count and removed byte count."""
    if (
        not first_seen
        and not seen_before
        and len(set(text.digests)) == len(text.digests)
    ):
        return text.data, text.n_chunks, 0, 0
    is_repeated, is_removed = np.zeros((2, len(text.data)), bool)
    first_span_by_digest: dict[int, slice] = {}
    for digest, span in zip(text.digests, map(slice, text.starts, text.ends)):
        first_span = first_span_by_digest.setdefault(digest, span)
        if first_span is not span or digest in seen_before:
            is_removed[span] = is_repeated[first_span] = True
        elif digest in first_seen:
            is_repeated[span] = True
    cleaned = np.frombuffer(text.data, np.uint8)[~is_removed].tobytes()
    return (
        cleaned,
        text.n_chunks,
        np.count_nonzero(is_repeated | is_removed),
        len(text.data) - len(cleaned),
    )
