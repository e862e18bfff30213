"""Helpers for processing Arrow text batches with bounded memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-word and per-byte arrays take about 30 times the memory of the source text.
_SLICE_BYTES = 768 * 1024


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that each hold under 1 MB, excluding their first text. Texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start_indices = np.flatnonzero(
        np.diff(end_offsets // _SLICE_BYTES, prepend=-1)
    ).tolist()
    yield from map(slice, start_indices, [*start_indices[1:], len(texts)])
    # Python workers are reused across tasks and would otherwise retain Arrow's pooled memory.
    pa.default_memory_pool().release_unused()


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying :func:`iter_text_slices` to their ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row where any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in the flattened array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
