"""Executor-side scoring and Shapley value computation for fitted trees on a single Arrow batch.

``trees`` maps ``feature``, ``threshold`` and ``value`` to arrays with one entry per node, ``children``
to two entries per node and ``roots`` to one per tree. A leaf is its own child. ``edges`` holds the sorted
thresholds of each feature, up to the last feature used in a split. The thresholds divide each feature
into bins, which are indexed consecutively across all features. Inputs have shape (rows, features).

This module is pickled by value and shipped with the task, so executors do not need the package
installed. It must therefore not import anything else from the package.
"""

import math
import operator
import sys
from collections.abc import Generator, Iterable, Iterator, Mapping
from functools import reduce
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Trees = Mapping[str, Any]
# Lookup table: per-bin offsets and Shapley values of shape (entries, features).
# An input row's entry index is the sum of its bins' offsets.
_Table = tuple[np.ndarray, np.ndarray]

# Up to this many features, there are fewer feature subsets than rows in a batch.
_TABULATED_FEATURES = 12
_LEAVES_PER_BLOCK = 32
_LINE_BITS = 16
# Computing one lookup table entry costs about as much as looking up this many rows.
_ROWS_PER_LINE = 20
# Small enough for the per-row sums to stay in the CPU cache while the tables are accumulated.
_TABLES_AT_ONCE, _ROWS_AT_ONCE = 16, 2048
# A leaf bitset is one 64-bit word. Above these feature or bin limits, tree traversal is cheaper.
_LEAVES_PER_SET = 64
_MOST_SET_FEATURES = 32
_MOST_SET_BINS = 2048
_MOST_SETS = 4_000_000


def as_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns into a NumPy matrix, converting nulls to NaN."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )


def build_leaf_bitsets(trees: Trees) -> dict[str, np.ndarray]:
    """Build the bitsets that let :func:`leaf_values` skip traversal of small trees (Lucchese et al. 2015).

    ``open_leaves`` holds, per bin and tree, the bitset of leaves reachable by a row in that bin.
    ``leaf_values`` holds each tree's leaf values, with a trailing 0 shared by all zero-valued leaves.
    Returns an empty dict if the trees are too large.
    """
    roots = trees["roots"]
    num_features = len(trees["edges"])
    num_bins = len(_get_bin_features(trees))
    too_many_nodes = np.any(
        np.diff(roots, append=len(trees["value"])) > 2 * _LEAVES_PER_SET
    )
    if (
        too_many_nodes
        or num_features > _MOST_SET_FEATURES
        or num_bins > _MOST_SET_BINS
        or num_bins * len(roots) > _MOST_SETS
    ):
        return {}
    bitsets = np.zeros((len(roots), num_bins), np.uint64)
    values = np.zeros((len(roots), _LEAVES_PER_SET + 1))
    bin_rows = _build_bin_representatives(trees, num_features)
    for tree in range(len(roots)):
        for leaf, (value, miss_masks) in enumerate(
            _iter_leaf_miss_masks({**trees, "roots": roots[[tree]]}, bin_rows)
        ):
            bitsets[tree] |= (miss_masks == 0) * np.uint64(1 << leaf)
            values[tree, leaf] = value
    return {"open_leaves": bitsets.T, "leaf_values": values}


def leaf_values(trees: Trees, inputs: np.ndarray) -> Iterator[np.ndarray]:
    """Yield one array per tree with the leaf value of each row. NaN takes the left branch."""
    return (
        _leaf_values_from_bitsets(trees, inputs)
        if "open_leaves" in trees
        else _values_by_walking(trees, inputs)
    )


def _leaf_values_from_bitsets(trees: Trees, inputs: np.ndarray) -> Iterator[np.ndarray]:
    """Look up each row's leaf value by intersecting the reachable-leaf bitsets of its bins."""
    bins = _bin_inputs(trees, np.fmax(inputs, -np.inf))
    chunks = np.array_split(bins, len(inputs) // _ROWS_AT_ONCE + 1, axis=1)
    for start in range(0, len(trees["roots"]), _TABLES_AT_ONCE):
        bitsets = np.ascontiguousarray(
            trees["open_leaves"][:, start : start + _TABLES_AT_ONCE]
        )
        leaf_masks = (
            reduce(operator.iand, (bitsets.take(bin_ids, axis=0) for bin_ids in chunk))
            for chunk in chunks
        )
        leaf_indices = np.concatenate(
            [np.bitwise_count(mask - np.uint64(1)) for mask in leaf_masks]
        )
        yield from map(np.take, trees["leaf_values"][start:], leaf_indices.T)


def _values_by_walking(trees: Trees, inputs: np.ndarray) -> Iterator[np.ndarray]:
    flat_inputs = inputs.ravel()
    row_starts = np.arange(len(inputs)) * inputs.shape[1]
    for root in trees["roots"]:
        nodes, parents = np.full(len(inputs), root), None
        while not np.array_equal(nodes, parents):
            goes_right = flat_inputs.take(
                row_starts + trees["feature"].take(nodes)
            ) > trees["threshold"].take(nodes)
            nodes, parents = trees["children"].take(2 * nodes + goes_right), nodes
        yield trees["value"].take(nodes)


def compute_loss_and_confusion(
    churned: np.ndarray, log_odds: np.ndarray
) -> tuple[float, int, int, int, int]:
    """Return the total log loss and the confusion counts ``tn, fp, fn, tp`` for boolean labels."""
    predicted = log_odds >= 0
    abs_log_odds = np.abs(log_odds)
    # Unlike logaddexp, these functions are SIMD-vectorized.
    loss = (
        np.log1p(np.exp(-abs_log_odds)) + abs_log_odds * (predicted != churned)
    ).sum()
    positives, predicted_positives, tp = map(
        np.count_nonzero, (churned, predicted, churned & predicted)
    )
    return (
        loss,
        len(churned) - positives - predicted_positives + tp,
        predicted_positives - tp,
        positives - tp,
        tp,
    )


def compute_shapley_values(
    trees: Trees, inputs: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute exact interventional Shapley values of the trees' summed output (Lundberg et al. 2020).

    A row's miss mask marks the features on which it fails a split on the path to a leaf. A hybrid of
    an input row and a background row reaches the leaf only if it takes every feature in the background
    row's miss mask from the input row, and vice versa. A row's result therefore depends only on its
    miss mask, and each mask is evaluated once per leaf. Neighbouring leaves partition the rows in
    similar ways, so their lookup tables are merged before any row is looked up.
    """
    values, (num_rows, num_features) = np.zeros(inputs.shape), inputs.shape
    if num_features > _TABULATED_FEATURES:
        for leaf_value, miss_masks in _iter_leaf_miss_masks(
            trees, np.vstack([inputs, background])
        ):
            unique_masks, mask_indices = np.unique(
                miss_masks[:num_rows], return_inverse=True
            )
            values += (
                leaf_value
                * _shapley_for_masks(unique_masks, miss_masks[num_rows:], num_features)[
                    mask_indices
                ]
            )
        return values
    bins = _bin_inputs(trees, inputs)
    # Sort for cache locality: rows that match on the features with the fewest bins read the same few entries.
    order = np.lexsort(bins[np.argsort([-len(edges) for edges in trees["edges"]])])
    bins = bins.take(order, axis=1)
    tables = _build_shapley_tables(
        trees, background, min(num_rows // _ROWS_PER_LINE, 1 << _LINE_BITS)
    )
    while block := list(islice(tables, _TABLES_AT_ONCE)):
        offsets = np.column_stack([offsets for offsets, _ in block]).astype(np.uint16)
        for start in range(0, num_rows, _ROWS_AT_ONCE):
            sums = values[start : start + _ROWS_AT_ONCE]
            chunk_bins = bins[:, start : start + _ROWS_AT_ONCE]
            for (_, table), entry_indices in zip(
                block, offsets.take(chunk_bins, axis=0).sum(axis=0, dtype=np.uint16).T
            ):
                sums += table.take(entry_indices, axis=0)
    return values[order.argsort()]


def _bin_inputs(trees: Trees, inputs: np.ndarray) -> np.ndarray:
    """Return the global bin indices of the inputs, with shape (features, rows)."""
    bin_starts = np.cumsum([0, *(len(edges) + 1 for edges in trees["edges"])])
    return (
        np.array(list(map(np.searchsorted, trees["edges"], inputs.T)))
        + bin_starts[:-1, None]
    )


def _build_bin_representatives(trees: Trees, features: int) -> np.ndarray:
    """Build one row per bin, with a value in that bin and NaN for all other features."""
    upper_bounds = np.concatenate(
        [np.append(edges, np.inf) for edges in trees["edges"]]
    )
    return np.where(
        _get_bin_features(trees)[:, None] == np.arange(features),
        upper_bounds[:, None],
        np.nan,
    )


def _get_bin_features(trees: Trees) -> np.ndarray:
    return np.arange(len(trees["edges"])).repeat(
        [len(edges) + 1 for edges in trees["edges"]]
    )


def _build_shapley_tables(
    trees: Trees, background: np.ndarray, max_entries: int
) -> Iterator[_Table]:
    """Yield lookup tables covering each nonzero leaf once, merged bottom-up while they fit in ``max_entries``."""
    leaf_tables = _build_leaf_tables(trees, background)
    bin_features = _get_bin_features(trees)

    def merge_subtree(node: int) -> Generator[_Table, None, list[_Table]]:
        """Yield a subtree's completed tables and return the one that can still be merged, if any."""
        left, right = trees["children"][2 * node : 2 * node + 2].tolist()
        if left == node:
            return [next(leaf_tables)] if trees["value"][node] else []
        candidates = sorted(
            (yield from merge_subtree(right)) + (yield from merge_subtree(left)),
            key=lambda table: len(table[1]),
        )
        if len(candidates) == 2 and (
            merged := _merge_tables(*candidates, bin_features, max_entries)
        ):
            return [merged]
        yield from candidates[1:]
        return candidates[:1]

    for root in trees["roots"].tolist():
        remaining = yield from merge_subtree(root)
        yield from remaining


def _build_leaf_tables(trees: Trees, background: np.ndarray) -> Iterator[_Table]:
    num_rows, num_features = background.shape
    leaves = _iter_leaf_miss_masks(
        trees, np.vstack([background, _build_bin_representatives(trees, num_features)])
    )
    while block := list(islice(leaves, _LEAVES_PER_BLOCK)):
        values, masks = map(np.array, zip(*block))
        yield from zip(
            masks[:, num_rows:].astype(np.int64),
            _shapley_for_all_masks(values, masks[:, :num_rows], num_features),
        )


def _merge_tables(
    first: _Table, second: _Table, features: np.ndarray, max_entries: int
) -> _Table | None:
    """Return the sum of two lookup tables, or None if it would exceed ``max_entries``.

    ``features`` maps each bin to its feature. A feature's bins are grouped if neither table distinguishes them.
    """
    radix = 1 << _LINE_BITS
    keys = (features * radix + first[0]) * radix + second[0]
    group_keys, bin_groups = np.unique(keys, return_inverse=True)
    counts = np.bincount(group_keys // radix**2)
    if math.prod(counts.tolist()) > max_entries:
        return None
    starts = counts.cumsum() - counts
    packed_offsets = group_keys % radix**2
    packed_indices = 0
    for start, count in zip(starts.tolist(), counts.tolist()):
        packed_indices = (
            packed_offsets[start : start + count, None] + packed_indices
        ).ravel()
    values = first[1].take(packed_indices >> _LINE_BITS, axis=0)
    values += second[1].take(packed_indices & (radix - 1), axis=0)
    return (bin_groups - starts[features]) * (counts.cumprod() // counts)[
        features
    ], values


def _shapley_for_all_masks(
    values: np.ndarray, background_masks: np.ndarray, features: int
) -> Iterator[np.ndarray]:
    """Compute each leaf's Shapley values for every possible miss mask, using sums over subsets.

    The value of a coalition disjoint from a row's miss mask is the leaf value times the fraction of
    background rows whose miss masks the coalition covers.
    """
    subsets = np.arange(1 << features)
    mask_counts = np.zeros((len(subsets), len(values)))
    np.add.at(mask_counts, (background_masks, np.arange(len(values))[:, None]), 1)
    coalition_values = _sum_over_subsets(
        mask_counts * (values / background_masks.shape[1]), features
    )
    # Shapley weights by coalition size. The trailing 0 covers the full coalition and, at index -1, the empty one.
    weights = np.array(
        [1 / (features * math.comb(features - 1, size)) for size in range(features)]
        + [0]
    )
    sizes = np.bitwise_count(subsets).astype(int)[:, None]
    positive_terms = _sum_over_subsets(coalition_values * weights[sizes - 1], features)
    negative_terms = _sum_over_subsets(
        coalition_values * (weights[sizes - 1] + weights[sizes]), features
    )
    leave_one_out_masks = subsets[::-1, None] & ~(1 << np.arange(features))
    return (
        pos[::-1, None] - neg.take(leave_one_out_masks)
        for pos, neg in zip(positive_terms.T.copy(), negative_terms.T.copy())
    )


def _sum_over_subsets(table: np.ndarray, features: int) -> np.ndarray:
    for feature in range(features):
        halves = table.reshape(-1, 2, table.shape[1] << feature)
        halves[:, 1] += halves[:, 0]
    return table


def _shapley_for_masks(
    input_masks: np.ndarray, background_masks: np.ndarray, features: int
) -> np.ndarray:
    """Compute Shapley values of the given miss masks for a leaf of value 1, averaged over the background rows."""
    bits = 1 << np.arange(features)
    sizes = np.arange(features + 1)
    # shapley_weights[a, b] is the probability that a given one of `a` features is ordered last among them,
    # but before all of `b` other features.
    factorial = np.cumprod(np.maximum(np.arange(2.0 * features + 1), 1))
    shapley_weights = (
        (factorial[sizes - 1] * (sizes > 0))[:, None]
        * factorial[sizes]
        / factorial[sizes[:, None] + sizes]
    )
    input_bits = (input_masks[:, None] & bits) > 0
    background_bits = (background_masks[:, None] & bits) > 0
    input_sizes = input_bits.sum(axis=1)[:, None]
    background_sizes = background_bits.sum(axis=1)
    pair_weights = ((input_masks[:, None] & background_masks) == 0) / len(
        background_masks
    )
    gains = (
        pair_weights * shapley_weights[background_sizes, input_sizes]
    ) @ background_bits
    return (
        gains
        - (pair_weights * shapley_weights[input_sizes, background_sizes]).sum(
            axis=1, keepdims=True
        )
        * input_bits
    )


def _iter_leaf_miss_masks(
    trees: Trees, rows: np.ndarray
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each nonzero leaf's value and, per row, a bitmask of the features that exclude the row from that leaf.

    Each tree's leaves are visited from right to left. NaN never excludes a row from a leaf.
    """
    columns = rows.T.copy()
    mask_dtype = np.int16 if rows.shape[1] < 16 else np.int64
    stack = [
        (root, np.zeros(len(rows), mask_dtype)) for root in trees["roots"].tolist()
    ]
    while stack:
        node, miss_masks = stack.pop()
        left, right = trees["children"][2 * node : 2 * node + 2].tolist()
        if left != node:
            feature = int(trees["feature"][node])
            column = columns[feature]
            threshold = trees["threshold"][node]
            bit = mask_dtype(1 << feature)
            stack += [
                (left, miss_masks | (column > threshold) * bit),
                (right, miss_masks | (column <= threshold) * bit),
            ]
        elif trees["value"][node]:
            yield trees["value"][node], miss_masks
