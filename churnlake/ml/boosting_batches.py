"""Executor-side gradient boosting operations on blocks of binned rows.

This module is pickled by value with each task, so any package module it imports must be pickled by value too.
"""

import gc
import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from churnlake.ml.forest_batches import draw_uniform
from churnlake.ml.tree_batches import compute_loss_and_confusion

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``bins`` indexed by feature and row, plus each row's ``lot`` (sampling hash), ``label`` and current ``log_odds``.
Block = Mapping[str, np.ndarray]
# Per-node arrays: ``feature``, ``last_bin`` (highest bin routed left), ``left`` child and ``value``.
# The right child is ``left + 1``. A leaf is marked by ``left`` pointing to itself.
Tree = Mapping[str, np.ndarray]

# Residuals are quantized to multiples of this unit, so their sums do not depend on summation order.
RESIDUAL_UNIT = 2.0**-24

# A GC-tracked object count above this is due to imported modules; one pass creates only a few hundred.
_MOST_SCANNED_OBJECTS = 10_000


def binned(
    batches: Iterator[pa.RecordBatch], thresholds: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch's features and serialize them with its sampling hashes and labels into one binary row."""
    for batch in batches:
        row_hashes, labels, *features = (column.to_numpy() for column in batch.columns)
        matrix = np.array(
            [labels, *map(np.searchsorted, thresholds, features)], np.int32
        )
        yield pa.record_batch(
            {"lots": [row_hashes.tobytes()], "cells": [matrix.T.tobytes()]}
        )


def as_blocks(records: Iterator[tuple[bytes, bytes]]) -> Iterator[Block]:
    """Combine a partition's :func:`binned` rows into one block. An empty partition yields nothing."""
    if records := list(records):
        row_hashes, matrix = (b"".join(parts) for parts in zip(*records))
        row_hashes = np.frombuffer(row_hashes, np.int64)
        matrix = np.frombuffer(matrix, np.int32).reshape(len(row_hashes), -1).T
        matrix = matrix.astype(np.min_scalar_type(matrix.max()), order="C")
        yield {
            "lot": row_hashes,
            "label": matrix[0].astype(np.int8),
            "bins": matrix[1:],
            "log_odds": np.zeros(len(row_hashes)),
        }


def next_round(
    block: Block, previous: Tree | None, number: int, seed: int, subsample: float
) -> Block:
    """Add the previous tree's predictions, then set the next tree's sample mask (``drawn``) and target ``residual``.

    As in Spark ML, the first tree fits the label encoded as -1 or 1. Later trees fit the negative
    gradient of twice the log loss with respect to half the log-odds.
    """
    log_odds = block["log_odds"]
    residual = 2.0 * block["label"] - 1
    if previous:
        log_odds = log_odds + _predict_leaf_values(block["bins"], previous)
        residual = 2 * (residual - np.tanh(log_odds / 2))
    quantized = np.rint(residual / RESIDUAL_UNIT).astype(np.int32)
    return {
        **block,
        "log_odds": log_odds,
        "residual": quantized,
        "drawn": draw_uniform(seed, number, block["lot"]) < subsample,
    }


def histograms(
    block: Block,
    tree: Tree,
    nodes: np.ndarray,
    bins: Sequence[int],
    class_weights: np.ndarray,
) -> tuple[int, bytes]:
    """Return compressed histograms of per-label counts and weighted residual sums for the sampled rows.

    Values are aggregated by node and bin, with the ``bins`` of all features concatenated in order.
    """
    _freeze_gc()
    rows_by_leaf = dict(
        _group_rows_by_leaf(block["bins"], tree, np.flatnonzero(block["drawn"]))
    )
    row_idx = np.concatenate([rows_by_leaf[node] for node in nodes])
    labels = block["label"].take(row_idx).astype(np.int64)
    residuals = np.rint(block["residual"].take(row_idx) * class_weights.take(labels))
    node_idx = np.arange(len(nodes)).repeat([len(rows_by_leaf[node]) for node in nodes])
    max_bins = max(bins)
    offsets = (labels * len(nodes) + node_idx) * max_bins
    size = 2 * len(nodes) * max_bins
    hists = []
    for feature_bins, num_bins in zip(block["bins"], bins):
        flat_idx = offsets + feature_bins.take(row_idx)
        counts, totals = (
            np.bincount(flat_idx, weights, size).reshape(2, -1, max_bins)
            for weights in (None, residuals)
        )
        hists.append(
            np.array(
                [*counts[..., :num_bins], totals[..., :num_bins].sum(axis=0)], np.int64
            )
        )
    return _compress_sums(np.concatenate(hists, axis=2))


def added(first: tuple[int, bytes], second: tuple[int, bytes]) -> tuple[int, bytes]:
    """Return the compressed sum of two :func:`histograms` results."""
    return _compress_sums(decompressed(first) + decompressed(second))


def decompressed(sums: tuple[int, bytes]) -> np.ndarray:
    """Decompress a :func:`histograms` result into a flat array."""
    byte_planes = np.frombuffer(
        pa.decompress(sums[1], sums[0], "zstd"), np.uint8
    ).reshape(8, -1)
    zigzag = byte_planes.T.ravel().view(np.int64)
    return (zigzag >> 1) ^ -(zigzag & 1)


def measured(block: Block, trees: Sequence[Tree]) -> Block:
    """Add each tree's predictions, recording the total loss and ``tn, fp, fn, tp`` after each in ``curve``."""
    churned = block["label"] == 1
    log_odds = block["log_odds"]
    curve = []
    for tree in trees:
        log_odds = log_odds + _predict_leaf_values(block["bins"], tree)
        curve.append(compute_loss_and_confusion(churned, log_odds))
    return {**block, "log_odds": log_odds, "curve": np.array(curve)}


def _predict_leaf_values(bins: np.ndarray, tree: Tree) -> np.ndarray:
    values = np.empty(bins.shape[1])
    for leaf, row_idx in _group_rows_by_leaf(bins, tree, np.arange(len(values))):
        values[row_idx] = tree["value"][leaf]
    return values


def _group_rows_by_leaf(
    bins: np.ndarray, tree: Tree, row_idx: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf with the subset of ``row_idx`` routed to it."""
    stack = [(0, row_idx)]
    while stack:
        node, row_idx = stack.pop()
        if (left := tree["left"][node]) == node:
            yield node, row_idx
        else:
            goes_right = bins[tree["feature"][node]].take(row_idx) > int(
                tree["last_bin"][node]
            )
            stack += [
                (left, row_idx.compress(~goes_right)),
                (left + 1, row_idx.compress(goes_right)),
            ]


def _freeze_gc() -> None:
    """Freeze long-lived objects: workers run GC after every task, and scanning modules is slower than a data pass."""
    if len(gc.get_objects()) > _MOST_SCANNED_OBJECTS:
        gc.collect()
        gc.freeze()


def _compress_sums(sums: np.ndarray) -> tuple[int, bytes]:
    """Compress with zstd after zigzag encoding and byte shuffling, which turn high bytes into long runs of zeros."""
    zigzag = (sums << 1) ^ (sums >> 63)
    return sums.nbytes, pa.compress(
        zigzag.ravel().view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )
