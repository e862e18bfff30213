"""Executor-side operations on binned rows for random forest training.

Rows are stored as a small-integer matrix with one column per sample. Axis 0 holds each feature's bin
index, followed by the label and the number of times the tree sampled the row. A node is identified by
its ``path``: 1 is the root, and the children of ``p`` are ``2p`` and ``2p + 1``. All randomness is
hash-based, so results do not depend on how work is assigned to tasks.

The module is pickled by value and sent to the executors, so it must import nothing else from the package.
"""

import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a node path to its split feature and the highest bin routed to the left child.
Splits = Mapping[int, tuple[int, int]]


@dataclass(frozen=True)
class GrowthConfig:
    """Training parameters shared by every tree in a forest."""

    thresholds: list[np.ndarray]
    class_weights: np.ndarray
    seed: int
    bootstrap: bool
    subsample: float
    tried_features: int
    criterion: str
    max_depth: int
    least_rows: int
    least_weight: float
    least_gain: float

    @property
    def bins(self) -> int:
        """The number of bins in a histogram."""
        return max(1, *map(len, self.thresholds)) + 1

    @property
    def cell_type(self) -> np.dtype:
        """The smallest integer dtype that can hold a bin index."""
        return np.min_scalar_type(self.bins)

    def samples(
        self, batch: pa.RecordBatch, trees: list[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree ID with its binned sample of a batch of row hashes, labels and inputs."""
        row_hashes, labels, *inputs = (column.to_numpy() for column in batch.columns)
        binned = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.thresholds, inputs)
        ]
        rows = np.array([*binned, labels, labels], self.cell_type)
        rate = self.subsample
        poisson_cdf = np.cumsum(
            [math.exp(-rate) * rate**k / math.factorial(k) for k in range(20)]
        )
        for tree in trees:
            counts = np.searchsorted(
                poisson_cdf if self.bootstrap else [1 - rate],
                draw_uniform(self.seed, tree, row_hashes),
                "right",
            )
            rows[-1] = counts
            yield tree, rows.compress(counts > 0, axis=1)

    def histograms(
        self,
        tree: int,
        paths: np.ndarray,
        rows: np.ndarray,
        row_idx: np.ndarray,
        node_idx: np.ndarray | int,
    ) -> np.ndarray:
        """Count the rows in ``row_idx`` by label, node, candidate feature and bin. ``node_idx`` indexes ``paths``."""
        bin_offsets = (
            rows[-2][row_idx].astype(np.int64) * len(paths) + node_idx
        ) * self.bins
        weights = rows[-1][row_idx].astype(float)
        size = 2 * len(paths) * self.bins
        starts = self._tried(tree, paths).T * rows.shape[1]
        counts = [
            np.bincount(
                bin_offsets + rows.take(start[node_idx] + row_idx), weights, size
            )
            for start in starts
        ]
        return np.stack(
            [histogram.reshape(2, len(paths), self.bins) for histogram in counts],
            axis=2,
        )

    def decide(
        self, tree: int, paths: np.ndarray, histograms: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Find each node's best split and its left and right row counts. Leaves have feature -1."""
        left = histograms.cumsum(axis=3)
        left, total = left[..., :-1], left[:, :, :1, -1:]
        weight, impurity = self._weight_and_impurity(total)
        gains = impurity
        is_valid = (paths < 2**self.max_depth)[:, None, None]
        for child in (left, total - left):
            child_weight, child_impurity = self._weight_and_impurity(child)
            gains = gains - child_impurity
            is_valid = (
                is_valid
                & (child[0] + child[1] >= self.least_rows)
                & (child_weight >= self.least_weight)
            )
        gains = (gains * is_valid).reshape(len(paths), -1)
        weight = weight.ravel()
        nodes = np.arange(len(paths))
        best = gains.argmax(axis=1)
        gain, (candidate_idx, last_bin) = gains[nodes, best], np.divmod(
            best, self.bins - 1
        )
        is_split = (gain > 1e-12 * weight) & (gain >= self.least_gain * weight)
        left_rows = left[:, nodes, candidate_idx, last_bin].sum(axis=0)
        return {
            "tree": np.full(len(paths), tree),
            "path": paths,
            "feature": np.where(
                is_split, self._tried(tree, paths)[nodes, candidate_idx], -1
            ),
            "last_bin": last_bin,
            "vote": self._vote(total).ravel(),
            "gain": gain,
            "left_rows": left_rows,
            "right_rows": total.sum(axis=0).ravel() - left_rows,
        }

    def subtree(
        self, tree: int, path: int, rows: np.ndarray
    ) -> Iterator[dict[str, np.ndarray]]:
        """Grow the subtree at ``path`` from all rows that reach it, yielding split decisions level by level."""
        paths = np.array([path])
        node_idx = np.zeros(rows.shape[1], np.int64)
        row_idx = np.arange(rows.shape[1])
        while len(paths):
            counts = (
                np.bincount(
                    2 * node_idx + rows[-2][row_idx], rows[-1][row_idx], 2 * len(paths)
                )
                .reshape(-1, 2)
                .T
            )
            can_split = (
                counts.all(axis=0)
                & (counts.sum(axis=0) >= 2 * self.least_rows)
                & (paths < 2**self.max_depth)
            )
            yield self._leaves(tree, paths[~can_split], counts[:, ~can_split])
            if not can_split.any():
                return
            active = can_split[node_idx]
            paths = paths[can_split]
            row_idx = row_idx[active]
            node_idx = (can_split.cumsum() - 1)[node_idx[active]]
            level = self.decide(
                tree, paths, self.histograms(tree, paths, rows, row_idx, node_idx)
            )
            yield level
            is_split = level["feature"] >= 0
            row_idx = row_idx[is_split[node_idx]]
            node_idx = node_idx[is_split[node_idx]]
            bins = rows.take(level["feature"][node_idx] * rows.shape[1] + row_idx)
            node_idx = (2 * is_split.cumsum() - 2)[node_idx] + (
                bins > level["last_bin"][node_idx]
            )
            paths = (2 * paths[is_split, None] + [0, 1]).ravel()

    def numbered(self, decisions: pa.Table) -> dict[str, np.ndarray]:
        """Number a tree's nodes in level order. As in Spark ML, subtrees that predict one class become leaves."""
        ordered = decisions.sort_by("path")
        nodes = {name: ordered[name].to_numpy() for name in ordered.column_names}
        is_split = nodes["feature"] >= 0
        parents = np.flatnonzero(is_split)
        class_masks = np.where(is_split, 0, 1 << (nodes["vote"] > 0.5))
        for _ in range(self.max_depth):
            class_masks[parents] = class_masks[1::2] | class_masks[2::2]
        keep_mask = np.append(True, np.repeat(class_masks[parents] == 3, 2))
        nodes, is_split = {
            name: values[keep_mask] for name, values in nodes.items()
        }, class_masks[keep_mask] == 3
        edges = np.array(
            [
                np.pad(thresholds, (0, self.bins - len(thresholds)))
                for thresholds in self.thresholds
            ]
        )
        return {
            "tree": nodes["tree"].astype(np.int32),
            "node": np.arange(len(is_split), dtype=np.int32),
            "feature": np.where(is_split, nodes["feature"], -1).astype(np.int32),
            "threshold": np.where(
                is_split, edges[nodes["feature"], nodes["last_bin"]], 0.0
            ),
            "left": np.where(is_split, 2 * is_split.cumsum() - 1, -1).astype(np.int32),
            "right": np.where(is_split, 2 * is_split.cumsum(), -1).astype(np.int32),
            "value": nodes["vote"],
            "gain": nodes["gain"] * is_split,
        }

    def unpacked(self, chunks: pa.Table) -> np.ndarray:
        """Decompress and concatenate chunks produced by :func:`pack_rows`."""
        sizes = chunks["size"].to_pylist()
        blobs = chunks["content"].to_pylist()
        arrays = (
            np.frombuffer(pa.decompress(blob, size, "zstd"), self.cell_type)
            for size, blob in zip(sizes, blobs)
        )
        return np.hstack(
            [array.reshape(len(self.thresholds) + 2, -1) for array in arrays]
        )

    def _leaves(
        self, tree: int, paths: np.ndarray, counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        constants = {
            "tree": tree,
            "feature": -1,
            "last_bin": 0,
            "gain": 0.0,
            "left_rows": 0.0,
            "right_rows": 0.0,
        }
        columns = {
            name: np.full(len(paths), value) for name, value in constants.items()
        }
        return columns | {"path": paths, "vote": self._vote(counts)}

    def _vote(self, counts: np.ndarray) -> np.ndarray:
        retained = counts[0] * self.class_weights[0]
        churned = counts[1] * self.class_weights[1]
        return churned / (retained + churned + sys.float_info.min)

    def _tried(self, tree: int, paths: np.ndarray) -> np.ndarray:
        return shuffle_features(self.seed, tree, paths, len(self.thresholds))[
            :, : self.tried_features
        ]

    def _weight_and_impurity(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight and the weighted impurity for the given class counts."""
        retained = counts[0] * self.class_weights[0]
        churned = counts[1] * self.class_weights[1]
        weight = retained + churned
        eps = sys.float_info.min
        if self.criterion == "gini":
            return weight, 2 * retained * churned / (weight + eps)
        return weight, -sum(
            w * np.log2(w / (weight + eps) + eps) for w in (retained, churned)
        )


def route_rows(
    rows: np.ndarray, splits: Splits, path: int = 1
) -> Iterator[tuple[int, np.ndarray]]:
    """Route rows through the splits, yielding each terminal node's path and the rows that reach it."""
    if path not in splits:
        yield path, rows
    elif rows.size:
        feature, last_bin = splits[path]
        goes_right = rows[feature] > last_bin
        yield from route_rows(rows.compress(~goes_right, axis=1), splits, 2 * path)
        yield from route_rows(rows.compress(goes_right, axis=1), splits, 2 * path + 1)


def pack_rows(rows: np.ndarray) -> dict[str, int | bytes]:
    """Compress rows into one record, since per-record shuffle overhead exceeds the size of a binned row."""
    return {
        "size": rows.nbytes,
        "content": pa.compress(rows.tobytes(), "zstd", asbytes=True),
    }


def draw_uniform(seed: int, tree: int, row_hashes: np.ndarray) -> np.ndarray:
    """Return a deterministic uniform value in [0, 1) for each row hash, salted by seed and tree."""
    return (_splitmix64(row_hashes.view(np.uint64) ^ _salt(seed, tree)) >> 11) / 2**53


def shuffle_features(
    seed: int, tree: int, paths: np.ndarray, n_features: int
) -> np.ndarray:
    """Return a seeded random permutation of the feature indices for each node."""
    node_hashes = _splitmix64(paths.astype(np.uint64) + _salt(seed, tree))
    return _splitmix64(
        node_hashes[:, None] + np.arange(n_features, dtype=np.uint64)
    ).argsort(axis=1)


def _salt(seed: int, tree: int) -> np.ndarray:
    return _splitmix64(
        _splitmix64(np.array([seed % 2**64], np.uint64)) + np.uint64(tree)
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each value with SplitMix64."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
