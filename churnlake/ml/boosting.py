"""Gradient boosting for large datasets, following the algorithm of Spark ML's ``GBTClassifier``.

``GBTClassifier`` processes each row as an object at every level of every tree, and needs the number
of rounds up front. Here the binned rows are cached in blocks on the executors, each level takes one
histogram aggregation, and training can continue until the holdout metric stops improving.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, Row

from churnlake.ml import boosting_batches as batches
from churnlake.ml.forest import (
    compute_bin_thresholds,
    prepare_tree_inputs,
    tried_features,
)
from churnlake.ml.forest_batches import shuffle_features
from churnlake.ml.inputs import TrainingData
from churnlake.ml.trees import NODE_SCHEMA, TreeEnsemble
from churnlake.sources import storage

BLOCK_ROWS = 125_000

_STEPS_PER_COPY = 20
# Above this many blocks, histograms are merged with treeReduce instead of collected directly.
_MOST_DIRECT_SUMS = 32


class _CachedBlocks:
    """An iteratively updated RDD of cached blocks, periodically saved to shared storage to truncate its lineage."""

    def __init__(
        self, rows: DataFrame, thresholds: Sequence[np.ndarray], block_rows: int
    ):
        self._folder = storage.create_scratch_dir(rows.sparkSession, "boosting")
        self._copies = storage.OwnFolders(rows.sparkSession, self._folder)
        self._steps = 0
        self._cached: list[RDD] = []
        num_partitions = math.ceil(rows.count() / block_rows)
        self._are_few = num_partitions <= _MOST_DIRECT_SUMS
        to_bins = partial(batches.binned, thresholds=thresholds)
        binned_df = rows.repartition(num_partitions, "lot").mapInArrow(
            to_bins, "lots binary, cells binary"
        )
        self._blocks = binned_df.rdd.mapPartitions(batches.as_blocks)

    def update(self, transform: Callable) -> None:
        self._blocks, self._steps = self._blocks.map(transform), self._steps + 1
        if self._steps % _STEPS_PER_COPY == 1:
            name = self._copies.new_name("blocks")
            self._blocks.saveAsPickleFile(f"{self._folder}/{name}", batchSize=1)
            self._copies.remove_all_but({name})
            self._blocks = self._blocks.context.pickleFile(
                f"{self._folder}/{name}", minPartitions=1
            )
        self._cached.append(self._blocks.cache())

    def subtotals(self, map_func: Callable, reduce_func: Callable) -> list:
        """Apply ``map_func`` to every block and return a short list of partial aggregates."""
        block_stats = self._blocks.map(map_func)
        subtotals = (
            block_stats.collect()
            if self._are_few
            else [block_stats.treeReduce(reduce_func)]
        )
        self.release(keep=1)
        return subtotals

    def release(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


class Boosting:
    """An incremental fit on all training rows, using an estimator's parameters. Close it to free executor memory.

    The resulting trees do not depend on partitioning or ``block_rows``.
    """

    def __init__(
        self,
        data: TrainingData,
        booster: GBTClassifier,
        class_weights: Sequence[float],
        block_rows: int = BLOCK_ROWS,
    ):
        rates = booster.getStepSize(), booster.getSubsamplingRate()
        if not (
            0 <= booster.getMaxDepth() <= 30 and all(0 < rate <= 1 for rate in rates)
        ):
            raise ValueError(
                "Boosting needs a depth of 0 to 30, and a learning rate and a subsample in (0, 1]"
            )
        train_df = prepare_tree_inputs(data, "train", booster.getSeed())
        self._data = data
        self._booster = booster
        self._block_rows = block_rows
        self._class_weights = np.array(class_weights)
        self._total_weight = sum(
            class_weights[label] * size for label, size in data.class_sizes.items()
        )
        self._thresholds = compute_bin_thresholds(train_df, booster.getMaxBins())
        self._bins = max(1, *map(len, self._thresholds)) + 1
        self._train = _CachedBlocks(train_df, self._thresholds, block_rows)
        self._holdout = None
        self._trees: list[batches.Tree] = []
        self._curve: list[Row] = []

    def grow_to(self, num_trees: int) -> None:
        """Continue training until the ensemble has ``num_trees`` trees."""
        sampling = {
            "seed": self._booster.getSeed(),
            "subsample": self._booster.getSubsamplingRate(),
        }
        for tree_id in range(len(self._trees), num_trees):
            previous = self._trees[-1] if tree_id else None
            self._train.update(
                partial(
                    batches.next_round, previous=previous, number=tree_id, **sampling
                )
            )
            self._trees.append(self._grow_tree(tree_id))

    def holdout_curve(self) -> list[Row]:
        """Return the holdout ``f1`` and ``logloss`` for each ``iter`` so far. Only new trees are evaluated."""
        if self._holdout is None:
            holdout_df = prepare_tree_inputs(
                self._data, "test", self._booster.getSeed()
            )
            self._holdout = _CachedBlocks(
                holdout_df, self._thresholds, self._block_rows
            )
        if new_trees := self._trees[len(self._curve) :]:
            self._holdout.update(partial(batches.measured, trees=new_trees))
            for loss, tn, fp, fn, tp in sum(
                self._holdout.subtotals(itemgetter("curve"), np.add)
            ).tolist():
                f1 = 2 * tp / max(2 * tp + fp + fn, 1)
                self._curve.append(
                    Row(
                        iter=len(self._curve), f1=f1, logloss=loss / (tn + fp + fn + tp)
                    )
                )
        return list(self._curve)

    def ensemble(self) -> TreeEnsemble:
        """Return the trees trained so far as a ``TreeEnsemble``."""
        records = []
        for tree_id, tree in enumerate(self._trees):
            columns = (
                tree[name].tolist()
                for name in ("feature", "last_bin", "left", "value", "gain")
            )
            for node, (feature, last_bin, left, value, gain) in enumerate(
                zip(*columns)
            ):
                split = (-1, 0.0, -1, -1)
                if left != node:
                    split = (
                        feature,
                        self._thresholds[feature][last_bin],
                        left,
                        left + 1,
                    )
                records.append(
                    dict(zip(NODE_SCHEMA.names, (tree_id, node, *split, value, gain)))
                )
        nodes_df = storage.create_small_df(
            self._data.rows.sparkSession, records, NODE_SCHEMA
        )
        return TreeEnsemble(storage.materialize(nodes_df), gives_log_odds=True)

    def close(self) -> None:
        """Unpersist the cached blocks."""
        for blocks in filter(None, (self._train, self._holdout)):
            blocks.release()

    def _grow_tree(self, number: int) -> batches.Tree:
        """Grow one tree. Only the smaller sibling is aggregated; the other's histogram is the parent's minus that."""
        # The first tree gets no shrinkage, and the trees fit half the log-odds.
        scale = 2 * (self._booster.getStepSize() if number else 1.0)
        max_depth = self._booster.getMaxDepth()
        level_nodes = np.array([0])
        hists = self._histograms({"left": level_nodes}, level_nodes)
        tree = self._leaves(level_nodes, hists[:, :, 0].sum(axis=2), scale)
        for levels_left in reversed(range(max_depth)):
            split_idx, splits, child_stats = self._best_splits(
                number, level_nodes, hists
            )
            if not len(split_idx):
                break
            parents = level_nodes[split_idx]
            level_nodes = len(tree["left"]) + np.arange(2 * len(split_idx))
            for name, values in (splits | {"left": level_nodes[::2]}).items():
                tree[name][parents] = values
            children = self._leaves(level_nodes, child_stats.reshape(3, -1), scale)
            tree = {
                name: np.concatenate([values, children[name]])
                for name, values in tree.items()
            }
            if levels_left:
                smaller_idx = 2 * np.arange(len(split_idx)) + child_stats[:2].sum(
                    axis=0
                ).argmin(axis=1)
                smaller_hists = self._histograms(tree, level_nodes[smaller_idx])
                hists = hists[:, split_idx].repeat(2, axis=1)
                hists[:, smaller_idx] = smaller_hists
                hists[:, smaller_idx ^ 1] -= smaller_hists
        return tree

    def _histograms(self, tree: batches.Tree, nodes: np.ndarray) -> np.ndarray:
        bins = [len(thresholds) + 1 for thresholds in self._thresholds]
        build_hists = partial(
            batches.histograms,
            tree=tree,
            nodes=nodes,
            bins=bins,
            class_weights=self._class_weights,
        )
        flat_hists = sum(
            map(batches.decompressed, self._train.subtotals(build_hists, batches.added))
        )
        hists = np.zeros((3, len(nodes), len(bins), self._bins), np.int64)
        hists[:, :, np.greater.outer(bins, range(self._bins))] = flat_hists.reshape(
            3, len(nodes), -1
        )
        return hists

    def _best_splits(
        self, number: int, nodes: np.ndarray, hists: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
        """Return the indices of splittable nodes, their best splits by variance reduction, and child statistics."""
        booster = self._booster
        num_features = len(self._thresholds)
        left_stats = hists.cumsum(axis=3)
        child_stats = np.stack([left_stats, left_stats[..., -1:] - left_stats], axis=4)
        weights, means = self._weights_and_means(child_stats)
        node_weights = np.maximum(weights[:, :1, :1].sum(axis=3), np.finfo(float).tiny)
        gains = (
            weights[..., 0]
            * weights[..., 1]
            / node_weights
            * (means[..., 0] - means[..., 1]) ** 2
        )
        ranks = shuffle_features(
            booster.getSeed(), number, nodes, num_features
        ).argsort(axis=1)
        is_candidate = ranks < tried_features(
            booster.getFeatureSubsetStrategy().lower(), num_features
        )
        has_min_size = (
            child_stats[0] + child_stats[1] >= booster.getMinInstancesPerNode()
        )
        has_min_size &= (
            weights >= booster.getMinWeightFractionPerNode() * self._total_weight
        )
        has_min_gain = (gains > 1e-14 * node_weights) & (
            gains >= booster.getMinInfoGain() * node_weights
        )
        gains = (
            gains * (is_candidate[..., None] & has_min_size.all(axis=3) & has_min_gain)
        ).reshape(len(nodes), -1)
        split_idx = np.flatnonzero(gains.max(axis=1) > 0)
        feature, last_bin = np.divmod(gains[split_idx].argmax(axis=1), self._bins)
        splits = {
            "feature": feature,
            "last_bin": last_bin,
            "gain": gains[split_idx].max(axis=1),
        }
        return split_idx, splits, child_stats[:, split_idx, feature, last_bin]

    def _leaves(
        self, nodes: np.ndarray, stats: np.ndarray, scale: float
    ) -> dict[str, np.ndarray]:
        defaults = {
            "feature": np.zeros_like(nodes),
            "last_bin": np.zeros_like(nodes),
            "gain": np.zeros(len(nodes)),
        }
        return defaults | {
            "left": nodes.copy(),
            "value": scale * self._weights_and_means(stats)[1],
        }

    def _weights_and_means(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = stats[0] * self._class_weights[0] + stats[1] * self._class_weights[1]
        return weights, stats[2] * batches.RESIDUAL_UNIT / np.maximum(
            weights, np.finfo(float).tiny
        )
