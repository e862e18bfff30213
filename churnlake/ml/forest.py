"""Train a random forest of large trees by grouping rows by the node they reach.

In Spark ML every task emits a histogram for every node. For a deep forest with millions of small
nodes, that costs far more than the rows themselves. Here only large nodes use aggregated histograms.
Once a node is small enough, its rows are shuffled to one group, which grows the whole subtree locally.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.ml.forest_batches import GrowthConfig, Splits, pack_rows, route_rows
from churnlake.ml.inputs import TrainingData
from churnlake.ml.trees import NODE_SCHEMA
from churnlake.operators.splits import draw
from churnlake.schemas import DOUBLE, LONG, struct
from churnlake.sources.storage import materialize, create_small_df

# Maximum number of sampled rows a node can have to be processed in a single group.
GROUP_ROWS = 100_000

_ROWS_PER_TASK = 20_000
_SAMPLED_ROWS_PER_TASK = 1_000_000
_DECISION_SCHEMA = struct(
    tree=LONG,
    path=LONG,
    feature=LONG,
    last_bin=LONG,
    vote=DOUBLE,
    gain=DOUBLE,
    left_rows=DOUBLE,
    right_rows=DOUBLE,
)


def grow_forest(
    data: TrainingData,
    forest: RandomForestClassifier,
    class_weights: Sequence[float],
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Fit a forest on all training rows using the estimator's parameters and return its node table.

    The result does not depend on partitioning or ``group_rows``.
    """
    spark = data.rows.sparkSession
    num_trees = forest.getNumTrees()
    train_df = prepare_tree_inputs(data, "train", forest.getSeed())
    config = _build_growth_config(train_df, data, forest, class_weights)
    train_df = train_df.repartition(math.ceil(data.train_size / _ROWS_PER_TASK), "lot")

    top_nodes = []
    splits = {tree: {} for tree in range(num_trees)}
    large_nodes = {(tree, 1) for tree in splits}
    leaves = set()
    while large_nodes:
        level_nodes = (
            _split_large_nodes(train_df, config, splits, large_nodes)
            .toArrow()
            .to_pylist()
        )
        large_nodes = set()
        top_nodes += level_nodes
        for node in level_nodes:
            tree, path = node["tree"], node["path"]
            if node["feature"] < 0:
                leaves.add((tree, path))
                continue
            splits[tree][path] = node["feature"], node["last_bin"]
            child_sizes = {
                2 * path: node["left_rows"],
                2 * path + 1: node["right_rows"],
            }
            large_nodes |= {
                (tree, child)
                for child, size in child_sizes.items()
                if size > group_rows
            }

    def assign_node_ids(decisions: pa.Table) -> pa.Table:
        return pa.table(config.numbered(decisions))

    # Spark sizes partitions by bytes, but this stage is CPU-bound: a megabyte of binned rows takes a second to split.
    num_partitions = math.ceil(num_trees * data.train_size / _SAMPLED_ROWS_PER_TASK)
    decisions_df = _grow_small_nodes(
        train_df, config, splits, leaves, num_partitions
    ).union(create_small_df(spark, top_nodes, _DECISION_SCHEMA))
    nodes_df = (
        decisions_df.drop("left_rows", "right_rows")
        .groupBy("tree")
        .applyInArrow(assign_node_ids, NODE_SCHEMA)
    )
    return materialize(nodes_df.withColumn("value", F.col("value") / num_trees))


def prepare_tree_inputs(data: TrainingData, split: str, seed: int) -> DataFrame:
    """Materialize one data split with each row's sampling hash (``lot``), label and encoded features."""
    row_hash = F.xxhash64(draw(data.key, seed), *data.encoder.inputs).alias("lot")
    encoded_df = data.encoder.encode(data.rows.filter(F.col("split") == split))
    return materialize(encoded_df.select(row_hash, "churned", *data.encoder.inputs))


def compute_bin_thresholds(df: DataFrame, bins: int) -> list[np.ndarray]:
    """Compute split candidates for each feature from :func:`prepare_tree_inputs`, using Spark ML's sample size."""
    if bins < 2:
        raise ValueError(f"A split needs at least two bins, not {bins}")
    sample = (
        df.orderBy("lot").limit(max(bins**2, 10_000)).drop("lot", "churned").toArrow()
    )
    return [_thresholds(column.to_numpy(), bins) for column in sample.columns]


def tried_features(strategy: str, num_features: int) -> int:
    """Return the feature subset size per node for a named strategy, a count or a fraction."""
    sqrt_size = math.sqrt(num_features)
    sizes = {
        "all": num_features,
        "auto": sqrt_size,
        "sqrt": sqrt_size,
        "log2": math.log2(num_features),
        "onethird": num_features / 3,
    }
    if strategy in sizes:
        return max(1, math.ceil(sizes[strategy]))
    return min(
        num_features,
        (
            int(strategy)
            if strategy.isdecimal()
            else math.ceil(float(strategy) * num_features)
        ),
    )


def _build_growth_config(
    df: DataFrame,
    data: TrainingData,
    forest: RandomForestClassifier,
    class_weights: Sequence[float],
) -> GrowthConfig:
    criterion = forest.getImpurity().lower()
    depth = forest.getMaxDepth()
    if criterion not in forest.supportedImpurities or not (
        0 <= depth <= 30 and 0 < forest.getSubsamplingRate() <= 1
    ):
        raise ValueError(
            "A forest needs the criterion gini or entropy, a depth of 0 to 30 and a subsample in (0, 1]"
        )
    total_weight = sum(
        class_weights[label] * size for label, size in data.class_sizes.items()
    )
    return GrowthConfig(
        thresholds=compute_bin_thresholds(df, forest.getMaxBins()),
        class_weights=np.array(class_weights),
        seed=forest.getSeed(),
        bootstrap=forest.getBootstrap(),
        subsample=forest.getSubsamplingRate(),
        tried_features=tried_features(
            forest.getFeatureSubsetStrategy().lower(), len(data.encoder.inputs)
        ),
        criterion=criterion,
        max_depth=depth,
        least_rows=forest.getMinInstancesPerNode(),
        least_weight=forest.getMinWeightFractionPerNode() * total_weight,
        least_gain=forest.getMinInfoGain(),
    )


def _thresholds(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between adjacent values: all if ``bins`` allows, else those nearest evenly spaced quantiles."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints
    positions = np.interp(
        np.arange(1, bins) * len(sample) / bins,
        counts.cumsum()[:-1],
        np.arange(len(midpoints)),
    )
    return midpoints[np.unique(positions.round().astype(int))]


def _split_large_nodes(
    df: DataFrame,
    config: GrowthConfig,
    splits: Mapping[int, Splits],
    large_nodes: set[tuple[int, int]],
) -> DataFrame:
    """Return each large node's split decision, based on per-partition histograms merged in a shuffle."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hists = {}
        for batch in batches:
            for tree, sample in config.samples(
                batch, sorted({tree for tree, _ in large_nodes})
            ):
                for path, node_rows in route_rows(sample, splits[tree]):
                    if (tree, path) in large_nodes:
                        counts = config.histograms(
                            tree,
                            np.array([path]),
                            node_rows,
                            np.arange(node_rows.shape[1]),
                            0,
                        )
                        hists[tree, path] = hists.get((tree, path), 0) + counts.ravel()
        if hists:
            yield pa.record_batch(
                [*map(list, zip(*hists)), list(hists.values())],
                ["tree", "path", "counts"],
            )

    def choose_split(partial_hists: pa.Table) -> pa.Table:
        counts = (
            partial_hists["counts"]
            .to_numpy()
            .sum()
            .reshape(2, 1, config.tried_features, config.bins)
        )
        return pa.table(
            config.decide(
                partial_hists["tree"][0].as_py(),
                partial_hists["path"].to_numpy()[:1],
                counts,
            )
        )

    histograms_df = df.mapInArrow(
        build_histograms, "tree long, path long, counts array<double>"
    )
    return histograms_df.groupBy("tree", "path").applyInArrow(
        choose_split, _DECISION_SCHEMA
    )


def _grow_small_nodes(
    df: DataFrame,
    config: GrowthConfig,
    splits: Mapping[int, Splits],
    leaves: set[tuple[int, int]],
    num_partitions: int,
) -> DataFrame:
    """Grow a subtree from each node that is neither split nor a known leaf, and return the split decisions."""

    def pack_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, sample in config.samples(batch, list(splits)):
                routed = [
                    (path, rows)
                    for path, rows in route_rows(sample, splits[tree])
                    if (tree, path) not in leaves
                ]
                if chunks := [
                    {"tree": tree, "path": path, **pack_rows(rows)}
                    for path, rows in routed
                    if rows.size
                ]:
                    yield pa.RecordBatch.from_pylist(chunks)

    def grow_subtree(chunks: pa.Table) -> pa.Table:
        levels = list(
            config.subtree(
                chunks["tree"][0].as_py(),
                chunks["path"][0].as_py(),
                config.unpacked(chunks),
            )
        )
        return pa.table(
            {
                name: np.concatenate([level[name] for level in levels])
                for name in _DECISION_SCHEMA.names
            }
        )

    packed_df = df.mapInArrow(
        pack_by_node, "tree long, path long, size long, content binary"
    )
    return (
        packed_df.repartition(num_partitions, "tree", "path")
        .groupBy("tree", "path")
        .applyInArrow(grow_subtree, _DECISION_SCHEMA)
    )
