"""Fitted Spark ML tree models, stored as a node table.

Spark's native tree models are serialized into every task as Java objects, which for a deep forest
takes far longer than the scoring itself. They also cannot be truncated to their best iteration or
produce staged predictions. A node table is broadcast once as a few flat arrays and supports both.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.numeric import ratio_or_zero
from churnlake.ml.tree_batches import (
    as_matrix,
    build_leaf_bitsets,
    leaf_values,
    compute_loss_and_confusion,
    compute_shapley_values,
)
from churnlake.operators.evaluation import scores_from_confusion_matrix
from churnlake.schemas import DOUBLE, INT, LONG, struct
from churnlake.sources.storage import create_scratch_dir

NODE_SCHEMA = struct(
    tree=INT,
    node=INT,
    feature=INT,
    threshold=DOUBLE,
    left=INT,
    right=INT,
    value=DOUBLE,
    gain=DOUBLE,
)
# Maximum model size to broadcast for scoring; each node takes 40 bytes.
MAX_NODES = 25_000_000

_CURVE_SUMS_SCHEMA = struct(iter=INT, loss=DOUBLE, tn=LONG, fp=LONG, fn=LONG, tp=LONG)
# Each attribution task builds lookup tables for its trees up front, so give it many rows and, if cores are idle, fewer trees.
_LEAST_EXPLAINED_ROWS = 10_000
_MOST_EXPLAINED_ROWS = 400_000
_LEAST_EXPLAINED_NODES = 20_000


@dataclass(frozen=True)
class TreeEnsemble:
    """A tree ensemble whose leaf values sum to the churn probability or its log-odds.

    Node IDs are zero-based within each tree. A row goes ``left`` if its ``feature`` is at most
    ``threshold``. Leaf nodes have -1 for both children.
    """

    nodes: DataFrame
    gives_log_odds: bool

    kind = "trees"

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: dict[str, Any]
    ) -> "TreeEnsemble":
        """Load an ensemble from the node table and metadata produced by :meth:`save`."""
        return cls(spark.read.schema(NODE_SCHEMA).parquet(path), **metadata)

    def save(self, path: str) -> dict[str, Any]:
        """Write the node table as Parquet and return the ensemble's metadata."""
        self.nodes.write.parquet(path)
        return {"gives_log_odds": self.gives_log_odds}

    def up_to(self, last_tree: int) -> "TreeEnsemble":
        """Return the boosted ensemble truncated after the zero-based iteration ``last_tree``."""
        return replace(self, nodes=self.nodes.filter(F.col("tree") <= last_tree))

    def output(self, feature_cols: Sequence[str]) -> Column:
        """Return the sum of each row's leaf values across all trees."""
        broadcast_trees = self._broadcast

        @F.arrow_udf("double")
        def sum_leaf_values(*columns: pa.Array) -> pa.Array:
            return pa.array(sum(leaf_values(broadcast_trees.value, as_matrix(columns))))

        return sum_leaf_values(*feature_cols)

    def importances(self, num_features: int) -> list[float]:
        """Return each feature's normalized impurity decrease, or all zeros if there are no splits."""
        gains = dict(
            self.nodes.filter(F.col("left") >= 0)
            .groupBy("feature")
            .agg(F.sum("gain"))
            .collect()
        )
        total_gain = sum(gains.values()) or 1.0
        return [
            gains.get(feature_index, 0.0) / total_gain
            for feature_index in range(num_features)
        ]

    def with_attributions(
        self, df: DataFrame, feature_cols: Sequence[str], background: np.ndarray
    ) -> DataFrame:
        """Replace the feature columns with ``attributions``, the exact Shapley values of :meth:`output`.

        Values are computed against the ``background`` rows. ``df`` must be materialized and have a
        unique ``_row``. Each task processes one block of rows and one shard of the trees.
        """
        if len(feature_cols) > 62:
            raise ValueError("Trees can be explained for up to 62 features")
        broadcast_trees = self._broadcast
        passthrough_cols = df.drop(*feature_cols).columns
        num_blocks, num_shards = self._blocks_and_shares(df.count())

        def explain_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                block = pa.Table.from_batches(batches)
                shard = broadcast_trees.value | {
                    "roots": broadcast_trees.value["roots"][
                        block["_share"][0].as_py() :: num_shards
                    ]
                }
                shapley_values = compute_shapley_values(
                    shard, as_matrix(block.select(feature_cols).columns), background
                )
                result = pa.table(
                    [*block.select(passthrough_cols).columns, *shapley_values.T],
                    [*passthrough_cols, *feature_cols],
                )
                yield from result.to_batches()

        sharded_df = df.withColumn(
            "_share", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
        )
        sharded_df = sharded_df.repartitionById(
            num_blocks * num_shards,
            F.pmod(F.hash("_row"), F.lit(num_blocks)) * num_shards + F.col("_share"),
        )
        shapley_df = sharded_df.mapInArrow(
            explain_partition, df.select(*passthrough_cols, *feature_cols).schema
        )
        if num_shards > 1:
            shapley_df = shapley_df.groupBy(*passthrough_cols).agg(
                *(F.sum(name).alias(name) for name in feature_cols)
            )
        return shapley_df.select(
            *passthrough_cols, F.array(*feature_cols).alias("attributions")
        )

    def learning_curve(self, df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
        """Compute ``logloss`` and ``f1`` on labelled rows after each boosting iteration (``iter``) in one pass."""
        broadcast_trees = self._broadcast

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree_count = len(broadcast_trees.value["roots"])
            losses = np.zeros(tree_count)
            confusion_counts = np.zeros((4, tree_count), np.int64)
            for batch in batches:
                churned = batch.column(0).to_numpy() == 1
                log_odds = np.zeros(batch.num_rows)
                for tree_index, values in enumerate(
                    leaf_values(broadcast_trees.value, as_matrix(batch.columns[1:]))
                ):
                    log_odds += values
                    loss, *counts = compute_loss_and_confusion(churned, log_odds)
                    losses[tree_index] += loss
                    confusion_counts[:, tree_index] += counts
            yield pa.record_batch(
                [np.arange(tree_count, dtype=np.int32), losses, *confusion_counts],
                _CURVE_SUMS_SCHEMA.names,
            )

        partials_df = df.select("churned", *feature_cols).mapInArrow(
            compute_partial_sums, _CURVE_SUMS_SCHEMA
        )
        totals_df = partials_df.groupBy("iter").agg(
            *(F.sum(name).alias(name) for name in partials_df.columns[1:])
        )
        logloss = F.try_divide(
            "loss", F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
        )
        return totals_df.select(
            "iter",
            scores_from_confusion_matrix()["f1_score"].alias("f1"),
            logloss.alias("logloss"),
        )

    def _blocks_and_shares(self, num_rows: int) -> tuple[int, int]:
        """Choose the number of row blocks and tree shards that balances tasks across the available cores."""
        trees = self._broadcast.value
        num_cores = self.nodes.sparkSession.sparkContext.defaultParallelism
        min_blocks = num_rows // _MOST_EXPLAINED_ROWS + 1
        num_shards = max(
            1,
            min(
                num_cores // min_blocks,
                len(trees["roots"]),
                len(trees["value"]) // _LEAST_EXPLAINED_NODES,
            ),
        )
        return (
            min(
                math.ceil(min_blocks / num_cores) * num_cores // num_shards,
                num_rows // _LEAST_EXPLAINED_ROWS + 1,
            ),
            num_shards,
        )

    @cached_property
    def _broadcast(self) -> Broadcast:
        if (num_nodes := self.nodes.count()) > MAX_NODES:
            raise ValueError(
                f"The model has {num_nodes} nodes; limit its depth or leaf size to stay within {MAX_NODES}"
            )
        table = (
            self.nodes.drop("gain")
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        columns = {name: table[name].to_numpy() for name in table.column_names}
        node_indices = np.arange(num_nodes)
        root_indices = node_indices - columns["node"]
        children = [
            np.where(columns[side] < 0, node_indices, root_indices + columns[side])
            for side in ("left", "right")
        ]
        split_features = np.where(columns["left"] < 0, -1, columns["feature"])
        features = range(split_features.max(initial=0) + 1)
        arrays = {
            "feature": np.maximum(columns["feature"], 0).astype(np.int64),
            "threshold": columns["threshold"],
            "value": columns["value"],
            "children": np.column_stack(children).ravel(),
            "roots": np.unique(root_indices),
            "edges": [
                np.unique(columns["threshold"][split_features == feature])
                for feature in features
            ],
        }
        return self.nodes.sparkSession.sparkContext.broadcast(
            arrays | build_leaf_bitsets(arrays)
        )


def extract_voting_nodes(
    spark: SparkSession,
    model: DecisionTreeClassificationModel | RandomForestClassificationModel,
    tree_offset: int = 0,
    tree_count: int = 1,
) -> DataFrame:
    """Extract classification tree nodes, numbering trees from ``tree_offset`` in a forest of ``tree_count`` trees."""
    retained_count = F.col("impurityStats")[0]
    churned_count = F.col("impurityStats")[1]
    churn_probability = ratio_or_zero(churned_count, retained_count + churned_count)
    nodes_df = _export_model_nodes(
        spark,
        model,
        value=churn_probability / tree_count,
        weight=retained_count + churned_count,
    )
    return nodes_df.withColumn("tree", F.col("tree") + tree_offset)


def extract_boosting_nodes(
    spark: SparkSession, model: GBTClassificationModel
) -> DataFrame:
    """Extract boosted tree nodes. Spark applies no shrinkage to the first tree, and its margin is half the log-odds."""
    tree_weight = F.when(F.col("treeID") == 0, 1.0).otherwise(model.getStepSize())
    return _export_model_nodes(
        spark,
        model,
        value=2 * tree_weight * F.col("prediction"),
        weight=F.col("impurityStats")[0],
    )


def _export_model_nodes(
    spark: SparkSession, model: Any, value: Column, weight: Column
) -> DataFrame:
    """Save the model and read its nodes back from Parquet, since Spark ML does not expose them to Python."""
    path = f"{create_scratch_dir(spark, 'trees')}/model"
    model.write().session(spark).save(path)
    model_df = spark.read.parquet(f"{path}/data")
    model_df = (
        model_df.select("treeID", "nodeData.*")
        if "treeID" in model_df.columns
        else model_df.withColumn("treeID", F.lit(0))
    )
    threshold = F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0))
    gain = weight * F.col("gain")
    nodes_df = model_df.select(
        "treeID",
        "id",
        "split.featureIndex",
        threshold,
        "leftChild",
        "rightChild",
        value,
        gain,
    )
    return nodes_df.toDF(*NODE_SCHEMA.names)
