"""Test batch scoring with tree ensembles."""

import numpy as np
import pytest

from churnlake.ml import tree_batches
from churnlake.ml.trees import NODE_SCHEMA, TreeEnsemble
from churnlake.sources.storage import create_small_df


def generate_full_trees(spark, depths):
    """Generate random perfect binary trees of the given depths, including zero-valued and unreachable leaves."""
    rng, nodes = np.random.default_rng(1), []
    for tree_id, depth in enumerate(depths):
        for node_id in range(2 ** (depth + 1) - 1):
            split = (
                int(rng.integers(8)),
                float(rng.integers(3, 7)),
                2 * node_id + 1,
                2 * node_id + 2,
            )
            split = split if node_id < 2**depth - 1 else (-1, 0.0, -1, -1)
            value = 0.0 if tree_id % 2 and node_id % 5 == 0 else rng.normal()
            nodes.append(
                dict(zip(NODE_SCHEMA.names, (tree_id, node_id, *split, value, 0.0)))
            )
    return TreeEnsemble(
        create_small_df(spark, nodes, NODE_SCHEMA), gives_log_odds=True
    )._broadcast.value


@pytest.mark.parametrize("depths", [[0], [6, 6, 0, 1, 3] * 4])
def test_bitset_scoring_matches_traversal_for_small_trees(spark, monkeypatch, depths):
    trees = generate_full_trees(spark, depths)
    features = np.random.default_rng(2).choice(
        [*range(10), np.nan, np.inf, -np.inf], (5000, 9)
    )
    expected = list(tree_batches._values_by_walking(trees, features))
    monkeypatch.setattr(tree_batches, "_values_by_walking", None)
    assert np.array_equal(list(tree_batches.leaf_values(trees, features)), expected)


def test_trees_exceeding_bitset_capacity_fall_back_to_traversal(spark):
    assert tree_batches.build_leaf_bitsets(generate_full_trees(spark, [2, 7])) == {}


@pytest.mark.parametrize("log_odds", [-800.0, -40.0, -0.5, 0.0, 1e-9, 3.0, 40.0, 800.0])
@pytest.mark.parametrize("churned", [False, True])
def test_log_loss_and_confusion_counts_are_accurate_for_extreme_log_odds(
    churned, log_odds
):
    loss, *confusion_counts = tree_batches.compute_loss_and_confusion(
        np.full(3, churned), np.full(3, log_odds)
    )
    assert loss == pytest.approx(
        3 * np.logaddexp(0, -log_odds if churned else log_odds), rel=1e-14, abs=0
    )
    assert confusion_counts == [
        3 * (cell == 2 * churned + (log_odds >= 0)) for cell in range(4)
    ]
