"""Tests for Shapley value computation on large datasets and forests."""

from unittest.mock import patch

import numpy as np
import pytest

from churnlake.ml import tree_batches
from churnlake.ml.fitting import fit_model
from churnlake.ml.inputs import TrainingData
from tests.test_large_forests import make_noisy_df, preset


@pytest.fixture(scope="module")
def forest(spark):
    config = preset("random_forest", n_estimators=3)
    return fit_model(
        TrainingData.prepare(make_noisy_df(spark, 3000), config, holdout=False), config
    ).model


def test_shapley_lookup_tables_group_leaves_and_match_per_leaf_values(forest):
    trees = forest.predictor._broadcast.value
    # Multiples of 0.5 put some rows exactly on a split threshold.
    features = np.random.default_rng(1).integers(-2, (48, 24, 10), (3000, 3)) / 2
    with patch.object(tree_batches, "_TABULATED_FEATURES", 0):
        per_leaf_values = tree_batches.compute_shapley_values(
            trees, features, features[:20]
        )
    assert tree_batches.compute_shapley_values(
        trees, features, features[:20]
    ) == pytest.approx(per_leaf_values, abs=1e-12)
    leaf_count = forest.predictor.nodes.filter("left < 0 AND value != 0").count()
    assert (
        3
        < len(list(tree_batches._build_shapley_tables(trees, features[:20], 300)))
        < leaf_count / 5
    )


def test_partitioning_rows_and_trees_preserves_attributions_with_duplicate_keys(
    spark, forest, monkeypatch
):
    df = make_noisy_df(spark, 60).selectExpr("nullif(id % 30, 0) AS id", *"abc")
    df = df.union(df)

    def collect_attributions():
        attributions_df = forest.explain(df, "id", background_size=120).orderBy(
            "id", "feature", "attribution"
        )
        return [row["attribution"] for row in attributions_df.collect()]

    expected = collect_attributions()
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)
    for name, limit in {
        "_LEAST_EXPLAINED_ROWS": 10,
        "_MOST_EXPLAINED_ROWS": 50,
        "_LEAST_EXPLAINED_NODES": 1,
    }.items():
        monkeypatch.setattr(f"churnlake.ml.trees.{name}", limit)
    assert [
        forest.predictor._blocks_and_shares(num_rows) for num_rows in (0, 120, 320)
    ] == [(1, 3), (3, 2), (12, 1)]
    assert len(expected) == 360 and collect_attributions() == pytest.approx(
        expected, abs=1e-12
    )
    assert forest.explain(df.filter("a < 0"), "id").collect() == []
