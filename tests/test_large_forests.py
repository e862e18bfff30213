"""Tests for random forests whose trees are too large for Spark ML."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from churnlake.ml.config import TrainingConfig
from churnlake.ml.fitting import fit_model
from churnlake.ml.forest import grow_forest
from churnlake.ml.inputs import TrainingData
from tests.helpers import collect_sorted_tuples


def make_noisy_df(spark, num_rows):
    feature_exprs = (
        f"pmod(hash(id, {n}), {cardinality}) AS {name}"
        for n, (name, cardinality) in enumerate(zip("abc", (23, 11, 4)))
    )
    label_expr = "int(pmod(hash(id, 9), 60) < a + b * c / 2) AS churned"
    return (
        spark.range(num_rows)
        .selectExpr("id", *feature_exprs)
        .selectExpr("*", label_expr)
    )


def preset(family, **settings):
    return replace(
        TrainingConfig.preset(family, **settings), features=tuple("abc"), key="id"
    )


def scores(model, data):
    return np.array(collect_sorted_tuples(model.score(data.rows), "id", "p_churn"))[
        :, 1
    ]


@pytest.fixture(scope="module")
def data(spark):
    return TrainingData.prepare(
        make_noisy_df(spark, 3000), preset("random_forest"), holdout=False
    )


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_trees_match_spark_ml_without_sampling(data, monkeypatch, criterion):
    deterministic_params = {
        "bootstrap": False,
        "max_features": "all",
        "min_samples_leaf": 25,
    }
    config = preset(
        "random_forest", n_estimators=2, criterion=criterion, **deterministic_params
    )
    expected = fit_model(data, config)
    monkeypatch.setattr("churnlake.ml.fitting._MOST_SPARK_ML_LEAVES", 0)
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    actual = fit_model(data, config)
    assert scores(actual.model, data) == pytest.approx(scores(expected.model, data))
    assert dict(actual.model.ranked_features()) == pytest.approx(
        dict(expected.model.ranked_features())
    )
    assert actual.not_applied == expected.not_applied


def test_bootstrapped_trees_are_distinct_and_independent_of_group_size_and_partitioning(
    data,
):
    estimator = RandomForestClassifier(
        numTrees=2, maxDepth=20, minInstancesPerNode=4, seed=42
    )
    nodes = collect_sorted_tuples(grow_forest(data, estimator, [1.0, 2.0]))
    assert nodes == collect_sorted_tuples(
        grow_forest(
            replace(data, rows=data.rows.repartition(5)), estimator, [1.0, 2.0], 800
        )
    )
    assert [node[1:] for node in nodes if node[0] == 0] != [
        node[1:] for node in nodes if node[0] == 1
    ]
