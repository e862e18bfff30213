"""Tests for model training, persistence, scoring and explainability."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from churnlake.ml import tree_batches
from churnlake.ml.config import TrainingConfig
from churnlake.ml.fitting import fit_model, find_stopping_point
from churnlake.ml.inputs import TrainingData
from churnlake.ml.trees import (
    TreeEnsemble,
    extract_boosting_nodes,
    extract_voting_nodes,
)
from churnlake.operators import evaluation
from tests.helpers import assert_same_rows, records, table, collect_sorted_tuples

# Small ensembles that train in seconds; all other hyperparameters keep their defaults.
SMALL_MODEL_PARAMS = {
    "random_forest": {"n_estimators": 30, "max_depth": 8},
    "boost_fixed": {"n_estimators": 10},
    "boost_balanced": {"n_estimators": 10},
    "boost_best_f1": {"n_estimators": 10},
}
MIN_AUC = {"logistic_regression": 0.75, "decision_tree": 0.7}


@pytest.mark.parametrize(
    "estimator", [DecisionTreeClassifier, RandomForestClassifier, GBTClassifier]
)
def test_node_table_scores_match_spark_model(spark, training_data, estimator):
    input_cols = training_data.encoder.inputs
    df = training_data.encoder.encode(training_data.rows).withColumn(
        "features", array_to_vector(F.array(*input_cols))
    )
    is_gbt = estimator is GBTClassifier
    model = estimator(
        labelCol="churned", maxDepth=4, **({"maxIter": 4} if is_gbt else {})
    ).fit(df)
    tree_count = len(getattr(model, "treeWeights", [1]))
    nodes = (
        extract_boosting_nodes(spark, model)
        if is_gbt
        else extract_voting_nodes(spark, model, tree_count=tree_count)
    )
    ensemble = TreeEnsemble(nodes, gives_log_odds=is_gbt)
    probability = (
        1 / (1 + F.exp(-ensemble.output(input_cols)))
        if is_gbt
        else ensemble.output(input_cols)
    )
    diff_df = model.transform(df).select(
        F.abs(vector_to_array("probability")[1] - probability).alias("gap")
    )
    assert diff_df.agg(F.max("gap")).first()[0] < 1e-12


def test_random_forest_is_independent_of_partitioning(training_data):
    config = TrainingConfig.preset("random_forest", n_estimators=3, max_depth=4)
    repartitioned = replace(training_data, rows=training_data.rows.repartition(5))
    first, second = (
        fit_model(data, config).model.predictor.nodes
        for data in (training_data, repartitioned)
    )
    assert collect_sorted_tuples(first) == collect_sorted_tuples(second)


@pytest.fixture(scope="module")
def many_examples(spark):
    columns = [
        "id",
        "hash(id) AS a",
        "hash(id, 1) AS b",
        "int(hash(id, 2) % 4 = 0) AS churned",
    ]
    config = replace(
        TrainingConfig.preset("random_forest", n_estimators=1),
        features=("a", "b"),
        key="id",
    )
    return config, TrainingData.prepare(
        spark.range(60_000).selectExpr(*columns), config, holdout=False
    )


def test_random_forest_on_large_dataset_is_independent_of_parallelism(
    spark, many_examples, monkeypatch
):
    config, data = many_examples
    shallow_config = replace(config, settings={**config.settings, "max_depth": 4})
    node_tables = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        node_tables.append(
            collect_sorted_tuples(fit_model(data, shallow_config).model.predictor.nodes)
        )
    assert_same_rows(*node_tables)


def test_row_limit_preserves_class_ratio_and_oversized_forest_fails_fast(many_examples):
    config, data = many_examples
    sample = data.bounded(600, config.seed)
    assert (
        sample.train_size == 600
        and abs(sample.class_sizes[1] - data.class_sizes[1] / 100) < 1
    )
    assert fit_model(data, replace(config, max_train_rows=60)).fitted_rows == 60
    with pytest.raises(ValueError, match="lower max_train_rows"):
        fit_model(
            data, replace(config, settings={**config.settings, "n_estimators": 1000})
        )


def test_refits_once_with_max_iterations_when_initial_fit_is_too_short(
    training_data, monkeypatch
):
    max_iters = []
    set_max_iter = GBTClassifier.setMaxIter
    monkeypatch.setattr(
        GBTClassifier,
        "setMaxIter",
        lambda self, n: max_iters.append(n) or set_max_iter(self, n),
    )
    monkeypatch.setattr(
        "churnlake.ml.fitting._latest_likely_best", lambda rows, rate: 0
    )
    config = TrainingConfig.preset(
        "boost_balanced", n_estimators=9, patience=2, max_depth=2
    )
    assert (fit_model(training_data, config).early_stop.best_iter, max_iters) == (
        8,
        [2, 9],
    )


@pytest.mark.parametrize(
    ("merits", "expected"),
    [
        ([1, 2, 2, 1, 9], (1, 3)),
        ([1, 0, 2, 0], (2, None)),
        ([5], (0, None)),
        ([1, 1, 1], (0, 2)),
    ],
)
def test_patience_counts_from_first_best_iteration(merits, expected):
    assert find_stopping_point(merits, patience=2) == expected


@pytest.mark.parametrize(("metric", "sign"), [("logloss", -1), ("f1", 1)])
def test_early_stopping_keeps_best_holdout_iteration(training_data, metric, sign):
    config = TrainingConfig.preset(
        "boost_best_f1", stop_on=metric, patience=2, learning_rate=0.5, max_depth=4
    )
    result = fit_model(training_data, config)
    scores = [sign * point[metric] for point in result.early_stop.curve]
    best_iter = scores.index(max(scores))
    assert (result.early_stop.best_iter, len(scores)) == (best_iter, best_iter + 3)
    scored_df = result.model.score(training_data.rows.filter("split = 'test'"))
    f1 = evaluation.classification_metrics(scored_df).first()["f1_score"]
    logloss = evaluation.probability_metrics(evaluation.rank_scores(scored_df)).first()[
        "log_loss"
    ]
    assert tuple(result.early_stop.curve[best_iter]) == pytest.approx(
        (best_iter, f1, logloss)
    )


def test_scoring_accepts_unknown_categories_and_rejects_invalid_features(
    training_data, linear_model
):
    df = training_data.rows.limit(1)
    overrides = {
        "gender": F.lit("unseen"),
        "contract_length": F.lit(None).cast("string"),
        "total_spend": F.lit(1e300),
    }
    assert 0 <= linear_model.score(df.withColumns(overrides)).first()["p_churn"] <= 1
    assert (
        linear_model.score(df.withColumn("age", F.lit(math.nan))).first()["prediction"]
        is None
    )
    with pytest.raises(ValueError, match="age, gender"):
        linear_model.score(df.drop("gender", "age"))
    with pytest.raises(TypeError, match="age"):
        linear_model.score(df.withColumn("age", F.lit("old")))


def test_config_rejects_unknown_model_family(tmp_path):
    (tmp_path / "model.json").write_text('{"family": "oracle"}')
    with pytest.raises(ValueError, match="Unknown model family 'oracle'"):
        TrainingConfig.from_file(tmp_path / "model.json")


@pytest.fixture(scope="module")
def toy(spark):
    """Build a toy dataset to exercise support for arbitrary feature columns and binary label values."""
    rng = np.random.default_rng(0)
    rows = [
        (n, *rng.integers(0, 9, 2).tolist(), str(rng.choice(["p", "q", "r"])))
        for n in range(40)
    ]
    labelled_rows = [
        (*row, "left" if (row[1] > 4) ^ (row[2] > 2 and row[3] != "q") else "stayed")
        for row in rows
    ]
    config = TrainingConfig(
        "decision_tree", features=(), key="id", label="fate", classes=("stayed", "left")
    )
    df = table(spark, "id long, a long, b long, c string, fate string", labelled_rows)
    return rows, df, config, TrainingData.prepare(df, config, holdout=False)


@pytest.mark.parametrize(
    "family", ["logistic_regression", "decision_tree", "random_forest", "boost_fixed"]
)
def test_attributions_match_brute_force_shapley_values(spark, toy, family):
    rows, df, config, data = toy
    model = fit_model(
        data,
        replace(config, family=family, settings={"n_estimators": 3, "max_depth": 4}),
    ).model
    coalitions = [
        frozenset(subset)
        for size in range(4)
        for subset in combinations((1, 2, 3), size)
    ]
    masked_rows = [
        (
            row[0],
            coalition_id,
            *(row[i] if i in coalition else background_row[i] for i in (1, 2, 3)),
        )
        for row in rows[:5]
        for coalition_id, coalition in enumerate(coalitions)
        for background_row in rows
    ]
    p = F.col("p_churn")
    output = F.log(p / (1 - p)) if model.predictor.gives_log_odds else p
    scored_df = model.score(
        table(spark, "id long, coalition long, a long, b long, c string", masked_rows)
    )
    means = scored_df.groupBy("id", "coalition").agg(F.avg(output)).collect()
    values = {
        (key, coalitions[coalition_id]): mean for key, coalition_id, mean in means
    }

    attributions = records(
        model.explain(df, "id", background_size=len(rows)).filter("id < 5")
    )
    assert len(attributions) == 15
    for row in attributions:
        key, i = row["id"], "abc".index(row["feature"]) + 1
        terms = [
            (values[key, s | {i}] - values[key, s]) / (3 * math.comb(2, len(s)))
            for s in coalitions
            if i not in s
        ]
        expected = (sum(terms), values[key, coalitions[0]], values[key, coalitions[-1]])
        assert (
            row["attribution"],
            row["base_value"],
            row["model_output"],
        ) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("family", ["logistic_regression", "decision_tree"])
def test_single_class_produces_constant_model(toy, family):
    _, df, config, _ = toy
    data = TrainingData.prepare(df.filter("fate = 'stayed'"), config, holdout=False)
    model = fit_model(data, replace(config, family=family)).model
    assert set(collect_sorted_tuples(model.score(df), "p_churn", "prediction")) == {
        (0.0, 0)
    }
    assert model.ranked_features() == [("a", 0.0), ("b", 0.0), ("c", 0.0)]


def test_shapley_values_match_for_wide_and_narrow_inputs(toy):
    _, _, config, data = toy
    trees = fit_model(data, config).model.predictor._broadcast.value
    rows = np.random.default_rng(1).integers(0, 9, (30, 20)).astype(float)
    wide, narrow = (
        tree_batches.compute_shapley_values(trees, rows[:20, :width], rows[20:, :width])
        for width in (20, 3)
    )
    assert narrow.any() and wide == pytest.approx(np.pad(narrow, [(0, 0), (0, 17)]))
