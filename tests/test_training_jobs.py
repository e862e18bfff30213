"""Test training runs, evaluation, weekly retraining and the model registry."""

import logging
import math

import pytest

from churnlake.ml.config import TrainingConfig
from churnlake.ml.store import ModelStore
from churnlake.operators.runs import replay_early_stopping
from churnlake.plans import training
from churnlake.schemas import FEATURE_NAMES
from churnlake.sources.files import load_table, read_csv, write_csv
from tests.helpers import collect_sorted_tuples

FAST_TRAINING_CONFIGS = [
    TrainingConfig.preset("logistic_regression"),
    TrainingConfig.preset("decision_tree"),
]


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


def test_training_run_logs_params_metrics_and_artifacts(
    spark, store, gold_file, tmp_path
):
    settings = "n_estimators = 9\nmax_depth = 3\nlearning_rate = 0.5\nstop_on = 'f1'\npatience = 2\ngamma = 0.1"
    (tmp_path / "model.toml").write_text(
        f"family = 'boost_best_f1'\n[settings]\n{settings}"
    )
    write_csv(spark.read.parquet(gold_file), str(tmp_path / "gold.csv"))
    result = training.train_from_file(
        store, tmp_path / "model.toml", str(tmp_path / "gold.csv")
    )

    [run], scored = store.runs().collect(), result.table.toPandas()
    holdout = scored[scored["split"] == "test"]
    assert (run["status"], run["params"]["max_depth"]) == ("FINISHED", "3")
    assert run["tags"]["settings_not_applied"] == "gamma"
    assert len(holdout) == run["metrics"]["test_rows"] == math.ceil(len(scored) / 5)
    assert run["metrics"]["test_accuracy"] == pytest.approx(
        (holdout["churned"] == holdout["prediction"]).mean()
    )
    assert sum(name.startswith("feature_importance/") for name in run["metrics"]) == 10

    def read_artifact(name):
        return spark.read.parquet(store.artifact(run["run_id"], name))

    assert sum(
        n for (n,) in collect_sorted_tuples(read_artifact("confusion_matrix"), "n")
    ) == len(holdout)
    assert read_artifact("roc_curve").count() == holdout["p_churn"].nunique()
    best_iter = run["metrics"]["best_iteration"]
    assert collect_sorted_tuples(
        read_artifact("learning_curve").where("is_best"), "iter"
    ) == [(best_iter,)]
    assert collect_sorted_tuples(
        replay_early_stopping(store.runs(), patience=2).where("metric = 'f1'"),
        "best_iter",
    ) == [(best_iter,)]


def test_evaluation_drops_unnamed_columns_and_writes_predictions(
    spark, store, gold_file, linear_model, tmp_path
):
    linear_model.save(store.artifact("first", "model"))
    labelled_df = spark.read.parquet(gold_file).withColumnRenamed(
        "spending_group", "Unnamed: 0"
    )
    write_csv(labelled_df, str(tmp_path / "labelled.csv"))
    eval_df = training.read_labelled(spark, str(tmp_path / "labelled.csv"))
    assert "Unnamed: 0" not in eval_df.columns
    thresholds = {"f1_score": 0.5, "unknown": 1}
    result = training.evaluate(
        store, "first", eval_df, str(tmp_path / "predictions.csv"), thresholds
    )

    predictions_df = read_csv(spark, str(tmp_path / "predictions.csv"))
    assert predictions_df.columns == [*FEATURE_NAMES, "churned", "prediction"]
    assert (
        result.table.first()["tp"]
        == predictions_df.where("churned = 1 AND prediction = 1").count()
    )
    [run] = store.runs().collect()
    assert run["tags"] == {
        "task": "model_evaluation",
        "source_run_id": "first",
        "validation_passed": "true",
    }
    assert (
        run["metrics"]["predicted_positives"]
        == predictions_df.where("prediction = 1").count()
    )


def test_models_are_resolved_by_alias_version_or_run_id(store):
    assert [store.register("m", run_id, "staging") for run_id in ("a", "b", "a")] == [
        1,
        2,
        1,
    ]
    store.set_alias("m", 1, "champion")
    assert [
        store.run_of(ref) for ref in ("@champion", "m@staging", "m@1", "x", "/x")
    ] == ["a", "b", "a", "x", None]
    with pytest.raises(LookupError):
        store.set_alias("m", 3, "champion")
    with pytest.raises(LookupError):
        store.load_model("other@champion")
    with pytest.raises(FileNotFoundError):
        store.load_model("@champion")
