"""Train, evaluate and compare models, tracking each operation as a run."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.concurrency import run_concurrently
from churnlake.functions.features import outcome
from churnlake.ml.config import TrainingConfig
from churnlake.ml.fitting import EarlyStoppingResult, fit_model
from churnlake.ml.inputs import TrainingData
from churnlake.ml.model import ChurnModel
from churnlake.ml.store import ModelStore, Run
from churnlake.operators import evaluation
from churnlake.operators.layers import with_gold_names
from churnlake.operators.runs import (
    COMPARISON_TASK,
    EVALUATION_TASK,
    TRAINING_TASK,
    get_experiment_name,
)
from churnlake.operators.shaping import drop_junk_columns, tagged_union
from churnlake.schemas import BOOLEAN, DOUBLE, INT, struct
from churnlake.sources.files import read_by_suffix, write_csv, write_parquet
from churnlake.sources.storage import materialize, create_small_df

log = logging.getLogger(__name__)

LEARNING_CURVE_SCHEMA = struct(
    iter=INT,
    train_logloss=DOUBLE,
    test_logloss=DOUBLE,
    train_f1=DOUBLE,
    test_f1=DOUBLE,
    is_best=BOOLEAN,
)
_TOP_FEATURE_COUNT = 10
_METRIC_NAMES = (
    "example_count",
    *evaluation.CONFUSION_CELLS,
    *evaluation.SCORE_COLUMNS,
)


@dataclass(frozen=True)
class RunResult:
    """A tracked run and its main output table."""

    run: Run
    table: DataFrame


def read_labelled(spark: SparkSession, location: str) -> DataFrame:
    """Read a customer CSV or Parquet file, drop blank and ``Unnamed`` columns, and apply gold column names."""
    return with_gold_names(drop_junk_columns(read_by_suffix(spark, location)))


def train_from_file(
    store: ModelStore, config_file: Path | str, source: str
) -> RunResult:
    """Train a model on a CSV or Parquet file using the settings in ``config_file``."""
    config = TrainingConfig.from_file(config_file)
    return train(
        store, config, TrainingData.prepare(read_labelled(store.spark, source), config)
    )


def train(store: ModelStore, config: TrainingConfig, data: TrainingData) -> RunResult:
    """Fit, save and evaluate a model. The result table contains the score of every example.

    The run's artifacts are ``model``, ``predictions``, the holdout ``confusion_matrix`` and
    ``roc_curve``, and ``learning_curve`` if early stopping is used. The saved model is reloaded
    before scoring so that the scores match those produced in serving.
    """
    tags = {**config.tags, "task": TRAINING_TASK, "model_family": config.family}
    with store.run(get_experiment_name(config.family), tags) as run:
        sampling_params = {
            "test_size": config.test_size,
            "seed": config.seed,
            "max_train_rows": config.max_train_rows,
        }
        run.params |= {
            name: str(value)
            for name, value in {**config.settings, **sampling_params}.items()
        }
        fit_result = fit_model(data, config)
        run.metrics["fitted_rows"] = float(fit_result.fitted_rows)
        if fit_result.not_applied:
            run.tags["settings_not_applied"] = ",".join(fit_result.not_applied)
            log.warning(
                "%s: these settings were not applied: %s",
                config.family,
                ", ".join(fit_result.not_applied),
            )
        fit_result.model.save(store.artifact(run.run_id, "model"))

        model = store.load_model(run.run_id)
        scored_df = model.score(data.rows).select(
            data.key, "churned", "split", "p_churn", "prediction"
        )
        scored_df = write_parquet(scored_df, store.artifact(run.run_id, "predictions"))
        holdout_df = scored_df.filter(F.col("split") == "test")
        metric_tasks = [
            lambda: _compute_split_metrics(scored_df),
            lambda: _record_confusion_matrix(
                holdout_df, store.artifact(run.run_id, "confusion_matrix")
            ),
            lambda: _record_roc(holdout_df, store.artifact(run.run_id, "roc_curve")),
            lambda: _get_top_features(model),
        ]
        if fit_result.early_stop:
            run.curve = [point.asDict() for point in fit_result.early_stop.curve]
            metric_tasks.append(
                lambda: _record_learning_curve(
                    fit_result.early_stop,
                    data,
                    store.artifact(run.run_id, "learning_curve"),
                )
            )
        for metrics in run_concurrently(store.spark, metric_tasks):
            run.metrics |= metrics
    return RunResult(run, scored_df)


def evaluate(
    store: ModelStore,
    model_name: str,
    labelled_df: DataFrame,
    predictions_path: str | None = None,
    thresholds: Mapping[str, float] = evaluation.QUALITY_GATE_THRESHOLDS,
) -> RunResult:
    """Evaluate a saved model on labelled data and check the quality gate. The result table has one row.

    ``model_name`` is any reference accepted by :meth:`ModelStore.load_model`. If ``predictions_path``
    is set, the features, label and prediction of every example are written there as CSV.
    """
    model = store.load_model(model_name)
    tags = {
        "task": EVALUATION_TASK,
        "source_run_id": store.run_of(model_name) or model_name,
    }
    with store.run(get_experiment_name(model.family), tags) as run:
        columns = dict.fromkeys([*model.encoder.features, model.label, "churned"])
        scored_df = model.score(model.examples(labelled_df).select(*columns)).drop(
            "p_churn"
        )
        if predictions_path:
            scored_df = materialize(scored_df)
            predicted_label = outcome("prediction", model.classes).alias("prediction")
            write_csv(
                scored_df.select(*model.encoder.features, model.label, predicted_label),
                predictions_path,
            )
        passed = evaluation.quality_gate(_build_metric_map(), thresholds)["passed"]
        metrics_df = _compute_metrics(scored_df).withColumns(
            {"positives": F.col("tp") + F.col("fn"), "validation_passed": passed}
        )
        metrics = metrics_df.first().asDict()

        predicted_positives = metrics["tp"] + metrics["fp"]
        predicted_rate = predicted_positives / max(metrics["example_count"], 1)
        log.info(
            "%s of %s examples (%.1f%%) are predicted to churn",
            predicted_positives,
            metrics["example_count"],
            100 * predicted_rate,
        )
        run.tags["validation_passed"] = str(metrics["validation_passed"]).lower()
        run.metrics |= {name: float(metrics[name]) for name in _METRIC_NAMES}
        run.metrics |= {
            "predicted_positives": float(predicted_positives),
            "predicted_positive_share": predicted_rate,
        }
    return RunResult(run, create_small_df(store.spark, [metrics], metrics_df.schema))


def compare_models(
    store: ModelStore, baseline: str, candidate: str, labelled_df: DataFrame
) -> RunResult:
    """Compare two saved models on the same labelled data. The result table has one row per metric."""
    models = {
        "baseline": store.load_model(baseline),
        "candidate": store.load_model(candidate),
    }
    tags = {"task": COMPARISON_TASK, "baseline": baseline, "candidate": candidate}
    with store.run(get_experiment_name(models["candidate"].family), tags) as run:
        metrics_by_role = {
            role: _compute_metrics(model.score(model.examples(labelled_df)))
            for role, model in models.items()
        }
        metrics_df = tagged_union(metrics_by_role, "role").agg(
            *(
                F.first(
                    F.when(F.col("role") == role, _build_metric_map()), ignorenulls=True
                ).alias(role)
                for role in models
            )
        )
        comparison_df = evaluation.compare_metrics(metrics_df, "baseline", "candidate")
        comparison_df = write_parquet(
            comparison_df, store.artifact(run.run_id, "comparison")
        )
        run.metrics |= {
            f"delta_{row['metric']}": row["improvement"]
            for row in comparison_df.collect()
        }
    return RunResult(run, comparison_df)


def fit_and_save(
    data: TrainingData, config: TrainingConfig, location: str
) -> ChurnModel:
    """Fit and save a model without tracking a run, then return the reloaded model."""
    fit_model(data, config).model.save(location)
    return ChurnModel.load(data.rows.sparkSession, location)


def _compute_metrics(scored_df: DataFrame) -> DataFrame:
    return evaluation.classification_metrics(scored_df).withColumnRenamed(
        "n", "example_count"
    )


def _build_metric_map() -> Column:
    return F.map_from_arrays(F.lit(list(_METRIC_NAMES)), F.array(*_METRIC_NAMES))


def _compute_split_metrics(scored_df: DataFrame) -> dict[str, float]:
    metrics = {}
    for row in evaluation.classification_metrics(scored_df, ["split"]).collect():
        split = row["split"]
        f1_name = "training_f1_score" if split == "train" else "test_f1_score"
        metrics |= {
            f"{split}_rows": float(row["n"]),
            f"{split}_accuracy": row["accuracy_score"],
        }
        metrics[f1_name] = row["f1_score"]
    return metrics


def _get_top_features(model: ChurnModel) -> dict[str, float]:
    return {
        f"feature_importance/{name}": importance
        for name, importance in model.ranked_features()[:_TOP_FEATURE_COUNT]
    }


def _record_confusion_matrix(holdout_df: DataFrame, location: str) -> dict[str, float]:
    metric_names = {
        cell: f"test_{name}" for name, cell in evaluation.CONFUSION_CELLS.items()
    }
    cells = write_parquet(evaluation.confusion_matrix(holdout_df), location).collect()
    return {
        metric_names[cell["churned"], cell["prediction"]]: float(cell["n"])
        for cell in cells
    }


def _record_roc(holdout_df: DataFrame, location: str) -> dict[str, float]:
    ranked_df = evaluation.rank_scores(holdout_df)
    write_parquet(evaluation.roc_curve(ranked_df), location)
    metrics = evaluation.probability_metrics(ranked_df).first()
    return {"roc_auc": metrics["roc_auc"], "test_log_loss": metrics["log_loss"]}


def _record_learning_curve(
    early_stop: EarlyStoppingResult, data: TrainingData, location: str
) -> dict[str, float]:
    train_df = data.encoder.encode(data.rows.filter(F.col("split") == "train"))
    train_curve = sorted(
        early_stop.trees.learning_curve(train_df, data.encoder.inputs).collect()
    )
    points = [
        {
            "iter": test_point["iter"],
            "train_logloss": train_point["logloss"],
            "test_logloss": test_point["logloss"],
            "train_f1": train_point["f1"],
            "test_f1": test_point["f1"],
            "is_best": test_point["iter"] == early_stop.best_iter,
        }
        for train_point, test_point in zip(train_curve, early_stop.curve, strict=True)
    ]
    write_parquet(
        create_small_df(data.rows.sparkSession, points, LEARNING_CURVE_SCHEMA), location
    )
    return {"best_iteration": float(early_stop.best_iter)}
