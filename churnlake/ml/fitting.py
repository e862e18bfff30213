"""Fit each model family with Spark ML or, for large ensembles, with custom Spark jobs that follow its algorithms."""

import math
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from churnlake.concurrency import run_concurrently
from churnlake.functions.logic import first_match
from churnlake.ml.boosting import Boosting
from churnlake.ml.config import TrainingConfig
from churnlake.ml.forest import grow_forest
from churnlake.ml.inputs import TrainingData
from churnlake.ml.linear import LinearPredictor
from churnlake.ml.model import ChurnModel
from churnlake.ml.trees import (
    MAX_NODES,
    TreeEnsemble,
    extract_boosting_nodes,
    extract_voting_nodes,
)
from churnlake.operators.runs import CURVE_METRICS
from churnlake.operators.shaping import union_by_name
from churnlake.sources.storage import prepare_checkpoints

# Mappings from configuration settings to Spark ML parameter names.
_LINEAR_PARAMS = {
    "max_iter": "maxIter",
    "tol": "tol",
    "fit_intercept": "fitIntercept",
    "l1_ratio": "elasticNetParam",
}
_TREE_PARAMS = {
    "max_depth": "maxDepth",
    "max_bins": "maxBins",
    "min_samples_leaf": "minInstancesPerNode",
    "min_weight_fraction_leaf": "minWeightFractionPerNode",
    "min_impurity_decrease": "minInfoGain",
}
_SINGLE_TREE_PARAMS = _TREE_PARAMS | {"criterion": "impurity"}
_FOREST_PARAMS = _SINGLE_TREE_PARAMS | {
    "bootstrap": "bootstrap",
    "subsample": "subsamplingRate",
}
_BOOSTING_PARAMS = _TREE_PARAMS | {
    "learning_rate": "stepSize",
    "subsample": "subsamplingRate",
}

# Each task emits a histogram per tree node, so it needs this many rows to amortize the cost.
_ROWS_PER_TREE_TASK = 25_000
_MAX_TREE_TASKS = 20_000
_TREES_PER_FIT = 25
# Spark ML's cost scales with nodes times tasks, so it fits a forest only if no tree can exceed this leaf count.
_MOST_SPARK_ML_LEAVES = 10_000
# Up to this many rows, a Spark ML boosting round is dominated by job startup overhead.
_MOST_SPARK_ML_BOOSTED_ROWS = 50_000


@dataclass(frozen=True)
class EarlyStoppingResult:
    """The best boosting iteration, with the holdout curve and trees up to the stopping point."""

    curve: list[Row]
    best_iter: int
    trees: TreeEnsemble


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its training row count, settings with no Spark equivalent, and any early stopping result."""

    model: ChurnModel
    fitted_rows: int
    not_applied: list[str]
    early_stop: EarlyStoppingResult | None = None


def fit_model(data: TrainingData, config: TrainingConfig) -> FitResult:
    """Fit the configured model family on the training rows."""
    if not data.train_size:
        raise ValueError("There are no rows to train on")
    data = data.bounded(config.max_train_rows, config.seed)
    # Each step pops the settings it applies, so only unapplied settings remain.
    settings = {
        name: value for name, value in config.settings.items() if value is not None
    }
    early_stop = None
    class_weights = _class_weights(data, settings)
    instances = _build_training_instances(data, class_weights)
    match config.family:
        case "logistic_regression":
            predictor = _fit_linear(instances, data, settings)
        case "decision_tree":
            predictor = _fit_tree(
                _sort_and_checkpoint(instances, data), settings, config.seed
            )
        case "random_forest":
            _validate_forest_size(settings, data.train_size)
            predictor = _fit_forest(
                instances, data, class_weights, settings, config.seed
            )
        case _:
            predictor, early_stop = _fit_boosting(
                instances, data, class_weights, settings, config.seed
            )
    model = ChurnModel(
        config.family, data.encoder, predictor, config.label, tuple(config.classes)
    )
    return FitResult(model, data.train_size, sorted(settings), early_stop)


def find_stopping_point(
    scores: Sequence[float], patience: int
) -> tuple[int, int | None]:
    """Return the earliest best iteration and the one ending ``patience`` rounds without improvement, if any."""
    best_iter = 0
    for iteration, score in enumerate(scores):
        if score > scores[best_iter]:
            best_iter = iteration
        elif iteration - best_iter >= patience:
            return best_iter, iteration
    return best_iter, None


def _class_weights(data: TrainingData, settings: dict[str, Any]) -> list[float]:
    if settings.get("class_weight") != "balanced":
        return [1.0, 1.0]
    del settings["class_weight"]
    mean_class_size = data.train_size / len(data.class_sizes)
    return [
        mean_class_size / data.class_sizes.get(label, mean_class_size)
        for label in (0, 1)
    ]


def _build_training_instances(
    data: TrainingData, class_weights: Sequence[float]
) -> DataFrame:
    weight = first_match(
        (F.col("churned") == label, weight)
        for label, weight in enumerate(class_weights)
    )
    return data.encoder.encode(data.rows.filter(F.col("split") == "train")).select(
        F.col(data.key).alias("key"),
        F.col("churned").cast("double").alias("label"),
        weight.alias("weight"),
        array_to_vector(F.array(*data.encoder.inputs)).alias("features"),
    )


def _sort_and_checkpoint(instances: DataFrame, data: TrainingData) -> DataFrame:
    """Repartition and sort the rows deterministically, then checkpoint them.

    Spark samples rows by position, so this makes a fit reproducible and lets a retried task draw
    the same sample. Partitioning therefore depends only on the data, not on the cluster.
    The checkpoint also keeps the query plan out of thousands of small tasks.
    """
    num_partitions = min(
        math.ceil(data.train_size / _ROWS_PER_TREE_TASK), _MAX_TREE_TASKS
    )
    prepare_checkpoints(instances.sparkSession)
    sorted_df = (
        instances.repartition(num_partitions, "key")
        .sortWithinPartitions("key")
        .drop("key")
        .checkpoint()
    )
    # Declaring two classes lets Spark skip a pass and count both even if only one occurs.
    return sorted_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )


def _estimate_max_leaves(settings: Mapping[str, Any], num_rows: int) -> int:
    return min(
        2 ** settings.get("max_depth", 5),
        math.ceil(num_rows / settings.get("min_samples_leaf", 1)),
    )


def _validate_forest_size(settings: Mapping[str, Any], num_rows: int) -> None:
    """Fail before training if the forest could be too large to broadcast for scoring."""
    if (
        nodes := settings.get("n_estimators", 100)
        * (2 * _estimate_max_leaves(settings, num_rows) - 1)
    ) > MAX_NODES:
        raise ValueError(
            f"The forest could have {nodes} nodes, more than {MAX_NODES}; lower max_train_rows"
        )


def _pop_spark_params(
    settings: dict[str, Any], params: Mapping[str, str]
) -> dict[str, Any]:
    return {"weightCol": "weight"} | {
        param: settings.pop(name) for name, param in params.items() if name in settings
    }


def _fit_linear(
    instances: DataFrame, data: TrainingData, settings: dict[str, Any]
) -> LinearPredictor:
    # C is the inverse regularization strength for the summed loss, whereas Spark averages the loss.
    reg_param = 1 / (settings.pop("C", 1.0) * data.train_size)
    estimator = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        **_pop_spark_params(settings, _LINEAR_PARAMS),
    )
    model = estimator.fit(instances)
    return LinearPredictor(model.coefficients.toArray().tolist(), model.intercept)


def _fit_tree(
    instances: DataFrame, settings: dict[str, Any], seed: int
) -> TreeEnsemble:
    model = DecisionTreeClassifier(
        seed=seed, **_pop_spark_params(settings, _SINGLE_TREE_PARAMS)
    ).fit(instances)
    return TreeEnsemble(
        extract_voting_nodes(instances.sparkSession, model), gives_log_odds=False
    )


def _fit_forest(
    instances: DataFrame,
    data: TrainingData,
    class_weights: Sequence[float],
    settings: dict[str, Any],
    seed: int,
) -> TreeEnsemble:
    """Fit small trees with Spark ML and large ones with :func:`grow_forest`, which follows the same algorithm.

    Small trees are fitted in concurrent groups, because one Spark ML fit tracks all its nodes in a single thread.
    """
    spark = instances.sparkSession
    num_trees = settings.pop("n_estimators", 100)
    is_large = _estimate_max_leaves(settings, data.train_size) > _MOST_SPARK_ML_LEAVES
    params = _pop_spark_params(settings, _FOREST_PARAMS) | {
        "featureSubsetStrategy": str(settings.pop("max_features", "sqrt"))
    }
    if is_large:
        nodes_df = grow_forest(
            data,
            RandomForestClassifier(numTrees=num_trees, seed=seed, **params),
            class_weights,
        )
        return TreeEnsemble(nodes_df, gives_log_odds=False)
    instances = _sort_and_checkpoint(instances, data)

    def fit_group(first_tree: int) -> DataFrame:
        size = min(_TREES_PER_FIT, num_trees - first_tree)
        # Spark adds the partition index to the seed, so group seeds must be far apart.
        forest = RandomForestClassifier(
            numTrees=size, seed=seed + (first_tree << 32), cacheNodeIds=True, **params
        )
        return extract_voting_nodes(spark, forest.fit(instances), first_tree, num_trees)

    groups = run_concurrently(
        spark,
        [partial(fit_group, start) for start in range(0, num_trees, _TREES_PER_FIT)],
    )
    return TreeEnsemble(union_by_name(groups), gives_log_odds=False)


def _fit_boosting(
    instances: DataFrame,
    data: TrainingData,
    class_weights: Sequence[float],
    settings: dict[str, Any],
    seed: int,
) -> tuple[TreeEnsemble, EarlyStoppingResult | None]:
    """Boost for a fixed number of iterations or, with ``stop_on``, until the holdout metric stops improving.

    Large datasets use block-based boosting. Small ones use Spark ML, which supports neither patience nor
    warm starts, so it fits an estimated number of iterations and the result is truncated to the best one.
    If early stopping has not triggered by then, it refits at full length. The estimate affects only runtime.
    """
    max_iter = settings.pop("n_estimators", 100)
    params = _pop_spark_params(settings, _BOOSTING_PARAMS) | {
        "featureSubsetStrategy": str(settings.pop("max_features", "all"))
    }
    booster = GBTClassifier(seed=seed, **params)
    use_blocks = data.train_size > _MOST_SPARK_ML_BOOSTED_ROWS
    if not use_blocks:
        instances = _sort_and_checkpoint(instances, data)

    def fit_ensemble(iterations: int) -> TreeEnsemble:
        if use_blocks:
            with closing(Boosting(data, booster, class_weights)) as boosting:
                boosting.grow_to(iterations)
                return boosting.ensemble()
        model = booster.setMaxIter(iterations).fit(instances)
        return TreeEnsemble(
            extract_boosting_nodes(instances.sparkSession, model), gives_log_odds=True
        )

    if "stop_on" not in settings:
        return fit_ensemble(max_iter), None
    metric = settings.pop("stop_on")
    patience = settings.pop("patience", 50)
    holdout_df = data.encoder.encode(data.rows.filter(F.col("split") == "test"))
    if metric not in CURVE_METRICS or patience < 1 or holdout_df.isEmpty():
        raise ValueError(
            f"Early stopping needs a holdout, some patience and one of: {', '.join(CURVE_METRICS)}"
        )
    if use_blocks:
        with closing(Boosting(data, booster, class_weights)) as boosting:
            return _boost_with_early_stopping(boosting, max_iter, metric, patience)

    estimated_iterations = patience + _latest_likely_best(
        data.train_size, booster.getStepSize()
    )
    for iterations in sorted({min(estimated_iterations, max_iter), max_iter}):
        trees = fit_ensemble(iterations)
        curve = sorted(trees.learning_curve(holdout_df, data.encoder.inputs).collect())
        best_iter, stop_iter = find_stopping_point(
            [CURVE_METRICS[metric] * point[metric] for point in curve], patience
        )
        if stop_iter is not None:
            break
    last_iter = max_iter - 1 if stop_iter is None else stop_iter
    return trees.up_to(best_iter), EarlyStoppingResult(
        curve[: last_iter + 1], best_iter, trees.up_to(last_iter)
    )


def _boost_with_early_stopping(
    boosting: Boosting, max_iter: int, metric: str, patience: int
) -> tuple[TreeEnsemble, EarlyStoppingResult]:
    """Boost and evaluate the holdout whenever patience could run out, so no tree is fitted past the stopping point."""
    curve, best_iter, stop_iter = [], 0, None
    while stop_iter is None and len(curve) < max_iter:
        boosting.grow_to(min(best_iter + patience + 1, max_iter))
        curve = boosting.holdout_curve()
        best_iter, stop_iter = find_stopping_point(
            [CURVE_METRICS[metric] * point[metric] for point in curve], patience
        )
    trees = boosting.ensemble()
    return trees.up_to(best_iter), EarlyStoppingResult(curve, best_iter, trees)


def _latest_likely_best(num_rows: int, learning_rate: float) -> int:
    """Estimate the best iteration, erring high to avoid a refit. More rows and smaller steps delay overfitting."""
    return math.ceil((2 + 0.08 * math.sqrt(num_rows)) / learning_rate)
