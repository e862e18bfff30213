"""Queries over the table of training and evaluation runs."""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numeric import finite_or_null, is_finite
from churnlake.functions.times import timestamp_literal
from churnlake.operators.dedup import first_per_key, top_n_per_group
from churnlake.operators.evaluation import QUALITY_GATE_THRESHOLDS, quality_gate
from churnlake.sources.storage import materialize

FINISHED, FAILED = "FINISHED", "FAILED"
# Values of the "task" tag.
TRAINING_TASK = "churn_prediction"
EVALUATION_TASK = "model_evaluation"
COMPARISON_TASK = "model_comparison"
# Direction of each learning curve metric: 1 if higher is better, -1 if lower is better.
CURVE_METRICS = {"logloss": -1, "f1": 1}


def get_experiment_name(family: str) -> str:
    """Return the experiment name for a model family."""
    return f"churn_{family}"


def metric(name: str) -> Column:
    """Return a run's metric value, or null if it is missing or not finite."""
    return finite_or_null(F.col("metrics")[name])


def tag(name: str) -> Column:
    """Return a run's tag value, or null if it is missing."""
    return F.col("tags")[name]


def search_runs(
    runs_df: DataFrame,
    condition: Column | str,
    order_by: Sequence[Column | str],
    limit: int = 100,
) -> DataFrame:
    """Return the top ``limit`` runs per experiment matching ``condition``, which may be a SQL expression.

    Ties in ``order_by`` are sorted newest first. ``place`` is the one-based row number.
    """
    return top_n_per_group(
        runs_df.filter(condition),
        ["experiment"],
        [*order_by, F.desc("start_time"), "run_id"],
        limit,
    )


def get_best_runs(runs_df: DataFrame) -> DataFrame:
    """Return the runs with the ``max`` and ``min`` finite value for each experiment and metric."""
    metrics_df = runs_df.select(
        "experiment",
        "run_id",
        "start_time",
        F.explode("metrics").alias("metric", "value"),
    )
    extremes = (
        F.struct(
            F.lit(direction).alias("direction"),
            _best_run_id(sign * F.col("value")).alias("run_id"),
            best_value.alias("best_value"),
        )
        for direction, sign, best_value in (
            ("max", 1, F.max("value")),
            ("min", -1, F.min("value")),
        )
    )
    return (
        metrics_df.filter(is_finite("value"))
        .groupBy("experiment", "metric")
        .agg(F.array(*extremes).alias("extremes"), F.count("*").alias("runs"))
        .select("experiment", "metric", F.inline("extremes"), "runs")
    )


def get_champion_candidates(
    runs_df: DataFrame,
    families: Sequence[str],
    since: datetime | None = None,
    metric_name: str = "training_f1_score",
) -> DataFrame:
    """Return each family's best finished training run, optionally limited to runs started at or after ``since``.

    ``is_champion`` flags the best run overall. Ties between families go to the one listed first.
    """
    family_position = F.array_position(
        F.lit([get_experiment_name(family) for family in families]), F.col("experiment")
    )
    is_eligible = (
        (F.col("status") == FINISHED)
        & (tag("task") == TRAINING_TASK)
        & metric(metric_name).isNotNull()
    )
    if since:
        is_eligible &= F.col("start_time") >= timestamp_literal(since)
    best_per_family_df = (
        runs_df.filter(is_eligible & (family_position > 0))
        .groupBy(family_position.cast("int").alias("place"))
        .agg(
            _best_run_id(metric(metric_name)).alias("run_id"),
            F.max(metric(metric_name)).alias(metric_name),
            F.count("*").alias("candidates"),
        )
    )
    # The collected list is small: at most one entry per family.
    ranking = F.sort_array(
        F.collect_list(
            F.struct((-F.col(metric_name)).alias("rank"), *best_per_family_df.columns)
        )
    )
    return (
        best_per_family_df.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("standing", "best"))
        .select(
            F.element_at(F.lit(list(families)), F.col("best.place")).alias("family"),
            "best.run_id",
            F.col("best")[metric_name].alias(metric_name),
            "best.candidates",
            (F.col("standing") == 0).alias("is_champion"),
        )
    )


def with_latest_evaluation(df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Add ``eval_run_id`` and the ``evaluation`` metrics from the latest finished evaluation of each ``run_id``."""
    evaluations_df = runs_df.filter(
        (F.col("status") == FINISHED) & tag("source_run_id").isNotNull()
    ).select(
        tag("source_run_id").alias("run_id"),
        F.col("run_id").alias("eval_run_id"),
        F.col("metrics").alias("evaluation"),
        "end_time",
    )
    latest_df = first_per_key(
        evaluations_df, ["run_id"], [F.desc_nulls_last("end_time"), "eval_run_id"]
    )
    return df.join(materialize(latest_df.drop("end_time")), "run_id", "left")


def evaluate_quality_gate(
    runs_df: DataFrame, thresholds: Mapping[str, float] = QUALITY_GATE_THRESHOLDS
) -> DataFrame:
    """Apply the quality gate to each training run's latest evaluation. Results are null for unevaluated runs."""
    training_runs_df = with_latest_evaluation(
        runs_df.filter(tag("task") == TRAINING_TASK).select("run_id"), runs_df
    )
    evaluation = F.col("evaluation")
    is_evaluated = F.col("eval_run_id").isNotNull()
    return training_runs_df.select(
        "run_id",
        "eval_run_id",
        *(finite_or_null(evaluation[name]).alias(name) for name in thresholds),
        *(
            F.when(is_evaluated, result).alias(name)
            for name, result in quality_gate(evaluation, thresholds).items()
        ),
    )


def replay_early_stopping(runs_df: DataFrame, patience: int = 50) -> DataFrame:
    """Simulate early stopping on each logged learning curve, separately for each metric.

    Training stops at the first point that does not improve on the best value and is at least
    ``patience`` iterations after it. Each curve is an array within one row, so no shuffle is needed.
    """
    indexed_points = F.arrays_zip(
        F.col("curve.iter").alias("iter"),
        F.sequence(F.lit(1), F.size("curve")).alias("place"),
        *(F.col("curve")[name].alias(name) for name in CURVE_METRICS),
    )
    stopping_points = (
        F.struct(
            F.lit(name).alias("metric"),
            _find_stopping_point(name, sign, patience).alias("end"),
        )
        for name, sign in CURVE_METRICS.items()
    )
    return (
        runs_df.filter(F.size("curve") > 0)
        .withColumn("points", F.sort_array(indexed_points))
        .select("run_id", F.inline(F.array(*stopping_points)))
        .filter(F.isnotnull("end.best_iter"))
        .select("run_id", "metric", "end.*")
    )


def _find_stopping_point(metric_name: str, sign: int, patience: int) -> Column:
    def build_state(
        best_iter: Column, best_value: Column, last_iter: Column, stopped: Column
    ) -> Column:
        fields = {
            "best_iter": best_iter,
            "best_value": best_value,
            "last_iter": last_iter,
            "stopped": stopped,
        }
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    def update_state(acc: Column, point: Column) -> Column:
        improved = sign * point[metric_name] > sign * acc["best_value"]
        patience_exhausted = point["iter"].cast("long") - acc["best_iter"] >= patience
        return (
            F.when(acc["stopped"], acc)
            .when(
                improved,
                build_state(
                    point["iter"], point[metric_name], point["iter"], F.lit(False)
                ),
            )
            .otherwise(
                build_state(
                    acc["best_iter"],
                    acc["best_value"],
                    point["iter"],
                    patience_exhausted,
                )
            )
        )

    valid_points = F.filter(
        "points",
        lambda point: point["iter"].isNotNull() & is_finite(point[metric_name]),
    )
    null_iter = F.lit(None).cast("int")
    return F.aggregate(
        valid_points,
        build_state(null_iter, F.lit(-sign * math.inf), null_iter, F.lit(False)),
        update_state,
    )


def _best_run_id(score: Column) -> Column:
    """Aggregate to the ID of the highest-scoring run, breaking ties by latest start time, then lowest ID."""
    return F.min(F.struct(-score, -F.unix_micros("start_time"), "run_id"))["run_id"]
