"""Queries for training runs and registered model versions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.ml.store import ModelStore
from churnlake.operators import registry, runs
from churnlake.queries import AS_OF
from churnlake.sources.files import load_table
from churnlake.sources.storage import create_scratch_dir


def threshold_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest finished evaluation of each training run passes the quality gate."""
    return runs.evaluate_quality_gate(_load_runs(spark, data_dir))


def compare_versions_to_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered version's metrics with those of the previous version."""
    return registry.compare_to_previous(
        _load_versions(spark, data_dir), _load_runs(spark, data_dir)
    )


def search_runs(
    spark: SparkSession, data_dir: str, above: float = 0.8, limit: int = 100
) -> DataFrame:
    """Return each experiment's top finished runs by test accuracy, keeping only those that exceed ``above``."""
    accuracy = F.col("test_accuracy")
    summaries_df = _load_runs(spark, data_dir).select(
        "experiment",
        "run_id",
        "status",
        "start_time",
        runs.metric("test_accuracy").alias("test_accuracy"),
        runs.tag("model_family").alias("model_family"),
        F.col("params")["max_depth"].alias("max_depth"),
    )
    condition = (F.col("status") == runs.FINISHED) & (accuracy > above)
    top_runs_df = runs.search_runs(summaries_df, condition, [accuracy.desc()], limit)
    return top_runs_df.select(
        "experiment",
        "place",
        "run_id",
        "start_time",
        "test_accuracy",
        "model_family",
        "max_depth",
    )


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs with the maximum and minimum value of each metric, per experiment."""
    return runs.get_best_runs(_load_runs(spark, data_dir))


def model_version_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each registered model with its latest, production and aliased versions."""
    return registry.catalog(_load_versions(spark, data_dir))


def early_stopping_from_curves(
    spark: SparkSession, data_dir: str, patience: int = 50
) -> DataFrame:
    """Find the iteration at which early stopping would have triggered for each logged learning curve."""
    return runs.replay_early_stopping(_load_runs(spark, data_dir), patience)


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "training_runs")


def _load_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_versions")
