"""Queries that evaluate deployed releases on the labeled rows of the prediction log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import evaluation
from churnlake.operators.joins import join_null_safe
from churnlake.sources.files import load_table

_RELEASE = ["model_tag"]


def model_metrics_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics, log loss and exact AUC for each release."""
    valid_df = evaluation.filter_valid_predictions(_log(spark, data_dir))
    prob_metrics_df = evaluation.probability_metrics(
        evaluation.rank_scores(valid_df, _RELEASE), _RELEASE
    )
    metrics_df = join_null_safe(
        evaluation.classification_metrics(valid_df, _RELEASE),
        prob_metrics_df,
        _RELEASE,
        "left",
    )
    return metrics_df.withColumn("n_scored", F.zeroifnull("n_scored"))


def confusion_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix per subscription type and contract length to locate prediction errors."""
    return evaluation.confusion_matrix(
        _log(spark, data_dir), ["subscription_type", "contract_length"]
    )


def roc_curve_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve for each release."""
    return evaluation.roc_curve(
        evaluation.rank_scores(_log(spark, data_dir), _RELEASE), _RELEASE
    )


def approx_auc_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC per release and contract length without ranking the prediction log."""
    return evaluation.approximate_auc(
        _log(spark, data_dir), [*_RELEASE, "contract_length"]
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prediction_log")
