"""Measure drift between production data in the prediction log and the training baseline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.times import parse_log_time, utc_date
from churnlake.operators import drift, quantiles
from churnlake.operators.drift import DEFAULT_POLICY
from churnlake.operators.histograms import equal_width_histogram
from churnlake.operators.period_drift import compute_distance_by_period
from churnlake.operators.profiling import compute_summary_stats
from churnlake.operators.shaping import melt_numbers, tagged_union
from churnlake.plans import monitoring
from churnlake.queries import AS_OF
from churnlake.schemas import FEATURE_NAMES, NUMERIC_FEATURES, CATEGORICAL_FEATURES
from churnlake.sources.files import load_table

OUTCOMES = ("churned", "prediction")
SEGMENT = ("subscription_type", "contract_length")


def drift_verdict(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Return one row with the drift status, target drift and prediction drift for the lookback window."""
    baseline_df, current_df = _load_baseline_and_current(spark, data_dir)
    return monitoring.run_drift_tests(
        baseline_df, monitoring.filter_recent_rows(current_df, as_of, days)
    )[1]


def drift_performance_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Compare accuracy, precision, recall and F1 in the lookback window with the baseline."""
    baseline_df, current_df = _load_baseline_and_current(spark, data_dir)
    return monitoring.compare_performance(
        baseline_df, monitoring.filter_recent_rows(current_df, as_of, days)
    )


def drift_ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each numeric feature."""
    return (
        drift.compare_samples(
            *_load_baseline_and_current(spark, data_dir), NUMERIC_FEATURES
        )
        .select(
            "column_name",
            "n_ref",
            "n_cur",
            F.col("ks").alias("statistic"),
            drift.ks_p_value().alias("p_value"),
        )
        .withColumn("drift_detected", F.col("p_value") <= DEFAULT_POLICY.significance)
    )


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's Wasserstein distance, raw and normalized by the baseline standard deviation."""
    comparison_df = drift.compare_samples(
        *_load_baseline_and_current(spark, data_dir), NUMERIC_FEATURES
    )
    drift_score = drift.normed_distance().alias("drift_score")
    return drift.with_distance_flag(
        comparison_df.select(
            "column_name", "n_ref", "n_cur", "distance", "ref_std", drift_score
        )
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance for each categorical feature, the label and the prediction."""
    comparison_df = drift.compare_samples(
        *_load_baseline_and_current(spark, data_dir), [*CATEGORICAL_FEATURES, *OUTCOMES]
    )
    drift_score = F.col("jensen_shannon").alias("drift_score")
    return drift.with_distance_flag(
        comparison_df.select("column_name", "n_ref", "n_cur", "categories", drift_score)
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square goodness-of-fit test on each categorical feature against its baseline distribution."""
    results_df = drift.compare_samples(
        *_load_baseline_and_current(spark, data_dir), CATEGORICAL_FEATURES
    ).select(
        "column_name",
        (F.col("categories") - 1).alias("degrees"),
        "unseen",
        F.col("chi_square").alias("statistic"),
        drift.chi_square_p_value().alias("p_value"),
    )
    return results_df.withColumn(
        "drift_detected", F.col("p_value") < DEFAULT_POLICY.significance
    )


def drift_proportion_z(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test for drift in the actual and predicted churn rates."""
    results_df = drift.proportion_test(
        *_load_baseline_and_current(spark, data_dir), OUTCOMES
    )
    return results_df.withColumn(
        "drift_detected", F.col("p_value") < DEFAULT_POLICY.significance
    )


def drift_weekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's distance from the baseline per week of the log, to show when drift began."""
    baseline_df, current_df = _load_baseline_and_current(spark, data_dir)
    with_week_df = current_df.withColumn(
        "week_start", F.trunc(utc_date(parse_log_time("logged_at")), "week")
    )
    return drift.with_distance_flag(
        compute_distance_by_period(
            baseline_df, with_week_df, FEATURE_NAMES, "week_start"
        )
    )


def drift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each non-segment feature's distance by subscription type and contract length, to locate drift."""
    feature_cols = [name for name in FEATURE_NAMES if name not in SEGMENT]
    return drift.with_distance_flag(
        drift.distance_by_segment(
            *_load_baseline_and_current(spark, data_dir), feature_cols, SEGMENT
        )
    )


def two_sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of each numeric feature per sample."""
    baseline_stats_df, current_stats_df = (
        compute_summary_stats(df, NUMERIC_FEATURES)
        for df in _load_baseline_and_current(spark, data_dir)
    )
    summary_df = tagged_union(
        {drift.BASELINE_SIDE: baseline_stats_df, drift.CURRENT_SIDE: current_stats_df},
        "side",
    )
    return summary_df.select("side", *baseline_stats_df.columns)


def two_sample_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute baseline and current histograms of each numeric feature, binned over each sample's own range."""
    return equal_width_histogram(
        _numbers(spark, data_dir), ["side", "column_name"], bins, padding=0.5
    )


def rank_binned_means(spark: SparkSession, data_dir: str, bins: int = 150) -> DataFrame:
    """Compute each numeric feature's quantile profile per sample, as the means of equal-frequency bins."""
    return quantiles.compute_rank_binned_means(
        _numbers(spark, data_dir), ["side", "column_name"], bins
    )


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "drift_baseline"), load_table(
        spark, data_dir, "prediction_log"
    )


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return melt_numbers(
        drift.union_samples(
            *_load_baseline_and_current(spark, data_dir), NUMERIC_FEATURES
        ),
        NUMERIC_FEATURES,
        ["side"],
    )
