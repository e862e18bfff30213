"""Drift monitoring that compares recent production data with the model's training data."""

import logging
from dataclasses import dataclass, fields
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.concurrency import run_concurrently
from churnlake.functions.numeric import finite_or_null
from churnlake.functions.times import to_utc, timestamp_literal, parse_log_time
from churnlake.operators import drift
from churnlake.operators.evaluation import SCORE_COLUMNS, classification_metrics
from churnlake.operators.layers import with_gold_names
from churnlake.operators.shaping import cast_known_columns
from churnlake.schemas import (
    DATE,
    DOUBLE,
    FEATURE_NAMES,
    NUMERIC_FEATURES,
    STRING,
    struct,
)
from churnlake.sources.files import (
    read_by_suffix,
    repartition_by_file_size,
    write_parquet,
)
from churnlake.sources.prediction_log import PredictionLog
from churnlake.sources.storage import materialize, create_small_df

log = logging.getLogger(__name__)

# Accepted names for a log's timestamp column.
TIME_COLUMNS = ("logged_at", "timestamp")

_ALL_ROWS = "_every_row"
_OUTCOME_COLUMNS = ("churned", "prediction")
_NUMERIC_SCHEMA = struct(
    **dict.fromkeys((*NUMERIC_FEATURES, *_OUTCOME_COLUMNS), DOUBLE)
)


@dataclass(frozen=True)
class DriftReport:
    """Per-column drift test results, the overall verdict and model performance on both datasets."""

    columns: DataFrame
    verdict: DataFrame
    performance: DataFrame


def filter_recent_rows(log_df: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Return the log rows from ``days`` days before ``as_of`` onwards.

    If no row has a parseable timestamp, the log is returned unfiltered; otherwise rows without one are dropped.
    """
    if not 1 <= days <= 365:
        raise ValueError(f"The check covers 1..365 days, not {days}")
    time_column = next((name for name in TIME_COLUMNS if name in log_df.columns), None)
    if time_column is None:
        return log_df
    is_string = log_df.schema[time_column].dataType == STRING
    timestamp = parse_log_time(time_column) if is_string else F.col(time_column)
    cutoff = to_utc(as_of) - timedelta(days=days)
    if log_df.filter(timestamp.isNotNull()).isEmpty():
        return log_df
    # A filter on the parsed timestamp cannot be pushed down, so add these to prune older partitions and row groups.
    if "log_date" in log_df.columns and log_df.schema["log_date"].dataType == DATE:
        log_df = log_df.filter(F.col("log_date") >= cutoff.date())
    if is_string:
        log_df = log_df.filter(F.col(time_column) >= cutoff.date().isoformat())
    return log_df.filter(timestamp >= timestamp_literal(cutoff))


def run_drift_tests(
    baseline: DataFrame,
    current: DataFrame,
    policy: drift.DriftPolicy = drift.DEFAULT_POLICY,
) -> tuple[DataFrame, DataFrame]:
    """Return per-column drift test results and a one-row verdict that includes each dataset's row count.

    Tests cover the features common to both datasets, plus the prediction and label if both have a prediction.
    """
    features = _get_common_columns(baseline, current, FEATURE_NAMES)
    if not features:
        raise ValueError("The baseline and the current data have no feature in common")
    outcomes = _get_common_columns(baseline, current, _OUTCOME_COLUMNS)
    # Include a constant column to get the row counts in the same pass.
    categorical_columns = [*(outcomes if "prediction" in outcomes else []), _ALL_ROWS]
    datasets = [df.withColumn(_ALL_ROWS, F.lit("")) for df in (baseline, current)]
    results_df = drift.detect_column_drift(
        *datasets, features, categorical_columns, policy
    )
    results_by_column = {
        row["column_name"]: row.asDict() for row in results_df.collect()
    }
    row_counts = results_by_column.pop(_ALL_ROWS, None) or {
        "n_ref": baseline.count(),
        "n_cur": current.count(),
    }
    column_drift_df = create_small_df(
        current.sparkSession, list(results_by_column.values()), results_df.schema
    )
    sizes = {"reference_size": row_counts["n_ref"], "current_size": row_counts["n_cur"]}
    verdict_df = drift.summarize_dataset_drift(column_drift_df, policy=policy)
    return column_drift_df, verdict_df.withColumns(
        {name: F.lit(size).cast("long") for name, size in sizes.items()}
    )


def compare_performance(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return accuracy, precision, recall and F1 per dataset, or no rows if either lacks labelled predictions."""
    common_columns = _get_common_columns(baseline, current, _OUTCOME_COLUMNS)
    null_columns = {
        name: F.lit(None).cast("long")
        for name in _OUTCOME_COLUMNS
        if name not in common_columns
    }
    metrics_df = classification_metrics(
        drift.union_samples(baseline, current, common_columns).withColumns(
            null_columns
        ),
        ["side"],
    )
    aggregated_df = metrics_df.agg(
        F.collect_list(F.struct("side", "n", *SCORE_COLUMNS)).alias("sides")
    )
    return aggregated_df.filter(F.size("sides") == 2).select(F.inline("sides"))


def check_drift(
    spark: SparkSession,
    baseline_path: str,
    current_path: str,
    output_path: str,
    as_of: datetime,
    days: int = 30,
    policy: drift.DriftPolicy = drift.DEFAULT_POLICY,
) -> DriftReport:
    """Compare two CSV or Parquet files and write ``columns``, ``verdict`` and ``performance`` under ``output_path``."""
    baseline, current = run_concurrently(
        spark,
        [
            lambda: _materialize_report_columns(_read_dataset(spark, baseline_path)),
            lambda: _materialize_report_columns(
                filter_recent_rows(_read_dataset(spark, current_path), as_of, days)
            ),
        ],
    )
    if current.isEmpty():
        raise ValueError(f"{current_path} has no rows from the last {days} days")
    return write_report(baseline, current, output_path, policy)


def check_full_log_drift(
    baseline_path: str,
    prediction_log: PredictionLog,
    output_path: str,
    policy: drift.DriftPolicy = drift.DEFAULT_POLICY,
) -> DriftReport:
    """Like :func:`check_drift`, but for an entire prediction log. An empty log yields no per-column results."""
    baseline = _materialize_report_columns(
        _read_dataset(prediction_log.spark, baseline_path)
    )
    return write_report(
        baseline,
        cast_known_columns(prediction_log.read(), _NUMERIC_SCHEMA),
        output_path,
        policy,
    )


def write_report(
    baseline: DataFrame, current: DataFrame, output_path: str, policy: drift.DriftPolicy
) -> DriftReport:
    """Compare two stored tables and write ``columns``, ``verdict`` and ``performance`` under ``output_path``."""
    tables = (
        *run_drift_tests(baseline, current, policy),
        compare_performance(baseline, current),
    )
    write_tasks = [
        partial(write_parquet, df, f"{output_path}/{field.name}")
        for field, df in zip(fields(DriftReport), tables)
    ]
    return DriftReport(*run_concurrently(current.sparkSession, write_tasks))


def compute_daily_log_volume(prediction_log: PredictionLog) -> DataFrame:
    """Compute the prediction log's total, appended and labelled row counts and mean age per day."""
    volume_df = materialize(
        prediction_log.read()
        .groupBy("log_date")
        .agg(
            F.count("*").alias("log_rows"),
            F.count("load_id").alias("appended_rows"),
            F.count("churned").alias("labelled_rows"),
            F.avg(finite_or_null("age")).alias("mean_age"),
        )
    )
    log.info(
        "The prediction log has %s rows",
        volume_df.agg(F.sum("log_rows")).first()[0] or 0,
    )
    return volume_df


def _read_dataset(spark: SparkSession, path: str) -> DataFrame:
    df = read_by_suffix(spark, path, csv_types=struct())
    is_csv = path.rstrip("/").lower().endswith(".csv")
    return cast_known_columns(
        with_gold_names(repartition_by_file_size(df, path) if is_csv else df),
        _NUMERIC_SCHEMA,
    )


def _materialize_report_columns(df: DataFrame) -> DataFrame:
    """Materialize the required columns as Parquet, since the report makes several passes and text is slow to parse."""
    names = [name for name in (*FEATURE_NAMES, *_OUTCOME_COLUMNS) if name in df.columns]
    return materialize(df.select(*names)) if names else df


def _get_common_columns(
    baseline: DataFrame, current: DataFrame, names: tuple[str, ...]
) -> list[str]:
    return [
        name for name in names if name in baseline.columns and name in current.columns
    ]
