"""Data profiling queries for the raw customer extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import profiling, quantiles
from churnlake.operators.histograms import equal_width_histogram
from churnlake.operators.shaping import melt_numbers
from churnlake.schemas import (
    BRONZE_NUMERIC_FEATURES,
    EXTRACT,
    STRING,
    CATEGORICAL_FEATURES,
    struct,
)
from churnlake.sources.files import load_table
from churnlake.sources.storage import create_small_df

NUMERIC_COLUMNS = (*BRONZE_NUMERIC_FEATURES, "churn")
OUTLIER_COLUMNS = (
    "age",
    "tenure",
    "usage_frequency",
    "support_calls",
    "payment_delay",
    "total_spend",
)
BOXED_BY_CHURN = ("age", "tenure", "payment_delay", "total_spend")


def null_and_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each data column, per extract file."""
    return profiling.profile_nulls(
        _load_extracts(spark, data_dir), EXTRACT.names, ["source_file"]
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count, mean, stddev, min, max and quartiles of each numeric column, including empty ones."""
    summary_df = quantiles.describe(
        melt_numbers(_load_extracts(spark, data_dir), NUMERIC_COLUMNS), ["column_name"]
    )
    columns_df = create_small_df(
        spark,
        [{"column_name": name} for name in NUMERIC_COLUMNS],
        struct(column_name=STRING),
    )
    return columns_df.join(summary_df, "column_name", "left").withColumn(
        "n", F.zeroifnull("n")
    )


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each categorical column and flag the most frequent value."""
    return profiling.summarize_categories(
        _load_extracts(spark, data_dir), CATEGORICAL_FEATURES
    )


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the main numeric features using the 1.5 * IQR rule."""
    stats_df = quantiles.compute_box_plot_stats(
        melt_numbers(_load_extracts(spark, data_dir), OUTLIER_COLUMNS), ["column_name"]
    )
    return stats_df.select(
        "column_name",
        "n",
        "q1",
        "q3",
        "lower_fence",
        "upper_fence",
        "outliers",
        "outlier_pct",
    )


def box_stats_by_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics overall for each numeric feature, and per churn label for ``BOXED_BY_CHURN``."""
    split_by_label = F.col("column_name").isin(*BOXED_BY_CHURN) & F.col("churn").isin(
        0, 1
    )
    churn_groups = F.array(
        F.lit("all"),
        F.when(split_by_label, F.when(F.col("churn") == 1, "1").otherwise("0")),
    )
    values_df = melt_numbers(
        _load_extracts(spark, data_dir), BRONZE_NUMERIC_FEATURES, ["churn"]
    )
    values_df = values_df.withColumn("churn_group", F.explode(churn_groups)).dropna(
        subset="churn_group"
    )
    stats_df = quantiles.compute_box_plot_stats(
        values_df, ["column_name", "churn_group"]
    )
    stat_columns = [
        "n",
        *quantiles.QUARTILES,
        "whisker_low",
        "whisker_high",
        "outliers",
    ]
    return stats_df.select("column_name", "churn_group", *stat_columns)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the numeric features and the label."""
    return profiling.compute_correlation_matrix(
        _load_extracts(spark, data_dir), NUMERIC_COLUMNS
    )


def churn_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and churned rows separately by gender, subscription type and contract length."""
    return profiling.compute_churn_crosstabs(
        _load_extracts(spark, data_dir), CATEGORICAL_FEATURES, "churn"
    )


def support_calls_binned_churn(
    spark: SparkSession, data_dir: str, bins: int = 5
) -> DataFrame:
    """Count active and churned rows in equal-width bins of support calls."""
    calls_df = melt_numbers(
        _load_extracts(spark, data_dir), ["support_calls"], ["churn"]
    )
    label_conditions = {"active": F.col("churn") == 0, "churned": F.col("churn") == 1}
    return equal_width_histogram(
        calls_df, [], bins, label_conditions, right_closed=True
    )


def _load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customer_exports")
