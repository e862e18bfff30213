"""Descriptive statistics for data profiling. Each operator scans its input once."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.numeric import clip, finite_or_null, percent
from churnlake.operators.joins import join_group_columns
from churnlake.operators.shaping import (
    split_columns_by_type,
    is_missing,
    melt_categories,
)
from churnlake.schemas import INT, STRING, struct
from churnlake.sources.storage import materialize, create_small_df


def profile_nulls(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each column's data type and its count and percentage of null or NaN values."""
    numeric_cols, _ = split_columns_by_type(df, columns)
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            F.lit("numeric" if name in numeric_cols else "categorical").alias("kind"),
            F.count("*").alias("row_count"),
            F.count_if(is_missing(df, name)).alias("null_count"),
        )
        for name in columns
    ]
    return _aggregate_per_column(df, group_cols, profiles).withColumn(
        "null_pct", percent("null_count", "row_count")
    )


def compute_summary_stats(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, min, max, mean and sample standard deviation of each column's finite values."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(name).alias("n"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.avg(name).alias("mean"),
            F.stddev_samp(name).alias("std"),
        )
        for name in columns
    ]
    return _aggregate_per_column(
        _select_finite_values(df, columns, group_cols), group_cols, summaries
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Mapping[str, float],
    rank_error: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max for each column that has finite values.

    Uses a mergeable KLL sketch (Karnin, Lang and Liberty 2016), sized so that a rank error of
    ``rank_error * n`` corresponds to about seven standard errors. Results are exact for small groups.
    """
    sketch_size = round(8 / rank_error)
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.kll_sketch_agg_double(name, sketch_size).alias("sketch"),
        )
        for name in columns
    ]
    estimates = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(levels)
    )
    sketches_df = _aggregate_per_column(
        _select_finite_values(df, columns, group_cols), group_cols, sketches
    ).filter(F.col("n") > 0)
    sketches_df = sketches_df.withColumn(
        "estimates",
        F.kll_sketch_get_quantile_double("sketch", F.lit([*levels.values()])),
    )
    return sketches_df.select(
        *group_cols, "column_name", "n", "min_value", *estimates, "max_value"
    )


def summarize_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute category frequencies for each column. ``is_top`` marks the mode; ties go to the lowest category."""
    counts_df = (
        melt_categories(df, columns)
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("freq"))
    )
    counts_df = materialize(counts_df)
    column_stats_df = counts_df.groupBy("column_name").agg(
        F.sum("freq").alias("non_null"),
        F.count("*").alias("n_distinct"),
        F.min_by("category", F.struct(-F.col("freq"), "category")).alias("top"),
    )
    # Safe to broadcast: one row per profiled column, regardless of table size.
    return counts_df.join(F.broadcast(column_stats_df), "column_name").select(
        *counts_df.columns,
        "non_null",
        "n_distinct",
        (F.col("freq") / F.col("non_null")).alias("share"),
        (F.col("category") == F.col("top")).alias("is_top"),
    )


def compute_value_frequencies(
    df: DataFrame,
    columns: Sequence[str],
    count_col: str = "n",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count each combination of values and compute its ``share`` of the rows in its group."""
    counts_df = materialize(
        df.groupBy(*group_cols, *columns).agg(F.count("*").alias(count_col))
    )
    totals_df = counts_df.groupBy(*group_cols).agg(F.sum(count_col).alias("_total"))
    return join_group_columns(counts_df, totals_df, group_cols).select(
        *counts_df.columns, (F.col(count_col) / F.col("_total")).alias("share")
    )


def compute_churn_crosstabs(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute active (label 0) and churned (label 1) counts and the churn rate for every category of each column."""
    labelled_df = melt_categories(
        df.filter(F.col(label_col).isin(0, 1)), columns, [label_col]
    )
    churned_count = F.count_if(F.col(label_col) == 1)
    return labelled_df.groupBy("column_name", "category").agg(
        F.count_if(F.col(label_col) == 0).alias("active"),
        churned_count.alias("churned"),
        (churned_count / F.count("*")).alias("churn_rate"),
    )


def summarize_churn(
    df: DataFrame, label_col: str, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Count the labelled rows as churned (label 1) or active. Percentages are 0 when there are no labelled rows."""
    churned_count = F.count_if(F.col(label_col) == 1)
    counts_df = df.groupBy(*group_cols).agg(
        F.count(label_col).alias("customers"),
        churned_count.alias("churned"),
        (F.count(label_col) - churned_count).alias("active"),
    )
    percentages = {
        "churn_pct": percent("churned", "customers"),
        "active_pct": percent("active", "customers"),
    }
    return counts_df.withColumns(
        {name: F.zeroifnull(percentage) for name, percentage in percentages.items()}
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, over the rows where both are finite.

    The result is null when either column is constant, a case where Spark's ``corr`` would fail in ANSI mode.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    stacked_pairs = F.stack(
        F.lit(len(pairs)),
        *(arg for index, (a, b) in enumerate(pairs) for arg in (F.lit(index), a, b)),
    )
    has_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    upper_triangle_df = (
        _select_finite_values(df, columns)
        .select(stacked_pairs.alias("pair", "x", "y"))
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("pair")
        .agg(
            F.count("*").alias("n"),
            F.when(has_variance, clip(coefficient, -1.0, 1.0)).alias("correlation"),
        )
    )
    pair_indices = {
        (a, b): index for index, pair in enumerate(pairs) for a, b in (pair, pair[::-1])
    }
    matrix_df = create_small_df(
        df.sparkSession,
        [
            {"column_a": a, "column_b": b, "pair": index}
            for (a, b), index in pair_indices.items()
        ],
        struct(column_a=STRING, column_b=STRING, pair=INT),
    )
    on_diagonal = (F.col("column_a") == F.col("column_b")) & F.col(
        "correlation"
    ).isNotNull()
    return matrix_df.join(upper_triangle_df, "pair", "left").select(
        "column_a",
        "column_b",
        F.zeroifnull("n").alias("n"),
        F.when(on_diagonal, 1.0).otherwise(F.col("correlation")).alias("correlation"),
    )


def get_lowest_ids(df: DataFrame, key_col: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` distinct IDs in lexicographic order, each with the total distinct ID count."""
    if not 1 <= limit <= 100:
        raise ValueError(f"The limit must be 1..100, not {limit}")
    ids_df = materialize(
        df.select(key_col).dropna().distinct().select(F.col(key_col).cast("string"))
    )
    lowest_ids_df = (
        ids_df.orderBy(key_col)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(key_col)).alias("ids"))
    )
    return lowest_ids_df.select(F.posexplode("ids").alias("place", key_col)).select(
        (F.col("place") + 1).alias("sample_no"),
        key_col,
        F.lit(ids_df.count()).cast("long").alias("total_ids"),
    )


def approximate_distinct_by_period(
    df: DataFrame, key_col: str, date_col: str, precision_bits: int = 14
) -> DataFrame:
    """Compute row counts and approximate distinct key counts at the ``day``, ``month`` and ``all`` grains.

    One HyperLogLog sketch is built per day and merged into the coarser grains. The standard error
    is about ``1.04 / sqrt(2 ** precision_bits)``.
    """
    daily_df = df.groupBy(date_col).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(key_col, precision_bits).alias("sketch"),
    )
    day = F.col(date_col).cast("string")
    month = F.substring_index(day, "-", 2)
    periods = F.create_map(
        F.lit("day"), day, F.lit("month"), month, F.lit("all"), F.lit("all")
    )
    return (
        daily_df.select(F.explode(periods).alias("grain", "period"), "n", "sketch")
        .filter(F.col("period").isNotNull())
        .groupBy("grain", "period")
        .agg(
            F.sum("n").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_keys"),
        )
    )


def _select_finite_values(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    return df.select(
        *keep_cols,
        *(finite_or_null(name).cast("double").alias(name) for name in columns),
    )


def _aggregate_per_column(
    df: DataFrame, group_cols: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*aggregates).alias("_columns"))
        .select(*group_cols, F.inline("_columns"))
    )
