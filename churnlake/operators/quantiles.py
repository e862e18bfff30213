"""Exact order statistics.

The operators take a long-format DataFrame with a finite double column ``value`` and any grouping
columns, as produced by ``melt_numbers``. Spark's built-in ``percentile`` collects all values of a
group in one task; these operators pre-aggregate to value counts and rank them across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.numeric import percent, integer_divide
from churnlake.operators.joins import join_group_columns
from churnlake.operators.ordering import GroupOrder
from churnlake.sources.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n`` and the named quantiles per group, interpolated at zero-based position ``p * (n - 1)``."""
    return _compute_quantiles_from_counts(_count_values(df, keys), keys, quantiles)


def describe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per group."""
    counts_df = _count_values(df, keys).withColumn("mass", F.col("value") * F.col("n"))
    ranked_df = GroupOrder.plan(counts_df, keys, ["value"]).scan(
        counts_df, ["n", "mass"]
    )
    deviation = F.col("value") - F.col("mass_total") / F.col("n_total")
    return ranked_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        (F.sum("mass") / F.sum("n")).alias("mean"),
        F.sqrt(
            F.try_divide(F.sum(F.col("n") * deviation * deviation), F.sum("n") - 1)
        ).alias("std"),
        F.min("value").alias("min_value"),
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in QUARTILES.items()
        ),
        F.max("value").alias("max_value"),
    )


def compute_box_plot_stats(
    df: DataFrame, keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, fences (``iqr_multiplier`` IQRs beyond them), whiskers and outlier counts per group.

    The whiskers are the most extreme values on or inside the fences; outliers lie strictly outside.
    """
    counts_df = _count_values(df, keys)
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences_df = (
        _compute_quantiles_from_counts(counts_df, keys, QUARTILES)
        .withColumns(
            {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
        )
        .drop("n")
    )
    inlier_value = F.when(
        F.col("value").between(F.col("lower_fence"), F.col("upper_fence")),
        F.col("value"),
    )
    stats_df = (
        join_group_columns(counts_df, fences_df, keys)
        .groupBy(*fences_df.columns)
        .agg(
            F.sum("n").alias("n"),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(inlier_value.isNull(), F.col("n")).otherwise(0)).alias(
                "outliers"
            ),
        )
    )
    return stats_df.withColumn("outlier_pct", percent("outliers", "n"))


def compute_rank_binned_means(
    df: DataFrame, keys: Sequence[str], bins: int
) -> DataFrame:
    """Compute the mean of each of ``bins`` equal-frequency bins and the variance of those means.

    Given ``m`` sorted values, zero-based position ``i`` falls in bin ``max(ceil(bins * i / (m - 1)) - 1, 0)``.
    Tied values can span several bins; their count is allocated by overlap.
    """
    counts_df = _count_values(df, keys)
    ranked_df = GroupOrder.plan(counts_df, keys, ["value"]).scan(counts_df, ["n"])
    span = F.greatest(F.col("n_total") - 1, F.lit(1))
    first_pos = F.col("n_running") - F.col("n")
    last_pos = F.col("n_running") - 1
    first_bin, last_bin = (
        integer_divide(F.greatest(bins * pos - 1, F.lit(0)), span)
        for pos in (first_pos, last_pos)
    )
    bin_start = F.when(F.col("bin") == 0, 0).otherwise(
        integer_divide(F.col("bin") * span, bins) + 1
    )
    bin_end = integer_divide((F.col("bin") + 1) * span, bins)
    mean = F.sum(F.col("value") * F.col("overlap")) / F.sum("overlap")
    means_df = (
        ranked_df.withColumn(
            "bin", F.explode(F.sequence(first_bin.cast("int"), last_bin.cast("int")))
        )
        .withColumn(
            "overlap", F.least(last_pos, bin_end) - F.greatest(first_pos, bin_start) + 1
        )
        .filter(F.col("overlap") > 0)
        .groupBy(*keys, "bin")
        .agg(F.sum("overlap").alias("n"), mean.alias("bin_mean"))
    )
    return means_df.withColumn(
        "variance_of_means", F.var_samp("bin_mean").over(Window.partitionBy(*keys))
    )


def _count_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(df.groupBy(*keys, "value").agg(F.count("*").alias("n")))


def _compute_quantiles_from_counts(
    counts_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    ranked_df = GroupOrder.plan(counts_df, keys, ["value"]).scan(counts_df, ["n"])
    return ranked_df.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(_interpolate_quantile(p).alias(name) for name, p in quantiles.items()),
    )


def _interpolate_quantile(probability: float) -> Column:
    position = probability * (F.col("n_total") - 1)
    lower = F.min(F.when(F.col("n_running") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("n_running") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
