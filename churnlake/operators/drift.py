"""Drift detection using two-sample tests between baseline and current data.

Each sample is scanned once to count its distinct values, and every statistic is computed exactly
from those counts. Nulls and non-finite numbers are ignored; strings are compared exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.logic import first_match
from churnlake.functions.numeric import finite_or_null, ratio_or_zero
from churnlake.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from churnlake.operators.ordering import compute_running_totals
from churnlake.operators.shaping import (
    split_columns_by_type,
    melt_numbers,
    tagged_union,
)

# Report labels for the baseline and current samples.
BASELINE_SIDE = "reference"
CURRENT_SIDE = "current"
# Lower bound on the baseline standard deviation used to normalize distances.
MIN_STDDEV = 0.001


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds for selecting each column's statistical test and flagging drift."""

    # Above this baseline sample size, p-values flag negligible differences, so distances are used instead.
    large_sample: int = 1000
    # A numeric column with at most this many distinct values is treated as categorical.
    few_values: int = 5
    distance: float = 0.1
    significance: float = 0.05
    # Fractions of drifted columns: exceeding the first two raises the status; reaching the last flags dataset drift.
    medium_share: float = 0.2
    high_share: float = 0.5
    dataset_share: float = 0.5


DEFAULT_POLICY = DriftPolicy()


def union_samples(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of both samples, tagging each row's source in ``side``."""
    return tagged_union(
        {
            BASELINE_SIDE: baseline_df.select(*columns),
            CURRENT_SIDE: current_df.select(*columns),
        },
        "side",
    )


def compare_samples(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute one row of statistics for each group and column that has values in both samples.

    All columns get the sample sizes ``n_ref`` and ``n_cur``, the number of ``categories`` across both
    samples, the number ``unseen`` in the baseline, the ``jensen_shannon`` distance, ``chi_square``
    (null if any are unseen) and ``z``, the absolute pooled two-proportion statistic for two categories.
    Numeric columns also get ``ks`` (the largest gap between the CDFs), the Wasserstein ``distance``
    (the area between them) and the baseline's ``ref_std``. Unused statistics are never computed.
    """
    counts_df = _count_values_per_side(
        union_samples(baseline_df, current_df, [*group_cols, *columns]),
        columns,
        group_cols,
    )
    keys = [*group_cols, "column_name"]
    cumulative_df = compute_running_totals(
        counts_df,
        keys,
        ["value", "category"],
        ["ref", "cur", "mass"],
        previous=["value"],
    )

    n_ref = F.col("ref_total")
    n_cur = F.col("cur_total")
    p, q = F.col("ref") / n_ref, F.col("cur") / n_cur
    cdf_gap = F.abs(F.col("ref_running") / n_ref - F.col("cur_running") / n_cur)
    pooled_proportion = (F.col("ref") + F.col("cur")) / (n_ref + n_cur)
    unseen_count = F.count_if(F.col("ref") == 0)
    return (
        cumulative_df.filter((n_ref > 0) & (n_cur > 0))
        .groupBy(*keys)
        .agg(
            F.sum("ref").alias("n_ref"),
            F.sum("cur").alias("n_cur"),
            F.count("*").alias("categories"),
            unseen_count.alias("unseen"),
            divergence_to_distance(F.sum(divergence_term(p, q))).alias(
                "jensen_shannon"
            ),
            F.when(
                unseen_count == 0, F.sum(F.try_divide(n_cur * F.pow(q - p, 2), p))
            ).alias("chi_square"),
            F.sqrt(
                F.sum(F.pow(q - p, 2) / pooled_proportion / (1 / n_ref + 1 / n_cur))
            ).alias("z"),
            F.max(cdf_gap).alias("ks"),
            F.coalesce(
                F.sum(_previous_cdf_gap() * (F.col("value") - F.col("value_previous"))),
                F.lit(0.0),
            ).alias("distance"),
            F.sqrt(
                F.sum(
                    F.when(
                        p > 0,
                        p * F.pow(F.col("value") - F.col("mass_total") / n_ref, 2),
                    )
                )
            ).alias("ref_std"),
        )
    )


def normed_distance() -> Column:
    """Return the Wasserstein ``distance`` normalized by the baseline standard deviation."""
    return F.col("distance") / F.greatest("ref_std", F.lit(MIN_STDDEV))


def ks_p_value() -> Column:
    """Return the asymptotic p-value of the Kolmogorov-Smirnov statistic from :func:`compare_samples`."""
    n_ref = F.col("n_ref").cast("double")
    n_cur = F.col("n_cur")
    return kolmogorov_tail(F.col("ks") * F.sqrt(n_ref * n_cur / (n_ref + n_cur)))


def chi_square_p_value() -> Column:
    """Return the chi-square goodness-of-fit p-value, or 0 if any category is missing from the baseline."""
    return F.when(F.col("unseen") > 0, 0.0).otherwise(
        chi_square_tail(F.col("chi_square"), F.col("categories") - 1)
    )


def detect_column_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    feature_cols: Sequence[str],
    class_cols: Sequence[str] = (),
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Test each column for drift, selecting the test by data type, cardinality and baseline sample size.

    ``class_cols``, such as the label and the prediction, are treated as categorical even when numeric.
    """
    numeric_cols, _ = split_columns_by_type(baseline_df, feature_cols)
    is_continuous = F.col("column_name").isin(numeric_cols) & (
        F.col("categories") > policy.few_values
    )
    is_large_sample = F.col("n_ref") > policy.large_sample
    score = F.col("drift_score")
    tests = [
        (
            is_large_sample & is_continuous,
            "wasserstein",
            normed_distance(),
            score >= policy.distance,
        ),
        (
            is_large_sample,
            "jensen_shannon",
            F.col("jensen_shannon"),
            score >= policy.distance,
        ),
        (is_continuous, "ks", ks_p_value(), score <= policy.significance),
        (
            F.col("categories") > 2,
            "chi_square",
            chi_square_p_value(),
            score < policy.significance,
        ),
        (
            F.lit(True),
            "z",
            normal_two_sided_tail(F.col("z")),
            score < policy.significance,
        ),
    ]
    conditions, test_names, scores, drift_flags = zip(*tests)
    return (
        compare_samples(baseline_df, current_df, [*feature_cols, *class_cols])
        .withColumn("drift_score", first_match(zip(conditions, scores)))
        .select(
            "column_name",
            first_match(zip(conditions, test_names)).alias("test_name"),
            "n_ref",
            "n_cur",
            "drift_score",
            first_match(zip(conditions, drift_flags)).alias("drift_detected"),
        )
    )


def summarize_dataset_drift(
    drift_df: DataFrame,
    label_col: str = "churned",
    prediction_col: str = "prediction",
    policy: DriftPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Summarize :func:`detect_column_drift` results in one row, based on the fraction of drifted columns."""
    drift_share = ratio_or_zero(F.count_if("drift_detected"), F.count("*"))
    status = (
        F.when(drift_share > policy.high_share, "HIGH")
        .when(drift_share > policy.medium_share, "MEDIUM")
        .otherwise("LOW")
    )
    return drift_df.agg(
        F.count("*").alias("total_features"),
        F.count_if("drift_detected").alias("drifted_features"),
        drift_share.alias("overall_drift_score"),
        status.alias("drift_status"),
        (drift_share >= policy.dataset_share).alias("dataset_drift"),
        F.max(F.when(F.col("column_name") == label_col, F.col("drift_detected"))).alias(
            "target_drift"
        ),
        F.max(
            F.when(F.col("column_name") == prediction_col, F.col("drift_detected"))
        ).alias("prediction_drift"),
    )


def proportion_test(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Run a pooled two-proportion z-test on each column's proportion of ones, ignoring values other than 0 and 1."""
    binary_df = melt_numbers(
        union_samples(baseline_df, current_df, columns), columns, ["side"]
    ).filter(F.col("value").isin(0, 1))
    ref_value, cur_value = (
        F.when(F.col("side") == side, F.col("value"))
        for side in (BASELINE_SIDE, CURRENT_SIDE)
    )
    proportions_df = binary_df.groupBy("column_name").agg(
        F.count(ref_value).alias("n_ref"),
        F.count(cur_value).alias("n_cur"),
        F.avg(ref_value).alias("share_ref"),
        F.avg(cur_value).alias("share_cur"),
        F.avg("value").alias("pooled"),
    )
    standard_error = F.sqrt(
        F.col("pooled")
        * (1 - F.col("pooled"))
        * (1 / F.col("n_ref") + 1 / F.col("n_cur"))
    )
    return (
        proportions_df.filter((F.col("n_ref") > 0) & (F.col("n_cur") > 0))
        .withColumn(
            "z", ratio_or_zero(F.col("share_cur") - F.col("share_ref"), standard_error)
        )
        .withColumn("p_value", normal_two_sided_tail(F.col("z")))
        .drop("pooled")
    )


def distance_by_segment(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    segment_cols: Sequence[str],
) -> DataFrame:
    """Compute drift scores per segment: normalized Wasserstein for numeric columns, Jensen-Shannon for strings."""
    numeric_cols, _ = split_columns_by_type(baseline_df, columns)
    stats_df = compare_samples(
        baseline_df.dropna(subset=segment_cols),
        current_df.dropna(subset=segment_cols),
        columns,
        segment_cols,
    )
    score = F.when(
        F.col("column_name").isin(numeric_cols), normed_distance()
    ).otherwise(F.col("jensen_shannon"))
    return stats_df.select(
        *segment_cols, "column_name", "n_ref", "n_cur", score.alias("drift_score")
    )


def with_distance_flag(
    scores_df: DataFrame, policy: DriftPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Add ``drift_detected`` for a distance-based ``drift_score``."""
    return scores_df.withColumn(
        "drift_detected", F.col("drift_score") >= policy.distance
    )


def divergence_term(p: Column, q: Column) -> Column:
    """Return one category's term of the Jensen-Shannon divergence (Lin 1991); a zero probability contributes 0."""
    p_term, q_term = (
        F.when(prob > 0, prob * F.log(2 * prob / (p + q))).otherwise(0.0)
        for prob in (p, q)
    )
    return (p_term + q_term) / 2


def divergence_to_distance(divergence: Column) -> Column:
    """Convert a Jensen-Shannon divergence to a distance.

    The divergence is clamped at 0 because rounding can make it slightly negative for nearly equal distributions.
    """
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _count_values_per_side(
    samples_df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each numeric ``value`` or string ``category`` per column and sample."""
    numeric_cols, _ = split_columns_by_type(samples_df, columns)
    stack_args = []
    for name in columns:
        value, category = (
            (finite_or_null(name), F.lit(None))
            if name in numeric_cols
            else (F.lit(None), F.col(name))
        )
        stack_args += [F.lit(name), value.cast("double"), category.cast("string")]
    is_baseline = F.col("side") == BASELINE_SIDE
    return (
        samples_df.select(
            "side",
            *group_cols,
            F.stack(F.lit(len(columns)), *stack_args).alias(
                "column_name", "value", "category"
            ),
        )
        .filter(F.col("value").isNotNull() | F.col("category").isNotNull())
        .groupBy(*group_cols, "column_name", "value", "category")
        .agg(
            F.count_if(is_baseline).alias("ref"), F.count_if(~is_baseline).alias("cur")
        )
        .withColumn("mass", F.col("value") * F.col("ref"))
    )


def _previous_cdf_gap() -> Column:
    """Return the absolute difference between the two empirical CDFs just below each value."""
    ref_cdf, cur_cdf = (
        (F.col(f"{side}_running") - F.col(side)) / F.col(f"{side}_total")
        for side in ("ref", "cur")
    )
    return F.abs(ref_cdf - cur_cdf)
