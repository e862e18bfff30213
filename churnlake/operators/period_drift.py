"""Drift scores for multiple periods of current data against a single baseline.

The baseline is not replicated per period, so the cost scales with the combined size of the two
tables regardless of the number of periods. When the two are unioned, baseline rows are identified
by a null period, which also makes them sort first in ties.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.concurrency import run_concurrently
from churnlake.functions.logic import evaluate_once
from churnlake.operators.drift import (
    divergence_to_distance,
    divergence_term,
    normed_distance,
)
from churnlake.operators.joins import join_group_columns
from churnlake.operators.ordering import GroupOrder
from churnlake.operators.shaping import (
    split_columns_by_type,
    melt_categories,
    melt_numbers,
    union_by_name,
)
from churnlake.sources.storage import materialize


def compute_distance_by_period(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Compare each period of the current data with the full baseline, excluding rows with a null period.

    Numeric columns use the normed Wasserstein distance and categorical columns use the Jensen-Shannon distance.
    """
    numeric_cols, categorical_cols = split_columns_by_type(baseline_df, columns)
    current_df = current_df.withColumn(
        period_col, evaluate_once(F.col(period_col))
    ).filter(F.col(period_col).isNotNull())
    tasks = [
        lambda: _compute_wasserstein_by_period(
            baseline_df, current_df, numeric_cols, period_col
        ),
        lambda: compute_jensen_shannon_by_period(
            count_categories(baseline_df, categorical_cols),
            count_categories(current_df, categorical_cols, [period_col]),
            period_col,
        ),
    ]
    return union_by_name(run_concurrently(baseline_df.sparkSession, tasks))


def count_categories(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row count ``n`` per group, ``column_name`` and ``category``."""
    return (
        melt_categories(df, columns, group_cols)
        .groupBy(*group_cols, "column_name", "category")
        .agg(F.count("*").alias("n"))
    )


def compute_jensen_shannon_by_period(
    baseline_counts_df: DataFrame, period_counts_df: DataFrame, period_col: str
) -> DataFrame:
    """Compute each period's Jensen-Shannon distance from the baseline, using counts from :func:`count_categories`."""
    counts_df = materialize(union_by_name([period_counts_df, baseline_counts_df]))
    keys = [period_col, "column_name"]
    with_totals_df = join_group_columns(
        counts_df, counts_df.groupBy(*keys).agg(F.sum("n").alias("size")), keys
    )
    is_baseline = F.col(period_col).isNull()
    reference_df = with_totals_df.filter(is_baseline).select(
        "column_name", "category", F.col("n").alias("ref")
    )
    # Safe to broadcast: one row per compared column.
    baseline_totals_df = F.broadcast(
        counts_df.filter(is_baseline)
        .groupBy("column_name")
        .agg(F.sum("n").alias("n_ref"))
    )
    joined_df = (
        with_totals_df.filter(~is_baseline)
        .join(reference_df, ["column_name", "category"], "left")
        .join(baseline_totals_df, "column_name")
    )

    ref_count = F.zeroifnull("ref")
    # A category missing from a period contributes ln(2) / 2 times its baseline share, so it needs no row.
    missing_divergence = (1 - F.sum(ref_count) / F.max("n_ref")) * (math.log(2) / 2)
    observed_divergence = F.sum(
        divergence_term(ref_count / F.col("n_ref"), F.col("n") / F.col("size"))
    )
    return joined_df.groupBy(*keys).agg(
        F.sum("n").alias("n_cur"),
        divergence_to_distance(observed_divergence + missing_divergence).alias(
            "drift_score"
        ),
    )


def _compute_wasserstein_by_period(
    baseline_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    period_col: str,
) -> DataFrame:
    """Compute the area between the two quantile functions as a sum over the current values.

    Let ``L(u)`` be the integral of the baseline's quantile function up to the cumulative share ``u``. A
    current value ``x`` that spans the cumulative shares ``a..b`` of its period contributes
    ``x * (2c - a - b) + L(a) + L(b) - 2 L(c)``, where ``c`` is the baseline's CDF at
    ``x``, clipped to ``a..b``. Sorting all rows together by value gives ``c``; sorting them by
    cumulative share gives ``L(a)`` and ``L(b)``.
    """
    baseline_stats_df = materialize(
        melt_numbers(baseline_df, columns)
        .groupBy("column_name")
        .agg(F.avg("value").alias("center"), F.stddev_pop("value").alias("ref_std"))
    )
    # Center on the baseline mean to keep L small and limit floating-point cancellation in the sum.
    counts_df = materialize(
        union_by_name(
            [
                melt_numbers(current_df, columns, [period_col]),
                melt_numbers(baseline_df, columns),
            ]
        )
        .groupBy(period_col, "column_name", "value")
        .agg(F.count("*").alias("n"))
        .join(baseline_stats_df, "column_name")
        .select(
            period_col,
            "column_name",
            "value",
            "n",
            (F.col("value") - F.col("center")).alias("x"),
        )
    )
    endpoints_df = materialize(
        _build_interval_endpoints(
            _with_cumulative_shares(counts_df, period_col), period_col
        )
    )
    filled_df = GroupOrder.plan(endpoints_df, ["column_name"], ["u", period_col]).scan(
        endpoints_df, carry=["level", "slope"]
    )
    area = F.sum(
        F.col("term") + F.col("sign") * (F.col("level") + F.col("slope") * F.col("u"))
    )
    return (
        filled_df.filter(F.isnotnull(period_col))
        .groupBy(period_col, "column_name")
        .agg(F.sum("n").alias("n_cur"), F.greatest(area, F.lit(0.0)).alias("distance"))
        .join(baseline_stats_df, "column_name")
        .select(
            period_col, "column_name", "n_cur", normed_distance().alias("drift_score")
        )
    )


def _with_cumulative_shares(counts_df: DataFrame, period_col: str) -> DataFrame:
    """Add each value's cumulative shares ``a`` and ``b``, the baseline CDF ``share``, and ``area = L(share)``."""
    value_order = GroupOrder.plan(counts_df, ["column_name"], ["value", period_col])
    total_count = F.col("n_total")
    share_cols = {
        "a": (F.col("n_running") - F.col("n")) / total_count,
        "b": F.col("n_running") / total_count,
        "share": F.when(F.isnull(period_col), F.col("n_running") / total_count),
        "area": F.when(F.isnull(period_col), F.col("mass_running") / total_count),
    }
    running_totals_df = value_order.within(period_col).scan(
        counts_df.withColumn("mass", F.col("x") * F.col("n")), sums=["n", "mass"]
    )
    return value_order.scan(
        running_totals_df.withColumns(share_cols), carry=["share", "area"]
    )


def _build_interval_endpoints(ranked_df: DataFrame, period_col: str) -> DataFrame:
    """Expand each value into interval endpoints at cumulative share ``u``.

    A baseline value yields one row: starting at ``u``, ``L`` is the line ``level + slope * u``. A
    current value yields one row for ``a`` and one for ``b``, each contributing ``term + sign * L(u)``.
    """
    x = F.col("x")
    a = F.col("a")
    b = F.col("b")
    share = F.zeroifnull("share")
    is_baseline = F.isnull(period_col)
    c = F.least(F.greatest(share, a), b)
    # When c equals a or b, the -2 L(c) term is applied by flipping that endpoint's sign instead.
    value_term = x * (2 * c - a - b) - F.when(
        (a < share) & (share < b), 2 * F.col("area")
    ).otherwise(0.0)

    def build_endpoint(
        u: Column, is_positive: Column, term: Column, n: Column
    ) -> Column:
        return F.struct(
            u.alias("u"),
            F.when(is_positive, 1).otherwise(-1).alias("sign"),
            term.alias("term"),
            n.alias("n"),
        )

    lower = build_endpoint(a, share > a, value_term, F.col("n"))
    upper = build_endpoint(b, share < b, F.lit(0.0), F.lit(0))
    return ranked_df.select(
        period_col,
        "column_name",
        F.when(is_baseline, F.col("area") - x * b).alias("level"),
        F.when(is_baseline, x).alias("slope"),
        F.inline(F.when(is_baseline, F.array(lower)).otherwise(F.array(lower, upper))),
    )
