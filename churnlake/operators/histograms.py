"""Equal-width histograms for features and cumulative histograms for service metrics."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.operators.joins import join_group_columns


def equal_width_histogram(
    df: DataFrame,
    keys: Sequence[str],
    bins: int,
    count_conditions: Mapping[str, Column] | None = None,
    right_closed: bool = False,
    padding: float = 0.0,
) -> DataFrame:
    """Compute an equal-width histogram of the finite column ``value`` per group, including empty bins.

    ``count_conditions`` maps output columns to the conditions counted in each bin; by default ``n``
    counts all values. The outer bins include the minimum and maximum regardless of which side is closed.
    If a group has only one distinct value, its range is widened by ``padding`` on both sides.
    """
    count_conditions = count_conditions or {"n": F.lit(True)}
    min_value = F.min("value")
    max_value = F.max("value")
    pad = F.when(min_value == max_value, padding).otherwise(0.0)
    ranges_df = df.groupBy(*keys).agg(
        (min_value - pad).alias("low"), (max_value + pad).alias("high")
    )
    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    position = F.try_divide(bins * (F.col("value") - low), range_width)
    bin_index = F.least(
        F.greatest(
            F.ceil(position) - 1 if right_closed else F.floor(position), F.lit(0)
        ),
        F.lit(bins - 1),
    )
    bins_df = (
        join_group_columns(df, ranges_df, keys)
        .groupBy(*keys, "low", "high", bin_index.cast("int").alias("bin"))
        .agg(
            F.struct(
                *(
                    F.count_if(condition).alias(name)
                    for name, condition in count_conditions.items()
                )
            ).alias("counts")
        )
        .groupBy(*keys, "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "counts"))).alias(
                "by_bin"
            )
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    )
    return bins_df.select(
        *keys,
        "bin",
        (low + F.col("bin") * range_width / bins).alias("lower_edge"),
        (low + (F.col("bin") + 1) * range_width / bins).alias("upper_edge"),
        *(
            F.coalesce(F.try_element_at("by_bin", "bin")[name], F.lit(0)).alias(name)
            for name in count_conditions
        ),
    )


def bucket_counts(value: Column, bounds: Sequence[float]) -> Column:
    """Aggregate into an array with the count of values at or below each bound. Also works in streaming queries."""
    return F.array(*(F.count_if(value <= bound) for bound in bounds))


def cumulative_histograms(
    events_df: DataFrame,
    keys: Sequence[str],
    histograms: Mapping[str, tuple[Column, Sequence[float]]],
) -> DataFrame:
    """Compute one row per group, histogram and upper bound ``le`` in a single pass. The last bound is ``+Inf``.

    ``histograms`` maps each name to its value column (null when there is no observation) and bucket bounds.
    """
    summaries = [
        F.struct(
            F.lit(name).alias("histogram"),
            F.lit([*(f"{bound:g}" for bound in bounds), "+Inf"]).alias("le"),
            bucket_counts(value, [*bounds, math.inf]).alias("bucket_count"),
            F.count(value).alias("total_count"),
            F.sum(value.cast("double")).alias("total_sum"),
        )
        for name, (value, bounds) in histograms.items()
    ]
    summaries_df = (
        events_df.groupBy(*keys)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*keys, F.inline("summaries"))
    )
    return summaries_df.filter(F.col("total_count") > 0).select(
        "histogram",
        *keys,
        F.inline(F.arrays_zip("le", "bucket_count")),
        "total_count",
        "total_sum",
    )


def quantile_from_fixed_buckets(
    counts: Column, total: Column, bounds: Sequence[float], level: float
) -> Column:
    """Estimate a quantile from :func:`bucket_counts`, capped at the last bound."""
    rank = level * total
    edges = F.lit([0.0, *map(float, bounds)])
    bucket_index = F.size(F.filter(counts, lambda count: count < rank))
    lower_point = (
        F.get(edges, bucket_index),
        F.zeroifnull(F.get(counts, bucket_index - 1)),
    )
    upper_point = (F.get(edges, bucket_index + 1), F.get(counts, bucket_index))
    return F.coalesce(
        _interpolate(rank, lower_point, upper_point), F.lit(float(bounds[-1]))
    )


def quantiles_from_buckets(
    buckets_df: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles per group from one row per ``bound`` with its cumulative ``count``.

    Buckets are not scraped atomically, so a running maximum is applied to keep the counts monotonic.
    Groups are dropped unless they have a finite bound and a positive count (``total``) at the infinite bound.
    """
    bound, count = F.col("bound"), F.col("count")
    window = Window.partitionBy(*keys).orderBy(bound)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    monotonic_df = buckets_df.withColumns(
        {
            "count": F.max(count).over(window),
            "total": F.max(count).over(unbounded_window),
        }
    )
    lagged_df = monotonic_df.withColumns(
        {
            f"{name}_below": F.lag(name, 1, 0.0).over(window)
            for name in ("bound", "count")
        }
    )
    max_finite_bound = F.max(F.when(bound < math.inf, bound))

    def estimate_quantile(level: float) -> Column:
        rank = level * F.col("total")
        lower_point = (F.col("bound_below"), F.col("count_below"))
        contains_rank = (
            (F.col("count_below") < rank) & (count >= rank) & (bound < math.inf)
        )
        return F.coalesce(
            F.max(
                F.when(contains_rank, _interpolate(rank, lower_point, (bound, count)))
            ),
            max_finite_bound,
        )

    is_valid = (
        (F.max(bound) == math.inf) & max_finite_bound.isNotNull() & (F.max("total") > 0)
    )
    estimates = (estimate_quantile(level).alias(name) for name, level in levels.items())
    quantiles_df = lagged_df.groupBy(*keys).agg(
        is_valid.alias("_usable"), F.max("total").alias("total"), *estimates
    )
    return quantiles_df.filter("_usable").drop("_usable")


def _interpolate(
    rank: Column, lower_point: tuple[Column, Column], upper_point: tuple[Column, Column]
) -> Column:
    (low_bound, low_count), (high_bound, high_count) = lower_point, upper_point
    return low_bound + (high_bound - low_bound) * F.try_divide(
        rank - low_count, high_count - low_count
    )
