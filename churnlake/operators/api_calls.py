"""Service metrics computed from the HTTP request log.

The log may deliver a call more than once; apply :func:`deduplicate_calls` first.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.logic import first_match
from churnlake.functions.numeric import finite_or_null, is_finite, percent
from churnlake.functions.times import HOUR, floor_time
from churnlake.operators.histograms import (
    bucket_counts,
    cumulative_histograms,
    quantile_from_fixed_buckets,
)

# Upper bounds of the service's histogram buckets: latency in seconds and records per batch.
LATENCY_BOUNDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5)
BATCH_SIZE_BOUNDS = (1, 5, 10, 25, 50, 100, 250, 500, 1000)
# Maps each prediction path to its endpoint name.
ENDPOINTS = {
    "/predict/": "single",
    "/predict/batch": "batch",
    "/predict/by-customer-id": "customer_id",
}
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def deduplicate_calls(calls_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per call with ``call_id`` and the given columns.

    Rows with the same ``call_id`` are exact duplicates, so ``distinct`` is sufficient. It runs as a hash
    aggregate that deduplicates before the shuffle; ``dropDuplicates`` would need a sort for the string columns.
    """
    return calls_df.select("call_id", *columns).distinct()


def compute_request_counters(calls_df: DataFrame) -> DataFrame:
    """Roll up request and server error counts by method, path and status; ``level`` counts the active grouping keys."""
    keys = ["method", "path", "status_code"]
    counts_df = calls_df.groupBy(*keys).agg(
        F.count("*").alias("calls"), F.count_if(_is_server_error()).alias("errors")
    )
    level = (len(keys) - F.bit_count(F.grouping_id())).alias("level")
    return (
        counts_df.rollup(*keys)
        .agg(
            level,
            F.sum("calls").alias("requests"),
            F.sum("errors").alias("server_errors"),
        )
        .select(
            "level",
            *keys,
            "requests",
            "server_errors",
            percent("server_errors", "requests").alias("error_pct"),
        )
    )


def compute_business_counters(calls_df: DataFrame) -> DataFrame:
    """Count hourly predictions and feature lookups per prediction endpoint and across ``all`` endpoints."""
    endpoint = first_match(
        (F.col("path") == path, name) for path, name in ENDPOINTS.items()
    )
    churn = _total("churn_count")
    no_churn = _total("no_churn_count")
    lookups = F.count("lookup_status")
    successes = F.count_if(F.col("lookup_status") == "success")
    return (
        calls_df.filter(F.col("path").isin(*ENDPOINTS))
        .withColumn("endpoint", F.explode(F.array(endpoint, F.lit("all"))))
        .groupBy(floor_time("ts", HOUR).alias("hour_start"), "endpoint")
        .agg(
            churn.alias("churn"),
            no_churn.alias("no_churn"),
            percent(churn, churn + no_churn).alias("churn_pct"),
            lookups.alias("lookups"),
            percent(successes, lookups).alias("lookup_success_pct"),
        )
    )


def compute_route_histograms(calls_df: DataFrame) -> DataFrame:
    """Compute cumulative latency and batch size histograms for each method and path."""
    histograms = {
        "latency": (finite_or_null("duration_s"), LATENCY_BOUNDS),
        "batch_size": (F.col("batch_size"), BATCH_SIZE_BOUNDS),
    }
    return cumulative_histograms(calls_df, ["method", "path"], histograms)


def compute_sliding_rates(
    calls_df: DataFrame, window_seconds: int, slide_seconds: int
) -> DataFrame:
    """Compute request, error and prediction rates per path and sliding window, for batch or streaming input."""
    rates_df = calls_df.groupBy(
        _sliding_window(window_seconds, slide_seconds), "path"
    ).agg(
        F.count("*").alias("requests"),
        (F.count("*") / window_seconds).alias("request_rate"),
        percent(F.count_if(_is_server_error()), F.count("*")).alias("error_pct"),
        (_total("churn_count") / window_seconds).alias("churn_rate"),
        (_total("no_churn_count") / window_seconds).alias("no_churn_rate"),
    )
    return rates_df.select(
        F.col("window.start").alias("window_start"), *rates_df.columns[1:]
    )


def compute_sliding_quantiles(
    calls_df: DataFrame,
    metric_col: str,
    bounds: Sequence[float],
    window_seconds: int,
    slide_seconds: int,
    levels: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Estimate a column's quantiles per sliding window from fixed buckets, for batch or streaming input.

    Batch input is pre-aggregated into panes, the intervals between window boundaries, so that panes
    rather than individual calls are replicated across windows. Streaming input skips this step
    because update mode allows only one aggregation.
    """
    finite_df = calls_df.filter(is_finite(metric_col))
    counts = F.col("counts")
    n = F.col("n")
    histogram_aggs = F.count("*").alias("n"), bucket_counts(
        F.col(metric_col), bounds
    ).alias("counts")
    if calls_df.isStreaming:
        buckets_df = finite_df.groupBy(
            _sliding_window(window_seconds, slide_seconds)
        ).agg(*histogram_aggs)
    else:
        panes_df = finite_df.groupBy(
            floor_time("ts", math.gcd(window_seconds, slide_seconds)).alias("ts")
        ).agg(*histogram_aggs)
        merged_counts = F.array(
            *(F.sum(counts[bucket]) for bucket in range(len(bounds)))
        )
        buckets_df = panes_df.groupBy(
            _sliding_window(window_seconds, slide_seconds)
        ).agg(F.sum(n).alias("n"), merged_counts.alias("counts"))
    quantiles = (
        quantile_from_fixed_buckets(counts, n, bounds, level).alias(name)
        for name, level in levels.items()
    )
    return buckets_df.select(
        F.col("window.start").alias("window_start"), "n", *quantiles
    )


def _sliding_window(window_seconds: int, slide_seconds: int) -> Column:
    return F.window("ts", f"{window_seconds} seconds", f"{slide_seconds} seconds")


def _is_server_error() -> Column:
    return F.col("status_code").between(500, 599)


def _total(col_name: str) -> Column:
    return F.sum(F.zeroifnull(col_name))
