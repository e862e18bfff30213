"""Telemetry queries for monitoring the service, its hosts and its job scheduler."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.times import HOUR, MINUTE, floor_time
from churnlake.operators import api_calls, hosts, statsd, timeseries
from churnlake.operators.profiling import approximate_quantiles
from churnlake.operators.shaping import tagged_union
from churnlake.queries import AS_OF
from churnlake.sources.files import load_table

# Dashboards use a five-minute window and refresh every 30 seconds.
WINDOW, REFRESH = 5 * MINUTE, 30
# Maximum rank error of an approximate latency percentile, as a fraction of all calls.
LATENCY_RANK_ERROR = 0.002


def api_request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HTTP calls by method, path and status, with subtotals and the server error percentage."""
    return api_calls.compute_request_counters(
        _load_distinct_calls(spark, data_dir, "method", "path", "status_code")
    )


def api_business_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly predictions by endpoint, with the predicted churn percentage and the lookup success rate."""
    calls_df = _load_distinct_calls(
        spark, data_dir, "ts", "path", "churn_count", "no_churn_count", "lookup_status"
    )
    return api_calls.compute_business_counters(calls_df)


def api_cumulative_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative histograms of latency and batch size per route."""
    return api_calls.compute_route_histograms(
        _load_distinct_calls(
            spark, data_dir, "method", "path", "duration_s", "batch_size"
        )
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles per path from raw durations instead of fixed buckets."""
    calls_df = _load_distinct_calls(
        spark, data_dir, "ts", "path", "duration_s"
    ).withColumn("hour_start", floor_time("ts", HOUR))
    group_keys = ["hour_start", "path"]
    quantiles_df = approximate_quantiles(
        calls_df, ["duration_s"], api_calls.PERCENTILES, LATENCY_RANK_ERROR, group_keys
    )
    return quantiles_df.select(
        *group_keys, "n", *api_calls.PERCENTILES, F.col("max_value").alias("max_s")
    )


def batch_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and p95 record count per batch call over sliding ten-minute windows."""
    calls_df = _load_distinct_calls(spark, data_dir, "ts", "batch_size")
    quantiles = {"p50": 0.5, "p95": 0.95}
    return api_calls.compute_sliding_quantiles(
        calls_df,
        "batch_size",
        api_calls.BATCH_SIZE_BOUNDS,
        10 * MINUTE,
        REFRESH,
        quantiles,
    )


def server_error_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count and server error percentage per instance and window from scraped counters."""
    request_counters_df = _load_metric_samples(spark, data_dir).filter(
        F.col("metric") == "http_requests_total"
    )
    error_share_df = timeseries.compute_increase_share(
        request_counters_df, "status_code", "5..", ["instance"], WINDOW
    )
    return error_share_df.withColumnsRenamed(
        {"increase": "requests", "share_pct": "error_pct"}
    )


def target_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored target's scrape success rate, current status and last failed scrape time."""
    return timeseries.compute_availability(
        _load_metric_samples(spark, data_dir).filter(F.col("metric") == "up"),
        ["job", "instance"],
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reset-aware increase and rate of each counter, by job, over sliding windows."""
    counters_df = _load_metric_samples(spark, data_dir).filter(
        F.col("metric").endswith("_total")
    )
    return timeseries.compute_sliding_increase(counters_df, ["job"], WINDOW, REFRESH)


def counter_rates_by_label(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] | None = None,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the sliding-window increase and rate per counter and label. Defaults to all counters and labels."""
    metric_filter = (
        F.col("metric").endswith("_total")
        if metrics is None
        else F.col("metric").isin(*metrics)
    )
    return timeseries.compute_sliding_increase_by_label(
        _load_metric_samples(spark, data_dir).filter(metric_filter),
        labels,
        WINDOW,
        REFRESH,
    )


def latency_quantiles_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per window across all instances from scraped histogram counters."""
    buckets_df = _load_metric_samples(spark, data_dir).filter(
        F.col("metric") == "http_request_duration_seconds_bucket"
    )
    return timeseries.compute_histogram_quantiles(
        buckets_df, [], WINDOW, api_calls.PERCENTILES
    )


def latest_gauges(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest sample of each gauge, with its age."""
    return timeseries.get_latest_samples(
        _load_gauge_samples(spark, data_dir), ["job", "instance"], as_of
    )


def gauge_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample scraped and scheduler gauges to the refresh interval, forward-filling for up to one window."""
    scraped_df = timeseries.select_finite_samples(
        _load_gauge_samples(spark, data_dir), ["instance"]
    )
    statsd_df = _load_scheduler_metrics(spark, data_dir).filter(F.col("kind") == "g")
    sources = {
        "scrape": scraped_df.withColumn("series", F.col("series_id").cast("string")),
        "statsd": statsd_df.withColumns(
            {"series": F.col("name"), "instance": F.lit(""), "reading": F.col("amount")}
        ),
    }
    series_keys = ["source", "series"]
    samples_df = tagged_union(sources, "source").select(
        *series_keys, "metric", "instance", "ts", "reading", "packet_id"
    )
    return timeseries.resample_series(
        samples_df, series_keys, ["ts", "packet_id"], REFRESH, WINDOW
    ).drop("packet_id")


def scheduler_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each scheduler's heartbeat counter increased in the two minutes before each check."""
    heartbeats_df = _load_metric_samples(spark, data_dir).filter(
        F.col("metric").endswith("_scheduler_heartbeat_total")
    )
    return timeseries.check_liveness(
        heartbeats_df, every=REFRESH, beat_within=2 * MINUTE, forget_after=WINDOW
    )


def host_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU and memory usage per host and window."""
    return hosts.compute_cpu_and_memory_usage(
        _load_metric_samples(spark, data_dir), WINDOW
    )


def host_disk_and_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network throughput and minimum free disk space per host and window."""
    return hosts.compute_disk_and_network_usage(
        _load_metric_samples(spark, data_dir), WINDOW
    )


def map_statsd_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the scheduler's raw StatsD packets to labeled metrics."""
    metrics_df = _load_scheduler_metrics(spark, data_dir)
    return metrics_df.select(
        "packet_id",
        "ts",
        "metric",
        "dag_id",
        "task_id",
        "status",
        "pool_name",
        "amount",
    )


def failed_task_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the scheduler's tasks by failure count over the last 24 hours."""
    return statsd.rank_task_failures(
        _load_scheduler_metrics(spark, data_dir), as_of - timedelta(hours=24), as_of
    )


def task_finish_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute task success and failure rates per DAG and window."""
    return statsd.compute_task_finish_rates(
        _load_scheduler_metrics(spark, data_dir), WINDOW
    )


def scheduled_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly run counts, p95 run duration and p95 schedule delay per DAG."""
    return statsd.compute_run_statistics(_load_scheduler_metrics(spark, data_dir))


def _load_distinct_calls(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return api_calls.deduplicate_calls(
        load_table(spark, data_dir, "api_calls"), columns
    )


def _load_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "metric_samples")


def _load_gauge_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_metric_samples(spark, data_dir).filter(
        ~F.col("metric").endswith("_total") & ~F.col("metric").endswith("_bucket")
    )


def _load_scheduler_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return statsd.map_packets(
        load_table(spark, data_dir, "statsd_lines"), statsd.load_mapping()
    )
