"""Streaming queries. Each runs a streaming job until all input is processed and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from churnlake.operators.container_logs import select_containers
from churnlake.sources.files import load_table, stream_table
from churnlake.sources.storage import create_scratch_dir
from churnlake.streaming import api_metrics
from churnlake.streaming.customers import customer_table, upsert_customer_stream
from churnlake.streaming.drift import DailyDriftMonitor
from churnlake.streaming.logs import collect_logs, read_logs


def stream_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest snapshot and validity flag from a stream with late and duplicate rows."""
    table = customer_table(spark, create_scratch_dir(spark, "customers"))
    upsert_customer_stream(
        stream_table(spark, data_dir, "customer_events"),
        table,
        _create_checkpoint_dir(spark),
    ).awaitTermination()
    return table.read()


def stream_request_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request, error and prediction rates per path over five-minute windows sliding every 30 seconds."""
    calls_df = stream_table(
        spark, data_dir, "api_calls", api_metrics.BATCH_BYTES_PER_CORE
    )
    table = api_metrics.rate_table(spark, create_scratch_dir(spark, "rates"))
    api_metrics.track_request_rates(
        calls_df, table, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return table.read()


def stream_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles over sliding five-minute windows from fixed histogram buckets."""
    calls_df = stream_table(
        spark, data_dir, "api_calls", api_metrics.BATCH_BYTES_PER_CORE
    )
    table = api_metrics.latency_table(spark, create_scratch_dir(spark, "latency"))
    api_metrics.track_latency(
        calls_df, table, _create_checkpoint_dir(spark)
    ).awaitTermination()
    return table.read()


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift for the categorical features and predictions by streaming the prediction log."""
    monitor = DailyDriftMonitor(
        load_table(spark, data_dir, "drift_baseline"),
        create_scratch_dir(spark, "daily-drift"),
    )
    monitor.watch(
        stream_table(spark, data_dir, "prediction_log"), _create_checkpoint_dir(spark)
    ).awaitTermination()
    return monitor.scores()


def select_container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest logs from all named containers into a table and return the application's log lines."""
    logs_path = create_scratch_dir(spark, "logs")
    collect_logs(
        stream_table(spark, data_dir, "container_logs"),
        logs_path,
        _create_checkpoint_dir(spark),
    ).awaitTermination()
    return select_containers(read_logs(spark, logs_path)).drop("log_date")


def _create_checkpoint_dir(spark: SparkSession) -> str:
    return create_scratch_dir(spark, "progress")
