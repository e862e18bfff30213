"""Ingest container logs into a log table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnlake.functions.times import utc_date
from churnlake.operators.container_logs import label_lines
from churnlake.schemas import DATE, STRING, TIMESTAMP, struct
from churnlake.streaming.batches import build_stream_writer

_LOG_SCHEMA = struct(
    ts=TIMESTAMP,
    container_name=STRING,
    service=STRING,
    compose_project=STRING,
    logstream=STRING,
    line=STRING,
    log_date=DATE,
)


def collect_logs(
    logs_df: DataFrame,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append log lines from all named containers to a date-partitioned table, exactly once."""
    labelled_df = label_lines(logs_df).withColumn("log_date", utc_date("ts"))
    return (
        build_stream_writer(labelled_df, checkpoint_dir, trigger_interval)
        .partitionBy("log_date")
        .start(path, format="parquet")
    )


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`collect_logs`."""
    return spark.read.schema(_LOG_SCHEMA).parquet(path)
