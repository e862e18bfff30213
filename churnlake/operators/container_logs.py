"""Labelling and filtering of container logs, for batch or streaming input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.text import matches

# Regex matching the application's container names.
APPLICATION_CONTAINERS = "scoring-.*|airflow-.*|node_exporter"


def label_lines(logs_df: DataFrame) -> DataFrame:
    """Return labelled log lines from named containers. The container runtime reports names as ``/name``."""
    container_name = F.substr("container", F.lit(2))
    return logs_df.filter(
        F.col("container").startswith("/") & (container_name != "")
    ).select(
        "ts",
        container_name.alias("container_name"),
        F.coalesce("compose_service", F.lit("")).alias("service"),
        F.coalesce("compose_project", F.lit("")).alias("compose_project"),
        F.coalesce("log_stream", F.lit("")).alias("logstream"),
        "line",
    )


def select_containers(
    labelled_df: DataFrame, pattern: str = APPLICATION_CONTAINERS
) -> DataFrame:
    """Return the log lines whose container name fully matches the regex ``pattern``."""
    return labelled_df.filter(matches("container_name", pattern))
