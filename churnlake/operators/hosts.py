"""Host health metrics from node exporter time series, per instance and epoch-aligned window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.times import floor_time
from churnlake.operators.shaping import union_by_name
from churnlake.operators.timeseries import (
    compute_counter_deltas,
    label,
    label_matches,
    select_finite_samples,
)

# Node exporter metric names.
CPU_SECONDS = "node_cpu_seconds_total"
MEMORY_AVAILABLE = "node_memory_MemAvailable_bytes"
MEMORY_TOTAL = "node_memory_MemTotal_bytes"
BYTES_RECEIVED = "node_network_receive_bytes_total"
BYTES_TRANSMITTED = "node_network_transmit_bytes_total"
DISK_AVAILABLE = "node_filesystem_avail_bytes"

# Label values to exclude because they do not represent a physical network interface or disk.
LOOPBACK_DEVICE = "lo"
VIRTUAL_FILE_SYSTEMS = "tmpfs|overlay"
SYSTEM_MOUNTS = "/run.*|/sys.*|/proc.*"


def compute_cpu_and_memory_usage(
    samples_df: DataFrame, window_seconds: int
) -> DataFrame:
    """Compute ``cpu_pct`` from the mean CPU idle rate and ``memory_pct`` from each window's latest readings."""
    keys = ["instance", floor_time("ts", window_seconds).alias("window_start")]
    idle_rates_df = (
        compute_counter_deltas(
            samples_df.filter(_is_metric(CPU_SECONDS) & (label("mode") == "idle")),
            ["instance"],
        )
        .groupBy(*keys, "series_id")
        .agg(F.try_divide(F.sum("growth"), F.sum("seconds")).alias("idle_rate"))
    )
    memory_df = (
        select_finite_samples(
            samples_df.filter(_is_metric(MEMORY_AVAILABLE, MEMORY_TOTAL)), ["instance"]
        )
        .groupBy(*keys, "series_id", "metric")
        .agg(F.max("ts").alias("ts"), F.max_by("reading", "ts").alias("reading"))
    )
    available_bytes, total_bytes = (
        F.max(F.when(_is_metric(name), F.struct("ts", "series_id", "reading")))[
            "reading"
        ]
        for name in (MEMORY_AVAILABLE, MEMORY_TOTAL)
    )
    return (
        union_by_name([idle_rates_df, memory_df])
        .groupBy("instance", "window_start")
        .agg(
            (100 * (1 - F.avg("idle_rate"))).alias("cpu_pct"),
            (100 * (1 - F.try_divide(available_bytes, total_bytes))).alias(
                "memory_pct"
            ),
        )
    )


def compute_disk_and_network_usage(
    samples_df: DataFrame, window_seconds: int
) -> DataFrame:
    """Compute bytes received and transmitted per second, and the minimum free space across physical disks."""
    network_df = samples_df.filter(
        _is_metric(BYTES_RECEIVED, BYTES_TRANSMITTED)
        & (label("device") != LOOPBACK_DEVICE)
    )
    is_virtual = label_matches("fstype", VIRTUAL_FILE_SYSTEMS) | label_matches(
        "mountpoint", SYSTEM_MOUNTS
    )
    disks_df = samples_df.filter(_is_metric(DISK_AVAILABLE) & ~is_virtual)
    return (
        union_by_name(
            [
                compute_counter_deltas(network_df, ["instance"]),
                select_finite_samples(disks_df, ["instance"]),
            ]
        )
        .groupBy("instance", floor_time("ts", window_seconds).alias("window_start"))
        .agg(
            (
                F.sum(F.when(_is_metric(BYTES_RECEIVED), F.col("growth")))
                / window_seconds
            ).alias("receive_rate"),
            (
                F.sum(F.when(_is_metric(BYTES_TRANSMITTED), F.col("growth")))
                / window_seconds
            ).alias("transmit_rate"),
            F.min(F.when(_is_metric(DISK_AVAILABLE), F.col("reading"))).alias(
                "min_disk_avail"
            ),
        )
    )


def _is_metric(*metrics: str) -> Column:
    return F.col("metric").isin(*metrics)
