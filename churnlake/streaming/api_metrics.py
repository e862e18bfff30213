"""Live request rates and latency over sliding windows, for dashboards."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnlake.functions.times import MINUTE, utc_date
from churnlake.operators.api_calls import (
    LATENCY_BOUNDS,
    PERCENTILES,
    compute_sliding_quantiles,
    compute_sliding_rates,
)
from churnlake.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct
from churnlake.sources.snapshots import SnapshotTable
from churnlake.streaming.batches import for_each_batch

# Five-minute windows that slide every 30 seconds.
WINDOW, SLIDE = 5 * MINUTE, 30
# Target batch size, chosen to amortize the fixed cost of committing all state and rewriting affected date partitions.
BATCH_BYTES_PER_CORE = 16 * 1024 * 1024
# Session config: number of state partitions for a new query. A resumed query keeps its checkpointed count.
STATE_PARTITIONS_SETTING = "spark.churnlake.statePartitions"

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Lower bound on the core count, since a cluster that is still starting up reports fewer cores than it will have.
_LEAST_CORES = 8


def rate_table(spark: SparkSession, location: str) -> SnapshotTable:
    """Return the request rate table, with one row per window and path."""
    rate_fields = dict.fromkeys(
        ("request_rate", "error_pct", "churn_rate", "no_churn_rate"), DOUBLE
    )
    schema = struct(window_start=TIMESTAMP, path=STRING, requests=LONG, **rate_fields)
    return SnapshotTable(spark, location, schema, utc_date("window_start"))


def latency_table(spark: SparkSession, location: str) -> SnapshotTable:
    """Return the latency percentile table, with one row per window."""
    schema = struct(
        window_start=TIMESTAMP, n=LONG, **dict.fromkeys(PERCENTILES, DOUBLE)
    )
    return SnapshotTable(spark, location, schema, utc_date("window_start"))


def track_request_rates(
    calls: DataFrame,
    table: SnapshotTable,
    progress: str,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts into a :func:`rate_table`. See :func:`deduplicate_calls` for ``lateness``."""
    calls = calls.select(
        "call_id", "ts", "path", "status_code", "churn_count", "no_churn_count"
    )
    rates_df = compute_sliding_rates(deduplicate_calls(calls, lateness), WINDOW, SLIDE)
    return _start_upsert_stream(
        rates_df, table, ["window_start", "path"], progress, every
    )


def track_latency(
    calls: DataFrame,
    table: SnapshotTable,
    progress: str,
    every: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts into a :func:`latency_table`. See :func:`deduplicate_calls` for ``lateness``."""
    calls = calls.select("call_id", "ts", "duration_s")
    quantiles_df = compute_sliding_quantiles(
        deduplicate_calls(calls, lateness), "duration_s", LATENCY_BOUNDS, WINDOW, SLIDE
    )
    return _start_upsert_stream(quantiles_df, table, ["window_start"], progress, every)


def deduplicate_calls(calls: DataFrame, lateness: str | None = None) -> DataFrame:
    """Drop duplicate calls within and across micro-batches.

    By default there is no watermark, so every call ID stays in state. Setting ``lateness``, such as
    ``"1 day"``, adds a watermark that bounds the state and drops calls arriving later than that.
    """

    # Streaming dropDuplicates has no map-side deduplication, so a heavily duplicated ID would skew one task.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["call_id"].to_numpy(), return_index=True)[1]
            )

    batch_deduped_df = calls.mapInArrow(deduplicate_arrow_batches, calls.schema)
    if lateness:
        return batch_deduped_df.withWatermark("ts", lateness).dropDuplicates(
            ["call_id", "ts"]
        )
    return batch_deduped_df.dropDuplicates(["call_id"])


def _start_upsert_stream(
    metrics_df: DataFrame,
    table: SnapshotTable,
    keys: Sequence[str],
    progress: str,
    every: str | None,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        table.upsert(batch_df, keys, load_id=load_id)

    # A streaming query copies the session config at startup, so the original value can be restored afterwards.
    conf = metrics_df.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, _get_num_state_partitions(metrics_df.sparkSession))
    try:
        return for_each_batch(metrics_df, upsert_batch, progress, every)
    finally:
        conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def _get_num_state_partitions(spark: SparkSession) -> int:
    """Return the state partition count: by default one per core, capped at the shuffle partition count.

    Every task of a stateful operator reports metrics for all state partitions, so per-batch metrics
    grow quadratically with the partition count. Adaptive query execution does not coalesce them either.
    """
    default = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)),
        max(spark.sparkContext.defaultParallelism, _LEAST_CORES),
    )
    return int(spark.conf.get(STATE_PARTITIONS_SETTING, str(default)))
