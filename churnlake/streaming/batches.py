"""Helpers for starting streaming queries that process micro-batches with regular batch code."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnlake.sources.storage import short_lived_scratch


def build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, trigger_interval: str | None = None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to ``checkpoint_dir``.

    It processes all available data and stops, or keeps running if given a ``trigger_interval`` such as ``"30 seconds"``.
    """
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, load_id)`` with each micro-batch's new or updated rows.

    On restart, Spark replays the last uncommitted batch with the same rows and ``load_id``, so a
    handler that is idempotent on that ID gets exactly-once semantics. The load ID includes the query
    ID because batch IDs restart at 0 in a new checkpoint directory.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch(batch_df.sparkSession):
            handler(batch_df, f"{query_id}-{batch_id}")

    return (
        build_stream_writer(stream_df, checkpoint_dir, trigger_interval)
        .outputMode("update")
        .foreachBatch(handle_batch)
        .start()
    )
