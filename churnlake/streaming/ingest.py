"""Ingest the snapshot topic into the bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.concurrency import repartition_for_parsing
from churnlake.operators.messages import decode_snapshots
from churnlake.sources.lakehouse import REJECTED_MESSAGES, TOPIC_EVENTS, Lakehouse
from churnlake.sources.storage import cached
from churnlake.sources.topics import Topic
from churnlake.streaming.batches import for_each_batch


def ingest_topic(
    topic: Topic,
    lake: Lakehouse,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Append each new message to bronze with its offset as ``seq``, or quarantine it with a reject reason.

    Offsets are committed only after both writes, so a restart neither loses nor duplicates messages.
    Nothing is written if there are no new messages. With ``strict``, a rejected message fails the whole batch.
    """
    lake.create()

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        is_rejected = F.col("reject_reason").isNotNull()
        decoded_df = decode_snapshots(
            repartition_for_parsing(batch_df, "msg_offset")
        ).withColumns(
            {
                "seq": F.col("msg_offset"),
                **{
                    name: F.when(is_rejected, F.col(name))
                    for name in ("msg_key", "msg_value")
                },
            }
        )
        with cached(decoded_df):
            if strict and (rejected_row := decoded_df.filter(is_rejected).first()):
                raise ValueError(
                    f"The message at offset {rejected_row['msg_offset']} is rejected: {rejected_row['reject_reason']}"
                )
            lake.append(TOPIC_EVENTS, decoded_df.filter(~is_rejected), load_id)
            lake.append(REJECTED_MESSAGES, decoded_df.filter(is_rejected), load_id)

    return for_each_batch(
        topic.stream(lake.spark), write_batch, checkpoint_dir, trigger_interval
    )
