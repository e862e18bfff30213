"""Maintain the latest snapshot per customer from a stream of bronze rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnlake.operators.layers import get_latest_snapshots
from churnlake.operators.validation import SILVER_RULES, passes_rules
from churnlake.schemas import BOOLEAN, BRONZE, get_field_types, struct
from churnlake.sources.snapshots import SnapshotTable
from churnlake.streaming.batches import for_each_batch


def customer_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return a table with one row per customer. Rows where ``is_valid`` is true match a full silver rebuild."""
    return SnapshotTable.bucketed(
        spark, path, struct(**get_field_types(BRONZE), is_valid=BOOLEAN), "customer_id"
    )


def upsert_customer_stream(
    events_df: DataFrame,
    table: SnapshotTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into a :func:`customer_table`, rewriting only the affected buckets.

    There is no watermark: rows can arrive arbitrarily late but never overwrite a newer snapshot.
    Invalid snapshots are also stored, so that a late-arriving, older valid snapshot cannot replace
    them. The upsert keeps the latest row per key, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        latest_df = get_latest_snapshots(batch_df).withColumn(
            "is_valid", passes_rules(SILVER_RULES)
        )
        table.upsert(
            latest_df, ["customer_id"], recency=["created_at", "seq"], load_id=load_id
        )

    return for_each_batch(
        events_df.select(*BRONZE.names), upsert_batch, checkpoint_dir, trigger_interval
    )
