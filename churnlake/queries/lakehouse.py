"""Queries for the lakehouse layers and the online feature store."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.concurrency import run_concurrently
from churnlake.operators.layers import get_current_customers, to_gold, to_silver
from churnlake.operators.profiling import get_lowest_ids
from churnlake.operators.requests import extract_requested_ids
from churnlake.operators.shaping import union_by_name
from churnlake.plans import refresh
from churnlake.queries import AS_OF
from churnlake.queries.gold import build_online_store
from churnlake.schemas import FEATURE_NAMES, SNAPSHOT
from churnlake.sources.files import load_table, table_location, write_parquet
from churnlake.sources.lakehouse import (
    CUSTOMER_EVENTS,
    CUSTOMERS,
    REJECTED_MESSAGES,
    Lakehouse,
)
from churnlake.sources.online_store import MODEL_INPUTS, OnlineStore
from churnlake.sources.storage import create_scratch_dir
from churnlake.sources.topics import FolderTopic
from churnlake.streaming.ingest import ingest_topic


def ingest_topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all topic messages into bronze and return one row per stored or quarantined message."""
    lake = Lakehouse.in_scratch(spark)
    ingest_topic(
        _open_topic(data_dir), lake, f"{lake.root}/progress"
    ).awaitTermination()
    accepted_df = lake.read(CUSTOMER_EVENTS).withColumnRenamed("seq", "msg_offset")
    messages_df = union_by_name([accepted_df, lake.read(REJECTED_MESSAGES)])
    return messages_df.select("msg_offset", "reject_reason", *SNAPSHOT.names)


def publish_snapshots_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each bronze row as a keyed JSON message and read the messages back from the topic."""
    topic = FolderTopic(create_scratch_dir(spark, "topic"))
    refresh.publish_snapshots(load_table(spark, data_dir, "customer_events"), topic)
    return topic.read(spark).select(
        F.col("msg_offset").alias("seq"), "msg_key", "msg_value"
    )


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the silver table, keeping each customer's latest snapshot if it is valid."""
    lake = _create_lakehouse(spark, data_dir)
    refresh.rebuild_silver(lake)
    return lake.read(CUSTOMERS).select(*SNAPSHOT.names)


def lakehouse_refresh_gold(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild silver and gold, and return the gold export."""
    lake = _create_lakehouse(spark, data_dir)
    return refresh.refresh_gold(lake, as_of, f"{lake.root}/export.parquet")


def layer_reconciliation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the bronze rows per ingest date that were superseded, were invalid, or reached silver and gold."""
    lake = _create_lakehouse(spark, data_dir)
    refresh.rebuild_silver(lake)
    refresh.rebuild_gold(lake, as_of)
    return lake.sql(refresh.RECONCILIATION_SQL)


def materialize_online_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, months: int = 3
) -> DataFrame:
    """Backfill the online store from successive month-end gold snapshots and return its final contents."""
    month_index = 12 * as_of.year + as_of.month - 1
    cutoffs = [
        datetime(n // 12, n % 12 + 1, 1, tzinfo=UTC)
        for n in range(month_index - months + 1, month_index + 1)
    ]
    scratch_dir = create_scratch_dir(spark, "backfill")
    events_df = load_table(spark, data_dir, "customer_events")

    def export_as_of(end: datetime) -> DataFrame:
        ingested_df = events_df.filter(
            F.isnull("ingest_date") | (F.col("ingest_date") < end.date())
        )
        return write_parquet(
            to_gold(to_silver(ingested_df), end),
            f"{scratch_dir}/gold-{end:%Y%m%dT%H%M%S}.parquet",
        )

    store = OnlineStore(spark, f"{scratch_dir}/online-store")
    for end, export_df in zip(
        cutoffs,
        run_concurrently(spark, [partial(export_as_of, end) for end in cutoffs]),
    ):
        store.materialize(export_df, end)
    return store.read().select(
        "customer_id", "event_timestamp", "created_timestamp", *FEATURE_NAMES, "churned"
    )


def daily_refresh_topic_to_store(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily refresh on a lakehouse and store seeded with history; return store rows with their change type."""
    lake = _create_lakehouse(spark, data_dir)
    store = build_online_store(spark, data_dir, as_of)
    checkpoint_dir = f"{lake.root}/progress"
    export_path = f"{lake.root}/export.parquet"
    stored_df = refresh.daily_refresh(
        _open_topic(data_dir), lake, store, as_of, checkpoint_dir, export_path
    )
    return stored_df.select(
        "customer_id", "change", "event_timestamp", *FEATURE_NAMES, "churned"
    )


def lookup_feature_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demographic and behavioral features and the lookup status for each requested customer ID."""
    requests_df = extract_requested_ids(load_table(spark, data_dir, "scoring_requests"))
    features_df = build_online_store(spark, data_dir).lookup(requests_df, MODEL_INPUTS)
    return features_df.select(
        "request_id", "customer_id", "lookup_status", "event_timestamp", *FEATURE_NAMES
    )


def sample_customer_ids(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return sample feature store customer IDs for testing the service, along with the total ID count."""
    return get_lowest_ids(
        get_current_customers(load_table(spark, data_dir, "customer_events")),
        "customer_id",
        limit,
    )


def _create_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    return Lakehouse.in_scratch(
        spark, history=table_location(data_dir, "customer_events")
    )


def _open_topic(data_dir: str) -> FolderTopic:
    return FolderTopic(table_location(data_dir, "topic_messages"))
