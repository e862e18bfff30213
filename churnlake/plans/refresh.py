"""Nightly pipeline from the topic through bronze, silver and gold to the online store.

Each stage is derived from the previous one, so the pipeline can safely be rerun after a failure.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.concurrency import run_concurrently
from churnlake.operators.layers import to_gold, to_silver
from churnlake.operators.messages import encode_snapshots
from churnlake.sources.files import write_parquet
from churnlake.sources.lakehouse import (
    CHURN_FEATURES,
    CUSTOMER_EVENTS,
    CUSTOMERS,
    UNTIMED_CUSTOMERS,
    Lakehouse,
)
from churnlake.sources.online_store import OnlineStore
from churnlake.sources.topics import Topic
from churnlake.streaming.ingest import ingest_topic

log = logging.getLogger(__name__)

# Reconciles bronze row counts with silver and gold by ingest date.
RECONCILIATION_SQL = """
WITH loaded AS (
    SELECT ingest_date, count(*) AS n, count(DISTINCT customer_id) AS customers FROM bronze GROUP BY ingest_date
), latest AS (
    SELECT ingest_date
    FROM (
        SELECT ingest_date, row_number() OVER (
            PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST, from_topic DESC, seq DESC
        ) AS place
        FROM bronze
    )
    WHERE place = 1
), tallies (ingest_date, bronze_rows, bronze_customers, latest_rows, silver_rows, gold_rows) AS (
    SELECT ingest_date, n, customers, 0, 0, 0 FROM loaded
    UNION ALL
    SELECT ingest_date, 0, 0, 1, 0, 0 FROM latest
    UNION ALL
    SELECT silver.ingest_date, 0, 0, 0, 1, if(gold.customer_id IS NULL, 0, 1)
    FROM silver LEFT JOIN gold ON gold.customer_id = CAST(silver.customer_id AS STRING)
)
SELECT
    ingest_date,
    sum(bronze_rows) AS bronze_rows,
    sum(bronze_customers) AS bronze_customers,
    sum(bronze_rows - latest_rows) AS superseded_rows,
    sum(latest_rows - silver_rows) AS invalid_rows,
    sum(silver_rows) AS silver_rows,
    sum(gold_rows) AS gold_rows
FROM tallies
GROUP BY ingest_date
"""


def publish_snapshots(events: DataFrame, topic: Topic) -> dict[str, float | None]:
    """Publish or replay bronze rows to the topic and return the ``published`` count and ``churn_rate``."""
    topic.publish(encode_snapshots(events))
    churn_rate = F.avg(F.when(F.col("churn").isin(0, 1), F.col("churn")))
    summary = (
        events.agg(F.count("*").alias("published"), churn_rate.alias("churn_rate"))
        .first()
        .asDict()
    )
    log.info(
        "Published %(published)s snapshots with a churn rate of %(churn_rate)s", summary
    )
    return summary


def rebuild_silver(lake: Lakehouse) -> None:
    """Overwrite silver with each customer's latest snapshot, if valid. Skip the rebuild if bronze is empty."""
    lake.create()
    bronze_df = lake.read(CUSTOMER_EVENTS)
    if bronze_df.isEmpty():
        log.warning("Bronze is empty; silver keeps its rows")
        return
    lake.overwrite(CUSTOMERS, to_silver(bronze_df))


def rebuild_gold(lake: Lakehouse, run_time: datetime) -> None:
    """Rebuild gold from silver and quarantine customers without an event time. Skip both if silver is empty."""
    lake.create()
    silver_df = lake.read(CUSTOMERS)
    if silver_df.isEmpty():
        log.warning("Silver is empty; gold keeps its rows")
        return
    run_concurrently(
        lake.spark,
        [
            lambda: lake.overwrite(CHURN_FEATURES, to_gold(silver_df, run_time)),
            lambda: lake.overwrite(
                UNTIMED_CUSTOMERS, silver_df.filter(F.col("created_at").isNull())
            ),
        ],
    )


def export_gold(lake: Lakehouse, path: str) -> DataFrame:
    """Overwrite the Parquet export of gold and return it. Fails if the gold table does not exist."""
    return write_parquet(lake.read(CHURN_FEATURES), path, replace=True)


def refresh_gold(lake: Lakehouse, run_time: datetime, export_path: str) -> DataFrame:
    """Rebuild silver and gold from bronze and return the new export."""
    rebuild_silver(lake)
    rebuild_gold(lake, run_time)
    return export_gold(lake, export_path)


def daily_refresh(
    topic: Topic,
    lake: Lakehouse,
    store: OnlineStore,
    run_time: datetime,
    checkpoint_path: str,
    export_path: str,
) -> DataFrame:
    """Drain the topic, rebuild the layers, export gold and upsert all of it into the online store.

    Returns the store's rows with a ``change`` column set to the first matching status: ``inserted`` by
    this run, ``stale`` if no longer in gold, ``updated`` if the row came from the topic, else ``unchanged``.
    """
    existing_ids_df = store.read().select(
        "customer_id", F.lit(True).alias("_was_stored")
    )
    ingest_topic(topic, lake, checkpoint_path).awaitTermination()
    store.upsert(refresh_gold(lake, run_time, export_path), run_time)

    gold_customers_df = lake.read(CUSTOMERS).filter(F.col("created_at").isNotNull())
    change_type = (
        F.when(F.isnull("_was_stored"), "inserted")
        .when(F.isnull("from_topic"), "stale")
        .when(F.col("from_topic"), "updated")
        .otherwise("unchanged")
    )
    return (
        store.read()
        .join(existing_ids_df, "customer_id", "left")
        .join(
            gold_customers_df.select(F.col("customer_id").cast("string"), "from_topic"),
            "customer_id",
            "left",
        )
        .withColumn("change", change_type)
        .drop("_was_stored", "from_topic")
    )
