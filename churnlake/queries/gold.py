"""Helpers that load, materialize and export gold customer data as query inputs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from churnlake.operators.layers import to_gold, to_silver
from churnlake.queries import AS_OF
from churnlake.schemas import FEATURE_NAMES
from churnlake.sources.files import load_table, write_parquet
from churnlake.sources.online_store import OnlineStore
from churnlake.sources.storage import materialize, create_scratch_dir


def load_gold_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the gold rows as a single lazy plan over bronze, without writing any layer."""
    return to_gold(to_silver(load_table(spark, data_dir, "customer_events")), as_of)


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the gold customer IDs, features and labels to a scratch table for multi-pass queries."""
    return materialize(
        load_gold_customers(spark, data_dir).select(
            "customer_id", *FEATURE_NAMES, "churned"
        )
    )


def create_gold_export(spark: SparkSession, data_dir: str) -> str:
    """Export the gold rows to a scratch Parquet directory and return its path."""
    export_path = f"{create_scratch_dir(spark, 'export')}/gold.parquet"
    write_parquet(load_gold_customers(spark, data_dir), export_path)
    return export_path


def build_online_store(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> OnlineStore:
    """Create a scratch online store and upsert the gold rows into it."""
    store = OnlineStore(spark, create_scratch_dir(spark, "online-store"))
    store.upsert(load_gold_customers(spark, data_dir, as_of), as_of)
    return store
