"""Transformations from bronze snapshots to silver customers and gold features."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.functions.features import ratio_features, spending_group, tenure_group
from churnlake.functions.numeric import per_at_least_one
from churnlake.functions.times import timestamp_literal
from churnlake.operators.dedup import latest_per_key
from churnlake.operators.shaping import conform_to_schema
from churnlake.operators.validation import SILVER_RULES, passes_rules
from churnlake.schemas import FEATURES, GOLD, GOLD_NAMES

_COLUMN_ALIASES = {
    **GOLD_NAMES,
    **{
        alias: feature.name
        for feature in FEATURES
        for alias in (feature.request_name, feature.csv_header)
    },
    "CustomerID": "customer_id",
    "Churn": "churned",
}


def get_latest_snapshots(events_df: DataFrame) -> DataFrame:
    """Return the latest snapshot for each customer, valid or not. Null timestamps sort as oldest.

    Snapshots in one batch share a timestamp, so ties go to the later arrival: topic rows take precedence
    over historical rows, whose ``seq`` is numbered separately, and then the highest ``seq`` is kept.
    """
    order_cols = [
        name
        for name in ("created_at", "from_topic", "seq")
        if name in events_df.columns
    ]
    return latest_per_key(events_df, ["customer_id"], order_cols)


def to_silver(events_df: DataFrame) -> DataFrame:
    """Deduplicate to the latest snapshot for each customer, then drop invalid rows.

    The order is intentional: an invalid latest snapshot removes the customer instead of
    falling back to a stale snapshot.
    """
    return get_latest_snapshots(events_df).filter(passes_rules(SILVER_RULES))


def get_current_customers(events_df: DataFrame) -> DataFrame:
    """Return the silver rows eligible for gold, preserving their bronze column names and exact integer types."""
    return to_silver(events_df).filter(F.col("created_at").isNotNull())


def to_gold(silver_df: DataFrame, run_time: datetime) -> DataFrame:
    """Build feature rows for the silver customers that have an event time. Requires no shuffle.

    A tenure of 0 is valid but falls outside every bucket; downstream consumers expect the label ``nan`` for it.
    """
    derived_cols = {
        "event_timestamp": F.col("created_at"),
        "created_timestamp": timestamp_literal(run_time),
        **ratio_features(per_at_least_one),
        "spending_group": spending_group(),
        "tenure_group": tenure_group(outside="nan"),
    }
    return conform_to_schema(
        with_gold_names(
            silver_df.filter(F.col("created_at").isNotNull()).withColumns(derived_cols)
        ),
        GOLD,
    )


def with_gold_names(df: DataFrame) -> DataFrame:
    """Rename bronze, request or CSV columns to their gold names, unless the gold name already exists."""
    columns = df.columns
    for index, name in enumerate(columns):
        if (gold_name := _COLUMN_ALIASES.get(name, name)) not in columns:
            columns[index] = gold_name
    return df.toDF(*columns)
