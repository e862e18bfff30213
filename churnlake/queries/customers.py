"""Reports on the bronze history and on current customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions import features
from churnlake.functions.numeric import is_finite
from churnlake.operators import dedup, profiling
from churnlake.operators.layers import (
    get_current_customers,
    get_latest_snapshots,
    with_gold_names,
)
from churnlake.operators.quantiles import QUARTILES
from churnlake.operators.shapley import compute_clipped_sum_attribution
from churnlake.operators.validation import (
    REQUEST_RULES,
    SERVING_RULES,
    SILVER_RULES,
    passes_rules,
)
from churnlake.queries.gold import load_gold_customers
from churnlake.schemas import BRONZE, BRONZE_FEATURES, BRONZE_NUMERIC_FEATURES
from churnlake.sources.files import load_table, write_parquet
from churnlake.sources.storage import materialize, create_scratch_dir

# Maximum rank error for approximate quartiles, as a fraction of the number of values.
RANK_ERROR = 0.001


def churn_by_contract_and_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate of current, valid customers by contract length and tenure group."""
    return profiling.summarize_churn(
        load_gold_customers(spark, data_dir),
        "churned",
        ["contract_length", "tenure_group"],
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and duplicate bronze rows by customer, snapshot, content and full row."""
    key_sets = {
        "customer": ["customer_id"],
        "snapshot": ["customer_id", "created_at"],
        "content": [*BRONZE_FEATURES, "churn"],
        "whole_row": BRONZE.names,
    }
    return dedup.count_duplicates(_load_events(spark, data_dir), key_sets)


def repeated_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all bronze rows with a duplicate customer ID, sorted by ID for inspection."""
    duplicates_df = dedup.repeated_rows(_load_events(spark, data_dir), ["customer_id"])
    return write_parquet(duplicates_df, create_scratch_dir(spark, "repeated-rows"))


def rule_set_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest customer snapshots that pass each combination of silver, request and serving rules."""
    latest_df = get_latest_snapshots(_load_events(spark, data_dir)).withColumn(
        "passes_silver", passes_rules(SILVER_RULES)
    )
    flags_df = with_gold_names(latest_df).select(
        "passes_silver",
        passes_rules(REQUEST_RULES).alias("passes_request"),
        passes_rules(SERVING_RULES).alias("passes_serving"),
    )
    return profiling.compute_value_frequencies(flags_df, flags_df.columns, "customers")


def rule_propensity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule-based churn propensity of each current customer."""
    return (
        _load_current_customers(spark, data_dir)
        .select("customer_id", features.rule_propensity().alias("propensity"))
        .withColumn("prediction", features.predicted_class("propensity"))
        .withColumn("outcome", features.outcome("prediction", features.REPORT_OUTCOMES))
    )


def shapley_rule_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature Shapley values for each current customer's rule-based propensity."""
    attributions_df = compute_clipped_sum_attribution(
        _load_current_customers(spark, data_dir),
        ["customer_id"],
        features.rule_terms(),
        features.RULE_BASE_SCORE,
        features.RULE_BOUNDS,
    )
    return attributions_df.withColumnRenamed("score", "propensity")


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric feature over all bronze rows, by ingestion month."""
    events_df = _load_events(spark, data_dir).withColumn(
        "ingest_month", F.trunc("ingest_date", "month")
    )
    return profiling.approximate_quantiles(
        events_df, BRONZE_NUMERIC_FEATURES, QUARTILES, RANK_ERROR, ["ingest_month"]
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers ingested per day, per month and overall."""
    estimates_df = profiling.approximate_distinct_by_period(
        _load_events(spark, data_dir), "customer_id", "ingest_date"
    )
    return estimates_df.withColumnRenamed("distinct_keys", "customers")


def approx_spend_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign current customers to spend quartiles, using a quantile sketch for the bin edges to avoid a sort."""
    spend_df = materialize(
        _load_current_customers(spark, data_dir)
        .filter(is_finite("total_spend"))
        .select("customer_id", "total_spend")
    )
    quartiles = profiling.approximate_quantiles(
        spend_df, ["total_spend"], QUARTILES, RANK_ERROR
    ).first()
    quartiles = quartiles or dict.fromkeys(QUARTILES)
    bin_edges = {
        f"edge_{index}": F.lit(quartiles[name]).cast("double")
        for index, name in enumerate(QUARTILES, 1)
    }
    return spend_df.withColumns(
        {
            "spending_group": features.spending_quartile(list(bin_edges.values())),
            **bin_edges,
        }
    )


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customer_events")


def _load_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_customers(_load_events(spark, data_dir)).withColumn(
        "customer_id", F.col("customer_id").cast("string")
    )
