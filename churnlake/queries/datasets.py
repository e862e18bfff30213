"""Prepare data for modelling: feature files, train/test splits, class weights and encodings."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.operators import splits
from churnlake.operators.encoding import LabelEncoder, one_hot_encode
from churnlake.plans import extracts
from churnlake.plans.scoring import clean_categories
from churnlake.queries import AS_OF
from churnlake.queries.gold import load_gold_customers, create_gold_export
from churnlake.schemas import CATEGORICAL_FEATURES
from churnlake.sources.files import load_table, write_parquet
from churnlake.sources.storage import materialize, create_scratch_dir

log = logging.getLogger(__name__)

MATRIX_COLUMNS = (
    "row_id",
    "age",
    "tenure",
    "usage_frequency",
    "support_calls",
    "payment_delay",
    "subscription_code",
    "contract_code",
    "total_spend",
    "last_interaction",
    "gender_male",
    "churn",
    "split",
)
LABEL_CODES = {
    "gender": "gender_code",
    "subscription_type": "subscription_code",
    "contract_length": "contract_code",
}


def build_feature_file(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the cleaned extracts to CSV and build the feature store's source file from it."""
    scratch_dir = create_scratch_dir(spark, "feature-file")
    cleaned_df = extracts.clean_extracts(
        load_table(spark, data_dir, "customer_exports")
    )
    extracts.write_with_headers(cleaned_df, f"{scratch_dir}/processed.csv")
    return extracts.build_feature_file(
        spark, f"{scratch_dir}/processed.csv", f"{scratch_dir}/features.parquet", as_of
    )


def build_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numeric feature matrix from all extract files, with a stratified 15% test set."""
    exports_df = load_table(spark, data_dir, "customer_exports")
    return extracts.build_model_matrix(
        [exports_df], create_scratch_dir(spark, "model-matrix")
    ).select(*MATRIX_COLUMNS)


def split_feature_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the gold export into an exact 80% training sample and a holdout of the remaining rows."""
    split_df = extracts.split_feature_file(
        spark, create_gold_export(spark, data_dir), create_scratch_dir(spark, "split")
    )
    return split_df.select("customer_id", "event_timestamp", "churned", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign exactly 20% of current customers to the holdout, stratified by label."""
    scratch_dir = create_scratch_dir(spark, "holdout")
    split_df = splits.stratified_split(
        _load_labels(spark, data_dir), "customer_id", "churned"
    )
    split_df = write_parquet(split_df, f"{scratch_dir}/split")
    write_parquet(
        split_df.groupBy("split", "churned").count(), f"{scratch_dir}/class_counts"
    )
    log.info("The class counts of both splits are in %s/class_counts", scratch_dir)
    return split_df


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class count and balanced class weight for each current customer."""
    return splits.with_class_weights(_load_labels(spark, data_dir), "churned")


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize gender codes, case and whitespace in the categorical features of each extract row."""
    return clean_categories(load_table(spark, data_dir, "customer_exports")).select(
        "row_id", *CATEGORICAL_FEATURES
    )


def label_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a label encoder on the baseline, save and reload it, then encode the production rows."""
    encoder_dir = create_scratch_dir(spark, "encoder")
    LabelEncoder.fit(
        load_table(spark, data_dir, "drift_baseline"), CATEGORICAL_FEATURES
    ).save(encoder_dir)
    encoded_df = LabelEncoder.load(spark, encoder_dir).encode(
        load_table(spark, data_dir, "prediction_log"), LABEL_CODES
    )
    unseen_count = sum(
        F.isnull(code_col).cast("int") for code_col in LABEL_CODES.values()
    )
    return encoded_df.select(
        "log_id", *LABEL_CODES.values(), unseen_count.alias("unseen_count")
    )


def one_hot_encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each extract row's one-hot vector and return one row per nonzero indicator."""
    encoded_df = one_hot_encode(
        load_table(spark, data_dir, "customer_exports"), CATEGORICAL_FEATURES
    )
    stored_df = write_parquet(
        encoded_df.select("row_id", "indicators", "ones", "width"),
        create_scratch_dir(spark, "one-hot"),
    )
    return stored_df.select("row_id", F.inline("ones"), "width")


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        load_gold_customers(spark, data_dir).select("customer_id", "churned")
    )
