"""CSV pipeline that turns raw extracts into the processed CSV, the feature file and the model matrix."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlake.concurrency import run_concurrently
from churnlake.functions import features
from churnlake.functions.logic import all_of
from churnlake.functions.numeric import is_finite, per_one_more
from churnlake.functions.times import timestamp_literal
from churnlake.operators.dedup import count_duplicates, first_per_key
from churnlake.operators.encoding import ordinal_code
from churnlake.operators.joins import join_group_columns
from churnlake.operators.layers import with_gold_names
from churnlake.operators.profiling import profile_nulls
from churnlake.operators.quantiles import QUARTILES, compute_exact_quantiles
from churnlake.operators.shaping import (
    cast_known_columns,
    conform_to_schema,
    drop_incomplete,
    require_columns,
    union_by_name,
)
from churnlake.operators.splits import sample_split, stratified_split
from churnlake.schemas import (
    BRONZE_NUMERIC_FEATURES,
    CATEGORIES,
    DOUBLE,
    EXTRACT,
    FEATURES,
    LONG,
    STRING,
    TABLES,
    TIMESTAMP,
    get_field_types,
    struct,
)
from churnlake.sources.files import (
    read_by_suffix,
    read_csv,
    repartition_by_file_size,
    write_csv,
    write_parquet,
)
from churnlake.sources.storage import materialize

log = logging.getLogger(__name__)

# Maps each column name to its header in raw and processed CSV files.
CSV_HEADERS = {
    "row_id": "Row ID",
    "source_file": "Source File",
    "exported_at": "Exported At",
    "customer_id": "CustomerID",
    **{feature.bronze_name: feature.csv_header for feature in FEATURES},
    "churn": "Churn",
    "tenure_age_ratio": "Tenure_Age_Ratio",
    "spend_per_usage": "Spend_per_Usage",
    "support_calls_per_tenure": "Support_Calls_per_Tenure",
    "spending_group": "Spending_Group",
    "tenure_group": "Tenure_Group",
}

_COUNT_FIELDS = dict.fromkeys(
    ("age", "tenure", "support_calls", "last_interaction"), LONG
)
_RATIO_FIELDS = dict.fromkeys(
    ("tenure_age_ratio", "spend_per_usage", "support_calls_per_tenure"), DOUBLE
)
PROCESSED_SCHEMA = struct(
    **(get_field_types(EXTRACT) | _COUNT_FIELDS),
    **_RATIO_FIELDS,
    spending_group=STRING,
    tenure_group=STRING,
    exported_at=TIMESTAMP,
)
FEATURE_FILE_SCHEMA = struct(
    customer_id=STRING,
    event_timestamp=TIMESTAMP,
    created_timestamp=TIMESTAMP,
    **{feature.name: STRING if feature.is_text else DOUBLE for feature in FEATURES},
    **_RATIO_FIELDS,
    avg_monthly_spend=DOUBLE,
    churn_risk_score=DOUBLE,
    churned=DOUBLE,
)

# Larger values in an extract are implausible and could overflow a 64-bit integer.
_MAX_VALUE = 1e18
_MAX_BANDED_TENURE = 100
_MATRIX_CODES = {
    "gender": "gender_male",
    "subscription_type": "subscription_code",
    "contract_length": "contract_code",
}


@dataclass(frozen=True)
class CleaningReport:
    """Data quality metrics for the raw extracts, and the processed rows as written."""

    nulls_per_column: dict[str, int]
    repeated_ids: int
    processed: DataFrame


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV extracts with declared types and bronze column names, materializing them to parse only once.

    The ``Row ID`` and ``Exported At`` columns are optional. They default to the file name and line
    number, and to the file modification time, respectively.
    """
    df = _read_with_headers(spark, path)
    require_columns(df, EXTRACT.names, path)
    schema = TABLES["customer_exports"]
    if "row_id" not in df.columns:
        df = df.withColumn("number", F.monotonically_increasing_id())
    df = materialize(cast_known_columns(repartition_by_file_size(df, path), schema))
    numbered_df = df if "row_id" in df.columns else _with_row_ids(df)
    return numbered_df.select(*schema.names)


def write_with_headers(df: DataFrame, path: str) -> None:
    """Write raw or processed rows as CSV files, using the headers in ``CSV_HEADERS``."""
    write_csv(df.toDF(*(CSV_HEADERS.get(name, name) for name in df.columns)), path)


def clean_extracts(extracts_df: DataFrame) -> DataFrame:
    """Keep each customer's first complete row, cast counts to integers and add usage ratios and bands."""
    is_plausible = all_of(
        F.abs(name) <= _MAX_VALUE for name in (*BRONZE_NUMERIC_FEATURES, "churn")
    )
    complete_df = (
        drop_incomplete(extracts_df)
        .filter(is_plausible)
        .select("row_id", "exported_at", *EXTRACT.names)
    )
    deduped_df = materialize(
        cast_known_columns(
            first_per_key(complete_df, ["customer_id"], ["row_id"]).drop("row_id"),
            PROCESSED_SCHEMA,
        )
    )
    quartiles = compute_exact_quantiles(
        deduped_df.select(F.col("total_spend").alias("value")), [], QUARTILES
    ).first()
    derived_columns = {
        **features.ratio_features(per_one_more),
        "spending_group": features.spending_quartile(
            [F.lit(quartiles[name]) for name in QUARTILES]
        ),
        "tenure_group": features.tenure_group(_MAX_BANDED_TENURE),
    }
    return deduped_df.withColumns(derived_columns).select(*PROCESSED_SCHEMA.names)


def clean_extract_files(
    spark: SparkSession, source: str, target: str
) -> CleaningReport:
    """Clean a directory of raw extracts and write the processed CSV."""
    extracts_df = read_extracts(spark, source)
    null_counts, duplicate_stats, _ = run_concurrently(
        spark,
        [
            lambda: dict(
                profile_nulls(extracts_df, EXTRACT.names)
                .select("column_name", "null_count")
                .collect()
            ),
            lambda: count_duplicates(
                extracts_df.dropna(subset="customer_id"), {"id": ["customer_id"]}
            ).first(),
            lambda: write_with_headers(clean_extracts(extracts_df), target),
        ],
    )
    log.info(
        "The extracts repeat an id %s times; nulls per column: %s",
        duplicate_stats["duplicate_count"],
        null_counts,
    )
    return CleaningReport(
        null_counts,
        duplicate_stats["duplicate_count"],
        read_processed(spark, target).select(*PROCESSED_SCHEMA.names),
    )


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed CSV with declared types and bronze column names."""
    return cast_known_columns(_read_with_headers(spark, path), PROCESSED_SCHEMA)


def build_feature_file(
    spark: SparkSession, source: str, target: str, run_time: datetime
) -> DataFrame:
    """Convert the processed CSV into the feature store's Parquet source.

    Monthly spend and the risk score are computed unless the file already contains them.
    """
    processed_df = read_processed(spark, source)
    derived_columns = {
        "avg_monthly_spend": features.monthly_spend(),
        "churn_risk_score": features.risk_score(),
    }
    new_columns = {
        name: value
        for name, value in derived_columns.items()
        if name not in processed_df.columns
    }
    new_columns |= {
        "event_timestamp": F.col("exported_at"),
        "created_timestamp": timestamp_literal(run_time),
    }
    return write_parquet(
        conform_to_schema(
            with_gold_names(processed_df.withColumns(new_columns)), FEATURE_FILE_SCHEMA
        ),
        target,
        replace=True,
    )


def build_model_matrix(
    extracts: Sequence[DataFrame], target: str, test_size: float = 0.15, seed: int = 42
) -> DataFrame:
    """Union extracts by column name and build an all-numeric matrix with a stratified ``split``.

    ``row_id`` must be unique across all extracts. Otherwise valid rows with an unknown category are
    written to ``target/unknown_categories``; the matrix is written to ``target/matrix``.
    """
    combined_df = union_by_name(extracts)
    valid_df = combined_df.filter(
        all_of(map(is_finite, BRONZE_NUMERIC_FEATURES)) & F.col("churn").isin(0, 1)
    )
    has_known_categories = all_of(
        F.col(name).isin(*levels) for name, levels in CATEGORIES.items()
    )
    write_parquet(
        valid_df.filter(~has_known_categories), f"{target}/unknown_categories"
    )
    encoded_columns = (
        ordinal_code(name, CATEGORIES[name]).alias(encoded_name)
        for name, encoded_name in _MATRIX_CODES.items()
    )
    matrix_df = valid_df.filter(has_known_categories).select(
        "row_id",
        *BRONZE_NUMERIC_FEATURES,
        *encoded_columns,
        F.col("churn").cast("long"),
    )
    return write_parquet(
        stratified_split(matrix_df, "row_id", "churn", test_size, seed),
        f"{target}/matrix",
    )


def split_feature_file(
    spark: SparkSession,
    source: str,
    target: str,
    train_size: float = 0.8,
    seed: int = 123,
) -> DataFrame:
    """Write an exact sample of a feature file to ``target/train.parquet``, the rest to ``target/test.parquet``."""
    splits_df = sample_split(
        read_by_suffix(spark, source), "customer_id", train_size, seed
    )

    def write_split(split: str) -> DataFrame:
        df = splits_df.filter(F.col("split") == split).drop("split")
        return write_parquet(df, f"{target}/{split}.parquet").withColumn(
            "split", F.lit(split)
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(write_split, "train"), partial(write_split, "test")]
        )
    )


def _read_with_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as strings with bronze column names, adding ``source_file`` and ``exported_at`` if missing.

    ``block`` is the byte offset of the file split that the row was read from.
    """
    df = read_csv(spark, path, types=struct())
    metadata_fields = {
        "source_file": "file_path",
        "exported_at": "file_modification_time",
        "block": "file_block_start",
    }
    missing_columns = (
        name for name in metadata_fields if CSV_HEADERS.get(name) not in df.columns
    )
    df = df.withColumns(
        {name: F.col("_metadata")[metadata_fields[name]] for name in missing_columns}
    )
    header_to_name = {header: name for name, header in CSV_HEADERS.items()}
    return df.toDF(*(header_to_name.get(header, header) for header in df.columns))


def _with_row_ids(numbered_df: DataFrame) -> DataFrame:
    """Add a (file, line) ``row_id`` by applying a per-block offset to ``number``, which is consecutive within a block."""
    block_stats_df = numbered_df.groupBy("source_file", "block").agg(
        F.count("*").alias("lines"), F.max("number").alias("last")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("block")
    ) - F.col("last")
    joined_df = join_group_columns(
        numbered_df,
        block_stats_df.select("source_file", "block", offset.alias("shift")),
        ["source_file", "block"],
    )
    return joined_df.withColumn(
        "row_id",
        F.struct("source_file", (F.col("number") + F.col("shift")).alias("line")),
    )
