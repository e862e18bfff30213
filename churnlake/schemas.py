"""Definitions of the ten customer features, their aliases and all table schemas."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_MAP = MapType(STRING, STRING)


@dataclass(frozen=True)
class Feature:
    """A model input feature. ``name`` is its column name in the gold layer and downstream."""

    name: str
    bronze_name: str
    request_name: str
    categories: tuple[str, ...] = ()

    @property
    def is_text(self) -> bool:
        return bool(self.categories)

    @property
    def csv_header(self) -> str:
        return self.request_name.replace("_", " ")


FEATURES = (
    Feature("age", "age", "Age"),
    Feature("gender", "gender", "Gender", ("Female", "Male")),
    Feature("tenure_months", "tenure", "Tenure"),
    Feature("usage_frequency", "usage_frequency", "Usage_Frequency"),
    Feature("support_calls", "support_calls", "Support_Calls"),
    Feature("payment_delay_days", "payment_delay", "Payment_Delay"),
    Feature(
        "subscription_type",
        "subscription_type",
        "Subscription_Type",
        ("Basic", "Standard", "Premium"),
    ),
    Feature(
        "contract_length",
        "contract_length",
        "Contract_Length",
        ("Monthly", "Quarterly", "Annual"),
    ),
    Feature("total_spend", "total_spend", "Total_Spend"),
    Feature("last_interaction_days", "last_interaction", "Last_Interaction"),
)
FEATURE_NAMES = tuple(feature.name for feature in FEATURES)
NUMERIC_FEATURES = tuple(feature.name for feature in FEATURES if not feature.is_text)
CATEGORICAL_FEATURES = tuple(feature.name for feature in FEATURES if feature.is_text)
BRONZE_FEATURES = tuple(feature.bronze_name for feature in FEATURES)
BRONZE_NUMERIC_FEATURES = tuple(
    feature.bronze_name for feature in FEATURES if not feature.is_text
)
CATEGORIES = {
    feature.name: feature.categories for feature in FEATURES if feature.is_text
}
GOLD_NAMES = {
    **{feature.bronze_name: feature.name for feature in FEATURES},
    "churn": "churned",
}
REQUEST_NAMES = {feature.name: feature.request_name for feature in FEATURES}


def struct(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Map field names to data types, for use as keyword arguments to :func:`struct`."""
    return {field.name: field.dataType for field in schema}


def _build_feature_fields(
    names: tuple[str, ...], number: DataType
) -> dict[str, DataType]:
    return {
        name: STRING if feature.is_text else number
        for name, feature in zip(names, FEATURES)
    }


SNAPSHOT = struct(
    customer_id=LONG,
    **(_build_feature_fields(BRONZE_FEATURES, LONG) | {"total_spend": FLOAT}),
    churn=LONG,
    ingest_date=DATE,
    created_at=TIMESTAMP,
)
BRONZE = struct(**get_field_types(SNAPSHOT), seq=LONG)
GOLD = struct(
    customer_id=STRING,
    event_timestamp=TIMESTAMP,
    created_timestamp=TIMESTAMP,
    **_build_feature_fields(FEATURE_NAMES, FLOAT),
    churned=LONG,
    tenure_age_ratio=FLOAT,
    spend_per_usage=FLOAT,
    support_calls_per_tenure=FLOAT,
    spending_group=STRING,
    tenure_group=STRING,
)
TOPIC_MESSAGES = struct(
    msg_offset=LONG, msg_time=TIMESTAMP, msg_key=STRING, msg_value=STRING
)
EXTRACT = struct(
    customer_id=LONG, **_build_feature_fields(BRONZE_FEATURES, DOUBLE), churn=DOUBLE
)
SCORING_REQUESTS = struct(
    request_id=LONG, received_at=TIMESTAMP, endpoint=STRING, body=STRING
)
PREDICTION_LOG = struct(
    log_id=LONG,
    logged_at=STRING,
    model_tag=STRING,
    customer_id=STRING,
    **_build_feature_fields(FEATURE_NAMES, DOUBLE),
    p_churn=DOUBLE,
    prediction=LONG,
    churned=LONG,
)
RUNS = struct(
    run_id=STRING,
    experiment=STRING,
    status=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    tags=STRING_MAP,
    params=STRING_MAP,
    metrics=MapType(STRING, DOUBLE),
    curve=ArrayType(struct(iter=INT, f1=DOUBLE, logloss=DOUBLE)),
)
MODEL_VERSIONS = struct(
    model_name=STRING,
    version=LONG,
    run_id=STRING,
    stage=STRING,
    aliases=ArrayType(STRING),
    created_at=TIMESTAMP,
)

TABLES = {
    "topic_messages": TOPIC_MESSAGES,
    "customer_events": BRONZE,
    "customer_exports": struct(
        row_id=LONG,
        source_file=STRING,
        exported_at=TIMESTAMP,
        **get_field_types(EXTRACT),
    ),
    "scoring_requests": SCORING_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "drift_baseline": struct(
        row_id=LONG,
        **_build_feature_fields(FEATURE_NAMES, DOUBLE),
        prediction=LONG,
        churned=LONG,
    ),
    "training_runs": RUNS,
    "model_versions": MODEL_VERSIONS,
    "api_calls": struct(
        call_id=LONG,
        ts=TIMESTAMP,
        instance=STRING,
        method=STRING,
        path=STRING,
        status_code=INT,
        duration_s=DOUBLE,
        batch_size=LONG,
        churn_count=LONG,
        no_churn_count=LONG,
        lookup_status=STRING,
    ),
    "metric_samples": struct(
        series_id=LONG, ts=TIMESTAMP, metric=STRING, labels=STRING_MAP, reading=DOUBLE
    ),
    "statsd_lines": struct(packet_id=LONG, ts=TIMESTAMP, line=STRING),
    "container_logs": struct(
        ts=TIMESTAMP,
        container=STRING,
        compose_service=STRING,
        compose_project=STRING,
        log_stream=STRING,
        line=STRING,
    ),
}
