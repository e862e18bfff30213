"""Validation and scoring queries. The model is a logistic regression trained on current customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.concurrency import repartition_for_parsing
from churnlake.ml.config import TrainingConfig
from churnlake.ml.inputs import TrainingData
from churnlake.ml.model import ChurnModel
from churnlake.ml.store import ModelStore
from churnlake.operators import requests, uploads
from churnlake.operators.registry import CHAMPION
from churnlake.plans import scoring
from churnlake.plans.champion import MODEL_NAME
from churnlake.plans.monitoring import compute_daily_log_volume
from churnlake.plans.serving import serve_and_check_drift
from churnlake.plans.training import fit_and_save, train
from churnlake.queries.gold import (
    load_gold_customers,
    build_online_store,
    materialize_features,
)
from churnlake.schemas import FEATURE_NAMES
from churnlake.sources.files import load_table, stream_table, table_location
from churnlake.sources.prediction_log import PredictionLog
from churnlake.sources.storage import create_scratch_dir
from churnlake.streaming.scoring import (
    read_responses,
    score_id_stream,
    score_record_stream,
)

_ANSWER = ("error", "p_churn", "prediction")


def request_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all violations of the strict request contract, by record and field."""
    return requests.find_contract_violations(
        repartition_for_parsing(_load_requests(spark, data_dir), "request_id")
    )


def resolve_request_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of each single request, with field aliases resolved to gold column names."""
    return requests.resolve_aliases(
        repartition_for_parsing(_load_requests(spark, data_dir), "request_id")
    )


def serving_first_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error of each single request under the lenient serving rules."""
    validated_df = scoring.validate_requests(
        _load_requests(spark, data_dir), create_scratch_dir(spark, "screened")
    )
    return validated_df.select("request_id", "error", "field")


def csv_upload_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing, junk, numeric and text columns of each uploaded CSV file."""
    return uploads.check_headers(_load_requests(spark, data_dir))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score and log every record of the single and batch requests."""
    service = _create_scoring_service(load_gold_customers(spark, data_dir))
    responses_df = service.score_records(
        _load_requests(spark, data_dir), create_scratch_dir(spark, "answers")
    )
    return responses_df.select("request_id", "record_no", *_ANSWER)


def score_by_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and log requests that contain only a customer ID, using features from the online store."""
    online_store = build_online_store(spark, data_dir)
    responses_df = _create_scoring_service(online_store.read()).score_ids(
        _load_requests(spark, data_dir),
        online_store,
        create_scratch_dir(spark, "answers"),
    )
    return responses_df.select("request_id", "customer_id", *_ANSWER)


def score_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, log and summarize every line of the uploaded CSV files."""
    return _score_uploads(spark, data_dir).lines.select(
        "request_id", "line_no", "error", "prediction", "outcome"
    )


def csv_upload_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of rejected, churned and active lines per uploaded CSV file."""
    return _score_uploads(spark, data_dir).summary.drop("missing_columns")


def serve_log_and_check_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests with a registered champion model, then compute feature and prediction drift from the log."""
    online_store = build_online_store(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "serving")
    model_store = ModelStore(spark, f"{scratch_dir}/models")
    prediction_log = PredictionLog(spark, f"{scratch_dir}/log")
    config = TrainingConfig.preset("logistic_regression")
    training_result = train(
        model_store, config, TrainingData.prepare(online_store.read(), config)
    )
    model_store.register(MODEL_NAME, training_result.run.run_id, CHAMPION)
    requests_path, baseline_path = (
        table_location(data_dir, name)
        for name in ("scoring_requests", "drift_baseline")
    )
    drift_df = serve_and_check_drift(
        spark,
        requests_path,
        model_store.root,
        online_store.location,
        prediction_log.location,
        baseline_path,
        scratch_dir,
    ).columns
    summary_columns = {
        "predicted_churn": prediction_log.read()
        .agg(F.count_if(F.col("prediction") == 1))
        .scalar(),
        "prediction_drift_score": drift_df.filter(F.col("column_name") == "prediction")
        .select("drift_score")
        .scalar(),
    }
    return drift_df.filter(F.col("column_name").isin(*FEATURE_NAMES)).withColumns(
        summary_columns
    )


def batch_score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all current customers with a saved model."""
    customers_df = materialize_features(spark, data_dir)
    return scoring.score_customers(
        _train_and_save_model(customers_df),
        customers_df,
        create_scratch_dir(spark, "scores"),
    )


def append_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scored single requests to the existing prediction log, then count log records per day."""
    service = _create_scoring_service(
        load_gold_customers(spark, data_dir),
        log_history=table_location(data_dir, "prediction_log"),
    )
    single_requests_df = _load_requests(spark, data_dir).filter(
        F.col("endpoint") == "single"
    )
    service.score_records(single_requests_df, create_scratch_dir(spark, "answers"))
    return compute_daily_log_volume(service.predictions)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score and log a stream of single requests, returning all responses once it terminates."""
    service = _create_scoring_service(load_gold_customers(spark, data_dir))
    scratch_dir = create_scratch_dir(spark, "stream")
    single_requests_df = stream_table(spark, data_dir, "scoring_requests").filter(
        F.col("endpoint") == "single"
    )
    score_record_stream(
        single_requests_df, service, f"{scratch_dir}/answers", f"{scratch_dir}/progress"
    ).awaitTermination()
    return read_responses(spark, f"{scratch_dir}/answers").select(
        "request_id", "received_at", *_ANSWER
    )


def stream_score_by_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and log a stream of customer IDs using the online store, returning all responses once it terminates."""
    online_store = build_online_store(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "stream")
    requests_df = stream_table(spark, data_dir, "scoring_requests")
    service = _create_scoring_service(online_store.read())
    score_id_stream(
        requests_df,
        service,
        online_store,
        f"{scratch_dir}/answers",
        f"{scratch_dir}/progress",
    ).awaitTermination()
    return read_responses(spark, f"{scratch_dir}/answers").select(
        "request_id", "customer_id", *_ANSWER
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scoring_requests")


def _score_uploads(spark: SparkSession, data_dir: str) -> scoring.ScoredLines:
    service = _create_scoring_service(load_gold_customers(spark, data_dir))
    return service.score_uploads(
        _load_requests(spark, data_dir), create_scratch_dir(spark, "answers")
    )


def _train_and_save_model(customers_df: DataFrame) -> ChurnModel:
    config = TrainingConfig.preset("logistic_regression")
    training_data = TrainingData.prepare(customers_df, config, holdout=False)
    return fit_and_save(
        training_data, config, create_scratch_dir(customers_df.sparkSession, "model")
    )


def _create_scoring_service(
    customers_df: DataFrame, log_history: str | None = None
) -> scoring.ScoringService:
    spark = customers_df.sparkSession
    prediction_log = PredictionLog(
        spark, create_scratch_dir(spark, "prediction-log"), log_history
    )
    return scoring.ScoringService(_train_and_save_model(customers_df), prediction_log)
