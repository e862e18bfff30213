"""End-to-end serving pipeline: score pending requests and report drift on the predictions."""

from pyspark.sql import SparkSession

from churnlake.ml.store import ModelStore
from churnlake.operators.registry import CHAMPION
from churnlake.plans.monitoring import DriftReport, check_full_log_drift
from churnlake.plans.scoring import ScoringService
from churnlake.schemas import TABLES
from churnlake.sources.online_store import OnlineStore


def serve_and_check_drift(
    spark: SparkSession,
    requests_path: str,
    models_path: str,
    features_path: str,
    log_path: str,
    baseline_path: str,
    output: str,
) -> DriftReport:
    """Score requests from all four endpoints with the champion model, then check for drift.

    The full prediction log is compared with the baseline. Scoring results, including rejected records,
    are written to ``records``, ``ids`` and ``uploads`` under ``output``, and the report to ``drift``.
    """
    service = ScoringService.from_store(
        ModelStore(spark, models_path), f"@{CHAMPION}", log_path
    )
    requests_df = spark.read.schema(TABLES["scoring_requests"]).parquet(requests_path)
    service.score_records(requests_df, f"{output}/records")
    service.score_ids(requests_df, OnlineStore(spark, features_path), f"{output}/ids")
    service.score_uploads(requests_df, f"{output}/uploads")
    return check_full_log_drift(baseline_path, service.predictions, f"{output}/drift")
