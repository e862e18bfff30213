"""Score requests with a saved model and log the predictions."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.concurrency import run_concurrently, repartition_for_parsing
from churnlake.functions.features import (
    API_OUTCOMES,
    REPORT_OUTCOMES,
    confidence,
    outcome,
)
from churnlake.functions.numeric import percent
from churnlake.functions.text import clean_category, clean_gender
from churnlake.functions.times import format_log_time, timestamp_literal
from churnlake.ml.model import ChurnModel
from churnlake.ml.store import ModelStore
from churnlake.operators.requests import (
    validate_records,
    validate_serving_requests,
    extract_requested_ids,
    with_features,
)
from churnlake.operators.shaping import require_columns
from churnlake.operators.uploads import validate_lines
from churnlake.operators.validation import (
    REQUEST_RULES,
    SCORING_RULES,
    first_failing_column,
)
from churnlake.schemas import FEATURE_NAMES, REQUEST_NAMES, struct
from churnlake.sources.files import (
    read_csv,
    repartition_by_file_size,
    write_csv,
    write_parquet,
)
from churnlake.sources.online_store import OnlineStore
from churnlake.sources.prediction_log import PredictionLog
from churnlake.sources.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoredLines:
    """Per-line scoring results and summary totals for CSV input."""

    lines: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class ScoringService:
    """Scores records with a model and logs the predictions under a release name.

    Each scoring method writes one result per record to ``output`` and returns that table. Rejected
    records are included with an ``error`` and no score, and never fail the batch. Scored records are
    also appended to the prediction log. Calls with the same ``load_id`` are idempotent.
    """

    model: ChurnModel
    predictions: PredictionLog
    release: str | None = None
    # Default prediction for rejected records, for callers that cannot handle nulls.
    fallback: int | None = None

    @classmethod
    def from_store(
        cls, store: ModelStore, model_name: str, log_location: str
    ) -> "ScoringService":
        """Create a service from a stored model, using its run ID as the release name.

        ``model_name`` is any reference accepted by :meth:`ModelStore.load_model`, such as ``@champion``.
        """
        release = store.run_of(model_name) or model_name
        return cls(
            store.load_model(release), PredictionLog(store.spark, log_location), release
        )

    def score_records(
        self, requests_df: DataFrame, output: str, load_id: str | None = None
    ) -> DataFrame:
        """Score the records of ``single`` and ``batch`` requests that meet the request contract."""
        records_df = validate_records(
            repartition_for_parsing(requests_df, "request_id")
        )
        results_df = write_parquet(
            self._score(records_df), output, replace=bool(load_id)
        )
        self._log(results_df, load_id, "request_id")
        return results_df

    def score_ids(
        self,
        requests_df: DataFrame,
        online_store: OnlineStore,
        output: str,
        load_id: str | None = None,
    ) -> DataFrame:
        """Look up and clean features for ``customer_id`` requests, then score those that pass validation."""
        is_found = F.col("lookup_status") == "found"
        error = F.when(is_found, first_failing_column(SCORING_RULES)).otherwise(
            F.col("lookup_status")
        )
        features_df = clean_categories(
            online_store.lookup(extract_requested_ids(requests_df))
        ).withColumn("error", error)
        results_df = write_parquet(
            self._score(features_df), output, replace=bool(load_id)
        )
        log.info(
            "Feature lookups: %s",
            dict(results_df.groupBy("lookup_status").count().collect()),
        )
        self._log(results_df, load_id, "request_id", "customer_id")
        return results_df

    def score_uploads(self, requests_df: DataFrame, output: str) -> ScoredLines:
        """Score ``csv_upload`` requests and write the per-line results to ``output/lines``.

        A summary of each upload, including all its missing columns, is written to ``output/uploads``.
        """
        lines_df = validate_lines(repartition_for_parsing(requests_df, "request_id"))
        scored_df = self._score(lines_df).withColumn(
            "outcome", outcome("prediction", REPORT_OUTCOMES)
        )
        results_df = write_parquet(scored_df, f"{output}/lines")
        is_line = F.isnotnull("line_no")
        upload_totals_df = _summarize_lines(
            results_df, is_line, "request_id", "missing_columns"
        )
        summary_df, _ = run_concurrently(
            requests_df.sparkSession,
            [
                lambda: write_parquet(upload_totals_df, f"{output}/uploads"),
                lambda: self._log(results_df, None, "request_id"),
            ],
        )
        return ScoredLines(results_df.filter(is_line), summary_df)

    def score_file(self, source: str, output: str, run_time: datetime) -> ScoredLines:
        """Score a CSV file or directory of any size.

        The input must contain the ten request columns, matched by exact name in any order.
        All input columns are written to ``output/lines.csv`` along with ``prediction``, ``outcome`` and
        ``error``, which replace input columns of the same name. Totals are written to ``output/summary``.
        """
        raw_df = read_csv(self.predictions.spark, source, types=struct())
        require_columns(raw_df, REQUEST_NAMES.values(), source)
        raw_features = {
            name: F.col("cells")[header] for name, header in REQUEST_NAMES.items()
        }
        indexed_df = raw_df.select(
            F.monotonically_increasing_id().alias("line"), F.struct("*").alias("cells")
        )
        records_df = with_features(
            repartition_by_file_size(indexed_df, source), raw_features
        ).select(
            "line",
            "cells",
            first_failing_column(REQUEST_RULES, REQUEST_NAMES).alias("error"),
            *FEATURE_NAMES,
        )
        results_df = materialize(
            self._score(records_df).withColumn(
                "outcome", outcome("prediction", REPORT_OUTCOMES)
            )
        )
        result_cols = ("prediction", "outcome", "error")
        passthrough_cols = (
            F.col("cells")[name].alias(name)
            for name in raw_df.drop(*result_cols).columns
        )
        lines_df = results_df.orderBy("line").select(*passthrough_cols, *result_cols)
        write_csv(lines_df, f"{output}/lines.csv")
        summary_df = write_parquet(
            _summarize_lines(results_df, F.lit(True)), f"{output}/summary"
        )
        self._log(
            results_df.withColumn("received_at", timestamp_literal(run_time)), None
        )
        return ScoredLines(lines_df, summary_df)

    def _score(self, records_df: DataFrame) -> DataFrame:
        scored_df = self.model.score(records_df, where=F.isnull("error"))
        return (
            scored_df
            if self.fallback is None
            else scored_df.fillna({"prediction": self.fallback})
        )

    def _log(self, results_df: DataFrame, load_id: str | None, *id_cols: str) -> None:
        entries_df = results_df.filter(F.isnull("error")).select(
            format_log_time("received_at").alias("logged_at"),
            F.lit(self.release or self.model.family).alias("model_tag"),
            *id_cols,
            *FEATURE_NAMES,
            "p_churn",
            "prediction",
        )
        self.predictions.append(entries_df, load_id)


def clean_categories(df: DataFrame) -> DataFrame:
    """Normalize gender codes and the case and whitespace of subscription and contract values."""
    cleaned_cols = {
        name: clean_category(name) for name in ("subscription_type", "contract_length")
    }
    return df.withColumns({"gender": clean_gender("gender"), **cleaned_cols})


def score_customers(
    model: ChurnModel, customers_df: DataFrame, output: str, key: str = "customer_id"
) -> DataFrame:
    """Write each customer's churn probability, prediction, confidence and outcome label."""
    scored_df = model.score(customers_df).select(
        key,
        F.col("p_churn").isNotNull().alias("scorable"),
        "p_churn",
        confidence("p_churn").alias("confidence"),
        "prediction",
        outcome("prediction", API_OUTCOMES).alias("outcome"),
    )
    return write_parquet(scored_df, output)


def validate_requests(requests_df: DataFrame, output: str) -> DataFrame:
    """Apply the serving rules to ``single`` requests; ``output`` gets ``verdict=valid`` and ``verdict=rejected``."""
    verdict = F.when(F.isnull("error"), "valid").otherwise("rejected")
    validated_df = validate_serving_requests(
        repartition_for_parsing(requests_df, "request_id")
    )
    return write_parquet(
        validated_df.withColumn("verdict", verdict), output, ["verdict"]
    )


def _summarize_lines(
    results_df: DataFrame, is_line: Column, *group_cols: str
) -> DataFrame:
    """Compute the total line count and the rejected, churned and active counts and percentages per group."""
    is_valid = F.isnull("error")
    counts_df = results_df.groupBy(*group_cols).agg(
        F.count_if(is_line).alias("total"),
        F.count_if(is_line & ~is_valid).alias("rejected"),
        F.count_if(is_valid & (F.col("prediction") == 1)).alias("churned"),
        F.count_if(is_valid & (F.col("prediction") == 0)).alias("active"),
    )
    pct_cols = {
        "churn_pct": "churned",
        "active_pct": "active",
        "rejected_pct": "rejected",
    }
    return counts_df.withColumns(
        {
            name: F.zeroifnull(percent(count_col, "total"))
            for name, count_col in pct_cols.items()
        }
    )
