"""Command-line interface. Each job function is a subcommand, and its parameters are the options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.logic import all_of
from churnlake.ml.config import TrainingConfig
from churnlake.ml.store import ModelStore
from churnlake.operators import registry, runs
from churnlake.plans import (
    champion,
    extracts,
    monitoring,
    refresh,
    scoring,
    serving,
    training,
)
from churnlake.queries import AS_OF
from churnlake.queries.catalog import get_named_queries
from churnlake.schemas import BRONZE, STRING, TABLES, struct
from churnlake.session import build_session
from churnlake.sources.files import read_by_suffix, stream_parquet, write_parquet
from churnlake.sources.lakehouse import Lakehouse
from churnlake.sources.online_store import OnlineStore
from churnlake.sources.prediction_log import PredictionLog
from churnlake.sources.snapshots import SnapshotTable
from churnlake.sources.topics import resolve_topic
from churnlake.streaming import api_metrics, customers, logs
from churnlake.streaming.drift import DailyDriftMonitor
from churnlake.streaming.ingest import ingest_topic
from churnlake.streaming.scoring import score_id_stream, score_record_stream

JOBS: dict[str, Callable] = {}

_MAX_DISPLAY_ROWS = 50


def job(function: Callable) -> Callable:
    """Register a function as a subcommand. Its result is printed; ``--target`` saves a full DataFrame result."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def publish(spark: SparkSession, source: str, topic: str) -> dict:
    """Publish bronze rows from Parquet to a topic (kafka://servers/name or a directory)."""
    return refresh.publish_snapshots(
        spark.read.schema(BRONZE).parquet(source), resolve_topic(topic)
    )


@job
def ingest(
    spark: SparkSession,
    topic: str,
    lake: str,
    progress: str,
    every: str = "",
    strict: bool = False,
) -> None:
    """Ingest a topic into the bronze table, resuming from the last checkpoint."""
    ingest_topic(
        resolve_topic(topic), Lakehouse(spark, lake), progress, every, strict
    ).awaitTermination()


@job
def refresh_gold(
    spark: SparkSession, lake: str, run_time: datetime, export: str, history: str = ""
) -> None:
    """Rebuild silver and gold from bronze and export gold as Parquet."""
    refresh.refresh_gold(Lakehouse(spark, lake, history), run_time, export)


@job
def daily_refresh(
    spark: SparkSession,
    topic: str,
    lake: str,
    progress: str,
    store: str,
    run_time: datetime,
    export: str,
    history: str = "",
) -> DataFrame:
    """Run the full pipeline from the topic to the online store and count rows by change type."""
    lakehouse = Lakehouse(spark, lake, history)
    online_store = OnlineStore(spark, store)
    return (
        refresh.daily_refresh(
            resolve_topic(topic), lakehouse, online_store, run_time, progress, export
        )
        .groupBy("change")
        .count()
    )


@job
def sql(spark: SparkSession, lake: str, text: str, history: str = "") -> DataFrame:
    """Run a SQL query against the bronze, silver and gold tables."""
    return Lakehouse(spark, lake, history).sql(text)


@job
def materialize(spark: SparkSession, source: str, store: str, end: datetime) -> None:
    """Materialize a feature file into the online store, from the store's high-water mark to the end time."""
    OnlineStore(spark, store).materialize(read_by_suffix(spark, source), end)


@job
def lookup(spark: SparkSession, store: str, ids: list[str]) -> DataFrame:
    """Look up online features by customer ID."""
    return OnlineStore(spark, store).lookup(
        spark.createDataFrame(
            [(customer_id,) for customer_id in ids], struct(customer_id=STRING)
        )
    )


@job
def clean_extracts(spark: SparkSession, source: str, target: str) -> None:
    """Clean raw CSV extracts and write the processed CSV."""
    extracts.clean_extract_files(spark, source, target)


@job
def feature_file(
    spark: SparkSession, source: str, target: str, run_time: datetime
) -> None:
    """Build the feature store's Parquet source from the processed CSV."""
    extracts.build_feature_file(spark, source, target, run_time)


@job
def model_matrix(spark: SparkSession, sources: list[str], target: str) -> DataFrame:
    """Merge raw CSV extracts into a numeric matrix with a stratified test set."""
    matrix_df = extracts.build_model_matrix(
        [extracts.read_extracts(spark, source) for source in sources], target
    )
    return matrix_df.groupBy("split", "churn").count()


@job
def split(
    spark: SparkSession,
    source: str,
    target: str,
    train_size: float = 0.8,
    seed: int = 123,
) -> DataFrame:
    """Split a feature file into an exact-size training set and a holdout set of the remaining rows."""
    return (
        extracts.split_feature_file(spark, source, target, train_size, seed)
        .groupBy("split")
        .count()
    )


@job
def train(spark: SparkSession, models: str, config: str, source: str) -> dict:
    """Train, evaluate and save the model defined in a configuration file."""
    run = training.train_from_file(ModelStore(spark, models), config, source).run
    return {"run_id": run.run_id, **run.metrics}


@job
def evaluate(
    spark: SparkSession, models: str, model: str, source: str, predictions: str = ""
) -> DataFrame:
    """Evaluate a model (run ID, path, name@version or name@alias) on a labelled file."""
    labelled_df = training.read_labelled(spark, source)
    return training.evaluate(
        ModelStore(spark, models), model, labelled_df, predictions
    ).table


@job
def compare(
    spark: SparkSession, models: str, baseline: str, candidate: str, source: str
) -> DataFrame:
    """Compare two models on the same labelled file."""
    return training.compare_models(
        ModelStore(spark, models),
        baseline,
        candidate,
        training.read_labelled(spark, source),
    ).table


@job
def explain(
    spark: SparkSession, models: str, source: str, target: str, model: str = "@champion"
) -> None:
    """Write a model's exact Shapley values for every customer and feature."""
    loaded_model = ModelStore(spark, models).load_model(model)
    write_parquet(
        loaded_model.explain(training.read_labelled(spark, source), "customer_id"),
        target,
    )


@job
def retrain(
    spark: SparkSession,
    models: str,
    source: str,
    run_time: datetime,
    by: str = "training_f1_score",
    enforce_gate: bool = False,
) -> DataFrame:
    """Train all model families, evaluate the best and register it as champion."""
    return champion.retrain(
        ModelStore(spark, models), source, run_time, by=by, enforce_gate=enforce_gate
    )


@job
def release(
    spark: SparkSession,
    models: str,
    source: str,
    labelled: str,
    baseline: str,
    challengers: list[str],
) -> DataFrame:
    """Train challengers from configuration files, and promote the best if it beats the champion on a labelled file."""
    baseline_config, *challenger_configs = map(
        TrainingConfig.from_file, [baseline, *challengers]
    )
    return champion.release_challenger(
        ModelStore(spark, models), source, labelled, baseline_config, challenger_configs
    )


@job
def search_runs(
    spark: SparkSession, models: str, metric: str, where: str = "true", limit: int = 100
) -> DataFrame:
    """List each experiment's runs that match a SQL filter, in descending metric order."""
    runs_df = runs.search_runs(
        ModelStore(spark, models).runs(), where, [runs.metric(metric).desc()], limit
    )
    return runs_df.select(
        "experiment", "place", "run_id", "status", runs.metric(metric).alias(metric)
    )


@job
def register(
    spark: SparkSession, models: str, name: str, run_id: str, alias: str = ""
) -> int:
    """Register a run's model as the next version of a named model."""
    return ModelStore(spark, models).register(name, run_id, alias)


@job
def set_alias(
    spark: SparkSession, models: str, name: str, version: int, alias: str
) -> None:
    """Point an alias, such as staging, to a model version."""
    ModelStore(spark, models).set_alias(name, version, alias)


@job
def promote(
    spark: SparkSession,
    models: str,
    name: str = "",
    version: int = 0,
    by: str = "f1_score",
) -> DataFrame:
    """Promote the best of the latest model versions, or the specified one, if it beats the current champion."""
    store = ModelStore(spark, models)
    candidate_filter = all_of(
        F.col(column) == value
        for column, value in (("model_name", name), ("version", version))
        if value
    )
    return champion.promote(
        store.registry.read(), store.runs(), store.registry, by, candidate_filter
    )


@job
def promote_version(
    spark: SparkSession, models: str, name: str, version: int = 0, force: bool = False
) -> dict:
    """Promote a model's latest or given version to champion; --force does so even if it scores no better."""
    store = ModelStore(spark, models)
    versions_df = store.registry.read()
    return champion.promote_version(
        versions_df, store.runs(), store.registry, name, version or None, not force
    )


@job
def list_models(spark: SparkSession, models: str, name: str = "") -> DataFrame:
    """List the registered models, or the versions of a given model."""
    versions_df = ModelStore(spark, models).registry.read()
    return (
        versions_df.filter(F.col("model_name") == name).orderBy("version")
        if name
        else registry.catalog(versions_df)
    )


@job
def score_customers(
    spark: SparkSession, models: str, source: str, target: str, model: str = "@champion"
) -> None:
    """Score every customer in a feature file."""
    scoring.score_customers(
        ModelStore(spark, models).load_model(model),
        training.read_labelled(spark, source),
        target,
    )


@job
def score_file(
    spark: SparkSession,
    models: str,
    source: str,
    target: str,
    log: str,
    run_time: datetime,
    model: str = "@champion",
) -> DataFrame:
    """Validate, score and log a CSV file with the ten request columns, and show a summary."""
    return (
        _load_scoring_service(spark, models, model, log)
        .score_file(source, target, run_time)
        .summary
    )


@job
def serve(
    spark: SparkSession,
    source: str,
    models: str,
    store: str,
    log: str,
    baseline: str,
    target: str,
) -> DataFrame:
    """Score a Parquet table of mixed request types with the champion, and check the prediction log for drift."""
    return serving.serve_and_check_drift(
        spark, source, models, store, log, baseline, target
    ).verdict


@job
def score_requests(
    spark: SparkSession,
    kind: Literal["records", "ids", "uploads"],
    models: str,
    source: str,
    target: str,
    log: str,
    store: str = "",
    model: str = "@champion",
) -> None:
    """Score and log a Parquet table of requests. Requests by ID require the online store."""
    service = _load_scoring_service(spark, models, model, log)
    requests_df = spark.read.schema(TABLES["scoring_requests"]).parquet(source)
    if kind == "records":
        service.score_records(requests_df, target)
    elif kind == "ids":
        service.score_ids(requests_df, _open_online_store(spark, store), target)
    else:
        service.score_uploads(requests_df, target)


@job
def stream_requests(
    spark: SparkSession,
    kind: Literal["records", "ids"],
    models: str,
    source: str,
    target: str,
    log: str,
    progress: str,
    store: str = "",
    model: str = "@champion",
    every: str = "",
) -> None:
    """Score and log requests from a file stream. Requests by ID require the online store."""
    service = _load_scoring_service(spark, models, model, log)
    requests_df = _read_table_stream(spark, source, "scoring_requests")
    if kind == "records":
        score_record_stream(
            requests_df, service, target, progress, every
        ).awaitTermination()
    else:
        score_id_stream(
            requests_df,
            service,
            _open_online_store(spark, store),
            target,
            progress,
            every,
        ).awaitTermination()


@job
def drift(
    spark: SparkSession,
    baseline: str,
    current: str,
    target: str,
    as_of: datetime,
    days: int = 30,
) -> DataFrame:
    """Check recent production data for drift against the baseline and write the report."""
    return monitoring.check_drift(spark, baseline, current, target, as_of, days).verdict


@job
def track_customers(
    spark: SparkSession, source: str, target: str, progress: str, every: str = ""
) -> None:
    """Upsert each customer's latest snapshot from a stream of bronze files."""
    events_df = _read_table_stream(spark, source, "customer_events")
    table = customers.customer_table(spark, target)
    customers.upsert_customer_stream(
        events_df, table, progress, every
    ).awaitTermination()


@job
def track_rates(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    every: str = "",
    late: str = "",
) -> None:
    """Update sliding-window request, error and prediction rates from a stream of API call logs."""
    calls_df = _read_table_stream(spark, source, "api_calls")
    table = api_metrics.rate_table(spark, target)
    api_metrics.track_request_rates(
        calls_df, table, progress, every, late
    ).awaitTermination()


@job
def track_latency(
    spark: SparkSession,
    source: str,
    target: str,
    progress: str,
    every: str = "",
    late: str = "",
) -> None:
    """Update sliding-window latency percentiles from a stream of API call logs."""
    calls_df = _read_table_stream(spark, source, "api_calls")
    table = api_metrics.latency_table(spark, target)
    api_metrics.track_latency(calls_df, table, progress, every, late).awaitTermination()


@job
def track_drift(
    spark: SparkSession,
    baseline: str,
    source: str,
    target: str,
    progress: str,
    every: str = "",
) -> None:
    """Update daily categorical and prediction drift from the prediction log stream."""
    monitor = DailyDriftMonitor(read_by_suffix(spark, baseline), target)
    monitor.watch(
        PredictionLog(spark, source).stream(), progress, every
    ).awaitTermination()


@job
def collect_logs(
    spark: SparkSession, source: str, target: str, progress: str, every: str = ""
) -> None:
    """Append a stream of container logs to the labelled log table."""
    logs.collect_logs(
        _read_table_stream(spark, source, "container_logs"), target, progress, every
    ).awaitTermination()


@job
def superseded(spark: SparkSession, table: str) -> str:
    """List the superseded directories of an online store, registry or tracked table that readers no longer need."""
    return "\n".join(SnapshotTable(spark, table, struct()).superseded_folders())


@job
def query(
    spark: SparkSession, name: str, data: str, target: str = "", as_of: datetime = AS_OF
) -> DataFrame:
    """Run a query from churnlake.queries on a directory of tables, and optionally save the result as Parquet."""
    named_queries = get_named_queries()
    if name not in named_queries:
        raise LookupError(
            f"Unknown query {name}; choose from {', '.join(sorted(named_queries))}"
        )
    accepts_as_of = "as_of" in inspect.signature(named_queries[name]).parameters
    result_df = (
        named_queries[name](spark, data, as_of=as_of)
        if accepts_as_of
        else named_queries[name](spark, data)
    )
    return write_parquet(result_df, target) if target else result_df


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="churnlake", description="Customer churn analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        signature = inspect.signature(function)
        for parameter in list(signature.parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
        if (
            signature.return_annotation is DataFrame
            and "target" not in signature.parameters
        ):
            subparser.add_argument(
                "--target",
                dest="save_to",
                metavar="TARGET",
                help="save all rows as Parquet",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("churnlake").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    spark = SparkSession.getActiveSession() or build_session(settings=spark_conf)
    output_path = options.pop("save_to", None)
    result = JOBS[options.pop("job")](spark, **options)
    if isinstance(result, DataFrame):
        (write_parquet(result, output_path) if output_path else result).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
    elif result is not None:
        print(result)


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    if annotation is bool:
        return {"action": "store_true"}
    base_kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation), **base_kwargs}
    if get_origin(annotation) is list:
        return {"nargs": "+", **base_kwargs}
    return {
        "type": datetime.fromisoformat if annotation is datetime else annotation,
        **base_kwargs,
    }


def _load_scoring_service(
    spark: SparkSession, models: str, model: str, log: str
) -> scoring.ScoringService:
    return scoring.ScoringService.from_store(ModelStore(spark, models), model, log)


def _open_online_store(spark: SparkSession, path: str) -> OnlineStore:
    if not path:
        raise ValueError(
            "Requests by id need --store, the location of the online store"
        )
    return OnlineStore(spark, path)


def _read_table_stream(spark: SparkSession, path: str, table: str) -> DataFrame:
    return stream_parquet(spark, path, TABLES[table])
