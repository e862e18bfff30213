"""Test that streaming results match batch results across micro-batches, restarts and mid-batch failures."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from churnlake.operators.container_logs import select_containers
from churnlake.plans import refresh
from churnlake.plans.scoring import ScoringService
from churnlake.queries import AS_OF, lakehouse_sql, streams, streams_sql
from churnlake.queries.gold import build_online_store
from churnlake.schemas import TABLES
from churnlake.sources import lakehouse
from churnlake.sources.files import (
    FILES_PER_BATCH_SETTING,
    load_table,
    stream_parquet,
    stream_table,
    table_location,
)
from churnlake.sources.lakehouse import Lakehouse
from churnlake.sources.prediction_log import PredictionLog
from churnlake.sources.snapshots import SnapshotTable
from churnlake.sources.topics import FolderTopic
from churnlake.streaming import api_metrics, customers, logs, scoring
from churnlake.streaming.drift import DailyDriftMonitor
from churnlake.streaming.ingest import ingest_topic
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    table,
    collect_sorted_tuples,
    write_part,
)


class StreamFeeder:
    """Feed a table's two files to a stream in sequence, with a query restart and an optional injected failure."""

    def __init__(self, spark, source: str, work_dir: Path, monkeypatch):
        self.spark = spark
        self.source = source
        self.folder = work_dir
        self.monkeypatch = monkeypatch
        self.target = str(work_dir / "target")
        self.progress = str(work_dir / "progress")

    def stream(self, name):
        return stream_parquet(
            self.spark, table_location(str(self.folder), name), TABLES[name]
        )

    def run(self, name, start, failure_point=None):
        """Process each file with a new query. The ``failure_point`` method raises once, after it has completed."""
        first_file, second_file = sorted(
            Path(table_location(self.source, name)).iterdir()
        )
        write_part(self.folder, name, pq.read_table(first_file).to_pylist())
        start().awaitTermination()
        write_part(self.folder, name, pq.read_table(second_file).to_pylist())
        if failure_point:
            with self.monkeypatch.context() as patcher, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                fail_after(patcher, *failure_point)
                start().awaitTermination()
        start().awaitTermination()


def fail_after(patcher, target, method_name):
    original = getattr(target, method_name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("power cut")

    patcher.setattr(target, method_name, call_then_raise)


@pytest.fixture
def feed(spark, odd_dir, tmp_path, monkeypatch):
    return StreamFeeder(spark, odd_dir, tmp_path, monkeypatch)


def test_ingestion_is_exactly_once_and_writes_nothing_without_new_messages(
    spark, feed, odd_dir
):
    topic = FolderTopic(table_location(str(feed.folder), "topic_messages"))
    run_ids = iter(range(9))

    def reopen_lakehouse():
        """Reopen the lakehouse as a new process would: its files exist but are not registered in the catalog."""
        return Lakehouse(spark, feed.target, prefix=f"restart{next(run_ids)}_")

    feed.run(
        "topic_messages",
        lambda: ingest_topic(topic, reopen_lakehouse(), feed.progress),
        (Lakehouse, "append"),
    )
    written_paths = set(Path(feed.target).rglob("*"))
    lake = reopen_lakehouse()
    ingest_topic(topic, lake, feed.progress).awaitTermination()
    assert set(Path(feed.target).rglob("*")) == written_paths

    from_clause = f"FROM ({lakehouse_sql.INGEST_TOPIC_TO_BRONZE})"
    accepted_sql = f"SELECT * EXCLUDE (msg_offset, reject_reason), msg_offset AS seq {from_clause} WHERE reject_reason IS NULL"
    assert_matches_sql(
        lake.read(lakehouse.CUSTOMER_EVENTS).drop("from_topic").toArrow(),
        accepted_sql,
        odd_dir,
    )
    rejected_sql = f"""SELECT msg_value, reject_reason {from_clause} JOIN topic_messages USING (msg_offset)
        WHERE reject_reason IS NOT NULL"""
    quarantine_df = lake.read(lakehouse.REJECTED_MESSAGES).select(
        "msg_value", "reject_reason"
    )
    assert_matches_sql(quarantine_df.toArrow(), rejected_sql, odd_dir)


def test_strict_ingestion_rejects_entire_batch_with_invalid_message(
    spark, odd_dir, tmp_path
):
    lake = Lakehouse.in_scratch(spark)
    topic = FolderTopic(table_location(odd_dir, "topic_messages"))
    with pytest.raises(StreamingQueryException, match="is rejected"):
        ingest_topic(topic, lake, str(tmp_path), strict=True).awaitTermination()
    assert lake.read(lakehouse.CUSTOMER_EVENTS).count() == 0


def test_daily_refresh_recovers_from_failed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    lake = Lakehouse.in_scratch(spark, table_location(odd_dir, "customer_events"))
    store = build_online_store(spark, odd_dir)
    topic = FolderTopic(table_location(odd_dir, "topic_messages"), files_per_batch=1)
    args = (
        topic,
        lake,
        store,
        AS_OF,
        str(tmp_path / "progress"),
        str(tmp_path / "gold.parquet"),
    )
    with monkeypatch.context() as patcher, pytest.raises(
        RuntimeError, match="power cut"
    ):
        fail_after(patcher, Lakehouse, "overwrite")
        refresh.daily_refresh(*args)
    changes_df = refresh.daily_refresh(*args).select(
        "customer_id", "change", "event_timestamp", "age"
    )
    expected_sql = f"SELECT customer_id, change, event_timestamp, age FROM ({lakehouse_sql.DAILY_REFRESH_TOPIC_TO_STORE})"
    assert_matches_sql(changes_df.toArrow(), expected_sql, odd_dir)
    assert changes_df.select("change").distinct().count() == 4


def test_current_customers_match_full_rebuild(spark, feed, odd_dir):
    def start_query():
        target = customers.customer_table(spark, feed.target)
        return customers.upsert_customer_stream(
            feed.stream("customer_events"), target, feed.progress
        )

    feed.run("customer_events", start_query, (SnapshotTable, "write"))
    result_df = customers.customer_table(spark, feed.target).read()
    assert_matches_sql(
        result_df.toArrow(), streams_sql.STREAM_CURRENT_CUSTOMERS, odd_dir
    )


@pytest.mark.parametrize(
    ("open_table", "track", "lateness", "sql"),
    [
        (
            api_metrics.rate_table,
            api_metrics.track_request_rates,
            None,
            streams_sql.STREAM_REQUEST_RATES,
        ),
        (
            api_metrics.latency_table,
            api_metrics.track_latency,
            "1 day",
            streams_sql.STREAM_LATENCY_QUANTILES,
        ),
    ],
    ids=["rates", "latency with bounded state"],
)
def test_windows_include_late_calls_and_deduplicate_across_batches(
    spark, feed, odd_dir, open_table, track, lateness, sql
):
    def start_query():
        return track(
            feed.stream("api_calls"),
            open_table(spark, feed.target),
            feed.progress,
            lateness=lateness,
        )

    feed.run("api_calls", start_query, (SnapshotTable, "write"))
    assert_matches_sql(open_table(spark, feed.target).read().toArrow(), sql, odd_dir)


def test_daily_drift_counts_replayed_batch_once(spark, feed, odd_dir):
    def make_monitor():
        return DailyDriftMonitor(
            load_table(spark, odd_dir, "drift_baseline"), feed.target
        )

    def start_query():
        return make_monitor().watch(feed.stream("prediction_log"), feed.progress)

    feed.run("prediction_log", start_query, (SnapshotTable, "write"))
    assert_matches_sql(
        make_monitor().scores().toArrow(), streams_sql.STREAM_DAILY_DRIFT, odd_dir
    )


def test_retried_log_load_appends_only_missing_rows(spark, odd_dir, tmp_path):
    log = PredictionLog(spark, str(tmp_path / "log"))
    monitor = DailyDriftMonitor(
        load_table(spark, odd_dir, "drift_baseline"),
        str(tmp_path / "drift"),
        ["prediction"],
    )
    entries = (
        [("2025-03-01 10:00:00", 1)] * 3
        + [("soon", 0)]
        + [("2025-03-02 10:00:00", 0)] * 2
    )
    for row_count in (4, 6, 6):
        log.append(
            table(spark, "logged_at string, prediction long", entries[:row_count]),
            load_id="7",
        )
        monitor.watch(log.stream(), str(tmp_path / "progress")).awaitTermination()
    assert (log.read().count(), collect_sorted_tuples(monitor.scores(), "n_cur")) == (
        6,
        [(2,), (3,)],
    )


def test_file_backlog_is_processed_in_multiple_batches(spark, odd_dir, tmp_path):
    session = spark.newSession()
    rows = pq.read_table(table_location(odd_dir, "customer_events")).to_pylist()
    session.conf.set(FILES_PER_BATCH_SETTING, "5")
    for offset in range(12):
        write_part(tmp_path, "customer_events", rows[offset::12])
    target = customers.customer_table(session, str(tmp_path / "current"))
    events_df = stream_table(session, str(tmp_path), "customer_events")
    query = customers.upsert_customer_stream(
        events_df, target, str(tmp_path / "progress")
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert_matches_sql(
        target.read().toArrow(), streams_sql.STREAM_CURRENT_CUSTOMERS, odd_dir
    )


def test_log_lines_are_collected_once(spark, feed, odd_dir):
    feed.run(
        "container_logs",
        lambda: logs.collect_logs(
            feed.stream("container_logs"), feed.target, feed.progress
        ),
    )
    selected_df = select_containers(logs.read_logs(spark, feed.target)).drop("log_date")
    assert_matches_sql(
        selected_df.toArrow(), streams_sql.SELECT_CONTAINER_LOGS, odd_dir
    )


@pytest.mark.parametrize("by_id", [False, True], ids=["records", "ids"])
def test_stream_scoring_matches_batch_and_logs_predictions_once(
    spark, feed, odd_dir, linear_model, by_id
):
    def make_service(log_dir):
        return ScoringService(
            linear_model, PredictionLog(spark, str(feed.folder / log_dir))
        )

    store = build_online_store(spark, odd_dir)
    requests_df = load_table(spark, odd_dir, "scoring_requests")

    def start_query():
        stream_df = feed.stream("scoring_requests")
        if by_id:
            return scoring.score_id_stream(
                stream_df, make_service("log"), store, feed.target, feed.progress
            )
        return scoring.score_record_stream(
            stream_df, make_service("log"), feed.target, feed.progress
        )

    feed.run("scoring_requests", start_query, (PredictionLog, "append"))
    batch_service = make_service("batch log")
    output = str(feed.folder / "batch")
    expected_df = (
        batch_service.score_ids(requests_df, store, output)
        if by_id
        else batch_service.score_records(requests_df, output)
    )
    columns = ("request_id", "error", "p_churn", "prediction")
    assert_same_rows(
        collect_sorted_tuples(scoring.read_responses(spark, feed.target), *columns),
        collect_sorted_tuples(expected_df, *columns),
    )
    assert (
        make_service("log").predictions.read().count()
        == expected_df.filter("error IS NULL").count()
    )


def state_partitions(query):
    query.awaitTermination()
    return {
        operator.numShufflePartitions for operator in query.lastProgress.stateOperators
    }


def test_rate_state_partitions_are_capped_at_default_parallelism(
    spark, odd_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 9)
    calls = stream_table(session, odd_dir, "api_calls")
    rates = api_metrics.rate_table(session, str(tmp_path / "rates"))
    assert state_partitions(
        api_metrics.track_request_rates(calls, rates, str(tmp_path / "progress"))
    ) == {9}
    assert session.conf.get("spark.sql.shuffle.partitions") == "200"
    assert_matches_sql(
        rates.read().toArrow(), streams_sql.STREAM_REQUEST_RATES, odd_dir
    )


def test_latency_state_partition_count_is_preserved_on_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    partition_counts = iter("35")
    queries = []
    feed = StreamFeeder(session, odd_dir, tmp_path, monkeypatch)
    latency = api_metrics.latency_table(session, feed.target)

    def start_query():
        session.conf.set("spark.churnlake.statePartitions", next(partition_counts))
        queries.append(
            api_metrics.track_latency(feed.stream("api_calls"), latency, feed.progress)
        )
        return queries[-1]

    feed.run("api_calls", start_query)
    assert list(map(state_partitions, queries)) == [{3}, {3}]
    assert_matches_sql(
        latency.read().toArrow(), streams_sql.STREAM_LATENCY_QUANTILES, odd_dir
    )


@pytest.mark.parametrize(
    ("query", "files_per_batch", "files_that_fit", "batches"),
    [
        ("stream_latency_quantiles", None, 7, 2),
        ("stream_request_rates", None, 13, 1),
        ("stream_request_rates", 4, 13, 3),
    ],
)
def test_small_api_call_files_are_grouped_into_size_limited_batches(
    spark,
    odd_dir,
    tmp_path,
    monkeypatch,
    query,
    files_per_batch,
    files_that_fit,
    batches,
):
    session = spark.newSession()
    rows = pq.read_table(table_location(odd_dir, "api_calls")).to_pylist()
    if files_per_batch:
        session.conf.set(FILES_PER_BATCH_SETTING, files_per_batch)
    for offset in range(12):
        write_part(tmp_path, "api_calls", rows[offset::12])
    avg_file_size = (
        sum(part.stat().st_size for part in (tmp_path / "api_calls.parquet").iterdir())
        // 12
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(
        api_metrics, "BATCH_BYTES_PER_CORE", files_that_fit * avg_file_size // 2
    )
    with patch.object(
        SnapshotTable, "upsert", autospec=True, side_effect=SnapshotTable.upsert
    ) as mock_upsert:
        windows_df = getattr(streams, query)(session, str(tmp_path))
    assert mock_upsert.call_count == batches
    assert_matches_sql(
        windows_df.toArrow(), getattr(streams_sql, query.upper()), odd_dir
    )
