"""Tests for file I/O, snapshot tables, the lakehouse, the online store, the prediction log and topics."""

import json
import math
import re
from datetime import UTC, date, datetime, timedelta
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from churnlake.operators.layers import to_gold
from churnlake.operators.shaping import drop_junk_columns
from churnlake.plans import monitoring, refresh
from churnlake.queries import AS_OF
from churnlake.queries.lakehouse import publish_snapshots_to_topic
from churnlake.schemas import BRONZE, DATE, LONG, SNAPSHOT, STRING, struct
from churnlake.sources import files, lakehouse, storage, topics
from churnlake.sources.lakehouse import Lakehouse
from churnlake.sources.online_store import OnlineStore
from churnlake.sources.prediction_log import PredictionLog
from churnlake.sources.snapshots import KEY_BUCKETS_SETTING, SnapshotTable
from tests.helpers import (
    get_physical_plan,
    records,
    table,
    collect_sorted_tuples,
    write_part,
)
from tests.odd_tables import VALID_SNAPSHOT

MARCH = datetime(2025, 3, 1, tzinfo=UTC)


def snapshots(spark, *overrides):
    rows = [
        VALID_SNAPSHOT | {"seq": seq} | override
        for seq, override in enumerate(overrides)
    ]
    return storage.create_small_df(spark, rows, BRONZE)


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_read_by_suffix_is_case_insensitive(spark, tmp_path):
    (tmp_path / "a.CSV").write_text("n,name\n1,x\n,\n")
    spark.range(2).write.parquet(str(tmp_path / "b.pq"))
    assert collect_sorted_tuples(
        files.read_by_suffix(spark, str(tmp_path / "a.CSV"))
    ) == [(None, None), (1, "x")]
    assert files.read_by_suffix(spark, str(tmp_path / "b.pq")).count() == 2
    with pytest.raises(ValueError, match="expected a name ending in"):
        files.read_by_suffix(spark, str(tmp_path / "c.json"))
    with pytest.raises(FileNotFoundError):
        files.read_by_suffix(spark, str(tmp_path / "absent.csv"))


def test_read_csv_allows_blank_column_name_and_rejects_mismatched_headers(
    spark, tmp_path
):
    (tmp_path / "indexed.csv").write_text(",age\n0,30\n")
    assert records(
        drop_junk_columns(files.read_csv(spark, str(tmp_path / "indexed.csv")))
    ) == [{"age": 30}]
    (tmp_path / "mixed").mkdir()
    (tmp_path / "mixed" / "a.csv").write_text("age,tenure\n30,1\n")
    (tmp_path / "mixed" / "b.csv").write_text("tenure,age\n1,30\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(spark, str(tmp_path / "mixed")).collect()


def test_writers_reject_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    for write in (
        files.write_parquet,
        partial(files.write_parquet, replace=True),
        files.write_csv,
    ):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_scratch_context_deletes_only_dirs_created_in_scope(spark):
    outer_dir = storage.create_scratch_dir(spark, "lasting")
    with storage.short_lived_scratch(spark):
        scoped_dir = storage.create_scratch_dir(spark, "passing")
        assert storage.exists(spark, scoped_dir)
    assert (storage.exists(spark, outer_dir), storage.exists(spark, scoped_dir)) == (
        True,
        False,
    )


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    def open_table():
        return SnapshotTable(spark, str(tmp_path), struct(id=LONG))

    assert open_table().read().count() == 0
    open_table().write(spark.range(3), mark=1)
    with pytest.raises(Exception, match="lost"):
        open_table().write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert (open_table().read().count(), open_table().notes()) == (3, {"mark": 1})


def test_upsert_rewrites_only_affected_partitions_and_writer_deletes_only_own_files(
    spark, tmp_path
):
    def open_table():
        return SnapshotTable(
            spark, str(tmp_path), struct(day=DATE, key=STRING, n=LONG), F.col("day")
        )

    day1 = date(2025, 1, 1)
    day2 = date(2025, 1, 2)
    schema = "day date, key string, n long"
    open_table().write(
        table(spark, schema, [(day1, "a", 0), (day2, "a", 0), (day2, "b", 0)])
    )
    [initial_dir] = (tmp_path / "data").iterdir()
    writer = open_table()
    for n in range(1, 6):
        writer.upsert(table(spark, schema, [(day2, "a", n)]), ["day", "key"])
    assert collect_sorted_tuples(open_table().read()) == [
        (day1, "a", 0),
        (day2, "a", 5),
        (day2, "b", 0),
    ]
    assert [
        partition_dir.parent for partition_dir in tmp_path.glob(f"data/*/part={day1}")
    ] == [initial_dir]
    assert len(list((tmp_path / "data").iterdir())) == 4


def test_superseded_folders_are_listed_only_when_no_longer_needed_by_readers(
    spark, tmp_path
):
    def open_table():
        return SnapshotTable(spark, str(tmp_path), struct(id=LONG))

    open_table().write(spark.range(1))
    [initial_dir] = (tmp_path / "data").iterdir()
    for _ in range(3):
        assert open_table().superseded_folders() == []
        open_table().write(spark.range(1))
    assert open_table().superseded_folders() == [str(initial_dir)]


def test_single_customer_load_rewrites_one_bucket_regardless_of_session_config(
    spark, tmp_path
):
    customers_df = to_gold(
        snapshots(spark, *({"customer_id": n} for n in range(200))), AS_OF
    )
    OnlineStore(spark, str(tmp_path)).upsert(customers_df, MARCH)
    session = spark.newSession()
    initial_buckets = set(tmp_path.glob("data/*/part=*"))
    session.conf.set(KEY_BUCKETS_SETTING, "5")
    store = OnlineStore(session, str(tmp_path))
    store.materialize(
        to_gold(
            snapshots(session, {"age": 50, "created_at": MARCH + timedelta(days=1)}),
            AS_OF,
        ),
        AS_OF,
    )
    assert (
        len(initial_buckets),
        len(set(tmp_path.glob("data/*/part=*")) - initial_buckets),
    ) == (16, 1)
    assert (
        store.read().count(),
        collect_sorted_tuples(store.read().filter("age = 50"), "customer_id"),
    ) == (200, [("1",)])


def test_lakehouses_in_same_session_are_isolated(spark, tmp_path):
    for name, customer_count in (("a", 2), ("b", 5)):
        rows = [
            VALID_SNAPSHOT | {"customer_id": n, "seq": n} for n in range(customer_count)
        ]
        history = write_part(tmp_path / name, "customer_events", rows)
        lake = Lakehouse(spark, str(tmp_path / name / "lake"), history)
        assert (
            refresh.refresh_gold(
                lake, AS_OF, str(tmp_path / name / "gold.parquet")
            ).count()
            == customer_count
        )
    with pytest.raises(ValueError, match="lake_history"):
        Lakehouse(spark, str(tmp_path / "a" / "lake"), history)
    with pytest.raises(ValueError, match="lake_root"):
        Lakehouse(spark, str(tmp_path / "c"), prefix=lake.name(""))


def test_invalid_latest_snapshot_drops_customer_and_null_timestamp_is_quarantined(
    spark, tmp_path
):
    lake = Lakehouse.in_scratch(spark)
    lake.create()
    invalid_update = {"age": 17, "created_at": MARCH + timedelta(days=1)}
    snapshots_df = snapshots(
        spark,
        invalid_update,
        {},
        {"customer_id": 2, "created_at": None},
        {"customer_id": 3},
    )
    for _ in range(2):
        lake.append(lakehouse.TOPIC_EVENTS, snapshots_df, "load")
        gold_df = refresh.refresh_gold(lake, AS_OF, str(tmp_path / "gold.parquet"))
    assert collect_sorted_tuples(gold_df, "customer_id") == [("3",)]
    assert collect_sorted_tuples(
        lake.read(lakehouse.UNTIMED_CUSTOMERS), "customer_id"
    ) == [(2,)]
    assert collect_sorted_tuples(
        lake.sql("SELECT (SELECT count(*) FROM bronze) AS a, count(*) AS b FROM silver")
    ) == [(4, 2)]


def test_empty_source_preserves_existing_target(spark, tmp_path):
    history = write_part(tmp_path, "customer_events", [VALID_SNAPSHOT | {"seq": 1}])
    root = str(tmp_path / "it's a lake")
    export_path = str(tmp_path / "gold.parquet")
    refresh.refresh_gold(
        Lakehouse(spark, root, history, prefix="filled_"), AS_OF, export_path
    )
    empty_lake = Lakehouse(spark, root, prefix="emptied_")
    with pytest.raises(LookupError, match="churn_features"):
        refresh.export_gold(empty_lake, export_path)
    assert refresh.refresh_gold(empty_lake, AS_OF, export_path).count() == 1


def test_materialization_resumes_from_high_water_mark_and_late_rows_require_full_load(
    spark, tmp_path
):
    def make_gold_df(*overrides):
        return to_gold(snapshots(spark, *overrides), AS_OF)

    day = timedelta(days=1)
    source_df = make_gold_df({"age": 20}, {"age": 21, "created_at": MARCH + day})
    OnlineStore(spark, str(tmp_path)).materialize(source_df, MARCH + day)
    store = OnlineStore(spark, str(tmp_path))
    assert (store.high_water_mark(), collect_sorted_tuples(store.read(), "age")) == (
        MARCH + day,
        [(20.0,)],
    )
    source_df = make_gold_df({"age": 21, "created_at": MARCH + day}, {"customer_id": 2})
    store.materialize(source_df, MARCH + 2 * day)
    store.materialize(
        make_gold_df({"age": 99, "created_at": MARCH + day}), MARCH + 2 * day
    )
    assert collect_sorted_tuples(store.read(), "customer_id", "age") == [("1", 21.0)]
    store.upsert(source_df, MARCH + 2 * day)
    assert store.read().count() == 2


def test_online_store_validates_feature_views_and_looks_up_by_view_and_name(
    spark, tmp_path
):
    store = OnlineStore(spark, str(tmp_path))
    gold_df = to_gold(snapshots(spark, {}), AS_OF)
    with pytest.raises(ValueError, match="customer_behavior: total_spend"):
        store.upsert(gold_df.drop("total_spend"), AS_OF)
    with pytest.raises(TypeError, match="customer_demographics:age"):
        store.upsert(gold_df.withColumn("age", F.lit("old")), AS_OF)
    store.upsert(gold_df, AS_OF)
    ids_df = table(spark, "customer_id string", [("1",), ("01",), (None,)])
    lookup_rows = collect_sorted_tuples(
        store.lookup(ids_df, ["churn_target:churned"]),
        "customer_id",
        "lookup_status",
        "churned",
    )
    assert lookup_rows == [
        (None, "invalid_id", None),
        ("01", "not_found", None),
        ("1", "found", 0),
    ]
    with pytest.raises(LookupError, match="customer_behavior:age"):
        store.lookup(ids_df, ["customer_behavior:age"])


def test_prediction_log_resolves_aliases_merges_schemas_and_skips_duplicate_loads(
    spark, tmp_path
):
    log = PredictionLog(spark, str(tmp_path / "log"))
    assert log.read().count() == 0
    log.append(
        table(spark, "logged_at string, Tenure long", [("2025-03-01 10:00:00", 5)])
    )
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    entries = [("2025-03-01 11:00:00", 6.0, "x"), ("soon", 7.0, "y")]
    for _ in range(2):
        log.append(
            table(
                spark, "logged_at string, tenure_months double, note string", entries
            ),
            load_id="1",
        )
    actual = collect_sorted_tuples(
        log.read(), "tenure_months", "note", "log_date", "churned"
    )
    assert actual == [
        (5.0, None, MARCH.date(), None),
        (6.0, "x", MARCH.date(), None),
        (7.0, "y", None, None),
    ]
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in initial_mtimes.items()
    )


def test_filter_recent_rows_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path
):
    log = PredictionLog(spark, str(tmp_path))
    timestamps = ["2025-03-01 23:59:59", "2025-03-02T00:00:00", "soon"]
    log.append(table(spark, "logged_at string", zip(timestamps)))
    recent_df = monitoring.filter_recent_rows(log.read(), AS_OF)
    assert collect_sorted_tuples(recent_df, "logged_at") == [(timestamps[1],)]
    assert re.search(
        r"PartitionFilters: \[[^\]]*log_date#\d+ >= 2025-03-02",
        get_physical_plan(recent_df),
    )
    assert "GreaterThanOrEqual(logged_at,2025-03-02)" in get_physical_plan(recent_df)


def test_published_messages_deserialize_to_source_rows(awkward_spark, odd_dir):
    rows = records(files.load_table(awkward_spark, odd_dir, "customer_events"))
    by_seq = {row["seq"]: row for row in rows}
    messages = records(publish_snapshots_to_topic(awkward_spark, odd_dir))
    assert sorted(message["seq"] for message in messages) == sorted(
        row["seq"] for row in rows
    )
    for message in messages:
        row = by_seq[message["seq"]]
        spend = row["total_spend"]
        ingest_date = row["ingest_date"]
        created_at = row["created_at"]
        expected = {name: row[name] for name in SNAPSHOT.names} | {
            "total_spend": (
                spend if spend is not None and math.isfinite(spend) else None
            ),
            "ingest_date": ingest_date and ingest_date.isoformat(),
            "created_at": created_at and f"{created_at:%Y-%m-%dT%H:%M:%S.%f}Z",
        }
        assert (message["msg_key"], json.loads(message["msg_value"])) == (
            str(row["customer_id"]),
            expected,
        )


def test_publish_snapshots_reports_count_and_churn_rate(spark, tmp_path):
    df = snapshots(spark, {"churn": 1}, {}, {"churn": None})
    assert refresh.publish_snapshots(df, topics.resolve_topic(str(tmp_path))) == {
        "published": 3,
        "churn_rate": 0.5,
    }


def test_kafka_records_get_unique_offsets_across_partitions(spark):
    assert topics.resolve_topic("kafka://a:1,b:2/snapshots") == topics.KafkaTopic(
        "a:1,b:2", "snapshots"
    )
    assert (
        topics.resolve_topic(
            "kafka://a:1/snapshots?messages_per_batch=9"
        ).messages_per_batch
        == 9
    )
    schema = "partition int, offset long, timestamp timestamp, key binary, value binary"
    messages_df = topics.from_kafka_records(
        table(spark, schema, [(p, 5, MARCH, None, "é".encode()) for p in (0, 1)])
    )
    assert collect_sorted_tuples(messages_df, "msg_offset", "msg_value") == [
        (5, "é"),
        (2**48 + 5, "é"),
    ]


@pytest.fixture
def check(spark, tmp_path):
    def run_drift_check(baseline, current, days=30):
        for name, csv_text in (("baseline", baseline), ("current", current)):
            if csv_text:
                (tmp_path / f"{name}.csv").write_text(csv_text)
        paths = (
            str(tmp_path / name) for name in ("baseline.csv", "current.csv", "report")
        )
        return monitoring.check_drift(spark, *paths, AS_OF, days)

    return run_drift_check


def test_drift_check_uses_recent_rows_and_common_columns(check):
    current = "timestamp,Age,churned\n2025-03-30 00:00:00,30,1\n2025-01-01 00:00:00,31,0\nyesterday,32,0\n"
    report = check("age,gender,churned\n30,Male,1\n", current)
    assert collect_sorted_tuples(report.columns, "column_name", "n_cur") == [("age", 1)]
    assert collect_sorted_tuples(
        report.verdict, "drift_status", "reference_size", "current_size"
    ) == [("LOW", 1, 1)]
    assert report.performance.count() == 0


def test_filter_recent_rows_keeps_all_rows_when_no_timestamp_is_parseable(spark):
    assert (
        monitoring.filter_recent_rows(
            table(spark, "logged_at string", [("soon",), (None,)]), AS_OF
        ).count()
        == 2
    )


@pytest.mark.parametrize(
    ("current", "days", "complaint"),
    [
        ("", 30, "No data at"),
        ("age\n30\n", 366, "1..365 days"),
        (
            "timestamp,age\n2025-01-01 00:00:00,30\n",
            30,
            "no rows from the last 30 days",
        ),
        ("gender\nMale\n", 30, "no feature in common"),
    ],
)
def test_drift_check_raises_descriptive_error_for_invalid_input(
    check, current, days, complaint
):
    with pytest.raises((ValueError, FileNotFoundError), match=complaint):
        check("age\n30\n", current, days)
