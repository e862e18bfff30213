"""Data skew tests: a hot key with a third of all rows must not end up in a single partition."""

import pytest
from pyspark.sql import functions as F

from churnlake.operators import dedup, timeseries
from churnlake.operators.ordering import SLICE_ROWS_SETTING, GroupOrder
from churnlake.queries import customers, profiling, telemetry
from churnlake.queries.gold import build_online_store
from churnlake.sources.files import stream_parquet
from churnlake.sources.storage import materialize
from churnlake.streaming.api_metrics import deduplicate_calls
from churnlake.streaming.batches import build_stream_writer
from tests.helpers import data_dir, get_physical_plan

ROWS = 90_000


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with size thresholds scaled down to match the test data."""
    session = spark.newSession()
    settings = {
        SLICE_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.files.minPartitionNum": "8",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    key = F.when(F.col("id") % 3 == 0, 7).otherwise(F.floor(F.col("id") / 3))
    return materialize(cluster.range(0, ROWS, 1, 8).withColumn("key", key))


def get_max_partition_rows(df):
    """Return the row count of the largest partition.

    Hashing every column prevents the optimizer from pruning the computation under test.
    """
    partition_sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash("*")))
        .collect()
    ]
    assert sum(partition_sizes) == ROWS
    return max(partition_sizes)


def test_duplicate_detection_avoids_partition_skew(skewed):
    assert get_max_partition_rows(dedup.repeated_rows(skewed, ["key"])) < ROWS / 8


def test_online_store_lookup_avoids_partition_skew(cluster, skewed, odd_dir):
    requests_df = skewed.withColumnRenamed("key", "customer_id")
    assert (
        get_max_partition_rows(build_online_store(cluster, odd_dir).lookup(requests_df))
        < ROWS / 8
    )


def test_running_totals_avoid_partition_skew(skewed):
    assert (
        get_max_partition_rows(
            GroupOrder.plan(skewed, ["key"], ["id"]).scan(skewed, sums=["id"])
        )
        < ROWS / 8
    )


def test_large_group_does_not_cause_slicing_of_small_groups(skewed):
    sliced_df = (
        GroupOrder.plan(skewed, ["key"], ["id"])
        ._with_slice(skewed)
        .filter("_slice IS NOT NULL")
    )
    assert (
        sliced_df.select("_slice").distinct().count()
        > 10
        > sliced_df.select("key").distinct().count()
    )


def test_counter_deltas_avoid_partition_skew(skewed):
    columns = [
        "key AS series_id",
        "timestamp_seconds(id) AS ts",
        "'m' AS metric",
        "double(id) AS reading",
    ]
    assert (
        get_max_partition_rows(
            timeseries.compute_counter_deltas(skewed.selectExpr(*columns))
        )
        < ROWS / 8
    )


def test_stream_partially_deduplicates_calls_before_shuffle(spark, tmp_path):
    calls_df = spark.range(0, ROWS, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id) AS call_id", "timestamp_seconds(0) AS ts"
    )
    calls_df.write.parquet(str(tmp_path / "calls"))
    deduplicated_df = deduplicate_calls(
        stream_parquet(spark, str(tmp_path / "calls"), calls_df.schema)
    )
    query = build_stream_writer(deduplicated_df, str(tmp_path / "progress")).start(
        format="noop"
    )
    query.awaitTermination()
    [state] = query.recentProgress[0].stateOperators
    assert state.numRowsUpdated == ROWS * 2 // 3 + 1
    assert state.customMetrics["numDroppedDuplicateRows"] < 100


def test_latest_per_key_applies_group_limit_before_single_shuffle(skewed):
    after_shuffle, before_shuffle = get_physical_plan(
        dedup.latest_per_key(skewed, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_scans_use_column_pruning_and_predicate_pushdown(spark):
    input_dir = data_dir("sf0.001")
    assert "gender" not in get_physical_plan(
        customers.churn_by_contract_and_tenure(spark, input_dir)
    )
    assert "In(churn, [0.0,1.0])" in get_physical_plan(
        profiling.churn_crosstabs(spark, input_dir)
    )
    assert "In(path, " in get_physical_plan(
        telemetry.api_business_counters(spark, input_dir)
    )
