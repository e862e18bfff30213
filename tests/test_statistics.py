"""Test ordered scans, quantiles, sketches and drift metrics against brute-force reference results."""

import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlake.operators import drift, evaluation, profiling, quantiles
from churnlake.operators.histograms import equal_width_histogram
from churnlake.operators.ordering import GroupOrder
from churnlake.operators.period_drift import compute_distance_by_period
from churnlake.queries import customers, releases, telemetry
from churnlake.queries.lakehouse_sql import LAYERS
from churnlake.schemas import BRONZE_NUMERIC_FEATURES
from tests.helpers import (
    assert_same_rows,
    data_dir,
    records,
    run_sql,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(params=["shared", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def make_values_df(spark, values):
    return table(spark, "value double", [(float(value),) for value in values])


def assert_near_quantile(estimate, values, level, rank_error):
    values, n = sorted(values), len(values)
    min_rank = math.floor((level - rank_error) * n)
    max_rank = math.ceil((level + rank_error) * n) + 1
    assert values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, n) - 1]


def compute_pairwise_auc(positives, negatives):
    comparisons = np.sign(np.subtract.outer(positives, negatives))
    return (comparisons.mean() + 1) / 2


@pytest.mark.parametrize("session", ["spark", "awkward_spark"])
def test_ordered_scan_matches_with_and_without_range_partitioning(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    groups = {"hot": range(200), None: range(50, 80), "single": [3]}
    rows = [
        (key, pos, rng.randrange(9), rng.choice([None] * 20 + [pos]))
        for key in groups
        for pos in groups[key]
    ]
    df = table(spark, "key string, at long, amount long, rare long", rows).repartition(
        5
    )
    order = GroupOrder.plan(df, ["key"], ["at"])
    assert (order.edge_count > 0) == (session == "awkward_spark")

    expected = []
    for key in groups:
        _, positions, amounts, sparse_values = zip(
            *(row for row in rows if row[0] == key)
        )
        forward_filled = accumulate(
            sparse_values, lambda last, value: last if value is None else value
        )
        scan_rows = zip(
            positions, accumulate(amounts), [None, *amounts], forward_filled
        )
        expected += [(key, *scan_row, sum(amounts)) for scan_row in scan_rows]
    result_df = order.scan(
        df.withColumn("same", F.col("amount")),
        sums=["amount"],
        previous=["same"],
        carry=["rare"],
    )
    assert_same_rows(
        collect_sorted_tuples(
            result_df,
            "key",
            "at",
            "amount_running",
            "same_previous",
            "rare",
            "amount_total",
        ),
        expected,
    )


@pytest.mark.parametrize(
    "values", [[1, 2, 2, 2, 3, 4, 5, 6], [4], np.random.default_rng(0).normal(size=101)]
)
def test_describe_matches_pandas(awkward_spark, values):
    summary_df = quantiles.describe(make_values_df(awkward_spark, values), [])
    expected = [
        None if math.isnan(stat) else stat for stat in pd.Series(values).describe()
    ]
    assert_same_rows(collect_sorted_tuples(summary_df), [tuple(expected)])


def test_right_closed_bins_match_pandas(spark):
    histogram_df = equal_width_histogram(
        make_values_df(spark, range(11)), [], 5, right_closed=True
    )
    assert [n for _, n in collect_sorted_tuples(histogram_df, "bin", "n")] == list(
        pd.cut(range(11), 5).value_counts()
    )


def test_constant_column_has_padded_range_and_null_correlation(spark):
    constant_df = make_values_df(spark, [0.1] * 7).repartition(3)
    histogram_df = equal_width_histogram(constant_df, [], 2, padding=0.5)
    assert_same_rows(
        collect_sorted_tuples(histogram_df), [(0, -0.4, 0.1, 0), (1, 0.1, 0.6, 7)]
    )
    corr_df = profiling.compute_correlation_matrix(
        constant_df.withColumn("empty", F.lit(math.nan)), ["value", "empty"]
    )
    assert collect_sorted_tuples(corr_df, "n", "correlation") == [(0, None)] * 3 + [
        (7, None)
    ]


def test_single_value_fills_only_first_rank_bin(spark):
    assert collect_sorted_tuples(
        quantiles.compute_rank_binned_means(make_values_df(spark, [3]), [], 150)
    ) == [(0, 1, 3.0, None)]


def test_churn_rate_is_zero_for_empty_input(spark):
    assert collect_sorted_tuples(
        profiling.summarize_churn(table(spark, "churn long", []), "churn")
    ) == [(0, 0, 0, 0.0, 0.0)]


def test_drift_is_zero_for_identical_samples_and_exact_for_shifted_samples(spark):
    baseline = spark.range(2000).select(
        (F.col("id") % 50).alias("x"), (F.col("id") % 3).cast("string").alias("kind")
    )
    no_drift_df = drift.detect_column_drift(baseline, baseline, ["x", "kind"])
    assert collect_sorted_tuples(no_drift_df, "test_name", "drift_score") == [
        ("jensen_shannon", 0.0),
        ("wasserstein", 0.0),
    ]
    drift_df = drift.compare_samples(
        baseline, baseline.withColumn("x", F.col("x") + 10), ["x"]
    )
    assert_same_rows(collect_sorted_tuples(drift_df, "distance", "ks"), [(10.0, 0.2)])


def test_small_baselines_use_significance_tests(spark):
    def make_df(offset):
        cardinalities = {"many": 50, "few": 2, "two": 2}
        columns = (
            (F.col("id") % count + offset).alias(name)
            for name, count in cardinalities.items()
        )
        return spark.range(200).select(*columns).withColumn("one", F.lit(1))

    drift_df = drift.detect_column_drift(
        make_df(0),
        make_df(20).withColumn("two", F.lit(1)),
        ["many", "few", "two", "one"],
    )
    expected = [
        ("few", "chi_square", True),
        ("many", "ks", True),
        ("one", "z", False),
        ("two", "z", True),
    ]
    assert (
        collect_sorted_tuples(drift_df, "column_name", "test_name", "drift_detected")
        == expected
    )


@pytest.mark.parametrize(
    ("drifted", "status"), [(2, "LOW"), (3, "MEDIUM"), (5, "MEDIUM"), (6, "HIGH")]
)
def test_drift_status_depends_on_share_of_drifted_columns(spark, drifted, status):
    drift_df = table(
        spark,
        "column_name string, drift_detected boolean",
        [(str(n), n < drifted) for n in range(10)],
    )
    summary = collect_sorted_tuples(
        drift.summarize_dataset_drift(drift_df),
        "drift_status",
        "dataset_drift",
        "target_drift",
    )
    assert summary == [(status, drifted >= 5, None)]


def test_period_distances_are_numerically_stable_for_large_values(spark):
    baseline = spark.range(300).select((1e9 + F.rand(1)).alias("x")).checkpoint()
    current = (
        spark.range(90)
        .select((1e9 + F.rand(2) * 1.3).alias("x"), F.lit(1).alias("week"))
        .checkpoint()
    )
    expected = (
        drift.compare_samples(baseline, current, ["x"])
        .select(drift.normed_distance())
        .first()[0]
    )
    assert compute_distance_by_period(baseline, current, ["x"], "week").first()[
        "drift_score"
    ] == pytest.approx(expected)


def test_approximate_quartiles_are_within_rank_error(spark, folder):
    sql = f"""SELECT date_trunc('month', ingest_date)::DATE, name, list(x)
        FROM (SELECT ingest_date, COLUMNS({list(BRONZE_NUMERIC_FEATURES)})::DOUBLE FROM customer_events)
        UNPIVOT (x FOR name IN (COLUMNS(* EXCLUDE ingest_date))) WHERE isfinite(x) GROUP BY ALL"""
    reference = {
        (month, name): values
        for month, name, values in zip(*run_sql(sql, folder).to_pydict().values())
    }
    results = records(customers.approx_numeric_quartiles(spark, folder))
    assert len(results) == len(reference)
    for row in results:
        values = reference[row["ingest_month"], row["column_name"]]
        assert (row["n"], row["min_value"], row["max_value"]) == (
            len(values),
            min(values),
            max(values),
        )
        for name, level in quantiles.QUARTILES.items():
            assert_near_quantile(row[name], values, level, 0.001)


def test_quantile_sketch_stays_within_rank_error_after_compression(spark):
    df = spark.range(0, 1_000_000, 1, 8)
    [row] = records(
        profiling.approximate_quantiles(
            df, ["id"], quantiles.QUARTILES, rank_error=0.001
        )
    )
    assert [row[name] for name in quantiles.QUARTILES] == pytest.approx(
        [250_000, 500_000, 750_000], abs=1000
    )


def test_approximate_spend_bands_match_quartile_edges(spark, folder):
    spends = run_sql(f"WITH {LAYERS} SELECT total_spend FROM gold", folder)[
        "total_spend"
    ].to_pylist()
    results = records(customers.approx_spend_bands(spark, folder))
    edges = [results[0][f"edge_{i}"] for i in (1, 2, 3)]
    assert sorted(row["total_spend"] for row in results) == sorted(spends)
    for edge, level in zip(edges, quantiles.QUARTILES.values()):
        assert_near_quantile(edge, spends, level, 0.001)
    bands = ["Low", "Medium", "High", "Very High"]
    assert all(
        row["spending_group"] == bands[sum(row["total_spend"] > edge for edge in edges)]
        for row in results
    )


def test_approximate_latency_percentiles_are_within_rank_error(spark, folder):
    sql = """SELECT date_trunc('hour', ts), path, list(duration_s)
        FROM (SELECT DISTINCT * FROM api_calls) WHERE isfinite(duration_s) GROUP BY ALL"""
    reference = {
        (hour, path): values
        for hour, path, values in zip(*run_sql(sql, folder).to_pydict().values())
    }
    results = records(telemetry.approx_latency_percentiles(spark, folder))
    assert len(results) == len(reference)
    for row in results:
        values = reference[row["hour_start"], row["path"]]
        assert (row["n"], row["max_s"]) == (len(values), max(values))
        for name, level in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert_near_quantile(row[name], values, level, 0.002)


def test_distinct_customers_are_estimated_within_five_percent(spark, folder):
    ids_by_period = defaultdict(list)
    for row in run_sql(
        "SELECT customer_id, ingest_date::VARCHAR AS day FROM customer_events", folder
    ).to_pylist():
        for period in [
            ("all", "all"),
            *([("day", row["day"]), ("month", row["day"][:7])] if row["day"] else []),
        ]:
            ids_by_period[period].append(row["customer_id"])
    results = records(customers.approx_distinct_customers(spark, folder))
    assert len(results) == len(ids_by_period)
    for row in results:
        ids = ids_by_period[row["grain"], row["period"]]
        assert (row["row_count"], row["customers"]) == (
            len(ids),
            pytest.approx(len(set(ids)), rel=0.05, abs=2),
        )


def test_approximate_auc_is_close_to_pairwise_auc(spark, folder):
    sql = """SELECT model_tag, contract_length, list(p_churn) FILTER (churned = 1), list(p_churn) FILTER (churned = 0)
        FROM prediction_log WHERE churned IN (0, 1) AND p_churn BETWEEN 0 AND 1 GROUP BY ALL"""
    reference = {
        row[:2]: (row[2] or [], row[3] or [])
        for row in zip(*run_sql(sql, folder).to_pydict().values())
    }
    results = records(releases.approx_auc_by_release(spark, folder))
    assert len(results) == len(reference)
    for row in results:
        positives, negatives = reference[row["model_tag"], row["contract_length"]]
        auc = (
            pytest.approx(compute_pairwise_auc(positives, negatives), abs=0.005)
            if positives and negatives
            else None
        )
        assert (row["positives"], row["negatives"], row["roc_auc"]) == (
            len(positives),
            len(negatives),
            auc,
        )


def test_approximate_auc_handles_tightly_clustered_scores(spark):
    rng = np.random.default_rng(0)
    positives, negatives = (0.5 + 1e-9 * rng.normal(mean, size=3000) for mean in (1, 0))
    rows = [(1, score) for score in positives.tolist()] + [
        (0, score) for score in negatives.tolist()
    ]
    estimate = evaluation.approximate_auc(
        table(spark, "churned long, p_churn double", rows)
    ).first()["roc_auc"]
    assert estimate == pytest.approx(
        compute_pairwise_auc(positives, negatives), abs=0.004
    )
