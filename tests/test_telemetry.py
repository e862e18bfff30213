"""Test time series operators against hand-computed results."""

import math
from datetime import UTC, datetime

import pytest

from churnlake.operators import timeseries
from tests.helpers import table, collect_sorted_tuples


def at(seconds):
    return datetime.fromtimestamp(seconds, UTC)


def samples(spark, *series):
    """Build a DataFrame from one ``(labels, {second: reading})`` pair per series, duplicating every row."""
    rows = [
        (series_id, at(second), "m", labels, float(reading))
        for series_id, (labels, readings) in enumerate(series)
        for second, reading in readings.items()
    ]
    schema = "series_id long, ts timestamp, metric string, labels map<string,string>, reading double"
    return table(spark, schema, rows * 2)


def test_counter_delta_after_reset_equals_new_reading(spark):
    counter_df = samples(spark, ({}, {0: 5, 10: 8, 15: math.nan, 20: 2, 30: 4}))
    assert collect_sorted_tuples(
        timeseries.compute_counter_deltas(counter_df), "growth"
    ) == [(None,), (2.0,), (2.0,), (3.0,)]
    windows = collect_sorted_tuples(
        timeseries.compute_sliding_increase(counter_df, [], 60, 30),
        "window_start",
        "series",
        "increase",
    )
    assert windows == [(at(-30), 1, 5.0), (at(0), 1, 7.0), (at(30), 1, 2.0)]


def test_each_label_breakdown_sums_to_same_total_increase(spark):
    labelled_deltas = [
        ({"path": "/a", "code": "200"}, 1),
        ({"path": "/a", "code": None}, 2),
        (None, 4),
    ]
    counters_df = samples(
        spark, *((labels, {0: 0, 10: delta}) for labels, delta in labelled_deltas)
    )

    def collect_increase_by_label(labels):
        windows_df = timeseries.compute_sliding_increase_by_label(
            counters_df, labels, 30, 30
        )
        return collect_sorted_tuples(
            windows_df, "label_name", "label_value", "series", "increase"
        )

    by_path = [("path", "", 1, 4.0), ("path", "/a", 2, 3.0)]
    assert collect_increase_by_label(None) == [
        ("code", "", 2, 6.0),
        ("code", "200", 1, 1.0),
        *by_path,
    ]
    assert collect_increase_by_label(["path"]) == by_path


def test_histogram_quantile_is_interpolated_within_bucket(spark):
    buckets_df = samples(
        spark,
        *(
            ({"le": le}, {0: 0, 10: n})
            for le, n in (("0.1", 20), ("0.5", 80), ("+Inf", 100))
        )
    )
    quantiles_df = timeseries.compute_histogram_quantiles(
        buckets_df, [], 300, {"p50": 0.5, "p99": 0.99}
    )
    assert collect_sorted_tuples(quantiles_df, "p50", "p99") == [
        pytest.approx((0.3, 0.5))
    ]


def test_stalled_heartbeat_fails_liveness_checks_until_series_expires(spark):
    checks_df = timeseries.check_liveness(
        samples(spark, ({}, {0: 1, 30: 2, 60: 2})),
        every=30,
        beat_within=60,
        forget_after=90,
    )
    assert [
        alive for _, alive in collect_sorted_tuples(checks_df, "check_time", "alive")
    ] == [0, 1, 1, 0, 0]


@pytest.mark.parametrize(
    "start",
    [0, 1021 * 30, 1022 * 30],
    ids=["within a stretch", "across two", "at their edge"],
)
def test_gauge_is_forward_filled_until_replaced_or_stale(spark, start):
    readings = {
        start + second: value
        for second, value in {5: 1, 30: 2, 61: 3, 100: math.nan, 240: 4}.items()
    }
    finite_df = timeseries.select_finite_samples(samples(spark, ({}, readings)))
    actual = collect_sorted_tuples(
        timeseries.resample_series(finite_df, ["series_id"], ["ts"], every=30, hold=90),
        "check_time",
        "reading",
    )
    expected = {30: 2, 60: 2, 90: 3, 120: 3, 150: 3, 240: 4, 270: 4, 300: 4}
    assert actual == [(at(start + second), value) for second, value in expected.items()]
