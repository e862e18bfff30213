"""Boundary-value tests for column functions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from churnlake.functions import features, tails, text, times
from churnlake.functions.numeric import band, per_at_least_one, per_one_more
from tests.helpers import evaluate

X = "x"


def test_ratios_guard_small_divisors_and_propagate_nulls(spark):
    usage = [0, 4, -1, None]
    assert evaluate(spark, per_at_least_one(F.lit(500), X), usage, "long") == [
        500,
        125,
        500,
        None,
    ]
    assert evaluate(spark, per_one_more(F.lit(500), X), usage, "long") == [
        500,
        100,
        None,
        None,
    ]


def test_bands_are_right_inclusive(spark):
    spend_values = [0.0, 250.0, 250.25, 750.0, 751.0, math.inf, math.nan, None]
    spending_groups = evaluate(
        spark, features.spending_group(), spend_values, "double", "total_spend"
    )
    assert spending_groups == [
        None,
        "Low",
        "Medium",
        "High",
        "Very High",
        "Very High",
        None,
        None,
    ]
    tenure_groups = evaluate(
        spark,
        features.tenure_group(outside="nan"),
        [0, 12, 13, 36, 120],
        "long",
        "tenure",
    )
    assert tenure_groups == ["nan", "<1yr", "1-2yr", "2-3yr", "3+yr"]
    with pytest.raises(ValueError, match="need 3 edges"):
        band(F.col(X), [0, 1], ["a", "b"])


def test_risk_score_is_clipped_and_propagates_nulls(spark):
    schema = (
        "payment_delay long, support_calls long, tenure long, last_interaction long"
    )
    df = spark.createDataFrame(
        [(0, 2, 4, 15), (4, 2, 4, 15), (0, 0, 0, 90), (None, 2, 4, 15)], schema
    )
    scores = [score for (score,) in df.select(features.risk_score()).collect()]
    assert scores == [pytest.approx(0.35), 1.0, 0.0, None]


def test_probability_at_threshold_predicts_churn(spark):
    assert evaluate(spark, features.predicted_class(X), [0.5, 0.2, None], "double") == [
        1,
        0,
        None,
    ]
    assert evaluate(spark, features.confidence(X), [0.5, 0.2, None], "double") == [
        0.5,
        0.8,
        None,
    ]


def test_gender_codes_are_normalized_and_other_strings_are_unchanged(spark):
    cases = {
        "male": "Male",
        "1.9": "Male",
        "+01": "Male",
        "-0.9": "Female",
        "-1": "-1",
        "1.": "1.",
        None: "",
    }
    cases |= {"MALE": "MALE", " Female": " Female", "male\n": "male\n", "١": "١"}
    assert evaluate(spark, text.clean_gender(X), cases, "string") == list(
        cases.values()
    )


def test_categories_are_stripped_and_title_cased_like_python(spark):
    names = [
        "semi-annual",
        "\tPREMIUM\xa0",
        "two  year",
        "o'neil 2nd",
        "ßasic",
        "ǆep",
        "ΟΔΟΣ",
        "月額plan",
        "",
        "\u3000",
    ]
    cleaned = evaluate(spark, text.clean_category(X), [*names, None], "string")
    assert cleaned == [*(name.strip().title() for name in names), ""]


def test_timestamps_are_parsed_strictly_and_in_utc(awkward_spark):
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    cases = {
        "2025-03-01T12:00:00": noon,
        "2025-03-01T12:00:00Z": noon,
        "2025-03-01T05:00:00-07:00": noon,
        "2025-03-01T12:00:00.1234567": noon.replace(microsecond=123456),
    }
    invalid_timestamps = [
        "2025-03-01 12:00:00",
        "2025-02-29T12:00:00",
        "2025-03-01T24:00:00",
        "2025-03-01T12:00:00\n",
    ]
    cases |= dict.fromkeys([*invalid_timestamps, "2025-03-01"])
    assert evaluate(
        awkward_spark, times.parse_iso_time(F.col(X)), cases, "string"
    ) == list(cases.values())


def test_time_buckets_round_down_even_before_the_epoch(awkward_spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2025, 3, 1, 23, 30, tzinfo=UTC),
    ]
    assert evaluate(awkward_spark, times.utc_date(X), timestamps, "timestamp") == [
        date(1969, 12, 31),
        date(2025, 3, 1),
    ]
    formatted = evaluate(
        awkward_spark, times.format_log_time(X), timestamps, "timestamp"
    )
    assert formatted == ["1969-12-31 23:59:59", "2025-03-01 23:30:00"]


def test_tail_probabilities_match_published_critical_values(spark):
    kolmogorov = evaluate(
        spark,
        tails.kolmogorov_tail(F.col(X)),
        [0.0, 0.01, 0.5, 1.0, 1.3581, 1.6276, 9.0],
        "double",
    )
    assert kolmogorov == pytest.approx([1, 1, 0.96395, 0.27, 0.05, 0.01, 0], abs=1e-5)
    normal = evaluate(
        spark,
        tails.normal_two_sided_tail(F.col(X)),
        [0.0, -1.959964, 2.575829, 7.0],
        "double",
    )
    assert normal == pytest.approx([1, 0.05, 0.01, 0], abs=1e-7)
    chi_square = evaluate(
        spark,
        tails.chi_square_tail(F.col(X), F.lit(10)),
        [3.940299, 18.307038, None],
        "double",
    )
    assert chi_square == [pytest.approx(0.95), pytest.approx(0.05), None]
