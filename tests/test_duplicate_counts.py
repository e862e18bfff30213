"""Tests for duplicate counts: correctness against a brute-force reference, and shuffle behavior."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlake.operators import dedup
from churnlake.queries import customers
from tests.helpers import get_physical_plan, table

COLUMNS = "id long, label string, amount float, seq long"
KEY_SETS = {
    "whole": ["id", "label", "amount", "seq"],
    "id": ["id"],
    "content": ["label", "amount"],
}


def count_duplicates_brute_force(rows):
    for name, keys in KEY_SETS.items():
        key_indices = [KEY_SETS["whole"].index(key) for key in keys]
        group_sizes = Counter(
            tuple(row[i] for i in key_indices) for row in rows
        ).values()
        yield name, len(rows), len(group_sizes), len(rows) - len(group_sizes), sum(
            n > 1 for n in group_sizes
        ), max(group_sizes, default=0)


def odd_rows():
    rng = random.Random(1)
    values = [
        (None, 1, 2),
        (None, "", "a", "A", "a "),
        (None, math.nan, 0.0, -0.0, 1.5),
        (None, 1, 2),
    ]
    return [tuple(map(rng.choice, values)) for _ in range(300)]


def hot_rows():
    return (
        odd_rows()
        + [(n, "hot", 2.0, n) for n in range(1500)]
        + [(None, None, None, None)] * 1200
    )


@pytest.mark.parametrize("make_rows", [list, odd_rows, hot_rows])
def test_counts_match_brute_force_on_empty_input_edge_cases_and_hot_keys(
    spark, make_rows
):
    counts_df = dedup.count_duplicates(table(spark, COLUMNS, make_rows()), KEY_SETS)
    assert [tuple(row) for row in counts_df.collect()] == list(
        count_duplicates_brute_force(make_rows())
    )


def test_hash_collisions_stay_distinct_and_signed_zeros_are_equal(spark):
    df = table(
        spark,
        "a long, b long, c double",
        [(1, None, 0.0), (None, 1, 0.0), (1, None, -0.0)],
    )
    assert df.select(F.xxhash64("a", "b")).distinct().count() == 1
    counts_df = dedup.count_duplicates(df, {"ab": ["a", "b"], "abc": ["a", "b", "c"]})
    assert [tuple(row) for row in counts_df.collect()] == [
        ("ab", 3, 2, 1, 1, 2),
        ("abc", 3, 2, 1, 1, 2),
    ]


@pytest.mark.parametrize(
    "key", ["map(1, 2)", "collate(if(id = 0, 'a', 'A'), 'UTF8_LCASE')"]
)
def test_maps_and_collated_strings_can_be_keys(spark, key):
    counts_df = dedup.count_duplicates(
        spark.range(2).withColumn("k", F.expr(key)), {"k": ["k"], "all": ["k", "id"]}
    )
    assert [row["distinct_count"] for row in counts_df.collect()] == [1, 2]


def test_content_and_full_row_counts_share_one_shuffle(spark, odd_dir):
    plan = get_physical_plan(customers.duplicate_counts(spark, odd_dir))
    assert (
        sum("Exchange" in line and "gender" in line for line in plan.splitlines()) == 1
    )
    assert "Broadcast" not in plan


def test_hot_key_is_excluded_from_shared_shuffle(spark):
    df = spark.range(30_000).withColumn("key", F.when(F.col("id") % 5 > 0, F.col("id")))
    non_skewed_df = df.filter(~dedup._is_in_skewed_bucket(df, ["key"]))
    assert (
        non_skewed_df.filter("key IS NULL").isEmpty() and non_skewed_df.count() > 23_900
    )
