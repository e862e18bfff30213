"""Tests for randomly shuffling rows into shards and writing them to Parquet."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from churnlake.llm.sharding import shuffle_into_shards, write_shards
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import documents

ROWS = [
    *((n, f"text {n}") for n in range(4000)),
    (7, "text 7"),
    (None, "x"),
    (-1, None),
    (-2, "é" * 500_000),
]


@pytest.fixture(scope="module")
def placed(spark):
    return collect_sorted_tuples(
        shuffle_into_shards(documents(spark, ROWS), 8),
        "shard",
        "slot",
        "doc_id",
        "text",
    )


def test_every_row_gets_one_slot_and_shards_are_balanced(placed):
    assert_same_rows((row[2:] for row in placed), ROWS)
    shard_sizes = Counter(shard for shard, *_ in placed)
    assert set(shard_sizes.values()) == {500, 501}
    assert [row[:2] for row in placed] == [
        (shard, slot) for shard in range(8) for slot in range(shard_sizes[shard])
    ]


def test_shuffled_order_is_uncorrelated_with_input_order(placed):
    ids = np.array([row[2] for row in placed if row[2] is not None])
    assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.06
    assert np.mean(np.diff(ids) > 0) == pytest.approx(0.5, abs=0.02)


def test_shuffled_order_depends_on_seed_but_not_partitioning(
    spark, large_spark, placed
):
    resharded_df = shuffle_into_shards(
        documents(large_spark, ROWS[::-1]).repartition(5), 8
    )
    assert (
        collect_sorted_tuples(resharded_df, "shard", "slot", "doc_id", "text") == placed
    )
    reseeded_rows = collect_sorted_tuples(
        shuffle_into_shards(documents(spark, ROWS), 8, seed=1),
        "shard",
        "slot",
        "doc_id",
        "text",
    )
    assert len(set(reseeded_rows) & set(placed)) < 10


@pytest.mark.parametrize("hot", [(7, "text 7"), (None, None)])
def test_heavily_duplicated_row_is_spread_evenly_across_shards(large_spark, hot):
    sharded_rows = collect_sorted_tuples(
        shuffle_into_shards(documents(large_spark, [*ROWS, *[hot] * 2000]), 8),
        "shard",
        "doc_id",
        "text",
    )
    duplicates_per_shard = Counter(
        shard for shard, *row in sharded_rows if tuple(row) == hot
    )
    assert len(sharded_rows) == len(ROWS) + 2000 and all(
        190 < duplicates_per_shard[shard] < 310 for shard in range(8)
    )


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    assert (
        collect_sorted_tuples(
            shuffle_into_shards(documents(spark, ROWS[:count]), 8), "slot"
        )
        == [(0,)] * count
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = shuffle_into_shards(documents(spark, ROWS), 2, bucket_bytes=1000)
    assert write_shards(sharded_df, str(tmp_path)).filter(
        "bucket = 'extra'"
    ).count() == len(ROWS)
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    for part_file in tmp_path.rglob("*.parquet"):
        slots = pq.ParquetFile(part_file).read(["slot"])["slot"].to_pylist()
        assert slots == sorted(slots)
