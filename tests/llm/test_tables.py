"""Tests for row-count-based broadcast joins and Bloom filter joins."""

from churnlake.llm.tables import join_with_bloom_filter, broadcast_if_small
from tests.helpers import get_physical_plan, collect_sorted_tuples


def test_broadcasts_only_tables_within_size_limit(spark, large_spark):
    small_plan, large_plan = (
        get_physical_plan(
            session.range(9).join(broadcast_if_small(session.range(3)), "id")
        )
        for session in (spark, large_spark)
    )
    assert "BroadcastHashJoin" in small_plan and "Broadcast" not in large_plan


def test_bloom_filter_applies_before_shuffle_and_keeps_all_matches(large_spark):
    df = large_spark.range(50_000).selectExpr("id", "xxhash64(id) AS hash")
    matched_df = join_with_bloom_filter(
        df, df.filter("id % 10 = 0").select("hash"), "hash"
    )
    plan = get_physical_plan(matched_df)
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert collect_sorted_tuples(matched_df, "id") == [
        (n,) for n in range(0, 50_000, 10)
    ]
