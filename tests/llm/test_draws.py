"""Tests for seeded per-row random draws."""

from churnlake.llm.draws import with_random_draw
from churnlake.llm.tables import stored
from tests.helpers import get_physical_plan, table, collect_sorted_tuples

SCHEMA = "doc_id long, text string, tags map<string, string>"
ROWS = [
    *((n, "an id of its own", {}) for n in range(50)),
    *[(3, "a copy", {"a": "b"})] * 40,
    *((None, f"text {n} without an id", None) for n in range(30)),
]


def collect_draws(spark, rows, num_partitions, purpose="test"):
    draws_df = with_random_draw(
        table(spark, SCHEMA, rows).repartition(num_partitions), "doc_id", 0, purpose
    )
    return collect_sorted_tuples(
        draws_df.select("draw", "record.doc_id", "record.text"),
        "draw",
        "doc_id",
        "text",
    )


def test_draws_are_unique_and_independent_of_partitioning(spark, large_spark):
    draws = collect_draws(spark, ROWS, 1)
    assert len({draw for draw, *_ in draws}) == len(draws) == len(ROWS)
    assert collect_draws(large_spark, ROWS[::-1], 5) == draws
    assert set(collect_draws(spark, ROWS, 1, "another purpose")).isdisjoint(draws)


def test_draw_scans_only_id_column(spark):
    draws_df = with_random_draw(
        stored(table(spark, SCHEMA, ROWS[:50])), "doc_id", 0, "test"
    )
    assert "ReadSchema: struct<doc_id:bigint>" in get_physical_plan(
        draws_df.select("draw")
    )
