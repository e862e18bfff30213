"""Tests for weighted fair interleaving of sources."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlake.llm import mixing
from churnlake.llm.mixing import Mixer
from tests.helpers import records, table, collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return with_conflicting_columns(
        table(spark, "doc_id long, source string", enumerate(sources))
    )


def assert_proportional_mix(order, weights):
    """Assert that each source deviates from its target share by less than one block after every slot."""
    block_counts = Counter()
    total_weight = sum(weights.values())
    for num_slots, source in enumerate(order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] * total_weight - num_slots * weight) < total_weight
            for name, weight in weights.items()
        )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.dictionaries(st.sampled_from("abcdefgh"), st.integers(1, 60), min_size=1))
def test_period_is_proportional_at_every_slot(slots_per_period):
    order = [source for source, _ in mixing.earliest_deadline_first(slots_per_period)]
    assert Counter(order) == slots_per_period
    assert_proportional_mix(order, slots_per_period)


def test_weights_reduce_to_smallest_integer_ratio():
    assert mixing.compute_slots_per_period({"a": 0.5, "b": 0.3, "c": 0.2, "d": 0}) == {
        "a": 5,
        "b": 3,
        "c": 2,
    }
    assert mixing.compute_slots_per_period({"a": 1, "b": 1e-9})["b"] == 1
    with pytest.raises(ValueError, match="not negative"):
        mixing.compute_slots_per_period({"a": -1})


@pytest.mark.parametrize(("session", "block_rows"), [("spark", 1), ("large_spark", 4)])
def test_mix_is_proportional_and_contiguous_until_a_source_is_exhausted(
    request, session, block_rows
):
    weights = {"web": 7, "books": 2, "code": 4}
    sizes = {"web": 20_000, "books": 400, "code": 3000, "junk": 5}
    rows = records(
        Mixer(weights, block_rows).schedule(
            make_corpus(request.getfixturevalue(session), sizes)
        )
    )
    assert Counter(row["source"] for row in rows) == sizes
    assert all(
        row["source"] == "junk" or row["release"] <= row["slot"] < row["deadline"]
        for row in rows
    )
    block_sizes = Counter((row["slot"], row["source"]) for row in rows if row["in_mix"])
    slots, order = zip(*sorted(block_sizes))
    assert slots == tuple(range(len(slots))) and set(block_sizes.values()) == {
        block_rows
    }
    assert order.count("books") * block_rows == 400
    assert_proportional_mix(order, weights)


def test_mix_order_is_independent_of_partitioning(spark):
    corpus_df = make_corpus(spark, {"a": 30, "b": 30})
    weights = {"a": 2, "b": 1, "absent": 5}
    first, second = (
        records(Mixer(weights).mix(corpus_df.repartition(num_partitions)))
        for num_partitions in (1, 4)
    )
    assert first == second and list(first[0]) == corpus_df.columns
    assert "".join(row["source"] for row in first) == "aab" * 15


def test_only_large_sources_are_downweighted_and_tiny_source_does_not_truncate_mix(
    spark,
):
    corpus_df = make_corpus(spark, {"hot": 1600, "a": 200, "b": 199, "c": 1, None: 400})
    weights = mixing.compute_temperature_weights(corpus_df, 0.5)
    assert weights == {"hot": 876, "a": 200, "b": 199, "c": 1, "": 400}
    order = [row["source"] or "" for row in records(Mixer(weights).mix(corpus_df))]
    assert Counter(order) >= Counter(weights)
    assert_proportional_mix(order, weights)


def test_large_mix_preserves_exact_weights_of_long_tail_sources(spark):
    weights = {
        "web": 90_001,
        "books": 29_000,
        **{f"site{n}": 2 + n % 9 for n in range(300)},
    }
    total_weight = sum(weights.values())
    block_counts = Counter()
    mixed_rows = collect_sorted_tuples(
        Mixer(weights).schedule(make_corpus(spark, weights)).filter("in_mix"),
        "slot",
        "source",
        "target_weight",
    )
    assert len(mixed_rows) == total_weight
    for expected_slot, (slot, source, target_weight) in enumerate(mixed_rows):
        assert (slot, target_weight) == (expected_slot, weights[source] / total_weight)
        # A source is furthest below its target share just before one of its slots, and furthest above just after.
        assert (
            slot * weights[source] - block_counts[source] * total_weight < total_weight
        )
        block_counts[source] += 1
        assert (
            block_counts[source] * total_weight - (slot + 1) * weights[source]
            < total_weight
        )


@pytest.mark.parametrize("range_blocks", [23, 150])
def test_range_partitioned_schedule_matches_sequential_schedule(
    spark, monkeypatch, range_blocks
):
    monkeypatch.setattr(mixing, "_RANGE_BLOCKS", range_blocks)
    monkeypatch.setattr(mixing, "_RANGE_BLOCKS_PER_SOURCE", 0)
    rng = random.Random(range_blocks)
    weights = {f"site{n}": rng.randint(1, rng.choice([3, 20, 90])) for n in range(30)}
    order = collect_sorted_tuples(
        Mixer(weights).schedule(make_corpus(spark, weights)), "slot", "source", "block"
    )
    assert order == [
        (slot, *block)
        for slot, block in enumerate(mixing.earliest_deadline_first(weights))
    ]


def test_schedule_handles_period_much_longer_than_corpus(spark):
    weights = {"a": 2 / 3, "b": 1 / 7, "rare": 1e-30}
    schedule_df = Mixer(weights).schedule(
        make_corpus(spark, {"a": 300, "b": 40, "rare": 3})
    )
    slots, order = zip(
        *collect_sorted_tuples(schedule_df.filter("in_mix"), "slot", "source")
    )
    assert (
        slots == tuple(range(len(slots)))
        and order.count("b") == 40
        and schedule_df.count() == 343
    )
    assert_proportional_mix(order, mixing.compute_slots_per_period(weights))


def test_mix_supports_weighting_by_token_count(spark):
    rows = [(n, *(("long", 50) if n % 2 else ("short", 5))) for n in range(400)]
    mixer = Mixer({"long": 1, "short": 1}, block_size=100, size_column="n_tokens")
    mixed_df = mixer.mix(
        table(spark, "doc_id long, source string, n_tokens long", rows)
    )
    assert (
        "".join(row["source"][0] for row in records(mixed_df))
        == ("ll" + "s" * 20) * 10 + "ll"
    )


def test_schedule_handles_nulls_duplicates_and_empty_input(spark):
    edge_cases_df = table(
        spark, "doc_id long, source string", [(1, None), (1, None), (None, "")]
    )
    assert collect_sorted_tuples(
        Mixer({"": 1}).schedule(edge_cases_df), "slot", "in_mix"
    ) == [(0, True), (1, True), (2, True)]
    assert (
        collect_sorted_tuples(Mixer({}).schedule(edge_cases_df), "slot", "in_mix")
        == [(None, False)] * 3
    )
    assert collect_sorted_tuples(Mixer({"": 1}).schedule(edge_cases_df.limit(0))) == []
