"""Tests for the parity-sketch similarity join and connected components against brute-force references."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlake.llm import jaccard
from churnlake.llm.components import connected_components
from churnlake.llm.parity_sketch import ParitySketcher
from churnlake.llm.shingles import ShingleSets
from churnlake.llm.tables import select_id_and_text
from tests.helpers import assert_same_rows, table, collect_sorted_tuples
from tests.llm.corpora import documents, replace_random_words, generate_words


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
        if tokens
    }


def find_similar_pairs(texts, width, threshold):
    sets = [shingles(text, width) for text in texts]
    overlapping_pairs = (
        (i, j)
        for i, j in combinations(range(len(sets)), 2)
        if not sets[i].isdisjoint(sets[j])
    )
    pairs = (
        ((i, j), Fraction(len(sets[i] & sets[j]), len(sets[i] | sets[j])))
        for i, j in overlapping_pairs
    )
    return {
        pair: similarity
        for pair, similarity in pairs
        if similarity >= Fraction(str(threshold))
    }


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(component_ids[node] for node in edge)
        component_ids = {
            node: low if label == high else label
            for node, label in component_ids.items()
        }
    return component_ids


@pytest.fixture(scope="module")
def texts():
    """Build near-duplicate clusters, a similarity chain across size bands, boilerplate, and very short and long texts."""
    rng, word_lists = random.Random(1), []
    for length, copies, max_edits in (
        (8, 6, 1),
        (30, 12, 1),
        (70, 40, 3),
        (260, 12, 8),
        (20_000, 2, 200),
    ):
        original = generate_words(rng, length)
        word_lists += [
            replace_random_words(rng, original, rng.randint(0, max_edits))
            for _ in range(copies)
        ]
    chain_words = generate_words(rng, 300)
    boilerplate = generate_words(rng, 50)
    word_lists += [chain_words[: int(4 * 1.12**step)] for step in range(38)]
    word_lists += [
        boilerplate + generate_words(rng, rng.randint(1, 30)) for _ in range(30)
    ]
    samples = [
        *map(" ".join, word_lists),
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "É b",
        "é b",
        "a\xa0b",
        "b a",
    ]
    rng.shuffle(samples)
    return samples


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(st.text("abAé \t\n\x0b\x1c\xa0", max_size=30), max_size=6),
    st.integers(1, 5),
)
def test_shingle_set_sizes_and_overlaps_match_python_sets(batch, width):
    sets = ShingleSets.of_texts(pa.array(batch, pa.string()), width)
    expected = [shingles(t, width) for t in batch]
    assert sets.sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    for (i, a), (j, b) in combinations(enumerate(expected), 2):
        assert not (a and b) or sets.overlap(i, j) == len(a & b)


@pytest.mark.parametrize("threshold", ["0.2", "0.5", "0.8", "1"])
def test_block_prefix_filter_has_no_false_negatives(texts, threshold):
    sets = ShingleSets.of_texts(pa.array(texts).fill_null(""), 3)
    sketcher = ParitySketcher(Fraction(threshold))
    prefixes = [set() for _ in texts]
    for set_indices, blocks in sketcher.block_keys(sets):
        for set_index in set(set_indices):
            mask = set_indices == set_index
            prefixes[set_index].update(
                np.sort(blocks["key"][mask] * 31)[: blocks["allowance"][mask][0] + 1]
            )
    assert all(
        prefixes[i] & prefixes[j] for i, j in find_similar_pairs(texts, 3, threshold)
    )


def test_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    rng = random.Random(2)
    original = generate_words(rng, 200)
    batch = [
        " ".join(replace_random_words(rng, original, edits)) for edits in range(12)
    ]
    sketches = ParitySketcher(Fraction(4, 5)).sketches(
        ShingleSets.of_texts(pa.array(batch), 4), band=8
    )
    for i, j in combinations(range(len(batch)), 2):
        difference = len(shingles(batch[i], 4) ^ shingles(batch[j], 4))
        assert (
            0.7 * difference
            <= np.bitwise_count(sketches[i] ^ sketches[j]).sum()
            <= difference
        )


@pytest.mark.parametrize(
    ("session", "width", "threshold"), [("spark", 4, 0.85), ("large_spark", 5, 0.8)]
)
def test_clusters_match_brute_force(request, texts, session, width, threshold):
    corpus_df = documents(request.getfixturevalue(session), enumerate(texts))
    expected = find_connected_components(
        range(len(texts)), find_similar_pairs(texts, width, threshold)
    )
    clusters_df = jaccard.cluster_near_duplicates(
        corpus_df, width, threshold, chunk_sets=5
    )
    assert collect_sorted_tuples(clusters_df) == [
        (n, len(shingles(text, width)), expected[n]) for n, text in enumerate(texts)
    ]


def test_similar_pairs_finds_all_pairs_of_distinct_sets(spark, texts):
    pairs_df, members_df = jaccard.similar_pairs(
        documents(spark, enumerate(texts)), 2, 0.6, chunk_sets=7
    )
    representative_by_id = dict(collect_sorted_tuples(members_df))
    expected = find_similar_pairs(texts, 2, 0.6)
    assert all(
        representative_by_id[i] == representative_by_id[j]
        for (i, j), similarity in expected.items()
        if similarity == 1
    )
    representatives = set(representative_by_id.values())
    assert_same_rows(
        collect_sorted_tuples(pairs_df),
        (
            (*pair, float(value))
            for pair, value in expected.items()
            if set(pair) <= representatives
        ),
    )


def test_dense_cluster_emits_only_spanning_tree_edges(spark):
    rng = random.Random(3)
    original = generate_words(rng, 300)
    corpus_df = documents(
        spark,
        [(n, " ".join(replace_random_words(rng, original, 1))) for n in range(600)],
    )
    assert (
        jaccard._SketchJoin(select_id_and_text(corpus_df, "doc_id", "text"), 5, 0.8, 50)
        .spanning_links()
        .count()
        == 599
    )


def test_deduplication_keeps_one_row_per_cluster_with_duplicate_rows(spark):
    text = " ".join(generate_words(random.Random(4), 60))
    rows = [
        (2, text),
        (2, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (4, None),
        (5, None),
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = jaccard.drop_near_duplicates(corpus_df)
    assert (
        deduplicated_df.columns,
        collect_sorted_tuples(deduplicated_df, "doc_id"),
    ) == (corpus_df.columns, [(None,), (2,), (4,), (5,)])


def test_connected_components_on_chains_stars_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(-5, 40)] + [(199, n) for n in range(100, 200)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)] * 2
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(table(spark, "a long, b long", edges))
    assert collect_sorted_tuples(components_df) == sorted(
        entry for entry in expected.items() if entry[0] != entry[1]
    )


def test_heavily_duplicated_rows_cluster_with_their_near_duplicates(spark):
    rng = random.Random(9)
    originals = [generate_words(rng, 200) for _ in range(10)]
    texts = [
        " ".join(version)
        for original in originals
        for version in (original, replace_random_words(rng, original, 3))
    ]
    rows = [
        (n, text) for n, text in enumerate(texts) for _ in range(30 if n % 4 else 1)
    ]
    clusters_df = jaccard.cluster_near_duplicates(documents(spark, rows))
    assert collect_sorted_tuples(clusters_df, "doc_id", "component_id") == [
        (n, n - n % 2) for n, _ in rows
    ]


def test_blocks_of_unrelated_documents_are_shuffled_only_once(large_spark, capsys):
    rng = random.Random(10)
    sketcher = ParitySketcher(Fraction(4, 5))
    unrelated = [" ".join(generate_words(rng, 300)) for _ in range(99)]
    corpus_df = table(
        large_spark,
        "id long, text string",
        enumerate([*unrelated, f"{unrelated[0]} more"]),
    )
    candidates_df = jaccard._find_candidates(
        corpus_df, jaccard._group_exact_duplicates(corpus_df, 5, sketcher), 5, sketcher
    )
    assert sorted(row["id"] for row in candidates_df.collect()) == [0, 99]
    candidates_df.explain("formatted")
    plan = capsys.readouterr().out
    shuffle_row_counts = [
        float(count)
        for count in re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", plan)
    ]
    assert sum(count > 100 for count in shuffle_row_counts) == 1


def test_skewed_block_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    corpus_df = session.range(0, 4000, 1, 4).selectExpr(
        "id", "concat('common ', id) AS text"
    )
    shared_blocks_df = jaccard._find_shared_blocks(
        corpus_df, 1, ParitySketcher(Fraction(4, 5))
    )
    partition_sizes = [
        size
        for _, size in shared_blocks_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) > 3500 and max(partition_sizes) < 1000


def test_clustering_handles_nulls_duplicates_and_empty_input(spark):
    text = " ".join(generate_words(random.Random(11), 60))
    rows = [
        (None, text),
        (-1, text),
        (0, f"{text} more"),
        (0, f"{text} more"),
        (1, None),
        (2, " "),
        (3, "alone"),
    ]
    expected = [
        (None, 56, None),
        (-1, 56, -1),
        (0, 57, -1),
        (0, 57, -1),
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 3),
    ]
    assert (
        collect_sorted_tuples(jaccard.cluster_near_duplicates(documents(spark, rows)))
        == expected
    )
    assert (
        collect_sorted_tuples(jaccard.cluster_near_duplicates(documents(spark, [])))
        == []
    )
