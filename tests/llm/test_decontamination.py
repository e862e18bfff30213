"""Tests for spaced-seed decontamination against a brute-force comparison of all alignments."""

import random
from itertools import combinations, product

import pytest

from churnlake.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    build_contamination_report,
    drop_contaminated,
)
from tests.helpers import table, collect_sorted_tuples
from tests.llm.corpora import (
    assert_native_plan,
    documents,
    replace_random_words,
    with_conflicting_columns,
    generate_words,
)


def benchmark(spark, rows):
    return with_conflicting_columns(table(spark, "item_id long, text string", rows))


def find_overlaps(document, item):
    for shift in range(-len(item), len(document)):
        matches = [
            0 <= shift + i < len(document) and document[shift + i] == token
            for i, token in enumerate(item)
        ]
        has_window_match = any(
            sum(matches[start : start + 13]) >= 11 for start in range(len(item) - 12)
        )
        if has_window_match or (len(item) >= 7 and sum(matches) >= len(item) - 1):
            yield shift, sum(matches), len(item)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_overlaps_match_brute_force(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    items = [
        *(generate_words(rng, length) for length in (5, 7, 12, 13, 20, 45)),
        ["ha"] * 14,
    ]
    texts = [["ha"] * 20]
    for item in items * 25:
        leaked_words = replace_random_words(rng, item, rng.randint(0, len(item) // 3))[
            rng.choice([0, 0, 2]) :
        ]
        texts.append(
            generate_words(rng, rng.choice([0, 9]))
            + leaked_words
            + generate_words(rng, rng.choice([0, 9]))
        )
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    overlaps_df = find_benchmark_overlaps(corpus_df, benchmark_df)
    pairs = product(enumerate(texts), enumerate(items))
    expected = [
        (doc_id, item_id, *overlap)
        for (doc_id, text), (item_id, item) in pairs
        for overlap in find_overlaps(text, item)
    ]
    assert (
        collect_sorted_tuples(overlaps_df) == expected
        and 50 < len({row[0] for row in expected}) < 150
    )
    assert_native_plan(overlaps_df)


def test_detects_item_with_two_substitutions_at_any_positions(spark):
    item = generate_words(random.Random(1), 13)
    texts = [
        ["other" if i in positions else word for i, word in enumerate(item)]
        for positions in combinations(range(13), 2)
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    assert (
        drop_contaminated(corpus_df, benchmark(spark, [(0, " ".join(item))])).count()
        == 0
    )


def test_short_items_match_with_one_substitution_but_not_two(spark):
    rng = random.Random(3)
    items = [generate_words(rng, length) for length in range(7, 13)]
    edits = [
        (item, positions)
        for item in items
        for count in (1, 2)
        for positions in combinations(range(len(item)), count)
    ]
    texts = [
        ["other" if i in positions else word for i, word in enumerate(item)]
        for item, positions in edits
    ]
    corpus_df = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    expected = [
        (doc_id,) for doc_id, (_, positions) in enumerate(edits) if len(positions) == 1
    ]
    assert (
        collect_sorted_tuples(
            find_benchmark_overlaps(corpus_df, benchmark_df), "doc_id"
        )
        == expected
    )


def test_detects_embedded_questions_in_scripts_without_spaces(spark):
    # The questions and their modified copies are synthetic test data.
    items = [
        "太阳系中体积最大的行星是哪一颗？",
        "日本でいちばん高いタワーは何ですか",
        "ดาวเคราะห์ดวงใดใหญ่ที่สุด",
    ]
    texts = [
        f"Q1请问{items[0].replace('大', '小')}",
        f"さて{items[1]}と聞いた",
        f"ถามว่า{items[2]}ครับ",
        "太阳系中有八颗行星",
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert collect_sorted_tuples(overlaps_df, "doc_id", "item_id", "shift") == [
        (0, 0, 3),
        (1, 1, 2),
        (2, 2, 5),
    ]


def test_detects_exact_matches_of_any_length_when_rule_allows(spark):
    corpus_df = documents(
        spark, enumerate(["so one two three four", "one other three", "all alone"])
    )
    benchmark_df = benchmark(spark, enumerate(["one two three", "alone"]))
    overlaps_df = find_benchmark_overlaps(
        corpus_df, benchmark_df, OverlapRule(least_tokens=1)
    )
    assert collect_sorted_tuples(overlaps_df, "doc_id", "item_id") == [(0, 0), (2, 1)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111111",))


def test_ignores_case_and_punctuation_and_reports_edge_case_rows_as_clean(spark):
    rng = random.Random(2)
    item = ["été", *generate_words(rng, 19)]
    contaminated_text = (
        " ".join(generate_words(rng, 100_000)) + "\n" + "!! ".join(item).upper()
    )
    corpus_df = documents(
        spark,
        [
            (1, contaminated_text),
            (1, contaminated_text),
            (2, None),
            (3, ""),
            (None, " ".join(item)),
        ],
    )
    benchmark_df = benchmark(spark, [*[(None, " ".join(item))] * 2, (1, None), (2, "")])
    clean_rows = [(None, False, 0, 0), (2, False, 0, 0), (3, False, 0, 0)]
    assert collect_sorted_tuples(
        build_contamination_report(corpus_df, benchmark_df)
    ) == [clean_rows[0], *[(1, True, 1, 20)] * 2, *clean_rows[1:]]
    assert drop_contaminated(corpus_df, benchmark_df.limit(0)).count() == 5
