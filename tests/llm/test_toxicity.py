"""Tests for maximal-scoring segments and the toxicity model on held-out texts. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlake.llm.segment_scores import Tokens, find_maximal_segments
from churnlake.llm.toxicity import ToxicityModel
from tests.helpers import records, table, collect_sorted_tuples
from tests.llm.corpora import documents, generate_words

INSULTS = ["grobble", "snarfle", *(f"zonk{suffix}" for suffix in "abcdefghijklmnop")]
VOCABULARY = generate_words(random.Random(0), 3000)


def find_max_scoring_segments(scores, start, end):
    """Find the highest-scoring positive segment by brute force, preferring the shortest, then recurse on both sides."""
    spans = [
        (sum(scores[i:j]), i - j, i, j)
        for i in range(start, end)
        for j in range(i + 1, end + 1)
    ]
    score, _, i, j = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *find_max_scoring_segments(scores, start, i),
            (i, j, score),
            *find_max_scoring_segments(scores, j, end),
        ]
        if score > 0
        else []
    )


def text(rng, num_words, num_insults=0):
    words = rng.choices(VOCABULARY, k=num_words) + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(words, len(words)))


def fit(spark, examples, **options):
    corpus_df = documents(
        spark, [(n, example) for n, (example, _) in enumerate(examples)]
    )
    labels_df = table(
        spark,
        "doc_id long, toxic int",
        [(n, label) for n, (_, label) in enumerate(examples)] * 2,
    )
    return ToxicityModel.fit(corpus_df, labels_df, **options)


@pytest.fixture(scope="module")
def model(large_spark):
    rng = random.Random(1)
    examples = [(text(rng, 80, 3 * label), label) for label in [0] * 700 + [1] * 80]
    duplicates = [("an innocent bystander grobble", 1)] * 50
    hard_negatives = [(f"{text(rng, 80)} zonkville", 0) for _ in range(8)]
    return fit(
        large_spark,
        [
            *examples,
            *duplicates,
            *hard_negatives,
            (None, 0),
            ("", 1),
            ("unlabelled", None),
        ],
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.integers(-4, 4), max_size=16))
def test_maximal_segments_match_brute_force(scores):
    actual = [
        (segment.start, segment.end, segment.after - segment.before)
        for segment in find_maximal_segments(np.array(scores, float))
    ]
    assert actual == find_max_scoring_segments(scores, 0, len(scores))


def test_tokens_are_lowercase_alphanumeric_sequences():
    tokens = Tokens.of_texts(pa.array([" You,ÉTÉ!! 42 ", "", "-- you"]))
    assert tokens.vocabulary.take(tokens.indexes).to_pylist() == [
        "you",
        "été",
        "42",
        "you",
    ]
    assert tokens.owners.tolist() == [0, 0, 0, 2]


def test_classifies_held_out_texts_correctly(spark, model):
    rng = random.Random(2)
    corpus_df = documents(
        spark, [(n, text(rng, rng.randint(5, 300), 3 * (n % 2))) for n in range(200)]
    )
    non_toxic_df = model.drop_toxic(corpus_df, 0.7)
    assert (non_toxic_df.columns, collect_sorted_tuples(non_toxic_df, "doc_id")) == (
        corpus_df.columns,
        [(n,) for n in range(0, 200, 2)],
    )


def test_finds_all_toxic_passages_in_long_text_and_scores_edge_cases_low(spark, model):
    rng = random.Random(3)
    long_text = f"{text(rng, 30_000)} Grobble, snarfle! grobble {text(rng, 30_000)} zonkers snarfle grobble"
    rows = [
        (0, long_text),
        (1, None),
        (2, ""),
        (3, "an innocent bystander of Zonkville"),
        (None, "..."),
        (1, None),
    ]
    scored_rows = records(model.score(documents(spark, rows)))
    [toxic_row] = [row for row in scored_rows if row["passages"]]
    assert [
        (passage["start"], passage["end"]) for passage in toxic_row["passages"]
    ] == [(30_000, 30_003), (60_003, 60_006)]
    assert (
        toxic_row["score"] > 0.9
        and sum(0 <= row["score"] < 0.05 for row in scored_rows) == 5
    )


def test_duplicated_toxic_row_does_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(4)
    rows = [
        *((n, text(rng, 80)) for n in range(1, 100)),
        *[(0, "an innocent bystander grobble")] * 50,
    ]
    labels_df = table(
        spark, "doc_id long, toxic int", [(n, int(n == 0)) for n in range(100)]
    )
    assert (
        "innocent"
        not in ToxicityModel.fit(
            documents(spark, rows), labels_df
        ).lexicon.terms.to_pylist()
    )


@pytest.mark.parametrize(
    ("examples", "bound"), [([], 10), ([("grobble", 0), ("snarfle", 0)], 1)]
)
def test_model_trained_without_toxic_examples_drops_no_rows(spark, examples, bound):
    assert (
        fit(spark, examples, max_examples=bound)
        .drop_toxic(documents(spark, [(1, "grobble")]), 0.7)
        .count()
        == 1
    )
