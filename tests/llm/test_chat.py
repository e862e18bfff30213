"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import hashlib
import random

import pytest

from churnlake.llm.chat import (
    CHAT_ML,
    ChatTemplate,
    build_chat_segments,
    build_training_examples,
)
from churnlake.llm.chat_audit import audit_examples
from tests.helpers import records, table, collect_sorted_tuples
from tests.llm.corpora import assert_native_plan, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *"\\#012 \né😀",
    "### ",
    ": ",
    "</turn>",
    "</tur",
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
]


def turns(spark, rows):
    return with_conflicting_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_segments_with_loss_flags(spark):
    segments_df = build_chat_segments(
        turns(spark, [(1, 1, "assistant", "a</turn>"), (1, 0, "user", "hi")])
    )
    assert collect_sorted_tuples(segments_df, "segment", "start", "text", "loss") == [
        (0, 0, "### user: ", False),
        (1, 10, "hi", False),
        (2, 12, "</turn>\n", False),
        (3, 20, "### assistant: ", False),
        (4, 35, "a\\2", True),
        (5, 38, "</turn>\n", False),
    ]
    assert_native_plan(segments_df)


@pytest.mark.parametrize(
    ("session", "template"), [("large_spark", ChatTemplate()), ("spark", CHAT_ML)]
)
def test_arbitrary_text_and_roles_round_trip(request, session, template):
    rng = random.Random(0)

    def generate_edge_case_text():
        return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 8)))

    lengths = [300, *rng.choices(range(1, 6), k=100)]
    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_edge_case_text()]),
                generate_edge_case_text(),
            )
            for _ in range(length)
        ]
        for length in lengths
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    segments_df = build_chat_segments(
        turns(request.getfixturevalue(session), rng.sample(rows, len(rows))), template
    )
    loss_suffix = template.turn_end * template.learn_turn_end
    expected = []
    for conv_id, chat in enumerate(chats):
        loss_text = "".join(
            text + loss_suffix for role, text in chat if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        expected.append(
            (conv_id, len(chat), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    examples_df = build_training_examples(segments_df, max_turns=16)
    assert (
        collect_sorted_tuples(
            audit_examples(examples_df, template).drop("formatted_chars", "fault")
        )
        == expected
    )
    assert examples_df.filter("conv_id = 0").count() == 19


def test_role_state_machine_reports_first_fault(spark):
    cases = {
        "system user assistant user assistant": None,
        "user assistant tool tool assistant": None,
        "assistant": "out_of_order",
        "user user narrator": "out_of_order",
        "user system assistant": "out_of_order",
        "user narrator assistant": "unknown_role",
        "system user": "unfinished",
    }
    rows = [
        (conv_id, turn, role, "x")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]
    examples_df = build_training_examples(build_chat_segments(turns(spark, rows)))
    assert collect_sorted_tuples(examples_df, "conv_id", "fault") == list(
        enumerate(cases.values())
    )


def test_formats_edge_case_rows_in_deterministic_order(spark):
    long_text = "z" * 1_000_000
    rows = [
        (None, None, "user", long_text),
        (None, 0, "user", "b"),
        *[(None, 0, "user", "a")] * 2,
        (None, 0, None, None),
    ]
    [example] = records(
        build_training_examples(build_chat_segments(turns(spark, rows)))
    )
    expected_turns = (": ", "user: a", "user: a", "user: b", f"user: {long_text}")
    assert (example["formatted"], example["loss_spans"]) == (
        "".join(f"### {turn}</turn>\n" for turn in expected_turns),
        [],
    )
    assert (
        collect_sorted_tuples(
            audit_examples(
                build_training_examples(build_chat_segments(turns(spark, [])))
            )
        )
        == []
    )


@pytest.mark.parametrize(
    "change",
    [{"escape": "#"}, {"escape": "7"}, {"turn_end": "\n"}, {"turn_end": "###"}],
    ids=str,
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)
