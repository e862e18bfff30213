"""Format conversations for fine-tuning and validate their role order with a state machine.

A template defines the turn delimiters, the allowed role transitions, and the roles included in the
loss. The state is just the previous role, so a window function can compute it for every turn, an
invalid turn does not cascade errors to later turns, and long conversations can be processed in
chunks. Implemented entirely with Spark SQL expressions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.operators.ordering import GroupOrder

_ROLE_TRANSITIONS = {
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Within roles and texts, ``escape`` and each of the ``control_strings`` are replaced by ``escape`` plus a
    digit to prevent turn injection. ``learn_turn_end`` includes ``turn_end`` in the loss for ``learned_roles``.
    """

    turn_start: str = "### "
    role_end: str = ": "
    turn_end: str = "</turn>\n"
    control_strings: tuple[str, ...] = ("###", "</turn>")
    escape: str = "\\"
    first_roles: tuple[str, ...] = ("system", "user")
    next_roles: Mapping[str, tuple[str, ...]] = field(
        default_factory=_ROLE_TRANSITIONS.copy
    )
    last_roles: tuple[str, ...] = ("assistant",)
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self) -> None:
        reserved = self._reserved(in_role=True)[1:]
        if len(self.escape) != 1 or self.escape.isdigit() or len(reserved) > 9:
            raise ValueError(
                "Escaping takes one character that is no digit, and at most eight control strings"
            )
        if any(
            not text or text[0].isdigit() or self.escape in text for text in reserved
        ):
            raise ValueError(
                "A control string may not be empty, start with a digit or hold the escape"
            )
        if not any(text in self.turn_end for text in self.control_strings):
            raise ValueError("The end of a turn must hold a control string")
        for marker in (self.role_end, self.turn_end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it starts, so it could be found too early"
                )

    def escaped(self, text: Column, in_role: bool = False) -> Column:
        """Escape the control strings in a text or role."""
        for code, reserved in enumerate(self._reserved(in_role)):
            text = F.replace(text, F.lit(reserved), F.lit(f"{self.escape}{code}"))
        return text

    def unescaped(self, text: Column, in_role: bool = False) -> Column:
        """Reverse the escaping applied by :meth:`escaped`."""
        for code, reserved in reversed(list(enumerate(self._reserved(in_role)))):
            text = F.replace(text, F.lit(f"{self.escape}{code}"), F.lit(reserved))
        return text

    def parsed(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(turn: Column) -> Column:
            role_and_text = F.split(
                F.substr(turn, F.lit(len(self.turn_start) + 1)),
                re.escape(self.role_end),
                2,
            )
            role = self.unescaped(role_and_text[0], in_role=True)
            text = self.unescaped(role_and_text[1])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def fault(self, previous_role: Column, role: Column, is_last: Column) -> Column:
        """Return the error code for a role transition, or null if valid. ``previous_role`` is null on the first turn."""
        is_allowed = F.when(previous_role.isNull(), role.isin(*self.first_roles))
        for from_role, to_roles in self.next_roles.items():
            is_allowed = is_allowed.when(
                previous_role == from_role, role.isin(*to_roles)
            )
        known_roles = sorted(
            {*self.first_roles, *self.next_roles}.union(*self.next_roles.values())
        )
        return (
            F.when(~role.isin(known_roles), "unknown_role")
            .when(~is_allowed.otherwise(True), "out_of_order")
            .when(is_last & ~role.isin(*self.last_roles), "unfinished")
        )

    def _reserved(self, in_role: bool) -> list[str]:
        return [
            self.escape,
            *self.control_strings,
            *([self.role_end] if in_role else []),
        ]


CHAT_ML = ChatTemplate(
    "<|im_start|>",
    "\n",
    "<|im_end|>\n",
    ("<|im_start|>", "<|im_end|>"),
    learn_turn_end=True,
)


def build_chat_segments(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Explode each ``conv_id, turn, role, text`` row into three segments: header, body and end marker.

    Each segment has a ``conv_id``, a ``segment`` index and ``start`` offset within the conversation, its
    ``text``, a ``loss`` flag, and its turn's validation error in ``fault``, if any. Invalid turns are still
    formatted. Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation.
    Null turn numbers sort last, ties are broken by role and text, and duplicate rows are preserved.
    """
    role, text = F.col("role"), F.col("text")
    header = F.concat(
        F.lit(template.turn_start),
        template.escaped(role, in_role=True),
        F.lit(template.role_end),
    )
    body = template.escaped(text)
    end = F.lit(template.turn_end)
    helper_columns = {
        "unnumbered": F.isnull("turn"),
        "one": F.lit(1),
        "chars": F.length(F.concat(header, body, end)),
    }
    prepared = (
        turns.select("conv_id", "turn", "role", "text")
        .fillna("", ["role", "text"])
        .withColumns(helper_columns)
    )
    turn_order = GroupOrder.plan(
        prepared, ["conv_id"], ["unnumbered", "turn"], ties=["role", "text"]
    )
    with_totals = turn_order.scan(prepared, sums=["one", "chars"], previous=["role"])

    in_loss = role.isin(*template.learned_roles)
    start = F.col("chars_running") - F.col("chars")
    index = 3 * (F.col("one_running") - 1)
    segments = (
        _build_segment(index, start, header, F.lit(False)),
        _build_segment(index + 1, start + F.length(header), body, in_loss),
        _build_segment(
            index + 2,
            F.col("chars_running") - F.length(end),
            end,
            in_loss & F.lit(template.learn_turn_end),
        ),
    )
    error_code = template.fault(
        F.col("role_previous"), role, F.col("one_running") == F.col("one_total")
    )
    return with_totals.select(
        "conv_id", F.inline(F.array(*segments)), error_code.alias("fault")
    )


def build_training_examples(segments: DataFrame, max_turns: int = 1024) -> DataFrame:
    """Aggregate :func:`build_chat_segments` output into one row per conversation ``part`` of up to ``max_turns`` turns.

    Returns the ``formatted`` text, its ``loss_spans`` as zero-based code point offsets (``start`` and
    exclusive ``end``), and the first validation error in ``fault``, which is null if all turns are valid.
    """

    def build_span(segment: Column) -> Column:
        start = segment["start"] - F.col("segments")[0]["start"]
        return F.struct(
            start.alias("start"), (start + F.length(segment["text"])).alias("end")
        )

    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "start", "text", "loss", "fault"))
    )
    parts = segments.groupBy(
        "conv_id", F.floor(F.col("segment") / (3 * max_turns)).alias("part")
    )
    return parts.agg(sorted_segments.alias("segments")).select(
        "conv_id",
        "part",
        F.array_join("segments.text", "").alias("formatted"),
        F.transform(
            F.filter("segments", lambda segment: segment["loss"]), build_span
        ).alias("loss_spans"),
        F.get(F.array_compact("segments.fault"), 0).alias("fault"),
    )


def _build_segment(number: Column, start: Column, text: Column, loss: Column) -> Column:
    return F.struct(
        number.alias("segment"),
        start.alias("start"),
        text.alias("text"),
        loss.alias("loss"),
    )
