"""Round-trip audit of formatted conversations, to verify that no content was lost or injected."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from churnlake.llm.chat import ChatTemplate

_AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "fault": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse training examples and return per-conversation counts and checksums to reconcile with the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_sha256``
    covers the unescaped text in the loss spans. SHA-256 must be computed sequentially, so a
    conversation's parts are streamed through one task in order rather than collected in memory.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(
            (part for batch in batches for part in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        summaries = (
            _summarize_conversation(conv_id, parts) for conv_id, parts in conversations
        )
        while rows := list(islice(summaries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _AUDIT_SCHEMA)

    formatted = F.col("formatted")
    newline = F.lit("\n")
    loss_texts = F.transform(
        "loss_spans",
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], newline, turn["text"], newline)
    )
    parsed = examples.withColumn("turns", template.parsed(formatted)).select(
        F.col("conv_id").cast("long"),
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("lines"),
        template.unescaped(F.array_join(loss_texts, "")).alias("learned"),
        F.length(formatted).alias("formatted_chars"),
        "fault",
    )
    encoded = parsed.withColumns(
        {"loss_chars": F.length("learned"), "learned": F.col("learned").cast("binary")}
    )
    sorted_parts = encoded.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(summarize_batches, from_arrow_schema(_AUDIT_SCHEMA))


def _summarize_conversation(
    conv_id: int | None, parts: Iterable[dict[str, Any]]
) -> dict[str, Any]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    first_error = None
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        turns_hash.update(part["lines"])
        loss_hash.update(part["learned"])
        first_error = first_error or part["fault"]
        counts = {name: count + part[name] for name, count in counts.items()}
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests, "fault": first_error}
