"""Tests for content-defined chunking and passage deduplication."""

import random

import pyarrow as pa
import pytest

from churnlake.llm import substrings
from churnlake.llm.substrings import GearChunker, remove_repeated_passages
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import documents, generate_words

UNFILTERED_CHUNKER = GearChunker(passage_bytes=1)


def generate_text(rng, num_words):
    return " ".join(generate_words(rng, num_words))


def chunk_texts(*texts, chunker=UNFILTERED_CHUNKER):
    return list(chunker.chunk(pa.array(texts)))


def test_chunk_boundaries_match_bytewise_rolling_hash():
    rng = random.Random(0)
    texts = [generate_text(rng, num_words) for num_words in (900, 1, 300)]
    for text, chunked in zip(texts, chunk_texts(*texts)):
        rolling_hash, hashes, boundaries = 0, {}, [0]
        for next_offset, byte in enumerate(b" " * 16 + text.encode(), -15):
            rolling_hash = (
                2 * rolling_hash + int(substrings._GEAR_TABLE[byte])
            ) % 2**16
            if byte == 0x20 and next_offset >= 0:
                hashes[next_offset] = rolling_hash
        windows = zip(
            *(list(hashes)[offset:] for offset in range(UNFILTERED_CHUNKER.max_words))
        )
        min_hash_offsets = {
            start
            for window in windows
            for start in window
            if hashes[start] == min(map(hashes.get, window))
        }
        for start, hash_value in hashes.items():
            if (
                hash_value < 2**14 or start in min_hash_offsets
            ) and start - boundaries[-1] >= UNFILTERED_CHUNKER.min_bytes:
                boundaries.append(start)
        assert chunked.starts == boundaries


@pytest.mark.parametrize(
    "text",
    ["", "a", "é" * 999, "x" + "😀" * 500, " " * 700, "語言模型的資料" * 90],
    ids=len,
)
def test_chunks_cover_text_and_respect_utf8_boundaries_and_size_limit(text):
    [chunked] = chunk_texts(text)
    chunks = [
        chunked.data[start:end] for start, end in zip(chunked.starts, chunked.ends)
    ]
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert all(0 < len(chunk) <= UNFILTERED_CHUNKER.max_bytes + 3 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(random.Random(1), 2000)
    before, after = chunk_texts(text, f"{text[:500]}shifted by this{text[500:]}")
    assert before.n_chunks > 300 and len(set(before.digests) - set(after.digests)) <= 3


def test_detects_passages_over_fifty_words_including_single_word_repeats():
    rng = random.Random(2)
    for passage in [
        *(generate_text(rng, 51) for _ in range(1000)),
        *(" ".join([word] * 51) for word in generate_words(rng, 100)),
    ]:
        first, second = chunk_texts(
            *(
                f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}"
                for _ in "ab"
            ),
            chunker=GearChunker(),
        )
        assert set(first.digests) & set(second.digests)


@pytest.mark.parametrize("refrain", ["a", "a b", "a b c", "é", "of a"])
def test_detects_passages_of_very_short_words(refrain):
    rng = random.Random(4)
    passage = " ".join((refrain.split() * 51)[:51])
    first, second = chunk_texts(
        *(f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}" for _ in "ab"),
        chunker=GearChunker(),
    )
    assert set(first.digests) & set(second.digests)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_removes_only_later_occurrences_of_repeated_passages(request, session):
    rng = random.Random(3)
    passage, intra_doc_passage, phrase, prefix, suffix = (
        generate_text(rng, num_words) for num_words in (150, 120, 12, 40, 40)
    )
    texts = {
        1: f"{generate_text(rng, 30)} {passage} {phrase}",
        2: f"{prefix} {passage} {suffix}",
        3: f"{generate_text(rng, 60_000)} {phrase} {generate_text(rng, 50)}",
        4: f"{intra_doc_passage} and again {intra_doc_passage}",
        5: None,
        6: "",
        None: passage,
    }
    corpus_df = documents(
        request.getfixturevalue(session), [*texts.items(), (3, texts[3])]
    )
    rows = records(remove_repeated_passages(corpus_df))
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(texts) + 1 and rows_by_id[1]["id"] == "extra"
    assert {
        doc_id for doc_id, row in rows_by_id.items() if row["text"] != texts[doc_id]
    } == {2, 4}
    assert {doc_id for doc_id, row in rows_by_id.items() if row["repeated_bytes"]} == {
        1,
        2,
        4,
    }
    assert rows_by_id[2]["text"].startswith(prefix) and rows_by_id[2]["text"].endswith(
        suffix
    )
    assert (
        0.8 * len(passage)
        < rows_by_id[2]["removed_bytes"]
        == len(texts[2]) - len(rows_by_id[2]["text"])
    )
    assert rows_by_id[4]["text"].startswith(intra_doc_passage) and rows_by_id[4][
        "removed_bytes"
    ] > 0.8 * len(intra_doc_passage)


def test_deduplicates_text_without_whitespace_despite_inserted_byte(spark):
    # The encoded payloads are synthetic test data.
    rng = random.Random(5)
    payloads = [
        "".join(rng.choices(alphabet, k=20_000))
        for alphabet in ("0123456789abcdef", '{}[]":,ab01', "αβγδεζηθ")
    ]
    texts = [*payloads, *(f"{payload[:100]}x{payload[100:]}" for payload in payloads)]
    deduplicated_texts = [
        text
        for _, text in collect_sorted_tuples(
            remove_repeated_passages(documents(spark, enumerate(texts))),
            "doc_id",
            "text",
        )
    ]
    assert deduplicated_texts[:3] == payloads
    assert all("x" in text and len(text) < 400 for text in deduplicated_texts[3:])


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(remove_repeated_passages(documents(spark, []))) == []
