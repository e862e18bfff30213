"""Tests for the corpus queries and pipeline using the shared test datasets."""

import hashlib
import html
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from churnlake.llm import queries, queries_sql
from churnlake.llm.__main__ import main
from churnlake.llm.tables import stored
from tests.helpers import assert_matches_sql, data_dir, records, collect_sorted_tuples
from tests.llm.test_jaccard import find_connected_components, find_similar_pairs

DATA_DIR = data_dir("sf0.01")


def column(table_name, key_column, value_column):
    return dict(
        zip(
            *pq.read_table(
                f"{DATA_DIR}/{table_name}.parquet", columns=[key_column, value_column]
            )
            .to_pydict()
            .values()
        )
    )


def find_contaminated_ids(texts):
    def normalize(text):
        return " {} ".format(" ".join(re.findall(r"\w+", text.lower())))

    benchmark_items = [
        normalize(item) for item in column("benchmark", "item_id", "text").values()
    ]
    return {
        doc_id
        for doc_id, text in zip(texts, map(normalize, texts.values()))
        if any(item in text for item in benchmark_items)
    }


@pytest.fixture(scope="module")
def texts():
    return column("documents", "doc_id", "text")


@pytest.mark.parametrize("name", ["jaccard_classes", "top_inner_products"])
def test_query_matches_reference_sql(spark, name):
    assert_matches_sql(
        getattr(queries, name)(spark, DATA_DIR).toArrow(),
        getattr(queries_sql, name.upper()),
        DATA_DIR,
    )


def test_shard_manifest_covers_every_document(spark, texts):
    manifest_df = stored(queries.shard_manifest(spark, DATA_DIR))
    expected = sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )
    assert (
        collect_sorted_tuples(manifest_df, "doc_id", "size", "text_crc32") == expected
    )
    assert collect_sorted_tuples(manifest_df, "shard", "slot") == [
        divmod(position, len(texts) // 8) for position in range(len(texts))
    ]


def test_flags_only_documents_with_repeated_passages(spark, texts):
    def find_ids_with_repeated_ngrams(length):
        ngrams_by_id = {
            doc_id: list(zip(*(text.split()[offset:] for offset in range(length))))
            for doc_id, text in texts.items()
        }
        counts = Counter(ngram for ngrams in ngrams_by_id.values() for ngram in ngrams)
        return {
            doc_id
            for doc_id, ngrams in ngrams_by_id.items()
            if any(counts[ngram] > 1 for ngram in ngrams)
        }

    flagged_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            queries.deduplicated_passages(spark, DATA_DIR).filter("has_repeats"),
            "doc_id",
        )
    }
    assert (
        find_ids_with_repeated_ngrams(51)
        <= flagged_ids
        <= find_ids_with_repeated_ngrams(8)
    )


def test_toxicity_f1_exceeds_threshold_on_held_out_documents(spark):
    dataset_dir = data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, dataset_dir).join(
        queries.read_corpus_table(spark, dataset_dir, "labels"), "doc_id"
    )
    rows = records(scored_df)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    confusion_matrix = Counter(
        (row["toxic"], row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.9
    )


def test_secret_spans_reports_offsets_and_sha256(spark, texts):
    rows = [
        row
        for row in records(queries.secret_spans(spark, DATA_DIR))
        if row["n_hex"] == row["n_assign"] == 1
    ]
    for row in rows:
        start, end = re.search("[0-9a-f]{24,}", texts[row["doc_id"]]).span()
        key_match = re.search(
            r"""(?i)(password|passwd|secret|token|api_?key)["' :=]+$""",
            texts[row["doc_id"]][:start],
        )
        assert row["spans"] == f"assign:{key_match.start()}:{end},hex:{start}:{end}"
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
    assert rows


def test_assignment_span_starts_at_key_and_min_length_applies_only_to_value(
    spark, tmp_path
):
    # These credentials are synthetic test data.
    cases = {
        "😀 Token = 'abcdef'": "assign:2:17",
        "password=abcde": "",
        "secret:AKIA" + "TEST" * 4: "assign:0:27,access:7:27",
        "0" * 23 + "apikey=made-up": "hex:0:24,assign:23:37",
    }
    pq.write_table(
        pa.table({"doc_id": range(len(cases)), "text": list(cases)}),
        tmp_path / "documents.parquet",
    )
    expected = [
        (n, spans, hashlib.sha256(spans.encode()).hexdigest())
        for n, spans in enumerate(cases.values())
    ]
    assert (
        collect_sorted_tuples(
            queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
        )
        == expected
    )


def test_main_texts_extracts_article_content(spark):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article(page)
        for page_id, page in column("pages", "page_id", "html").items()
    }
    assert (
        dict(
            collect_sorted_tuples(
                queries.main_texts(spark, DATA_DIR), "page_id", "text"
            )
        )
        == expected
    )


def test_cli_writes_every_formatted_conversation(spark, tmp_path):
    main(["chat_examples", "--data", DATA_DIR, "--target", str(tmp_path)])
    output = pq.read_table(tmp_path).to_pydict()
    assert sorted(output["conv_id"]) == sorted(
        column("conversations", "conv_id", "turn")
    )
    assert set(output["fault"]) == {None, "unfinished"}


def test_equal_sized_sources_are_scheduled_round_robin(spark, texts):
    order = collect_sorted_tuples(
        queries.source_schedule(spark, DATA_DIR).filter("in_mix"), "slot", "source"
    )
    assert [slot for slot, _ in order] == list(range(len(texts)))
    assert all(
        len({source for _, source in order[start : start + 20]}) == 20
        for start in range(0, len(texts), 20)
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, texts
):
    flagged_df = queries.benchmark_contamination(spark, DATA_DIR).filter("contaminated")
    assert (
        {doc_id for (doc_id,) in collect_sorted_tuples(flagged_df, "doc_id")}
        == find_contaminated_ids(texts)
        != set()
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, texts):
    corpus_df = queries.read_corpus_table(spark, DATA_DIR, "documents")
    columns, ids_by_stage = corpus_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert corpus_df.columns == columns
        corpus_df = stored(stage(spark, corpus_df, DATA_DIR))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(corpus_df, "doc_id")
        ]

    labels = column("labels", "doc_id", "toxic")
    removed_by_label = Counter(
        label
        for doc_id, label in labels.items()
        if doc_id not in ids_by_stage["toxicity"]
    )
    assert removed_by_label[0] <= 2 and removed_by_label[1] > 0.7 * sum(labels.values())
    ids = ids_by_stage["toxicity"]
    clusters = find_connected_components(
        range(len(ids)), find_similar_pairs([texts[doc_id] for doc_id in ids], 5, 0.8)
    )
    assert ids_by_stage["near_duplicates"] == [
        ids[representative] for representative in sorted(set(clusters.values()))
    ]
    assert set(ids_by_stage["decontamination"]) == set(
        ids_by_stage["near_duplicates"]
    ) - find_contaminated_ids(texts)
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
    assert len(ids_by_stage["mixing"]) > 0.9 * len(ids_by_stage["decontamination"])
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and corpus_df.columns == [
        *columns,
        "shard",
        "slot",
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{DATA_DIR}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
