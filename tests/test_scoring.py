"""Test scoring responses against a pure Python reference implementation. All request bodies are synthetic."""

import csv
import io
import json
import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from churnlake.operators import uploads
from churnlake.operators.requests import (
    find_contract_violations,
    validate_serving_requests,
    resolve_aliases,
)
from churnlake.plans.scoring import ScoringService, validate_requests
from churnlake.queries import AS_OF, lakehouse_sql, scoring, scoring_sql
from churnlake.queries.drift_sql import TIMED_LOG
from churnlake.queries.gold import load_gold_customers, build_online_store
from churnlake.schemas import (
    CATEGORIES,
    NUMERIC_FEATURES,
    REQUEST_NAMES,
    SCORING_REQUESTS,
)
from churnlake.sources.files import load_table, read_csv
from churnlake.sources.prediction_log import PredictionLog
from churnlake.sources.storage import create_small_df
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    records,
    run_sql,
    collect_sorted_tuples,
)
from tests.odd_tables import VALID_REQUEST

NUMBER_PATTERN = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")
REQUEST_RANGES = dict(
    zip(
        NUMERIC_FEATURES,
        [(18, 65), (1, 60), (1, 30), (0, 10), (0, 30), (100, 1000), (1, 30)],
    )
)
SERVING_RANGES = dict(
    zip(
        NUMERIC_FEATURES,
        [(18, 100), (0, 72), (0, 30), (0, 20), (0, 60), (0, 10000), (0, 365)],
    )
)
FIRST_VIOLATIONS_SQL = f"""
    SELECT request_id, record_no, arg_min(field, coalesce(list_position({list(VALID_REQUEST)}, field), 0)) AS field
    FROM ({scoring_sql.REQUEST_CONTRACT_VIOLATIONS}) GROUP BY ALL"""

HEADER = ",".join(VALID_REQUEST)
LINE = ",".join(map(str, VALID_REQUEST.values()))
EDGE_CASE_UPLOADS = [
    None,
    "",
    HEADER,
    f"\r\nNote,{HEADER},Age, ,Unnamed: 3\r\n"
    f'"two\r\nlines, ""quoted""",{LINE},x\r\n\r\n,{LINE.replace("41", "41.5", 1)}\r\n7',
    f'{HEADER}\n"41"{LINE[2:]},surplus\n {LINE}\n""\n',
    f"age,Gender\n{LINE}\n",
]


def make_requests_df(spark, endpoint, bodies):
    rows = [
        {"request_id": -n, "received_at": AS_OF, "endpoint": endpoint, "body": b}
        for n, b in enumerate(bodies)
    ]
    return create_small_df(spark, rows, SCORING_REQUESTS)


def get_expected_upload_error(header, cells):
    if not set(VALID_REQUEST) <= set(header):
        return "missing_columns"
    for name, request_field in REQUEST_NAMES.items():
        cell = (cells + [""] * len(header))[header.index(request_field)]
        if name in CATEGORIES:
            is_valid = cell in CATEGORIES[name]
        else:
            low, high = REQUEST_RANGES[name]
            in_range = NUMBER_PATTERN.fullmatch(cell) and low <= float(cell) <= high
            is_valid = in_range and (name == "total_spend" or float(cell).is_integer())
        if not is_valid:
            return request_field
    return None


def lookup_error(row):
    if row["lookup_status"] != "found":
        return row["lookup_status"]
    checks = {
        name: row[name] is not None and low <= row[name] <= high
        for name, (low, high) in SERVING_RANGES.items()
    }
    gender = row["gender"] or ""
    is_encoded = re.fullmatch(r"[+-]?\d+(\.\d+)?", gender) and int(float(gender)) in (
        0,
        1,
    )
    checks["gender"] = is_encoded or gender in ("Male", "male", "Female", "female")
    for name in ("subscription_type", "contract_length"):
        checks[name] = (row[name] or "").strip().title() in CATEGORIES[name]
    return next((name for name, is_valid in checks.items() if not is_valid), None)


@pytest.fixture
def service(spark, linear_model, tmp_path):
    return ScoringService(
        linear_model, PredictionLog(spark, str(tmp_path / "log")), "release-1"
    )


@pytest.fixture(scope="module")
def upload_requests(spark):
    shared_df = load_table(spark, data_dir("sf0.01"), "scoring_requests").filter(
        "endpoint = 'csv_upload'"
    )
    requests_df = shared_df.unionByName(
        make_requests_df(spark, "csv_upload", EDGE_CASE_UPLOADS)
    )
    csv_rows = {}
    for request_id, body in requests_df.select("request_id", "body").collect():
        csv_rows[request_id] = [
            row for row in csv.reader(io.StringIO(body or "", newline="")) if row
        ] or [[]]
    return requests_df, csv_rows


def test_invalid_records_report_first_violation_and_valid_records_are_logged(
    spark, service, odd_dir, tmp_path
):
    responses_df = service.score_records(
        load_table(spark, odd_dir, "scoring_requests"), str(tmp_path / "answers")
    )
    rejected_df = responses_df.filter("prediction IS NULL").select(
        "request_id", "record_no", "error"
    )
    sql = f"SELECT request_id, record_no, replace(field, 'body', 'malformed') AS error FROM ({FIRST_VIOLATIONS_SQL})"
    assert_matches_sql(rejected_df.toArrow(), sql, odd_dir)
    columns = ("request_id", "tenure_months", "p_churn", "prediction")
    assert collect_sorted_tuples(
        service.predictions.read(), *columns
    ) == collect_sorted_tuples(responses_df.filter("error IS NULL"), *columns)


def test_batch_has_no_size_limit_and_rejects_non_object_records(
    spark, service, tmp_path
):
    batch = json.dumps(
        [json.dumps(VALID_REQUEST), [VALID_REQUEST], None, *[VALID_REQUEST] * 1500]
    )
    rows = records(
        service.score_records(
            make_requests_df(spark, "batch", [batch]), str(tmp_path / "answers")
        )
    )
    assert [(row["record_no"], row["error"]) for row in rows] == list(
        enumerate(["malformed"] * 3 + [None] * 1500)
    )
    assert len({row["p_churn"] for row in rows[3:]}) == 1
    assert set(
        collect_sorted_tuples(service.predictions.read(), "logged_at", "model_tag")
    ) == {("2025-04-01 00:00:00", "release-1")}


def test_rejected_records_get_fallback_prediction_and_are_not_logged(
    spark, service, tmp_path
):
    responses_df = replace(service, fallback=0).score_records(
        make_requests_df(spark, "single", ["{"]), str(tmp_path / "answers")
    )
    assert collect_sorted_tuples(responses_df, "error", "p_churn", "prediction") == [
        ("malformed", None, 0)
    ]
    assert service.predictions.read().count() == 0


def test_stored_features_are_normalized_and_validated_before_scoring(
    spark, service, tmp_path
):
    input_dir = data_dir("sf0.01")
    requests_df = load_table(spark, input_dir, "scoring_requests")
    store = build_online_store(spark, input_dir)
    responses_df = service.score_ids(requests_df, store, str(tmp_path / "answers"))
    lookup_rows = run_sql(lakehouse_sql.LOOKUP_FEATURE_VIEWS, input_dir).to_pylist()
    expected = [
        (row["request_id"], row["customer_id"], lookup_error(row))
        for row in lookup_rows
    ]
    assert_same_rows(
        collect_sorted_tuples(responses_df, "request_id", "customer_id", "error"),
        expected,
    )
    log_df = service.predictions.read()
    assert collect_sorted_tuples(log_df, "request_id", "customer_id") == sorted(
        row[:2] for row in expected if row[2] is None
    )
    assert set(collect_sorted_tuples(log_df, "gender")) == {("Female",), ("Male",)}


def test_uploads_are_scored_line_by_line_and_summarized(
    spark, service, upload_requests, tmp_path
):
    requests_df, csv_rows = upload_requests
    lines_df = service.score_uploads(requests_df, str(tmp_path / "answers")).lines
    expected = [
        (request_id, line_no, get_expected_upload_error(header, cells))
        for request_id, (header, *rows) in csv_rows.items()
        for line_no, cells in enumerate(rows, 1)
    ]
    assert_same_rows(
        collect_sorted_tuples(lines_df, "request_id", "line_no", "error"), expected
    )
    assert set(
        collect_sorted_tuples(lines_df.filter("error IS NULL"), "prediction", "outcome")
    ) == {(0, "ACTIVE"), (1, "CHURN")}
    summaries = {
        row["request_id"]: row
        for row in records(spark.read.parquet(str(tmp_path / "answers" / "uploads")))
    }
    assert summaries.keys() == csv_rows.keys()
    scored_count = sum(error is None for *_, error in expected)
    assert service.predictions.read().count() == scored_count
    outcome_counts = Counter(collect_sorted_tuples(lines_df, "request_id", "outcome"))
    for request_id, row in summaries.items():
        counts = [
            outcome_counts[request_id, name] for name in ("CHURN", "ACTIVE", None)
        ]
        assert [row["churned"], row["active"], row["rejected"], row["total"]] == [
            *counts,
            len(csv_rows[request_id]) - 1,
        ]
        percentages = [100 * count / max(row["total"], 1) for count in counts]
        assert [
            row["churn_pct"],
            row["active_pct"],
            row["rejected_pct"],
        ] == pytest.approx(percentages)
    assert summaries[-5]["missing_columns"] == [
        name for name in VALID_REQUEST if name != "Gender"
    ]


def test_upload_headers_are_checked_against_all_lines(upload_requests):
    requests_df, csv_rows = upload_requests
    expected = []
    for request_id, (header, *rows) in csv_rows.items():
        cols_by_type = {"junk": [], "numeric": [], "text": []}
        for index, name in enumerate(header):
            cells = [row[index] for row in rows if index < len(row) and row[index]]
            is_numeric = cells and all(map(NUMBER_PATTERN.fullmatch, cells))
            cols_by_type[
                (
                    "junk"
                    if not name.strip() or "Unnamed" in name
                    else "numeric" if is_numeric else "text"
                )
            ].append(name)
        missing = ",".join(name for name in VALID_REQUEST if name not in header)
        expected.append(
            (
                request_id,
                len(rows),
                missing,
                len(cols_by_type["junk"]),
                *map(",".join, list(cols_by_type.values())[1:]),
            )
        )
    assert_same_rows(
        collect_sorted_tuples(uploads.check_headers(requests_df)), expected
    )


def test_valid_and_rejected_requests_are_written_to_separate_partitions(
    spark, tmp_path
):
    overrides = [{"Age": 70}, {"Age": None}, {"Age": 17, "Gender": "x"}, {"Age": "41"}]
    bodies = [json.dumps(VALID_REQUEST | override) for override in overrides]
    validated_df = validate_requests(
        make_requests_df(spark, "single", bodies), str(tmp_path)
    )
    assert collect_sorted_tuples(validated_df, "error", "field") == [
        (None, None),
        (None, None),
        ("not_number", "age"),
        ("range", "age"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "verdict=valid")), "age"
    ) == [(None,), (70.0,)]


def test_batch_scoring_is_consistent_for_all_current_customers(spark):
    input_dir = data_dir("sf0.001")
    predictions_df = scoring.batch_score_customers(spark, input_dir)
    rows = records(
        predictions_df.join(
            load_gold_customers(spark, input_dir), "customer_id", "full"
        )
    )
    assert all(
        row["scorable"] == all(row[name] is not None for name in NUMERIC_FEATURES)
        for row in rows
    )
    scored_rows = [row for row in rows if row["scorable"]]
    for row in scored_rows:
        is_churn = row["p_churn"] >= 0.5
        expected = (
            int(is_churn),
            "churn" if is_churn else "no_churn",
            max(row["p_churn"], 1 - row["p_churn"]),
        )
        assert (row["prediction"], row["outcome"], row["confidence"]) == expected
    assert (
        np.corrcoef(
            [(row["p_churn"], row["support_calls"]) for row in scored_rows],
            rowvar=False,
        )[0, 1]
        > 0.3
    )


def test_prediction_log_counts_include_historical_and_appended_rows(
    awkward_spark, odd_dir
):
    sql = f"""WITH {TIMED_LOG}, entries AS (
        SELECT ts::DATE AS log_date, 0 AS appended, churned, age FROM timed
        UNION ALL SELECT received_at::DATE, 1, NULL, (try_cast(body AS JSON) ->> 'Age')::DOUBLE FROM scoring_requests
        WHERE endpoint = 'single' AND request_id NOT IN (SELECT request_id FROM ({FIRST_VIOLATIONS_SQL})))
        SELECT log_date, count(*) AS log_rows, sum(appended)::BIGINT AS appended_rows, count(churned) AS labelled_rows,
            avg(age) FILTER (isfinite(age)) AS mean_age FROM entries GROUP BY log_date"""
    assert_matches_sql(
        scoring.append_prediction_log(awkward_spark, odd_dir).toArrow(), sql, odd_dir
    )


def test_batch_and_streaming_scoring_results_match(spark):
    input_dir = data_dir("sf0.001")
    columns = ("request_id", "error", "prediction")
    stream_df = scoring.stream_score_requests(spark, input_dir)
    requests_df = load_table(spark, input_dir, "scoring_requests").filter(
        "endpoint = 'single'"
    )
    batch_df = scoring.score_requests(spark, input_dir).join(
        requests_df, "request_id", "left_semi"
    )
    assert (
        collect_sorted_tuples(stream_df, *columns)
        == collect_sorted_tuples(batch_df, *columns)
        and stream_df.count() == requests_df.count()
    )
    expected_by_id = collect_sorted_tuples(
        scoring.score_by_customer_id(spark, input_dir), *columns
    )
    assert (
        collect_sorted_tuples(
            scoring.stream_score_by_customer_id(spark, input_dir), *columns
        )
        == expected_by_id
    )
    assert {prediction for *_, prediction in expected_by_id} == {None, 0, 1}


def test_numeric_literals_are_validated_without_precision_loss(spark):
    cases = {
        "1e400": "range",
        "-1e400": "range",
        "17.99999999999999999": "not_whole",
        "41.00000000000000000001": "not_whole",
        "1e-400": "not_whole",
        "41.00000000000000000000": None,
        "4100e-2": None,
        "9" * 1500: "range",
    }
    ages = [literal for number in cases for literal in (number, f'"{number}"')]
    requests_df = make_requests_df(
        spark,
        "single",
        [json.dumps(VALID_REQUEST).replace("41", age, 1) for age in ages],
    )
    violations = dict(
        collect_sorted_tuples(
            find_contract_violations(requests_df), "request_id", "violation"
        )
    )
    assert [violations.get(-n) for n in range(len(ages))] == [
        cases[age.strip('"')] for age in ages
    ]
    overflow_df = requests_df.filter("request_id IN (0, -1)")
    assert collect_sorted_tuples(
        validate_serving_requests(overflow_df), "request_id", "error"
    ) == [(-1, "not_number"), (0, "range")]
    assert (
        collect_sorted_tuples(resolve_aliases(overflow_df), "age") == [(math.inf,)] * 2
    )


def test_csv_scoring_preserves_extra_columns(spark, service, tmp_path):
    header, line = (",".join(reversed(text.split(","))) for text in (HEADER, LINE))
    lines = [
        f"note.text,{header},error",
        *[f'"a,b",{line},old'] * 2,
        f"c,{line}.0,",
        f"d,{line}.5,",
        "e",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    summary_df = service.score_file(
        str(tmp_path / "in.csv"), str(tmp_path / "out"), AS_OF
    ).summary
    output_df = read_csv(spark, str(tmp_path / "out" / "lines.csv"))
    assert output_df.columns == [
        "note.text",
        *header.split(","),
        "prediction",
        "outcome",
        "error",
    ]
    assert collect_sorted_tuples(output_df, "`note.text`", "error") == [
        *[("a,b", None)] * 2,
        ("c", None),
        ("d", "Age"),
        ("e", "Age"),
    ]
    assert collect_sorted_tuples(summary_df, "total", "rejected", "rejected_pct") == [
        (5, 2, 40.0)
    ]
    assert (
        service.predictions.read().count()
        == output_df.filter("outcome IS NOT NULL").count()
        == 3
    )


def test_large_csv_is_scored_across_partitions_and_preserves_row_order(
    spark, service, tmp_path, monkeypatch
):
    partition_ids = set()
    original_score = ScoringService._score

    def score_spy(self, df):
        partition_ids.update(
            collect_sorted_tuples(df.selectExpr("spark_partition_id() AS task"))
        )
        return original_score(self, df)

    monkeypatch.setattr(ScoringService, "_score", score_spy)
    session = spark.newSession()
    input_path = tmp_path / "in.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    input_path.write_text(
        "\n".join([f"n,{HEADER}", *(f"{n},{LINE}" for n in range(300))])
    )
    service = replace(
        service, predictions=PredictionLog(session, str(tmp_path / "own-log"))
    )
    service.score_file(str(input_path), str(tmp_path / "out"), AS_OF)
    assert len(partition_ids) > 1
    part_files = sorted((tmp_path / "out" / "lines.csv").glob("part-*"))
    row_numbers = [
        int(row["n"])
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert row_numbers == list(range(300))


def test_csv_scoring_error_lists_all_missing_columns(service, tmp_path):
    (tmp_path / "in.csv").write_text(
        HEADER.replace("Age", "age").replace("Tenure,", "")
    )
    with pytest.raises(ValueError, match="Age, Tenure$"):
        service.score_file(str(tmp_path / "in.csv"), str(tmp_path / "out"), AS_OF)


def test_upload_queries_are_consistent_and_pipeline_logs_all_valid_predictions(spark):
    input_dir = data_dir("sf0.001")
    lines = records(scoring.score_csv_uploads(spark, input_dir))
    summary_df = scoring.csv_upload_summaries(spark, input_dir)
    line_counts = collect_sorted_tuples(
        scoring.csv_upload_schema_check(spark, input_dir), "request_id", "data_lines"
    )
    assert collect_sorted_tuples(summary_df, "request_id", "total") == line_counts
    assert Counter(row["request_id"] for row in lines) == Counter(dict(line_counts))

    responses = lines + records(scoring.score_requests(spark, input_dir))
    lookup_rows = run_sql(lakehouse_sql.LOOKUP_FEATURE_VIEWS, input_dir).to_pylist()
    valid_count = [
        *(row["error"] for row in responses),
        *map(lookup_error, lookup_rows),
    ].count(None)
    report = records(scoring.serve_log_and_check_drift(spark, input_dir))
    assert {row["column_name"]: row["n_cur"] for row in report} == dict.fromkeys(
        REQUEST_NAMES, valid_count
    )
    assert all(
        0.3 < row["predicted_churn"] / valid_count < 0.7
        and 0 <= row["prediction_drift_score"] <= 1
        for row in report
    )
