"""Tests for secret scanning against a Python reference implementation. All credentials are fake test data."""

import random
import re

import pytest

from churnlake.llm.credentials import DETECTORS, SECRET, find_secrets
from tests.helpers import records
from tests.llm.corpora import assert_native_plan, documents

ACCESS = "AKIA" + "TEST" * 4
RANDOM = "Made0Up/" * 5
HEX = "0123abcd" * 3
FRAGMENTS = [
    *(
        ACCESS,
        ACCESS[:-1],
        RANDOM,
        HEX,
        HEX[1:],
        "token",
        "ApiKey",
        "api_key'",
        "PASSWORD",
        "paſſword",
        "pwd",
        "user",
    ),
    *(
        "host",
        "db://me:pw0@db.example:5432",
        "https://a.example/x",
        "=",
        "=",
        ' = "',
        ": ",
        "abcde",
        "abcdef12",
        "😀é",
    ),
    *(" ", " ", " ", "\n", "\n\n", "\n[other]", ", " * 15),
]


def scan(text, reach):
    candidates = [
        (match.start(detector.group), index, match.end(detector.group), detector)
        for index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.min_chars
        and all(
            re.search(pattern, match[detector.group]) for pattern in detector.requires
        )
    ]
    strong_spans = [
        (start, end) for start, _, end, detector in candidates if not detector.is_weak
    ]
    candidates = [
        hit
        for hit in candidates
        if not (
            hit[3].is_weak
            and any(lo <= hit[0] and hit[2] <= hi for lo, hi in strong_spans)
        )
    ]
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n[ \t\r]*(?:\n|\[[^\]\n]*\])", text)
    ]
    for start, _, end, detector in sorted(
        candidates, key=lambda candidate: candidate[:2]
    ):
        is_linked = any(
            (other_detector.role == SECRET) != (detector.role == SECRET)
            and (reach is None or max(other_start - end, start - other_end) <= reach)
            and not any(
                min(other_start, start) < boundary <= max(other_start, start)
                for boundary in scope_boundaries
            )
            for other_start, _, other_end, other_detector in candidates
        )
        if is_linked or not detector.is_weak:
            yield {
                "kind": detector.kind,
                "start": start,
                "end": end,
                "linked": is_linked,
            }


def spans(spark, texts, **options):
    rows = sorted(
        records(find_secrets(documents(spark, enumerate(texts)), **options)),
        key=lambda row: row["doc_id"],
    )
    return [
        [
            (finding["kind"], text[finding["start"] : finding["end"]])
            for finding in row["findings"]
        ]
        for row, text in zip(rows, texts)
    ]


@pytest.mark.parametrize(
    ("session", "reach"), [("spark", None), ("spark", 256), ("large_spark", 30)]
)
def test_findings_match_python_reference(request, session, reach):
    rng = random.Random(reach or 0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(400)]
    result_df = find_secrets(
        documents(request.getfixturevalue(session), enumerate(texts)), reach=reach
    )
    findings_by_doc = {row["doc_id"]: row["findings"] for row in records(result_df)}
    assert findings_by_doc == {
        doc_id: list(scan(text, reach)) for doc_id, text in enumerate(texts)
    }
    assert {
        finding["kind"] for findings in findings_by_doc.values() for finding in findings
    } == {detector.kind for detector in DETECTORS}
    assert_native_plan(result_df)


def test_weak_matches_require_counterpart_in_same_scope(spark):
    cases = {
        f"{RANDOM} and {RANDOM}": [],
        "user=ada host=db.example": [],
        f"😀 {ACCESS}\n{RANDOM}": [("access", ACCESS), ("random", RANDOM)],
        f"{ACCESS}\n\n{RANDOM}": [("access", ACCESS)],
        f"{ACCESS}{' ' * 300}{RANDOM}": [("access", ACCESS), ("random", RANDOM)],
        "user=ada\nPassword: 'hunter22'": [("account", "ada"), ("assign", "hunter22")],
        "db://ada:pw@db.example:5432/x": [
            ("url_password", "pw"),
            ("url", "db.example:5432"),
        ],
        f'token = "{HEX}"': [("assign", HEX), ("hex", HEX)],
        "token=token =abcdefg": [],
    }
    assert spans(spark, list(cases)) == list(cases.values())


def test_links_long_and_distant_matches_and_reach_limits_only_the_gap(spark):
    # These credentials are fake test data.
    token, comment_lines = "made0up." * 50, "# a remark\n" * 500
    texts = [
        f"auth={token}\nhost=api.example.com",
        f"[db]\nuser=ada\n{comment_lines}pwd=made0up0\n[other]\npwd=made0up1",
    ]
    adjacent_findings = [("key", token), ("host", "api.example.com")]
    assert spans(spark, texts) == [
        adjacent_findings,
        [("account", "ada"), ("key", "made0up0")],
    ]
    assert spans(spark, [*texts, f"{ACCESS}{' ' * 300}{RANDOM}"], reach=256) == [
        adjacent_findings,
        [],
        [("access", ACCESS)],
    ]


def test_links_large_credential_dump_without_all_pairs_comparison(spark):
    assert spans(spark, ["user=ada pwd=made0up0 " * 20_000]) == [
        [("account", "ada"), ("key", "made0up0")] * 20_000
    ]


def test_scans_edge_case_rows_independently(spark):
    rows = [(1, HEX), (1, HEX), (1, "clean"), (None, ACCESS), (2, None), (3, "")]
    finding_counts = [
        (row["doc_id"] or 0, len(row["findings"]))
        for row in records(find_secrets(documents(spark, rows)))
    ]
    assert sorted(finding_counts) == [(0, 1), (1, 0), (1, 1), (1, 1), (2, 0), (3, 0)]
    assert find_secrets(documents(spark, [])).count() == 0
