"""Test JSON and CSV parsing against Python's standard library parsers. The corrupted documents are synthetic."""

import csv
import io
import json
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlake.functions import csv_text, json_text
from churnlake.operators.messages import decode_snapshots
from churnlake.schemas import LONG, STRING, struct
from churnlake.sources.files import read_csv, write_csv
from churnlake.sources.storage import create_scratch_dir, create_small_df
from tests.helpers import evaluate, records, collect_sorted_tuples
from tests.odd_tables import VALID_SNAPSHOT

# Each example is a whole table, because Spark's per-job overhead far exceeds the per-row cost.
batch_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

json_strings = st.text("ab\"\\'{}[],: \né😀", max_size=6)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | json_strings,
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(json_strings, inner, max_size=2),
    max_leaves=3,
)
json_numbers = st.from_regex(
    r"-?(0|[1-9][0-9]{0,20})(\.[0-9]{1,22})?([eE][+-]?[0-2]?[0-9])?", fullmatch=True
)
members = st.lists(st.tuples(st.sampled_from(["a", "A", "b"]), json_values), max_size=3)
objects = members.map(
    lambda pairs: "{"
    + ", ".join(f'"{name}": {json.dumps(value)}' for name, value in pairs)
    + "}"
)
json_mutations = st.tuples(
    st.integers(0, 40),
    st.integers(0, 1),
    st.sampled_from(["", "", *'"]},:x\\', "NaN", "{}"]),
)
documents = (
    st.builds(
        lambda text, edit: text[: edit[0]] + edit[2] + text[edit[0] + edit[1] :],
        objects,
        json_mutations,
    )
    | objects
)
uploads = st.lists(st.sampled_from([*'ab ,,""\n', "\r\n"]), max_size=14).map("".join)


def parse_strict_json(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(document, parse_constant=reject_constant)
    except ValueError:
        return None


def numbered(spark, texts):
    return create_small_df(
        spark,
        [{"n": n, "text": text} for n, text in enumerate(texts)],
        struct(n=LONG, text=STRING),
    )


@batch_settings
@given(st.lists(documents, min_size=120, max_size=120))
def test_json_object_parsing_matches_stdlib(spark, texts):
    texts = [
        *texts,
        '{"a": "x"} junk',
        '{"a": "x"}, {"end": "x"}]',
        "{'a': 'x'}",
        '[{"a": "x"}]',
    ]
    texts += [' {"\\u0061": "x"} ', '{"a": [\\]}', ""]
    fields_df = json_text.with_json_fields(
        numbered(spark, texts), "text", ["a"], "members"
    )
    parsed = json_text.JsonObjects(
        fields_df, json_text.mark_strings("text"), marked=True
    )
    position = parsed.place("a")
    content = json_text.string_content(parsed.value_at(position))
    result_df = parsed.rows.select(
        "n", parsed.malformed, position > 0, content, "members"
    )
    for (_, malformed, present, content, fields), text in zip(
        collect_sorted_tuples(result_df), texts, strict=True
    ):
        expected = parse_strict_json(text)
        assert malformed == (fields is None) != isinstance(expected, dict), text
        if not malformed:
            assert (present, fields["a"] is None) == (
                "a" in expected,
                expected.get("a") is None,
            ), text
            # A mutation can leave an unpaired surrogate, which cannot be encoded as UTF-8.
            value = expected.get("a")
            assert content == (
                value.encode(errors="replace").decode()
                if isinstance(value, str)
                else None
            ), text
            assert content in (None, fields["a"]), text


@batch_settings
@given(st.lists(st.lists(documents, max_size=2), min_size=80, max_size=80))
def test_json_array_parsing_matches_stdlib(spark, batches):
    texts = [
        *("[" + ",".join(batch) + "]" for batch in batches),
        "{}",
        "[1] 2",
        "[1],[2]",
        "[1,]",
    ]
    texts.append('["{}", " {}", "\\u007b}", [{}], null, {}]')
    parsed_df = json_text.with_json_objects(numbered(spark, texts), "text", "objects")
    actual = collect_sorted_tuples(
        parsed_df.select("n", F.transform("objects", F.isnotnull))
    )
    for (_, object_flags), text in zip(actual, texts, strict=True):
        elements = parse_strict_json(text)
        expected = (
            [isinstance(element, dict) for element in elements]
            if isinstance(elements, list)
            else None
        )
        assert object_flags == expected, text


def test_to_long_truncates_exactly_and_returns_null_on_overflow_or_invalid_input(spark):
    cases = {
        "7": 7,
        "-7.9": -7,
        "1.5e1": 15,
        "1e-999999999": 0,
        f"{2**63 - 1}.5": 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        [
            str(2**63),
            "1e19",
            "+7",
            "07",
            "7.",
            ".5",
            " 7",
            "7\n",
            "0x7",
            "7d",
            "NaN",
            "",
            None,
        ]
    )
    assert evaluate(spark, json_text.to_long(F.col("x")), cases, "string") == list(
        cases.values()
    )


@batch_settings
@given(st.lists(uploads, min_size=150, max_size=150))
def test_csv_upload_parsing_matches_stdlib(spark, texts):
    results = evaluate(
        spark,
        F.transform(csv_text.split_lines("x"), csv_text.split_cells),
        texts,
        "string",
    )
    for parsed_rows, text in zip(results, texts, strict=True):
        assert parsed_rows == [
            row for row in csv.reader(io.StringIO(text, newline="")) if row
        ], repr(text)


def test_long_quoted_text_does_not_overflow_the_stack(spark):
    cell = '""a,\n' * 100_000
    assert evaluate(
        spark, F.size(csv_text.split_lines("x")), [f'h\n"{cell}",2\n'], "string"
    ) == [2]
    assert evaluate(
        spark, F.length(json_text.mark_strings("x")), [json.dumps(cell)], "string"
    ) == [800_003]


@batch_settings
@given(
    st.lists(
        st.none() | st.text('a ,"\\#\t\r\n\xa0😀', max_size=5),
        min_size=150,
        max_size=150,
    )
)
def test_csv_round_trip_preserves_strings(awkward_spark, texts):
    single_line_texts = [
        text for text in texts if not set(text or "") & set("\r\n")
    ] * 3
    for cells, multi_line in ((texts, True), (single_line_texts, False)):
        path = create_scratch_dir(awkward_spark, "csv")
        write_csv(numbered(awkward_spark, cells), path)
        assert collect_sorted_tuples(
            read_csv(awkward_spark, path, struct(n=LONG), multi_line)
        ) == list(enumerate(cells))


@pytest.mark.parametrize("multi_line", [True, False])
def test_blank_lines_and_repeated_headers_are_skipped_in_both_modes(
    spark, tmp_path, multi_line
):
    header = "n,share,flag,day,at,name"
    lines = [
        header,
        "1,0.5,true,2025-01-01,2025-01-01T10:00:00Z,1d",
        "   ",
        "",
        header,
        "2,1,FALSE,,2025-01-02,7",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    df = read_csv(spark, str(tmp_path / "a.csv"), multi_line=multi_line)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "date",
        "timestamp",
        "string",
    ]
    assert (
        collect_sorted_tuples(df, "n", "name") == [(1, "1d"), (2, "7")]
        and df.count() == 2
    )


def test_embedded_newlines_are_preserved_regardless_of_file_size(
    awkward_spark, tmp_path
):
    (tmp_path / "a.csv").write_text("n,a,b,c\n" + '7,5" x,"two\nlines",6" y\n' * 500)
    assert (
        collect_sorted_tuples(read_csv(awkward_spark, str(tmp_path / "a.csv")))
        == [(7, '5" x', "two\nlines", '6" y')] * 500
    )


@batch_settings
@given(st.lists(json_numbers, min_size=60))
def test_to_long_matches_decimal_truncation(spark, numbers):
    expected = [
        truncated if -(2**63) <= truncated < 2**63 else None
        for truncated in map(int, map(Decimal, numbers))
    ]
    assert evaluate(spark, json_text.to_long(F.col("x")), numbers, "string") == expected


def test_payload_numbers_are_decoded_without_casting_to_double(spark):
    integers = {
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808.0": None,
        "1234567890123456789e0": 1234567890123456789,
        "17.99999999999999999": 17,
    }
    cases = [
        ("age", text, value)
        for number, value in integers.items()
        for text in (number, f'"{number}"')
    ]
    cases += [
        ("gender", text, text)
        for text in ("1e400", "1.50", "-0", '{"a":[1.50,2E3],"b: 1.0":"c"}')
    ]
    cases += [
        ("reject_reason", text, "malformed")
        for text in ("1.5.5", "01.5", "{1.5: 2}", '{"a": 1, 2.5: 3}')
    ]
    valid_json = json.dumps(VALID_SNAPSHOT | {"ingest_date": None, "created_at": None})
    payloads_df = numbered(
        spark, [f'{valid_json[:-1]}, "{name}": {text}}}' for name, text, _ in cases]
    )
    decoded = records(
        decode_snapshots(payloads_df.withColumnRenamed("text", "msg_value"))
    )
    assert [row[name] for row, (name, _, _) in zip(decoded, cases)] == [
        value for *_, value in cases
    ]
