"""Parse and validate the JSON bodies of scoring requests.

All operators are row-level projections, so they run unchanged on streaming DataFrames and an invalid
record never affects other records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions import json_text
from churnlake.functions.logic import first_match
from churnlake.functions.text import strip
from churnlake.operators.validation import (
    REQUEST_RULES,
    SERVING_RULES,
    violates_rule,
    first_failing_column,
)
from churnlake.schemas import (
    FEATURE_NAMES,
    FEATURES,
    NUMERIC_FEATURES,
    REQUEST_NAMES,
    CATEGORICAL_FEATURES,
)

REQUEST_KEYS = ("request_id", "received_at")


def validate_records(requests_df: DataFrame) -> DataFrame:
    """Validate each record in ``single`` and ``batch`` requests, returning its features under gold column names.

    ``error`` is ``malformed``, the request name of the first field that violates the request
    contract, or null for a valid record.
    """
    parsed_df = json_text.with_json_fields(
        _explode_records(requests_df),
        "record",
        list(REQUEST_NAMES.values()),
        "_members",
    )
    typed_df = with_features(
        parsed_df,
        {
            name: F.col(f"_members.{request_name}")
            for name, request_name in REQUEST_NAMES.items()
        },
    )
    error = F.when(F.isnull("_members"), "malformed").otherwise(
        first_failing_column(REQUEST_RULES, REQUEST_NAMES)
    )
    return typed_df.select(
        *REQUEST_KEYS, "record_no", error.alias("error"), *FEATURE_NAMES
    )


def find_contract_violations(requests_df: DataFrame) -> DataFrame:
    """Return one row per contract violation for each record in ``single`` and ``batch`` requests."""
    objects = json_text.JsonObjects(_explode_records(requests_df), "record")
    indexed_df = _with_feature_positions(
        objects, [objects.place(feature.request_name) for feature in FEATURES]
    )
    stack_args = [F.lit("body"), F.when(F.col("_malformed"), "malformed")]
    for rule in REQUEST_RULES:
        checks = [
            (F.col("_malformed"), None),
            (_is_absent(rule.column), "missing"),
            (F.isnull(_raw(rule.column)), "null"),
        ]
        if rule.column in NUMERIC_FEATURES:
            checks.append((F.isnull(rule.column), "not_number"))
        stack_args += [
            F.lit(REQUEST_NAMES[rule.column]),
            first_match([*checks, (violates_rule(rule), rule.fault())]),
        ]
    return (
        with_features(indexed_df, {name: _raw(name) for name in FEATURE_NAMES})
        .select(
            "request_id",
            "record_no",
            F.stack(F.lit(len(stack_args) // 2), *stack_args).alias(
                "field", "violation"
            ),
        )
        .filter(F.isnotnull("violation"))
    )


def resolve_aliases(requests_df: DataFrame) -> DataFrame:
    """Extract features under any known alias from well-formed ``single`` requests, without validating them."""
    missing_count = len(FEATURES) - F.size(F.array_remove("_places", 0))
    resolved_df = _resolve_feature_aliases(requests_df).filter(~F.col("_malformed"))
    return resolved_df.select(
        "request_id", *FEATURE_NAMES, missing_count.alias("missing_count")
    )


def validate_serving_requests(requests_df: DataFrame) -> DataFrame:
    """Return each ``single`` request's features and its first ``error`` and ``field`` under the serving rules.

    These rules accept any known field alias and null numeric values, but reject quoted numbers.
    """
    checks = [
        (F.col("_malformed"), "malformed", None),
        *((_is_absent(name), "missing", name) for name in FEATURE_NAMES),
    ]
    for rule in SERVING_RULES:
        name = rule.column
        if name in NUMERIC_FEATURES:
            is_non_numeric = F.isnotnull(_raw(name)) & (
                json_text.is_string(_raw(name)) | F.isnull(name)
            )
            checks += [
                (is_non_numeric, "not_number", name),
                (violates_rule(rule), "range", name),
            ]
        else:
            checks.append((violates_rule(rule), "category", name))
    conditions, errors, fields = map(list, zip(*checks))
    validated_df = _resolve_feature_aliases(requests_df).withColumn(
        "_failed", F.array_position(F.array(*conditions), True).cast("int") - 1
    )
    error = F.get(F.lit(errors), "_failed")
    field = F.get(F.lit(fields), "_failed")
    return validated_df.select(
        "request_id", error.alias("error"), field.alias("field"), *FEATURE_NAMES
    )


def extract_requested_ids(requests_df: DataFrame) -> DataFrame:
    """Extract the trimmed ID from each ``customer_id`` request; null unless it is a non-blank JSON string."""
    bodies = _parse_marked_bodies(requests_df, "customer_id")
    raw_id = json_text.string_content(bodies.value_at(bodies.place("customer_id")))
    return bodies.rows.select(
        *REQUEST_KEYS, F.nullif(strip(raw_id), F.lit("")).alias("customer_id")
    )


def with_features(df: DataFrame, raw_values: Mapping[str, Column]) -> DataFrame:
    """Add the ten features from strings keyed by gold name. Numeric features are null unless they are JSON numbers."""
    numbers = F.transform(
        F.array(*(raw_values[name] for name in NUMERIC_FEATURES)),
        json_text.to_checkable_double,
    )
    parsed_df = df.withColumns(
        {
            "_numbers": numbers,
            **{name: raw_values[name] for name in CATEGORICAL_FEATURES},
        }
    )
    return parsed_df.withColumns(
        {name: F.get("_numbers", index) for index, name in enumerate(NUMERIC_FEATURES)}
    )


def _explode_records(requests_df: DataFrame) -> DataFrame:
    """Explode to one row per record. A batch that is not a well-formed, non-empty array yields one null record."""
    is_batch = F.col("endpoint") == "batch"
    filtered_df = requests_df.filter(F.col("endpoint").isin("single", "batch"))
    records = (
        F.when(~is_batch, F.array("body"))
        .when(F.size("_batch") > 0, F.col("_batch"))
        .otherwise(F.array(F.lit(None).cast("string")))
    )
    parsed_df = json_text.with_json_objects(
        filtered_df, F.when(is_batch, F.col("body")), "_batch"
    )
    return parsed_df.select(
        *REQUEST_KEYS, F.posexplode(records).alias("record_no", "record")
    )


def _parse_marked_bodies(
    requests_df: DataFrame, endpoint: str
) -> json_text.JsonObjects:
    filtered_df = requests_df.filter(F.col("endpoint") == endpoint)
    return json_text.JsonObjects(
        filtered_df, json_text.mark_strings("body"), marked=True
    )


def _resolve_feature_aliases(requests_df: DataFrame) -> DataFrame:
    """Resolve features of ``single`` requests by exact request name, then case-insensitively, then by gold name."""
    bodies = _parse_marked_bodies(requests_df, "single")
    positions = []
    raw_values = {}
    for feature in FEATURES:
        exact_pos = bodies.place(feature.request_name)
        ignore_case_pos = bodies.place(feature.request_name, ignore_case=True)
        positions.append(
            F.coalesce(
                F.nullifzero(exact_pos),
                F.nullifzero(ignore_case_pos),
                bodies.place(feature.name),
            )
        )
        content = json_text.string_content(_raw(feature.name))
        raw_values[feature.name] = (
            content if feature.is_text else F.coalesce(content, _raw(feature.name))
        )
    return with_features(_with_feature_positions(bodies, positions), raw_values)


def _with_feature_positions(
    objects: json_text.JsonObjects, positions: Sequence[Column]
) -> DataFrame:
    """Add the columns used by :func:`_is_absent` and :func:`_raw`, given each feature's position in the JSON object."""
    indexed_df = objects.rows.withColumns(
        {"_malformed": objects.malformed, "_places": F.array(*positions)}
    )
    return indexed_df.withColumn("_raw", F.transform("_places", objects.value_at))


def _is_absent(name: str) -> Column:
    return F.get("_places", FEATURE_NAMES.index(name)) == 0


def _raw(name: str) -> Column:
    return F.get("_raw", FEATURE_NAMES.index(name))
