"""Parse and validate the CSV files sent as the bodies of ``csv_upload`` requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions import json_text
from churnlake.functions.csv_text import split_cells, split_lines
from churnlake.functions.logic import evaluate_once
from churnlake.functions.text import matches, strip
from churnlake.operators.requests import REQUEST_KEYS, with_features
from churnlake.operators.validation import REQUEST_RULES, first_failing_column
from churnlake.schemas import FEATURE_NAMES, FEATURES, REQUEST_NAMES


def validate_lines(requests: DataFrame) -> DataFrame:
    """Return one row per uploaded data line, with its cells, features (using gold column names) and ``error``.

    The error is ``missing_columns``, the first column that violates the request contract, or null.
    An upload with no data lines is preserved as a single row with a null ``line_no``.
    """
    column_indices = F.array(
        *(
            F.array_position("header", feature.request_name).cast("int") - 1
            for feature in FEATURES
        )
    )
    has_missing_columns = F.size("missing_columns") > 0
    error = F.when(has_missing_columns, "missing_columns").otherwise(
        first_failing_column(REQUEST_RULES, REQUEST_NAMES)
    )
    lines_df = (
        _parse_uploads(requests)
        .withColumn("places", column_indices)
        .select("*", F.posexplode_outer("lines").alias("line_no", "line"))
        .withColumns(
            {"line_no": F.col("line_no") + 1, "cells": split_cells(F.col("line"))}
        )
    )
    typed_df = with_features(
        lines_df,
        {
            name: F.get("cells", F.get("places", i))
            for i, name in enumerate(FEATURE_NAMES)
        },
    )
    return typed_df.select(
        *REQUEST_KEYS,
        "line_no",
        "missing_columns",
        "cells",
        error.alias("error"),
        *FEATURE_NAMES
    )


def check_headers(requests: DataFrame) -> DataFrame:
    """Return one row per upload with its data line count, missing columns, junk column count and inferred types.

    A column is numeric if it has at least one non-empty cell and all its non-empty cells are numbers.
    """

    def classify_column(name: Column, index: Column) -> Column:
        cells = F.array_remove(
            F.transform("table", lambda row: F.coalesce(F.get(row, index), F.lit(""))),
            "",
        )
        is_numeric = F.array_min(
            F.transform(cells, lambda cell: matches(cell, json_text.NUMBER))
        )
        is_junk = (strip(name) == "") | name.contains("Unnamed")
        kind = F.when(is_junk, "junk").when(is_numeric, "numeric").otherwise("text")
        return F.struct(name.alias("name"), kind.alias("kind"))

    def get_column_names(kind: str) -> Column:
        return F.filter("columns", lambda column: column["kind"] == kind)["name"]

    return (
        _parse_uploads(requests)
        .withColumn("table", evaluate_once(F.transform("lines", split_cells)))
        .withColumn("columns", F.transform("header", classify_column))
        .select(
            "request_id",
            F.size("table").cast("long").alias("data_lines"),
            F.array_join("missing_columns", ",").alias("missing_columns"),
            F.size(get_column_names("junk")).alias("junk_count"),
            F.array_join(get_column_names("numeric"), ",").alias("numeric_columns"),
            F.array_join(get_column_names("text"), ",").alias("text_columns"),
        )
    )


def _parse_uploads(requests: DataFrame) -> DataFrame:
    """Return one row per upload with its ``header`` cells, data ``lines`` and ``missing_columns``."""
    header = F.coalesce(split_cells(F.get("lines", 0)), F.array())
    return (
        requests.filter(F.col("endpoint") == "csv_upload")
        .select(*REQUEST_KEYS, evaluate_once(split_lines("body")).alias("lines"))
        .withColumns({"header": header, "lines": F.slice("lines", 2, F.size("lines"))})
        .withColumn(
            "missing_columns",
            F.array_except(F.lit(list(REQUEST_NAMES.values())), "header"),
        )
    )
