"""Strict parsing of JSON documents stored in a string column.

``from_json`` alone is too permissive for validation: it accepts single quotes and ``NaN``, ignores
trailing content, and cannot distinguish a missing field from a null or ``"7"`` from ``7``. It also
round-trips decimals through a double. These expressions address those limitations without
leaving the JVM.

To convert many fields, apply :func:`to_double` or :func:`to_long` to an array of them with
``transform``. Repeating the expression per field makes the stage's generated method too large for
the JVM to compile.
"""

import math
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.functions.logic import evaluate_once
from churnlake.functions.text import matches

NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_STRING_TOKEN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_STRING_MARKER = "'"
# End-of-document sentinel, randomized so that input cannot spoof it.
_END_SENTINEL = f"end{uuid.uuid4().hex[:12]}"
# Marks a numeric literal that was quoted so that the parser preserves it verbatim.
_NUMBER_MARKER = f"{_END_SENTINEL}#"
_LOSSY_NUMBER = rf"(?=-0|-?\d++[.eE]|-?\d{{19}}){NUMBER}(?!\s*+:)"
_UP_TO_LOSSY_NUMBER = rf'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^":,\[]++|[:,\[](?!\s*+{_LOSSY_NUMBER}))*+[:,\[]\s*+'


def mark_strings(document: Column | str) -> Column:
    """Prefix the content of every JSON string with a marker to distinguish it from other types after parsing."""
    return F.regexp_replace(document, _STRING_TOKEN, f'"{_STRING_MARKER}$1')


def is_string(value: Column) -> Column:
    """Check whether a value from a marked document was a JSON string."""
    return value.startswith(_STRING_MARKER)


def string_content(value: Column) -> Column:
    """Strip the marker from a value in a marked document; return null if it was not a JSON string."""
    return F.when(is_string(value), F.substr(value, F.lit(2)))


def to_double(text: Column) -> Column:
    """Parse a JSON number as a double; return null if it is invalid."""
    return F.when(matches(text, NUMBER), text.try_cast("double"))


def to_checkable_double(text: Column) -> Column:
    """Parse like :func:`to_double`, but slightly offset fractions that would round to an integer.

    Integer checks and comparisons with integer bounds then reflect the original literal.
    """
    value, (digits, decimal_pos) = to_double(text), _normalize_number(text)
    was_rounded = (value == F.rint(value)) & (
        F.length(digits) > F.greatest(decimal_pos, F.lit(0))
    )
    adjusted_value = (
        F.when(
            value == 0,
            F.when(text.startswith("-"), -math.ulp(0)).otherwise(math.ulp(0)),
        )
        .when(to_long(text) == value, value * (1 + math.ulp(1)))
        .otherwise(value * (1 - math.ulp(1)))
    )
    # A double preserves 15 digits. The conditions are nested so that typical values skip the expensive check.
    return F.coalesce(
        F.when(
            (F.length(text) > 15) | text.contains("-"),
            F.when(was_rounded, adjusted_value),
        ),
        value,
    )


def to_long(text: Column) -> Column:
    """Parse a JSON number as a long, truncating toward zero in decimal; return null if invalid or on overflow."""
    digits, decimal_pos = _normalize_number(text)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    shifted = F.when((digits == "") | (decimal_pos <= 0), "0").when(
        decimal_pos <= 19,
        F.concat(sign, F.rpad(digits, decimal_pos.try_cast("int"), "0")),
    )
    integer_part = F.when(text.contains("e") | text.contains("E"), shifted).otherwise(
        F.substring_index(text, ".", 1)
    )
    return F.when(matches(text, NUMBER), integer_part.try_cast("long"))


def with_json_fields(
    rows: DataFrame, document: Column | str, field_names: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct column of the given fields as strings; null unless the document is exactly one object.

    Duplicate keys resolve to the last value. Missing fields are null.
    """
    fields_ddl = ", ".join(
        f"`{name}`: string" for name in (*field_names, _END_SENTINEL)
    )
    values = F.struct(
        *(
            _restore_number_literals(F.col(output_col)[name]).alias(name)
            for name in field_names
        )
    )
    parsed_df = _with_parsed_json(rows, document, f"struct<{fields_ddl}>", output_col)
    return parsed_df.withColumn(output_col, F.when(F.isnotnull(output_col), values))


def with_json_objects(
    rows: DataFrame, document: Column | str, output_col: str
) -> DataFrame:
    """Add a column of a JSON array's elements, with objects as JSON strings and other elements as null.

    The column is null unless the document is exactly one array. Strings starting with a brace are
    prefixed with a space, at any depth, so that they cannot be mistaken for objects.
    """
    disambiguated_json = F.regexp_replace(document, r'"(?=\{|\\u007[bB])', '" ')
    parsed_df = _with_parsed_json(rows, disambiguated_json, "array<string>", output_col)
    return parsed_df.withColumn(
        output_col,
        F.transform(
            output_col,
            lambda text: F.when(text.startswith("{"), _restore_number_literals(text)),
        ),
    )


class JsonObjects:
    """Like :func:`with_json_fields`, but distinguishes missing from null and supports case-insensitive keys.

    Select its expressions from :attr:`rows`. Pass ``marked=True`` for documents preprocessed with
    :func:`mark_strings`.
    """

    def __init__(self, rows: DataFrame, document: Column | str, marked: bool = False):
        lowercase_names = F.transform(
            "_names",
            lambda name: F.translate(
                name, string.ascii_uppercase, string.ascii_lowercase
            ),
        )
        self._mark = _STRING_MARKER if marked else ""
        self.rows = (
            _with_parsed_json(rows, document, "map<string,string>", "_members")
            .withColumns(
                {
                    "_names": F.reverse(F.map_keys("_members")),
                    "_values": F.reverse(F.map_values("_members")),
                }
            )
            .withColumn("_folded_names", lowercase_names)
        )

    @property
    def malformed(self) -> Column:
        """True unless the document is exactly one well-formed object."""
        return F.isnull("_names")

    def place(self, name: str, ignore_case: bool = False) -> Column:
        """Return the position of the last field with this name, for use with :meth:`value_at`; 0 if missing."""
        if ignore_case:
            return F.array_position("_folded_names", self._mark + name.lower())
        return F.array_position("_names", self._mark + name)

    def value_at(self, position: Column) -> Column:
        """Return the field value at ``position`` as a string, or null if it is null or missing."""
        return _restore_number_literals(F.get("_values", position.cast("int") - 1))


def _normalize_number(number: Column) -> tuple[Column, Column]:
    """Return a number's digits without leading or trailing zeros, and the decimal point's offset from their start."""
    mantissa = F.regexp_extract(number, r"[\d.]+", 0)
    all_digits = F.replace(mantissa, F.lit("."))
    leading_zeros = F.length(all_digits) - F.length(F.ltrim(all_digits, F.lit("0")))
    exponent = F.coalesce(
        F.regexp_extract(number, "[eE](.+)", 1).try_cast("double"), F.lit(0)
    )
    return (
        F.btrim(all_digits, F.lit("0")),
        F.length(F.substring_index(mantissa, ".", 1)) - leading_zeros + exponent,
    )


def _restore_number_literals(value: Column) -> Column:
    """Remove the quotes and markers added to numeric literals before parsing."""
    unquoted = F.regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")
    return F.when(value.contains(_NUMBER_MARKER), unquoted).otherwise(value)


def _with_parsed_json(
    rows: DataFrame, document: Column | str, data_type: str, output_col: str
) -> DataFrame:
    """Add the document parsed as ``data_type``; null unless it is one well-formed value with no trailing content.

    The document is parsed in a two-element array followed by a sentinel, which comes back intact only
    if there is no trailing content. The array is wrapped in an object because Spark only reports
    recoverable parse errors inside objects.
    """
    pair = F.col(output_col)[_END_SENTINEL]
    if data_type.startswith("array"):
        sentinel_json = f'["{_END_SENTINEL}"]'
        parsed_sentinel = F.get(F.get(pair, 1), 0)
    else:
        sentinel_json = f'{{"{_END_SENTINEL}":"{_END_SENTINEL}"}}'
        parsed_sentinel = F.get(pair, 1)[_END_SENTINEL]
    quoted = F.regexp_replace(
        document,
        rf"(?s)\G({_UP_TO_LOSSY_NUMBER})({_LOSSY_NUMBER})",
        f'$1"{_NUMBER_MARKER}$2"',
    )
    wrapped = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), quoted, F.lit(f",{sentinel_json}]}}")
    )
    parsed = F.from_json(
        wrapped,
        f"{_END_SENTINEL} array<{data_type}>, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = (
        F.col(output_col)["damaged"].isNull()
        & (F.size(pair) == 2)
        & (parsed_sentinel == _END_SENTINEL)
    )
    return rows.withColumn(output_col, evaluate_once(parsed)).withColumn(
        output_col, F.when(is_valid, F.get(pair, 0))
    )
