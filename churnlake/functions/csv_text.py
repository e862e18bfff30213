"""Parsing of RFC 4180 CSV documents stored in a string column, such as upload bodies.

``from_csv`` parses one line against a fixed schema; here each row has its own header and many lines.
The regexes use possessive quantifiers, so they run in linear time and avoid stack overflow on any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a quoted section only at the start of a cell. An unterminated one extends to the end of the input.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'


def split_lines(document: Column | str) -> Column:
    """Split a CSV document into non-empty lines on LF or CRLF, ignoring line breaks inside quotes."""
    pattern = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
    return F.array_remove(
        F.regexp_extract_all(F.coalesce(document, F.lit("")), F.lit(pattern), 1), ""
    )


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells, preserving whitespace."""
    quoted_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL})"), 1
    )
    return F.when(line.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)
