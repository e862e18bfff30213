"""Schema alignment and reshaping transformations. None of them triggers a shuffle."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType, StructType

from churnlake.functions.logic import all_of
from churnlake.functions.numeric import is_finite

# Matches the default name that Spark's CSV reader assigns to a column with an empty header.
UNNAMED_COLUMN_PATTERN = r"_c\d+"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that CSV headers may contain."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str = "the input"
) -> None:
    """Raise a ``ValueError`` listing all missing columns, before any Spark job starts."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"Columns missing from {source_name}: {', '.join(missing)}")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Values that fail to cast become null."""
    require_columns(df, schema.names)
    return cast_known_columns(df.select(*schema.names), schema)


def cast_known_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns defined in the schema, leaving other columns unchanged."""
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = (
        field
        for field in schema
        if actual_types.get(field.name, field.dataType) != field.dataType
    )
    return df.withColumns(
        {
            field.name: F.col(field.name).try_cast(field.dataType)
            for field in mismatched_fields
        }
    )


def coalesce_column_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Coalesce each column's aliases into a single column with the canonical name.

    ``aliases`` maps each canonical name to the alias that callers use. The first non-null value is
    taken in this order: the exact alias, case-insensitive matches of the alias, then the canonical name.
    """
    columns = df.columns
    # Names that differ only in case are ambiguous to Spark, so columns are addressed by position.
    positional_df = df.toDF(*(f"_{index}" for index in range(len(columns))))
    merged_cols, used_indices = [], set()
    for canonical, alias in aliases.items():
        candidates = [
            alias,
            *(name for name in reversed(columns) if name.lower() == alias.lower()),
            canonical,
        ]
        indices = [
            columns.index(name) for name in dict.fromkeys(candidates) if name in columns
        ]
        if indices:
            merged_cols.append(
                F.coalesce(*(f"_{index}" for index in indices)).alias(canonical)
            )
            used_indices.update(indices)
    other_cols = [
        F.col(f"_{index}").alias(name)
        for index, name in enumerate(columns)
        if index not in used_indices
    ]
    return positional_df.select(*other_cols, *merged_cols)


def drop_junk_columns(df: DataFrame) -> DataFrame:
    """Drop columns with blank or ``Unnamed`` headers, as produced by spreadsheet exports."""
    blank_pattern = rf"\s*|{UNNAMED_COLUMN_PATTERN}"
    return df.drop(
        *(
            name
            for name in df.columns
            if "Unnamed" in name or re.fullmatch(blank_pattern, name)
        )
    )


def is_missing(df: DataFrame, name: str) -> Column:
    """Return whether a column's value is null or NaN."""
    may_be_nan = isinstance(df.schema[name].dataType, FloatType | DoubleType)
    return F.isnull(name) | F.isnan(name) if may_be_nan else F.isnull(name)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all columns)."""
    return df.filter(all_of(~is_missing(df, name) for name in columns or df.columns))


def split_columns_by_type(
    df: DataFrame, columns: Sequence[str] | None = None
) -> tuple[list[str], list[str]]:
    """Return the numeric and string column names among ``columns`` (default: all columns)."""
    dtypes = {
        name: df.schema[name].dataType
        for name in (df.columns if columns is None else columns)
    }
    numeric_cols = [
        name for name, dtype in dtypes.items() if isinstance(dtype, NumericType)
    ]
    return numeric_cols, [
        name for name, dtype in dtypes.items() if isinstance(dtype, StringType)
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tagged_union(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, recording each DataFrame's key in ``tag_col``."""
    return union_by_name(
        df.withColumn(tag_col, F.lit(name)) for name, df in dfs.items()
    )


def melt_numbers(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one ``id_cols, column_name, value`` row per finite value."""
    return _melt(df, columns, id_cols, "double", "value").filter(is_finite("value"))


def melt_categories(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one ``id_cols, column_name, category`` row per non-null value, cast to string."""
    return _melt(df, columns, id_cols, "string", "category").filter(
        F.col("category").isNotNull()
    )


def _melt(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str],
    dtype: str,
    value_col: str,
) -> DataFrame:
    if not columns:
        null_cols = {
            "column_name": F.lit(None).cast("string"),
            value_col: F.lit(None).cast(dtype),
        }
        return df.select(*id_cols).withColumns(null_cols)
    return df.unpivot(
        list(id_cols),
        [F.col(name).cast(dtype).alias(name) for name in columns],
        "column_name",
        value_col,
    )
