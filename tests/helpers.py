"""Helpers for building test DataFrames and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from churnlake.schemas import TABLES
from churnlake.sources.storage import create_small_df


def data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def table(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame with a DDL schema such as ``"id long, name string"``."""
    schema = StructType.fromDDL(schema_ddl)
    return create_small_df(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def evaluate(
    spark: SparkSession,
    expression: Column,
    values: Iterable,
    data_type: str,
    col_name: str = "x",
) -> list:
    """Evaluate an expression over a single column of values and return the results in input order."""
    df = table(spark, f"{col_name} {data_type}", [(value,) for value in values])
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return _sort_rows(
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    )


def write_part(
    tables_dir: Path, table_name: str, rows: Sequence[Mapping[str, Any]]
) -> str:
    """Append a Parquet part file to a table, simulating a producer, and return the table path."""
    table_path = tables_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    part_path = table_path / f"part-{len(list(table_path.iterdir())):04d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name])), part_path
    )
    return str(table_path)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(tables_dir).glob("*.parquet"):
            if table_path.stem in sql:
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: pa.Table, sql: str, tables_dir: str) -> None:
    """Assert that a result has the same schema and rows as the DuckDB query result."""
    expected = run_sql(sql, tables_dir)
    assert _normalize_schema(actual) == _normalize_schema(
        expected
    ), f"{_normalize_schema(actual)} != {_normalize_schema(expected)}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two collections contain the same rows, ignoring order and within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"


def _normalize_schema(result: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring timestamp units and time zones."""
    return [(field.name, str(field.type).partition("[")[0]) for field in result.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: Any) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2,)
        return (1, round(value, 9) if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
