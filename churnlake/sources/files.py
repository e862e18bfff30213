"""Batch and streaming I/O for Parquet and CSV files."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.functions.logic import all_of
from churnlake.functions.text import matches
from churnlake.operators.shaping import (
    UNNAMED_COLUMN_PATTERN,
    cast_known_columns,
    quoted_col,
)
from churnlake.schemas import TABLES
from churnlake.sources import storage

# Session config: set to false if no CSV field contains a line break, so files can be split across tasks.
CSV_MULTI_LINE_SETTING = "spark.churnlake.csvMultiLine"
# Session config: maximum number of files per micro-batch. Defaults to one per core.
FILES_PER_BATCH_SETTING = "spark.churnlake.filesPerBatch"

_RFC_4180_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads both an empty field and "" as null unless nullValue is set to a value absent from the data.
_NULL_SENTINEL = "\ufffe\uffff"
# Candidate types for CSV schema inference, narrowest first, with the pattern their values must match.
_TYPE_PATTERNS = {
    "long": r"[+-]?\d+",
    "double": r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:nan|inf|infinity))",
    "boolean": "(?i:true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d(?:[ T]\d\d:.+)?",
}


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a service table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_location(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_core: int | None = None,
) -> DataFrame:
    """Read a service table as a stream. See :func:`stream_parquet` for ``bytes_per_core``."""
    return stream_parquet(
        spark,
        table_location(data_dir, table_name),
        TABLES[table_name],
        bytes_per_core=bytes_per_core,
    )


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of a table's file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_core: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file or a directory that receives new files.

    A backlog is processed in micro-batches of ``files_per_batch``, so a restart reprocesses at most one batch.
    If neither the caller nor the session sets that limit, ``bytes_per_core`` caps each batch by size instead,
    so that many small files do not produce many small batches.
    """
    reader = spark.readStream.schema(schema)
    num_cores = spark.sparkContext.defaultParallelism
    files_per_batch = files_per_batch or spark.conf.get(FILES_PER_BATCH_SETTING, None)
    if bytes_per_core and not files_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_core * num_cores)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch or num_cores)
    if storage.is_file(spark, location):
        # The file source accepts only directories and globs, so use a glob that matches just this file.
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.parquet(location)


def write_parquet(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> DataFrame:
    """Write a Parquet directory and return a DataFrame that reads it back.

    The directory must be new or empty, unless ``replace`` is set to overwrite the job's previous output.
    Even then it may contain only Spark part files.
    """
    _require_empty_location(rows.sparkSession, location, but_for_parts=replace)
    rows.write.parquet(
        location,
        mode="overwrite" if replace else "append",
        partitionBy=list(partition_by) or None,
    )
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(location)
        .select(*rows.columns)
    )


def read_csv(
    spark: SparkSession,
    location: str,
    types: StructType | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files that share a header. Empty fields become null, or empty strings if quoted.

    Blank lines and repeated headers are skipped. Columns listed in ``types`` are cast by name,
    regardless of order, and the rest remain strings. Without ``types``, an extra pass infers the schema.
    Fields may contain line breaks, so each file is read by a single task unless ``multi_line``, which
    defaults to the session config, is false. Use :func:`repartition_by_file_size` to parallelize downstream work.
    """
    _require_data(spark, location)
    if multi_line is None:
        multi_line = spark.conf.get(CSV_MULTI_LINE_SETTING, "true").lower() != "false"
    options = {
        **_RFC_4180_OPTIONS,
        "nullValue": _NULL_SENTINEL,
        "multiLine": multi_line,
    }
    schema = spark.read.options(**options).csv(location).schema
    # Spark can reject files with mismatched headers, but only if no column name was auto-generated.
    header = [
        None if re.fullmatch(UNNAMED_COLUMN_PATTERN, name) else name
        for name in schema.names
    ]
    raw_df = (
        spark.read.schema(schema)
        .options(**options, enforceSchema=None in header)
        .csv(location)
    )
    columns = [quoted_col(name) for name in schema.names]
    is_blank = all_of(
        [*map(F.isnull, columns[1:]), matches(columns[0], r"[\x00-\x20]+")]
    )
    data_df = raw_df.filter(
        ~is_blank & ~all_of(col.eqNullSafe(name) for col, name in zip(columns, header))
    )
    return (
        _infer_column_types(data_df)
        if types is None
        else cast_known_columns(data_df, types)
    )


def repartition_by_file_size(rows: DataFrame, location: str) -> DataFrame:
    """Repartition rows read from unsplit files to the parallelism a splittable read would have.

    Row order is not preserved. The repartitioned data is materialized so that Spark neither reparses
    the files nor pushes downstream filters into the read task.
    """
    num_partitions = rows.sparkSession.read.text(location).rdd.getNumPartitions()
    if num_partitions <= rows.rdd.getNumPartitions():
        return rows
    return storage.materialize(rows.repartition(num_partitions))


def write_csv(rows: DataFrame, location: str) -> None:
    """Write CSV files with headers to a new directory, in a format that round-trips through :func:`read_csv`."""
    _require_empty_location(rows.sparkSession, location)
    timestamp_options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    rows.write.options(**_RFC_4180_OPTIONS, **timestamp_options).csv(
        location, mode="append"
    )


def read_by_suffix(
    spark: SparkSession, location: str, csv_types: StructType | None = None
) -> DataFrame:
    """Read a file or directory named ``*.csv``, ``*.parquet`` or ``*.pq`` (case-insensitive)."""
    suffix = location.rstrip("/").rpartition(".")[2].lower()
    if suffix == "csv":
        return read_csv(spark, location, csv_types)
    if suffix in ("parquet", "pq"):
        _require_data(spark, location)
        return spark.read.parquet(location)
    raise ValueError(
        f"Cannot read {location}: expected a name ending in .csv, .parquet or .pq"
    )


def _infer_column_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values. All-null columns remain strings."""

    def infer_type(col: Column) -> Column:
        checks = {
            dtype: matches(col, pattern) & col.try_cast(dtype).isNotNull()
            for dtype, pattern in _TYPE_PATTERNS.items()
        }
        candidates = (
            F.when(F.every(F.when(col.isNotNull(), is_valid)), dtype)
            for dtype, is_valid in checks.items()
        )
        return F.coalesce(*candidates, F.lit("string"))

    dtypes = df.agg(
        *(infer_type(F.trim(quoted_col(name))) for name in df.columns)
    ).first()
    return df.select(
        *(
            quoted_col(name).try_cast(dtype).alias(name)
            for name, dtype in zip(df.columns, dtypes)
        )
    )


def _require_data(spark: SparkSession, location: str) -> None:
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"No data at {location}")


def _require_empty_location(
    spark: SparkSession, location: str, but_for_parts: bool = False
) -> None:
    if not all(
        but_for_parts and name.startswith("part-")
        for name in storage.list_names(spark, location)
    ):
        raise FileExistsError(
            f"{location} already holds data; give the job a new folder"
        )
