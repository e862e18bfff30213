"""Append-only log of all model predictions."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.functions.times import parse_log_time, utc_date
from churnlake.operators.shaping import (
    cast_known_columns,
    coalesce_column_aliases,
    union_by_name,
)
from churnlake.schemas import (
    DATE,
    PREDICTION_LOG,
    REQUEST_NAMES,
    STRING,
    get_field_types,
    struct,
)
from churnlake.sources import storage
from churnlake.sources.files import stream_parquet

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PredictionLog:
    """A log stored as Parquet under ``location``, partitioned by ``log_date`` and then by ``load_id``.

    ``history`` is an earlier log that this one continues. It is read in place and its rows
    have no ``load_id``.
    """

    spark: SparkSession
    location: str
    history: str | None = None

    def append(self, entries_df: DataFrame, load_id: str | None = None) -> None:
        """Append entries to the log, normalizing feature aliases to their gold column names.

        Schemas may differ between writers. Each date partition of a load is committed atomically, and
        reusing a ``load_id`` writes only the missing partitions. Files are never rewritten, so retries
        create no duplicates, even for streaming readers.
        """
        load_name = f"load-{load_id or uuid.uuid4()}"
        if not re.fullmatch(r"[\w.-]+", load_name):
            raise ValueError(
                "A load id may hold only letters, digits, '_', '.' and '-'"
            )
        existing_dirs = storage.list_dirs_containing(
            self.spark, self.location, f"load_id={load_name}"
        )
        date_dir = F.concat(
            F.lit("log_date="),
            F.coalesce(F.col("log_date").cast("string"), F.lit(_NULL_PARTITION)),
        )
        entries_df = cast_known_columns(
            coalesce_column_aliases(entries_df, REQUEST_NAMES), PREDICTION_LOG
        )
        new_df = entries_df.withColumns(
            {"log_date": _log_date(), "load_id": F.lit(load_name)}
        ).filter(~date_dir.isin(existing_dirs))
        writer = new_df.hint("rebalance", "log_date").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            self.location, mode="overwrite", partitionBy=["log_date", "load_id"]
        )

    def read(self) -> DataFrame:
        """Read all entries, merging schemas across writers. Missing columns are filled with null."""
        dfs = [
            storage.create_small_df(
                self.spark,
                [],
                struct(**get_field_types(PREDICTION_LOG), load_id=STRING),
            )
        ]
        if self.history:
            dfs.append(
                coalesce_column_aliases(
                    self.spark.read.parquet(self.history), REQUEST_NAMES
                )
            )
        history_df = union_by_name(dfs).withColumn("log_date", _log_date())
        if not storage.list_names(self.spark, self.location):
            return history_df
        appended_df = self.spark.read.option("mergeSchema", True).parquet(self.location)
        return union_by_name([history_df, appended_df])

    def stream(self) -> DataFrame:
        """Stream the entries under ``location`` as they are appended."""
        schema = struct(
            **get_field_types(PREDICTION_LOG), log_date=DATE, load_id=STRING
        )
        return stream_parquet(self.spark, self.location, schema)


def _log_date() -> Column:
    return utc_date(parse_log_time("logged_at"))
