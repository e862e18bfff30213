"""Atomic overwrites and upserts for a table stored as plain Parquet."""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.functions.logic import all_of
from churnlake.operators.dedup import latest_per_key
from churnlake.sources import storage

# Session config: number of hash buckets for a new table. Existing tables keep their bucket count.
KEY_BUCKETS_SETTING = "spark.churnlake.keyBuckets"
DEFAULT_KEY_BUCKETS = 16

# A reader must finish within this many commits, after which the writer may delete the files it is reading.
_RETAINED_COMMITS = 3
_PARTITION_COLUMN = "part"


class SnapshotTable:
    """A table with snapshot isolation: readers never see a partial write.

    Each write goes to a new directory under ``data/``. A versioned file under ``commits/`` then
    records the directories that make up the table, along with writer metadata (``notes``) such as
    a high-water mark. An interrupted write therefore leaves the table unchanged. Only one writer
    at a time is supported, and it cleans up only the superseded directories that it wrote itself.

    With ``partition_expr``, a non-null expression such as a row's month, a write overwrites only
    the partitions present in its input, so its cost does not grow with the rest of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self._part = partition_expr
        self._buckets: int | None = None
        self._own_folders = storage.OwnFolders(spark, f"{location}/data")
        self._version = 0

    @classmethod
    def bucketed(
        cls, spark: SparkSession, location: str, schema: StructType, key: str
    ) -> "SnapshotTable":
        """Return a table partitioned into hash buckets on ``key``."""
        table = cls(spark, location, schema)
        num_buckets = int(spark.conf.get(KEY_BUCKETS_SETTING, str(DEFAULT_KEY_BUCKETS)))
        table._buckets = (
            table._commit(table._latest_version()).get("buckets")
            if table.is_written()
            else num_buckets
        )
        if table._buckets:
            table._part = F.pmod(F.xxhash64(key), F.lit(table._buckets))
        return table

    def is_written(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest_version() > 0

    def notes(self) -> dict[str, Any]:
        """Return the writer metadata from the latest commit."""
        return self._commit(self._latest_version())["notes"]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally pruned to ``partitions`` as returned by :meth:`parts_of`."""
        data_dirs = self._commit(self._latest_version())["parts"]
        paths = [
            f"{self.location}/data/{data_dirs[p]}/{p}"
            for p in data_dirs
            if partitions is None or p in partitions
        ]
        if not paths:
            return storage.create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def parts_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partitions that the rows belong to, or ``None`` (the whole table) if unpartitioned."""
        if self._part is None:
            return None
        return {
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in rows.select(self._part.cast("string")).distinct().collect()
        }

    def write(self, rows: DataFrame, *, arranged: bool = False, **notes: Any) -> None:
        """Overwrite the table or, if it is partitioned, only the partitions present in ``rows``.

        Set ``arranged`` to skip the shuffle when the rows already have the partition column and are clustered by it.
        """
        version = self._latest_version()
        dir_name = self._own_folders.new_name("write")
        path = f"{self.location}/data/{dir_name}"
        if self._part is None:
            rows.select(*self.schema.names).write.parquet(path)
            data_dirs = {"": dir_name}
        else:
            if not arranged:
                rows = rows.select(
                    *self.schema.names, self._part.alias(_PARTITION_COLUMN)
                ).hint("rebalance", _PARTITION_COLUMN)
            rows.select(*self.schema.names, _PARTITION_COLUMN).write.partitionBy(
                _PARTITION_COLUMN
            ).parquet(path)
            data_dirs = self._commit(version)["parts"] | dict.fromkeys(
                storage.list_names(self.spark, path), dir_name
            )
        commit = {"parts": data_dirs, "notes": notes, "buckets": self._buckets}
        storage.write_json_atomic(self.spark, self._commit_file(version + 1), commit)
        if version >= _RETAINED_COMMITS:
            self._own_folders.remove_all_but(self._folders_in_use())

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        recency: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        """Upsert rows by key, keeping an existing row if it is newer according to the ``recency`` columns.

        Keys must be unique and non-null, and must determine a row's partition.
        """
        if not self.is_written():
            self.write(rows, **notes)
            return
        with storage.cached(rows.select(*self.schema.names)) as updates_df:
            existing_df = self.read(self.parts_of(updates_df))
            if recency:
                self.write(
                    self._merged(updates_df, existing_df, keys, recency),
                    arranged=True,
                    **notes,
                )
            else:
                self.write(
                    updates_df.unionByName(
                        existing_df.join(updates_df, list(keys), "left_anti")
                    ),
                    **notes,
                )

    def superseded_folders(self) -> list[str]:
        """List directories left by earlier writers that only expired commits reference. Their owner may delete them."""
        expired_dirs = (
            self._folders_of(range(1, self._latest_version())) - self._folders_in_use()
        )
        data_root = f"{self.location}/data"
        return [
            f"{data_root}/{name}"
            for name in storage.list_names(self.spark, data_root)
            if name in expired_dirs
        ]

    def _merged(
        self,
        updates_df: DataFrame,
        existing_df: DataFrame,
        keys: Sequence[str],
        recency: Sequence[str],
    ) -> DataFrame:
        """Return the latest row per key, clustered by partition for :meth:`write`. Updates take precedence on ties.

        A single range shuffle both co-locates rows with the same key and clusters them by partition.
        Tasks stay balanced even if table partitions are skewed, and each writes to only a few of them.
        """
        df = updates_df.withColumn("_fresh", F.lit(True)).unionByName(
            existing_df.withColumn("_fresh", F.lit(False))
        )
        range_cols = list(keys)
        if self._part is not None:
            df = df.withColumn(_PARTITION_COLUMN, self._part)
            range_cols = [_PARTITION_COLUMN, *keys]
        # As in a join, null keys never match, so existing rows with a null key are preserved.
        is_unmatched = ~F.col("_fresh") & ~all_of(F.isnotnull(key) for key in keys)
        df = df.repartitionByRange(*range_cols).withColumn(
            "_apart", F.when(is_unmatched, F.monotonically_increasing_id())
        )
        return latest_per_key(df, [*range_cols, "_apart"], [*recency, "_fresh"])

    def _folders_in_use(self) -> set[str]:
        return self._folders_of(
            range(1, self._latest_version() + 1)[-_RETAINED_COMMITS:]
        )

    def _folders_of(self, versions: range) -> set[str]:
        return {
            name
            for version in versions
            for name in self._commit(version)["parts"].values()
        }

    def _latest_version(self) -> int:
        if self._version == 0:
            commit_files = storage.list_names(self.spark, f"{self.location}/commits")
            self._version = (
                int(commit_files[-1].removesuffix(".json")) if commit_files else 0
            )
        while storage.exists(self.spark, self._commit_file(self._version + 1)):
            self._version += 1
        return self._version

    def _commit(self, version: int) -> dict[str, Any]:
        return (
            storage.read_json(self.spark, self._commit_file(version))
            if version
            else {"parts": {}, "notes": {}}
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/commits/{version:012d}.json"
