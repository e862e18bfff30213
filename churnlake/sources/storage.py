"""Shared scratch space and small metadata files on any Hadoop-compatible file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar["OwnFolders | None"] = ContextVar(
    "short_lived", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="churnlake-")
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def prepare_checkpoints(spark: SparkSession) -> None:
    """Ensure that a checkpoint directory is set for ``checkpoint()`` and Spark ML."""
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory under the shared directory. It is deleted when the application exits."""
    scope = _scratch_scope.get()
    scratch_dir = f"{get_shared_dir(spark)}/{scope.new_name(prefix) if scope else _make_unique_name(prefix)}"
    fs, path = _get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    if not scope:
        fs.deleteOnExit(path)
    return scratch_dir


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block when it exits, so streaming jobs do not accumulate them."""
    scope = OwnFolders(spark, get_shared_dir(spark))
    token = _scratch_scope.set(scope)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scope.remove_all_but(set())


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch directory as Parquet and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss. Its actual size is also known during join
    planning: Spark broadcasts it only if it is below the broadcast threshold, and otherwise
    plans a shuffle join whose skewed partitions are split by adaptive query execution (AQE).
    """
    staging_dir = create_scratch_dir(rows.sparkSession, "stage")
    rows.write.mode("append").parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a stored table it is based on file sizes and triggers no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes in a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local records, using Arrow to keep Python workers out of the plan."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def make_dirs(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    names = (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_dirs_containing(
    spark: SparkSession, parent: str, entry_name: str
) -> list[str]:
    """Return the names of the subdirectories of ``parent`` that contain ``entry_name``."""
    escaped_parts = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", part) for part in (parent, entry_name)
    ]
    fs, pattern = _get_fs_and_path(spark, "/*/".join(escaped_parts))
    return [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, location: str, content: Any) -> None:
    """Write a small JSON file atomically. The destination must not already exist."""
    fs, path = _get_fs_and_path(spark, location)
    _, temp_path = _get_fs_and_path(
        spark, f"{location.rpartition('/')[0]}/{_make_unique_name('_draft')}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"{location} was already written")


class OwnFolders:
    """Allocates unique directory names under a parent and cleans up only the directories it allocated."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._parent = parent
        self._names: set[str] = set()

    def new_name(self, prefix: str) -> str:
        """Generate a unique directory name and track it for cleanup."""
        name = _make_unique_name(prefix)
        self._names.add(name)
        return name

    def remove_all_but(self, retained_names: set[str]) -> None:
        """Delete all tracked directories except those in ``retained_names``."""
        for name in self._names - retained_names:
            fs, path = _get_fs_and_path(self._spark, f"{self._parent}/{name}")
            fs.delete(path, True)
        self._names &= retained_names


def _make_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
