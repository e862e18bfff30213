"""Helpers that increase parallelism for jobs with small inputs or stages."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from churnlake.sources.storage import estimate_size_bytes

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8
# In compressed bytes: the minimum size per task, and the size per core at which Spark's file splits suffice.
_WORTH_A_TASK = 256 * 1024
_SPLIT_ANYWAY = 8 * 1024 * 1024


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run the jobs concurrently in the caller's job group and return their results in order.

    A sequence of small stages leaves most of a cluster idle, so running several improves utilization.
    If a job fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def repartition_for_parsing(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small DataFrame of documents across the cores; return a large one unchanged.

    Spark sizes tasks by bytes, but a megabyte of compressed JSON takes seconds to validate.
    """
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // _WORTH_A_TASK, num_cores)
    return (
        df.repartition(num_partitions, unique_key)
        if num_partitions > 1 and size_bytes < num_cores * _SPLIT_ANYWAY
        else df
    )
