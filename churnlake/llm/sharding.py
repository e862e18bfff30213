"""Two-pass shuffle and sharding for a corpus that is larger than memory.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniform permutation of
the corpus (Rao 1961; Sandelius 1962), which is split evenly by row count into shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnlake.llm.draws import with_random_draw
from churnlake.operators.ordering import compute_running_totals
from churnlake.sources.files import write_parquet

# Ensures enough parallelism even for a small corpus.
_MIN_BUCKETS = 256
# Estimated size of a row's non-text columns.
_ROW_BYTES = 256


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = 32 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Shuffle the rows and assign each a ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. The order depends on the rows, ``seed`` and
    ``bucket_bytes``, but not on partitioning or task retries. Duplicate rows and rows with a null
    id or text are kept and shuffled like any other row.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    row_count, text_bytes = documents.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(text_column)))
    ).first()
    num_buckets = max(
        _MIN_BUCKETS, math.ceil((text_bytes + row_count * _ROW_BYTES) / bucket_bytes)
    )
    draws_df = with_random_draw(documents, id_column, seed, "shuffle")
    bucketed_df = draws_df.withColumn("bucket", F.pmod("draw", F.lit(num_buckets)))
    sizes_df = compute_running_totals(
        bucketed_df.groupBy("bucket").count(), [], ["bucket"], ["count"]
    )
    offsets_df = sizes_df.select(
        "bucket", (F.col("count_running") - F.col("count")).alias("offset")
    )

    def shuffle_bucket(records: pa.Table, offset_table: pa.Table) -> pa.Table:
        (bucket,) = offset_table.to_pylist()
        # Input order is nondeterministic, so sort first to get the same permutation on a task retry.
        order = np.argsort(records["draw"].to_numpy())
        # NumPy's in-place shuffle is Fisher-Yates.
        np.random.default_rng([seed % 2**64, bucket["bucket"]]).shuffle(order)
        return pa.table(
            {
                "record": records["record"].take(order),
                "position": bucket["offset"] + np.arange(len(order)),
            }
        )

    schema = StructType(
        [bucketed_df.schema["record"], StructField("position", LongType())]
    )
    shuffled_df = (
        bucketed_df.groupBy("bucket")
        .cogroup(offsets_df.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    shard = F.expr(f"position * {num_shards} div {max(row_count, 1)}")
    slot = F.expr(
        f"position - (shard * {row_count} + {num_shards - 1}) div {num_shards}"
    )
    input_columns = [
        F.col("record")[name].alias(name)
        for name in documents.drop("shard", "slot").columns
    ]
    return shuffled_df.withColumn("shard", shard).select(
        *input_columns, F.col("shard").cast("int"), slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, location: str) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` partitioned by shard, with each file sorted by slot."""
    return write_parquet(
        sharded_df.sortWithinPartitions("shard", "slot"),
        location,
        partition_by=["shard"],
    )
