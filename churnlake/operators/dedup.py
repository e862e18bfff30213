"""Skew-tolerant operators for deduplicating rows and for listing and counting duplicates by key."""

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.operators.joins import join_null_safe
from churnlake.operators.ordering import get_slice_rows
from churnlake.operators.shaping import union_by_name
from churnlake.sources.storage import materialize

# Caps the broadcast size. Any key ranked below this limit holds a negligible fraction of the rows.
_MAX_HOT_KEYS = 10_000
# This few rows cannot overload a task, even if they are a large fraction of a small table.
_SMALL_ROW_COUNT = 1_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` in every task before the shuffle (up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a very large group shuffles only a few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordering by ``recency_cols`` descending with nulls last."""
    return first_per_key(df, keys, [F.desc_nulls_last(name) for name in recency_cols])


def repeated_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, sorted by key, with the key's row count in ``copies``.

    A single range shuffle both sorts the rows and co-locates each key for counting. Hot keys too
    large for one task are counted up front instead, and their rows are salted with the input
    partition ID, which also spreads exact duplicates. ``df`` should be materialized.
    """
    key_counts_df = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_keys_df = (
        key_counts_df.filter(F.col("_size") > get_slice_rows(df.sparkSession))
        .orderBy(F.desc("_size"))
        .limit(_MAX_HOT_KEYS)
    )
    salted_df = join_null_safe(df, F.broadcast(materialize(hot_keys_df)), keys, "left")
    salted_df = salted_df.withColumn(
        "_salt", F.when(F.isnotnull("_size"), F.spark_partition_id())
    )
    group_size = F.coalesce(
        "_size", F.count("*").over(Window.partitionBy(*keys, "_salt"))
    )
    counted_df = salted_df.repartitionByRange(*keys, "_salt").select(
        *df.columns, group_size.alias("copies")
    )
    return counted_df.filter(F.col("copies") > 1).sortWithinPartitions(*keys)


def count_duplicates(df: DataFrame, key_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count distinct and duplicate rows for each named set of key columns.

    Grouping by a wide key shuffles nearly every row, so the widest key set that has a superset
    shares one shuffle with it. Hot keys would skew that shuffle, so they are aggregated separately
    for each key set. Detecting them triggers an eager scan, so ``df`` should be materialized.
    """
    dfs_by_key_set = dict.fromkeys(key_sets, df)
    partial_dfs = []
    if nested_pair := _find_widest_nested_pair(df, key_sets):
        subset_name, superset_name = nested_pair
        is_skewed = _is_in_skewed_bucket(df, key_sets[subset_name])
        dfs_by_key_set[subset_name] = dfs_by_key_set[superset_name] = df.filter(
            is_skewed
        )
        partial_dfs.append(
            _count_nested_duplicates(
                df.filter(~is_skewed), key_sets, subset_name, superset_name
            )
        )
    partial_dfs += [
        _count_grouped_duplicates(dfs_by_key_set[name], name, keys)
        for name, keys in key_sets.items()
    ]
    row_count = F.zeroifnull(F.sum("row_count"))
    distinct_count = F.zeroifnull(F.sum("distinct_count"))
    metrics = [
        row_count.alias("row_count"),
        distinct_count.alias("distinct_count"),
        (row_count - distinct_count).alias("duplicate_count"),
        F.zeroifnull(F.sum("repeated_keys")).alias("repeated_keys"),
        F.zeroifnull(F.max("largest_group")).alias("largest_group"),
    ]
    input_order = F.array_position(F.lit(list(key_sets)), F.col("key_set"))
    return (
        union_by_name(partial_dfs).groupBy("key_set").agg(*metrics).orderBy(input_order)
    )


def _find_widest_nested_pair(
    df: DataFrame, key_sets: Mapping[str, Sequence[str]]
) -> tuple[str, str] | None:
    """Return the names of the widest key set that has a proper superset and of that superset, or ``None``."""
    # Spark can group by maps and collated strings, but hashing and sorting them does not give the same groups.
    supported_cols = {
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and " collate " not in dtype
    }
    candidates = {
        name: set(keys)
        for name, keys in key_sets.items()
        if keys and supported_cols.issuperset(keys)
    }
    pairs = [
        (subset, superset)
        for subset, superset in permutations(candidates, 2)
        if candidates[subset] < candidates[superset]
    ]
    return max(pairs, key=lambda pair: len(candidates[pair[0]]), default=None)


def _is_in_skewed_bucket(df: DataFrame, keys: Sequence[str]) -> Column:
    """Flag rows whose key hashes to a bucket more than twice the average size, which covers every hot key."""
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_MAX_HOT_KEYS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = max(
        2 * sum(bucket_sizes.values()) / _MAX_HOT_KEYS, _SMALL_ROW_COUNT
    )
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )


def _count_grouped_duplicates(
    df: DataFrame, key_set_name: str, keys: Sequence[str]
) -> DataFrame:
    """Compute duplicate metrics for one key set. Partial aggregation shuffles a hot key only once per task."""
    key_counts_df = df.groupBy(*keys).count()
    return key_counts_df.select(
        F.lit(key_set_name).alias("key_set"),
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_count"),
        F.count_if(F.col("count") > 1).alias("repeated_keys"),
        F.max("count").alias("largest_group"),
    )


def _count_nested_duplicates(
    df: DataFrame,
    key_sets: Mapping[str, Sequence[str]],
    subset_name: str,
    superset_name: str,
) -> DataFrame:
    """Compute duplicate metrics for a key set and its superset with a single sort.

    Row number 1 occurs once per distinct key, and row number 2 once per duplicated key.
    """
    keys = key_sets[subset_name]
    # The hash only partitions the rows and speeds up the sort; the actual keys are still compared.
    key_hash = F.xxhash64(*keys)
    window_spec = Window.partitionBy(key_hash, *keys).orderBy(
        *(key for key in key_sets[superset_name] if key not in keys)
    )
    row_number = F.row_number().over(window_spec)
    rank = F.rank().over(window_spec)
    row_numbers_df = df.repartition(key_hash).select(
        row_number.alias("inner"), (row_number - rank + 1).alias("outer")
    )
    unpivoted_df = row_numbers_df.select(
        F.stack(
            F.lit(2), F.lit(subset_name), "inner", F.lit(superset_name), "outer"
        ).alias("key_set", "nth")
    )
    return unpivoted_df.groupBy("key_set").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("nth") == 1).alias("distinct_count"),
        F.count_if(F.col("nth") == 2).alias("repeated_keys"),
        F.max("nth").alias("largest_group"),
    )
